"""Deduplicate logged conversations by prefix and render them as training text.

A chat service that logs the full history on every request produces many snapshots of one
conversation, each a prefix of the next. Training on all of them would repeat the early turns.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from availcast.llm.tasks import clean_text
from availcast.operators.skew import join_lookup, running_totals
from availcast.session import materialize_as_table

_MAX_TURN = 2**63 - 1
_TURN_COLUMNS = ["conv_id", "turn", "role", "digest"]
_PREFIX_HASH_COLUMNS = ["hash_low", "hash_high"]


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters placed around each turn's role and text. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    answering_role: str = "assistant"
    missing_role: str = "unknown"


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Render each conversation that is not a prefix of a longer one.

    ``turns_df`` has ``conv_id``, ``turn``, ``role`` and ``text``. Conversations are compared by
    their ordered roles and full texts, ignoring turn numbers. Duplicates keep the smallest ID.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies`` (the number of identical conversations,
    including this one), ``text`` and ``answer_spans`` (zero-based, end-exclusive code point offsets
    of the answering role's messages in ``text``). Conversations longer than ``turns_per_row`` turns
    continue in parts 1, 2 and so on, so no conversation has to fit in a single task.

    Null text is treated as empty, a null role becomes ``template.missing_role``, and a null turn
    sorts last. Rows with a null ``conv_id`` and duplicate rows are dropped. Ties on turn number are
    broken by role and then by the MD5 of the text. Empty input gives empty output, and other
    columns are ignored.
    """
    turns_df = turns_df.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN)).alias("turn"),
        F.coalesce("role", F.lit(template.missing_role)).alias("role"),
        F.unhex(F.md5(clean_text("text"))).alias("digest"),
        clean_text("text").alias("text"),
    )
    prefixes_df = materialize_as_table(
        _with_prefix_hashes(turns_df.select(*_TURN_COLUMNS).distinct())
    )
    positions_df = join_lookup(
        prefixes_df.select(*_TURN_COLUMNS, "position"),
        _deduplicate_conversations(prefixes_df),
        ["conv_id"],
        "inner",
    )
    deduped_df = turns_df.dropDuplicates(_TURN_COLUMNS).join(
        positions_df, _TURN_COLUMNS
    )
    part_index = F.call_function("div", F.col("position") - 1, F.lit(turns_per_row))
    return _render_turns(deduped_df.withColumn("part", part_index), template)


def _with_prefix_hashes(turns_df: DataFrame) -> DataFrame:
    """Add each turn's 1-based position and a rolling hash of the conversation up to that turn.

    The rolling hash is the cumulative sum of 128-bit hashes of each turn and its position. Unlike a
    hash chain, a sum can be computed in chunks when a conversation is too long for one task.
    """
    numbered_df = running_totals(
        turns_df, ["conv_id"], _TURN_COLUMNS[1:], position=F.lit(1)
    )
    turn_hashes = {
        name: F.xxhash64(F.lit(name), "position", "role", "digest").cast(
            "decimal(20,0)"
        )
        for name in _PREFIX_HASH_COLUMNS
    }
    return running_totals(numbered_df, ["conv_id"], ["position"], **turn_hashes)


def _deduplicate_conversations(prefixes_df: DataFrame) -> DataFrame:
    lengths_df = prefixes_df.groupBy("conv_id").agg(F.max("position").alias("length"))
    prefixes_df = join_lookup(prefixes_df, lengths_df, ["conv_id"], "inner")
    is_last_turn = F.col("position") == F.col("length")
    # Both join sides have one row per hash, so a widely shared prefix does not become a hot key.
    proper_prefixes_df = (
        prefixes_df.filter(~is_last_turn).select(*_PREFIX_HASH_COLUMNS).distinct()
    )
    conversations_by_hash = prefixes_df.filter(is_last_turn).groupBy(
        *_PREFIX_HASH_COLUMNS
    )
    canonical_df = conversations_by_hash.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    return canonical_df.join(
        proper_prefixes_df, _PREFIX_HASH_COLUMNS, "left_anti"
    ).select("conv_id", "n_copies")


def _render_turns(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    header = F.concat(F.lit(template.before_role), "role", F.lit(template.before_text))
    rendered = F.concat(header, "text", F.lit(template.after_text))
    cumulative_window = Window.partitionBy("conv_id", "part").orderBy("position")
    end_offset = F.sum(F.length(rendered)).over(cumulative_window) - len(
        template.after_text
    )
    span = F.struct(
        (end_offset - F.length("text")).alias("start"), end_offset.alias("end")
    )
    sorted_turns = F.array_sort(F.collect_list(F.struct("position", "rendered")))
    return (
        turns_df.withColumns(
            {
                "rendered": rendered,
                "span": F.when(F.col("role") == template.answering_role, span),
            }
        )
        .groupBy("conv_id", "part")
        .agg(
            F.count("*").alias("n_turns"),
            F.max("n_copies").alias("n_copies"),
            F.array_join(sorted_turns["rendered"], "").alias("text"),
            F.array_sort(F.collect_list("span")).alias("answer_spans"),
        )
    )
