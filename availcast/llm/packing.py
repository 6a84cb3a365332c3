"""Bin packing of documents into training sequences to minimise padding.

Uses the minimum bin slack heuristic (Gupta and Ho, 1999). Packing depends only on piece lengths,
so it is planned from the length histogram, which has at most ``capacity`` rows regardless of corpus
size. Executors then assign each piece to a slot by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from availcast.llm.chunk_cache import TOKEN_ID_DTYPE
from availcast.llm.tasks import make_text_udf, clean_text
from availcast.llm.tokenization import Tokenizer
from availcast.llm.words import as_bytes
from availcast.operators.skew import running_totals
from availcast.session import materialize_as_table

SEQUENCE_TOKENS = 2048

_PIECES_SCHEMA = pa.struct({"pieces": pa.list_(pa.binary())})
_SLOT_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in (
        "length",
        "first_rank",
        "last_rank",
        "copies",
        "first_sequence",
        "first_offset",
    )
)


def split_into_pieces(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = SEQUENCE_TOKENS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise each full text and split it into pieces of ``capacity`` tokens plus a remainder.

    Returns the key, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``token_ids``. A null or empty text yields only the tokenizer's end token, or no rows if
    there is none. Every row is treated as a document, even with a null or duplicate key. Other
    columns are dropped.
    """
    step = capacity * TOKEN_ID_DTYPE.itemsize

    def encode_and_split(texts: pa.StringArray) -> list:
        encoded = as_bytes(tokenizer.encode(texts))
        return [
            [[ids[i : i + step] for i in range(0, len(ids), step)] for ids in encoded]
        ]

    pieces = make_text_udf(encode_and_split, _PIECES_SCHEMA)(clean_text(text))
    return (
        docs.select(F.col(key).alias("key"), pieces.alias("cuts"))
        .select("key", F.posexplode("cuts.pieces").alias("piece", "token_ids"))
        .select(
            F.col("key").alias(key),
            "piece",
            (F.col("piece").cast("long") * capacity).alias("start"),
            (F.length("token_ids") / TOKEN_ID_DTYPE.itemsize)
            .cast("long")
            .alias("length"),
            "token_ids",
        )
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    order: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, starting at 0 with no gaps.

    Pieces of equal ``length`` are assigned by ``order``, and duplicate rows each get their own
    slot. Ranking runs in evenly sized slices, however skewed the lengths are. A piece whose length
    is null or outside 1 to ``capacity`` gets nulls in both columns. Empty input gives empty output.
    Existing ``sequence_id`` and ``offset`` columns are replaced; other columns pass through
    unchanged, including nulls.
    """
    passthrough = F.struct("*").alias("carried")
    materialized = materialize_as_table(pieces.drop("sequence_id", "offset"))
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    rows = materialized.select(
        length.alias("length"), F.struct(*order).alias("turn"), passthrough
    )

    histogram = dict(
        rows.filter(F.col("length") > 0).groupBy("length").count().collect()
    )
    slots = pa.Table.from_pylist(
        list(_generate_slots(plan_sequences(histogram, capacity))), _SLOT_SCHEMA
    )
    slots = pieces.sparkSession.createDataFrame(slots)
    ranked = running_totals(rows, ["length"], ["turn"], rank=F.lit(1))
    join_condition = [
        ranked.length == slots.length,
        F.col("rank").between(slots.first_rank, slots.last_rank),
    ]
    slot_index = F.col("rank") - F.col("first_rank")
    sequence_index = F.call_function("div", slot_index, slots.copies)
    return ranked.join(F.broadcast(slots), join_condition, "left").select(
        "carried.*",
        (F.col("first_sequence") + sequence_index).alias("sequence_id"),
        (F.col("first_offset") + slot_index % slots.copies * slots.length).alias(
            "offset"
        ),
    )


def assemble_sequences(packed_pieces: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its ``token_ids`` and ``members`` for the attention mask."""
    member = F.struct("offset", "length", key, "piece")
    parts = F.array_sort(F.collect_list(F.struct(member.alias("member"), "token_ids")))
    return (
        packed_pieces.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            F.aggregate(
                "parts.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("token_ids"),
            F.col("parts.member").alias("members"),
        )
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts by length) and the number of sequences using it.

    A pattern takes the longest remaining piece plus the subset that best fills the remaining space
    (Fleszar and Hindi, 2002). Removing pieces cannot enable a better fit, so the pattern is reused
    while enough pieces remain. That at least halves the count of some length and leaves it below
    ``capacity``, so there are O(capacity log capacity) patterns.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        pattern = solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        repeats = min(remaining[length] // copies for length, copies in pattern.items())
        for length, copies in pattern.items():
            remaining[length] -= copies * repeats
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the pieces with the largest sum within ``capacity``, preferring lengths listed first.

    Uses a bitset in which bit ``n`` is set if a sum of ``n`` is reachable. Pieces of each length
    are added in bundles of 1, 2, 4 and so on (binary splitting), which can form any count.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in available.items():
        remaining = min(count, capacity // length)
        bundle_size = 1
        while remaining:
            bundle_size = min(bundle_size, remaining)
            history.append((reachable, length, bundle_size))
            reachable |= (reachable << length * bundle_size) & capacity_mask
            remaining = remaining - bundle_size
            bundle_size = 2 * bundle_size
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for prev_reachable, length, bundle_size in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += bundle_size
            total -= length * bundle_size
    return selected


def _generate_slots(plan: Iterator[tuple[Counter, int]]) -> Iterator[dict[str, int]]:
    """Yield the rank range, first sequence id and first offset for each length in each pattern."""
    n_assigned, sequence_id = Counter(), 0
    for pattern, repeats in plan:
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            rank_range = n_assigned[length] + 1, n_assigned[length] + copies * repeats
            yield dict(
                zip(
                    _SLOT_SCHEMA.names,
                    (length, *rank_range, copies, sequence_id, offset),
                )
            )
            n_assigned[length] += copies * repeats
            offset += copies * length
        sequence_id += repeats
