"""Tests for chat formatting, using pairwise comparison as the reference. All turns are synthetic."""

import random

import duckdb
import pyarrow as pa
import pytest

from availcast.llm.chats import ChatTemplate, format_chats
from availcast.llm.chats_sql import CHAT_TRANSCRIPTS
from availcast.llm.queries import chat_transcripts, read_table
from tests.support import assert_same_rows, collect_by_key, collect_rows

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
PLAIN_TEMPLATE = ChatTemplate("", ":", ";", answering_role="a", missing_role="?")


def make_turns_df(spark, rows):
    records = [dict(zip(TURNS_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, TURNS_SCHEMA))


def test_drops_duplicate_and_prefix_snapshots(spark):
    greeting, answer = ("u", "hi"), ("a", "yo")
    logs = {
        1: [greeting],
        2: [greeting, answer],
        3: [greeting, answer, ("u", "é")],
        4: [greeting, answer, ("u", "é")],
        5: [greeting, ("a", "yo!")],
        6: [answer, greeting],
        7: [(None, None)],
        None: [("u", "lost")],
    }
    rows = [
        (key, i * (key or 1), *turn) for key in logs for i, turn in enumerate(logs[key])
    ]
    turns_df = make_turns_df(spark, rows * 2).selectExpr(
        "*", "1 AS position", "2 AS part"
    )
    chats_df = format_chats(turns_df, PLAIN_TEMPLATE)
    assert collect_by_key(chats_df, "conv_id", "text", "n_copies", "answer_spans") == {
        3: ("u:hi;a:yo;u:é;", 2, [{"start": 7, "end": 9}]),
        5: ("u:hi;a:yo!;", 1, [{"start": 7, "end": 10}]),
        6: ("a:yo;u:hi;", 1, [{"start": 2, "end": 4}]),
        7: ("?:;", 1, []),
    }


@pytest.mark.usefixtures("as_on_a_cluster")
def test_malformed_and_long_conversations_match_reference_sql(
    spark, sample_dir, tmp_path
):
    choice = random.Random(0).choice
    roles = ["user", "assistant", None]
    texts = ["a", "🙂", "", None]
    rows = [
        (conv_id, choice([0, 1, 2, 3, None]), choice(roles), choice(texts))
        for conv_id in range(-300, 0)
        for _ in range(choice([1, 2, 3, 4]))
    ]
    rows += [(-n, i, "assistant", f"turn {i}") for n in (2500, 2499) for i in range(n)]
    rows += [(-400, 0, "user", "long " * 200_000)]
    turns_df = make_turns_df(spark, rows).union(
        read_table(spark, sample_dir, "conversations")
    )
    turns_df.write.parquet(f"{tmp_path}/conversations.parquet")
    with duckdb.connect() as connection:
        connection.register("conversations", turns_df.toArrow())
        expected = connection.sql(CHAT_TRANSCRIPTS).to_arrow_table().to_pylist()
    actual = collect_rows(chat_transcripts(spark, str(tmp_path)))
    assert_same_rows(actual, expected)
    assert sorted(row["n_turns"] for row in actual if row["conv_id"] < -400) == [
        452,
        1024,
        1024,
    ]


def test_empty_input_returns_no_chats(spark):
    assert format_chats(make_turns_df(spark, [])).collect() == []
