"""Tests for schema validation, CSV I/O, table storage and SQL scripts."""

import itertools
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from availcast.operators.deals import select_deals
from availcast.sources.datasets import (
    Dataset,
    csv_scan,
    write_csv,
    table_scan,
    write_parquet,
)
from availcast.sources.inputs import DEALS, LOG
from availcast.sources.retention import obsolete_folders
from availcast.sources.schemas import (
    DOUBLE,
    LONG,
    TEXT,
    SchemaError,
    columns,
    records_table,
)
from availcast.sources.sql_scripts import (
    split_statements,
    run_sql_query,
    run_sql_script,
)
from availcast.sources.versioned import VersionedTable
from tests.support import (
    assert_same_rows,
    deal,
    make_input_df,
    collect_by_key,
    make_log_row,
    collect_rows,
    get_week_start,
)

KEY_TEXT_COLUMNS = columns(key=LONG, text=TEXT)


def test_read_error_names_missing_table_or_invalid_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="inventory_log"):
        LOG.read(spark, str(tmp_path))
    invalid_df = (
        make_input_df(spark, LOG, [make_log_row()])
        .drop("cpm_inr")
        .withColumn("log_id", F.lit("one"))
    )
    invalid_df.write.parquet(LOG.path(str(tmp_path)))
    with pytest.raises(
        SchemaError, match="log_id is string, not bigint; .*cpm_inr is missing"
    ):
        LOG.read(spark, str(tmp_path))


def test_schema_is_revalidated_after_input_overwrite(spark, tmp_path):
    log_df = make_input_df(spark, LOG, [make_log_row()])
    log_df.withColumn("extra", F.lit(1)).write.parquet(LOG.path(str(tmp_path)))
    assert LOG.read(spark, str(tmp_path)).columns == LOG.schema.names
    log_df.drop("ctr_simulated").write.mode("overwrite").parquet(
        LOG.path(str(tmp_path))
    )
    with pytest.raises(SchemaError):
        LOG.read(spark, str(tmp_path))


def test_accepts_deals_and_ids_as_python_lists(spark):
    deals_df = records_table(
        spark, [{"rfp_id": "A", "committed_impressions": 9}], DEALS.schema
    )
    actual = collect_by_key(
        select_deals(deals_df, ["A", "a", "A"]),
        "rfp_id",
        "is_booked",
        "weekly_impressions",
    )
    assert actual == {"A": (True, 1.5), "a": (False, None)}
    with pytest.raises(SchemaError, match="volume"):
        records_table(spark, [{"rfp_id": "A", "volume": 9}], DEALS.schema)
    with pytest.raises(TypeError):
        records_table(spark, [{"committed_impressions": "many"}], DEALS.schema)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    special_chars = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "N",
        "₹",
    ]
    texts = [None, "null", "NaN", "x" * 50_000]
    texts += [
        "".join(chars)
        for length in range(4)
        for chars in itertools.product(special_chars, repeat=length)
    ]
    boundary_values = {
        "start_date": date(1582, 10, 10),
        "end_date": date(9999, 12, 31),
        "committed_impressions": 2**63 - 1,
        "agreed_cpm_inr": Decimal("9999999999999999.99"),
        "booked_at": datetime(1901, 1, 1, 0, 0, 0, 1, UTC),
    }
    rows = [deal(text, advertiser=text, deal_type=text) for text in texts] + [
        deal(**boundary_values)
    ]
    deals_df = make_input_df(spark, DEALS, rows)
    write_csv(deals_df, str(tmp_path / "deals"))
    actual_df = csv_scan(spark, str(tmp_path / "deals"), DEALS.schema)
    assert_same_rows(collect_rows(actual_df), collect_rows(deals_df))


def test_csv_round_trip_preserves_double_precision(spark, tmp_path):
    values = {0: 1 / 3, 1: 1e-300, 2: -123456789.00000001, 3: None}
    dataset = Dataset("numbers", columns(key=LONG, value=DOUBLE))
    stored_df = dataset.store(
        records_table(spark, values.items(), dataset.schema), str(tmp_path)
    )
    assert collect_by_key(stored_df, "key", "value") == values


# Synthetic examples of malformed CSV files.
@pytest.mark.parametrize(
    "text", ["text,key\n1,2\n", "key,text\none,a\n", "key,text\n1,a,b\n"]
)
def test_csv_read_fails_on_malformed_header_or_record(spark, tmp_path, text):
    (tmp_path / "pairs.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_scan(spark, str(tmp_path), KEY_TEXT_COLUMNS).collect()


@pytest.mark.parametrize("kind", ["csv", "parquet"])
def test_dataset_write_supersedes_previous_version(spark, tmp_path, kind):
    (tmp_path / "notes.txt").write_text("not a dataset")
    dataset = Dataset("stage/pairs", KEY_TEXT_COLUMNS, kind)
    for rows in ([(1, "a"), (2, "b")], [(3, "c")], []):
        stored_df = dataset.store(
            records_table(spark, rows, KEY_TEXT_COLUMNS), str(tmp_path)
        )
        assert collect_by_key(stored_df, "key", "text") == dict(rows)
    obsolete_paths = [f"{tmp_path}/stage/pairs/v00000{version}" for version in (1, 2)]
    assert list(obsolete_folders(spark, str(tmp_path))) == obsolete_paths


def test_failed_dataset_write_is_not_visible_to_readers(spark, tmp_path):
    dataset = Dataset("pairs", KEY_TEXT_COLUMNS)
    pairs_df = records_table(spark, [(1, "a")], KEY_TEXT_COLUMNS)

    def simulate_write_failure():
        with pytest.raises(Exception, match="disk on fire"):
            dataset.write(
                pairs_df.filter(F.raise_error("disk on fire").isNull()), str(tmp_path)
            )

    simulate_write_failure()
    with pytest.raises(FileNotFoundError, match="unfinished"):
        dataset.read(spark, str(tmp_path))
    dataset.write(pairs_df, str(tmp_path))
    simulate_write_failure()
    assert collect_by_key(dataset.read(spark, str(tmp_path)), "key", "text") == {1: "a"}


def test_partitioned_table_preserves_and_validates_schema(spark, tmp_path):
    log_df = make_input_df(
        spark, LOG, [make_log_row(1), make_log_row(2, week_start=get_week_start(1))]
    )
    path = str(tmp_path / "log")
    write_parquet(log_df, path, ["week_start"])
    assert_same_rows(
        collect_rows(table_scan(spark, path, LOG.schema)), collect_rows(log_df)
    )
    write_parquet(log_df.drop("cpm_inr"), f"{path}_unpriced", ["week_start"])
    with pytest.raises(SchemaError, match="cpm_inr"):
        table_scan(spark, f"{path}_unpriced", LOG.schema)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_parquet(log_df, path)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: VersionedTable(
        spark, str(tmp_path), KEY_TEXT_COLUMNS, F.col("key") % 2
    )


def test_upsert_rewrites_only_affected_partitions(spark, open_table):
    table = open_table()
    table.replace(
        records_table(spark, [(1, "a"), (2, "b"), (3, "c")], KEY_TEXT_COLUMNS)
    )
    even_partition_files = table.read({"0"}).inputFiles()
    changes_df = records_table(spark, [(1, "A"), (3, None), (5, "e")], KEY_TEXT_COLUMNS)
    table.upsert(changes_df, ["key"], keep=F.col("text").isNotNull())
    assert collect_by_key(open_table().read(), "key", "text") == {
        1: "A",
        2: "b",
        5: "e",
    }
    assert table.read({"0"}).inputFiles() == even_partition_files
    (obsolete_path,) = map(Path, obsolete_folders(spark, table.path))
    assert obsolete_path.name == "part=1" and obsolete_path.parent.name.startswith("1-")


def test_upsert_can_delete_all_rows_in_partition(spark, open_table):
    table = open_table()
    table.append(records_table(spark, [(1, "a"), (2, "b")], KEY_TEXT_COLUMNS))
    table.upsert(
        records_table(spark, [(1, "a")], KEY_TEXT_COLUMNS), ["key"], keep=F.lit(False)
    )
    assert collect_by_key(table.read(), "key", "text") == {2: "b"}


def test_failed_write_preserves_committed_rows_and_progress(spark, open_table):
    pairs_df = records_table(spark, [(1, "a")], KEY_TEXT_COLUMNS)
    open_table().append(pairs_df, {"batch": 0})
    with pytest.raises(Exception, match="disk on fire"):
        open_table().replace(
            pairs_df.filter(F.raise_error("disk on fire").isNull()), {"batch": 1}
        )
    assert collect_by_key(open_table().read(), "key", "text") == {1: "a"}
    assert open_table().progress("batch") == 0


def test_repeated_appends_trigger_partition_compaction(spark, tmp_path):
    table = VersionedTable(
        spark,
        str(tmp_path),
        KEY_TEXT_COLUMNS,
        F.col("key") % 2,
        lambda df: df.distinct(),
    )
    table.append(records_table(spark, [(2, "b")], KEY_TEXT_COLUMNS))
    even_partition_files = table.read({"0"}).inputFiles()
    for _ in range(9):
        table.append(spark.sql("SELECT 1L AS key, 'a' AS text"))
    assert len(table.read({"1"}).inputFiles()) == table.read({"1"}).count() == 2
    assert table.read({"0"}).inputFiles() == even_partition_files


def test_stale_writer_fails_on_commit_conflict(spark, open_table):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.append(records_table(spark, [(1, "a")], KEY_TEXT_COLUMNS))
    with pytest.raises(FileExistsError):
        second_writer.append(records_table(spark, [(2, "b")], KEY_TEXT_COLUMNS))
    assert collect_by_key(open_table().read(), "key", "text") == {1: "a"}


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    script = """
        -- it's; a comment
        /* another; "one" */ SELECT 'a;\\'b', 'c'';' AS `d;`;;
        -- name: second
        SELECT "₹;" -- trailing; remark
        ; -- nothing but a comment
    """
    assert split_statements(script) == {
        "statement_1": "SELECT 'a;\\'b', 'c'';' AS `d;`",
        "second": 'SELECT "₹;" -- trailing; remark',
    }
    with pytest.raises(ValueError, match="twin"):
        split_statements("-- name: twin\nSELECT 1; -- name: twin\nSELECT 2")


def test_sql_resolves_input_tables_and_preserves_existing_temp_views(spark):
    spark.range(7).createTempView("pairs")
    pairs_df = records_table(spark, [(1, "a"), (2, "b")], KEY_TEXT_COLUMNS)
    script = "CREATE TEMP VIEW odd AS FROM pairs |> WHERE key = 1; SELECT text FROM odd"
    (result_df,) = run_sql_script(spark, script, pairs=pairs_df).values()
    assert collect_rows(result_df) == [{"text": "a"}]
    assert collect_rows(
        run_sql_query(spark, "SELECT sum(key) AS n FROM pairs", pairs=pairs_df)
    ) == [{"n": 3}]
    assert spark.table("pairs").count() == 7
    assert spark.catalog.dropTempView("pairs") and spark.catalog.dropTempView("odd")
