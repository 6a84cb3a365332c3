"""Incremental jobs produce the same results regardless of input order, failures and reruns."""

import itertools
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from availcast.jobs import merges
from availcast.jobs.deal_history import read_deals_as_of, deal_version_history
from availcast.jobs.ingest import log_csv_ingest
from availcast.sources.arrivals import read_incremental_batch
from availcast.sources.filesystem import Journal
from availcast.sources.inputs import EXPORT_LINES, LOG
from availcast.sources.retention import obsolete_folders
from availcast.sources.versioned import VersionedTable
from availcast.streaming.pacing import stream_deal_pacing
from availcast.streaming.runner import Pace
from availcast.streaming.traffic import stream_ivt_alerts, stream_log_ingest
from tests.awkward import make_edge_case_tables
from tests.restated import QUERIES, REFERENCE_SQL
from tests.support import (
    assert_same_rows,
    deal,
    make_deal_change,
    make_delivery,
    make_timestamp,
    collect_by_key,
    make_log_row,
    make_request,
    make_restatement,
    collect_rows,
    run_sql,
    write_inputs,
)

# Maps each job to the input tables it reads incrementally.
FEEDS = {
    "log_restatement_upsert": ["log_restatements", "inventory_log"],
    "weekly_history_refresh": ["inventory_log"],
    "rfp_change_merge": ["rfp_changes", "rfp_commitments"],
    "deal_version_history": ["rfp_changes", "rfp_commitments"],
    "deal_invoices": ["deal_deliveries", "inventory_log"],
    "stream_log_ingest": ["inventory_log"],
    "stream_weekly_sell_through": ["inventory_log"],
    "stream_forecast_update": ["inventory_log"],
    "stream_overbooking_monitor": ["inventory_log"],
    "stream_ivt_alerts": ["ad_requests"],
    "stream_deal_book": ["rfp_changes"],
    "stream_deal_pacing": ["deal_deliveries", "inventory_log"],
}


def crash_at_first_commit(monkeypatch, job, committed):
    """Run a job and fail it just after its first commit if `committed`, otherwise just before."""
    original_add = Journal.add
    call_counter = itertools.count()

    def failing_add(journal, entry):
        if next(call_counter) == 0 and committed:
            original_add(journal, entry)
        raise InterruptedError("power cut")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(Journal, "add", failing_add)
        job()


@pytest.mark.parametrize("name", FEEDS)
def test_results_are_unaffected_by_input_order_crashes_and_reruns(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    tables = make_edge_case_tables()
    feeds = {table: tables.pop(table) for table in FEEDS[name]}
    for feed in feeds.values():
        random.Random(1).shuffle(feed)
    input_dir = write_inputs(tmp_path / "in", **tables)

    def run():
        return collect_rows(QUERIES[name](spark, input_dir, str(tmp_path / "out")))

    for batch in range(3):
        write_inputs(
            input_dir, **{table: feed[batch::3] for table, feed in feeds.items()}
        )
        if batch:
            crash_at_first_commit(monkeypatch, run, committed=batch == 1)
        result = run()
    expected = run_sql(REFERENCE_SQL[name], awkward_dir)
    assert_same_rows(result, expected)
    assert_same_rows(run(), expected)


def test_csv_ingest_handles_out_of_order_and_overlapping_batches(
    spark, sample_dir, tmp_path, monkeypatch
):
    def run():
        return collect_rows(log_csv_ingest(spark, str(tmp_path), str(tmp_path / "out")))

    lines = collect_rows(EXPORT_LINES.read(spark, sample_dir))
    random.Random(1).shuffle(lines)
    for batch in range(3):
        write_inputs(tmp_path, log_export_lines=lines[batch::3] + lines[:20])
        crash_at_first_commit(monkeypatch, run, committed=batch == 1)
        result = run()
    assert_same_rows(result, collect_rows(log_csv_ingest(spark, sample_dir)))


@pytest.fixture(scope="module")
def partitioned_dir(spark, awkward_dir, tmp_path_factory):
    tables = make_edge_case_tables()
    del tables["inventory_log"]
    input_dir = write_inputs(tmp_path_factory.mktemp("partitioned"), **tables)
    LOG.read(spark, awkward_dir).write.partitionBy("week_start").parquet(
        LOG.path(input_dir)
    )
    return input_dir


@pytest.mark.parametrize(
    "name", [name for name in FEEDS if "inventory_log" in FEEDS[name]]
)
def test_jobs_support_log_partitioned_by_week(
    spark, awkward_dir, partitioned_dir, name
):
    actual = collect_rows(QUERIES[name](spark, partitioned_dir))
    assert_same_rows(actual, run_sql(REFERENCE_SQL[name], awkward_dir))


def test_history_refresh_picks_up_overwritten_log_file(spark, awkward_dir, tmp_path):
    log = LOG.read(spark, awkward_dir).toArrow()
    name = "weekly_history_refresh"
    for rows in (log[:300], log):
        pq.write_table(rows, LOG.path(str(tmp_path)))
        history_df = QUERIES[name](spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(
        collect_rows(history_df), run_sql(REFERENCE_SQL[name], awkward_dir)
    )


@pytest.mark.parametrize(
    ("name", "row"),
    [
        ("log_restatement_upsert", make_restatement(999, log_id=5)),
        (
            "stream_deal_book",
            make_deal_change(999, "É100", changed_at=make_timestamp(9)),
        ),
        (
            "deal_version_history",
            make_deal_change(999, "É100", changed_at=make_timestamp(9)),
        ),
        ("stream_log_ingest", make_log_row(9999)),
        ("stream_ivt_alerts", make_request(9999, visitor_id=77)),
        ("stream_deal_pacing", make_delivery(9999, rfp_id="É100")),
    ],
)
def test_small_incremental_batch_avoids_rewrites_and_leaves_no_state(
    spark, tmp_path, name, row
):
    input_dir = write_inputs(tmp_path / "in", **make_edge_case_tables())
    output_dir = tmp_path / "out"
    QUERIES[name](spark, input_dir, str(output_dir))
    existing_files = set(output_dir.glob("**/data/**/*.parquet"))
    write_inputs(input_dir, **{FEEDS[name][0]: [row]})
    result_df = QUERIES[name](spark, input_dir, str(output_dir))
    assert_same_rows(collect_rows(result_df), run_sql(REFERENCE_SQL[name], input_dir))
    new_files = set(output_dir.glob("**/data/**/*.parquet")) - existing_files
    assert 0 < sum(pq.read_metadata(file).num_rows for file in new_files) <= 20
    assert not list(obsolete_folders(spark, str(output_dir))) and not list(
        output_dir.glob("**/state")
    )


def test_log_ingest_handles_empty_all_invalid_and_edge_case_batches(spark, tmp_path):
    def ingest_and_count(*batch):
        input_dir = write_inputs(tmp_path / "in", inventory_log=list(batch))
        stored_df = stream_log_ingest(spark, input_dir, str(tmp_path / "out"))
        return Counter(
            (row.log_id, row.is_ivt_flag, row.destination)
            for row in stored_df.collect()
        )

    ivt_row = make_log_row(1, ctr_simulated=0.9)
    null_row = dict.fromkeys(make_log_row())
    assert ingest_and_count() == {}
    assert ingest_and_count(ivt_row, ivt_row) == {(1, 1, "invalid"): 1}
    conflicting_rows = [
        make_log_row(2),
        make_log_row(2, user_segment=None),
        make_log_row(2, revenue_inr=0),
    ]
    assert ingest_and_count(ivt_row, null_row, null_row, *conflicting_rows) == {
        (1, 1, "invalid"): 1,
        (None, 0, "valid"): 1,
        (2, 0, "valid"): 2,
        (2, 1, "invalid"): 1,
    }


def test_files_are_read_exactly_once_across_listing_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("availcast.sources.arrivals._MAX_LISTINGS", 2)
    for log_id, obsolete_count in enumerate([0, 0, 2, 2]):
        input_dir = write_inputs(tmp_path / "in", inventory_log=[make_log_row(log_id)])
        table = VersionedTable(spark, str(tmp_path / "out"), LOG.schema, "week_start")
        batch = read_incremental_batch(LOG, input_dir, table)
        assert [row.log_id for row in batch.rows.collect()] == [log_id]
        table.append(batch.rows, batch.progress)
        assert len(list(obsolete_folders(spark, table.path))) == obsolete_count
    assert read_incremental_batch(LOG, input_dir, table) is None


def test_late_original_does_not_overwrite_restatement_after_compaction(spark, tmp_path):
    def run(compact):
        merged_df = merges.log_restatement_upsert(
            spark, str(tmp_path), str(tmp_path), compact
        )
        return collect_by_key(merged_df, "log_id", "impressions_available", "origin")

    restatements = [
        make_restatement(1, 3, impressions_available=7),
        make_restatement(2, 4, is_void=True),
    ]
    write_inputs(
        tmp_path, inventory_log=[make_log_row(1)], log_restatements=restatements
    )
    assert run(compact=True) == {1: (1000, "logged"), 3: (7, "added")}
    write_inputs(
        tmp_path, inventory_log=[make_log_row(log_id) for log_id in (1, 2, 3, 4)]
    )
    expected = {1: (1000, "logged"), 2: (1000, "logged"), 3: (7, "restated")}
    assert run(compact=False) == run(compact=True) == expected
    assert merges.restated_log(spark, str(tmp_path)).revisions.read().isEmpty()


def test_delivery_is_pending_until_matching_log_row_arrives(spark, tmp_path):
    def run():
        return tuple(
            stream_deal_pacing(spark, str(tmp_path), str(tmp_path / "out")).first()
        )[1:]

    counts = [99, 1, 7, 500]
    deliveries = [
        make_delivery(i, log_id=i, impressions_delivered=count)
        for i, count in enumerate(counts)
    ]
    write_inputs(
        tmp_path, deal_deliveries=deliveries, inventory_log=[], rfp_commitments=[deal()]
    )
    assert run() == (0, 0, 607, None, "unknown")
    write_inputs(
        tmp_path, inventory_log=[make_log_row(0), make_log_row(2, ctr_simulated=0.9)]
    )
    assert run() == (99, 7, 501, 100, "behind")
    write_inputs(
        tmp_path,
        inventory_log=[make_log_row(0), make_log_row(1)],
        deal_deliveries=deliveries,
    )
    assert run() == (100, 7, 500, 100, "on_track")
    write_inputs(tmp_path, inventory_log=[make_log_row(3)])
    assert run() == (600, 7, 0, 100, "complete")


def test_late_change_is_inserted_into_history_in_event_time_order(spark, tmp_path):
    def get_volume_as_of(hour):
        deals_df = read_deals_as_of(spark, str(tmp_path), make_timestamp(hour))
        return collect_by_key(deals_df, "version_no", "committed_impressions")

    cancellation, rebooking, late_change = (
        make_deal_change(i, changed_at=make_timestamp(hour), committed_impressions=hour)
        for i, hour in enumerate([4, 6, 2])
    )
    changes = [cancellation | {"is_cancel": True}, rebooking]
    data_dir = write_inputs(tmp_path, rfp_commitments=[deal()], rfp_changes=changes)
    deal_version_history(spark, data_dir, data_dir)
    write_inputs(data_dir, rfp_changes=[late_change, rebooking])
    files = [
        sorted(deal_version_history(spark, data_dir, data_dir).inputFiles())
        for _ in range(2)
    ]
    assert files[0] == files[1]
    assert [get_volume_as_of(hour) for hour in (-1, 0, 2, 4, 6)] == [
        {},
        {1: 600},
        {2: 2},
        {},
        {3: 6},
    ]


def test_backdated_cancellation_clears_deal_history_across_compactions(
    spark, tmp_path, monkeypatch
):
    def apply_changes(*changes):
        write_inputs(data_dir, rfp_changes=list(changes))
        return collect_by_key(
            deal_version_history(spark, data_dir, data_dir),
            "rfp_id",
            "committed_impressions",
        )

    monkeypatch.setattr("availcast.sources.versioned._MERGE_FAN_IN", 2)
    data_dir = write_inputs(
        tmp_path, rfp_commitments=[deal(rfp_id="A"), deal(rfp_id="B")]
    )
    cancellation = make_deal_change(
        1, "A", changed_at=make_timestamp(-1), is_cancel=True
    )
    rebooking = make_deal_change(
        2, "A", changed_at=make_timestamp(5), committed_impressions=5
    )
    assert apply_changes() == {"A": 600, "B": 600}
    assert apply_changes(cancellation) == {"B": 600}
    assert apply_changes(rebooking) == {"A": 5, "B": 600}


def test_late_requests_can_retract_alert(spark, tmp_path):
    def run():
        trigger = Pace(files_per_batch=1)
        return stream_ivt_alerts(spark, str(tmp_path), str(tmp_path / "out"), trigger)

    write_inputs(
        tmp_path, ad_requests=[make_request(i, is_clicked=True) for i in range(7)]
    )
    write_inputs(tmp_path, ad_requests=[make_request(i) for i in range(7, 10)])
    assert collect_by_key(
        run(), "visitor_id", "impressions", "clicked", "high_ctr"
    ) == {1: (10, 7, True)}
    write_inputs(tmp_path, ad_requests=[make_request(i) for i in range(7, 20)])
    assert run().collect() == []
