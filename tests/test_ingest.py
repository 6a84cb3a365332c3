"""Tests for CSV export ingestion and for aggregating ad requests into the inventory log."""

import csv
import re
from datetime import date
from decimal import Decimal

import pytest

from availcast.jobs.ingest import (
    open_export_tables,
    log_csv_ingest,
    requests_to_inventory_log,
)
from availcast.sources.inputs import LOG_RECORD
from tests.support import (
    make_timestamp,
    collect_by_key,
    make_request,
    collect_rows,
    run_sql,
    get_week_start,
    write_inputs,
)

VALID_LINE = "7,2024-11-04,banner,tv,readers,10,5,1.50,300,0.5,0.01,9.5"
VALID_RECORD = dict(zip(LOG_RECORD, VALID_LINE.split(","), strict=True))


def make_csv_line(**overrides):
    return ",".join((VALID_RECORD | overrides).values())


def make_export_rows(lines, file_name="a.csv", first_id=0):
    return [
        {"line_id": first_id + i, "file_name": file_name, "line_text": line}
        for i, line in enumerate(lines)
    ]


# Synthetic malformed and edge-case lines, mapped to their expected status.
EXPECTED_STATUSES = {
    make_csv_line(): "ok",
    make_csv_line(
        log_id='"007"', device_type='""', cpm_inr="-1.2000", imp_velocity_per_hr=""
    ): "ok",
    make_csv_line(
        log_id=str(2**63 - 1), revenue_inr="9" * 16 + ".99", ad_unit=" "
    ): "ok",
    make_csv_line(user_segment='"' + 'a,""' * 20_000 + '"'): "ok",
    make_csv_line(cpm_inr="0" * 50 + "1.5" + "0" * 50): "ok",
    make_csv_line() + ",": "bad_shape",
    "timeout; retrying " * 3000: "bad_shape",
    " ": "bad_shape",
    make_csv_line(ad_unit='"open'): "bad_shape",
    make_csv_line(ad_unit='in"side'): "bad_shape",
    make_csv_line(ad_unit='"closed" '): "bad_shape",
    make_csv_line(log_id="", week_start="soon"): "missing_key",
    make_csv_line(ad_unit='""'): "missing_key",
    make_csv_line(week_start="2024-11-05", cpm_inr="n/a"): "bad_week",
    make_csv_line(week_start="2024-02-30"): "bad_week",
    make_csv_line(week_start="2024-11-4"): "bad_week",
    make_csv_line(week_start="04-11-2024"): "bad_week",
    make_csv_line(week_start="2024-11-04 "): "bad_week",
    make_csv_line(log_id=str(2**63)): "bad_number",
    make_csv_line(impressions_served="-1"): "bad_number",
    make_csv_line(impressions_served="1.0"): "bad_number",
    make_csv_line(impressions_available='"12,480"'): "bad_number",
    make_csv_line(impressions_available="१२"): "bad_number",
    make_csv_line(cpm_inr="1.005"): "bad_number",
    make_csv_line(cpm_inr="1" + "0" * 16): "bad_number",
    make_csv_line(cpm_inr="₹61.20"): "bad_number",
    make_csv_line(cpm_inr=" 1"): "bad_number",
    make_csv_line(ctr_simulated=".5"): "bad_number",
    make_csv_line(sell_through_rate="100000"): "bad_number",
    make_csv_line(imp_velocity_per_hr="NaN"): "bad_number",
    make_csv_line(imp_velocity_per_hr="1e3"): "bad_number",
    make_csv_line(imp_velocity_per_hr="9" * 400): "bad_number",
    make_csv_line(imp_velocity_per_hr="9.5\r"): "bad_number",
}


def test_invalid_lines_get_expected_rejection_reason(spark, tmp_path):
    lines = [*EXPECTED_STATUSES, "", ",".join(LOG_RECORD)]
    result_df = log_csv_ingest(
        spark, write_inputs(tmp_path, log_export_lines=make_export_rows(lines))
    )
    assert collect_by_key(result_df, "line_id", "status") == dict(
        enumerate(EXPECTED_STATUSES.values())
    )
    rejected_rows = [row for row in collect_rows(result_df) if row["status"] != "ok"]
    assert all(row[name] is None for row in rejected_rows for name in LOG_RECORD)


def parse_in_python(line):
    fields = [field or None for field in next(csv.reader([line], strict=True))]
    log_id, week_start, unit, device, segment, available, served, *amounts, velocity = (
        fields
    )
    counts = [log_id, available, served]
    assert (
        len(amounts) == 4
        and log_id
        and unit
        and date.fromisoformat(week_start).weekday() == 0
    )
    assert all(re.fullmatch("[0-9]+", count) for count in counts if count)
    assert all(
        re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", n) for n in [*amounts, velocity] if n
    )
    log_id, available, served = (count and int(count) for count in counts)
    numbers = [
        *(amount and Decimal(amount) for amount in amounts),
        velocity and float(velocity),
    ]
    return (
        log_id,
        date.fromisoformat(week_start),
        unit,
        device,
        segment,
        available,
        served,
        *numbers,
    )


def test_csv_ingest_matches_python_parser_on_sample_export(spark, sample_dir):
    expected = {}
    for row in run_sql("FROM log_export_lines", sample_dir):
        if row["line_text"] and not row["line_text"].startswith("log_id,"):
            try:
                expected[row["line_id"]] = parse_in_python(row["line_text"])
            except (AssertionError, TypeError, ValueError, csv.Error):
                expected[row["line_id"]] = (None,) * len(LOG_RECORD)
    assert (
        collect_by_key(log_csv_ingest(spark, sample_dir), "line_id", *LOG_RECORD)
        == expected
    )


def test_only_new_files_are_loaded(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    first_batch = make_export_rows([make_csv_line(), make_csv_line(), "cut off"])
    log_csv_ingest(
        spark, write_inputs(input_dir, log_export_lines=first_batch), output_dir
    )
    assert log_csv_ingest(spark, str(input_dir), output_dir).count() == 3
    second_batch = make_export_rows(
        [make_csv_line(user_segment='"a, ""b"""')], "b.csv", first_id=3
    )
    loaded_df = log_csv_ingest(
        spark, write_inputs(input_dir, log_export_lines=second_batch), output_dir
    )
    expected_segments = {0: "readers", 1: "readers", 2: None, 3: 'a, "b"'}
    assert collect_by_key(loaded_df, "line_id", "user_segment") == expected_segments
    _, quarantine = open_export_tables(spark, output_dir)
    assert collect_rows(quarantine.read()) == [
        {
            "file_name": "a.csv",
            "line_id": 2,
            "status": "bad_shape",
            "line_text": "cut off",
        }
    ]


@pytest.mark.parametrize(("in_one_hour", "flag"), [(400, 0), (401, 1)])
def test_velocity_uses_hourly_tumbling_windows(spark, tmp_path, in_one_hour, flag):
    requests = [
        make_request(i, requested_at=make_timestamp(i / 402))
        for i in range(in_one_hour)
    ]
    requests += [make_request(999, requested_at=make_timestamp(1)), *requests[:50]]
    log_df = requests_to_inventory_log(
        spark, write_inputs(tmp_path, ad_requests=requests)
    )
    assert collect_by_key(log_df, "imp_velocity_per_hr", "is_ivt_flag") == {
        in_one_hour: flag
    }


@pytest.mark.usefixtures("as_on_a_cluster")
def test_velocity_is_exact_for_near_uniform_hourly_traffic(spark, tmp_path):
    hours_by_unit = {"banner": [*range(336)] * 5 + [167]}
    hours_by_unit |= {f"unit{i}": [0, 168] * 2 for i in range(600)}
    unit_hour_pairs = (
        (unit, hour) for unit, hours in hours_by_unit.items() for hour in hours
    )
    requests = [
        make_request(i, ad_unit=unit, requested_at=make_timestamp(hour))
        for i, (unit, hour) in enumerate(unit_hour_pairs)
    ]
    log_df = requests_to_inventory_log(
        spark, write_inputs(tmp_path, ad_requests=requests)
    )
    banner_df = log_df.filter("ad_unit = 'banner'")
    assert collect_by_key(banner_df, "week_start", "imp_velocity_per_hr") == {
        get_week_start(0): 6,
        get_week_start(1): 5,
    }
    assert {
        row.imp_velocity_per_hr for row in log_df.exceptAll(banner_df).collect()
    } == {2}


def test_aggregates_unsold_undated_and_conflicting_requests(spark, tmp_path):
    requests = [
        make_request(1, user_segment="unsold", is_served=False, is_clicked=True),
        make_request(2, user_segment="unsold", is_served=None),
        *(
            make_request(request_id, user_segment="undated", requested_at=None)
            for request_id in (3, 4, 4, None)
        ),
        make_request(5, user_segment="undated", requested_at=None, is_served=False),
        make_request(6, user_segment=None, is_clicked=True),
        make_request(6, user_segment=None, is_clicked=None, cpm_inr=None),
    ]
    metric_cols = "impressions_available impressions_served revenue_inr cpm_inr ctr_simulated".split()
    log_df = requests_to_inventory_log(
        spark, write_inputs(tmp_path / "in", ad_requests=requests)
    )
    assert collect_by_key(
        log_df, "user_segment", "week_start", *metric_cols, "imp_velocity_per_hr"
    ) == {
        "unsold": (get_week_start(0), 2, 0, 0, None, None, 0),
        "undated": (None, 4, 3, 0.3, 100, 0, 3),
        None: (get_week_start(0), 2, 2, 0.1, 100, 0.5, 2),
    }
    empty_input_dir = write_inputs(tmp_path / "empty", ad_requests=[])
    assert requests_to_inventory_log(spark, empty_input_dir).isEmpty()


def test_new_requests_overwrite_only_affected_weeks(spark, tmp_path):
    def load(dir_name, weeks):
        requests = [
            make_request(i, requested_at=make_timestamp(168 * week))
            for i, week in enumerate(weeks)
        ]
        input_dir = write_inputs(tmp_path / dir_name, ad_requests=requests)
        stored_df = requests_to_inventory_log(spark, input_dir, str(tmp_path / "out"))
        return collect_by_key(stored_df, "week_start", "impressions_available")

    assert load("first", [0, 1, 1, 1]) == {get_week_start(0): 1, get_week_start(1): 3}
    assert load("second", [1, 1, 2]) == {
        get_week_start(0): 1,
        get_week_start(1): 2,
        get_week_start(2): 1,
    }
