"""Helpers for building small test inputs and comparing results."""

import math
import uuid
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType

from availcast.sources import inputs

TABLES = {
    table.name: table
    for table in vars(inputs).values()
    if isinstance(table, inputs.InputTable)
}


def get_week_start(week_offset):
    """Return the Monday ``week_offset`` weeks after 2024-10-14."""
    return date(2024, 10, 14) + timedelta(weeks=week_offset)


def make_timestamp(hours):
    """Return the timestamp ``hours`` hours after 2024-10-14 00:00 UTC."""
    return datetime(2024, 10, 14, tzinfo=UTC) + timedelta(hours=hours)


def make_log_row(log_id=1, **changes):
    """Build a valid inventory log row."""
    return {
        "log_id": log_id,
        "week_start": get_week_start(0),
        "ad_unit": "banner",
        "device_type": "mobile",
        "user_segment": "readers",
        "impressions_available": 1000,
        "impressions_served": 800,
        "revenue_inr": 80,
        "cpm_inr": 100,
        "sell_through_rate": 0.8,
        "ctr_simulated": 0.01,
        "imp_velocity_per_hr": 50.0,
        "logged_at": make_timestamp(0),
    } | changes


def make_weekly_log_rows(supply, first_week=0, first_id=0, **changes):
    """Build a valid log row for each week's supply; ``None`` skips a week."""
    return [
        make_log_row(
            first_id + i,
            week_start=get_week_start(first_week + i),
            impressions_available=value,
        )
        | changes
        for i, value in enumerate(supply)
        if value is not None
    ]


def deal(rfp_id="D1", **changes):
    """Build a deal targeting the ``make_log_row`` audience, active for six weeks from week 0."""
    return {
        "rfp_id": rfp_id,
        "advertiser": "Example Teas",
        "target_segment": "readers",
        "target_device": "mobile",
        "start_date": get_week_start(0),
        "end_date": get_week_start(6) - timedelta(days=1),
        "committed_impressions": 600,
        "agreed_cpm_inr": 90,
        "deal_type": "PMP",
        "booked_at": make_timestamp(0),
    } | changes


def make_deal_change(change_id, rfp_id="D1", **changes):
    """Build a change record containing a new version of a deal."""
    cdc_fields = {
        "change_id": change_id,
        "changed_at": make_timestamp(1),
        "is_cancel": False,
    }
    return deal(rfp_id) | cdc_fields | changes


def make_restatement(restatement_id, log_id=1, **changes):
    """Build a restatement containing a new version of a log row."""
    cdc_fields = {
        "restatement_id": restatement_id,
        "restated_at": make_timestamp(1),
        "is_void": False,
    }
    return make_log_row(log_id) | cdc_fields | changes


def get_active_mondays(row):
    """Return the Monday of each week in which the deal is active for at least four days."""
    if row["start_date"] is None or row["end_date"] is None:
        return []
    ordinals = range(row["start_date"].toordinal(), row["end_date"].toordinal() + 1)
    days_per_week = Counter(
        day - timedelta(day.weekday()) for day in map(date.fromordinal, ordinals)
    )
    return [monday for monday, count in days_per_week.items() if count >= 4]


def make_request(request_id=1, **changes):
    """Build an ad request that was served but not clicked."""
    return {
        "request_id": request_id,
        "requested_at": make_timestamp(0),
        "received_at": make_timestamp(0),
        "visitor_id": 1,
        "ad_unit": "banner",
        "device_type": "mobile",
        "user_segment": "readers",
        "is_served": True,
        "is_clicked": False,
        "cpm_inr": 100,
    } | changes


def make_delivery(delivery_id=1, **changes):
    """Build a delivery report of 100 impressions from the default log row to the default deal."""
    return {
        "delivery_id": delivery_id,
        "reported_at": make_timestamp(0),
        "log_id": 1,
        "rfp_id": "D1",
        "impressions_delivered": 100,
    } | changes


def ad_unit(name="banner", **changes):
    """Build a rate-card entry."""
    return {
        "ad_unit": name,
        "ad_format": "display",
        "market": "north",
        "base_cpm_inr": 100,
        "weekly_capacity": 10_000,
        "base_fill_rate": 0.8,
    } | changes


def make_calendar_event(entry_id, week_start, factor, market="north"):
    """Build a calendar entry."""
    return {
        "entry_id": entry_id,
        "market": market,
        "week_start": week_start,
        "event_name": "Fair",
        "factor": factor,
    }


def _to_arrow_table(table, rows):
    decimal_cols = [
        field.name for field in table.schema if isinstance(field.dataType, DecimalType)
    ]
    converted_rows = [
        row
        | {
            name: Decimal(str(row[name]))
            for name in decimal_cols
            if row.get(name) is not None
        }
        for row in rows
    ]
    return pa.Table.from_pylist(converted_rows, to_arrow_schema(table.schema))


def make_input_df(spark, table, rows):
    """Create a DataFrame from rows using the input table's schema."""
    return spark.createDataFrame(_to_arrow_table(table, rows), table.schema)


def write_inputs(input_dir, **tables):
    """Append one Parquet file to each named input table and return the input directory."""
    for name, rows in tables.items():
        table_dir = Path(input_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(TABLES[name], rows),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(input_dir)


def collect_rows(df):
    """Collect a DataFrame's rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_by_key(df, key_col, *value_cols):
    """Collect a DataFrame as a dictionary mapping a unique key to a value or tuple of values."""
    rows = collect_rows(df)
    by_key = {row[key_col]: tuple(row[name] for name in value_cols) for row in rows}
    assert len(by_key) == len(rows), f"{key_col} is not unique"
    return (
        by_key
        if len(value_cols) > 1
        else {key: value for key, (value,) in by_key.items()}
    )


def run_sql(sql, input_dir):
    """Run DuckDB SQL over the tables in an input directory."""
    with duckdb.connect() as conn:
        for name in (*TABLES, "conversations"):
            path = Path(input_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(actual, expected, ordered=False):
    """Assert that columns, types and values match: floats within 1e-9, other values exactly."""
    assert len(actual) == len(expected)
    if not ordered:
        actual = sorted(actual, key=_exact_sort_key)
        expected = sorted(expected, key=_exact_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert list(actual_row) == list(expected_row)
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def _exact_sort_key(row):
    values = (v.timestamp() if isinstance(v, datetime) else v for v in row.values())
    return repr(
        [
            v
            for v, raw in zip(values, row.values(), strict=True)
            if type(raw) is not float
        ]
    )


def _values_match(actual, expected):
    if type(actual) is not type(expected):
        return False
    if isinstance(actual, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
