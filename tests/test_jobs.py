"""Tests for the pre-sales jobs: outputs, consistency across datasets and restart behaviour."""

from datetime import timedelta
from decimal import Decimal

import pytest

from availcast.jobs import (
    cell_forecast,
    charts,
    forecast,
    prepare,
    report,
    results_sql,
    sql_reports,
)
from availcast.jobs.full_run import PresalesRun, StageNotReadyError
from availcast.plans import (
    audiences_sql,
    deals_sql,
    forecasts_sql,
    performance_sql,
    pricing_sql,
    traffic_sql,
)
from availcast.plans.common_sql import history
from availcast.plans.deals import overbooking_check
from availcast.policy import OVERBOOKED, SAFE, STANDARD_SMOOTHING, Assumptions, Campaign
from availcast.sources.datasets import Dataset
from tests.support import (
    assert_same_rows,
    deal,
    collect_by_key,
    make_log_row,
    collect_rows,
    run_sql,
    get_week_start,
    make_weekly_log_rows,
    write_inputs,
)

FIXED_SMOOTHING_ASSUMPTIONS = Assumptions(smoothing=STANDARD_SMOOTHING)

# Noise-free trend and seasonality, which a fitted model must extrapolate exactly.
SUPPLY = [100_003 + 200 * week + [500, -300, -400, 200][week % 4] for week in range(22)]
UPLIFT = [1, 1, 1.22, 1.22, 1.08, 1.05]
COMMITTABLE_SUPPLY = [
    0.85 * supply * lift for supply, lift in zip(SUPPLY[16:], UPLIFT, strict=True)
]


@pytest.fixture(scope="module")
def finished(spark, awkward_dir, tmp_path_factory):
    """Return the output directory of a full run, with smoothing fixed so SQL can reproduce it."""
    output_dir = str(tmp_path_factory.mktemp("finished"))
    PresalesRun(
        spark, awkward_dir, output_dir, FIXED_SMOOTHING_ASSUMPTIONS
    ).run_unfinished()
    return output_dir


@pytest.fixture
def steady_dir(tmp_path):
    booked_deal = deal(
        start_date=get_week_start(17),
        end_date=get_week_start(20),
        committed_impressions=600_000,
    )
    new_segment_row = make_log_row(
        99, user_segment="new", week_start=get_week_start(15), impressions_available=0
    )
    log_rows = [*make_weekly_log_rows(SUPPLY[:16]), new_segment_row]
    return write_inputs(
        tmp_path / "in", inventory_log=log_rows, rfp_commitments=[booked_deal]
    )


@pytest.mark.parametrize(
    ("dataset", "sql"),
    [
        (forecast.HISTORY, f"WITH {history()} FROM history"),
        (forecast.SEGMENTS, results_sql.SEGMENT_ANALYSIS),
        (charts.IVT_SHARE, traffic_sql.IVT_SHARE),
        (charts.IVT_BY_UNIT, traffic_sql.IVT_RATE_BY_UNIT),
        (
            charts.COMMITMENTS,
            f"SELECT week_start, COLUMNS('millions') FROM ({forecasts_sql.FORECAST_SUMMARY})",
        ),
        (
            report.FORECAST_TAB,
            f"""SELECT week_start, committable AS committable_after_buffer, status, is_safe
                FROM ({forecasts_sql.FORECAST_SUMMARY})""",
        ),
        (
            report.SEGMENT_TAB,
            f"SELECT * EXCLUDE (rfp_match) FROM ({audiences_sql.SEGMENT_TARGETING_REPORT})",
        ),
        (
            report.SEGMENT_DEALS,
            f"""SELECT user_segment, device_type, unnest(split(rfp_match[3:], ', ')) AS rfp_id
                FROM ({audiences_sql.SEGMENT_TARGETING_REPORT}) WHERE highlight = 'targeted'""",
        ),
        (report.FORECAST_CHARGES, results_sql.FORECAST_TAB_CHARGES),
        (report.DEAL_ASSUMPTIONS, f"WITH {history()} FROM benchmarks"),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_written_datasets_match_sql(spark, awkward_dir, finished, dataset, sql):
    expected = run_sql(sql, awkward_dir)
    assert_same_rows(
        collect_rows(dataset.read(spark, finished).select(*expected[0])), expected
    )


def test_csv_export_matches_log_table(spark, finished):
    table_rows = collect_rows(prepare.LOG_TABLE.read(spark, finished))
    csv_rows = collect_rows(prepare.LOG_CSV.read(spark, finished))
    assert_same_rows(csv_rows, table_rows)


def test_headline_metrics_match_report_tabs(spark, finished):
    def collect_column(dataset, name):
        return [row[name] for row in collect_rows(dataset.read(spark, finished))]

    headline = report.HEADLINES.read(spark, finished).first()
    weekly_pcts = collect_column(report.SELL_THROUGH_TAB, "sell_through_pct")
    assert headline.peak_sell_through_pct == max(weekly_pcts)
    assert headline.targeted_cells == collect_column(
        report.SEGMENT_TAB, "highlight"
    ).count("targeted")
    assert headline.overbooked_weeks == collect_column(
        report.FORECAST_TAB, "is_safe"
    ).count(False)
    assert headline.total_committed == pytest.approx(
        sum(collect_column(forecast.COMMITMENTS, "weekly_committed")), abs=1
    )
    assert headline.net_buffer == pytest.approx(
        sum(collect_column(report.FORECAST_TAB, "net_available_impressions")), abs=6
    )
    assert (
        collect_column(report.DEAL_MODEL_TAB, "campaign_impressions")
        == [headline.total_committable] * 3
    )
    assert len(collect_column(charts.SCATTER_LINE, "r")) == 100


def test_standard_sql_script_produces_six_reports(spark, awkward_dir, finished):
    expected = {
        "weekly_sell_through": performance_sql.WEEKLY_SELL_THROUGH,
        "segment_performance": performance_sql.SEGMENT_PERFORMANCE,
        "ad_unit_performance": performance_sql.AD_UNIT_PERFORMANCE,
        "ivt_impact": traffic_sql.IVT_IMPACT,
        "overbooking_check": deals_sql.OVERBOOKING_CHECK,
        "cpm_distribution": pricing_sql.CPM_DISTRIBUTION,
    }
    reports = sql_reports.write_sql_reports(
        spark, sql_reports.standard_reports(), finished
    )
    assert list(reports) == list(expected)
    for name, sql in expected.items():
        assert_same_rows(collect_rows(reports[name]), run_sql(sql, awkward_dir))


def test_fitted_forecast_extrapolates_noise_free_supply(spark, steady_dir):
    plan_rows = forecast.presales_forecast(spark, steady_dir).collect()
    assert [row.week_start for row in plan_rows] == [
        get_week_start(week) for week in range(16, 22)
    ]
    assert [row.raw_forecast for row in plan_rows] == pytest.approx(SUPPLY[16:], abs=1)
    assert [row.committable_after_buffer for row in plan_rows] == list(
        map(int, COMMITTABLE_SUPPLY)
    )
    assert [row.total_committed for row in plan_rows] == [
        0,
        100_000,
        100_000,
        100_000,
        0,
        0,
    ]
    assert [row.status for row in plan_rows] == [
        SAFE,
        OVERBOOKED,
        SAFE,
        SAFE,
        SAFE,
        SAFE,
    ]


def test_revenue_model_and_report_use_same_forecast(spark, steady_dir):
    total = int(sum(COMMITTABLE_SUPPLY))
    scenarios_df = forecast.pmp_revenue_model(spark, steady_dir)
    assert collect_by_key(
        scenarios_df, "fill_rate", "campaign_impressions", "pmp_revenue_inr"
    ) == {
        fill_rate: (total, round(total * fill_rate / 10))
        for fill_rate in (0.7, 0.85, 0.95)
    }
    headline = report.presales_report(spark, steady_dir).first()
    assert tuple(headline)[3:] == (100, 100, 1, total, 300_000, total - 300_000, 1)


def test_failed_rerun_leaves_previous_report_intact(
    spark, steady_dir, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "out")

    def read_outputs():
        return [
            sorted(dataset.read(spark, output_dir).collect())
            for dataset in report.OUTPUTS
        ]

    def fail_on_forecast_tab(dataset, *args, write=Dataset.write_edition):
        if dataset is report.FORECAST_TAB:
            raise InterruptedError
        return write(dataset, *args)

    report.presales_report(spark, steady_dir, output_dir, FIXED_SMOOTHING_ASSUMPTIONS)
    previous_outputs = read_outputs()
    new_deals = [deal(f"N{i}", end_date=get_week_start(20)) for i in range(4999)]
    write_inputs(steady_dir, rfp_commitments=new_deals)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Dataset, "write_edition", fail_on_forecast_tab)
        report.presales_report(
            spark, steady_dir, output_dir, FIXED_SMOOTHING_ASSUMPTIONS
        )
    assert read_outputs() == previous_outputs

    report.presales_report(spark, steady_dir, output_dir, FIXED_SMOOTHING_ASSUMPTIONS)
    segments_df = report.SEGMENT_TAB.read(spark, output_dir)
    assert collect_by_key(segments_df, "user_segment", "matched_deals") == {
        "readers": 5000,
        "new": 0,
    }
    assert report.SEGMENT_DEALS.read(spark, output_dir).distinct().count() == 5000


def test_charts_show_lakhs_and_display_labels(spark, tmp_path):
    # 5,000,000 impressions a week, 80% sold at a ₹1,234.50 CPM; two weeks, no uplift or buffer.
    overrides = {
        "user_segment": "young_parents",
        "impressions_served": 4_000_000,
        "cpm_inr": 1234.5,
    }
    log_rows = make_weekly_log_rows([5_000_000] * 8, **overrides)
    data_dir = write_inputs(tmp_path, inventory_log=log_rows, rfp_commitments=[])
    assumptions = Assumptions(
        smoothing=STANDARD_SMOOTHING, horizon_weeks=2, buffer=Decimal(0)
    )
    charts.chart_datasets(spark, data_dir, data_dir, assumptions)
    scenarios_df = charts.SCENARIOS.read(spark, data_dir)
    assert collect_by_key(
        scenarios_df, "scenario_name", "open_auction_lakhs", "pmp_lakhs", "uplift_label"
    ) == {
        "Conservative": (98.76, 86.415, "-12.5%"),
        "Base": (98.76, 104.9325, "+6.2%"),
        "Optimistic": (98.76, 117.2775, "+18.8%"),
    }
    (heatmap_cell,) = charts.HEATMAP.read(spark, data_dir).collect()
    assert heatmap_cell[2:] == ("Young Parents", "Mobile", 1234.5, "₹1,234")
    assert (
        collect_by_key(charts.TREND.read(spark, data_dir), "week_start", "week_label")[
            get_week_start(3)
        ]
        == "Nov 04"
    )


@pytest.mark.parametrize("first", [12, 19])
def test_forecast_supports_past_and_future_campaigns(spark, steady_dir, first):
    campaign = Campaign(
        get_week_start(first) - timedelta(days=6), get_week_start(first + 2)
    )
    plan_df = forecast.presales_forecast(
        spark, steady_dir, None, Assumptions(campaign=campaign)
    )
    expected = {get_week_start(week): SUPPLY[week] for week in range(first, first + 3)}
    assert collect_by_key(plan_df, "week_start", "raw_forecast") == pytest.approx(
        expected, abs=1
    )


def test_overbooking_reports_filter_by_campaign_dates(spark, steady_dir):
    campaign = Campaign(get_week_start(12), get_week_start(13))
    overbooking_df = overbooking_check(spark, steady_dir, campaign)
    assert [row.weekly_available for row in overbooking_df.collect()] == SUPPLY[12:14]
    totals_df = sql_reports.sql_report_pack(
        spark, steady_dir, None, Assumptions(campaign=campaign)
    )
    assert collect_by_key(totals_df, "report", "impressions")[
        "overbooking_check"
    ] == sum(SUPPLY[12:14])
    with pytest.raises(ValueError, match="No week starts"):
        Campaign(
            get_week_start(0) + timedelta(days=1), get_week_start(1) - timedelta(days=1)
        )


def test_cells_with_insufficient_history_are_reported(spark, steady_dir, tmp_path):
    plan_df = cell_forecast.presales_forecast_by_cell(spark, steady_dir, str(tmp_path))
    risk_by_week = collect_by_key(plan_df, "week_start", "overbooking_risk")
    assert risk_by_week == {get_week_start(week): week == 17 for week in range(16, 22)}
    short_history_df = cell_forecast.SHORT_CELLS.read(spark, str(tmp_path))
    assert collect_by_key(short_history_df, "user_segment", "n_obs") == {"new": 1}


@pytest.mark.parametrize("weeks", [0, 7])
def test_report_omits_forecast_when_history_is_insufficient(spark, tmp_path, weeks):
    log_rows = make_weekly_log_rows([1000] * weeks)
    input_dir = write_inputs(tmp_path, inventory_log=log_rows, rfp_commitments=[deal()])
    (headline,) = report.presales_report(spark, input_dir).collect()
    historical_metrics = (
        (80, 80, 80, 100, 100, 1) if weeks else (None, None, None, None, None, 0)
    )
    assert tuple(headline) == (*historical_metrics, None, None, None, None)


def test_restart_reruns_only_incomplete_or_stale_stages(
    spark, steady_dir, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "out")
    run = PresalesRun(spark, steady_dir, output_dir)
    with pytest.raises(StageNotReadyError, match="prepare"):
        run.run_stage("forecast")

    def write_then_fail(*args, write=forecast.write_datasets):
        write(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(forecast, "write_datasets", write_then_fail)
        run.run_unfinished()
    with pytest.raises(StageNotReadyError, match="forecast"):
        run.run_stage("report")

    assert run.run_unfinished() == ["forecast", "charts", "report"]
    assert_same_rows(
        collect_rows(run.row_counts()),
        run_sql(results_sql.PRESALES_FULL_RUN, steady_dir),
    )
    assert run.run_unfinished() == []

    high_buffer_run = PresalesRun(
        spark, steady_dir, output_dir, Assumptions(buffer=Decimal("0.5"))
    )
    assert high_buffer_run.run_unfinished() == ["forecast", "charts", "report"]
    assert report.HEADLINES.read(spark, output_dir).first().overbooked_weeks == 3

    write_inputs(
        steady_dir, inventory_log=[make_log_row(100, week_start=get_week_start(16))]
    )
    assert high_buffer_run.run_unfinished() == [
        "prepare",
        "forecast",
        "charts",
        "report",
    ]
    assert_same_rows(
        collect_rows(run.row_counts()),
        run_sql(results_sql.PRESALES_FULL_RUN, steady_dir),
    )

    run.run_stage("prepare")
    with pytest.raises(StageNotReadyError, match="forecast"):
        run.run_stage("charts")
