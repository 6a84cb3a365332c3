"""Tests that the learned models outperform their baselines on holdout data without leakage."""

import itertools
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from availcast.models.anomalies import anomaly_scores
from availcast.models.bot_classifier import score_bots
from availcast.models.cold_start import cold_start_forecast
from availcast.models.floor_prices import optimal_floor_prices
from availcast.models.reconciliation import reconciled_cell_forecasts
from availcast.models.seasonal_level import fit_seasonal_level
from availcast.models.series import split_holdout
from availcast.operators.planning import planned_weekly_supply
from availcast.operators.traffic import flag_ivt
from availcast.plans import common, learned
from availcast.policy import CELL_KEYS, SERIES_KEYS
from availcast.sources.inputs import AD_UNITS, AUDITS, CALENDAR, LOG, REQUESTS
from tests.awkward import make_edge_case_tables
from tests.support import (
    ad_unit,
    assert_same_rows,
    make_calendar_event,
    make_input_df,
    make_timestamp,
    collect_by_key,
    make_log_row,
    make_request,
    collect_rows,
    get_week_start,
    write_inputs,
)


@pytest.fixture(scope="module")
def held_out(spark, sample_dir):
    """Return the last six weeks and prior four-week mean for each cell with enough history."""
    rows = [
        (*cell[:2], get_week_start(1 + week), value, np.mean(cell.values[-10:-6]))
        for cell in common.load_supply_series(spark, sample_dir, CELL_KEYS)
        .where("n_obs >= 14")
        .collect()
        for week, value in enumerate(cell.values[-6:])
    ]
    return pd.DataFrame(
        rows, columns=[*CELL_KEYS, "week_start", "actual", "recent_mean"]
    )


def test_learned_buffer_outperforms_flat_buffer(spark, sample_dir, held_out):
    safe_supply_pdf = learned.learned_safety_buffer(spark, sample_dir).toPandas()
    eval_pdf = safe_supply_pdf.merge(held_out)
    assert (
        len(eval_pdf) == len(safe_supply_pdf) == len(held_out)
        and (eval_pdf.safe_supply >= 0).all()
    )

    def pinball_loss(predicted):
        return np.maximum(
            0.9 * (predicted - eval_pdf.actual), 0.1 * (eval_pdf.actual - predicted)
        ).sum()

    assert 0.05 <= (eval_pdf.actual < eval_pdf.safe_supply).mean() <= 0.2
    assert pinball_loss(eval_pdf.safe_supply) <= 0.9 * pinball_loss(
        0.85 * eval_pdf.recent_mean
    )


def test_reconciled_forecasts_are_coherent_and_outperform_moving_average(
    spark, sample_dir, held_out
):
    nodes_pdf = learned.forecast_reconciliation(spark, sample_dir).toPandas()
    cells_pdf = nodes_pdf[nodes_pdf.scope == "cell"].merge(held_out)
    assert len(cells_pdf) == len(held_out) and (nodes_pdf.forecast >= 0).all()
    for scope, keys in (
        ("segment", ["user_segment", "week_start"]),
        ("network", ["week_start"]),
    ):
        totals_pdf = (
            nodes_pdf[nodes_pdf.scope == scope]
            .set_index(keys)[["actual", "forecast"]]
            .sort_index()
        )
        pd.testing.assert_frame_equal(
            totals_pdf, cells_pdf.groupby(keys)[["actual", "forecast"]].sum()
        )
    errors = (
        cells_pdf[["forecast", "recent_mean"]].sub(cells_pdf.actual, axis=0).abs().sum()
    )
    assert errors.forecast < errors.recent_mean


def test_reconciliation_matches_weighted_least_squares_solution(spark):
    cells = [("a", "mobile"), ("a", "tv"), ("b", "mobile"), ("b", "tv"), ("c", "tv")]
    noise = np.random.default_rng(0).integers(-99, 99, (2, 5, 16))
    values = 2000 + noise[0].cumsum(axis=1) + noise[1] * np.arange(5)[:, None]
    segment_masks = [[segment == name for segment, _ in cells] for name in "abc"]
    summing_matrix = np.vstack([np.eye(5), segment_masks, np.ones(5)]).astype(int)

    node_series = [(16, row) for row in (summing_matrix @ values).tolist()]
    nodes_df = spark.createDataFrame(node_series, ["n_obs", "values"])
    base_fits = fit_seasonal_level(nodes_df, horizon=1).collect()
    weights = np.array([row.variance**-0.5 for row in base_fits])
    targets = weights * [row.forecasts[0] for row in base_fits]
    expected = np.linalg.lstsq(summing_matrix * weights[:, None], targets)[0]
    assert expected != pytest.approx([row.forecasts[0] for row in base_fits[:5]])

    rows = [
        (*cell, get_week_start(0), 16, history)
        for cell, history in zip(cells, values.tolist(), strict=True)
    ]
    key_schema = "user_segment string, device_type string"
    schema = f"{key_schema}, last_week date, n_obs int, values array<long>"
    reconciled_df = reconciled_cell_forecasts(
        spark.createDataFrame(rows, schema), horizon=1
    )
    assert [row.forecast for row in sorted(reconciled_df.collect())] == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    ("query", "first_hidden_week", "measure", "truth"),
    [
        (learned.learned_safety_buffer, 2, "impressions_available", "actual"),
        (learned.forecast_reconciliation, 2, "impressions_available", "actual"),
        (learned.sell_through_model, 0, "sell_through_rate", "actual_rate"),
    ],
)
def test_holdout_values_do_not_leak_into_model(
    spark, awkward_dir, tmp_path, query, first_hidden_week, measure, truth
):
    tables = make_edge_case_tables()
    for row in tables["inventory_log"]:
        if (
            row["week_start"] >= get_week_start(first_hidden_week)
            and row[measure] is not None
        ):
            row[measure] = 1
    original = collect_rows(query(spark, awkward_dir).drop(truth))
    assert original and all(list(row.values())[-1] >= 0 for row in original)
    assert_same_rows(
        collect_rows(query(spark, write_inputs(tmp_path, **tables)).drop(truth)),
        original,
    )


def test_sell_through_model_outperforms_mean_baseline(spark, sample_dir):
    eval_pdf = (
        learned.sell_through_model(spark, sample_dir)
        .toPandas()
        .astype({"actual_rate": float})
    )
    assert eval_pdf.log_id.is_unique and eval_pdf.predicted_rate.between(0, 1).all()
    rmse = np.sqrt(np.square(eval_pdf.actual_rate - eval_pdf.predicted_rate).mean())
    assert rmse <= 0.55 * eval_pdf.actual_rate.std()


def test_bot_score_outperforms_rules_on_holdout_audits(spark, sample_dir):
    scores_pdf = learned.ivt_classifier(spark, sample_dir).toPandas()
    assert scores_pdf.log_id.is_unique and scores_pdf.bot_score.between(0, 1).all()
    test_pdf = scores_pdf[scores_pdf.split == "test"].merge(
        AUDITS.read(spark, sample_dir).toPandas()
    )
    is_bot = test_pdf.is_bot.astype(bool)

    def roc_auc(score):
        return (score.rank()[is_bot].mean() - (is_bot.sum() + 1) / 2) / (~is_bot).sum()

    assert roc_auc(test_pdf.bot_score) >= roc_auc(test_pdf.rule_flag) + 0.08


def test_holdout_labels_do_not_leak_into_bot_score(spark, awkward_dir):
    log_df = LOG.read(spark, awkward_dir)
    audits_df = AUDITS.read(spark, awkward_dir)
    scores = collect_rows(score_bots(log_df, audits_df, get_week_start(0)))
    assert all(0 <= row["bot_score"] <= 1 for row in scores)
    is_holdout = F.col("log_id").isin(
        [row["log_id"] for row in scores if row["split"] == "test"]
    )
    flipped_audits_df = audits_df.withColumn("is_bot", F.col("is_bot") != is_holdout)
    assert_same_rows(
        collect_rows(score_bots(log_df, flipped_audits_df, get_week_start(0))), scores
    )


def test_bot_score_falls_back_to_rules_for_single_class_labels(spark, awkward_dir):
    bot_audits_df = AUDITS.read(spark, awkward_dir).where("is_bot")
    scores_df = score_bots(
        LOG.read(spark, awkward_dir), bot_audits_df, get_week_start(0)
    )
    assert scores_df.where("bot_score != rule_flag").isEmpty()


def test_cold_start_outperforms_series_mean_and_planned_supply(spark, sample_dir):
    series_df = split_holdout(
        common.load_supply_series(spark, sample_dir, SERIES_KEYS), 6
    )
    # Simulate cold starts by truncating a fifth of the series to their last one to three weeks.
    bucket = F.pmod(F.hash(*SERIES_KEYS), F.lit(15))
    n_obs = F.when(bucket < 3, F.least(bucket + 1, "n_obs")).otherwise(F.col("n_obs"))
    series_df = series_df.withColumns(
        {"values": F.slice("values", -n_obs, n_obs), "n_obs": n_obs}
    )
    planned_df = planned_weekly_supply(common.load_capacity_split(spark, sample_dir))
    forecast_df = cold_start_forecast(
        series_df, planned_df, AD_UNITS.read(spark, sample_dir)
    )
    errors = Counter()
    for row in (
        forecast_df.join(series_df, list(SERIES_KEYS))
        .join(planned_df.dropna(), list(SERIES_KEYS))
        .collect()
    ):
        actual = row.held_out[(row.week_start - row.last_week).days // 7 - 1]
        predictions = {
            "model": row.forecast,
            "own": np.mean(row.values),
            "plan": row.planned_weekly,
        }
        errors.update(
            {name: abs(actual - value) for name, value in predictions.items()}
        )
    assert errors["model"] < min(errors["own"], errors["plan"])


def test_cold_start_covers_all_series_with_short_or_no_history(spark, awkward_dir):
    forecast_pdf = learned.cold_start_forecast(spark, awkward_dir).toPandas()
    assert (forecast_pdf.forecast >= 0).all() and forecast_pdf.own_weight.between(
        0, 1
    ).all()
    assert (forecast_pdf.weeks_observed < 8).all() and set(
        forecast_pdf.groupby(list(SERIES_KEYS)).size()
    ) == {6}
    unlogged_pdf = forecast_pdf[
        (forecast_pdf.ad_unit == "banner") & (forecast_pdf.user_segment == "never_seen")
    ]
    assert (
        set(unlogged_pdf.own_weight) == {0}
        and unlogged_pdf.basis.str.startswith("plan").all()
    )
    assert set(forecast_pdf[forecast_pdf.ad_unit == "single"].basis) == {
        "peers_by_network"
    }


def test_detects_anomalies_and_ignores_calendar_events_and_discontinued_series(spark):
    rng = random.Random(5)
    anomalies = {
        ("unit0", 9): ("supply", "impressions_available", 0.4),
        ("unit1", 14): ("price", "cpm_inr", 2),
        ("unit2", 0): ("ctr", "ctr_simulated", 5),
        ("unit3", 23): ("velocity", "imp_velocity_per_hr", 3),
    }
    units = [f"unit{i}" for i in range(8)]
    log_rows = []
    for unit in units:
        for week in range(24):
            for magnitude, device in enumerate(
                ["tv", "tablet", "mobile"][: 3 if week < 18 else 2]
            ):
                baseline = (
                    1000 * 10**magnitude * (1 + week / 100) * [1.2, 1, 0.8, 1][week % 4]
                )
                event_uplift = 1.6 if week == 5 else 1
                row = make_log_row(
                    ad_unit=unit,
                    week_start=get_week_start(week),
                    device_type=device,
                    impressions_available=baseline
                    * event_uplift
                    * rng.uniform(0.9, 1.1),
                    cpm_inr=rng.randrange(90, 110),
                )
                if (unit, week) in anomalies:
                    _, column, factor = anomalies[unit, week]
                    row[column] *= factor
                log_rows.append(
                    row | {"impressions_available": int(row["impressions_available"])}
                )
    scores_df = anomaly_scores(
        flag_ivt(make_input_df(spark, LOG, [*log_rows, make_log_row(ad_unit="new")])),
        make_input_df(spark, AD_UNITS, list(map(ad_unit, units))),
        make_input_df(spark, CALENDAR, [make_calendar_event(1, get_week_start(5), 2)]),
    )
    detected = {
        (r.ad_unit, r.week_start): r.main_signal
        for r in scores_df.where("is_anomaly").collect()
    }
    assert detected == {
        (unit, get_week_start(week)): signal
        for (unit, week), (signal, _, _) in anomalies.items()
    }
    assert scores_df.where("ad_unit = 'new'").first().anomaly_score == 0


def test_flags_supply_drops_and_ignores_top_ups_and_invalid_traffic(spark):
    rng, log_ids = random.Random(6), itertools.count()

    def make_noisy_row(unit, week, device, supply, **overrides):
        noisy_supply = int(supply * rng.uniform(0.95, 1.05))
        dimensions = {
            "ad_unit": unit,
            "week_start": get_week_start(week),
            "device_type": device,
        }
        return make_log_row(
            next(log_ids), impressions_available=noisy_supply, **dimensions, **overrides
        )

    units = [
        "outage",
        "main_lost",
        "topped_up",
        "bots",
        "bots_topped_up",
        "repeated",
        "young",
    ]
    log_rows = {
        (unit, week, device): make_noisy_row(unit, week, device, supply)
        for unit in units
        for week in (range(7, 12) if unit == "young" else range(20))
        for device, supply in (("mobile", 99_000), ("tv", 1000))
    }
    del (
        log_rows["outage", 9, "mobile"],
        log_rows["outage", 9, "tv"],
        log_rows["main_lost", 9, "mobile"],
    )
    log_rows["young", 9, "mobile"]["impressions_available"] //= 3
    for unit in ("bots", "bots_topped_up"):
        log_rows[unit, 9, "mobile"]["ctr_simulated"] = 0.9
    top_ups = [
        make_noisy_row(unit, 9, "mobile", 1000, cpm_inr=20)
        for unit in ("topped_up", "bots_topped_up")
    ]
    flagged_df = flag_ivt(
        make_input_df(
            spark,
            LOG,
            [*log_rows.values(), *top_ups, log_rows["repeated", 9, "mobile"]],
        )
    )
    scores_df = anomaly_scores(
        flagged_df,
        make_input_df(spark, AD_UNITS, []),
        make_input_df(spark, CALENDAR, []),
    )
    assert scores_df.dropna(subset="anomaly_score").count() == 6 * 20 + 5
    alerts = collect_by_key(
        scores_df.where("is_anomaly"), "ad_unit", "week_start", "main_signal"
    )
    assert alerts == dict.fromkeys(
        ["outage", "main_lost", "young"], (get_week_start(9), "supply")
    )


def test_floors_maximise_weekday_and_weekend_revenue_separately(spark):
    # Revenue peaks at a CPM of 120 on weekdays and 85 at weekends; the weekly log suggests 100.
    day = (F.col("id") / 200).cast("int")
    price = 70 + day % 61
    fill_rate = F.when(day % 7 < 5, 0.96 - 0.004 * price).otherwise(
        1.53 - 0.009 * price
    )
    requests_df = spark.range(1400 * 200).select(
        F.col("id").alias("request_id"),
        F.timestamp_seconds(make_timestamp(0).timestamp() + day * 86_400).alias(
            "requested_at"
        ),
        F.lit("banner").alias("ad_unit"),
        (F.col("id") % 200 < fill_rate * 200).alias("is_served"),
        price.cast("decimal(18,2)").alias("cpm_inr"),
    )
    log_rows = [
        make_log_row(cpm_inr=cpm, sell_through_rate=round(1.2 - 0.006 * cpm, 4))
        for cpm in range(70, 131)
    ]
    floors_df = optimal_floor_prices(
        make_input_df(spark, LOG, log_rows),
        requests_df,
        make_input_df(spark, AD_UNITS, []),
    )
    assert collect_by_key(floors_df, "is_weekend", "floor_cpm") == pytest.approx(
        {False: 120, True: 85}, abs=1
    )


def test_floors_stay_within_observed_price_range_per_ad_unit(spark, sample_dir):
    served_df = REQUESTS.read(spark, sample_dir).where("is_served")
    prices_df = common.load_valid_log(spark, sample_dir).unionByName(
        served_df, allowMissingColumns=True
    )
    bounds = F.min("cpm_inr").alias("low"), F.max("cpm_inr").alias("high")
    price_ranges_df = prices_df.groupBy("ad_unit").agg(*bounds)
    floors = (
        learned.floor_price_optimiser(spark, sample_dir)
        .join(price_ranges_df, "ad_unit")
        .collect()
    )
    assert floors and all(
        float(row.low) <= row.floor_cpm <= float(row.high) for row in floors
    )


def test_floors_maximise_revenue_for_known_demand_curves(spark):
    demand_curves = {
        "elastic": lambda price: 1.32 - 0.006 * price,
        "sells_out": lambda price: 0.98 - 0.012 * (price - 100),
        "rigid": lambda price: 0.9 - 0.001 * price,
    }
    log_rows = [
        make_log_row(
            ad_unit=unit, cpm_inr=price, sell_through_rate=round(curve(price), 4)
        )
        for unit, curve in demand_curves.items()
        for price in range(90, 151)
    ]
    monday = {"cpm_inr": 108}
    saturday = {"requested_at": make_timestamp(120), "cpm_inr": 72}
    requests = [
        make_request(ad_unit=unit, **day)
        for unit in demand_curves
        for day in (monday, saturday)
    ]
    floors_df = optimal_floor_prices(
        make_input_df(spark, LOG, log_rows),
        make_input_df(spark, REQUESTS, requests),
        make_input_df(
            spark, AD_UNITS, [ad_unit(unit, ad_format=unit) for unit in demand_curves]
        ),
    )
    for is_weekend, price_index in ((False, 1.2), (True, 0.8)):
        day_floors_df = floors_df.where(F.col("is_weekend") == is_weekend)
        assert collect_by_key(
            day_floors_df, "ad_unit", "floor_cpm", "at_range_edge"
        ) == {
            "elastic": (pytest.approx(110 * price_index), False),
            "sells_out": (pytest.approx(100 * price_index), False),
            "rigid": (pytest.approx(min(150 * price_index, 150)), True),
        }


def test_demand_curves_predict_holdout_sell_through(spark, sample_dir):
    valid_df = common.load_valid_log(spark, sample_dir)
    curves_df = optimal_floor_prices(
        valid_df.where(F.col("week_start") < get_week_start(0)),
        make_input_df(spark, REQUESTS, []),
        AD_UNITS.read(spark, sample_dir),
    )
    base_rate = F.col("current_sell_through")
    price_change = F.col("cpm_inr") / F.col("current_cpm") - 1
    delta = F.col("sell_through_rate") - base_rate
    predicted_delta = base_rate * F.col("elasticity") * price_change
    holdout_df = (
        valid_df.where(F.col("week_start") >= get_week_start(0))
        .join(curves_df, list(SERIES_KEYS))
        .dropna()
    )
    model_mse, baseline_mse, calibration_slope = holdout_df.agg(
        F.avg((delta - predicted_delta) ** 2),
        F.avg(delta**2),
        F.regr_slope(delta, predicted_delta),
    ).first()
    assert model_mse < baseline_mse and calibration_slope == pytest.approx(1, abs=0.15)


def test_floors_and_anomaly_scores_are_finite_on_edge_case_data(spark, awkward_dir):
    floors_pdf = learned.floor_price_optimiser(spark, awkward_dir).toPandas()
    assert len(floors_pdf) and np.isfinite(floors_pdf.select_dtypes(float)).all(
        axis=None
    )
    assert (floors_pdf.floor_cpm > 0).all() and (
        floors_pdf.revenue_change_pct > -1e-9
    ).all()
    scores_df = learned.traffic_anomaly_scores(spark, awkward_dir).where(
        "ad_unit = 'banner'"
    )
    assert np.isfinite(scores_df.toPandas().anomaly_score).all()
