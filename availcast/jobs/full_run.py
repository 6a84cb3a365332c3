"""Resumable pipeline that runs the prepare, forecast, charts and report stages in order.

Stages exchange data only through the output directory. Each keeps a journal there that records its
start, its completion and its dependencies: the inputs, upstream runs and assumptions. A restart
skips completed stages whose dependencies are unchanged and reruns the others from scratch.
"""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from availcast.jobs import charts, forecast, prepare, report
from availcast.operators.rollups import LogRollups
from availcast.operators.traffic import ivt_rate
from availcast.policy import STANDARD_ASSUMPTIONS, Assumptions
from availcast.session import materialize, resolve_output_dir, run_concurrently
from availcast.sources.filesystem import Journal, StoragePath
from availcast.sources.inputs import DEALS, LOG

logger = logging.getLogger(__name__)

# Maps each stage to its upstream dependencies.
STAGES = {
    "prepare": (),
    "forecast": ("prepare",),
    "charts": ("prepare", "forecast"),
    "report": ("prepare", "forecast"),
}

_OUTPUTS = (*prepare.OUTPUTS, *forecast.OUTPUTS, *charts.OUTPUTS, *report.OUTPUTS)

# Datasets whose row counts serve as a quick completeness check for a run.
_CONTROL_DATASETS = (
    prepare.LOG_TABLE,
    prepare.DEAL_TABLE,
    forecast.HISTORY,
    forecast.SEGMENTS,
    forecast.PLAN,
    forecast.SCENARIOS,
    charts.TREND,
    charts.IVT_BY_UNIT,
    report.SELL_THROUGH_TAB,
    report.SEGMENT_TAB,
    report.FORECAST_TAB,
    report.DEAL_MODEL_TAB,
)


class StageNotReadyError(RuntimeError):
    """Raised when a required upstream stage has not completed."""


class PresalesRun:
    """Runs the four pipeline stages for one input directory and one output directory."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        assumptions: Assumptions = STANDARD_ASSUMPTIONS,
    ) -> None:
        self.spark = spark
        self.input_dir = input_dir
        self.output_dir = output_dir
        self.assumptions = assumptions

    def run_unfinished(self) -> list[str]:
        """Run incomplete or stale stages in order and return their names."""
        executed_stages = []
        for stage in STAGES:
            if self.is_done(stage) and self._journal(stage).entry[
                "basis"
            ] == self._basis(stage):
                logger.info("Stage %s is up to date", stage)
            else:
                self.run_stage(stage)
                executed_stages.append(stage)
        return executed_stages

    def run_stage(self, stage: str) -> None:
        """Run one stage, even if it has already completed."""
        if missing := [
            upstream for upstream in STAGES[stage] if not self.is_done(upstream)
        ]:
            raise StageNotReadyError(
                f"Stage {stage} needs a finished {missing[0]} stage in {self.output_dir}"
            )
        logger.info("Running stage %s", stage)
        journal = self._journal(stage)
        done_entry = {
            "state": "done",
            "basis": self._basis(stage),
            "after": self._earlier_runs(stage),
        }
        journal.add({"state": "started"})
        self._write(stage)
        journal.add(done_entry)

    def is_done(self, stage: str) -> bool:
        """Check that a stage completed after its latest upstream runs and all its outputs exist."""
        entry = self._journal(stage).entry
        outputs = (dataset for dataset in _OUTPUTS if dataset.stage == stage)
        return (
            entry.get("state") == "done"
            and entry["after"] == self._earlier_runs(stage)
            and all(dataset.exists(self.spark, self.output_dir) for dataset in outputs)
        )

    def row_counts(self, stage: str | None = None) -> DataFrame:
        """Return the row counts of the control datasets for one stage, or for all stages."""
        counts = (
            dataset.read(self.spark, self.output_dir).agg(
                F.lit(dataset.stage).alias("stage"),
                F.lit(dataset.name).alias("dataset"),
                F.count("*").alias("row_count"),
            )
            for dataset in _CONTROL_DATASETS
            if stage in (None, dataset.stage)
        )
        return reduce(DataFrame.unionByName, counts)

    def _write(self, stage: str) -> None:
        spark, output_dir = self.spark, self.output_dir
        if stage == "prepare":
            flagged_log, deals = prepare.read_inputs(
                spark, self.input_dir, self.assumptions
            )
            prepare.write_store(flagged_log, deals, output_dir)
            return
        flagged_log = prepare.LOG_TABLE.read(spark, output_dir)
        deals = prepare.DEAL_TABLE.read(spark, output_dir)
        if stage == "forecast":
            forecast.write_forecast(
                LogRollups(flagged_log), deals, output_dir, self.assumptions
            )
        elif stage == "charts":
            sample, ivt_rates = run_concurrently(
                spark,
                lambda: charts.sample_prices(flagged_log),
                lambda: materialize(ivt_rate(flagged_log)),
            )
            charts.write_charts(sample, ivt_rates, output_dir)
        else:
            report.publish_report(deals, output_dir)

    def _earlier_runs(self, stage: str) -> list[int]:
        return [self._journal(upstream).number for upstream in STAGES[stage]]

    def _basis(self, stage: str) -> list:
        if stage != "prepare":
            return [repr(self.assumptions)]
        fingerprint = [str(self.assumptions.max_ctr), self.assumptions.max_velocity]
        for table in (LOG, DEALS):
            table.verify(self.spark, self.input_dir)
            fingerprint.append(
                StoragePath(self.spark, table.path(self.input_dir)).fingerprint()
            )
        return fingerprint

    def _journal(self, stage: str) -> Journal:
        return Journal(self.spark, f"{self.output_dir}/_stages/{stage}")


def presales_full_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = STANDARD_ASSUMPTIONS,
    stage: str | None = None,
) -> DataFrame:
    """Run all incomplete or stale stages, or a single stage, and return the output row counts."""
    run = PresalesRun(
        spark, input_dir, resolve_output_dir(spark, output_dir), assumptions
    )
    if stage is None:
        run.run_unfinished()
    else:
        run.run_stage(stage)
    return run.row_counts(stage)
