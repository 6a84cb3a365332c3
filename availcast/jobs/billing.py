"""Monthly billing job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from availcast.operators import deliveries
from availcast.plans.common import load_flagged_log
from availcast.session import materialize_as_table, resolve_output_dir
from availcast.sources.datasets import Dataset, write_datasets
from availcast.sources.inputs import DEALS, DELIVERIES
from availcast.sources.schemas import DATE, LONG, MONEY_TOTAL, TEXT, columns

INVOICES = Dataset(
    "billing/invoices",
    columns(
        rfp_id=TEXT,
        month_start=DATE,
        delivered=LONG,
        invalid_impressions=LONG,
        billable=LONG,
        over_delivered=LONG,
        amount_inr=MONEY_TOTAL,
    ),
    "parquet",
)
QUARANTINE = Dataset(
    "billing/unmatched_deliveries",
    columns(
        delivery_id=LONG,
        log_id=LONG,
        rfp_id=TEXT,
        impressions_delivered=LONG,
        reason=TEXT,
    ),
    "parquet",
)


def deal_invoices(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bill each deal by month for its valid delivered impressions, up to the booked volume.

    Deliveries missing a log row or a booked deal are quarantined with a reason. Each run overwrites
    the invoices and the quarantine together, which prevents double billing and picks up
    late-arriving matches.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    joined = deliveries.join_deliveries_to_log(
        DELIVERIES.read(spark, input_dir), load_flagged_log(spark, input_dir)
    )
    enriched = materialize_as_table(
        deliveries.with_billing_terms(joined, DEALS.read(spark, input_dir))
    )
    is_matched = F.col("reason").isNull()
    outputs = {
        INVOICES: deliveries.monthly_invoices(enriched.filter(is_matched)),
        QUARANTINE: enriched.filter(~is_matched),
    }
    write_datasets(spark, outputs, output_dir)
    return INVOICES.read(spark, output_dir)
