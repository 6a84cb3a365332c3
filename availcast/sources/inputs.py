"""Input table definitions. Each is a ``NAME.parquet`` file or directory in the input directory."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from availcast.sources.filesystem import StoragePath
from availcast.sources.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INSTANT,
    LONG,
    MONEY,
    RATE,
    TEXT,
    columns,
    require_columns,
)


@dataclass(frozen=True)
class InputTable:
    """An input table's name and declared schema."""

    name: str
    schema: StructType
    _verified: set[str] = field(default_factory=set, repr=False, compare=False)

    def path(self, input_dir: str) -> str:
        return f"{input_dir}/{self.name}.parquet"

    def is_folder(self, spark: SparkSession, input_dir: str) -> bool:
        return StoragePath(spark, self.path(input_dir)).is_folder()

    def verify(self, spark: SparkSession, input_dir: str) -> None:
        """Validate the table's existence and schema, as missing columns silently read as nulls.

        Reading a Parquet footer triggers a Spark job, so unchanged tables are validated only once.
        """
        location = StoragePath(spark, self.path(input_dir))
        if not location.exists():
            raise FileNotFoundError(
                f"Input table {self.name} is missing: {location.path}"
            )
        cache_key = location.stamp()
        if cache_key not in self._verified:
            require_columns(
                spark.read.parquet(location.path).schema, self.schema, location.path
            )
            self._verified.add(cache_key)

    def read(self, spark: SparkSession, input_dir: str) -> DataFrame:
        self.verify(spark, input_dir)
        return spark.read.schema(self.schema).parquet(self.path(input_dir))

    def stream(
        self, spark: SparkSession, input_dir: str, files_per_batch: int
    ) -> DataFrame:
        """Return a streaming DataFrame over the table's existing and newly added files."""
        self.verify(spark, input_dir)
        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        if self.is_folder(spark, input_dir):
            return reader.parquet(self.path(input_dir)).select(*self.schema.names)
        # The streaming file source accepts a single file only through a glob pattern.
        return reader.parquet(f"{input_dir}/{{{self.name}.parquet}}")


LOG_GRAIN = {
    "week_start": DATE,
    "ad_unit": TEXT,
    "device_type": TEXT,
    "user_segment": TEXT,
}
LOG_MEASURES = {
    "impressions_available": LONG,
    "impressions_served": LONG,
    "revenue_inr": MONEY,
    "cpm_inr": MONEY,
    "sell_through_rate": RATE,
    "ctr_simulated": RATE,
    "imp_velocity_per_hr": DOUBLE,
}
LOG_RECORD = {"log_id": LONG, **LOG_GRAIN, **LOG_MEASURES}
DEAL_RECORD = {
    "rfp_id": TEXT,
    "advertiser": TEXT,
    "target_segment": TEXT,
    "target_device": TEXT,
    "start_date": DATE,
    "end_date": DATE,
    "committed_impressions": LONG,
    "agreed_cpm_inr": MONEY,
    "deal_type": TEXT,
}
PROPOSAL = columns(
    rfp_id=TEXT,
    target_segment=TEXT,
    target_device=TEXT,
    start_date=DATE,
    end_date=DATE,
    committed_impressions=LONG,
)

LOG = InputTable("inventory_log", columns(**LOG_RECORD, logged_at=INSTANT))
RESTATEMENTS = InputTable(
    "log_restatements",
    columns(restatement_id=LONG, restated_at=INSTANT, is_void=BOOLEAN, **LOG_RECORD),
)
EXPORT_LINES = InputTable(
    "log_export_lines", columns(line_id=LONG, file_name=TEXT, line_text=TEXT)
)
AUDITS = InputTable("ivt_audits", columns(log_id=LONG, audited_on=DATE, is_bot=BOOLEAN))
REQUESTS = InputTable(
    "ad_requests",
    columns(
        request_id=LONG,
        requested_at=INSTANT,
        received_at=INSTANT,
        visitor_id=LONG,
        ad_unit=TEXT,
        device_type=TEXT,
        user_segment=TEXT,
        is_served=BOOLEAN,
        is_clicked=BOOLEAN,
        cpm_inr=MONEY,
    ),
)
DEALS = InputTable("rfp_commitments", columns(**DEAL_RECORD, booked_at=INSTANT))
DEAL_CHANGES = InputTable(
    "rfp_changes",
    columns(change_id=LONG, changed_at=INSTANT, is_cancel=BOOLEAN, **DEAL_RECORD),
)
DELIVERIES = InputTable(
    "deal_deliveries",
    columns(
        delivery_id=LONG,
        reported_at=INSTANT,
        log_id=LONG,
        rfp_id=TEXT,
        impressions_delivered=LONG,
    ),
)
AD_UNITS = InputTable(
    "ad_units",
    columns(
        ad_unit=TEXT,
        ad_format=TEXT,
        market=TEXT,
        base_cpm_inr=MONEY,
        weekly_capacity=LONG,
        base_fill_rate=RATE,
    ),
)
DEVICE_SHARES = InputTable(
    "device_shares", columns(ad_unit=TEXT, device_type=TEXT, device_share=RATE)
)
SEGMENT_SHARES = InputTable(
    "segment_shares", columns(ad_unit=TEXT, user_segment=TEXT, segment_share=RATE)
)
CALENDAR = InputTable(
    "traffic_calendar",
    columns(entry_id=LONG, market=TEXT, week_start=DATE, event_name=TEXT, factor=RATE),
)
