"""Structured Streaming over meter deliveries.

Deliveries arrive as Parquet files in a landing folder.  Three streaming jobs
read them:

* :func:`start_current_readings` keeps the current-readings table (latest
  delivery per meter-hour) and, optionally, the hourly zone load derived from
  it.  Each micro-batch is stored beside the reading months it touches, and
  readers resolve the two.  Adding a batch is idempotent, so a micro-batch
  replayed after a failure changes nothing, and rows of any lateness are
  applied because no watermark drops them.
* :func:`start_late_arrivals` counts rows that arrive after their month was
  first billed.  Each micro-batch adds its own totals, once.

Progress lives in the checkpoint folder; restarting a job from the same
checkpoint resumes without loss or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from gridledger.functions.columns import utc_date
from gridledger.functions import versions
from gridledger.sources.current_readings import (
    MONTH,
    add_deliveries,
    read_current,
    with_reading_month,
)
from gridledger.sources.tables import SCHEMAS


def delivery_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Meter deliveries read as a stream, a few files per micro-batch, oldest files first.

    Without ``files_per_trigger`` a micro-batch takes all that has arrived.  Each one writes
    to all months it touches, so deliveries of many files should not be taken file by file.
    """
    stream = spark.readStream.schema(SCHEMAS["meter_readings"])
    if files_per_trigger is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    return stream.parquet(landing)


def merge_delivery_batch(
    batch: DataFrame,
    table: str,
    zone_load_table: str | None = None,
    accounts: DataFrame | None = None,
) -> None:
    """Merge one batch of deliveries into the current-readings table (and the zone load).

    The zone load of every touched month is recomputed from that month's
    merged current readings, so a revised delivery replaces its earlier
    contribution instead of adding to it.
    """
    months = add_deliveries(batch, table)
    if not months or zone_load_table is None or accounts is None:
        return
    current = read_current(batch.sparkSession, table, months).filter(F.col("hour").between(1, 24) & F.col("usage_kwh").isNotNull())
    load = (
        current.join(accounts.select("account_number", "zone_id"), "account_number")
        .groupBy("zone_id", "read_date", "hour")
        .agg(
            F.sum("usage_kwh").alias("kwh"),
            F.countDistinct("account_number").alias("accounts"),
            F.countDistinct("meter_number").alias("meters"),
        )
    )
    versions.publish(with_reading_month(load), zone_load_table, months)


def start_current_readings(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    zone_load_table: str | None = None,
    accounts: DataFrame | None = None,
    available_now: bool = True,
    files_per_trigger: int | None = 1,
) -> StreamingQuery:
    """Start the stream that keeps the current-readings table (and zone load) up to date."""
    stream = delivery_stream(spark, landing, files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda df, _: merge_delivery_batch(df, table, zone_load_table, accounts)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_zone_load(spark: SparkSession, table: str) -> DataFrame:
    """The hourly zone load that the stream keeps at ``table``."""
    fields = "zone_id int, read_date date, hour int, kwh double, accounts long, meters long, year int, month int"
    return versions.read(spark, table, StructType.fromDDL(fields)).drop("year", "month")


def late_rows(stream: DataFrame) -> DataFrame:
    """Rows whose UTC load date is on or after the first day of the second month after the read month."""
    first_billed = F.add_months(F.trunc(F.col("read_date"), "month"), 2)
    return stream.filter(utc_date(F.col("loaded_at")) >= first_billed)


_LATE_TOTALS = "stream string, batch long, year int, month int, account_number string, rows long, kwh double, last_loaded timestamp"


def _add_late_batch(batch: DataFrame, number: int, stream: str, table: str) -> None:
    """Add the totals of the late rows in ``batch``, marked with the stream and the batch they come from."""
    totals = with_reading_month(late_rows(batch)).groupBy(*MONTH, "account_number").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("usage_kwh").alias("kwh"), F.max("loaded_at").alias("last_loaded")
    )
    totals.select(F.lit(stream).alias("stream"), F.lit(number).cast("long").alias("batch"), "*").write.mode("append").parquet(table)


def start_late_arrivals(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_trigger: int | None = 1,
) -> StreamingQuery:
    """Start the stream that counts late rows per reading month and account.

    Each micro-batch reads its deliveries once and adds its totals to ``table``; a batch that is
    replayed after a failure adds them again under the same number.
    :func:`late_arrival_report` counts every batch once and rolls the totals up per month.
    """
    writer = delivery_stream(spark, landing, files_per_trigger).writeStream.foreachBatch(
        lambda df, number: _add_late_batch(df, number, checkpoint, table)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def late_arrival_report(spark: SparkSession, table: str) -> DataFrame:
    """Per reading month: late rows, their energy, accounts and the latest load time."""
    added = versions.read_if_written(spark, table, _LATE_TOTALS)
    if added is None:
        added = spark.createDataFrame([], _LATE_TOTALS)
    account = [*MONTH, "account_number"]
    newest = F.max(F.struct("rows", "kwh", "last_loaded")).alias("_s")
    # All three steps keep an account's rows together, so they move once.
    once = added.repartition("account_number").groupBy("stream", "batch", *account).agg(newest).select("stream", *account, "_s.*")
    streams = once.groupBy("stream", *account).agg(
        F.sum("rows").alias("rows"), F.sum("kwh").alias("kwh"), F.max("last_loaded").alias("last_loaded")
    )
    # A stream that started afresh has counted the same rows again; the one that saw most is right.
    totals = streams.groupBy(*account).agg(newest).select(*account, "_s.*")
    return totals.groupBy(*MONTH).agg(
        F.sum("rows").cast("bigint").alias("late_rows"),
        F.sum("kwh").alias("late_kwh"),
        F.count(F.lit(1)).alias("accounts"),
        F.max("last_loaded").alias("last_loaded"),
    ).select(F.col("year").cast("int"), F.col("month").cast("int"), "late_rows", "late_kwh", "accounts", "last_loaded")
