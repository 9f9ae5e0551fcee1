"""Current readings: the latest delivery of each meter-hour.

Meter data is re-sent: revised values arrive later with a later
``loaded_at``.  The current value of a meter-hour is the delivery with the
greatest ``loaded_at``; among equal load times the greatest usage wins (null
lowest), then the other columns decide, so the choice never depends on row
order.  Resolution is a ``groupBy`` with ``max(struct(...))``; because ``max`` is
associative, merging deliveries at once or in batches in any order gives the
same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from gridledger.functions import versions
from gridledger.functions.memo import shared
from gridledger.sources.tables import SCHEMAS

READING_KEY = ["account_number", "meter_number", "read_date", "hour"]
READING_COLUMNS = [
    "account_number", "meter_number", "read_date", "hour", "usage_kwh", "kvarh", "quality", "loaded_at",
]


def latest_per_key(readings: DataFrame) -> DataFrame:
    """One row per meter-hour key: the latest delivery, by the rule of this module."""
    # Struct order compares fields left to right; null sorts lowest.
    ranked = F.struct(
        F.col("loaded_at"), F.col("usage_kwh"), F.col("kvarh"), F.col("quality")
    )
    # Few deliveries repeat a meter-hour.  Comparing them where they are read as well would
    # sort every row twice, and large scan tasks would spill.
    resolved = readings.repartition(*READING_KEY).groupBy(*READING_KEY).agg(F.max(ranked).alias("_latest"))
    return resolved.select(
        *READING_KEY,
        F.col("_latest.usage_kwh").alias("usage_kwh"),
        F.col("_latest.kvarh").alias("kvarh"),
        F.col("_latest.quality").alias("quality"),
        F.col("_latest.loaded_at").alias("loaded_at"),
    )


def merge_readings(current: DataFrame | None, deliveries: DataFrame) -> DataFrame:
    """Upsert ``deliveries`` into ``current``: new keys are added, later deliveries replace."""
    rows = deliveries.select(*READING_COLUMNS)
    if current is not None:
        rows = current.select(*READING_COLUMNS).unionByName(rows)
    return latest_per_key(rows)


@shared
def current_readings(tables) -> DataFrame:
    """The current-readings view of all delivered meter data."""
    return latest_per_key(tables.meter_readings.select(*READING_COLUMNS))


@shared
def valid_current_readings(tables) -> DataFrame:
    """Current readings with an hour of 1 to 24 and a usage value: the input of load reports."""
    rows = current_readings(tables)
    return rows.filter(F.col("hour").between(1, 24) & F.col("usage_kwh").isNotNull())


MONTH = ["year", "month"]
MONTH_FIELDS = [StructField(c, IntegerType()) for c in MONTH]


def with_reading_month(df: DataFrame) -> DataFrame:
    return df.withColumns({"year": F.year("read_date"), "month": F.month("read_date")})


def upsert_readings(deliveries: DataFrame, table: str) -> DataFrame | None:
    """Merge ``deliveries`` into the current-readings table at ``table``, in place by key.

    The table is stored by reading month.  Only the months the deliveries
    touch are read back, resolved together with the deliveries and published
    together; other months are not touched, and a merge that stops midway
    leaves the table as it was.
    Because resolution keeps the latest delivery per key, merging the same
    deliveries twice, or in any order, gives the same table.  Returns the
    merged rows of the touched months, or None when there was nothing to merge.
    """
    spark = deliveries.sparkSession
    deliveries = with_reading_month(deliveries.select(*READING_COLUMNS))
    # The touched months are metadata (a few rows); they drive partition pruning.
    months = [(r.year, r.month) for r in deliveries.select(*MONTH).distinct().collect()]
    if not months:
        return None
    existing = versions.read(spark, table, deliveries.schema, months)
    rows = existing.unionByName(deliveries).select(*READING_COLUMNS)
    merged = with_reading_month(latest_per_key(rows))
    versions.publish(merged, table, months)
    return versions.read(spark, table, merged.schema, months)


#: Deliveries that a month gathers before they are merged into it.
MERGED_AT = 16


def _stored_schema() -> StructType:
    fields = {f.name: f for f in StructType.fromDDL(SCHEMAS["meter_readings"]).fields}
    return StructType([fields[c] for c in READING_COLUMNS] + MONTH_FIELDS)


def add_deliveries(deliveries: DataFrame, table: str) -> list[versions.Month]:
    """Add ``deliveries`` to the current-readings table at ``table``; returns the months they touch.

    Late rows touch many months, so no month is rewritten for them.  They are stored beside
    it and :func:`read_current` resolves them; a month that has gathered ``MERGED_AT``
    deliveries is merged.  Adding the same deliveries twice gives the same table.
    """
    spark, arrived = deliveries.sparkSession, f"{table}/arrived"
    months = versions.add(with_reading_month(deliveries.select(*READING_COLUMNS)), arrived)
    gathered = versions.folders_in_force(spark, arrived)
    full = [m for m in months if gathered[m] >= MERGED_AT]
    if full:
        upsert_readings(versions.read(spark, arrived, _stored_schema(), full), table)
        versions.publish(spark.createDataFrame([], _stored_schema()), arrived, full)
    return months


def read_current(spark, table: str, months: list[versions.Month] | None = None) -> DataFrame:
    """The current readings that :func:`upsert_readings` and :func:`add_deliveries` keep at ``table``, or some months of them."""
    schema = _stored_schema()
    merged = versions.months_in_force(spark, table).keys()
    arrived = versions.folders_in_force(spark, f"{table}/arrived").keys()
    if months is not None:
        merged, arrived = merged & set(months), arrived & set(months)
    rows = versions.read(spark, table, schema, merged - arrived).select(*READING_COLUMNS)
    if not arrived:
        return rows
    touched = versions.read(spark, table, schema, arrived).unionByName(versions.read(spark, f"{table}/arrived", schema, arrived))
    resolved = latest_per_key(touched.select(*READING_COLUMNS))
    return rows.unionByName(resolved) if merged - arrived else resolved
