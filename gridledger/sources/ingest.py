"""Validated ingest of delivered tables: clean rows to tables, invalid rows to quarantine.

Each ingest returns its clean and quarantined rows as lazy frames, and a
``write_*`` function stores them.  One run ingests one complete delivery
snapshot and replaces the output tables, so a rerun on the same input leaves
them unchanged.  Every input row lands in exactly one of the two outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.memo import shared

from gridledger.operators import rules
from gridledger.operators.bill_lines import ENERGY_CODE, judged_bill_lines, valid_bill_lines
from gridledger.operators.rates import bill_pools
from gridledger.sources.current_readings import READING_COLUMNS

READING_REASONS = ("unknown_account", "bad_hour", "bad_usage")


def meter_reading_ingest(tables) -> tuple[DataFrame, DataFrame]:
    """Split delivered readings into distinct clean rows and distinct quarantined rows.

    A row is clean when its account number equals a known account exactly (no
    trimming), its hour is 1 to 24 and its usage is present and not negative.
    Quarantined rows carry the first failing test as ``reason``.
    """
    rows = tables.meter_readings.select(*READING_COLUMNS).distinct()
    known = tables.accounts.select("account_number", F.lit(True).alias("_known"))
    rows = rows.join(known, "account_number", "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_account"))
        .when(~F.coalesce(F.col("hour").between(1, 24), F.lit(False)), F.lit("bad_hour"))
        .when(F.col("usage_kwh").isNull() | (F.col("usage_kwh") < 0), F.lit("bad_usage"))
    )
    rows = rows.withColumn("reason", reason)
    clean = rows.filter(F.col("reason").isNull()).select(
        *READING_COLUMNS, F.year("read_date").alias("year"), F.month("read_date").alias("month")
    )
    quarantine = rows.filter(F.col("reason").isNotNull()).select(*READING_COLUMNS, "reason")
    return clean, quarantine


def write_meter_reading_ingest(tables, out: str) -> tuple[str, str]:
    clean, quarantine = meter_reading_ingest(tables)
    clean_path, quarantine_path = f"{out}/meter_readings_clean", f"{out}/meter_readings_quarantine"
    clean.write.mode("overwrite").partitionBy("year", "month").parquet(clean_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return clean_path, quarantine_path


ACCOUNT_REASONS = (
    "unknown_utility", "unlabelled_zone", "cancel_before_go_live", "missing_voltage",
    "missing_service_class",
)


def account_ingest(tables) -> DataFrame:
    """Every account with ``valid`` and the list of reasons that make it unusable, in a fixed order."""
    zones = tables.zones.select("zone_id", F.lit(True).alias("_labelled")).distinct()
    rows = tables.accounts.join(F.broadcast(zones), "zone_id", "left")
    checks = {
        "unknown_utility": ~F.coalesce(rules.is_served(F.col("utility_id")), F.lit(False)),
        "unlabelled_zone": F.col("_labelled").isNull(),
        "cancel_before_go_live": F.coalesce(F.col("cancel_date") < F.col("go_live_date"), F.lit(False)),
        "missing_voltage": F.col("voltage_level").isNull(),
        "missing_service_class": F.col("service_class").isNull() | (F.trim(F.col("service_class")) == F.lit("")),
    }
    reasons = F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in ACCOUNT_REASONS]))
    rows = rows.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)
    return rows.drop("_labelled")


def write_account_ingest(tables, out: str) -> tuple[str, str]:
    rows = account_ingest(tables)
    columns = tables.accounts.columns
    valid_path, quarantine_path = f"{out}/accounts", f"{out}/accounts_quarantine"
    rows.filter(F.col("valid")).select(*columns).write.mode("overwrite").parquet(valid_path)
    rows.filter(~F.col("valid")).select(*columns, "reasons").write.mode("overwrite").parquet(quarantine_path)
    return valid_path, quarantine_path


PEAK_COLUMNS = ["account_number", "date_start", "date_end", "peak_date", "peak_hour", "capacity_kw", "import_id"]


@shared
def peak_ingest(tables) -> tuple[DataFrame, DataFrame]:
    """Resolved peak tags (latest import per account and capability year) and malformed rows.

    A tag is well formed when it runs from 1 May to 30 April of the next year.
    The latest import wins; equal imports are broken by the greater capacity,
    null lowest.  Resolution is a ``groupBy`` on (account, year start).
    """
    peaks = tables.iso_peaks.select(*PEAK_COLUMNS)
    start = F.col("date_start")
    well_formed = (
        (F.month(start) == F.lit(rules.CAPABILITY_YEAR_FIRST_MONTH))
        & (F.dayofmonth(start) == F.lit(1))
        & (F.col("date_end") == F.date_sub(F.add_months(start, 12), 1))
    )
    malformed = peaks.filter(~well_formed)
    ranked = F.struct("import_id", "capacity_kw", "date_end", "peak_date", "peak_hour")
    resolved = (
        peaks.filter(well_formed)
        .groupBy("account_number", "date_start")
        .agg(F.max(ranked).alias("_t"))
        .select(
            "account_number", "date_start", "_t.date_end", "_t.peak_date", "_t.peak_hour",
            "_t.capacity_kw", "_t.import_id",
        )
    )
    return resolved, malformed


def write_peak_ingest(tables, out: str) -> tuple[str, str]:
    resolved, malformed = peak_ingest(tables)
    tags_path, quarantine_path = f"{out}/peak_tags", f"{out}/peak_tags_quarantine"
    resolved.write.mode("overwrite").parquet(tags_path)
    malformed.write.mode("overwrite").parquet(quarantine_path)
    return tags_path, quarantine_path


def bill_line_ingest(tables) -> tuple[DataFrame, DataFrame]:
    """Valid invoice lines, and invalid ones with the reason."""
    return valid_bill_lines(tables), judged_bill_lines(tables).filter(F.col("reason").isNotNull())


def zone_energy_table(valid_lines: DataFrame) -> DataFrame:
    return valid_lines.filter(F.col("charge_code") == F.lit(ENERGY_CODE)).select(
        "bill_type", "year", "month", "zone_id", F.col("amount").alias("energy_cost")
    )


def write_bill_line_ingest(tables, out: str) -> dict[str, str]:
    valid, invalid = bill_line_ingest(tables)
    paths = {
        "quarantine": f"{out}/bill_lines_quarantine",
        "bill_pool": f"{out}/bill_pool",
        "bill_energy": f"{out}/bill_energy",
    }
    invalid.write.mode("overwrite").parquet(paths["quarantine"])
    bill_pools(tables).write.mode("overwrite").parquet(paths["bill_pool"])
    zone_energy_table(valid).write.mode("overwrite").parquet(paths["bill_energy"])
    return paths
