"""The grid operator's invoice lines: which of them can be used.

A wrong line must not stop the month's bills.  Every job that needs periods, pools or energy
amounts reads the valid lines only; ingest stores the others with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.memo import shared

BILL_TYPES = ("I", "4Month")
POOL_CODES = ("ANCILLARY", "ADJUSTMENT", "ICAP", "ICAP_LHV")
ENERGY_CODE = "ENERGY"
BILL_KEY = ["bill_type", "year", "month", "charge_code", "zone_id"]


@shared
def judged_bill_lines(tables) -> DataFrame:
    """All lines with the ``reason`` why they can't be used, null for valid ones.

    A line is valid with a known bill type and charge code, a zone exactly on
    ENERGY lines, and no other well-formed line with its key; lines that share a
    key are all invalid, because nothing tells which one is right.  The table is
    fixed-size, so the key count is a window over it.
    """
    lines = tables.iso_bill_lines
    is_energy = F.col("charge_code") == F.lit(ENERGY_CODE)
    formed = (
        F.col("bill_type").isin(*BILL_TYPES)
        & F.col("charge_code").isin(*POOL_CODES, ENERGY_CODE)
        & (is_energy == F.col("zone_id").isNotNull())
    )
    lines = lines.withColumn("_formed", F.coalesce(formed, F.lit(False)))
    alike = F.count(F.lit(1)).over(Window.partitionBy("_formed", *BILL_KEY))
    reason = F.when(~F.col("_formed"), F.lit("malformed")).when(alike > 1, F.lit("duplicate_key"))
    return lines.withColumn("reason", reason).drop("_formed")


@shared
def valid_bill_lines(tables) -> DataFrame:
    return judged_bill_lines(tables).filter(F.col("reason").isNull()).drop("reason")
