"""Readings delivered under an account number that the master does not have.

A mistyped or outdated number leaves energy unbilled.  The meter usually tells whose it
is: the account under which it delivers most of its other readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.columns import round_half_away
from gridledger.operators.usage import with_accounts
from gridledger.sources.current_readings import READING_COLUMNS, READING_KEY, with_reading_month

ACCOUNT_MONTH = ["account_number", "year", "month"]


def unmatched_readings(tables) -> DataFrame:
    """Readings whose number is not in the account master, with ``owner``, the account that their meter belongs to.

    The owner has the most readings of that meter among known accounts; without one, or with
    several that tie, it is null.
    """
    readings = with_reading_month(tables.meter_readings.select(*READING_COLUMNS))
    known = tables.accounts.select("account_number", F.lit(True).alias("known"))
    meters = readings.groupBy("account_number", "meter_number").agg(F.count(F.lit(1)).alias("n")).join(known, "account_number", "left")
    ranks = meters.filter("known").groupBy("meter_number", "n").agg(F.count(F.lit(1)).alias("ties"), F.min("account_number").alias("owner"))
    most = ranks.groupBy("meter_number").agg(F.max(F.struct("n", "ties", "owner")).alias("most"))
    owners = most.select("meter_number", F.when(F.col("most.ties") == 1, F.col("most.owner")).alias("owner"))
    lost = meters.filter("known is null").select("account_number", "meter_number").join(owners, "meter_number", "left")
    return with_accounts(readings, lost, "read_date", "hour", on=("account_number", "meter_number"))


def recovered_usage(tables, reassigned: DataFrame) -> DataFrame:
    """What each owner's monthly usage gains from ``reassigned`` (rows of :func:`unmatched_readings` with an owner).

    An hour delivered under both numbers counts once, with its later delivery, so a revision
    can also lower the usage.
    """
    given = reassigned.drop("account_number").withColumnRenamed("owner", "account_number")
    gains = given.groupBy(*ACCOUNT_MONTH).agg(F.count(F.lit(1)).alias("reassigned_rows"))
    readings = with_reading_month(tables.meter_readings.select(*READING_COLUMNS))
    own = with_accounts(readings, gains.select(*ACCOUNT_MONTH), "meter_number", "read_date", on=tuple(ACCOUNT_MONTH))
    rows = own.withColumn("own", F.lit(True)).unionByName(given.withColumn("own", F.lit(False)))
    delivery = F.struct("loaded_at", "usage_kwh", "kvarh", "quality")
    resolved = rows.groupBy(*READING_KEY, "year", "month").agg(F.max(F.when(F.col("own"), delivery)).alias("before"), F.max(delivery).alias("after"))
    sums = resolved.groupBy(*ACCOUNT_MONTH).agg(
        *[F.coalesce(F.sum(f"{state}.usage_kwh"), F.lit(0.0)).alias(f"kwh_{state}") for state in ("before", "after")]
    )
    return sums.join(gains, ACCOUNT_MONTH).select(
        *ACCOUNT_MONTH, "reassigned_rows", "kwh_before", "kwh_after",
        round_half_away(F.col("kwh_after") - F.col("kwh_before"), 3).alias("recovered_kwh"),
    )
