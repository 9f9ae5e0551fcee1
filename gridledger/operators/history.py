"""Account attributes by date: which utility, zone and voltage were in force when.

Attributes come as dated entries, some of them corrected by later ones for the same date.
An account has few entries, so all steps here group or order within an account.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.memo import shared
from gridledger.operators.periods import Calendar

#: Name in reports of each dated attribute.
ATTRIBUTES = {"utility_id": "utility", "zone_id": "zone", "voltage_level": "voltage"}


@shared
def account_versions(tables) -> DataFrame:
    """One row per account and effective date, by the entry recorded last; ``until`` is the next version's date.

    Entries recorded at the same time are decided by the greatest utility, zone and voltage.
    """
    latest = F.max(F.struct("recorded_at", *ATTRIBUTES)).alias("_latest")
    found = tables.account_history.groupBy("account_number", "effective_date").agg(latest)
    following = F.lead("effective_date").over(Window.partitionBy("account_number").orderBy("effective_date"))
    return found.select("account_number", "effective_date", *[F.col(f"_latest.{c}").alias(c) for c in ATTRIBUTES], following.alias("until"))


def account_move_history(tables) -> DataFrame:
    """Accounts that changed utility, zone or voltage, with every unbroken stretch of each attribute.

    A value that returns later starts a new stretch, and null is a value like any other.
    ``first_month`` and ``last_month`` are the months of the stretch's first and last day;
    the stretch in force today has no last month.
    """
    values = F.array(*[F.struct(F.lit(name).alias("attribute"), F.col(c).alias("value")) for c, name in ATTRIBUTES.items()])
    rows = account_versions(tables).select("account_number", "effective_date", F.explode(values).alias("_v")).select("account_number", "effective_date", "_v.*")
    by_date = Window.partitionBy("account_number", "attribute").orderBy("effective_date")
    first = F.row_number().over(by_date) == 1
    changed = ~F.col("value").eqNullSafe(F.lag("value").over(by_date))
    starts = rows.withColumns({"_first": first, "_changed": changed}).filter("_first or _changed")
    starts = starts.withColumn("_until", F.lead("effective_date").over(by_date))
    moved = F.max(~F.col("_first")).over(Window.partitionBy("account_number"))
    return starts.withColumn("_moved", moved).filter("_moved").select(
        "account_number", "attribute", F.col("effective_date").alias("valid_from"), "value",
        F.trunc("effective_date", "month").alias("first_month"), F.trunc(F.date_sub("_until", 1), "month").alias("last_month"),
    )


def _differs() -> Column:
    """Were other attributes in force than the account master has?"""
    return reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"now_{c}")) for c in ATTRIBUTES])


def attributes_of_moved_months(tables, cal: Calendar) -> DataFrame:
    """The attributes in force in every account-month that has a day on which they differ from the master's.

    One row per stretch of days (``since`` up to, not including, ``until``) in the month, as
    ``utility_id``, ``zone_id`` and ``voltage_level``; the master's values apply before an
    account's first version.
    """
    master = tables.accounts.select("account_number", *[F.col(c).alias(f"now_{c}") for c in ATTRIBUTES])
    versions = account_versions(tables).withColumnRenamed("effective_date", "since")
    earliest = versions.groupBy("account_number").agg(F.min("since").alias("until")).join(master, "account_number")
    before = earliest.select("account_number", F.lit(cal.lo).alias("since"), *[F.col(f"now_{c}").alias(c) for c in ATTRIBUTES], "until")
    spans = versions.unionByName(before).withColumns(
        {"since": F.greatest("since", F.lit(cal.lo)), "until": F.least(F.coalesce("until", F.lit(cal.hi)), F.lit(cal.hi))}
    ).filter(F.col("since") < F.col("until"))
    months = F.sequence(F.trunc("since", "month"), F.trunc(F.date_sub("until", 1), "month"), F.expr("interval 1 month"))
    spans = spans.withColumn("_month", F.explode(months)).withColumns({"year": F.year("_month"), "month": F.month("_month")}).drop("_month")
    spans = cal.restrict(spans).join(master, "account_number")
    moved = F.max(_differs()).over(Window.partitionBy("account_number", "year", "month"))
    return spans.withColumn("_moved", moved).filter("_moved").select("account_number", "year", "month", "since", "until", *ATTRIBUTES)
