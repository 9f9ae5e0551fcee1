"""Each zone's load of the next day, hour by hour, from what was known when power is bought.

Power for a day is bought the day before, while readings arrive days later and are revised
after that.  A forecast may therefore only see the deliveries loaded before the day of
purchase, also when it is made again for days long past.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.columns import utc_date
from gridledger.operators.usage import with_accounts
from gridledger.sources.current_readings import READING_KEY

ZONE_HOUR = ["zone_id", "read_date", "hour"]
#: Days of history that a forecast looks back on.
HISTORY_DAYS = 56
#: Days from the last delivery that a forecast can see to the day it is for.
DAYS_AHEAD = 2


def known_loads(tables) -> DataFrame:
    """Every zone-hour's load as it was known from ``known_from`` until before ``known_until`` (null: still).

    Each delivery changes its zone-hour by the difference to the one it replaces, so the readings are
    reduced to daily changes once, instead of being resolved anew for each day of purchase.
    """
    readings = tables.meter_readings.filter(F.col("hour").between(1, 24))
    delivery = F.max(F.struct("loaded_at", "usage_kwh", "kvarh", "quality")).alias("last")
    daily = readings.withColumn("known_from", utc_date(F.col("loaded_at"))).groupBy(*READING_KEY, "known_from").agg(delivery)
    usage, same_hour = F.col("last.usage_kwh"), Window.partitionBy(*READING_KEY).orderBy("known_from")
    states = daily.select(
        *READING_KEY, "known_from", F.coalesce(usage, F.lit(0.0)).alias("kwh"), usage.isNotNull().cast("int").alias("present")
    )
    changes = states.select(
        *READING_KEY, "known_from", *[(F.col(c) - F.coalesce(F.lag(c).over(same_hour), F.lit(0))).alias(c) for c in ("kwh", "present")]
    )
    placed = with_accounts(changes, tables.accounts.select("account_number", "zone_id"), "meter_number", "read_date")
    summed = placed.groupBy(*ZONE_HOUR, "known_from").agg(F.sum("kwh").alias("kwh"), F.sum("present").alias("present"))
    in_order = Window.partitionBy(*ZONE_HOUR).orderBy("known_from")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    return summed.select(
        *ZONE_HOUR, "known_from", F.lead("known_from").over(in_order).alias("known_until"),
        F.sum("kwh").over(so_far).alias("kwh"), F.sum("present").over(so_far).alias("present"),
    ).filter("present > 0").drop("present")


def day_ahead_load(loads: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``expected_kwh`` for each zone in ``loads`` (of :func:`known_loads`), day from ``first`` to ``last`` and hour.

    It is the median of the hour's known loads on days of the same kind (working day or weekend) within
    ``HISTORY_DAYS``, which single faulty readings do not move.  Without any, days of the other kind count,
    then the last forecast of the hour, then 0.
    """
    begin = F.greatest(F.date_add("known_from", DAYS_AHEAD), F.date_add("read_date", DAYS_AHEAD))
    # A load that a later delivery corrects stands until the day before that one is seen.
    end = F.least(F.date_add("read_date", HISTORY_DAYS), F.date_add("known_until", DAYS_AHEAD - 1), F.lit(last))
    seen = loads.withColumns({"begin": begin, "end": end}).filter("begin <= end")
    seen = seen.select("zone_id", "hour", "kwh", F.col("read_date").alias("seen_date"), F.explode(F.sequence("begin", "end")).alias("read_date"))
    alike = (F.weekday("seen_date") >= 5) == (F.weekday("read_date") >= 5)
    usual = seen.groupBy(*ZONE_HOUR).agg(F.coalesce(F.median(F.when(alike, F.col("kwh"))), F.median("kwh")).alias("usual"))

    hours = loads.select("zone_id").distinct().withColumn("hour", F.explode(F.sequence(F.lit(1), F.lit(24))))
    start = F.least(F.lit(first), F.min("read_date"))
    # Earlier days are forecast too, for the last forecast of hours that have since had no load.
    days = loads.agg(F.explode(F.sequence(start, F.lit(last))).alias("read_date"))
    wanted = hours.join(F.broadcast(days))
    earlier = Window.partitionBy("zone_id", "hour").orderBy("read_date").rowsBetween(Window.unboundedPreceding, 0)
    filled = wanted.join(usual, ZONE_HOUR, "left").withColumn("expected_kwh", F.coalesce(F.last("usual", True).over(earlier), F.lit(0.0)))
    return filled.filter(F.col("read_date") >= F.lit(first)).select(*ZONE_HOUR, "expected_kwh")


def forecast_errors(forecast: DataFrame, loads: DataFrame) -> DataFrame:
    """Per month, mean and median error of ``forecast`` and of repeating the load of a week earlier, against the final load.

    Only hours with a load on both days count.
    """
    final = loads.filter("known_until is null").select(*ZONE_HOUR, "kwh")
    week_earlier = final.select("zone_id", F.date_add("read_date", 7).alias("read_date"), "hour", F.col("kwh").alias("repeated_kwh"))
    rows = forecast.join(final, ZONE_HOUR).join(week_earlier, ZONE_HOUR)
    errors = {"forecast": F.abs(F.col("expected_kwh") - F.col("kwh")), "week_earlier": F.abs(F.col("repeated_kwh") - F.col("kwh"))}
    return rows.groupBy(F.year("read_date").alias("year"), F.month("read_date").alias("month")).agg(
        F.count(F.lit(1)).alias("hours"),
        *[F.mean(e).alias(f"{name}_mean_error") for name, e in errors.items()],
        *[F.median(e).alias(f"{name}_median_error") for name, e in errors.items()],
    )
