"""Reports over meter readings: load, completeness, delivery quality and outliers.

All of them start from the readings table and reach their grain by
aggregation.  Where a report needs a distinct count or a per-group statistic,
it first aggregates to the finer key (meter-hour, meter-day, account-hour),
so every shuffle carries partially aggregated rows and a hot account is
spread over many keys instead of landing in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.memo import shared

from gridledger.functions.columns import ratio, utc_date
from gridledger.sources.current_readings import READING_COLUMNS, current_readings, valid_current_readings


def _month(df: DataFrame, date_col: str = "read_date") -> DataFrame:
    return df.withColumns({"year": F.year(date_col), "month": F.month(date_col)})


@shared
def monthly_account_usage(tables) -> DataFrame:
    """Per account and month of current readings: energy, account-hours, meters, peak and load factor.

    The account-hour load sums the account's meters for one date and hour;
    ``load_factor = kwh / (peak x 24 x days in month)``.
    """
    rows = _month(valid_current_readings(tables))
    keys = ["account_number", "year", "month"]
    hourly = rows.groupBy(*keys, "read_date", "hour").agg(F.sum("usage_kwh").alias("load"))
    monthly = hourly.groupBy(*keys).agg(
        F.sum("load").alias("kwh"), F.count(F.lit(1)).alias("hours"), F.max("load").alias("peak_kwh")
    )
    meters = rows.select(*keys, "meter_number").distinct().groupBy(*keys).agg(
        F.count(F.lit(1)).alias("meters")
    )
    out = monthly.join(meters, keys)
    start = F.make_date(F.col("year"), F.col("month"), F.lit(1))
    days = F.datediff(F.add_months(start, 1), start)
    load_factor = F.when(
        F.col("peak_kwh") > 0, ratio(F.col("kwh"), F.col("peak_kwh") * F.lit(24.0) * days)
    )
    return out.select(
        *keys, "kwh", "hours", "meters", "peak_kwh", load_factor.alias("load_factor")
    )


def zone_hourly_load(tables, readings: DataFrame | None = None) -> DataFrame:
    """Hourly metered load per zone from current readings of known accounts."""
    rows = readings if readings is not None else valid_current_readings(tables)
    accounts = tables.accounts.select("account_number", "zone_id")
    rows = rows.join(accounts, "account_number")
    keys = ["zone_id", "read_date", "hour"]
    return rows.groupBy(*keys).agg(
        F.sum("usage_kwh").alias("kwh"),
        F.countDistinct("account_number").alias("accounts"),
        F.countDistinct("meter_number").alias("meters"),
    )


def reading_completeness(tables) -> DataFrame:
    """Per meter and month: days with data, hourly readings present and missing, bad hours.

    Clock changes are not adjusted for: a spring-forward day shows one
    missing hour and a fall-back day's second hour 2 is not extra.
    """
    rows = _month(tables.meter_readings.select("account_number", "meter_number", "read_date", "hour"))
    meter_month = ["account_number", "meter_number", "year", "month"]
    valid = F.col("hour").between(1, 24)
    per_hour = rows.groupBy(*meter_month, "read_date", "hour").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_hour.groupBy(*meter_month, "read_date").agg(
        F.count(F.when(valid, F.lit(1))).alias("present"),
        F.sum(F.when(~valid, F.col("n")).otherwise(F.lit(0))).alias("bad"),
    )
    out = per_day.groupBy(*meter_month).agg(
        F.count(F.lit(1)).cast("int").alias("active_days"),
        F.sum("present").cast("int").alias("present_hours"),
        F.sum("bad").cast("bigint").alias("bad_hours"),
    )
    return out.select(
        *meter_month,
        "active_days",
        "present_hours",
        (F.col("active_days") * F.lit(24) - F.col("present_hours")).cast("int").alias("missing_in_days"),
        "bad_hours",
    )


def duplicate_reading_report(tables) -> DataFrame:
    """Per account and month: rows, exact repeats, meter-hours delivered twice, and conflicting ones."""
    rows = tables.meter_readings.select(*READING_COLUMNS)
    distinct_rows = rows.groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_key = distinct_rows.groupBy("account_number", "meter_number", "read_date", "hour").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct("usage_kwh").alias("usage_values"),
    )
    per_key = _month(per_key)
    out = per_key.groupBy("account_number", "year", "month").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum(F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("exact_repeats"),
        F.count(F.when(F.col("distinct_rows") >= 2, F.lit(1))).alias("multi_delivered"),
        F.count(F.when(F.col("usage_values") >= 2, F.lit(1))).alias("conflicting"),
    )
    return out


LATENESS_BANDS = (("0-7", 7), ("8-30", 30), ("31-120", 120))
LAST_BAND = "121+"


def late_reading_report(tables) -> DataFrame:
    """Rows and energy per reading month and lateness band (days from read date to UTC load date)."""
    rows = tables.meter_readings.select("account_number", "read_date", "usage_kwh", "loaded_at")
    lag = F.datediff(utc_date(F.col("loaded_at")), F.col("read_date"))
    band = None
    for label, upper in LATENESS_BANDS:
        band = F.when(lag <= upper, F.lit(label)) if band is None else band.when(lag <= upper, F.lit(label))
    rows = _month(rows).withColumn("band", band.otherwise(F.lit(LAST_BAND)))
    return rows.groupBy("year", "month", "band").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("usage_kwh").alias("kwh"),
        F.countDistinct("account_number").alias("accounts"),
    )


def estimated_reading_share(tables) -> DataFrame:
    """Share of each account's monthly current readings that the utility estimated."""
    rows = _month(current_readings(tables))
    quality = F.upper(F.trim(F.col("quality")))
    out = rows.groupBy("account_number", "year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(quality == F.lit("E"), F.lit(1))).alias("estimated"),
        F.count(F.when(F.col("quality").isNull(), F.lit(1))).alias("unknown"),
    )
    return out.withColumn("share", ratio(F.col("estimated"), F.col("rows")))


def metered_vs_recorded_usage(tables) -> DataFrame:
    """Each recorded account-month against the usage metered in that month (current readings)."""
    rows = _month(current_readings(tables))
    metered = rows.groupBy("account_number", "year", "month").agg(F.sum("usage_kwh").alias("metered_kwh"))
    recorded = tables.account_months.select("account_number", "year", "month", "original_kwh")
    out = recorded.join(metered, ["account_number", "year", "month"], "left")
    return out.select(
        "account_number", "year", "month", "original_kwh", "metered_kwh",
        (F.col("metered_kwh") - F.col("original_kwh")).alias("difference"),
        ratio(F.col("metered_kwh"), F.col("original_kwh")).alias("ratio"),
    )


def usage_anomaly_flags(tables, threshold: float = 10.0) -> DataFrame:
    """Current readings that are negative, or far from the meter's median in units of its MAD.

    Per meter, ``med`` is the exact median usage and ``mad`` the median absolute
    deviation from it.  A meter holds at most one current row per hour of the
    data's time span, so each per-meter median is bounded by the span, not by
    the size of the data.
    """
    rows = valid_current_readings(tables).select(
        "account_number", "meter_number", "read_date", "hour", "usage_kwh"
    )
    meter = ["account_number", "meter_number"]
    med = rows.groupBy(*meter).agg(F.median("usage_kwh").alias("med"))
    rows = rows.join(med, meter)
    rows = rows.withColumn("_dev", F.abs(F.col("usage_kwh") - F.col("med")))
    mad = rows.groupBy(*meter).agg(F.median("_dev").alias("mad"))
    rows = rows.join(mad, meter)
    reason = F.when(F.col("usage_kwh") < 0, F.lit("negative")).when(
        (F.col("mad") > 0) & (F.col("_dev") > F.lit(threshold) * F.col("mad")), F.lit("outlier")
    )
    rows = rows.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return rows.select(
        "account_number", "meter_number", "read_date", "hour", "usage_kwh", "med", "mad", "reason"
    )


def missing_hour_imputation(tables, min_hours: int = 20) -> DataFrame:
    """Interpolated usage for the absent hours of meter-days with 20 to 23 hours present.

    Between two present hours the value is linear in the hour; before the first
    or after the last present hour it repeats that hour's value.  Each
    meter-day holds at most 24 rows, so the windows below are small.
    """
    rows = valid_current_readings(tables).filter(F.col("usage_kwh") >= 0)
    day = ["account_number", "meter_number", "read_date"]
    # One value per present hour (current readings already hold one row per meter-hour).
    present = rows.select(*day, "hour", "usage_kwh")
    counts = present.groupBy(*day).agg(F.count(F.lit(1)).alias("n"))
    days = counts.filter((F.col("n") >= min_hours) & (F.col("n") < 24)).select(*day)
    grid = days.withColumn("hour", F.explode(F.sequence(F.lit(1), F.lit(24))))
    filled = grid.join(present, [*day, "hour"], "left")
    ordered = Window.partitionBy(*day).orderBy("hour")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    after = ordered.rowsBetween(1, Window.unboundedFollowing)
    known_hour = F.when(F.col("usage_kwh").isNotNull(), F.col("hour"))
    filled = filled.withColumns(
        {
            "_h0": F.last(known_hour, ignorenulls=True).over(before),
            "_v0": F.last("usage_kwh", ignorenulls=True).over(before),
            "_h1": F.first(known_hour, ignorenulls=True).over(after),
            "_v1": F.first("usage_kwh", ignorenulls=True).over(after),
        }
    )
    gaps = filled.filter(F.col("usage_kwh").isNull())
    span = (F.col("_h1") - F.col("_h0")).cast("double")
    interpolated = F.col("_v0") + (F.col("_v1") - F.col("_v0")) * (F.col("hour") - F.col("_h0")) / span
    value = (
        F.when(F.col("_h0").isNull(), F.col("_v1"))
        .when(F.col("_h1").isNull(), F.col("_v0"))
        .otherwise(interpolated)
    )
    return gaps.select(*day, "hour", value.alias("usage_kwh"))


def hourly_usage_quantiles(tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hourly usage per utility, class and month.

    ``percentile_approx`` keeps a mergeable sketch per group, so groups of any
    size aggregate partially before the shuffle; its rank error is at most
    ``n / accuracy``.
    """
    rows = _month(valid_current_readings(tables))
    accounts = tables.accounts.select("account_number", "utility_id", "service_class")
    rows = rows.join(accounts, "account_number")
    out = rows.groupBy("utility_id", "service_class", "year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("usage_kwh", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return out.select(
        "utility_id", "service_class", "year", "month", "rows",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_distinct_meters(tables, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct meters and accounts reporting per zone and month.

    HyperLogLog sketches (``hll_sketch_agg``) merge across tasks, so the
    shuffle carries one small sketch per group and task.  With 2^14 buckets
    the standard error is under 1%, and small counts are kept exactly as a
    list of hashes until the sketch fills.
    """
    rows = tables.meter_readings.select("account_number", "meter_number", "read_date")
    rows = _month(rows.join(tables.accounts.select("account_number", "zone_id"), "account_number"))
    out = rows.groupBy("zone_id", "year", "month").agg(
        F.hll_sketch_agg("meter_number", lg_config_k).alias("_m"),
        F.hll_sketch_agg("account_number", lg_config_k).alias("_a"),
    )
    return out.select(
        "zone_id", "year", "month",
        F.hll_sketch_estimate("_m").alias("meters"),
        F.hll_sketch_estimate("_a").alias("accounts"),
    )


def year_over_year_usage(tables, monthly: DataFrame | None = None) -> DataFrame:
    """Each account-month's consumption against the same month a year earlier."""
    monthly = monthly if monthly is not None else monthly_account_usage(tables)
    now = monthly.select("account_number", "year", "month", "kwh")
    prior = monthly.select(
        "account_number", (F.col("year") + 1).alias("year"), "month", F.col("kwh").alias("prior_kwh")
    )
    out = now.join(prior, ["account_number", "year", "month"])
    return out.select(
        "account_number", "year", "month", "kwh", "prior_kwh",
        (F.col("kwh") - F.col("prior_kwh")).alias("change"),
        ratio(F.col("kwh"), F.col("prior_kwh")).alias("ratio"),
    )


def rolling_usage_12m(tables, monthly: DataFrame | None = None) -> DataFrame:
    """Trailing twelve-month consumption per account: the month and the eleven before it.

    The window is per account over a range of month numbers; an account has
    one row per month, so a window partition is bounded by the time span.
    """
    monthly = monthly if monthly is not None else monthly_account_usage(tables)
    idx = F.col("year") * 12 + F.col("month")
    trailing = Window.partitionBy("account_number").orderBy(idx).rangeBetween(-11, 0)
    return monthly.select(
        "account_number", "year", "month",
        F.sum("kwh").over(trailing).alias("kwh_12m"),
        F.count(F.lit(1)).over(trailing).cast("int").alias("months_present"),
    )


@shared
def hourly_day_ahead_price(tables) -> DataFrame:
    """Zone-hour price: the average of the non-null day-ahead prices delivered for that hour."""
    prices = tables.day_ahead_lbmp.filter(F.col("lbmp").isNotNull())
    return prices.groupBy("zone_id", F.col("price_date").alias("read_date"), "hour").agg(
        F.avg("lbmp").alias("price")
    )


def load_weighted_price(tables) -> DataFrame:
    """Per zone and month, the load-weighted day-ahead price against the simple average price."""
    load = zone_hourly_load(tables)
    price = hourly_day_ahead_price(tables)
    keys = ["zone_id", "year", "month"]
    matched = _month(load.join(price, ["zone_id", "read_date", "hour"]))
    weighted = matched.groupBy(*keys).agg(
        F.sum("kwh").alias("kwh"), F.sum(F.col("kwh") * F.col("price")).alias("_cost")
    )
    average = _month(price).groupBy(*keys).agg(F.avg("price").alias("average_price"))
    out = weighted.join(average, keys, "left")
    return out.select(
        *keys, "kwh", ratio(F.col("_cost"), F.col("kwh")).alias("weighted_price"), "average_price"
    )


def price_gap_report(tables, first: dt.date, last: dt.date) -> DataFrame:
    """Per price series and day from ``first`` to ``last``: missing hours, null prices, repeated hours.

    Each series is expanded to its days with ``explode(sequence(...))`` and
    meets its delivered rows by an equi-join on (series, date).
    """
    day_ahead = tables.day_ahead_lbmp.select(
        F.lit("day_ahead").alias("source"), F.col("zone_id").alias("series_id"), "price_date", "hour", "lbmp"
    )
    subzone = tables.subzone_hours.select(
        F.lit("subzone").alias("source"), F.col("subzone_id").alias("series_id"), "price_date", "hour", "lbmp"
    )
    rows = day_ahead.unionByName(subzone).filter(F.col("price_date").between(F.lit(first), F.lit(last)))
    keys = ["source", "series_id", "price_date"]
    per_hour = rows.groupBy(*keys, "hour").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("lbmp").isNull(), F.lit(1))).alias("nulls")
    )
    per_day = per_hour.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.when(F.col("hour").between(1, 24), F.col("hour")))).alias("_present"),
        F.sum("nulls").cast("int").alias("null_prices"),
        F.array_sort(F.collect_list(F.when(F.col("n") > 1, F.col("hour")))).alias("repeated_hours"),
    )
    series = rows.select("source", "series_id").distinct()
    grid = series.withColumn("price_date", F.explode(F.sequence(F.lit(first), F.lit(last))))
    out = grid.join(per_day, keys, "left")
    missing = F.array_except(
        F.sequence(F.lit(1), F.lit(24)), F.coalesce(F.col("_present"), F.array().cast("array<int>"))
    )
    out = out.select(
        *keys,
        F.array_sort(missing).alias("missing_hours"),
        F.coalesce(F.col("null_prices"), F.lit(0)).alias("null_prices"),
        F.coalesce(F.col("repeated_hours"), F.array().cast("array<int>")).alias("repeated_hours"),
    )
    return out.filter(
        (F.size("missing_hours") > 0) | (F.col("null_prices") > 0) | (F.size("repeated_hours") > 0)
    )
