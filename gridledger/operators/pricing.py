"""Energy pricing: tariff, day-ahead and subzone prices applied to usage.

Hourly prices are fixed-size tables (zones x hours of the span); the fact
side is the readings.  Each price join is an equi-join on the zone and hour
keys, and every per-account result is reached with ``groupBy``, which
aggregates partially before the shuffle, so a hot account costs one small
partial row per task rather than a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.memo import shared

from gridledger.functions.columns import ratio, round_half_away
from gridledger.functions.storage import materialize
from gridledger.operators import rules
from gridledger.operators.capacity import capacity_charge
from gridledger.operators.periods import Calendar, capability_year
from gridledger.operators.rates import checked_utility_rates, utility_rate_adders
from gridledger.operators.usage import (
    billable_readings,
    loss_rows,
    settlement_subzones,
    standard_loss_usage,
    ufe_usage_expr,
    zone_hour_usage,
)

KEY = ["year", "month", "account_number"]


def _tariff_readings(billable: DataFrame) -> DataFrame:
    return billable.filter(rules.uses(F.col("utility_id"), rules.PRICING_METHOD, "tariff"))


@shared
def tariff_energy_cost(tables, cal: Calendar, billable: DataFrame | None = None) -> DataFrame:
    """Hourly tariff cost of tariff-priced readings on raw usage, repeats included.

    ``supply_adjustment`` (usage x supply rate) is computed for the record but
    is not part of any bill.
    """
    billable = billable if billable is not None else billable_readings(tables, cal)
    readings = _tariff_readings(billable)
    prices = tables.tariff_prices.filter(cal.in_range(F.col("price_date"))).withColumnRenamed(
        "price_date", "read_date"
    )
    keys = ["utility_id", "zone_id", "voltage_level", "service_class", "read_date", "hour"]
    rows = readings.join(prices, keys)
    supply = checked_utility_rates(tables).select("utility_id", "year", "month", "supply_per_kwh")
    rows = rows.join(F.broadcast(supply), ["utility_id", "year", "month"], "left")
    return rows.select(
        "year", "month", "account_number", "meter_number", "read_date", "hour", "usage_kwh",
        "utility_id", "zone_id", "voltage_level", "service_class", "rate_per_mwh",
        (F.col("usage_kwh") * F.col("rate_per_mwh") / F.lit(1000.0)).alias("base"),
        (F.col("usage_kwh") * F.col("supply_per_kwh")).alias("supply_adjustment"),
        "mfc_f", "mfc_c",
    )


@shared
def merchant_charge(tables, cal: Calendar, billable: DataFrame | None = None) -> DataFrame:
    """Hourly cost with the merchant function charge: ``base x f + usage x c + base``.

    Without the day's merchant parameters the whole hour is null, base included.
    """
    rows = tariff_energy_cost(tables, cal, billable)
    hour_cost = F.col("base") * F.col("mfc_f") + F.col("usage_kwh") * F.col("mfc_c") + F.col("base")
    return rows.select(
        "year", "month", "account_number", "meter_number", "read_date", "hour", "usage_kwh",
        "utility_id", "zone_id", "voltage_level", "base", hour_cost.alias("hour_cost"),
    )


@shared
def tariff_account_cost(tables, cal: Calendar, billable: DataFrame | None = None) -> DataFrame:
    """Monthly tariff cost per account, times its special loss factor (1 when absent)."""
    hours = merchant_charge(tables, cal, billable)
    sums = hours.groupBy(*KEY).agg(F.sum("hour_cost").alias("hour_cost"))
    factors = tables.account_factors.select(*KEY, "special_loss")
    rows = sums.join(factors, KEY, "left")
    cost = F.col("hour_cost") * F.coalesce(F.col("special_loss"), F.lit(1.0))
    return rows.select(*KEY, cost.alias("tariff_cost"))


#: Service classes that have tariff prices.
TARIFF_CLASSES = ("SC2", "SC3")


def tariff_class_savings(tables, cal: Calendar) -> DataFrame:
    """What each tariff account's readings of a capability year cost under either service class.

    Only readings that both classes can price are compared.  The two prices of an hour stand
    side by side before the readings meet them, so each reading is priced once.
    ``saving`` is what the account would gain by changing to ``best_class``; it is null where
    its own class has no tariff.
    """
    hour = ["utility_id", "zone_id", "voltage_level", "read_date", "hour"]
    prices = tables.tariff_prices.filter(cal.in_range(F.col("price_date"))).withColumnRenamed("price_date", "read_date")
    # Cost of one kWh in the hour, null without the day's merchant parameters.
    unit = F.col("rate_per_mwh") / F.lit(1000.0) * (F.lit(1.0) + F.col("mfc_f")) + F.col("mfc_c")
    both = prices.groupBy(*hour).agg(*[F.max(F.when(F.col("service_class") == c, unit)).alias(c) for c in TARIFF_CLASSES])
    readings = _tariff_readings(billable_readings(tables, cal)).filter(F.col("usage_kwh").isNotNull())
    priced = readings.join(both.dropna(subset=list(TARIFF_CLASSES)), hour)
    months = priced.groupBy(*KEY).agg(*[F.sum(F.col("usage_kwh") * F.col(c)).alias(c) for c in TARIFF_CLASSES])
    months = months.join(tables.account_factors.select(*KEY, "special_loss"), KEY, "left")
    loss = F.coalesce(F.col("special_loss"), F.lit(1.0))
    costs = months.groupBy("account_number", capability_year(F.col("year"), F.col("month")).alias("capability_year")).agg(
        F.sum(F.col("SC2") * loss).alias("sc2_cost"), F.sum(F.col("SC3") * loss).alias("sc3_cost")
    )
    current = F.upper(F.trim(F.col("service_class")))
    rows = costs.join(tables.accounts.select("account_number", current.alias("current_class")), "account_number")
    paid = F.when(F.col("current_class") == "SC2", F.col("sc2_cost")).when(F.col("current_class") == "SC3", F.col("sc3_cost"))
    return rows.select(
        "account_number", "capability_year", "current_class", "sc2_cost", "sc3_cost",
        F.when(F.col("sc3_cost") < F.col("sc2_cost"), "SC3").otherwise("SC2").alias("best_class"),
        (paid - F.least("sc2_cost", "sc3_cost")).alias("saving"),
    )


@shared
def _day_ahead_sums(tables, cal: Calendar, billable: DataFrame | None = None) -> DataFrame:
    """Per account and month, day-ahead cost on loss-adjusted usage, and on raw usage with the voltage loss.

    The special loss factor is the same for a whole account-month, so it is applied to the
    sum; no reading meets the account factors, and an account's rows are added up where
    they are before they come together.
    """
    rows = loss_rows(tables, cal, billable).filter(
        rules.uses(F.col("utility_id"), rules.PRICING_METHOD, "day_ahead")
        & F.col("voltage_loss").isNotNull()
    )
    prices = tables.day_ahead_lbmp.filter(cal.in_range(F.col("price_date"))).withColumnRenamed(
        "price_date", "read_date"
    )
    raw = F.col("lbmp") * F.col("usage_kwh")
    with_loss = raw * (F.lit(1.0) + F.col("voltage_loss") / F.lit(100.0))
    sums = rows.join(prices, ["zone_id", "read_date", "hour"]).groupBy(*KEY).agg(
        (F.sum(raw * F.col("standard_factor")) / F.lit(1000.0)).alias("standard_cost"),
        (F.sum(with_loss) / F.lit(1000.0)).alias("loss_cost"),
    )
    rows = sums.join(tables.account_factors.select(*KEY, "special_loss"), KEY, "left")
    cost = F.col("standard_cost") * F.coalesce(F.col("special_loss"), F.lit(1.0))
    return rows.select(*KEY, cost.alias("energy_cost"), "loss_cost")


@shared
def day_ahead_energy_cost(tables, cal: Calendar, billable: DataFrame | None = None) -> DataFrame:
    """Monthly cost of loss-adjusted usage at the zone's day-ahead price.

    Only readings whose loss row carries a voltage loss value are priced (the
    value itself is not used).  A zone-hour delivered twice is counted twice;
    an hour without a price drops the reading.
    """
    return _day_ahead_sums(tables, cal, billable).select(*KEY, "energy_cost")


def voltage_loss_cost(tables, cal: Calendar) -> DataFrame:
    """The billed day-ahead cost beside the cost of raw usage with the voltage loss percentage on top."""
    return _day_ahead_sums(tables, cal).select(
        *KEY, F.col("energy_cost").alias("billed_cost"), "loss_cost",
        (F.col("loss_cost") - F.col("energy_cost")).alias("difference"),
    )


@shared
def volumetric_charge(tables, cal: Calendar, billable: DataFrame | None = None) -> DataFrame:
    """Monthly merchant + supply + ancillary charge on raw usage of day-ahead utilities."""
    billable = billable if billable is not None else billable_readings(tables, cal)
    rows = billable.filter(rules.uses(F.col("utility_id"), rules.PRICING_METHOD, "day_ahead"))
    sums = rows.groupBy(*KEY, "utility_id").agg(F.sum("usage_kwh").alias("usage"))
    adders = utility_rate_adders(tables, cal).select("utility_id", "year", "month", "adder")
    joined = sums.join(F.broadcast(adders), ["utility_id", "year", "month"], "left")
    return joined.select(*KEY, (F.col("usage") * F.col("adder")).alias("volumetric"))


def cost_components(tables, cal: Calendar, billable: DataFrame, capacity: DataFrame) -> DataFrame:
    """Per account and month, the cost of ``billable`` readings and the ``capacity`` charge, and their total.

    Each reading is priced by the method of its ``utility_id``: energy by tariff or
    day-ahead price, and for day-ahead utilities a volumetric charge.  An account appears
    when any component has a row; absent components are null, and the total skips them
    (null when all are null).
    """
    empty = F.lit(None).cast("double")
    names = ["energy", "volumetric", "capacity"]

    def part(name: str, rows: DataFrame, column: str) -> DataFrame:
        return rows.select(*KEY, *[F.col(column).alias(n) if n == name else empty.alias(n) for n in names])

    parts = (
        part("energy", tariff_account_cost(tables, cal, billable), "tariff_cost")
        .unionByName(part("energy", day_ahead_energy_cost(tables, cal, billable), "energy_cost"))
        .unionByName(part("volumetric", volumetric_charge(tables, cal, billable), "volumetric"))
        .unionByName(part("capacity", capacity, "capacity_charge"))
    )
    rolled = parts.groupBy(*KEY).agg(*[F.sum(n).alias(n) for n in names])
    total = sum((F.coalesce(F.col(n), F.lit(0.0)) for n in names[1:]), F.coalesce(F.col(names[0]), F.lit(0.0)))
    return rolled.withColumn("total", F.when(F.coalesce(*names).isNotNull(), total))


@shared
def account_cost_rollup(tables, cal: Calendar) -> DataFrame:
    """Per account and month, the cost components of its utility's pricing method and their total."""
    rolled = cost_components(tables, cal, billable_readings(tables, cal), capacity_charge(tables, cal))
    accounts = tables.accounts.filter(rules.is_served(F.col("utility_id"))).select("account_number", "utility_id")
    return rolled.join(accounts, "account_number").select(*KEY, "utility_id", "energy", "volumetric", "capacity", "total")


def with_surcharge(tables, rolled: DataFrame) -> DataFrame:
    """``total x (1 + surcharge)`` as ``cost``; the surcharge is 0 when absent."""
    rows = rolled.join(tables.account_factors.select(*KEY, "surcharge"), KEY, "left")
    surcharge = F.coalesce(F.col("surcharge"), F.lit(0.0))
    return rows.select(
        *KEY, surcharge.alias("surcharge"), (F.col("total") * (F.lit(1.0) + surcharge)).alias("cost")
    )


@shared
def tariff_surcharge(tables, cal: Calendar) -> DataFrame:
    """Each account's monthly cost after its surcharge fraction."""
    return with_surcharge(tables, account_cost_rollup(tables, cal))


@shared
def subzone_energy_cost(tables, cal: Calendar) -> DataFrame:
    """Hourly cost of settlement usage at each matching settlement subzone's price.

    Two matching subzones price the hour twice; none drops it.  The cost is
    rounded to cents per hour before any scaling.

    The subzone prices and the zone-hour UFE basis share the key (utility,
    zone, date, hour) and are both bounded by the hours of the calendar, so
    they are joined with each other first; the readings then meet one hourly
    table in one join instead of two.  It is broadcast, so that they stay where
    they are.
    """
    prices = settlement_subzones(tables).filter(cal.in_range(F.col("price_date"))).select(
        "subzone_id", "utility_id", "zone_id", F.col("price_date").alias("read_date"), "hour", "lbmp"
    )
    hour_keys = ["utility_id", "zone_id", "read_date", "hour"]
    hourly = prices.join(zone_hour_usage(tables, cal), hour_keys, "left")
    standard = standard_loss_usage(tables, cal)
    flat = rules.uses(F.col("utility_id"), rules.UFE_METHOD, "flat")
    pro_rata = rules.uses(F.col("utility_id"), rules.UFE_METHOD, "pro_rata")
    fraction = checked_utility_rates(tables).select("utility_id", "year", "month", "flat_ufe_fraction")
    rows = standard.filter(flat | pro_rata).join(F.broadcast(hourly), hour_keys)
    rows = rows.filter(flat | F.col("ufe_kwh").isNotNull())
    rows = rows.join(F.broadcast(fraction), ["utility_id", "year", "month"], "left")
    rows = rows.withColumn("ufe_usage", ufe_usage_expr())
    return rows.select(
        "year", "month", "account_number", "meter_number", "read_date", "hour", "zone_id",
        "subzone_id", "ufe_usage", "lbmp",
        round_half_away(F.col("ufe_usage") * F.col("lbmp"), 2).alias("hour_cost"),
    )


@shared
def account_usage_summary(tables, cal: Calendar) -> DataFrame:
    """Per account and month: adjusted MWh, share of the month's priced usage, and energy cost.

    The month total is an aggregate of the per-account sums (one row per
    month) broadcast back, not a global window.
    """
    hours = subzone_energy_cost(tables, cal)
    # Account-month sums are read twice (per account and for the month total);
    # they are checkpointed so the hourly pipeline behind them runs once.
    sums = materialize(
        hours.groupBy(*KEY).agg(F.sum("ufe_usage").alias("usage"), F.sum("hour_cost").alias("cost"))
    )
    totals = sums.groupBy("year", "month").agg(F.sum("usage").alias("month_usage"))
    rows = sums.join(F.broadcast(totals), ["year", "month"], "left")
    accounts = tables.accounts.select("account_number", "description", "zone_id")
    rows = rows.join(accounts, "account_number")
    return rows.select(
        *KEY, "description", "zone_id",
        round_half_away(F.col("usage") / F.lit(1000.0), 3).alias("mwh"),
        round_half_away(ratio(F.col("usage"), F.col("month_usage")), 8).alias("usage_share"),
        (F.col("cost") / F.lit(1000.0)).alias("energy_cost"),
    )
