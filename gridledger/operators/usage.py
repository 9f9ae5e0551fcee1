"""Metered usage: which readings are billed, and how losses and UFE adjust them.

The meter readings are the one table that grows without bound, so every
operator here starts from a scan restricted by literal date bounds (pushed to
Parquet), keeps only the columns it needs, and reaches account level by
aggregation before any further shuffle.  Joins to rate and calendar tables
are broadcast; the join to accounts is left to adaptive execution, which
broadcasts it while it is small and splits skewed partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.memo import shared

from gridledger.functions.columns import ratio
from gridledger.operators import rules
from gridledger.operators.accounts import account_cohorts, is_active
from gridledger.operators.periods import Calendar
from gridledger.operators.rates import checked_loss_factors, checked_utility_rates

READING_COLUMNS = ["account_number", "meter_number", "read_date", "hour", "usage_kwh"]
ACCOUNT_ATTRIBUTES = ["utility_id", "zone_id", "voltage_level", "service_class"]


#: Tasks among which the readings of one account are spread when they meet the accounts.
ACCOUNT_PARTS = 8


def with_accounts(
    readings: DataFrame, accounts: DataFrame, *spread: str, on: tuple[str, ...] = ("account_number",), how: str = "inner"
) -> DataFrame:
    """``readings`` joined to their accounts, each account's rows spread over several tasks.

    A campus account may hold a tenth of all readings.  The part number is a join key but
    no grouping key, so Spark also aggregates partially before it brings an account's rows
    together.
    """
    parts = accounts.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(ACCOUNT_PARTS - 1))))
    placed = readings.withColumn("_part", F.pmod(F.hash(*spread), F.lit(ACCOUNT_PARTS)))
    return placed.join(parts, [*on, "_part"], how).drop("_part")


@shared
def billable_deliveries(tables, cal: Calendar) -> DataFrame:
    """Readings of each month that belong to an account active in that month.

    A reading counts from the account's go-live date on; there is no cut at the
    cancel date and no check of the hour or usage value.  Repeated deliveries
    stay, because the raw-usage charges count them.
    """
    readings = tables.meter_readings.filter(cal.in_range(F.col("read_date"))).select(*READING_COLUMNS, "loaded_at")
    readings = readings.withColumns({"year": F.year("read_date"), "month": F.month("read_date")})
    months = cal.frame.select("year", "month", "month_start", "next_start")
    readings = readings.join(F.broadcast(months), ["year", "month"])
    accounts = tables.accounts.select(
        "account_number", *ACCOUNT_ATTRIBUTES, "go_live_date", "cancel_date"
    )
    joined = with_accounts(readings, accounts, "meter_number", "read_date")
    billable = joined.filter(
        is_active(F.col("go_live_date"), F.col("cancel_date"), F.col("month_start"), F.col("next_start"))
        & (F.col("read_date") >= F.col("go_live_date"))
    )
    return billable.select("year", "month", *READING_COLUMNS, *ACCOUNT_ATTRIBUTES, "loaded_at")


@shared
def billable_readings(tables, cal: Calendar) -> DataFrame:
    """The billable deliveries without the time at which they arrived."""
    return billable_deliveries(tables, cal).drop("loaded_at")


def special_loss_usage(tables, cal: Calendar, billable: DataFrame | None = None) -> DataFrame:
    """Billable readings times the account's special loss factor for the month (1 when absent)."""
    billable = billable if billable is not None else billable_readings(tables, cal)
    factors = tables.account_factors.select("account_number", "year", "month", "special_loss")
    joined = billable.join(factors, ["account_number", "year", "month"], "left")
    sl_usage = F.col("usage_kwh") * F.coalesce(F.col("special_loss"), F.lit(1.0))
    return joined.select(
        "year", "month", *READING_COLUMNS, "utility_id", "zone_id", "voltage_level",
        sl_usage.alias("sl_usage"),
    )


@shared
def loss_rows(tables, cal: Calendar, billable: DataFrame | None = None) -> DataFrame:
    """Distinct billable readings with their ``standard_factor`` and ``voltage_loss``.

    Readings without a loss factor row (a null voltage included) are dropped.
    """
    billable = billable if billable is not None else billable_readings(tables, cal)
    # Repeated deliveries of a meter-hour with equal usage count once on this path.
    # Every other column is a function of these and of the account, so this is
    # the same as a distinct over the output rows, and it is done before the
    # factor joins to shuffle narrow rows.  Few readings repeat, so they are only
    # compared once they are together, in sorted order: a hash table of all the
    # readings of a task would grow with the task.
    others = ["year", "month", "utility_id", "zone_id", "voltage_level"]
    together = billable.select(*READING_COLUMNS, *others).repartition("account_number", "meter_number", "read_date", "hour")
    distinct = together.groupBy(*READING_COLUMNS).agg(F.first(F.struct(*others)).alias("_others")).select(*READING_COLUMNS, "_others.*")
    losses = checked_loss_factors(tables).select(
        "utility_id", "voltage_level", "year", "month", "standard_factor", "voltage_loss"
    )
    return distinct.join(F.broadcast(losses), ["utility_id", "voltage_level", "year", "month"])


@shared
def standard_loss_usage(tables, cal: Calendar, billable: DataFrame | None = None) -> DataFrame:
    """Special-loss usage times the utility's standard factor for the voltage and month."""
    factors = tables.account_factors.select("account_number", "year", "month", "special_loss")
    rows = loss_rows(tables, cal, billable).join(factors, ["account_number", "year", "month"], "left")
    sl_usage = F.col("usage_kwh") * F.coalesce(F.col("special_loss"), F.lit(1.0))
    return rows.select(
        "year", "month", *READING_COLUMNS, "utility_id", "zone_id", "voltage_level",
        (sl_usage * F.col("standard_factor")).alias("adjusted_usage"),
    )


@shared
def settlement_subzones(tables) -> DataFrame:
    """Hourly rows of the settlement subzones; decoy subzones are left out."""
    return tables.subzone_hours.filter(rules.is_settlement_subzone(F.col("description")))


@shared
def zone_hour_usage(tables, cal: Calendar | None = None) -> DataFrame:
    """Per pro-rata utility, zone, date and hour: raw metered total and the operator's UFE.

    The total counts every reading of the zone's accounts (repeats, all meters,
    any go-live or cancel state).  ``ufe_kwh`` sums the settlement subzones'
    non-null values and is null when there are none.  With a calendar, only
    the calendar's dates are computed; each date's values are unchanged.
    """
    readings = tables.meter_readings.select("account_number", "read_date", "hour", "usage_kwh")
    subzones = settlement_subzones(tables)
    if cal is not None:
        readings = readings.filter(cal.in_range(F.col("read_date")))
        subzones = subzones.filter(cal.in_range(F.col("price_date")))
    pro_rata = rules.uses(F.col("utility_id"), rules.UFE_METHOD, "pro_rata")
    accounts = tables.accounts.filter(pro_rata).select("account_number", "utility_id", "zone_id")
    keys = ["utility_id", "zone_id", "read_date", "hour"]
    totals = with_accounts(readings, accounts, "read_date", "hour").groupBy(*keys).agg(
        F.sum("usage_kwh").alias("zone_total")
    )
    ufe = (
        subzones.filter(pro_rata)
        .withColumnRenamed("price_date", "read_date")
        .groupBy(*keys)
        .agg(F.sum("ufe_kwh").alias("ufe_kwh"))
    )
    return totals.join(ufe, keys, "left").select(*keys, "zone_total", "ufe_kwh")


def ufe_usage_expr():
    """Usage with UFE, from ``adjusted_usage`` and the joined UFE columns.

    Flat-UFE utilities: ``adjusted x (1 + flat_ufe_fraction)``.  Pro-rata
    utilities: ``adjusted + adjusted / zone_total x ufe_kwh x 1000`` -- the
    operator's value is named kWh but holds MWh, hence the factor 1000 -- and
    null when the zone total is 0 or null.
    """
    flat = rules.uses(F.col("utility_id"), rules.UFE_METHOD, "flat")
    flat_usage = F.col("adjusted_usage") * (F.lit(1.0) + F.col("flat_ufe_fraction"))
    spread = ratio(F.col("adjusted_usage"), F.col("zone_total")) * F.col("ufe_kwh") * F.lit(1000.0)
    return F.when(flat, flat_usage).otherwise(F.col("adjusted_usage") + spread)


SETTLEMENT_USAGE_COLUMNS = [
    "year", "month", *READING_COLUMNS, "utility_id", "zone_id", "voltage_level",
    "adjusted_usage", "ufe_usage",
]


@shared
def _ufe_rows(tables, cal: Calendar, standard: DataFrame | None = None) -> DataFrame:
    """Standard-loss rows with UFE applied and a ``kept`` flag.

    Flat-UFE rows are always kept; pro-rata rows are kept when their zone-hour
    has a non-null operator UFE value.
    """
    standard = standard if standard is not None else standard_loss_usage(tables, cal)
    flat = rules.uses(F.col("utility_id"), rules.UFE_METHOD, "flat")
    pro_rata = rules.uses(F.col("utility_id"), rules.UFE_METHOD, "pro_rata")
    fraction = checked_utility_rates(tables).select(
        "utility_id", "year", "month", "flat_ufe_fraction"
    )
    zone_hours = zone_hour_usage(tables, cal)
    rows = standard.filter(flat | pro_rata)
    rows = rows.join(F.broadcast(fraction), ["utility_id", "year", "month"], "left")
    rows = rows.join(zone_hours, ["utility_id", "zone_id", "read_date", "hour"], "left")
    ufe_usage = ufe_usage_expr()
    kept = flat | (pro_rata & F.col("ufe_kwh").isNotNull())
    return rows.select(
        *[c for c in SETTLEMENT_USAGE_COLUMNS if c != "ufe_usage"],
        ufe_usage.alias("ufe_usage"),
        kept.alias("kept"),
    )


def flat_ufe_usage(tables, cal: Calendar) -> DataFrame:
    """Flat-UFE utility usage grossed up by the month's UFE fraction."""
    rows = _ufe_rows(tables, cal)
    return rows.filter(rules.uses(F.col("utility_id"), rules.UFE_METHOD, "flat")).select(
        *SETTLEMENT_USAGE_COLUMNS
    )


def prorata_ufe_usage(tables, cal: Calendar) -> DataFrame:
    """Pro-rata utility usage with the zone-hour UFE spread by each reading's share."""
    rows = _ufe_rows(tables, cal)
    pro_rata = rules.uses(F.col("utility_id"), rules.UFE_METHOD, "pro_rata")
    return rows.filter(pro_rata & F.col("kept")).select(*SETTLEMENT_USAGE_COLUMNS)


@shared
def settlement_usage(tables, cal: Calendar, standard: DataFrame | None = None) -> DataFrame:
    """Flat and pro-rata UFE usage together: the usage the four-month bill is split on.

    The standard-loss rows are already distinct and each maps to at most one
    row here (both factor joins are on unique keys), so the union has no
    repeated rows and needs no further distinct.
    """
    return _ufe_rows(tables, cal, standard).filter(F.col("kept")).select(*SETTLEMENT_USAGE_COLUMNS)


@shared
def prior_year_usage(tables, cal: Calendar) -> DataFrame:
    """Each account's usage in the same month one year before each calendar month.

    Every delivered row counts (repeats, all hours and meters); there is no
    account, active or go-live filter.
    """
    readings = tables.meter_readings.filter(cal.in_prior_range(F.col("read_date")))
    readings = readings.select(
        "account_number",
        "usage_kwh",
        (F.year("read_date") + 1).alias("year"),
        F.month("read_date").alias("month"),
    )
    readings = cal.restrict(readings)
    return readings.groupBy("year", "month", "account_number").agg(F.sum("usage_kwh").alias("usage"))


@shared
def estimated_usage(tables, cal: Calendar) -> DataFrame:
    """The initial bill's usage estimate for each active account.

    ``Prior`` accounts take last year's metered usage of the same month; new
    accounts take the usage recorded for last year's same month.  An account
    with neither is absent, so it is not billed.
    """
    cohorts = account_cohorts(tables, cal)
    prior = cohorts.filter(F.col("status") == F.lit("Prior")).join(
        prior_year_usage(tables, cal), ["year", "month", "account_number"]
    )
    recorded = tables.account_months.select(
        "account_number",
        (F.col("year") + 1).alias("year"),
        "month",
        F.col("original_kwh").alias("usage"),
    )
    new = cohorts.filter(F.col("status") == F.lit("Current Year Only")).join(
        recorded, ["year", "month", "account_number"]
    )
    columns = ["year", "month", "account_number", "status", "usage"]
    return prior.select(*columns).unionByName(new.select(*columns))
