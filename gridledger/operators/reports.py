"""Reports built on the statements: rankings, roll-ups, reconciliation and drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.columns import ratio
from gridledger.functions.storage import materialize
from gridledger.operators import rules
from gridledger.operators.allocation import (
    FOUR_MONTH,
    INITIAL,
    four_month_population,
    initial_population,
    with_true_up,
    with_zone_energy,
)
from gridledger.operators import accounts as acc
from gridledger.operators.capacity import _peak_rows, prorated_capacity
from gridledger.operators.periods import Calendar
from gridledger.operators.pricing import account_cost_rollup, account_usage_summary, tariff_account_cost
from gridledger.operators.rates import bill_months, zone_energy_bills
from gridledger.operators.readings import hourly_day_ahead_price, zone_hourly_load
from gridledger.operators.usage import _ufe_rows, billable_readings, settlement_subzones, standard_loss_usage
from gridledger.plans.statements import adjusted_cost, four_month_settlement, initial_settlement
from gridledger.sources.current_readings import valid_current_readings
from gridledger.sources.ingest import peak_ingest

KEY = ["year", "month", "account_number"]


def top_accounts_by_cost(tables, cal: Calendar, k: int = 10) -> DataFrame:
    """The ``k`` most expensive accounts per zone and month (ties by account number).

    ``row_number() <= k`` lets Spark insert a per-task group limit before the
    shuffle, so each task sends at most ``k`` rows per zone and month.
    """
    costs = adjusted_cost(tables, cal).filter(F.col("cost").isNotNull())
    order = Window.partitionBy("year", "month", "zone_id").orderBy(
        F.col("cost").desc(), F.col("account_number").asc()
    )
    ranked = costs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("year", "month", "zone_id", "rank", "account_number", "cost")


def agency_name(code: Column) -> Column:
    """An agency code without surrounding blanks, in upper case; ``UNKNOWN`` if there is none."""
    code = F.upper(F.trim(code))
    return F.when(code.isNull() | (code == F.lit("")), F.lit("UNKNOWN")).otherwise(code)


def agency_monthly_cost(tables, cal: Calendar) -> DataFrame:
    """Adjusted cost per agency and month; agency codes are compared trimmed and upper-cased."""
    costs = adjusted_cost(tables, cal).select(*KEY, "cost")
    agencies = tables.accounts.select("account_number", "agency_code")
    rows = costs.join(agencies, "account_number")
    return rows.groupBy(agency_name(F.col("agency_code")).alias("agency"), "year", "month").agg(
        F.sum("cost").alias("cost"), F.countDistinct("account_number").alias("accounts")
    )


def unsettled_accounts(tables, cal: Calendar) -> DataFrame:
    """Accounts with billable readings that the four-month settlement leaves out, with the first reason."""
    months = F.broadcast(bill_months(tables, FOUR_MONTH))
    billable = billable_readings(tables, cal).select(*KEY, "utility_id", "zone_id").distinct()
    billable = billable.join(months, ["year", "month"], "left_semi")
    settled = four_month_settlement(tables, cal).select(*KEY).distinct()
    rows = billable.join(settled, KEY, "left_anti")
    priced = account_usage_summary(tables, cal).select(*KEY, F.lit(True).alias("_priced"))
    tagged = prorated_capacity(tables, cal).select(*KEY).distinct().withColumn("_tagged", F.lit(True))
    bills = zone_energy_bills(tables).filter(F.col("bill_type") == F.lit(FOUR_MONTH)).select(
        "year", "month", "zone_id", F.lit(True).alias("_billed")
    )
    recorded = tables.account_months.select(*KEY, F.lit(True).alias("_recorded"))
    rows = (
        rows.join(priced, KEY, "left")
        .join(tagged, KEY, "left")
        .join(F.broadcast(bills), ["year", "month", "zone_id"], "left")
        .join(recorded, KEY, "left")
    )
    reason = (
        F.when(~rules.is_served(F.col("utility_id")), F.lit("unsupported_utility"))
        .when(F.col("_priced").isNull(), F.lit("no_priced_usage"))
        .when(F.col("_tagged").isNull(), F.lit("no_capacity_tag"))
        .when(F.col("_billed").isNull(), F.lit("no_zone_bill"))
        .when(F.col("_recorded").isNull(), F.lit("no_account_month"))
    )
    return rows.select(*KEY, reason.alias("reason"))


def settlement_reconciliation(tables, cal: Calendar) -> DataFrame:
    """Per bill, month and zone: the energy bill against what the settlement allocated."""
    initial = with_zone_energy(initial_population(tables, cal)).select(
        F.lit(INITIAL).alias("bill_type"), "year", "month", "zone_id", "zone_bill",
        F.coalesce(F.col("zone_energy"), F.lit(0.0)).alias("term"),
        F.col("zone_energy").isNull().alias("has_null"),
    )
    four = with_true_up(four_month_population(tables, cal)).select(
        F.lit(FOUR_MONTH).alias("bill_type"), "year", "month", "zone_id", "zone_bill",
        (F.coalesce(F.col("energy_cost"), F.lit(0.0)) + F.coalesce(F.col("true_up"), F.lit(0.0))).alias("term"),
        (F.col("energy_cost").isNull() | F.col("true_up").isNull()).alias("has_null"),
    )
    rows = initial.unionByName(four)
    out = rows.groupBy("bill_type", "year", "month", "zone_id").agg(
        F.max("zone_bill").alias("zone_bill"),
        F.sum("term").alias("allocated"),
        F.count(F.when(F.col("has_null"), F.lit(1))).alias("null_terms"),
    )
    return out.select(
        "bill_type", "year", "month", "zone_id", "zone_bill", "allocated",
        (F.col("zone_bill") - F.col("allocated")).alias("gap"), "null_terms",
    )


def settlement_drift(tables, cal: Calendar) -> DataFrame:
    """Per account and month with both bills: four-month total owed minus the initial total."""
    both = bill_months(tables, INITIAL).join(bill_months(tables, FOUR_MONTH), ["year", "month"])
    both = F.broadcast(both)
    initial = initial_settlement(tables, cal).join(both, ["year", "month"], "left_semi")
    initial = initial.groupBy(*KEY).agg(F.sum("initial_settlement").alias("initial_total"))
    terms = ["energy_cost", "ancillary", "adjustment", "capacity_alloc", "true_up"]
    final_term = sum((F.coalesce(F.col(t), F.lit(0.0)) for t in terms[1:]), F.coalesce(F.col(terms[0]), F.lit(0.0)))
    final = four_month_settlement(tables, cal).join(both, ["year", "month"], "left_semi")
    final = final.groupBy(*KEY).agg(F.sum(final_term).alias("final_total"))
    rows = initial.join(final, KEY, "full")
    return rows.select(
        *KEY, "initial_total", "final_total", (F.col("final_total") - F.col("initial_total")).alias("drift")
    )


def tariff_vs_market_cost(tables, cal: Calendar) -> DataFrame:
    """Tariff-priced accounts: tariff cost against the same raw usage at the day-ahead price."""
    tariff = tariff_account_cost(tables, cal)
    readings = billable_readings(tables, cal).filter(
        rules.uses(F.col("utility_id"), rules.PRICING_METHOD, "tariff") & F.col("usage_kwh").isNotNull()
    )
    priced = readings.join(hourly_day_ahead_price(tables), ["zone_id", "read_date", "hour"])
    market = priced.groupBy(*KEY).agg(
        (F.sum(F.col("usage_kwh") * F.col("price") / F.lit(1000.0))).alias("market_cost")
    )
    rows = tariff.join(market, KEY, "left")
    return rows.select(
        *KEY, "tariff_cost", "market_cost", (F.col("tariff_cost") - F.col("market_cost")).alias("difference")
    )


def peak_tag_changes(tables, threshold: float = 0.2) -> DataFrame:
    """Resolved tags whose value moved by more than ``threshold`` from the previous capability year."""
    tags, _ = peak_ingest(tables)
    tags = tags.filter(F.col("capacity_kw").isNotNull()).select("account_number", "date_start", "capacity_kw")
    prior = tags.select(
        "account_number",
        F.add_months(F.col("date_start"), 12).alias("date_start"),
        F.col("capacity_kw").alias("prior_kw"),
    )
    rows = tags.join(prior, ["account_number", "date_start"])
    change = ratio(F.col("capacity_kw"), F.col("prior_kw"))
    rows = rows.withColumn("ratio", change)
    flagged = F.col("ratio").isNull() | (F.abs(F.col("ratio") - F.lit(1.0)) > F.lit(threshold))
    return rows.select("account_number", "date_start", "prior_kw", "capacity_kw", "ratio", flagged.alias("flagged"))


SUMMER_MONTHS = (6, 7, 8)


def coincident_peak_tags(tables) -> DataFrame:
    """Each account's load at the summer's system peak hour, against its delivered tag.

    The system peak of a summer (June to August) is the date and hour of the
    greatest total load over all zones, ties to the earliest; it sets the tag
    for the capability year starting the next 1 May.
    """
    readings = valid_current_readings(tables)
    system = zone_hourly_load(tables, readings).groupBy("read_date", "hour").agg(F.sum("kwh").alias("kwh"))
    system = system.filter(F.month("read_date").isin(*SUMMER_MONTHS))
    # Greatest load first, then the earliest date and hour.
    ranked = F.struct(F.col("kwh"), (-F.unix_date(F.col("read_date"))).alias("d"), (-F.col("hour")).alias("h"))
    peaks = system.groupBy(F.year("read_date").alias("summer")).agg(F.max(ranked).alias("_p"))
    peaks = peaks.select(
        F.make_date(F.col("summer") + 1, F.lit(rules.CAPABILITY_YEAR_FIRST_MONTH), F.lit(1)).alias("date_start"),
        F.date_from_unix_date(-F.col("_p.d")).alias("peak_date"),
        (-F.col("_p.h")).alias("peak_hour"),
    )
    # The few peak hours are picked out before the readings are shuffled to their accounts.
    at_peak = readings.join(
        F.broadcast(peaks),
        (F.col("read_date") == F.col("peak_date")) & (F.col("hour") == F.col("peak_hour")),
    ).join(tables.accounts.select("account_number"), "account_number")
    derived = at_peak.groupBy("account_number", "date_start", "peak_date", "peak_hour").agg(
        F.sum("usage_kwh").alias("derived_kw")
    )
    tags, _ = peak_ingest(tables)
    tags = tags.select("account_number", "date_start", F.col("capacity_kw").alias("tagged_kw"))
    rows = derived.join(tags, ["account_number", "date_start"], "left")
    return rows.select(
        "account_number", "date_start", "peak_date", "peak_hour", "derived_kw", "tagged_kw",
        (F.col("derived_kw") - F.col("tagged_kw")).alias("difference"),
    )


def ufe_zone_summary(tables, cal: Calendar) -> DataFrame:
    """Per utility, zone and month: adjusted usage, UFE added, and rows dropped or left null."""
    standard = standard_loss_usage(tables, cal).filter(rules.is_served(F.col("utility_id")))
    rows = _ufe_rows(tables, cal, standard)
    kept = F.col("kept")
    return rows.groupBy("utility_id", "zone_id", "year", "month").agg(
        F.sum("adjusted_usage").alias("adjusted_kwh"),
        F.sum(F.when(kept, F.col("ufe_usage") - F.col("adjusted_usage"))).alias("ufe_kwh_added"),
        F.count(F.when(~kept, F.lit(1))).alias("dropped_rows"),
        F.count(F.when(kept & F.col("ufe_usage").isNull(), F.lit(1))).alias("null_rows"),
    )


def capacity_tag_coverage(tables, cal: Calendar) -> DataFrame:
    """Per month and served utility: active accounts, those with an applying peak tag, and the rest.

    Accounts without a tag are left out of the capacity pools and of both
    settlements, so this is the worklist for missing tags.
    """
    active = acc.current_accounts(tables, cal).join(
        tables.accounts.filter(rules.is_served(F.col("utility_id"))).select("account_number", "utility_id"),
        "account_number",
    )
    tagged = _peak_rows(tables, cal).select(*KEY).distinct().withColumn("_tagged", F.lit(True))
    rows = active.join(tagged, KEY, "left")
    out = rows.groupBy("year", "month", "utility_id").agg(
        F.count(F.lit(1)).alias("active_accounts"), F.count("_tagged").alias("tagged_accounts")
    )
    return out.withColumn("untagged_accounts", F.col("active_accounts") - F.col("tagged_accounts"))


def cost_change_drivers(tables, cal: Calendar) -> DataFrame:
    """Each account's cost change against the same month a year earlier, by usage, price and capacity.

    The usage effect is the change in kWh at last year's cost per kWh; what else the energy
    and volumetric cost changed is the price effect.  Both are null without usage last year.
    """
    costs = account_cost_rollup(tables, cal)
    priced = F.coalesce("energy", F.lit(0.0)) + F.coalesce("volumetric", F.lit(0.0))
    costs = costs.select(*KEY, priced.alias("priced"), F.coalesce("capacity", F.lit(0.0)).alias("capacity"))
    usage = billable_readings(tables, cal).groupBy(*KEY).agg(F.sum("usage_kwh").alias("kwh"))
    rows = materialize(costs.join(usage, KEY, "left").fillna(0.0, ["kwh"]))
    prior = rows.select((F.col("year") + 1).alias("year"), "month", "account_number", *[F.col(c).alias(f"prior_{c}") for c in ("priced", "capacity", "kwh")])
    both = rows.join(prior, KEY)
    capacity_effect = F.col("capacity") - F.col("prior_capacity")
    change = F.col("priced") - F.col("prior_priced")
    usage_effect = ratio((F.col("kwh") - F.col("prior_kwh")) * F.col("prior_priced"), F.col("prior_kwh"))
    return both.select(
        *KEY, "kwh", "prior_kwh", (change + capacity_effect).alias("cost_change"), usage_effect.alias("usage_effect"),
        (change - usage_effect).alias("price_effect"), capacity_effect.alias("capacity_effect"),
    )


def subzone_price_spread(tables) -> DataFrame:
    """Per settlement subzone and month, its mean price against the zone's day-ahead price over the same hours."""
    hours = settlement_subzones(tables).select("subzone_id", "utility_id", "zone_id", F.col("price_date").alias("read_date"), "hour", "lbmp")
    rows = hours.join(hourly_day_ahead_price(tables), ["zone_id", "read_date", "hour"], "left")
    both = F.col("lbmp").isNotNull() & F.col("price").isNotNull()
    months = rows.groupBy("subzone_id", "utility_id", "zone_id", F.year("read_date").alias("year"), F.month("read_date").alias("month"))
    means = months.agg(
        F.count(F.when(both, 1)).alias("hours"), F.avg(F.when(both, F.col("lbmp"))).alias("subzone_price"), F.avg(F.when(both, F.col("price"))).alias("day_ahead_price")
    )
    return means.withColumn("spread", F.col("subzone_price") - F.col("day_ahead_price"))
