"""The monthly statements: peak capacity, initial and four-month settlements, adjusted cost.

Each statement is one lazy plan over all months of the calendar.  ``gridledger.functions.versions`` stores them by month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.memo import shared

from gridledger.functions.columns import ratio
from gridledger.operators.allocation import (
    FOUR_MONTH,
    INITIAL,
    all_pools,
    attach_totals,
    capacity_group_totals,
    four_month_population,
    initial_population,
    labelled,
    pools_as_double,
    with_capacity_alloc,
    with_true_up,
    with_usage_pools,
    with_zone_energy,
    zone_cost_totals,
    zone_usage_totals,
)
from gridledger.operators.periods import Calendar
from gridledger.operators.pricing import tariff_surcharge

KEY = ["year", "month", "account_number"]

INITIAL_SETTLEMENT_COLUMNS = [
    "year", "month", "account_number", "description", "agency_code", "utility_id", "zone_id",
    "iso_zone", "status", "usage", "capacity", "capacity_percent", "capacity_group", "zone_bill",
    "zone_usage", "zone_share", "total_usage", "total_share", "zone_energy", "ancillary",
    "adjustment", "capacity_alloc", "capacity_share", "initial_settlement",
]

FOUR_MONTH_SETTLEMENT_COLUMNS = [
    "year", "month", "zone_id", "description", "account_number", "mwh", "usage_share",
    "energy_cost", "capacity", "ancillary", "adjustment", "initial_adjustment", "capacity_alloc",
    "zone_mwh", "zone_cost", "initial_energy_cost", "zone_bill", "capacity_group",
    "capacity_share", "true_up",
]

ADJUSTED_COST_COLUMNS = ["year", "month", "iso_zone", "zone_id", "account_number", "description", "cost"]


@shared
def initial_settlement(tables, cal: Calendar) -> DataFrame:
    """Split each month's initial bill among accounts, on last year's usage as the estimate.

    Stage order decides the numbers and follows the bill's rules: zone and
    overall usage shares are taken over the whole population, then the rows
    are restricted to labelled zones, and only then are capacity group totals
    taken.  A missing adjustment line shows as 0 in ``adjustment`` but makes
    the settlement total null.
    """
    population = initial_population(tables, cal)
    zone_totals = zone_usage_totals(population)
    rows = with_zone_energy(population, zone_totals)
    totals = zone_totals.groupBy("year", "month").agg(F.sum("zone_usage").alias("total_usage"))
    rows = attach_totals(rows, totals, ["year", "month"])
    rows = attach_totals(rows, pools_as_double(tables, INITIAL), ["year", "month"])
    rows = rows.withColumn("total_share", ratio(F.col("usage"), F.col("total_usage")))
    rows = rows.withColumns(
        {
            "ancillary": F.col("ancillary_pool") * F.col("total_share"),
            "adjustment": F.coalesce(F.col("adjustment_pool"), F.lit(0.0)) * F.col("total_share"),
            "_raw_adjustment": F.col("adjustment_pool") * F.col("total_share"),
        }
    )
    rows = labelled(tables, rows)
    group_totals = capacity_group_totals(labelled(tables, population))
    rows = with_capacity_alloc(rows, all_pools(tables), group_totals)
    accounts = tables.accounts.select("account_number", "description", "agency_code", "utility_id")
    rows = rows.join(accounts, "account_number")
    total = F.col("zone_energy") + F.col("ancillary") + F.col("_raw_adjustment") + F.col("capacity_alloc")
    rows = rows.withColumns(
        {
            "initial_settlement": total,
            "capacity_percent": F.coalesce(F.col("capacity_percent"), F.lit(1.0)),
        }
    )
    return rows.select(*INITIAL_SETTLEMENT_COLUMNS)


@shared
def four_month_settlement(tables, cal: Calendar) -> DataFrame:
    """Split each month's four-month bill on loss- and UFE-adjusted usage, with a zone true-up.

    Usage shares come from all priced accounts; capacity and zone totals come
    from the accounts that share the bill.  Unlabelled zones are kept.
    """
    population = four_month_population(tables, cal)
    rows = attach_totals(population, pools_as_double(tables, FOUR_MONTH), ["year", "month"])
    rows = with_usage_pools(rows)
    rows = with_capacity_alloc(rows, all_pools(tables), capacity_group_totals(population))
    rows = with_true_up(rows, zone_cost_totals(population))
    recorded = tables.account_months.select(*KEY, "initial_energy_cost")
    rows = rows.join(recorded, KEY, "left")
    return rows.select(*FOUR_MONTH_SETTLEMENT_COLUMNS)


@shared
def adjusted_cost(tables, cal: Calendar) -> DataFrame:
    """Each account's monthly cost under its utility's pricing, with surcharge, labelled by zone."""
    costs = tariff_surcharge(tables, cal)
    accounts = tables.accounts.select("account_number", "zone_id", "description")
    rows = costs.join(accounts, "account_number")
    rows = labelled(tables, rows)
    return rows.select(*ADJUSTED_COST_COLUMNS)
