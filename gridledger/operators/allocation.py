"""Splitting the grid operator's bills among accounts.

Every pool is split by a share of a total over a few keys (month, zone,
capacity group).  Such totals are computed with ``groupBy`` and joined back
by broadcast: their size is bounded by months x zones x groups, whatever the
number of accounts, whereas a window over so few keys would put a whole zone
or group into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.memo import shared

from gridledger.functions.columns import ratio, round_half_away
from gridledger.functions.storage import materialize
from gridledger.operators.capacity import prorated_capacity
from gridledger.operators.periods import Calendar
from gridledger.operators.pricing import account_usage_summary
from gridledger.operators.rates import bill_months, bill_pools, zone_energy_bills
from gridledger.operators.usage import estimated_usage

KEY = ["year", "month", "account_number"]
INITIAL = "I"
FOUR_MONTH = "4Month"
POPULATION_COLUMNS = [
    "bill_type", "year", "month", "account_number", "zone_id", "capacity_group", "capacity", "zone_bill",
]


def attach_totals(rows: DataFrame, totals: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join small per-key totals back onto ``rows``, matching null keys as equal."""
    renamed = totals.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], *[c for c in totals.columns if c not in keys]
    )
    cond = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(renamed[f"_k_{k}"]) for k in keys])
    return rows.join(F.broadcast(renamed), cond, "left").drop(*[f"_k_{k}" for k in keys])


@shared
def pools_as_double(tables, bill_type: str) -> DataFrame:
    pools = bill_pools(tables).filter(F.col("bill_type") == F.lit(bill_type))
    return pools.select(
        "year",
        "month",
        *[
            F.col(c).cast("double").alias(f"{c}_pool")
            for c in ("ancillary", "adjustment", "capacity_1", "capacity_2", "initial_adjustment")
        ],
    )


def _zone_bills(tables, bill_type: str) -> DataFrame:
    return zone_energy_bills(tables).filter(F.col("bill_type") == F.lit(bill_type)).drop("bill_type")


@shared
def initial_population(tables, cal: Calendar) -> DataFrame:
    """Accounts sharing each month's initial bill, with their usage estimate and capacity.

    Start from the usage estimate of months that have an initial bill, pair each
    account with every prorated capacity row it has, and keep it when its zone
    has an energy line on the bill.  The population (one row per account,
    month and capacity value) is checkpointed: every allocation step and
    total reads it.
    """
    est = estimated_usage(tables, cal).join(
        F.broadcast(bill_months(tables, INITIAL)), ["year", "month"], "left_semi"
    )
    rows = est.join(prorated_capacity(tables, cal), KEY)
    accounts = tables.accounts.select("account_number", "zone_id")
    rows = rows.join(accounts, "account_number")
    rows = rows.join(F.broadcast(_zone_bills(tables, INITIAL)), ["year", "month", "zone_id"])
    return materialize(rows.withColumn("bill_type", F.lit(INITIAL)))


@shared
def four_month_population(tables, cal: Calendar) -> DataFrame:
    """Accounts sharing each month's four-month bill, with their priced usage and capacity.

    Start from priced usage of months that have a four-month bill, pair with
    prorated capacity, and keep accounts whose zone has an energy line on the
    bill and which have a recorded usage row for the month.  Checkpointed
    like the initial population.
    """
    summary = account_usage_summary(tables, cal).join(
        F.broadcast(bill_months(tables, FOUR_MONTH)), ["year", "month"], "left_semi"
    )
    rows = summary.join(prorated_capacity(tables, cal), KEY)
    rows = rows.join(F.broadcast(_zone_bills(tables, FOUR_MONTH)), ["year", "month", "zone_id"])
    recorded = tables.account_months.select(*KEY)
    rows = rows.join(recorded, KEY, "left_semi")
    return materialize(rows.withColumn("bill_type", F.lit(FOUR_MONTH)))


def settlement_population(tables, cal: Calendar) -> DataFrame:
    """Who shares each bill: both bill types, one row per account and capacity value."""
    initial = initial_population(tables, cal).select(*POPULATION_COLUMNS)
    four = four_month_population(tables, cal).select(*POPULATION_COLUMNS)
    return initial.unionByName(four)


def zone_usage_totals(base: DataFrame) -> DataFrame:
    return base.groupBy("year", "month", "zone_id").agg(F.sum("usage").alias("zone_usage"))


def with_zone_energy(rows: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Split the zone's energy bill by each row's rounded share of the zone's usage.

    ``totals`` (from :func:`zone_usage_totals`) defaults to the totals of
    ``rows``.  Statements pass totals of their base population, so that each
    total refers to the population's plan once instead of to every enriched
    frame built on it.
    """
    totals = totals if totals is not None else zone_usage_totals(rows)
    rows = attach_totals(rows, totals, ["year", "month", "zone_id"])
    zone_share = round_half_away(ratio(F.col("usage"), F.col("zone_usage")), 8)
    return rows.withColumn("zone_share", zone_share).withColumn(
        "zone_energy", F.col("zone_bill") * F.col("zone_share")
    )


GROUP_KEYS = ["bill_type", "year", "month", "capacity_group"]


def capacity_group_totals(base: DataFrame) -> DataFrame:
    return base.groupBy(*GROUP_KEYS).agg(F.sum("capacity").alias("group_total"))


def with_capacity_alloc(rows: DataFrame, pools: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Split each group's capacity pool by the row's share of the group's capacity.

    ``rows`` carries ``bill_type``; ``pools`` holds the double-valued pools per
    bill type and month; ``totals`` (from :func:`capacity_group_totals`)
    defaults to the totals of ``rows``.
    """
    totals = totals if totals is not None else capacity_group_totals(rows)
    rows = attach_totals(rows, totals, GROUP_KEYS)
    capacity_pools = pools.select(
        "bill_type", "year", "month",
        F.col("capacity_1_pool").alias("_pool_1"), F.col("capacity_2_pool").alias("_pool_2"),
    )
    rows = attach_totals(rows, capacity_pools, ["bill_type", "year", "month"])
    pool = (
        F.when(F.col("capacity_group") == F.lit(1), F.col("_pool_1"))
        .when(F.col("capacity_group") == F.lit(2), F.col("_pool_2"))
    )
    share = ratio(F.col("capacity"), F.col("group_total"))
    rows = rows.withColumn("capacity_share", share)
    return rows.withColumn("capacity_alloc", pool * F.col("capacity_share")).drop("_pool_1", "_pool_2")


def with_usage_pools(rows: DataFrame) -> DataFrame:
    """Ancillary, adjustment and initial-adjustment pools split by ``usage_share``."""
    return rows.withColumns(
        {
            "ancillary": F.col("ancillary_pool") * F.col("usage_share"),
            "adjustment": F.col("adjustment_pool") * F.col("usage_share"),
            "initial_adjustment": F.col("initial_adjustment_pool") * F.col("usage_share"),
        }
    )


def zone_cost_totals(base: DataFrame) -> DataFrame:
    return base.groupBy("year", "month", "zone_id").agg(
        F.sum("mwh").alias("zone_mwh"), F.sum("energy_cost").alias("zone_cost")
    )


def with_true_up(rows: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Spread the gap between the zone's bill and its computed cost over the zone by MWh."""
    totals = totals if totals is not None else zone_cost_totals(rows)
    rows = attach_totals(rows, totals, ["year", "month", "zone_id"])
    true_up = (F.col("zone_bill") - F.col("zone_cost")) * ratio(F.col("mwh"), F.col("zone_mwh"))
    return rows.withColumn("true_up", true_up)


@shared
def all_pools(tables) -> DataFrame:
    """Double-valued pools of both bill types, keyed by bill type and month."""
    return pools_as_double(tables, INITIAL).withColumn("bill_type", F.lit(INITIAL)).unionByName(
        pools_as_double(tables, FOUR_MONTH).withColumn("bill_type", F.lit(FOUR_MONTH))
    )


def zone_energy_allocation(tables, cal: Calendar) -> DataFrame:
    """Initial bill: each zone's energy bill split by estimated usage share in the zone."""
    rows = with_zone_energy(initial_population(tables, cal))
    return rows.select(
        "year", "month", "account_number", "zone_id", "usage", "zone_usage", "zone_share",
        "zone_bill", "zone_energy",
    )


def labelled(tables, rows: DataFrame) -> DataFrame:
    """Rows whose zone has a label, with the label as ``iso_zone``."""
    return rows.join(F.broadcast(tables.zones), "zone_id")


def capacity_pool_allocation(tables, cal: Calendar) -> DataFrame:
    """Capacity pools split within each capacity group by prorated capacity, for both bills.

    For the initial bill only labelled zones share the pool.
    """
    initial = labelled(tables, initial_population(tables, cal)).select(*POPULATION_COLUMNS)
    four = four_month_population(tables, cal).select(*POPULATION_COLUMNS)
    rows = with_capacity_alloc(initial.unionByName(four), all_pools(tables))
    return rows.select(
        "bill_type", "year", "month", "account_number", "capacity_group", "capacity",
        "capacity_share", "capacity_alloc",
    )


def usage_pool_allocation(tables, cal: Calendar) -> DataFrame:
    """Four-month bill: usage-share allocation of the ancillary and adjustment pools.

    The share is taken over all priced accounts, before the population is cut,
    so the pools may be under-allocated.
    """
    rows = four_month_population(tables, cal)
    rows = attach_totals(rows, pools_as_double(tables, FOUR_MONTH), ["year", "month"])
    rows = with_usage_pools(rows)
    return rows.select(
        "year", "month", "account_number", "usage_share", "ancillary", "adjustment", "initial_adjustment"
    )


def zone_true_up(tables, cal: Calendar) -> DataFrame:
    """Four-month bill: per zone, the bill minus the computed cost, spread by MWh."""
    rows = with_true_up(four_month_population(tables, cal))
    return rows.select(
        "year", "month", "account_number", "zone_id", "mwh", "energy_cost", "zone_mwh", "zone_cost",
        "zone_bill", "true_up",
    )
