"""Monthly rates and the grid operator's bill pools.

These tables are fixed in size (utilities x months, bill types x months x
zones), so the frames built here are broadcast wherever they meet fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.memo import shared

from gridledger.functions.columns import require_unique
from gridledger.operators import rules
from gridledger.operators.bill_lines import ENERGY_CODE, valid_bill_lines
from gridledger.operators.periods import Calendar


@shared
def checked_utility_rates(tables) -> DataFrame:
    return require_unique(tables.utility_rates, ["utility_id", "year", "month"], "utility_rates")


@shared
def utility_rate_adders(tables, cal: Calendar) -> DataFrame:
    """Per served utility and month: capacity rate, and the per-kWh adder of day-ahead utilities.

    Every utility-month of the calendar has a row; a missing rate row gives
    nulls.  The adder is merchant + supply + ancillary, null if any is null.
    """
    grid = cal.frame.select(
        "year", "month", F.explode(F.array(*[F.lit(u) for u in rules.SERVED_UTILITIES])).alias("utility_id")
    )
    rates = checked_utility_rates(tables)
    joined = grid.join(F.broadcast(rates), ["utility_id", "year", "month"], "left")
    day_ahead = rules.uses(F.col("utility_id"), rules.PRICING_METHOD, "day_ahead")
    adder = F.when(
        day_ahead, F.col("merchant_per_kwh") + F.col("supply_per_kwh") + F.col("ancillary_per_kwh")
    )
    return joined.select(
        "utility_id",
        "year",
        "month",
        F.col("capacity_per_kw").alias("capacity_rate"),
        adder.alias("adder"),
    )


@shared
def bill_pools(tables) -> DataFrame:
    """The grid operator's charge pools per bill type and month.

    ``capacity_2`` (the lower Hudson Valley capacity pool) is 0 when the bill
    has no such line; ``initial_adjustment`` is the adjustment of the initial
    bill of the same month, which the four-month bill passes back.
    """
    lines = valid_bill_lines(tables)

    def amount_of(code: str):
        return F.max(F.when(F.col("charge_code") == F.lit(code), F.col("amount")))

    pools = lines.groupBy("bill_type", "year", "month").agg(
        amount_of("ANCILLARY").alias("ancillary"),
        amount_of("ADJUSTMENT").alias("adjustment"),
        amount_of("ICAP").alias("capacity_1"),
        F.coalesce(amount_of("ICAP_LHV"), F.lit(0).cast("decimal(19,4)")).alias("capacity_2"),
    )
    initial = pools.filter(F.col("bill_type") == F.lit("I")).select(
        "year", "month", F.col("adjustment").alias("initial_adjustment")
    )
    return pools.join(initial, ["year", "month"], "left").select(
        "bill_type",
        "year",
        "month",
        "ancillary",
        "adjustment",
        "capacity_1",
        "capacity_2",
        "initial_adjustment",
    )


@shared
def zone_energy_bills(tables) -> DataFrame:
    """The ENERGY line of each bill type, month and zone, as ``zone_bill`` (double)."""
    lines = valid_bill_lines(tables).filter(F.col("charge_code") == F.lit(ENERGY_CODE))
    return lines.select(
        "bill_type", "year", "month", "zone_id", F.col("amount").cast("double").alias("zone_bill")
    )


@shared
def bill_months(tables, bill_type: str) -> DataFrame:
    """Months with at least one valid line of ``bill_type``."""
    return (
        valid_bill_lines(tables).filter(F.col("bill_type") == F.lit(bill_type))
        .select("year", "month")
        .distinct()
    )


@shared
def checked_loss_factors(tables) -> DataFrame:
    return require_unique(
        tables.loss_factors, ["utility_id", "voltage_level", "year", "month"], "loss_factors"
    )
