"""Business rules of the served utilities, kept as data rather than code paths.

Each served utility has a pricing method and a UFE (unaccounted-for energy)
method, and every account belongs to a capacity pool group whose rule may
change on a given date.  Operators turn these rules into column expressions,
so a new utility or a rule change is an edit here, not a new branch of SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Utilities the service settles; accounts of any other utility are never billed.
SERVED_UTILITIES = (1, 2, 3, 4)

# How each served utility prices energy: 1 at its own hourly tariff,
# 2-4 at the day-ahead zonal price plus a per-kWh adder.
PRICING_METHOD = {1: "tariff", 2: "day_ahead", 3: "day_ahead", 4: "day_ahead"}

# How unaccounted-for energy is spread: 1 by a flat monthly fraction,
# 2-4 pro rata to each reading's share of the zone-hour total.
UFE_METHOD = {1: "flat", 2: "pro_rata", 3: "pro_rata", 4: "pro_rata"}

# Capacity pool group per utility, as (utility, first month it applies or None, group):
# utilities 1 and 2 are group 1, utility 4 group 2, and utility 3 moves from
# group 1 to group 2 with the capability year starting 2014-05-01.
CAPACITY_GROUP_RULES = (
    (1, None, 1),
    (2, None, 1),
    (3, None, 1),
    (3, dt.date(2014, 5, 1), 2),
    (4, None, 2),
)

# Subzones whose description starts with this text (any case) are the settlement subzones.
SETTLEMENT_SUBZONE_PREFIX = "NYISO"

# The capability year runs from 1 May to 30 April.
CAPABILITY_YEAR_FIRST_MONTH = 5


def utilities_with(method_table: dict[int, str], method: str) -> list[int]:
    return sorted(u for u, m in method_table.items() if m == method)


def is_served(utility: Column) -> Column:
    return utility.isin(*SERVED_UTILITIES)


def uses(utility: Column, method_table: dict[int, str], method: str) -> Column:
    return utility.isin(*utilities_with(method_table, method))


def capacity_group(utility: Column, month_start: Column) -> Column:
    """Capacity group of an account of ``utility`` in the month starting ``month_start``.

    Later rules of the same utility override earlier ones from their start
    date on; utilities without a rule get null.
    """
    expr = None
    # Apply the most specific (latest-starting) rule first.
    ordered = sorted(
        CAPACITY_GROUP_RULES, key=lambda r: (r[0], r[1] or dt.date.min), reverse=True
    )
    for utility_id, since, group in ordered:
        cond = utility == F.lit(utility_id)
        if since is not None:
            cond = cond & (month_start >= F.lit(since))
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr.otherwise(F.lit(None).cast("int"))


def is_settlement_subzone(description: Column) -> Column:
    return description.ilike(SETTLEMENT_SUBZONE_PREFIX + "%")
