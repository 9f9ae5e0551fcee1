"""Installed-capacity (ICAP) tags: which peak applies in a month, and what it costs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.memo import shared

from gridledger.operators import rules
from gridledger.operators.accounts import is_active
from gridledger.operators.periods import Calendar
from gridledger.operators.rates import utility_rate_adders

PEAK_CAPACITY_COLUMNS = [
    "year", "month", "account_number", "peak_date", "peak_hour", "capacity_kw",
    "date_start", "date_end", "import_id", "capacity_group", "cost", "zone_id",
]


@shared
def active_tags(tables, cal: Calendar, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Peak tags of active accounts of any utility, once per month of the tag's capability year.

    A tag applies when its interval equals the month's capability year exactly, or
    ``start`` to ``end`` where these are given; repeated tags stay.  Each tag meets at
    most twelve calendar months through a broadcast equi-join on the interval, then
    its account by an equi-join.
    """
    months = cal.frame.select("year", "month", "month_start", "next_start", "cap_start", "cap_end")
    if start:
        months = months.withColumn("cap_start", F.lit(start))
    if end:
        months = months.withColumn("cap_end", F.lit(end))
    peaks = tables.iso_peaks.join(
        F.broadcast(months),
        (F.col("date_start") == F.col("cap_start")) & (F.col("date_end") == F.col("cap_end")),
    )
    accounts = tables.accounts.select(
        "account_number", "utility_id", "zone_id", "go_live_date", "cancel_date"
    )
    return peaks.join(accounts, "account_number").filter(
        is_active(F.col("go_live_date"), F.col("cancel_date"), F.col("month_start"), F.col("next_start"))
    )


@shared
def _peak_rows(
    tables, cal: Calendar, rate: float | None = 1.0, utility_id: int | None = None,
    start: dt.date | None = None, end: dt.date | None = None,
) -> DataFrame:
    """The tags of served accounts, or of one utility's, with their capacity group and cost.

    Without a ``rate`` each utility's own capacity rate of the month applies.
    """
    served = rules.is_served(F.col("utility_id"))
    if utility_id is not None:
        served = served & (F.col("utility_id") == F.lit(utility_id))
    rows = active_tags(tables, cal, start, end).filter(served)
    if rate is None:
        rates = utility_rate_adders(tables, cal).select("utility_id", "year", "month", "capacity_rate")
        rows = rows.join(F.broadcast(rates), ["utility_id", "year", "month"], "left")
    each = F.col("capacity_rate") if rate is None else F.lit(float(rate))
    return rows.withColumns(
        {
            "capacity_group": rules.capacity_group(F.col("utility_id"), F.col("month_start")),
            "cost": each * F.col("capacity_kw"),
        }
    )


@shared
def peak_capacity(
    tables, cal: Calendar, rate: float | None = 1.0, utility_id: int | None = None,
    start: dt.date | None = None, end: dt.date | None = None,
) -> DataFrame:
    """Peak tags that apply in each month, with capacity group and ``cost = rate x capacity``.

    The caller can choose the utility, the tags' interval and the rate; ``None`` as rate
    takes that of the account's utility.
    """
    return _peak_rows(tables, cal, rate, utility_id, start, end).select(*PEAK_CAPACITY_COLUMNS)


@shared
def prorated_capacity(tables, cal: Calendar) -> DataFrame:
    """Each active account's billable capacity per month: tag times capacity percent.

    Repeated tags collapse; two different tag values give two rows.  A missing
    percent counts as 1 in ``capacity`` and stays null in ``capacity_percent``.
    """
    tags = _peak_rows(tables, cal).select(
        "year", "month", "account_number", "capacity_kw", "capacity_group"
    ).distinct()
    factors = tables.account_factors.select("account_number", "year", "month", "capacity_percent")
    rows = tags.join(factors, ["account_number", "year", "month"], "left")
    capacity = F.col("capacity_kw") * F.coalesce(F.col("capacity_percent"), F.lit(1.0))
    return rows.select(
        "year", "month", "account_number", "capacity_group", "capacity_percent",
        capacity.alias("capacity"),
    ).distinct()


@shared
def capacity_charge(tables, cal: Calendar) -> DataFrame:
    """Monthly capacity charge: rate x tag x percent, for accounts with a recorded month."""
    return charge_tags(tables, cal, _peak_rows(tables, cal))


def charge_tags(tables, cal: Calendar, tags: DataFrame) -> DataFrame:
    """What the tags of each account and month cost at the rates of their ``utility_id``.

    Repeated tags are charged again.  Rates are per utility and month and are
    broadcast.
    """
    rows = tags.select("year", "month", "account_number", "utility_id", "capacity_kw")
    recorded = tables.account_months.select("account_number", "year", "month")
    rows = rows.join(recorded, ["account_number", "year", "month"], "left_semi")
    factors = tables.account_factors.select("account_number", "year", "month", "capacity_percent")
    rows = rows.join(factors, ["account_number", "year", "month"], "left")
    rates = utility_rate_adders(tables, cal).select("utility_id", "year", "month", "capacity_rate")
    rows = rows.join(F.broadcast(rates), ["utility_id", "year", "month"], "left")
    charge = (
        F.col("capacity_rate") * F.col("capacity_kw") * F.coalesce(F.col("capacity_percent"), F.lit(1.0))
    )
    return rows.groupBy("year", "month", "account_number").agg(F.sum(charge).alias("capacity_charge"))
