"""Account populations per settlement month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions.memo import shared

from gridledger.operators import rules
from gridledger.operators.periods import Calendar


def is_active(go_live: Column, cancel: Column, month_start: Column, next_start: Column) -> Column:
    """Live before the next month starts, and not cancelled before this month starts."""
    return (go_live < next_start) & (cancel.isNull() | (cancel >= month_start))


def _active_rows(tables, cal: Calendar, columns: list[str]) -> DataFrame:
    accounts = tables.accounts.select(
        "account_number", "go_live_date", "cancel_date", *[c for c in columns if c not in (
            "account_number", "go_live_date", "cancel_date")]
    )
    expanded = cal.expand(accounts)
    return expanded.filter(
        is_active(F.col("go_live_date"), F.col("cancel_date"), F.col("month_start"), F.col("next_start"))
    )


@shared
def current_accounts(tables, cal: Calendar) -> DataFrame:
    """Accounts active in each month of the calendar, whatever their utility or zone."""
    return _active_rows(tables, cal, []).select("year", "month", "account_number")


@shared
def account_cohorts(tables, cal: Calendar) -> DataFrame:
    """Active accounts split into those live a year earlier (``Prior``) and new ones.

    An account is ``Prior`` when it went live before the first day of the next
    month one year back, so last year's same month is a full estimate of it.
    """
    rows = _active_rows(tables, cal, [])
    status = F.when(F.col("go_live_date") < F.col("prior_cutoff"), F.lit("Prior")).otherwise(
        F.lit("Current Year Only")
    )
    return rows.select("year", "month", "account_number", status.alias("status"))


@shared
def capacity_group(tables, cal: Calendar) -> DataFrame:
    """Each account's capacity pool group in every month of the calendar."""
    rows = cal.expand(tables.accounts.select("account_number", "utility_id"))
    return rows.select(
        "year",
        "month",
        "account_number",
        rules.capacity_group(F.col("utility_id"), F.col("month_start")).alias("capacity_group"),
    )
