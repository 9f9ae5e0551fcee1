"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def round_half_away(value: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, half-way values away from zero.

    The scaled value ``|x| * 10^digits`` is rounded like C's ``round``: the
    integer part plus one when the fraction is at least one half.  Spark's own
    ``round`` first re-reads the double as its shortest decimal string, which
    gives other answers on values such as 1.005, so it is not used here.
    """
    scale = float(10**digits)
    scaled = F.abs(value) * F.lit(scale)
    whole = F.floor(scaled).cast("double")
    rounded = whole + F.when(scaled - whole >= F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0))
    return F.signum(value) * rounded / F.lit(scale)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def require_unique(df: DataFrame, keys: list[str], what: str) -> DataFrame:
    """Pass ``df`` through, failing the job if two rows share ``keys``.

    The check is a filter, so Catalyst cannot prune it away even when a later
    step reads none of the columns; it costs one small shuffle by key and is
    meant for the fixed-size rate and bill tables.
    """
    counted = df.withColumn("_rows_with_key", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    message = f"{what}: two rows share the key ({', '.join(keys)})"
    guarded = counted.filter(
        F.when(F.col("_rows_with_key") > 1, F.raise_error(F.lit(message))).otherwise(F.lit(True))
    )
    return guarded.drop("_rows_with_key")
