"""Settlement periods.

A settlement runs over a calendar of months.  Every operator carries ``year``
and ``month`` in its keys, so one job settles many months at once instead of
one call per month.  The calendar is a parameter table of at most a few
hundred rows; operators broadcast it or expand it with ``explode`` and never
join it against itself or against a fact table without a key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.operators.bill_lines import valid_bill_lines
from gridledger.operators.rules import CAPABILITY_YEAR_FIRST_MONTH


def _parse_month(value: str | dt.date | tuple[int, int]) -> tuple[int, int]:
    if isinstance(value, tuple):
        return int(value[0]), int(value[1])
    if isinstance(value, dt.date):
        return value.year, value.month
    year, month = str(value).split("-")[:2]
    return int(year), int(month)


def capability_year(year: Column, month: Column) -> Column:
    """The year in which the month's capability year starts."""
    return F.when(month >= F.lit(CAPABILITY_YEAR_FIRST_MONTH), year).otherwise(year - 1)


def month_columns(year: Column, month: Column) -> dict[str, Column]:
    """Dates derived from a (year, month) pair.

    ``prior_cutoff`` is the first day of the next month one year earlier: an
    account live before it was already live in the same month last year.  The
    capability year is the 1 May to 30 April year that contains the month's
    first day.
    """
    start = F.make_date(year, month, F.lit(1))
    cap_start = F.make_date(capability_year(year, month), F.lit(CAPABILITY_YEAR_FIRST_MONTH), F.lit(1))
    return {
        "month_start": start,
        "next_start": F.add_months(start, 1),
        "days": F.datediff(F.add_months(start, 1), start),
        "prior_start": F.add_months(start, -12),
        "prior_cutoff": F.add_months(F.add_months(start, 1), -12),
        "cap_start": cap_start,
        "cap_end": F.date_sub(F.add_months(cap_start, 12), 1),
    }


class Calendar:
    """The months a job settles, from ``first`` to ``last`` inclusive."""

    def __init__(self, spark: SparkSession, first, last, months: list[tuple[int, int]] | None = None):
        self.spark = spark
        fy, fm = _parse_month(first)
        ly, lm = _parse_month(last)
        if months is None:
            months = []
            y, m = fy, fm
            while (y, m) <= (ly, lm):
                months.append((y, m))
                y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        if not months:
            raise ValueError(f"empty calendar {first}..{last}")
        self.months = sorted(set(months))
        self.lo = dt.date(fy, fm, 1)
        self.hi = dt.date(ly + 1, 1, 1) if lm == 12 else dt.date(ly, lm + 1, 1)

    @classmethod
    def of_months(cls, spark: SparkSession, months) -> Calendar:
        """A calendar of the given (year, month) pairs, not necessarily contiguous."""
        months = sorted({_parse_month(m) for m in months})
        if not months:
            raise ValueError("empty calendar")
        return cls(spark, months[0], months[-1], months)

    @property
    def last_day(self) -> dt.date:
        return self.hi - dt.timedelta(days=1)

    @property
    def prior_lo(self) -> dt.date:
        return self.lo.replace(year=self.lo.year - 1)

    @property
    def prior_hi(self) -> dt.date:
        return self.hi.replace(year=self.hi.year - 1)

    @property
    def frame(self) -> DataFrame:
        """One row per month with the derived dates of :func:`month_columns`."""
        base = self.spark.createDataFrame(self.months, "year int, month int")
        return base.withColumns(month_columns(F.col("year"), F.col("month")))

    def month_array(self) -> Column:
        return F.array(
            *[F.struct(F.lit(y).alias("year"), F.lit(m).alias("month")) for y, m in self.months]
        )

    def expand(self, df: DataFrame) -> DataFrame:
        """Every row of ``df`` once per month of the calendar, with the month's dates.

        An ``explode`` of a literal array: no join, no shuffle, and the rows
        stay in their partitions.
        """
        out = df.withColumn("_period", F.explode(self.month_array()))
        out = out.withColumns(
            {"year": F.col("_period.year"), "month": F.col("_period.month")}
        ).drop("_period")
        return out.withColumns(month_columns(F.col("year"), F.col("month")))

    def in_range(self, date_col: Column) -> Column:
        """Literal date bounds, so the filter reaches the Parquet scan."""
        return (date_col >= F.lit(self.lo)) & (date_col < F.lit(self.hi))

    def in_prior_range(self, date_col: Column) -> Column:
        return (date_col >= F.lit(self.prior_lo)) & (date_col < F.lit(self.prior_hi))

    def restrict(self, df: DataFrame) -> DataFrame:
        """Rows of ``df`` whose (year, month) is in the calendar."""
        return df.join(F.broadcast(self.frame.select("year", "month")), ["year", "month"], "left_semi")


def default_calendar(tables) -> Calendar:
    """The months the rate and bill tables cover, first to last.

    Reads two fixed-size tables and brings one row of bounds to the Spark driver;
    the bounds become literal filters that Parquet scans can use.
    """
    spark = tables.spark
    rates = tables.utility_rates.select("year", "month")
    bills = valid_bill_lines(tables).select("year", "month")
    idx = F.col("year") * 12 + (F.col("month") - 1)
    row = rates.unionByName(bills).agg(F.min(idx).alias("lo"), F.max(idx).alias("hi")).first()
    if row is None or row["lo"] is None:
        raise ValueError("no rate or bill months to settle")
    lo, hi = int(row["lo"]), int(row["hi"])
    return Calendar(spark, (lo // 12, lo % 12 + 1), (hi // 12, hi % 12 + 1))
