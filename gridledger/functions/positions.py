"""Row numbers over tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.scratch import written


def with_position(rows: DataFrame, within: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``position`` from 1 among those of equal ``within``, by ``order`` (nulls first).

    Rows are sorted into ranges, each in a task of its own.  The rows of every range are
    then counted, and a range's numbers start where the ranges before it end.  No task
    sorts or numbers everything, whatever the number of groups.
    """
    ranged = rows.repartitionByRange(within, *order).sortWithinPartitions(within, *order)
    ranged = written(ranged.withColumn("_row", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("_row", 33)  # the upper bits number the range, the others its rows
    runs = ranged.groupBy(within, part.alias("_part")).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1
    numbered = ranged.withColumn("_part", part).join(runs.select(within, "_part", shift.alias("_shift")), [within, "_part"])
    return numbered.withColumn("position", (F.col("_row") + F.col("_shift")).cast("int")).drop("_row", "_part", "_shift")
