"""Column helpers for the operators that stay within Spark's own expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(column: Column) -> Column:
    """``column``, computed once per row.

    Spark moves filters towards the scan and copies the expressions they need.  A split
    text copied into a function over its words would be split again for every word.
    Expressions that are not deterministic, such as row numbers, are never copied.
    """
    return F.when(F.monotonically_increasing_id() >= 0, column)
