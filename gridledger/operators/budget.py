"""A power cost budget for each agency: twelve months ahead, with a range.

The model learns how a month's cost relates to the agency's level, from every month at which
one could have looked ahead and every month that followed.  Levels differ by orders of
magnitude between agencies, so all costs are taken as shares of them.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions.storage import materialize

HORIZON = 12
HELD_OUT = 6
#: The range leaves out this share of the errors at either side.
TAIL = 0.05
#: Months that cost more than so many times the level teach no more than this.
MOST = 10.0


def _mean(values: Column) -> Column:
    known = F.filter(values, lambda x: x.isNotNull())
    return F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda a, x: a + x) / F.size(known))


def _latest(costs: Column, known: Column, months: int) -> Column:
    """The last ``months`` of the first ``known`` costs."""
    return F.slice(costs, F.greatest(known - (months - 1), F.lit(1)), F.least(known, F.lit(months)))


def lookahead(costs: DataFrame, first: int, last: int) -> DataFrame:
    """Per agency, number of months ``known`` and months ``ahead``: the features, the ``level`` and the ``cost`` that followed.

    ``costs`` has ``agency``, ``cost`` and the month's number ``idx``; ``first`` and ``last``
    bound the months.  One agency has one row before it is looked at from its months, of
    which there are a few dozen.  Where nothing is known yet there is no row.
    """
    dated = F.map_from_entries(F.collect_list(F.struct("idx", "cost"))).alias("by_month")
    series = costs.filter(F.col("cost").isNotNull()).groupBy("agency").agg(dated)
    months = F.sequence(F.lit(first), F.lit(last))
    rows = series.select("agency", F.transform(months, lambda i: F.try_element_at("by_month", i)).alias("costs"))
    rows = rows.withColumn("known", F.explode(F.sequence(F.lit(1), F.lit(last - first + 1))))
    rows = rows.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(HORIZON))))
    k, series = F.col("known"), F.col("costs")
    at = k + F.col("ahead")
    level = F.coalesce(_mean(_latest(series, k, 12)), _mean(F.slice(series, F.lit(1), k)))
    rows = rows.filter(level.isNotNull()).withColumn("level", F.greatest(F.abs(level), F.lit(1.0)))
    year_ago = F.when(at > 12, F.get(series, at - 13))
    month = F.pmod(F.lit(first - 1) + at, F.lit(12))
    angle = month * F.lit(2 * math.pi / 12)
    shares = [year_ago, _mean(_latest(series, k, 3)), _mean(_latest(series, k, 1))]
    features = [F.coalesce(F.least(s / F.col("level"), F.lit(MOST)), F.lit(-1.0)) for s in shares]
    features += [F.sin(angle), F.cos(angle), F.col("ahead").cast("double"), F.least(k, F.lit(12)).cast("double")]
    return rows.select(
        "agency", "known", "ahead", "level", (F.lit(first - 1) + at).alias("idx"), year_ago.alias("year_ago"),
        F.get(series, at - 1).alias("cost"), array_to_vector(F.array(*features)).alias("features"),
    )


def _forecast(training: DataFrame, wanted: DataFrame, seed: int) -> DataFrame:
    trees = GBTRegressor(labelCol="share", predictionCol="expected_share", maxIter=30, maxDepth=4, seed=seed, subsamplingRate=0.7)
    model = trees.fit(training.withColumn("share", F.least(F.col("cost") / F.col("level"), F.lit(MOST))))
    return model.transform(wanted).withColumn("expected_cost", F.col("expected_share") * F.col("level"))


def _range(errors: DataFrame) -> tuple[float, float]:
    low, high = errors.agg(F.percentile_approx("error", [TAIL, 1 - TAIL], 10_000)).first()[0] or (0.0, 0.0)
    return min(low, 0.0), max(high, 0.0)


def agency_cost_budget(costs: DataFrame, seed: int = 5) -> tuple[DataFrame, DataFrame]:
    """The budget of every agency for the twelve months after the last, and how well such budgets did.

    A first model doesn't see the last ``HELD_OUT`` months and forecasts them.  Its errors set
    the range; the ranges that one half of the agencies sets are tested on the other.  The
    budget itself comes from a model of all months.  The second table gives the mean absolute
    error of the held-out forecasts and of repeating last year's cost, and the share of costs
    within the range.  Both tables are empty without costs.
    """
    costs = costs.select("agency", "cost", (F.col("year") * 12 + F.col("month") - 1).alias("idx"))
    first, last = costs.filter(F.col("cost").isNotNull()).agg(F.min("idx"), F.max("idx")).first()
    spark = costs.sparkSession
    if last is None:
        return (
            spark.createDataFrame([], "agency string, year int, month int, expected_cost double, low_cost double, high_cost double"),
            spark.createDataFrame([], "forecasts long, error double, last_year_error double, covered double"),
        )
    rows = materialize(lookahead(costs, first, last))
    past = rows.filter((F.col("idx") <= last) & F.col("cost").isNotNull())
    cut = max(last - HELD_OUT, first)
    seen = past.filter(F.col("idx") <= cut)
    # With less than a handful of months nothing can be held out.
    training = seen if not seen.isEmpty() else past
    coming = rows.filter(F.col("known") == last - first + 1)
    if training.isEmpty():
        share, low, high = 1.0, -1.0, 1.0
        accuracy = spark.createDataFrame([], "forecasts long, error double, last_year_error double, covered double")
        forecast = coming.withColumn("expected_cost", F.col("level") * share)
    else:
        tested = _forecast(training, past.filter(F.col("known") == cut - first + 1), seed)
        tested = materialize(tested.select(
            "agency", "cost", "level", "year_ago", "expected_cost", ((F.col("cost") - F.col("expected_cost")) / F.col("level")).alias("error"),
            F.pmod(F.xxhash64("agency"), F.lit(2)).alias("half"),
        ))
        low, high = _range(tested)
        bounds = [_range(tested.filter(F.col("half") != h)) for h in (0, 1)]
        covered = F.when(F.col("half") == 0, F.col("error").between(*bounds[0])).otherwise(F.col("error").between(*bounds[1]))
        both = F.col("year_ago").isNotNull()
        accuracy = tested.agg(
            F.count("*").alias("forecasts"),
            F.avg(F.when(both, F.abs(F.col("cost") - F.col("expected_cost")))).alias("error"),
            F.avg(F.when(both, F.abs(F.col("cost") - F.col("year_ago")))).alias("last_year_error"),
            F.avg(covered.cast("double")).alias("covered"),
        )
        forecast = _forecast(past, coming, seed)
    budget = forecast.select(
        "agency", F.floor(F.col("idx") / 12).cast("int").alias("year"), (F.col("idx") % 12 + 1).cast("int").alias("month"), "expected_cost",
        (F.col("expected_cost") + F.lit(low) * F.col("level")).alias("low_cost"), (F.col("expected_cost") + F.lit(high) * F.col("level")).alias("high_cost"),
    )
    return budget, accuracy
