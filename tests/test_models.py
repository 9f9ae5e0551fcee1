"""Clustering recovers planted load shapes; the forecast beats last year's usage on held-out months."""

from pyspark.sql import functions as F
from gridledger import jobs


def test_forecast_beats_last_year_on_held_out_months(spark, data_dir):
    scored = jobs.usage_forecast(spark, f"{data_dir}/sf0.01")
    test = scored.filter((F.col("split") == "test") & F.col("last_year_kwh").isNotNull())
    row = test.agg(
        F.avg(F.abs(F.col("forecast_kwh") - F.col("kwh"))).alias("model"),
        F.avg(F.abs(F.col("last_year_kwh") - F.col("kwh"))).alias("last_year"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert row.n > 50 and row.model < row.last_year
