"""Invariants of the settlements on the small tables, and properties of the physical plans."""

import pytest
from pyspark.sql import functions as F

from frames import diff_rows, spark_rows
from gridledger import jobs
from gridledger.operators.periods import Calendar, default_calendar
from gridledger.plans import statements
from gridledger.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, small):
    return Tables.read(spark, small)


def test_true_up_closes_each_zone(spark, tables):
    rows = statements.four_month_settlement(tables, default_calendar(tables))
    per_zone = rows.groupBy("year", "month", "zone_id").agg(
        F.sum(F.col("energy_cost") + F.col("true_up")).alias("settled"), F.max("zone_bill").alias("bill"),
        F.count(F.when(F.col("true_up").isNull() | F.col("energy_cost").isNull(), 1)).alias("nulls"),
    ).filter(F.col("nulls") == 0).collect()
    assert per_zone
    for r in per_zone:
        assert r.settled == pytest.approx(r.bill, rel=1e-9, abs=1e-6)


def test_many_months_equal_single_months(spark, small):
    t = Tables.read(spark, small)
    both = statements.adjusted_cost(t, Calendar(spark, "2014-05", "2014-06"))
    one_by_one = statements.adjusted_cost(Tables.read(spark, small), Calendar(spark, "2014-05", "2014-05")).unionByName(
        statements.adjusted_cost(Tables.read(spark, small), Calendar(spark, "2014-06", "2014-06"))
    )
    assert diff_rows(spark_rows(both), spark_rows(one_by_one)) == []


def test_repartitioned_input_gives_the_same_statement(spark, small):
    t = Tables.read(spark, small)
    shuffled = t.replace(meter_readings=t.meter_readings.repartition(7, "meter_number"))
    cal = default_calendar(t)
    a = statements.initial_settlement(t, cal)
    b = statements.initial_settlement(shuffled, cal)
    assert diff_rows(spark_rows(a), spark_rows(b)) == []


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reading_date_range_reaches_the_scan(spark, small):
    plan = _plan(jobs.billable_readings(spark, small))
    assert "GreaterThanOrEqual(read_date" in plan and "LessThan(read_date" in plan


def test_statements_stay_in_the_jvm_without_global_windows(spark, small):
    t = Tables.read(spark, small)
    cal = default_calendar(t)
    frames = [
        statements.initial_settlement(t, cal),
        statements.four_month_settlement(t, cal),
        statements.adjusted_cost(t, cal),
        jobs.monthly_account_usage(spark, small),
    ]
    for df in frames:
        plan = _plan(df)
        assert "Python" not in plan and "BatchEvalPython" not in plan
        assert "SinglePartition" not in plan


def test_top_k_limits_rows_before_the_shuffle(spark, small):
    plan = _plan(jobs.top_accounts_by_cost(spark, small))
    assert "WindowGroupLimit" in plan


def test_statement_jobs_store_partitioned_tables(spark, small):
    df = jobs.adjusted_cost(spark, small)
    plan = _plan(df)
    assert "PartitionFilters" in plan or "year=" in str(df.inputFiles()[:1])


def test_meter_scan_prunes_columns(spark, small):
    plan = _plan(jobs.zone_hour_usage(spark, small))
    scan = [line for line in plan.splitlines() if "meter_readings.parquet" in line][0]
    assert "kvarh" not in scan and "quality" not in scan


def test_readings_are_compared_only_once_they_are_together(spark, small):
    # A hash table of all readings in a scan's task would grow with the task.
    plan = _plan(jobs.standard_loss_usage(spark, small))
    assert "REPARTITION_BY_COL" in plan and "HashAggregate(keys=[account_number" not in plan


def test_readings_stay_in_place_when_they_meet_hourly_prices(spark, small):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.subzone_energy_cost(spark, small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    joins = [line for line in plan.splitlines() if "Join [utility_id" in line and "hour" in line]
    assert any("BroadcastHashJoin" in line for line in joins)
