"""Queries without plain SQL: approximate answers, ingest splits, and the settlement run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import reading
from frames import diff_rows, spark_rows
from gridledger import jobs
from gridledger.operators.periods import Calendar
from gridledger.operators.query_sql import QUERY_SQL
from gridledger.sources import ingest
from gridledger.sources.tables import SCHEMAS, Tables


def test_quantiles_are_within_one_percent_of_rank(spark, small):
    got = jobs.hourly_usage_quantiles(spark, small).collect()
    sql = QUERY_SQL["merge_meter_readings"]
    t = Tables.read(spark, small)
    current = jobs.merge_meter_readings(spark, small).filter(
        F.col("hour").between(1, 24) & F.col("usage_kwh").isNotNull()
    ).join(t.accounts.select("account_number", "utility_id", "service_class"), "account_number")
    values = {}
    for r in current.select("utility_id", "service_class", F.year("read_date").alias("y"),
                            F.month("read_date").alias("m"), "usage_kwh").collect():
        values.setdefault((r.utility_id, r.service_class, r.y, r.m), []).append(r.usage_kwh)
    assert sql and got
    for r in got:
        xs = sorted(values[(r.utility_id, r.service_class, r.year, r.month)])
        n = len(xs)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, x in enumerate(xs) if x == v]
            assert ranks, (q, v)
            assert min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


def test_distinct_counts_are_close(spark, small):
    t = Tables.read(spark, small)
    rows = t.meter_readings.join(t.accounts.select("account_number", "zone_id"), "account_number")
    exact = {
        (r.zone_id, r.y, r.m): (r.meters, r.accounts)
        for r in rows.groupBy("zone_id", F.year("read_date").alias("y"), F.month("read_date").alias("m"))
        .agg(F.countDistinct("meter_number").alias("meters"), F.countDistinct("account_number").alias("accounts"))
        .collect()
    }
    got = jobs.approx_distinct_meters(spark, small).collect()
    assert len(got) == len(exact)
    for r in got:
        m, a = exact[(r.zone_id, r.year, r.month)]
        for est, true in ((r.meters, m), (r.accounts, a)):
            assert est == true if true < 100 else abs(est - true) <= 0.05 * true


def test_every_reading_lands_in_exactly_one_ingest_output(spark, small):
    t = Tables.read(spark, small)
    clean, quarantine = ingest.meter_reading_ingest(t)
    distinct = t.meter_readings.distinct().count()
    assert clean.count() + quarantine.count() == distinct
    assert set(r.reason for r in quarantine.select("reason").distinct().collect()) <= set(ingest.READING_REASONS)


def test_ingest_rerun_leaves_tables_unchanged(spark, small, tmp_path):
    t = Tables.read(spark, small)
    out = str(tmp_path / "ingest")
    first = ingest.write_meter_reading_ingest(t, out)
    before = [spark_rows(spark.read.parquet(p)) for p in first]
    ingest.write_meter_reading_ingest(t, out)
    after = [spark_rows(spark.read.parquet(p)) for p in first]
    assert all(diff_rows(a, b) == [] for a, b in zip(before, after))


def test_account_ingest_writes_valid_and_quarantined_accounts(spark, small, tmp_path):
    t = Tables.read(spark, small)
    valid_path, quarantine_path = ingest.write_account_ingest(t, str(tmp_path / "acc"))
    valid, bad = spark.read.parquet(valid_path), spark.read.parquet(quarantine_path)
    assert valid.count() + bad.count() == t.accounts.count()
    assert bad.filter(F.size("reasons") == 0).count() == 0
    assert valid.columns == t.accounts.columns


def test_peak_ingest_keeps_latest_import_and_quarantines_bad_intervals(spark):
    from builders import bundle, peak

    # Made-up tags: two imports of one year, and one tag whose end date is a day late.
    t = bundle(spark, iso_peaks=[
        peak("A", 2014, 10.0, import_id=1), peak("A", 2014, 12.0, import_id=2),
        peak("A", 2013, 9.0, import_id=1, end=dt.date(2014, 5, 1)),
    ])
    resolved, malformed = ingest.peak_ingest(t)
    assert [(r.date_start, r.capacity_kw) for r in resolved.collect()] == [(dt.date(2014, 5, 1), 12.0)]
    assert malformed.count() == 1


def test_bill_line_ingest_quarantines_repeated_keys(spark, tmp_path):
    from builders import bill, bundle

    # Made-up invoice lines: a repeated ENERGY line, a zone on a pool line, and an unknown bill type.
    t = bundle(spark, iso_bill_lines=[
        bill("I", 2014, 6, "ENERGY", 100, zone=1), bill("I", 2014, 6, "ENERGY", 100, zone=1),
        bill("I", 2014, 6, "ENERGY", 50, zone=2), bill("I", 2014, 6, "ANCILLARY", 7, zone=3),
        bill("X", 2014, 6, "ICAP", 1), bill("I", 2014, 6, "ICAP", 40),
    ])
    paths = ingest.write_bill_line_ingest(t, str(tmp_path / "bills"))
    energy = spark.read.parquet(paths["bill_energy"]).collect()
    assert [(r.zone_id, float(r.energy_cost)) for r in energy] == [(2, 50.0)]
    assert spark.read.parquet(paths["quarantine"]).count() == 4
    pools = spark.read.parquet(paths["bill_pool"]).collect()
    assert len(pools) == 1 and float(pools[0].capacity_1) == 40.0 and pools[0].ancillary is None


def test_merge_is_the_same_at_once_in_batches_and_twice(spark, small, tmp_path):
    from gridledger.sources.current_readings import merge_readings, read_current, upsert_readings

    readings = Tables.read(spark, small).meter_readings
    at_once = spark_rows(merge_readings(None, readings))
    early, late = readings.randomSplit([0.5, 0.5], seed=3)
    in_reverse = merge_readings(merge_readings(None, late), early)
    assert diff_rows(spark_rows(in_reverse), at_once) == []
    table = str(tmp_path / "current")
    upsert_readings(early, table)
    upsert_readings(late, table)
    upsert_readings(late, table)
    stored = read_current(spark, table).select(*readings.columns)
    assert diff_rows(spark_rows(stored), at_once) == []


def test_late_deliveries_leave_the_rows_of_their_month_where_they_are(spark, tmp_path, monkeypatch):
    from gridledger.sources import current_readings as current

    def delivery(hours, usage, loaded):  # made-up readings of one meter and day
        rows = [reading("A", dt.date(2014, 1, 5), h, usage, loaded=loaded) for h in hours]
        return spark.createDataFrame(rows, SCHEMAS["meter_readings"])

    table = str(tmp_path / "current")
    late = delivery([1], 2, dt.datetime(2014, 4, 1))
    for rows in (delivery(range(1, 25), 1, dt.datetime(2014, 1, 6)), late, late):
        assert current.add_deliveries(rows, table) == [(2014, 1)]
    assert spark.read.parquet(f"{table}/arrived/data").count() == 24 + 1 + 1
    expected = [(1, 2.0)] + [(h, 1.0) for h in range(2, 25)]
    assert sorted((r.hour, r.usage_kwh) for r in current.read_current(spark, table).collect()) == expected
    monkeypatch.setattr(current, "MERGED_AT", 4)
    current.add_deliveries(late, table)  # the month has gathered enough to be merged
    assert spark.read.parquet(f"{table}/data").count() == 24
    assert sorted((r.hour, r.usage_kwh) for r in current.read_current(spark, table).collect()) == expected
    assert current.read_current(spark, table, [(2014, 2)]).count() == 0


def test_a_replayed_batch_of_late_rows_counts_once(spark, tmp_path):
    from gridledger.streaming import meter_stream

    # Made-up readings of January, loaded in April.
    rows = [reading(a, dt.date(2014, 1, 5), h, 1, loaded=dt.datetime(2014, 4, 1)) for a in "AB" for h in (1, 2)]
    landing, table, checkpoint = (str(tmp_path / p) for p in ("landing", "late", "checkpoint"))
    deliveries = spark.createDataFrame(rows, SCHEMAS["meter_readings"])
    deliveries.write.parquet(landing)
    meter_stream.start_late_arrivals(spark, landing, table, checkpoint, files_per_trigger=None).awaitTermination()
    assert not (tmp_path / "checkpoint" / "state").exists()
    meter_stream._add_late_batch(deliveries, 0, checkpoint, table)
    report = meter_stream.late_arrival_report(spark, table).collect()
    assert [(r.late_rows, r.late_kwh, r.accounts) for r in report] == [(4, 4.0, 2)]
