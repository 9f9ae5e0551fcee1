"""Edge cases of the settlement rules, each on a few made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import D, account, bill, bundle, loss, peak, rate, reading
from gridledger.functions.columns import round_half_away, utc_date
from gridledger.operators import accounts as acc
from gridledger.operators import allocation, capacity, pricing, rates, usage
from gridledger.operators.periods import Calendar, default_calendar
from gridledger.plans import statements


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.125,), (1.005,), (None,), (0.0,)], "x double")
    got = [r[0] for r in df.select(round_half_away(F.col("x"), 0).alias("r0")).collect()]
    assert got[:2] == [3.0, -3.0]
    got2 = [r[0] for r in df.select(round_half_away(F.col("x"), 2)).collect()]
    # 0.125 is exact in binary and rounds up; 1.005 is stored just below and rounds down.
    assert got2[2] == 0.13 and got2[3] == 1.0 and got2[4] is None and got2[5] == 0.0


def test_utc_date_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2014, 6, 1, 1, 30),)], "t timestamp_ntz")
        df = df.select(F.to_utc_timestamp(F.col("t").cast("string"), "UTC").alias("ts"))
        assert one(df.select(utc_date(F.col("ts"))))[0] == D(2014, 6, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_calendar_dates_leap_february(spark):
    row = one(Calendar(spark, "2016-02", "2016-02").frame)
    assert row.days == 29 and row.prior_cutoff == D(2015, 3, 1)
    assert row.cap_start == D(2015, 5, 1) and row.cap_end == D(2016, 4, 30)


def test_capability_year_rolls_over_in_may(spark):
    rows = {r.month: r for r in Calendar(spark, "2014-04", "2014-05").frame.collect()}
    assert rows[4].cap_start == D(2013, 5, 1) and rows[5].cap_start == D(2014, 5, 1)


def test_capacity_group_cutover_for_utility_three(spark):
    t = bundle(spark, accounts=[account("A", utility=3), account("B", utility=1), account("C", utility=5)])
    got = {(r.account_number, r.month): r.capacity_group
           for r in acc.capacity_group(t, Calendar(spark, "2014-04", "2014-05")).collect()}
    assert got[("A", 4)] == 1 and got[("A", 5)] == 2 and got[("B", 5)] == 1 and got[("C", 5)] is None


def test_cohort_boundary_on_go_live(spark):
    t = bundle(spark, accounts=[account("OLD", go_live=D(2013, 6, 30)), account("NEW", go_live=D(2013, 7, 1))])
    got = {r.account_number: r.status for r in acc.account_cohorts(t, Calendar(spark, "2014-06", "2014-06")).collect()}
    assert got == {"OLD": "Prior", "NEW": "Current Year Only"}


def test_cancel_boundary(spark):
    t = bundle(spark, accounts=[account("IN", cancel=D(2014, 6, 1)), account("OUT", cancel=D(2014, 5, 31))])
    got = [r.account_number for r in acc.current_accounts(t, Calendar(spark, "2014-06", "2014-06")).collect()]
    assert got == ["IN"]


def test_reading_on_go_live_day_is_billed_and_day_before_is_not(spark):
    t = bundle(
        spark,
        accounts=[account("A", go_live=D(2014, 6, 10))],
        meter_readings=[reading("A", D(2014, 6, 9), 1, 5.0), reading("A", D(2014, 6, 10), 1, 7.0)],
    )
    got = [r.usage_kwh for r in usage.billable_readings(t, Calendar(spark, "2014-06", "2014-06")).collect()]
    assert got == [7.0]


def test_repeated_reading_counts_once_on_loss_path_twice_on_raw_path(spark):
    repeated = reading("A", D(2014, 6, 3), 5, 10.0)
    t = bundle(
        spark,
        accounts=[account("A", utility=2)],
        meter_readings=[repeated, repeated],
        loss_factors=[loss(2, 1, 2014, 6, standard=1.1)],
        utility_rates=[rate(2, 2014, 6)],
    )
    cal = Calendar(spark, "2014-06", "2014-06")
    assert usage.standard_loss_usage(t, cal).count() == 1
    assert one(pricing.volumetric_charge(t, cal)).volumetric == pytest.approx(20.0 * 0.006)


def test_missing_merchant_parameters_null_the_whole_hour(spark):
    t = bundle(
        spark,
        accounts=[account("A", utility=1)],
        meter_readings=[reading("A", D(2014, 6, 3), 5, 10.0), reading("A", D(2014, 6, 4), 5, 10.0)],
        tariff_prices=[
            (1, 1, 1, "SC2", D(2014, 6, 3), 5, 50.0, 0.02, 0.001),
            (1, 1, 1, "SC2", D(2014, 6, 4), 5, 50.0, None, 0.001),
        ],
    )
    cal = Calendar(spark, "2014-06", "2014-06")
    costs = sorted(
        (r.read_date, r.hour_cost) for r in pricing.merchant_charge(t, cal).collect()
    )
    assert costs[0][1] == pytest.approx(0.5 * 0.02 + 10 * 0.001 + 0.5) and costs[1][1] is None
    # The account sum skips the null hour.
    assert one(pricing.tariff_account_cost(t, cal)).tariff_cost == pytest.approx(0.52)


def test_zero_zone_total_gives_null_ufe_usage(spark):
    t = bundle(
        spark,
        accounts=[account("A", utility=2), account("B", utility=2)],
        meter_readings=[reading("A", D(2014, 6, 3), 5, 4.0), reading("B", D(2014, 6, 3), 5, -4.0)],
        loss_factors=[loss(2, 1, 2014, 6, standard=1.0)],
        subzone_hours=[(21, 2, 1, "nyiso north", D(2014, 6, 3), 5, 30.0, 0.5)],
    )
    got = [r.ufe_usage for r in usage.prorata_ufe_usage(t, Calendar(spark, "2014-06", "2014-06")).collect()]
    assert got == [None, None]


def test_two_settlement_subzones_price_the_hour_twice(spark):
    t = bundle(
        spark,
        accounts=[account("A", utility=2)],
        meter_readings=[reading("A", D(2014, 6, 3), 5, 10.0)],
        loss_factors=[loss(2, 1, 2014, 6, standard=1.0)],
        subzone_hours=[
            (21, 2, 1, "NYISO one", D(2014, 6, 3), 5, 30.0, 0.0),
            (22, 2, 1, "NYISO two", D(2014, 6, 3), 5, 40.0, None),
            (23, 2, 1, "OTHER decoy", D(2014, 6, 3), 5, 99.0, 5.0),
        ],
    )
    rows = pricing.subzone_energy_cost(t, Calendar(spark, "2014-06", "2014-06")).collect()
    assert sorted(r.hour_cost for r in rows) == [300.0, 400.0]


def test_duplicate_rate_key_fails_the_job(spark):
    t = bundle(spark, utility_rates=[rate(2, 2014, 6), rate(2, 2014, 6, capacity=6.0)])
    with pytest.raises(Exception, match="utility_rates"):
        rates.utility_rate_adders(t, Calendar(spark, "2014-06", "2014-06")).collect()


def test_missing_second_capacity_pool_is_zero_and_initial_adjustment_passes(spark):
    t = bundle(spark, iso_bill_lines=[
        bill("I", 2014, 6, "ADJUSTMENT", 50), bill("4Month", 2014, 6, "ICAP", 400), bill("4Month", 2014, 6, "ADJUSTMENT", -3),
    ])
    got = {r.bill_type: r for r in rates.bill_pools(t).collect()}
    assert float(got["4Month"].capacity_2) == 0.0 and float(got["4Month"].initial_adjustment) == 50.0
    assert got["4Month"].ancillary is None


def test_repeated_and_malformed_invoice_lines_are_left_out(spark):
    # Made-up lines: ADJUSTMENT comes twice with other amounts, one ENERGY line has no zone,
    # and July has nothing but a line of an unknown type.
    t = bundle(spark, utility_rates=[rate(2, 2014, 6)], iso_bill_lines=[
        bill("I", 2014, 6, "ADJUSTMENT", 50), bill("I", 2014, 6, "ADJUSTMENT", 60), bill("I", 2014, 6, "ICAP", 400),
        bill("I", 2014, 6, "ENERGY", 90), bill("I", 2014, 6, "ENERGY", 80, zone=2), bill("X", 2014, 7, "ICAP", 1),
    ])
    pools = rates.bill_pools(t).collect()
    assert [(r.month, r.adjustment, float(r.capacity_1)) for r in pools] == [(6, None, 400.0)]
    assert [(r.zone_id, r.zone_bill) for r in rates.zone_energy_bills(t).collect()] == [(2, 80.0)]
    assert default_calendar(t).months == [(2014, 6)]


def _settled(spark, adjustment=True):
    lines = [
        bill("I", 2014, 6, "ANCILLARY", 100), bill("I", 2014, 6, "ICAP", 400), bill("I", 2014, 6, "ICAP_LHV", 500),
        bill("I", 2014, 6, "ENERGY", 200, zone=1), bill("I", 2014, 6, "ENERGY", 300, zone=2),
    ]
    if adjustment:
        lines.append(bill("I", 2014, 6, "ADJUSTMENT", 50))
    accounts = [account("A1", 1, 1), account("A2", 2, 1), account("A3", 4, 2), account("A4", 4, 2)]
    readings = [reading(a[0], D(2013, 6, 5), 3, u) for a, u in zip(accounts, [1000.0, 3000.0, 2000.0, 4000.0])]
    return bundle(
        spark,
        accounts=accounts,
        meter_readings=readings,
        iso_peaks=[peak("A1", 2014, 10), peak("A2", 2014, 30), peak("A3", 2014, 20), peak("A4", 2014, 40)],
        iso_bill_lines=lines,
        zones=[(1, "WEST"), (2, "EAST")],
    )


def test_initial_settlement_worked_example(spark):
    cal = Calendar(spark, "2014-06", "2014-06")
    got = {r.account_number: r for r in statements.initial_settlement(_settled(spark), cal).collect()}
    # Zone 1: 1000 and 3000 kWh share 200; zone 2: 2000 and 4000 share 300.
    assert got["A1"].zone_energy == pytest.approx(50.0) and got["A2"].zone_energy == pytest.approx(150.0)
    assert got["A3"].zone_share == pytest.approx(round(2000 / 6000, 8))
    # Overall share of 10000 kWh: A2 = 0.3 of ancillary 100 and adjustment 50.
    assert got["A2"].ancillary == pytest.approx(30.0) and got["A2"].adjustment == pytest.approx(15.0)
    # Group 1 (A1, A2: 40 kW) shares 400; group 2 (A3, A4: 60 kW) shares 500.
    assert got["A1"].capacity_alloc == pytest.approx(100.0) and got["A4"].capacity_alloc == pytest.approx(500 * 40 / 60)
    assert got["A1"].initial_settlement == pytest.approx(50 + 10 + 5 + 100)


def test_missing_adjustment_shows_zero_but_nulls_the_total(spark):
    cal = Calendar(spark, "2014-06", "2014-06")
    rows = statements.initial_settlement(_settled(spark, adjustment=False), cal).collect()
    assert all(r.adjustment == 0.0 and r.initial_settlement is None for r in rows)


def test_capacity_allocations_sum_to_their_pools(spark):
    cal = Calendar(spark, "2014-06", "2014-06")
    rows = allocation.capacity_pool_allocation(_settled(spark), cal).collect()
    by_group = {}
    for r in rows:
        by_group[r.capacity_group] = by_group.get(r.capacity_group, 0.0) + r.capacity_alloc
    assert by_group[1] == pytest.approx(400.0) and by_group[2] == pytest.approx(500.0)


def test_unlabelled_zone_is_dropped_from_initial_bill(spark):
    t = _settled(spark)
    t = t.replace(zones=spark.createDataFrame([(1, "WEST")], "zone_id int, iso_zone string"))
    rows = statements.initial_settlement(t, Calendar(spark, "2014-06", "2014-06")).collect()
    assert sorted(r.account_number for r in rows) == ["A1", "A2"]
    # Zone shares were taken before the cut, capacity shares after it.
    assert {r.account_number: r.capacity_share for r in rows} == {"A1": pytest.approx(0.25), "A2": pytest.approx(0.75)}


def test_two_different_tags_duplicate_the_account(spark):
    t = _settled(spark)
    peaks = [peak("A1", 2014, 10, 1), peak("A1", 2014, 12, 2), peak("A1", 2014, 10, 3)]
    t = t.replace(iso_peaks=spark.createDataFrame(peaks, t.iso_peaks.schema))
    cal = Calendar(spark, "2014-06", "2014-06")
    assert sorted(r.capacity for r in capacity.prorated_capacity(t, cal).collect()) == [10.0, 12.0]
    assert capacity.peak_capacity(t, cal).count() == 3


def test_zone_hour_delivered_twice_is_priced_twice(spark):
    t = bundle(
        spark,
        accounts=[account("A", utility=3)],
        meter_readings=[reading("A", D(2014, 6, 3), 5, 10.0)],
        loss_factors=[loss(3, 1, 2014, 6, standard=1.0)],
        day_ahead_lbmp=[(1, D(2014, 6, 3), 5, 40.0), (1, D(2014, 6, 3), 5, 40.0), (1, D(2014, 6, 3), 6, 99.0)],
    )
    got = one(pricing.day_ahead_energy_cost(t, Calendar(spark, "2014-06", "2014-06")))
    assert got.energy_cost == pytest.approx(2 * 40.0 * 10.0 / 1000)


def test_missing_voltage_loss_value_drops_day_ahead_pricing(spark):
    t = bundle(
        spark,
        accounts=[account("A", utility=4, voltage=3)],
        meter_readings=[reading("A", D(2014, 6, 3), 5, 10.0)],
        loss_factors=[loss(4, 3, 2014, 6, voltage_loss=None)],
        day_ahead_lbmp=[(1, D(2014, 6, 3), 5, 40.0)],
    )
    assert pricing.day_ahead_energy_cost(t, Calendar(spark, "2014-06", "2014-06")).count() == 0


def test_missing_flat_ufe_fraction_gives_null_usage(spark):
    t = bundle(
        spark,
        accounts=[account("A", utility=1)],
        meter_readings=[reading("A", D(2014, 6, 3), 5, 10.0)],
        loss_factors=[loss(1, 1, 2014, 6)],
        utility_rates=[rate(1, 2014, 7, flat_ufe=0.01)],
    )
    assert one(usage.flat_ufe_usage(t, Calendar(spark, "2014-06", "2014-06"))).ufe_usage is None


def test_new_account_without_last_year_record_is_not_estimated(spark):
    t = bundle(
        spark,
        accounts=[account("NEW", go_live=D(2013, 12, 1)), account("REC", go_live=D(2013, 12, 1))],
        account_months=[("REC", 2013, 6, 321.0, 12.0)],
    )
    got = usage.estimated_usage(t, Calendar(spark, "2014-06", "2014-06")).collect()
    assert [(r.account_number, r.status, r.usage) for r in got] == [("REC", "Current Year Only", 321.0)]
