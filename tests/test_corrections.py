"""Moves, late data, recorded values and bills on small made-up inputs with answers worked by hand."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from builders import D, account, bill, bundle, loss, peak, rate, reading
from gridledger.functions.positions import with_position
from gridledger.operators import budget, history, pricing, reports
from gridledger.operators.periods import Calendar

JUNE = (2014, 6)


def entry(number, day, utility=2, zone=1, voltage=1, recorded=None):
    return (number, day, recorded or dt.datetime(2010, 1, 1), utility, zone, voltage)


def prices(zone, price, days, hour=3):
    return [(zone, day, hour, float(price)) for day in days]


def test_a_value_that_returns_starts_a_new_stretch(spark):
    t = bundle(spark, account_history=[
        entry("A", D(2012, 1, 1)), entry("A", D(2013, 2, 10), zone=2), entry("A", D(2013, 2, 10), zone=3, recorded=dt.datetime(2011, 1, 1)),
        entry("A", D(2013, 5, 1), zone=3), entry("A", D(2014, 1, 31), voltage=None), entry("B", D(2012, 1, 1)), entry("B", D(2013, 1, 1)),
    ])
    got = {(r.attribute, str(r.valid_from)): (r.value, str(r.first_month), str(r.last_month)) for r in history.account_move_history(t).collect()}
    assert got == {
        ("utility", "2012-01-01"): (2, "2012-01-01", "None"),
        ("zone", "2012-01-01"): (1, "2012-01-01", "2013-02-01"),
        ("zone", "2013-02-10"): (3, "2013-02-01", "2014-01-01"),
        ("zone", "2014-01-31"): (1, "2014-01-01", "None"),
        ("voltage", "2012-01-01"): (1, "2012-01-01", "2014-01-01"),
        ("voltage", "2014-01-31"): (None, "2014-01-01", "None"),
    }


def _moved(spark, **more):
    """Account A moves from zone 1 ($10) to zone 2 ($30) on 16 June; B never moves."""
    days = [D(2014, 6, 5), D(2014, 6, 20)]
    return bundle(
        spark, accounts=[account("A", 2, 2), account("B", 2, 2)], zones=[(1, "WEST"), (2, "EAST")],
        account_history=[entry("A", D(2012, 1, 1), zone=1), entry("A", D(2014, 6, 16), zone=2), entry("B", D(2012, 1, 1), zone=2)],
        day_ahead_lbmp=prices(1, 10, days) + prices(2, 30, days), loss_factors=[loss(2, 1, 2014, 6, standard=1.0), loss(3, 1, 2014, 6, standard=2.0)],
        utility_rates=[rate(2, 2014, 6), rate(3, 2014, 6, merchant=0.1, capacity=7.0)], **more,
    )


def _billed(spark):
    """Two accounts share June's initial bill; A has two capacity tags and so two rows."""
    lines = [("ANCILLARY", 100, None), ("ADJUSTMENT", 0, None), ("ICAP", 400, None), ("ENERGY", 200, 1)]
    return bundle(
        spark, accounts=[account("A", 2, 1, description="Zoo"), account("B", 2, 1, description="Armory")], zones=[(1, "WEST")],
        meter_readings=[reading("A", D(2013, 6, 5), 3, 1000), reading("B", D(2013, 6, 5), 3, 2000), reading("A", D(2014, 6, 5), 3, 70),
                        reading("A", D(2014, 6, 5), 3, 50, loaded=dt.datetime(2014, 6, 6)), reading("A", D(2014, 6, 5), 3, 90, loaded=dt.datetime(2015, 1, 1))],
        iso_peaks=[peak("A", 2014, 10), peak("A", 2014, 20, import_id=2), peak("B", 2014, 30)], utility_rates=[rate(2, 2014, 6)],
        iso_bill_lines=[bill("I", 2014, 6, code, amount, zone=zone) for code, amount, zone in lines],
        account_months=[("A", 2014, 6, 1.0, 1.0), ("A", 2014, 7, 2.0, 2.0)],
    )


def test_positions_over_many_ranges(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 7 > 0, "big").otherwise("small").alias("kind"), F.when(F.col("id") > 3, F.xxhash64("id")).alias("x"))
    got = with_position(rows.repartition(5), "kind", ["x"]).collect()
    for kind in ("big", "small"):
        values = [r.x for r in sorted(got, key=lambda r: r.position) if r.kind == kind]
        assert values == sorted(values, key=lambda x: (x is not None, x or 0))
        assert sorted(r.position for r in got if r.kind == kind) == list(range(1, len(values) + 1))


def _history(spark, rows):
    return spark.createDataFrame(rows, "account_number string, year int, month int, description string, initial_amount double, four_month_amount double, adjusted_cost double")


def test_cost_effects_add_up(spark):
    days = [D(2013, 6, 5), D(2014, 6, 5)]
    t = bundle(
        spark, accounts=[account("A"), account("B")], utility_rates=[rate(2, 2013, 6, capacity=5.0), rate(2, 2014, 6, capacity=6.0)],
        meter_readings=[reading("A", days[0], 3, 1000), reading("A", days[1], 3, 1500), reading("B", days[1], 3, 10)],
        day_ahead_lbmp=prices(1, 14, days[:1]) + prices(1, 24, days[1:]), loss_factors=[loss(2, 1, y, 6, standard=1.0) for y in (2013, 2014)],
        iso_peaks=[peak(a, y, 10) for a in "AB" for y in (2013, 2014)], account_months=[(a, y, 6, 1.0, 1.0) for a in "AB" for y in (2013, 2014)],
    )
    got = {r.account_number: r for r in reports.cost_change_drivers(t, Calendar(spark, "2013-06", "2014-06")).collect()}
    a, b = got["A"], got["B"]
    # 20 for 1000 kWh became 45 for 1500 kWh: half of 20 more by usage, the rest by price.
    assert (a.usage_effect, a.price_effect, a.capacity_effect, a.cost_change) == tuple(map(pytest.approx, (10.0, 15.0, 10.0, 35.0)))
    assert b.prior_kwh == 0 and b.usage_effect is None and b.price_effect is None and b.capacity_effect == pytest.approx(10.0)


def test_the_cheaper_service_class(spark):
    day, zone = D(2014, 6, 5), (1, 1, 1)
    t = bundle(
        spark, utility_rates=[rate(1, 2014, 6)], accounts=[account("A", 1, service_class=" sc2"), account("B", 1, service_class="SC1")],
        tariff_prices=[(*zone, "SC2", day, 3, 50.0, 0.0, 0.01), (*zone, "SC3", day, 3, 40.0, 0.25, 0.0), (*zone, "SC2", day, 4, 1.0, 0.0, 0.0)],
        meter_readings=[reading(a, day, h, 1000) for a in "AB" for h in (3, 4)], account_factors=[("A", 2014, 6, 2.0, None, None)],
    )
    got = sorted(tuple(r) for r in pricing.tariff_class_savings(t, Calendar(spark, "2014-05", "2014-06")).collect())
    # One MWh costs 50 + 10 as SC2 and 40 x 1.25 as SC3; hour 4 has no price as SC3.
    near = pytest.approx
    assert got == [("A", 2014, "SC2", near(120.0), near(100.0), "SC3", near(20.0)), ("B", 2014, "SC1", near(60.0), near(50.0), "SC3", None)]


def test_day_ahead_readings_never_meet_the_account_factors(spark):
    """An account's month is added up before the factor of the whole month is applied."""
    t = _moved(spark, meter_readings=[reading("A", D(2014, 6, 5), 3, 1)])
    plan = pricing.day_ahead_energy_cost(t, Calendar(spark, "2014-06", "2014-06"))._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()

    def depth(line: str) -> int:
        return next(k for k, c in enumerate(line) if c.isalpha())

    total = next(i for i, line in enumerate(lines) if "Aggregate" in line and "sum(" in line)
    below = itertools.takewhile(lambda line: depth(line) > depth(lines[total]), lines[total + 1 :])
    assert "special_loss" in plan and not any("special_loss" in line for line in below)


def test_a_short_history_still_has_a_budget_of_twelve_months(spark):
    """Made-up costs: the large agency costs twice as much in summer, the new one has one month."""
    rows = [(f"AG{k}", 2013 + (4 + i) // 12, (4 + i) % 12 + 1, 100.0 * (k + 1) * (2 if (4 + i) % 12 in (5, 6, 7) else 1)) for k in range(12) for i in range(24)]
    rows += [("NEW", 2015, 4, 40.0), ("GONE", 2013, 5, 30.0), ("NONE", 2014, 1, None)]
    got, accuracy = budget.agency_cost_budget(spark.createDataFrame(rows, "agency string, year int, month int, cost double"))
    found = got.collect()
    assert len(found) == 14 * 12 and {(r.year, r.month) for r in found} == {(2015 + (m > 12), (m - 1) % 12 + 1) for m in range(5, 17)}
    assert all(r.low_cost <= r.expected_cost <= r.high_cost for r in found)
    july = {r.month: r.expected_cost for r in found if r.agency == "AG5"}
    assert july[7] > 1.5 * july[11]
    assert accuracy.first().forecasts == 72
    assert [x.count() for x in budget.agency_cost_budget(spark.createDataFrame([], "agency string, year int, month int, cost double"))] == [0, 0]
