"""Day-ahead load forecasts on made-up readings, and against last week's load on the small tables."""

import datetime as dt

from pyspark.sql import functions as F

from builders import D, account, bundle, reading
from gridledger.operators.load_forecast import day_ahead_load, forecast_errors, known_loads
from gridledger.sources.tables import Tables


def _at(day, hour=12):
    return dt.datetime(2014, 5, day, hour)


def _forecast(spark, readings, first, last):
    t = bundle(spark, accounts=[account("A"), account("B"), account("FAR", zone=2)], meter_readings=readings)
    return {(r.zone_id, r.read_date.day, r.hour): r.expected_kwh for r in day_ahead_load(known_loads(t), first, last).collect()}


def test_a_forecast_sees_only_what_was_loaded_before_the_day_of_purchase(spark):
    days = D(2014, 5, 5), D(2014, 5, 9)
    readings = [
        reading("A", D(2014, 5, 1), 3, 10, loaded=_at(4, 23)), reading("B", D(2014, 5, 1), 3, 5, loaded=_at(5, 0)),
        reading("A", D(2014, 5, 1), 3, 100, loaded=_at(6)), reading("B", D(2014, 5, 1), 3, None, loaded=_at(7, 0)),
    ]
    got = _forecast(spark, readings, *days)
    # Purchases for the 6th are made on the 5th, which sees the first reading alone.
    assert [got[1, day, 3] for day in range(5, 10)] == [0.0, 10.0, 15.0, 105.0, 100.0]
    assert len(got) == 5 * 24 and got[1, 9, 4] == 0.0
    assert {k: v for k, v in _forecast(spark, readings[:2], *days).items() if k[1] < 8} == {k: v for k, v in got.items() if k[1] < 8}


def test_working_days_and_weekends_have_their_own_medians_and_old_loads_last(spark):
    usage = {1: 10, 2: 12, 3: 50, 4: 52, 5: 9000, 6: 11, 7: 12}  # the 3rd and 4th are a weekend
    readings = [reading("A", D(2014, 5, d), 1, u) for d, u in usage.items()] + [reading("FAR", D(2013, 5, 1), 1, 7), reading("FAR", D(2015, 5, 1), 2, 7)]
    got = _forecast(spark, readings, D(2014, 5, 10), D(2014, 5, 12))
    assert (got[1, 10, 1], got[1, 12, 1]) == (51.0, 12.0)
    assert (got[2, 10, 1], got[2, 10, 2]) == (7.0, 0.0)


def test_forecasts_beat_last_weeks_load(spark, data_dir):
    loads = known_loads(Tables.read(spark, f"{data_dir}/sf0.01")).checkpoint()
    forecast = day_ahead_load(loads, D(2014, 5, 1), D(2015, 5, 1))
    errors = forecast_errors(forecast, loads).agg(F.mean("forecast_median_error"), F.mean("week_earlier_median_error")).first()
    assert errors[0] < errors[1]
