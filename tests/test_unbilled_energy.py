"""Unbilled readings: whose they are and where they dropped out, on made-up inputs with answers worked by hand."""

import datetime as dt

from builders import D, account, bill, bundle, reading
from gridledger.operators.recovery import recovered_usage, unmatched_readings

DAY = D(2014, 6, 5)


def test_a_meter_gives_its_readings_to_the_account_with_most_of_them(spark):
    later = dt.datetime(2014, 7, 1)
    t = bundle(spark, accounts=[account("A"), account("B")], meter_readings=[
        reading("A", DAY, 1, 10), reading("A", DAY, 2, 20), reading("B", DAY, 1, 99),
        reading("A ", DAY, 2, 15, loaded=later), reading("A ", DAY, 3, 7), reading("A ", DAY, 3, 7),
        reading("A", DAY, 1, 1, "TIED"), reading("B", DAY, 1, 1, "TIED"), reading("X", DAY, 1, 5, "TIED"), reading("X", DAY, 1, 5, "NEW"),
        reading("X", D(2014, 8, 1), 1, None),
    ])
    found = unmatched_readings(t)
    assert sorted((r.account_number, r.meter_number, r.hour, r.owner or "") for r in found.collect()) == [
        ("A ", "M1", 2, "A"), ("A ", "M1", 3, "A"), ("A ", "M1", 3, "A"), ("X", "M1", 1, "A"), ("X", "NEW", 1, ""), ("X", "TIED", 1, ""),
    ]
    rows = recovered_usage(t, found.filter("owner is not null")).orderBy("month").collect()
    # Hour 2 is revised from 20 to 15 and hour 3 adds 7 once; the null reading of August adds nothing.
    assert [tuple(r) for r in rows] == [("A", 2014, 6, 3, 31.0, 33.0, 2.0), ("A", 2014, 8, 1, 0.0, 0.0, 0.0)]
