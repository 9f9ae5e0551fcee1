"""Stored months change all at once or not at all."""

import pytest

from gridledger.functions import versions


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "year int, month int, cost double")


def _stored(spark, table, **options):
    return sorted(tuple(r) for r in versions.read(spark, table, _rows(spark).schema, **options).collect())


def test_withdrawn_months_are_gone_and_others_stay(spark, tmp_path):
    table = str(tmp_path / "t")
    assert _stored(spark, table) == []
    versions.publish(_rows(spark, (2014, 1, 1.0), (2014, 2, 2.0)), table)
    versions.publish(_rows(spark, (2014, 2, 5.0)), table, [(2014, 2), (2014, 3)])
    assert _stored(spark, table) == [(2014, 1, 1.0), (2014, 2, 5.0)]
    assert versions.months_in_force(spark, table) == {(2014, 1): 1, (2014, 2): 2, (2014, 3): 2}
    versions.publish(_rows(spark, (2014, 3, 3.0)), table)
    assert _stored(spark, table) == [(2014, 3, 3.0)]
    assert _stored(spark, table, months=[(2014, 1)]) == []
    versions.publish(_rows(spark), table)
    assert _stored(spark, table) == []


def test_a_write_that_stops_changes_nothing(spark, tmp_path):
    table = str(tmp_path / "t")
    versions.publish(_rows(spark, (2014, 1, 1.0)), table)
    broken = _rows(spark, (2014, 1, 2.0)).selectExpr("year", "month", "if(cost > 1, double(raise_error('stopped')), cost) as cost")
    with pytest.raises(Exception, match="stopped"):
        versions.publish(broken, table)
    assert _stored(spark, table) == [(2014, 1, 1.0)]
