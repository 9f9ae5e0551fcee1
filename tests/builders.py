"""Small input bundles built row by row for edge-case tests; all values are made up."""

from __future__ import annotations

import datetime as dt

from gridledger.sources.tables import SCHEMAS, Tables

D = dt.date


def bundle(spark, **rows) -> Tables:
    """A :class:`Tables` with the given rows per table and every other table empty."""
    frames = {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in SCHEMAS}
    return Tables(spark, frames)


def account(number, utility=2, zone=1, voltage=1, service_class="SC2", go_live=D(2010, 1, 1), cancel=None,
            description=None, agency="AG1"):
    return (number, description or f"Facility {number}", agency, utility, zone, voltage, service_class, go_live, cancel)


def reading(number, day, hour, usage, meter="M1", loaded=None, quality="A", kvarh=1.0):
    usage = None if usage is None else float(usage)
    loaded = loaded or dt.datetime(day.year, day.month, day.day) + dt.timedelta(days=1)
    return (number, meter, day, hour, usage, kvarh, quality, loaded)


def rate(utility, year, month, merchant=0.002, supply=0.001, ancillary=0.003, capacity=5.0, flat_ufe=None):
    return (utility, year, month, merchant, supply, ancillary, capacity, flat_ufe)


def loss(utility, voltage, year, month, standard=1.05, voltage_loss=1.0):
    return (utility, voltage, year, month, standard, voltage_loss)


def peak(number, start_year, capacity, import_id=1, end=None):
    start = D(start_year, 5, 1)
    return (number, start, end or D(start_year + 1, 4, 30), D(start_year - 1, 7, 18), 17, float(capacity), import_id)


def bill(bill_type, year, month, code, amount, zone=None):
    from decimal import Decimal

    return (bill_type, year, month, code, zone, Decimal(str(amount)))
