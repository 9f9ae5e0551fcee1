"""Input tables of the settlement service, read with fixed schemas.

Every table is read with an explicit schema so that a delivery with drifting
types fails at the scan instead of deep inside a settlement.  Frames are read
lazily: a query only plans the scans of the tables it touches, and Catalyst
prunes columns and pushes filters into each Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Declared schema of each input table, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "accounts": (
        "account_number string, description string, agency_code string, "
        "utility_id int, zone_id int, voltage_level int, service_class string, "
        "go_live_date date, cancel_date date"
    ),
    "meter_readings": (
        "account_number string, meter_number string, read_date date, hour int, "
        "usage_kwh double, kvarh double, quality string, loaded_at timestamp"
    ),
    "iso_peaks": (
        "account_number string, date_start date, date_end date, peak_date date, "
        "peak_hour int, capacity_kw double, import_id bigint"
    ),
    "account_months": (
        "account_number string, year int, month int, original_kwh double, "
        "initial_energy_cost double"
    ),
    "account_factors": (
        "account_number string, year int, month int, special_loss double, "
        "capacity_percent double, surcharge double"
    ),
    "account_history": (
        "account_number string, effective_date date, recorded_at timestamp, "
        "utility_id int, zone_id int, voltage_level int"
    ),
    "zones": "zone_id int, iso_zone string",
    "utility_rates": (
        "utility_id int, year int, month int, merchant_per_kwh double, "
        "supply_per_kwh double, ancillary_per_kwh double, capacity_per_kw double, "
        "flat_ufe_fraction double"
    ),
    "loss_factors": (
        "utility_id int, voltage_level int, year int, month int, "
        "standard_factor double, voltage_loss double"
    ),
    "tariff_prices": (
        "utility_id int, zone_id int, voltage_level int, service_class string, "
        "price_date date, hour int, rate_per_mwh double, mfc_f double, mfc_c double"
    ),
    "day_ahead_lbmp": "zone_id int, price_date date, hour int, lbmp double",
    "subzone_hours": (
        "subzone_id int, utility_id int, zone_id int, description string, "
        "price_date date, hour int, lbmp double, ufe_kwh double"
    ),
    "iso_bill_lines": (
        "bill_type string, year int, month int, charge_code string, zone_id int, "
        "amount decimal(19,4)"
    ),
}


class Tables:
    """The bundle of input frames a settlement reads.

    Build it from a folder of ``<name>.parquet`` files with :meth:`read`, or
    from frames already in hand (tests, upstream jobs) with the constructor.
    """

    def __init__(
        self,
        spark: SparkSession,
        frames: Mapping[str, DataFrame] | None = None,
        folder: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._derived: dict[tuple, DataFrame] = {}

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Tables:
        return cls(spark, folder=folder.rstrip("/"))

    def replace(self, **frames: DataFrame) -> Tables:
        """A copy of this bundle with some tables swapped for other frames."""
        merged = {name: self.frame(name) for name in SCHEMAS if self._has(name)}
        merged.update(frames)
        return Tables(self.spark, merged, self.folder)

    def derived(self, key: tuple, build) -> DataFrame:
        """A frame derived from these inputs, built once per key.

        Operators share sub-results (billable readings, peak rows, populations)
        through this, so a statement's plan refers to one logical plan per
        sub-result and Spark reuses its exchanges instead of planning it again.
        """
        if key not in self._derived:
            self._derived[key] = build()
        return self._derived[key]

    def _has(self, name: str) -> bool:
        return name in self._frames or self.folder is not None

    def frame(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(f"unknown input table {name!r}")
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(f"input table {name!r} was not supplied")
            self._frames[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                f"{self.folder}/{name}.parquet"
            )
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.frame(name)
