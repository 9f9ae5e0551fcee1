"""Tables stored by month, in which a write becomes visible all at once.

Every write goes to a folder of its own.  One small file, written last, then lists for
each month the folders that hold it.  A write that stops before that changes nothing,
and months that a new statement no longer has are gone with it.  Older folders stay for
readers that still use them; they can be deleted when none does.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Month = tuple[int, int]
_ENTRY = "latest long, version long, folder string, year int, month int"


def read_if_written(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none yet; other errors are raised."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _entries(spark: SparkSession, table: str) -> tuple[int, dict[Month, tuple[int, list[str]]]]:
    """The latest version and, for each month in force, its version and folders (none if it has no rows)."""
    log = read_if_written(spark, f"{table}/versions", _ENTRY)
    if log is None:
        return 0, {}
    latest = log.agg(F.max("latest")).first()[0] or 0
    live: dict[Month, tuple[int, list[str]]] = {}
    for r in log.where(F.col("latest") == latest).collect():  # one row per month and folder
        if r.year is not None:
            live.setdefault((r.year, r.month), (r.version, []))[1].extend([r.folder] if r.folder else [])
    return latest, live


def months_in_force(spark: SparkSession, table: str) -> dict[Month, int]:
    """Months that the table covers (some may have no rows), with the version that holds each."""
    return {month: version for month, (version, _) in _entries(spark, table)[1].items()}


def folders_in_force(spark: SparkSession, table: str) -> dict[Month, int]:
    """In how many folders each month that has rows lies."""
    return {month: len(folders) for month, (_, folders) in _entries(spark, table)[1].items() if folders}


def latest_version(spark: SparkSession, table: str) -> int:
    return _entries(spark, table)[0]


def _write(df: DataFrame, table: str) -> tuple[str, set[Month]]:
    """The new folder that holds ``df``, and its months."""
    folder = f"batch={uuid.uuid4().hex}"
    df.write.partitionBy("year", "month").parquet(f"{table}/data/{folder}")
    written = df.sparkSession.read.schema(df.schema).parquet(f"{table}/data/{folder}").select("year", "month").distinct()
    return folder, {(int(r.year), int(r.month)) for r in written.collect()}


def _log(spark: SparkSession, table: str, version: int, entries: dict[Month, tuple[int, list[str]]]) -> None:
    rows = [(version, v, folder, *m) for m, (v, folders) in entries.items() for folder in folders or [None]]
    rows = rows or [(version, version, None, None, None)]
    spark.createDataFrame(rows, _ENTRY).coalesce(1).write.mode("append").parquet(f"{table}/versions")


def publish(df: DataFrame, table: str, months: Iterable[Month] | None = None) -> None:
    """Store ``df`` (with ``year`` and ``month``) as the given months, or as the whole table if none are given."""
    spark = df.sparkSession
    latest, live = _entries(spark, table)
    version = latest + 1
    folder, stored = _write(df, table)
    kept = {} if months is None else {m: v for m, v in live.items() if m not in set(months)}
    _log(spark, table, version, kept | {m: (version, [folder] if m in stored else []) for m in stored | set(months or ())})


def add(df: DataFrame, table: str) -> list[Month]:
    """Store ``df`` beside the rows that its months have already, and return these months."""
    latest, live = _entries(df.sparkSession, table)
    folder, stored = _write(df, table)
    added = {m: (latest + 1, [*live.get(m, (0, []))[1], folder]) for m in stored}
    if added:
        _log(df.sparkSession, table, latest + 1, live | added)
    return sorted(stored)


def read(spark: SparkSession, table: str, schema: StructType | None = None, months: Iterable[Month] | None = None) -> DataFrame | None:
    """The table's months in force, or those of the given ones that are; only their folders are read.

    Without a ``schema`` the files' own is used, and the result is None if no month has rows.
    """
    live = _entries(spark, table)[1]
    wanted = live if months is None else set(months) & live.keys()
    folders = [f"{table}/data/{folder}/year={m[0]}/month={m[1]}" for m in sorted(wanted) for folder in live[m][1]]
    if not folders:
        return spark.createDataFrame([], schema) if schema else None
    reader = spark.read.option("basePath", f"{table}/data")
    if schema is None:
        return reader.parquet(*folders).drop("batch")
    found = reader.schema(schema).parquet(*folders)
    return found.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields))
