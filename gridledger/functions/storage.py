"""Where jobs keep the tables they write when the caller names no place.

Output tables lie in the session's warehouse folder and intermediate ones in the
cluster's checkpoint folder, in every kind of session.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from gridledger.functions.scratch import written


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for ``job``'s output on input ``source``, in the warehouse."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{job}/{tag}"


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once into a scratch table, for populations that several allocation steps read."""
    return written(df, "population")
