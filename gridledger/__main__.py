"""Run one query from the command line.

    python -m gridledger QUERY INPUT_FOLDER [OUTPUT_FOLDER]

With an output folder the result is written as Parquet (statements
partitioned by year and month); without one, the first rows are shown.
``python -m gridledger --list`` lists the queries.
"""

from __future__ import annotations

import argparse
import inspect

from gridledger import jobs

PARTITIONED = {"peak_capacity", "initial_settlement", "four_month_settlement", "adjusted_cost"}


def available() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gridledger", description=__doc__.split("\n\n")[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("input", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--first", help="first month to settle, such as 2014-06")
    parser.add_argument("--last", help="last month to settle")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(available()))
        return
    if args.query not in available() or not args.input:
        parser.error(f"unknown query {args.query!r} or missing input folder; see --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"gridledger-{args.query}").getOrCreate()
    job = getattr(jobs, args.query)
    months = {k: v for k, v in (("first", args.first), ("last", args.last)) if v}
    if months and "first" not in inspect.signature(job).parameters:
        parser.error(f"{args.query} does not settle single months")
    df = job(spark, args.input, **months)
    if args.output:
        writer = df.write.mode("overwrite")
        if args.query in PARTITIONED:
            writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy("year", "month")
        writer.parquet(args.output)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
