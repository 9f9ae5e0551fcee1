"""The command line lists and runs queries."""

from gridledger import __main__ as cli
from gridledger import jobs


def test_lists_every_job(capsys):
    cli.main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "four_month_settlement" in listed and "merge_meter_readings" in listed
    assert all(callable(getattr(jobs, name)) for name in listed)


def test_writes_a_query_result(spark, small, tmp_path):
    out = str(tmp_path / "peaks")
    cli.main(["peak_capacity", small, out])
    written = spark.read.parquet(out)
    assert written.count() == jobs.peak_capacity(spark, small).count()
    assert {"year", "month"} <= set(written.columns)
