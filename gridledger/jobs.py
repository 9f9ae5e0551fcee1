"""Entry points: one ``(spark, folder) -> DataFrame`` function per query.

``folder`` holds one ``<table>.parquet`` per input table.  Each job reads the
tables it needs with their declared schemas, settles every month the rate
and bill tables cover, and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridledger.operators import accounts as _accounts
from gridledger.operators import allocation as _allocation
from gridledger.operators import capacity as _capacity
from gridledger.operators import pricing as _pricing
from gridledger.operators import rates as _rates
from gridledger.operators import usage as _usage
from gridledger.functions import versions
from gridledger.functions.storage import job_dir, materialize
from gridledger.operators import readings as _readings
from gridledger.operators import budget as _budget
from gridledger.operators import history as _history
from gridledger.operators import load_forecast as _load_forecast
from gridledger.operators import models as _models
from gridledger.operators import recovery as _recovery
from gridledger.operators import reports as _reports
from gridledger.operators.periods import Calendar, default_calendar
from gridledger.plans import bills as _bills
from gridledger.plans import comparison as _comparison
from gridledger.plans import corrections as _corrections
from gridledger.plans import energy_audit as _energy_audit
from gridledger.plans import settlement_run as _run
from gridledger.plans import statements as _statements
from gridledger.sources import current_readings as _current
from gridledger.sources import ingest as _ingest
from gridledger.sources.tables import Tables


def _setup(spark: SparkSession, folder: str, first: str | None = None, last: str | None = None):
    """The input tables, and the months to settle: ``first`` to ``last`` ("2014-06"), or all that the tables span."""
    tables = Tables.read(spark, folder)
    cal = default_calendar(tables)
    if first or last:
        cal = Calendar(spark, first or cal.months[0], last or cal.months[-1])
    return tables, cal


# Statements


def peak_capacity(
    spark: SparkSession, folder: str, first: str | None = None, last: str | None = None, rate: float | None = 1.0,
    utility_id: int | None = None, start: dt.date | None = None, end: dt.date | None = None,
) -> DataFrame:
    t, cal = _setup(spark, folder, first, last)
    return _capacity.peak_capacity(t, cal, rate, utility_id, start, end)


def _stored(spark: SparkSession, folder: str, build, first: str | None, last: str | None) -> DataFrame:
    """Publish a statement's months and return them as stored, in print order within each file."""
    t, cal = _setup(spark, folder, first, last)
    statement = build(t, cal)
    path = f"{job_dir(spark, build.__name__, folder)}/{build.__name__}"
    chosen = cal.months if first or last else None
    versions.publish(statement.sortWithinPartitions("year", "month", "zone_id", "description"), path, chosen)
    return versions.read(spark, path, statement.schema, chosen)


def initial_settlement(spark: SparkSession, folder: str, first: str | None = None, last: str | None = None) -> DataFrame:
    return _stored(spark, folder, _statements.initial_settlement, first, last)


def four_month_settlement(spark: SparkSession, folder: str, first: str | None = None, last: str | None = None) -> DataFrame:
    return _stored(spark, folder, _statements.four_month_settlement, first, last)


def adjusted_cost(spark: SparkSession, folder: str, first: str | None = None, last: str | None = None) -> DataFrame:
    return _stored(spark, folder, _statements.adjusted_cost, first, last)


# Periods, rates and populations


def current_accounts(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _accounts.current_accounts(t, cal)


def account_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _accounts.account_cohorts(t, cal)


def capacity_group(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _accounts.capacity_group(t, cal)


def utility_rate_adders(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _rates.utility_rate_adders(t, cal)


def bill_pools(spark: SparkSession, folder: str) -> DataFrame:
    return _rates.bill_pools(Tables.read(spark, folder))


def prior_year_usage(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _usage.prior_year_usage(t, cal)


def estimated_usage(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _usage.estimated_usage(t, cal)


# Usage adjustment


def billable_readings(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _usage.billable_readings(t, cal)


def special_loss_usage(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _usage.special_loss_usage(t, cal)


def standard_loss_usage(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _usage.standard_loss_usage(t, cal)


def zone_hour_usage(spark: SparkSession, folder: str) -> DataFrame:
    return _usage.zone_hour_usage(Tables.read(spark, folder))


def flat_ufe_usage(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _usage.flat_ufe_usage(t, cal)


def prorata_ufe_usage(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _usage.prorata_ufe_usage(t, cal)


def settlement_usage(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _usage.settlement_usage(t, cal)


# Capacity


def prorated_capacity(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _capacity.prorated_capacity(t, cal)


def capacity_charge(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _capacity.capacity_charge(t, cal)


# Pricing


def tariff_energy_cost(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _pricing.tariff_energy_cost(t, cal)


def merchant_charge(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _pricing.merchant_charge(t, cal)


def tariff_account_cost(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _pricing.tariff_account_cost(t, cal)


def day_ahead_energy_cost(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _pricing.day_ahead_energy_cost(t, cal)


def volumetric_charge(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _pricing.volumetric_charge(t, cal)


def account_cost_rollup(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _pricing.account_cost_rollup(t, cal)


def tariff_surcharge(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _pricing.tariff_surcharge(t, cal)


def subzone_energy_cost(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _pricing.subzone_energy_cost(t, cal)


def account_usage_summary(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _pricing.account_usage_summary(t, cal)


# Allocation


def settlement_population(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _allocation.settlement_population(t, cal)


def usage_pool_allocation(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _allocation.usage_pool_allocation(t, cal)


def capacity_pool_allocation(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _allocation.capacity_pool_allocation(t, cal)


def zone_energy_allocation(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _allocation.zone_energy_allocation(t, cal)


def zone_true_up(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _allocation.zone_true_up(t, cal)


# Current readings and reports over readings


def merge_meter_readings(spark: SparkSession, folder: str) -> DataFrame:
    target = f"{job_dir(spark, 'merge_meter_readings', folder)}/current_readings"
    _current.upsert_readings(Tables.read(spark, folder).meter_readings, target)
    return _current.read_current(spark, target)


def monthly_account_usage(spark: SparkSession, folder: str) -> DataFrame:
    return _readings.monthly_account_usage(Tables.read(spark, folder))


def zone_hourly_load(spark: SparkSession, folder: str) -> DataFrame:
    return _readings.zone_hourly_load(Tables.read(spark, folder))


def reading_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return _readings.reading_completeness(Tables.read(spark, folder))


def duplicate_reading_report(spark: SparkSession, folder: str) -> DataFrame:
    return _readings.duplicate_reading_report(Tables.read(spark, folder))


def late_reading_report(spark: SparkSession, folder: str) -> DataFrame:
    return _readings.late_reading_report(Tables.read(spark, folder))


def estimated_reading_share(spark: SparkSession, folder: str) -> DataFrame:
    return _readings.estimated_reading_share(Tables.read(spark, folder))


def metered_vs_recorded_usage(spark: SparkSession, folder: str) -> DataFrame:
    return _readings.metered_vs_recorded_usage(Tables.read(spark, folder))


def usage_anomaly_flags(spark: SparkSession, folder: str) -> DataFrame:
    return _readings.usage_anomaly_flags(Tables.read(spark, folder))


def missing_hour_imputation(spark: SparkSession, folder: str) -> DataFrame:
    return _readings.missing_hour_imputation(Tables.read(spark, folder))


def hourly_usage_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return _readings.hourly_usage_quantiles(Tables.read(spark, folder))


def approx_distinct_meters(spark: SparkSession, folder: str) -> DataFrame:
    return _readings.approx_distinct_meters(Tables.read(spark, folder))


def year_over_year_usage(spark: SparkSession, folder: str) -> DataFrame:
    return _readings.year_over_year_usage(Tables.read(spark, folder))


def rolling_usage_12m(spark: SparkSession, folder: str) -> DataFrame:
    return _readings.rolling_usage_12m(Tables.read(spark, folder))


def load_weighted_price(spark: SparkSession, folder: str) -> DataFrame:
    return _readings.load_weighted_price(Tables.read(spark, folder))


def price_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _readings.price_gap_report(t, cal.lo, cal.last_day)


def coincident_peak_tags(spark: SparkSession, folder: str) -> DataFrame:
    return _reports.coincident_peak_tags(Tables.read(spark, folder))


# Reports over the statements


def top_accounts_by_cost(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _reports.top_accounts_by_cost(t, cal)


def agency_monthly_cost(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _reports.agency_monthly_cost(t, cal)


def unsettled_accounts(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _reports.unsettled_accounts(t, cal)


def settlement_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _reports.settlement_reconciliation(t, cal)


def settlement_drift(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _reports.settlement_drift(t, cal)


def tariff_vs_market_cost(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _reports.tariff_vs_market_cost(t, cal)


def peak_tag_changes(spark: SparkSession, folder: str) -> DataFrame:
    return _reports.peak_tag_changes(Tables.read(spark, folder))


def capacity_tag_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _reports.capacity_tag_coverage(t, cal)


def ufe_zone_summary(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _reports.ufe_zone_summary(t, cal)


# Ingest and the batch run; their tables go to a stable folder under the shared folder.


def ingest_meter_readings(spark: SparkSession, folder: str) -> DataFrame:
    clean, _ = _ingest.write_meter_reading_ingest(
        Tables.read(spark, folder), job_dir(spark, "ingest_meter_readings", folder)
    )
    return spark.read.parquet(clean).select(*_current.READING_COLUMNS, "year", "month")


def ingest_accounts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables.read(spark, folder)
    _ingest.write_account_ingest(t, job_dir(spark, "ingest_accounts", folder))
    return _ingest.account_ingest(t).select("account_number", "valid", "reasons")


def ingest_peaks(spark: SparkSession, folder: str) -> DataFrame:
    tags, _ = _ingest.write_peak_ingest(Tables.read(spark, folder), job_dir(spark, "ingest_peaks", folder))
    return spark.read.parquet(tags).select(*_ingest.PEAK_COLUMNS)


def ingest_bill_lines(spark: SparkSession, folder: str) -> DataFrame:
    paths = _ingest.write_bill_line_ingest(Tables.read(spark, folder), job_dir(spark, "ingest_bill_lines", folder))
    return spark.read.parquet(paths["bill_energy"]).select(
        "bill_type", "year", "month", "zone_id", "energy_cost"
    )


def monthly_settlement_run(
    spark: SparkSession, folder: str, first: str | None = None, last: str | None = None, rerun: list[tuple[int, int]] = ()
) -> DataFrame:
    t, cal = _setup(spark, folder, first, last)
    return _run.monthly_settlement_run(t, cal, job_dir(spark, "monthly_settlement_run", folder), rerun)


# One month on request, recorded values and corrections


def settle_requested_month(spark: SparkSession, folder: str, year: int = 2014, month: int = 6, **peaks) -> DataFrame:
    """All statements of one month in print order; ``peaks`` are utility, interval and rate of the peak tags."""
    out = job_dir(spark, "settle_requested_month", folder)
    return _comparison.settle_requested_month(Tables.read(spark, folder), (year, month), f"{out}/statements", **peaks)


def record_comparison_values(spark: SparkSession, folder: str, first: str | None = None, last: str | None = None) -> DataFrame:
    t, cal = _setup(spark, folder, first, last)
    table = f"{job_dir(spark, 'record_comparison_values', folder)}/account_months"
    _comparison.record_comparison_values(t, cal, table, cal.months if first or last else None)
    return versions.read(spark, table, t.account_months.schema)


def resettlement_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    out = job_dir(spark, "resettlement_adjustments", folder)
    _corrections.resettle(t, cal, out)
    return versions.read(spark, f"{out}/adjustments", StructType.fromDDL(_corrections.ADJUSTMENTS))


def account_move_history(spark: SparkSession, folder: str) -> DataFrame:
    return _history.account_move_history(Tables.read(spark, folder))


def account_move_corrections(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    table = f"{job_dir(spark, 'account_move_corrections', folder)}/corrections"
    rows = _corrections.account_move_corrections(t, cal)
    versions.publish(rows, table)
    return versions.read(spark, table, rows.schema)


def cost_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _reports.cost_change_drivers(t, cal)


def voltage_loss_cost(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _pricing.voltage_loss_cost(t, cal)


def tariff_class_savings(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _pricing.tariff_class_savings(t, cal)


def subzone_price_spread(spark: SparkSession, folder: str) -> DataFrame:
    return _reports.subzone_price_spread(Tables.read(spark, folder))


# Energy that is not billed, and why


def unmatched_reading_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Stores readings under unknown account numbers as ``reassigned`` to their owner, or in ``quarantine`` without one."""
    t = Tables.read(spark, folder)
    out = job_dir(spark, "unmatched_reading_recovery", folder)
    found = materialize(_recovery.unmatched_readings(t))
    reassigned = found.filter("owner is not null")
    named = reassigned.withColumnsRenamed({"account_number": "delivered_number", "owner": "account_number"})
    versions.publish(named, f"{out}/reassigned")
    versions.publish(found.filter("owner is null").drop("owner"), f"{out}/quarantine")
    return _recovery.recovered_usage(t, reassigned)


def settlement_energy_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stores every reading that the four-month bill leaves out, with the step at which it dropped out."""
    t, cal = _setup(spark, folder)
    audited = materialize(_energy_audit.audited_readings(t, cal))
    versions.publish(audited.filter("fate <> 'billed'"), f"{job_dir(spark, 'settlement_energy_audit', folder)}/unbilled")
    return _energy_audit.energy_by_fate(audited)


# Bills from the stored statements; the batch run and these jobs share them.


def account_bill_history(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _bills.account_bill_history(t, cal, job_dir(spark, "monthly_settlement_run", folder))


def purchase_savings_report(spark: SparkSession, folder: str) -> DataFrame:
    return _bills.purchase_savings_report(Tables.read(spark, folder), account_bill_history(spark, folder))


def agency_invoices(spark: SparkSession, folder: str) -> DataFrame:
    t, cal = _setup(spark, folder)
    return _bills.bill_agencies(t, cal, account_bill_history(spark, folder), job_dir(spark, "agency_invoices", folder))


# Learned views


def load_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return _models.load_profile_clusters(Tables.read(spark, folder))


def usage_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return _models.usage_forecast(Tables.read(spark, folder))


def day_ahead_load_forecast(
    spark: SparkSession, folder: str, first: dt.date = dt.date(2014, 5, 1), last: dt.date = dt.date(2015, 5, 1)
) -> DataFrame:
    """Every day's forecast as it would have been made at the time; its errors are stored beside those of last week's load."""
    loads = materialize(_load_forecast.known_loads(Tables.read(spark, folder)))
    forecast = materialize(_load_forecast.day_ahead_load(loads, first, last))
    errors = _load_forecast.forecast_errors(forecast, loads).withColumn("made_at", F.current_timestamp())
    errors.write.mode("append").parquet(f"{job_dir(spark, 'day_ahead_load_forecast', folder)}/errors")
    return forecast


def agency_cost_budget(spark: SparkSession, folder: str) -> DataFrame:
    """The coming capability year's budget; how such budgets did on held-out months is stored beside it."""
    t, cal = _setup(spark, folder)
    budget, accuracy = _budget.agency_cost_budget(_reports.agency_monthly_cost(t, cal))
    accuracy.withColumn("made_at", F.current_timestamp()).write.mode("append").parquet(f"{job_dir(spark, 'agency_cost_budget', folder)}/accuracy")
    return budget
