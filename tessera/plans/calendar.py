"""Calendar jobs and the new-patient measures that use it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import calendar as C
from tessera.plans.revenue import Funnel
from tessera.session import output_path
from tessera.sources.sinks import sink_overwrite
from tessera.sources.tables import Tables

AS_OF = "2024-01-15"


def calendar(spark: SparkSession, root: str, **kw) -> DataFrame:
    span = C.appointment_span(Tables(spark, root).appointments)
    return C.date_dimension(spark, span, **kw)


def run_date_dimension(spark, root):
    return calendar(spark, root, as_of=AS_OF)


def run_date_spine(spark, root):
    return C.date_spine(Tables(spark, root).appointments)


def run_monthly_revenue_days(spark, root):
    return C.monthly_revenue_days(calendar(spark, root, as_of=AS_OF), AS_OF)


def publish_date_dimension(spark: SparkSession, root: str, start=None, end=None, holidays=None, as_of=AS_OF,
                           out_dir: str | None = None) -> DataFrame:
    """Publish the calendar and its monthly revenue-day table (both overwritten)."""
    cal = calendar(spark, root, start=start, end=end, holidays=holidays, as_of=as_of)
    base = out_dir or output_path(spark, "calendar")
    table = sink_overwrite(cal, f"{base}/date_dimension")
    sink_overwrite(C.monthly_revenue_days(table, as_of), f"{base}/monthly_revenue_days")
    return table


def run_date_dimension_publish(spark, root):
    return publish_date_dimension(spark, root)


def run_standardize_visits(spark, root):
    return C.standardize_visits(Funnel(spark, root).report(), run_monthly_revenue_days(spark, root))


def run_workday_adjust(spark, root):
    return C.workday_adjust(Funnel(spark, root).report())


def run_project_month(spark, root):
    return C.project_month(Funnel(spark, root).report(), AS_OF)


def run_trailing_period_days(spark, root):
    return C.trailing_period_days(calendar(spark, root, as_of=AS_OF), AS_OF)


def run_growth_vs_base_years(spark, root):
    report = Funnel(spark, root).report()
    return C.growth_vs_base_years(report, C.project_month(report, AS_OF))


def run_year_over_year(spark, root):
    return C.year_over_year(Funnel(spark, root).report())


# DuckDB statement of the date spine: every day from the first to the last date plus 180.
DATE_SPINE_SQL = """
WITH d AS (
  SELECT appt_date AS x FROM appointments
  UNION ALL SELECT CAST(create_timestamp AS DATE) FROM appointments)
SELECT CAST(g.date AS DATE) AS date
FROM (SELECT min(x) AS lo, max(x) + 180 AS hi FROM d) s,
     LATERAL (SELECT unnest(generate_series(s.lo, s.hi, INTERVAL 1 DAY)) AS date) g
"""
