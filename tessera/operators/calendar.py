"""Business-day calendar and the time-intelligence measures built on it.

A revenue day is a Monday to Friday that is not a listed holiday.  Weeks start
on Sunday and week 1 holds 1 January.  Calendars are generated from one-row
aggregates with ``sequence``, so the input tables are only scanned for their
date range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import as_date, holiday_frame, is_weekday, month_start
from tessera.operators.common import null_safe_join


def appointment_span(appointments: DataFrame) -> DataFrame:
    """One row: 1 January of the first appointment year and 1 January after the last one."""
    return appointments.agg(F.min("appt_date").alias("lo"), F.max("appt_date").alias("hi")).select(
        F.make_date(F.year("lo"), F.lit(1), F.lit(1)).alias("start"),
        F.make_date(F.year("hi") + 1, F.lit(1), F.lit(1)).alias("end"))


def date_dimension(spark: SparkSession, span: DataFrame | None = None, start=None, end=None, holidays=None,
                   as_of="2024-01-15") -> DataFrame:
    """One row per day in [start, end) with parts, Sunday-start week and revenue-day flags.

    ``start``/``end`` default to the columns of ``span`` (see appointment_span).
    """
    if start is not None and end is not None and as_date(end) <= as_date(start):
        raise ValueError(f"calendar end {end} must be after start {start}")
    if span is None:
        span = spark.range(1).select(F.lit(None).cast("date").alias("start"), F.lit(None).cast("date").alias("end"))
    bounds = span.select(
        (F.lit(as_date(start)) if start is not None else F.col("start")).alias("start"),
        (F.lit(as_date(end)) if end is not None else F.col("end")).alias("end"))
    bounds = bounds.withColumn(
        "end", F.when(F.col("end") > F.col("start"), F.col("end"))
        .otherwise(F.raise_error(F.lit("calendar end must be after start")).cast("date")))
    days = bounds.select(F.explode(F.sequence("start", F.date_sub("end", 1))).alias("date"))
    hol = holiday_frame(spark, holidays)
    days = days.join(hol, days["date"] == hol["holiday"], "left")
    d = F.col("date")
    jan1 = F.make_date(F.year(d), F.lit(1), F.lit(1))
    week = (F.floor((F.dayofyear(d) + F.dayofweek(jan1) - 2) / 7) + 1).cast("int")
    sunday = F.date_sub(d, F.dayofweek(d) - 1)
    rev_day = F.when(is_weekday(d) & F.col("holiday").isNull(), 1).otherwise(0)
    return days.select(
        d, F.year(d).alias("year"), F.month(d).alias("month"), week.alias("week"),
        F.dayofmonth(d).alias("day"), F.dayofyear(d).alias("day_of_year"),
        F.date_format(d, "MMMM").alias("month_name"), F.date_format(d, "EEEE").alias("weekday_name"),
        month_start(d).alias("first_of_month"), F.greatest(sunday, jan1).alias("week_start"),
        rev_day.cast("int").alias("rev_day"),
        F.when(d <= F.lit(as_date(as_of)), rev_day).otherwise(0).cast("int").alias("rev_day_todate"))


def date_spine(appointments: DataFrame, pad: int = 180) -> DataFrame:
    """Every day from the earliest appointment or booking date to the latest plus ``pad``."""
    booked = F.to_date("create_timestamp")
    span = appointments.agg(F.min(F.least("appt_date", booked)).alias("lo"),
                            F.max(F.greatest("appt_date", booked)).alias("hi"))
    return span.select(F.explode(F.sequence("lo", F.date_add("hi", pad))).alias("date"))


def monthly_revenue_days(calendar: DataFrame, as_of="2024-01-15") -> DataFrame:
    """Revenue days per month, to date, the same month of the current year and the difference."""
    monthly = calendar.groupBy("year", "month").agg(F.sum("rev_day").cast("long").alias("rev_days"),
                                                   F.sum("rev_day_todate").cast("long").alias("rev_days_todate"))
    cur = monthly.where(F.col("year") == as_date(as_of).year).select(
        "month", F.col("rev_days").alias("cur_year_days"))
    rows = monthly.join(cur, "month", "left")
    return rows.select("year", "month", "rev_days", "rev_days_todate", "cur_year_days",
                       (F.col("cur_year_days") - F.col("rev_days")).alias("negate_days"))


def standardize_visits(report: DataFrame, month_days: DataFrame) -> DataFrame:
    """Visits per month and segment scaled by current-year over own revenue days."""
    rows = report.groupBy(month_start("dos").alias("month"), "brand", "location_id", "referral", "same_store").agg(
        F.count(F.lit(1)).alias("visits"))
    md = month_days.select("year", "month", "rev_days", "cur_year_days").withColumnRenamed("month", "__m")
    rows = rows.join(md, (F.year(rows["month"]) == md["year"]) & (F.month(rows["month"]) == md["__m"]), "left")
    std = F.when(F.col("rev_days") != 0,
                 F.col("visits").cast("double") * F.col("cur_year_days") / F.col("rev_days"))
    return rows.select("month", "brand", "location_id", "referral", "same_store", "visits",
                       std.cast("double").alias("std_visits"))


def month_day_counts(spark: SparkSession, months: DataFrame, holidays=None) -> DataFrame:
    """Per first-of-month: weekdays and revenue days of that month."""
    from tessera.functions.dates import month_revenue_days
    return month_revenue_days(months, "month", holidays)


def workday_adjust(report: DataFrame, target_year: int = 2023, holidays=None) -> DataFrame:
    """Scale other years' monthly counts to the working days of the same month a year later."""
    spark = report.sparkSession
    v = report.groupBy(month_start("dos").alias("month")).agg(F.count(F.lit(1)).alias("visits"))
    months = v.select("month").unionByName(v.select(F.add_months("month", 12).alias("month")))
    counts = month_day_counts(spark, months, holidays)
    own = counts.select("month", "weekdays", F.col("revenue_days").alias("rev"))
    nxt = counts.select(F.add_months("month", -12).alias("month"), F.col("revenue_days").alias("rev_next"))
    rows = v.join(own, "month", "left").join(nxt, "month", "left")
    adj = (F.col("visits") + F.col("visits") / F.col("weekdays") * (F.col("rev_next") - F.col("rev")))
    adjusted = F.when(F.year("month") == target_year, F.col("visits").cast("double")).otherwise(adj)
    return rows.select("month", "visits", adjusted.cast("double").alias("adjusted"))


def project_month(report: DataFrame, as_of="2024-01-15", holidays=None) -> DataFrame:
    """Current month: visits over revenue days elapsed (to yesterday) times the month's revenue days."""
    spark = report.sparkSession
    as_of = as_date(as_of)
    cur_month = as_of.replace(day=1)
    v = report.groupBy(month_start("dos").alias("month"), "brand").agg(F.count(F.lit(1)).alias("visits"))
    days = (spark.range(1).select(F.explode(F.sequence(F.lit(cur_month),
                                                       F.date_sub(F.add_months(F.lit(cur_month), 1), 1)))
                                  .alias("d")))
    hol = holiday_frame(spark, holidays)
    days = days.join(hol, days["d"] == hol["holiday"], "left")
    rev = is_weekday(F.col("d")) & F.col("holiday").isNull()
    totals = days.agg(F.sum(F.when(rev, 1).otherwise(0)).alias("__month_days"),
                      F.sum(F.when(rev & (F.col("d") < F.lit(as_of)), 1).otherwise(0)).alias("__elapsed"))
    rows = v.join(F.broadcast(totals), F.lit(True), "left")  # one-row totals
    proj = F.when(F.col("month") == F.lit(cur_month),
                  F.when(F.col("__elapsed") > 0,
                         F.col("visits") / F.col("__elapsed") * F.col("__month_days")))
    proj = F.when(F.col("month") == F.lit(cur_month), proj).otherwise(F.col("visits").cast("double"))
    return rows.select("month", "brand", "visits", proj.cast("double").alias("projected"))


def trailing_period_days(calendar: DataFrame, as_of="2024-01-15") -> DataFrame:
    """Revenue days in months M-6..M-4 (prior) and M-3..M-1 (latest), M the month of as_of."""
    m = as_date(as_of).replace(day=1)
    first = F.col("first_of_month")

    def months_ago(k):
        return F.add_months(F.lit(m), -k)

    prior = first.between(months_ago(6), months_ago(4))
    latest = first.between(months_ago(3), months_ago(1))
    return calendar.agg(
        F.coalesce(F.sum(F.when(prior, F.col("rev_day"))), F.lit(0)).cast("int").alias("prior_days"),
        F.coalesce(F.sum(F.when(latest, F.col("rev_day"))), F.lit(0)).cast("int").alias("latest_days"))


def growth_vs_base_years(report: DataFrame, projected: DataFrame, year: int = 2023) -> DataFrame:
    """Growth of a year's projected visits over each of the two prior years, with small-count guards."""
    spark = report.sparkSession
    p = (projected.where(F.year("month") == year).groupBy("brand")
         .agg(F.sum("projected").alias("projected")))
    a = (report.where(F.year("dos").isin(year - 1, year - 2))
         .groupBy("brand", F.year("dos").cast("int").alias("base_year")).agg(F.count(F.lit(1)).alias("actual")))
    brands = (p.select("brand").unionByName(a.select("brand"))).distinct()
    bases = spark.createDataFrame([(year - 1,), (year - 2,)], "base_year int")
    rows = brands.join(F.broadcast(bases), F.lit(True), "inner")
    rows = null_safe_join(null_safe_join(rows, p, "brand"), a, ["brand", "base_year"])
    rows = rows.withColumn("actual", F.coalesce("actual", F.lit(0)).cast("long"))
    ratio = F.col("projected") / F.col("actual") - 1
    ok = (F.col("projected") > 3) & (F.col("actual") > 3)
    growth = F.when(F.col("base_year") == year - 1, F.when(ok & (ratio < 2), ratio)).otherwise(F.when(ok, ratio))
    return rows.select("brand", "base_year", F.col("projected").cast("double"), "actual",
                       growth.cast("double").alias("growth"))


def year_over_year(report: DataFrame, year: int = 2023) -> DataFrame:
    """Growth over the nearest earlier year of the brand; NULL above 100% or without two positive years."""
    yearly = report.groupBy("brand", F.year("dos").alias("year")).agg(F.count(F.lit(1)).alias("n"))
    cur = yearly.where(F.col("year") == year).select("brand", F.col("n").alias("cur"))
    prev = (yearly.where(F.col("year") < year).groupBy("brand")
            .agg(F.max(F.struct("year", "n")).alias("__p"))
            .select("brand", F.col("__p.n").alias("prev")))
    rows = null_safe_join(cur, prev, "brand")
    g = (F.col("cur") - F.col("prev")) / F.col("prev")
    growth = F.when((F.col("cur") > 0) & (F.col("prev") > 0) & (g <= 1), g)
    return rows.select("brand", F.col("cur").cast("long"), F.col("prev").cast("long"),
                       growth.cast("double").alias("growth"))
