"""Calendar expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_start(col) -> Column:
    return F.trunc(col, "month")


def is_weekday(col) -> Column:
    """Monday to Friday (Spark's dayofweek numbers Sunday 1 .. Saturday 7)."""
    return F.dayofweek(col).between(2, 6)


def holiday_frame(spark: SparkSession, holidays) -> DataFrame:
    rows = [(as_date(h),) for h in (holidays or [])]
    return spark.createDataFrame(rows, "holiday date").distinct()


def month_revenue_days(months: DataFrame, month_col: str, holidays=None) -> DataFrame:
    """Revenue days (Monday-Friday not in ``holidays``) and weekdays of each distinct month.

    ``months`` holds first-of-month dates; only those months are expanded, one
    row per day, so the work is bounded by the number of months.
    """
    spark = months.sparkSession
    days = (months.select(F.col(month_col).alias("month")).where(F.col("month").isNotNull()).distinct()
            .select("month", F.explode(F.sequence(F.col("month"),
                                                  F.date_sub(F.add_months(F.col("month"), 1), 1))).alias("d")))
    hol = holiday_frame(spark, holidays)
    days = days.join(hol, days["d"] == hol["holiday"], "left")
    wk = is_weekday(F.col("d"))
    return days.groupBy("month").agg(
        F.sum(F.when(wk & F.col("holiday").isNull(), 1).otherwise(0)).cast("int").alias("revenue_days"),
        F.sum(F.when(wk, 1).otherwise(0)).cast("int").alias("weekdays"),
    )
