"""Multi-touch revenue attribution.

Input is a touch feed: one row per marketing touch of a person with
``person_id, source_type, lead_date, appt_date, net_rev``.  Several feeds are
stacked with a distinct union first (identical touches from two feeds count
once).  Every per-person figure comes from one group aggregate (combined on
the map side) joined back on ``person_id``, so a person with a very large
share of the touches does not end up in a single task, and the touch feed is
joined to its figures once rather than once per figure.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tessera.functions.rounding import int_div, round_ratio
from tessera.operators.common import null_safe_join

TOUCH_COLUMNS = ["person_id", "source_type", "lead_date", "appt_date", "net_rev"]


def stack_touches(*feeds: DataFrame) -> DataFrame:
    """Distinct union of touch feeds on the touch columns."""
    frames = [f.select(*TOUCH_COLUMNS) for f in feeds]
    return reduce(lambda a, b: a.unionByName(b), frames).distinct()


def has_revenue() -> Column:
    return F.col("net_rev").isNotNull()


def attributable_touches(*feeds: DataFrame, min_touches: int = 2, aggs: Sequence[Column] = ()) -> DataFrame:
    """Touches of people with at least ``min_touches`` touches, rows with revenue only.

    Touches are counted before rows without revenue are dropped, as the
    attribution reports have always done.  ``aggs`` are per-person figures
    over the rows with revenue (write them to ignore the others, e.g. with
    ``when(has_revenue(), ...)``); they are computed in the same single
    aggregate as the count and attached to each kept row.
    """
    touches = stack_touches(*feeds)
    per_person = touches.groupBy("person_id").agg(F.count(F.lit(1)).alias("__all"), *aggs)
    per_person = per_person.where(F.col("__all") >= min_touches).drop("__all")
    return null_safe_join(touches.where(has_revenue()), per_person, "person_id", "inner")


def attribution_linear(*feeds: DataFrame, min_touches: int = 2) -> DataFrame:
    """Each touch gets the person's revenue (their largest net_rev) over their touch count."""
    rows = attributable_touches(*feeds, min_touches=min_touches,
                                aggs=[F.max("net_rev").alias("revenue"), F.count("net_rev").alias("touches")])
    credit = F.round(F.col("revenue") / F.col("touches"), 2).cast(DecimalType(19, 2))
    return rows.select(*TOUCH_COLUMNS, F.col("revenue").cast(DecimalType(19, 4)).alias("revenue"),
                       F.col("touches").cast("long").alias("touches"), credit.alias("credit"))


def _decay_weight(days: Column, half_life: Column) -> Column:
    exponent = round_ratio(days, half_life, 3)
    decay = F.round(F.pow(F.lit(2.0), -exponent.cast("double")).cast(DecimalType(20, 10)), 2)
    return F.when(half_life > 0, decay).cast(DecimalType(5, 2))


def attribution_time_decay(*feeds: DataFrame, min_touches: int = 2) -> DataFrame:
    """Time-decay credit: weight 2^(-t/h), t = days from touch to booking, h = mean t.

    h is the truncated integer mean, t/h is rounded to 3 places and the weight
    to 2, half up.  When h or the weight sum is 0 every touch weighs 1.

    The weight sum needs h first, so it is taken from touches pre-aggregated by
    (person, days): every touch with the same days weighs the same.  Both
    per-person tables are aggregates, so the touch feed is joined once.
    """
    touches = stack_touches(*feeds).withColumn("days", F.datediff("appt_date", "lead_date").cast("int"))
    per_person = (touches.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("__all"), F.max("net_rev").alias("revenue"),
        F.sum(F.when(has_revenue(), F.col("days"))).alias("__tsum"), F.count("net_rev").alias("__n"))
        .where((F.col("__all") >= min_touches) & (F.col("__n") > 0)).drop("__all"))
    # days are never negative: the booking is the next purchase after the touch
    per_person = per_person.withColumn("half_life", int_div(F.col("__tsum"), F.col("__n")).cast("int"))
    by_days = touches.where(has_revenue()).groupBy("person_id", "days").agg(F.count(F.lit(1)).alias("__c"))
    weighed = null_safe_join(by_days, per_person.select("person_id", "half_life"), "person_id", "inner")
    wsum = weighed.groupBy("person_id").agg(
        F.sum(F.col("__c") * _decay_weight(F.col("days"), F.col("half_life"))).alias("__wsum"))
    per_person = null_safe_join(per_person, wsum, "person_id", "left")
    rows = null_safe_join(touches.where(has_revenue()), per_person, "person_id", "inner")
    rows = rows.withColumn("__w", _decay_weight(F.col("days"), F.col("half_life")))
    equal = (F.col("half_life") <= 0) | (F.col("__wsum") == 0) | F.col("__wsum").isNull()
    rows = rows.withColumn("weight", F.when(equal, F.lit(1)).otherwise(F.col("__w")).cast(DecimalType(5, 2)))
    rows = rows.withColumn("__wtot", F.when(equal, F.col("__n")).otherwise(F.col("__wsum")).cast(DecimalType(20, 2)))
    credit = F.round(F.col("revenue").cast(DecimalType(19, 4)) * F.col("weight") / F.col("__wtot"), 2)
    return rows.select(*TOUCH_COLUMNS, F.col("revenue").cast(DecimalType(19, 4)).alias("revenue"),
                       "days", "half_life", "weight", credit.cast(DecimalType(19, 2)).alias("credit"))


def attribution_increment(*feeds: DataFrame, min_touches: int = 2) -> DataFrame:
    """rev_dif: on a person's first touch, max minus min revenue when they booked on several dates."""
    first = F.min(F.when(has_revenue(), F.struct("appt_date", "lead_date", "source_type", "net_rev"))).alias("__first")
    rows = attributable_touches(*feeds, min_touches=min_touches, aggs=[
        F.max("net_rev").alias("__max"), F.min("net_rev").alias("__min"),
        F.min(F.when(has_revenue(), F.col("appt_date"))).alias("__d0"),
        F.max(F.when(has_revenue(), F.col("appt_date"))).alias("__d1"), first])
    is_first = (F.col("appt_date").eqNullSafe(F.col("__first.appt_date"))
                & F.col("lead_date").eqNullSafe(F.col("__first.lead_date"))
                & F.col("source_type").eqNullSafe(F.col("__first.source_type"))
                & F.col("net_rev").eqNullSafe(F.col("__first.net_rev")))
    several = F.col("__d0") != F.col("__d1")
    rev_dif = F.when(is_first & several, F.col("__max") - F.col("__min")).otherwise(F.col("__max"))
    return rows.select(*TOUCH_COLUMNS, rev_dif.cast(DecimalType(20, 4)).alias("rev_dif"))


def revenue_by_source(credits: DataFrame) -> DataFrame:
    """Sum attributed credit by marketing source: touches, distinct people, revenue."""
    return (credits.groupBy("source_type")
            .agg(F.count(F.lit(1)).alias("touches"),
                 F.countDistinct("person_id").alias("people"),
                 F.sum("credit").cast(DecimalType(29, 2)).alias("revenue")))
