"""New-patient funnel: qualifying charges, referral type, first visit per practice,
booking lead time and the monthly report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import as_date, month_start
from tessera.operators.agents import brand_of
from tessera.operators.common import first_per_group

DEFAULT_CODE_PREFIX = "EX"  # exam codes count as new-patient visits


def qualifying_charges(charges: DataFrame, service_items: DataFrame, codes=None, practices=None,
                       since="2019-01-01") -> DataFrame:
    """Unlinked charges with a patient, a listed code and practice and a catalogue entry valid on the day."""
    rows = charges.where(F.col("link_id").isNull() & F.col("person_id").isNotNull()
                         & (F.col("begin_date_of_service") >= F.lit(as_date(since))))
    if codes is None:
        rows = rows.where(F.col("service_item_id").startswith(DEFAULT_CODE_PREFIX))
    else:
        rows = rows.where(F.col("service_item_id").isin(list(codes)))
    if practices is not None:
        rows = rows.where(F.col("practice_id").isin(list(practices)))
    # The catalogue is folded into one row per item, so each charge picks its version in the row.
    versions = service_items.groupBy("service_item_id", "service_item_lib_id").agg(
        F.collect_set(F.struct("eff_date", "exp_date", "description")).alias("__versions"))
    day = F.col("begin_date_of_service")
    valid = F.filter("__versions", lambda v: (v["eff_date"] <= day) & (v["exp_date"].isNull() | (day <= v["exp_date"])))
    newest = F.array_max(F.transform(valid, lambda v: F.struct(v["eff_date"], v["description"].alias("description"))))
    rows = rows.join(versions, ["service_item_id", "service_item_lib_id"], "inner").withColumn("__v", newest)
    return rows.where(F.col("__v").isNotNull()).select(
        "charge_id", "person_id", "practice_id", F.col("source_id").alias("enc_id"), "service_item_id",
        F.col("__v.description").alias("description"), F.col("begin_date_of_service").alias("dos"), "location_id",
        "referring_id", "create_timestamp")


def referral_type(qualifying: DataFrame, charges: DataFrame) -> DataFrame:
    """external_referral when the referrer is known and not an internal (rendering) provider."""
    internal = (charges.where(F.col("rendering_id").isNotNull())
                .select(F.col("rendering_id").alias("referring_id")).distinct()
                .withColumn("__internal", F.lit(True)))
    rows = qualifying.join(internal, "referring_id", "left")
    referral = (F.when(F.col("referring_id").isNotNull() & F.col("__internal").isNull(),
                       F.lit("external_referral")).otherwise(F.lit("self_referral")))
    return rows.select("charge_id", "person_id", "practice_id", "enc_id", "dos", "location_id", "referring_id",
                       "create_timestamp", referral.alias("referral"))


def first_visit_per_practice(referrals: DataFrame) -> DataFrame:
    """Earliest charge per person and practice, and the person's number of practices."""
    first = first_per_group(referrals.select("person_id", "practice_id", "charge_id", "enc_id", "dos",
                                             "location_id", "referral", "create_timestamp"),
                            ["person_id", "practice_id"],
                            [F.col("dos"), F.col("create_timestamp"), F.col("charge_id")])
    counts = first.groupBy("person_id").agg(F.count(F.lit(1)).alias("practices"))
    return first.join(counts, "person_id", "inner").select(
        "person_id", "practice_id", "charge_id", "enc_id", "dos", "location_id", "referral", "create_timestamp",
        "practices")


def with_lead_time(first_visits: DataFrame, appointments: DataFrame) -> DataFrame:
    """Add to each visit the earliest booking of its encounter and the days from there to the service."""
    booked = (appointments.where(F.coalesce(F.col("delete_ind"), F.lit("N")) != "Y")
              .groupBy("practice_id", "person_id", F.col("enc_id"))
              .agg(F.to_date(F.min("create_timestamp")).alias("booked")))
    rows = first_visits.join(booked, ["practice_id", "person_id", "enc_id"], "left")
    return rows.withColumn("lead_days", F.datediff("dos", "booked").cast("int"))


def booking_lead_time(first_visits: DataFrame, appointments: DataFrame) -> DataFrame:
    """Days from the earliest booking of the visit's encounter to its service date."""
    return with_lead_time(first_visits, appointments).select("person_id", "practice_id", "charge_id", "dos", "booked",
                                                             "lead_days")


def new_patient_report(first_visits: DataFrame, appointments: DataFrame, locations: DataFrame,
                       since="2019-01-01") -> DataFrame:
    """First visits created since a cutoff, with clinic, store flag, brand, referral and lead time."""
    recent = first_visits.where(F.col("create_timestamp") >= F.lit(as_date(since)).cast("timestamp_ntz"))
    locs = locations.select("location_id", F.trim("location_name").alias("location_name"), "same_store",
                            brand_of(F.col("location_name")).alias("brand"))
    rows = with_lead_time(recent, appointments).join(locs, "location_id", "left")
    return rows.select("person_id", "practice_id", "charge_id", "dos", month_start("dos").alias("month"),
                       "location_id", "location_name", "same_store", "brand", "referral", "booked", "lead_days")


def merge_charges(own: DataFrame, other: DataFrame, practice_id: str, names: dict[str, str] | None = None) -> DataFrame:
    """Charges of two billing systems as one table, with the ``source`` (1 or 2) that each comes from.

    ``other`` bills for one practice and calls some columns differently (``names``: from its
    names to ours).  The systems overlap in time; a charge in both comes from ``own``.
    """
    aligned = other.withColumnsRenamed(names or {}).withColumn("practice_id", F.lit(practice_id))
    missing = aligned.join(own.select("charge_id"), "charge_id", "left_anti").select(*own.columns)
    return own.withColumn("source", F.lit(1)).unionByName(missing.withColumn("source", F.lit(2)))


def new_patients_of_two_systems(own: DataFrame, other: DataFrame, practice_id: str, names: dict[str, str],
                                service_items: DataFrame, appointments: DataFrame, locations: DataFrame) -> DataFrame:
    """The new-patient report over two billing systems, with the ``source`` of each first visit (see merge_charges)."""
    charges = merge_charges(own, other, practice_id, names)
    visits = first_visit_per_practice(referral_type(qualifying_charges(charges, service_items), charges))
    source = charges.where("source = 2").select("charge_id", "source").distinct()
    return new_patient_report(visits, appointments, locations).join(source, "charge_id", "left").na.fill(1, ["source"]).select(
        "person_id", "practice_id", "charge_id", "dos", "month", "location_id", "location_name", "same_store", "brand",
        "referral", "booked", "lead_days", "source")


def new_patient_restatement(qualifying: DataFrame, locations: DataFrame, as_of, close_day: int = 4,
                            since="2019-01-01") -> DataFrame:
    """New patients per month and brand as each monthly close saw them, and as known at ``as_of``.

    A close at the start of a month's day ``close_day`` sees the charges created before
    it. A later charge can move someone's first visit, so a visit counts from the first
    close that sees it to the one that sees an earlier one.  Each person and practice
    has one row per close at most; brands are counted before closes are summed up.
    """
    start, end = as_date(since), as_date(as_of)
    months = [dt.date(start.year + m // 12, m % 12 + 1, 1) for m in range(start.month - 1, (end.year - start.year) * 12 + end.month)]
    closes = [m for m in months if m.replace(day=close_day) <= end]
    created = F.col("create_timestamp")
    this_month = month_start("create_timestamp").cast("date")
    seen = F.when(created < F.date_add(this_month, close_day - 1).cast("timestamp_ntz"), this_month).otherwise(F.add_months(this_month, 1))
    # What only the last day sees comes after all closes.
    seen = F.greatest(F.lit(start.replace(day=1)), F.when(seen <= F.lit(closes[-1] if closes else dt.date.min), seen).otherwise(F.lit(dt.date.max)))
    visits = qualifying.where(created < F.lit(end).cast("timestamp_ntz")).groupBy("person_id", "practice_id", seen.alias("seen")).agg(
        F.min(F.struct("dos", "create_timestamp", "charge_id", "location_id")).alias("first"))
    order = Window.partitionBy("person_id", "practice_id").orderBy("seen")
    visits = visits.withColumn("first", F.min("first").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    visits = visits.withColumn("replaced", F.lag("first").over(order)).where(~F.col("first").eqNullSafe(F.col("replaced")))
    change = F.explode(F.array(F.struct(F.col("first").alias("visit"), F.lit(1).alias("n")), F.struct(F.col("replaced").alias("visit"), F.lit(-1).alias("n"))))
    changes = visits.select("seen", change.alias("change")).where(
        F.col("change.visit").isNotNull() & (F.col("change.visit.create_timestamp") >= F.lit(start).cast("timestamp_ntz")))
    counted = changes.groupBy("seen", month_start("change.visit.dos").alias("month"), F.col("change.visit.location_id").alias("location_id")).agg(F.sum("change.n").alias("n"))
    brands = locations.select("location_id", brand_of(F.col("location_name")).alias("brand"))
    counted = counted.join(brands, "location_id", "left").groupBy("seen", "month", "brand").agg(F.sum("n").alias("n"))
    # From here on there is a row for each close, month and brand.
    each_close = F.explode(F.filter(F.array(*map(F.lit, closes)).cast("array<date>"), lambda c: c > F.col("month")))
    rows = counted.select("*", each_close.alias("snapshot_month"))
    rows = rows.groupBy("snapshot_month", "month", "brand").agg(
        F.coalesce(F.sum(F.when(F.col("seen") <= F.col("snapshot_month"), F.col("n"))), F.lit(0)).alias("reported"), F.sum("n").alias("known_now"))
    return rows.where("reported != 0 or known_now != 0")


def multi_practice_audit(qualifying: DataFrame) -> DataFrame:
    """Charges of people seen at several practices on fewer distinct dates than practices."""
    per_person = qualifying.groupBy("person_id").agg(F.countDistinct("practice_id").alias("practices"),
                                                     F.countDistinct("dos").alias("dates"))
    flagged = per_person.where((F.col("practices") > 1) & (F.col("dates") < F.col("practices")))
    return qualifying.join(flagged, "person_id", "inner").select(
        "charge_id", "person_id", "practice_id", "dos", "practices", "dates")
