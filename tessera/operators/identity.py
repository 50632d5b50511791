"""Patient identity: phone index, shared-number risk and the person profile.

Numbers shared by hundreds of people (clinic front desks, facilities) are hot
keys.  Every per-number and per-person figure is a grouped aggregate joined
back, so no task has to hold all rows of one number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.rounding import round_ratio
from tessera.operators.common import first_per_group, null_safe_join

PHONE_SLOTS = [("home_phone", 1), ("sec_home_phone", 2), ("day_phone", 3), ("alt_phone", 4), ("cell_phone", 5)]
MIN_PHONE = "1111111111"  # values must sort above this as text to count as a number


def phone_slots(person: DataFrame, include_cell: bool = False, keys=("person_id",)) -> DataFrame:
    """Long form (keys, phone, slot) of the raw phone columns, NULLs dropped."""
    slots = [(c, s) for c, s in PHONE_SLOTS if include_cell or s != 5]
    arr = F.array(*[F.struct(F.col(c).alias("phone"), F.lit(s).alias("slot")) for c, s in slots])
    return (person.select(*keys, F.explode(arr).alias("p"))
            .select(*keys, "p.phone", "p.slot").where(F.col("phone").isNotNull()))


def usable_phones(person: DataFrame, include_cell: bool = False, keys=("person_id",)) -> DataFrame:
    """Usable numbers per key, each with the lowest slot it appears in."""
    usable = ((F.trim("phone") != "") & (F.length("phone") >= 10) & (F.col("phone") > F.lit(MIN_PHONE)))
    rows = phone_slots(person, include_cell, keys).where(usable)
    return rows.groupBy(*keys, "phone").agg(F.min("slot").cast("int").alias("slot"))


def phone_directory(person: DataFrame, include_cell: bool = False) -> DataFrame:
    """Usable numbers per person, each with the lowest slot it appears in, and the person's count."""
    rows = usable_phones(person, include_cell)
    counts = rows.groupBy("person_id").agg(F.count(F.lit(1)).alias("phone_count"))
    return rows.join(counts, "person_id", "inner").select("person_id", "phone", "slot", "phone_count")


def risk_level(n, share) -> F.Column:
    return (F.when(n > 25, F.lit("risk_high"))
            .when(n > 4, F.when(share < 0.65, F.lit("risk_high")).otherwise(F.lit("risk_med")))
            .when(share >= 0.90, F.lit("risk_low"))
            .when(share >= 0.65, F.lit("risk_med"))
            .otherwise(F.lit("risk_med_high")))


def shared_phone_risk(directory: DataFrame, person: DataFrame) -> DataFrame:
    """How many people and surnames share each number, and the matching risk it implies."""
    people = person.select("person_id", F.lower("first_name").alias("first_name"),
                           F.lower("last_name").alias("last_name"),
                           F.lower(F.trim("last_name")).alias("surname"))
    rows = directory.select("person_id", "phone", "slot").join(people, "person_id", "left")
    by_surname = rows.groupBy("phone", "surname").agg(F.count(F.lit(1)).alias("same_surname"))
    by_phone = by_surname.groupBy("phone").agg(F.sum("same_surname").alias("persons_on_phone"),
                                               F.max("same_surname").alias("top_surname"))
    rows = null_safe_join(rows, by_surname, ["phone", "surname"], "left").join(by_phone, "phone", "left")
    share = round_ratio(F.col("same_surname"), F.col("persons_on_phone"), 3).cast("double")
    max_share = round_ratio(F.col("top_surname"), F.col("persons_on_phone"), 3).cast("double")
    rows = rows.withColumn("share", share).withColumn("max_share", max_share)
    return rows.select("person_id", "phone", "slot", "first_name", "last_name",
                       F.col("persons_on_phone").cast("long").alias("persons_on_phone"), "share", "max_share",
                       risk_level(F.col("persons_on_phone"), F.col("share")).alias("risk"))


def phone_pivots(risk: DataFrame) -> DataFrame:
    """One row per person with a number and a risk column for slots 1 to 4."""
    rows = risk.where(F.col("slot").between(1, 4))
    aggs = [F.max(F.when(F.col("slot") == s, F.col("phone"))).alias(f"phone_{s}") for s in range(1, 5)]
    aggs += [F.max(F.when(F.col("slot") == s, F.col("risk"))).alias(f"risk_{s}") for s in range(1, 5)]
    return rows.groupBy("person_id").agg(*aggs)


def bp_stage(sys_col, dia_col) -> F.Column:
    """Default blood-pressure bands (a replaceable reporting rule, not clinical guidance)."""
    s, d = F.col(sys_col), F.col(dia_col)
    return (F.when(s.isNull() | d.isNull(), F.lit("undeclared"))
            .when((s < 120) & (d < 80), F.lit("normal"))
            .when((s <= 129) & (d < 80), F.lit("elevated"))
            .when((s <= 139) | d.between(80, 89), F.lit("stage_1"))
            .when((s <= 180) | (d > 90), F.lit("stage_2"))
            .when((s > 180) & (d > 120), F.lit("stage_3"))
            .otherwise(F.lit("undeclared")))


def bmi_band(col) -> F.Column:
    """Default BMI bands; values between bands are left NULL."""
    b = F.col(col)
    return (F.when(b < 18.5, F.lit("underweight"))
            .when(b.between(18.5, 24.9), F.lit("normal"))
            .when(b.between(25, 29.9), F.lit("overweight"))
            .when(b.between(30, 40), F.lit("obese_1"))
            .when(b.between(40.1, 50), F.lit("morbid"))
            .when(b >= 51, F.lit("super")))


def latest_vitals(vitals: DataFrame, person: DataFrame, since="2019-01-01") -> DataFrame:
    """Newest reading with height and weight per person, with age, pressure stage and BMI band."""
    from tessera.functions.dates import as_date
    rows = (vitals.where((F.col("create_timestamp") >= F.lit(as_date(since)).cast("timestamp_ntz"))
                         & F.col("height_cm").isNotNull() & F.col("weight_kg").isNotNull())
            .distinct())
    order = [F.col("create_timestamp"), F.col("enc_id"), F.col("bmi_calc"),
             F.col("pulse_rate"), F.col("bp_systolic"), F.col("bp_diastolic"), F.col("height_cm"),
             F.col("weight_kg")]
    latest = first_per_group(rows, "person_id", order, last=True)
    dob = person.select("person_id", "date_of_birth")
    latest = latest.join(dob, "person_id", "left")
    days = F.datediff(F.to_date("create_timestamp"), F.col("date_of_birth"))
    age = (days / 365).cast("int")
    return latest.select("person_id", F.col("create_timestamp").alias("reading_at"), age.alias("age"),
                         "pulse_rate", "bp_systolic", "bp_diastolic",
                         bp_stage("bp_systolic", "bp_diastolic").alias("bp_stage"), "bmi_calc",
                         bmi_band("bmi_calc").alias("bmi_band"), "height_cm", "weight_kg")


def _undeleted(appointments: DataFrame) -> DataFrame:
    return appointments.where(F.coalesce(F.col("delete_ind"), F.lit("N")) != "Y")


def procedure_history(appointments: DataFrame, event_types: DataFrame) -> DataFrame:
    """Kept procedure appointments (event name containing '*') per person."""
    procs = event_types.where(F.col("event").contains("*")).select("event_id")
    rows = (_undeleted(appointments).where((F.col("appt_kept_ind") == "Y") & F.col("person_id").isNotNull())
            .join(procs, "event_id", "left_semi"))
    return rows.groupBy("person_id").agg(
        F.min("appt_date").alias("first_procedure"), F.max("appt_date").alias("last_procedure"),
        F.count(F.lit(1)).alias("procedures"), F.countDistinct("event_id").alias("distinct_events"))


def _yes(c: str) -> F.Column:
    return F.coalesce(F.col(c) == "Y", F.lit(False))


def appointment_profile(person: DataFrame, appointments: DataFrame) -> DataFrame:
    """Per person: first booking, appointment span, practices, kept count and ever-flags."""
    agg = _undeleted(appointments).groupBy("person_id").agg(
        F.to_date(F.min("create_timestamp")).alias("first_booked"),
        F.min("appt_date").alias("first_appt"), F.max("appt_date").alias("last_appt"),
        F.countDistinct("practice_id").alias("practices"),
        F.count(F.when(_yes("appt_kept_ind"), 1)).alias("kept"),
        F.bool_or(_yes("cancel_ind")).alias("ever_cancelled"),
        F.bool_or(_yes("intrf_no_show_ind")).alias("ever_no_show"),
        F.bool_or(_yes("confirm_ind")).alias("ever_confirmed"))
    rows = person.select("person_id").join(agg, "person_id", "left")
    return rows.select("person_id", "first_booked", "first_appt", "last_appt",
                       F.coalesce("practices", F.lit(0)).cast("long").alias("practices"),
                       F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
                       *[F.coalesce(c, F.lit(False)).alias(c)
                         for c in ("ever_cancelled", "ever_no_show", "ever_confirmed")])


def preferred_location(appointments: DataFrame, locations: DataFrame) -> DataFrame:
    """The clinic with most kept visits per person, its visits, share and clinics visited."""
    rows = _undeleted(appointments).where((F.col("appt_kept_ind") == "Y") & F.col("person_id").isNotNull())
    names = locations.select("location_id", F.coalesce(F.col("alias"), F.trim("location_name")).alias("name"))
    rows = rows.select("person_id", "location_id").join(names, "location_id", "left")
    per_name = rows.groupBy("person_id", "name").agg(F.count(F.lit(1)).alias("visits"),
                                                     F.min("location_id").alias("__loc"))
    best = (per_name.groupBy("person_id")
            .agg(F.max(F.struct(F.col("visits"), (-F.col("__loc")).alias("__neg"), F.col("name"))).alias("__b"),
                 F.sum("visits").alias("__total")))
    locs = rows.groupBy("person_id").agg(F.countDistinct("location_id").alias("locations"))
    best = best.join(locs, "person_id", "inner")
    return best.select("person_id", F.col("__b.name").alias("preferred"), F.col("__b.visits").alias("visits"),
                       round_ratio(F.col("__b.visits"), F.col("__total"), 2).cast("double").alias("share"),
                       "locations")


def person_master(person: DataFrame, vitals: DataFrame, directory: DataFrame, profile: DataFrame,
                  preferred: DataFrame, procedures: DataFrame) -> DataFrame:
    """One profile row per person with qualifying vitals."""
    base = person.select("person_id", F.trim("first_name").alias("first_name"),
                         F.trim("last_name").alias("last_name"), "sex",
                         F.substring(F.trim("zip"), 1, 5).alias("zip5"))
    phones = (directory.where(F.col("slot").between(1, 4)).groupBy("person_id")
              .agg(F.count(F.lit(1)).alias("phone_count")))
    rows = (base.join(vitals.select("person_id", "age", "bp_stage", "bmi_band"), "person_id", "inner")
            .join(phones, "person_id", "left")
            .join(profile.drop("first_booked"), "person_id", "left")
            .join(preferred.select("person_id", "preferred", "visits"), "person_id", "left")
            .join(procedures.select("person_id", "procedures", "last_procedure"), "person_id", "left"))
    procs = F.coalesce("procedures", F.lit(0)).cast("long")
    return rows.select("person_id", "first_name", "last_name", "sex", "zip5", "age", "bp_stage", "bmi_band",
                       F.coalesce("phone_count", F.lit(0)).cast("long").alias("phone_count"),
                       "first_appt", "last_appt", "practices", "kept", "ever_cancelled", "ever_no_show",
                       "ever_confirmed", "preferred", "visits", procs.alias("procedures"), "last_procedure",
                       (procs > 0).alias("had_surgery"))


def build_person_master(person: DataFrame, vitals: DataFrame, appointments: DataFrame, event_types: DataFrame,
                        locations: DataFrame) -> DataFrame:
    """The person master straight from the clinic tables."""
    return person_master(person, latest_vitals(vitals, person), phone_directory(person),
                         appointment_profile(person, appointments), preferred_location(appointments, locations),
                         procedure_history(appointments, event_types))
