"""Call-centre productivity: roster, appointment outcomes, revenue allocation,
daily presence, monthly activity, tenure and the reports built on them.

Grain of each step:
* roster: one row per agent (user)
* appointment_status / daily_outcome_dedupe / allocate_encounter_revenue: one row per appointment
* agent_daily_presence: agent and booking day; agent_monthly_activity: agent and month
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tessera.functions.dates import as_date, month_revenue_days, month_start
from tessera.functions.rounding import round_ratio
from tessera.operators.common import attach_aggs, null_safe_join

HOURS_PER_DAY = 6.62  # paid hours that count as one full day of presence
FULL_DAY_HOURS = 7  # a span of this many hours or more is a full day


def not_yes(col) -> F.Column:
    return F.coalesce(F.col(col), F.lit("N")) != "Y"


def brand_of(location_name) -> F.Column:
    """The brand is the text of a clinic name before the first ' - '."""
    return F.trim(F.substring_index(location_name, " - ", 1))


def agent_roster(users: DataFrame, pattern: str = "call center%", include=(), exclude=()) -> DataFrame:
    """Users in a matching security group (or listed in ``include``), minus ``exclude``.

    Surname markers CTH- and TEMP- give the employee type and are removed.
    """
    pat = pattern.lower()
    in_group = F.exists(F.coalesce(F.col("groups"), F.array().cast("array<string>")),
                        lambda g: F.lower(g).like(pat))
    match = in_group
    if include:
        match = match | F.col("user_id").isin(list(include))
    if exclude:
        match = match & ~F.col("user_id").isin(list(exclude))
    tl = F.trim(F.col("last_name"))
    etype = (F.when(F.upper(tl).startswith("CTH-"), F.lit("CTH"))
             .when(F.upper(tl).startswith("TEMP-"), F.lit("TEMP"))
             .otherwise(F.lit("FTE")))
    cleaned = F.regexp_replace(tl, r"(?i)^(CTH-|TEMP-)\s*", "")
    return users.where(match).select(
        F.col("user_id").alias("agent_id"), "first_name", cleaned.alias("last_name"),
        etype.alias("employee_type"), "delete_ind", "create_timestamp")


def appointment_status(appointments: DataFrame, roster: DataFrame, locations: DataFrame,
                       as_of="2024-01-15") -> DataFrame:
    """Undeleted, agent-booked appointments labelled expected, kept or unkept as of a date."""
    as_of = as_of_lit(as_of)
    agents = roster.select(F.col("agent_id").alias("created_by")).distinct()
    appts = (appointments.where(not_yes("delete_ind") & F.col("person_id").isNotNull())
             .join(agents, "created_by", "left_semi"))
    locs = locations.select("location_id", brand_of(F.col("location_name")).alias("brand"))
    status = (F.when(F.col("appt_date") >= as_of, F.lit("expected"))
              .when(F.col("appt_kept_ind") == "Y", F.lit("kept"))
              .when(F.col("appt_kept_ind") == "N", F.lit("unkept")))
    return appts.join(locs, "location_id", "left").select(
        "appt_id", "person_id", "enc_id", F.col("created_by").alias("agent_id"),
        F.col("create_timestamp").alias("booked_at"), "appt_date", "location_id", "event_id",
        "brand", status.alias("status"))


def as_of_lit(as_of) -> F.Column:
    return F.lit(as_date(as_of))


def daily_outcome_dedupe(status: DataFrame, key: tuple[str, ...] = ("appt_id",)) -> DataFrame:
    """Per patient and past day keep every kept appointment, or else the earliest-booked unkept one.

    Expected appointments all stay; rows without a status are dropped.  ``key`` tells
    appointments apart and settles ties.
    """
    rows = status.where(F.col("status").isNotNull())
    past = rows.where(F.col("status") != "expected")
    unkept_first = F.min(F.when(F.col("status") == "unkept", F.struct("booked_at", *key)))
    past = attach_aggs(past, ["person_id", "appt_date"],
                       F.max((F.col("status") == "kept").cast("int")).alias("__has_kept"),
                       unkept_first.alias("__first_unkept"))
    keep = (((F.col("__has_kept") == 1) & (F.col("status") == "kept"))
            | ((F.col("__has_kept") == 0) & (F.struct(*key) == F.struct(*[F.col(f"__first_unkept.{k}") for k in key]))))
    past = past.where(keep).select(*status.columns)
    return past.unionByName(rows.where(F.col("status") == "expected"))


def outcomes_across_systems(*statuses: DataFrame) -> DataFrame:
    """Resolve each patient's day over the appointments of several scheduling systems.

    Each argument holds one system's ``appointment_status`` rows, labelled with its own
    agents; ``source`` numbers them from 1.  A visit kept in one system settles the day
    for all, and ids may repeat between systems.
    """
    numbered = [s.select(F.lit(k).alias("source"), "*") for k, s in enumerate(statuses, start=1)]
    return daily_outcome_dedupe(reduce(DataFrame.unionByName, numbered), ("source", "appt_id"))


def encounter_money(ledger_lines: DataFrame, transactions: DataFrame, charges: DataFrame,
                    posted_on: str = "transaction") -> DataFrame:
    """received and refunds per encounter (line source_id) from posted, unlinked ledger lines."""
    lines = _unlinked_lines(ledger_lines, charges)
    tx = transactions.select("trans_id", "type", F.col("post_ind").alias("__tpost"))
    joined = lines.join(tx, "trans_id", "inner")
    post_col = "__tpost" if posted_on == "transaction" else "post_ind"
    joined = joined.where(F.col(post_col) == "Y")
    return joined.groupBy(F.col("source_id").alias("enc_id")).agg(*money_aggs())


def _unlinked_lines(ledger_lines: DataFrame, charges: DataFrame) -> DataFrame:
    linked = charges.where(F.col("link_id").isNotNull()).select("charge_id")
    return ledger_lines.join(linked, "charge_id", "left_anti")


def money_aggs():
    paid = F.coalesce(F.col("paid_amt"), F.lit(0).cast(DecimalType(19, 4)))
    adj = F.coalesce(F.col("adj_amt"), F.lit(0).cast(DecimalType(19, 4)))
    received = (-F.sum(paid)).cast(DecimalType(29, 4)).alias("received")
    refunds = F.coalesce(-F.sum(F.when(F.col("type") == "R", adj)),
                         F.lit(0)).cast(DecimalType(29, 4)).alias("refunds")
    return [received, refunds]


def allocate_encounter_revenue(outcomes: DataFrame, money: DataFrame, locations: DataFrame) -> DataFrame:
    """Split each encounter's received and refunds equally over its resolved appointments."""
    # Appointments without an encounter get no money; a key of their own spreads them over all tasks.
    own = F.coalesce(F.col("enc_id").cast("string"), F.concat(F.lit("none "), F.col("appt_id").cast("string")))
    rows = attach_aggs(outcomes.withColumn("__e", own), "__e", F.count(F.lit(1)).alias("__k"))
    rows = rows.join(money.where("enc_id is not null").withColumn("__e", F.col("enc_id").cast("string")).drop("enc_id"), "__e", "left")
    zero = F.lit(0).cast(DecimalType(29, 2))

    def share(col):
        s = F.round(F.col(col) / F.col("__k"), 2).cast(DecimalType(29, 2))
        return F.when(F.col("enc_id").isNull() | F.col(col).isNull(), zero).otherwise(s)

    locs = locations.select("location_id", F.trim("location_name").alias("clinic"), "same_store")
    rows = rows.join(locs, "location_id", "left")
    rows = rows.withColumn("received_share", share("received")).withColumn("refunds_share", share("refunds"))
    return rows.select(
        "appt_id", "enc_id", "agent_id", "booked_at", "appt_date", "brand", "status", "clinic", "same_store",
        "received_share", "refunds_share",
        (F.col("received_share") + F.col("refunds_share")).cast(DecimalType(30, 2)).alias("net_share"))


def agent_daily_presence(outcomes: DataFrame) -> DataFrame:
    """Per agent and booking day: span of booking times, bookings, hours and presence."""
    daily = outcomes.groupBy("agent_id", F.to_date("booked_at").alias("day")).agg(
        F.min("booked_at").alias("first_at"), F.max("booked_at").alias("last_at"),
        F.count(F.lit(1)).alias("bookings"))
    hours = (F.datediff(F.to_date("last_at"), F.to_date("first_at")) * 24
             + F.hour("last_at") - F.hour("first_at")).cast("int")
    daily = daily.withColumn("hours", hours)
    ratio = F.round(F.col("hours").cast(DecimalType(10, 0)) / F.lit(HOURS_PER_DAY).cast(DecimalType(4, 2)), 3)
    presence = F.when(F.col("hours") >= FULL_DAY_HOURS, F.lit(1)).otherwise(ratio).cast(DecimalType(6, 3))
    return daily.select("agent_id", "day", "first_at", "last_at", "bookings", "hours",
                        presence.alias("presence"))


def agent_monthly_activity(daily: DataFrame) -> DataFrame:
    """Monthly bookings, hours and presence per agent, share of the month and activity class."""
    monthly = daily.groupBy("agent_id", month_start("day").alias("month")).agg(
        F.sum("bookings").cast("long").alias("bookings"), F.sum("hours").cast("long").alias("hours"),
        F.sum("presence").cast(DecimalType(16, 3)).alias("presence"))
    monthly = attach_aggs(monthly, "month", F.sum("bookings").alias("__total"))
    monthly = monthly.withColumn(
        "share", (round_ratio(F.col("bookings"), F.col("__total"), 3) * 100).cast(DecimalType(10, 3)))
    monthly = attach_aggs(monthly, "month",
                          F.round(F.avg("share"), 3).cast(DecimalType(10, 3)).alias("mean_share"),
                          F.round(F.stddev_samp("share"), 3).cast(DecimalType(10, 3)).alias("sd_share"))
    z = F.when(F.col("sd_share") != 0,
               F.round((F.col("share") - F.col("mean_share")) / F.col("sd_share"), 3)).cast(DecimalType(10, 3))
    monthly = monthly.withColumn("z", z)
    activity = (F.when(F.col("z") < -1, F.lit("1_low_activity"))
                .when(F.col("z") > 1, F.lit("3_high_activity"))
                .otherwise(F.lit("2_normal_activity")))
    return monthly.select("agent_id", "month", "bookings", "hours", "presence", "share", "mean_share",
                          "sd_share", "z", activity.alias("activity"))


def tenure_class(days) -> F.Column:
    return (F.when(days > 365, F.lit("3_seasoned")).when(days >= 180, F.lit("2_regular"))
            .otherwise(F.lit("1_newbie")))


def agent_first_booking(allocated: DataFrame) -> DataFrame:
    return allocated.groupBy("agent_id").agg(F.min(F.to_date("booked_at")).alias("first_booking"))


def agent_tenure(allocated: DataFrame, monthly: DataFrame) -> DataFrame:
    """Days and calendar years from each agent's first booking to the start of each active month."""
    rows = monthly.select("agent_id", "month").join(agent_first_booking(allocated), "agent_id", "left")
    days = F.datediff("month", "first_booking").cast("int")
    years = (F.year("month") - F.year("first_booking")).cast("int")
    return rows.select("agent_id", "month", "first_booking", days.alias("days"), years.alias("years"),
                       tenure_class(days).alias("tenure"))


def agent_directory(roster: DataFrame, tenure: DataFrame, allocated: DataFrame) -> DataFrame:
    """One row per rostered agent: name, latest tenure class, booking span and count."""
    latest = (tenure.groupBy("agent_id").agg(F.max(F.struct("month", "tenure")).alias("__t"))
              .select("agent_id", F.col("__t.tenure").alias("tenure")))
    books = allocated.groupBy("agent_id").agg(
        F.min(F.to_date("booked_at")).alias("first_booking"),
        F.max(F.to_date("booked_at")).alias("latest_booking"),
        F.count(F.lit(1)).alias("bookings"))
    full = F.trim(F.lower(F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))))
    return (roster.join(latest, "agent_id", "left").join(books, "agent_id", "left")
            .select("agent_id", full.alias("full_name"), "employee_type", "tenure", "first_booking",
                    "latest_booking", F.coalesce("bookings", F.lit(0)).cast("long").alias("bookings")))


def agent_month_presence(monthly: DataFrame, holidays=None, since="2019-01-01") -> DataFrame:
    """hours / (revenue days of the month x 6.62), to 3 places."""
    rows = monthly.where(F.col("month") >= as_of_lit(since)).select("agent_id", "month", "hours")
    rev = month_revenue_days(rows, "month", holidays).select("month", "revenue_days")
    rows = rows.join(rev, "month", "left")
    den = F.col("revenue_days").cast(DecimalType(10, 0)) * F.lit(HOURS_PER_DAY).cast(DecimalType(4, 2))
    rate = F.when(den != 0, F.round(F.col("hours").cast(DecimalType(20, 0)) / den, 3)).cast(DecimalType(10, 3))
    return rows.select("agent_id", "month", "hours", "revenue_days", rate.alias("rate"))


def agent_brands(allocated: DataFrame) -> DataFrame:
    return allocated.select(month_start("booked_at").alias("month"), "agent_id", "brand").distinct()


def brand_revenue(allocated: DataFrame) -> DataFrame:
    return allocated.groupBy(month_start("booked_at").alias("month"), "brand", "clinic", "same_store",
                             "status").agg(F.sum("net_share").cast(DecimalType(38, 2)).alias("net"),
                                           F.count(F.lit(1)).alias("appointments"))


def event_volume(outcomes: DataFrame, locations: DataFrame, event_types: DataFrame,
                 since="2019-01-01") -> DataFrame:
    """Kept and expected appointments by appointment month, brand, store flag, clinic and event."""
    rows = outcomes.where(F.col("status").isin("kept", "expected") & (F.col("appt_date") >= as_of_lit(since)))
    counted = rows.groupBy(month_start("appt_date").alias("month"), "brand", "location_id", "status", "event_id").agg(
        F.count(F.lit(1)).alias("__n"))
    # Only counts meet the small tables. Clinics and events that share a name are then added up.
    named = (counted.join(locations.select("location_id", F.trim("location_name").alias("clinic"), "same_store"), "location_id", "left")
             .join(event_types.select("event_id", "event"), "event_id", "left"))
    return named.groupBy("month", "brand", "same_store", "clinic", "status", "event").agg(F.sum("__n").alias("appointments"))


def payer_mix(outcomes: DataFrame, encounter_payers: DataFrame, payers: DataFrame) -> DataFrame:
    """Resolved appointments that have an encounter, counted by date, brand and primary payer.

    ``encounter_payers`` gives each encounter's primary payer (enc_id, payer_id);
    ``payers`` names them (payer_id, payer_name).  Uninsured encounters, with no
    payer row or a payer id that names nothing, count under a NULL payer.
    Counts are taken per payer id before the names are attached, so only the
    small aggregate meets the payer dimension.
    """
    primary = encounter_payers.groupBy("enc_id").agg(F.min("payer_id").alias("payer_id"))
    rows = outcomes.where(F.col("enc_id").isNotNull()).select("enc_id", "appt_date", "brand")
    counted = (rows.join(primary, "enc_id", "left")
               .groupBy("appt_date", "brand", "payer_id").agg(F.count(F.lit(1)).alias("__n")))
    names = payers.groupBy("payer_id").agg(F.min("payer_name").alias("payer_name"))
    out = counted.join(names, "payer_id", "left")
    return (out.groupBy("appt_date", "brand", "payer_name")
            .agg(F.sum("__n").alias("appointments"))
            .select("appt_date", "brand", "payer_name", "appointments"))


def provider_change_log(providers: DataFrame, team: DataFrame) -> DataFrame:
    """A create and a modify event for each provider record touched by a current team member, newest first.

    ``providers`` holds (provider_id, created_by, create_timestamp, modified_by,
    modify_timestamp, delete_ind, degree); ``team`` the roster (agent_id,
    first_name, delete_ind).  Only undeleted team members count.  Events that
    look alike (same time, agent, flag, degree and type) are merged, as a
    distinct union does.  The team is a small dimension; the events are
    range-sorted by time, so the ordering is spread over many tasks.
    """
    members = team.where(not_yes("delete_ind")).select(
        F.col("agent_id").alias("__by"), F.col("first_name").alias("agent_first_name")).distinct()

    def events(by: str, at: str, kind: str) -> DataFrame:
        return (providers.where(F.col(by).isNotNull())
                .select(F.col(by).alias("__by"), F.col(at).alias("event_time"), "delete_ind", "degree")
                .join(members, "__by", "inner")
                .select("event_time", "agent_first_name", "delete_ind", "degree", F.lit(kind).alias("event_type")))

    both = events("created_by", "create_timestamp", "create").unionByName(
        events("modified_by", "modify_timestamp", "modify")).distinct()
    return both.orderBy(F.col("event_time").desc_nulls_last(), "agent_first_name", "event_type", "degree",
                        "delete_ind")


def active_agent_count(appointments: DataFrame, roster: DataFrame, threshold: int = 10) -> DataFrame:
    """Agents with more than ``threshold`` bookings in each month of booking."""
    agents = roster.select(F.col("agent_id").alias("created_by")).distinct()
    appts = appointments.where(not_yes("delete_ind")).join(agents, "created_by", "left_semi")
    per_agent = appts.groupBy(month_start("create_timestamp").alias("month"), "created_by").agg(
        F.count(F.lit(1)).alias("n"))
    return per_agent.groupBy("month").agg(
        F.count(F.when(F.col("n") > threshold, 1)).alias("active_agents"))


def agent_month_table(monthly: DataFrame, tenure: DataFrame, roster: DataFrame,
                      allocated: DataFrame) -> DataFrame:
    """Agent-month productivity table: activity, tenure, employee type and net revenue booked."""
    net = allocated.groupBy("agent_id", month_start("booked_at").alias("month")).agg(
        F.sum("net_share").cast(DecimalType(38, 2)).alias("net"))
    rows = (monthly.join(tenure.select("agent_id", "month", "days", "tenure"), ["agent_id", "month"], "left")
            .join(roster.select("agent_id", "employee_type"), "agent_id", "left")
            .join(net, ["agent_id", "month"], "left"))
    return rows.select("agent_id", "month", "employee_type", "bookings", "hours", "presence", "share", "z",
                       "activity", "days", "tenure", "net")
