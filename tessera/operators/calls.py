"""Tracked calls as marketing touches, and callers that nobody answered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tessera.operators.attribution import attribution_linear, attribution_time_decay
from tessera.operators.common import group_sequence, null_safe_join
from tessera.operators.quality import answer_status
from tessera.operators.revenue import TOTAL, caller_number, money_since, unique_calls, zero


def channel_touches(calls: DataFrame, risk: DataFrame, appointments: DataFrame, ledger_lines: DataFrame,
                    transactions: DataFrame, charges: DataFrame) -> DataFrame:
    """The marketing touch feed of tracked calls: one row per person, source and day up to the booking.

    A caller is every person the number belongs to, unless too many share it.
    ``net_rev`` is what the person has paid since booking.
    """
    rung = calls.select(caller_number("customer_phone_number").alias("phone"), F.col("source").alias("source_type"),
                        F.to_date("created_at").alias("lead_date")).distinct()
    owners = risk.where(F.col("risk") != "risk_high").select("phone", "person_id")
    touches = rung.join(owners, "phone").select("person_id", "source_type", "lead_date").distinct()
    first = touches.groupBy("person_id").agg(F.min("lead_date").alias("first"))
    booked = (appointments.where(F.coalesce(F.col("delete_ind"), F.lit("N")) != "Y")
              .select("person_id", F.to_date("create_timestamp").alias("appt_date")).join(first, "person_id")
              .where("appt_date >= first").groupBy("person_id").agg(F.min("appt_date").alias("appt_date")))
    money = money_since(booked.select("person_id", F.col("appt_date").alias("since")), ledger_lines, transactions, charges)
    net = F.coalesce(F.col("received") - F.col("refunds"), zero()).cast(DecimalType(19, 4))
    worth = booked.join(money, "person_id", "left").select("person_id", "appt_date", net.alias("net_rev"))
    return touches.join(worth, "person_id").where("lead_date <= appt_date").select(
        "person_id", "source_type", "lead_date", "appt_date", "net_rev")


def channel_revenue(touches: DataFrame) -> DataFrame:
    """What each source earns: whole revenue of people with one touch, else linear and time-decay credit."""
    source = F.col("source_type").alias("source")
    reach = touches.groupBy(source).agg(F.count(F.lit(1)).alias("touches"), F.countDistinct("person_id").alias("people"))
    alone = touches.groupBy("person_id").agg(F.count(F.lit(1)).alias("n"), F.min("source_type").alias("source"), F.min("net_rev").alias("net"))
    earned = {"sole": alone.where("n = 1").groupBy("source").agg(F.sum("net").alias("sole"))}
    for name, credits in (("linear", attribution_linear(touches)), ("decay", attribution_time_decay(touches))):
        earned[name] = credits.groupBy(source).agg(F.sum("credit").alias(name))
    rows = reach
    for table in earned.values():
        rows = null_safe_join(rows, table, "source")
    kinds = {"sole": TOTAL, "linear": DecimalType(38, 2), "decay": DecimalType(38, 2)}
    return rows.select("source", "touches", "people", *[F.coalesce(c, zero()).cast(t).alias(c) for c, t in kinds.items()])


def missed_call_cases(calls: DataFrame, directory: DataFrame) -> DataFrame:
    """One case per caller and run of missed inbound calls without an answered call between them.

    Calls are put in order per caller over all tasks, as a shared number can have very
    many; counting the answered and missed calls before each row names its case.
    """
    rows = unique_calls(calls).select("id", "source", "created_at", caller_number("customer_phone_number").alias("caller"),
                                      (answer_status() == "answered").alias("answered"), (F.lower("direction") == "inbound").alias("inbound"))
    missed = ~F.col("answered") & F.col("inbound")
    rows = group_sequence(rows, "caller", ["created_at", "id"], "place", sums={"case": F.col("answered"), "missed_before": missed})
    steps = rows.groupBy("caller", "case", "missed_before").agg(
        F.min(F.when(missed, F.struct("created_at", "id", "source"))).alias("first"), F.count(F.when(missed, 1)).alias("missed"),
        F.min(F.when(F.col("answered"), F.col("created_at"))).alias("reached_at"), F.count(F.when(~F.col("answered") & ~F.col("inbound"), 1)).alias("tries"))
    # Attempts before the case's first missed call are not about it.
    cases = steps.groupBy("caller", "case").agg(
        F.min("first").alias("first"), F.sum("missed").alias("missed"), F.min("reached_at").alias("reached_at"),
        (F.sum("tries") - F.min_by("tries", "missed_before")).alias("tries")).where("missed > 0")
    patients = directory.select(F.col("phone").alias("caller")).distinct().withColumn("known", F.lit(True))
    waited = F.timestamp_diff("MINUTE", F.col("first.created_at"), F.col("reached_at"))
    return cases.join(patients, "caller", "left").select(
        F.col("first.id").alias("first_call_id"), "caller", F.col("first.source").alias("source"), F.col("first.created_at").alias("opened_at"),
        "missed", "tries", "reached_at", waited.alias("wait_minutes"), F.coalesce("known", F.lit(False)).alias("is_patient"))
