"""Paid-call revenue: callers, matching to patients, conversion, ledger netting,
shared-phone exclusions and the ROI table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tessera.functions.dates import as_date, month_start
from tessera.operators.common import first_per_group, group_sequence, null_safe_join

def zero() -> F.Column:
    """Decimal zero of the money type."""
    return F.lit(0).cast(DecimalType(19, 4))


def caller_number(col) -> F.Column:
    """Callers are matched on the last ten characters of the number."""
    return F.right(F.col(col), F.lit(10))


def unique_calls(calls: DataFrame) -> DataFrame:
    """Repeated pulls land the same call more than once; rows with one id are copies."""
    return calls.dropDuplicates(["id"])


def paid_callers(calls: DataFrame) -> DataFrame:
    """One row per caller of paid-search calls with the first call's source and campaign."""
    paid = (F.lower("medium") == "cpc") | F.lower("utm_medium").isin("cpc", "paid")
    rows = unique_calls(calls.where(paid)).withColumn("caller", caller_number("customer_phone_number"))
    first = F.min(F.struct("created_at", "id", "source", "utm_campaign", "company_name", "campaign"))
    agg = rows.groupBy("caller").agg(
        first.alias("__f"),
        F.sum(F.coalesce("duration", F.lit(0))).cast("long").alias("total_duration"),
        F.to_date(F.min("created_at")).alias("first_call_date"),
        F.to_date(F.max("created_at")).alias("last_call_date"),
        F.countDistinct("id").alias("calls"))
    return agg.select(
        "caller", F.col("__f.source").alias("first_source"), F.col("__f.utm_campaign").alias("first_utm_campaign"),
        F.concat(F.col("__f.company_name"), F.lit("___"), F.col("__f.campaign")).alias("first_campaign"),
        "total_duration", "first_call_date", "last_call_date", "calls")


def match_callers(callers: DataFrame, risk: DataFrame) -> DataFrame:
    """Match callers to patients on the number; each patient keeps the earliest-calling number."""
    rows = callers.select("caller", "first_call_date").join(
        risk.select(F.col("phone").alias("caller"), "person_id", "first_name", "last_name", "risk"),
        "caller", "inner")
    per_caller = rows.groupBy("caller").agg(F.countDistinct("person_id").alias("people_on_caller"))
    rows = rows.join(per_caller, "caller", "inner")
    best = first_per_group(rows, "person_id", [F.col("first_call_date"), F.col("caller")])
    return best.select("person_id", "caller", "first_call_date", "people_on_caller", "first_name", "last_name",
                       "risk")


def encounter_paid(ledger_lines: DataFrame) -> DataFrame:
    """Money paid per encounter: minus the sum of paid_amt of its lines."""
    return ledger_lines.groupBy(F.col("source_id").alias("enc_id")).agg(
        (-F.sum(F.coalesce("paid_amt", zero()))).cast(DecimalType(29, 4)).alias("visit_paid"))


def first_conversion(matches: DataFrame, first_visits: DataFrame, ledger_lines: DataFrame,
                     appointments: DataFrame) -> DataFrame:
    """Billable visits on or after a matched patient's first call: paid, first visit and booking."""
    visits = (first_visits.select("person_id", "enc_id", "dos").distinct()
              .join(encounter_paid(ledger_lines), "enc_id", "left")
              .withColumn("visit_paid", F.coalesce("visit_paid", zero())))
    rows = matches.select("person_id", "first_call_date").join(visits, "person_id", "inner").where(
        F.col("dos") >= F.col("first_call_date"))
    bookings = (appointments.where(F.coalesce(F.col("delete_ind"), F.lit("N")) != "Y")
                .where(F.col("enc_id").isNotNull())
                .select("enc_id", F.to_date("create_timestamp").alias("booking")).distinct())
    pairs = rows.join(bookings, "enc_id", "left").withColumn(
        "booking", F.coalesce("booking", "first_call_date"))
    paid = rows.groupBy("person_id").agg(F.sum("visit_paid").cast(DecimalType(29, 4)).alias("paid"),
                                         F.min("dos").alias("first_dos"),
                                         F.first("first_call_date").alias("first_call_date"))
    books = pairs.groupBy("person_id").agg(F.min("booking").alias("first_booked"),
                                           F.countDistinct("dos", "booking").alias("pairs"))
    return paid.join(books, "person_id", "inner").select(
        "person_id", "first_call_date", "paid", "first_dos", "first_booked", "pairs")


def unlinked_lines(ledger_lines: DataFrame, charges: DataFrame) -> DataFrame:
    """Ledger lines whose charge is not a linked (superseded) charge; unknown charges stay."""
    linked = charges.where(F.col("link_id").isNotNull()).select("charge_id")
    return ledger_lines.join(linked, "charge_id", "left_anti")


def _received_refunds(type_col="type"):
    received = (-F.sum(F.coalesce("paid_amt", zero()))).cast(DecimalType(29, 4))
    refunds = F.coalesce(-F.sum(F.when(F.col(type_col) == "R", F.coalesce("adj_amt", zero()))),
                         zero()).cast(DecimalType(29, 4))
    return received, refunds


def net_revenue(ledger_lines: DataFrame, transactions: DataFrame, charges: DataFrame,
                refund_sign: int = 1) -> DataFrame:
    """received, refunds and net per (transaction person, line encounter) from posted transactions."""
    tx = transactions.where(F.col("post_ind") == "Y").select("trans_id", F.col("person_id"), "type")
    rows = unlinked_lines(ledger_lines, charges).join(tx, "trans_id", "inner")
    received, refunds = _received_refunds()
    agg = rows.groupBy("person_id", F.col("source_id").alias("enc_id")).agg(
        received.alias("received"), refunds.alias("refunds"))
    net = (F.col("received") + F.lit(refund_sign) * F.col("refunds")).cast(DecimalType(30, 4))
    return agg.select("person_id", "enc_id", "received", "refunds", net.alias("net"))


def score_gap(days) -> F.Column:
    return (F.when(days == 0, F.lit(5)).when(days <= 60, F.lit(2)).when(days <= 365, F.lit(-2))
            .otherwise(F.lit(-6)))


def shared_phone_exclusions(conversions: DataFrame, matches: DataFrame, person: DataFrame) -> DataFrame:
    """Compare converted patients on a shared caller number with their neighbour by booking date.

    Same address and surname each score +2 (else -2); the booking gap scores
    +5 at 0 days, +2 up to 60, -2 up to 365 and -6 beyond.  A missing
    neighbour value is replaced by the row's own.  Negative totals are excluded.
    """
    people = person.select("person_id", F.lower(F.trim("address_line_1")).alias("address"),
                           F.lower(F.trim("last_name")).alias("surname"))
    rows = (conversions.select("person_id", "first_booked")
            .join(matches.select("person_id", "caller", "first_call_date"), "person_id", "inner")
            .join(people, "person_id", "left"))
    ranked = group_sequence(rows, "caller", [F.col("first_booked").desc(), F.col("person_id")], "booking_rank")
    ranked = ranked.withColumn("booking_rank", (F.col("booking_rank") + 1).cast("int"))
    kept = ranked.where(~(F.col("first_booked") < F.col("first_call_date")) | F.col("first_booked").isNull())
    nb = kept.select("caller", (F.col("booking_rank") - 1).alias("booking_rank"),
                     F.col("address").alias("nb_address"), F.col("surname").alias("nb_surname"),
                     F.col("first_booked").alias("nb_booked"))
    rows = kept.join(nb, ["caller", "booking_rank"], "left")

    def same(own, other):
        return F.when(F.col(own).eqNullSafe(F.coalesce(F.col(other), F.col(own))), F.lit(2)).otherwise(F.lit(-2))

    gap = F.abs(F.datediff(F.coalesce("nb_booked", "first_booked"), F.col("first_booked")))
    score = same("address", "nb_address") + same("surname", "nb_surname") + F.coalesce(score_gap(gap), F.lit(5))
    rows = rows.withColumn("score", score.cast("int"))
    return rows.select("person_id", "caller", "booking_rank", "score", (F.col("score") < 0).alias("excluded"))


def money_since(starts: DataFrame, ledger_lines: DataFrame, transactions: DataFrame, charges: DataFrame) -> DataFrame:
    """received and refunds per person (``person_id``, ``since``) from posted lines created on ``since`` or later."""
    tx = transactions.select("trans_id", "person_id", "type")
    lines = (unlinked_lines(ledger_lines, charges).where(F.col("post_ind") == "Y").drop("person_id")
             .join(tx, "trans_id", "inner").join(starts, "person_id", "inner")
             .where(F.to_date("create_timestamp") >= F.col("since")))
    received, refunds = _received_refunds()
    return lines.groupBy("person_id").agg(received.alias("received"), refunds.alias("refunds"))


def paid_call_roi(matches: DataFrame, exclusions: DataFrame, conversions: DataFrame, callers: DataFrame,
                  ledger_lines: DataFrame, transactions: DataFrame, charges: DataFrame) -> DataFrame:
    """Matched paid callers minus exclusions, with booking lag and revenue since the first visit."""
    excluded = exclusions.where(F.col("excluded")).select("person_id")
    rows = (matches.select("person_id", "caller", "first_call_date").join(excluded, "person_id", "left_anti")
            .join(conversions.select("person_id", "first_booked", "first_dos", "paid"), "person_id", "left"))
    starts = rows.where(F.col("first_dos").isNotNull()).select("person_id", F.col("first_dos").alias("since"))
    rows = rows.join(money_since(starts, ledger_lines, transactions, charges), "person_id", "left")
    converted = F.col("first_dos").isNotNull()

    def rev(c):
        return F.when(converted, F.coalesce(F.col(c), zero())).cast(DecimalType(29, 4))

    rows = rows.withColumn("received", rev("received")).withColumn("refunds", rev("refunds"))
    rows = rows.join(callers.select("caller", "first_source", "first_utm_campaign", "first_campaign"),
                     "caller", "left")
    return rows.select(
        "person_id", "caller", "first_call_date", "first_booked",
        F.datediff("first_booked", "first_call_date").cast("int").alias("lag_days"),
        "first_dos", "paid", "received", "refunds",
        (F.col("received") - F.col("refunds")).cast(DecimalType(30, 4)).alias("net"),
        "first_source", "first_utm_campaign", "first_campaign")


TOTAL = DecimalType(38, 4)


def campaign_roi(callers: DataFrame, roi: DataFrame) -> DataFrame:
    """Callers, patients, conversions and money per paid source and campaign.

    A missing campaign is a group of its own, and campaigns without patients stay.
    """
    keys = ["first_source", "first_campaign"]
    reach = callers.groupBy(*keys).agg(F.count(F.lit(1)).alias("callers"), F.sum("calls").alias("calls"))
    won = F.col("first_dos").isNotNull()
    money = ["received", "refunds", "net"]
    brought = roi.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("patients"), F.count(F.when(won, 1)).alias("converted"),
        F.avg(F.when(won, F.col("lag_days"))).alias("mean_lag_days"), *[F.sum(c).alias(c) for c in money])
    rows = null_safe_join(reach, brought, keys)
    patients, converted = (F.coalesce(c, F.lit(0)) for c in ("patients", "converted"))
    return rows.select(
        *keys, "callers", "calls", patients.alias("patients"), converted.alias("converted"),
        F.when(patients > 0, converted / patients).alias("conversion"), "mean_lag_days",
        *[F.coalesce(c, zero()).cast(TOTAL).alias(c) for c in money])


def top_payers(net: DataFrame, n: int) -> DataFrame:
    """The ``n`` people who paid the most over all encounters, numbered from 1; ties go to the smaller id."""
    order = [F.col("received").desc(), F.col("person_id")]
    sums = [F.sum(c).cast(TOTAL).alias(c) for c in ("received", "refunds", "net")]
    top = net.where("person_id is not null").groupBy("person_id").agg(*sums).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "*")


def cohort_revenue(report: DataFrame, ledger_lines: DataFrame, transactions: DataFrame, charges: DataFrame,
                   as_of) -> DataFrame:
    """Net revenue of each month's new patients by months since their first visit, per brand.

    ``report`` holds first visits per person and practice; the earliest one counts.
    Money is dated by its ledger line and counts from the first visit to ``as_of``.
    Months without revenue are included.
    """
    last = F.lit(as_date(as_of))
    first = first_per_group(report.where(F.col("dos") <= last).select("person_id", "practice_id", "dos", "brand"),
                            "person_id", [F.col("dos"), F.col("practice_id")])
    first = first.select("person_id", "dos", "brand", month_start("dos").alias("cohort"))

    def months_since(day):
        return ((F.year(day) - F.year("cohort")) * 12 + F.month(day) - F.month("cohort")).cast("int")

    tx = transactions.where(F.col("post_ind") == "Y").select("trans_id", "person_id", "type")
    refund = F.when(F.col("type") == "R", F.coalesce("adj_amt", zero())).otherwise(zero())
    lines = unlinked_lines(ledger_lines, charges).join(tx, "trans_id").select(
        "person_id", F.to_date("create_timestamp").alias("day"), (-F.coalesce("paid_amt", zero()) - refund).alias("net"))
    keys = ["cohort", "brand", "month_no"]
    earned = (lines.join(first, "person_id").where(F.col("day").between(F.col("dos"), last))
              .withColumn("month_no", months_since("day")).groupBy(*keys).agg(F.sum("net").alias("net")))
    months = first.groupBy("cohort", "brand").agg(F.count(F.lit(1)).alias("patients")).withColumn(
        "month_no", F.explode(F.sequence(F.lit(0), months_since(last))))
    rows = null_safe_join(months, earned, keys).withColumn("net", F.coalesce("net", zero()).cast(TOTAL))
    so_far = Window.partitionBy("cohort", "brand").orderBy("month_no").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(*keys, "patients", "net", F.sum("net").over(so_far).cast(TOTAL).alias("net_to_date"))


def reconcile_ledger(ledger_lines: DataFrame, transactions: DataFrame, charges: DataFrame, appointments: DataFrame,
                     outcomes: DataFrame) -> DataFrame:
    """Why each month's ledger lines reach the agent revenue reports or not: one reason per line, first fit.

    ``outcomes`` holds the resolved appointments that those reports are made of.
    """
    tx = transactions.select("trans_id", "type", F.coalesce(F.col("post_ind") == "Y", F.lit(False)).alias("posted"))
    linked = charges.where(F.col("link_id").isNotNull()).select("charge_id").distinct().withColumn("linked", F.lit(True))
    # Encounters are marked once each, so a line stays one line however many appointments it has.
    booked = appointments.select(F.col("enc_id").alias("source_id"), F.lit(0).alias("resolved")).union(
        outcomes.select("enc_id", F.lit(1))).where("source_id is not null").groupBy("source_id").agg(F.max("resolved").alias("resolved"))
    rows = ledger_lines.select("trans_id", "charge_id", "source_id", "create_timestamp", "paid_amt", "adj_amt")
    rows = rows.join(tx, "trans_id", "left").join(linked, "charge_id", "left").join(booked, "source_id", "left")
    reason = (F.when(F.col("posted").isNull(), "unknown_transaction").when(~F.col("posted"), "not_posted")
              .when(F.col("linked"), "linked_charge").when(F.col("resolved").isNull(), "no_appointment")
              .when(F.col("resolved") == 0, "not_resolved").otherwise("counted"))
    refund = F.when(F.col("type") == "R", F.coalesce("adj_amt", zero())).otherwise(zero())
    return rows.groupBy(F.trunc("create_timestamp", "month").alias("month"), reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("lines"), (-F.sum(F.coalesce("paid_amt", zero()))).cast(TOTAL).alias("received"),
        (-F.sum(refund)).cast(TOTAL).alias("refunds"))


def reconciliation_gaps(reconciled: DataFrame, net: DataFrame, brands: DataFrame, n_outcomes: int) -> DataFrame:
    """Totals of the ledger and of the reports side by side, and whether they differ beyond rounding."""
    money = F.col("received") + F.col("refunds")
    ledger = reconciled.groupBy().agg(
        F.sum(F.when(F.col("reason").isin("no_appointment", "not_resolved", "counted"), money)).alias("net_revenue"),
        F.sum(F.when(F.col("reason") == "counted", money)).alias("brand_revenue"))
    ledger = ledger.select(F.explode(F.create_map(*[x for name in ledger.columns for x in (F.lit(name), F.col(name))])).alias("report", "ledger"))
    reports = net.groupBy().agg(F.sum("net").cast(TOTAL).alias("total")).select(F.lit("net_revenue").alias("report"), "total", F.lit(0.0).alias("rounding")).union(
        brands.groupBy().agg(F.sum("net").cast(TOTAL)).select(F.lit("brand_revenue"), "*", F.lit(0.01 * n_outcomes)))
    both = ledger.join(reports, "report").na.fill(0)
    return both.withColumn("differs", F.abs(F.coalesce("ledger", zero()) - F.coalesce("total", zero())) > F.col("rounding"))
