"""Web page value: credit web-tracked calls with same-day bookings, value the
calls by the revenue that followed, and share each call's value over the pages
viewed before it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tessera.operators.common import attach_aggs, first_per_group, group_sequence
from tessera.operators.revenue import zero, caller_number, unique_calls, unlinked_lines

END_WEIGHT = 0.4  # weight of the first and the last page of a session


def call_credit(calls: DataFrame, pageviews: DataFrame, directory: DataFrame,
                appointments: DataFrame) -> DataFrame:
    """Pair calls that have page views with same-day bookings of the matched patient.

    ``first_appt`` is the person's earliest booking on or after any of their
    calls, which is the earliest booking on or after their first call. Calls are
    reduced to one row per number and day before they meet people, and people meet
    them through their bookings of that day. So a number shared by many people and
    calls costs their sum, not their product.
    """
    viewed = pageviews.select(F.col("call_id").alias("id")).distinct()
    c = (unique_calls(calls).join(viewed, "id", "left_semi")
         .select(F.col("id").alias("call_id"), caller_number("customer_phone_number").alias("caller"),
                 F.to_date("created_at").alias("call_date")))
    days = c.groupBy("caller", "call_date").agg(F.min("call_id").alias("call_id"))
    people = directory.select(F.col("phone").alias("caller"), "person_id").distinct()
    books = (appointments.where((F.coalesce(F.col("delete_ind"), F.lit("N")) != "Y") & F.col("enc_id").isNotNull())
             .select("person_id", "enc_id", F.to_date("create_timestamp").alias("booked_date")))
    first_day = days.groupBy("caller").agg(F.min("call_date").alias("__day"))
    first_call = people.join(first_day, "caller").groupBy("person_id").agg(F.min("__day").alias("__first_call"))
    first_appt = (books.join(first_call, "person_id", "inner")
                  .where(F.col("booked_date") >= F.col("__first_call"))
                  .groupBy("person_id").agg(F.min("booked_date").alias("first_appt")))
    same_day = (people.join(books.distinct(), "person_id").withColumnRenamed("booked_date", "call_date")
                .join(days, ["caller", "call_date"]))
    picked = first_per_group(same_day.select("caller", "person_id", "enc_id", "call_id", "call_date"),
                             ["caller", "person_id", "enc_id"], [F.col("call_id")])
    rows = picked.join(first_appt, "person_id", "inner")
    credit = F.when(F.col("call_date") == F.col("first_appt"), F.lit("full_credit")).otherwise(F.lit("rel_credit"))
    return rows.select("call_id", "caller", "person_id", "enc_id", "call_date", "first_appt",
                       credit.alias("credit"))


def _line_net():
    is_refund = F.coalesce(F.col("type"), F.lit("")) == "R"
    return (-F.sum(F.when(~is_refund, F.coalesce("paid_amt", zero())).otherwise(zero()))
            - F.sum(F.when(is_refund, F.coalesce("adj_amt", zero())).otherwise(zero()))).cast(DecimalType(30, 4))


def call_value(credits: DataFrame, ledger_lines: DataFrame, transactions: DataFrame,
               charges: DataFrame) -> DataFrame:
    """Value per (call, credit).

    Full credit: the larger net since ``first_appt`` of the call's people, less
    the larger relative-credit net of those people.  Relative credit: the sum
    of the distinct encounters' nets on the call.  Zero values are dropped.
    """
    lines = unlinked_lines(ledger_lines, charges).select("trans_id", "paid_amt", "adj_amt")
    tx = transactions.select("trans_id", "person_id", F.col("source_id").alias("tx_enc"), "type", "tran_date",
                             "post_ind")
    money = lines.join(tx, "trans_id", "inner")

    full = credits.where(F.col("credit") == "full_credit")
    rel = credits.where(F.col("credit") == "rel_credit")

    full_people = full.select("person_id", "first_appt").distinct()
    full_net = (money.where(F.col("post_ind") == "Y").join(full_people, "person_id", "inner")
                .where(F.col("tran_date") >= F.col("first_appt"))
                .groupBy("person_id").agg(_line_net().alias("full_net")))

    rel_encs = rel.select("enc_id").distinct()
    enc_net = (money.join(rel_encs.withColumnRenamed("enc_id", "tx_enc"), "tx_enc", "inner")
               .groupBy(F.col("tx_enc").alias("enc_id")).agg(_line_net().alias("enc_net")))
    rel_rows = rel.select("call_id", "person_id", "enc_id").join(enc_net, "enc_id", "left").withColumn(
        "enc_net", F.coalesce("enc_net", zero().cast(DecimalType(30, 4))))
    person_rel = (rel_rows.select("person_id", "enc_id", "enc_net").distinct()
                  .groupBy("person_id").agg(F.sum("enc_net").alias("rel_net")))

    full_calls = (full.select("call_id", "person_id").distinct()
                  .join(full_net, "person_id", "left").join(person_rel, "person_id", "left")
                  .groupBy("call_id").agg(F.max(F.coalesce("full_net", zero())).alias("__full"),
                                          F.max("rel_net").alias("__rel")))
    full_value = full_calls.select(
        "call_id", F.lit("full_credit").alias("credit"),
        (F.col("__full") - F.coalesce("__rel", zero())).cast(DecimalType(30, 4)).alias("value"))
    rel_value = (rel_rows.select("call_id", "enc_id", "enc_net").distinct()
                 .groupBy("call_id").agg(F.sum("enc_net").cast(DecimalType(30, 4)).alias("value"))
                 .select("call_id", F.lit("rel_credit").alias("credit"), "value"))
    return full_value.unionByName(rel_value).where(F.col("value") != 0)


def page_value(pageviews: DataFrame, values: DataFrame, normalize: bool = False) -> DataFrame:
    """Share each call's value over its page views: ends weigh 0.4, the others 1/(n-2)."""
    call_total = values.groupBy("call_id").agg(F.sum("value").alias("__value"))
    views = pageviews.select("call_id", "page_url", "created_at").distinct().join(call_total, "call_id", "inner")
    views = group_sequence(views, "call_id", [F.col("created_at"), F.col("page_url").asc_nulls_first()], "view_no")
    views = views.withColumn("view_no", (F.col("view_no") + 1).cast("int"))
    views = attach_aggs(views, "call_id", F.count(F.lit(1)).alias("__n"))
    middle = F.round(F.lit(1).cast(DecimalType(10, 0)) / (F.col("__n") - 2).cast(DecimalType(10, 0)), 3)
    weight = (F.when((F.col("view_no") == 1) | (F.col("view_no") == F.col("__n")),
                     F.lit(END_WEIGHT).cast(DecimalType(10, 3)))
              .otherwise(middle)).cast(DecimalType(10, 3))
    views = views.withColumn("weight", weight)
    if normalize:
        views = attach_aggs(views, "call_id", F.sum("weight").alias("__wsum"))
        views = views.withColumn("weight", (F.col("weight") / F.col("__wsum")).cast(DecimalType(10, 3)))
    page = F.substring_index(F.col("page_url"), "?", 1)
    value = (F.col("weight") * F.col("__value")).cast(DecimalType(38, 6))
    return views.select("call_id", "view_no", page.alias("page"), "created_at", "weight", value.alias("value"))


def page_totals(per_view: DataFrame) -> DataFrame:
    """Views, distinct calls and value per page."""
    return per_view.groupBy("page").agg(F.count(F.lit(1)).alias("views"),
                                        F.countDistinct("call_id").alias("calls"),
                                        F.sum("value").cast(DecimalType(38, 6)).alias("value"))
