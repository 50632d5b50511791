"""Households: people with one surname who share an address or a phone, over any chain of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.contact import address_rule
from tessera.operators.common import attach_aggs
from tessera.operators.components import connected_components
from tessera.operators.quality import zip5


def household_index(person: DataFrame, risk: DataFrame) -> DataFrame:
    """One row per person with the household's smallest id, its size and who gets its letter.

    ``risk`` holds the shared-phone risk of each person's numbers; numbers of high
    risk (front desks, facilities) link nobody. Within a surname, everyone at an
    address or phone is linked to the smallest id there, so a shared number costs
    one link per person. Blank surnames, blank ZIPs and invalid addresses link nobody.
    """
    people = person.select("person_id", F.lower(F.trim("last_name")).alias("surname"),
                           F.lower(F.trim("address_line_1")).alias("address"), zip5("zip").alias("zip5"),
                           address_rule("address_line_1").isNull().alias("valid"))
    named = people.where(F.col("surname") != "")
    homes = named.where(F.col("valid") & (F.col("zip5") != "")).select(
        "person_id", "surname", "address", F.col("zip5").alias("place"))
    phones = risk.where(F.col("risk") != "risk_high").select("person_id", "phone").join(
        named.select("person_id", "surname"), "person_id")
    shared = homes.unionByName(phones.select("person_id", "surname", F.lit(None).cast("string").alias("address"),
                                             F.col("phone").alias("place")))
    shared = shared.withColumn("address", F.coalesce("address", F.lit("")))  # a valid address is never blank
    links = attach_aggs(shared, ["surname", "address", "place"], F.min("person_id").alias("hub"))
    found = connected_components(links.select("person_id", "hub"), "person_id", "hub")
    rows = people.join(found.withColumnRenamed("node", "person_id"), "person_id", "left").select(
        "person_id", F.coalesce("component", "person_id").alias("household_id"), "valid")
    rows = attach_aggs(rows, "household_id", F.count(F.lit(1)).alias("members"),
                       F.min(F.when(F.col("valid"), F.col("person_id"))).alias("__to"))
    return rows.select("person_id", "household_id", "members",
                       F.coalesce(F.col("person_id") == F.col("__to"), F.lit(False)).alias("mail_to"))
