"""Contact data-quality jobs: each adds validation columns to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import contact as C
from tessera.operators.identity import PHONE_SLOTS
from tessera.operators.revenue import unique_calls

PHONE_COLUMNS = [c for c, _ in PHONE_SLOTS]


def validate_emails(person: DataFrame, col: str = "email_address") -> DataFrame:
    rule = C.email_rule(col)
    return person.select("person_id", F.col(col).alias("email_address"), rule.isNull().alias("is_valid"),
                         rule.alias("failed_rule"))


def flag_personal_emails(person: DataFrame, domains=None, col: str = "email_address") -> DataFrame:
    listed = sorted({d.strip().lower() for d in (domains if domains is not None else C.DEFAULT_PERSONAL_DOMAINS)})
    e = F.trim(F.col(col))
    domain = C.email_domain(col)
    personal = F.when(e.isNull() | (e == ""), F.lit(False)).otherwise(F.coalesce(domain.isin(listed), F.lit(False)))
    return person.select("person_id", domain.alias("domain"), personal.alias("is_personal"))


def normalize_phones(person: DataFrame) -> DataFrame:
    return person.select("person_id", *[C.normalize_phone(c).alias(c) for c in PHONE_COLUMNS])


def validate_phones(person: DataFrame, area_codes=None) -> DataFrame:
    """One row per stored phone value: cleaned form and whether it is a valid local number."""
    arr = F.array(*[F.struct(F.lit(s).alias("slot"), F.col(c).alias("raw")) for c, s in PHONE_SLOTS])
    rows = person.select("person_id", F.explode(arr).alias("p")).select("person_id", "p.slot", "p.raw")
    rows = rows.where(F.col("raw").isNotNull()).withColumn("cleaned", C.clean_phone("raw"))
    return rows.select("person_id", F.col("slot").cast("int"), "raw", "cleaned",
                       C.phone_is_valid(F.col("cleaned"), area_codes).alias("is_valid"))


def validate_area_codes(person: DataFrame, area_regions=None) -> DataFrame:
    norm = C.normalize_phone("home_phone")
    code = F.when(F.length(norm) >= 3, F.substring(norm, 1, 3))
    region = F.element_at(C.area_region_map(area_regions), code)
    return person.select("person_id", code.alias("area_code"), region.isNotNull().alias("is_valid"),
                         region.alias("region"))


def validate_addresses(person: DataFrame, col: str = "address_line_1") -> DataFrame:
    rule = C.address_rule(col)
    return person.select("person_id", F.col(col).alias("address_line_1"), rule.isNull().alias("is_valid"),
                         rule.alias("failed_rule"))


def zip5(col) -> F.Column:
    return F.substring(F.trim(F.col(col)), 1, 5)


def enrich_zip(person: DataFrame, zips: DataFrame) -> DataFrame:
    """Five-character ZIP with city and county from a caller-supplied lookup.

    A zip listed more than once keeps its smallest (city, county).  People
    without a ZIP skip the join entirely, so a large NULL group never lands on
    one join task; the lookup side is reduced to one row per zip first, which
    keeps it small enough for Spark to broadcast when its size allows.
    """
    lookup = (zips.where(F.col("zip").isNotNull())
              .groupBy(F.col("zip").cast("string").alias("zip5"))
              .agg(F.min(F.struct("city", "county")).alias("__c"))
              .select("zip5", F.col("__c.city").alias("city"), F.col("__c.county").alias("county")))
    rows = person.select("person_id", zip5("zip").alias("zip5"))
    known = rows.where(F.col("zip5").isNotNull()).join(lookup, "zip5", "left")
    unknown = rows.where(F.col("zip5").isNull()).select(
        "zip5", "person_id", F.lit(None).cast("string").alias("city"), F.lit(None).cast("string").alias("county"))
    return known.unionByName(unknown).select("person_id", "zip5", "city", "county")


def contact_quality_report(person: DataFrame, domains=None, area_codes=None) -> DataFrame:
    """One row per person combining the e-mail, domain, phone and address checks in a single pass."""
    listed = sorted({d.strip().lower() for d in (domains if domains is not None else C.DEFAULT_PERSONAL_DOMAINS)})
    e = F.trim(F.col("email_address"))
    rule = C.email_rule("email_address")
    personal = F.when(e.isNull() | (e == ""), F.lit(False)).otherwise(
        F.coalesce(C.email_domain("email_address").isin(listed), F.lit(False)))
    phones = F.array(*[C.clean_phone(c) for c in PHONE_COLUMNS])
    valid_phones = F.size(F.filter(phones, lambda p: C.phone_is_valid(p, area_codes)))
    arule = C.address_rule("address_line_1")
    return person.select("person_id", rule.isNull().alias("email_valid"), rule.alias("email_rule"),
                         personal.alias("personal"), valid_phones.cast("long").alias("valid_phones"),
                         arule.isNull().alias("address_valid"), arule.alias("address_rule"),
                         zip5("zip").alias("zip5"))


def split_names(calls: DataFrame) -> DataFrame:
    """Caller-ID names split into first and last name; one-word names give NULLs."""
    n = F.trim("customer_name")
    several = n.contains(" ")
    first = F.when(several, C.name_part(F.substring_index(n, " ", 1)))
    last = F.when(several, C.name_part(F.substring_index(n, " ", -1)))
    return unique_calls(calls).select("id", "customer_name", first.alias("first_name"), last.alias("last_name"))


UTM_KEYS = ["utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term"]


def extract_utm(calls: DataFrame, keys=None, col: str = "landing_page_url") -> DataFrame:
    keys = keys or UTM_KEYS
    return unique_calls(calls).select("id", *[C.url_param(F.col(col), k).alias(k) for k in keys])


def answer_status() -> F.Column:
    return (F.when(F.col("voicemail"), F.lit("voicemail")).when(F.col("answered"), F.lit("answered"))
            .otherwise(F.lit("missed")))


def search_calls(calls: DataFrame, status: str | None = None, device: str | None = None) -> DataFrame:
    """Calls with an answer status, optionally only one status and one device type."""
    rows = calls.withColumn("status", answer_status())
    if status is not None:
        rows = rows.where(F.col("status") == status)
    if device is not None:
        rows = rows.where(F.lower("device_type") == device.lower())
    return unique_calls(rows).select("id", "company_id", "status", "device_type", "start_time", "created_at",
                       "customer_phone_number", "duration")
