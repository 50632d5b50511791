"""JSON documents delivered by outside services, landed as text and read with Spark.

* ``ip_prefixes``: published cloud IP-range documents, unnested to one row per
  prefix, kept for one region and sorted descending as text.
* ``variant_lookup``: responses that have no declared schema (site-technology
  lookups), parsed to VARIANT, with chosen paths pulled out and the whole
  document re-emitted as key-sorted JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# The part of an IP-range document the job reads; other fields are ignored.
IP_RANGES_SCHEMA = StructType([
    StructField("syncToken", StringType()),
    StructField("createDate", StringType()),
    StructField("prefixes", ArrayType(StructType([
        StructField("ip_prefix", StringType()),
        StructField("region", StringType()),
        StructField("service", StringType()),
        StructField("network_border_group", StringType()),
    ]))),
])


def ip_prefixes(docs: DataFrame, region: str, col: str = "doc") -> DataFrame:
    """Every prefix of ``region`` across all documents, descending as text; repeats are kept.

    Parsing and unnesting stay inside one stage per file split; the final sort
    is a range-partitioned shuffle, so no single task holds the whole list.
    """
    parsed = docs.select(F.from_json(F.col(col), IP_RANGES_SCHEMA).alias("__d"))
    rows = parsed.select(F.inline(F.coalesce(F.col("__d.prefixes"), F.array().cast(IP_RANGES_SCHEMA["prefixes"].dataType))))
    return (rows.where(F.col("region") == F.lit(region))
            .select("ip_prefix")
            .orderBy(F.col("ip_prefix").desc_nulls_last()))


def variant_lookup(payloads: DataFrame, paths: dict[str, tuple[str, str]] | None = None,
                   col: str = "payload", keep=()) -> DataFrame:
    """Parse untyped JSON payloads and emit them as key-sorted JSON with extracted fields.

    ``paths`` maps an output column to ``(json_path, spark_type)``, e.g.
    ``{"domain": ("$.Lookup", "string")}``.  A payload that is not valid JSON
    becomes NULL in every column rather than failing the job, as does a path
    that is missing or holds another type.
    """
    v = F.try_parse_json(F.col(col))
    out = payloads.select(*keep, v.alias("__v"))
    extracted = [F.try_variant_get(F.col("__v"), path, typ).alias(name) for name, (path, typ) in (paths or {}).items()]
    return out.select(*keep, *extracted, F.to_json(F.col("__v")).alias("sorted_json"))
