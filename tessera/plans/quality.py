"""Data-quality jobs over the patient and call tables."""

from __future__ import annotations

from tessera.operators import quality as V
from tessera.sources.tables import Tables


def run_validate_emails(spark, root):
    return V.validate_emails(Tables(spark, root).person)


def run_flag_personal_emails(spark, root):
    return V.flag_personal_emails(Tables(spark, root).person)


def run_normalize_phones(spark, root):
    return V.normalize_phones(Tables(spark, root).person)


def run_validate_phones(spark, root):
    return V.validate_phones(Tables(spark, root).person)


def run_validate_area_codes(spark, root):
    return V.validate_area_codes(Tables(spark, root).person)


def run_validate_addresses(spark, root):
    return V.validate_addresses(Tables(spark, root).person)


def run_contact_quality_report(spark, root):
    return V.contact_quality_report(Tables(spark, root).person)


def run_split_names(spark, root):
    return V.split_names(Tables(spark, root).calls)


def run_extract_utm(spark, root):
    return V.extract_utm(Tables(spark, root).calls)


def run_search_calls(spark, root):
    return V.search_calls(Tables(spark, root).calls)


# DuckDB statements of what the jobs above return, over the same tables.
NORMALIZE_PHONES_SQL = """
SELECT person_id,
  {cols}
FROM person
""".format(cols=",\n  ".join(
    f"replace(replace(replace(replace(replace({c}, '(', ''), ')', ''), '-', ''), '+1', ''), ' ', '') AS {c}"
    for c in ["home_phone", "sec_home_phone", "day_phone", "alt_phone", "cell_phone"]))

VALIDATE_EMAILS_SQL = r"""
WITH t AS (SELECT person_id, email_address, trim(email_address) AS e FROM person),
r AS (
  SELECT person_id, email_address,
    CASE
      WHEN e IS NULL OR e = '' THEN 'empty'
      WHEN strpos(e, ' ') > 0 THEN 'space'
      WHEN regexp_matches(e, '["(),:;<>\\]') THEN 'bad_char'
      WHEN strpos(e, '@') > 0 AND regexp_matches(substr(e, strpos(e, '@')), '[!#$%&*+/=?^_{`|]') THEN 'bad_domain_char'
      WHEN left(e, 1) IN ('-', '_', '.', '+') OR right(e, 1) IN ('-', '_', '.', '+') THEN 'bad_edge'
      WHEN strpos(e, '[') > 0 OR strpos(e, ']') > 0 THEN 'bracket'
      WHEN length(e) - length(replace(e, '@', '')) > 1 THEN 'two_at'
      WHEN NOT regexp_matches(e, '^.+@.+\..+$', 's') THEN 'shape'
    END AS failed_rule
  FROM t)
SELECT person_id, email_address, failed_rule IS NULL AS is_valid, failed_rule FROM r
"""

FLAG_PERSONAL_EMAILS_SQL = """
WITH t AS (SELECT person_id, trim(email_address) AS e FROM person)
SELECT person_id,
  lower(trim(CASE WHEN strpos(e, '@') > 0 THEN substr(e, strpos(e, '@') + 1) ELSE e END)) AS domain,
  CASE WHEN e IS NULL OR e = '' THEN false
       ELSE coalesce(lower(trim(CASE WHEN strpos(e, '@') > 0 THEN substr(e, strpos(e, '@') + 1) ELSE e END))
                     IN ('mailbox.example', 'postmail.example', 'webmail.example', 'inbox.example',
                         'letterbox.example'), false) END AS is_personal
FROM t
"""

VALIDATE_ADDRESSES_SQL = r"""
WITH t AS (SELECT person_id, address_line_1, lower(trim(address_line_1)) AS a FROM person),
r AS (
  SELECT person_id, address_line_1,
    CASE
      WHEN a IS NULL OR length(a) < 6 THEN 'short'
      WHEN NOT regexp_matches(a, '[0-9]') THEN 'no_digit'
      WHEN regexp_matches(a, '^p[^\pL]*o[^\pL]*box') THEN 'po_box'
      WHEN regexp_matches(a, '^(apt|lot|unit|spc|box|number|site|p\.o\.|po|tlr|trlr)([^\pL]|$)') THEN 'prefix'
    END AS failed_rule
  FROM t)
SELECT person_id, address_line_1, failed_rule IS NULL AS is_valid, failed_rule FROM r
"""
