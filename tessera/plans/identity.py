"""Identity jobs: phone index, risk, pivots, vitals and the person profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import identity as I
from tessera.operators.households import household_index
from tessera.session import output_path
from tessera.sources.sinks import sink_overwrite
from tessera.sources.tables import Tables


def run_phone_directory(spark, root):
    return I.phone_directory(Tables(spark, root).person)


def phone_risk(t: Tables) -> DataFrame:
    return I.shared_phone_risk(I.phone_directory(t.person), t.person)


def run_shared_phone_risk(spark, root):
    return phone_risk(Tables(spark, root))


def run_phone_pivots(spark, root):
    return I.phone_pivots(phone_risk(Tables(spark, root)))


def run_latest_vitals(spark, root):
    t = Tables(spark, root)
    return I.latest_vitals(t.vitals, t.person)


def run_procedure_history(spark, root):
    t = Tables(spark, root)
    return I.procedure_history(t.appointments, t.event_types)


def run_appointment_profile(spark, root):
    t = Tables(spark, root)
    return I.appointment_profile(t.person, t.appointments)


def run_preferred_location(spark, root):
    t = Tables(spark, root)
    return I.preferred_location(t.appointments, t.locations)


def publish_phone_index(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Recreate the phone index table and its wide per-person form."""
    t = Tables(spark, root)
    base = out_dir or output_path(spark, "identity")
    index = sink_overwrite(phone_risk(t), f"{base}/phone_index")
    sink_overwrite(I.phone_pivots(index), f"{base}/phone_pivots")
    return index


def run_phone_index_publish(spark, root):
    return publish_phone_index(spark, root)


def publish_person_master(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    table = I.build_person_master(t.person, t.vitals, t.appointments, t.event_types, t.locations)
    base = out_dir or output_path(spark, "identity")
    return sink_overwrite(table, f"{base}/person_master")


def run_person_master_publish(spark, root):
    return publish_person_master(spark, root)


def run_household_index(spark, root):
    t = Tables(spark, root)
    return household_index(t.person, phone_risk(t))


# DuckDB statements of what the directory, history, profile and preference jobs return.
PHONE_DIRECTORY_SQL = """
WITH slots AS (
  SELECT person_id, home_phone AS phone, 1 AS slot FROM person
  UNION ALL SELECT person_id, sec_home_phone, 2 FROM person
  UNION ALL SELECT person_id, day_phone, 3 FROM person
  UNION ALL SELECT person_id, alt_phone, 4 FROM person),
kept AS (
  SELECT person_id, phone, CAST(min(slot) AS INTEGER) AS slot FROM slots
  WHERE phone IS NOT NULL AND trim(phone) <> '' AND length(phone) >= 10 AND phone > '1111111111'
  GROUP BY person_id, phone)
SELECT person_id, phone, slot, count(*) OVER (PARTITION BY person_id) AS phone_count FROM kept
"""

PROCEDURE_HISTORY_SQL = """
SELECT a.person_id, min(a.appt_date) AS first_procedure, max(a.appt_date) AS last_procedure,
  count(*) AS procedures, count(DISTINCT a.event_id) AS distinct_events
FROM appointments a
WHERE a.appt_kept_ind = 'Y' AND coalesce(a.delete_ind, 'N') <> 'Y' AND a.person_id IS NOT NULL
  AND a.event_id IN (SELECT event_id FROM event_types WHERE strpos(event, '*') > 0)
GROUP BY a.person_id
"""

APPOINTMENT_PROFILE_SQL = """
WITH a AS (SELECT * FROM appointments WHERE coalesce(delete_ind, 'N') <> 'Y'),
g AS (
  SELECT person_id, CAST(min(create_timestamp) AS DATE) AS first_booked, min(appt_date) AS first_appt,
    max(appt_date) AS last_appt, count(DISTINCT practice_id) AS practices,
    count(*) FILTER (WHERE appt_kept_ind = 'Y') AS kept,
    bool_or(coalesce(cancel_ind = 'Y', false)) AS ever_cancelled,
    bool_or(coalesce(intrf_no_show_ind = 'Y', false)) AS ever_no_show,
    bool_or(coalesce(confirm_ind = 'Y', false)) AS ever_confirmed
  FROM a GROUP BY person_id)
SELECT p.person_id, g.first_booked, g.first_appt, g.last_appt, coalesce(g.practices, 0) AS practices,
  coalesce(g.kept, 0) AS kept, coalesce(g.ever_cancelled, false) AS ever_cancelled,
  coalesce(g.ever_no_show, false) AS ever_no_show, coalesce(g.ever_confirmed, false) AS ever_confirmed
FROM person p LEFT JOIN g ON p.person_id = g.person_id
"""

PREFERRED_LOCATION_SQL = """
WITH k AS (
  SELECT a.person_id, a.location_id, coalesce(l.alias, trim(l.location_name)) AS name
  FROM appointments a LEFT JOIN locations l ON a.location_id = l.location_id
  WHERE a.appt_kept_ind = 'Y' AND coalesce(a.delete_ind, 'N') <> 'Y' AND a.person_id IS NOT NULL),
per_name AS (
  SELECT person_id, name, count(*) AS visits, min(location_id) AS loc FROM k GROUP BY person_id, name),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY visits DESC, loc ASC NULLS LAST) AS rn,
    sum(visits) OVER (PARTITION BY person_id) AS total
  FROM per_name),
locs AS (SELECT person_id, count(DISTINCT location_id) AS locations FROM k GROUP BY person_id)
SELECT r.person_id, r.name AS preferred, r.visits, round(CAST(r.visits AS DOUBLE) / r.total, 2) AS share,
  l.locations
FROM ranked r JOIN locs l ON r.person_id = l.person_id
WHERE r.rn = 1
"""
