"""Each job that has a DuckDB statement of its result is compared with it.

The statements live beside the jobs; here both run over the same Parquet tables,
once on the regular small tables and once on the tables with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from oracle import compare
from tessera.plans import agents, calendar, history, identity, quality, revenue

CASES = [
    ("agent_roster", agents.run_agent_roster, agents.AGENT_ROSTER_SQL),
    ("appointment_status", agents.run_appointment_status, agents.APPOINTMENT_STATUS_SQL),
    ("active_agent_count", agents.run_active_agent_count, agents.ACTIVE_AGENT_COUNT_SQL),
    ("date_spine", calendar.run_date_spine, calendar.DATE_SPINE_SQL),
    ("changed_rows", history.run_changed_rows, history.CHANGED_ROWS_SQL),
    ("email_history_seed", history.run_email_history_seed, history.EMAIL_HISTORY_SEED_SQL),
    ("phone_directory", identity.run_phone_directory, identity.PHONE_DIRECTORY_SQL),
    ("procedure_history", identity.run_procedure_history, identity.PROCEDURE_HISTORY_SQL),
    ("appointment_profile", identity.run_appointment_profile, identity.APPOINTMENT_PROFILE_SQL),
    ("preferred_location", identity.run_preferred_location, identity.PREFERRED_LOCATION_SQL),
    ("normalize_phones", quality.run_normalize_phones, quality.NORMALIZE_PHONES_SQL),
    ("validate_emails", quality.run_validate_emails, quality.VALIDATE_EMAILS_SQL),
    ("flag_personal_emails", quality.run_flag_personal_emails, quality.FLAG_PERSONAL_EMAILS_SQL),
    ("validate_addresses", quality.run_validate_addresses, quality.VALIDATE_ADDRESSES_SQL),
    ("net_revenue", revenue.run_net_revenue, revenue.NET_REVENUE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_small_tables(spark, small_dir, name, job, sql):
    compare(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, odd_dir, name, job, sql):
    compare(job(spark, odd_dir), odd_dir, sql)
