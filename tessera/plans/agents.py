"""Call-centre jobs over a folder of clinic tables (defaults as used in reporting)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import agents as K
from tessera.session import materialize, output_path
from tessera.sources.sinks import sink_overwrite
from tessera.sources.tables import Tables

AS_OF = "2024-01-15"


class AgentPipeline:
    """The chain roster -> status -> outcomes -> allocation -> presence -> activity."""

    def __init__(self, spark: SparkSession, root: str, as_of=AS_OF):
        self.t = Tables(spark, root)
        self.as_of = as_of

    def roster(self) -> DataFrame:
        return K.agent_roster(self.t.users)

    def status(self) -> DataFrame:
        return K.appointment_status(self.t.appointments, self.roster(), self.t.locations, self.as_of)

    def outcomes(self) -> DataFrame:
        return K.daily_outcome_dedupe(self.status())

    def allocated(self, outcomes: DataFrame | None = None) -> DataFrame:
        money = K.encounter_money(self.t.ledger_lines, self.t.transactions, self.t.charges)
        return K.allocate_encounter_revenue(outcomes if outcomes is not None else self.outcomes(), money, self.t.locations)

    def daily(self) -> DataFrame:
        return K.agent_daily_presence(self.outcomes())

    def monthly(self) -> DataFrame:
        return K.agent_monthly_activity(self.daily())

    def tenure(self) -> DataFrame:
        return K.agent_tenure(self.allocated(), self.monthly())


def run_agent_roster(spark, root):
    return AgentPipeline(spark, root).roster()


def run_appointment_status(spark, root):
    return AgentPipeline(spark, root).status()


def run_daily_outcome_dedupe(spark, root):
    return AgentPipeline(spark, root).outcomes()


def run_allocate_encounter_revenue(spark, root):
    return AgentPipeline(spark, root).allocated()


def run_agent_daily_presence(spark, root):
    return AgentPipeline(spark, root).daily()


def run_agent_monthly_activity(spark, root):
    return AgentPipeline(spark, root).monthly()


def run_agent_tenure(spark, root):
    return AgentPipeline(spark, root).tenure()


def run_agent_directory(spark, root):
    p = AgentPipeline(spark, root)
    return K.agent_directory(p.roster(), p.tenure(), p.allocated())


def run_agent_month_presence(spark, root):
    return K.agent_month_presence(AgentPipeline(spark, root).monthly())


def run_agent_brands(spark, root):
    return K.agent_brands(AgentPipeline(spark, root).allocated())


def run_brand_revenue(spark, root):
    return K.brand_revenue(AgentPipeline(spark, root).allocated())


def run_event_volume(spark, root):
    p = AgentPipeline(spark, root)
    return K.event_volume(p.outcomes(), p.t.locations, p.t.event_types)


def run_active_agent_count(spark, root):
    p = AgentPipeline(spark, root)
    return K.active_agent_count(p.t.appointments, p.roster())


def publish_agent_month(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish the agent-month productivity table and the agent directory (both overwritten)."""
    p = AgentPipeline(spark, root)
    # Both tables read the allocated bookings, the monthly activity and the
    # tenure; each is computed once.
    allocated = materialize(p.allocated())
    monthly = materialize(K.agent_monthly_activity(K.agent_daily_presence(
        allocated.select("agent_id", "booked_at"))))
    tenure = materialize(K.agent_tenure(allocated, monthly))
    roster = p.roster()
    table = K.agent_month_table(monthly, tenure, roster, allocated)
    base = out_dir or output_path(spark, "call_centre")
    sink_overwrite(K.agent_directory(roster, tenure, allocated), f"{base}/agent_directory")
    return sink_overwrite(table, f"{base}/agent_month")


def run_agent_month_publish(spark, root):
    return publish_agent_month(spark, root)



# DuckDB statements of what the roster, status and active-agent jobs return.
AGENT_ROSTER_SQL = r"""
SELECT user_id AS agent_id, first_name,
  regexp_replace(trim(last_name), '^(cth-|temp-)\s*', '', 'i') AS last_name,
  CASE WHEN upper(trim(last_name)) LIKE 'CTH-%' THEN 'CTH'
       WHEN upper(trim(last_name)) LIKE 'TEMP-%' THEN 'TEMP' ELSE 'FTE' END AS employee_type,
  delete_ind, create_timestamp
FROM users
WHERE len(list_filter(coalesce(groups, []::VARCHAR[]), lambda g: lower(g) LIKE 'call center%')) > 0
"""

APPOINTMENT_STATUS_SQL = """
WITH roster AS ({roster})
SELECT a.appt_id, a.person_id, a.enc_id, a.created_by AS agent_id, a.create_timestamp AS booked_at, a.appt_date,
  a.location_id, a.event_id,
  trim(CASE WHEN strpos(l.location_name, ' - ') > 0 THEN substr(l.location_name, 1, strpos(l.location_name, ' - ') - 1)
            ELSE l.location_name END) AS brand,
  CASE WHEN a.appt_date >= DATE '2024-01-15' THEN 'expected'
       WHEN a.appt_kept_ind = 'Y' THEN 'kept' WHEN a.appt_kept_ind = 'N' THEN 'unkept' END AS status
FROM appointments a LEFT JOIN locations l ON a.location_id = l.location_id
WHERE coalesce(a.delete_ind, 'N') <> 'Y' AND a.person_id IS NOT NULL
  AND a.created_by IN (SELECT agent_id FROM roster)
""".format(roster=AGENT_ROSTER_SQL)

ACTIVE_AGENT_COUNT_SQL = """
WITH roster AS ({roster}),
per_agent AS (
  SELECT CAST(date_trunc('month', create_timestamp) AS DATE) AS month, created_by, count(*) AS n
  FROM appointments
  WHERE coalesce(delete_ind, 'N') <> 'Y' AND created_by IN (SELECT agent_id FROM roster)
  GROUP BY 1, 2)
SELECT month, count(*) FILTER (WHERE n > 10) AS active_agents FROM per_agent GROUP BY month
""".format(roster=AGENT_ROSTER_SQL)
