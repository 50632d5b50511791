"""Paid-call ROI, page value and new-patient funnel jobs over a folder of clinic tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import as_date
from tessera.operators import calls as C
from tessera.operators import funnel as N
from tessera.operators import identity as I
from tessera.operators import revenue as R
from tessera.operators import web_value as W
from tessera.operators.agents import brand_revenue
from tessera.plans.agents import AgentPipeline
from tessera.session import materialize, output_path
from tessera.sources.sinks import sink_overwrite, write_snapshot
from tessera.sources.tables import Tables

AS_OF = "2024-01-15"


class Funnel:
    def __init__(self, spark: SparkSession, root: str):
        self.t = Tables(spark, root)

    def qualifying(self) -> DataFrame:
        return N.qualifying_charges(self.t.charges, self.t.service_items)

    def referrals(self) -> DataFrame:
        return N.referral_type(self.qualifying(), self.t.charges)

    def first_visits(self) -> DataFrame:
        return N.first_visit_per_practice(self.referrals())

    def lead_times(self) -> DataFrame:
        return N.booking_lead_time(self.first_visits(), self.t.appointments)

    def report(self) -> DataFrame:
        return N.new_patient_report(self.first_visits(), self.t.appointments, self.t.locations)


class PaidCalls:
    def __init__(self, spark: SparkSession, root: str):
        self.t = Tables(spark, root)
        self.funnel = Funnel(spark, root)

    def risk(self) -> DataFrame:
        return I.shared_phone_risk(I.phone_directory(self.t.person), self.t.person)

    def callers(self) -> DataFrame:
        return R.paid_callers(self.t.calls)

    def matches(self, risk=None) -> DataFrame:
        return R.match_callers(self.callers(), risk if risk is not None else self.risk())

    def conversions(self, matches=None) -> DataFrame:
        m = matches if matches is not None else self.matches()
        return R.first_conversion(m, self.funnel.first_visits(), self.t.ledger_lines, self.t.appointments)

    def exclusions(self, matches=None, conversions=None) -> DataFrame:
        m = matches if matches is not None else self.matches()
        c = conversions if conversions is not None else self.conversions(m)
        return R.shared_phone_exclusions(c, m, self.t.person)

    def roi(self, risk=None) -> DataFrame:
        # The matches feed the conversions, the exclusions and the totals, and
        # the conversions feed the last two; each is computed once.
        m = materialize(self.matches(risk))
        c = materialize(self.conversions(m))
        e = self.exclusions(m, c)
        return R.paid_call_roi(m, e, c, self.callers(), self.t.ledger_lines, self.t.transactions, self.t.charges)


def run_qualifying_charges(spark, root):
    return Funnel(spark, root).qualifying()


def run_referral_type(spark, root):
    return Funnel(spark, root).referrals()


def run_first_visit_per_practice(spark, root):
    return Funnel(spark, root).first_visits()


def run_booking_lead_time(spark, root):
    return Funnel(spark, root).lead_times()


def run_new_patient_report(spark, root):
    return Funnel(spark, root).report()


def run_multi_practice_audit(spark, root):
    return N.multi_practice_audit(Funnel(spark, root).qualifying())


def publish_new_patient_report(spark: SparkSession, root: str, as_of=AS_OF, close_day: int = 4,
                               out_dir: str | None = None) -> DataFrame:
    """Replace the current report; on the close day also that month's snapshot, even if nothing is left in it."""
    as_of = as_of_date = as_date(as_of)
    load_time = dt.datetime.combine(as_of_date, dt.time())
    rows = Funnel(spark, root).report().withColumn("load_time", F.lit(load_time).cast("timestamp_ntz"))
    base = out_dir or output_path(spark, "new_patients")
    current = sink_overwrite(rows, f"{base}/current")
    if as_of.day == close_day:
        write_snapshot(current, f"{base}/history", "snapshot_month", as_of.replace(day=1))
    return current


def run_new_patient_report_publish(spark, root):
    return publish_new_patient_report(spark, root)


def run_new_patient_restatement(spark, root, as_of=AS_OF, close_day: int = 4):
    f = Funnel(spark, root)
    return N.new_patient_restatement(f.qualifying(), f.t.locations, as_of, close_day)


def publish_revenue_reconciliation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish where the ledger's money goes, and how its totals compare with the reports made from it."""
    agents = AgentPipeline(spark, root)
    t, outcomes = agents.t, materialize(agents.outcomes())
    base = out_dir or output_path(spark, "ledger")
    rows = sink_overwrite(R.reconcile_ledger(t.ledger_lines, t.transactions, t.charges, t.appointments, outcomes), f"{base}/reconciliation")
    net = R.net_revenue(t.ledger_lines, t.transactions, t.charges)
    sink_overwrite(R.reconciliation_gaps(rows, net, brand_revenue(agents.allocated(outcomes)), outcomes.count()), f"{base}/reconciliation_gaps")
    return rows


def run_revenue_reconciliation(spark, root):
    return publish_revenue_reconciliation(spark, root)


def publish_channel_revenue(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish the touch feed of all tracked calls, and what each channel earns by it."""
    p = PaidCalls(spark, root)
    base = out_dir or output_path(spark, "channels")
    t = p.t
    feed = sink_overwrite(C.channel_touches(t.calls, p.risk(), t.appointments, t.ledger_lines, t.transactions, t.charges), f"{base}/touches")
    return sink_overwrite(C.channel_revenue(feed), f"{base}/revenue")


def run_channel_revenue(spark, root):
    return publish_channel_revenue(spark, root)


def run_missed_call_cases(spark, root):
    t = Tables(spark, root)
    return C.missed_call_cases(t.calls, I.phone_directory(t.person))


def run_paid_callers(spark, root):
    return PaidCalls(spark, root).callers()


def run_match_callers(spark, root):
    return PaidCalls(spark, root).matches()


def run_first_conversion(spark, root):
    return PaidCalls(spark, root).conversions()


def run_net_revenue(spark, root):
    t = Tables(spark, root)
    return R.net_revenue(t.ledger_lines, t.transactions, t.charges)


def run_shared_phone_exclusions(spark, root):
    return PaidCalls(spark, root).exclusions()


def run_paid_call_roi(spark, root):
    return PaidCalls(spark, root).roi()


def publish_paid_call_roi(spark: SparkSession, root: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Publish the phone index it matches against, then the ROI table stamped with the load time."""
    p = PaidCalls(spark, root)
    base = out_dir or output_path(spark, "paid_calls")
    risk = sink_overwrite(p.risk(), f"{base}/phone_index")
    load_time = dt.datetime.combine(as_date(as_of), dt.time())
    roi = p.roi(risk).withColumn("load_time", F.lit(load_time).cast("timestamp_ntz"))
    return sink_overwrite(roi, f"{base}/paid_call_roi")


def run_paid_call_roi_publish(spark, root):
    return publish_paid_call_roi(spark, root)


def publish_campaign_roi(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish what each paid campaign brought in."""
    p = PaidCalls(spark, root)
    return sink_overwrite(R.campaign_roi(p.callers(), p.roi()), f"{out_dir or output_path(spark, 'paid_calls')}/campaign_roi")


def run_campaign_roi(spark, root):
    return publish_campaign_roi(spark, root)


def run_cohort_revenue(spark, root, as_of=AS_OF):
    t = Tables(spark, root)
    return R.cohort_revenue(Funnel(spark, root).report(), t.ledger_lines, t.transactions, t.charges, as_of)


def run_top_paying_patients(spark, root, n: int = 100):
    """The ``n`` best-paying patients with their profile, which is only built for them.

    ``n`` ids must fit in the memory of a task.
    """
    t = Tables(spark, root)
    top = materialize(R.top_payers(R.net_revenue(t.ledger_lines, t.transactions, t.charges), n))
    chosen = F.broadcast(top.select("person_id"))
    person, vitals, appointments = (x.join(chosen, "person_id", "left_semi") for x in (t.person, t.vitals, t.appointments))
    profiles = I.build_person_master(person, vitals, appointments, t.event_types, t.locations)
    return top.join(profiles, "person_id", "left").select(
        "position", "person_id", "received", "refunds", "net", "sex", "zip5", "age", "first_appt", "last_appt", "kept",
        "preferred", "had_surgery").orderBy("position")


class PageValue:
    def __init__(self, spark: SparkSession, root: str):
        self.t = Tables(spark, root)

    def credits(self) -> DataFrame:
        return W.call_credit(self.t.calls, self.t.pageviews, I.phone_directory(self.t.person), self.t.appointments)

    def values(self, credits=None) -> DataFrame:
        # The credited calls feed five branches of the valuation; compute them once.
        c = materialize(credits if credits is not None else self.credits())
        return W.call_value(c, self.t.ledger_lines, self.t.transactions, self.t.charges)

    def pages(self, values=None) -> DataFrame:
        v = values if values is not None else self.values()
        return W.page_value(self.t.pageviews, v)


def run_call_credit(spark, root):
    return PageValue(spark, root).credits()


def run_call_value(spark, root):
    return PageValue(spark, root).values()


def run_page_value(spark, root):
    return PageValue(spark, root).pages()


def publish_page_value(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish per-view values and the per-page totals (both overwritten)."""
    base = out_dir or output_path(spark, "page_value")
    per_view = sink_overwrite(PageValue(spark, root).pages(), f"{base}/page_views")
    return sink_overwrite(W.page_totals(per_view), f"{base}/pages")


def run_page_value_publish(spark, root):
    return publish_page_value(spark, root)


# DuckDB statement of the per-patient, per-encounter money from posted transactions.
NET_REVENUE_SQL = """
WITH lines AS (
  SELECT l.* FROM ledger_lines l
  WHERE l.charge_id IS NULL OR l.charge_id NOT IN (SELECT charge_id FROM charges WHERE link_id IS NOT NULL)),
j AS (
  SELECT t.person_id, l.source_id, t.type, coalesce(l.paid_amt, 0) AS paid, coalesce(l.adj_amt, 0) AS adj
  FROM lines l JOIN transactions t ON l.trans_id = t.trans_id WHERE t.post_ind = 'Y'),
g AS (
  SELECT person_id, source_id AS enc_id, CAST(-sum(paid) AS DECIMAL(29, 4)) AS received,
    CAST(coalesce(-sum(adj) FILTER (WHERE type = 'R'), 0) AS DECIMAL(29, 4)) AS refunds
  FROM j GROUP BY person_id, source_id)
SELECT person_id, enc_id, received, refunds, CAST(received + refunds AS DECIMAL(30, 4)) AS net FROM g
"""
