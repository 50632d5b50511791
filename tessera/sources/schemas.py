"""Declared schemas of the clinic tables.

Inputs are always read with these schemas so that a drifting file is caught at
read time instead of silently changing a column's type downstream.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(19, 4)


def _struct(spec):
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


S, L, I, D, TS, B, F = StringType(), LongType(), IntegerType(), DateType(), TimestampNTZType(), BooleanType(), DoubleType()

PERSON = _struct([
    ("person_id", L), ("first_name", S), ("last_name", S), ("sex", S), ("ethnicity", S),
    ("marital_status", S), ("date_of_birth", D), ("address_line_1", S), ("address_line_2", S),
    ("zip", S), ("email_address", S), ("home_phone", S), ("sec_home_phone", S), ("day_phone", S),
    ("alt_phone", S), ("cell_phone", S), ("create_timestamp", TS), ("modify_timestamp", TS),
])

VITALS = _struct([
    ("person_id", L), ("enc_id", L), ("create_timestamp", TS), ("pulse_rate", I),
    ("bp_systolic", I), ("bp_diastolic", I), ("bmi_calc", F), ("height_cm", F), ("weight_kg", F),
])

APPOINTMENTS = _struct([
    ("appt_id", L), ("person_id", L), ("enc_id", L), ("practice_id", S), ("location_id", L),
    ("event_id", L), ("created_by", L), ("appt_date", D), ("create_timestamp", TS),
    ("appt_kept_ind", S), ("cancel_ind", S), ("intrf_no_show_ind", S), ("confirm_ind", S),
    ("delete_ind", S),
])

EVENT_TYPES = _struct([("event_id", L), ("event", S)])

LOCATIONS = _struct([
    ("location_id", L), ("location_name", S), ("alias", S), ("same_store", S), ("practice_id", S),
])

USERS = _struct([
    ("user_id", L), ("first_name", S), ("last_name", S), ("last_logon_date", TS),
    ("delete_ind", S), ("create_timestamp", TS), ("groups", ArrayType(S, True)),
])

SERVICE_ITEMS = _struct([
    ("service_item_id", S), ("service_item_lib_id", L), ("description", S),
    ("eff_date", D), ("exp_date", D),
])

CHARGES = _struct([
    ("charge_id", L), ("person_id", L), ("practice_id", S), ("source_id", L),
    ("service_item_id", S), ("service_item_lib_id", L), ("begin_date_of_service", D),
    ("location_id", L), ("rendering_id", L), ("referring_id", L), ("link_id", L),
    ("create_timestamp", TS),
])

TRANSACTIONS = _struct([
    ("trans_id", L), ("person_id", L), ("source_id", L), ("type", S), ("tran_date", D),
    ("post_ind", S),
])

LEDGER_LINES = _struct([
    ("line_id", L), ("trans_id", L), ("charge_id", L), ("source_id", L), ("paid_amt", MONEY),
    ("adj_amt", MONEY), ("post_ind", S), ("create_timestamp", TS),
])

CALLS = _struct([
    ("id", S), ("company_id", L), ("company_name", S), ("customer_phone_number", S),
    ("customer_name", S), ("customer_city", S), ("customer_state", S), ("answered", B),
    ("voicemail", B), ("duration", I), ("direction", S), ("start_time", S), ("created_at", TS),
    ("first_call", B), ("device_type", S), ("source", S), ("source_name", S), ("medium", S),
    ("campaign", S), ("utm_source", S), ("utm_medium", S), ("utm_campaign", S), ("utm_term", S),
    ("gclid", S), ("fbclid", S), ("landing_page_url", S), ("referring_url", S),
    ("tracking_phone_number", S),
])

PAGEVIEWS = _struct([("call_id", S), ("page_url", S), ("created_at", TS)])

EVENTS = _struct([
    ("event_id", L), ("ts", TS), ("user_id", L), ("event_type", S), ("value", F), ("props", S),
])

PAGES = _struct([("page_id", L), ("url", S), ("html", S)])

CONTACT_SNAPSHOTS = _struct([
    ("snapshot_date", D), ("person_id", L), ("email_address", S), ("home_phone", S), ("sec_home_phone", S),
    ("day_phone", S), ("alt_phone", S), ("cell_phone", S),
])

TABLES = {
    "person": PERSON,
    "contact_snapshots": CONTACT_SNAPSHOTS,
    "vitals": VITALS,
    "appointments": APPOINTMENTS,
    "event_types": EVENT_TYPES,
    "locations": LOCATIONS,
    "users": USERS,
    "service_items": SERVICE_ITEMS,
    "charges": CHARGES,
    "transactions": TRANSACTIONS,
    "ledger_lines": LEDGER_LINES,
    "calls": CALLS,
    "pageviews": PAGEVIEWS,
    "events": EVENTS,
    "pages": PAGES,
}
