"""Column expressions that validate and normalise contact data.

They are plain Spark SQL expressions (regular expressions, string functions,
literal maps), so they run inside whole-stage code generation on the
executors with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Public mail domains of the default personal-address list.
DEFAULT_PERSONAL_DOMAINS = ["mailbox.example", "postmail.example", "webmail.example", "inbox.example",
                            "letterbox.example"]

# Default area codes of the clinics' service regions, by state.
DEFAULT_AREA_REGIONS = [
    ("602", "AZ"), ("480", "AZ"), ("623", "AZ"), ("520", "AZ"), ("928", "AZ"),
    ("702", "NV"), ("725", "NV"),
    ("505", "NM"), ("575", "NM"),
    ("915", "TX"),
    ("303", "CO"), ("720", "CO"),
    ("801", "UT"), ("385", "UT"),
    ("909", "CA"), ("951", "CA"), ("760", "CA"), ("619", "CA"), ("858", "CA"), ("213", "CA"),
]
DEFAULT_AREA_CODES = [code for code, _ in DEFAULT_AREA_REGIONS]

# Address-line prefixes that mark a unit or box rather than a street address.
ADDRESS_PREFIXES = ["apt", "lot", "unit", "spc", "box", "number", "site", "p.o.", "po", "tlr", "trlr"]

# Characters that void an address anywhere, and from the @ on.
_BAD_CHARS = r'["(),:;<>\\]'
_BAD_DOMAIN_CHARS = r"@.*[!#$%&*+/=?^_{`|]"


def email_rule(col) -> Column:
    """Name of the first e-mail rule the trimmed value breaks, or NULL when valid."""
    e = F.trim(F.col(col) if isinstance(col, str) else col)
    return (F.when(e.isNull() | (e == ""), F.lit("empty"))
            .when(e.contains(" "), F.lit("space"))
            .when(e.rlike(_BAD_CHARS), F.lit("bad_char"))
            .when(e.rlike("(?s)" + _BAD_DOMAIN_CHARS), F.lit("bad_domain_char"))
            .when(e.rlike(r"(?s)^[-_.+]|[-_.+]\z"), F.lit("bad_edge"))
            .when(e.rlike(r"[\[\]]"), F.lit("bracket"))
            .when(e.rlike("(?s)@.*@"), F.lit("two_at"))
            .when(~e.rlike(r"(?s)^.+@.+\..+$"), F.lit("shape")))


def email_domain(col) -> Column:
    """Lower-cased text after the first @ of the trimmed address; the whole address without an @."""
    e = F.trim(F.col(col) if isinstance(col, str) else col)
    after_first_at = F.regexp_extract(e, "(?s)^[^@]*@(.*)$", 1)
    return F.lower(F.trim(F.when(F.instr(e, "@") > 0, after_first_at).otherwise(e)))


def normalize_phone(col) -> Column:
    """Delete '(', ')', '-', '+1' and spaces, in that order."""
    c = F.col(col) if isinstance(col, str) else col
    for token in ["(", ")", "-", "+1", " "]:
        c = F.replace(c, F.lit(token), F.lit(""))
    return c


def clean_phone(col) -> Column:
    """Trim, then drop a +1 from 12 characters or a leading 1 from 11."""
    t = F.trim(F.col(col) if isinstance(col, str) else col)
    return (F.when((F.length(t) == 12) & t.startswith("+1"), F.substring(t, 3, 10))
            .when((F.length(t) == 11) & t.startswith("1"), F.substring(t, 2, 10))
            .otherwise(t))


def phone_is_valid(cleaned: Column, area_codes=None) -> Column:
    codes = list(area_codes) if area_codes is not None else DEFAULT_AREA_CODES
    return F.coalesce(cleaned.rlike(r"^[0-9]{10}\z") & F.substring(cleaned, 1, 3).isin(codes), F.lit(False))


def area_region_map(area_regions=None) -> Column:
    pairs = area_regions if area_regions is not None else DEFAULT_AREA_REGIONS
    return F.create_map(*[F.lit(x) for code, region in pairs for x in (code, region)])


def address_rule(col) -> Column:
    """First address rule broken by the lower-cased, trimmed line, or NULL when usable."""
    a = F.lower(F.trim(F.col(col) if isinstance(col, str) else col))
    prefixes = "|".join(p.replace(".", r"\.") for p in ADDRESS_PREFIXES)
    return (F.when(a.isNull() | (F.length(a) < 6), F.lit("short"))
            .when(~a.rlike("[0-9]"), F.lit("no_digit"))
            .when(a.rlike(r"^p[^\p{L}]*o[^\p{L}]*box"), F.lit("po_box"))
            .when(a.rlike(rf"^({prefixes})([^\p{{L}}]|$)"), F.lit("prefix")))


def name_part(token: Column) -> Column:
    """First letter upper case, the rest lower case."""
    return F.initcap(F.lower(token))


def url_param(url: Column, key: str) -> Column:
    """Raw value of the first ``key=`` parameter (after start, ? or &) up to &, # or the end."""
    import re
    k = re.escape(key)
    pattern = rf"(^|[?&]){k}=([^&#]*)"
    return F.when(url.rlike(pattern), F.regexp_extract(url, pattern, 2))
