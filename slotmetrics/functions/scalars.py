"""Scalar Column expressions.

All of them are compositions of Spark built-ins, so they stay inside whole-stage
code generation.  The ``try_`` forms are used throughout: malformed input gives
NULL rather than failing a job running under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extended ISO-8601 instant: date, 'T', time, optional fraction, then 'Z' or an offset.
ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"

# A leading calendar date in yyyy-MM-dd form; whatever follows it is ignored.
LEADING_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"

# A plain decimal number: optional sign, digits, optional fraction; no grouping or words.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

# The YYYY/MM/DD folders of a landed file's path.
DATE_FOLDERS_PATTERN = r"(^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})/"

MONEY = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """ISO-8601 text to a UTC instant; anything but the extended form gives NULL.

    'Z' and numeric offsets are honoured and a fraction is optional.  Compact forms
    such as ``20250301T163000Z``, bare dates and zone-less times are rejected.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_INSTANT_PATTERN), c.try_cast("timestamp"))


def parse_date(c: Column | str) -> Column:
    """The leading yyyy-MM-dd of a text as a date when it is a real calendar date."""
    c = _col(c)
    return F.when(
        c.rlike(LEADING_DATE_PATTERN),
        F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"),
    )


def spend_as_double(c: Column | str) -> Column:
    """Money text to a double; NULL unless the text is a plain number."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER_PATTERN), c.try_cast("double"))


def spend_as_decimal(c: Column | str) -> Column:
    """Spend as exact money with two decimals."""
    return _col(c).try_cast(MONEY)


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from start to end, truncated toward zero; may be negative."""
    return F.timestamp_diff("MINUTE", _col(start), _col(end))


def nested_field(c: Column | str, path: str) -> Column:
    """The value at a dotted struct path such as ``location.type``; NULL when any
    parent on the path is NULL."""
    value = _col(c)
    for name in path.split("."):
        value = value.getField(name)
    return value


def first_organizer(members: Column | str) -> Column:
    """``email`` and ``name`` of the first membership (the organizer); both NULL for
    an empty or NULL list.  Co-hosts in later positions are ignored."""
    first = F.get(_col(members), 0)
    return F.struct(first.getField("user_email").alias("email"), first.getField("user_name").alias("name"))


def truncate_to_day(c: Column | str) -> Column:
    """The UTC calendar day of a timestamp (or the date part of a date)."""
    return F.to_date(_col(c))


def parse_json_body(c: Column | str, schema: str) -> Column:
    """JSON text to a value of the given DDL type; malformed text gives NULL."""
    return F.from_json(_col(c), schema)


def date_from_path(path: Column | str) -> Column:
    """The date named by the YYYY/MM/DD folders of a landed file's path."""
    p = _col(path)
    ymd = F.concat_ws(
        "-",
        F.regexp_extract(p, DATE_FOLDERS_PATTERN, 2),
        F.regexp_extract(p, DATE_FOLDERS_PATTERN, 3),
        F.regexp_extract(p, DATE_FOLDERS_PATTERN, 4),
    )
    return F.when(p.rlike(DATE_FOLDERS_PATTERN), F.try_to_date(ymd, "yyyy-MM-dd"))


def date_path(ts: Column | str) -> Column:
    """The YYYY/MM/DD folder a file landed at ``ts`` belongs to."""
    return F.date_format(_col(ts), "yyyy/MM/dd")


def spend_file_name(day: Column | str) -> Column:
    """The name of the spend file to fetch on ``day``: it reports the day before."""
    return F.concat(F.lit("spend_data_"), F.date_format(F.date_sub(_col(day), 1), "yyyy-MM-dd"), F.lit(".json"))


def week_start(day: Column | str) -> Column:
    """The Monday on or before a date (or the date of a timestamp)."""
    return F.date_trunc("week", F.to_date(_col(day))).cast("date")


def is_valid_json(c: Column | str) -> Column:
    """True when the text is one well-formed JSON value (``null`` included).

    The parser stops after the first value, so the text is tried inside an array and inside an
    object: whatever follows the value fits one of them at most.
    """
    inside = [F.try_parse_json(F.concat(F.lit(a), _col(c), F.lit(b))) for a, b in (("[", "]"), ('{"v":', "}"))]
    return inside[0].isNotNull() & inside[1].isNotNull()


def to_json_body(c: Column | str) -> Column:
    """A struct as JSON text, NULL fields kept."""
    return F.to_json(_col(c), {"ignoreNullFields": "false"})


def delivery_id(*parts: Column | str) -> Column:
    """A delivery id derived from the request itself, so retried tasks agree on it."""
    return F.sha2(F.concat_ws("\u001f", *[F.coalesce(_col(p), F.lit("")) for p in parts]), 256)


def content_key(*cols: Column | str) -> Column:
    """A 256-bit digest of whole column values (NULLs kept), for equality of documents."""
    return F.sha2(to_json_body(F.struct(*[_col(c) for c in cols])), 256)
