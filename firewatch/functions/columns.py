"""Scalar column expressions. All are built-in Spark functions, so they stay
inside whole-stage code generation and work the same in batch and streaming.

Time formatting uses the session time zone; the jobs run with it set to UTC
(see ``firewatch.plans.workspace.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firewatch.schemas import SUSPICIOUS

# Largest source port the validation rule accepts (ten decimal digits).
MAX_SOURCE_PORT = 9999999999

# ISO-8601 date-time that names its zone: Z or a numeric offset.
ZONED_ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})\z"


def partition_date_of(ts: Column | str) -> Column:
    """Event date as zero-padded ``MMddyyyy`` text; NULL for a NULL time."""
    return F.date_format(ts, "MMddyyyy")


def partition_hour_of(ts: Column | str) -> Column:
    """Two-digit hour of the event time; NULL for a NULL time."""
    return F.date_format(ts, "HH")


def parse_partition_date(s: Column | str) -> Column:
    """Read an ``MMddyyyy`` partition string as a date; NULL unless it is
    exactly eight digits naming a real day (blank, padded or impossible
    values give NULL, never an error)."""
    s = F.col(s) if isinstance(s, str) else s
    return F.when(s.rlike(r"^[0-9]{8}\z"), F.try_to_date(s, "MMddyyyy"))


def port_in_range(port: Column | str, max_port: int = MAX_SOURCE_PORT) -> Column:
    """True when 0 < port <= max_port; NULL port gives NULL (callers treat
    NULL as a failure)."""
    port = F.col(port) if isinstance(port, str) else port
    return (port > F.lit(0)) & (port.cast("long") <= F.lit(max_port))


def zoned_iso_timestamp(text: Column | str) -> Column:
    """Timestamp named by ISO-8601 text with a zone; NULL when the text is not
    such a timestamp (wrong shape, no zone, impossible date)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(ZONED_ISO_PATTERN), F.try_to_timestamp(text))


def is_json_object(text: Column | str) -> Column:
    """True when text is one complete JSON object and nothing else.

    Parsers stop at the end of the first value, so the text is read as the
    content of an array: anything after the object makes a second element or an
    error."""
    text = F.col(text) if isinstance(text, str) else text
    listed = F.from_json(
        F.concat(F.lit("["), text, F.lit("]")), "array<struct<_any: string>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    )
    # As the argument of a function, the list is parsed once for both conditions.
    is_one = F.transform(F.array(listed), lambda found: (F.size(found) == 1) & found[0].isNotNull())[0]
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & is_one, F.lit(False))


def is_suspicious(description: Column | str) -> Column:
    """Exact match of the suspicious-activity description (case and spaces
    matter). NULL descriptions give NULL, which a filter drops; kept as a
    plain equality so Parquet scans can push it down."""
    description = F.col(description) if isinstance(description, str) else description
    return description == F.lit(SUSPICIOUS)


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.trunc(d, "week")


def month_start(d: Column | str) -> Column:
    """The first day of a date's month."""
    return F.trunc(d, "month")


def duration_seconds(duration: Column | str) -> Column:
    """Seconds of a ``<digits>s`` duration; NULL for anything else
    (``42 s``, empty, signs or other units)."""
    duration = F.col(duration) if isinstance(duration, str) else duration
    return F.when(
        duration.rlike(r"^[0-9]+s\z"),
        F.regexp_extract(duration, r"^([0-9]+)s\z", 1).cast("double"),
    )


def event_digest() -> Column:
    """SHA-256 of all 21 event fields as JSON (NULL fields omitted, timestamps
    to the microsecond): equal exactly when the events are equal, barring a
    hash collision."""
    from firewatch.schemas import EVENT_COLUMNS

    return F.sha2(
        F.to_json(F.struct(*EVENT_COLUMNS), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}), 256
    )
