"""Log time handling.

Access logs carry times like ``[10/Jan/2024:00:01:02 +0800]``.  The pipeline
turns them into local wall-clock text ``yyyy-MM-dd HH:mm:ss`` in one fixed zone,
falling back to the local rendering of epoch 0 when a time cannot be read.
The result never depends on the Spark session time zone: the instant is taken
from the explicit offset, and the local text is produced from a zone-free
timestamp.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens import settings

# A readable log time: day of one or two digits, capitalized English month
# abbreviation, four-digit year, two-digit clock fields, signed four-digit offset.
_LOG_TIME_SHAPE = r"[0-9]{1,2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}"

# The text after the first "[" (from the start when there is none) up to the
# last "]", captured only when it has the shape above.
_BRACKETED_LOG_TIME = (
    r"(?s)^(?:[^\[]*\[|(?=[^\[]*$))(" + _LOG_TIME_SHAPE + r")\][^\]]*$"
)

# Shape of normalized local time text.
_LOCAL_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _epoch_ntz() -> Column:
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))


def log_time_epoch_seconds(raw: Column, pattern: str = settings.LOG_TIME_PATTERN) -> Column:
    """Epoch seconds of a bracketed log time, NULL when it cannot be read.

    The bracketed text must have the exact log-time shape; impossible dates
    such as 31 Feb do not parse.
    """
    inner = F.regexp_extract(raw, _BRACKETED_LOG_TIME, 1)
    return F.unix_seconds(F.try_to_timestamp(inner, F.lit(pattern)))


def epoch_seconds_to_local_text(seconds: Column, zone: str = settings.LOCAL_ZONE) -> Column:
    """Render epoch seconds as ``yyyy-MM-dd HH:mm:ss`` wall-clock text in ``zone``."""
    utc_wall = F.timestamp_add("SECOND", seconds, _epoch_ntz())
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall).cast("string")


def normalize_log_time(
    raw: Column,
    zone: str = settings.LOCAL_ZONE,
    pattern: str = settings.LOG_TIME_PATTERN,
) -> Column:
    """Local wall-clock text of a bracketed log time.

    Unreadable times (no closing bracket, wrong shape, impossible dates) become
    the local text of epoch 0, ``1970-01-01 08:00:00`` for a UTC+8 zone.
    """
    seconds = F.coalesce(log_time_epoch_seconds(raw, pattern), F.lit(0).cast("bigint"))
    return epoch_seconds_to_local_text(seconds, zone)


def fallback_local_time(zone: str = settings.LOCAL_ZONE) -> Column:
    """The text unreadable times fall back to."""
    return epoch_seconds_to_local_text(F.lit(0).cast("bigint"), zone)


def is_local_time_text(text: Column) -> Column:
    """True when ``text`` has the shape ``yyyy-MM-dd HH:mm:ss``."""
    return text.rlike(_LOCAL_TIME_SHAPE)


def local_time_seconds(text: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of local time text, on the wall clock.

    Zone-free: the text is read with an explicit ``+0000`` offset, so a
    daylight-saving gap of the session zone cannot shift it.  NULL when the
    text is not a valid ``yyyy-MM-dd HH:mm:ss`` time.
    """
    return F.unix_seconds(F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")))


def day_of_local_time(text: Column) -> Column:
    """``yyyyMMdd`` day of local time text: its first ten characters without dashes."""
    return F.replace(text.substr(1, 10), F.lit("-"), F.lit(""))


def is_calendar_day(day: Column) -> Column:
    """True for a real day written ``yyyyMMdd``, except 19700101, which marks unreadable times."""
    real = day.rlike(r"^[0-9]{8}\z") & F.try_to_date(day, settings.DAY_FORMAT).isNotNull()
    return F.coalesce(real & (day != "19700101"), F.lit(False))
