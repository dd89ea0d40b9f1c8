"""Lenient date and timestamp parsing, independent of the session time zone. Unparseable strings yield null."""

from collections.abc import Sequence

_DATE_PATTERN = r"(?s)^\s*\d{4}(-\d\d?(-\d\d?([ T].*)?)?)?\s*\z"
_ISO_TIME = r"[ T]\d\d:\d\d(:\d\d(\.\d+)?)?"
_ISO_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"
ISO_DATE = r"\d{4}-\d\d-\d\d"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def parse_date(text: str) -> str:
    """Parse a ``yyyy[-m[-d]]`` string as a date, ignoring surrounding whitespace and any time after a full date.

    Spark's cast also accepts signed or longer years and leading or trailing control characters. The regex rejects
    these, and a cheap fast-path check skips the regex for the standard format.
    """
    ends_in_digit = f"substr({text}, 10) >= '0' AND substr({text}, 10) <= '9'"
    fast_path = f"octet_length({text}) = 10 AND {text} >= '0' AND substr({text}, 5, 1) = '-' AND {ends_in_digit}"
    return f"CASE WHEN ({fast_path}) OR {text} RLIKE r'{_DATE_PATTERN}' THEN try_cast({text} AS DATE) END"


def parse_epoch_day(text: str) -> str:
    """Parse a date string into days since the Unix epoch."""
    return f"unix_date({parse_date(text)})"


def in_years(text: str, years: Sequence[int]) -> str:
    """Check whether a date string falls in one of ``years``. The substring filter can be pushed down to the scan."""
    contains_year = " OR ".join(f"contains({text}, '{year:04d}')" for year in years)
    return f"({contains_year}) AND year({parse_date(text)}) IN ({', '.join(map(str, years))})"


def parse_timestamp(text: str) -> str:
    """Parse an ISO 8601 string as a timestamp. The time defaults to midnight and the offset to UTC."""
    trimmed = rf"btrim({text}, ' \t\r\n')"
    return f"""try_cast(CASE
        WHEN {trimmed} RLIKE r'^{ISO_DATE}\\z' THEN concat({trimmed}, 'T00:00:00Z')
        WHEN {trimmed} RLIKE r'^{ISO_DATE}{_ISO_TIME}{_ISO_OFFSET}?\\z' THEN concat(
            left({trimmed}, 16),
            IF(substr({trimmed}, 17, 1) = ':', '', ':00'),
            substr({trimmed}, 17),
            IF({trimmed} RLIKE r'{_ISO_TIME}\\z', 'Z', ''))
    END AS TIMESTAMP)"""


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    micros = f"unix_micros({timestamp})"
    return f"date_from_unix_date(int(({micros} - pmod({micros}, {MICROS_PER_DAY})) DIV {MICROS_PER_DAY}))"


def week_start(day: str) -> str:
    """Truncate a date to the start of its week (Monday)."""
    return f"date_sub({day}, weekday({day}))"


def lead_days(checkin_date: str = "checkin_date", booked_at: str = "date_time") -> str:
    """Return the lead time in days from the UTC booking date to check-in, negative if booked after check-in."""
    return f"datediff({checkin_date}, {utc_date(booked_at)})"
