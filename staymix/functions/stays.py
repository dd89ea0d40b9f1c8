"""Expressions for classifying stays, counting them by type and finding the most popular type."""

from collections.abc import Callable
from dataclasses import dataclass


@dataclass(frozen=True)
class StayType:
    """A length-of-stay category. ``name`` is the base name for derived columns such as ``short_share``."""

    label: str
    name: str
    count: str
    nights: tuple[int, int] | None = None


# The labels, count columns and inclusive night ranges of the published profile.
ERRONEOUS = StayType("Erroneous", "erroneous", "erroneous_data_cnt")
SHORT = StayType("Short Stay", "short", "short_stay_cnt", (1, 1))
STANDARD = StayType("Standard Stay", "standard", "standard_stay_cnt", (2, 7))
EXTENDED = StayType(
    "Standard Extended Stay", "standard_extended", "standard_extended_stay_cnt", (8, 14)
)
LONG = StayType("Long Stay", "long", "long_stay_cnt", (15, 30))

STAY_TYPES = (ERRONEOUS, SHORT, STANDARD, EXTENDED, LONG)
TIE_BREAK_ORDER = (SHORT, STANDARD, EXTENDED, LONG, ERRONEOUS)
COUNT_COLUMNS = [category.count for category in STAY_TYPES]
COUNTS_DDL = ", ".join(f"{column} BIGINT" for column in COUNT_COLUMNS)
MOST_POPULAR_COLUMN = "most_popular_stay_type"
MAX_NIGHTS = LONG.nights[1]


def has_children(num_children: str) -> str:
    """Check whether a booking includes children. Null and negative counts yield false."""
    return f"coalesce({num_children} > 0, false)"


def is_valid_stay(nights: str) -> str:
    """Check whether the number of nights is in the valid range. Null input yields null."""
    return f"({nights} >= 1 AND {nights} <= {MAX_NIGHTS})"


def stay_type(nights: str, zero_nights: StayType = ERRONEOUS) -> str:
    """Map a number of nights to its stay type label. Pass ``zero_nights=LONG`` for the legacy streaming rule."""
    when_clauses = " ".join(
        f"WHEN {nights} >= {category.nights[0]} AND {nights} <= {category.nights[1]} THEN '{category.label}'"
        for category in STAY_TYPES
        if category.nights
    )
    return f"CASE {when_clauses} WHEN {nights} = 0 THEN '{zero_nights.label}' ELSE '{ERRONEOUS.label}' END"


def is_stay_type_label(text: str) -> str:
    """Check whether a string exactly matches a stay type label."""
    labels = ", ".join(f"'{category.label}'" for category in STAY_TYPES)
    return f"coalesce({text} IN ({labels}), false)"


def lookup_by_label(label: str, value_fn: Callable[[StayType], str]) -> str:
    """Build a CASE expression that maps a label to the result of ``value_fn`` for its stay type."""
    when_clauses = " ".join(
        f"WHEN '{category.label}' THEN {value_fn(category)}" for category in STAY_TYPES
    )
    return f"CASE {label} {when_clauses} END"


def count_by_type(
    condition: str = "true", prefix: str = "", weight: str = "1"
) -> list[str]:
    """Build aggregates that count bookings per ``stay_type`` in one pass. Each row counts as ``weight`` bookings."""
    return [
        f"sum(IF(stay_type = '{category.label}' AND ({condition}), {weight}, 0)) AS {prefix}{category.count}"
        for category in STAY_TYPES
    ]


def to_count_columns(weight: str = "1") -> list[str]:
    """Build a row's five count columns: ``weight`` in the column for its ``stay_type`` and 0 in the others."""
    return [
        f"IF(stay_type = '{category.label}', {weight}, 0) AS {category.count}"
        for category in STAY_TYPES
    ]


def sum_counts(condition: str = "true", prefix: str = "") -> list[str]:
    """Build aggregates that sum each of the five count columns over rows matching ``condition``."""
    return [
        f"sum(IF({condition}, {column}, 0)) AS {prefix}{column}"
        for column in COUNT_COLUMNS
    ]


def scale_counts(factor: str) -> list[str]:
    """Multiply each of the five count columns by ``factor``."""
    return [f"{column} * ({factor}) AS {column}" for column in COUNT_COLUMNS]


def cast_counts_to_int() -> list[str]:
    """Cast the five count columns to INT to match the published profile schema. Intermediate counts use BIGINT."""
    return [f"int({column}) AS {column}" for column in COUNT_COLUMNS]


def total(prefix: str = "") -> str:
    """Return the row-wise sum of the five count columns."""
    return f"({' + '.join(f'bigint({prefix}{column})' for column in COUNT_COLUMNS)})"


def has_nonzero_count() -> str:
    """Check whether any of a row's five counts is nonzero. The counts may be deltas."""
    return " OR ".join(f"{column} != 0" for column in COUNT_COLUMNS)


def argmax_label(score_fn: Callable[[StayType], str]) -> str:
    """Return the label with the highest score. Ties prefer the shorter stay, with 'Erroneous' ranked last."""
    max_score = f"greatest({', '.join(map(score_fn, TIE_BREAK_ORDER))})"
    when_clauses = " ".join(
        f"WHEN {score_fn(category)} THEN '{category.label}'"
        for category in TIE_BREAK_ORDER
    )
    return f"CASE {max_score} {when_clauses} END"


def most_popular_label(prefix: str = "") -> str:
    """Return the label of the stay type with the highest count in each row."""
    return argmax_label(lambda category: prefix + category.count)
