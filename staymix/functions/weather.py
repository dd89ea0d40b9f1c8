"""Expressions for weather keys, JSON payloads and temperatures."""

import secrets

# Canonical hotel id format in keys built from bookings: decimal, with no plus sign or leading zeros.
HOTEL_ID = r"(0|-?[1-9]\d*)"

# In degrees Celsius. The warm-day threshold is exclusive, and the valid range is inclusive.
WARM_THRESHOLD_C = 0
MIN_VALID_TEMP_C = -90
MAX_VALID_TEMP_C = 60

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
# Randomly generated per process so that a payload can't spoof it.
_JSON_SENTINEL = secrets.randbits(62)


def weather_key(hotel_id: str, date_text: str) -> str:
    """Build the weather log key for a hotel and date. The date string is used as is. Null if either part is null."""
    return f"concat(string({hotel_id}), '/', {date_text})"


def hotel_id_from_key(key: str) -> str:
    """Extract the hotel id before the key's first slash, or null if it isn't a valid BIGINT."""
    return f"try_cast(substring_index({key}, '/', 1) AS BIGINT)"


def date_text_from_key(key: str) -> str:
    """Extract the date string after the key's first slash."""
    return f"substr({key}, instr({key}, '/') + 1)"


def is_warm(temperature: str = "avg_tmpr_c") -> str:
    """Check whether a temperature exceeds the warm-day threshold. Zero and null yield false."""
    return f"coalesce({temperature} > {WARM_THRESHOLD_C}, false)"


def is_valid_temperature(temperature: str = "avg_tmpr_c") -> str:
    """Check whether a temperature is physically plausible, to catch sensor error codes. Null input yields null."""
    return (
        f"({temperature} >= {MIN_VALID_TEMP_C} AND {temperature} <= {MAX_VALID_TEMP_C})"
    )


def band_top(
    temperature: str,
    width: int = 5,
    lowest: int = MIN_VALID_TEMP_C,
    highest: int = MAX_VALID_TEMP_C,
) -> str:
    """Return the upper bound of a temperature's band, after clamping the temperature to ``[lowest, highest]``."""
    clamped = f"least(greatest({temperature}, {lowest}), {highest})"
    return f"IF({temperature} IS NULL, NULL, int(ceil({clamped} / {width}) * {width}))"


def parse_json_with_sentinel(text: str, schema: str) -> str:
    """Parse text as the first element of a JSON array ending in a sentinel. Unwrap it with ``extract_single_object``.

    On its own, ``from_json`` stops at the closing brace and ignores trailing content. Inside an array, trailing
    content either makes the JSON malformed or displaces the sentinel.
    """
    wrapped_json = f"""concat('[', {text}, ',{{"_end":{_JSON_SENTINEL}}}]')"""
    return f"from_json({wrapped_json}, 'ARRAY<STRUCT<{schema}, _end BIGINT>>', {_STRICT_JSON_OPTIONS})"


def extract_single_object(parsed: str) -> str:
    """Unwrap a ``parse_json_with_sentinel`` result. Null unless the input was exactly one well-formed JSON object."""
    # Referencing the whole array also stops Spark from splitting it below a generator, which is buggy in Spark 4.1.
    return f"IF(size({parsed}) = 2 AND get({parsed}, 1)._end = {_JSON_SENTINEL}, get({parsed}, 0), NULL)"
