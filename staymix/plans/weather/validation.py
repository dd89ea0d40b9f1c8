"""Enforce the weather payload schema. Parsing alone isn't enough, as it silently converts invalid values to null."""

from pyspark.sql import DataFrame, SparkSession

from staymix.functions import evaluate_once
from staymix.functions.dates import ISO_DATE
from staymix.functions.weather import (
    HOTEL_ID,
    parse_json_with_sentinel,
    is_valid_temperature,
    date_text_from_key,
    hotel_id_from_key,
    extract_single_object,
)
from staymix.outcome import Outcome, report_result
from staymix.schemas import PAYLOAD_FIELD_TYPES
from staymix.sources.locations import require_no_overlap
from staymix.sources.logs import read_log
from staymix.sources.parquet import write_validation_results
from staymix.sources.scratch import create_scratch_folder
from staymix.sources.tables import table_path

# Fast path: matches a key and payload in the feed's exact format, with a temperature strictly between -60 and 60
# degrees. A matching payload is known to be valid, so nearly all records skip the much slower JSON type checks.
_VALID_RECORD_PATTERN = (
    r'^([-\d]+)/([-\d]+) \{"Id":\1,"wthr_date":"\2","avg_tmpr_c":-?[1-5]?\d(\.\d{1,20})?,'
    r'"year":"\d+","month":"\d+","day":"\d+"\}\z'
)
_VALID_KEY_CONDITION = (
    rf"text RLIKE r'^{HOTEL_ID}/{ISO_DATE}\z' AND {hotel_id_from_key('text')} IS NOT NULL "
    f"AND try_cast({date_text_from_key('text')} AS DATE) IS NOT NULL"
)


def _has_type_expr(field: str, type_pattern: str) -> str:
    return f"coalesce(schema_of_variant(payload.{field}), 'VOID') RLIKE r'^({type_pattern})'"


# Payload validation rules in evaluation order, keyed by the fault code reported on failure. An integer that
# exceeds 64 bits is parsed as a decimal of 19 or more digits.
_PAYLOAD_REQUIREMENTS = {
    "malformed": ["payload IS NOT NULL"],
    "missing_field": [
        _has_type_expr("Id", r"BIGINT|DECIMAL\((19|[23]\d),0\)"),
        *(
            _has_type_expr(name, "STRING")
            for name, data_type in PAYLOAD_FIELD_TYPES.items()
            if data_type == "STRING"
        ),
    ],
    "key_mismatch": [
        "text = concat(string(payload.Id), '/', string(payload.wthr_date))"
    ],
    "bad_temperature": [
        _has_type_expr("avg_tmpr_c", "VOID|BIGINT|DECIMAL|DOUBLE"),
        f"coalesce({is_valid_temperature('try_cast(payload.avg_tmpr_c AS DOUBLE)')}, true)",
    ],
}
FAULT_CODES = ["bad_key", *_PAYLOAD_REQUIREMENTS]


def with_fault(log_df: DataFrame) -> DataFrame:
    """Add a ``fault`` column naming each record's first failed check, or null for a valid reading or tombstone.

    Payload fields are parsed as variants to preserve their JSON types.
    """
    flagged_df = log_df.selectExpr(
        "*",
        "string(key) AS text",
        f"value IS NOT NULL AND concat(string(key), ' ', string(value)) NOT RLIKE r'{_VALID_RECORD_PATTERN}' AS suspect",
    )
    variant_schema = ", ".join(f"{name} VARIANT" for name in PAYLOAD_FIELD_TYPES)
    parsed_df = flagged_df.selectExpr(
        "*",
        f"{parse_json_with_sentinel('IF(suspect, string(value), NULL)', variant_schema)} AS parsed",
    )
    when_clauses = " ".join(
        f"WHEN NOT ({' AND '.join(conditions)}) THEN '{fault}'"
        for fault, conditions in _PAYLOAD_REQUIREMENTS.items()
    )
    fault_expr = f"CASE WHEN NOT coalesce({_VALID_KEY_CONDITION}, false) THEN 'bad_key' WHEN NOT suspect THEN NULL {when_clauses} END"
    payload_df = parsed_df.selectExpr(
        "*", f"{extract_single_object('parsed')} AS payload"
    )
    return payload_df.selectExpr(*log_df.columns, evaluate_once(fault=fault_expr))


def validate_log(spark: SparkSession, weather: str, output: str) -> Outcome:
    """Write valid records unchanged, quarantine invalid ones with their original bytes, and report counts per fault.

    The two tables are ``verdict=passed`` and ``verdict=quarantined`` under ``output``, and are written in one pass.
    """
    require_no_overlap(spark, output, weather)
    count_conditions = {fault: f"fault = '{fault}'" for fault in FAULT_CODES}
    quarantined_df, counts = write_validation_results(
        with_fault(read_log(spark, weather)),
        output,
        "fault IS NOT NULL",
        **count_conditions,
    )
    return report_result(quarantined_df, **counts)


def weather_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined weather records and their fault codes."""
    result = validate_log(
        spark,
        table_path(data_dir, "weather_log"),
        create_scratch_folder(spark, "log-validation"),
    )
    return result.rows.selectExpr(
        "log_partition", "log_offset", "string(key) AS key", "fault"
    )
