"""Result type for jobs that report metrics alongside their output rows."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

_log = logging.getLogger("staymix")


@dataclass(frozen=True)
class Outcome:
    """A job's output DataFrame and named metrics, such as row counts or model error."""

    rows: DataFrame
    figures: dict[str, float | None]


def report_result(df: DataFrame, **metrics: float | None) -> Outcome:
    """Log the metrics and return them with the DataFrame as a ``Outcome``."""
    _log.info(", ".join(f"{name}={value}" for name, value in metrics.items()))
    return Outcome(df, metrics)
