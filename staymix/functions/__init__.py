"""Business rules implemented as Spark SQL expressions.

Each function takes column names or SQL expression strings and returns a SQL string for ``selectExpr``, ``where`` or
``expr``. The results are composable, also work in ``spark.sql``, and need only one JVM call regardless of size.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Window frame covering all rows before the current row.
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for methods that don't accept SQL strings, such as ``agg``."""
    return [expr(expression) for expression in expressions]


def named_exprs(**expressions: str) -> dict[str, Column]:
    """Convert named SQL expressions to a dict of Columns for ``withColumns``."""
    return {name: expr(expression) for name, expression in expressions.items()}


def evaluate_once(**expressions: str) -> str:
    """Build a select expression that adds the named columns and evaluates them once per row.

    Predicate pushdown inlines a projected expression into each filter condition, which would parse a payload several
    times. Wrapping the expressions in a generator blocks the pushdown.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return f"inline(array(struct({fields})))"


def doubles(values: Iterable[float]) -> str:
    """Build an array literal of doubles with no loss of precision."""
    return f"array({', '.join(f'{float(value)!r}D' for value in values)})"
