"""A profile table updated with signed deltas, for streams that both add and retract counts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staymix.functions.stays import has_nonzero_count, total
from staymix.operators.profiles import add_up, to_profile
from staymix.schemas import GROUP, PROFILE_SCHEMA
from staymix.sources.keyed_table import KeyedTable
from staymix.sources.scratch import cached


def make_profile_delta_writer(
    spark: SparkSession, table: str
) -> Callable[[DataFrame, int], None]:
    """Return a micro-batch writer that merges count deltas into the profile and deletes groups with no bookings left."""
    profile_table = KeyedTable(spark, table, PROFILE_SCHEMA, GROUP)

    def write_deltas(deltas: DataFrame, batch_id: int) -> None:
        with cached(add_up(deltas, *GROUP).filter(has_nonzero_count())) as net_deltas:
            profile_table.merge(
                net_deltas, to_profile, batch_id, delete_if=f"{total()} = 0"
            )

    return write_deltas


def read_profile_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the current profile."""
    return KeyedTable(spark, table, PROFILE_SCHEMA, GROUP).read()
