"""Build per-delivery results from micro-batches that may not align with delivery boundaries.

A delivery's files land seconds apart, so it may span several micro-batches, while a backlog puts several deliveries
in one. A job therefore writes each micro-batch's rows to a journal partitioned by delivery, and then publishes the
updated deliveries from that journal. A manifest per micro-batch records which batches contain the latest delivery,
so older partitions are neither listed nor read unless an older delivery changes.
"""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame

from staymix.sources import files
from staymix.sources.parquet import write_batch
from staymix.streaming.run import Run


@dataclass(frozen=True)
class Journal:
    """The delivery numbers updated by a micro-batch (``touched``), and journal ``rows`` with their ``batch_id``.

    The rows fully cover the earliest updated delivery and every later one. They contain the full history unless the
    micro-batch is ``in_order``, meaning that it updated no delivery older than the latest one already seen.
    """

    rows: DataFrame
    touched: list[int]
    in_order: bool

    @property
    def affected(self) -> str:
        """SQL predicate for deliveries whose cumulative results may have changed: the earliest updated one onward."""
        return f"delivery_no >= {min(self.touched)}L"


def append_to_journal(
    batch_df: DataFrame, batch_id: int, run: Run, name: str
) -> Journal | None:
    """Append a micro-batch and return the named journal, or None for an empty batch. Must be called for every batch."""
    spark = batch_df.sparkSession
    path = f"{run.checkpoint}/journals/{name}"
    write_batch(batch_df, batch_id, path, "delivery_no")
    partitions = (
        folder.partition("=")
        for folder in files.list_folder(spark, f"{path}/batch_id={batch_id}")
    )
    updated_deliveries = [
        int(value) for column, _, value in partitions if column == "delivery_no"
    ]

    previous_entries = (
        json.loads(files.read_text(spark, f"{path}-newest/{batch_id - 1}.json"))
        if batch_id
        else []
    )
    entries = [
        *previous_entries,
        *([delivery_no, batch_id] for delivery_no in updated_deliveries),
    ]
    if not files.exists(spark, manifest_path := f"{path}-newest/{batch_id}.json"):
        files.publish_text(
            spark,
            manifest_path,
            json.dumps([entry for entry in entries if entry[0] == max(entries)[0]]),
        )
    if not updated_deliveries:
        return None

    in_order = all(
        delivery_no <= min(updated_deliveries) for delivery_no, _ in previous_entries
    )
    recent_paths = [
        f"{path}/batch_id={entry_batch_id}/delivery_no={delivery_no}"
        for delivery_no, entry_batch_id in entries
        if delivery_no in updated_deliveries
    ]
    reader = spark.read.schema(
        batch_df.selectExpr("*", "0L AS batch_id").schema
    ).option("basePath", path)
    return Journal(
        reader.parquet(*(recent_paths if in_order else [path])),
        updated_deliveries,
        in_order,
    )
