"""Sample labelled documents for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

MAX_LABELS = 100_000


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_column: str, max_labels: int
) -> DataFrame:
    """Return ``text`` and ``label`` for a hash-based sample of at most ``max_labels`` labelled document ids.

    Null ids and labels other than 0 and 1 are ignored. An id with conflicting labels resolves to 1. The limit keeps
    the labels small enough to broadcast, which avoids shuffling the text.
    """
    valid_labels = labels.select("doc_id", col(label_column).cast("int").alias("label"))
    valid_labels = (
        valid_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    if (label_count := valid_labels.count()) > max_labels:
        sample_key = pmod(xxhash64("doc_id"), lit(label_count))
        valid_labels = (
            valid_labels.filter(sample_key < 2 * max_labels)
            .orderBy(sample_key, "doc_id")
            .limit(max_labels)
        )
    texts = documents.selectExpr("doc_id", "coalesce(text, '') AS text")
    return texts.join(broadcast(valid_labels), "doc_id").select("text", "label")
