"""Drawing a bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """`text` and `label` of about `limit` labelled documents, or of all if there are fewer.

    The ids are drawn by their hash, so the same tables give the same sample. NULL labels and ids
    are left out; of several labels for one document the largest counts. The drawn ids are joined
    by broadcast: `limit` bounds their number whatever the size of the tables.
    """
    known = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").cast("long").alias("__id"))
        .agg(F.max(label).cast("int").alias("label"))
    )
    n = known.count()
    if n > limit:
        known = known.where(F.pmod(F.xxhash64("__id"), F.lit(1_000_000)) < int(1_000_000 * limit / n))
    text = docs.select(F.col("doc_id").cast("long").alias("__id"), F.col("text").cast("string"))
    return text.join(F.broadcast(known), "__id").select("text", "label")
