"""Positions marked per document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.operators.filters import id_filter, may_hold
from hearthledger.sources.tables import stored


def with_marks(docs: DataFrame, marks: DataFrame, only: bool = False) -> DataFrame:
    """Add to each document (doc_id, ...) the positions that ``marks`` (doc_id, pos) has for it.

    The new column ``marks`` is an array, null without marks. Only documents
    with marks are shuffled. ``only``: leave out the others.
    """
    lists = stored(marks.groupBy("doc_id").agg(F.collect_list("pos").alias("marks")), "marks")
    bits = id_filter(lists, "doc_id")
    hit = may_hold(bits, F.col("doc_id"))
    joined = docs.where(hit).join(lists, "doc_id", "inner" if only else "left")
    if only:
        return joined
    rest = docs.where(~hit).withColumn("marks", F.lit(None).cast("array<int>"))
    return joined.select(*rest.columns).unionByName(rest)
