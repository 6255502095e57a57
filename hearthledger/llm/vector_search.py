"""Exact search for the vectors with the largest inner product.

Queries and candidates are packed into matrices. Every query matrix meets
every candidate matrix once; their product gives all scores of the tile, of
which only each query's best are kept. Lists are merged per task before the
shuffle and once more after it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from hearthledger.sources.tables import stored


QUERY_TILE = 1024
CANDIDATE_TILE = 4096
# Candidates in one group of tiles; each group gets its own copy of the queries.
GROUP_ROWS = 1 << 16

_MOST = np.finfo(np.float64).max


def _tiles(rows: int, scale: int):
    """Rows (size, ids, values): matrices of up to ``rows`` vectors of equal size, by ascending id."""
    schema = pa.schema([("size", pa.int32()), ("ids", pa.binary()), ("values", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.column("vec_id").to_numpy(), batch.column("vector")
            sizes = vectors.value_lengths().to_numpy()
            for size in np.unique(sizes):
                which = np.flatnonzero(sizes == size)
                which = which[np.argsort(ids[which], kind="stable")]
                for at in range(0, len(which), rows):
                    own = which[at : at + rows]
                    with np.errstate(over="ignore"):
                        # Components near the largest double would become infinite; their scores end at the limits of a long anyway.
                        values = np.clip(np.floor(vectors.take(pa.array(own)).flatten().to_numpy() * scale), -_MOST, _MOST)
                    yield pa.record_batch([pa.array([size], pa.int32()), [ids[own].tobytes()], [values.tobytes()]], schema=schema)

    return run


def _scores(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    bound = np.abs(x).max(initial=0) * np.abs(y).max(initial=0) * max(1, x.shape[1])
    if bound < 2**53:
        return x @ y.T  # whole numbers of this size are exact in double precision
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(x) @ whole(y).T, -(2**63), 2**63 - 1).astype(np.int64)


def _best(k: int):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                size = batch.column("size")[row].as_py()
                ids = [np.frombuffer(batch.column(c)[row].as_buffer(), np.int64) for c in ("query_ids", "ids")]
                x, y = (
                    np.frombuffer(batch.column(c)[row].as_buffer(), np.float64).reshape(len(i), size)
                    for c, i in zip(("query_values", "values"), ids, strict=True)
                )
                scores = _scores(x, y)
                other = ids[0][:, None] != ids[1][None, :]
                keep = min(k + 1, len(ids[1]))  # one more, as the query itself may be among them
                least = np.partition(scores, len(ids[1]) - keep, axis=1)[:, len(ids[1]) - keep]
                q, c = np.nonzero((scores >= least[:, None]) & other)
                order = np.lexsort((c, -scores[q, c], q))
                q, c = q[order], c[order]
                rank = np.arange(len(q)) - np.searchsorted(q, q)
                q, c = q[rank < k], c[rank < k]
                yield pa.record_batch([ids[0][q], ids[1][c], scores[q, c].astype(np.int64)], schema=schema)

    return run


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query vector.

    ``vectors`` has vec_id (long) and embedding (array of numbers); rows that
    meet ``is_query`` are the queries, all rows are candidates, a query's own
    excepted. Each component x counts as floor(scale * x), which makes scores
    exact whole numbers. Returns query_id, rank (from 1), vec_id and score;
    of equal scores the smaller vec_id comes first.

    Vectors that are null or hold a null or non-finite component take no
    part, nor do rows with a null vec_id. An id that occurs in several rows
    counts once, with the smallest of its vectors. Only vectors of the same
    size are compared. Scores beyond the range of long are its end. Other
    columns are ignored.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(
        vectors.select("*", F.col("embedding").cast("array<double>").alias("vector"))
        .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite)
        .select(
            F.col("vec_id").cast("long").alias("vec_id"),
            "vector",
            F.coalesce(is_query, F.lit(False)).alias("query"),
        )
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"), F.max("query").alias("query")),
        "vectors",
    )
    groups = max(8, -(-rows.count() // GROUP_ROWS))
    columns = "size int, ids binary, values binary"
    candidates = (
        rows.select("vec_id", "vector").mapInArrow(_tiles(CANDIDATE_TILE, scale), columns)
        .withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(groups)))
    )
    queries = (
        rows.where("query").select("vec_id", "vector").mapInArrow(_tiles(QUERY_TILE, scale), columns)
        .select("size", F.col("ids").alias("query_ids"), F.col("values").alias("query_values"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("part"))
    )
    lists = candidates.join(queries, ["size", "part"]).mapInArrow(_best(k), "query_id long, vec_id long, score long")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
