"""Exact search for the vectors with the largest inner product with each query.

The coordinates of a vector fall into ``SLICES`` groups, and a score is the sum of one partial score
per group.  Vectors and queries are dealt into blocks of bounded size, every block of vectors meets
every block of queries, and three phases find the best ``k``:

1. every block lists, for each query and coordinate group, its ``k`` best partial scores; the
   ``k``-th best total among all listed entries is a score that the answer cannot fall below;
2. this cutoff travels back to the blocks with its query, and a block collects the entries that reach
   a uniform share of it in at least one coordinate group, which every sufficient entry must;
3. totals are computed for the collected entries alone, and the best ``k`` remain.

A block answers with at most ``k`` rows per query, so equal vectors, however many, cost no more than
others.  Ties go to the smaller identifier.

Defined results: vectors that are NULL, empty, or hold a NULL or non-finite component take no part,
neither as queries nor as candidates.  A shorter vector counts as padded with zeros.  Scores are exact
while they stay below 2**53.  With fewer than ``k`` candidates all are returned.  Repeated rows count once, as
queries and as candidates.  Empty tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.session import input_path

SLICES = 4
VECTOR_BLOCK = 2048
QUERY_BLOCK = 1024
PAIR_FIELDS = "query_id bigint, vec_id bigint, score double"


def usable(vector: Column) -> Column:
    """True for a vector that is present, not empty, and finite in every component."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~odd, F.lit(False))


def blocks(rows: DataFrame, total: int, size: int, name: str) -> DataFrame:
    """Rows dealt at random into blocks of about ``size``, each block an array of its distinct rows."""
    number = F.pmod(F.xxhash64("id"), F.lit(total // size + 1)).cast("int")
    return rows.groupBy(number.alias(f"{name}_block")).agg(F.collect_set(F.struct(*rows.columns)).alias(name))


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """One row per vector, padded with zeros up to ``width``."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def partial_scores(queries: pa.StructArray, vectors: pa.StructArray) -> np.ndarray:
    """Partial scores by coordinate group, query and vector."""
    q, v = queries.field("vector"), vectors.field("vector")
    width = max(int(np.diff(x.offsets.to_numpy()).max()) for x in (q, v))
    q, v = matrix(q, width), matrix(v, width)
    cuts = np.linspace(0, width, min(SLICES, width) + 1).astype(int)
    return np.stack([q[:, a:b] @ v[:, a:b].T for a, b in zip(cuts[:-1], cuts[1:])])


def best_rows(query: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best entries of each query, ties to the smaller identifier."""
    order = np.lexsort((vec_ids, -scores, query))
    ordered = query[order]
    rank = np.arange(len(order)) - np.searchsorted(ordered, ordered, side="left")
    return order[rank < k]


def local_lists(partial: np.ndarray, allowed: np.ndarray, cutoffs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Entries among the ``k`` best of a query in some coordinate group."""
    listed = np.zeros(allowed.shape, dtype=bool)
    for scores in partial:
        scores = np.where(allowed, scores, -np.inf)
        top = np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]
        np.put_along_axis(listed, top, True, axis=1)
    return np.nonzero(listed & allowed)


def sufficient_entries(partial: np.ndarray, allowed: np.ndarray, cutoffs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Entries that reach a uniform share of the cutoff in at least one coordinate group."""
    return np.nonzero((partial.max(axis=0) * len(partial) >= cutoffs[:, None]) & allowed)


def search(pairs: DataFrame, choose: Callable, k: int) -> DataFrame:
    """For each pair of blocks, the ``k`` best totals of each query among the entries chosen."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                queries, vectors = (batch.column(name).slice(i, 1).flatten() for name in ("queries", "vectors"))
                queries, vectors = (pa.StructArray.from_arrays(x.flatten(), fields=list(x.type)) for x in (queries, vectors))
                query_ids, vec_ids = (x.field("id").to_numpy() for x in (queries, vectors))
                partial = partial_scores(queries, vectors)
                cutoffs = queries.field("cutoff").to_numpy(zero_copy_only=False)
                query, vector = choose(partial, query_ids[:, None] != vec_ids[None, :], cutoffs, k)
                scores = partial[:, query, vector].sum(axis=0)
                kept = best_rows(query, vec_ids[vector], scores, k)
                columns = (query_ids[query[kept]], vec_ids[vector[kept]], scores[kept])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    return pairs.mapInArrow(run, PAIR_FIELDS)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best other vectors of each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both tables have ``id`` (bigint) and ``vector`` (array of double).  A vector with the query's own
    identifier is no candidate.
    """
    total, asked = vectors.count(), queries.count()
    vectors, queries = (rows.where(usable(F.col("vector"))).select("id", "vector") for rows in (vectors, queries))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(asked // QUERY_BLOCK)))
    vector_blocks = blocks(vectors, total, VECTOR_BLOCK, "vectors").select("vectors", everywhere.alias("queries_block"))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def best(queries: DataFrame, choose: Callable) -> DataFrame:
        pairs = blocks(queries, asked, QUERY_BLOCK, "queries").join(vector_blocks, "queries_block")
        found = search(pairs.select("queries", "vectors"), choose, k)
        return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)

    listed = best(queries.withColumn("cutoff", F.lit(float("-inf"))), local_lists)
    cutoffs = listed.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("cutoff"))
    with_cutoff = queries.join(cutoffs, "id", "left").fillna(float("-inf"), ["cutoff"])
    return best(with_cutoff, sufficient_entries).select("query_id", "rank", "vec_id", F.col("score").cast("bigint").alias("score"))


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """The five best matches, by integer inner product, of every fiftieth embedding among all others."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    kept = F.when(usable(F.col("embedding")), scaled)
    vectors = spark.read.parquet(input_path(input_dir, "embeddings")).select(F.col("vec_id").alias("id"), kept.alias("vector"))
    return top_k(vectors, vectors.where(F.col("id") % 50 == 0), k=5)
