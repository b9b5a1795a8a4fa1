"""The best documents for each item of a question set, by the words they share.

Terms are runs of letters, digits and characters outside ASCII, with ASCII letters lower-cased.  A document's
score for an item adds, for each of the item's terms, the term's weight (rare terms weigh more) times a share
that grows with the term's occurrences and shrinks with the document's length.  All of it is integer arithmetic,
so the ranking doesn't depend on how rows are dealt.

A first pass turns texts into postings: the item terms that a document holds, with their counts.  The second
takes documents in batches.  For each item, every term's bitmap marks the documents that hold it, and documents
are grouped by the mask of terms they match.  A mask has a highest possible score, from the largest share of each
of its terms in the batch.  Masks are taken from the highest such score down, until no further one can reach the
task's best documents so far.  Each task returns its best documents of every item, and the best of those remain.

The items are read in blocks of about ``BLOCK_TERMS`` terms, which bounds what is sent to the tasks.

Defined results: items that agree in identifier and text are one item, and those without terms have no documents.
Documents that share no term are left out; equal scores are ranked by identifier, NULL first.  Repeated documents
each take a rank.  Empty tables give an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from wardline.llm.arrow_text import slices, spans_array, text_bytes, word_spans
from wardline.llm.stored import written
from wardline.session import input_path

BEST = 20
BLOCK_TERMS = 200_000
DOCUMENTS_AT_ONCE = 256
NO_ID = np.iinfo(np.int64).min

# Bytes of terms, ASCII letters in lower case; all others become a space.
TERM_BYTES = np.array([ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)] + list(range(128, 256)), dtype=np.uint8)


def terms_of(text: str) -> Counter:
    """The terms of one text with their occurrences."""
    return Counter(TERM_BYTES[np.frombuffer(text.encode(), dtype=np.uint8)].tobytes().split())


def blocks(items: DataFrame, item: str, text: str) -> Iterator[list[tuple[object, Counter]]]:
    """The distinct items with their terms, some at a time."""
    block, size = [], 0
    for row in items.select(item, text).where(F.col(text).isNotNull()).distinct().toLocalIterator():
        block.append((row[0], terms_of(row[1])))
        size += len(block[-1][1])
        if size >= BLOCK_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def postings(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Each document with terms: its number of terms, and which of ``vocabulary`` it holds how often."""
    known = pa.array(vocabulary, pa.large_binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            data = TERM_BYTES[data]
            starts, ends, bounds = word_spans(data, offsets)
            length = np.diff(bounds)
            coded = spans_array(data, starts, ends).dictionary_encode() if len(starts) else None
            term = np.zeros(0, np.int64)
            if coded is not None:
                places = pc.fill_null(pc.index_in(coded.dictionary, value_set=known), -1).to_numpy().astype(np.int64)
                term = places[coded.indices.to_numpy()[::2]]
            owner = np.repeat(np.arange(len(length)), length)[term >= 0]
            found, counts = np.unique(owner * len(vocabulary) + term[term >= 0], return_counts=True)
            edges = np.searchsorted(found, np.arange(len(length) + 1) * len(vocabulary)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(edges), pa.array(x.astype(np.int32))) for x in (found % len(vocabulary), counts)]
            rows = pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(length), *lists], names=["doc", "length", "terms", "counts"])
            yield rows.filter(pa.array(length > 0))

    return docs.mapInArrow(run, "doc bigint, length bigint, terms array<int>, counts array<int>")


class Postings:
    """The postings of a batch of documents, by document and by term, with each posting's share of its term's weight."""

    def __init__(self, batch: pa.RecordBatch, terms: int, documents: int, total_length: int):
        self.ids = pc.fill_null(batch.column("doc"), NO_ID).to_numpy()
        lists = batch.column("terms")
        self.edges = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
        self.terms = lists.flatten().to_numpy()
        counts = batch.column("counts").flatten().to_numpy().astype(np.int64)
        owners = np.repeat(np.arange(len(self.ids)), np.diff(self.edges))
        relative = 75 + 25 * batch.column("length").to_numpy() * documents // total_length
        self.shares = 1_000_000_000 * counts // (1000 * counts + 12 * relative[owners])
        by_term = np.argsort(self.terms, kind="stable")
        self.holders = owners[by_term]
        self.term_edges = np.searchsorted(self.terms[by_term], np.arange(terms + 1))
        self.largest = np.zeros(terms, dtype=np.int64)
        present = np.flatnonzero(np.diff(self.term_edges))
        if len(present):
            self.largest[present] = np.maximum.reduceat(self.shares[by_term], self.term_edges[present])

    def by_mask(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents that hold any of ``terms``, and the highest score their mask allows, highest first."""
        masks = np.zeros((len(terms) // 64 + 1, len(self.ids)), dtype=np.uint64)
        for j, term in enumerate(terms):
            masks[j // 64, self.holders[self.term_edges[term] : self.term_edges[term + 1]]] |= np.uint64(1 << j % 64)
        matched = np.flatnonzero(masks.any(axis=0))
        masks = masks[:, matched]
        group = np.zeros(len(matched), dtype=np.int64)
        for part in masks:
            _, code = np.unique(part, return_inverse=True)
            _, member, group = np.unique(group * (len(matched) + 1) + code, return_index=True, return_inverse=True)
        if not len(matched):
            return matched, matched
        highest = np.zeros(len(member), dtype=np.int64)
        for j, score in enumerate(weights * self.largest[terms]):
            highest += (masks[j // 64, member] >> np.uint64(j % 64) & np.uint64(1)).astype(np.int64) * score
        order = np.argsort(-highest[group], kind="stable")
        return matched[order], highest[group][order]

    def scores(self, documents: np.ndarray, weight_of: np.ndarray) -> np.ndarray:
        size = self.edges[documents + 1] - self.edges[documents]
        start = np.cumsum(size) - size
        place = np.arange(size.sum()) + np.repeat(self.edges[documents] - start, size)
        return np.add.reduceat(weight_of[self.terms[place]] * self.shares[place], start)


def improved(best: tuple[np.ndarray, np.ndarray], found: Postings, terms: np.ndarray, weights: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` best scores and identifiers among ``best`` and the documents of ``found``."""
    documents, highest = found.by_mask(terms, weights)
    weight_of = np.zeros(len(found.largest), dtype=np.int64)
    weight_of[terms] = weights
    at, step = 0, DOCUMENTS_AT_ONCE
    while at < len(documents) and (len(best[0]) < count or highest[at] >= best[0][-1]):
        chosen = documents[at : at + step]
        scores, ids = np.concatenate([best[0], found.scores(chosen, weight_of)]), np.concatenate([best[1], found.ids[chosen]])
        order = np.lexsort((ids, -scores))
        order = order[scores[order] > 0][:count]
        best = scores[order], ids[order]
        at, step = at + step, 2 * step
    return best


def ranked_block(docs: DataFrame, block: list[tuple[object, Counter]], count: int) -> DataFrame:
    """Columns ``number`` (an item's place in ``block``), ``rank``, ``doc`` and ``score``."""
    vocabulary = sorted(set().union(*(terms for _, terms in block)))
    place = {term: i for i, term in enumerate(vocabulary)}
    table = written(postings(docs, vocabulary), "postings")
    documents, total_length = table.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = {r.term: r["count"] for r in table.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator()}
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(vocabulary))], dtype=np.int64)
    queries = []
    for _, terms in block:
        places = np.array([place[term] for term in terms], dtype=np.int64)
        queries.append((places, weight[places] * np.array(list(terms.values()), dtype=np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            if batch.num_rows:
                found = Postings(batch, len(vocabulary), documents, total_length)
                best = [improved(so_far, found, *query, count) for so_far, query in zip(best, queries)]
        number = np.repeat(np.arange(len(queries), dtype=np.int32), [len(scores) for scores, _ in best])
        scores, ids = (np.concatenate(column) for column in zip(*best))
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(ids, mask=ids == NO_ID), pa.array(scores)], names=["number", "doc", "score"])

    found = table.mapInArrow(run, "number int, doc bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "doc"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def search(docs: DataFrame, items: DataFrame, count: int = BEST, key: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """The ``count`` best documents of each item: its identifier, ``rank`` from 1, the document's key and ``score``."""
    spark = docs.sparkSession
    item_type, texts = items.schema[item].dataType, docs.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("text"))
    columns = [item, "rank", F.col("doc").alias(key), "score"]
    found = spark.createDataFrame([], StructType([StructField(item, item_type)])).selectExpr(f"`{item}`", "0 AS rank", f"0L AS `{key}`", "0L AS score")
    for block in blocks(items, item, text):
        names = StructType([StructField("number", IntegerType()), StructField(item, item_type)])
        named = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(block)], names)
        found = found.unionByName(ranked_block(texts, block, count).join(named, "number").select(*columns))
    return found


def benchmark_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """The best documents for each benchmark item, among which copies of the item stand first."""
    return search(*(spark.read.parquet(input_path(input_dir, name)) for name in ("documents", "benchmark")))
