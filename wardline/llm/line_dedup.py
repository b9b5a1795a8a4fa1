"""Removal of lines that repeat an earlier line of the corpus, up to a few words.

Lines are compared as sequences of words.  Of equal lines the earliest stays, by document and place.  A
line of ``MIN_WORDS`` or more words also goes if an earlier line differs from it by few words changed,
added or left out: one, or one for every ``WORDS_PER_EDIT`` words of the line if that is more.

Lines that are allowed one edit are found by their deletion neighbourhoods: every variant of a line with one word
deleted is hashed to a key, and lines with an equal variant meet.  The kind of a variant and the place of
the deletion are part of what must be equal, and a second, independent hash is compared, which verifies an
edit distance of one.  A variant per word would be many times the corpus.  Two lines one edit apart agree in
their first or in their last half, so only lines that share a half with another line emit variants.

Lines that are allowed more meet at a run of ``RUN`` words.  All runs have one order, in which frequent ones come
last, and a line emits its first runs in that order until more of them lie apart than edits are allowed.
Some run that one of two similar lines emits is then untouched by the edits, and the other emits it too.
Lines that share a run with few others are compared with all of them.  Where many meet, each is compared with the
earliest and with the one that has most copies, the original of most changed copies, and only if both are too
different with the others.  Short outlines of the lines rule out nearly all other pairs before they become rows, and
the edit distance of whole lines decides.

Defined results: lines without words stay as they are.  NULL texts have no lines and stay NULL.  Rows that
agree in identifier and text are one document and share the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.arrow_text import line_spans, slices, text_bytes, word_spans
from wardline.llm.stored import written
from wardline.llm.word_hashes import BASES, SequenceHashes, as_long, mixed, sequence_hashes, word_hashes
from wardline.session import input_path

MIN_WORDS = 8
FILTER_BITS = 1 << 30
WORDS_PER_EDIT = 10
RUN = 5
SAMPLED = 32
MAX_FREQUENT = 100_000
MANY = 16
LINES_IN_SHARE = 50_000
RUNS_AT_ONCE = 4_000_000
WHOLE, SHORTENED, CHANGED, TOO_SHORT = 0, 1, 2, 3


def halves(hashes: SequenceHashes, first: np.ndarray, last: np.ndarray) -> pa.Array:
    """Keys of which any two lines one edit apart share one; none for short lines and those that are allowed more."""
    n = last - first
    keys = []
    for half in ((n - 1) // 2, (n - 2) // 2):
        half = np.maximum(half, 0)
        keys += [mixed(hashes.run(first, first + half), 1), mixed(hashes.run(last - half, last), 2)]
    long_enough = (n >= MIN_WORDS - 1) & (n <= 2 * WORDS_PER_EDIT)
    values = np.stack(keys, axis=1)[long_enough].ravel()
    offsets = np.concatenate([[0], np.cumsum(4 * long_enough)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), as_long(values))


def frequent_runs(docs: DataFrame) -> np.ndarray:
    """Runs of words that are frequent in a sample of ``docs``, sorted.

    They only decide which runs lines meet at, and so the effort, never the result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            starts, ends, _ = word_spans(data, offsets)
            hashes = SequenceHashes(word_hashes(data, starts, ends), BASES[0])
            at = np.arange(max(len(starts) - RUN + 1, 0))
            yield pa.RecordBatch.from_arrays([as_long(hashes.run(at, at + RUN))], names=["run"])

    sample = docs.where(F.pmod(F.xxhash64("doc"), F.lit(SAMPLED)) == 0).select("text")
    counted = sample.mapInArrow(run, "run bigint").groupBy("run").count().where("count > 2")
    most = counted.orderBy(F.desc("count"), "run").limit(MAX_FREQUENT).select("run").toArrow()
    return np.sort(most.column("run").to_numpy().view(np.uint64))


def outlast(emitted: np.ndarray, bounds: np.ndarray, edits: np.ndarray) -> np.ndarray:
    """Whether more of the emitted runs of each line lie apart than it has edits, so that one stays untouched.

    The runs of line ``i``, one for each place, are those from ``bounds[i]`` up to ``bounds[i + 1]``.
    """
    chosen = np.flatnonzero(emitted)
    following = np.full(len(emitted) + RUN + 1, len(emitted))
    following[: chosen[-1] + 1 if len(chosen) else 0] = np.repeat(chosen, np.diff(chosen, prepend=-1))
    at, end, active = bounds[:-1].copy(), bounds[1:], np.arange(len(edits))
    apart = np.zeros(len(edits), dtype=np.int64)
    while len(active):
        at[active] = following[at[active]]
        active = active[at[active] < end[active]]
        apart[active] += 1
        at[active] += RUN
        active = active[apart[active] <= edits[active]]
    return apart > edits


def telling_runs(hashes: SequenceHashes, first: np.ndarray, last: np.ndarray, frequent: np.ndarray) -> pa.Array:
    """Runs of which any two lines within the allowed edits share one; none for lines that are allowed one edit."""
    # A line may be compared with one that is longer by the edits which that one is allowed.
    edits = (last - first) // (WORDS_PER_EDIT - 1)
    lines = np.flatnonzero(edits > 1)
    count = last[lines] - first[lines] - RUN + 1
    bounds = np.concatenate([[0], np.cumsum(count)])
    each = np.repeat(np.arange(len(lines)), count)
    at = np.arange(bounds[-1]) - bounds[each] + first[lines][each]
    runs = hashes.run(at, at + RUN)
    rank = mixed(runs, 3) >> np.uint64(1)
    if len(frequent):
        known = frequent[np.minimum(np.searchsorted(frequent, runs), len(frequent) - 1)] == runs
        rank |= known.astype(np.uint64) << np.uint64(63)
    # A text of 2 GB has fewer than 2**26 such lines.  Of equal ranks, the earlier place comes first in either line.
    order = np.argsort(each.astype(np.uint64) << np.uint64(38) | rank >> np.uint64(26), kind="stable")
    number = np.empty(len(order), dtype=np.int64)
    number[order] = np.arange(len(order)) - bounds[each]
    taken, most = edits[lines] + 1, count
    while (most - taken > most // 8).any():
        middle = np.minimum((taken + most) // 2, 2 * taken)
        enough = outlast(number < middle[each], bounds, edits[lines])
        taken, most = np.where(enough, taken, np.minimum(middle + 1, most)), np.where(enough, middle, most)
    chosen = order[np.arange(len(order)) - bounds[each] < most[each]]
    owners, runs = lines[each[chosen]], runs[chosen]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owners[1:] != owners[:-1])
    sizes = np.bincount(owners[new], minlength=len(first))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), as_long(runs[new]))


def outlines(words: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.Array:
    """A bitmap of each line in which every word toggles a bit, empty for lines that are allowed one edit.

    An edit changes at most two bits of the bitmap, which has at least two bits for a word.
    """
    count = last - first
    count = np.where(count // (WORDS_PER_EDIT - 1) > 1, count, 0)
    longs = np.where(count, 2 ** np.ceil(np.log2(np.maximum(count, 64) / 32)).astype(np.int64), 0)
    edges, map_edges = (np.concatenate([[0], np.cumsum(size)]) for size in (count, longs))
    chosen = words[np.arange(edges[-1]) + np.repeat(first - edges[:-1], count)]
    slot = (chosen % np.repeat(64 * longs, count).astype(np.uint64)).astype(np.int64) + np.repeat(64 * map_edges[:-1], count)
    bits = np.packbits((np.bincount(slot, minlength=64 * map_edges[-1]) & 1).astype(np.uint8)).view(np.uint64)
    return pa.ListArray.from_arrays(pa.array(map_edges.astype(np.int32)), as_long(bits))


def distinct_lines(docs: DataFrame) -> DataFrame:
    """Every distinct line with the ``place`` where it occurs first, its copies, number of words, half keys, runs and outline.

    ``docs`` has the columns ``doc`` (identifier and text hash) and ``text``.
    """
    frequent = frequent_runs(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            starts, ends, _ = word_spans(data, offsets)
            words = word_hashes(data, starts, ends)
            hashes = [SequenceHashes(words, base) for base in BASES]
            line_starts, line_ends, owners = line_spans(data, offsets)
            numbers = np.arange(len(owners)) - np.searchsorted(owners, owners)
            first, last = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
            wordy = last > first
            owners, numbers, first, last = (x[wordy] for x in (owners, numbers, first, last))
            columns = [batch.column("doc").take(pa.array(owners)), pa.array(numbers.astype(np.int32))]
            columns += [as_long(h.run(first, last)) for h in hashes] + [halves(hashes[0], first, last)]
            columns += [telling_runs(hashes[0], first, last, frequent), outlines(words, first, last), pa.array((last - first).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc", "line", "hash", "check", "halves", "runs", "bitmap", "words"])

    kind = docs.schema["doc"].dataType.simpleString()
    arrays = "halves array<bigint>, runs array<bigint>, bitmap array<bigint>"
    lines = docs.mapInArrow(run, f"doc {kind}, line int, hash bigint, check bigint, {arrays}, words int")
    same = (F.any_value(name).alias(name) for name in ("halves", "runs", "bitmap", "words"))
    return lines.groupBy("hash", "check").agg(F.min(F.struct("doc", "line")).alias("place"), F.count("*").alias("copies"), *same)


def possibly_among(docs: DataFrame, chosen: DataFrame, salt: int = 0) -> DataFrame:
    """The rows whose ``doc`` is in the stored table ``chosen``, and few others, without a shuffle.

    A bitmap with eight bits for each chosen row says which hashes occur; with another ``salt``, other rows pass it
    by chance.  Where it would exceed ``FILTER_BITS``, all rows are returned.  An exact join that follows should be an
    inner one, because Spark moves a semi-join before this filter and then shuffles all rows.
    """
    bits = max(8 * chosen.count(), 1)
    if bits > FILTER_BITS:
        return docs
    slot = F.pmod(F.xxhash64("doc", F.lit(salt)), F.lit(bits))
    maps = chosen.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    # As numbers, because reading one byte of a binary value copies all of it.
    numbers = F.transform(F.sequence(F.lit(0), F.lit(511)), lambda i: F.conv(F.hex(F.substring("bits", 8 * i + 1, F.lit(8))), 16, -10).cast("bigint"))
    maps = maps.select("bucket", numbers.alias("bits"))
    at = F.bitmap_bit_position(slot).cast("int")
    is_set = F.getbit(F.get("bits", F.shiftright(at, 6)), at.bitwiseAND(63).bitwiseXOR(F.lit(56))) == 1
    return docs.withColumn("bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(maps), "bucket").where(is_set).select(*docs.columns)


def lines_at(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The ``place`` and ``text`` of each line in the stored table ``places``, and of few others, without a shuffle."""
    holding = possibly_among(docs, places.select("place.doc"))
    lines = holding.select("doc", F.posexplode(F.split("text", "\n")).alias("line", "text")).select(F.struct("doc", "line").alias("doc"), "text")
    wanted = places.select(F.col("place").alias("doc"))
    return possibly_among(possibly_among(lines, wanted), wanted, salt=1).withColumnRenamed("doc", "place")


def variants(lines: DataFrame) -> DataFrame:
    """Hashed variants of the ``text`` of each line: the line itself, shortened and changed by a word.

    Lines without words and those that are always allowed more than one edit have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            starts, ends, bounds = word_spans(data, offsets)
            hashes = sequence_hashes(data, starts, ends)
            fitting = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) <= 2 * WORDS_PER_EDIT))
            first, last = bounds[fitting], bounds[fitting + 1]
            short = last - first < MIN_WORDS
            each = np.repeat(np.arange(len(first)), np.where(short, 0, last - first))
            inside = np.arange(len(each)) - np.searchsorted(each, each)
            start, end = first[each], last[each]
            keys = []
            for h in hashes:
                shorter = h.without(start, end, start + inside)
                keys.append(as_long(np.concatenate([h.run(first, last), shorter, mixed(shorter, inside + 1)])))
            line = np.concatenate([np.arange(len(first)), each, each])
            kinds = np.repeat(np.array([SHORTENED, CHANGED], dtype=np.int32), len(each))
            kinds = np.concatenate([np.where(short, TOO_SHORT, WHOLE).astype(np.int32), kinds])
            yield pa.RecordBatch.from_arrays([*keys, pa.array(kinds), batch.column("place").take(pa.array(fitting[line]))], names=["variant", "check", "kind", "place"])

    return lines.mapInArrow(run, f"variant bigint, check bigint, kind int, place {lines.schema['place'].dataType.simpleString()}")


def near_repeats(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Places of distinct lines that an earlier line comes within one edit of."""
    keyed = lines.select("place", F.explode(F.array_distinct("halves")).alias("doc"))
    shared = written(keyed.groupBy("doc").count().where("count > 1").select("doc"), "shared_halves")
    candidates = written(possibly_among(keyed, shared).join(shared, "doc").select("place").distinct(), "candidate_lines")
    found = written(variants(lines_at(docs, candidates)), "variants")
    shorter_or_whole = F.col("kind").isin(WHOLE, TOO_SHORT)
    earliest = found.groupBy("variant", "check").agg(
        F.min(F.when(F.col("kind") != SHORTENED, F.col("place"))).alias("whole_or_changed"),
        F.min(F.when(~shorter_or_whole, F.col("place"))).alias("shortened_or_changed"),
        F.count("*").alias("lines"),
    )
    earlier = F.when(F.col("kind") == WHOLE, F.col("shortened_or_changed")).otherwise(F.col("whole_or_changed"))
    met = found.join(earliest.where("lines > 1"), ["variant", "check"])
    return met.where((F.col("kind") != TOO_SHORT) & (earlier < F.col("place"))).select("place").distinct()


def spelled_lines(lines: DataFrame) -> DataFrame:
    """The ``text`` of each line with a character for each word, in two independent spellings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            starts, ends, bounds = word_spans(data, offsets)
            words = word_hashes(data, starts, ends)
            columns = [batch.column("place")]
            for salt in (4, 5):
                letters = mixed(words, salt) % np.uint64(0x10F7FF) + np.uint64(1)
                letters += np.where(letters >= 0xD800, 0x800, 0).astype(np.uint64)  # no surrogates
                spelled = letters.astype("<u4").tobytes().decode("utf-32-le")
                columns.append(pa.array([spelled[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=["place", "spelled", "check"])

    return lines.mapInArrow(run, f"place {lines.schema['place'].dataType.simpleString()}, spelled string, check string")


def may_repeat(line: str, earlier: str) -> Column:
    """Whether ``earlier`` comes before ``line`` and may lie within the edits that ``line`` is allowed."""
    a, b = F.col(line), F.col(earlier)
    edits = F.floor(a["words"] / WORDS_PER_EDIT).cast("int")
    edits = F.when(edits > 1, edits).otherwise(-1)
    longer = F.abs(b["words"] - a["words"])
    toggled = F.zip_with(a["bitmap"], b["bitmap"], lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    changed = F.aggregate(toggled, F.lit(0), lambda total, bits: total + bits)
    allowed = 2 * edits - longer
    of_one_size = F.size(a["bitmap"]) == F.size(b["bitmap"])
    # The first part of the bitmaps settles most pairs.
    by_bitmap = ~of_one_size | ((F.bit_count(a["bitmap"][0].bitwiseXOR(b["bitmap"][0])) <= allowed) & (changed <= allowed))
    return (longer <= edits) & (b["place"] < a["place"]) & by_bitmap


def verified(docs: DataFrame, pairs: DataFrame, name: str) -> DataFrame:
    """The places of ``line`` in ``pairs`` that are within the allowed edits of their ``earlier`` line."""
    edits = F.floor(F.col("line.words") / WORDS_PER_EDIT).cast("int").alias("edits")
    pairs = written(pairs.select("line.place", F.col("earlier.place").alias("earlier"), edits).distinct(), f"{name}_pairs")
    places = written(pairs.select("place").unionByName(pairs.select(F.col("earlier").alias("place"))).distinct(), f"{name}_lines")
    spelled = written(spelled_lines(lines_at(docs, places)), f"{name}_spelled")
    before = spelled.select(F.col("place").alias("earlier"), F.col("spelled").alias("spelled_before"), F.col("check").alias("check_before"))
    within = F.expr("levenshtein(spelled, spelled_before, edits) >= 0 AND levenshtein(check, check_before, edits) >= 0")
    return written(pairs.join(spelled, "place").join(before, "earlier").where(within).select("place").distinct(), f"{name}_repeats")


def outlined(rows: DataFrame, outlines: DataFrame, name: str) -> DataFrame:
    """``rows`` with the place in column ``name`` replaced by the whole outline of the line there."""
    found = outlines.select(F.col("place").alias(name), F.struct("place", "words", "bitmap").alias("outline"))
    return rows.join(found, name).drop(name).withColumnRenamed("outline", name)


def shared_runs(lines: DataFrame) -> DataFrame:
    """The runs that more than one of the stored ``lines`` emits, and whether more than ``MANY`` do.

    Runs are dealt by value into shares, whose number grows with the lines, and travel as one array for each share.
    """
    shares = 1 + lines.count() // LINES_IN_SHARE
    least = np.array([i * ((1 << 64) // shares) for i in range(shares)], dtype=np.uint64)

    def dealt(held: list[np.ndarray]) -> pa.RecordBatch:
        runs = np.sort(np.concatenate(held).view(np.uint64))
        needed = np.ones(len(runs), dtype=bool)
        needed[MANY + 1 :] = runs[MANY + 1 :] != runs[: -MANY - 1]
        runs = runs[needed]
        edges = np.append(np.searchsorted(runs, least), len(runs)).astype(np.int32)
        return pa.RecordBatch.from_arrays([pa.array(np.arange(shares, dtype=np.int32)), pa.ListArray.from_arrays(pa.array(edges), as_long(runs))], names=["share", "runs"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch.column("runs").flatten().to_numpy())
            size += len(held[-1])
            if size >= RUNS_AT_ONCE:
                yield dealt(held)
                held, size = [], 0
        if size:
            yield dealt(held)

    def count(share: pa.Table) -> pa.Table:
        runs, lines = np.unique(share.column("runs").combine_chunks().flatten().to_numpy(), return_counts=True)
        return pa.table({"doc": runs[lines > 1], "frequent": lines[lines > 1] > MANY})

    shared = lines.select("runs").mapInArrow(deal, "share int, runs array<bigint>").groupBy("share")
    return shared.applyInArrow(count, "doc bigint, frequent boolean")


def distant_repeats(docs: DataFrame, lines: DataFrame, found: DataFrame) -> DataFrame:
    """Places of distinct lines, beside those ``found``, that an earlier line comes within the allowed edits of."""
    shared = written(shared_runs(lines), "shared_runs")
    keyed = lines.where(F.size("runs") > 0).select(F.explode("runs").alias("doc"), "copies", F.struct("place", "words", "bitmap").alias("line"))
    members = possibly_among(possibly_among(keyed, shared), shared, salt=1).withColumnRenamed("doc", "run")
    members = written(members, "meeting_lines")
    frequent = shared.where("frequent").select(F.col("doc").alias("run"))
    few = members.join(frequent, "run", "left_anti").groupBy("run").agg(F.collect_list("line").alias("lines")).where(F.size("lines") > 1)
    pairs = few.select("lines", F.explode("lines").alias("line")).select("line", F.explode("lines").alias("earlier")).where(may_repeat("line", "earlier"))

    crowded = possibly_among(members.withColumnRenamed("run", "doc"), shared.where("frequent")).withColumnRenamed("doc", "run")
    many = written(crowded.join(frequent, "run"), "crowded_lines")
    place_and_words = F.struct("line.place", "line.words")
    commonest = F.min(F.struct(-F.col("copies"), place_and_words.alias("line")))["line"]
    leaders = many.groupBy("run").agg(F.array_distinct(F.array(F.min(place_and_words), commonest)).alias("leaders"))
    near = (F.abs(F.col("leader.words") - F.col("line.words")) <= F.floor(F.col("line.words") / WORDS_PER_EDIT)) & (F.col("leader.place") < F.col("line.place"))
    led = many.join(leaders.select("run", F.explode("leaders").alias("leader")), "run").where(near)
    led = led.select("line", F.col("leader.place").alias("earlier")).distinct()
    led = outlined(led, many.select("line.*").distinct(), "earlier").where(may_repeat("line", "earlier"))
    near_leaders = verified(docs, pairs.unionByName(led), "leading")

    settled = found.unionByName(near_leaders)
    seeking = many.select("run", "line").join(settled, F.col("line.place") == settled["place"], "left_anti")
    others = seeking.join(many.select("run", F.col("line").alias("earlier")), "run").where(may_repeat("line", "earlier"))
    return near_leaders.unionByName(verified(docs, others, "other"))


def identified(key: str, text: str) -> Column:
    """What tells documents apart, ordered by identifier."""
    return F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("content"))


def kept_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document that keeps lines with words, its ``doc`` and the numbers of those lines."""
    docs = docs.where(F.col(text).isNotNull()).select(identified(key, text).alias("doc"), F.col(text).alias("text"))
    lines = written(distinct_lines(docs), "distinct_lines")
    near = written(near_repeats(docs, lines), "near_repeats")
    repeats = near.unionByName(distant_repeats(docs, lines, near))
    kept = lines.select("place").join(repeats, "place", "left_anti")
    return kept.groupBy("place.doc").agg(F.sort_array(F.collect_list("place.line")).alias("kept_lines"))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, with repeated lines taken out of ``text``."""
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rebuilt = []
            for content, kept in zip(batch.column("text").to_pylist(), batch.column("kept").to_pylist()):
                if content is not None:
                    kept = set(kept or ())
                    content = "\n".join(line for i, line in enumerate(content.split("\n")) if i in kept or not line.strip(" \t\n\v\f\r"))
                rebuilt.append(content)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(rebuilt, pa.string())], names=["row", "text"])

    others = [F.col(f"`{name}`") for name in names if name != text]
    rows = docs.select(F.struct(*others).alias("row"), F.col(text).alias("text"), identified(key, text).alias("doc"))
    kept = kept_lines(docs, key, text).withColumnRenamed("kept_lines", "kept")
    joined = rows.join(kept, "doc", "left").select("row", "text", "kept")
    rebuilt = joined.mapInArrow(run, joined.drop("kept").schema)
    return rebuilt.select(*(F.col("text").alias(name) if name == text else F.col(f"row.`{name}`") for name in names))


def document_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """For every document, how many lines it has and which of those with words stay, counted from 0."""
    docs = spark.read.parquet(input_path(input_dir, "documents"))
    counted = docs.select("doc_id", identified("doc_id", "text").alias("doc"), (F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"))) + 1).alias("n_lines"))
    found = counted.join(kept_lines(docs), "doc", "left")
    return found.select("doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("kept_lines", F.array().cast("array<int>")).alias("kept_lines"))
