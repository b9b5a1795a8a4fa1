"""Licences of files, from notices in their text and from licence files in the folders above them.

Passages that speak of a licence are compared with known notices, file headers and licence texts by the cosine of
their TF-IDF weights, where rare terms such as a licence's name or version count most.  A passage is a line, a
sentence, a paragraph with its neighbours, a block of comment lines, or the whole of a file named like a licence.
Term frequencies cover all passages of the corpus, each distinct one once.  A file takes the licence of its best
passage.  A file without one inherits from the nearest folder above it that holds a licence file.

Everything is a built-in expression, an aggregate or an equi-join, and long passages travel as their digest.  Small
intermediate tables are checkpointed, which keeps the plans of the later joins short.  Defined results: files with
NULL or empty text have no notice and can only inherit; a file with a NULL path lies in no folder, and its own notice
counts; files that share a path keep their own notices apart; repeated rows come back repeated, and no files give no
rows.  ``licence`` is NULL where nothing is found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.license_texts import HEADERS, NOTICES, TEXTS
from wardline.operators.skew import salted_join
from wardline.session import checkpoint_root

MIN_COSINE = 0.7
NOTICE = r"(?i)licen[sc]e|copyright|public domain|\bCC0\b|\bCC BY"
TERM = r"[a-z0-9]+(?:\.[0-9]+)*"
LICENCE_FILE = r"(?i)^(?:licen[sc]e|copying|unlicense)"
COMMENT_MARK = r"(?m)^[ \t]*+(?:#|//|/?\*|--|;)[#/*;-]*+"
COMMENT_LINES = r"(?m)(?:^[ \t]*+(?:#|//|/?\*|--|;)[^\n]*+\n?+)++"
TEMPLATES = NOTICES + HEADERS + TEXTS


def passages(text: Column, name: Column) -> Column:
    """The parts of a file's text that may hold a licence notice, each distinct one once."""

    def speaking(parts: Column) -> Column:
        return F.filter(parts, lambda part: part.rlike(NOTICE))

    paragraphs = F.split(F.regexp_replace(text, COMMENT_MARK, ""), r"\n[ \t\r]*+\n")
    around = F.transform(paragraphs, lambda part, i: F.when(part.rlike(NOTICE), F.array_join(F.slice(paragraphs, F.greatest(i, F.lit(1)), F.lit(3)), "\n")))
    sentences = F.flatten(F.transform(speaking(paragraphs), lambda part: F.split(part, r"(?<=[.!?])\s+")))
    whole = F.when(name.rlike(LICENCE_FILE), F.array(text)).otherwise(F.array().cast("array<string>"))
    blocks = F.regexp_extract_all(text, F.lit(COMMENT_LINES), F.lit(0))
    parts = F.concat(speaking(F.split(text, "\n")), speaking(sentences), speaking(paragraphs), F.array_compact(around), speaking(blocks), whole)
    return F.array_distinct(parts)


def term_counts(texts: DataFrame) -> DataFrame:
    """How often each term occurs in each ``notice``, the digest of a distinct ``passage``."""
    terms = F.explode(F.regexp_extract_all(F.lower("passage"), F.lit(TERM), F.lit(0)))
    return texts.select("notice", terms.alias("term")).groupBy("notice", "term").agg(F.count("*").alias("n"))


def matched_notices(passages: DataFrame) -> DataFrame:
    """The digest of each distinct ``passage`` with the licence and cosine of the most similar template."""
    known = F.explode(F.array(*(F.struct(F.lit(i).alias("licence"), F.lit(text).alias("passage")) for i, text in TEMPLATES)))
    templates = passages.sparkSession.range(1).select(known.alias("t")).select("t.*").withColumn("notice", F.md5("passage"))
    texts = passages.select("notice", "passage").unionByName(templates.select("notice", "passage")).dropDuplicates(["notice"])
    counts = term_counts(texts).checkpoint()
    rarity = counts.groupBy("term").agg(F.count("*").alias("texts"))
    total = counts.select(F.count_distinct("notice").alias("total"))
    rarity = rarity.join(F.broadcast(total)).select("term", (1 + F.log((F.col("total") + 1) / (F.col("texts") + 1))).alias("idf"))
    weights = salted_join(counts, rarity, "term").select("notice", "term", (F.col("n") * F.col("idf")).alias("weight")).checkpoint()
    norms = weights.groupBy("notice").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    unit = weights.join(norms, "notice").select("notice", "term", (F.col("weight") / F.col("norm")).alias("weight"))
    wanted = unit.join(F.broadcast(templates), "notice").select("licence", F.col("notice").alias("template"), "term", F.col("weight").alias("wanted"))
    cosines = unit.join(F.broadcast(wanted), "term").groupBy("notice", "licence", "template").agg(F.sum(F.col("weight") * F.col("wanted")).alias("cosine"))
    best = cosines.groupBy("notice").agg(F.max(F.struct("cosine", "licence")).alias("best"))
    return best.where(F.col("best.cosine") >= MIN_COSINE).select("notice", "best").checkpoint()


def folders_above(folder: Column) -> Column:
    """The folder itself and all above it, down to the root, whose name is empty."""
    parts = F.filter(F.split(folder, "/"), lambda part: part != "")
    return F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def scan(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """Every file's path with its ``licence``, the ``cosine`` of the notice and the ``found_in`` folder.

    ``found_in`` is NULL for a licence that the file itself states.
    """
    checkpoint_root(files.sparkSession)
    full, content = F.col(path), F.col(text)
    name, folder = F.regexp_extract(full, "[^/]*$", 0), F.regexp_replace(full, "/?[^/]*$", "")
    file = F.concat_ws(" ", F.coalesce(F.md5(full), F.lit("")), F.coalesce(F.md5(content), F.lit("")))
    spoken = F.explode(passages(content, F.coalesce(name, F.lit(""))))
    noted = files.where(content.rlike(NOTICE)).select(file.alias("file"), spoken.alias("passage"))
    noted = noted.withColumn("notice", F.md5("passage")).checkpoint()
    matched = salted_join(noted.select("file", "notice"), matched_notices(noted), "notice")
    own = matched.groupBy("file").agg(F.max("best").alias("own"))

    placed = files.select(file.alias("file"), full.alias("path"), F.element_at(folders_above(folder), -1).alias("folder"), name.alias("name"))
    placed = placed.join(own, "file", "left").drop("file").checkpoint()
    licensed = placed.where(F.col("name").rlike(LICENCE_FILE) & F.col("own").isNotNull())
    licensed = licensed.groupBy(F.col("folder").alias("found_in")).agg(F.max("own").alias("inherited")).checkpoint()
    climbing = placed.select("folder").distinct().select("folder", F.explode(folders_above(F.col("folder"))).alias("found_in")).checkpoint()
    nearest = F.max_by(F.struct("inherited", "found_in"), F.length("found_in"))
    above = salted_join(climbing, licensed, "found_in").groupBy("folder").agg(nearest.alias("above")).checkpoint()
    found = salted_join(placed, above, "folder", "left")
    chosen = F.coalesce("own", "above.inherited")
    source = F.when(F.col("own").isNull(), F.col("above.found_in"))
    return found.select(F.col("path").alias(path), chosen["licence"].alias("licence"), chosen["cosine"].alias("cosine"), source.alias("found_in"))
