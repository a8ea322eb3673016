"""Groups of spelling variants: words that differ by one inserted, deleted or
replaced letter, and the far more frequent word that each is likely to stand for.

Every word is a path in a trie of its letters and in one of its letters reversed.  With
the nodes of both numbered, a pair of numbers stands for a word that lacks one letter
(the node before it, the node after it) or for a whole word (two nodes that meet).
Words share such a pair exactly if they differ by that letter, so an equality join of
integers finds all neighbours.  A pair has at most one word for each letter of the
alphabet, whatever the number of words."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ontrack.llm.components import saved

#: Letters of words; only A-Z are put in lower case.
LETTERS = "[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH = 7
LEAST_OCCURRENCES = 2
#: A word's form occurs at least so many times as often as the word.
FORM_RATIO = 10


def long_runs(text: Column, least_length: int = LEAST_LENGTH) -> Column:
    """All whole runs of at least ``least_length`` letters, A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"{LETTERS}{{{least_length},}}"), F.lit(0))


def word_counts(words: DataFrame, least_occurrences: int = LEAST_OCCURRENCES) -> DataFrame:
    """``word`` and its occurrences ``n``, for words that occur often enough."""
    return (words.where(F.col("word").isNotNull()).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_occurrences))


def common_length(a: str, b: str) -> int:
    """The number of letters that two words share at their start."""
    if b.startswith(a):
        return len(a)
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def trie_nodes(words: DataFrame) -> DataFrame:
    """``word`` (distinct) with ``nodes``, the numbers of the trie nodes on its path,
    from its first letter to its last.

    Words are sorted in parts, and a part numbers the nodes that only its own words
    have.  Nodes that reach over the edge between two parts are those of the letters which
    the words beside it share, so they are numbered before, from one word pair for
    each edge."""
    parts = saved(words.select("word").repartitionByRange("word")
                  .withColumn("part", F.spark_partition_id()), "sorted_words")
    edges = parts.groupBy("part").agg(F.min("word").alias("first"), F.max("word").alias("last")).collect()
    edges.sort(key=lambda edge: edge.first)
    crossing: list[tuple[str, list[int]]] = [("", [])]
    number = 0
    for one, other in zip(edges, edges[1:], strict=False):
        shared = other.first[:common_length(one.last, other.first)]
        known = common_length(crossing[-1][0], shared)
        new = list(range(number + 1, number + 1 + len(shared) - known))
        crossing.append((shared, crossing[-1][1][:known] + new))
        number += len(new)
    crossing.append(("", []))
    sides = {edge.part: (i, crossing[i], crossing[i + 1]) for i, edge in enumerate(edges)}
    shared_sides = words.sparkSession.sparkContext.broadcast(sides)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = None, 0
        for batch in batches:
            paths = []
            for word, of_part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if of_part != part:
                    part = of_part
                    index, (previous, path), (after, path_after) = shared_sides.value[part]
                    number = (index + 1) << 40
                known = common_length(previous, word)
                path = path[:known]
                if known < (ahead := common_length(word, after)):
                    path += path_after[known:ahead]
                new = len(word) - len(path)
                path += range(number, number + new)
                number += new
                previous = word
                paths.append(path)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.list_(pa.int64()))],
                                             names=["word", "nodes"])

    return (parts.repartition("part").sortWithinPartitions("part", "word")
            .mapInArrow(numbered, "word string, nodes array<bigint>"))


def near_words(counts: DataFrame) -> DataFrame:
    """For each word with near words, those that differ from it by exactly one
    inserted, deleted or replaced letter: ``n_near``, their number, and ``best``, the one of
    largest ``n`` (ties: the first) as ``rank`` (n below zero) and ``near``.  ``counts`` has
    distinct words and their ``n``."""
    forward = trie_nodes(counts)
    backward = trie_nodes(counts.select(F.reverse("word").alias("word"))).select(
        F.reverse("word").alias("word"), F.reverse("nodes").alias("after"))
    # Before the first letter and after the last one is node 0.  before[i] has i letters
    # and after[i] lacks i, so both stand at the same place of the word.
    root = F.array(F.lit(0).cast("long"))
    places = counts.join(forward, "word").join(backward, "word").select(
        "word", "n", F.concat("after", root).alias("after"),
        F.posexplode(F.concat(root, "nodes")).alias("place", "prefix"))
    # Of equal letters in a row, leaving out any gives the same word; the first one counts.
    lacks = F.expr("if(place = 0 or substr(word, place, 1) <> substr(word, place + 1, 1), 2, 1)")
    entries = places.select("word", "n", "prefix", F.explode(F.array_compact(F.array(
        F.struct(F.expr("after[place]").alias("suffix"), F.lit(0).alias("lacks")),
        F.when(F.col("place") < F.length("word"), F.struct(
            F.expr("after[place + 1]").alias("suffix"), lacks.alias("lacks")))))).alias("entry"))
    # A group has at most one word for each letter of the alphabet, and the one without it.
    groups = (entries.groupBy("prefix", "entry.suffix")
              .agg(F.collect_list(F.struct("word", "n", "entry.lacks")).alias("words"))
              .where(F.size("words") > 1))
    near = groups.select("words", F.explode("words").alias("one")).select(
        "one.word", F.expr("""transform(
            filter(words, other -> other.word <> one.word
                   and if(one.lacks > 0 and other.lacks > 0, true, one.lacks + other.lacks = 2)),
            other -> struct(-other.n as rank, other.word as near))""").alias("near")).where(F.size("near") > 0)
    return near.groupBy("word").agg(F.sum(F.size("near")).alias("n_near"),
                                    F.min(F.array_min("near")).alias("best"))


def variant_groups(counts: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Every word with its ``form``, the near word of largest n (ties: the first in
    code-point order) if that is at least ``ratio`` times the word's own; ``root``, the last
    word that forms lead to; ``n``, the number of near words and the form's n.

    ``ratio`` is above 1, so forms grow more frequent and never lead in a circle."""
    counts = saved(counts, "words")
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    words = saved(counts.join(near_words(counts), "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.rank")).alias("form_n")), "forms")
    roots = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        # Each step doubles how far a word sees.
        roots = saved(roots, "roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def words_with_slips(documents: DataFrame, every: int = 31) -> DataFrame:
    """The long words of ``documents`` (``doc_id``, ``text``), with one letter left out
    of about every ``every``-th.  Which words and letters follows from a checksum of the
    document's id and the word, so a document always misses the same letters."""
    runs = documents.select("doc_id", F.explode(long_runs(F.col("text"))).alias("run"))
    checksum = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), "run").cast("binary"))
    at = (checksum % F.length("run")).cast("int")
    slipped = F.concat(F.substr("run", F.lit(1), at), F.substr("run", at + 2))
    return (runs.select(F.when(checksum % every == 0, slipped).otherwise(F.col("run")).alias("word"))
            .where(F.length("word") >= LEAST_LENGTH))


def run_spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """The spelling variants among the long words of all documents."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return variant_groups(word_counts(words_with_slips(documents)))
