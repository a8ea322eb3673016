"""Near duplicates by SimHash fingerprints.

A text's fingerprint has a bit for each majority among the hashes of its word
shingles, so similar texts have fingerprints that differ in few bits.  To find
those pairs, fingerprints are cut into so few segments that two linked ones have
a segment with at most one differing bit.  Every segment is indexed once for each
of its bits with that bit deleted: linked fingerprints share an entry, which an
equality join finds and the full distance confirms."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ontrack.llm.components import connected_components, saved

BITS = 64
WORDS_PER_SHINGLE = 4
MAX_DIFFERING_BITS = 4
_HASHES_AT_ONCE = 1 << 16


def fingerprint_of(text: str | None, words_per_shingle: int = WORDS_PER_SHINGLE) -> int:
    """The fingerprint of one text, unsigned; 0 if it has no words.  A text
    shorter than a shingle is one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = min(words_per_shingle, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[:len(words) - n + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in
                       zip(starts, ends[n - 1:].tolist(), strict=True)], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), _HASHES_AT_ONCE):
        raw = hashes[i:i + _HASHES_AT_ONCE].astype(">u8").view(np.uint8)
        ones += np.unpackbits(raw).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">u8")[0])


def fingerprints(text: Column, words_per_shingle: int = WORDS_PER_SHINGLE) -> Column:
    """The fingerprint of each whole text as a signed 64-bit integer."""
    def of_batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = np.fromiter((fingerprint_of(t.as_py(), words_per_shingle) for t in column),
                                np.uint64, len(column))
            yield pa.array(found.view(np.int64))

    of_batches.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(of_batches, "long")(text)


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """Offset and width of each segment; one of them has at most one of any
    ``max_bits`` differing bits."""
    count = max_bits // 2 + 1
    edges = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_DIFFERING_BITS) -> DataFrame:
    """Each pair ``a < b`` of fingerprints (column ``fp``, distinct) that
    differ in at most ``max_bits`` bits, once."""
    segments = _segments(max_bits)
    entries = []
    for offset, width in segments:
        part = F.shiftrightunsigned("fp", offset).bitwiseAND((1 << width) - 1)
        for bit in range(width):
            entries.append(part.bitwiseAND(~(1 << bit)) + F.lit((offset + bit) << 48))
    index = distinct.select("fp", F.explode(F.array(*entries)).alias("entry"))
    a = index.select(F.col("fp").alias("a"), "entry")
    b = index.select(F.col("fp").alias("b"), "entry")
    difference = F.col("a").bitwiseXOR(F.col("b"))
    # A pair may share several entries; it counts only at the first of them.
    first = F.lit(None).cast("int")
    for offset, width in reversed(segments):
        part = F.shiftrightunsigned(difference, offset).bitwiseAND((1 << width) - 1)
        first = (F.when(part == 0, offset).when(F.bit_count(part) == 1, offset + F.bit_count(part - 1))
                 .otherwise(first))
    # The index is 64 times as long as the fingerprints, from which Spark guesses its
    # size; the hint keeps it from being sent whole to the driver and every executor.
    return (a.join(b.hint("merge"), (a["entry"] == b["entry"]) & (F.col("a") < F.col("b"))
                   & (F.bit_count(difference) <= max_bits)
                   & (F.shiftright(a["entry"], 48) == first))
            .select("a", "b"))


def near_duplicate_groups(rows: DataFrame, key: str = "doc_id", fingerprint: str = "fp",
                          max_bits: int = MAX_DIFFERING_BITS) -> DataFrame:
    """For each distinct fingerprint of ``rows``: ``group_fp``, the same for
    all fingerprints linked directly or through others, and ``component_id``, the
    smallest key in that group (null if the group has no key)."""
    least = saved(rows.groupBy(F.col(fingerprint).alias("fp")).agg(F.min(key).alias("least")),
                  "fingerprints")
    roots = connected_components(linked_fingerprints(least.select("fp"), max_bits))
    grouped = (least.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
               .select("fp", "least", F.coalesce("root", "fp").alias("group_fp")))
    smallest = grouped.groupBy("group_fp").agg(F.min("least").alias("component_id"))
    # Both have about a row for each text, too many for one broadcast.
    return (grouped.join(smallest.hint("merge"), "group_fp").select("fp", "group_fp", "component_id")
            .hint("merge"))


def without_near_duplicates(rows: DataFrame, key: str = "doc_id", text: str = "text",
                            words_per_shingle: int = WORDS_PER_SHINGLE,
                            max_bits: int = MAX_DIFFERING_BITS) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest key
    (of rows that share it, any one).  Texts without words are one group."""
    marked = saved(rows.select(F.struct("*").alias("row"), F.col(key).alias("key"),
                               fingerprints(F.col(text), words_per_shingle).alias("fp"),
                               F.monotonically_increasing_id().alias("place")), "marked")
    groups = near_duplicate_groups(marked, "key", max_bits=max_bits)
    kept = (marked.select("key", "fp", "place").join(groups, "fp")
            .where(F.col("key").eqNullSafe(F.col("component_id")))
            .groupBy("group_fp").agg(F.min("place").alias("place")).select("place"))
    return marked.join(kept, "place", "left_semi").select("row.*")


def run_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint and the smallest document id in its group
    of near duplicates."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    marked = saved(documents.select("doc_id", fingerprints(F.col("text")).alias("fp")), "marked")
    return (marked.join(near_duplicate_groups(marked), "fp")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), BITS // 4, "0")).alias("fingerprint"),
                    "component_id"))
