"""Benchmark passages in training texts.

Every run of 13 words of a benchmark's questions and answers is a pattern of one
Aho-Corasick automaton over normalised text.  Each document is normalised and
scanned once; matches are reported as word and character ranges of the original."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import Any, NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ontrack.llm.text_arrays import ALPHANUMERIC, LOWER, find_runs
from ontrack.llm.training import with_fields

WORDS_PER_WINDOW = 13
#: A document is contaminated when at least this share of its words is hit.
LEAST_SHARE = 1 / 20
#: Benchmarks with more text than this are scanned with several automata, one
#: after the other, so that none outgrows a worker's memory.
AUTOMATON_BYTES = 16 << 20

_NORMAL = bytes(np.where(ALPHANUMERIC, LOWER, 32).astype(np.uint8))


def normalised_words(text: str | None) -> list[bytes]:
    """Lower-case runs of letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(_NORMAL).split()


class Passages(NamedTuple):
    """Windows (words joined by a space) and the ids of the items they occur in."""

    windows: dict[str, tuple[int, list[str]]]


def passages(items: list[tuple[Any, str | None]], size: int = WORDS_PER_WINDOW) -> Passages:
    """The windows of ``(item_id, text)`` items.  An item shorter than a window
    is one window; an item without words or without an id has none."""
    found: dict[str, tuple[int, set[str]]] = defaultdict(lambda: (0, set()))
    for item_id, text in items:
        words = normalised_words(text)
        if item_id is None or not words:
            continue
        for i in range(max(len(words) - size, 0) + 1):
            part = words[i:i + size]
            window = (b" " + b" ".join(part) + b" ").decode("latin-1")
            ids = found[window][1]
            ids.add(str(item_id))
            found[window] = (len(part), ids)
    return Passages({w: (n, sorted(ids)) for w, (n, ids) in found.items()})


def automaton_of(known: Passages) -> ahocorasick.Automaton | None:
    """The automaton of all windows; None if there are none."""
    automaton = ahocorasick.Automaton()
    for window, found in known.windows.items():
        automaton.add_word(window, found)
    if not known.windows:
        return None
    automaton.make_automaton()
    return automaton


def occurrences(text: str | None, automaton: ahocorasick.Automaton | None
                ) -> list[tuple[int, int, list[str]]]:
    """First and last word (numbered from 0) and item ids of each occurring window."""
    if automaton is None or not text:
        return []
    joined = (b" " + b" ".join(normalised_words(text)) + b" ").decode("latin-1")
    matches = [(end, *found) for end, found in automaton.iter(joined)]
    if not matches:
        return []
    spaces = np.cumsum(np.frombuffer(joined.encode("latin-1"), np.uint8) == 32)
    return [(int(spaces[end]) - 1 - size, int(spaces[end]) - 2, ids) for end, size, ids in matches]


def overlap(text: str | None, automata: list[ahocorasick.Automaton | None]) -> dict:
    """Number of words, of words within an occurring window, the ids of the items
    found and the character ranges that they cover in the original text."""
    raw = np.frombuffer((text or "").encode(), np.uint8)
    found = [match for automaton in automata for match in occurrences(text, automaton)]
    if not found:
        return {"n_words": len(normalised_words(text)), "n_hit": 0, "items": [], "spans": []}
    start, end = find_runs(ALPHANUMERIC[raw], np.array([0, len(raw)]))
    change = np.zeros(len(start) + 1, np.int64)
    for first, last, _ in found:
        change[first] += 1
        change[last + 1] -= 1
    hit = np.cumsum(change)[:-1] > 0
    first, stop = find_runs(hit, np.array([0, len(hit)]))
    characters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    return {"n_words": len(start), "n_hit": int(hit.sum()),
            "items": sorted({i for *_, ids in found for i in ids}),
            "spans": [{"start": int(a), "end": int(b)} for a, b in
                      zip(characters[start[first]], characters[end[stop - 1]], strict=True)]}


_OVERLAP = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                      ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])


def benchmark_parts(benchmark: DataFrame, size: int, part_bytes: int) -> list[Passages]:
    """The benchmark's windows in parts of about ``part_bytes`` of text each."""
    parts, items, held = [], [], 0
    for item_id, text in benchmark.select("item_id", "text").toLocalIterator():
        items.append((item_id, text))
        held += len(text or "")
        if held >= part_bytes:
            parts.append(passages(items, size))
            items, held = [], 0
    return [*parts, passages(items, size)]


def benchmark_overlap(rows: DataFrame, benchmark: DataFrame, text: str = "text",
                      size: int = WORDS_PER_WINDOW, part_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """``rows`` with ``n_words``, ``n_hit`` (words within an occurring window),
    ``items`` (ids as text, sorted) and ``spans`` (character ranges).  A null
    text has no words."""
    shared = [rows.sparkSession.sparkContext.broadcast(part)
              for part in benchmark_parts(benchmark, size, part_bytes)]

    def scan(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automata = [automaton_of(part.value) for part in shared]
        for column in columns:
            yield pa.array([overlap(t.as_py(), automata) for t in column], _OVERLAP)

    scan.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    schema = "n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"
    return with_fields(rows, F.arrow_udf(scan, schema)(F.col(text)))


def is_contaminated(least_share: float = LEAST_SHARE) -> Column:
    """True where enough of a document's words are benchmark text."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * round(1 / least_share) >= F.col("n_words"))


def run_benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document is benchmark text, and which items it holds."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    return benchmark_overlap(documents, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"))
