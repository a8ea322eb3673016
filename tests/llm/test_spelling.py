"""Spelling variants against a direct comparison of all words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from ontrack.llm.spelling import (run_spelling_variants, trie_nodes, variant_groups, word_counts)


def is_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts: dict[str, int]) -> list[tuple]:
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and is_near(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return sorted((w, form[w], root(w), counts[w], len(near[w]), counts[form[w]] if form[w] else None)
                  for w in counts)


def sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_neighbours_forms_and_roots_equal_a_direct_comparison(spark):
    random.seed(5)
    words = {"".join(random.choices("abé", k=random.randint(1, 6))) for _ in range(400)}
    counts = {w: random.choice([2, 3, 5, 30, 400, 9000]) for w in words} | {"a" * 300: 2, "a" * 299: 20, "": 4}
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert sorted_rows(variant_groups(rows)) == expected(counts)
    assert variant_groups(rows.limit(0)).count() == 0


def test_each_trie_node_has_one_number_over_all_parts(spark):
    random.seed(6)
    words = {"".join(random.choices("ab", k=random.randint(1, 12))) for _ in range(3000)}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        paths = dict(trie_nodes(spark.createDataFrame([(w,) for w in words], "word string")).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert set(paths) == words
    nodes = {(w[:i + 1], node) for w, path in paths.items() for i, node in enumerate(path)}
    assert all(len(w) == len(path) for w, path in paths.items())
    assert len(nodes) == len({name for name, _ in nodes}) == len({node for _, node in nodes})


def test_repeated_words_are_counted_and_nulls_left_out(spark):
    rows = spark.createDataFrame([("abc",), ("abc",), (None,), (None,), ("x",)], "word string")
    assert sorted_rows(word_counts(rows)) == [("abc", 2)]


def test_job_equals_a_direct_comparison(spark, scratch):
    # Made-up texts; the last ones repeat words often enough to be forms.
    texts = ["Receive received RECEIVE recieved, naïveté naïvetés", None, "", "short words only",
             "Éclairs éclairs eclairs" + " éclairs" * 30, "beginning begining " * 3 + "beginning " * 40,
             "x" * 3000 + " " + "x" * 3001] * 2
    rows = [(i, t) for i, t in enumerate(texts)] + [(i, "committee commitee") for i in range(100, 400)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    counts = Counter()
    for key, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{key}:{run}".encode())
            counts[run if h % 31 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    assert sorted_rows(run_spelling_variants(spark, scratch)) == expected(counts)
