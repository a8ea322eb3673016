"""Near duplicates, connected components and benchmark overlap against
brute-force versions."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from ontrack.llm.components import connected_components
from ontrack.llm.contamination import benchmark_overlap, is_contaminated
from ontrack.llm.near_duplicates import (fingerprint_of, fingerprints, linked_fingerprints,
                                         near_duplicate_groups, without_near_duplicates)


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_components_of_chains_stars_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 120)]
    links += [(7, 7), (5, 4), (200, 201), (201, 200), (119, 90)]
    got = {r.node: r.root for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    want = smallest_reachable({n for link in links for n in link}, links)
    assert got == {n: r for n, r in want.items() if n != r}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_linked_fingerprints_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    values = [int(v) for v in rng.integers(0, 1 << 63, 40)]
    for v in list(values):
        for flips in (1, 2, 3, 4, 5, 6):
            changed = v
            for bit in rng.choice(64, flips, replace=False):
                changed ^= 1 << int(bit)
            values.append(changed)
    signed = sorted({v - (1 << 64) if v >> 63 else v for v in values} | {0, -1, 1})
    got = {(r.a, r.b) for r in linked_fingerprints(
        spark.createDataFrame([(v,) for v in signed], "fp long")).collect()}
    want = {(a, b) for i, a in enumerate(signed) for b in signed[i + 1:]
            if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 4}
    assert got == want


def test_index_of_fingerprints_is_never_broadcast(spark, capsys):
    linked_fingerprints(spark.range(9).withColumnRenamed("id", "fp")).explain()
    assert re.findall(r"\w+Join", capsys.readouterr().out) == ["SortMergeJoin"]


def test_groups_are_never_broadcast(spark, capsys):
    marked = spark.range(9).withColumn("fp", F.col("id") * 1000)
    groups = near_duplicate_groups(marked, "id")
    marked.join(groups, "fp").explain()
    assert re.findall(r"\w+Join", capsys.readouterr().out)[:2] == ["SortMergeJoin"] * 2


def test_groups_and_kept_rows(spark):
    base = " ".join(f"word{i}" for i in range(4000))
    rows = [(5, base), (3, base.upper()), (9, base + " more"), (1, "quite another text here"),
            (8, None), (7, ""), (7, " \n"), (None, "a text without an id"), (3, base)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fp", F.lit("kept"))
    marked = documents.select("doc_id", fingerprints(F.col("text")).alias("fp"))
    component = {(r.doc_id, r.component_id) for r in marked.join(near_duplicate_groups(marked), "fp").collect()}
    assert component == {(5, 3), (3, 3), (9, 3), (1, 1), (8, 7), (7, 7), (None, None)}
    kept = without_near_duplicates(documents).collect()
    assert sorted((r.doc_id or 0) for r in kept) == [0, 1, 3, 7]
    assert {r.fp for r in kept} == {"kept"}
    assert without_near_duplicates(documents.limit(0)).count() == 0


def test_fingerprint_of_few_words():
    assert fingerprint_of(None) == fingerprint_of(" \t") == 0
    assert fingerprint_of("One two") == fingerprint_of("one  TWO\n") != fingerprint_of("two one")


def brute_force_overlap(text, items, size=13):
    words_of = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+",
                                    re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, ids = words_of(text), set(), set()
    for item_id, item in items:
        known = words_of(item)
        n = min(size, len(known))
        windows = {tuple(known[i:i + n]) for i in range(len(known) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                ids.add(str(item_id))
    return len(words), len(hit), sorted(ids)


def test_overlap_equals_brute_force(spark):
    rng = np.random.default_rng(6)
    vocabulary = ["a", "b", "Ça", "42", "word", "größe"]
    items = [(i, " ".join(rng.choice(vocabulary, int(n)))) for i, n in enumerate(rng.integers(0, 25, 30))]
    items += [(30, items[3][1]), (31, None), (32, "!?")]
    texts = [" - ".join(rng.choice(vocabulary, 40)) for _ in range(40)]
    texts += [f"Start. {items[i][1].upper() if i % 2 else items[i][1]}! end" for i in range(30)]
    texts += [None, "", "word"]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for part_bytes in (1 << 20, 100):
        found = benchmark_overlap(documents, benchmark, part_bytes=part_bytes).collect()
        assert len(found) == len(texts)
        for r in found:
            assert (r.n_words, r.n_hit, r["items"]) == brute_force_overlap(r.text, items)
    spans = benchmark_overlap(spark.createDataFrame([("é, " + " ".join("abcdefghijklm") + "; n",)], "text string"),
                              spark.createDataFrame([(1, " ".join("ABCDEFGHIJKLM"))], "item_id int, text string"))
    row = spans.withColumn("bad", is_contaminated()).first()
    assert row.bad and [row.text[s.start:s.end] for s in row.spans] == [" ".join("abcdefghijklm")]
