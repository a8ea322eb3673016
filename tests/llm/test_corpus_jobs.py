"""The jobs over folders of tables and the corpus pipeline: exact columns against
direct computations, on small tables with odd rows."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from ontrack.llm.contamination import run_benchmark_overlap
from ontrack.llm.language_id import run_language_predictions
from ontrack.llm.near_duplicates import run_near_duplicates
from ontrack.llm.quality import run_quality_scores
from ontrack.llm.warc import reading_tasks, run_web_archive_round_trip

NUMBERS = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
LINES = ["The river runs past the old stone house in the green valley.",
         "Every winter we bake bread and read the paper by the light of a lamp.",
         "Music filled the hall while the clouds moved slowly over the hills."]


def prose(i: int) -> str:
    return " ".join(f"{LINES[(i + j) % 3][:-1]} number {i * j} again." for j in range(1, 5))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Tables with good texts, junk, copies, benchmark text, a made-up credential,
    nulls, empty texts, repeated rows and a column named like a result."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    junk = [(i, "@@ ## %% " * (5 + i % 7) + str(i)) for i in range(100, 200)]
    texts = [(i, prose(i)) for i in range(100)] + junk + [
        (200, prose(3)), (201, f"{prose(7)} {NUMBERS.upper()} {prose(8)[:40]}"), (202, None), (203, ""),
        (None, prose(60)), (205, f"{prose(70)} api_key = 0a1b2c3d4e5f60718293a4b5c6d7e8f9"), (5, prose(5))]
    rows = [(i, t, None if i is None else "en", "web", len(t or ""), 9) for i, t in texts]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, Predicted int"
                          ).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i in range(200)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b", NUMBERS), ("a", NUMBERS), ("c", "never found"), ("d", None)],
                          "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def documents_of(spark, corpus):
    return spark.read.parquet(f"{corpus}/documents.parquet")


def test_every_stage_does_its_work(spark, corpus):
    docs = documents_of(spark, corpus)
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, corpus).cache()
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name != "piece encoding":
            assert docs.columns == before.columns
        if name == "secret scan":
            assert "api_key = [SECRET]" in docs.where("doc_id = 205").first().text
            assert docs.where("n_chars <> length(text)").count() == 0
    assert len(kept["quality classifier"] & set(range(100))) > 95
    assert not kept["quality classifier"] & set(range(100, 200))
    assert 3 in kept["near duplicates"] and 200 not in kept["near duplicates"]
    assert kept["near duplicates"] - kept["benchmark decontamination"] <= {201}
    assert kept["secret scan"] == kept["piece encoding"] == kept["benchmark decontamination"]


def test_stages_take_empty_tables(spark, corpus):
    empty = documents_of(spark, corpus).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, corpus).count() == 0


def fingerprint(text: str | None) -> int:
    """The SimHash of shingles of four words, computed directly."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    hashes = [xxhash.xxh64(" ".join(words[i:i + 4]).encode(), 42).intdigest()
              for i in range(max(len(words) - 3, 1))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_equal_a_direct_search(spark, corpus):
    want = {r.doc_id: fingerprint(r.text) for r in documents_of(spark, corpus).where("doc_id is not null").collect()}
    root = {i: i for i in want}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a in want:
        for b in want:
            if a < b and (want[a] ^ want[b]).bit_count() <= 4:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    got = run_near_duplicates(spark, corpus).where("doc_id is not null").collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {
        (i, f"{f:016x}", find(i)) for i, f in want.items()}


def test_benchmark_overlap_of_whole_tables(spark, corpus):
    got = {r.doc_id: r for r in run_benchmark_overlap(spark, corpus).collect()}
    row = got[201]
    assert (row.n_hit, row.n_items, row.contaminated) == (14, 2, True)
    assert row.items_sha256 == hashlib.sha256(b"a,b").hexdigest()
    assert (got[202].n_words, got[202].contaminated) == (0, False)
    assert sum(r.contaminated for r in got.values()) == 1


def test_held_out_rows_and_scores(spark, corpus):
    quality = run_quality_scores(spark, corpus).where("doc_id is not null").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in quality)
    assert all(r.predicted == (r.score >= 0.7) for r in quality)
    right = [r.predicted == (r.doc_id < 100) for r in quality if r.held_out and r.doc_id < 200]
    assert sum(right) >= 0.9 * len(right)
    languages = run_language_predictions(spark, corpus).collect()
    assert len(languages) == documents_of(spark, corpus).count()
    assert {r.lang_pred for r in languages if r.doc_id in (202, 203)} == {"und"}


def test_archived_pages_come_back(spark, tmp_path):
    # Made-up pages; two have the same payload and one has none.
    pages = [(1, "http://a.example/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", "x" * 9000)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: tuple(r)[1:] for r in run_web_archive_round_trip(spark, str(tmp_path)).collect()}
    payloads = {i: (html or "").encode() for i, _, html in pages}
    digest = {i: base64.b32encode(hashlib.sha1(p).digest()).decode() for i, p in payloads.items()}
    assert got == {i: (len(p), digest[i], "revisit" if i == 1 else "response", 2 if i == 1 else None)
                   for i, p in payloads.items()}


def test_reading_is_shared_by_bytes(spark):
    def index(length: int):
        return spark.range(1).select(F.lit(length).alias("length"))

    assert reading_tasks(index(10)) == 1
    assert reading_tasks(index(1 << 40)) == 1 + (1 << 13)
    assert reading_tasks(index(10).limit(0)) == 1
