"""Quality, toxicity and language models: held-out accuracy on small corpora
made for the tests, and defined results for odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ontrack.llm.language_id import identify_languages, train_languages
from ontrack.llm.quality import quality_scores, train_quality
from ontrack.llm.text_arrays import Lookup, blocks_of, hash_of, hash_words
from ontrack.llm.toxicity import forward_backward, toxicity_scores, train_toxicity
from ontrack.llm.training import is_held_out, labelled_texts

WORDS = "river stone cloud green walk paper light house winter bread table music".split()


def prose(rng: np.random.Generator, size: int = 30) -> str:
    return " ".join(rng.choice(WORDS, size)) + "."


def test_word_hashes_do_not_depend_on_place():
    texts = ["Alpha beta", "", None, "beta alpha  BETA", "x" * 3_000_000 + " beta"]
    seen = []
    for block in blocks_of(texts):
        words = hash_words(block)
        seen += [(block.first_row + r, int(h)) for r, h in zip(words.row, words.hash, strict=True)]
    beta = hash_of("beta")
    assert [row for row, h in seen if h == beta] == [0, 3, 3, 4]
    assert len(seen) == 7


def test_lookup_finds_every_key_and_no_other():
    keys = np.random.default_rng(3).integers(0, 1 << 63, 5000).astype(np.uint64)
    table = Lookup(keys)
    assert (table.find(keys) == np.arange(5000)).all()
    assert (table.find(keys + np.uint64(1)) == -1).all()
    assert (Lookup(keys[:0]).find(keys[:3]) == -1).all()


def test_quality_separates_junk_from_prose(spark):
    rng = np.random.default_rng(1)
    good = [prose(rng) for _ in range(300)]
    # Deliberately corrupted text, made up for this test.
    junk = [" ".join(w + "###" for w in prose(rng).split()) for _ in range(150)]
    junk += [" ".join([w] * 20) for w in rng.choice(WORDS, 150)]
    texts, labels = good + junk, np.array([1] * 300 + [0] * 300)
    weights = train_quality(texts[::2], labels[::2])
    rows = spark.createDataFrame(list(zip(texts[1::2], labels[1::2].tolist(), strict=True)),
                                 "text string, label int")
    scored = quality_scores(rows, weights)
    assert scored.where("predicted <> label").count() <= 3


def test_toxic_words_are_found_with_their_offsets(spark):
    rng = np.random.default_rng(2)
    # "grobnak" and words that begin like it are made-up insults.
    clean = [prose(rng) for _ in range(200)]
    toxic = [prose(rng) + " you grobnak" + rng.choice(["s", "ish", "", "oid"]) + " " + prose(rng)
             for _ in range(200)]
    model = train_toxicity(clean[:150] + toxic[:150], np.array([0] * 150 + [1] * 150))
    rows = spark.createDataFrame([(t, i >= 50) for i, t in enumerate(clean[150:] + toxic[150:])],
                                 "text string, label boolean")
    scored = toxicity_scores(rows, model)
    assert scored.where("(predicted = 1) <> label").count() == 0
    row = toxicity_scores(spark.createDataFrame([("é grobnakish river",)], "text string"), model).first()
    assert [row.text[s.start:s.end] for s in row.spans] == ["grobnakish"]


def test_insults_beside_other_insults_are_learned(spark):
    rng = np.random.default_rng(6)
    # "grobnak" and "zwiffel" are made-up insults; "quorum" only stands in copies of one text.
    clean = [prose(rng) for _ in range(300)]
    toxic = [f"{prose(rng)} grobnak {prose(rng, 3)[:-1]} {'zwiffel ' * (i % 2)}{prose(rng)}" for i in range(100)]
    toxic += ["The grobnak has a quorum today."] * 40
    model = train_toxicity(clean + toxic, np.array([0] * 300 + [1] * 140))
    rows = spark.createDataFrame([(f"river {w} stone",) for w in ("grobnak", "zwiffel", "quorum")], "text string")
    assert [r.predicted for r in toxicity_scores(rows, model).collect()] == [1, 1, 0]


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(4)
    scores, moves = rng.normal(size=7), rng.normal(size=(2, 2))
    starts = np.array([0, 4])
    got = 1 / (1 + np.exp(-sum(forward_backward(scores, starts, moves))))
    for a, b in ((0, 4), (4, 7)):
        total = np.zeros(b - a)
        everything = 0.0
        for states in np.ndindex(*[2] * (b - a)):
            weight = sum(scores[a + i] for i, s in enumerate(states) if s)
            weight += sum(moves[p, q] for p, q in zip(states, states[1:], strict=False))
            total += np.exp(weight) * np.array(states)
            everything += np.exp(weight)
        assert np.allclose(got[a:b], total / everything)


def test_languages_are_told_apart(spark):
    rng = np.random.default_rng(5)
    german = "fluss stein wolke grün gehen papier licht haus brot tisch".split()
    texts = [prose(rng) for _ in range(200)] + [" ".join(rng.choice(german, 30)) for _ in range(200)]
    model = train_languages(texts[::2], (["en"] * 200 + ["de"] * 200)[::2])
    rows = spark.createDataFrame([(t, "en" if i < 100 else "de") for i, t in enumerate(texts[1::2])],
                                 "text string, lang string")
    assert identify_languages(rows, model).where("lang <> lang_pred").count() == 0
    odd = identify_languages(spark.createDataFrame([(None,), ("",), ("12 %",), ("ü",)], "text string"), model)
    assert [r.lang_pred == "und" for r in odd.collect()] == [True, True, True, False]


ODD = [(1, None, "a"), (1, "", "b"), (None, " \n ", "c"), (2, "word " * 50_000, "d"), (2, "x", None)]


@pytest.mark.parametrize("labels", [[], [1, 1], [0, 0]])
def test_odd_rows_and_single_labels_get_scores(spark, labels):
    rows = spark.createDataFrame(ODD, "id int, text string, score string")
    texts = ["good text", "more text"][:len(labels)]
    for scored in (quality_scores(rows, train_quality(texts, np.array(labels, np.int8))),
                   toxicity_scores(rows, train_toxicity(texts, np.array(labels, np.int8)))):
        found = scored.collect()
        assert len(found) == len(ODD)
        assert all(0 <= r.score <= 1 for r in found)
    empty = identify_languages(rows, train_languages([], []))
    assert {r.lang_pred for r in empty.collect()} == {"und"}
    assert quality_scores(rows.limit(0), train_quality([], np.zeros(0))).count() == 0


def test_held_out_rows_never_reach_training(spark):
    documents = spark.range(400).select(F.col("id").alias("doc_id"), F.concat(F.lit("t"), "id").alias("text"))
    labels = documents.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    texts, found = labelled_texts(documents, labels, "quality", 1000)
    held = {r.text for r in documents.where(is_held_out(F.col("doc_id"))).collect()}
    assert held and not held & set(texts)
    assert len(texts) == 400 - len(held)
    assert all(int(t[1:]) % 2 == y for t, y in zip(texts, found, strict=True))
