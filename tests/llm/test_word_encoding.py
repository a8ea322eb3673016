"""Word encoding against the tokenizers library, on texts made up for the test."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ontrack.llm.word_encoding import (VOCABULARY_FILE, WordEncoder, decode_words, encoded_words,
                                       merged_symbols, read_word_vocabulary, run_word_encoding)

TEXTS = ["Hello  World's café", "", None, " \n\t ", "A<|endoftext|>b <|startoftext|>", "ΣΑΣ İstanbul 12345",
         "x\x1cy z w", "中文字 é́ ﬁ 👍🏽!!", "it's they'll'd 've", "\x00�",
         "ab" * 50_000, "word " * 3000, "Hello  World's café"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


@pytest.fixture(scope="module")
def vocabulary():
    return read_word_vocabulary()


def test_texts_encode_and_decode_as_the_library_does(spark, library, vocabulary):
    rows = spark.createDataFrame([(i, t, "kept", 7) for i, t in enumerate(TEXTS)],
                                 "key int, Body string, Tokens_of string, TOKENS int")
    coded = encoded_words(rows, vocabulary, "Body")
    assert coded.columns == ["key", "Body", "Tokens_of", "tokens", "n_tokens"]
    found = coded.withColumn("decoded", decode_words(coded["tokens"], vocabulary)).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        want = library.encode(row.Body or "", add_special_tokens=False).ids
        assert row.tokens == want and row.n_tokens == len(want)
        assert row.decoded == library.decode(want, skip_special_tokens=False)
    assert encoded_words(rows.limit(0), vocabulary, "Body").count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=40))
def test_any_text_encodes_as_the_library_does(library, vocabulary, text):
    _, ids = WordEncoder(vocabulary).encode([text.encode()])
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_lowest_rank_merges_first_and_stale_entries_are_skipped():
    letters = {"a": 0, "b": 1, "c": 2, "x": 3, "bc": 4, "ab": 5, "abc": 6, "xx": 7}
    merges = [("b", "c"), ("a", "b"), ("a", "bc"), ("x", "x")]
    ranks = [{letters[b]: rank for rank, (a, b) in enumerate(merges) if a == left} for left in letters]
    made = [letters[a + b] for a, b in merges]

    def merged(word):
        return merged_symbols([letters[c] for c in word], ranks, made)

    assert merged("abcab") == [letters["abc"], letters["ab"]]
    assert merged("xxx") == [letters["xx"], letters["x"]]
    assert merged("") == []


def test_job_digests_what_the_library_gives(spark, small_tables, library):
    from hashlib import sha256
    texts = dict(spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text").collect())
    rows = run_word_encoding(spark, small_tables).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
