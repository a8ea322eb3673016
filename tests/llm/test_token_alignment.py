"""Token alignment against a direct computation with the two libraries."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ontrack.llm.token_alignment import (BYTE_VOCABULARY_FILE, PIECE_MODEL_FILE, aligned_tokens, byte_characters,
                                         count_links, few_rows, link_sums, link_tokens,
                                         read_tokenizers, run_token_alignment)

TEXTS = ["The quick brown fox", "", None, "naïve café 漢字", "a ▁ b", "<|endoftext|> </s> x",
         "The quick brown fox", " two  spaces\tand\nlines ", "x" * 5000, "The end", "\x00"]


class Direct:
    """The expected result, text by text, with plain loops."""

    def __init__(self):
        folder = os.environ["TOKENIZER_DIR"]
        self.a = Tokenizer.from_file(os.path.join(folder, BYTE_VOCABULARY_FILE))
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_MODEL_FILE))
        self.characters = byte_characters()

    def bytes_b(self, i):
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def groups(self, text):
        if not text:
            return []
        a = [(i, bytes(self.characters[c] for c in self.a.id_to_token(i)))
             for i in self.a.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, self.bytes_b(i)) for i in self.b.encode(text)]
        spaced = (" " + text).encode()
        if b"".join(t for _, t in a) != spaced or b"".join(t for _, t in b) != spaced:
            return []
        groups, left, right, size_a, size_b = [], [], [], 0, 0
        while a or b:
            if size_a <= size_b:
                i, token = a.pop(0)
                left.append(i)
                size_a += len(token)
            else:
                i, token = b.pop(0)
                right.append(i)
                size_b += len(token)
            if size_a == size_b:
                groups.append((left, right))
                left, right = [], []
        return groups

    def rows(self, texts):
        found = [self.groups(t) for t in texts]
        counts = Counter((a[-1], b[-1]) for groups in found for a, b in groups)
        best = Counter()
        for (_, b), n in counts.items():
            best[b] = max(best[b], n)
        for groups in found:
            linked = [(a[-1], b[-1]) for a, b in groups]
            text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
            yield (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(linked),
                   sum(counts[p] == best[p[1]] for p in linked), sum(counts[p] for p in linked),
                   sha256(text.encode()).hexdigest() if text else "")


@pytest.fixture(scope="module")
def pair():
    return read_tokenizers()


def test_job_equals_a_direct_computation(spark, scratch):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows.write.parquet(f"{scratch}/documents.parquet")
    found = sorted(map(tuple, run_token_alignment(spark, scratch).collect()))
    assert found == [(i, *row) for i, row in enumerate(Direct().rows(TEXTS))]


def test_whole_table_equals_a_direct_computation(spark, small_tables):
    texts = sorted(spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text").collect())
    found = sorted(map(tuple, run_token_alignment(spark, small_tables).collect()))
    assert found == [(row.doc_id, *want) for row, want in
                     zip(texts, Direct().rows([r.text for r in texts]), strict=True)]


def test_rare_pairs_are_joined_with_the_same_result(spark, pair):
    linked = (spark.createDataFrame(list(enumerate(TEXTS)), "place long, text string")
              .select("place", link_tokens(F.col("text"), pair).alias("l")).select("place", "l.*"))
    wanted = [(i, row[5], row[4]) for i, row in enumerate(Direct().rows(TEXTS))]
    for frequent in (0, 3, 1000):
        sums = link_sums(linked, count_links(linked, pair, frequent), "place")
        assert sorted(map(tuple, sums.select("place", "count_sum", "n_best").collect())) == wanted


def test_columns_of_the_same_name_are_replaced_and_no_rows_give_none(spark, pair):
    rows = spark.createDataFrame([("a b", 1, 2)], "text string, Tokens_A int, other int")
    assert aligned_tokens(rows, pair).columns == ["text", "other", "tokens_a", "tokens_b", "groups_a", "groups_b"]
    assert aligned_tokens(rows.limit(0), pair).count() == 0
    row = aligned_tokens(rows, pair).first()
    assert sum(row.groups_a) == len(row.tokens_a) and sum(row.groups_b) == len(row.tokens_b)


def test_links_are_looked_up_for_few_texts_at_once():
    schema = pa.schema([("place", pa.int64()), ("ids", pa.list_(pa.int64()))])
    batches = [pa.record_batch([list(range(n)), [[i] * 3 for i in range(n)]], schema=schema) for n in (5, 0, 2)]
    parts = list(few_rows(iter(batches), 2))
    assert [len(part) for part in parts] == [2, 2, 1, 2]
    assert pa.Table.from_batches(parts).equals(pa.Table.from_batches(batches))
    assert parts[1].column(1).flatten().to_pylist() == [2, 2, 2, 3, 3, 3]
