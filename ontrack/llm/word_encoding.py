"""Byte-pair encoding of words with an existing vocabulary, and decoding.

A word starts as one symbol for each byte, in a doubly linked list.  A priority
queue holds the merges of neighbouring symbols by rank; an entry whose symbols
have changed since is stale and skipped.  White space ends words and is not kept, so
every distinct word of a task is encoded only once."""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from ontrack.llm.token_alignment import byte_characters
from ontrack.llm.training import with_fields

VOCABULARY_FILE = "word_bpe_49k.json"
#: Distinct words that a task remembers before it starts anew.
REMEMBERED_WORDS = 1 << 19
#: Longer texts are split into words a stretch at a time.
STRETCH_BYTES = 1 << 20

_WHITE_SPACE = re.compile(rb"[\t-\r ]")
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")


class WordVocabulary(NamedTuple):
    """Token strings by id; the ids of plain and of special tokens; for each left symbol
    the merges' ranks by right symbol; the id that each rank makes; the mark of a word's
    last symbol; the rules that clean and split text, and the pattern that the latter use."""

    strings: list[str]
    ids: dict[str, int]
    special: dict[str, int]
    ranks: list[dict[int, int]]
    made: list[int]
    word_end: str
    normalizer: Normalizer
    splitter: PreTokenizer
    pattern: str


def read_word_vocabulary(path: str | None = None) -> WordVocabulary:
    """The vocabulary of a tokenizer file whose words are in lower case.  Without a
    path it is looked for in the folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    model, tokenizer = described["model"], Tokenizer.from_file(path)
    ids, special = model["vocab"], {token["content"]: token["id"] for token in described["added_tokens"]}
    strings = [""] * (1 + max([*ids.values(), *special.values()]))
    for string, i in (ids | special).items():
        strings[i] = string
    ranks: list[dict[int, int]] = [{} for _ in strings]
    for rank, (a, b) in enumerate(model["merges"]):
        ranks[ids[a]][ids[b]] = rank
    return WordVocabulary(strings, ids, special, ranks, [ids[a + b] for a, b in model["merges"]],
                          model["end_of_word_suffix"] or "", tokenizer.normalizer, tokenizer.pre_tokenizer,
                          described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])


def merged_symbols(symbols: list[int], ranks: list[dict[int, int]], made: list[int]) -> list[int]:
    """``symbols`` after all merges, lowest rank first; of equal ones, the leftmost.

    A queue entry is a rank times the word's length, plus the place of its left symbol.
    -1 stands in the place of merged symbols and at the end of the list, which is also
    before its start."""
    length, push = len(symbols), heapq.heappush
    queue = [ranks[a][b] * length + left
             for left, (a, b) in enumerate(zip(symbols, symbols[1:], strict=False)) if b in ranks[a]]
    if not queue:
        return symbols
    heapq.heapify(queue)
    after, before = list(range(1, length + 2)), list(range(-1, length))
    symbols = [*symbols, -1]
    while queue:
        rank, left = divmod(heapq.heappop(queue), length)
        right = after[left]
        if symbols[left] < 0 or ranks[symbols[left]].get(symbols[right]) != rank:
            continue
        symbol = made[rank]
        symbols[left], symbols[right] = symbol, -1
        after[left] = right = after[right]
        before[right] = left
        if (rank := ranks[symbol].get(symbols[right])) is not None:
            push(queue, rank * length + left)
        left = before[left]
        if left >= 0 and (rank := ranks[symbols[left]].get(symbol)) is not None:
            push(queue, rank * length + left)
    return [symbol for symbol in symbols if symbol >= 0]


class WordEncoder:
    """Encodes texts, remembering the words it has met: as they stand between white
    space, and as the clean pieces that they consist of."""

    def __init__(self, vocabulary: WordVocabulary):
        self.vocabulary = vocabulary
        self.special = re.compile("|".join(f"({re.escape(s)})" for s in vocabulary.special) or r"(?!)")
        self.pattern = regex.compile(vocabulary.pattern)
        self.characters = {byte: character for character, byte in byte_characters().items()}
        self.known: dict[bytes, list[int]] = {}
        self.pieces: dict[str, list[int]] = {}

    def word_ids(self, word: str) -> list[int]:
        """Token ids of one stretch of text without white space."""
        ids: list[int] = []
        for part in filter(None, self.special.split(word)):
            if part in self.vocabulary.special:
                ids = [*ids, self.vocabulary.special[part]]
                continue
            for piece in self._clean_pieces(part):
                if piece not in self.pieces:
                    self.pieces[piece] = self._piece_ids(piece)
                ids = ids + self.pieces[piece] if ids else self.pieces[piece]
        return ids

    def _clean_pieces(self, word: str) -> list[str]:
        """The pieces of a word, with the vocabulary's character for each byte.  Its own
        rules clean and split a word; for plain Western letters and symbols these only
        lower the case and apply the pattern."""
        vocabulary = self.vocabulary
        if _PLAIN.fullmatch(word):
            pieces = self.pattern.findall(word.lower())
            return pieces if word.isascii() else [p.encode().decode("latin-1").translate(self.characters)
                                                  for p in pieces]
        return [piece for piece, _ in vocabulary.splitter.pre_tokenize_str(vocabulary.normalizer.normalize_str(word))]

    def _piece_ids(self, piece: str) -> list[int]:
        ids = self.vocabulary.ids
        symbols = [ids[c] for c in piece[:-1]] + [ids[piece[-1] + self.vocabulary.word_end]]
        return merged_symbols(symbols, self.vocabulary.ranks, self.vocabulary.made)

    def encode(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """The number of tokens of each UTF-8 text, and all token ids.  A null or
        empty text has none."""
        sizes, parts = np.zeros(len(texts), np.int64), [np.zeros(0, np.int32)]
        for i, text in enumerate(texts):
            for stretch in _stretches(text or b""):
                for known in (self.known, self.pieces):
                    if len(known) > REMEMBERED_WORDS:
                        known.clear()
                ids = self._stretch_ids(stretch.split())
                sizes[i] += len(ids)
                parts.append(ids)
        return sizes, np.concatenate(parts)

    def _stretch_ids(self, words: list[bytes]) -> np.ndarray:
        known = self.known
        for word in set(words).difference(known):
            known[word] = self.word_ids(word.decode())
        return np.fromiter(chain.from_iterable(map(known.__getitem__, words)), np.int32)


def _stretches(text: bytes) -> Iterator[bytes]:
    """``text`` in stretches of at least STRETCH_BYTES that end at white space."""
    start = 0
    while start < len(text):
        space = _WHITE_SPACE.search(text, start + STRETCH_BYTES)
        end = space.end() if space else len(text)
        yield text[start:end]
        start = end


def encode_words(text: Column, vocabulary: WordVocabulary) -> Column:
    """The token ids of each whole text as an array column."""
    shared = SparkSession.active().sparkContext.broadcast(vocabulary)

    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordEncoder(shared.value)
        for column in columns:
            sizes, ids = encoder.encode(column.cast(pa.binary()).to_pylist())
            yield pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), ids)

    encode.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(encode, "array<int>")(text)


def decode_words(tokens: Column, vocabulary: WordVocabulary) -> Column:
    """The vocabulary strings of each array of token ids, put together with a space
    between them; no tokens (or null) give ''."""
    shared = SparkSession.active().sparkContext.broadcast(vocabulary.strings)

    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        strings = pa.array(shared.value, pa.large_string())
        for column in columns:
            column = column.fill_null([]) if column.null_count else column
            sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
            lists = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]),
                                                  strings.take(column.flatten()))
            yield pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())

    decode.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(decode, "string")(tokens)


def encoded_words(rows: DataFrame, vocabulary: WordVocabulary, text: str = "text") -> DataFrame:
    """``rows`` with ``tokens`` (ids; none for a null or empty text) and
    ``n_tokens``.  Columns of these names are replaced; repeated rows stay repeated."""
    return with_fields(rows, F.struct(encode_words(F.col(text), vocabulary).alias("tokens"))
                       ).withColumn("n_tokens", F.size("tokens").cast("long"))


def run_word_encoding(spark: SparkSession, tables: str) -> DataFrame:
    """The number of tokens of every document, and digests of their ids and of
    the decoded text."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    vocabulary = read_word_vocabulary()
    rows = encoded_words(documents, vocabulary)
    return rows.select("doc_id", "n_tokens",
                       F.sha2(F.concat_ws(" ", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
                       F.sha2(decode_words(F.col("tokens"), vocabulary), 256).alias("decoded_sha256"))
