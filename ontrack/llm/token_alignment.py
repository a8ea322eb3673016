"""How the tokens of two tokenizers match up in the same texts.

Both encode a text to the same bytes.  Offsets where a token of each ends cut the
text into groups, and the two tokens that end there are linked.  How often each pair
of ids is linked is counted over all texts.  Most groups are one token of each kind with
the same bytes: a table from each id of A to the id of B with its bytes finds them, so they
are counted in a vector as long as the vocabulary.  Only other links are shuffled as pairs."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ontrack.llm.components import saved
from ontrack.llm.text_arrays import text_blocks
from ontrack.llm.training import with_fields

BYTE_VOCABULARY_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
#: How the byte-level vocabulary splits text before it merges bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The most frequent irregular pairs, up to this number, are looked up in each task; all
#: others are joined.
FREQUENT_PAIRS = 1 << 17
#: Bytes of text that are aligned together.
ALIGNED_TOGETHER = 1 << 20
#: Texts whose links are looked up together.
LOOKED_UP_TOGETHER = 1000


class TokenizerPair(NamedTuple):
    """The bytes of A's and of B's tokens by id, B's model, and for each id of A
    the id of B with the same bytes (-1: none)."""

    bytes_a: list[bytes]
    bytes_b: list[bytes]
    model_b: bytes
    same: np.ndarray


def byte_characters() -> dict[str, int]:
    """The characters that byte-level vocabularies write for each byte: printable
    Latin-1 characters stand for themselves, other bytes follow from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_tokenizers(folder: str | None = None) -> TokenizerPair:
    """The byte-level tokenizer (A) and the SentencePiece one (B) of a folder, the one
    that TOKENIZER_DIR names unless another is given."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_VOCABULARY_FILE), encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    characters = byte_characters()
    bytes_a = [b""] * len(vocabulary)
    for token, i in vocabulary.items():
        bytes_a[i] = bytes(characters[c] for c in token)
    with open(os.path.join(folder, PIECE_MODEL_FILE), "rb") as file:
        model_b = file.read()
    model = sentencepiece.SentencePieceProcessor(model_proto=model_b)
    bytes_b, first = [], {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        text = bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
        bytes_b.append(b"" if model.is_control(i) or model.is_unknown(i) else text)
        if bytes_b[i] and not model.is_byte(i):
            first.setdefault(text, i)
    return TokenizerPair(bytes_a, bytes_b, model_b,
                         np.array([first.get(token, -1) for token in bytes_a], np.int64))


class Aligned(NamedTuple):
    """For a list of texts: all token ids of A and of B, where each group ends among
    them, and the number of tokens and groups of each text."""

    a: np.ndarray
    b: np.ndarray
    ends_a: np.ndarray
    ends_b: np.ndarray
    sizes_a: np.ndarray
    sizes_b: np.ndarray
    groups: np.ndarray


_NO_IDS = np.zeros(0, np.uint32)


def _joined_equal(names: pa.Array, ids: np.ndarray, sizes: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Whether the bytes of each text's tokens, put together, are the text."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    joined = pc.binary_join(pa.LargeListArray.from_arrays(ends, names.take(pa.array(ids))),
                            pa.scalar(b"", pa.large_binary()))
    return pc.equal(joined, texts).to_numpy(zero_copy_only=False)


class Aligner:
    """Encodes texts with both tokenizers and cuts them into groups."""

    def __init__(self, pair: TokenizerPair):
        self.pair = pair
        self.a = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, special_tokens={},
                                   mergeable_ranks={token: i for i, token in enumerate(pair.bytes_a)})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pair.model_b)
        self.names_a, self.names_b = (pa.array(tokens, pa.large_binary()) for tokens in (pair.bytes_a, pair.bytes_b))
        self.lengths_a, self.lengths_b = (pc.binary_length(names).to_numpy() for names in (self.names_a, self.names_b))

    def align(self, texts: list[bytes]) -> Aligned:
        """The tokens and groups of each text.  It has none if it is empty or either
        tokenizer changes its bytes."""
        strings = [text.decode() for text in texts]
        ids = ([self.a.encode_to_numpy(" " + text) if text else _NO_IDS for text in strings],
               [self.b.encode(text, num_threads=1) for text in strings])
        sizes_a, sizes_b = (np.fromiter(map(len, of_texts), np.int64, len(texts)) for of_texts in ids)
        a = np.concatenate([_NO_IDS, *ids[0]]).astype(np.int64)
        b = np.fromiter(chain.from_iterable(ids[1]), np.int64, int(sizes_b.sum()))
        spaced = pa.array([b" " + text if text else b"" for text in texts], pa.large_binary())
        kept = (_joined_equal(self.names_a, a, sizes_a, spaced) & _joined_equal(self.names_b, b, sizes_b, spaced))
        if not kept.all():
            a, b = a[np.repeat(kept, sizes_a)], b[np.repeat(kept, sizes_b)]
            sizes_a, sizes_b = sizes_a * kept, sizes_b * kept
        offsets_a, offsets_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        # Both sides of a text have the same bytes, so its end is where a group ends.
        is_end = np.zeros(1 + (int(offsets_a[-1]) if len(a) else 0), np.int8)
        is_end[offsets_a] += 1
        is_end[offsets_b] += 1
        shared = is_end == 2
        ends_a, ends_b = np.flatnonzero(shared[offsets_a]) + 1, np.flatnonzero(shared[offsets_b]) + 1
        before = np.searchsorted(ends_a, np.concatenate([[0], np.cumsum(sizes_a)]), side="right")
        return Aligned(a, b, ends_a, ends_b, sizes_a, sizes_b, np.diff(before))


ALIGNMENT = "tokens_a array<int>, tokens_b array<int>, groups_a array<int>, groups_b array<int>"
LINKS = ("n_a long, n_b long, n_groups long, groups_sha256 string, regular array<int>, "
         "irregular array<bigint>")


def _lists(values: np.ndarray, sizes: np.ndarray, kind: type = np.int32) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32),
                                    values.astype(kind))


def _aligned_column(found: Callable[[Aligned], pa.StructArray], schema: str, pair: TokenizerPair,
                    text: Column) -> Column:
    """What ``found`` makes of the alignment of each whole text, a block of texts at a time."""
    shared = SparkSession.active().sparkContext.broadcast(pair)

    def align(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = Aligner(shared.value)
        for column in columns:
            parts = [found(aligner.align([block.data[i:j].tobytes() for i, j in
                                          zip(block.offsets, block.offsets[1:], strict=False)]))
                     for block in text_blocks(column, ALIGNED_TOGETHER)]
            yield pa.concat_arrays(parts or [found(aligner.align([]))])

    align.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(align, schema)(text)


def align_tokens(text: Column, pair: TokenizerPair) -> Column:
    """A struct for each whole text: the token ids of both tokenizers, and how many
    tokens of each every group has.  A null or empty text, and one whose bytes a
    tokenizer changes, has none."""
    def groups(found: Aligned) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            [_lists(found.a, found.sizes_a), _lists(found.b, found.sizes_b),
             _lists(np.diff(found.ends_a, prepend=0), found.groups),
             _lists(np.diff(found.ends_b, prepend=0), found.groups)],
            names=["tokens_a", "tokens_b", "groups_a", "groups_b"])

    return _aligned_column(groups, ALIGNMENT, pair, text)


def aligned_tokens(rows: DataFrame, pair: TokenizerPair, text: str = "text") -> DataFrame:
    """``rows`` with the fields of ``align_tokens``; columns of these names are
    replaced and repeated rows stay repeated."""
    return with_fields(rows, align_tokens(F.col(text), pair))


def group_texts(found: Aligned, size: int) -> list[str]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3`` with the ids of every group, all of
    them below ``size``."""
    names = _marked_numbers(size)
    sizes_a, sizes_b = np.diff(found.ends_a, prepend=0), np.diff(found.ends_b, prepend=0)
    mark_a, mark_b = np.zeros(len(found.a), np.int64), np.zeros(len(found.b), np.int64)
    mark_a[found.ends_a - 1], mark_b[found.ends_b - 1] = 1, 2
    last = np.cumsum(found.groups)[found.groups > 0] - 1
    mark_b[found.ends_b[last] - 1] = 3
    # The tokens of B in a group follow those of A.
    which = np.empty(len(found.a) + len(found.b), np.int64)
    which[np.arange(len(found.a)) + np.repeat(found.ends_b - sizes_b, sizes_a)] = mark_a * size + found.a
    which[np.arange(len(found.b)) + np.repeat(found.ends_a, sizes_b)] = mark_b * size + found.b
    ends = np.cumsum(np.concatenate([[0], found.sizes_a + found.sizes_b]))
    return pc.binary_join(pa.LargeListArray.from_arrays(ends, names.take(pa.array(which))),
                          pa.scalar("", pa.large_string())).to_pylist()


@lru_cache(maxsize=1)
def _marked_numbers(size: int) -> pa.Array:
    """Each number below ``size`` followed by ',', then each followed by '|', by ';'
    and by nothing."""
    return pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(size)], pa.large_string())


def link_tokens(text: Column, pair: TokenizerPair) -> Column:
    """A struct for each whole text: the number of tokens and groups, the SHA-256 of
    its groups as ``group_texts`` writes them ('' without tokens), and its links.
    ``regular`` has A's id for each group of two tokens with the same bytes, ``irregular``
    has ``a << 32 | b`` for every other link."""
    same, size = pair.same, max(len(pair.bytes_a), len(pair.bytes_b))

    def links(found: Aligned) -> pa.StructArray:
        a, b = found.a[found.ends_a - 1], found.b[found.ends_b - 1]
        regular, texts = same[a] == b, len(found.groups)
        row = np.repeat(np.arange(texts), found.groups)
        digests = [sha256(t.encode()).hexdigest() if t else "" for t in group_texts(found, size)]
        return pa.StructArray.from_arrays(
            [pa.array(found.sizes_a), pa.array(found.sizes_b), pa.array(found.groups),
             pa.array(digests, pa.string()),
             _lists(a[regular], np.bincount(row[regular], minlength=texts)),
             _lists(((a << 32) | b)[~regular], np.bincount(row[~regular], minlength=texts), np.int64)],
            names=["n_a", "n_b", "n_groups", "groups_sha256", "regular", "irregular"])

    return _aligned_column(links, LINKS, pair, text)


class LinkCounts(NamedTuple):
    """How often ids are linked: ``regular`` by A's id, the most frequent irregular
    pairs (sorted), all others as a table (``pair``, ``count``, ``is_best``), and which
    counts are the highest of their id of B."""

    regular: np.ndarray
    regular_best: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray
    pair_best: np.ndarray
    rare: DataFrame


def count_links(linked: DataFrame, pair: TokenizerPair, frequent: int = FREQUENT_PAIRS) -> LinkCounts:
    """Counts over all rows of ``linked`` (``regular`` and ``irregular`` as ``link_tokens``
    returns them)."""
    size = len(pair.bytes_a)

    def regular_vector(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], names=["pair", "count"])

    def irregular_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, counts = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "count"])

    schema, total = "pair long, count long", F.sum("count").alias("count")
    # At most a row for each id of A.
    ids, sums = (column.to_numpy() for column in
                 linked.select("regular").mapInArrow(regular_vector, schema).groupBy("pair").agg(total).toArrow())
    regular = np.zeros(size, np.int64)
    regular[ids] = sums
    irregular = saved(linked.select("irregular").mapInArrow(irregular_pairs, schema)
                      .groupBy("pair").agg(total), "linked_ids")
    # At most a row for each id of B.
    id_b = F.col("pair").bitwiseAND((1 << 32) - 1)
    tops = irregular.groupBy(id_b.alias("b")).agg(F.max("count").alias("top"))
    best = np.zeros(len(pair.bytes_b), np.int64)
    ids, highest = (column.to_numpy() for column in tops.toArrow())
    best[ids] = highest
    np.maximum.at(best, pair.same[regular > 0], regular[regular > 0])
    spark = linked.sparkSession
    limits = F.broadcast(spark.createDataFrame(
        pa.table({"b": np.arange(len(best)), "best": best})))
    judged = irregular.join(limits, id_b == F.col("b")).select(
        "pair", "count", (F.col("count") == F.col("best")).alias("is_best"))
    order = [F.desc("count"), F.asc("pair")]
    top = judged.orderBy(*order).limit(frequent).toArrow().sort_by("pair")
    pairs, counts, is_best = (column.to_numpy() for column in top)
    rare = judged
    if len(pairs):
        # Those after the last pair looked up, in the same order.
        least = int(counts.min())
        last = int(pairs[counts == least].max())
        rare = judged.where((F.col("count") < least) | ((F.col("count") == least) & (F.col("pair") > last)))
    return LinkCounts(regular, (regular > 0) & (regular == best[pair.same]), pairs, counts, is_best, rare)


def few_rows(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in their order, at most so many at once.  Looking up a
    link takes many times the memory of the link itself."""
    for batch in batches:
        for start in range(0, len(batch), most):
            yield batch.slice(start, most)


def link_sums(linked: DataFrame, counts: LinkCounts, place: str) -> DataFrame:
    """``count_sum`` and ``n_best`` of every row of ``linked``, which the column
    ``place`` numbers: the counts of its links added up, and how many of them have the
    highest count of their id of B.  Pairs that are not looked up are joined; each of them
    is rare, so none fills a partition."""
    shared = linked.sparkSession.sparkContext.broadcast(counts._replace(rare=None))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in few_rows(batches, LOOKED_UP_TOGETHER):
            rows = len(batch)
            regular, irregular = batch.column(1), batch.column(2)
            row_r, row_i = (np.repeat(np.arange(rows), pc.list_value_length(c).to_numpy(zero_copy_only=False))
                            for c in (regular, irregular))
            ids, pairs = regular.flatten().to_numpy(), irregular.flatten().to_numpy()
            at = np.searchsorted(known.pairs, pairs)
            found = at < len(known.pairs)
            found[found] = known.pairs[at[found]] == pairs[found]
            sums, best = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
            np.add.at(sums, row_r, known.regular[ids])
            np.add.at(best, row_r, known.regular_best[ids])
            np.add.at(sums, row_i[found], known.pair_counts[at[found]])
            np.add.at(best, row_i[found], known.pair_best[at[found]])
            left = np.concatenate([[0], np.cumsum(np.bincount(row_i[~found], minlength=rows))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sums), pa.array(best), pa.ListArray.from_arrays(left, pairs[~found])],
                names=["place", "count_sum", "n_best", "rare"])

    looked_up = saved(linked.select(F.col(place).cast("long"), "regular", "irregular").mapInArrow(
        look_up, "place long, count_sum long, n_best long, rare array<bigint>"), "looked_up")
    joined = (looked_up.select("place", F.explode("rare").alias("pair")).join(counts.rare, "pair")
              .select("place", F.col("count").alias("count_sum"), F.col("is_best").cast("long").alias("n_best")))
    return (looked_up.drop("rare").unionByName(joined).groupBy(F.col("place").alias(place))
            .agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best")))


def run_token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """For every document the number of its tokens, groups and links, how common its
    links are over all documents, and a digest of its groups."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    pair = read_tokenizers()
    linked = saved(documents.select("doc_id", F.monotonically_increasing_id().alias("place"),
                                    link_tokens(F.col("text"), pair).alias("links"))
                   .select("doc_id", "place", "links.*"), "links")
    sums = link_sums(linked, count_links(linked, pair), "place")
    sizes = linked.select("*", (F.size("regular") + F.size("irregular")).cast("long").alias("n_links"))
    return sizes.drop("regular", "irregular").join(sums, "place").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
