"""SentencePiece encoding with merge dropout, and decoding.

Text is segmented by joining the best-scored neighbouring pieces first.  Each
join that comes up is skipped with a small probability, drawn anew for every word of
every text by a hash of the seed, the text and the word's place in it.  Segmentations
so vary but are repeatable, and all decode to the text exactly.
The vocabulary is an existing model's and is never changed."""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ontrack.llm.text_arrays import Lookup, hash_ranges, mix, ranges, text_blocks
from ontrack.llm.training import with_fields

MODEL_FILE = "piece_bpe_32k.model"
DROPOUT = 0.1
SEED = 17
#: Bytes of text whose distinct words are segmented together.
ENCODED_TOGETHER = 4 << 20
#: Pieces of consecutive texts that are decoded together.
DECODED_TOGETHER = 1 << 19
#: Longer words are segmented one by one.
LONGEST_TOGETHER = 64
#: So many words with skipped joins are segmented in one go.
VARIED_TOGETHER = 1 << 15

_MASK = (1 << 64) - 1


class Vocabulary(NamedTuple):
    """Pieces by id, as bytes (a space is a space); the id and score of each
    piece that joins can make; and the id of byte 0."""

    pieces: list[bytes]
    scores: dict[str, tuple[float, int]]
    first_byte: int


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """The vocabulary of a SentencePiece model file with byte pieces.  Without
    a path it is looked for in the folder that TOKENIZER_DIR names."""
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    pieces, scores = [], {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace("▁", " ")
        if model.is_byte(i):
            pieces.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i):
            pieces.append(b"")
        else:
            pieces.append(piece.encode())
            scores[piece] = (model.get_score(i), i)
    return Vocabulary(pieces, scores, model.piece_to_id("<0x00>"))


def is_skipped(key: int, place: int, piece: int, dropout: float) -> bool:
    """Whether the join that makes ``piece`` at ``place`` of a word is skipped."""
    x = (key ^ (place * 0x9E3779B97F4A7C15) ^ (piece * 0xC2B2AE3D27D4EB4F)) & _MASK
    x = ((x ^ (x >> 31)) * 0x7FB5D329728EA185) & _MASK
    x = ((x ^ (x >> 27)) * 0x81DADEF4BC2DD44D) & _MASK
    return (x >> 11) < dropout * (1 << 53)


def are_skipped(keys: np.ndarray, places: np.ndarray, pieces: np.ndarray, dropout: float) -> np.ndarray:
    """``is_skipped`` for many joins at once."""
    x = keys ^ (places.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) \
        ^ (pieces.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return (x >> np.uint64(11)) < np.uint64(dropout * (1 << 53))


def segment(word: str, vocabulary: Vocabulary, key: int = 0, dropout: float = 0.0) -> list[int]:
    """Piece ids of one word, best joins first; of equal ones, the leftmost.
    Characters outside the vocabulary become their bytes."""
    scores = vocabulary.scores
    symbols: list[str] = list(word)
    after = list(range(1, len(symbols) + 1))
    before = list(range(-1, len(symbols) - 1))
    agenda: list[tuple[float, int, int, str]] = []

    def propose(left: int, right: int) -> None:
        joined = symbols[left] + symbols[right]
        if found := scores.get(joined):
            agenda.append((-found[0], left, found[1], joined))

    for i in range(len(symbols) - 1):
        propose(i, i + 1)
    heapq.heapify(agenda)
    while agenda:
        _, left, piece, joined = heapq.heappop(agenda)
        right = after[left]
        if not symbols[left] or right >= len(symbols) or symbols[left] + symbols[right] != joined:
            continue
        if dropout and is_skipped(key, left, piece, dropout):
            continue
        symbols[left], symbols[right] = joined, ""
        after[left] = after[right]
        if after[left] < len(symbols):
            before[after[left]] = left
        for a, b in ((before[left], left), (left, after[left])):
            if a >= 0 and b < len(symbols) and (found := scores.get(symbols[a] + symbols[b])):
                heapq.heappush(agenda, (-found[0], a, found[1], symbols[a] + symbols[b]))
    ids: list[int] = []
    for symbol in filter(None, symbols):
        if found := scores.get(symbol):
            ids.append(found[1])
        else:
            ids += [vocabulary.first_byte + byte for byte in symbol.encode()]
    return ids


class Joins:
    """All ways to make a piece from two neighbouring symbols, as a hash table
    that looks up many pairs at once.  Symbols are the pieces and the characters
    that occur in them."""

    def __init__(self, vocabulary: Vocabulary):
        names = sorted(set(vocabulary.scores) | {c for piece in vocabulary.scores for c in piece})
        number = {name: i for i, name in enumerate(names)}
        order = {score: i for i, score in
                 enumerate(sorted({score for score, _ in vocabulary.scores.values()}, reverse=True))}
        self.piece = np.array([vocabulary.scores.get(n, (0, -1))[1] for n in names], np.int64)
        self.rank = np.array([order[vocabulary.scores[n][0]] if n in vocabulary.scores else 0
                              for n in names], np.int64)
        self.character = np.full(0x110000, -1, np.int32)
        for name in names:
            if len(name) == 1:
                self.character[ord(name)] = number[name]
        pairs = {(number[piece[:i]] << 32) | number[piece[i:]]: number[piece]
                 for piece in vocabulary.scores for i in range(1, len(piece))
                 if piece[:i] in number and piece[i:] in number}
        self.pairs = Lookup(np.fromiter(pairs, np.int64, len(pairs)))
        self.joined = np.array([*pairs.values(), -1], np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The symbol that each pair makes, or -1."""
        return self.joined[self.pairs.find((left << 32) | right)]


_NONE = np.int64(1 << 62)


def _priorities(joins: Joins, made: np.ndarray, place: np.ndarray, key: np.ndarray,
                dropout: float) -> np.ndarray:
    """The agenda order of joins (score, then place); skipped ones have none."""
    out = (joins.rank[made] << 20) | place
    out[made < 0] = _NONE
    if dropout:
        out[are_skipped(key, place, joins.piece[made], dropout)] = _NONE
    return out


class Made(NamedTuple):
    """Joins made at one step of many words: the word, the place in it, the piece."""

    word: np.ndarray
    place: np.ndarray
    piece: np.ndarray


def segment_all(codes: np.ndarray, lengths: np.ndarray, keys: np.ndarray, joins: Joins,
                dropout: float, steps: list[Made] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Segment many words at once, exactly as ``segment`` does each.

    ``codes`` has the words' code points one after the other.  Every step takes
    the first join from each word's agenda.  Returns the number of symbols of each
    word and all symbols; a character outside the vocabulary is -1 minus its code.
    The joins of each step are added to ``steps``."""
    symbols = joins.character[codes].astype(np.int64)
    symbols[symbols < 0] = -1 - codes[symbols < 0].astype(np.int64)
    total = lengths.copy()
    done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    words, start = np.arange(len(lengths)), np.cumsum(lengths) - lengths
    place = np.arange(len(codes)) - np.repeat(start, lengths)
    made = np.full(len(codes), -1, np.int64)
    made[:-1] = joins.find(symbols[:-1], symbols[1:])
    made[start[1:] - 1] = -1
    order = _priorities(joins, made, place, np.repeat(keys, lengths), dropout)
    while len(words):
        best = np.minimum.reduceat(order, start)
        live = best < _NONE
        if not live.all():
            of_symbols = np.repeat(live, lengths)
            done.append((words[~live], lengths[~live], symbols[~of_symbols]))
            words, lengths, keys, best = words[live], lengths[live], keys[live], best[live]
            symbols, place, made, order = (x[of_symbols] for x in (symbols, place, made, order))
            start = np.cumsum(lengths) - lengths
            if not len(words):
                break
        at = np.flatnonzero(order == np.repeat(best, lengths))
        if steps is not None:
            steps.append(Made(words, place[at], joins.piece[made[at]]))
        symbols[at] = made[at]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, place, made, order = (x[keep] for x in (symbols, place, made, order))
        at -= np.arange(len(at))
        lengths = lengths - 1
        start = np.cumsum(lengths) - lengths
        total[words] = lengths
        for left, inside in ((at, at + 1 < start + lengths), (at - 1, at > start)):
            left, key = left[inside], keys[inside]
            made[left] = joins.find(symbols[left], symbols[left + 1])
            order[left] = _priorities(joins, made[left], place[left], key, dropout)
        last = at[at + 1 == start + lengths]
        made[last], order[last] = -1, _NONE
    out, first = np.empty(int(total.sum()), np.int64), np.cumsum(total) - total
    for which, size, found in done:
        out[ranges(first[which], size)] = found
    return total, out


def word_keys(hashes: np.ndarray, first: np.ndarray, row: np.ndarray, seed: int) -> np.ndarray:
    """A key for every word from the seed, its whole text and its place there.
    ``first`` has the first word of each text, ``row`` the text of each word."""
    place = mix(np.arange(len(row)) - first[row])
    text = np.add.reduceat(mix(hashes ^ place), first)
    return mix(text[row] ^ place ^ mix(np.array([seed])))


def with_skips(which: np.ndarray, keys: np.ndarray, distinct: int, steps: list[Made],
               dropout: float) -> np.ndarray:
    """The words that skip any of the joins made without dropout.  Word i is
    number ``which[i]`` of the ``distinct`` ones that ``steps`` are of."""
    left, skipped = np.arange(len(which)), []
    for step in steps:
        at = np.full(distinct, -1)
        at[step.word] = np.arange(len(step.word))
        at = at[which[left]]
        left, at = left[at >= 0], at[at >= 0]
        skips = are_skipped(keys[left], step.place[at], step.piece[at], dropout)
        skipped.append(left[skips])
        left = left[~skips]
    return np.sort(np.concatenate([np.zeros(0, np.int64), *skipped]))


class Encoder:
    """Encodes texts; the same text, seed and dropout always give the same ids.
    Each distinct word of a block is segmented once without dropout.  That holds
    wherever none of its joins is skipped; all other words are segmented on their own."""

    def __init__(self, vocabulary: Vocabulary, dropout: float = DROPOUT, seed: int = SEED):
        self.vocabulary, self.joins = vocabulary, Joins(vocabulary)
        self.dropout, self.seed = dropout, seed

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The number of pieces of each text, and all piece ids.  A null or
        empty text has none."""
        sizes = np.array([len(t) + 1 if t else 0 for t in texts], np.int64)
        codes = np.frombuffer("".join([" " + t for t in texts if t]).encode("utf-32-le"), np.uint32)
        if not len(codes):
            return np.zeros(len(texts), np.int64), np.zeros(0, np.int32)
        first = (np.cumsum(sizes) - sizes)[sizes > 0]
        new = (codes == 32) | (codes == 10)
        new[1:] &= (codes[1:] == 10) | (codes[:-1] != 32)
        new[1:] |= codes[:-1] == 10
        new[first] = True
        start = np.flatnonzero(new)
        end = np.append(start[1:], len(codes))
        row = np.searchsorted(first, start, side="right") - 1
        hashes = hash_ranges(codes, start, end)
        alone = (end - start > LONGEST_TOGETHER) & (self.dropout > 0)
        shared = np.flatnonzero(~alone)
        _, example, same = np.unique(hashes[shared], return_index=True, return_inverse=True)
        example, steps = shared[example], []
        found = [self._segmented(codes, start[example], end[example],
                                 np.zeros(len(example), np.uint64), 0.0, steps)]
        which = np.empty(len(start), np.int64)
        which[shared] = same
        if self.dropout:
            keys = word_keys(hashes, np.searchsorted(start, first), row, self.seed)
            varied = np.concatenate([np.flatnonzero(alone), shared[
                with_skips(same, keys[shared], len(example), steps, self.dropout)]])
            which[varied] = len(example) + np.arange(len(varied))
            for i in range(0, len(varied), VARIED_TOGETHER):
                some = varied[i:i + VARIED_TOGETHER]
                found.append(self._segmented(codes, start[some], end[some], keys[some], self.dropout))
        counts, ids = (np.concatenate(parts) for parts in zip(*found, strict=True))
        sizes_out = np.zeros(len(texts), np.int64)
        sizes_out[sizes > 0] = np.bincount(row, counts[which], len(first)).astype(np.int64)
        return sizes_out, ids[ranges((np.cumsum(counts) - counts)[which], counts[which])]

    def _segmented(self, codes: np.ndarray, start: np.ndarray, end: np.ndarray,
                   keys: np.ndarray, dropout: float,
                   steps: list[Made] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Number of pieces of each word and all ids; very long words go
        through the agenda one by one."""
        size = end - start
        short = np.flatnonzero(size <= LONGEST_TOGETHER)
        counts, symbols = segment_all(codes[ranges(start[short], size[short])], size[short],
                                      keys[short], self.joins, dropout, steps)
        other = np.flatnonzero((symbols < 0) | (self.joins.piece[symbols] < 0))
        ids = self.joins.piece[symbols]
        names = self.joins.character
        spelled = [self._bytes_of(int(s), names) for s in symbols[other]]
        width = np.ones(len(symbols), np.int64)
        width[other] = [len(b) for b in spelled]
        place = np.cumsum(width) - width
        wide = np.repeat(ids, width)
        wide[ranges(place[other], width[other])] = np.frombuffer(b"".join(spelled), np.uint8) \
            + np.int64(self.vocabulary.first_byte)
        sums = np.concatenate([[0], np.cumsum(width)])
        edges = np.concatenate([[0], np.cumsum(counts)])
        total = np.zeros(len(size), np.int64)
        total[short] = sums[edges[1:]] - sums[edges[:-1]]
        long = np.flatnonzero(size > LONGEST_TOGETHER)
        found = [segment(codes[start[i]:end[i]].tobytes().decode("utf-32-le"), self.vocabulary,
                         int(keys[i]), dropout) for i in long]
        total[long] = [len(f) for f in found]
        out, first = np.empty(int(total.sum()), np.int32), np.cumsum(total) - total
        out[ranges(first[short], total[short])] = wide
        for i, f in zip(long, found, strict=True):
            out[first[i]:first[i] + len(f)] = f
        return total, out

    def _bytes_of(self, symbol: int, names: np.ndarray) -> bytes:
        code = -1 - symbol if symbol < 0 else int(np.flatnonzero(names == symbol)[0])
        return chr(code).encode()


def encode_pieces(text: Column, vocabulary: Vocabulary, dropout: float = DROPOUT,
                  seed: int = SEED) -> Column:
    """The piece ids of each whole text as an array column."""
    shared = SparkSession.active().sparkContext.broadcast(vocabulary)

    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value, dropout, seed)
        for column in columns:
            for b in text_blocks(column, ENCODED_TOGETHER):
                sizes, ids = encoder.encode(column[b.first_row:b.first_row + b.rows].to_pylist())
                yield pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), ids)

    encode.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(encode, "array<int>")(text)


def decoded_blocks(column: pa.ListArray, known: pa.Array) -> Iterator[pa.Array]:
    """The texts of lists of piece ids, in blocks of about DECODED_TOGETHER pieces;
    ``known`` has each piece's bytes."""
    column = column.fill_null([]) if column.null_count else column
    edges = np.append(0, np.cumsum(pc.list_value_length(column).to_numpy(zero_copy_only=False), dtype=np.int64))
    row = 0
    while row < len(column):
        last = max(int(np.searchsorted(edges, edges[row] + DECODED_TOGETHER, side="right")) - 1, row + 1)
        parts = known.take(column[row:last].flatten())
        lists = pa.LargeListArray.from_arrays(edges[row:last + 1] - edges[row], parts)
        joined = pc.binary_join(lists, pa.scalar(b"", pa.large_binary()))
        yield pc.utf8_slice_codeunits(joined.cast(pa.string()), 1)
        row = last


def decode_pieces(pieces: Column, vocabulary: Vocabulary) -> Column:
    """The text of each array of piece ids; no pieces (or null) give ''."""
    shared = SparkSession.active().sparkContext.broadcast(vocabulary.pieces)

    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = pa.array(shared.value, pa.large_binary())
        for column in columns:
            yield from decoded_blocks(column, known)

    decode.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(decode, "string")(pieces)


def encoded(rows: DataFrame, vocabulary: Vocabulary, text: str = "text", dropout: float = DROPOUT,
            seed: int = SEED) -> DataFrame:
    """``rows`` with ``pieces`` (ids) and ``n_pieces``."""
    return with_fields(rows, F.struct(encode_pieces(F.col(text), vocabulary, dropout, seed).alias("pieces"))
                       ).withColumn("n_pieces", F.size("pieces"))


def run_encoding_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """The number of pieces of every document, a digest of them, and whether
    decoding them gives the document's text again."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    vocabulary = read_vocabulary()
    rows = encoded(documents, vocabulary)
    return rows.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"),
                       F.xxhash64("pieces").alias("pieces_digest"),
                       (decode_pieces(F.col("pieces"), vocabulary) == F.coalesce("text", F.lit("")))
                       .alias("restored"))
