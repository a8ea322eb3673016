"""Probability of texts under a subword lattice language model.

A word can be cut into vocabulary pieces in many ways.  Its probability is the sum
over all of them, found by a forward recursion in log space.  Piece weights start
from the vocabulary's own scores and are fitted to the corpus' distinct words;
words seen in the corpus are also arcs of their own, with discounted counts.

A word's probability is then mixed with how often it follows the word before it in
the corpus, and with how often the text itself has used it so far.  Both mixtures
share out exactly what they hold back, so the probabilities of all texts sum to one.

The counts of rare words are far too many for one machine, so they meet the texts
in a join; only words that make up a fixed share of the corpus are broadcast."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontrack.llm.components import saved
from ontrack.llm.merge_dropout import Vocabulary, read_vocabulary
from ontrack.llm.text_arrays import (LOWER, Lookup, hash_ranges, hash_words, mix, ranges,
                                     text_blocks, window_sums)
from ontrack.llm.training import fold

#: Words with at least this share of all tokens are broadcast: a million at most.
FREQUENT_SHARE = 1e-6
#: Pairs of such words with at least this share are broadcast: four million at most.
PAIR_SHARE = 2.5e-7
PAIR_DISCOUNT = 0.75
#: The text's own words get up to this weight, half of it after so many words.
OWN_WEIGHT, OWN_WORDS = 0.2, 100
#: Longer words are scored in stretches of this many bytes.
LONGEST_STRETCH = 128
BLOCK_BYTES = 6 << 20
_GROUP_BYTES = 1 << 19
_LONGEST_PIECE = 16


class Pieces(NamedTuple):
    """Hashes of the vocabulary's pieces (by their bytes) and log weights; the
    last 256 weights are those of single bytes."""

    hashes: np.ndarray
    weights: np.ndarray


def initial_pieces(vocabulary: Vocabulary) -> Pieces:
    """Weights from the vocabulary's scores.  Its scores give an order, not
    probabilities; a piece's share is taken to fall with its place in that order."""
    kept = sorted((-score, name) for name, (score, _) in vocabulary.scores.items()
                  if len(name.encode()) <= _LONGEST_PIECE and name.strip(" ") and name == name.lower())
    raw = [np.frombuffer(name.encode(), np.uint8) for _, name in kept]
    size = np.array([len(r) for r in raw])
    start = np.cumsum(size) - size
    hashes = hash_ranges(np.concatenate(raw), start, start + size)
    share = 1 / (np.arange(len(kept)) + 10.0)
    share = np.concatenate([share * (1 - 1e-4) / share.sum(), np.full(256, 1e-4 / 256)])
    return Pieces(hashes, np.log(share))


class Stretches(NamedTuple):
    """Ranges of words to segment, longest first: the bytes (a space before
    each word), where each range starts, its size and the word it belongs to."""

    data: np.ndarray
    start: np.ndarray
    size: np.ndarray
    word: np.ndarray


def stretches(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> Stretches:
    """The stretches of the words ``data[start:end]``, lower-cased."""
    size = end - start + 1
    first = np.cumsum(size) - size
    spaced = np.full(int(size.sum()), 32, np.uint8)
    spaced[ranges(first + 1, size - 1)] = LOWER[data[ranges(start, size - 1)]]
    parts = -(-size // LONGEST_STRETCH)
    word = np.repeat(np.arange(len(size)), parts)
    begin = ranges(np.zeros(len(parts), np.int64), parts) * LONGEST_STRETCH
    length = np.minimum(size[word] - begin, LONGEST_STRETCH)
    order = np.argsort(-length, kind="stable")
    return Stretches(spaced, (first[word] + begin)[order], length[order], word[order])


class WindowHashes:
    """Hashes of any windows of one byte array."""

    def __init__(self, data: np.ndarray):
        self.total, self.down = window_sums(data)

    def of(self, start: np.ndarray, size: int) -> np.ndarray:
        return mix((self.total[start + size] - self.total[start]) * self.down[start])


class Lattice:
    """Finds the pieces in words and sums over all segmentations."""

    def __init__(self, pieces: Pieces):
        self.known, self.weights = Lookup(pieces.hashes), pieces.weights

    def arcs(self, found: Stretches) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """End and start within the stretch, the stretches that have a piece
        there, and the pieces.  Ends never fall.  Every byte is a piece too."""
        hashes = WindowHashes(found.data)
        active = np.searchsorted(-found.size, -np.arange(LONGEST_STRETCH + 1), side="right")
        longest = int(found.size[0]) if len(found.size) else 0
        for end in range(1, longest + 1):
            base = found.start[:active[end]]
            for start in range(max(0, end - _LONGEST_PIECE), end):
                piece = self.known.find(hashes.of(base + start, end - start))
                at = np.flatnonzero(piece >= 0)
                if len(at):
                    yield end, start, at, piece[at].astype(np.int64)
            yield (end, end - 1, np.arange(len(base)),
                   len(self.weights) - 256 + found.data[base + end - 1].astype(np.int64))

    def log_probabilities(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The natural log of each word's probability over all segmentations."""
        out = np.zeros(len(start))
        for a, b in _groups(end - start):
            found = stretches(data, start[a:b], end[a:b])
            ahead = self._forward(found, self.arcs(found))
            total = ahead[found.size, np.arange(len(found.size))]
            out[a:b] = np.bincount(found.word, total, b - a)
        return out

    def _forward(self, found: Stretches, arcs) -> np.ndarray:
        longest = int(found.size[0]) if len(found.size) else 0
        ahead = np.full((longest + 1, len(found.size)), -np.inf)
        ahead[0] = 0
        for end, start, at, piece in arcs:
            ahead[end, at] = np.logaddexp(ahead[end, at], ahead[start, at] + self.weights[piece])
        return ahead

    def expected_counts(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, over all segmentations."""
        counts = np.zeros(len(self.weights))
        for a, b in _groups(end - start):
            found = stretches(data, start[a:b], end[a:b])
            arcs = list(self.arcs(found))
            ahead = self._forward(found, arcs)
            every = np.arange(len(found.size))
            total = ahead[found.size, every]
            behind = np.full_like(ahead, -np.inf)
            behind[found.size, every] = 0
            for stop, begin, at, piece in reversed(arcs):
                after = self.weights[piece] + behind[stop, at]
                counts += np.bincount(piece, np.exp(ahead[begin, at] + after - total[at]), len(counts))
                behind[begin, at] = np.logaddexp(behind[begin, at], after)
        return counts


def _groups(size: np.ndarray) -> Iterator[tuple[int, int]]:
    """Consecutive words of about ``_GROUP_BYTES`` together."""
    sums, a = np.cumsum(size + 1), 0
    while a < len(size):
        b = max(int(np.searchsorted(sums, (sums[a - 1] if a else 0) + _GROUP_BYTES, side="right")), a + 1)
        yield a, b
        a = b


def distinct_words(block) -> tuple:
    """Words of a block, the place of each distinct one, which of them each
    word is, and the counts."""
    words = hash_words(block)
    hashes, example, which, counts = np.unique(words.hash, return_index=True, return_inverse=True,
                                               return_counts=True)
    return words, hashes, example, which, counts


def word_counts(rows: DataFrame, text: str = "text") -> DataFrame:
    """``hash``, ``word`` and ``count`` for every distinct word of the texts,
    lower-cased (A-Z) and cut at white space."""
    schema = pa.schema([("hash", pa.int64()), ("word", pa.string()), ("count", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0), BLOCK_BYTES):
                words, hashes, example, _, counts = distinct_words(block)
                start, size = words.start[example], (words.end - words.start)[example]
                data = LOWER[block.data[ranges(start, size)]]
                edges = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                names = pa.StringArray.from_buffers(len(size), pa.py_buffer(edges), pa.py_buffer(data))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), names, pa.array(counts)], schema=schema)

    return (rows.select(text).mapInArrow(count, "hash long, word string, count long")
            .groupBy("hash", "word").agg(F.sum("count").alias("count")))


def fit_pieces(words: DataFrame, pieces: Pieces, rounds: int = 2) -> Pieces:
    """Piece weights fitted to the distinct ``words`` by expectation
    maximisation.  Only one number for each piece reaches the driver."""
    context = words.sparkSession.sparkContext
    for _ in range(rounds):
        shared = context.broadcast(pieces)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            lattice, total = Lattice(shared.value), np.zeros(len(shared.value.weights))
            for batch in batches:
                for block in text_blocks(batch.column(0), BLOCK_BYTES):
                    filled = np.flatnonzero(np.diff(block.offsets))
                    total += lattice.expected_counts(block.data, block.offsets[filled],
                                                     block.offsets[filled + 1])
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["piece", "count"])

        found = (words.select("word").mapInArrow(expect, "piece long, count double")
                 .groupBy("piece").agg(F.sum("count").alias("count")).toArrow())
        # The old weights count as much as a hundredth of the words.
        total = np.exp(pieces.weights) * (float(np.sum(found["count"].to_numpy())) / 100 + 1)
        total[found["piece"].to_numpy()] += found["count"].to_numpy()
        pieces = pieces._replace(weights=np.log(total / total.sum()))
    return pieces


class WordModel(NamedTuple):
    """Totals of the training tokens, the discount, the pieces, and the counts
    of frequent words by hash."""

    tokens: int
    distinct: int
    ends: int
    discount: float
    pieces: Pieces
    hashes: np.ndarray
    counts: np.ndarray


class Pairs(NamedTuple):
    """Frequent pairs of frequent words (see ``pair_codes``): the discounted
    share each has among what follows its first word, and for every first word
    the share that is left to the words' own probabilities."""

    codes: np.ndarray
    shares: np.ndarray
    left: np.ndarray


def pair_codes(at: np.ndarray, row: np.ndarray, rows: int, frequent: int) -> tuple[np.ndarray, np.ndarray]:
    """For every token of a block the token before it, or -1 if that is rare,
    and a number for the two, or -1 if either is rare.  ``at`` has each word's place
    among the ``frequent`` words.  A text's end is a token, which also stands before
    its start: token i of text r is at ``i + r`` of the result."""
    tokens = np.full(len(at) + rows, frequent, np.int64)
    tokens[np.arange(len(at)) + row] = at
    before = np.concatenate([[frequent], tokens[:-1]])[:len(tokens)]
    return before, np.where((before >= 0) & (tokens >= 0), before * (frequent + 1) + tokens, -1)


def fit_pairs(rows: DataFrame, model: WordModel, text: str = "text") -> Pairs:
    """The pairs that make up a fixed share of the tokens of the texts that the
    ``model`` was fitted to."""
    frequent = len(model.hashes)
    shared = rows.sparkSession.sparkContext.broadcast(model.hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Lookup(shared.value)
        for batch in batches:
            for block in text_blocks(batch.column(0), BLOCK_BYTES):
                words = hash_words(block)
                _, codes = pair_codes(known.find(words.hash), words.row, block.rows, frequent)
                codes, counts = np.unique(codes[codes >= 0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], names=["pair", "count"])

    found = (rows.select(text).mapInArrow(count, "pair long, count long")
             .groupBy("pair").agg(F.sum("count").alias("count"))
             .where(F.col("count") >= max(model.tokens * PAIR_SHARE, 2)).toArrow())
    codes, first = found["pair"].to_numpy(), found["pair"].to_numpy() // (frequent + 1)
    times = np.append(model.counts, model.ends).astype(np.float64)
    shares = (found["count"].to_numpy() - PAIR_DISCOUNT) / times[first]
    return Pairs(codes, shares, 1 - np.bincount(first, shares, frequent + 1))


def own_shares(which: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every word of a block its place in its text, and the share that
    the same word has among the words before it."""
    every = np.arange(len(row))
    place = every - np.searchsorted(row, row)
    same = row * (int(which.max(initial=0)) + 1) + which
    order = np.argsort(same, kind="stable")
    earlier = np.empty(len(row), np.int64)
    earlier[order] = every - np.searchsorted(same[order], same[order])
    return place, earlier / np.maximum(place, 1)


def fit_words(words: DataFrame, texts: int, pieces: Pieces) -> WordModel:
    """A model of the counted ``words`` of ``texts`` texts."""
    total = words.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count("*").alias("v"),
                      F.count_if(F.col("count") == 1).alias("once"),
                      F.count_if(F.col("count") == 2).alias("twice")).first()
    tokens = total.n + texts
    frequent = (words.where(F.col("count") >= max(tokens * FREQUENT_SHARE, 1))
                .select("hash", "count").toArrow())
    discount = total.once / max(total.once + 2 * total.twice, 1) if total.once else 0.5
    return WordModel(tokens, total.v + (texts > 0), texts, min(max(discount, 0.1), 0.9),
                     fit_pieces(words, pieces), frequent["hash"].to_numpy().view(np.uint64),
                     frequent["count"].to_numpy())


def text_log_probabilities(rows: DataFrame, words: DataFrame, model: WordModel, pairs: Pairs,
                           key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row its integer ``key``, ``n_tokens`` (the text's end is one),
    ``n_known`` (tokens seen in training), ``base_score`` (unigrams with half a
    count added) and ``score`` (this model), both log10.  A null text is empty."""
    shared = rows.sparkSession.sparkContext.broadcast((model, pairs))
    schema = pa.schema([("place", pa.int64()), ("key", pa.int64()), ("hash", pa.int64()), ("letters", pa.float64()),
                        ("scale", pa.float32()), ("own", pa.float32()),
                        ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()),
                        ("model", pa.float64())])
    n, v = max(model.tokens, 1), model.distinct
    below = model.tokens + 0.5 * (v + 1)
    share = max(model.discount * max(v - 1, 0), 1e-3) / n

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, p = shared.value
        lattice, known, paired = Lattice(m.pieces), Lookup(m.hashes), Lookup(p.codes)
        pair_shares, left = np.append(p.shares, 0), np.append(p.left, 1)
        counts = np.append(m.counts, 0).astype(np.float64)
        end_base = np.log10((m.ends + 0.5) / below)
        end_model = max(m.ends, 0.5) / n
        for batch in batches:
            for block in text_blocks(batch.column(1), BLOCK_BYTES):
                here = slice(block.first_row, block.first_row + block.rows)
                place, keys = batch.column(0)[here].to_numpy(), batch.column(2)[here]
                words, hashes, example, which, _ = distinct_words(block)
                letters = lattice.log_probabilities(block.data, words.start[example], words.end[example])
                at = known.find(hashes)
                count = counts[at]
                base = np.where(at >= 0, np.log10((count + 0.5) / below), 0.0)
                alone = np.logaddexp(np.log(np.maximum((count - m.discount) / n, 1e-300)),
                                     np.log(share) + letters)
                before, codes = pair_codes(at[which], words.row, block.rows, len(m.hashes))
                follows, rest = pair_shares[paired.find(codes)], left[before]
                is_end = np.cumsum(np.bincount(words.row, minlength=block.rows) + 1) - 1
                ends = np.log10(follows[is_end] + rest[is_end] * end_model)
                token = np.arange(len(which)) + words.row
                place_in_text, own = own_shares(which, words.row)
                weight = OWN_WEIGHT * place_in_text / (place_in_text + OWN_WORDS)
                scale, own = (1 - weight) * rest[token], weight * own
                with np.errstate(divide="ignore"):
                    mixed = np.logaddexp(np.log(own + (1 - weight) * follows[token]),
                                         np.log(scale) + alone[which]) / np.log(10)
                mixed[(at < 0)[which]] = 0
                tokens = np.bincount(words.row, minlength=block.rows)
                frequent = np.bincount(words.row, (at >= 0)[which], block.rows).astype(np.int64)
                rare = np.flatnonzero((at < 0)[which])
                none = np.zeros(len(rare))
                # A text's own row has a key of its own, so that no key is common.
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([place, place[words.row[rare]]])),
                    pa.concat_arrays([keys.cast(pa.int64()), pa.nulls(len(rare), pa.int64())]),
                    *map(pa.array, (
                    np.concatenate([mix(place.view(np.uint64)), hashes[which[rare]]]).view(np.int64),
                    np.concatenate([np.full(block.rows, np.nan), letters[which[rare]]]),
                    np.concatenate([np.ones(block.rows), scale[rare]]).astype(np.float32),
                    np.concatenate([np.zeros(block.rows), own[rare]]).astype(np.float32),
                    np.concatenate([tokens + 1, none.astype(np.int64)]),
                    np.concatenate([frequent + (m.ends > 0), none.astype(np.int64)]),
                    np.concatenate([np.bincount(words.row, base[which], block.rows) + end_base, none]),
                    np.concatenate([np.bincount(words.row, mixed, block.rows) + ends, none]),
                ))], schema=schema)

    parts = (rows.select(F.monotonically_increasing_id(), F.col(text), F.col(key))
             .mapInArrow(score, "place long, key long, hash long, letters double, scale float, "
                                "own float, n_tokens long, n_known long, base double, model double"))
    count = F.coalesce("count", F.lit(0)).cast("double")
    is_word = ~F.isnan("letters")
    whole = F.greatest(count - model.discount, F.lit(1e-300)) / n
    letters = F.col("letters") + float(np.log(share))
    top = F.greatest(F.log(whole), letters)
    alone = (top + F.log(F.exp(F.log(whole) - top) + F.exp(letters - top))
             + F.log(F.col("scale").cast("double")))
    own = F.log(F.greatest(F.col("own").cast("double"), F.lit(1e-300)))
    mixed = F.when(F.col("own") > 0, F.greatest(alone, own) + F.log1p(F.exp(-F.abs(alone - own)))
                   ).otherwise(alone)
    return (parts.join(words.select("hash", "count"), "hash", "left")
            .groupBy("place")
            .agg(F.max("key").alias(key), F.sum("n_tokens").alias("n_tokens"),
                 F.sum(F.col("n_known") + (is_word & (count > 0)).cast("int")).alias("n_known"),
                 F.sum(F.col("base") + F.when(is_word, F.log10((count + 0.5) / below)).otherwise(0.0))
                 .alias("base_score"),
                 F.sum(F.col("model") + F.when(is_word, mixed / float(np.log(10))).otherwise(0.0))
                 .alias("score"))
            .drop("place"))


def run_text_log_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """The log probability of every document under a model of the documents
    that are not held out."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 1, F.lit(False))
    training = documents.where(~held_out)
    words = saved(word_counts(training), "words")
    model = fit_words(words, training.count(), initial_pieces(read_vocabulary()))
    scores = text_log_probabilities(documents, words, model, fit_pairs(training, model))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
