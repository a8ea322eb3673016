"""Toxic spans from a linear-chain conditional random field.

Tokens carry hashed features of the word and its beginnings; two states, clean
and toxic, are chained within a sentence.  Forward-backward marginals mark the
toxic tokens, their highest is the document's score, and their offsets show where."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontrack.llm.text_arrays import (ALPHANUMERIC, LOWER, Block, blocks_of, find_runs,
                                     hash_ranges)
from ontrack.llm.training import is_held_out, labelled_texts, text_scores, with_fields

BUCKET_BITS = 18
TRAINING_TEXTS_PER_LABEL = 1500
#: A document with this score or more counts as toxic.
THRESHOLD = 0.3
#: A chain ends with its sentence, or after this many tokens.
LONGEST_CHAIN = 256
#: Beginnings of a word, in bytes, that are features of their own.
_PREFIXES = (4, 5, 6, 7, 8)
#: A feature marks toxic words only if it explains this share of the toxic texts.
_LEAST_SHARE = 1 / 250
_ends_sentence = np.isin(np.arange(256), list(b".!?\n"))


class Tokens(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    features: np.ndarray
    chain_start: np.ndarray


class ToxicityModel(NamedTuple):
    """Feature weights, bias of the toxic state and log transition weights."""

    weights: np.ndarray
    bias: float
    moves: np.ndarray


def tokens_of(block: Block) -> Tokens:
    """Tokens with one feature for the word and one for each prefix length."""
    start, end = find_runs(ALPHANUMERIC[block.data], block.offsets)
    row = np.searchsorted(block.offsets, start, side="right") - 1
    hashes = hash_ranges(LOWER[block.data], start, end, _PREFIXES)
    hashes += np.arange(len(hashes), dtype=np.uint64)[:, None]
    features = (hashes & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int32)
    sentence = np.cumsum(_ends_sentence[block.data], dtype=np.int64)[start]
    new = np.ones(len(start), bool)
    new[1:] = (sentence[1:] != sentence[:-1]) | (row[1:] != row[:-1])
    begin = np.flatnonzero(new)
    place = np.arange(len(new)) - np.repeat(begin, np.diff(np.append(begin, len(new))))
    return Tokens(start, end, row, features,
                  np.flatnonzero(place % LONGEST_CHAIN == 0))


def forward_backward(scores: np.ndarray, chain_start: np.ndarray,
                     moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of the toxic state at each token given the tokens up to it,
    and given those after it; their sum gives the marginal.  ``scores`` has each
    token's log odds alone, ``moves[i, j]`` the log weight of going from i to j."""
    ahead, behind = scores.copy(), np.zeros_like(scores)
    lengths = np.diff(np.append(chain_start, len(scores)))
    order = np.argsort(-lengths, kind="stable")
    first, lengths = chain_start[order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest + 1), side="left")
    for step in range(1, longest):
        at = first[:active[step]] + step
        before = ahead[at - 1]
        ahead[at] += (np.logaddexp(moves[0, 1], before + moves[1, 1])
                      - np.logaddexp(moves[0, 0], before + moves[1, 0]))
    for step in range(longest - 1, 0, -1):
        at = first[:active[step]] + step
        after = scores[at] + behind[at]
        behind[at - 1] = (np.logaddexp(moves[1, 0], moves[1, 1] + after)
                          - np.logaddexp(moves[0, 0], moves[0, 1] + after))
    return ahead, behind


def _chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -35, 35)))


def label_tokens(features: np.ndarray, row: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """1 for each token that explains a toxic label, else 0.

    Labels are known for whole texts only.  The explaining features are chosen
    greedily: always the one that occurs in most toxic texts not explained so far,
    among those (nearly) absent from clean texts.  Words that merely stand in many
    copies of one toxic text are not chosen once an insult has explained them.

    Insults that only occur beside chosen ones are added at the end: features as rare
    in clean texts, in more toxic ones than chance would bring about for any feature, and
    between as many different pairs of neighbours, which words of copied texts lack."""
    size = 1 << BUCKET_BITS
    pairs = np.unique(np.concatenate([np.unique(row * size + f) for f in features]))
    pairs = np.stack([pairs // size, pairs % size])
    clean = np.bincount(pairs[1][labels[pairs[0]] == 0], minlength=size)
    texts, found = pairs[:, labels[pairs[0]] == 1]
    chosen = np.zeros(size, bool)
    open_texts = labels == 1
    least = max(3, labels.sum() * _LEAST_SHARE)
    while True:
        counts = np.bincount(found[open_texts[texts]], minlength=size)
        counts[clean * 50 > counts] = 0
        best = int(counts.argmax())
        if counts[best] < least:
            break
        chosen[best] = True
        open_texts[texts[found == best]] = False
    counts = np.bincount(found, minlength=size)
    # Chance puts all n texts of a feature among the toxic ones with their share to the power n.
    least = max(least, np.log(size) / max(-np.log(labels.mean()), 1e-9))
    frequent = (counts >= least) & (clean * 50 <= counts)
    words = np.pad(features[0].astype(np.int64), 1)
    around = words[:-2] * size + words[2:]
    for feature in features:
        at = np.flatnonzero(frequent[feature] & (labels[row] == 1))
        places = np.unique(np.stack([feature[at], around[at]]), axis=1)[0]
        chosen |= np.bincount(places, minlength=size) >= least
    return chosen[features].any(axis=0).astype(np.int8)


def train_toxicity(texts: list[str], labels: np.ndarray, rounds: int = 25,
                   rate: float = 1.0) -> ToxicityModel:
    """Fit to labelled texts by gradient ascent on the chains' likelihood."""
    weights, bias, moves = np.zeros(1 << BUCKET_BITS), -4.0, np.zeros((2, 2))
    if not labels.any():
        return ToxicityModel(weights.astype(np.float32), bias, moves)
    parts, rows, tokens = [], 0, 0
    for block in blocks_of(texts):
        part = tokens_of(block)
        parts.append((part.features, part.row + rows, part.chain_start + tokens))
        rows, tokens = rows + block.rows, tokens + len(part.row)
    features = np.concatenate([p[0] for p in parts], axis=1)
    chain_start = np.concatenate([p[2] for p in parts])
    truth = label_tokens(features, np.concatenate([p[1] for p in parts]), labels)
    joined = np.ones(tokens, bool)
    joined[chain_start] = False
    right = np.flatnonzero(joined)
    left = right - 1
    seen, bias_seen, moves_seen = np.full(len(weights), 1e-6), 1e-6, np.full((2, 2), 1e-6)
    for _ in range(rounds):
        alone = sum((weights[f] for f in features), np.full(tokens, bias))
        ahead, behind = forward_backward(alone, chain_start, moves)
        error = truth - _chance(ahead + behind)
        gradient = sum(np.bincount(f, error, len(weights)) for f in features) - 0.01 * weights
        after = alone[right] + behind[right]
        joint = [np.full(len(left), moves[0, 0]), moves[0, 1] + after,
                 ahead[left] + moves[1, 0], ahead[left] + moves[1, 1] + after]
        total = np.logaddexp(np.logaddexp(joint[0], joint[1]), np.logaddexp(joint[2], joint[3]))
        expected = np.array([np.exp(j - total).sum() for j in joint])
        pairs = np.bincount(truth[left] * 2 + truth[right], minlength=4)
        moves_gradient = (pairs - expected).reshape(2, 2) - 0.01 * moves
        seen += gradient ** 2
        bias_seen += error.sum() ** 2
        moves_seen += moves_gradient ** 2
        weights += rate * gradient / np.sqrt(seen)
        bias += rate * error.sum() / np.sqrt(bias_seen)
        moves += 0.3 * rate * moves_gradient / np.sqrt(moves_seen)
    return ToxicityModel(weights.astype(np.float32), float(bias), moves)


def toxicity_scores(rows: DataFrame, model: ToxicityModel, text: str = "text",
                    threshold: float = THRESHOLD) -> DataFrame:
    """``rows`` with ``score`` (0 to 1, the most toxic token's marginal),
    ``predicted`` (1 if that reaches ``threshold``) and ``spans``, the character
    offsets of the tokens that reach it.  Texts without tokens score 0."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def score(block: Block) -> list:
        m = shared.value
        tokens = tokens_of(block)
        alone = m.weights[tokens.features].sum(axis=0, dtype=np.float64) + m.bias
        ahead, behind = forward_backward(alone, tokens.chain_start, m.moves)
        p = _chance(ahead + behind)
        best = np.zeros(block.rows)
        np.maximum.at(best, tokens.row, p)
        hit = np.flatnonzero(p >= threshold)
        characters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80, dtype=np.int64)])
        before = characters[block.offsets[tokens.row[hit]]]
        spans = pa.StructArray.from_arrays(
            [pa.array((characters[edge[hit]] - before).astype(np.int32)) for edge in
             (tokens.start, tokens.end)], names=["start", "end"])
        edges = np.searchsorted(tokens.row[hit], np.arange(block.rows + 1)).astype(np.int32)
        return [best, (best >= threshold).astype(np.int32), pa.ListArray.from_arrays(edges, spans)]

    return with_fields(rows, text_scores(score, "score double, predicted int, "
                                                "spans array<struct<start:int,end:int>>")(F.col(text)))


def run_toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity score of every document and the offsets of toxic words."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    model = train_toxicity(*labelled_texts(documents, labels, "toxic", TRAINING_TEXTS_PER_LABEL))
    rows = documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "text")
    return toxicity_scores(rows, model).drop("text")
