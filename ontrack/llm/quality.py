"""Text quality from hashed word n-grams.

A logistic regression over hashed unigrams and bigrams of words and symbol runs
is trained with follow-the-regularised-leader updates.  A text's score is one
sparse dot product of its n-gram shares with the weights."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontrack.llm.text_arrays import WORD_OR_SYMBOL, Block, blocks_of, hash_words, mix
from ontrack.llm.training import is_held_out, labelled_texts, text_scores, with_fields

BUCKET_BITS = 18
#: Labelled texts used for fitting, for each label.
TRAINING_TEXTS_PER_LABEL = 3000
#: A text with this score or more counts as good.
THRESHOLD = 0.7
_SCALE = 30.0
_REPEATED = np.uint64(0x5EED)


def ngram_buckets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of each n-gram.  A word that repeats the one
    before it gives one common bigram, whatever the word."""
    words = hash_words(block, WORD_OR_SYMBOL)
    joined = words.row[1:] == words.row[:-1]
    first, second = words.hash[:-1][joined], words.hash[1:][joined]
    pairs = mix(first * np.uint64(3) + second)
    pairs[first == second] = _REPEATED
    grams = np.concatenate([words.hash, pairs])
    rows = np.concatenate([words.row, words.row[1:][joined]])
    return (grams & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int64), rows


def train_quality(texts: list[str], labels: np.ndarray, epochs: int = 3, alpha: float = 0.3,
                  beta: float = 1.0, l1: float = 0.3, l2: float = 0.5, seed: int = 1) -> np.ndarray:
    """Weights of the n-gram buckets; the last entry is the bias.  With one
    label only (or no texts), every text gets that label's share."""
    size = (1 << BUCKET_BITS) + 1
    examples = []
    for block in blocks_of(texts):
        buckets, rows = ngram_buckets(block)
        order = np.argsort(rows, kind="stable")
        ends = np.searchsorted(rows[order], np.arange(block.rows + 1))
        for i in range(block.rows):
            found, counts = np.unique(buckets[order[ends[i]:ends[i + 1]]], return_counts=True)
            examples.append((np.append(found, size - 1).astype(np.int32),
                             np.append(_SCALE * counts / max(counts.sum(), 1), 1).astype(np.float32)))
    z, n = np.zeros(size), np.zeros(size)
    prior = (labels.sum() + 1) / (len(labels) + 2)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        lead = z[at]
        return np.where(np.abs(lead) <= l1, 0.0, -(lead - np.sign(lead) * l1)
                        / ((beta + np.sqrt(n[at])) / alpha + l2))

    if 0 < labels.sum() < len(labels):
        rng = np.random.default_rng(seed)
        for _ in range(epochs):
            for i in rng.permutation(len(examples)):
                at, x = examples[i]
                w = weights(at)
                error = 1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - labels[i]
                g = error * x
                z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
                n[at] += g * g
        return weights(slice(None)).astype(np.float32)
    constant = np.zeros(size, np.float32)
    constant[-1] = np.log(prior / (1 - prior))
    return constant


def quality_scores(rows: DataFrame, weights: np.ndarray, text: str = "text",
                   threshold: float = THRESHOLD) -> DataFrame:
    """``rows`` with ``score`` (0 to 1, high is good) and ``predicted`` (1 if
    the score reaches ``threshold``).  Whole texts are scored; a null or empty
    text gets the bias alone."""
    shared = rows.sparkSession.sparkContext.broadcast(weights)

    def score(block: Block) -> list[np.ndarray]:
        w = shared.value
        buckets, row = ngram_buckets(block)
        total = np.bincount(row, w[buckets], block.rows)
        count = np.bincount(row, minlength=block.rows)
        margin = w[-1] + _SCALE * total / np.maximum(count, 1)
        p = 1 / (1 + np.exp(-np.clip(margin, -35, 35)))
        return [p, (p >= threshold).astype(np.int32)]

    return with_fields(rows, text_scores(score, "score double, predicted int")(F.col(text)))


def fit_quality(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights learned from the labelled documents that are not held out."""
    return train_quality(*labelled_texts(documents, labels, "quality", TRAINING_TEXTS_PER_LABEL))


def run_quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every document, and whether it was held out from
    training."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "text")
    return quality_scores(rows, fit_quality(documents, labels)).drop("text")
