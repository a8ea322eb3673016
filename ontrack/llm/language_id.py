"""Language identification from averaged subword embeddings.

Every 2-, 3- and 4-byte window of the lower-cased text is hashed to an embedding;
a text is the mean of its embeddings, classified by a linear softmax.  Embeddings
and classifier are trained together by stochastic gradient descent, and the
probabilities are calibrated on sample texts not used for fitting."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontrack.llm.text_arrays import LOWER, Block, blocks_of
from ontrack.llm.training import (MAX_TRAINING_BYTES, balanced_sample, is_held_out, text_scores,
                                  with_fields)

BUCKET_BITS = 16
DIMENSIONS = 8
TRAINING_TEXTS_PER_LANGUAGE = 1000
UNDETERMINED = "und"
_SIZES = (2, 3, 4)
_SHIFT = np.uint32(32 - BUCKET_BITS)
_letters = np.array([65 <= b <= 90 or 97 <= b <= 122 for b in range(256)])
#: Bytes without letters become spaces; runs of symbols and digits say nothing of the language.
_FOLDED = np.where(_letters | (np.arange(256) >= 128), LOWER, 32).astype(np.uint32)


class LanguageModel(NamedTuple):
    """Languages, embeddings, softmax weights with bias, the temperature that
    calibrates the scores, and the least score that is not rejected."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    least_score: float


def subword_buckets(data: np.ndarray) -> list[np.ndarray]:
    """The hashed windows that start at each byte, an array for each size."""
    codes = _FOLDED[data]
    window, found = codes, []
    for size in range(2, max(_SIZES) + 1):
        if len(codes) < size:
            break
        window = (window[:-1] << np.uint32(8)) | codes[size - 1:]
        found.append(((window * np.uint32(2654435761) + np.uint32(size)) * np.uint32(2246822519))
                     >> _SHIFT)
    return found


def window_sums(block: Block, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the sum of ``table`` rows over its windows, and their number."""
    sums, counts = np.zeros((block.rows, table.shape[1])), np.zeros(block.rows, np.int64)
    columns = [np.ascontiguousarray(table[:, c]) for c in range(table.shape[1])]
    for size, buckets in zip(_SIZES, subword_buckets(block.data), strict=False):
        stop = np.maximum(block.offsets[1:] - size + 1, block.offsets[:-1])
        full = np.flatnonzero(stop > block.offsets[:-1])
        if len(full):
            edges = np.stack([block.offsets[:-1][full], stop[full]], axis=1).ravel()
            edges = edges[:-1] if edges[-1] >= len(buckets) else edges
            for c, column in enumerate(columns):
                sums[full, c] += np.add.reduceat(column[buckets], edges, dtype=np.float64)[::2]
            counts += stop - block.offsets[:-1]
    return sums, counts


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train_languages(texts: list[str], labels: list[str], epochs: int = 4, rate: float = 0.5,
                    batch: int = 32, seed: int = 1) -> LanguageModel:
    """Fit on the texts and, so that short texts are known too, on their single
    lines; every tenth text serves for calibration only."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    weights, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, embeddings, weights, bias, 1.0, 0.0)
    weights += rng.normal(0, 0.1, weights.shape)
    samples: dict[bool, list] = {True: [], False: []}
    for number, (text, label) in enumerate(zip(texts, labels, strict=True)):
        lines = text.split("\n")
        for part in (text, lines[number % len(lines)]):
            raw = np.frombuffer(part.encode(), np.uint8)
            if found := subword_buckets(raw):
                buckets, counts = np.unique(np.concatenate(found), return_counts=True)
                samples[number % 10 == 9].append((buckets, (counts / counts.sum()).astype(np.float32),
                                                  languages.index(label)))
    fitting = samples[False]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = rng.permutation(len(fitting))
        for i in range(0, len(order), batch):
            part = [fitting[j] for j in order[i:i + batch]]
            means = np.stack([x @ embeddings[at] for at, x, _ in part])
            error = _softmax(means @ weights + bias)
            error[np.arange(len(part)), [y for *_, y in part]] -= 1
            back = error @ weights.T
            for (at, x, _), gradient in zip(part, back, strict=True):
                embeddings[at] -= (step * 20 * x[:, None] * gradient).astype(np.float32)
            weights -= step * means.T @ error / len(part) * 4
            bias -= step * error.mean(axis=0)
    return calibrated(LanguageModel(languages, embeddings, weights, bias, 1.0, 0.0), samples[True])


def calibrated(model: LanguageModel, samples: list) -> LanguageModel:
    """The model with the temperature of least log loss on ``samples``, and
    the lowest score above which 99 % of them are right."""
    if not samples:
        return model
    logits = np.stack([x @ model.embeddings[at] for at, x, _ in samples]) @ model.weights + model.bias
    truth = np.array([y for *_, y in samples])
    rows = np.arange(len(truth))
    choices = np.geomspace(0.05, 20, 60)
    loss = [-np.log(_softmax(logits / t)[rows, truth] + 1e-12).mean() for t in choices]
    temperature = float(choices[int(np.argmin(loss))])
    p = _softmax(logits / temperature)
    order = np.argsort(-p.max(axis=1))
    right = np.cumsum((p.argmax(axis=1) == truth)[order]) / (rows + 1)
    kept = np.flatnonzero(right >= 0.99)
    least = float(p.max(axis=1)[order][kept[-1]]) if len(kept) else 1.0
    return model._replace(temperature=temperature, least_score=least)


def has_letter(text: str) -> F.Column:
    """True where a text column holds a letter of any script."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify_languages(rows: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``rows`` with ``lang_pred``, ``score`` (its calibrated probability) and
    ``accepted`` (false where the score is too low to rely on).  Null texts,
    texts without a letter and a model without languages give ``und``, 0, false."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def score(block: Block) -> list:
        m = shared.value
        if not m.languages:
            return [np.full(block.rows, UNDETERMINED), np.zeros(block.rows), np.zeros(block.rows, bool)]
        per_class = (m.embeddings @ m.weights).astype(np.float32)
        sums, counts = window_sums(block, per_class)
        p = _softmax((sums / np.maximum(counts, 1)[:, None] + m.bias) / m.temperature)
        best = p.max(axis=1)
        return [pa.array(np.array(m.languages)[p.argmax(axis=1)], pa.string()), best, best >= m.least_score]

    found = text_scores(score, "lang_pred string, score double, accepted boolean")(F.col(text))
    known = has_letter(text)
    return (with_fields(rows, found)
            .withColumns({"lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNDETERMINED),
                          "score": F.when(known, F.col("score")).otherwise(0.0),
                          "accepted": known & F.col("accepted")}))


def fit_languages(documents: DataFrame) -> LanguageModel:
    """A model of the languages named in the documents that are not held out."""
    known = documents.where(F.col("lang").isNotNull() & ~is_held_out(F.col("doc_id"))
                            & (F.octet_length("text") <= MAX_TRAINING_BYTES) & has_letter("text"))
    sample = (balanced_sample(known.select("doc_id", "lang", "text"), "doc_id", "lang",
                              TRAINING_TEXTS_PER_LANGUAGE)
              .orderBy("doc_id", "text").toArrow())
    return train_languages(sample["text"].to_pylist(), sample["lang"].to_pylist())


def run_language_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    rows = documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "text")
    return identify_languages(rows, fit_languages(documents)).drop("text")
