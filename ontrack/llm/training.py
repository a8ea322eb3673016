"""What the text classifiers share: held-out rows, training samples, scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ontrack.llm.text_arrays import Block, text_blocks

#: Only the most frequent labels, up to this number, are learned.
MAX_LABELS = 1000
#: Texts above this size are scored like any other but are not used for fitting.
MAX_TRAINING_BYTES = 1 << 16


def fold(key: Column, folds: int) -> Column:
    """A stable fold number of each row from the CRC-32 of its key as text."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def is_held_out(key: Column, folds: int = 4, held: int = 2) -> Column:
    """True for rows kept out of training; a null key is never held out."""
    return F.coalesce(fold(key, folds) == held, F.lit(False))


def balanced_sample(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label (all where there are fewer),
    chosen by a hash of the key, so the same rows are chosen every time."""
    counts = (rows.groupBy(label).agg(F.count("*").alias("_rows"))
              .orderBy(F.desc("_rows"), label).limit(MAX_LABELS))
    position = F.pmod(F.xxhash64(key, F.lit(7)), F.lit(1 << 30)) / (1 << 30)
    return (rows.join(F.broadcast(counts), label)
            .where(position < per_label / F.col("_rows")).drop("_rows"))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str,
                   per_label: int) -> tuple[list[str], np.ndarray]:
    """A bounded training sample: texts and their 0/1 labels.

    Rows without a key, text or label are left out, as are held-out rows.  A
    document labelled more than once counts as 1 if any of its labels is 1."""
    known = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()
                          & ~is_held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max(label).alias("label")))
    texts = (documents.where(F.octet_length("text") <= MAX_TRAINING_BYTES)
             .select("doc_id", "text"))
    # The sample's size is bounded by per_label, so its ids can go to every task.
    chosen = F.broadcast(balanced_sample(known, "doc_id", "label", per_label))
    sample = texts.join(chosen, "doc_id").orderBy("doc_id", "text").toArrow()
    return sample["text"].to_pylist(), sample["label"].to_numpy().astype(np.int8)


def text_scores(score: Callable[[Block], list[np.ndarray]], schema: str) -> Callable[[Column], Column]:
    """A column function that applies ``score`` to whole texts, block by
    block.  ``score`` returns one array for each field of ``schema``."""
    names = StructType.fromDDL(schema).names

    def scored(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [score(block) for block in text_blocks(column)]
            fields = [pa.concat_arrays([pa.array(part[i]) for part in parts]) if parts
                      else pa.nulls(0) for i in range(len(names))]
            yield pa.StructArray.from_arrays(fields, names=names)

    scored.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(scored, schema)


def with_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """``rows`` with the fields of a struct column added; a column of the same
    name, in upper or lower case, is replaced."""
    scored = rows.select("*", fields.alias("_scored_"))
    added = scored.schema["_scored_"].dataType.names
    kept = [F.col(f"`{c}`") for c in rows.columns if c.lower() not in {name.lower() for name in added}]
    return scored.select(*kept, *[F.col("_scored_")[name].alias(name) for name in added])
