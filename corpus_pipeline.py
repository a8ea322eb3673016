"""Prepare a document corpus for training, stage by stage.

Documents of poor quality go; of near duplicates one stays; documents that hold
benchmark questions go; credentials are blanked; what is left is encoded.  Each stage
reads what the one before it wrote, so a run that stops can go on from there."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontrack.llm.components import saved
from ontrack.llm.contamination import benchmark_overlap, is_contaminated
from ontrack.llm.merge_dropout import encoded, read_vocabulary
from ontrack.llm.near_duplicates import without_near_duplicates
from ontrack.llm.quality import fit_quality, quality_scores
from ontrack.llm.secrets import without_secrets


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier accepts.  It is trained on the
    labelled ones among the incoming documents."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return (quality_scores(docs, fit_quality(docs, labels)).where("predicted = 1")
            .select(docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    return benchmark_overlap(docs, benchmark).where(~is_contaminated()).select(docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with credentials replaced and ``n_chars`` brought up to date."""
    return without_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each document's id, language, source and piece ids."""
    return encoded(docs, read_vocabulary()).select("doc_id", "lang", "source", "n_pieces", "pieces")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", blank_secrets),
    ("piece encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents, each written before the next begins."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
