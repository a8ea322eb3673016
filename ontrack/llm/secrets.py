"""Credentials in texts, found and filtered with DataFrame operations only.

A pattern finds long strings of key-like characters, and values of any length that are
assigned to a credential's name.  Most are harmless (numbers, identifiers, paths), so a random forest judges each one from its length and
character changes, how much of it is dictionary words, and what stands around it.
The trained trees become one SQL expression, so texts are scanned, judged and
redacted in a single pass without a join."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ontrack.llm.components import saved

#: 16 or more key characters, one of them a digit or all of them capitals, with
#: optional Base64 padding.
CANDIDATE = r"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*[0-9]|[A-Z]{16})[A-Za-z0-9+/_\-]{16,}+={0,2}"
#: What names of credentials end with; ``author``, ``secretary`` and ``max_tokens`` don't.
KEY_NAMES = ("password|passwd|pwd|secret|token|api_?key|access_?key|secret_?key|private_?key|auth"
             "|credentials?")
#: A word with such a name, and what stands between it and the value assigned to it.
ASSIGNMENT = rf"(?<!\w)(?=\w*?(?i:{KEY_NAMES})(?!\w))\w++[ \t]*+[=:][ \t]*+[\"']?"
#: Values that stand for none.
PLACEHOLDER = r"(?i:none|null|true|false|[0-9.,]+|x+|\*+)"
#: The value: up to the closing quote, or without quotes up to white space or a separator.
#: Without quotes it has six or more characters, a letter, and a digit or a symbol within, so
#: that plain words and numbers are left alone.
ASSIGNED = (rf"(?<=\")(?!{PLACEHOLDER}\")[^\"\n]++(?=\")|(?<=')(?!{PLACEHOLDER}')[^'\n]++(?=')"
            r"|(?=[^\s\"'&,;<>]*[A-Za-z])(?:(?=[^\s\"'&,;<>]*[0-9])|(?=\w++[^\w\s\"'&,;<>]++\w))(?!\w++://)"
            r"[^\s\"'&,;<>=:][^\s\"'&,;<>]{5,}(?<![.:)\]}])")
REPLACEMENT = "[SECRET]"
#: Labelled findings used for training, and words in the dictionary.
TRAINING_FINDINGS = 5000
DICTIONARY_WORDS = 300
THRESHOLD = 0.5
#: Stands around candidates.  The same character in a text is written as _KEPT meanwhile.
_MARK = "\u0001\u0003"
_CONTROL, _KEPT = "\u0001", "\u0001\u0002"
_CONTEXT = 32
FEATURES = ["length", "digits", "capitals", "changes", "variety", "dictionary", "in_path",
            "assigned", "near_key_name"]


def parts_of(text: Column) -> Column:
    """The text cut around its candidates: every second part is a candidate.
    ``_KEPT`` in a part stands for the control character U+0001."""
    marked = F.regexp_replace(F.replace(F.coalesce(text, F.lit("")), F.lit(_CONTROL), F.lit(_KEPT)),
                              f"({ASSIGNMENT})({ASSIGNED})|({CANDIDATE})", f"$1{_MARK}$2$3{_MARK}")
    return F.split(marked, _MARK)


def features_of(candidate: Column, before: Column, dictionary: list[str]) -> Column:
    """A struct of the candidate's ``FEATURES``, all doubles."""
    size = F.length(candidate)
    kinds = reduce(lambda c, rule: F.regexp_replace(c, *rule),
                   [("[0-9]", "0"), ("[A-Z]", "A"), ("[a-z]", "a"), (r"(.)\1+", "$1")], candidate)
    words = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "(?!)"
    values = {
        "length": size,
        "digits": F.length(F.regexp_replace(candidate, "[^0-9]", "")) / size,
        "capitals": F.length(F.regexp_replace(candidate, "[^A-Z]", "")) / size,
        "changes": (F.length(kinds) - 1) / size,
        "variety": F.size(F.array_distinct(F.split(candidate, ""))) / size,
        "dictionary": 1 - F.length(F.regexp_replace(F.lower(candidate), words, "")) / size,
        "in_path": (before.rlike(r"(://|www\.|\.[a-z]+)\S*$") | candidate.rlike("/.*/")).cast("int"),
        "assigned": before.rlike(r"[=:]\s*[\"']?$").cast("int"),
        "near_key_name": before.rlike(f"(?i)({KEY_NAMES})").cast("int"),
    }
    return F.struct(*[values[name].cast("double").alias(name) for name in FEATURES])


def findings_of(text: Column, dictionary: list[str]) -> Column:
    """An array with each candidate of a text: its number, value, the text
    just before it and its features."""
    parts = parts_of(text)
    cut = F.transform(parts, lambda part, i: F.struct(
        i.alias("place"), part.alias("candidate"),
        F.when(i > 0, F.right(F.get(parts, i - 1), F.lit(_CONTEXT))).otherwise("").alias("before")))
    return F.transform(F.filter(cut, lambda f: f["place"] % 2 == 1), lambda f: F.struct(
        ((f["place"] - 1) / 2).cast("int").alias("number"), F.replace(f["candidate"], F.lit(_KEPT), F.lit(_CONTROL)).alias("candidate"),
        f["before"].alias("before"),
        features_of(f["candidate"], f["before"], dictionary).alias("features")))


def frequent_words(rows: DataFrame, text: str = "text", count: int = DICTIONARY_WORDS) -> list[str]:
    """The ``count`` most frequent words of four or more letters in all texts:
    the dictionary that coverage is measured with."""
    words = (rows.select(F.explode(F.regexp_extract_all(F.lower(text), F.lit("[a-z]{4,}"), 0)).alias("word"))
             .groupBy("word").count().orderBy(F.desc("count"), "word").limit(count))
    return [row.word for row in words.collect()]


def label_findings(findings: DataFrame) -> DataFrame:
    """``findings`` with ``label`` from published rules, for use where nobody has
    reviewed findings: 1 for cloud access keys by their fixed form and for values
    assigned to a credential's name, unless they are a plain lower-case word; 0 for
    everything else."""
    access_key = F.col("candidate").rlike("^(AKIA|ASIA)[A-Z0-9]{16}$")
    provider_token = F.col("candidate").rlike("^(gh[opsu]_|xox[abp]-|sk_live_)")
    assigned = (F.col("before").rlike(rf"(?i)({KEY_NAMES})\s*[=:]\s*[\"']?$")
                & ~F.col("candidate").rlike("^[A-Za-z]?[a-z]*$"))
    return findings.withColumn("label", (access_key | provider_token | assigned).cast("double"))


def train_forest(labelled: DataFrame, trees: int = 15, depth: int = 5, seed: int = 1) -> str:
    """A SQL expression for the probability that a finding ``f`` is a secret,
    from a random forest fitted to ``labelled`` (``features``, ``label``).  With
    only one label (or no rows) it is that label (or 1: nothing is filtered)."""
    seen = [row.label for row in labelled.select("label").distinct().collect()]
    if len(seen) < 2:
        return f"{float(seen[0]) if seen else 1.0}D"
    rows = VectorAssembler(inputCols=FEATURES, outputCol="vector").transform(
        labelled.select("features.*", "label"))
    forest = RandomForestClassifier(featuresCol="vector", labelCol="label", numTrees=trees,
                                    maxDepth=depth, seed=seed).fit(rows)

    def expression(node) -> str:
        if node.subtreeDepth() == 0:
            counts = list(node.impurityStats().stats())
            return f"{counts[1] / sum(counts)!r}D"
        split = node.split()
        return (f"CASE WHEN f.features.{FEATURES[split.featureIndex()]} <= {split.threshold()!r}D "
                f"THEN {expression(node.leftChild())} ELSE {expression(node.rightChild())} END")

    found = [expression(tree._java_obj.rootNode()) for tree in forest.trees]
    return f"({' + '.join(found)}) / {len(found)}"


def fit_secrets(findings: DataFrame) -> str:
    """The forest expression trained on a bounded sample of ``findings``."""
    sample = findings.orderBy(F.xxhash64("candidate", "before"), "candidate").limit(TRAINING_FINDINGS)
    return train_forest(saved(label_findings(sample), "labelled-findings"))


def without_secrets(rows: DataFrame, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``rows`` with every secret in ``text`` replaced by ``[SECRET]``; other
    candidates and texts without secrets stay as they are, nulls too."""
    dictionary = frequent_words(rows, text)
    found = rows.select(F.explode(findings_of(F.col(text), dictionary)).alias("f")).select("f.*")
    forest = fit_secrets(saved(found, "findings"))
    added = "_found" + "_" * max(map(len, rows.columns))
    places = F.transform(added, lambda f: f["number"] * 2 + 1)
    judged = rows.withColumn(added, findings_of(F.col(text), dictionary)).withColumn(
        added, F.expr(f"filter({added}, f -> {forest} >= {threshold}D)"))
    parts = F.transform(parts_of(F.col(text)), lambda part, i: F.when(
        F.array_contains(places, i), REPLACEMENT).otherwise(part))
    return judged.withColumn(text, F.when(F.size(added) > 0, F.replace(
        F.array_join(parts, ""), F.lit(_KEPT), F.lit(_CONTROL))).otherwise(F.col(text))).drop(added)


def run_secret_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Every secret-like string of the documents with the forest's judgement.
    The strings themselves are given as digests only."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    dictionary = frequent_words(documents)
    findings = saved(documents.select("doc_id", F.explode(findings_of(F.col("text"), dictionary))
                                      .alias("f")).select("doc_id", "f.*"), "findings")
    forest = fit_secrets(findings)
    return (findings.withColumn("f", F.struct("features")).select(
        "doc_id", "number", F.sha2("candidate", 256).alias("candidate_sha256"),
        F.length("candidate").alias("length"), F.expr(forest).alias("score"))
        .withColumn("is_secret", F.col("score") >= THRESHOLD))
