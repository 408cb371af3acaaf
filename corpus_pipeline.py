"""From raw documents to packed training sequences, in five steps.

``run(spark, folder)`` reads ``documents`` (and ``labels``) under ``folder`` and applies
:data:`STAGES` in order. Every stage is a function of (spark, docs, folder); its
result is written to the shared folder and read again by the next one, so a lost executor never
repeats earlier stages. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.mixture import mix_sources
from changeflow.llm.packing import with_checksums
from changeflow.llm.personal_data import redact
from changeflow.llm.similar_texts import similar_texts
from changeflow.llm.staging import staged
from changeflow.llm.toxicity import score_toxicity, train_toxicity


def _free(docs: DataFrame, *names: str) -> list[str]:
    """``names`` with as many underscores as it takes to differ from the columns of ``docs``."""
    mark = "_" * (1 + max((len(c) for c in docs.columns), default=0))
    return [name if name not in docs.columns else name + mark for name in names]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are likelier ordinary than toxic, by a model trained on ``labels``."""
    model = train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    (score,) = _free(docs, "score")
    return score_toxicity(docs, model, score).where(F.col(score) < 0.5).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each class of near duplicates, that with the smallest id; rows without an id come last. Texts without words all stay.

    Of rows that repeat both id and text, one stays.
    """
    classes = similar_texts(docs).where("class_key is not null")
    key, own_id, text_key = _free(docs, "_key", "_id", "_text_key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first")
    chosen = classes.groupBy("class_key").agg(first).select(F.col("first.doc_id").alias(own_id), F.col("first.text_key").alias(text_key))
    rows = docs.withColumn(key, F.md5(F.coalesce("text", F.lit(""))))
    kept = rows.join(chosen, (F.col(key) == F.col(text_key)) & F.col("doc_id").eqNullSafe(F.col(own_id))).dropDuplicates([key])
    wordless = docs.where(F.translate(F.coalesce("text", F.lit("")), " \t\n\r\f\v", "") == "")
    return kept.select(*docs.columns).union(wordless)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; ``n_chars`` follows the text."""
    clean = redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, those of small sources up to a quarter more often, so that no source rules."""
    return mix_sources(docs, entropy=0.98, most_passes=1.25).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document lies in training sequences of 1024 tokens."""
    return with_checksums(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", redact_personal_data),
    ("mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` under ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
