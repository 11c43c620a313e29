"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the input table directory. Every stage except the
last preserves the input columns. Documents are keyed by ``doc_id``: if any row is rejected, all rows with that id are
dropped. Deduplication keeps at most one row per id and drops rows with a null id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.llm.jaccard_join import near_duplicate_classes
from shoptally.llm.jobs import packing_layout, read_corpus_table
from shoptally.llm.quality import evaluate_quality
from shoptally.llm.runtime import save
from shoptally.llm.sentence_spans import remove_repeated_spans
from shoptally.llm.toxicity import fit_toxicity, score_toxicity
from shoptally.operators.relational import broadcast_if_small


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the ``labels`` table and drop documents that score 0.5 or higher."""
    model = fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    return _exclude_documents(docs, score_toxicity(docs, model).filter("score >= 0.5"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return _exclude_documents(docs, evaluate_quality(docs).filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    representatives = near_duplicate_classes(docs).filter("doc_id = class_id")
    matched = docs.select("doc_id", F.struct("*").alias("row")).join(
        representatives, "doc_id", "semi"
    )
    return (
        matched.groupBy("doc_id")
        .agg(F.expr("min_by(row, sha2(coalesce(row.text, ''), 256)) AS row"))
        .select("row.*")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated sentence spans and drop documents that lose all their sentences."""
    cleaned = remove_repeated_spans(docs, keep_columns=True).filter(
        "n_removed = 0 OR n_removed < n_sentences"
    )
    updated_columns = {
        "text": F.col("text"),
        "n_chars": F.length("text").cast("bigint"),
    }
    return cleaned.select(
        [
            updated_columns.get(name, F.col("other")[name]).alias(name)
            for name in docs.columns
        ]
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 2048-token sequence."""
    return packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name)
    return docs


def _exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected_ids = broadcast_if_small(save(rejected.select("doc_id"), "rejected"))
    return docs.join(
        rejected_ids, docs["doc_id"].eqNullSafe(rejected_ids["doc_id"]), "anti"
    )
