"""Predefined corpus jobs. Each applies one operator to a full table in a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.llm.inner_products import quantize, top_inner_products
from shoptally.llm.jaccard_join import near_duplicate_classes
from shoptally.llm.language_model import score_documents, train_language_model
from shoptally.llm.packing import split_into_pieces, pack_pieces
from shoptally.llm.piece_encoding import decode_ids, encode_documents
from shoptally.llm.quality import evaluate_quality
from shoptally.llm.runtime import tokenizer_file
from shoptally.llm.sentence_spans import remove_repeated_spans
from shoptally.llm.suffix_dedup import remove_repeated_bytes
from shoptally.llm.token_counts import count_tokens
from shoptally.llm.toxicity import fit_toxicity, score_toxicity
from shoptally.session import configure

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# DuckDB reference query for ``nearest_embeddings``. Assumes all vectors have the same dimension.
NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table."""
    return configure(spark).read.parquet(f"{data_dir}/{table_name}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on six of seven folds."""
    documents = read_corpus_table(spark, data_dir)
    held_out = _fold_id(7) == 2
    model = train_language_model(documents.filter(held_out.eqNullSafe(False)))
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, robust distance from its language and source group, and ``kept`` flag."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = evaluate_quality(read_corpus_table(spark, data_dir))
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and the SHA-256 of the decoded text."""
    model_file = tokenizer_file(PIECE_MODEL, tokenizer_dir)
    decoded_hash = F.sha2(decode_ids("ids", model_file), 256).alias("decoded_sha256")
    encoded = encode_documents(read_corpus_table(spark, data_dir), model_file)
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids", decoded_hash
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's sequence id and offset."""
    return packing_layout(read_corpus_table(spark, data_dir), tokenizer_dir)


def packing_layout(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents, replacing each piece's token ids with a CRC-32 checksum."""
    pieces = split_into_pieces(documents, tokenizer_file(BYTE_TOKENIZER, tokenizer_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and link count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir))


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen sentence spans removed."""
    return remove_repeated_spans(read_corpus_table(spark, data_dir))


def repeated_substring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and report each document's removal counts and output hash."""
    return remove_repeated_bytes(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's size in bytes and in SentencePiece tokens."""
    return count_tokens(
        read_corpus_table(spark, data_dir), tokenizer_file(PIECE_MODEL, tokenizer_dir)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five matches among all vectors, by integer inner product, for each id divisible by 50."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence, using a model trained on labels from four of five folds."""
    documents = read_corpus_table(spark, data_dir)
    held_out = _fold_id(5) == 0
    model = fit_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = F.expr("int(score >= 0.5) AS predicted")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "evidence"
    )


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
