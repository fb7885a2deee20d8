"""Queries that run the operators with production settings on the full tables in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shopwright.llm.boilerplate import drop_boilerplate_lines
from shopwright.llm.chat import format_conversations, read_conversations
from shopwright.llm.embeddings import cluster_embeddings
from shopwright.llm.language import fit_language_model, identify_languages
from shopwright.llm.mixing import plan_mixture
from shopwright.llm.near_duplicates import cluster_near_duplicates
from shopwright.llm.piece_model import PieceModel
from shopwright.llm.pieces import encode_texts
from shopwright.llm.quality import assess_quality, fit_line_model
from shopwright.llm.repeats import remove_repeats

# Source weights cycle through 5, 2 and 1, and the total budget is 1.5x the corpus size.
MIXTURE_CONFIG = {"weights": (5, 2, 1), "volume": 1.5, "max_epochs": 2}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def compute_chat_digests(turns: DataFrame, model: PieceModel) -> DataFrame:
    """Format conversations, read each back from its tree, and hash its turns and loss text."""
    conversations = read_conversations(format_conversations(turns, model), model)
    turns_expr = (
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    return conversations.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({turns_expr}, 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
        "tree_id",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are frequent on each document's host, using `source` as the host."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return drop_boilerplate_lines(docs, host="source", with_counts=True)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate count and cluster for each embedding."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document quality metrics and filter flags, using a line model trained on `labels`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    metrics_df = assess_quality(
        docs, fit_line_model(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    return metrics_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "content_share"),
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Tokenize each document and report whether decoding reproduces the original text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = encode_texts(docs, PieceModel.load(spark, model_file), verify=True)
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate byte and span counts, and a hash of its remaining bytes."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out 25% of the documents from training."""
    held_out = expr("coalesce(crc32(string(doc_id)) % 4 = 2, false)")
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    predictions = identify_languages(
        docs, fit_language_model(docs.where("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture."""
    plan = plan_mixture(
        read_corpus_table(spark, data_dir, "documents"), **MIXTURE_CONFIG
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")
