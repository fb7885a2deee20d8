"""Convert raw documents into a tokenized training mixture.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last preserve the document schema.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shopwright.llm.boilerplate import drop_boilerplate_lines
from shopwright.llm.mixing import mix_sources
from shopwright.llm.near_duplicates import drop_near_duplicates
from shopwright.llm.piece_model import PieceModel
from shopwright.llm.pieces import encode_texts
from shopwright.llm.quality import drop_low_quality, fit_line_model
from shopwright.llm.queries import MIXTURE_CONFIG, read_corpus_table
from shopwright.session import start_session
from shopwright.sources.scratch import scratch_path, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or mostly boilerplate."""
    return drop_low_quality(
        docs, fit_line_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def strip_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many documents from the same source."""
    return _update_char_counts(drop_boilerplate_lines(docs, host="source"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count."""
    return _update_char_counts(mix_sources(docs, **MIXTURE_CONFIG))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and a `round_trip` check."""
    return encode_texts(docs, PieceModel.load(spark), verify=True).drop("text")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_site_lines),
    ("minhash_near_dedup", keep_one_per_group),
    ("source_mixing", mix_to_weights),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="a new folder for the token ids")
    args = parser.parse_args()
    run(start_session(), args.source).write.parquet(args.target)


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute the `n_chars` column, if present, from `text`."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))


if __name__ == "__main__":
    main()
