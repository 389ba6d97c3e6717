"""Convert raw documents to token IDs: filter, deduplicate, decontaminate, redact and tokenize.

    spark-submit corpus_pipeline.py INPUTS OUTPUT

``INPUTS`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage consumes the full output of the previous
stage. All but the last preserve the input columns, whatever their names, and keep ``n_chars`` in sync with the text.
Null and empty texts fail the quality rules, duplicate rows are dropped during deduplication, long texts are not
truncated, nulls in other columns pass through, and an empty input produces an empty result.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tidecast.functions.sql import with_columns
from tidecast.llm.decontamination import decontaminate, index_benchmark
from tidecast.llm.near_duplicates import drop_near_duplicates
from tidecast.llm.quality_rules import drop_low_quality
from tidecast.llm.queries import PIECE_TOKENIZER, read_table, get_tokenizer_path
from tidecast.llm.secrets import redact_secrets
from tidecast.llm.unigram import PieceModel, encode_pieces
from tidecast.session import build_session, new_scratch_dir


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    dtype = dict(docs.dtypes).get("n_chars")
    return (
        with_columns(docs, {"n_chars": f"CAST(length(text) AS {dtype})"})
        if dtype
        else docs
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return drop_low_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the remaining ones."""
    return _recompute_n_chars(
        decontaminate(docs, index_benchmark(read_table(spark, sf_dir, "benchmark")))
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder without dropping any documents."""
    return _recompute_n_chars(redact_secrets(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's SentencePiece token IDs, with a round-trip decoding check."""
    return encode_pieces(docs, PieceModel.load(get_tokenizer_path(PIECE_TOKENIZER)))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_per_group),
    ("decontamination", remove_benchmark_text),
    ("secret_scan", hide_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_dir(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into clean, encoded training text."
    )
    parser.add_argument(
        "inputs", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
