"""Predefined queries that run each corpus operator over the full tables in a dataset directory.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url). Tokenizer files are loaded from the directory in the
``TOKENIZER_DIR`` environment variable, unless ``tokenizer_dir`` is passed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidecast.functions.sql import literal_list, create_local_df
from tidecast.llm.decontamination import find_contamination, index_benchmark
from tidecast.llm.language import identify_language, train_language_model
from tidecast.llm.licenses import scan_licenses
from tidecast.llm.near_duplicates import find_near_duplicates
from tidecast.llm.quality_model import score_quality, train_quality_model
from tidecast.llm.quality_rules import (
    MAX_REPEAT_PERCENT,
    MIN_WORDS,
    apply_quality_rules,
)
from tidecast.llm.repeated_spans import find_repeated_spans
from tidecast.llm.secrets import SIGNATURES, find_secrets, is_signature_match
from tidecast.llm.token_counts import count_tokens
from tidecast.llm.unigram import PieceModel, encode_pieces
from tidecast.llm.url_filter import ALLOW, BLOCK, UrlIndex, filter_urls

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 512
GOOD_SCORE_THRESHOLD = 0.7
HEADLINE_LICENSES = (
    "gnu general public license",
    "apache license",
    "cc by",
    "mit license",
)
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

# DuckDB equivalent of ``repeated_passages`` that materializes every window. Each byte is a pair of hex digits.
REPEATED_PASSAGES_SQL = """
WITH texts AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, length(digits) // 2 AS n_bytes FROM documents),
bytes AS (
    SELECT doc_id, n_bytes, unnest(range(n_bytes)) AS place, unnest(regexp_extract_all(digits, '..')) AS byte FROM texts
),
windows AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS passage
    FROM bytes
),
judged AS (
    SELECT doc_id, place, byte, place + 50 <= n_bytes AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeated
    FROM windows
),
covered AS (SELECT *, max(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone FROM judged),
marked AS (SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered)
SELECT doc_id, n_bytes, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id)
GROUP BY doc_id, n_bytes
"""


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def _is_held_out(n_folds: int, fold: int) -> str:
    return f"crc32(string(doc_id)) % {n_folds} = {fold}"


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, and flag those exceeding a 512-token context window."""
    counts = count_tokens(
        read_table(spark, sf_dir, "documents"),
        get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )
    over_limit = f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    return counts.selectExpr("doc_id", "n_bytes", "n_tokens", over_limit, "n_pretokens")


def piece_encoding(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, their log score, and whether they decode to the original text."""
    model = PieceModel.load(get_tokenizer_path(PIECE_TOKENIZER, tokenizer_dir))
    return encode_pieces(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), model
    ).drop("text")


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the signature matches."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return find_secrets(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{signature.kind}'))) AS n_{signature.kind}"
            for signature in SIGNATURES
        ),
        f"sha2({format_spans(f'filter(secrets, s -> {is_signature_match('s')})')}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licenses and summarize all ``HEADLINE_LICENSES`` mentions, including suppressed ones."""
    scanned_df = scan_licenses(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    base_detections = f"filter(detections, d -> d.pattern IN ({literal_list(HEADLINE_LICENSES)})) AS base"
    return scanned_df.selectExpr("*", base_detections).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.start)) AS first_word",
        "bigint(array_max(base.start)) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(base.label, licenses)), ',') AS labels",
        "score",
        "array_join(licenses, ',') AS standing_labels",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's host, path and the verdict of the longest matching rule. Unmatched pages are allowed."""
    rules = create_local_df(
        spark, {"host": "string", "path": "string", "verdict": "string"}, URL_RULES
    )
    return filter_urls(
        read_table(spark, sf_dir, "pages").select("page_id", "url"),
        UrlIndex.build(rules),
    ).drop("url")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a quality model and score each document. Labels for a quarter of the ids are held out for evaluation."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = _is_held_out(4, 2)
    model = train_quality_model(
        docs, read_table(spark, sf_dir, "labels").filter(f"NOT {held_out}")
    )
    return score_quality(docs, model).selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "score",
        f"int(score >= {GOOD_SCORE_THRESHOLD}) AS predicted",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts and failed quality rules. ``base_failed`` flags short or repetitive texts."""
    return apply_quality_rules(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words".split(),
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training for evaluation."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _is_held_out(3, 1)
    model = train_language_model(docs.filter(f"NOT {held_out}"))
    predictions = identify_language(docs.select("doc_id", "text"), model)
    return predictions.selectExpr(
        "doc_id", f"{held_out} AS held_out", "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark items, with a digest of the matching item ids."""
    index = index_benchmark(read_table(spark, sf_dir, "benchmark"))
    return find_contamination(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), index
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
        "longest_match",
    )


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether deduplication keeps the document."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each document's spans of 50+ bytes that occur in earlier documents, and hash the remaining text."""
    return find_repeated_spans(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
