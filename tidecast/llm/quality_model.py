"""Document quality scoring with gradient-boosted trees, using only text statistics as features."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tidecast.functions.sql import quoted, aggregate_by
from tidecast.llm.batches import (
    WHITESPACE,
    WordBatch,
    flatten_to_bytes,
    to_list_array,
    bounds_to_segment_ids,
    apply_text_udf,
    segment_sums,
)
from tidecast.llm.boosted_trees import BoostingParams, Forest, fit_forest
from tidecast.llm.columns import expand_struct
from tidecast.llm.groups import bounded_sample

MAX_TRAINING_ROWS = 50_000

_CHAR_CLASSES = {
    "small_letters": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&@^~=+_\\",
    "markup": b"|<>{}[]/",
}
STATISTICS = (
    *_CHAR_CLASSES,
    *"bytes words lines word_length line_length short_words long_words distinct_words word_concentration".split(),
    *"distinct_pairs repeated_lines repeated_line_bytes".split(),
)


def compute_text_statistics(texts: pa.StringArray) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text. All but three counts and two mean lengths are ratios, 0 if undefined."""
    data, bounds = flatten_to_bytes(texts)
    byte_counts = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in zip(bounds, bounds[1:])
        ]
    )
    words = WordBatch.split(texts, WHITESPACE)
    lines = WordBatch.split(texts, b"\n")
    counts = {
        "bytes": np.diff(bounds),
        "words": np.diff(words.bounds),
        "lines": np.diff(lines.bounds),
    }
    n_bytes, n_words, n_lines = (np.maximum(count, 1) for count in counts.values())

    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    word_ids, word_counts, word_bounds = words.frequencies()
    line_ids, line_counts, line_bounds = lines.frequencies()
    line_bytes = pc.binary_length(lines.distinct).to_numpy()[line_ids]

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return segment_sums(word_counts * values, word_bounds) / n_words

    class_counts = {
        name: byte_counts.reshape(-1, 256)[:, list(chars)].sum(axis=1)
        for name, chars in _CHAR_CLASSES.items()
    }
    statistics = {
        name: count / n_bytes for name, count in class_counts.items()
    } | counts
    statistics |= {
        "word_length": mean_per_word(word_lengths[word_ids]),
        "line_length": counts["words"] / n_lines,
        "short_words": mean_per_word(word_lengths[word_ids] <= 3),
        "long_words": mean_per_word(word_lengths[word_ids] >= 12),
        "distinct_words": np.diff(word_bounds) / n_words,
        "word_concentration": mean_per_word(word_counts - 1) / n_words,
        "distinct_pairs": _count_distinct_bigrams(words) / np.maximum(n_words - 1, 1),
        "repeated_lines": segment_sums(line_counts - 1, line_bounds) / n_lines,
        "repeated_line_bytes": segment_sums((line_counts - 1) * line_bytes, line_bounds)
        / n_bytes,
    }
    return np.column_stack([statistics[name] for name in STATISTICS])


def _count_distinct_bigrams(words: WordBatch) -> np.ndarray:
    """Count the distinct word bigrams in each text."""
    text_ids = bounds_to_segment_ids(words.bounds)
    vocab_size = max(len(words.distinct), 1)
    keys = np.sort(
        (
            (text_ids[1:] * vocab_size + words.indexes[:-1]) * vocab_size
            + words.indexes[1:]
        )[text_ids[:-1] == text_ids[1:]]
    )
    distinct_keys = keys[np.diff(keys, prepend=-1) != 0]
    return np.diff(
        np.searchsorted(
            distinct_keys, np.arange(len(words.bounds)) * vocab_size * vocab_size
        )
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train on at most ``max_rows`` labelled documents, sampled by id hash. Only their features reach the driver.

    Labels other than 0 and 1, and labels with a null id or no matching document, are ignored. Multiple labels for the
    same id are averaged into one example. With no labels, the model scores every text 0.5.
    """
    typed_labels = labels.selectExpr(
        f"{quoted(id_col)} AS id", f"double({quoted(label_col)}) AS label"
    )
    mean_labels = aggregate_by(
        typed_labels.filter("id IS NOT NULL AND label IN (0, 1)"),
        ["id"],
        {"label": "avg(label)"},
    )
    sample = bounded_sample(mean_labels, max_rows, "xxhash64(id)")

    def extract_features(texts: pa.StringArray) -> dict:
        return {
            "statistics": to_list_array(
                compute_text_statistics(texts).ravel(),
                np.arange(len(texts) + 1) * len(STATISTICS),
            )
        }

    texts = docs.selectExpr(
        f"{quoted(id_col)} AS id", f"{quoted(text_col)} AS text"
    ).join(broadcast(sample), "id")
    features_df = expand_struct(
        texts, apply_text_udf(extract_features, {"statistics": "array<double>"}, "text")
    )
    examples = (
        aggregate_by(features_df, ["id", "label"], {"statistics": "max(statistics)"})
        .toArrow()
        .sort_by("id")
    )
    features = (
        pc.list_flatten(examples["statistics"]).to_numpy().reshape(-1, len(STATISTICS))
    )
    return fit_forest(features, examples["label"].to_numpy(), params)


def score_quality(docs: DataFrame, model: Forest, text_col: str = "text") -> DataFrame:
    """Add a ``score`` column with the predicted probability of label 1.

    Identical texts get the same score, null is treated as an empty string, and long texts are not truncated. Duplicate
    rows are preserved, an existing ``score`` column is overwritten, and empty input returns no rows.
    """

    def score_batch(texts: pa.StringArray) -> dict:
        return {"score": model.probabilities(compute_text_statistics(texts))}

    return expand_struct(
        docs, apply_text_udf(score_batch, {"score": "double"}, text_col)
    )
