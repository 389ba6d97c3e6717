"""Mine hard negatives for contrastive training: rows with a different label that score almost as high as a positive.

Rows are hash-partitioned by id into shards of bounded size, so frequent labels or vectors cannot cause skew. Each shard
is indexed with a packed R-tree and queried by every block of anchors, and the per-shard top-k results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import expr

from tidecast.functions.sql import literal, over, quoted, aggregate_by
from tidecast.llm.groups import OutputFileBudget
from tidecast.llm.rtree import HIGHEST, LOWEST, PackedRTree

QUANTIZATION_SCALE = 256
NUM_POSITIVES = 5
NUM_NEGATIVES = 3
PERCENT_WINDOW = (50, 95)
BLOCK_COMPONENTS = 1 << 22

_QUERY_BATCH_SIZE = 2048
_COMMON_LABEL_SHARE = 1 / 16
_MIN_SHARD_ROWS = 4096


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _pad_score_windows(windows: pa.ChunkedArray) -> np.ndarray:
    """Return matrices of tags, lower bounds and upper bounds, with one row per anchor padded with empty windows."""
    counts = pc.list_value_length(windows).to_numpy()
    padded = np.tile(
        np.array([0, HIGHEST, LOWEST])[:, None, None], (len(counts), counts.max())
    )
    padded[:, np.arange(counts.max()) < counts[:, None]] = (
        windows.combine_chunks().flatten().flatten()
    )
    return padded


@dataclass(frozen=True)
class _TopKSearch:
    """Finds the top ``k`` rows in each of an anchor's score ``windows``, excluding the anchor itself.

    Matches have the anchor's label if ``same_label`` is true, and a different label otherwise.
    """

    k: int
    same_label: bool

    def in_shard(self, candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        matches = (
            self._matches(candidates.sort_by("id"), anchors.sort_by("label"))
            if len(candidates) and len(anchors)
            else ()
        )
        columns = np.concatenate([np.zeros((0, 4), np.int64), *matches]).T
        return pa.table(list(columns), ["anchor_id", "tag", "id", "score"])

    def _matches(self, candidates: pa.Table, anchors: pa.Table) -> Iterator[np.ndarray]:
        dim = max(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (candidates, anchors)
        )
        ids = candidates["id"].to_numpy()
        anchor_ids = anchors["id"].to_numpy()
        label_names = candidates["label"].unique().sort()
        labels, anchor_labels = (
            pc.index_in(table["label"], label_names).fill_null(-1).to_numpy()
            for table in (candidates, anchors)
        )
        # Pruning a rare label saves nothing, so for negatives rare labels share a group to keep bounding boxes tight.
        has_own_group = self.same_label | (
            np.bincount(labels)[labels] >= len(labels) * _COMMON_LABEL_SHARE
        )
        tree = PackedRTree(
            _to_matrix(candidates["vector"], dim),
            np.where(has_own_group, labels, len(label_names)),
        )
        vectors, (tags, min_scores, max_scores) = _to_matrix(
            anchors["vector"], dim
        ), _pad_score_windows(anchors["windows"])

        for batch in np.split(
            np.arange(len(anchors)),
            range(_QUERY_BATCH_SIZE, len(anchors), _QUERY_BATCH_SIZE),
        ):
            query_labels, query_ids = anchor_labels[batch], anchor_ids[batch]

            def is_eligible_row(query: np.ndarray, row: np.ndarray) -> np.ndarray:
                return ((labels[row] == query_labels[query]) == self.same_label) & (
                    ids[row] != query_ids[query]
                )

            def has_eligible_group(
                query: np.ndarray, first_group: np.ndarray, last_group: np.ndarray
            ) -> np.ndarray:
                label = query_labels[query]
                return (
                    (first_group <= label) & (label <= last_group)
                    if self.same_label
                    else (first_group != label) | (last_group != label)
                )

            window, row, scores = tree.search(
                vectors[batch],
                min_scores[batch],
                max_scores[batch],
                self.k,
                is_eligible_row,
                has_eligible_group,
            )
            yield np.column_stack(
                [
                    query_ids[window // tags.shape[1]],
                    tags[batch].ravel()[window],
                    ids[row],
                    scores,
                ]
            )

    def in_all(
        self,
        candidates_df: DataFrame,
        anchors_df: DataFrame,
        n_shards: int,
        n_blocks: int,
    ) -> DataFrame:
        """Return the ``id``, ``score`` and ``rank`` of the top rows across shards, per ``anchor_id`` and ``tag``."""

        def group_by_task(
            df: DataFrame,
            partition_col: str,
            n_partitions: int,
            replica_col: str,
            n_replicas: int,
        ) -> GroupedData:
            grid_exprs = [
                f"pmod(xxhash64(id), {n_partitions}) AS {partition_col}",
                f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}",
            ]
            replicated_df = df.toDF(*df.columns).selectExpr("*", *grid_exprs)
            keyed_df = replicated_df.selectExpr(
                *df.columns, f"int(shard * {n_blocks} + block) AS task"
            )
            # The search is compute-heavy for its input size, so each (shard, block) pair gets its own task.
            return keyed_df.repartitionById(n_shards * n_blocks, "task").groupBy("task")

        grouped_anchors = group_by_task(
            anchors_df, "block", n_blocks, "shard", n_shards
        )
        cogrouped = group_by_task(
            candidates_df, "shard", n_shards, "block", n_blocks
        ).cogroup(grouped_anchors)
        matches_df = cogrouped.applyInArrow(
            lambda shard, block: self.in_shard(shard, block),
            "anchor_id bigint, tag bigint, id bigint, score bigint",
        )
        ranked_df = matches_df.selectExpr(
            "*", f"row_number() {over(['anchor_id', 'tag'], 'score DESC, id')} AS rank"
        )
        return ranked_df.filter(f"rank <= {self.k}")


def _quantise_embeddings(df: DataFrame, scale: float) -> DataFrame:
    scaled_df = df.withColumn(
        "vector", expr(f"transform(vector, x -> {literal(float(scale))} * double(x))")
    )
    # The sum-of-squares check also filters out vectors with a null or non-finite component.
    valid_df = scaled_df.filter(
        f"id IS NOT NULL AND label IS NOT NULL AND aggregate(vector, 0D, (sum, x) -> sum + x * x) < {HIGHEST // 2}D"
    )
    dedup_agg = {
        "chosen": "max(struct(label, transform(vector, x -> floor(x)) AS vector, is_anchor))"
    }
    return aggregate_by(valid_df, ["id"], dedup_agg).select("id", "chosen.*")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    num_positives: int = NUM_POSITIVES,
    num_negatives: int = NUM_NEGATIVES,
    percent_window: tuple[int, int] = PERCENT_WINDOW,
    scale: float = QUANTIZATION_SCALE,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with both scores and the negative's ``rank``.

    Components are quantised to ``floor(scale * x)``, and a row's score is its exact inner product with the anchor.
    An anchor's positives are the top-scoring other rows with its label. Each positive is paired with the top-scoring
    rows of other labels whose scores fall within ``percent_window`` of its own; the upper bound excludes rows so
    similar that they are probably mislabelled. Fewer rows are returned if not enough qualify. Each task holds about
    ``block_components`` vector components for candidates, and the same number for anchors.

    Ties are broken by the smaller integer id. Rows are dropped if they have a null id, label or vector, a null or
    non-finite component, or a norm large enough to overflow scores. Shorter vectors, including empty ones, are
    zero-padded. Rows are deduplicated by id, keeping the greatest label and vector. Other columns are ignored, and
    empty input returns an empty DataFrame.
    """
    if min(num_positives, num_negatives) < 1:
        raise ValueError("ask for at least one positive and one negative")
    input_df = embeddings.select(
        expr(f"bigint({quoted(id_col)}) AS id"),
        expr(f"string({quoted(label_col)}) AS label"),
        expr(f"{quoted(vector_col)} AS vector"),
        is_anchor.alias("is_anchor"),
    )
    budget = OutputFileBudget.of(embeddings)
    quantised_df = budget.store(_quantise_embeddings(input_df, scale))
    n_rows, n_anchors, dim = quantised_df.selectExpr(
        "count(*)", "count_if(is_anchor)", "max(size(vector))"
    ).first()
    rows_per_task = max(block_components // (dim or 1), 1)
    parallelism = min(
        embeddings.sparkSession.sparkContext.defaultParallelism,
        n_rows // _MIN_SHARD_ROWS,
    )
    grid_shape = max(math.ceil(n_rows / rows_per_task), parallelism, 2), max(
        math.ceil(n_anchors / rows_per_task), 1
    )
    candidates_df = quantised_df.drop("is_anchor")
    anchors_df = quantised_df.filter("is_anchor").drop("is_anchor")

    unbounded_anchors_df = anchors_df.selectExpr(
        "*",
        f"array(struct(0L AS tag, {LOWEST}L AS low, {HIGHEST}L AS high)) AS windows",
    )
    positives_df = _TopKSearch(num_positives, same_label=True).in_all(
        candidates_df, unbounded_anchors_df, *grid_shape
    )
    pairs_df = budget.store(
        positives_df.selectExpr("anchor_id", "id AS tag", "score AS positive_score")
    )

    def build_score_bound(round_func: str, percent: int) -> str:
        bound_expr = (
            f"{round_func}(CAST(positive_score AS decimal(20)) * {int(percent)} / 100)"
        )
        return f"bigint(greatest(least({bound_expr}, {HIGHEST}), {LOWEST}))"

    window_expr = f"struct(tag, {build_score_bound('ceil', percent_window[0])} AS low, {build_score_bound('floor', percent_window[1])} AS high)"
    windows_df = aggregate_by(
        pairs_df, ["anchor_id"], {"windows": f"collect_list({window_expr})"}
    )
    bounded_anchors_df = anchors_df.join(
        windows_df.withColumnRenamed("anchor_id", "id"), "id"
    )
    triplets_df = (
        _TopKSearch(num_negatives, same_label=False)
        .in_all(candidates_df, bounded_anchors_df, *grid_shape)
        .join(pairs_df, ["anchor_id", "tag"])
    )
    return budget.gather(triplets_df).selectExpr(
        "anchor_id",
        "tag AS positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
