import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
)
from tests.support import create_df, collect_as_pandas, collect_sorted_rows
from tidecast.llm import queries
from tidecast.llm.boosted_trees import BoostingParams, fit_forest
from tidecast.llm.groups import bounded_sample, stratified_sample
from tidecast.llm.quality_model import (
    STATISTICS,
    score_quality,
    compute_text_statistics,
    train_quality_model,
)


@pytest.fixture(scope="module")
def ring():
    points = np.random.default_rng(0).normal(size=(4000, 3))
    return points, (np.hypot(points[:, 0], points[:, 1]) < 1.2).astype(float)


def test_trees_learn_nonlinear_decision_boundary(ring):
    points, labels = ring
    forest = fit_forest(points[:3000], labels[:3000])
    assert ((forest.probabilities(points[3000:]) > 0.5) == labels[3000:]).mean() > 0.96


def test_vectorized_prediction_matches_per_tree_traversal(ring):
    points, labels = ring
    forest = fit_forest(points, labels, BoostingParams(trees=7, depth=3))
    for point, probability in zip(points[:50], forest.probabilities(points[:50])):
        margin = forest.bias
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if point[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_text_statistics_match_expected_values():
    actual = dict(
        zip(STATISTICS, compute_text_statistics(pa.array(["Go go\ngo go\n12 #"]))[0])
    )
    expected = {
        "bytes": 16,
        "words": 6,
        "lines": 3,
        "capitals": 1 / 16,
        "digits": 2 / 16,
        "distinct_words": 3 / 6,
    }
    assert (
        actual.items()
        >= (expected | {"distinct_pairs": 3 / 5, "repeated_lines": 1 / 3}).items()
    )


def test_text_statistics_are_independent_of_batching():
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS])
    batch_stats = compute_text_statistics(texts)
    assert np.isfinite(batch_stats).all()
    assert np.array_equal(
        batch_stats,
        np.vstack(
            [compute_text_statistics(texts[i : i + 1]) for i in range(len(texts))]
        ),
    )


def test_ignores_invalid_and_duplicate_labels(spark):
    texts = [
        generate_prose(60, seed) if seed % 2 else generate_prose(60, seed).upper()
        for seed in range(200)
    ]
    clean_labels = [(doc_id, doc_id % 2) for doc_id in range(150)]
    dirty_labels = [
        *clean_labels,
        *clean_labels[:20],
        (None, 1),
        (160, None),
        (161, 7),
        (999, 0),
    ]
    docs = documents(spark, texts)
    label_dfs = (
        create_df(spark, "doc_id bigint, quality int", rows)
        for rows in (clean_labels, dirty_labels)
    )
    clean_model, dirty_model = (
        train_quality_model(docs, labels_df) for labels_df in label_dfs
    )
    assert np.array_equal(clean_model.leaves, dirty_model.leaves)
    assert [
        round(row["score"])
        for row in collect_sorted_by_id(score_quality(docs, clean_model))
    ] == [doc_id % 2 for doc_id in range(200)]


def test_score_defaults_to_one_half_without_labels(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    model = train_quality_model(
        docs, create_df(spark, "doc_id bigint, quality int", [])
    )
    assert {
        row["score"] for row in collect_sorted_by_id(score_quality(docs, model))
    } == {0.5}


def test_stratified_sample_is_bounded_per_stratum_and_deterministic(spark):
    df = spark.range(5000).selectExpr("id", "if(id < 7, 'rare', 'hot') AS kind")
    input_dfs = (df, df.union(df).repartition(5))
    first, second = (
        collect_sorted_rows(stratified_sample(input_df, 20, "xxhash64(id)", "kind"))
        for input_df in input_dfs
    )
    assert (
        first == second and [kind for _, kind in first] == ["rare"] * 7 + ["hot"] * 20
    )


def test_bounded_sample_approaches_limit_and_keeps_all_rows_of_small_table(spark):
    large_count, small_count = (
        bounded_sample(spark.range(size), 1000, "xxhash64(id)").count()
        for size in (50_000, 1000)
    )
    assert 980 < large_count <= small_count == 1000


def test_report_is_accurate_on_held_out_set_without_label_leakage(
    spark, data_dir, tmp_path
):
    labels_df = queries.read_table(spark, data_dir, "labels")
    scores_df = queries.quality_scores(spark, data_dir)
    held_out_pdf = collect_as_pandas(
        scores_df.join(labels_df, "doc_id").where("held_out")
    )
    assert (
        len(held_out_pdf) > 50
        and (held_out_pdf.predicted == held_out_pdf.quality).mean() > 0.95
    )

    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert collect_sorted_rows(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scores_df)


def reference_boosting_scores(x_train, labels, x_test, params=BoostingParams()):
    """Score ``x_test`` by gradient boosting, using row masks to try every feature and threshold at each node."""
    bin_edges = np.quantile(
        x_train, np.arange(1, params.bins + 1) / params.bins, axis=0
    ).T
    bin_edges[:, -1] = np.inf
    x_all = np.vstack([x_train, x_test])
    split_masks = np.array(
        [column <= edge for column, edges in zip(x_all.T, bin_edges) for edge in edges]
    )

    def compute_leaf_values(node_mask, depth):
        node_grad = gradients * node_mask[: len(x_train)]
        node_hess = hessians * node_mask[: len(x_train)]
        if not depth:
            return node_mask * node_grad.sum() / (node_hess.sum() + params.l2)
        child_masks = (split_masks[:, : len(x_train)], ~split_masks[:, : len(x_train)])
        left_mask = split_masks[
            sum(
                (mask @ node_grad) ** 2 / (mask @ node_hess + params.l2)
                for mask in child_masks
            )
            .round(9)
            .argmax()
        ]
        return compute_leaf_values(
            node_mask & left_mask, depth - 1
        ) + compute_leaf_values(node_mask & ~left_mask, depth - 1)

    margins = np.full(len(x_all), np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    for _ in range(params.trees):
        probabilities = 1 / (1 + np.exp(-margins[: len(x_train)]))
        gradients, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        margins += params.learning_rate * compute_leaf_values(
            np.ones(len(x_all), bool), params.depth
        )
    return 1 / (1 + np.exp(-margins[len(x_train) :]))


def test_report_matches_reference_boosting(spark, data_dir, corpus):
    scores_df = queries.quality_scores(spark, data_dir)
    train_pdf = collect_as_pandas(
        scores_df.join(queries.read_table(spark, data_dir, "labels"), "doc_id").where(
            "NOT held_out"
        )
    )
    x_train = compute_text_statistics(
        pa.array([corpus[doc_id] for doc_id in train_pdf.doc_id])
    )
    # Splits that divide the training rows identically tie on gain, so only those rows have uniquely determined scores.
    np.testing.assert_allclose(
        train_pdf.score,
        reference_boosting_scores(x_train, train_pdf.quality.to_numpy(), x_train),
        atol=1e-6,
    )
