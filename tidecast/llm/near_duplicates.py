"""Near-duplicate clustering with MinHash LSH, verifying every candidate pair on the full shingle sets.

1. Documents with identical shingle sets are deduplicated into one node, so any number of exact copies costs one row.
2. Each LSH bucket forms a star graph: members are compared only with the bucket's centre, giving one pair per member.
3. Bucket members that end up in different components may still be similar. An exact prefix-filtered similarity join
   (Xiao et al. 2008) finds those edges. It compares short parity signatures inside the join, so it only emits pairs
   close to the threshold. Pages generated from the same template are still compared pairwise; for a corpus with very
   many of those, ``stars_only`` skips this step at the risk of missing edges.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidecast.functions.sql import quoted, aggregate_by
from tidecast.llm.batches import apply_text_udf
from tidecast.llm.columns import expand_struct
from tidecast.llm.components import connected_components, with_components
from tidecast.llm.groups import (
    OutputFileBudget,
    build_lookup_table,
    with_group_aggregates,
)
from tidecast.llm.minhash import PARITY_WORDS, SHINGLES_SCHEMA, SKETCH_SCHEMA, MinHash
from tidecast.session import broadcast_if_small

JACCARD_THRESHOLD = 0.75


def _meets_jaccard_threshold(overlap: str, total: str, threshold: float) -> str:
    """Build an exact SQL Jaccard predicate from two sets' intersection size (``overlap``) and summed sizes (``total``)."""
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    )
    return f"{numerator + denominator}L * {overlap} >= {numerator}L * ({total})"


def _select_largest_set_per_id(df: DataFrame, payload: str) -> DataFrame:
    aggs = {
        "chosen": f"max(struct(size, fingerprint, {payload}))",
        "n_rows": "count(*)",
    }
    return aggregate_by(df, ["id"], aggs).select("id", "n_rows", "chosen.*")


def _build_star_edges(sketches: DataFrame, budget: OutputFileBudget) -> DataFrame:
    """Pair each ``node`` in a multi-member ``bucket`` with that bucket's ``centre``.

    A node's ``weight`` is its number of bucket collisions across all bands. The highest-weight node is the most
    representative of its cluster and tends to be the centre in every band, so most nodes need only one comparison.
    """
    nodes = aggregate_by(
        sketches.filter("size > 0"),
        ["fingerprint"],
        {"node": "min(id)", "buckets": "first(buckets)"},
    )
    node_buckets = nodes.selectExpr("node", "explode(buckets) AS bucket")
    collisions = with_group_aggregates(
        node_buckets, "bucket", {"mates": "count(*) - 1"}, having="mates > 0"
    )
    weighted = budget.store(
        aggregate_by(
            collisions,
            ["node"],
            {"weight": "sum(mates)", "buckets": "collect_list(bucket)"},
        )
    )
    members = weighted.selectExpr("node", "weight", "explode(buckets) AS bucket")
    return with_group_aggregates(
        members, "bucket", {"centre": "max(struct(weight, node)).node"}
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Keep the node pairs (``a``, ``b``) whose full sets meet the threshold. The skewed key ``b`` is joined last."""
    for side in "ab":
        pairs = pairs.join(
            sets.selectExpr(f"node AS {side}", f"shingles AS {side}_set").hint("merge"),
            side,
        )
    is_similar = _meets_jaccard_threshold(
        "size(array_intersect(a_set, b_set))", "size(a_set) + size(b_set)", threshold
    )
    return pairs.filter(is_similar).drop("a_set", "b_set")


def _find_cross_component_candidates(
    nodes: DataFrame, threshold: float, budget: OutputFileBudget
) -> DataFrame:
    """Return all pairs of nodes from different components that could meet the threshold.

    Only shingles that occur in at least two components can contribute to the overlap. With shingles ordered by
    ascending document frequency, a similar pair's first common shingle must have enough ``remaining`` in both sets
    (prefix filtering), so widely quoted passages generate no candidates. Shingles that occur in the same set of nodes
    are collapsed into one. For each shingle, the highest-weight component is only probed and never joined with itself.
    """
    node_shingles = nodes.selectExpr(
        "node", "component", "explode(shingles) AS shingle"
    )
    shingle_aggs = {
        "holders": "count(*)",
        "company": "bit_xor(xxhash64(node))",
        "mixed": "min(component) <> max(component)",
    }
    shared_shingles = with_group_aggregates(
        node_shingles, "shingle", shingle_aggs, having="mixed"
    )
    by_frequency_desc = (
        "sort_array(collect_list(struct(holders, company)), false).company"
    )
    ranked = aggregate_by(shared_shingles, ["node"], {"ranked": by_frequency_desc})
    last_in_run = (
        "transform(ranked, (company, place) -> nullif(company, get(ranked, place + 1)))"
    )
    postings = (
        ranked.join(nodes.select("node", "component", "weight", "size"), "node")
        .selectExpr(
            "node",
            "component",
            "weight",
            "size",
            f"posexplode({last_in_run}) AS (commoner, shingle)",
        )
        .selectExpr(
            "node",
            "component",
            "weight",
            "size",
            "shingle",
            "commoner + 1 AS remaining",
        )
        .filter(
            f"shingle IS NOT NULL AND {_meets_jaccard_threshold('remaining', 'size + remaining', threshold)}"
        )
    )
    posting_aggs = {
        "smallest": "min(size)",
        "leader": "max(struct(weight, component)).component",
    }
    candidates = with_group_aggregates(budget.store(postings), "shingle", posting_aggs)
    # Materializing the postings forces a new shuffle for the self-join, so Spark can split skewed shingles in both joins.
    candidates = candidates.filter(
        _meets_jaccard_threshold("remaining", "size + smallest", threshold)
    )
    # Non-nullable scalar parity columns keep the generated comparison code small enough for the JVM to compile.
    parity_cols = (
        f"coalesce(parity[{i}], 0) AS parity_{i}" for i in range(PARITY_WORDS)
    )
    candidates = budget.store(
        candidates.join(nodes.selectExpr("node", *parity_cols), "node")
    )
    hamming_distance = " + ".join(
        f"bit_count(x.parity_{i} ^ y.parity_{i})" for i in range(PARITY_WORDS)
    )
    overlap_bounds = (
        "least(x.remaining, y.remaining)",
        f"((x.size + y.size - ({hamming_distance})) div 2)",
    )
    can_match = " AND ".join(
        _meets_jaccard_threshold(bound, "x.size + y.size", threshold)
        for bound in overlap_bounds
    )
    is_canonical_order = "y.component = y.leader OR x.component < y.component"
    pairs = (
        candidates.filter("component <> leader")
        .alias("x")
        .join(candidates.alias("y"), "shingle")
    )
    pair_cols = [
        f"{func}(x.{name}, y.{name}) AS {side}{suffix}"
        for name, suffix in (("node", ""), ("component", "_component"))
        for side, func in (("a", "least"), ("b", "greatest"))
    ]
    return (
        pairs.filter(f"({is_canonical_order}) AND {can_match}")
        .selectExpr(*pair_cols)
        .distinct()
    )


def _cluster_documents(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    threshold: float,
    minhash: MinHash,
    stars_only: bool,
    budget: OutputFileBudget,
) -> DataFrame:
    """Return one row per ``id`` with its ``n_rows``, shingle set ``size`` and ``component``."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    texts = docs.selectExpr(
        f"{quoted(id_col)} AS id", f"{quoted(text_col)} AS text"
    ).filter("id IS NOT NULL")
    row_sketches = expand_struct(
        texts, apply_text_udf(minhash.sketch, SKETCH_SCHEMA, "text")
    )
    sketches = budget.store(_select_largest_set_per_id(row_sketches, "buckets"))
    star_edges = budget.store(_build_star_edges(sketches, budget))

    # Compute full shingle sets only for nodes that share a bucket.
    candidates = texts.join(
        broadcast_if_small(star_edges.selectExpr("node AS id").distinct()), "id", "semi"
    )
    shingled = expand_struct(
        candidates, apply_text_udf(minhash.shingles, SHINGLES_SCHEMA, "text")
    )
    sets = _select_largest_set_per_id(shingled, "shingles, parity")
    sets = budget.store(sets.selectExpr("id AS node", "size", "shingles", "parity"))

    leaf_edges = star_edges.filter("node <> centre")
    verified_edges = _confirmed(
        leaf_edges.selectExpr("node AS a", "centre AS b").distinct(), sets, threshold
    )
    star_components = connected_components(verified_edges, budget)

    with_first_id = sketches.join(
        build_lookup_table(sketches, "fingerprint", {"first_id": "min(id)"}),
        "fingerprint",
    )
    members = with_components(
        with_first_id.selectExpr(
            "id", "n_rows", "size", "if(size = 0, id, first_id) AS node"
        ),
        star_components,
    )
    if stars_only:
        return members

    bucket_aggs = {"mixed": "min(component) <> max(component)"}
    mixed_buckets = with_group_aggregates(
        with_components(leaf_edges, star_components),
        "bucket",
        bucket_aggs,
        having="mixed",
    )
    nodes = sets.hint("merge").join(
        budget.store(mixed_buckets.select("node", "component", "weight").distinct()),
        "node",
    )
    cross_edges = _confirmed(
        _find_cross_component_candidates(nodes, threshold, budget), sets, threshold
    )
    merged_components = connected_components(
        cross_edges.selectExpr("a_component AS a", "b_component AS b"), budget
    )
    return with_components(members, merged_components, "component")


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = JACCARD_THRESHOLD,
    minhash: MinHash = MinHash(),
    stars_only: bool = False,
) -> DataFrame:
    """Return each document's id with ``n_shingles``, ``component_id`` (the smallest id in its cluster) and ``kept``.

    Each document is represented by its set of distinct word shingles, split on ASCII whitespace with A-Z lowercased.
    A text shorter than one shingle yields a single shingle. Two documents match if their Jaccard similarity is at
    least ``threshold``, and clusters are the connected components of those matches. A match is missed only if the two
    sets share no LSH bucket (see ``MinHash``).

    Null and empty texts never match, and long texts are not truncated. Rows with the same id are treated as one
    document, represented by their largest set; rows with a null id are dropped. Other columns are ignored, and empty
    input returns no rows.
    """
    budget = OutputFileBudget.of(docs)
    return budget.gather(
        _cluster_documents(
            docs, id_col, text_col, threshold, minhash, stars_only, budget
        )
    ).selectExpr(
        f"id AS {quoted(id_col)}",
        "size AS n_shingles",
        "component AS component_id",
        "id = component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = JACCARD_THRESHOLD,
    minhash: MinHash = MinHash(),
    stars_only: bool = False,
) -> DataFrame:
    """Deduplicate to one row per cluster, choosing the smallest id and then the longest text.

    Rows with a null id are all kept, and null and empty texts never match other documents. Long texts are not
    truncated. Rows with the same id are reduced to one, with ties broken by the greatest JSON-serialized row. All
    columns are preserved regardless of name, and empty input returns no rows.
    """
    budget = OutputFileBudget.of(docs)
    clusters = _cluster_documents(
        docs, id_col, text_col, threshold, minhash, stars_only, budget
    )
    duplicate_ids = budget.store(
        clusters.filter("id <> component OR n_rows > 1").selectExpr(
            "id", "id = component AS kept"
        )
    )
    rows = docs.selectExpr(f"{quoted(id_col)} AS id", "struct(*) AS source")
    unique_rows = rows.join(broadcast_if_small(duplicate_ids), "id", "anti")
    repeated_id_rows = rows.join(
        broadcast_if_small(duplicate_ids.filter("kept")), "id", "semi"
    )
    longest_row = expr(
        f"max_by(source, struct(length(source.{quoted(text_col)}), to_json(source))) AS source"
    )
    return unique_rows.unionByName(
        repeated_id_rows.groupBy("id").agg(longest_row)
    ).select("source.*")
