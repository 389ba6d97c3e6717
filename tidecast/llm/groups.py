"""Skew-resistant joins, sampling and checkpointing for corpora in which one group holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidecast.functions.sql import over, aggregate_by
from tidecast.session import broadcast_if_small, materialize


@dataclass(frozen=True)
class OutputFileBudget:
    """Target number of output files for results derived from a corpus. Defaults to one file per partition."""

    files: int | None = None

    @classmethod
    def of(cls, docs: DataFrame) -> OutputFileBudget:
        """Choose a budget that avoids hundreds of tiny files when the session is tuned for far more data."""
        spark = docs.sparkSession
        n_partitions = docs.rdd.getNumPartitions()
        is_overpartitioned = (
            int(spark.conf.get("spark.sql.shuffle.partitions")) > 2 * n_partitions
        )
        return cls(
            max(n_partitions // 4, spark.sparkContext.defaultParallelism)
            if is_overpartitioned
            else None
        )

    def gather(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.files) if self.files else df

    def store(self, df: DataFrame) -> DataFrame:
        return materialize(self.gather(df))

    def store_and_release(self, df: DataFrame) -> DataFrame:
        """Like ``store``, but clean up upstream shuffle files now instead of waiting for garbage collection."""
        repartitioned_df = self.gather(df)
        materialized_df = materialize(repartitioned_df)
        repartitioned_df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
        return materialized_df


def with_group_aggregates(
    df: DataFrame, key: str, aggregates: Mapping[str, str], having: str = "true"
) -> DataFrame:
    """Add group-level aggregates to every row, keeping only the groups that satisfy ``having``.

    A window function would send each whole group to one task. This uses partial aggregation and joins the result
    back, so adaptive query execution can split the partitions with hot keys.
    """
    return df.join(build_lookup_table(df, key, aggregates).filter(having), key)


def build_lookup_table(
    df: DataFrame, key: str, aggregates: Mapping[str, str]
) -> DataFrame:
    """Aggregate to one row per key, for joining to a table that may be skewed on that key.

    Spark splits a skewed join only if both sides come directly from a shuffle. The key is therefore returned as an
    aggregate, which forces the join to reshuffle this side instead of reusing the aggregation's partitioning.
    """
    grouped_df = aggregate_by(
        df.withColumnRenamed(key, "group_key"),
        ["group_key"],
        {key: "min(group_key)", **aggregates},
    )
    return grouped_df.drop("group_key")


def filter_top_buckets(df: DataFrame, bucket_expr: str, limit: int) -> DataFrame:
    """Keep the highest buckets that together fit within ``limit`` rows. A histogram finds the cutoff without a sort.

    ``bucket_expr`` is an integer SQL expression with at most a few thousand values, such as a rounded logarithm.
    """
    histogram = sorted(df.groupBy(expr(bucket_expr)).count().collect(), reverse=True)
    cumulative_counts = accumulate(count for _, count in histogram)
    top_buckets = [
        bucket
        for (bucket, _), total in zip(histogram, cumulative_counts)
        if total <= limit
    ]
    return df.filter(f"{bucket_expr} >= {top_buckets[-1]}" if top_buckets else "false")


def bounded_sample(df: DataFrame, size: int, hash_expr: str) -> DataFrame:
    """Sample close to, but no more than, ``size`` rows with the lowest ``hash_expr``.

    ``hash_expr`` is a SQL expression for a 64-bit hash of a unique key.
    """
    return filter_top_buckets(
        df, f"floor(-256 * log2(({hash_expr} + pow(2, 63) + 1) / pow(2, 64)))", size
    )


def stratified_sample(
    df: DataFrame, size: int, hash_expr: str, stratum_expr: str
) -> DataFrame:
    """Sample the ``size`` distinct rows per stratum with the lowest ``hash_expr``, a 64-bit SQL hash of the whole row.

    The sample does not depend on row order or partitioning. Strata are counted first, so only a small multiple of
    ``size`` hashes is ranked per stratum, and only the selected rows are shuffled.
    """
    hashed_df = df.selectExpr(
        "struct(*) AS sampled", f"{stratum_expr} AS stratum", f"{hash_expr} AS draw"
    )
    budget = OutputFileBudget.of(df)
    keys_df = budget.store(hashed_df.select("stratum", "draw").distinct())
    counts_df = keys_df.join(
        broadcast_if_small(budget.store(keys_df.groupBy("stratum").count())), "stratum"
    )
    candidates_df = counts_df.filter(
        f"draw / pow(2, 64) + 0.5 <= {2 * size + 100} / count"
    )
    ranked_df = candidates_df.selectExpr(
        "*", f"row_number() {over(['stratum'], 'draw')} AS place"
    )
    selected_df = broadcast_if_small(budget.store(ranked_df.filter(f"place <= {size}")))
    return (
        hashed_df.join(selected_df, keys_df.columns, "semi")
        .select("sampled.*")
        .distinct()
    )
