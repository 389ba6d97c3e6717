"""SparkSession setup and helpers for checkpointing, concurrency, broadcasting and partitioning."""

from __future__ import annotations

import operator
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Without this, an availableNow run over a directory of documents stops after replaying a failed batch.
    "spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true",
}
MAX_BROADCAST_KEYS = 1_000_000

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_INITIAL_PARTITIONS_PER_CORE = 64
_SMALL_TASK_BYTES = 8 * 2**20
_resize_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Any other session works too."""
    builder = SparkSession.builder.appName("tidecast").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session, in which there is a single machine, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tidecast-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/tidecast-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so the result is cheap to reuse and survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently(
    spark: SparkSession, calls: Iterable[Callable[[], Result]], workers: int = 8
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results. A failure cancels pending calls."""
    with ThreadPoolExecutor(workers) as pool:
        return list(
            pool.map(
                operator.call,
                [inheritable_thread_target(spark)(call) for call in calls],
            )
        )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to materialized ``keys`` if small enough, to avoid shuffling the other side of a join."""
    return keys.hint("broadcast") if keys.count() <= MAX_BROADCAST_KEYS else keys


@contextmanager
def shuffle_partitions(spark: SparkSession, count: int | None) -> Iterator[None]:
    """Temporarily override the shuffle partition count.

    Use this when starting a stateful stream, whose state partition count is fixed on its first run.
    """
    original_count = spark.conf.get(_SHUFFLE_PARTITIONS_CONF)
    spark.conf.set(_SHUFFLE_PARTITIONS_CONF, count or original_count)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_CONF, original_count)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily shrink shuffle partitions for narrow rows, which take about 20x their compressed size in memory.

    Shuffles start with many partitions, and adaptive query execution coalesces them only up to a few megabytes.
    """
    with _resize_lock:
        original_conf = {
            key: spark.conf.get(key, None)
            for key in (_INITIAL_PARTITIONS_CONF, _ADVISORY_PARTITION_SIZE_CONF)
        }
        original_count = int(
            original_conf[_INITIAL_PARTITIONS_CONF]
            or spark.conf.get(_SHUFFLE_PARTITIONS_CONF)
        )
        spark.conf.set(
            _INITIAL_PARTITIONS_CONF,
            max(
                original_count,
                _INITIAL_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism,
            ),
        )
        spark.conf.set(_ADVISORY_PARTITION_SIZE_CONF, _SMALL_TASK_BYTES)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def repartition_if_few_splits(scan: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition a scan that has far fewer splits than cores, so expensive parsing uses every core.

    Highly compressed documents produce few splits. Large inputs already have enough and are returned without a shuffle.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(num_cores, *keys)
        if 2 * scan.rdd.getNumPartitions() < num_cores
        else scan
    )
