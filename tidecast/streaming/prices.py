"""Streaming ingestion of new and revised daily price bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidecast.operators import bars
from tidecast.schemas import DAY_KEY
from tidecast.session import materialize
from tidecast.sources import catalog
from tidecast.sources.merge import join_into
from tidecast.sources.table import Warehouse
from tidecast.streaming import runner


def start_bars_stream(
    warehouse: Warehouse, price_bars: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that merges the latest version of each bar into the price table.

    The latest versions are also stored separately, so a late-arriving older download cannot overwrite a newer one.
    Each batch rewrites the partitions for its dates, so give the price table fine-grained partitions for recent months.
    """
    bars_table = warehouse[catalog.SETTLED_BARS]
    prices_table = warehouse[catalog.PRICES]

    def process_batch(batch: DataFrame) -> None:
        incoming = materialize(bars.settle(batch))
        partitions = bars_table.partitions_of(incoming)
        bars_table.rewrite(
            partitions,
            lambda existing: bars.latest_versions(existing.unionByName(incoming)),
        )
        join_into(
            prices_table,
            materialize(
                bars_table.read(partitions).join(incoming, list(DAY_KEY), "semi")
            ),
            bars.overlay,
        )

    return runner.start(
        warehouse, prices_table.spec.name, price_bars, process_batch, every
    )
