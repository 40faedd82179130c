"""Streaming silver upsert: each micro-batch of a late delivery is cleaned and merged.

Within a micro-batch a key keeps its survivor row; across micro-batches the
later arrival wins, because each micro-batch merges on top of the silver
the previous ones left. Every merge is staged under the micro-batch id, so
a micro-batch replayed after a restart re-applies the same partitions
instead of merging twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from strata.operators.cleaning import clean
from strata.operators.dedup import bronze_batch
from strata.plans.store import TripStore
from strata.schema import TRIP_KEY


def start_silver_upsert(raw: DataFrame, store: TripStore, checkpoint: str) -> StreamingQuery:
    def merge(batch: DataFrame, batch_id: int) -> None:
        valid = clean(bronze_batch(batch))
        store.silver.upsert(valid, TRIP_KEY, null_safe=False, check_keys=False,
                            stage_path=store.stage_path(f"silver-stream-{batch_id}"))

    return (raw.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
