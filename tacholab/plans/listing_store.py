"""The persistent table of raw listings, maintained by merging in batches of updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacholab.operators.listings.columns import ID
from tacholab.operators.listings.updates import (
    STATE_SCHEMA,
    active_listings,
    initial_states,
    resolve_latest_states,
)
from tacholab.sources.incremental import KeyedTable


class ListingStore:
    """A listings table with atomic, idempotent merges that write only the changed listings."""

    def __init__(self, spark: SparkSession, path: str):
        self.states = KeyedTable(spark, path, STATE_SCHEMA, [ID])

    def start_from(self, listings: DataFrame) -> None:
        """Write the initial snapshot, unless the table already exists."""
        if not self.states.exists():
            self.states.commit(initial_states(listings))

    def merge(self, updates: DataFrame) -> None:
        self.states.commit(
            resolve_latest_states(updates, self.states.lookup(updates.select(ID)))
        )

    def merge_backlog(self, updates: DataFrame, n_batches: int) -> None:
        """Merge a backlog in arrival order, committing each batch so that an interruption loses only the current one."""
        if n_batches < 1:
            raise ValueError("A backlog needs at least one batch")
        min_id, max_id = updates.agg(F.min("update_id"), F.max("update_id")).first()
        if min_id is None:
            return
        ids_per_batch = (max_id - min_id) // n_batches + 1
        for start_id in range(min_id, max_id + 1, ids_per_batch):
            self.merge(
                updates.where(
                    F.col("update_id").between(
                        start_id, min(start_id + ids_per_batch - 1, max_id)
                    )
                )
            )

    def listings(self) -> DataFrame:
        """Return the active listings: id, the `last_update_id` applied (if any) and the 18 raw columns."""
        return active_listings(self.states.read())
