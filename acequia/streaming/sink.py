"""Exactly-once streaming sink for warehouse tables.

Readings can arrive years late and must still be processed, so no watermarks are used. The stored table is the
only state. Each micro-batch appends its own reduced rows, which are merged on read by an order-independent rule
(``Transaction.fold``), so the cost of a batch depends on the batch size rather than the table size.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from acequia.runtime import create_literal_df
from acequia.sources.warehouse import Transaction, Warehouse

BatchHandler = Callable[[Transaction, DataFrame], None]


def apply_once(
    warehouse: Warehouse,
    name: str,
    handle: BatchHandler,
    batch: DataFrame,
    batch_id: int,
) -> None:
    """Apply a micro-batch idempotently: commit its changes atomically with its batch ID, and skip replays."""
    with warehouse.transaction() as tx:
        if tx.notes.get(f"stream/{name}", -1) < batch_id:
            handle(tx, batch)
            tx.notes[f"stream/{name}"] = batch_id


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    table: str,
    handle: BatchHandler,
    every: str | None = None,
) -> DataFrame:
    """Process new data since the last run and return the table that ``handle`` maintains.

    If ``every`` is set to a trigger interval such as ``"5 minutes"``, the query runs until it is stopped. The
    stream must not use stateful Spark operators, because replayed batches are skipped without being evaluated.
    """
    query = (
        stream.writeStream.foreachBatch(partial(apply_once, warehouse, table, handle))
        .option("checkpointLocation", f"{warehouse.root}/streams/{table}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    with warehouse.transaction() as tx:
        if table not in tx.tables:
            # No data has arrived yet, so process an empty batch to create the tables.
            handle(tx, create_literal_df(warehouse.spark, [], stream.schema))
    return tx.read(table)
