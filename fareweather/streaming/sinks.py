"""Helpers for running streaming queries into warehouse tables and maintaining running totals."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fareweather.frames import extend, materialize, named
from fareweather.sources.tables import Table
from fareweather.sources.warehouse import Warehouse


def start(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    table: Table,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query using the table's name and checkpoint location."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(handle_batch).queryName(
        warehouse.name(table)
    )
    return writer.trigger(**trigger).start(
        checkpointLocation=warehouse.checkpoint(table)
    )


def merge_batch_totals(
    warehouse: Warehouse,
    table: Table,
    keys: Sequence[str],
    totals_df: DataFrame,
    batch_id: int,
    **agg_functions: str,
) -> DataFrame:
    """Merge a batch's per-key totals into the running totals and return the updated rows.

    Columns are summed unless ``agg_functions`` specifies another aggregate. Each row records the
    last batch applied to it, so a replayed batch only updates rows that do not yet include it.
    """
    totals_df = materialize(extend(totals_df, batch_id=f"{batch_id}L"))
    agg_functions = {"batch_id": "max", **agg_functions}
    already_applied = f"bool_or(is_stored AND batch_id >= {batch_id})"
    agg_exprs = {
        column: f"if({already_applied}, max({column}) FILTER (WHERE is_stored),"
        f" {agg_functions.get(column, 'sum')}({column}))"
        for column in table.columns
        if column not in keys
    }

    def merge_totals(existing_df: DataFrame) -> DataFrame:
        combined_df = extend(existing_df, is_stored="true").unionByName(
            extend(totals_df, is_stored="false")
        )
        return combined_df.groupBy(*keys).agg(*named(**agg_exprs))

    affected_partitions = warehouse.merge(table, totals_df, merge_totals)
    return warehouse.stored_rows(table, affected_partitions).filter(
        f"batch_id = {batch_id}"
    )


def await_all(queries: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()
