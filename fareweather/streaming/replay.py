"""Replay historical data through a streaming job to backfill its table and state.

Rows are passed through unchanged in a few input batches, called deliveries. The job stops after
each and resumes from its checkpoint for the next, just like a scheduled run on newly landed files.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from fareweather.frames import collect_distinct_values, partitioned_writer
from fareweather.functions.literals import text
from fareweather.session import new_work_folder
from fareweather.sources.storage import Storage
from fareweather.streaming.sinks import await_all

DELIVERIES = 3


def assign_delivery_by_month(df: DataFrame, num_deliveries: int = DELIVERIES) -> str:
    """Return a SQL expression that assigns whole monthly files to deliveries in month order."""
    months = collect_distinct_values(df, "file_month")
    start_months = {
        months[len(months) * i // num_deliveries]
        for i in range(num_deliveries)
        if months
    }
    return (
        " + ".join(
            f"int(file_month >= {text(month)})" for month in sorted(start_months)[1:]
        )
        or "0"
    )


def assign_delivery_by_hash(column: str, num_deliveries: int = DELIVERIES) -> str:
    """Return a SQL expression that assigns rows to deliveries by hashing ``column``."""
    return f"pmod(xxhash64({column}), {num_deliveries})"


class Backlog:
    """Rows staged for a stream's input folder, ``inbox``, which defaults to a new folder.

    ``delivery_expr`` is a SQL expression for each row's delivery number.
    """

    def __init__(
        self, rows: DataFrame, delivery_expr: str, inbox: str | None = None
    ) -> None:
        self._storage = Storage(rows.sparkSession)
        self.inbox = inbox or new_work_folder(rows.sparkSession, "inbox")
        self._storage.make_folder(self.inbox)
        staging_path = f"{self.inbox}/_backlog-{uuid.uuid4().hex}"
        assigned_df = rows.withColumn("delivery", expr(delivery_expr))
        partitioned_writer(assigned_df, "delivery").parquet(staging_path)
        folders = self._storage.partition_folders(staging_path)
        self._waiting = sorted(
            (int(delivery_id), path) for delivery_id, path in folders.items()
        )
        if not folders:
            # An empty Parquet file still triggers a batch, so the job creates its table.
            rows.write.parquet(f"{self.inbox}/delivery-0")

    def __len__(self) -> int:
        return len(self._waiting)

    def deliver_next(self) -> None:
        """Atomically move the next pending delivery, if any, into the inbox."""
        if self._waiting:
            delivery_id, path = self._waiting.pop(0)
            self._storage.move(path, f"{self.inbox}/delivery-{delivery_id}")


def replay(
    job: Callable[[], StreamingQuery | Sequence[StreamingQuery]], *backlogs: Backlog
) -> None:
    """Run ``job`` to completion once per delivery until all backlogs are drained."""
    for _ in range(max(1, *map(len, backlogs))):
        for backlog in backlogs:
            backlog.deliver_next()
        await_all(job())
