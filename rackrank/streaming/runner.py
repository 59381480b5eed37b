"""Run streaming queries with a ``foreachBatch`` sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from rackrank.plans.workspace import Workspace
from rackrank.session import STATE_BUCKETS
from rackrank.sources import filesystem
from rackrank.sources.scratch import scratch_scope
from rackrank.sources.tables import stream_table

# Writes one micro-batch. After a restart it may be called again with the same rows and batch ID.
BatchHandler = Callable[[DataFrame, int], None]

FOLLOW_INTERVAL = "30 seconds"


class StreamWorkspace(Workspace):
    """A workspace whose output directory also holds the streaming checkpoint."""

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        return stream_table(
            self.spark, self.sources, name, files_per_batch=files_per_batch
        )

    def state_buckets(self) -> int:
        """Return the number of state buckets, which is fixed on the stream's first run."""
        layout_path = self.path("state_layout.json")
        if not filesystem.exists(self.spark, layout_path):
            if filesystem.exists(self.spark, self.path("progress")):
                raise ValueError(
                    f"{layout_path} is missing, so the stream must start in a new folder"
                )
            filesystem.write_json_atomic(
                self.spark, layout_path, {"buckets": STATE_BUCKETS.get(self.spark)}
            )
        return filesystem.read_json(self.spark, layout_path)["buckets"]

    def run(
        self,
        stream_df: DataFrame,
        handler: BatchHandler,
        *,
        follow: bool,
        mode: str = "append",
    ) -> None:
        """Process all available files, or keep running until stopped if ``follow`` is set."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                handler(batch_df, batch_id)

        trigger = (
            {"processingTime": FOLLOW_INTERVAL} if follow else {"availableNow": True}
        )
        query = (
            stream_df.writeStream.outputMode(mode)
            .option("checkpointLocation", self.path("progress"))
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
