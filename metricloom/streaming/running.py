"""Helpers to start, drain and stop the queries of a streaming job."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_POLL_INTERVAL_SECONDS = 5


@dataclass(frozen=True)
class RunningJob:
    """A handle to a job's streaming queries. Stops them on exit when used as a context manager."""

    queries: Sequence[StreamingQuery]

    def catch_up(self) -> None:
        """Block until all available input files have been processed."""
        for query in self.queries:
            query.processAllAvailable()

    def run_forever(self) -> None:
        """Block until any query terminates, raising its exception if it failed."""
        while not any(
            query.awaitTermination(_POLL_INTERVAL_SECONDS) for query in self.queries
        ):
            continue

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def __enter__(self) -> "RunningJob":
        return self

    def __exit__(self, *_) -> None:
        self.stop()


def create_checkpointed_writer(
    stream: DataFrame, output_dir: str, name: str
) -> DataStreamWriter:
    """Create a stream writer that checkpoints to ``<output_dir>/checkpoints/<name>``."""
    return stream.writeStream.option(
        "checkpointLocation", f"{output_dir}/checkpoints/{name}"
    )


def start_foreach_batch(
    stream: DataFrame,
    output_dir: str,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> RunningJob:
    """Start a job that passes each micro-batch and its id to ``process_batch``, which must be idempotent."""
    return RunningJob(
        [
            create_checkpointed_writer(stream, output_dir, name)
            .foreachBatch(process_batch)
            .start()
        ]
    )
