"""Run the stages of a streaming job, either until they have caught up or continuously."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass
from itertools import pairwise
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.partitions import awaits_numbers, assign_arrival_seq
from tidemark.session import PARTITIONS_SETTING, shuffle_partitions

TRIGGER_SECONDS = 2

# Number of its own table versions and progress entries a long-running job retains, for slow readers and restarts.
RETAINED_VERSIONS = 100

# Keep window state on disk rather than on the heap. Tracking its row count would add a read to every write.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A query copies the session config at startup, so overrides are applied only while it starts, under this lock.
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class Stage:
    """A single streaming query. Spark can replay the last micro-batch on restart, so `handle` must be idempotent.

    `on_caught_up` is called once the query has committed all its input and stopped. A stage that does not read the
    previous stage's output can set `beside_previous` to run concurrently with it, even under `drain`.
    """

    stream: DataFrame
    handle: Callable[[DataFrame, int], None]
    checkpoint_dir: str
    on_caught_up: Callable[[], None] = lambda: None
    beside_previous: bool = False

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start the query, applying streaming defaults for any config the session has not set."""
        spark = self.stream.sparkSession
        with _QUERY_START_LOCK, ExitStack() as stack:
            for name, value in {
                **_STATE_STORE_CONFIG,
                PARTITIONS_SETTING: shuffle_partitions(spark),
            }.items():
                if spark.conf.get(name, None) is None:
                    spark.conf.set(name, value)
                    stack.callback(spark.conf.unset, name)
            writer = self.stream.writeStream.foreachBatch(
                self._handle_numbered
            ).trigger(**trigger)
            return writer.option("checkpointLocation", self.checkpoint_dir).start()

    def _handle_numbered(self, batch_df: DataFrame, batch_id: int) -> None:
        self.handle(
            (
                assign_arrival_seq(batch_df, batch_id)
                if awaits_numbers(batch_df)
                else batch_df
            ),
            batch_id,
        )


def drain(stages: Sequence[Stage]) -> None:
    """Process all available input, stage by stage, then stop. A later run resumes from the checkpoints."""
    group_starts = [
        index
        for index, stage in enumerate(stages)
        if index == 0 or not stage.beside_previous
    ]
    for start, end in pairwise([*group_starts, len(stages)]):
        with _start_queries(stages[start:end], availableNow=True) as queries:
            for stage, query in zip(stages[start:end], queries):
                query.awaitTermination()
                stage.on_caught_up()


@contextmanager
def _start_queries(
    stages: Sequence[Stage], **trigger: Any
) -> Iterator[list[StreamingQuery]]:
    with ExitStack() as stack:
        queries = []
        for stage in stages:
            queries.append(stage.start(**trigger))
            stack.callback(queries[-1].stop)
        yield queries


def run_concurrently(
    stages: Sequence[Stage], trigger_seconds: int = TRIGGER_SECONDS
) -> AbstractContextManager[list[StreamingQuery]]:
    """Return a context manager that runs all stages concurrently and stops them on exit."""
    return _start_queries(stages, processingTime=f"{trigger_seconds} seconds")


def run_until_caught_up(
    stages: Sequence[Stage], trigger_seconds: int = TRIGGER_SECONDS
) -> None:
    """Like `drain`, but run the stages concurrently with processing-time triggers."""
    with run_concurrently(stages, trigger_seconds) as queries:
        for query in queries:
            query.processAllAvailable()
    for stage in stages:
        stage.on_caught_up()


def run_forever(
    stages: Sequence[Stage], trigger_seconds: int = TRIGGER_SECONDS
) -> None:
    """Run until interrupted. If one stage fails, the others are stopped and its error is raised."""
    with run_concurrently(stages, trigger_seconds) as queries:
        while not any(query.awaitTermination(1) for query in queries):
            continue
