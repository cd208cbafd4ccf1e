"""Parquet outputs that stay consistent when a write is interrupted or retried.

Every output writes new files to a unique path and commits them with a single rename. The requirements are the same as
for Spark's own streaming checkpoints: storage with atomic rename, and one writer at a time.
"""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Callable, Collection, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.instants import utc_date
from tidemark.session import cached
from tidemark.sources.files import Journal, Location
from tidemark.sources.tables import stream_parquet

# Number of hash buckets for a new keyed table. A point lookup reads a single bucket.
BUCKETS_SETTING = "spark.tidemark.keyBuckets"
DEFAULT_BUCKETS = 8
LAYERS_PER_COMPACTION = 8

# Number of tasks each output partition is salted across, before AQE coalesces small tasks and splits large ones.
WRITERS_PER_PARTITION = 8


class Split(NamedTuple):
    """A partition spec: the partition column's name and a date or integer expression that derives it from each row."""

    name: str
    value: Column

    @classmethod
    def by_date(cls, name: str, timestamp_col: str) -> Split:
        return cls(name, utc_date(timestamp_col))

    @classmethod
    def by_key(cls, key: Column | str, num_buckets: int) -> Split:
        return cls("bucket", F.pmod(F.xxhash64(key), F.lit(num_buckets)))


class MergeSpec(NamedTuple):
    """An order-independent rule for merging rows that share a key.

    Columns in `summed` are summed. The rest come from the row with the highest `newest_by` value, or each take their
    own maximum if `newest_by` is not set.
    """

    keys: Sequence[str]
    newest_by: str | None = None
    summed: Sequence[str] = ()

    def apply(self, rows: DataFrame) -> DataFrame:
        value_cols = [
            name for name in rows.columns if name not in (*self.keys, *self.summed)
        ]
        if self.newest_by:
            row_agg = F.max_by(F.struct(*value_cols), self.newest_by)
        else:
            row_agg = F.struct(*(F.max(name).alias(name) for name in value_cols))
        merged = rows.groupBy(*self.keys).agg(
            row_agg.alias("_row"), *(F.sum(name).alias(name) for name in self.summed)
        )
        return merged.select(
            *(f"_row.{name}" if name in value_cols else name for name in rows.columns)
        )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    return (
        spark.range(1)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


def _write(
    rows: DataFrame,
    empty_df: DataFrame,
    split: Split | None,
    folder: Location,
    sort_by: Sequence[str] = (),
) -> None:
    """Write `rows` to a new directory with the columns of `empty_df`, in a few evenly sized files if partitioned."""
    rows = empty_df.unionByName(rows.select(empty_df.columns))
    if split is None:
        rows.write.parquet(folder.path)
        return
    salt = F.pmod(F.xxhash64(*empty_df.columns), F.lit(WRITERS_PER_PARTITION))
    salted = rows.withColumns({split.name: split.value, "_writer": salt}).hint(
        "rebalance", split.name, "_writer"
    )
    salted.drop("_writer").sortWithinPartitions(split.name, *sort_by).write.partitionBy(
        split.name
    ).parquet(folder.path)


def _bind_to_streaming_query(folder: Location) -> None:
    """Bind an output to the active streaming query, raising an error if another query owns it.

    A query with a new checkpoint restarts its batch IDs at 0, so its batches would be skipped as already written.
    """
    query_id = folder.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    owner_file = folder / "_stream.json"
    if query_id and not owner_file.exists():
        owner_file.create_json(query_id)
    elif query_id and owner_file.read_json() != query_id:
        raise RuntimeError(
            f"{folder.path} belongs to another stream; resume with that one's state or use a new output"
        )


class BatchLog:
    """An append-only table with one directory per micro-batch. Appends are idempotent per batch ID."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, split: Split | None = None
    ) -> None:
        self._folder = Location(spark, path)
        self._schema = schema
        self._empty = empty_dataframe(spark, schema)
        self._split = split
        self._own_batches: dict[int, Location] = {}

    def batches(self) -> list[int]:
        return [int(name.removeprefix("batch=")) for name in self._folder.names()]

    def __contains__(self, batch_id: int) -> bool:
        return self._batch(batch_id).exists()

    def append(self, rows: DataFrame, batch_id: int) -> None:
        _bind_to_streaming_query(self._folder)
        if batch_id not in self:
            staging_dir = self._folder / f"_draft-{uuid.uuid4().hex}"
            _write(rows, self._empty, self._split, staging_dir)
            staging_dir.publish_as(self._batch(batch_id))
            self._own_batches[batch_id] = self._batch(batch_id)

    def discard(self, batch_id: int) -> None:
        """Delete a batch that is no longer needed, but only if this writer appended it."""
        if batch_id in self._own_batches:
            self._own_batches.pop(batch_id).remove()

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the whole log or a single batch. A partitioned log includes its partition column for pruning."""
        folder = self._folder if batch_id is None else self._batch(batch_id)
        if not folder.exists():
            return self._empty
        return folder.spark.read.schema(self._schema).parquet(folder.path).drop("batch")

    def stream(self) -> DataFrame:
        """Read the log as a stream. Each micro-batch consumes all newly appended batches in full."""
        self._folder.make_folder()
        return stream_parquet(self._folder.spark, self._folder.path, self._schema)

    def _batch(self, batch_id: int) -> Location:
        return self._folder / f"batch={batch_id:012d}"


class _VersionedTableBase:
    """Base class for tables that commit each version atomically, so readers never see a partial update.

    A version is a journal entry that lists its data directories, plus a `note` in which a job records its progress.
    All versions stay readable, unless a long-running job sets `keep` to retain only that many of its own versions.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keep: int | None
    ) -> None:
        self._data = Location(spark, path) / "data"
        self._journal = Journal(spark, f"{path}/versions", keep)
        self._schema = schema
        self._empty = empty_dataframe(spark, schema)
        self._own_writes: dict[str, Location] = {}
        self._writes_in_use: deque[set[str]] = deque(maxlen=keep)

    def versions(self) -> list[int]:
        return self._journal.numbers()

    def note(self, version: int | None = None) -> dict[str, Any]:
        return self._entry(version).get("note", {})

    def has_applied(self, batch_id: int) -> bool:
        """Return whether the latest version's note records this micro-batch, or a later one, as its `batch_id`."""
        _bind_to_streaming_query(self._data)
        return self.note().get("batch_id", -1) >= batch_id

    def _entry(self, version: int | None = None) -> dict[str, Any]:
        return self._journal.last() if version is None else self._journal.entry(version)

    def _read(self, paths: Sequence[str]) -> DataFrame:
        return (
            self._data.spark.read.schema(self._schema).parquet(*paths)
            if paths
            else self._empty
        )

    def _write(
        self, rows: DataFrame, split: Split | None, sort_by: Sequence[str] = ()
    ) -> tuple[str, Location]:
        write_id = uuid.uuid4().hex
        _write(rows, self._empty, split, self._data / write_id, sort_by)
        self._own_writes[write_id] = self._data / write_id
        return write_id, self._own_writes[write_id]

    def _add_version(self, entry: dict[str, Any], write_ids: set[str]) -> None:
        self._journal.add(
            max(self.versions(), default=0) + 1, {"schema": self._schema, **entry}
        )
        self._writes_in_use.append(write_ids)
        for unreferenced_id in self._own_writes.keys() - set().union(
            *self._writes_in_use
        ):
            self._own_writes.pop(unreferenced_id).remove()


class VersionedTable(_VersionedTableBase):
    """A table that batch jobs overwrite in full or by partition. Unchanged partitions are shared between versions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        split: Split | None = None,
        keep: int | None = None,
    ) -> None:
        super().__init__(spark, path, schema, keep)
        self._split = split

    def folders(
        self, version: int | None = None, parts: Collection[Any] | None = None
    ) -> list[str]:
        """Return the data paths of a version (default: latest), optionally filtered to the given partition values."""
        partition_values = None if parts is None else set(map(str, parts))
        return [
            f"{self._data.path}/{write_id}/{part}"
            for part, write_id in self._entry(version).get("parts", {}).items()
            if partition_values is None or part.partition("=")[2] in partition_values
        ]

    def read(
        self, version: int | None = None, parts: Collection[Any] | None = None
    ) -> DataFrame:
        """Read the paths returned by `folders`. The result is empty before the first write."""
        return self._read(self.folders(version, parts))

    def read_history(self, parts: Collection[Any]) -> DataFrame:
        """Read the given partitions across all versions."""
        return self._read(
            sorted(
                {
                    path
                    for version in self.versions()
                    for path in self.folders(version, parts)
                }
            )
        )

    def replace(self, rows: DataFrame, **note: Any) -> None:
        """Overwrite the whole table with `rows`."""
        self._commit(self._write_parts(rows), note)

    def replace_parts(
        self, rows: DataFrame, parts: Collection[Any] | None = None, **note: Any
    ) -> None:
        """Overwrite the given partitions with `rows`, which must belong to them, and leave the rest unchanged.

        If `parts` is omitted, `rows` must cover every existing partition. Otherwise the input is only a subset of the
        data and its boundary partitions would be incomplete, so a `ValueError` is raised and nothing is committed.
        """
        targets = {f"{self._split.name}={part}" for part in parts or ()}
        existing = self._current_parts()
        written = self._write_parts(rows)
        if parts is None and (missing := existing.keys() - written.keys()):
            raise ValueError(
                f"the rows do not cover {min(missing)}; name the parts to replace"
            )
        self._commit(
            {
                part: write_id
                for part, write_id in existing.items()
                if part not in targets
            }
            | written,
            note,
        )

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        **note: Any,
    ) -> None:
        """Upsert by applying `merge_fn` to the existing rows plus `updates`. Only affected partitions are rewritten."""
        retained = self._current_parts()
        if not retained or self._split is None:
            self.replace(
                merge_fn(self.read().unionByName(updates.select(self._empty.columns))),
                **note,
            )
            return
        with cached(updates.select(self._empty.columns)) as rows:
            affected = rows.agg(
                F.collect_set(self._split.value.cast("string"))
            ).first()[0]
            for part in affected:
                retained.pop(f"{self._split.name}={part}", None)
            self._commit(
                retained
                | self._write_parts(
                    merge_fn(self.read(parts=affected).unionByName(rows))
                ),
                note,
            )

    def _current_parts(self) -> dict[str, str]:
        """Map each partition to its write ID. Partitions can only be reused by a writer with the same partitioning."""
        parts = self._entry().get("parts", {})
        if any(
            part.partition("=")[0] != (self._split.name if self._split else "")
            for part in parts
        ):
            raise ValueError(
                f"the table in {self._data.path} was written with a different split"
            )
        return parts

    def _write_parts(self, rows: DataFrame) -> dict[str, str]:
        write_id, folder = self._write(rows, self._split)
        return dict.fromkeys(folder.names() if self._split else [""], write_id)

    def _commit(self, parts: dict[str, str], note: dict[str, Any]) -> None:
        self._add_version({"parts": parts, "note": note}, set(parts.values()))


class KeyedTable(_VersionedTableBase):
    """A merge-on-read table with one row per key. Streaming upsert cost scales with batch size, not table size.

    An upsert writes only its own rows, as a new layer, and readers merge the layers. Once `LAYERS_PER_COMPACTION`
    layers of similar size accumulate they are compacted into one, so write amplification is logarithmic. Each layer
    is hash-bucketed by the first key column and sorted, so a point lookup scans little data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeSpec,
        keep: int | None = None,
    ) -> None:
        super().__init__(spark, path, schema, keep)
        if "parts" in (entry := self._entry()):
            raise ValueError(f"{path} holds a table that is not keyed")
        self._merge = merge
        self._buckets = entry.get("buckets") or int(
            spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )

    def read(self, version: int | None = None) -> DataFrame:
        layers = self._layers(version)
        return (
            self.merged(self._read_layers(layers))
            if len(layers) > 1
            else self._read_layers(layers)
        )

    def read_key(self, value: Column) -> DataFrame:
        """Return the rows whose first key column equals the constant `value`, scanning only its bucket."""
        bucket = (
            self._data.spark.range(0, 1, 1, 1)
            .select(Split.by_key(value, self._buckets).value)
            .first()[0]
        )
        rows = self._read_layers(self._layers(), f"bucket={bucket}")
        return self.merged(rows.filter(F.col(self._merge.keys[0]) == value))

    def changes(self) -> DataFrame:
        """Return the unmerged rows of all layers, so callers can filter by key before calling `merged`."""
        return self._read_layers(self._layers())

    def merged(self, rows: DataFrame) -> DataFrame:
        return self._merge.apply(
            self._empty.unionByName(rows.select(self._empty.columns))
        )

    def upsert(
        self,
        rows: DataFrame,
        prune_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        **note: Any,
    ) -> None:
        """Upsert `rows` into the table. During compaction, `prune_fn` may drop rows that are no longer needed."""
        layers = [*self._layers(), *self._write_layer(self.merged(rows))]
        sizes = [layer["bytes"] for layer in layers]
        compact_from = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(layers),
        )
        if len(layers) - compact_from >= LAYERS_PER_COMPACTION:
            layers[compact_from:] = self._write_layer(
                prune_fn(self.merged(self._read_layers(layers[compact_from:])))
            )
        entry = {
            "merge": self._merge,
            "buckets": self._buckets,
            "layers": layers,
            "note": note,
        }
        self._add_version(entry, {layer["write"] for layer in layers})

    def _layers(self, version: int | None = None) -> list[dict[str, Any]]:
        return self._entry(version).get("layers", [])

    def _read_layers(
        self, layers: list[dict[str, Any]], bucket: str | None = None
    ) -> DataFrame:
        folders = (
            (layer["write"], part)
            for layer in layers
            for part in layer["parts"]
            if bucket in (None, part)
        )
        return self._read(
            [f"{self._data.path}/{write_id}/{part}" for write_id, part in folders]
        )

    def _write_layer(self, rows: DataFrame) -> list[dict[str, Any]]:
        """Write `rows` as a new layer and return its metadata in a list, which is empty if there are no rows."""
        write_id, folder = self._write(
            rows, Split.by_key(self._merge.keys[0], self._buckets), self._merge.keys
        )
        return (
            [{"write": write_id, "parts": parts, "bytes": folder.size()}]
            if (parts := folder.names())
            else []
        )


def open_table(spark: SparkSession, path: str) -> VersionedTable | KeyedTable:
    """Open an existing table for reading."""
    entry = Journal(spark, f"{path}/versions").last()
    if not entry:
        raise FileNotFoundError(f"no table has been written to {path}")
    if "merge" in entry:
        return KeyedTable(spark, path, entry["schema"], MergeSpec(*entry["merge"]))
    return VersionedTable(spark, path, entry["schema"])
