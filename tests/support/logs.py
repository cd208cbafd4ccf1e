"""Write test rows as the Parquet input logs that the library reads."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tidemark.sources import tables

LOG_TABLES = {
    table.name: table
    for table in vars(tables).values()
    if isinstance(table, tables.InputTable)
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(time_of_day: str, day: int = 1) -> datetime:
    """Return a UTC timestamp for the given time and day in January 2024."""
    return datetime.fromisoformat(f"2024-01-{day:02d}T{time_of_day}").replace(
        tzinfo=UTC
    )


def _to_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    columns = {
        name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
        for i, (name, dtype) in enumerate(fields)
    }
    return pa.table(columns)


def create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def make_messages(payloads: Iterable[str | None]) -> list[tuple]:
    """Build messages with null keys, sequence numbers starting at 0, and the same arrival time at noon."""
    return [
        (seq, at("12:00:00.123456"), None, payload)
        for seq, payload in enumerate(payloads)
    ]


def append_log_file(data_dir: Path, name: str, rows: Sequence[tuple]) -> None:
    """Append rows to a log as a new Parquet part file."""
    log_dir = data_dir / f"{name}.parquet"
    log_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, LOG_TABLES[name].schema),
        log_dir / f"part-{len(list(log_dir.iterdir())):04d}.parquet",
    )


def write_logs(data_dir: Path, files: int = 1, **logs: Sequence[tuple]) -> str:
    """Write every log, distributing rows round-robin across files. Omitted logs are written empty."""
    for name in LOG_TABLES:
        for index in range(files):
            append_log_file(data_dir, name, logs.get(name, [])[index::files][::-1])
    return str(data_dir)
