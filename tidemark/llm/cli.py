"""Run a corpus query on a data directory from the command line."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import queries
from tidemark.session import build_session

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    functions = inspect.getmembers(queries, inspect.isfunction)
    return {
        name: query
        for name, query in functions
        if [*inspect.signature(query).parameters] == ["spark", "data_dir"]
    }


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    query: Query | None = None,
) -> None:
    """Run `query`, defaulting to the one named on the command line, and write the result as Parquet."""
    parser = argparse.ArgumentParser(description="Prepare a text corpus for training.")
    if query is None:
        parser.add_argument("name", choices=get_named_queries())
    parser.add_argument(
        "--data", required=True, help="folder that holds the tables as NAME.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the result"
    )
    args = parser.parse_args(argv)
    run_query = query or get_named_queries()[args.name]
    run_query(spark or build_session("tidemark corpus"), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
