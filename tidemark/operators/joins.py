"""Skew-tolerant lookup and as-of joins.

Each join first estimates the size of its smaller side. Up to `spark.tidemark.broadcastLimitBytes`, that side is
broadcast to avoid shuffling the facts; above it, both sides are shuffled with hot keys split across tasks. Detecting
hot keys takes extra scans of the key columns, so facts marked `costly` (the output of another shuffle) are checkpointed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from copy import copy

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tidemark.operators.balance import find_split_points, key_hash_in
from tidemark.operators.ordered import Ordering
from tidemark.session import checkpoint

BROADCAST_LIMIT_SETTING = "spark.tidemark.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

# A broadcast as-of join compares each fact with every version of its key, so longer histories are split into slices.
MAX_VERSIONS_TESTED = 256
VERSIONS_PER_SLICE = 64

# Maximum number of keys to inline in an IN filter, which Parquet can use to skip row groups.
MAX_LISTED_KEYS = 1000

_FIELD_BYTES = 16


def _broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def _field_sizes(schema: StructType, prefix: str = "") -> Iterator[str]:
    for field in schema:
        name = f"{prefix}`{field.name}`"
        yield f"{_FIELD_BYTES}L"
        if isinstance(field.dataType, StructType):
            yield from _field_sizes(field.dataType, f"{name}.")
        elif isinstance(field.dataType, StringType | BinaryType | ArrayType | MapType):
            yield f"zeroifnull(octet_length(string({name})))"


def _estimate_total_bytes(table: DataFrame) -> Column:
    """Return an aggregate expression that estimates the table's in-memory size, erring on the high side."""
    return F.zeroifnull(F.sum(F.expr(" + ".join(_field_sizes(table.schema)))))


class Salting:
    """A salting plan that spreads each hot key of `facts` across tasks in proportion to its share of the rows."""

    def __init__(self, facts: DataFrame, keys: Sequence[str]) -> None:
        hot_keys = find_split_points(facts, keys).hot_keys()
        salt_counts = F.map_from_arrays(
            F.lit(list(hot_keys)).cast("array<bigint>"),
            F.lit(list(hot_keys.values())).cast("array<int>"),
        )
        self._salts = F.when(
            key_hash_in(keys, hot_keys), salt_counts[F.xxhash64(*keys)]
        ).otherwise(1)
        self.join_keys = [*keys, "_salt"]

    def spread(self, facts: DataFrame, spread_by: str) -> DataFrame:
        """Salt each fact by hashing `spread_by`, which should vary within a key. Salts are stable across retries."""
        return facts.withColumn("_salt", F.pmod(F.hash(spread_by), self._salts))

    def join(
        self, salted_facts: DataFrame, table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join salted facts to `table`, replicating its hot-key rows once per salt."""
        replicated = table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), self._salts - 1))
        )
        return salted_facts.join(replicated.hint("merge"), self.join_keys, how).drop(
            "_salt"
        )


class Lookup:
    """A lookup table with few rows per key, materialised once and then joined to facts of any size and skew."""

    def __init__(self, table: DataFrame, *keys: str) -> None:
        self.table = checkpoint(table)
        self.keys = list(keys)
        self.fits_broadcast = self.table.agg(_estimate_total_bytes(table)).first()[
            0
        ] <= _broadcast_limit(table.sparkSession)

    def on(self, *keys: str) -> Lookup:
        """Return a lookup on the same table with different join keys."""
        rekeyed = copy(self)
        rekeyed.keys = list(keys)
        return rekeyed

    def join(
        self,
        facts: DataFrame,
        how: str = "inner",
        spread_by: str = "arrival_seq",
        costly: bool = False,
    ) -> DataFrame:
        """Join with `facts` on the left. `how` may be any join type that drops unmatched lookup rows."""
        if self.fits_broadcast:
            return facts.join(F.broadcast(self.table), self.keys, how)
        facts = checkpoint(facts) if costly else facts
        salting = Salting(facts, self.keys)
        return salting.join(salting.spread(facts, spread_by), self.table, how)


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter a stored table to the rows whose `key` appears in `keys_df`."""
    distinct_keys = keys_df.select(key).dropna().distinct()
    if len(key_rows := distinct_keys.take(MAX_LISTED_KEYS + 1)) <= MAX_LISTED_KEYS:
        return df.filter(F.col(key).isin([value for (value,) in key_rows]))
    return Lookup(distinct_keys, key).join(df, "left_semi", spread_by="*")


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    fact_position: str = "arrival_seq",
    version_position: str = "arrival_seq",
    fact_id: str = "arrival_seq",
    costly: bool = False,
    rank_cols: Sequence[str] = (),
) -> DataFrame:
    """Join each fact to the last-arrived version of its key among those at or before the fact's position.

    Adds `match`, a struct of the version's `arrival_seq` and `value_cols`, or null if there is no match. Null keys never
    match. If `rank_cols` is given, the version with the highest values is chosen and arrival order only breaks ties.
    """
    candidates = versions.dropna(subset=list(keys)).select(
        *keys,
        F.col(version_position).alias("_position"),
        F.struct(*rank_cols, "arrival_seq", *value_cols).alias("match"),
    )
    key_stats = candidates.groupBy(*keys).agg(
        _estimate_total_bytes(candidates).alias("bytes"), F.count("*").alias("versions")
    )
    total_bytes, total_versions, max_versions = (
        key_stats.selectExpr("sum(bytes)", "sum(versions)", "max(versions)")
        .fillna(0)
        .first()
    )
    if total_bytes > _broadcast_limit(facts.sparkSession):
        return _as_of_join_sort_merge(
            checkpoint(facts) if costly else facts,
            candidates,
            keys,
            fact_position,
            fact_id,
        )
    num_slices = (
        total_versions // VERSIONS_PER_SLICE
        if max_versions > MAX_VERSIONS_TESTED
        else 1
    )
    return _as_of_join_broadcast(facts, candidates, keys, fact_position, num_slices)


def _as_of_join_broadcast(
    facts: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    position: str,
    num_slices: int,
) -> DataFrame:
    """Run the as-of join as a broadcast range join on each version's validity interval."""
    key_window = Window.partitionBy(*keys).orderBy("_position")
    intervals = candidates.withColumns(
        {
            "_until": F.lead("_position").over(key_window),
            "match": F.max("match").over(key_window),
        }
    )
    fact_rows = facts.withColumn("_position", F.col(position))
    if num_slices > 1:
        # Every split point is the start of an interval, so no interval crosses a slice boundary.
        split_points = find_split_points(candidates, keys, ["_position"], num_slices)
        is_hot_key = key_hash_in(keys, split_points.hot_keys())
        fact_rows, intervals, keys = (
            split_points.locate(fact_rows, is_hot_key),
            split_points.locate(intervals, is_hot_key),
            [*keys, "_slice"],
        )
    range_condition = F.expr(
        "span._position <= fact._position AND (_until IS NULL OR fact._position < _until)"
    )
    key_conditions = [F.expr(f"fact.{key} <=> span.{key}") for key in keys]
    joined = fact_rows.alias("fact").join(
        F.broadcast(intervals.alias("span")), [*key_conditions, range_condition], "left"
    )
    return joined.select(*(f"fact.{name}" for name in facts.columns), "match")


def _as_of_join_sort_merge(
    facts: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    position: str,
    fact_id: str,
) -> DataFrame:
    """Union both sides and scan each key in order, which is linear even for a key with many facts and versions."""
    fact_rows = facts.withColumns(
        {"_position": F.col(position), "_is_fact": F.lit(True)}
    )
    version_rows = candidates.withColumns(
        {fact_id: F.col("match.arrival_seq"), "_is_fact": F.lit(False)}
    )
    merged = fact_rows.unionByName(version_rows, allowMissingColumns=True)
    ordering = Ordering.balanced(merged, keys, ["_position", "_is_fact", fact_id])
    return (
        ordering.before(merged, match=(F.max, F.col("match")))
        .filter("_is_fact")
        .drop("_position", "_is_fact")
    )
