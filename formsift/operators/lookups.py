"""Joins with derived lookup tables whose size is only known at runtime.

A lookup such as the most frequent answer per group can be tiny for one survey and huge for another.
Each is measured before choosing a join strategy: small tables are broadcast, and the rest use a
shuffle join that salts hot keys to mitigate skew.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from formsift.functions.sql import prevent_filter_pushdown, named, quoted
from formsift.operators.columns import text_columns
from formsift.operators.sketches import find_heavy_hitters
from formsift.sources.storage import checkpoint

# A table below this size may be broadcast, or sorted by a single task.
SMALL_TABLE_SETTING = "spark.formsift.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 64 << 20

# A key is hot if its rows would fill half a shuffle partition. The minimum share caps the number
# of hot keys.
_LEAST_HOT_SHARE = 2e-5
_MAX_SALTS = 1024
_SALT = "_salt"

# The Bloom filter is stored as one row per 64-bit word. Its false positive rate is about 4% at
# 8 keys per word and a third at 24, beyond which it isn't worth a second scan.
_SCREEN_ROW_BYTES = 32
_KEYS_PER_WORD = 8
_MOST_KEYS_PER_WORD = 24


@dataclass(frozen=True)
class SizedTable:
    """A materialized table with its size and any extra metrics observed while writing it."""

    table: DataFrame
    n_rows: int
    n_bytes: int
    figures: Mapping[str, Any] = field(default_factory=dict)

    @property
    def is_small(self) -> bool:
        """Whether the table is below the session's small-table threshold."""
        return self.n_bytes < _get_broadcast_threshold(self.table)

    def by(self, *keys: str, hot: Sequence[int] | None = None) -> "Lookup":
        """Return the table as a lookup. It must be unique on the join keys."""
        return Lookup(self.table, keys, self.is_small, hot, self.n_rows)

    def hot_keys(
        self, keys: Sequence[str], count_col: str, total: int
    ) -> tuple[int, ...]:
        """Return hot key hashes, given each key's count out of `total` probe-side rows.

        Reading the counts from `count_col` avoids scanning the probe side to detect skew.
        """
        if self.is_small:
            return ()
        is_hot = named(count_col) > max(total * _hot_key_threshold(self.table), 1)
        return tuple(
            row[0]
            for row in self.table.filter(is_hot).selectExpr(_hash(keys)).collect()
        )


@dataclass(frozen=True)
class Lookup:
    """A table with one row per join key, and whether it is small enough to broadcast.

    When known, `hot` holds the hashes of keys that are frequent on the probe side, and `n_keys`
    is the total number of keys.
    """

    table: DataFrame
    keys: tuple[str, ...]
    is_small: bool
    hot: Sequence[int] | None = None
    n_keys: int | None = None


def size_agg(df: DataFrame, condition: Column | None = None) -> Column:
    """Build an aggregate estimating the in-memory bytes of a flat table, or its matching rows."""
    lengths = [
        f"coalesce(octet_length({quoted(name)}), 0)" for name in text_columns(df)
    ]
    size = F.expr(" + ".join([f"{8 * (len(df.columns) + 2)}L", *lengths]))
    return F.coalesce(
        F.sum(size if condition is None else F.when(condition, size)), F.lit(0)
    )


def checkpoint_with_stats(
    df: DataFrame,
    rows: Column | None = None,
    columns: Sequence[str] = (),
    **extra_aggs: Column,
) -> SizedTable:
    """Checkpoint a DataFrame, computing its size and the given aggregates in the same pass.

    The optional `rows` filter and `columns` projection limit what is stored and sized. The extra
    aggregates are still computed over the full input.
    """
    rows = F.lit(True) if rows is None else rows
    columns = [quoted(name) for name in columns] or ["*"]
    size = size_agg(df.selectExpr(*columns), rows)
    aggs = {"n_rows": F.count_if(rows), "n_bytes": size, **extra_aggs}
    observation = Observation()
    observed = df.observe(observation, *[agg.alias(name) for name, agg in aggs.items()])
    table = checkpoint(observed.filter(rows).selectExpr(*columns))
    stats = observation.get
    return SizedTable(table, stats.pop("n_rows"), stats.pop("n_bytes"), stats)


def join_lookups(
    rows: DataFrame, *lookups: Lookup, needed: Column | None = None
) -> DataFrame:
    """Left join the lookups onto `rows`. Added columns are null for unmatched or null keys.

    `needed` is an optional predicate selecting the rows that use the added columns, and must not
    evaluate to null. Other rows bypass any shuffle, and their added values are unspecified.
    """
    if needed is None or all(lookup.is_small for lookup in lookups):
        return _join(rows, lookups, "left")
    joined = _join(rows.filter(needed), lookups, "left")
    return joined.unionByName(rows.filter(~needed), allowMissingColumns=True)


def semi_join(rows: DataFrame, lookup: Lookup) -> DataFrame:
    """Return the rows whose key is in the lookup."""
    return _join(rows, [lookup], "left_semi")


def split_by_match(rows: DataFrame, lookup: Lookup) -> tuple[DataFrame, DataFrame]:
    """Split rows into (matched, unmatched) by whether their key is in the lookup.

    If the lookup is too large to broadcast but a Bloom filter of its keys isn't, only the rows
    that pass the filter are shuffled. The result is always exact.
    """
    n_words = _screen_words(lookup)
    if not n_words:
        return _split_by_join(rows, lookup)
    if lookup.hot is None:
        lookup = replace(
            lookup, hot=_estimate_hot_keys(rows, [lookup.keys])[lookup.keys]
        )
    candidates, non_candidates = _split_by_bloom_filter(rows, lookup, n_words)
    matched, false_positives = _split_by_join(candidates, lookup)
    return matched, false_positives.union(non_candidates)


def hot_key_depth(rows: DataFrame, keys: Sequence[str], n_tasks: int) -> Column:
    """Return the length of a row's longest key prefix whose group would overload one task.

    A group overloads a task if it has more than about 1 / `n_tasks` of the rows.
    """
    prefixes = [keys[: i + 1] for i in range(len(keys))]
    hashes = f"CAST(array({', '.join(map(_hash, prefixes))}) AS ARRAY<BIGINT>)"
    hashed = rows.selectExpr(f"posexplode({hashes}) AS (column_name, answer)")
    min_share = max(1 / n_tasks, _LEAST_HOT_SHARE)
    heavy_hitters = find_heavy_hitters(hashed, min_share, min_share / 4).collect()
    depth_cases = [
        F.when(
            ~_hash_in(
                prefix, [row.answer for row in heavy_hitters if row.column_name == i]
            ),
            i,
        )
        for i, prefix in enumerate(prefixes)
    ]
    return F.coalesce(*depth_cases, F.lit(len(keys)))


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(SMALL_TABLE_SETTING, str(DEFAULT_SMALL_TABLE_BYTES))
    )


def _screen_words(lookup: Lookup) -> int:
    """Return the word count for a broadcastable Bloom filter, or 0 if none would help."""
    if lookup.is_small or not lookup.n_keys:
        return 0
    max_words = _get_broadcast_threshold(lookup.table) // _SCREEN_ROW_BYTES
    if lookup.n_keys > max_words * _MOST_KEYS_PER_WORD:
        return 0
    return min(max_words, -(-lookup.n_keys // _KEYS_PER_WORD))


def _split_by_bloom_filter(
    rows: DataFrame, lookup: Lookup, n_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches using a Bloom filter."""
    key_hash = _hash(lookup.keys)
    word_idx = F.expr(f"({key_hash} >>> 18) % {n_words}")
    mask = " | ".join(
        f"shiftleft(1L, int(({key_hash} >>> {shift}) & 63))" for shift in (0, 6, 12)
    )
    bloom_df = lookup.table.groupBy(word_idx.alias("_word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    joined = rows.withColumn("_word", word_idx).join(
        F.broadcast(bloom_df), "_word", "left"
    )
    # Check hot keys exactly, since a false positive on one would shuffle much of the table.
    present = (
        lookup.table.filter(_hash_in(lookup.keys, lookup.hot))
        .selectExpr(key_hash)
        .collect()
    )
    absent = sorted(set(lookup.hot) - {row[0] for row in present})
    may_match = F.expr(f"(({mask}) & ~coalesce(_bits, 0L)) = 0") & ~_hash_in(
        lookup.keys, absent
    )
    cols = list(map(quoted, rows.columns))
    return joined.filter(may_match).selectExpr(*cols), joined.filter(
        ~may_match
    ).selectExpr(*cols)


def _split_by_join(rows: DataFrame, lookup: Lookup) -> tuple[DataFrame, DataFrame]:
    keys = lookup.table.select(*map(named, lookup.keys), F.lit(True).alias("_is_key"))
    # Prevent filter pushdown so that both outputs reuse the same broadcast or shuffle.
    joined = join_lookups(rows, replace(lookup, table=keys)).select(
        *map(named, rows.columns),
        prevent_filter_pushdown(F.isnotnull("_is_key")).alias("_found"),
    )
    return joined.filter("_found").drop("_found"), joined.filter("NOT _found").drop(
        "_found"
    )


def _join(rows: DataFrame, lookups: Sequence[Lookup], how: str) -> DataFrame:
    keys_to_estimate = [
        lookup.keys for lookup in lookups if not lookup.is_small and lookup.hot is None
    ]
    estimated_hot_keys = _estimate_hot_keys(rows, keys_to_estimate)
    joined = rows
    for lookup in lookups:
        if lookup.is_small:
            joined = joined.join(F.broadcast(lookup.table), list(lookup.keys), how)
        else:
            is_hot = _hash_in(
                lookup.keys, estimated_hot_keys.get(lookup.keys, lookup.hot)
            )
            joined = _salted_join(joined, lookup, is_hot, how)
    # Restore the column order, since a join moves its keys to the front.
    return joined.selectExpr(*map(quoted, dict.fromkeys(rows.columns + joined.columns)))


def _hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, keys))})"


def _hash_in(keys: Sequence[str], hashes: Sequence[int]) -> Column:
    in_list = ", ".join(f"{value}L" for value in hashes)
    return F.expr(f"{_hash(keys)} IN ({in_list})" if in_list else "false")


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _hot_key_threshold(df: DataFrame) -> float:
    return max(0.5 / _get_shuffle_partitions(df), _LEAST_HOT_SHARE)


def _estimate_hot_keys(
    rows: DataFrame, key_sets: Sequence[tuple[str, ...]]
) -> dict[tuple[str, ...], list[int]]:
    """Return all hot key hashes for each set of key columns, with few false positives.

    Uses a bounded-size sketch in a single pass over the key columns.
    """
    if not key_sets:
        return {}
    hashes = ", ".join(map(_hash, key_sets))
    hashed = rows.selectExpr(f"posexplode(array({hashes})) AS (column_name, answer)")
    heavy_hitters = find_heavy_hitters(
        hashed, _hot_key_threshold(rows), _hot_key_threshold(rows) / 4
    ).collect()
    return {
        keys: [row.answer for row in heavy_hitters if row.column_name == i]
        for i, keys in enumerate(key_sets)
    }


def _salted_join(
    rows: DataFrame, lookup: Lookup, is_hot: Column, how: str
) -> DataFrame:
    """Join with hot keys salted across tasks, replicating their lookup rows for each salt.

    The salt is derived from the input partition id rather than a random value, so a task retried
    after executor loss sends every row to the same shuffle partition.
    """
    n_salts = min(_get_shuffle_partitions(rows), _MAX_SALTS)
    max_salt = F.when(is_hot, n_salts - 1).otherwise(0)
    salted = rows.withColumn(_SALT, F.spark_partition_id() % (max_salt + 1))
    replicated = lookup.table.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), max_salt))
    )
    return salted.join(replicated.hint("merge"), [*lookup.keys, _SALT], how).drop(_SALT)
