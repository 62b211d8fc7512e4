"""Salted joins for skewed data, where a few keys account for a large share of the rows.

Rows with a hot key are salted to distribute them across partitions, and the matching rows on the other side
are replicated for every salt. No rows are dropped, and a regular join is used when there are no hot keys.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkloom.functions.rows import alias_columns
from linkloom.plans.lots import HashBuckets
from linkloom.plans.scratch import materialize_with_metrics

HOT_KEY_ROWS_SETTING = "spark.linkloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 10_000
MAX_SALTS = 4_000

_log = logging.getLogger(__name__)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count at which a key is worth salting."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def key_hash_isin(key: Sequence[str], hashes: Collection[int]) -> Column:
    """Return a predicate matching rows whose key has one of the given 64-bit hashes."""
    if not hashes:
        return F.lit(False)
    columns = ", ".join(f"`{name}`" for name in key)
    return F.expr(
        f"xxhash64({columns}) IN ({', '.join(f'{value}L' for value in hashes)})"
    )


@dataclass(frozen=True)
class HotKeys:
    """A bounded set of hot keys. `salts` maps each key's 64-bit hash to its number of salts.

    A hash collision only salts an extra key on both sides of a join; it cannot change the result.
    """

    salts: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def from_counts(
        cls,
        counts_df: DataFrame,
        key: Sequence[str],
        count_column: str,
        max_count: int | None = None,
    ) -> HotKeys:
        """Detect hot keys from a table of per-key row counts. Passing `max_count` may avoid the scan.

        With P shuffle partitions, a key outside the P most frequent has fewer rows than an average partition,
        so only those P are candidates. Each gets a power-of-two number of salts proportional to its row count.
        """
        spark = counts_df.sparkSession
        threshold = get_hot_key_threshold(spark)
        if max_count is not None and max_count < threshold:
            return cls()
        num_partitions = get_shuffle_partitions(spark)
        hot_keys_df = counts_df.filter(F.col(count_column) >= threshold).orderBy(
            F.desc(count_column)
        )
        top_keys = (
            hot_keys_df.limit(min(num_partitions, MAX_HOT_KEYS))
            .select(F.xxhash64(*key), count_column)
            .collect()
        )
        # Allow several salts per partition to even out the load when salts hash to the same partition.
        max_salts = min(4 * num_partitions, MAX_SALTS)
        salts = {
            key_hash: min(2 << math.ceil(math.log2(count / threshold)), max_salts)
            for key_hash, count in top_keys
        }
        if salts:
            _log.info(
                "spreading %d hot values of (%s) over %d salts",
                len(salts),
                ", ".join(key),
                sum(salts.values()),
            )
        return cls(salts)

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], row_count: int | None = None
    ) -> HotKeys:
        """Detect hot keys by counting rows per key. Passing the total `row_count` may avoid the scan."""
        return cls.from_counts(df.groupBy(*key).count(), key, "count", row_count)

    def __bool__(self) -> bool:
        return bool(self.salts)

    def holds(self, key: Sequence[str]) -> Column:
        """Return a predicate matching rows with a hot key."""
        return key_hash_isin(key, self.salts)

    def spread(
        self,
        df: DataFrame,
        key: Sequence[str],
        spread_by: Sequence[str | Column],
        salt_column: str = "salt",
    ) -> DataFrame:
        """Add a salt column: a hash of the key and `spread_by` for hot keys, and 0 otherwise."""
        salt = F.pmod(F.xxhash64(*key, *spread_by), self._salt_count(key)).cast("int")
        return df.withColumn(salt_column, F.when(self.holds(key), salt).otherwise(0))

    def replicate(
        self, df: DataFrame, key: Sequence[str], salt_column: str = "salt"
    ) -> DataFrame:
        """Add a salt column, replicating hot-key rows for every salt that `spread` can assign."""
        max_salt = F.when(self.holds(key), self._salt_count(key) - 1).otherwise(0)
        return df.withColumn(salt_column, F.explode(F.sequence(F.lit(0), max_salt)))

    def join(
        self,
        skewed_df: DataFrame,
        lookup_df: DataFrame,
        key: Sequence[str],
        spread_by: Sequence[str],
        how: str = "inner",
        lots: HashBuckets = HashBuckets(),
    ) -> DataFrame:
        """Run a salted equivalent of `skewed_df.join(lookup_df, key, how)` for an inner, left, semi or anti join.

        `spread_by` names columns of `skewed_df` that vary among rows with the same key.
        """
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"a salted join cannot be a {how!r} join")
        if not self:
            return lots.join(skewed_df, lookup_df, key, how)
        salted_df = self.spread(skewed_df, key, spread_by, "_salt")
        return lots.join(
            salted_df, self.replicate(lookup_df, key, "_salt"), [*key, "_salt"], how
        ).drop("_salt")

    def join_ends(
        self,
        pairs: DataFrame,
        nodes: DataFrame,
        endpoints: tuple[str, str],
        how: str = "inner",
        by: Sequence[str] = (),
        extra_spread_by: Sequence[str] = (),
        lots: HashBuckets = HashBuckets(),
    ) -> DataFrame:
        """Join both endpoints of each pair to `nodes` (*by, key, values...), adding `<endpoint>_<value>` columns."""
        value_columns = nodes.columns[len(by) + 1 :]
        for endpoint, other_endpoint in (endpoints, endpoints[::-1]):
            lookup_df = nodes.toDF(
                *by, endpoint, *[f"{endpoint}_{name}" for name in value_columns]
            )
            pairs = self.join(
                pairs,
                lookup_df,
                [*by, endpoint],
                [other_endpoint, *extra_spread_by],
                how,
                lots,
            )
        return pairs

    def _salt_count(self, key: Sequence[str]) -> Column:
        """Return the number of salts for a key that is known to be hot."""
        min_salts, *larger_counts = sorted(set(self.salts.values())) or [1]
        tiers = {
            count: [key_hash for key_hash, n in self.salts.items() if n == count]
            for count in larger_counts
        }
        return F.coalesce(
            *[
                F.when(key_hash_isin(key, hashes), count)
                for count, hashes in tiers.items()
            ],
            F.lit(min_salts),
        )


def with_group_totals(
    df: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    row_count: int | None = None,
    /,
    **aggregates: Column,
) -> DataFrame:
    """Add per-group aggregates to each row without loading a large group into a single task.

    `df` is read twice, so it should be materialized or cheap to recompute. Keys must not be null.
    If the total `row_count` is below the hot key threshold, window functions are used instead.
    """
    if row_count is not None and row_count < get_hot_key_threshold(df.sparkSession):
        return df.withColumns(
            {
                name: agg.over(Window.partitionBy(*key))
                for name, agg in aggregates.items()
            }
        )
    totals_df = df.groupBy(*key).agg(
        F.count("*").alias("_rows"), *alias_columns(aggregates)
    )
    totals_df, metrics = materialize_with_metrics(totals_df, largest=F.max("_rows"))
    hot_keys = HotKeys.from_counts(totals_df, key, "_rows", metrics["largest"] or 0)
    return hot_keys.join(df, totals_df.drop("_rows"), key, spread_by)
