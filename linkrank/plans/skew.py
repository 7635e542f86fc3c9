"""Salted joins for tables with skewed join keys.

A hot key is split into salt buckets (*pieces*): its rows on the large side are assigned to buckets by
hash, and its rows on the other side are replicated once per bucket. Unlike a random salt, a hash-based
salt is deterministic across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from linkrank.plans.lineage import checkpoint_reliably

ROWS_PER_PIECE_SETTING = "spark.linkrank.rowsPerPiece"
DEFAULT_ROWS_PER_PIECE = 50_000

# Maximum number of hot keys to broadcast. Any key beyond this limit accounts for less than a
# millionth of the rows and is joined without salting.
MAX_HOT_KEYS = 1_000_000

# Keys such as titles have variable width, so the hot key list is also capped in bytes.
MAX_HOT_KEY_BYTES = 64 * 2**20

# Maximum size of other broadcast tables, as rows times columns.
MAX_BROADCAST_IDS = 2_000_000

# Expected number of sampled rows for a key that fills one salt bucket.
SAMPLES_PER_PIECE = 200

# This many salt buckets per shuffle partition spread a key evenly; more would only add replication.
PIECES_PER_PARTITION = 8

# The `fan_out` to assume for self-joins.
SELF_JOIN_FAN_OUT = 50


def rows_per_piece(spark: SparkSession) -> int:
    """Return the row count above which a key is salted."""
    return int(spark.conf.get(ROWS_PER_PIECE_SETTING, str(DEFAULT_ROWS_PER_PIECE)))


def find_hot_keys(
    key_counts: DataFrame, keys: Sequence[str], bucket_size: float
) -> DataFrame:
    """Return the keys whose ``count`` exceeds ``bucket_size``, with their number of salt buckets as ``pieces``."""
    return (
        key_counts.filter(col("count") > bucket_size)
        .orderBy(desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, ceil(col("count") / bucket_size).alias("pieces"))
    )


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of fixed-width ids if it is small enough; else return it as is."""
    return (
        broadcast(ids) if ids.count() * len(ids.columns) <= MAX_BROADCAST_IDS else ids
    )


def salt_hot_keys(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the salt column ``piece``: a hash-based bucket for rows with a hot key, and 0 for all others."""
    salt = coalesce(pmod(xxhash64(*rows.columns), "pieces"), lit(0))
    return rows.join(broadcast(hot_keys), list(keys), "left").select(
        *rows.columns, salt.alias("piece")
    )


def replicate_hot_keys(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the salt column ``piece``, replicating each row with a hot key once per salt bucket."""
    salt = explode(sequence(lit(0), coalesce("pieces", lit(1)) - 1))
    return rows.join(broadcast(hot_keys), list(keys), "left").select(
        *rows.columns, salt.alias("piece")
    )


def skew_join(
    large_df: DataFrame,
    other_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    fan_out: int = 1,
) -> DataFrame:
    """Equi-join two tables, salting the hot keys of ``large_df``. ``how`` is inner, left, left_semi or left_anti.

    Adaptive query execution splits a skewed join only when both inputs come directly from a shuffle, which
    is not the case for the aggregates joined here. Hot keys are detected by sampling instead; the sample
    affects only partitioning, never the join result. ``large_df`` is read twice, so it should be materialized.
    ``fan_out`` is the expected number of matches per row, and shrinks the salt buckets accordingly.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return salted_join(
        large_df, other_df, keys, how, sample_hot_keys(large_df.select(*keys), fan_out)
    )


def join_endpoints(links: DataFrame, pages: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``pages`` to both endpoints of each link, adding its columns as ``src_<name>`` and ``dst_<name>``.

    This is equivalent to a :func:`skew_join` on each endpoint. Both inputs are read twice.
    """
    hot_keys = sample_hot_keys(
        links.select(explode(array("src", "dst")).alias("page_id"))
    )
    for endpoint in ("src", "dst"):
        renames = {
            name: endpoint if name == "page_id" else f"{endpoint}_{name}"
            for name in pages.columns
        }
        hot_endpoints = (
            None
            if hot_keys is None
            else hot_keys.withColumnRenamed("page_id", endpoint)
        )
        links = salted_join(
            links, pages.withColumnsRenamed(renames), [endpoint], how, hot_endpoints
        )
    return links


def sample_hot_keys(keys_df: DataFrame, fan_out: int = 1) -> DataFrame | None:
    """Sample ``keys_df`` and return its hot keys with their salt bucket counts (``pieces``), or None if none are found."""
    bucket_size = max(1, rows_per_piece(keys_df.sparkSession) // fan_out)
    fraction = min(1.0, SAMPLES_PER_PIECE / bucket_size)
    key_counts = keys_df.sample(fraction, seed=0).groupBy(*keys_df.columns).count()
    key_bytes = octet_length(struct(*keys_df.columns).cast("string"))
    key_widths = key_counts.filter(col("count") > bucket_size * fraction).select(
        key_bytes.alias("bytes")
    )
    if (widest_key := key_widths.orderBy(desc("bytes")).first()) is None:
        return None
    max_buckets = PIECES_PER_PARTITION * int(
        keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = find_hot_keys(key_counts, keys_df.columns, bucket_size * fraction).limit(
        MAX_HOT_KEY_BYTES // widest_key.bytes
    )
    return checkpoint_reliably(
        hot_keys.withColumn("pieces", least("pieces", lit(max_buckets)))
    )


def salted_join(
    large_df: DataFrame,
    other_df: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: DataFrame | None,
) -> DataFrame:
    """Equi-join two tables, salting the keys in ``hot_keys`` if there are any."""
    if hot_keys is None:
        return large_df.join(other_df, keys, how)
    salted_df = salt_hot_keys(large_df, hot_keys, keys)
    replicated_df = replicate_hot_keys(other_df, hot_keys, keys)
    return salted_df.join(replicated_df, [*keys, "piece"], how).drop("piece")
