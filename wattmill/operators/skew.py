"""A salted join for skewed data, where a few join keys account for most of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

MAX_HOT_KEYS = 20_000
MIN_ROWS_PER_SALT = 100


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_source: Column | str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, salting each hot key in proportion to its row count.

    A key is hot if its row count exceeds both ``1 / MAX_HOT_KEYS`` of the total and `MIN_ROWS_PER_SALT`. There
    are therefore at most `MAX_HOT_KEYS` hot keys, which bounds the size of the only broadcast. Their lookup
    rows are replicated once per salt.

    Args:
        salt_source: A column of ``df`` that is hashed to derive the salt. It should vary within a key.
        how: The join type: inner, left, semi or anti.
        sizes: The join keys with their row ``count``, if already computed.
    """
    join_keys = list(join_keys)
    sizes = df.groupBy(*join_keys).count() if sizes is None else sizes
    rows_per_salt = sizes.select(
        greatest(F.sum("count") / MAX_HOT_KEYS, lit(MIN_ROWS_PER_SALT))
    ).scalar()
    hot_keys_df = broadcast(
        sizes.select(
            *join_keys, ceil(col("count") / rows_per_salt).alias("_salts")
        ).filter("_salts > 1")
    )
    n_salts = coalesce("_salts", lit(1))
    salted_df = df.join(hot_keys_df, join_keys, "left").withColumn(
        "_salt", pmod(xxhash64(salt_source), n_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, join_keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )
