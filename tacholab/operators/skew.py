"""A salted join for tables with skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacholab.operators.ordered import rows_per_task

_MAX_SALTED_GROUPS = 10_000


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    count_col: str,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a materialized per-group table, where `groups[count_col]` is the row count for each join key.

    Keys with too many rows for one task are salted by hashing `salt_by`. Only the 10,000 most frequent keys are
    broadcast; any other key accounts for less than 1/10,000 of the rows and is joined without salting.
    """
    max_rows = rows_per_task(df)
    hot_keys = groups.where(F.col(count_col) > max_rows)
    if hot_keys.isEmpty():
        return df.join(groups, key, how)

    hot_keys = hot_keys.groupBy(key).agg(
        F.ceil(F.max(count_col) / max_rows).alias("n_salts")
    )
    hot_keys = F.broadcast(
        hot_keys.orderBy(F.desc("n_salts"), key).limit(_MAX_SALTED_GROUPS)
    )
    n_salts = F.coalesce("n_salts", F.lit(1))
    df = df.join(hot_keys, key, "left").withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), n_salts)
    )
    groups = groups.join(hot_keys, key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        df.drop("n_salts").join(groups.drop("n_salts"), [key, "salt"], how).drop("salt")
    )
