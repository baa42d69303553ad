"""Rank helpers shared by the leaderboards and percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kgchron.operators.ordering import running_sums


def average_rank_percentile(df: DataFrame, value: str, out: str = "percentile") -> DataFrame:
    """``(rank + (ties - 1) / 2) / n`` of ``value``, rank 1 for the smallest.

    Computed on the value-frequency table (one row per distinct value) and
    joined back.  The count of smaller values is a range-partitioned running
    sum, so no single task orders all distinct values; ``n`` is a scalar
    subquery over the same table.
    """
    freq = df.groupBy(value).agg(F.count(F.lit(1)).alias("_ties"))
    freq = running_sums(freq, [F.col(value)], "_ties", "_below")
    total = freq.agg(F.sum("_ties")).scalar()
    freq = freq.select(value, ((F.col("_below") + 1 + (F.col("_ties") - 1) / 2.0) / total).alias(out))
    return df.join(freq, value, "left")


def top_k(df: DataFrame, k: int, order: list, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` becomes a per-partition top-k merged once; the
    numbering window then only sees those ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_key_salted(df: DataFrame, key: list, order: list, k: int, salt, buckets: int = 32,
                         rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows per key by ``order``, ranked in two phases.

    Rows are first ranked within (key, salt % buckets) and cut at ``k``, then
    only the surviving candidates (at most ``k * buckets`` per key) are
    ranked per key, so a key holding a large share of the rows never sorts
    all of them in one task.  ``salt`` is a long column spreading the rows.
    """
    salted = df.withColumn("_salt", salt % buckets)
    pre = Window.partitionBy(*key, "_salt").orderBy(*order)
    cut = salted.withColumn("_r", F.row_number().over(pre)).filter(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*key).orderBy(*order)
    ranked = cut.withColumn("_r", F.row_number().over(final)).filter(F.col("_r") <= k)
    return ranked.withColumnRenamed("_r", rank_col) if rank_col else ranked.drop("_r")
