"""Positions and running values within a key, safe for hot keys.

A window partitioned by entity alone sends every revision of an entity to
one task; one entity may hold a third of the history.  Here the key is split
into buckets of consecutive order values (``order >> bucket_bits``), so no
group holds more than ``2**bucket_bits`` distinct order values.  Local
positions come from a window over (key, bucket); the offsets and carried
values of earlier buckets come from a small per-bucket table that is scanned
per key and joined back on (key, bucket), which spreads a hot key over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kgchron.session import cut_lineage

DEFAULT_BUCKET_BITS = 16


def positions(df: DataFrame, key: str, order: str, flag: Column | None = None,
              last_cols: tuple = (), lag_cols: tuple = (), weight: str | None = None,
              bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Add per-row positions and per-key totals to ``df``.

    ``order`` must be a unique long within the key.  Added columns:

    * ``seq`` - 1-based position of the row within its key by ``order``; with
      ``weight``, one plus the summed weight of the earlier rows;
    * ``n_in_key`` - rows (or summed weight) of the key;
    * ``last_order`` - largest ``order`` of the key;
    * ``prev_flagged`` - when ``flag`` is given, the largest ``order`` of an
      earlier row of the key where ``flag`` holds (null if none), and
      ``last_flagged``, the largest such ``order`` of the whole key;
    * ``last_<c>`` for each of ``last_cols`` - its value on the key's last row;
    * ``prev_<c>`` for each of ``lag_cols`` - its value on the previous row.
    """
    data = df.withColumn("_bucket", F.shiftright(F.col(order), bucket_bits))
    if flag is not None:
        data = data.withColumn("_flag", flag)
    local = Window.partitionBy(key, "_bucket").orderBy(order)
    earlier = local.rowsBetween(Window.unboundedPreceding, -1)
    if weight is None:
        data = data.withColumn("_local", F.row_number().over(local))
    else:
        data = data.withColumn("_local", F.coalesce(F.sum(weight).over(earlier), F.lit(0)) + 1)
    if lag_cols:
        data = data.withColumn("_rn", F.row_number().over(local))
        for c in lag_cols:
            data = data.withColumn(f"_llag_{c}", F.lag(c).over(local))
    if flag is not None:
        data = data.withColumn("_lprev", F.max(F.when(F.col("_flag"), F.col(order))).over(earlier))

    count = F.count(F.lit(1)) if weight is None else F.sum(weight)
    aggs = [count.alias("_n"), F.max(order).alias("_bmax")]
    if flag is not None:
        aggs.append(F.max(F.when(F.col("_flag"), F.col(order))).alias("_bflag"))
    for c in set(last_cols) | set(lag_cols):
        aggs.append(F.max_by(F.col(c), F.col(order)).alias(f"_blast_{c}"))
    per_bucket = data.groupBy(key, "_bucket").agg(*aggs)

    by_bucket = Window.partitionBy(key).orderBy("_bucket")
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(key)
    cols = [
        F.col(key), F.col("_bucket"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(whole).alias("n_in_key"),
        F.max("_bmax").over(whole).alias("last_order"),
    ]
    if flag is not None:
        cols.append(F.max("_bflag").over(before).alias("_carry"))
        cols.append(F.max("_bflag").over(whole).alias("last_flagged"))
    for c in last_cols:
        cols.append(F.max_by(F.col(f"_blast_{c}"), F.col("_bmax")).over(whole).alias(f"last_{c}"))
    for c in lag_cols:
        cols.append(F.lag(f"_blast_{c}").over(by_bucket).alias(f"_carry_{c}"))
    offsets = per_bucket.select(*cols)

    # By a shuffle: Spark guesses the size of ``data`` from compressed files and might send all its rows to every task.
    out = data.hint("merge").join(offsets, [key, "_bucket"], "inner")
    out = out.withColumn("seq", (F.col("_local") + F.col("_offset")).cast("int"))
    drop = ["_bucket", "_local", "_offset"]
    if flag is not None:
        out = out.withColumn("prev_flagged", F.coalesce(F.col("_lprev"), F.col("_carry")))
        drop += ["_flag", "_lprev", "_carry"]
    for c in lag_cols:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_rn") == 1, F.col(f"_carry_{c}"))
                             .otherwise(F.col(f"_llag_{c}")))
        drop += [f"_llag_{c}", f"_carry_{c}"]
    if lag_cols:
        drop.append("_rn")
    return out.drop(*drop)


def dense_positions(df: DataFrame, key: str, order: str,
                    bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Number the distinct ``order`` values of each key 1..n (``pos``) with ``n`` per key.

    Rows sharing an order value share a position; ``df`` keeps its rows.
    """
    distinct = df.select(key, order).distinct()
    numbered = positions(distinct, key, order, bucket_bits=bucket_bits).select(
        key, order, F.col("seq").alias("pos"), F.col("n_in_key").cast("long").alias("n"))
    return df.join(numbered, [key, order], "inner")


def running_sums(df: DataFrame, order: list, weight: str, out: str) -> DataFrame:
    """Add ``out``: the summed ``weight`` of all rows sorting before each row.

    ``order`` (columns or sort expressions) must be unique per row.  Rows are
    range-partitioned by ``order`` from sampled bounds, so a large run of one
    key is split over many tasks; the partitioning is cut with a reliable
    checkpoint so partition ids stay stable, and each row gets its
    partition-local running sum plus the totals of the earlier partitions (a
    table of one row per partition, broadcast by construction).
    """
    spark = df.sparkSession
    n_parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = cut_lineage(df.repartitionByRange(n_parts, *order)
                         .withColumn("_pid", F.spark_partition_id()))
    earlier = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(weight).over(earlier), F.lit(0)))
    sizes = ranged.groupBy("_pid").agg(F.sum(weight).alias("_size"))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(out, F.col("_local") + F.col("_offset"))
            .drop("_pid", "_local", "_offset"))
