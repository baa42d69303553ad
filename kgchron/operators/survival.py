"""How long statements last before editors remove them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgchron.operators.ordering import running_sums

DAY = 86_400

#: Shares this close above a half count as a half.
ROUNDING = 1e-9


def _sums_within(df: DataFrame, key: str, order: str, weight: str, out: str) -> DataFrame:
    """``out``: the summed ``weight`` of the key's earlier rows; a hot key is spread over many tasks."""
    summed = running_sums(df, [key, order], weight, "_before")
    starts = summed.groupBy(key).agg(F.min("_before").alias("_start"))
    return summed.join(starts, key).withColumn(out, F.col("_before") - F.col("_start")).drop("_before", "_start")


def statement_survival(periods: DataFrame, until) -> DataFrame:
    """Kaplan-Meier estimate per property over ``periods`` (p, from_ts, to_ts).

    A period without ``to_ts`` still stands; its length runs to ``until`` (a
    timestamp) and only says that the triple lasted at least so long.  Periods
    are first counted per property and length in seconds.
    """
    seconds = F.greatest(F.lit(0), F.unix_timestamp(F.coalesce("to_ts", F.lit(until))) - F.unix_timestamp("from_ts"))
    lengths = periods.select("p", seconds.alias("length"), F.col("to_ts").isNotNull().cast("long").alias("ended")).groupBy(
        "p", "length").agg(F.count(F.lit(1)).alias("n"), F.sum("ended").alias("ended"))
    sizes = lengths.groupBy("p").agg(F.sum("n").alias("periods"))
    at_risk = _sums_within(lengths, "p", "length", "n", "shorter").join(sizes, "p").withColumn(
        "at_risk", F.col("periods") - F.col("shorter"))
    # Products become sums of logarithms; a length at which all remaining periods end has none.
    gone = F.col("ended") == F.col("at_risk")
    hazards = at_risk.select("p", "length", "n", "ended", gone.alias("gone"),
                             F.when(gone, 0.0).otherwise(-F.log1p(-F.col("ended") / F.col("at_risk"))).alias("hazard"))
    shares = _sums_within(hazards, "p", "length", "hazard", "earlier").withColumn(
        "share", F.when(F.col("gone"), 0.0).otherwise(F.exp(-F.col("earlier") - F.col("hazard"))))

    def alive(days: int):
        # Shares only fall, so the last one up to then is the smallest.
        return F.coalesce(F.min(F.when(F.col("length") <= days * DAY, F.least("share", F.lit(1.0)))), F.lit(1.0))

    return shares.groupBy("p").agg(
        F.sum("n").alias("periods"), F.sum("ended").alias("ended"), alive(30).alias("alive_30"), alive(365).alias("alive_365"),
        (F.min(F.when(F.col("share") <= 0.5 + ROUNDING, F.col("length"))) / DAY).alias("median_days"))
