"""The whole exploration of an edit history in one job, with all its tables stored.

The history is diffed once for all tables.  A run writes into a folder of its
own and is entered in the list of runs when it is complete, so readers see either
the earlier run's tables or all of the new ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgchron.operators import analytics as A
from kgchron.operators import conflict as C
from kgchron.operators import history as H
from kgchron.plans.analysis import CLASS_PROPERTY_COLUMNS, ENTITY_STATS_COLUMNS
from kgchron.plans.catalog import output_folder
from kgchron.session import cut_lineage
from kgchron.sources import tables as T

#: Result tables and the column that their summary adds up.
SUMMED = {
    "op_descriptives": "mean",
    "class_coverage": "indexed_instances",
    "class_op_rates": "total",
    "property_prevalence": "rate",
    "property_edit_rates": "rate",
    "property_edit_rates_group": "rate",
    "cumulative_decile_rates": "rate",
    "entity_stats": "ops",
    "class_property_stats": "ops",
    "state_transitions": "n",
}


def exploration_tables(dump: DataFrame, membership: DataFrame) -> dict[str, DataFrame]:
    """All result tables by name."""
    narrow, texts = H.snapshot_parts(dump)
    narrow = cut_lineage(narrow)
    ops = cut_lineage(H.diff_snapshots(narrow.join(texts, "rev_id")))
    kept = H.json_pages(narrow)
    kept_ops = ops.join(kept.select("entity_id").distinct(), "entity_id", "left_semi")
    rates = {scope: A.property_edit_rates(ops, membership, scope).select("class_id", "prop", "op", "rate")
             for scope in ("statements", "group")}
    return {
        "op_descriptives": A.op_descriptives(ops, membership),
        "class_coverage": A.class_coverage(kept, membership),
        "class_op_rates": A.class_op_rates(kept_ops, membership),
        "property_prevalence": A.property_prevalence(H.latest_entities(narrow, texts), membership),
        "property_edit_rates": rates["statements"],
        "property_edit_rates_group": rates["group"],
        "cumulative_decile_rates": A.cumulative_decile_rates(kept_ops, A.revision_deciles(kept), membership),
        "entity_stats": C.entity_stats(ops, membership).select(*ENTITY_STATS_COLUMNS),
        "class_property_stats": C.class_property_stats(C.entity_property_stats(ops), membership).select(*CLASS_PROPERTY_COLUMNS),
        "state_transitions": A.state_transitions(ops, membership),
    }


def write_report(dump: DataFrame, membership: DataFrame, out: str) -> None:
    """Store the tables of a new run under ``out``; it replaces the earlier run for all readers."""
    run = uuid.uuid4().hex
    for name, table in exploration_tables(dump, membership).items():
        table.write.parquet(f"{out}/{run}/{name}")
    dump.sparkSession.range(1).select(F.lit(run).alias("run"), F.current_timestamp().alias("finished")).write.mode(
        "append").parquet(f"{out}/runs")


def read_report(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The tables of the latest complete run."""
    run = spark.read.parquet(f"{out}/runs").agg(F.max_by("run", "finished")).first()[0]
    return {name: spark.read.parquet(f"{out}/{run}/{name}") for name in SUMMED}


def edit_history_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write all tables, read them back and summarise each in a row."""
    out = out or output_folder(spark, "edit_history_report")
    write_report(T.dump_revisions(spark, folder), T.class_membership(spark, folder), out)
    rows = [table.agg(F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum(F.col(SUMMED[name]).cast("double")), F.lit(0.0)).alias("total"))
            .select(F.lit(name).alias("result"), "n_rows", "total") for name, table in read_report(spark, out).items()]
    summary = rows[0]
    for row in rows[1:]:
        summary = summary.unionByName(row)
    return summary
