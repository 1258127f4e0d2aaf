"""What old snapshots of a store cost and what dropping them would free."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def superseded_snapshots(snapshots: DataFrame) -> DataFrame:
    """Committed snapshots that a newer one of the same collection and kind replaces.

    ``age_rank`` counts the newer snapshots, ``total_bytes`` the size of the snapshot's
    files, and ``freed_bytes`` that of the files which no newer snapshot lists, so that
    dropping all snapshots from one rank on frees the sum of their ``freed_bytes``.  A path
    listed twice counts once, with its greater size; missing sizes count as zero.

    Snapshots are ranked without their file lists.  The files then meet by path, where the
    newest snapshot that lists a file is the one that would free it.
    """
    series = Window.partitionBy("collection", "kind")
    newest_first = series.orderBy(F.desc("committed_at"), F.desc("snapshot_id"))
    committed = snapshots.where(F.col("committed_at").isNotNull())
    ranked = committed.select("snapshot_id", "collection", "kind", "committed_at").withColumn(
        "age_rank", (F.row_number().over(newest_first) - 1).cast("bigint")
    )
    listed = committed.select("snapshot_id", "collection", "kind", "committed_at", F.explode("files").alias("file"))
    # One exchange by path serves both the sizes and the newest listing of each file.
    sizes = (
        listed.where(F.col("file.path").isNotNull())
        .select("snapshot_id", "collection", "kind", "committed_at", "file.path", "file.size_bytes")
        .repartition("collection", "kind", "path")
        .groupBy("collection", "kind", "path", "committed_at", "snapshot_id")
        .agg(F.max(F.coalesce("size_bytes", F.lit(0))).alias("size_bytes"))
    )
    newest = F.max(F.struct("committed_at", "snapshot_id")).over(Window.partitionBy("collection", "kind", "path"))
    totals = (
        sizes.withColumn("last_listed", F.col("snapshot_id") == newest["snapshot_id"])
        .groupBy("snapshot_id")
        .agg(
            F.sum("size_bytes").alias("total_bytes"),
            F.sum(F.when(F.col("last_listed"), F.col("size_bytes")).otherwise(0)).alias("freed_bytes"),
        )
    )
    return (
        ranked.where(F.col("age_rank") > 0)
        .join(totals, "snapshot_id", "left")
        .select(
            "snapshot_id",
            "collection",
            "kind",
            "committed_at",
            "age_rank",
            F.coalesce("total_bytes", F.lit(0)).cast("bigint").alias("total_bytes"),
            F.coalesce("freed_bytes", F.lit(0)).cast("bigint").alias("freed_bytes"),
        )
    )
