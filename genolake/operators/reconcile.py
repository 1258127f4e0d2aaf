"""Held genomes against wanted genomes: what is current, new and old, and what to prune.

The assessment is one full outer join of the catalog (flagged wanted or not) with the
held inventory on ``accession``; both sides are already partitioned by ``accession``, so
the join adds no exchange of its own.  Whether another version of an accession is listed
or held is a window over the version-less ``base`` of the accession, computed once over
the joined keys: a base holds at most a handful of versions, so the window's exchange
carries no hot key, and the join is never computed twice for separate branches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genolake.functions import accession_base, accession_version
from genolake.operators.selection import mark_wanted

CURRENT, NEW, OLD = "current", "new", "old"
OUT_OF_SCOPE, SUPERSEDED, WITHDRAWN = "out_of_scope", "superseded", "withdrawn"


def assess(catalog: DataFrame, inventory: DataFrame, selection: DataFrame | None = None) -> DataFrame:
    """Each accession wanted or held, with ``state`` and, for old ones, ``reason``.

    ``state`` is ``current`` (wanted and held), ``new`` (wanted only) or ``old`` (held
    only; the held side is not cut to the selection).  ``reason`` of an old accession,
    first match wins: ``out_of_scope`` (the catalog lists it), ``superseded`` (the catalog
    lists another version of it), ``withdrawn``.  ``replacement_held`` tells for a
    superseded accession whether a catalog version of it is held.
    Columns: accession, state, reason, path, scientific_name, ftp_path, n_files,
    total_bytes, replacement_held, in_catalog.
    """
    listed = mark_wanted(catalog.select("accession", "scientific_name", "ftp_path"), selection)
    listed = listed.withColumn("in_catalog", F.lit(True))
    held = inventory.select("accession", "path", "n_files", "total_bytes").withColumn(
        "held", F.lit(True)
    )
    both = listed.join(held, "accession", "full").select(
        "accession",
        "scientific_name",
        "ftp_path",
        F.coalesce("wanted", F.lit(False)).alias("wanted"),
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
        F.coalesce("held", F.lit(False)).alias("held"),
        "path",
        "n_files",
        "total_bytes",
    )
    state = (
        F.when(F.col("wanted") & F.col("held"), CURRENT)
        .when(F.col("wanted"), NEW)
        .when(F.col("held"), OLD)
    )
    # An accession without a version has no base: it forms a group of its own, so such
    # rows neither gather into one hot group nor match a versioned accession.
    base = accession_base("accession")
    same_base = Window.partitionBy(base, F.when(base.isNull(), F.col("accession")))
    base_listed = F.max("in_catalog").over(same_base)
    base_held = F.max(F.col("in_catalog") & F.col("held")).over(same_base)
    rows = (
        both.withColumn("state", state)
        .withColumn("_base_listed", base_listed)
        .withColumn("_base_held", base_held)
        .where(F.col("state").isNotNull())
    )
    reason = (
        F.when(F.col("state") != OLD, F.lit(None))
        .when(F.col("in_catalog"), OUT_OF_SCOPE)
        .when(F.col("_base_listed"), SUPERSEDED)
        .otherwise(WITHDRAWN)
    )
    return rows.withColumn("reason", reason).select(
        "accession",
        "state",
        "reason",
        "path",
        "scientific_name",
        "ftp_path",
        "n_files",
        "total_bytes",
        F.when(F.col("reason") == SUPERSEDED, F.col("_base_held")).alias("replacement_held"),
        "in_catalog",
    )


def reconcile(assessment: DataFrame) -> DataFrame:
    """``(accession, state, reason, path, scientific_name)``; path is NULL for new ones."""
    return assessment.select("accession", "state", "reason", "path", "scientific_name")


def new_genomes(assessment: DataFrame) -> DataFrame:
    """Wanted accessions not held: ``(accession, scientific_name, ftp_path)``."""
    return assessment.where(F.col("state") == NEW).select("accession", "scientific_name", "ftp_path")


def old_genomes(assessment: DataFrame) -> DataFrame:
    """Held accessions not wanted: ``(accession, path, reason)``."""
    return assessment.where(F.col("state") == OLD).select("accession", "path", "reason")


def collection_status(assessment: DataFrame) -> DataFrame:
    """One row: ``n_local`` (held, old included), ``n_new``, ``n_old`` and ``up_to_date``,
    which holds exactly when nothing is new, even if some genomes are old."""
    counts = assessment.agg(
        F.count_if(F.col("state").isin(CURRENT, OLD)).alias("n_local"),
        F.count_if(F.col("state") == NEW).alias("n_new"),
        F.count_if(F.col("state") == OLD).alias("n_old"),
    )
    return counts.select(
        F.col("n_local").cast("bigint"),
        F.col("n_new").cast("bigint"),
        F.col("n_old").cast("bigint"),
        (F.col("n_new") == 0).alias("up_to_date"),
    )


def _old_files(assessment: DataFrame, files: DataFrame) -> DataFrame:
    old = assessment.where(F.col("state") == OLD).select("accession", "reason", "replacement_held")
    return files.join(old, "accession", "inner")


def _is_safe(reason: str = "reason") -> F.Column:
    return (F.col(reason) == WITHDRAWN) | (
        (F.col(reason) == SUPERSEDED) & F.coalesce(F.col("replacement_held"), F.lit(False))
    )


def prune_all(assessment: DataFrame, files: DataFrame) -> DataFrame:
    """Every genome file (all copies) of every old accession, out-of-scope ones included."""
    return _old_files(assessment, files).select("path", "accession", "reason")


def prune_safe(assessment: DataFrame, files: DataFrame) -> DataFrame:
    """Genome files (all copies) of old accessions that are withdrawn, or superseded by a
    catalog version that is held.  Out-of-scope genomes are kept."""
    return _old_files(assessment, files).where(_is_safe()).select("path", "accession", "reason")


def prune_preview(assessment: DataFrame, files: DataFrame) -> DataFrame:
    """Per directory, how many files each pruning mode would remove; removes nothing."""
    rows = _old_files(assessment, files)
    return rows.groupBy("directory").agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if(_is_safe()).alias("n_safe"),
        F.count_if(F.col("reason") == OUT_OF_SCOPE).alias("n_out_of_scope"),
        F.sum("size_bytes").cast("bigint").alias("bytes_all"),
    ).select(
        "directory",
        F.col("n_all").cast("bigint"),
        F.col("n_safe").cast("bigint"),
        F.col("n_out_of_scope").cast("bigint"),
        "bytes_all",
    )


def superseded_versions(assessment: DataFrame, catalog: DataFrame, inventory: DataFrame) -> DataFrame:
    """Pairs of a held accession the catalog no longer lists and a catalog accession of
    the same base, with whether that version is held and whether it is newer."""
    unlisted = assessment.where(
        (F.col("state") == OLD) & (F.col("reason") == SUPERSEDED)
    ).select(
        F.col("accession").alias("held_accession"),
        "path",
        accession_base("accession").alias("_base"),
    )
    listed = catalog.select(
        F.col("accession").alias("catalog_accession"), accession_base("accession").alias("_base")
    )
    held = inventory.select(F.col("accession").alias("catalog_accession"), F.lit(True).alias("_held"))
    return (
        unlisted.join(listed, "_base", "inner")
        .join(held, "catalog_accession", "left")
        .select(
            "held_accession",
            "catalog_accession",
            "path",
            F.coalesce("_held", F.lit(False)).alias("replacement_held"),
            F.coalesce(
                accession_version("catalog_accession") > accession_version("held_accession"),
                F.lit(False),
            ).alias("newer"),
        )
    )


def status_by_species(assessment: DataFrame) -> DataFrame:
    """Per selected species: wanted, already held, still to fetch, and bytes held."""
    wanted = assessment.where(F.col("state").isin(CURRENT, NEW))
    return wanted.groupBy("scientific_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_wanted"),
        F.count_if(F.col("state") == CURRENT).cast("bigint").alias("n_current"),
        F.count_if(F.col("state") == NEW).cast("bigint").alias("n_new"),
        F.coalesce(
            F.sum(F.when(F.col("state") == CURRENT, F.col("total_bytes"))), F.lit(0)
        ).cast("bigint").alias("held_bytes"),
    )


def held_bytes_by_directory(assessment: DataFrame, listing: DataFrame) -> DataFrame:
    """Per directory of the listing: files and bytes, split into current, old and other.

    ``listing`` holds every held file with ``directory`` and, for genome files with an
    accession, ``accession``.
    """
    states = assessment.where(F.col("state").isin(CURRENT, OLD)).select("accession", "state")
    # Files without an accession take no part in the join, where they would share one key.
    has_accession = F.col("accession").isNotNull()
    rows = listing.where(has_accession).join(states, "accession", "left").select("directory", "size_bytes", "state")
    others = listing.where(~has_accession).select("directory", "size_bytes", F.lit(None).cast("string").alias("state"))
    rows = rows.unionByName(others)
    return rows.groupBy("directory").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_files"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.coalesce(F.sum(F.when(F.col("state") == CURRENT, F.col("size_bytes"))), F.lit(0))
        .cast("bigint")
        .alias("current_bytes"),
        F.coalesce(F.sum(F.when(F.col("state") == OLD, F.col("size_bytes"))), F.lit(0))
        .cast("bigint")
        .alias("old_bytes"),
        F.coalesce(F.sum(F.when(F.col("state").isNull(), F.col("size_bytes"))), F.lit(0))
        .cast("bigint")
        .alias("other_bytes"),
    )
