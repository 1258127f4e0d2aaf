"""Canonical genome file names, rename plans and their clashes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genolake.functions import canonical_name


def canonical_names(catalog: DataFrame) -> DataFrame:
    """``(accession, name)``: the descriptive file name of each catalog assembly."""
    return catalog.select(
        "accession",
        canonical_name(
            "accession",
            "organism_name",
            "scientific_name",
            "infraspecific_name",
            "isolate",
            "assembly_level",
        ).alias("name"),
    )


def _folder(path: str = "path") -> F.Column:
    """The path up to and including its last ``/`` (empty for a bare name)."""
    return F.coalesce(F.regexp_substr(F.col(path), F.lit(r"^.*/")), F.lit(""))


def rename_plan(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each held genome file of a catalog assembly with its canonical name, in the folder
    where it lies (copies included, whatever the selection)."""
    named = files.select("path", "file_name", "accession").join(
        canonical_names(catalog), "accession", "inner"
    )
    return named.select(
        "path",
        "accession",
        F.col("file_name").alias("old_name"),
        F.col("name").alias("new_name"),
        F.concat(_folder(), F.col("name")).alias("new_path"),
        (F.col("name") != F.col("file_name")).alias("changed"),
    )


def rename_clashes(plan: DataFrame, held: DataFrame) -> DataFrame:
    """Changed renames that would overwrite a file: ``shared_target`` when another plan
    row has the same target, else ``existing_file`` when another held file lies there.

    Plan rows per target are counted by a partial aggregate and joined back, so many
    copies renamed to one target do not gather in one task."""
    sharing = plan.groupBy("new_path").agg(F.count(F.lit(1)).alias("_sharing"))
    targets = plan.join(sharing, "new_path", "inner")
    occupied = held.select(F.col("path").alias("new_path"), F.lit(True).alias("_occupied")).distinct()
    kind = F.when(F.col("_sharing") >= 2, "shared_target").when(
        F.col("_occupied") & (F.col("new_path") != F.col("path")), "existing_file"
    )
    return (
        targets.where("changed")
        .join(occupied, "new_path", "left")
        .withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .select("path", "new_path", "kind")
    )


def misplaced_files(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Genome files lying outside their assembly's current species directory."""
    named = catalog.where(F.col("scientific_name").isNotNull()).select(
        "accession", F.col("scientific_name").alias("expected_directory")
    )
    return (
        files.select("path", "accession", "directory")
        .join(named, "accession", "inner")
        .where(~F.col("directory").eqNullSafe(F.col("expected_directory")))
        .select("path", "accession", "directory", "expected_directory")
    )
