"""The species selection and the wanted set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genolake.functions import sanitize
from genolake.operators.sizing import broadcast_if_small

# A selection of distinct names measured at or below this many bytes is broadcast to the
# catalog, which is then never shuffled by species.
SELECTION_BROADCAST_BYTES = 64 << 20


def picked_names(selection: DataFrame, broadcast_bytes: int | None = SELECTION_BROADCAST_BYTES) -> DataFrame:
    """Distinct ``scientific_name`` of a selection, marked for broadcast when it measures
    small.  A selection is a user's list, so measuring it costs one small job; a larger
    one is left to the planner, whose adaptive skew splitting covers a species holding a
    large share of the catalog."""
    return broadcast_if_small(selection.select("scientific_name").distinct(), broadcast_bytes)


def mark_wanted(
    catalog: DataFrame,
    selection: DataFrame | None = None,
    broadcast_bytes: int | None = SELECTION_BROADCAST_BYTES,
) -> DataFrame:
    """The catalog with a ``wanted`` flag.

    ``selection`` is a DataFrame of ``scientific_name``; names must equal the sanitized
    species name exactly (case-sensitive).  ``None`` selects every species.  A row
    without a species name is never wanted.
    """
    has_name = F.col("scientific_name").isNotNull()
    if selection is None:
        return catalog.withColumn("wanted", has_name)
    picked = picked_names(selection, broadcast_bytes).withColumn("_picked", F.lit(True))
    return (
        catalog.join(picked, "scientific_name", "left")
        .withColumn("wanted", has_name & F.coalesce(F.col("_picked"), F.lit(False)))
        .drop("_picked")
    )


def select_wanted(
    catalog: DataFrame,
    selection: DataFrame | None = None,
    broadcast_bytes: int | None = SELECTION_BROADCAST_BYTES,
) -> DataFrame:
    """Accessions of the selected species: ``(accession, scientific_name, ftp_path)``."""
    named = catalog.where(F.col("scientific_name").isNotNull())
    if selection is not None:
        named = named.join(picked_names(selection, broadcast_bytes), "scientific_name", "left_semi")
    return named.select("accession", "scientific_name", "ftp_path")


def catalog_species(catalog: DataFrame) -> DataFrame:
    """Distinct non-NULL sanitized species names of the catalog."""
    return catalog.select("scientific_name").where(F.col("scientific_name").isNotNull()).distinct()


def unknown_picks(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Selected names that match no species of the catalog, with a suggestion.

    ``lines`` holds cleaned ``(scientific_name, line_no)`` rows of the list.  The
    suggestion is a catalog species equal to the name once sanitized and case is
    ignored, the smallest by code point if there are several.
    """
    picks = lines.groupBy("scientific_name").agg(F.min("line_no").alias("line_no"))
    species = catalog_species(catalog)
    unknown = picks.join(species, "scientific_name", "left_anti")
    folded = species.select(
        F.lower("scientific_name").alias("_key"), F.col("scientific_name").alias("_suggestion")
    )
    keyed = unknown.withColumn("_key", F.lower(sanitize("scientific_name")))
    return (
        keyed.join(folded, "_key", "left")
        .groupBy("scientific_name", "line_no")
        .agg(F.min("_suggestion").alias("suggestion"))
        .select("scientific_name", F.col("line_no").cast("bigint"), "suggestion")
    )
