"""Refreshing the local catalog from the upstream catalog and the taxonomy dump."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from genolake import storage
from genolake.operators import catalog as cat
from genolake.sinks.tables import write_names_csv, write_snapshot
from genolake.sources.catalog import read_saved_catalog


def refresh_catalog(
    spark: SparkSession, raw_catalog: DataFrame, taxonomy: DataFrame, store_root: str
) -> DataFrame:
    """Build the enriched catalog and save it under ``store_root``; return the saved copy.

    ``raw_catalog`` is typed catalog rows (``sources.catalog_from_table`` or
    ``read_catalog_tsv``) and ``taxonomy`` is ``(tax_id, name, name_class)``.  Three
    snapshots are written: the species-name table (CSV with a header), the quarantined
    rows of accessions listed with differing rows, and, last, the catalog itself.
    Readers of the saved catalog see the previous snapshot until this one commits.
    The smallest and largest rows per accession and the name table feed several writes, so they are
    kept (memory, spilling to disk) for the length of the refresh; a lost block is
    recomputed from its lineage.
    """
    ends = cat.row_ends(raw_catalog).persist(StorageLevel.MEMORY_AND_DISK)
    names = cat.referenced_names(raw_catalog, taxonomy).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        taxa = cat.used_taxa(raw_catalog).join(names, "species_taxid", "left")
        write_names_csv(taxa, storage.join(store_root, "names"))
        write_snapshot(cat.conflicting_rows(raw_catalog, ends), storage.join(store_root, "quarantine"))
        write_snapshot(
            cat.enriched_from(cat.consistent_from(ends), names), storage.join(store_root, "catalog")
        )
    finally:
        ends.unpersist()
        names.unpersist()
    return read_saved_catalog(spark, store_root)
