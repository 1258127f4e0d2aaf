"""The payload store: unpacked genomes as Parquet, partitioned by species.

Each store call appends one batch folder; readers take only committed batches, so a
stopped write is never half visible.  Compaction and repair replace single species
(``replace_species``); the files of all others stay as they are.  Accessions already stored are skipped, which
makes a repeated or resumed store a no-op for them.

File layout.  A species-partitioned write makes one file per species and task, so rows
are clustered by species before they are unpacked (``spread_for_store``): a rebalance
exchange on the species name, which adaptive execution splits by size for a species
holding a large share of the genomes and merges for small species.  The exchange moves
the compressed payloads; unpacking and writing then run in the same tasks, so the
store's file count follows its bytes, not tasks times species.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genolake import storage
from genolake.sinks import parts

# Parquet options for tables holding whole genomes: row groups of about 64 MiB, with the
# size checked every few records rather than after the first hundred, so that a reader's
# column batch never holds thousands of multi-megabyte genomes at once.
PAYLOAD_PARQUET = {
    "parquet.block.size": str(64 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
}

PAYLOAD_COLUMNS = ("scientific_name", "accession", "file_name", "fasta_bytes", "fasta")
# Partition values are read as text: a species folder name is never a number.
_STORED = (
    "accession string, file_name string, fasta_bytes bigint, fasta binary, "
    "batch string, scientific_name string"
)


def payload_root(store_root: str) -> str:
    return storage.join(store_root, "payloads")


def read_payloads(spark: SparkSession, store_root: str, extra: tuple[str, ...] = ()) -> DataFrame | None:
    """All committed payload rows, or None when nothing is stored yet.  ``extra`` names
    text columns that were stored beside the usual ones."""
    schema = ", ".join([_STORED, *[f"{name} string" for name in extra]])
    stored = parts.read_parts(spark, payload_root(store_root), schema)
    return None if stored is None else stored.select(*PAYLOAD_COLUMNS, *extra)


def scan_payloads(
    spark: SparkSession, store_root: str, columns: tuple[str, ...] = PAYLOAD_COLUMNS, species: DataFrame | None = None
) -> DataFrame | None:
    """``columns`` of all committed rows, or of those of ``species`` (scientific_name); None when
    nothing is stored yet.  Unlike ``read_payloads`` it lists no folders and spends little on each
    of very many small species, but it reads all the columns that it is asked for."""
    types = {"fasta_bytes": "bigint", "fasta": "binary"}
    schema = ", ".join(f"{name} {types.get(name, 'string')}" for name in columns)
    return parts.scan_parts(spark, payload_root(store_root), schema, "scientific_name", species)


def replace_species(store_root: str, species: list[str | None], rows: DataFrame) -> None:
    """Replace what the store holds of ``species`` by ``rows`` (payload columns)."""
    parts.replace_parts(payload_root(store_root), "scientific_name", species, rows)


def spread_for_store(payloads: DataFrame) -> DataFrame:
    """Rows clustered by ``scientific_name`` in size-balanced tasks, ready for a
    species-partitioned write; apply it to compressed payloads, before unpacking."""
    return payloads.hint("rebalance", "scientific_name")


def stored_accessions(spark: SparkSession, store_root: str) -> DataFrame | None:
    """Accessions already in the store (only that column is read), or None."""
    stored = read_payloads(spark, store_root)
    return None if stored is None else stored.select("accession")


def store_payloads(
    spark: SparkSession,
    rows: DataFrame,
    store_root: str,
    batch: str,
    skip_stored: bool = True,
    extra: tuple[str, ...] = (),
) -> DataFrame | None:
    """Append genomes not yet stored as batch ``batch``; returns all stored rows.

    ``rows`` has ``scientific_name`` (the partition), ``accession``, ``file_name``,
    ``fasta_bytes`` and ``fasta``.  Each attempt writes a fresh folder; once one attempt
    of the batch has committed, the batch is not written again.  ``skip_stored`` drops
    rows whose accession is stored already; a caller that removed those from its request
    keys before fetching passes False, so no genome bytes meet the stored keys in a join.
    ``extra`` names further text columns to store.
    """
    add_payloads(spark, rows, store_root, batch, skip_stored, extra)
    return read_payloads(spark, store_root, extra)


def add_payloads(
    spark: SparkSession, rows: DataFrame, store_root: str, batch: str, skip_stored: bool = True, extra: tuple[str, ...] = ()
) -> None:
    """Append genomes as ``store_payloads`` does, without reading the store."""
    root = payload_root(store_root)
    if not any(name.startswith(f"batch={batch}-") for name in parts.batches(root)):
        stored = stored_accessions(spark, store_root) if skip_stored else None
        fresh = rows.select(*PAYLOAD_COLUMNS, *extra)
        if stored is not None:
            fresh = fresh.join(stored, "accession", "left_anti")
        parts.write_batch(fresh, root, batch, "scientific_name")


def species_partitions(payloads: DataFrame) -> DataFrame:
    """Rows per species partition, for reporting."""
    return payloads.groupBy("scientific_name").agg(F.count(F.lit(1)).alias("n_genomes"))
