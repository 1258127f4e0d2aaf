"""Freeing the bytes of genomes that the collection no longer needs.

Which genomes go is decided on accessions alone. Only species that hold one are written
again, without it; the files of all other species stay untouched. The new files count from
one moment on (``sinks.parts``), and what they replace is dropped after that, so nothing is
lost wherever the job is stopped, and a second run finds nothing to do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genolake import storage
from genolake.functions import accession_base
from genolake.operators.located import KEY_BYTES, at_rest
from genolake.operators.sizing import measured_bytes
from genolake.sinks.payloads import PAYLOAD_COLUMNS, PAYLOAD_PARQUET, read_payloads, replace_species, scan_payloads
from genolake.sinks.tables import write_snapshot

SPECIES = "scientific_name"


def among(column: str, values: list[str | None]) -> Column:
    """Whether ``column`` is one of ``values``, NULL included; usable to prune partitions."""
    named = F.col(column).isin([v for v in values if v is not None])
    return F.coalesce(named, F.lit(None in values)) if None in values else named


def outdated(stored: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored accessions that the catalog doesn't list and that are withdrawn, or replaced by
    a listed version that is stored too."""
    held = stored.select("accession", F.lit(True).alias("held"))
    bases = catalog.select("accession").join(held, "accession", "left").groupBy(accession_base("accession").alias("base")).agg(
        F.coalesce(F.max("held"), F.lit(False)).alias("replaced"))
    gone = stored.select("accession").join(catalog.select("accession"), "accession", "left_anti")
    return gone.join(bases, accession_base("accession") == F.col("base"), "left").where(
        F.coalesce("replaced", F.lit(True))).select("accession")


def stored_rows(
    spark: SparkSession, store_root: str, keys: DataFrame, columns: tuple[str, ...], species: DataFrame | None = None
) -> DataFrame:
    """Inner join of the store's ``columns`` with ``keys`` (accession and more; a saved table),
    which may all belong to ``species``. Genomes stay in the tasks that read them."""
    if measured_bytes(keys) <= KEY_BYTES:
        return scan_payloads(spark, store_root, columns, species).join(F.broadcast(keys), "accession")
    extra = tuple(name for name in columns if name not in PAYLOAD_COLUMNS)
    return at_rest(read_payloads(spark, store_root, extra), keys, "accession", [*columns])


def kept_in_place(
    spark: SparkSession, store_root: str, keys: DataFrame, species: list[str | None], dropped: DataFrame, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Stored rows of ``species`` but those of ``dropped`` accessions. ``keys`` is (accession,
    scientific_name) of all stored rows."""
    names = spark.createDataFrame([(name,) for name in species], f"{SPECIES} string")
    keys = keys.join(names, keys[SPECIES].eqNullSafe(names[SPECIES]), "left_semi").select("accession")
    kept = keys.join(dropped, "accession", "left_anti").checkpoint(eager=True)
    columns = (*PAYLOAD_COLUMNS, *extra)
    return stored_rows(spark, store_root, kept, columns, names).select(*columns)


def _drop_compressed(spark: SparkSession, store_root: str, stored: DataFrame) -> None:
    """Drop the compressed payloads of finished syncs whose genomes are stored; those that
    could not be unpacked stay for inspection."""
    runs = storage.join(store_root, "runs")
    for run in storage.list_dirs(runs):
        table = storage.join(runs, run, "fetched")
        snapshot = storage.latest_committed(table)
        if snapshot is None or storage.latest_committed(storage.join(runs, run, "listing")) is None:
            continue
        fetched = spark.read.parquet(snapshot)
        keys = fetched.where("content is not null").select("accession")
        if keys.join(stored.select("accession"), "accession", "left_semi").isEmpty():
            continue
        rest = keys.join(stored.select("accession"), "accession", "left_anti").checkpoint(eager=True)
        corrupt = at_rest(fetched, rest, "accession", fetched.columns).select(*fetched.columns)
        write_snapshot(corrupt.unionByName(fetched.where("content is null")), table, **PAYLOAD_PARQUET)
        storage.remove_made(snapshot)


def compact_store(spark: SparkSession, store_root: str, catalog: DataFrame, extra: tuple[str, ...] = ()) -> list[str | None]:
    """Rewrite the payload store without outdated genomes; returns the species rewritten.

    ``extra`` names text columns that were stored beside the usual ones. An empty catalog is
    refused, since every genome would look withdrawn."""
    if catalog.isEmpty():
        raise ValueError("the catalog is empty: refusing to remove genomes")
    stored = scan_payloads(spark, store_root, ("accession", SPECIES))
    if stored is None:
        return []
    keys = stored.checkpoint(eager=True)  # opening every species' files is what takes time
    _drop_compressed(spark, store_root, keys)
    gone = outdated(keys, catalog).checkpoint(eager=True)
    touched = keys.join(gone, "accession", "left_semi").select(SPECIES).distinct()
    species = [r.scientific_name for r in touched.collect()]  # names of changed folders
    if species:
        replace_species(store_root, species, kept_in_place(spark, store_root, keys, species, gone, extra))
    return species
