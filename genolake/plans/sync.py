"""Bringing the collection in line with the catalog, resumably.

A sync is a sequence of stages, each written as a committed snapshot under
``<store_root>/runs/<run_id>/<stage>/``.  A stage whose snapshot is committed is read back
instead of being run again, so a sync stopped at any point and started again with the
same ``run_id`` finishes without repeating or losing work: payloads already stored are
skipped, and an unfinished write is never read because it never committed.  Writing a
stage's result also cuts the lineage, so the fetch is not repeated by later stages.

A run begins by recording which saved catalog it works with. Snapshots are never changed, so a
run that is resumed after a refresh still finishes with its own catalog; the next run takes up
the refreshed one. Leftovers of a stopped write are removed when the run goes on, as far as the
same process made them; others are never read.

Stages, in order:

1. ``assessment``  catalog against held genomes (current, new, old)
2. ``manifest``    text shards of the relative source paths of new genomes
3. ``fetched``     payloads of new genomes not yet stored, with the ``.fasta.gz``
                   fallback
4. payload store   payloads clustered by species, unpacked and appended to the
                   species-partitioned store
5. ``changes``     added, failed, removed, renamed and rename_skipped rows; pruning is
                   decided only after the new payloads are stored
6. ``listing``     the new listing of held files, published last as a new snapshot

The collection's files are never deleted or moved here: removals and renames are rows of
the change table and of the new listing, and ``sinks.export_fasta_tree`` writes named
files from the store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genolake import schemas, storage
from genolake.functions import accession_base
from genolake.operators import inventory as inv
from genolake.operators import reconcile as rec
from genolake.operators import transfer as tr
from genolake.operators.payloads import OK, decompress
from genolake.operators.rename import canonical_names, rename_clashes, rename_plan
from genolake.sinks.manifest import write_manifest
from genolake.sinks.payloads import (
    PAYLOAD_PARQUET,
    payload_root,
    spread_for_store,
    store_payloads,
    stored_accessions,
)
from genolake.sinks.tables import write_snapshot
from genolake.sources.catalog import newest_catalog

# File of a run that names the saved catalog it works with.
_POINTER = "snapshot.txt"
STAGES = ("assessment", "manifest", "fetched", "stored", "changes", "listing")
ADDED, FAILED, REMOVED, RENAMED, SKIPPED = "added", "failed", "removed", "renamed", "rename_skipped"


class SyncStopped(RuntimeError):
    """Raised when a sync is asked to stop after a stage (used to exercise resuming)."""


class _Run:
    def __init__(self, spark: SparkSession, store_root: str, run_id: str, stop_after: str | None):
        self.spark = spark
        self.store_root = store_root
        self.root = storage.join(store_root, "runs", run_id)
        self.run_id = run_id
        self.stop_after = stop_after

    def done(self, stage: str) -> str | None:
        return storage.latest_committed(storage.join(self.root, stage))

    def remove_leftovers(self) -> None:
        """Remove what a stopped write of this run left unfinished."""
        tables = [storage.join(self.root, stage) for stage in storage.list_dirs(self.root)]
        found = [storage.join(table, name) for table in tables for name in storage.list_dirs(table)]
        payloads = payload_root(self.store_root)
        found += [storage.join(payloads, name) for name in storage.list_dirs(payloads) if name.startswith(f"batch={self.run_id}-")]
        for location in found:
            if not storage.is_committed(location):
                storage.remove_made(location)

    def catalog(self, given: DataFrame | None) -> DataFrame:
        """The catalog this run began with: the newest saved one, or a copy of the one given."""
        snapshot = self.done("catalog")
        if snapshot is None and given is not None:
            snapshot = write_snapshot(given, storage.join(self.root, "catalog"))
        if snapshot is None:
            newest = newest_catalog(self.store_root)
            snapshot = storage.made(storage.join(self.root, "catalog", storage.new_version()))
            storage.make_dirs(snapshot)
            storage.write_text(storage.join(snapshot, _POINTER), newest)
            storage.write_text(storage.join(snapshot, storage.SUCCESS_MARKER), "")
        pointer = storage.join(snapshot, _POINTER)
        if storage.exists(pointer):
            snapshot = storage.read_text(pointer)
        return self.spark.read.schema(schemas.CATALOG if given is None else given.schema).parquet(snapshot)

    def table(self, stage: str, build: Callable[[], DataFrame], **options) -> DataFrame:
        snapshot = self.done(stage)
        if snapshot is None:
            snapshot = write_snapshot(build(), storage.join(self.root, stage), **options)
        self.checkpoint(stage)
        return self.spark.read.parquet(snapshot)

    def checkpoint(self, stage: str) -> None:
        if self.stop_after == stage:
            raise SyncStopped(f"stopped after {stage}")


def _failed(new: DataFrame, fetched: DataFrame, stored: DataFrame | None, prefix: str) -> DataFrame:
    rejected = tr.rejected_locations(new, prefix).select("accession", F.col("reason").alias("detail"))
    missing = fetched.where(F.col("status") != tr.FETCHED).select("accession", F.col("status").alias("detail"))
    arrived = fetched.where(F.col("status") == tr.FETCHED).select("accession")
    if stored is not None:
        arrived = arrived.join(stored.select("accession"), "accession", "left_anti")
    corrupt = arrived.select("accession", F.lit("corrupt").alias("detail"))
    return rejected.unionByName(missing).unionByName(corrupt).select(
        "accession", F.lit(FAILED).alias("action"), F.lit(None).cast("string").alias("path"), "detail"
    )


def plan_changes(
    catalog: DataFrame,
    held: DataFrame,
    assessment: DataFrame,
    fetched: DataFrame,
    stored: DataFrame | None,
    prefix: str = tr.DEFAULT_PREFIX,
    prune: str = "safe",
) -> DataFrame:
    """Every change of a sync: ``(accession, action, path, detail)``.

    ``added`` (path ``<species>/<canonical name>``) for new genomes now stored; ``failed``
    (detail ``no_path``, ``foreign_path``, ``missing``, ``unreadable`` or ``corrupt``) for the others;
    ``removed`` (detail the reason) for pruned files; ``renamed`` (detail the new path) or
    ``rename_skipped`` (detail the clash kind) for held files not removed.  A superseded
    genome counts as replaced when its catalog version is held or was just added.
    """
    new = rec.new_genomes(assessment)
    names = canonical_names(catalog)
    added_acc = new.select("accession")
    if stored is not None:
        added_acc = added_acc.join(stored.select("accession"), "accession", "left_semi")
    else:
        added_acc = added_acc.limit(0)
    added = (
        new.join(added_acc, "accession", "left_semi")
        .join(names, "accession", "inner")
        .select(
            "accession",
            F.lit(ADDED).alias("action"),
            F.concat("scientific_name", F.lit("/"), "name").alias("path"),
            F.lit(None).cast("string").alias("detail"),
        )
    )
    failed = _failed(new, fetched, stored, prefix)

    files = inv.accession_files(held)
    if prune == "all":
        removed = rec.prune_all(assessment, files)
    else:
        if catalog.limit(1).count() == 0:
            raise ValueError("the catalog is empty: refusing to prune, every genome would look withdrawn")
        added_bases = added_acc.select(accession_base("accession").alias("_base")).distinct()
        refreshed = (
            assessment.withColumn("_base", accession_base("accession"))
            .join(added_bases.withColumn("_added", F.lit(True)), "_base", "left")
            .withColumn(
                "replacement_held",
                F.when(
                    F.col("reason") == rec.SUPERSEDED,
                    F.coalesce("replacement_held", F.lit(False)) | F.coalesce("_added", F.lit(False)),
                ).otherwise(F.col("replacement_held")),
            )
            .drop("_base", "_added")
        )
        removed = rec.prune_safe(refreshed, files)
    removals = removed.select(
        "accession", F.lit(REMOVED).alias("action"), "path", F.col("reason").alias("detail")
    )

    plan = rename_plan(files, catalog)
    clashes = rename_clashes(plan, held)
    moves = (
        plan.where("changed")
        .join(removed.select("path"), "path", "left_anti")
        .join(clashes.select("path", "kind"), "path", "left")
        .select(
            "accession",
            F.when(F.col("kind").isNull(), RENAMED).otherwise(SKIPPED).alias("action"),
            "path",
            F.coalesce("kind", "new_path").alias("detail"),
        )
    )
    return added.unionByName(failed).unionByName(removals).unionByName(moves)


def apply_changes(files: DataFrame, changes: DataFrame) -> DataFrame:
    """Held genome files after a sync: ``(accession, path, source)``.

    ``removed`` drops a path, ``renamed`` replaces a path by the detail, ``added``
    inserts a path; everything else is ``kept``, or keeps the source it has.  The source of a row depends only on the
    changes, so applying the same changes twice gives the same table.
    """
    drops = changes.where(F.col("action").isin(REMOVED, RENAMED)).select("path")
    inserts = changes.where(F.col("action") == RENAMED).select(
        "accession", F.col("detail").alias("path"), F.lit("renamed").alias("source")
    ).unionByName(
        changes.where(F.col("action") == ADDED).select("accession", "path", F.lit("added").alias("source"))
    ).dropDuplicates(["accession", "path"])
    kept = (
        files.select("accession", "path", F.col("source") if "source" in files.columns else F.lit("kept").alias("source"))
        .join(drops, "path", "left_anti")
        .join(inserts.select("accession", "path"), ["accession", "path"], "left_anti")
        .select("accession", "path", "source")
    )
    return kept.unionByName(inserts)


def next_listing(
    held: DataFrame, changes: DataFrame, stored: DataFrame | None, collection_root: str | None
) -> DataFrame:
    """The listing of held files after the changes, in the shape of the input listing."""
    removed = changes.where(F.col("action") == REMOVED).select("path")
    renamed = changes.where(F.col("action") == RENAMED).select(
        "path", F.col("detail").alias("_new_path")
    )
    kept = (
        held.select("path", "file_name", "size_bytes", "modified_at")
        .join(removed, "path", "left_anti")
        .join(renamed, "path", "left")
        .select(
            F.coalesce("_new_path", "path").alias("path"),
            F.when(F.col("_new_path").isNotNull(), F.substring_index("_new_path", "/", -1))
            .otherwise(F.col("file_name"))
            .alias("file_name"),
            "size_bytes",
            "modified_at",
        )
    )
    if stored is None:
        return kept
    prefix = "" if collection_root is None else collection_root.rstrip("/") + "/"
    added = (
        changes.where(F.col("action") == ADDED)
        .select("accession", "path")
        .join(stored.select("accession", "fasta_bytes"), "accession", "inner")
        .select(
            F.concat(F.lit(prefix), "path").alias("path"),
            F.substring_index("path", "/", -1).alias("file_name"),
            F.col("fasta_bytes").cast("bigint").alias("size_bytes"),
            F.localtimestamp().cast("timestamp_ntz").alias("modified_at"),
        )
    )
    return kept.unionByName(added)


def with_times(held: DataFrame) -> DataFrame:
    """``held`` with a ``modified_at`` column, empty where the listing has none."""
    if "modified_at" in held.columns:
        return held
    return held.withColumn("modified_at", F.lit(None).cast("timestamp_ntz"))


def root_of(held: DataFrame) -> str | None:
    """The folder that holds the species folders of a listing: the shortest path above a
    genome's folder, which sorts before all that lie deeper."""
    genomes = inv.genome_files(held)
    return genomes.agg(F.min(F.regexp_replace("path", "/[^/]+/[^/]+$", "")).alias("root")).first().root


def read_listing(spark: SparkSession, store_root: str) -> DataFrame | None:
    """The newest published listing of held files, or None before the first sync."""
    snapshot = storage.latest_committed(storage.join(store_root, "listing"))
    return None if snapshot is None else spark.read.parquet(snapshot)


def sync_collection(
    spark: SparkSession,
    store_root: str,
    catalog: DataFrame | None,
    held: DataFrame,
    remote: DataFrame | str,
    run_id: str,
    selection: DataFrame | None = None,
    prefix: str = tr.DEFAULT_PREFIX,
    prune: str = "safe",
    collection_root: str | None = None,
    max_manifest_lines: int = 2000,
    stop_after: str | None = None,
) -> DataFrame:
    """Run (or resume) sync ``run_id`` and return its change table.

    ``catalog`` is an enriched catalog, or None for the newest one saved under
    ``store_root``; a resumed run keeps the one it began with.  ``held`` is the listing of
    held files and ``remote`` the remote object table or the folder that holds the remote
    files.  ``prune`` is ``safe`` (withdrawn genomes, and superseded ones whose replacement
    is held) or ``all`` (every old genome).  Added genomes are listed below
    ``collection_root``, by default the folder in which the held species folders lie.  The
    new listing is published under ``<store_root>/listing`` as the last step.
    """
    run = _Run(spark, store_root, run_id, stop_after)
    run.remove_leftovers()
    catalog, held = run.catalog(catalog), with_times(held)
    assessment = run.table(
        "assessment", lambda: rec.assess(catalog, inv.inventory_by_accession(held), selection)
    )
    new = rec.new_genomes(assessment)

    if run.done("manifest") is None:
        write_manifest(
            tr.transfer_manifest(new, prefix),
            storage.join(run.root, "manifest"),
            max_manifest_lines,
        )
    run.checkpoint("manifest")

    def fetch() -> DataFrame:
        # Genomes an earlier run already stored are dropped from the request keys, so
        # they are neither fetched again nor joined against the store by their bytes.
        requests = new.join(canonical_names(catalog), "accession", "inner")
        already = stored_accessions(spark, store_root)
        if already is not None:
            requests = requests.join(already, "accession", "left_anti")
        if isinstance(remote, str):
            return tr.fetch_from_folder(requests, remote, prefix, keep=("scientific_name", "name"))
        return tr.fetch_with_fallback(requests, remote, prefix, keep=("scientific_name", "name"))

    fetched = run.table("fetched", fetch, **PAYLOAD_PARQUET)

    arrived = spread_for_store(fetched.where(F.col("status") == tr.FETCHED))
    unpacked = decompress(arrived, keep=("scientific_name", "name"))
    rows = unpacked.where(F.col("status") == OK).select(
        "scientific_name", "accession", F.col("name").alias("file_name"), "fasta_bytes", "fasta"
    )
    stored = store_payloads(spark, rows, store_root, run_id, skip_stored=False)
    run.checkpoint("stored")

    changes = run.table(
        "changes", lambda: plan_changes(catalog, held, assessment, fetched, stored, prefix, prune)
    )
    if run.done("listing") is None:
        listing = next_listing(held, changes, stored, collection_root or root_of(held))
        published = write_snapshot(listing, storage.join(store_root, "listing"))
        write_snapshot(
            spark.createDataFrame([(published,)], "listing string"), storage.join(run.root, "listing")
        )
    run.checkpoint("listing")
    return changes
