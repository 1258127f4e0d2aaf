"""Ready-made jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding ``assemblies``, ``taxon_names``,
``held_files``, ``remote_objects`` and ``species_picks`` as Parquet, and returns a
DataFrame.  Jobs that save something write into a fresh workspace folder under the
cluster's shared folder (``spark.checkpoint.dir``) and return what they read back.
The species list in ``species_picks`` is the selection wherever one is needed.

Beside this module, ``<job>.sql`` files state in DuckDB SQL what a job returns, over
views named after the input tables; ``reference_sql()`` reads them.  They serve as
tests of the jobs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genolake import storage
from genolake.functions import distinct_tokens as distinct_tokens_expr
from genolake.functions import accession_from_tokens as tokens_expr
from genolake.functions import drop_rank_words as drop_rank_words_expr
from genolake.functions import file_name_of, is_genome_file, sanitize
from genolake.functions import parse_accession as accession_expr
from genolake.operators import catalog as cat
from genolake.operators import inventory as inv
from genolake.operators import reconcile as rec
from genolake.operators import rename as ren
from genolake.operators import retention as ret
from genolake.operators import selection as sel
from genolake.operators import transfer as tr
from genolake.operators.payloads import OK, decompress
from genolake.plans.build import refresh_catalog
from genolake.plans.status import status_report as run_status_report
from genolake.plans.sync import SyncStopped
from genolake.plans.sync import sync_collection as run_sync
from genolake.sinks.fasta_tree import export_with_index
from genolake.sinks.payloads import PAYLOAD_PARQUET, read_payloads, spread_for_store, store_payloads
from genolake.sinks.species_dirs import make_species_dirs
from genolake.sinks.tables import read_catalog_export, write_catalog_tsv
from genolake.sources.catalog import catalog_from_table, read_saved_catalog
from genolake.sources.inventory import held_from_table
from genolake.sources.species import selection_from_lines, selection_lines
from genolake.sources.tables import InputTables
from genolake.sources.taxonomy import read_saved_names, taxonomy_from_table
from genolake.streaming.arrivals import arrivals_query


def reference_sql() -> dict[str, str]:
    """The DuckDB statement of each job that has one, by job name."""
    from importlib import resources

    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in resources.files(__name__).iterdir()
        if entry.name.endswith(".sql")
    }


class _Inputs:
    """The input tables of one job, with the derived tables most jobs start from."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = InputTables(spark, root)
        self.root = root

    def raw(self) -> DataFrame:
        return catalog_from_table(self.tables.assemblies())

    def taxonomy(self) -> DataFrame:
        return taxonomy_from_table(self.tables.taxon_names())

    def catalog(self) -> DataFrame:
        return cat.enriched_catalog(self.raw(), self.taxonomy())

    def held(self) -> DataFrame:
        return held_from_table(self.tables.held_files())

    def selection(self) -> DataFrame:
        return selection_from_lines(self.tables.species_picks())

    def objects(self) -> DataFrame:
        return self.tables.remote_objects()

    def assessment(self, catalog: DataFrame | None = None) -> DataFrame:
        catalog = self.catalog() if catalog is None else catalog
        return rec.assess(catalog, inv.inventory_by_accession(self.held()), self.selection())


def _workspace(spark: SparkSession, purpose: str) -> str:
    return storage.new_workspace(spark, purpose)


# Catalog ------------------------------------------------------------------------------


def scan_catalog_raw(spark: SparkSession, root: str) -> DataFrame:
    """Typed upstream catalog rows with missing-value markers as NULL."""
    return _Inputs(spark, root).raw()


def build_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the catalog and return the saved enriched copy."""
    t = _Inputs(spark, root)
    return refresh_catalog(spark, t.raw(), t.taxonomy(), _workspace(spark, "catalog"))


def load_saved_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Refresh once, then start again from the saved enriched catalog."""
    t = _Inputs(spark, root)
    store = _workspace(spark, "catalog")
    refresh_catalog(spark, t.raw(), t.taxonomy(), store)
    return read_saved_catalog(spark, store)


def export_catalog_tsv(spark: SparkSession, root: str) -> DataFrame:
    """Write the enriched catalog as TSV with a header and read it back."""
    path = storage.join(_workspace(spark, "export"), "assembly_summary")
    write_catalog_tsv(_Inputs(spark, root).catalog(), path)
    return read_catalog_export(spark, path)


def scan_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    """The taxonomy name dump as ``(tax_id, name, name_class)``."""
    return _Inputs(spark, root).taxonomy()


def filter_scientific_names(spark: SparkSession, root: str) -> DataFrame:
    """One scientific name per taxon."""
    return cat.scientific_names(_Inputs(spark, root).taxonomy())


def referenced_taxa(spark: SparkSession, root: str) -> DataFrame:
    """Taxa the catalog uses with their sanitized names, saved as a name table."""
    t = _Inputs(spark, root)
    store = _workspace(spark, "names")
    refresh_catalog(spark, t.raw(), t.taxonomy(), store)
    return read_saved_names(spark, store)


def scan_names_cached(spark: SparkSession, root: str) -> DataFrame:
    """Start from the saved species-name table instead of the dump."""
    t = _Inputs(spark, root)
    store = _workspace(spark, "names")
    refresh_catalog(spark, t.raw(), t.taxonomy(), store)
    return read_saved_names(spark, store)


def enrich_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog row with its species scientific name."""
    t = _Inputs(spark, root)
    return cat.catalog_names(t.raw(), t.taxonomy())


def sanitize_text(spark: SparkSession, root: str) -> DataFrame:
    """Sanitized free-text columns of every catalog row."""
    raw = _Inputs(spark, root).tables.assemblies()
    return raw.select(
        F.col("assembly_accession").alias("accession"),
        *[sanitize(c).alias(c) for c in ("organism_name", "infraspecific_name", "isolate", "assembly_level")],
    )


def distinct_species(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sanitized species names with their row counts."""
    t = _Inputs(spark, root)
    return cat.distinct_species(t.raw(), t.taxonomy())


def catalog_conflicting_accessions(spark: SparkSession, root: str) -> DataFrame:
    """Accessions listed more than once, repeated or conflicting."""
    return cat.conflicting_accessions(_Inputs(spark, root).raw())


def taxonomy_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Used taxa with no scientific name or several."""
    t = _Inputs(spark, root)
    return cat.taxonomy_name_conflicts(t.raw(), t.taxonomy())


def species_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Different species sharing one sanitized name."""
    t = _Inputs(spark, root)
    return cat.species_name_collisions(t.raw(), t.taxonomy())


def assemblies_per_species(spark: SparkSession, root: str) -> DataFrame:
    """Assemblies, complete genomes and release span per species."""
    t = _Inputs(spark, root)
    return cat.assemblies_per_species(t.raw(), t.taxonomy())


def approx_distinct_species(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct species and exact assembly count."""
    t = _Inputs(spark, root)
    return cat.approx_distinct_species(t.raw(), t.taxonomy())


# Names -------------------------------------------------------------------------------


def drop_rank_words(spark: SparkSession, root: str) -> DataFrame:
    """Organism names with inner rank words removed."""
    c = _Inputs(spark, root).catalog()
    return c.select("accession", drop_rank_words_expr("organism_name").alias("value"))


def distinct_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Species and organism names with repeated tokens removed."""
    c = _Inputs(spark, root).catalog()
    joined = F.concat("scientific_name", F.lit("_"), "organism_name")
    return c.select("accession", distinct_tokens_expr(joined).alias("value"))


def canonical_name(spark: SparkSession, root: str) -> DataFrame:
    """The descriptive genome file name of each assembly."""
    return ren.canonical_names(_Inputs(spark, root).catalog())


def rename_plan(spark: SparkSession, root: str) -> DataFrame:
    """Canonical names for held genome files, in place."""
    t = _Inputs(spark, root)
    return ren.rename_plan(inv.accession_files(t.held()), t.catalog())


def rename_clashes(spark: SparkSession, root: str) -> DataFrame:
    """Renames that would overwrite another file."""
    t = _Inputs(spark, root)
    held = t.held()
    return ren.rename_clashes(ren.rename_plan(inv.accession_files(held), t.catalog()), held)


def misplaced_held_files(spark: SparkSession, root: str) -> DataFrame:
    """Genome files outside their species directory."""
    t = _Inputs(spark, root)
    return ren.misplaced_files(inv.accession_files(t.held()), t.catalog())


# Selection ---------------------------------------------------------------------------


def scan_species_list(spark: SparkSession, root: str) -> DataFrame:
    """The user's species list as a clean selection."""
    return _Inputs(spark, root).selection()


def select_wanted(spark: SparkSession, root: str) -> DataFrame:
    """Accessions of the selected species."""
    t = _Inputs(spark, root)
    return sel.select_wanted(t.catalog(), t.selection())


def select_all_species(spark: SparkSession, root: str) -> DataFrame:
    """Accessions of every named species."""
    return sel.select_wanted(_Inputs(spark, root).catalog(), None)


def unknown_species_picks(spark: SparkSession, root: str) -> DataFrame:
    """Selected names matching no catalog species, with suggestions."""
    t = _Inputs(spark, root)
    return sel.unknown_picks(selection_lines(t.tables.species_picks()), t.catalog())


def species_directories(spark: SparkSession, root: str) -> DataFrame:
    """Directories the collection needs, created under a workspace collection folder."""
    t = _Inputs(spark, root)
    wanted = sel.select_wanted(t.catalog(), t.selection())
    dirs = wanted.groupBy(F.col("scientific_name").alias("directory")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_assemblies")
    )
    return make_species_dirs(dirs, storage.join(_workspace(spark, "collection"), "genbank"))


# Inventory ---------------------------------------------------------------------------


def scan_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every held file with directory, name and size."""
    return inv.scan_inventory(_Inputs(spark, root).held())


def filter_genome_files(spark: SparkSession, root: str) -> DataFrame:
    """Held files that count as genome files."""
    return inv.genome_files(_Inputs(spark, root).held()).select("path", "file_name")


def parse_accession(spark: SparkSession, root: str) -> DataFrame:
    """Genome files with their accession, NULL when unparsed."""
    return inv.parsed_genome_files(_Inputs(spark, root).held()).select("path", "file_name", "accession")


def unparsed_held_files(spark: SparkSession, root: str) -> DataFrame:
    """Genome-looking files without an accession."""
    return inv.unparsed_files(_Inputs(spark, root).held())


def inventory_by_accession(spark: SparkSession, root: str) -> DataFrame:
    """One inventory entry per held accession."""
    return inv.inventory_by_accession(_Inputs(spark, root).held())


def duplicate_held_copies(spark: SparkSession, root: str) -> DataFrame:
    """Accessions held more than once and the kept copy."""
    return inv.duplicate_copies(_Inputs(spark, root).held())


def empty_held_genomes(spark: SparkSession, root: str) -> DataFrame:
    """Empty genome files of wanted accessions."""
    t = _Inputs(spark, root)
    return inv.empty_genomes(t.held(), sel.select_wanted(t.catalog(), t.selection()))


def accession_from_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Accession of each remote object as the first two name tokens."""
    objects = _Inputs(spark, root).objects().select("rel_path")
    named = objects.withColumn("file_name", file_name_of("rel_path"))
    return named.select("rel_path", "file_name", tokens_expr("file_name").alias("accession"))


# Reconcile ---------------------------------------------------------------------------


def reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Each accession held or wanted: current, new or old."""
    return rec.reconcile(_Inputs(spark, root).assessment())


def new_genomes(spark: SparkSession, root: str) -> DataFrame:
    """Wanted accessions not held."""
    return rec.new_genomes(_Inputs(spark, root).assessment())


def old_genomes(spark: SparkSession, root: str) -> DataFrame:
    """Held accessions not wanted, with reasons."""
    return rec.old_genomes(_Inputs(spark, root).assessment())


def collection_status(spark: SparkSession, root: str) -> DataFrame:
    """Local, new and old counts and whether the collection is up to date."""
    return rec.collection_status(_Inputs(spark, root).assessment())


def status_report(spark: SparkSession, root: str) -> DataFrame:
    """Status from the saved catalog, printed and returned; writes nothing else."""
    t = _Inputs(spark, root)
    store = _workspace(spark, "status")
    refresh_catalog(spark, t.raw(), t.taxonomy(), store)
    return run_status_report(spark, store, t.held(), t.selection(), refresh=False)


def prune_old(spark: SparkSession, root: str) -> DataFrame:
    """Safe pruning list."""
    t = _Inputs(spark, root)
    catalog = t.catalog()
    if catalog.limit(1).count() == 0:
        raise ValueError("the catalog is empty: refusing to prune")
    return rec.prune_safe(t.assessment(catalog), inv.accession_files(t.held()))


def prune_all(spark: SparkSession, root: str) -> DataFrame:
    """Every file of every old accession."""
    t = _Inputs(spark, root)
    return rec.prune_all(t.assessment(), inv.accession_files(t.held()))


def prune_preview(spark: SparkSession, root: str) -> DataFrame:
    """Per directory, files each pruning mode would remove."""
    t = _Inputs(spark, root)
    return rec.prune_preview(t.assessment(), inv.accession_files(t.held()))


def superseded_held_versions(spark: SparkSession, root: str) -> DataFrame:
    """Held versions the catalog has replaced."""
    t = _Inputs(spark, root)
    catalog = t.catalog()
    held_inv = inv.inventory_by_accession(t.held())
    assessment = rec.assess(catalog, held_inv, None)
    return rec.superseded_versions(assessment, catalog, held_inv)


def status_by_species(spark: SparkSession, root: str) -> DataFrame:
    """Wanted, held and missing per selected species."""
    return rec.status_by_species(_Inputs(spark, root).assessment())


def held_bytes_by_species(spark: SparkSession, root: str) -> DataFrame:
    """Bytes per directory: current, old and other."""
    t = _Inputs(spark, root)
    accession = F.when(is_genome_file("file_name"), accession_expr("file_name"))
    listing = inv.scan_inventory(t.held()).withColumn("accession", accession)
    return rec.held_bytes_by_directory(t.assessment(), listing)


# Transfer ----------------------------------------------------------------------------


def download_locations(spark: SparkSession, root: str) -> DataFrame:
    """URL and local target of each candidate genome file."""
    return tr.download_locations(_Inputs(spark, root).catalog())


def transfer_manifest(spark: SparkSession, root: str) -> DataFrame:
    """One relative source path per new genome."""
    return tr.transfer_manifest(rec.new_genomes(_Inputs(spark, root).assessment()))


def rejected_locations(spark: SparkSession, root: str) -> DataFrame:
    """New genomes without a usable location."""
    return tr.rejected_locations(rec.new_genomes(_Inputs(spark, root).assessment()))


def fetch_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Objects named in the manifest, one status row each."""
    t = _Inputs(spark, root)
    manifest = tr.transfer_manifest(rec.new_genomes(t.assessment()))
    return tr.fetch_manifest(manifest, t.objects())


def fetch_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    """New genomes fetched with the ``.fasta.gz`` fallback."""
    t = _Inputs(spark, root)
    return tr.fetch_with_fallback(rec.new_genomes(t.assessment()), t.objects())


def _fetched(spark: SparkSession, t: _Inputs, catalog: DataFrame) -> DataFrame:
    """Fetched payloads of new genomes written once, so they are read, not fetched, again."""
    new = rec.new_genomes(t.assessment(catalog))
    requests = new.join(ren.canonical_names(catalog), "accession", "inner")
    fetched = tr.fetch_with_fallback(requests, t.objects(), keep=("scientific_name", "name"))
    location = storage.join(_workspace(spark, "fetched"), "fetched")
    fetched.where(F.col("status") == tr.FETCHED).write.options(**PAYLOAD_PARQUET).parquet(location)
    return spark.read.parquet(location)


def decompress_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Unpack each fetched genome, marking corrupt payloads."""
    t = _Inputs(spark, root)
    return decompress(_fetched(spark, t, t.catalog())).select(
        "accession", "file_name", "status", "fasta", "fasta_bytes"
    )


def _stored(spark: SparkSession, t: _Inputs) -> tuple[DataFrame, str]:
    catalog = t.catalog()
    unpacked = decompress(spread_for_store(_fetched(spark, t, catalog)), keep=("scientific_name", "name"))
    rows = unpacked.where((F.col("status") == OK) & F.col("scientific_name").isNotNull()).select(
        "scientific_name", "accession", F.col("name").alias("file_name"), "fasta_bytes", "fasta"
    )
    store = _workspace(spark, "store")
    store_payloads(spark, rows, store, uuid.uuid4().hex[:12])
    return read_payloads(spark, store), store


def sink_by_species(spark: SparkSession, root: str) -> DataFrame:
    """Store unpacked genomes partitioned by species and read them back."""
    payloads, _ = _stored(spark, _Inputs(spark, root))
    return payloads.select("scientific_name", "accession", "file_name", "fasta")


def export_fasta_tree(spark: SparkSession, root: str) -> DataFrame:
    """Export the stored genomes as a folder tree of named FASTA files."""
    payloads, store = _stored(spark, _Inputs(spark, root))
    return export_with_index(payloads, storage.join(store, "export")).select("rel_path", "accession", "size_bytes", "stored_path")


def route_incoming(spark: SparkSession, root: str) -> DataFrame:
    """Arrived files assigned to species directories."""
    t = _Inputs(spark, root)
    return tr.route_incoming(t.objects(), t.catalog())


def remote_missing_genomes(spark: SparkSession, root: str) -> DataFrame:
    """Catalog assemblies whose genome cannot be obtained."""
    t = _Inputs(spark, root)
    return tr.remote_problems(t.catalog(), t.objects())


def stream_remote_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Run the arrival stream over the remote object table and read its output."""
    t = _Inputs(spark, root)
    work = _workspace(spark, "arrivals")
    catalog = refresh_catalog(spark, t.raw(), t.taxonomy(), storage.join(work, "store"))
    sink = storage.join(work, "sink")
    query = arrivals_query(
        spark,
        storage.join(root, "remote_objects.parque[t]"),
        catalog,
        sink,
        storage.join(work, "checkpoint"),
        base_path=root,
    )
    query.awaitTermination()
    return spark.read.parquet(sink)


# Store -------------------------------------------------------------------------------


def retention_report(spark: SparkSession, root: str) -> DataFrame:
    """Superseded snapshots of every store and what dropping them would free."""
    return ret.superseded_snapshots(InputTables(spark, root).store_snapshots())


# Sync --------------------------------------------------------------------------------


def _sync(spark: SparkSession, t: _Inputs, store: str, run_id: str, stop_after: str | None = None):
    refresh_catalog(spark, t.raw(), t.taxonomy(), store)
    return run_sync(
        spark, store, None, t.held(), t.objects(), run_id, t.selection(), stop_after=stop_after
    )


def sync_collection(spark: SparkSession, root: str) -> DataFrame:
    """Bring the collection in line with the catalog; every change made."""
    t = _Inputs(spark, root)
    return _sync(spark, t, _workspace(spark, "sync"), "first")


def sync_restart_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """A sync stopped after each stage in turn and resumed until it finishes."""
    t = _Inputs(spark, root)
    store = _workspace(spark, "sync")
    for stage in ("assessment", "manifest", "fetched", "stored", "changes"):
        try:
            _sync(spark, t, store, "resumed", stop_after=stage)
        except SyncStopped:
            pass
    return _sync(spark, t, store, "resumed")


def default_update_run(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the catalog, report status, then sync; summarised in one row."""
    t = _Inputs(spark, root)
    store = _workspace(spark, "update")
    refresh_catalog(spark, t.raw(), t.taxonomy(), store)
    before = run_status_report(spark, store, t.held(), t.selection(), refresh=False).first()
    changes = run_sync(spark, store, None, t.held(), t.objects(), "update", t.selection())
    counts = changes.agg(
        *[
            F.count_if(F.col("action") == a).cast("bigint").alias(f"n_{a}")
            for a in ("added", "failed", "removed", "renamed")
        ]
    ).first()
    row = (
        before.n_local,
        before.n_new,
        before.n_old,
        before.up_to_date,
        counts.n_added,
        counts.n_failed,
        counts.n_removed,
        counts.n_renamed,
    )
    return spark.createDataFrame(
        [row],
        "n_local bigint, n_new bigint, n_old bigint, up_to_date boolean, "
        "n_added bigint, n_failed bigint, n_removed bigint, n_renamed bigint",
    )

