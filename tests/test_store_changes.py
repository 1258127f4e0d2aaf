"""Compaction, repair, the saved inventory and syncs from a folder, on small stores.
Genomes, catalogs and damaged files here are made up for the tests."""

import glob
import gzip
import os

import pytest
from genolake import storage
from genolake.operators import inventory as inv
from genolake.operators import transfer as tr
from genolake.plans.build import refresh_catalog
from genolake.plans.compact import compact_store
from genolake.plans.sync import SyncStopped, sync_collection
from genolake.sinks import parts
from genolake.sinks.payloads import read_payloads, replace_species, scan_payloads, store_payloads
from genolake.sources import InputTables, catalog_from_table, held_from_table, selection_from_lines, taxonomy_from_table

CATALOG = "accession string, scientific_name string, organism_name string, infraspecific_name string, isolate string, assembly_level string, ftp_path string"


def as_set(df):
    return {tuple(r) for r in df.collect()}


def listed(spark, *accessions):
    rows = [(a, "A_a" if a < "GCA_3" else None, "Aa", None, None, "Contig", f"{tr.DEFAULT_PREFIX}{a}/{a}_x") for a in accessions]
    return spark.createDataFrame(rows, CATALOG)


def stored(spark, store, *genomes):
    rows = [(s, a, f"{a}.fasta", len(t), t.encode()) for s, a, t in genomes]
    df = spark.createDataFrame(rows, "scientific_name string, accession string, file_name string, fasta_bytes bigint, fasta binary")
    store_payloads(spark, df, store, "first")


def held_files_of(store):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(os.path.join(store, "payloads", "batch=*", "*=*", "*.parquet"))}


def contents(spark, store):
    return {(r.scientific_name, r.accession, bytes(r.fasta).decode()) for r in read_payloads(spark, store).collect()}


def test_compaction_rewrites_only_species_that_lose_a_genome(spark, scratch):
    genomes = [
        ("A_a", "GCA_1.1", "old"), ("A_a", "GCA_1.2", "new"), ("B b:%ü", "GCA_2.1", "withdrawn"), ("B b:%ü", "GCA_2b.1", "kept"),
        ("C_c", "GCA_3.1", "superseded, replacement not held"), ("D_d", "GCA_4.1", "only one, withdrawn"), (None, "GCA_5.1", "no species"), (None, "GCA_6.1", "gone"),
    ]
    stored(spark, scratch, *genomes)
    before = held_files_of(scratch)
    catalog = listed(spark, "GCA_1.2", "GCA_2b.1", "GCA_3.2", "GCA_5.1")
    assert set(compact_store(spark, scratch, catalog)) == {"A_a", "B b:%ü", "D_d", None}
    gone = {"GCA_1.1", "GCA_2.1", "GCA_4.1", "GCA_6.1"}
    assert contents(spark, scratch) == {g for g in genomes if g[1] not in gone}
    after = held_files_of(scratch)
    assert {f for f in after if "C_c" in f} == {f for f in before if "C_c" in f} and not any("D_d" in f for f in after)
    assert not [f for f in set(before) - set(after) if "C_c" in f] and len(set(before) & set(after)) == 1
    assert compact_store(spark, scratch, catalog) == [] and held_files_of(scratch) == after
    with pytest.raises(ValueError, match="empty"):
        compact_store(spark, scratch, catalog.limit(0))


def test_a_part_costs_one_file_whatever_its_name(spark, scratch):
    names = ["A_a", None, "", "B b:%ü", "c=d/[e]", "__x", *(f"S_{n}" for n in range(200))]
    genomes = [(s, f"GCA_{i}.{v}", "x" * v) for i, s in enumerate(names) for v in (1, 2)]
    rows = [(s, a, f"{a}.fasta", len(t), t.encode()) for s, a, t in genomes]
    df = spark.createDataFrame(rows, "scientific_name string, accession string, file_name string, fasta_bytes bigint, fasta binary")
    store_payloads(spark, df.repartition(4, "scientific_name").sortWithinPartitions("accession"), scratch, "first")
    folders = glob.glob(os.path.join(scratch, "payloads", "batch=*", "*=*"))
    assert len(folders) == len(names) - 1  # no name and an empty one share a part
    assert sum(len(os.listdir(folder)) for folder in folders) <= len(names)
    assert contents(spark, scratch) == {(s or None, a, t) for s, a, t in genomes}


def test_a_replacement_that_stops_early_changes_nothing(spark, scratch, monkeypatch):
    stored(spark, scratch, ("A_a", "GCA_1.1", "old"), ("A_a", "GCA_1.2", "new"))
    catalog, before = listed(spark, "GCA_1.2"), contents(spark, scratch)

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as stopped:
        stopped.setattr(parts.storage, "write_text", stop)
        with pytest.raises(OSError):
            compact_store(spark, scratch, catalog)
    assert contents(spark, scratch) == before
    assert compact_store(spark, scratch, catalog) == ["A_a"]
    assert contents(spark, scratch) == {("A_a", "GCA_1.2", "new")}


def test_scanning_the_store_lists_no_species_folders(spark, scratch):
    assert scan_payloads(spark, scratch) is None
    species = ["A_a", "B b:%ü", "7", "", None, *(f"S_{i}" for i in range(40))]
    stored(spark, scratch, *[(s, f"GCA_{i}.1", "ACGT" * i) for i, s in enumerate(species)])
    new = spark.createDataFrame([("A_a", "GCA_x.1", "x.fasta", 1, b"T")], "scientific_name string, accession string, file_name string, fasta_bytes bigint, fasta binary")
    replace_species(scratch, ["A_a", "S_3"], new)
    found = scan_payloads(spark, scratch)
    assert as_set(found) == as_set(read_payloads(spark, scratch)) and found.count() == len(species) - 1
    assert len(found.inputFiles()) < len(species) / 2
    some = spark.createDataFrame([("B b:%ü",), (None,), ("S_3",), ("none",)], "scientific_name string")
    assert as_set(scan_payloads(spark, scratch, ("accession",), some.union(some))) == {("GCA_1.1",), ("GCA_3.1",), ("GCA_4.1",)}


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    t = InputTables(spark, os.path.join(data_dir, "sf0.001"))
    return t, taxonomy_from_table(t.taxon_names()), held_from_table(t.held_files()), selection_from_lines(t.species_picks())


def test_sync_from_folder_equals_sync_from_table(spark, tables, scratch):
    t, taxonomy, held, selection = tables
    mirror = os.path.join(scratch, "mirror")
    for r in t.remote_objects().collect():
        os.makedirs(os.path.dirname(os.path.join(mirror, r.rel_path)), exist_ok=True)
        with open(os.path.join(mirror, r.rel_path), "wb") as out:
            out.write(r.content)

    def run(name, remote):
        store = os.path.join(scratch, name)
        refresh_catalog(spark, catalog_from_table(t.assemblies()), taxonomy, store)
        return as_set(sync_collection(spark, store, None, held.drop("modified_at"), remote, "r", selection))

    expected = run("table", t.remote_objects())
    os.makedirs(os.path.join(mirror, "further", "GCA_000000001.1_x"))
    assert run("folder", mirror) == expected
    # A folder where a candidate should be can't be read as a file: only its genome fails.
    accession = min(a for a, action, _, _ in expected if action == "added")
    path = next(r.rel_path for r in t.remote_objects().select("rel_path").collect() if f"/{accession}_" in r.rel_path and "_genomic." in r.rel_path)
    base = os.path.join(mirror, path.split("_genomic.")[0])
    for ext in tr.GENOME_EXTS:
        if os.path.exists(f"{base}_genomic{ext}"):
            os.replace(f"{base}_genomic{ext}", f"{base}_moved{ext}")
    os.makedirs(f"{base}_genomic{tr.GENOME_EXTS[0]}")
    changed = run("unreadable", mirror)
    assert (accession, "failed", None, "unreadable") in changed
    assert {c for c in changed if c[0] != accession and c[1] != "removed"} == {c for c in expected if c[0] != accession and c[1] != "removed"}


@pytest.mark.parametrize("stage", ["stored"])
def test_resumed_run_keeps_its_catalog(spark, tables, scratch, stage):
    t, taxonomy, held, selection = tables
    early, late = (catalog_from_table(a) for a in (t.assemblies().where("seq_rel_date < date'2025-01-01'"), t.assemblies()))
    whole, resumed = os.path.join(scratch, "whole"), os.path.join(scratch, "resumed")
    refresh_catalog(spark, early, taxonomy, whole)
    expected = as_set(sync_collection(spark, whole, None, held, t.remote_objects(), "r", selection))
    refresh_catalog(spark, early, taxonomy, resumed)
    with pytest.raises(SyncStopped):
        sync_collection(spark, resumed, None, held, t.remote_objects(), "r", selection, stop_after=stage)
    # A half-written table, as a stopped job leaves it, and one of another run.
    left = storage.made(os.path.join(resumed, "runs", "r", "changes", "v0-half"))
    other = os.path.join(resumed, "runs", "s", "changes", "v0-half")
    for folder in (left, other):
        os.makedirs(folder)
    refresh_catalog(spark, late, taxonomy, resumed)
    assert as_set(sync_collection(spark, resumed, None, held, t.remote_objects(), "r", selection)) == expected
    assert not os.path.exists(left) and os.path.exists(other)
    # The next run takes up the refreshed catalog.
    assert as_set(sync_collection(spark, resumed, None, held, t.remote_objects(), "next", selection)) != expected


def test_listing_after_a_sync_has_one_kind_of_path(spark, tables, scratch):
    from genolake.plans.sync import read_listing

    t, taxonomy, held, selection = tables
    refresh_catalog(spark, catalog_from_table(t.assemblies()), taxonomy, scratch)
    sync_collection(spark, scratch, None, held, t.remote_objects(), "r", selection)
    assert read_listing(spark, scratch).where("path not like '/mnt/collection/genbank/%'").isEmpty()
    assert inv.genome_files(read_listing(spark, scratch)).count() > 0
