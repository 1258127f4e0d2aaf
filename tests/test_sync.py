import os

import pytest
from pyspark.sql import functions as F

from genolake import storage
from genolake.operators import inventory as inv
from genolake.plans.build import refresh_catalog
from genolake.plans.sync import SyncStopped, apply_changes, read_listing, sync_collection
from genolake.sources import InputTables, catalog_from_table, held_from_table, selection_from_lines, taxonomy_from_table


def inputs(spark, folder):
    t = InputTables(spark, folder)
    return {
        "raw": catalog_from_table(t.assemblies()),
        "taxonomy": taxonomy_from_table(t.taxon_names()),
        "held": held_from_table(t.held_files()),
        "objects": t.remote_objects(),
        "selection": selection_from_lines(t.species_picks()),
    }


def run(spark, store, i, run_id, held=None, **kw):
    catalog = refresh_catalog(spark, i["raw"], i["taxonomy"], store)
    return sync_collection(
        spark, store, catalog, held if held is not None else i["held"], i["objects"], run_id,
        i["selection"], **kw,
    )


def as_set(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return inputs(spark, os.path.join(data_dir, "sf0.001"))


def test_second_sync_changes_nothing(spark, tables, scratch):
    first = as_set(run(spark, scratch, tables, "one"))
    actions = {a for _, a, _, _ in first}
    assert {"added", "failed", "removed", "renamed"} <= actions
    listing = read_listing(spark, scratch)
    second = as_set(run(spark, scratch, tables, "two", held=listing))
    assert not [c for c in second if c[1] in ("added", "removed", "renamed")]
    assert {c for c in second if c[1] == "failed"} == {c for c in first if c[1] == "failed"}


def test_resumed_sync_equals_uninterrupted(spark, tables, scratch):
    whole_store = os.path.join(scratch, "whole")
    whole = as_set(run(spark, whole_store, tables, "r"))
    resumed_store = os.path.join(scratch, "resumed")
    for stage in ("assessment", "manifest", "fetched", "stored", "changes", "listing"):
        with pytest.raises(SyncStopped):
            run(spark, resumed_store, tables, "r", stop_after=stage)
    resumed = as_set(run(spark, resumed_store, tables, "r"))
    assert resumed == whole
    # Added files carry the time they were stored, so compare without it.
    cols = ["path", "file_name", "size_bytes"]
    assert as_set(read_listing(spark, resumed_store).select(cols)) == as_set(
        read_listing(spark, whole_store).select(cols)
    )
    stored = spark.read.parquet(storage.join(resumed_store, "payloads"))
    assert stored.count() == stored.select("accession").distinct().count()
    payload_batches = [d for d in storage.list_dirs(storage.join(resumed_store, "payloads"))]
    assert len(payload_batches) == 1


def test_changes_are_one_row_each(spark, tables, scratch):
    changes = run(spark, scratch, tables, "u")
    assert changes.count() == changes.select("accession", "action", "path").distinct().count()
    added = changes.where(F.col("action") == "added")
    assert added.where(F.col("path").isNull()).count() == 0
    failed = changes.where(F.col("action") == "failed")
    assert {r.detail for r in failed.select("detail").distinct().collect()} <= {
        "no_path", "foreign_path", "missing", "corrupt"
    }


def test_apply_changes_twice_is_stable(spark, tables, scratch):
    changes = run(spark, scratch, tables, "a")
    files = inv.accession_files(tables["held"])
    once = apply_changes(files, changes)
    twice = apply_changes(once, changes)
    assert as_set(once) == as_set(twice)
    assert once.count() == once.select("accession", "path").distinct().count()


def test_empty_catalog_refuses_to_prune(spark, tables, scratch):
    empty = tables["raw"].limit(0)
    catalog = refresh_catalog(spark, empty, tables["taxonomy"], scratch)
    with pytest.raises(ValueError, match="empty"):
        sync_collection(spark, scratch, catalog, tables["held"], tables["objects"], "e", tables["selection"]).collect()


def test_sync_stores_payloads_clustered_by_species(spark, tables, scratch):
    """The payloads a sync stores are clustered by species before they are written, so
    each species folder of the batch holds one file at this size, and every stored
    genome is a row of the store exactly once."""
    import glob

    from genolake.sinks.payloads import read_payloads

    store = os.path.join(scratch, "store")
    changes = run(spark, store, tables, "clustered")
    added = {r.accession for r in changes.where(F.col("action") == "added").collect()}
    folders = glob.glob(os.path.join(store, "payloads", "batch=*", "scientific_name=*"))
    assert folders
    for folder in folders:
        assert len(glob.glob(os.path.join(folder, "*.parquet"))) == 1, folder
    stored = read_payloads(spark, store).select("accession").collect()
    assert len(stored) == len({r.accession for r in stored}) == len(added)
