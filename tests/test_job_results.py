"""Jobs whose results no reference statement gives, against other jobs."""

import os

import pytest
from pyspark.sql import functions as F

from genolake import jobs
from genolake.sinks.fasta_tree import INDEX, export_with_index


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_estimated_species_are_close(spark, folder):
    (row,) = jobs.approx_distinct_species(spark, folder).collect()
    exact = jobs.distinct_species(spark, folder).count()
    assert abs(row[0] - exact) <= 0.1 * exact + 1


def test_update_run_sums_up_status_and_changes(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    (row,) = jobs.default_update_run(spark, folder).collect()
    (status,) = jobs.collection_status(spark, folder).collect()
    assert tuple(row)[:4] == tuple(status)
    changes = {r.action: r["count"] for r in jobs.sync_collection(spark, folder).groupBy("action").count().collect()}
    assert tuple(row)[4:] == tuple(changes.get(a, 0) for a in ("added", "failed", "removed", "renamed"))


def test_exported_genomes_are_found_by_the_index(spark, scratch):
    """Made-up genomes, one with a name that no file system takes."""
    made = [("Aus_bus", "GCA_1.1", "GCA_1.1_x.fasta", b">a\nAC"), ("Aus_bus", "GCA_2.1", "GCA_2.1_" + "y" * 300 + ".fasta", b">b\nGT")]
    payloads = spark.createDataFrame(made, "scientific_name string, accession string, file_name string, fasta binary")
    export_with_index(payloads, scratch)
    found = {}
    for row in spark.read.parquet(os.path.join(scratch, INDEX, "*")).collect():
        with open(os.path.join(scratch, row.stored_path), "rb") as f:
            found[row.rel_path] = f.read()
    assert found == {f"{species}/{name}": fasta for species, _, name, fasta in made}


def test_export_lists_every_stored_genome(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    stored = jobs.sink_by_species(spark, folder).select(
        F.concat_ws("/", "scientific_name", "file_name"), "accession", F.octet_length("fasta"))
    exported = jobs.export_fasta_tree(spark, folder).collect()
    assert sorted(tuple(r)[:3] for r in exported) == sorted(map(tuple, stored.collect()))
    assert len({r.stored_path for r in exported}) == len(exported)
    for r in exported:
        short = all(len(part.encode()) <= 255 for part in r.rel_path.split("/"))
        assert (r.stored_path == r.rel_path) == short and r.stored_path.split("/")[1].startswith(r.accession + "_")
