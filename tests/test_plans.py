"""Checks on the physical plans of the metadata jobs."""

import os

import pytest

from pyspark.sql import functions as F

from genolake import jobs


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


METADATA_JOBS = ["collection_status", "reconcile", "new_genomes", "old_genomes", "rename_plan",
                 "transfer_manifest", "status_by_species", "held_bytes_by_species", "prune_preview",
                 "route_incoming", "canonical_name", "select_wanted"]


@pytest.mark.parametrize("name", METADATA_JOBS)
def test_metadata_jobs_stay_in_the_jvm(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas"):
        assert python_node not in plan


def test_status_never_reads_genome_bytes(spark, data_dir):
    df = jobs.collection_status(spark, os.path.join(data_dir, "sf0.001"))
    df.collect()
    assert "content" not in df._jdf.queryExecution().executedPlan().toString()


def test_species_names_meet_the_catalog_without_a_species_shuffle(spark, data_dir):
    """Names are cut to the taxa in use, so they are broadcast to the catalog rows, and
    only the small set of distinct taxa is ever partitioned by species."""
    df = jobs.collection_status(spark, os.path.join(data_dir, "sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [species_taxid" not in plan
    assert "BroadcastHashJoin [species_taxid" in plan


def test_genome_bytes_cross_no_exchange_however_long_the_request_list(spark, data_dir, scratch):
    """The object table is read in place, in one pass for few requests and file by file for
    many; no exchange below the fetched rows carries content."""
    import re

    from genolake.operators import transfer as tr
    from genolake.operators.sizing import measured_bytes

    folder = os.path.join(data_dir, "sf0.001")
    new = jobs.new_genomes(spark, folder)
    spark.read.parquet(os.path.join(folder, "remote_objects.parquet")).repartition(5).write.parquet(os.path.join(scratch, "objects"))
    objects = spark.read.parquet(os.path.join(scratch, "objects"))

    def fetched(df):
        return sorted(
            (r.accession, r.status, r.rel_path, None if r.content is None else bytes(r.content))
            for r in df.collect()
        )

    whole = tr.fetch_with_fallback(new, objects)
    expected = fetched(whole)
    requests = new.select("accession").withColumn("path", F.lit("x" * 60))
    for limit in (measured_bytes(requests) // 3, measured_bytes(requests) // 20):
        grouped = tr.fetch_with_fallback(new, objects, key_bytes=limit)
        assert fetched(grouped) == expected
        plan = plan_of(grouped)
        assert plan.count("BroadcastHashJoin [rel_path") > 1 and "SortMergeJoin" not in plan
        for exchange in re.findall(r"Exchange (?:hash|range|RoundRobin)partitioning.*", plan):
            assert "content" not in exchange
        assert "Exchange hashpartitioning(rel_path" not in plan


def test_measured_bytes_counts_text_and_fixed_columns(spark):
    from genolake.operators.sizing import measured_bytes

    df = spark.createDataFrame([("ab", 1), ("", 2), (None, None)], "k string, n bigint")
    assert measured_bytes(df) == 3 * 48 + 2 + 3 * 8
    assert measured_bytes(df.where("n > 5")) == 0


def test_store_files_follow_species_not_tasks(spark, scratch):
    """A species-partitioned store written from rows spread over many tasks holds one
    file per species at this size, not one per species and task; a species with a
    third of the rows is still stored whole."""
    import glob

    from pyspark.sql import functions as F

    from genolake.sinks.payloads import read_payloads, spread_for_store, store_payloads

    species = (
        F.when(F.col("id") % 3 == 0, F.lit("Hot_species"))
        .otherwise(F.concat(F.lit("Species_"), (F.col("id") % 40).cast("string")))
    )
    rows = spark.range(3000).repartition(8).select(
        species.alias("scientific_name"),
        F.format_string("GCA_%09d.1", "id").alias("accession"),
        F.format_string("GCA_%09d.1.fasta", "id").alias("file_name"),
        F.lit(4).cast("bigint").alias("fasta_bytes"),
        F.lit(b">a\n").alias("fasta"),
    )
    plan = plan_of(spread_for_store(rows))
    assert "REBALANCE_PARTITIONS_BY_COL" in plan
    stored = store_payloads(spark, spread_for_store(rows), scratch, "b1")
    files = glob.glob(os.path.join(scratch, "payloads", "batch=*", "scientific_name=*", "*.parquet"))
    assert len(files) <= 41 + 8
    assert stored.count() == 3000
    assert read_payloads(spark, scratch).where("scientific_name = 'Hot_species'").count() == 1000


@pytest.mark.parametrize("name", ["reconcile", "collection_status", "old_genomes"])
def test_assessment_joins_catalog_and_holdings_once(spark, data_dir, name):
    """Old reasons come from a window over accession bases, so the catalog and the held
    inventory meet in a single full outer join, not once per branch of a union."""
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_of(df)
    assert "isFinalPlan=false" in plan
    assert plan.count("FullOuter") == 1


@pytest.mark.parametrize(
    "name",
    ["catalog_conflicting_accessions", "duplicate_held_copies", "empty_held_genomes", "rename_clashes", "select_wanted"],
)
def test_copies_collapse_before_they_are_shuffled(spark, data_dir, name):
    """Groups of copies are counted by partial aggregates and joined back: no window
    gathers a group in one task, and no exchange by accession runs before repeats
    have collapsed."""
    plan = plan_of(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "Window" not in plan
    assert "REPARTITION_BY_COL" not in plan


def test_hot_groups_of_copies(spark):
    """Made-up rows: one catalog row repeated many times, one accession with many
    differing rows, and one accession held as many copies."""
    from pyspark.sql import functions as F

    from genolake.operators.catalog import conflicting_accessions, conflicting_rows, consistent_rows
    from genolake.operators.inventory import duplicate_copies

    repeated = spark.range(3000).select(F.lit("GCA_000000001.1").alias("accession"), F.lit("x").alias("v"))
    differing = spark.range(500).select(
        F.lit("GCA_000000002.1").alias("accession"), F.col("id").cast("string").alias("v")
    )
    single = spark.createDataFrame([("GCA_000000003.1", "y")], "accession string, v string")
    catalog = repeated.unionByName(differing).unionByName(single).repartition(8)
    assert {tuple(r) for r in consistent_rows(catalog).collect()} == {("GCA_000000001.1", "x"), ("GCA_000000003.1", "y")}
    assert {tuple(r) for r in conflicting_rows(catalog).collect()} == {("GCA_000000002.1", str(n)) for n in range(500)}
    assert conflicting_rows(catalog).count() == 500
    conflicts = {r.accession: (r.n_rows, r.n_distinct, r.conflicting) for r in conflicting_accessions(catalog).collect()}
    assert conflicts == {"GCA_000000001.1": (3000, 1, False), "GCA_000000002.1": (500, 500, True)}

    held = spark.range(2000).select(
        F.format_string("/c/d%04d/GCA_000000001.1.fasta", "id").alias("path"),
        F.lit("GCA_000000001.1.fasta").alias("file_name"),
        F.lit(5).cast("bigint").alias("size_bytes"),
    ).repartition(8)
    copies = duplicate_copies(held).collect()
    assert len(copies) == 2000
    assert [r.path for r in copies if r.kept] == ["/c/d1999/GCA_000000001.1.fasta"]


def test_consistent_catalog_rows_take_one_exchange(spark):
    """Made-up rows: repeated, conflicting, with nulls, and without an accession."""
    from genolake.operators.catalog import consistent_rows

    rows = [("a", "1", None), ("a", "1", None), ("b", "1", "x"), ("b", None, "x"), ("c", None, None), (None, "1", "x")]
    catalog = spark.createDataFrame(rows, "accession string, v string, w string").repartition(4, "v")
    found = consistent_rows(catalog)
    plan = plan_of(found)
    assert plan.count("Exchange hashpartitioning(accession") == 1 and "Join" not in plan
    assert sorted(map(tuple, found.collect())) == [("a", "1", None), ("c", None, None)]


def test_arriving_content_is_not_exchanged(spark, data_dir):
    from genolake.streaming.arrivals import process_arrivals

    objects = spark.read.parquet(os.path.join(data_dir, "sf0.001", "remote_objects.parquet"))
    catalog = spark.createDataFrame([("GCA_000000001.1", "x")], "accession string, scientific_name string")
    plan = plan_of(process_arrivals(objects, catalog))
    assert "content" not in plan[:plan.index("ArrowEvalPython")]


def test_selection_is_broadcast_when_measured_small(spark, data_dir):
    """A selection whose plan the optimizer estimates as large but which measures small
    is still broadcast, so the catalog is never shuffled by species; without the
    broadcast the wanted flags are the same."""
    from pyspark.sql import functions as F

    from genolake.operators.catalog import enriched_catalog
    from genolake.operators.selection import mark_wanted
    from genolake.sources.catalog import catalog_from_table
    from genolake.sources.taxonomy import taxonomy_from_table

    folder = os.path.join(data_dir, "sf0.001")

    def table(name):
        return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))

    catalog = enriched_catalog(
        catalog_from_table(table("assemblies")), taxonomy_from_table(table("taxon_names"))
    ).select("accession", "scientific_name")
    some = [r.scientific_name for r in catalog.where("scientific_name IS NOT NULL").select("scientific_name").distinct().limit(3).collect()]
    estimated_large = spark.range(10_000_000).where(F.col("id") < len(some)).select(
        F.element_at(F.array(*[F.lit(n) for n in some]), (F.col("id") + 1).cast("int")).alias("scientific_name")
    )
    measured = mark_wanted(catalog, estimated_large)
    planned = mark_wanted(catalog, estimated_large, broadcast_bytes=None)
    assert "BroadcastHashJoin [scientific_name" in plan_of(measured)
    assert "BroadcastHashJoin [scientific_name" not in plan_of(planned)
    got, expected = measured.collect(), planned.collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == {tuple(r) for r in expected}
    assert measured.where("wanted").count() > 0
