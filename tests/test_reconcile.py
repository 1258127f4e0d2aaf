import os

from pyspark.sql import functions as F

from genolake import jobs
from genolake.operators import inventory as inv
from genolake.operators import reconcile as rec
from genolake.sources import selection_from_names


def catalog_of(spark, accessions, species="Foo_bar"):
    rows = [(a, species, None) for a in accessions]
    return spark.createDataFrame(rows, "accession string, scientific_name string, ftp_path string")


def listing_of(spark, names, species="Foo_bar"):
    # Made-up held files: empty files under a species folder, with a random-looking suffix.
    rows = [(f"/c/{species}/{n}", n, 0) for n in names]
    return spark.createDataFrame(rows, "path string, file_name string, size_bytes bigint")


def status(spark, catalog, held, selection):
    r = rec.collection_status(rec.assess(catalog, inv.inventory_by_accession(held), selection)).first()
    return r.n_local, r.n_new, r.n_old, r.up_to_date


def test_fresh_collection(spark):
    accs = [f"GCA_{i:09d}.1" for i in range(1, 13)]
    got = status(spark, catalog_of(spark, accs), listing_of(spark, []), selection_from_names(spark, ["Foo_bar"]))
    assert got == (0, 12, 0, False)


def test_changed_collection(spark):
    accs = [f"GCA_{i:09d}.1" for i in range(1, 21)]
    held = listing_of(spark, [f"{a}.fastaQx9{i}" for i, a in enumerate(accs[:10])])
    catalog = catalog_of(spark, accs[1:])
    assessment = rec.assess(catalog, inv.inventory_by_accession(held), selection_from_names(spark, ["Foo_bar"]))
    r = rec.collection_status(assessment).first()
    assert (r.n_local, r.n_new, r.n_old) == (10, 10, 1)
    old = rec.old_genomes(assessment).first()
    assert (old.accession, old.reason) == (accs[0], "withdrawn")


def test_all_versions_read_and_reasons(spark):
    catalog = catalog_of(spark, ["GCA_000000001.12", "GCA_000000002.2", "GCA_000000003.1"])
    catalog = catalog.unionByName(catalog_of(spark, ["GCA_000000004.1"], species="Other"))
    held = listing_of(spark, [
        "GCA_000000001.12_x.fasta", "GCA_000000002.1.fasta", "GCA_000000005.1.fasta", "GCA_000000004.1.fasta",
    ])
    a = rec.assess(catalog, inv.inventory_by_accession(held), selection_from_names(spark, ["Foo_bar"]))
    got = {r.accession: (r.state, r.reason) for r in a.collect()}
    assert got == {
        "GCA_000000001.12": ("current", None),
        "GCA_000000002.2": ("new", None),
        "GCA_000000003.1": ("new", None),
        "GCA_000000002.1": ("old", "superseded"),
        "GCA_000000005.1": ("old", "withdrawn"),
        "GCA_000000004.1": ("old", "out_of_scope"),
    }
    safe = {r.accession for r in rec.prune_safe(a, inv.accession_files(held)).collect()}
    assert safe == {"GCA_000000005.1"}
    everything = {r.accession for r in rec.prune_all(a, inv.accession_files(held)).collect()}
    assert everything == {"GCA_000000002.1", "GCA_000000005.1", "GCA_000000004.1"}


def test_status_laws_on_shared_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    states = {r.accession: r.state for r in jobs.reconcile(spark, folder).collect()}
    new = {r.accession for r in jobs.new_genomes(spark, folder).collect()}
    old = {r.accession for r in jobs.old_genomes(spark, folder).collect()}
    wanted = {r.accession for r in jobs.select_wanted(spark, folder).collect()}
    s = jobs.collection_status(spark, folder).first()
    assert not new & old
    n_current = sum(1 for v in states.values() if v == "current")
    assert s.n_local == n_current + s.n_old
    assert s.n_local - s.n_old + s.n_new == len(wanted)
    assert (s.n_new, s.n_old) == (len(new), len(old))
    pruned = {r.accession for r in jobs.prune_all(spark, folder).select("accession").distinct().collect()}
    assert len(pruned) == s.n_old


def test_selection_only_grows_the_wanted_set(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    catalog = jobs._Inputs(spark, folder).catalog()
    from genolake.operators.selection import select_wanted

    small = {r.accession for r in select_wanted(catalog, selection_from_names(spark, ["Marveella_hadrei"])).collect()}
    large = {r.accession for r in select_wanted(catalog, selection_from_names(spark, ["Marveella_hadrei", "x", "Cormonas_lyata"])).collect()}
    assert small and small <= large


def test_reasons_follow_the_listed_versions(spark):
    """Old reasons on a made-up catalog: another listed version makes a held accession
    superseded (replacement held or not), none makes it withdrawn, and an accession
    without a version never counts as another version of anything."""
    from genolake.operators.reconcile import assess

    catalog = spark.createDataFrame(
        [
            ("GCA_000000001.2", "Sp_a", "p1"),
            ("GCA_000000002.3", "Sp_a", "p2"),
            ("GCA_000000003", "Sp_a", "p3"),
            ("GCA_000000004.1", None, "p4"),
        ],
        "accession string, scientific_name string, ftp_path string",
    )
    inventory = spark.createDataFrame(
        [
            ("GCA_000000001.1", "/c/a1", 1, 10),
            ("GCA_000000001.2", "/c/a2", 1, 10),
            ("GCA_000000002.1", "/c/b1", 1, 10),
            ("GCA_000000003.1", "/c/c1", 1, 10),
            ("GCA_000000004.1", "/c/d1", 1, 10),
            ("GCA_000000009.1", "/c/z1", 1, 10),
        ],
        "accession string, path string, n_files int, total_bytes bigint",
    )
    got = {
        r.accession: (r.state, r.reason, r.replacement_held)
        for r in assess(catalog, inventory, None).collect()
    }
    assert got == {
        "GCA_000000001.1": ("old", "superseded", True),
        "GCA_000000001.2": ("current", None, None),
        "GCA_000000002.1": ("old", "superseded", False),
        "GCA_000000002.3": ("new", None, None),
        "GCA_000000003": ("new", None, None),
        "GCA_000000003.1": ("old", "withdrawn", None),
        "GCA_000000004.1": ("old", "out_of_scope", None),
        "GCA_000000009.1": ("old", "withdrawn", None),
    }
