import datetime
import os

import pytest

from genolake import schemas
from genolake.sinks.fasta_tree import export_fasta_tree
from genolake.sinks.tables import read_catalog_export, write_catalog_tsv
from genolake.sources import (
    list_collection,
    read_catalog_tsv,
    read_names_dump,
    read_saved_catalog,
    read_saved_names,
    read_species_file,
    selection_from_lines,
    selection_from_names,
)

HEADER = "\t".join(n for n, _ in schemas.RAW_CATALOG_COLUMNS)


def catalog_line(acc, taxid, organism, infra, ftp):
    values = [acc, "PRJ1", "na", "na", str(taxid), str(taxid), organism, infra, "", "latest",
              "Complete Genome", "Full", "2016-01-02", "ASM1v1", "Lab", ftp, "NA"]
    return "\t".join(values)


def test_upstream_tsv_with_banner(spark, scratch):
    # Made-up catalog lines in the upstream layout: banner, "# " header, data.
    path = os.path.join(scratch, "assembly_summary.txt")
    with open(path, "w") as f:
        f.write("#   See the readme for a description of the columns\n")
        f.write("# " + HEADER + "\n")
        f.write(catalog_line("GCA_000000001.1", 11, "Foo bar K1", "strain=K1", "ftp://h/genomes/all/x") + "\n")
        f.write(catalog_line("GCA_000000002.3", 12, " Foo  baz \"q\"", "", "na") + "\n")
    rows = {r.accession: r for r in read_catalog_tsv(spark, path).collect()}
    assert set(rows) == {"GCA_000000001.1", "GCA_000000002.3"}
    one, two = rows["GCA_000000001.1"], rows["GCA_000000002.3"]
    assert one.species_taxid == 11 and one.seq_rel_date == datetime.date(2016, 1, 2)
    assert one.biosample == "na" and one.excluded_from_refseq is None
    assert two.organism_name == " Foo  baz \"q\"" and two.infraspecific_name is None and two.ftp_path == "na"


def test_names_dump(spark, scratch):
    # Made-up taxonomy lines in the tab-bar-tab dump layout.
    path = os.path.join(scratch, "names.dmp")
    lines = [
        ("1", "Foo bar", "", "scientific name"),
        ("1", "Foo \"quoted\" bar", "", "synonym"),
        ("2", "[Baz] qux", "Baz qux <x>", "scientific name"),
    ]
    with open(path, "w") as f:
        for row in lines:
            f.write("\t|\t".join(row) + "\t|\n")
    got = [tuple(r) for r in read_names_dump(spark, path).collect()]
    assert got == [(1, "Foo bar", "scientific name"), (1, 'Foo "quoted" bar', "synonym"),
                   (2, "[Baz] qux", "scientific name")]


def test_species_file_and_literals(spark, scratch):
    path = os.path.join(scratch, "species.txt")
    with open(path, "w", newline="") as f:
        f.write("# my picks\r\nFoo_bar\r\n\tBaz_qux  \n\n   \nFoo_bar\nGenus species\n")
    lines = read_species_file(spark, path)
    names = {r.scientific_name for r in selection_from_lines(lines).collect()}
    assert names == {"# my picks", "Foo_bar", "Baz_qux", "Genus species"}
    assert selection_from_names(spark, []).count() == 0
    assert {r.scientific_name for r in selection_from_names(spark, ["A", " A", "B"]).collect()} == {"A", "B"}


def test_list_collection_keeps_empty_files_and_hidden_folders(spark, scratch):
    root = os.path.join(scratch, "genbank")
    layout = {
        "_Foo_bar/GCA_000000001.1.fasta": b"",
        "Baz_qux/GCA_000000002.1.fasta.gz": b"xyz",
        "Baz_qux/deeper/GCA_000000003.1.fasta": b"a",
        ".info/log_2020-01-01 10:00:00.txt": b"log",
        "loose.txt": b"l",
    }
    for rel, data in layout.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "wb") as f:
            f.write(data)
    got = {r.path: (r.file_name, r.size_bytes) for r in list_collection(spark, root).collect()}
    assert got == {os.path.join(root, rel): (rel.rsplit("/", 1)[-1], len(data)) for rel, data in layout.items()}


def test_catalog_tsv_round_trip(spark, scratch):
    # Made-up catalog rows with values that are hard to keep in text form.
    values = [
        ("GCA_1.1", 1, "Foo", "tab\there", "\"quoted\"", " edge ", "", None, 7, None, "", "x", "latest",
         "Full", datetime.date(2020, 1, 1), "a sm", "Zürich Lab", "line\nbreak"),
        ("GCA_2.1", None, None, None, None, None, None, None, None, None, None, None, None,
         None, None, None, None, None),
    ]
    df = spark.createDataFrame(values, schemas.CATALOG)
    path = os.path.join(scratch, "export")
    write_catalog_tsv(df, path)
    write_catalog_tsv(df, path)
    back = read_catalog_export(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(values, key=repr)
    with open(next(os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv"))) as f:
        assert f.readline().startswith("accession\tspecies_taxid\tscientific_name")


def test_missing_saved_tables_fail(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_saved_catalog(spark, scratch)
    with pytest.raises(FileNotFoundError):
        read_saved_names(spark, scratch)


def test_export_tree_writes_whole_files_and_never_overwrites(spark, scratch):
    rows = [("Foo_bar", "GCA_1.1", "GCA_1.1_Foo_bar.fasta", b">1\nAC\n"),
            ("Baz", "GCA_2.1", "GCA_2.1_Baz.fasta", b">2\nGT\n")]
    payloads = spark.createDataFrame(rows, "scientific_name string, accession string, file_name string, fasta binary")
    root = os.path.join(scratch, "tree")
    os.makedirs(os.path.join(root, "Baz"))
    with open(os.path.join(root, "Baz", "GCA_2.1_Baz.fasta"), "wb") as f:
        f.write(b"different")
    got = {r.rel_path: r.status for r in export_fasta_tree(payloads, root).collect()}
    assert got == {"Foo_bar/GCA_1.1_Foo_bar.fasta": "written", "Baz/GCA_2.1_Baz.fasta": "clash"}
    with open(os.path.join(root, "Foo_bar", "GCA_1.1_Foo_bar.fasta"), "rb") as f:
        assert f.read() == b">1\nAC\n"
    with open(os.path.join(root, "Baz", "GCA_2.1_Baz.fasta"), "rb") as f:
        assert f.read() == b"different"
    again = {r.rel_path: r.status for r in export_fasta_tree(payloads, root).collect()}
    assert again["Foo_bar/GCA_1.1_Foo_bar.fasta"] == "unchanged"
    assert not [n for n in os.listdir(os.path.join(root, "Foo_bar")) if n.endswith(".part")]


def test_folder_walk_streams_bounded_batches(scratch):
    """A folder with many files is emitted in batches of the given size, none lost."""
    import pyarrow as pa

    from genolake.sources.inventory import _list_folders

    root = os.path.join(scratch, "genbank")
    hot = os.path.join(root, "Hot_species")
    os.makedirs(hot)
    for i in range(7):
        with open(os.path.join(hot, f"GCA_{i:09d}.1.fasta"), "wb") as f:
            f.write(b">x\n")
    folders = pa.RecordBatch.from_pydict({"folder": ["Hot_species"]})
    batches = list(_list_folders(root, batch_rows=2)([folders]))
    assert [b.num_rows for b in batches] == [2, 2, 2, 1]
    names = sorted(n for b in batches for n in b.column("file_name").to_pylist())
    assert names == [f"GCA_{i:09d}.1.fasta" for i in range(7)]


def test_stored_name_fits_one_path_component():
    from genolake.sinks.fasta_tree import stored_name

    assert stored_name("GCA_1.1_Foo_bar.fasta") == "GCA_1.1_Foo_bar.fasta"
    long_a = "GCA_000000001.1_" + "Zürich_" * 60 + "a.fasta"
    long_b = "GCA_000000001.1_" + "Zürich_" * 60 + "b.fasta"
    a, b = stored_name(long_a), stored_name(long_b)
    assert len(a.encode("utf-8")) <= 255 and len(b.encode("utf-8")) <= 255
    assert a.startswith("GCA_000000001.1_Zürich_") and a.endswith(".fasta")
    assert a != b and stored_name(long_a) == a
    exact = "x" * 249 + ".fasta"
    assert stored_name(exact) == exact


def test_export_tree_stores_over_long_names_under_a_short_name(spark, scratch):
    from genolake.sinks.fasta_tree import stored_name

    # Made-up genome whose descriptive name is longer than a file name may be.
    name = "GCA_000000007.1_" + "_".join(f"token{i}" for i in range(60)) + "_Contig.fasta"
    payloads = spark.createDataFrame(
        [("Foo_bar", "GCA_000000007.1", name, b">7\nACGT\n")],
        "scientific_name string, accession string, file_name string, fasta binary",
    )
    root = os.path.join(scratch, "tree")
    (row,) = export_fasta_tree(payloads, root).collect()
    assert row.rel_path == "Foo_bar/" + name and row.status == "written"
    assert row.stored_path == "Foo_bar/" + stored_name(name) != row.rel_path
    with open(os.path.join(root, row.stored_path), "rb") as f:
        assert f.read() == b">7\nACGT\n"
    (again,) = export_fasta_tree(payloads, root).collect()
    assert again.status == "unchanged"
