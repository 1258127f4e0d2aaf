import pytest
from pyspark.sql import functions as F

from genolake.functions import (
    accession_base,
    accession_from_tokens,
    accession_version,
    canonical_name,
    directory_of,
    distinct_tokens,
    drop_rank_words,
    is_genome_file,
    markers_to_null,
    parse_accession,
    sanitize,
    strip_white_space,
)


def one(spark, expr, value, type_="string"):
    df = spark.createDataFrame([(value,)], f"v {type_}")
    return df.select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "text,expected",
    [
        ("Zürich a²b_c  d", "Zürich_a_b_c_d"),
        ("strain=H-6-12; ATCC 35947", "strain_H_6_12_ATCC_35947"),
        ("x́y", "x_y"),
        ("Ké ő", "Ké_ő"),
        ("__a__", "_a_"),
        ("", ""),
        (None, None),
        ("Complete Genome", "Complete_Genome"),
        ("[Genus] species", "_Genus_species"),
        ("日本 株", "日本_株"),
    ],
)
def test_sanitize(spark, text, expected):
    assert one(spark, sanitize, text) == expected


def test_sanitize_idempotent_and_no_double_underscore(spark):
    rows = [("a__b",), (" -x- ",), ("Zürich²",), ("a_b",)]
    df = spark.createDataFrame(rows, "v string").select(sanitize("v").alias("s"))
    out = df.select("s", sanitize("s").alias("t")).collect()
    for r in out:
        assert r.s == r.t
        assert "__" not in r.s


@pytest.mark.parametrize(
    "text,expected",
    [
        ("Foo_bar_subsp_baz_str_K1", "Foo_bar_baz_K1"),
        ("sp_x_sp", "sp_x_sp"),
        ("a_Str_b", "a_Str_b"),
        ("a_str_str_b", "a_b"),
        ("a_strain_sub_substr_sp_b", "a_b"),
        ("a__str_b", "a_b"),
        ("a_subspecies_b", "a_subspecies_b"),
        (None, None),
    ],
)
def test_drop_rank_words(spark, text, expected):
    assert one(spark, drop_rank_words, text) == expected
    assert one(spark, drop_rank_words, expected) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("Foo_bar_Foo_bar_K1", "Foo_bar_K1"),
        ("foo_Foo_foo", "foo_Foo"),
        ("_a_b__c", "_a_b_c"),
        ("a", "a"),
        (None, None),
    ],
)
def test_distinct_tokens(spark, text, expected):
    assert one(spark, distinct_tokens, text) == expected


# Catalog fields, sanitized, and the expected descriptive file names.
GOLDEN = [
    ("GCA_000009245.1", "Francisella_tularensis", "Francisella tularensis subsp. holarctica LVS",
     "strain=LVS", None, "Complete Genome",
     "GCA_000009245.1_Francisella_tularensis_holarctica_LVS_Complete_Genome.fasta"),
    ("GCA_000009065.1", "Yersinia_pestis", "Yersinia pestis CO92", "strain=CO92", None, "Complete Genome",
     "GCA_000009065.1_Yersinia_pestis_CO92_Complete_Genome.fasta"),
    ("GCA_000009605.1", "Buchnera_aphidicola", "Buchnera aphidicola str. APS (Acyrthosiphon pisum)", None,
     "Tokyo1998", "Complete Genome",
     "GCA_000009605.1_Buchnera_aphidicola_APS_Acyrthosiphon_pisum_Tokyo1998_Complete_Genome.fasta"),
    ("GCA_000217635.1", "Buchnera_aphidicola", "Buchnera aphidicola (Cinara tujafilina)", None, None,
     "Complete Genome", "GCA_000217635.1_Buchnera_aphidicola_Cinara_tujafilina_Complete_Genome.fasta"),
    ("GCA_000020965.1", "Dictyoglomus_thermophilum", "Dictyoglomus thermophilum H-6-12",
     "strain=H-6-12; ATCC 35947", None, "Complete Genome",
     "GCA_000020965.1_Dictyoglomus_thermophilum_H_6_12_ATCC_35947_Complete_Genome.fasta"),
    ("GCA_001375595.1", "Phenylobacterium_immobile", "Phenylobacterium immobile (ATCC 35973)",
     "strain=(strain E)", None, "Contig", "GCA_001375595.1_Phenylobacterium_immobile_ATCC_35973_E_Contig.fasta"),
    ("GCA_000067165.1", "Sorangium_cellulosum", "Sorangium cellulosum So ce56", "strain=So ce 56", None,
     "Complete Genome", "GCA_000067165.1_Sorangium_cellulosum_So_ce56_ce_56_Complete_Genome.fasta"),
    ("GCA_000172315.2", "Borreliella_burgdorferi", "Borrelia burgdorferi CA-11.2A", "strain=CA-11.2A", None,
     "Contig", "GCA_000172315.2_Borrelia_burgdorferi_CA_11_2A_Borreliella_Contig.fasta"),
    ("GCA_000000001.1", "Foo_bar", "Foo_bar_str_K1", "strain_K1", None, "Contig",
     "GCA_000000001.1_Foo_bar_K1_Contig.fasta"),
]


def test_canonical_names(spark):
    df = spark.createDataFrame(
        [g[:6] for g in GOLDEN],
        "accession string, scientific_name string, organism_name string, "
        "infraspecific_name string, isolate string, assembly_level string",
    )
    names = df.select(
        canonical_name(
            "accession",
            sanitize("organism_name"),
            "scientific_name",
            sanitize("infraspecific_name"),
            sanitize("isolate"),
            sanitize("assembly_level"),
        ).alias("name")
    ).collect()
    assert [r.name for r in names] == [g[6] for g in GOLDEN]


def test_canonical_name_missing_fields(spark):
    df = spark.createDataFrame([("GCA_1.1", None, None, None, None, None)],
                               "a string, o string, s string, i string, j string, l string")
    name = df.select(canonical_name("a", "o", "s", "i", "j", "l").alias("n")).first().n
    # "nan.fasta" is a different token from "nan", so both survive.
    assert name == "GCA_1.1_nan_nan.fasta"


@pytest.mark.parametrize(
    "name,genome,accession",
    [
        ("GCA_000000001.1.fasta", True, "GCA_000000001.1"),
        ("GCA_000000001.12_x.fasta", True, "GCA_000000001.12"),
        ("GCA_000000001.1.fasta.gz", True, "GCA_000000001.1"),
        ("GCA_000000001.1.fastaQ7x", True, "GCA_000000001.1"),
        ("GCA_000000001.1.fasta.bak", True, "GCA_000000001.1"),
        ("GCA_000000001.1.FASTA", False, "GCA_000000001.1"),
        ("GCA_000000001.1_ASM1v1_genomic.fna.gz", False, "GCA_000000001.1"),
        ("GCA_draft1_5.fasta", True, None),
        ("GCAfasta", True, None),
        ("notes.txt", False, None),
        ("xGCA_000000001.1.fasta", False, None),
    ],
)
def test_genome_files_and_accessions(spark, name, genome, accession):
    assert one(spark, is_genome_file, name) is genome
    assert one(spark, parse_accession, name) == accession


def test_accession_helpers(spark):
    df = spark.createDataFrame(
        [("GCA_000000001.12_ASM_genomic.fna.gz", "GCA_000000001.12"), ("plain", "noversion")],
        "f string, a string",
    )
    r = df.select(
        accession_from_tokens("f").alias("t"), accession_base("a").alias("b"),
        accession_version("a").alias("v"),
    ).collect()
    assert (r[0].t, r[0].b, r[0].v) == ("GCA_000000001.12", "GCA_000000001", 12)
    assert (r[1].t, r[1].b, r[1].v) == ("plain", None, None)


def test_directory_and_markers(spark):
    assert one(spark, directory_of, "/mnt/c/genbank/Sp/GCA_1.1.fasta") == "Sp"
    assert one(spark, directory_of, "bare") is None
    for marker in ("NA", "N/A", "NULL", "NaN", "nan", ""):
        assert one(spark, markers_to_null, marker) is None
    for kept in ("na", " NA", "Na"):
        assert one(spark, markers_to_null, kept) == kept


def test_strip_white_space(spark):
    assert one(spark, strip_white_space, "\t Foo bar \r　 ") == "Foo bar"
    assert one(spark, strip_white_space, "   ") == ""
