"""Explicit schemas of the tables the jobs read and write."""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The upstream catalog, one row per listed assembly, as the project stores it.
RAW_CATALOG_COLUMNS = (
    ("assembly_accession", StringType()),
    ("bioproject", StringType()),
    ("biosample", StringType()),
    ("refseq_category", StringType()),
    ("taxid", LongType()),
    ("species_taxid", LongType()),
    ("organism_name", StringType()),
    ("infraspecific_name", StringType()),
    ("isolate", StringType()),
    ("version_status", StringType()),
    ("assembly_level", StringType()),
    ("genome_rep", StringType()),
    ("seq_rel_date", DateType()),
    ("asm_name", StringType()),
    ("submitter", StringType()),
    ("ftp_path", StringType()),
    ("excluded_from_refseq", StringType()),
)
RAW_CATALOG = StructType([StructField(n, t) for n, t in RAW_CATALOG_COLUMNS])

# Columns every job needs from the catalog; the others pass through when present.
REQUIRED_CATALOG_COLUMNS = (
    "assembly_accession",
    "species_taxid",
    "organism_name",
    "infraspecific_name",
    "isolate",
    "assembly_level",
    "ftp_path",
)

# Column order of the enriched catalog.
CATALOG_COLUMNS = (
    "accession",
    "species_taxid",
    "scientific_name",
    "organism_name",
    "infraspecific_name",
    "isolate",
    "assembly_level",
    "ftp_path",
    "taxid",
    "bioproject",
    "biosample",
    "refseq_category",
    "version_status",
    "genome_rep",
    "seq_rel_date",
    "asm_name",
    "submitter",
    "excluded_from_refseq",
)
_RAW_TYPES = dict(RAW_CATALOG_COLUMNS)
CATALOG = StructType(
    [
        StructField(n, _RAW_TYPES.get("assembly_accession" if n == "accession" else n, StringType()))
        for n in CATALOG_COLUMNS
    ]
)

# Text columns of the catalog cleaned into file-name-safe text.
SANITIZED_COLUMNS = ("organism_name", "infraspecific_name", "isolate", "assembly_level")

TAXONOMY = StructType(
    [
        StructField("tax_id", LongType()),
        StructField("name", StringType()),
        StructField("name_class", StringType()),
    ]
)

SPECIES_NAMES = StructType(
    [StructField("species_taxid", LongType()), StructField("scientific_name", StringType())]
)

HELD_FILES = StructType(
    [
        StructField("path", StringType()),
        StructField("file_name", StringType()),
        StructField("size_bytes", LongType()),
        StructField("modified_at", TimestampNTZType()),
    ]
)

REMOTE_OBJECTS = StructType(
    [
        StructField("rel_path", StringType()),
        StructField("size_bytes", LongType()),
        StructField("modified_at", TimestampNTZType()),
        StructField("content", BinaryType()),
    ]
)

SPECIES_LINES = StructType([StructField("line_no", LongType()), StructField("line", StringType())])

CHANGES = StructType(
    [
        StructField("accession", StringType()),
        StructField("action", StringType()),
        StructField("path", StringType()),
        StructField("detail", StringType()),
    ]
)
