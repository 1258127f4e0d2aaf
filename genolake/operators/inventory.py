"""Genome files held in the collection, their accessions and their copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genolake.functions import directory_of, is_genome_file, parse_accession


def scan_inventory(held: DataFrame) -> DataFrame:
    """Every held file with its directory (the segment before the file name) and size."""
    return held.select("path", directory_of("path").alias("directory"), "file_name", "size_bytes")


def genome_files(held: DataFrame) -> DataFrame:
    """Held files whose names count as genome files."""
    return held.where(is_genome_file("file_name"))


def parsed_genome_files(held: DataFrame) -> DataFrame:
    """Genome files with the accession read from the start of the name (NULL if none)."""
    return genome_files(held).select(
        "path",
        "file_name",
        parse_accession("file_name").alias("accession"),
        "size_bytes",
        directory_of("path").alias("directory"),
    )


def unparsed_files(held: DataFrame) -> DataFrame:
    """Genome-looking files whose names hold no accession; every other job ignores them."""
    return (
        parsed_genome_files(held)
        .where(F.col("accession").isNull())
        .select("path", "file_name", "size_bytes")
    )


def accession_files(held: DataFrame) -> DataFrame:
    """Genome files that carry an accession."""
    return parsed_genome_files(held).where(F.col("accession").isNotNull())


def inventory_by_accession(held: DataFrame) -> DataFrame:
    """One entry per held accession: the greatest path by code point (independent of
    listing order), the number of files and their total size."""
    return accession_files(held).groupBy("accession").agg(
        F.max("path").alias("path"),
        F.count(F.lit(1)).alias("n_files"),
        F.sum("size_bytes").cast("bigint").alias("total_bytes"),
    )


def duplicate_copies(held: DataFrame) -> DataFrame:
    """Files of accessions held more than once, marking the copy the inventory keeps.

    The copies of an accession are counted by a partial aggregate and joined back, so an
    accession held as very many copies is split over tasks, not gathered in one.
    """
    files = accession_files(held)
    copies = (
        files.groupBy("accession")
        .agg(F.count(F.lit(1)).alias("_n"), F.max("path").alias("_keep"))
        .where(F.col("_n") >= 2)
    )
    return files.join(copies, "accession", "inner").select(
        "accession", "path", "directory", (F.col("path") == F.col("_keep")).alias("kept")
    )


def empty_genomes(held: DataFrame, wanted: DataFrame) -> DataFrame:
    """Empty genome files of wanted accessions, and whether a non-empty copy exists."""
    files = accession_files(held).join(wanted.select("accession"), "accession", "left_semi")
    filled = files.groupBy("accession").agg(
        F.max((F.col("size_bytes") > 0).cast("int")).alias("_filled")
    )
    return (
        files.where(F.col("size_bytes") == 0)
        .join(filled, "accession", "inner")
        .select("path", "accession", (F.col("_filled") == 1).alias("other_copy"))
    )
