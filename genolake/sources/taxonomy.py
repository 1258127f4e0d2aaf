"""Reading the taxonomy name dump and the saved species-name table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genolake import schemas, storage
from genolake.sinks.tables import read_lossless_csv
from genolake.sources.catalog import check_columns


def taxonomy_from_table(names: DataFrame) -> DataFrame:
    """``(tax_id, name, name_class)`` from the dump table, every line kept unchanged."""
    check_columns(names, ("tax_id", "name_txt", "name_class"), "taxonomy dump")
    return names.select("tax_id", F.col("name_txt").alias("name"), "name_class")


def read_names_dump(spark: SparkSession, path: str) -> DataFrame:
    """The text dump: fields separated by tab-bar-tab, each line ending in tab-bar.

    Split on tabs, fields 0, 2 and 6 are the taxon id, the name and the name class (the odd
    fields are the bars).  Quoting is off, since names may hold quote characters.
    """
    fields = ", ".join(f"f{i} string" for i in range(8))
    text = spark.read.csv(
        path,
        schema=fields,
        sep="\t",
        quote="",
        header=False,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return text.select(
        F.col("f0").try_cast("bigint").alias("tax_id"),
        F.col("f2").alias("name"),
        F.col("f6").alias("name_class"),
    )


def read_saved_names(spark: SparkSession, store_root: str) -> DataFrame:
    """The newest committed species-name table saved under ``store_root``; fails if none."""
    snapshot = storage.latest_committed(storage.join(store_root, "names"))
    if snapshot is None:
        raise FileNotFoundError(f"no saved species-name table under {store_root}")
    return read_lossless_csv(spark, snapshot, schemas.SPECIES_NAMES)
