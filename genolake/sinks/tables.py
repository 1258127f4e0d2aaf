"""Versioned table snapshots and the tab-separated catalog export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from genolake import schemas, storage

# CSV options under which text round-trips unchanged: quotes are doubled rather than
# backslash-escaped, edge spaces are kept, NULL is an empty field and the empty string
# is a quoted empty field, and values may span lines.
_LOSSLESS_CSV = {
    "escape": '"',
    "quote": '"',
    "emptyValue": '""',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# On reading, a quoted empty field is read as a NUL character and turned back into the
# empty string afterwards; an unquoted empty field is NULL.
_EMPTY_MARK = "\u0000"
_LOSSLESS_CSV_READ = {**_LOSSLESS_CSV, "emptyValue": _EMPTY_MARK, "multiLine": "true", "mode": "FAILFAST"}

_WHILE_WRITTEN = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
}


def restore_empty_strings(df: DataFrame) -> DataFrame:
    """Turn the read-side mark of a quoted empty field back into the empty string."""
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_lossless_csv(spark: SparkSession, path: str, schema, sep: str = ",") -> DataFrame:
    """Read CSV written with the lossless options above, with an explicit schema."""
    reader = spark.read.schema(schema).option("sep", sep).option("header", "true")
    for key, value in _LOSSLESS_CSV_READ.items():
        reader = reader.option(key, value)
    return restore_empty_strings(reader.csv(path))


def write_snapshot(df: DataFrame, table_root: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new snapshot folder under ``table_root`` and return its location.

    The previous snapshot is replaced for readers, which take the newest committed
    folder; until the new write commits they still see the old one.
    """
    location = storage.made(storage.join(table_root, storage.new_version()))
    writer = df.write.mode("errorifexists").format(fmt)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(location)
    return location


def written(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` as a table in the shared folder, for steps that read it several times.

    The files of the exchanges behind it go as soon as it is written.  Rows reach Python in small
    batches meanwhile, since Spark measures a batch anew for each row that it adds.  Unlike a
    checkpoint, the table doesn't carry on the size that the planner guessed for its sources.
    """
    spark, path = rows.sparkSession, storage.new_workspace(rows.sparkSession, purpose)
    before = {key: spark.conf.get(key, None) for key in _WHILE_WRITTEN}
    try:
        for key, value in _WHILE_WRITTEN.items():
            spark.conf.set(key, value)
        rows.write.option("compression", "zstd").parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    return spark.read.schema(rows.schema).parquet(path)


def write_catalog_tsv(catalog: DataFrame, path: str) -> None:
    """The enriched catalog as tab-separated text with a header line, replacing any earlier
    export at ``path``.  The key column is named ``accession``."""
    writer = catalog.write.mode("overwrite").option("sep", "\t").option("header", "true")
    for key, value in _LOSSLESS_CSV.items():
        writer = writer.option(key, value)
    writer.csv(path)


def read_catalog_export(spark: SparkSession, path: str) -> DataFrame:
    """Read back a catalog written by ``write_catalog_tsv`` with the explicit schema."""
    return read_lossless_csv(spark, path, schemas.CATALOG, sep="\t")


def write_names_csv(names: DataFrame, table_root: str) -> str:
    """The species-name table as a CSV snapshot with a header line."""
    return write_snapshot(names, table_root, "csv", header="true", **_LOSSLESS_CSV)
