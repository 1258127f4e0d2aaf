"""Reading the assembly catalog: the upstream table or TSV, and the saved enriched copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from genolake import schemas, storage
from genolake.functions import NULL_MARKERS


def check_columns(df: DataFrame, required, what: str) -> None:
    """Fail with the names of any required columns that ``df`` lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def catalog_from_table(raw: DataFrame, markers=NULL_MARKERS) -> DataFrame:
    """Typed catalog rows: the key renamed ``accession`` and missing-value markers as NULL.

    Every row is kept, repeats included.  Only string columns are touched, and only values
    exactly equal to a marker; case and edge spaces are kept.  The whole projection is
    one SQL expression list, so it is built in a single call.
    """
    check_columns(raw, schemas.REQUIRED_CATALOG_COLUMNS, "catalog")
    known = [n for n, _ in schemas.RAW_CATALOG_COLUMNS if n in raw.columns]
    extra = [c for c in raw.columns if c not in known]
    in_list = ", ".join(_sql_text(m) for m in markers)
    exprs = []
    for name in known + extra:
        out = "accession" if name == "assembly_accession" else name
        if isinstance(raw.schema[name].dataType, StringType):
            exprs.append(f"CASE WHEN `{name}` IN ({in_list}) THEN NULL ELSE `{name}` END AS `{out}`")
        else:
            exprs.append(f"`{name}` AS `{out}`")
    return raw.selectExpr(*exprs)


def read_catalog_table(spark: SparkSession, path: str) -> DataFrame:
    """Catalog stored as Parquet with the upstream column names."""
    return catalog_from_table(spark.read.parquet(path))


def read_catalog_tsv(spark: SparkSession, path: str, markers=NULL_MARKERS) -> DataFrame:
    """Upstream tab-separated catalog: an optional ``#`` banner line, then a header line
    that itself starts with ``# ``.

    The CSV reader cannot skip the banner and would take the first data row as the header
    when told to skip comments, so the header line is read on its own and the data is
    read with an explicit all-string schema; numeric and date columns are then cast with
    ``try_cast``.
    """
    head = spark.read.text(path).limit(2).collect()
    header_line = None
    for row in head:
        if "assembly_accession" in row.value:
            header_line = row.value
            break
    if header_line is None:
        raise ValueError(f"no header line naming assembly_accession in {path}")
    names = [n.strip() for n in header_line.lstrip("#").strip().split("\t")]
    schema = ", ".join(f"`{n}` string" for n in names)
    text = spark.read.csv(
        path,
        schema=schema,
        sep="\t",
        comment="#",
        quote="",
        header=False,
        mode="PERMISSIVE",
        nullValue="\u0000",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    types = dict(schemas.RAW_CATALOG_COLUMNS)
    typed = text.select(
        *[
            F.col(f"`{n}`").try_cast(types[n]).alias(n)
            if n in types and not isinstance(types[n], StringType)
            else F.col(f"`{n}`")
            for n in names
        ]
    )
    return catalog_from_table(typed, markers)


def newest_catalog(store_root: str) -> str:
    """Location of the newest enriched catalog saved under ``store_root``; fails if none."""
    snapshot = storage.latest_committed(storage.join(store_root, "catalog"))
    if snapshot is None:
        raise FileNotFoundError(f"no saved catalog under {store_root}: refresh the catalog first")
    return snapshot


def read_saved_catalog(spark: SparkSession, store_root: str) -> DataFrame:
    """The newest committed enriched catalog saved under ``store_root``; fails if none."""
    return spark.read.schema(schemas.CATALOG).parquet(newest_catalog(store_root))
