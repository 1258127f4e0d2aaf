"""Reporting the collection's status without changing anything."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genolake.operators.inventory import inventory_by_accession
from genolake.operators.reconcile import assess, collection_status
from genolake.plans.build import refresh_catalog
from genolake.sources.catalog import read_saved_catalog


def status_report(
    spark: SparkSession,
    store_root: str,
    held: DataFrame,
    selection: DataFrame | None = None,
    refresh: bool = False,
    raw_catalog: DataFrame | None = None,
    taxonomy: DataFrame | None = None,
    echo=print,
) -> DataFrame:
    """Counts of local, new and old genomes and whether the collection is up to date.

    With ``refresh`` the catalog is rebuilt and saved first; otherwise the saved catalog
    is read.  The collection, the manifest and the payloads are never written.  The one
    result row is printed with ``echo`` and returned as a DataFrame.
    """
    if refresh:
        if raw_catalog is None or taxonomy is None:
            raise ValueError("refreshing needs the raw catalog and the taxonomy")
        catalog = refresh_catalog(spark, raw_catalog, taxonomy, store_root)
    else:
        catalog = read_saved_catalog(spark, store_root)
    status = collection_status(assess(catalog, inventory_by_accession(held), selection))
    row = status.first()
    if echo is not None:
        echo(
            f"local {row.n_local}  new {row.n_new}  old {row.n_old}  "
            f"up to date {'yes' if row.up_to_date else 'no'}"
        )
    return spark.createDataFrame([row], status.schema)
