"""Intermediate tables in the cluster's shared folder.

A written table cuts the lineage: when an executor is lost, later stages read the table
again instead of repeating the work behind it.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from genolake import storage

_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Once a table is written nothing reads the exchanges behind it again, so their files may go.
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows in a batch sent to Python. Spark measures a batch anew for each row of text that it
# adds, so batches of thousands of texts take many times longer to build than small ones.
BATCH_ROWS = 256


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def saved(df: DataFrame, purpose: str, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and read it back.

    While it is written, rows go to Python in batches of ``batch_rows`` at most, and the
    files of its exchanges are removed when it is done."""
    spark = df.sparkSession
    path = storage.new_workspace(spark, purpose)
    before = int(spark.conf.get(_BATCH_SETTING))
    rows = min(batch_rows, before) if before > 0 else batch_rows
    with _settings(spark, {_BATCH_SETTING: str(rows), _CLEANUP_SETTING: "true"}):
        df.write.option("compression", "zstd").parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    table._saved_path = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that ``saved`` wrote, once all that was built from them is written."""
    for table in tables:
        storage.remove_made(table._saved_path)
