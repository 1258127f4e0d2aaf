"""Remote genome objects processed as a stream as they are uploaded.

Each object whose name ends in ``gz`` is checked for complete gzip data and routed to
its species by the accession in its name.  There is no watermark: an object whose
``modified_at`` is early but which arrives late is still processed.  A ``rel_path``
seen again counts once; the de-duplication state holds one key per path, kept in the
RocksDB state store so it can grow beyond memory.  The parquet file sink and the
checkpoint give exactly-once output, so a query stopped and started again from its
checkpoint neither loses nor repeats rows.  The catalog side is a saved snapshot, read
as a static table and joined to each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from genolake import schemas
from genolake.functions import accession_from_tokens, file_name_of
from genolake.operators.payloads import CORRUPT, OK, gzip_ok
from genolake.operators.transfer import NO_SPECIES, ROUTED, UNKNOWN

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def process_arrivals(objects: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(rel_path, accession, outcome, status)`` for each distinct arrived object; works
    on a streaming or a batch DataFrame alike."""
    arrived = objects.withColumn("file_name", file_name_of("rel_path")).where(F.col("file_name").endswith("gz"))
    # Content is checked where it is read; only the path and the outcome are exchanged.
    checked = arrived.select(
        "rel_path",
        accession_from_tokens("file_name").alias("accession"),
        F.when(gzip_ok("content"), OK).otherwise(CORRUPT).alias("status"),
    ).dropDuplicates(["rel_path"])
    known = catalog.select("accession", "scientific_name", F.lit(True).alias("_listed"))
    outcome = (
        F.when(F.col("_listed").isNull(), UNKNOWN)
        .when(F.col("scientific_name").isNull(), NO_SPECIES)
        .otherwise(ROUTED)
    )
    return checked.join(known, "accession", "left").select(
        "rel_path", "accession", outcome.alias("outcome"), "status"
    )


def arrivals_query(
    spark: SparkSession,
    source: str,
    catalog: DataFrame,
    sink: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    base_path: str | None = None,
    state_store: str | None = ROCKSDB,
) -> StreamingQuery:
    """Start the stream over Parquet objects landing at ``source`` and write results to
    ``sink``; the query processes what is available and then stops.

    ``source`` is a folder or a glob of files with the remote object schema.
    """
    if state_store:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", state_store)
    reader = spark.readStream.schema(schemas.REMOTE_OBJECTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if base_path:
        reader = reader.option("basePath", base_path)
    stream = reader.parquet(source)
    return (
        process_arrivals(stream, catalog)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
