import os

from pyspark.sql import functions as F

from genolake.operators import catalog as cat
from genolake.sources import InputTables, catalog_from_table, taxonomy_from_table
from genolake.streaming import arrivals_query, process_arrivals


def test_stream_resumes_from_checkpoint_and_equals_batch(spark, data_dir, scratch):
    t = InputTables(spark, os.path.join(data_dir, "sf0.001"))
    catalog = cat.enriched_catalog(catalog_from_table(t.assemblies()), taxonomy_from_table(t.taxon_names()))
    catalog_path = os.path.join(scratch, "catalog")
    catalog.write.parquet(catalog_path)
    catalog = spark.read.parquet(catalog_path)
    objects = t.remote_objects()

    # The table split into landing files in an order unrelated to upload time, the last
    # file repeating some paths already seen and holding objects uploaded years earlier.
    landing = os.path.join(scratch, "landing")
    shuffled = objects.withColumn("_part", F.abs(F.hash("rel_path")) % 3)
    for part in (2, 0):
        shuffled.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(landing)

    sink, checkpoint = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    arrivals_query(spark, landing, catalog, sink, checkpoint, files_per_batch=1).awaitTermination()
    first = spark.read.parquet(sink).count()

    late = shuffled.where(F.col("_part") == 1).drop("_part").withColumn(
        "modified_at", F.col("modified_at") - F.expr("INTERVAL 3 YEARS")
    )
    repeats = shuffled.where(F.col("_part") == 0).drop("_part").limit(5)
    late.unionByName(repeats).coalesce(1).write.mode("append").parquet(landing)
    arrivals_query(spark, landing, catalog, sink, checkpoint, files_per_batch=1).awaitTermination()

    streamed = spark.read.parquet(sink)
    batch = process_arrivals(objects, catalog)
    assert first < streamed.count()
    assert streamed.count() == streamed.select("rel_path").distinct().count()
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
