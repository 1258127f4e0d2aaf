"""The input tables of a run, read from one folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from genolake import schemas, storage

# Inputs with a fixed layout are read with their schema, which spares reading file
# footers to infer it; the catalog may carry extra upstream columns, so its schema is read.
_FIXED = {
    "taxon_names": "tax_id bigint, name_txt string, unique_name string, name_class string",
    "held_files": schemas.HELD_FILES,
    "remote_objects": schemas.REMOTE_OBJECTS,
    "species_picks": schemas.SPECIES_LINES,
}


@dataclass(frozen=True)
class InputTables:
    """Parquet inputs named ``assemblies``, ``taxon_names``, ``held_files``,
    ``remote_objects``, ``species_picks`` and ``store_snapshots`` inside ``root``."""

    spark: SparkSession
    root: str

    def _read(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in _FIXED:
            reader = reader.schema(_FIXED[name])
        return reader.parquet(storage.join(self.root, f"{name}.parquet"))

    def assemblies(self) -> DataFrame:
        return self._read("assemblies")

    def taxon_names(self) -> DataFrame:
        return self._read("taxon_names")

    def held_files(self) -> DataFrame:
        return self._read("held_files")

    def remote_objects(self) -> DataFrame:
        return self._read("remote_objects")

    def species_picks(self) -> DataFrame:
        return self._read("species_picks")

    def store_snapshots(self) -> DataFrame:
        return self._read("store_snapshots")
