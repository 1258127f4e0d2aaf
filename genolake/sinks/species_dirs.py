"""Creating the species directories of a collection."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from genolake import storage


def _maker(root: str):
    fs, base = storage.resolve(root)

    def make(batches):
        for batch in batches:
            for name in batch.column("directory").to_pylist():
                if name:
                    fs.create_dir(storage.join(base, name), recursive=True)
            yield batch

    return make


def make_species_dirs(dirs: DataFrame, root: str) -> DataFrame:
    """Create ``<root>/<directory>`` for each row on executors; existing folders are left
    alone and nothing is removed.  Returns the rows unchanged once written."""
    return dirs.mapInArrow(_maker(root), dirs.schema)
