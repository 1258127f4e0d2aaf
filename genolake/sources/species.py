"""The user's species selection: literal names, a table of list lines or a list file."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genolake.functions import strip_white_space


def _clean(lines: DataFrame) -> DataFrame:
    name = strip_white_space("line")
    return lines.select(name.alias("scientific_name"), "line_no").where(
        F.col("scientific_name") != ""
    )


def selection_lines(lines: DataFrame) -> DataFrame:
    """``(scientific_name, line_no)`` for every non-blank line, edge white space removed."""
    return _clean(lines)


def selection_from_lines(lines: DataFrame) -> DataFrame:
    """Distinct names of a species list given as ``(line_no, line)`` rows.

    Leading and trailing Unicode white space is removed and lines left empty are dropped.
    Nothing else changes: case is kept and names are not sanitized, so a comment line is
    kept as a name that will match nothing.  Zero rows means "no species".
    """
    return _clean(lines).select("scientific_name").distinct()


def selection_from_names(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """A selection given as literal names; an empty iterable selects no species."""
    rows = [(n,) for n in names]
    lines = spark.createDataFrame(
        [(i + 1, n) for i, (n,) in enumerate(rows)], "line_no bigint, line string"
    )
    return selection_from_lines(lines)


def read_species_file(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` rows of a species list text file, numbered from 1.

    A list file is written by a person, so each file is read whole and split into lines
    on the executor; carriage returns stay in the line and are stripped later.
    """
    whole = spark.read.text(path, wholetext=True)
    return whole.select(
        F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line")
    ).select((F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
