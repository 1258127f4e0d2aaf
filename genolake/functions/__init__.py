"""Column expressions used across the jobs.  All are built from Spark SQL functions, so
they stay in the JVM and inside whole-stage code generation."""

from genolake.functions.markers import NULL_MARKERS, markers_to_null, strip_white_space
from genolake.functions.naming import (
    RANK_WORDS,
    accession_base,
    accession_from_tokens,
    accession_version,
    canonical_name,
    directory_of,
    distinct_tokens,
    drop_rank_words,
    file_name_of,
    is_genome_file,
    parse_accession,
    sanitize,
)

__all__ = [
    "NULL_MARKERS",
    "RANK_WORDS",
    "accession_base",
    "accession_from_tokens",
    "accession_version",
    "canonical_name",
    "directory_of",
    "distinct_tokens",
    "drop_rank_words",
    "file_name_of",
    "is_genome_file",
    "markers_to_null",
    "parse_accession",
    "sanitize",
    "strip_white_space",
]
