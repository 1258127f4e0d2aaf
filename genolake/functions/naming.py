"""Text cleaning, accession parsing and genome file naming, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rank words dropped from the inside of underscore-separated names.
RANK_WORDS = ("sp", "sub", "substr", "subsp", "str", "strain")

# One run of characters that are neither Unicode letters nor decimal digits.  The
# underscore is such a character, so existing underscores fold into the run.
_NOT_LETTER_OR_DIGIT = r"[^\p{L}\p{Nd}]+"

# A rank word that fills a whole token with an underscore on both sides.  The lookarounds
# do not consume the underscores, so neighbouring rank words are all found.
_INNER_RANK_WORD = r"(?<=_)(?:" + "|".join(RANK_WORDS) + r")(?=_)"

# Versioned accession at the start of a file name: every version digit is read.
_LEADING_ACCESSION = r"^GCA_[0-9]+\.[0-9]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sanitize(c: Column | str) -> Column:
    """Each maximal run of non-letter, non-digit characters becomes one ``_``.

    No trimming and no case change; NULL stays NULL and the empty string stays empty.
    The result is idempotent and never holds two adjacent underscores.
    """
    return F.regexp_replace(_col(c), _NOT_LETTER_OR_DIGIT, "_")


def drop_rank_words(c: Column | str) -> Column:
    """Remove inner rank-word tokens (never the first or last token), then fold ``_`` runs."""
    return F.regexp_replace(F.regexp_replace(_col(c), _INNER_RANK_WORD, ""), "_+", "_")


def distinct_tokens(c: Column | str) -> Column:
    """Keep the first occurrence of each ``_``-separated token, in order."""
    return F.array_join(F.array_distinct(F.split(_col(c), "_")), "_")


def canonical_name(
    accession: Column | str,
    organism_name: Column | str,
    scientific_name: Column | str,
    infraspecific_name: Column | str,
    isolate: Column | str,
    assembly_level: Column | str,
) -> Column:
    """Descriptive genome file name built from sanitized catalog fields.

    ``<accession>_<organism>_<species>_<infraspecific>_<isolate>_<level>.fasta``, where a
    missing organism, species or level reads ``nan`` and a missing infraspecific name or
    isolate is blank; then rank words are dropped and repeated tokens removed.  The
    ``.fasta`` suffix is attached first, so the last token always survives.
    """
    raw = F.concat(
        F.concat_ws(
            "_",
            _col(accession),
            F.coalesce(_col(organism_name), F.lit("nan")),
            F.coalesce(_col(scientific_name), F.lit("nan")),
            F.coalesce(_col(infraspecific_name), F.lit("")),
            F.coalesce(_col(isolate), F.lit("")),
            F.coalesce(_col(assembly_level), F.lit("nan")),
        ),
        F.lit(".fasta"),
    )
    return distinct_tokens(drop_rank_words(raw))


def is_genome_file(file_name: Column | str) -> Column:
    """Starts with ``GCA`` and holds ``fasta`` somewhere after those letters (case-sensitive).

    There is no end anchor: ``.fasta.gz``, ``.fasta.bak`` and ``.fasta<suffix>`` count.
    """
    c = _col(file_name)
    return c.startswith("GCA") & (F.locate("fasta", c, 4) > 0)


def parse_accession(file_name: Column | str) -> Column:
    """Leading ``GCA_<digits>.<digits>`` of a file name, or NULL when there is none."""
    return F.regexp_substr(_col(file_name), F.lit(_LEADING_ACCESSION))


def accession_from_tokens(file_name: Column | str) -> Column:
    """Text before the second ``_`` (the whole name if it has fewer), not validated."""
    return F.substring_index(_col(file_name), "_", 2)


def accession_base(accession: Column | str) -> Column:
    """Text before the last ``.``; NULL when the accession has no ``.``."""
    return F.regexp_substr(_col(accession), F.lit(r"^.*(?=\.)"))


def accession_version(accession: Column | str) -> Column:
    """Version after the last ``.`` as a whole number, NULL when it is not one."""
    return F.substring_index(_col(accession), ".", -1).try_cast("bigint")


def file_name_of(path: Column | str) -> Column:
    """Last ``/`` segment of a path."""
    return F.substring_index(_col(path), "/", -1)


def directory_of(path: Column | str) -> Column:
    """The path segment directly before the file name (NULL for a bare name)."""
    parts = F.split(_col(path), "/")
    return F.when(F.size(parts) >= 2, F.element_at(parts, -2))
