"""The enriched catalog: one consistent row per accession with its species name.

Plan shape.  The smallest and the largest row of an accession are partial aggregates and tell
whether its rows differ, so neither copies of a row nor differing rows gather in one task, and
the catalog takes one exchange.  It leaves it hash-partitioned by ``accession``, which the status
join reuses.  Species names are cut down to the taxa the catalog uses before they meet
the catalog, so the name table stays one row per used taxon; the planner broadcasts it
when its estimated or measured size is under the broadcast threshold and falls back to
a sort-merge join (with adaptive skew splitting for a species that holds a large share
of rows) when it is not.  Summaries per species aggregate per ``species_taxid`` first,
so names are attached to one row per taxon rather than to every assembly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genolake import schemas
from genolake.functions import sanitize
from genolake.operators.sizing import broadcast_if_small

SCIENTIFIC_NAME = "scientific name"
# Conflicting accessions up to this size are broadcast to the catalog.
CONFLICT_BYTES = 64 << 20


def scientific_names(taxonomy: DataFrame) -> DataFrame:
    """One ``(species_taxid, scientific_name)`` per taxon with a scientific name.

    Only lines whose class is exactly ``scientific name`` count; of several, the smallest
    name by code point is taken, so joining on the result never multiplies rows.
    """
    return (
        taxonomy.where(F.col("name_class") == SCIENTIFIC_NAME)
        .groupBy(F.col("tax_id").alias("species_taxid"))
        .agg(F.min("name").alias("scientific_name"))
    )


def used_taxa(catalog: DataFrame) -> DataFrame:
    """Distinct non-NULL ``species_taxid`` of catalog rows."""
    return catalog.select("species_taxid").where(F.col("species_taxid").isNotNull()).distinct()


def referenced_names(catalog: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Sanitized scientific names of the taxa the catalog uses, one row per such taxon."""
    names = scientific_names(taxonomy).join(used_taxa(catalog), "species_taxid", "left_semi")
    return names.select("species_taxid", sanitize("scientific_name").alias("scientific_name"))


def referenced_taxa(catalog: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Every taxon the catalog uses with its sanitized name, NULL when it has none."""
    return used_taxa(catalog).join(referenced_names(catalog, taxonomy), "species_taxid", "left")


def row_ends(catalog: DataFrame) -> DataFrame:
    """Smallest and largest row (``low``, ``high``) of every accession. Both are partial
    aggregates, so repeats collapse before the only exchange."""
    row = F.struct(*[F.col(c) for c in catalog.columns])
    return catalog.where("accession is not null").groupBy("accession").agg(F.min(row).alias("low"), F.max(row).alias("high"))


def consistent_from(ends: DataFrame) -> DataFrame:
    """The rows of a ``row_ends`` result whose accession is listed with one row only."""
    return ends.where("low <=> high").select("low.*")


def consistent_rows(catalog: DataFrame) -> DataFrame:
    """One row per accession: exact repeats count once, and an accession listed with two
    or more different rows is left out entirely."""
    return consistent_from(row_ends(catalog))


def conflicting_rows(catalog: DataFrame, ends: DataFrame | None = None) -> DataFrame:
    """The distinct rows of accessions listed with differing rows (the quarantine).

    Such accessions are few, so the catalog is filtered by them where it is read if they
    measure small. ``ends`` may hold its ``row_ends``."""
    ends = row_ends(catalog) if ends is None else ends
    differing = ends.where("not low <=> high").select("accession")
    return catalog.join(broadcast_if_small(differing, CONFLICT_BYTES), "accession", "left_semi").dropDuplicates()


def conflicting_accessions(catalog: DataFrame) -> DataFrame:
    """Accessions listed more than once: ``n_rows``, ``n_distinct`` and ``conflicting``.

    Rows are compared over all columns with NULL equal to NULL.
    """
    per_row = catalog.groupBy(*catalog.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("accession")
        .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_rows") >= 2)
        .select(
            "accession",
            F.col("n_rows").cast("bigint"),
            F.col("n_distinct").cast("bigint"),
            (F.col("n_distinct") > 1).alias("conflicting"),
        )
    )


def enrich(catalog: DataFrame, names: DataFrame) -> DataFrame:
    """Attach ``scientific_name`` to every catalog row; rows without a name keep NULL."""
    return catalog.join(names, "species_taxid", "left")


def catalog_names(catalog: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """``(accession, species_taxid, scientific_name)`` for every catalog row, repeats kept;
    the name is the taxonomy's, not sanitized."""
    names = scientific_names(taxonomy).join(used_taxa(catalog), "species_taxid", "left_semi")
    return enrich(catalog.select("accession", "species_taxid"), names).select(
        "accession", "species_taxid", "scientific_name"
    )


def enriched_catalog(catalog: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """The catalog every other job works from: one consistent row per accession, its
    sanitized species name, and sanitized organism, infraspecific name, isolate and level.
    """
    return enriched_from(consistent_rows(catalog), referenced_names(catalog, taxonomy))


def enriched_from(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Consistent catalog rows joined with sanitized names, in the catalog's column order."""
    joined = enrich(rows, names)
    cols = []
    for name in schemas.CATALOG_COLUMNS:
        if name in schemas.SANITIZED_COLUMNS:
            cols.append(sanitize(name).alias(name))
        elif name in joined.columns:
            cols.append(F.col(name))
    extra = [F.col(c) for c in joined.columns if c not in schemas.CATALOG_COLUMNS]
    return joined.select(*cols, *extra)


def _per_taxon(rows: DataFrame, *aggs) -> DataFrame:
    """Partial summaries per ``species_taxid`` (NULL included), before names are attached."""
    return rows.groupBy("species_taxid").agg(F.count(F.lit(1)).alias("_n"), *aggs)


def distinct_species(catalog: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Distinct non-NULL sanitized species names with the catalog rows carrying each.

    All catalog rows count here, repeats and conflicting accessions included.
    """
    counts = _per_taxon(catalog).join(
        referenced_names(catalog, taxonomy), "species_taxid", "inner"
    )
    return counts.groupBy("scientific_name").agg(F.sum("_n").cast("bigint").alias("n_assemblies"))


def assemblies_per_species(catalog: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per sanitized species name (and one NULL row for rows without a name) of the
    enriched catalog: assemblies, complete genomes, first and last release date."""
    rows = consistent_rows(catalog)
    complete = F.count_if(sanitize("assembly_level") == "Complete_Genome")
    partial = _per_taxon(
        rows,
        complete.alias("_complete"),
        F.min("seq_rel_date").alias("_first"),
        F.max("seq_rel_date").alias("_last"),
    )
    named = partial.join(referenced_names(catalog, taxonomy), "species_taxid", "left")
    return named.groupBy("scientific_name").agg(
        F.sum("_n").cast("bigint").alias("n_assemblies"),
        F.sum("_complete").cast("bigint").alias("n_complete"),
        F.min("_first").alias("first_release"),
        F.max("_last").alias("last_release"),
    )


def species_name_collisions(catalog: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Sanitized names shared by two or more species of the enriched catalog: they would
    share one directory."""
    rows = consistent_rows(catalog)
    named = _per_taxon(rows).join(referenced_names(catalog, taxonomy), "species_taxid", "inner")
    return (
        named.groupBy("scientific_name")
        .agg(
            F.count(F.lit(1)).alias("n_taxa"),
            F.sort_array(F.collect_list("species_taxid")).alias("taxids"),
            F.sum("_n").cast("bigint").alias("n_assemblies"),
        )
        .where(F.col("n_taxa") >= 2)
        .select("scientific_name", F.col("n_taxa").cast("bigint"), "taxids", "n_assemblies")
    )


def taxonomy_name_conflicts(catalog: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Taxa used by the catalog that have no scientific name, or several different ones."""
    names = (
        taxonomy.where(F.col("name_class") == SCIENTIFIC_NAME)
        .select(F.col("tax_id").alias("species_taxid"), "name")
        .distinct()
        .groupBy("species_taxid")
        .agg(F.count(F.lit(1)).alias("n"), F.min("name").alias("chosen"))
    )
    return (
        used_taxa(catalog)
        .join(names, "species_taxid", "left")
        .select(
            "species_taxid",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_names"),
            "chosen",
        )
        .where((F.col("n_names") == 0) | (F.col("n_names") >= 2))
    )


def approx_distinct_species(catalog: DataFrame, taxonomy: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the distinct species names of the enriched catalog, and its
    exact row count, from one small aggregate per taxon."""
    rows = consistent_rows(catalog)
    named = _per_taxon(rows).join(referenced_names(catalog, taxonomy), "species_taxid", "left")
    return named.agg(
        F.approx_count_distinct("scientific_name", rsd).cast("double").alias("n_species"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_assemblies"),
    )


def catalog_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What differs between two enriched catalogs: ``(accession, change, changed_columns)``.

    ``change`` is ``added``, ``dropped`` or ``changed``; for the latter the names of the columns
    that differ follow in alphabetical order. NULL equals only NULL."""
    names = sorted(set(after.columns) - {"accession"})
    old = before.select("accession", F.struct(*names).alias("old"))
    both = old.join(after.select("accession", F.struct(*names).alias("new")), "accession", "full_outer")
    differing = F.filter(
        F.array(*[F.when(~F.col(f"old.{n}").eqNullSafe(F.col(f"new.{n}")), F.lit(n)) for n in names]), lambda n: n.isNotNull())
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "dropped").otherwise("changed")
    found = both.select("accession", change.alias("change"), differing.alias("differing"))
    return found.where("change <> 'changed' or size(differing) > 0").select(
        "accession", "change", F.when(F.col("change") == "changed", F.col("differing")).alias("changed_columns"))
