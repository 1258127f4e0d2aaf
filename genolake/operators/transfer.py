"""Remote locations, the transfer manifest, fetching and routing of arrived files.

Every join that decides *which* objects to take runs on keys and metadata (``rel_path``,
sizes).  The content is then read where it lies (``operators.located``): whatever the length
of the request list, no exchange carries genome bytes.  A remote source may also be a folder
of files; then exactly the candidate files of the requested genomes are opened, on executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genolake.functions import accession_from_tokens, file_name_of
from genolake.operators.located import KEY_BYTES, at_rest
from genolake.operators.payloads import gzip_ok
from genolake.sources.remote import fetch_from_directory

DEFAULT_PREFIX = "ftp://ftp.seqarchive.example/genomes/all/"
# Genome file candidates, in the order they are tried.
GENOME_EXTS = (".fna.gz", ".fasta.gz")

FETCHED, MISSING, UNREADABLE = "fetched", "missing", "unreadable"
NO_PATH, FOREIGN_PATH = "no_path", "foreign_path"
ROUTED, NO_SPECIES, UNKNOWN = "routed", "no_species", "unknown_accession"


def _trimmed_path(col: str = "ftp_path") -> F.Column:
    return F.regexp_replace(F.col(col), "/+$", "")


def download_locations(catalog: DataFrame) -> DataFrame:
    """For each assembly with a path, the URL and local target of each candidate file."""
    has_path = F.col("ftp_path").isNotNull() & (F.col("ftp_path") != "na")
    rows = catalog.where(has_path).select(
        "accession",
        "scientific_name",
        _trimmed_path().alias("_path"),
        F.explode(F.array(*[F.lit(e) for e in GENOME_EXTS])).alias("ext"),
    )
    stem = F.substring_index("_path", "/", -1)
    return rows.select(
        "accession",
        "ext",
        stem.alias("stem"),
        F.concat("_path", F.lit("/"), stem, F.lit("_genomic"), "ext").alias("url"),
        F.concat("scientific_name", F.lit("/"), stem, F.lit("_genomic"), "ext").alias("target"),
    )


def with_location(genomes: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Adds ``valid``, ``directory`` (the text after the prefix) and ``stem``.

    A location is valid when the path, trailing slashes removed, starts with ``prefix``
    (exact, case-sensitive) and has something after it.
    """
    path = _trimmed_path()
    valid = path.startswith(prefix) & (F.length(path) > len(prefix))
    return genomes.withColumns(
        {
            "valid": F.coalesce(valid, F.lit(False)),
            "directory": F.when(valid, F.expr(f"substring(regexp_replace(ftp_path, '/+$', ''), {len(prefix) + 1})")),
            "stem": F.when(valid, F.substring_index(path, "/", -1)),
        }
    )


def transfer_manifest(new: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One relative source path per new genome with a valid location."""
    located = with_location(new, prefix).where("valid")
    return located.select(
        "accession",
        F.concat("directory", F.lit("/"), "stem", F.lit("_genomic" + GENOME_EXTS[0])).alias("rel_path"),
    )


def rejected_locations(new: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """New genomes without a usable location: ``no_path`` or ``foreign_path``."""
    located = with_location(new, prefix).where(~F.col("valid"))
    blank = F.col("ftp_path").isNull() | (
        F.lower(F.regexp_replace("ftp_path", r"^\s+|\s+$", "")) == "na"
    )
    return located.select(
        "accession", "ftp_path", F.when(blank, NO_PATH).otherwise(FOREIGN_PATH).alias("reason")
    )


def candidates(new: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Candidate files of each new genome with a valid location, in order:
    ``(accession, attempt, ext, rel_path)``."""
    located = with_location(new, prefix).where("valid")
    tried = located.select(
        "accession",
        "directory",
        "stem",
        F.posexplode(F.array(*[F.lit(e) for e in GENOME_EXTS])).alias("_pos", "ext"),
    )
    return tried.select(
        "accession",
        (F.col("_pos") + 1).cast("int").alias("attempt"),
        "ext",
        F.concat("directory", F.lit("/"), "stem", F.lit("_genomic"), "ext").alias("rel_path"),
    )


_OBJECT = ["rel_path", "size_bytes", "content"]


def fetch_manifest(
    manifest: DataFrame, objects: DataFrame, key_bytes: int = KEY_BYTES
) -> DataFrame:
    """Exactly the objects named in the manifest, one status row per manifest row."""
    manifest = manifest.select("accession", "rel_path").checkpoint(eager=True)
    found = at_rest(objects, manifest, "rel_path", _OBJECT, key_bytes).select(
        "accession", "rel_path", F.lit(FETCHED).alias("status"), "size_bytes", "content"
    )
    missing = manifest.join(objects.select("rel_path"), "rel_path", "left_anti").select(
        "accession",
        "rel_path",
        F.lit(MISSING).alias("status"),
        F.lit(None).cast("bigint").alias("size_bytes"),
        F.lit(None).cast("binary").alias("content"),
    )
    return found.unionByName(missing)


def choose_candidates(cands: DataFrame, objects: DataFrame) -> DataFrame:
    """Per accession the first candidate that exists: ``(accession, attempts, ext_used,
    rel_path)``; ext_used and rel_path are NULL and attempts is 2 when none exists."""
    existing = cands.join(objects.select("rel_path"), "rel_path", "left_semi")
    first = existing.groupBy("accession").agg(
        F.min(F.struct("attempt", "ext", "rel_path")).alias("_first")
    )
    return (
        cands.select("accession")
        .distinct()
        .join(first, "accession", "left")
        .select(
            "accession",
            F.coalesce(F.col("_first.attempt"), F.lit(len(GENOME_EXTS))).cast("int").alias("attempts"),
            F.col("_first.ext").alias("ext_used"),
            F.col("_first.rel_path").alias("rel_path"),
        )
    )


def fetch_with_fallback(
    new: DataFrame,
    objects: DataFrame,
    prefix: str = DEFAULT_PREFIX,
    keep=(),
    key_bytes: int = KEY_BYTES,
) -> DataFrame:
    """Fetch each new genome, trying ``.fna.gz`` first and ``.fasta.gz`` if it does not
    exist: ``(accession, ext_used, attempts, rel_path, content, status)``.

    ``keep`` names metadata columns of ``new`` to carry along; they are joined on before
    the content is taken, so genome bytes are never shuffled to meet them.
    """
    keep = list(keep)
    chosen = choose_candidates(candidates(new, prefix), objects)
    if keep:
        chosen = chosen.join(new.select("accession", *keep), "accession", "inner")
    # Computed once into the shared checkpoint folder: the measurement, the fetched rows
    # and the missing rows all read it.
    chosen = chosen.checkpoint(eager=True)
    picked = chosen.where(F.col("rel_path").isNotNull())
    found = at_rest(objects, picked, "rel_path", _OBJECT, key_bytes).select(
        *keep,
        "accession",
        "ext_used",
        "attempts",
        "rel_path",
        "content",
        F.lit(FETCHED).alias("status"),
    )
    missing = chosen.where(F.col("rel_path").isNull()).select(
        *keep,
        "accession",
        "ext_used",
        "attempts",
        "rel_path",
        F.lit(None).cast("binary").alias("content"),
        F.lit(MISSING).alias("status"),
    )
    return found.unionByName(missing)


def fetch_from_folder(new: DataFrame, root: str, prefix: str = DEFAULT_PREFIX, keep=(), retry_wait: float = 2.0) -> DataFrame:
    """``fetch_with_fallback`` from a folder of files laid out as the remote source.

    A file that can't be read, also after ``retry_wait`` seconds, makes its genome
    ``unreadable``; the others go on.  Only candidate files are opened."""
    located = with_location(new, prefix).where("valid")
    tried = F.array(*[F.concat("directory", F.lit("/"), "stem", F.lit("_genomic" + ext)) for ext in GENOME_EXTS])
    fetched = fetch_from_directory(located.select("accession", *keep, tried.alias("candidates")), root, retry_wait=retry_wait)
    ext = F.lit(None).cast("string")
    for known in GENOME_EXTS:
        ext = F.when(F.endswith("rel_path", F.lit(known)), known).otherwise(ext)
    return fetched.select(
        *keep, "accession", ext.alias("ext_used"), "attempts", "rel_path", "content",
        F.when(F.col("status") == "error", UNREADABLE).otherwise(F.col("status")).alias("status"),
    )


def route_incoming(objects: DataFrame, catalog: DataFrame) -> DataFrame:
    """Arrived files (names ending in ``gz``) assigned to species directories by the
    accession in their names; unknown accessions and species-less rows are rejected."""
    arrived = objects.select("rel_path", file_name_of("rel_path").alias("file_name")).where(
        F.col("file_name").endswith("gz")
    )
    arrived = arrived.withColumn("accession", accession_from_tokens("file_name"))
    known = catalog.select("accession", "scientific_name", F.lit(True).alias("_listed"))
    outcome = (
        F.when(F.col("_listed").isNull(), UNKNOWN)
        .when(F.col("scientific_name").isNull(), NO_SPECIES)
        .otherwise(ROUTED)
    )
    return (
        arrived.join(known, "accession", "left")
        .withColumn("outcome", outcome)
        .select(
            "rel_path",
            "file_name",
            "accession",
            "outcome",
            F.when(F.col("outcome") == ROUTED, F.col("scientific_name")).alias("directory"),
        )
    )


def remote_problems(
    catalog: DataFrame,
    objects: DataFrame,
    prefix: str = DEFAULT_PREFIX,
    key_bytes: int = KEY_BYTES,
) -> DataFrame:
    """Catalog assemblies whose genome cannot be obtained, first problem found:
    ``bad_location``, ``no_object`` or ``corrupt`` (first existing candidate is not
    complete gzip data).

    The chosen objects are checked where they are read; only a flag of each leaves the scan.
    """
    genomes = catalog.select("accession", "scientific_name", "ftp_path")
    bad = with_location(genomes, prefix).where(~F.col("valid")).select(
        "accession", "scientific_name", F.lit("bad_location").alias("problem")
    )
    chosen = choose_candidates(candidates(genomes, prefix), objects).checkpoint(eager=True)
    absent = chosen.where(F.col("rel_path").isNull()).select("accession")
    picked = chosen.where(F.col("rel_path").isNotNull()).select("accession", "rel_path")
    chosen_content = at_rest(objects, picked, "rel_path", ["rel_path", "content"], key_bytes)
    verdicts = chosen_content.select("accession", gzip_ok("content").alias("gzip_ok"))
    checked = verdicts.where(~F.col("gzip_ok")).select("accession")
    names = genomes.select("accession", "scientific_name")
    return bad.unionByName(
        absent.withColumn("problem", F.lit("no_object"))
        .unionByName(checked.withColumn("problem", F.lit("corrupt")))
        .join(names, "accession", "inner")
        .select("accession", "scientific_name", "problem")
    )
