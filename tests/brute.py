"""Plain-Python restatements of what jobs return, for results SQL cannot state."""

import gzip
import os
import zlib

import duckdb

from genolake import jobs

TABLES = ("assemblies", "taxon_names", "held_files", "remote_objects", "species_picks")
PREFIX = "ftp://ftp.seqarchive.example/genomes/all/"


def duck(folder):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return con


def complete_gzip(data):
    """gzip.decompress over every member, refusing empty input and trailing bytes."""
    if not data:
        return None
    try:
        return gzip.decompress(bytes(data))
    except (OSError, EOFError, zlib.error):
        return None


def rows(con, name):
    rel = con.sql(jobs.reference_sql()[name])
    return [dict(zip(rel.columns, r)) for r in rel.fetchall()]


def location(ftp_path):
    """(valid, directory, stem) of a catalog ftp_path under the default prefix."""
    if ftp_path is None:
        return False, None, None
    p = ftp_path.rstrip("/")
    if not (p.startswith(PREFIX) and len(p) > len(PREFIX)):
        return False, None, None
    return True, p[len(PREFIX):], p.rsplit("/", 1)[-1]
