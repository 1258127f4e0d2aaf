"""Each job against its DuckDB reference statement, over the shared test tables."""

import collections
import datetime
import hashlib
import os

import duckdb
import pytest

from genolake import jobs

STATEMENTS = jobs.reference_sql()
TABLES = ("assemblies", "taxon_names", "held_files", "remote_objects", "species_picks", "store_snapshots")


def normalize(value):
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("bytes", hashlib.md5(bytes(value)).hexdigest(), len(value))
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (datetime.date, datetime.datetime)):
        return value.isoformat()
    return value


def duck(folder):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference(spark, tables, name):
    folder, con = tables
    df = getattr(jobs, name)(spark, folder)
    got = collections.Counter(tuple(normalize(v) for v in row) for row in df.collect())
    rel = con.sql(STATEMENTS[name])
    want = collections.Counter(tuple(normalize(v) for v in row) for row in rel.fetchall())
    assert df.columns == rel.columns
    assert got == want
