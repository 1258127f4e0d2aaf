import gzip
import os

import pytest

from genolake import jobs
from genolake.operators.payloads import decompress, gunzip
from tests.brute import complete_gzip, duck, rows


def member(text):
    return gzip.compress(text.encode())


# Made-up payloads covering each outcome of the gzip check.
PAYLOADS = {
    "GCA_1.1": member(">a\nACGT\n"),
    "GCA_2.1": member(">b\nAC") + member("GT\n"),
    "GCA_3.1": b">plain text, not gzip\n",
    "GCA_4.1": member(">d\n" + "ACGT" * 500)[:-9],
    "GCA_5.1": b"",
    "GCA_6.1": member(">f\n") + b"trailing bytes",
}


def test_gunzip_outcomes():
    assert gunzip(PAYLOADS["GCA_1.1"]) == b">a\nACGT\n"
    assert gunzip(PAYLOADS["GCA_2.1"]) == b">b\nACGT\n"
    for acc in ("GCA_3.1", "GCA_4.1", "GCA_5.1", "GCA_6.1"):
        assert gunzip(PAYLOADS[acc]) is None
    assert gunzip(PAYLOADS["GCA_2.1"], keep=False) == b""


def test_decompress_statuses(spark):
    df = spark.createDataFrame(list(PAYLOADS.items()), "accession string, content binary")
    got = {r.accession: r for r in decompress(df).collect()}
    assert got["GCA_1.1"].status == "ok" and bytes(got["GCA_1.1"].fasta) == b">a\nACGT\n"
    assert got["GCA_2.1"].fasta_bytes == 8 and got["GCA_2.1"].file_name == "GCA_2.1.fasta"
    for acc in ("GCA_3.1", "GCA_4.1", "GCA_5.1", "GCA_6.1"):
        assert got[acc].status == "corrupt" and got[acc].fasta is None and got[acc].fasta_bytes is None


def test_gzip_check_agrees_with_python_on_every_remote_object(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    objects = spark.read.parquet(os.path.join(folder, "remote_objects.parquet"))
    got = {r.accession: r.status for r in decompress(objects.withColumnRenamed("rel_path", "accession")).select("accession", "status").collect()}
    con = duck(folder)
    for rel_path, content in con.sql("SELECT rel_path, content FROM remote_objects").fetchall():
        expected = "ok" if complete_gzip(content) is not None else "corrupt"
        assert got[rel_path] == expected, rel_path


def test_fetch_outcomes_cover_fallback(spark, data_dir):
    df = jobs.fetch_with_fallback(spark, os.path.join(data_dir, "sf0.01"))
    seen = {(r.ext_used, r.attempts, r.status) for r in df.select("ext_used", "attempts", "status").distinct().collect()}
    assert {(".fna.gz", 1, "fetched"), (".fasta.gz", 2, "fetched"), (None, 2, "missing")} <= seen


def test_decompress_carries_columns_of_any_type(spark):
    import datetime

    df = spark.createDataFrame(
        [("GCA_1.1", PAYLOADS["GCA_1.1"], 3, datetime.date(2020, 1, 2), 1.5)],
        "accession string, content binary, n int, day date, w double",
    )
    (row,) = decompress(df, keep=("n", "day", "w")).collect()
    assert (row.n, row.day, row.w, row.status) == (3, datetime.date(2020, 1, 2), 1.5, "ok")


def test_gzip_check_takes_time_in_proportion_and_allows_padding():
    """Made-up payloads of many small members, as block-compressed genomes have."""
    import gzip
    import time

    from genolake.operators.payloads import gunzip

    member = gzip.compress(os.urandom(3000))

    def seconds(n):
        data, start = member * n, time.process_time()
        assert gunzip(data, keep=False) is not None
        return time.process_time() - start

    seconds(500)
    assert seconds(8000) < 12 * max(seconds(2000), 0.01)
    text = os.urandom(10_000) + bytes(9 << 20)
    data = gzip.compress(text)
    assert gunzip(data + member) == text + gzip.decompress(member)
    assert gunzip(data + bytes(700) + member + bytes(5)) == text + gzip.decompress(member)
    assert gunzip(data[:-1]) is None and gunzip(data + b"x") is None and gunzip(b"") is None
