"""Ready-made jobs over a folder of Parquet tables: each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genolake import storage
from genolake.llm import exact, mixing, packing, phrases, quality, resampling, simhash, substrings, topk, urls, webtext


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(storage.join(folder, f"{name}.parquet"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near copies of every document: 3-word shingles, at most 3 bits apart."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), words=3, max_bits=3)
    return found.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which row every document's text is kept in, white space aside."""
    return exact.exact_duplicates(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048, with their checksum."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack(read_table(spark, folder, "documents"), vocabulary, capacity=2048, end_id=0)
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


# Exponents for present token shares: below 1, large values are held back and small ones lifted.
MIXING_TARGETS = {"source": 0.7, "lang": 0.8, "topic": 0.9}


def mixing_margins() -> dict:
    return {"source": F.col("source"), "lang": F.col("lang"), "topic": mixing.text_topic(F.col("text"))}


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of every document to be drawn, and the draw, for balanced sources, languages
    and topics."""
    drawn = mixing.mix(read_table(spark, folder, "documents"), mixing_margins(), MIXING_TARGETS)
    return drawn.select("row.doc_id", "row.source", "row.lang", "tokens", "probability", "drawn")


# Sites and sections that are blocked or allowed whatever their pages hold.
SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's address: by site rules, else by whether most pages with such an
    address are worth reading."""
    pages = read_table(spark, folder, "pages")
    return urls.judge(pages, SITE_RULES, urls.labelled_by_text(pages), least_good=0.5)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best inner products for every hundredth vector, over all others."""
    return topk.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10, scale=1024.0)


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of documents that people marked as good and harmless."""
    return read_table(spark, folder, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is kept."""
    return quality.judge(read_table(spark, folder, "documents"), trusted_documents(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    texts = webtext.extract(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left once passages of 400 bytes or more that occur
    more than once are cut out, with a digest of the rest."""
    left = substrings.without_repeats(read_table(spark, folder, "documents"), length=400)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn by how much they use the words of
    the benchmark."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def distinct_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left once runs of 13 words that an earlier document has
    are cut out, with a digest of the rest."""
    left = phrases.without_earlier_phrases(read_table(spark, folder, "documents"), words=13)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
