"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder of tables) and works on what the one before it kept.
Its result is written as Parquet and read again, so a stage that fails or loses executors
starts from a finished table. All stages but the last return the columns of ``docs``.
Documents are told apart by doc_id; those without one are only ever removed as exact copies.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from genolake.llm import exact, mixing, packing, quality, queries, simhash
from genolake.llm.intermediate import saved


def likely_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a language model of trusted text does not find odd for their language."""
    judged = quality.judge(docs, queries.trusted_documents(spark, folder))
    return exact.without_ids(docs, judged.where("not kept").select("doc_id"))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact.first_of_equal_texts(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: 3-word shingles, at most 3 bits apart."""
    groups = simhash.near_duplicates(docs, words=3, max_bits=3)
    return exact.without_ids(docs, groups.where("doc_id <> component_id").select("doc_id"))


def balanced_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample in which large sources, languages and topics are held back."""
    return mixing.mix(docs, queries.mixing_margins(), queries.MIXING_TARGETS).where("drawn").select("row.*")


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents' tokens with their places in sequences of 2048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), capacity=2048, end_id=0)


STAGES = [
    ("likely text", likely_text),
    ("distinct texts", distinct_texts),
    ("distinct contents", distinct_contents),
    ("balanced sources", balanced_sources),
    ("training sequences", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = queries.read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
