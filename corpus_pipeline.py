"""Preparation of a training corpus from raw documents, stage by stage.

Each stage takes what its predecessor kept, written as Parquet, so a failed run
loses one stage at most. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm import bpe, line_dedup, mixing, near_duplicates, quality_rules
from wardlens.llm.common import read_table, stored, tokenizer_file


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that their source repeats; n_chars follows the text."""
    return line_dedup.without_boilerplate(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.one_of_each(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target weights call for; toxic ones go."""
    labelled = mixing.labelled_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return mixing.mixed(docs, labelled)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their token ids."""
    return bpe.encode_texts(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_boilerplate),
    ("near duplicates", keep_one_of_each),
    ("domain mixing", mix_domains),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
