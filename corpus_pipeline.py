"""A corpus pipeline: from raw documents to token ids, ready for training.

Each stage takes (spark, docs, folder) and returns the documents that it keeps;
its result is written as Parquet and read again as input of the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immunolytics.llm.common import read_table
from immunolytics.llm.language import UNDETERMINED, identify_languages, train_language_network
from immunolytics.llm.lines import drop_shared_lines
from immunolytics.llm.mixing import mix_sources
from immunolytics.llm.sets import shingle_components
from immunolytics.llm.tokenizer import encode_texts
from immunolytics.session import new_run_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no determinable language; ``lang`` becomes the predicted language.

    The network learns from the labelled documents at hand. Short texts score
    lower than long ones in any language, so the score alone rejects nothing.
    """
    named = identify_languages(docs, train_language_network(docs)).filter(F.col("lang_pred") != UNDETERMINED)
    return named.withColumn("lang", F.col("lang_pred")).select(COLUMNS)


def remove_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that ten or more documents hold, and documents of which only blanks are left.

    Copies of a whole text keep it, so that the next stage can choose one of them.
    """
    cleaned = drop_shared_lines(docs, spare_copies=True).filter((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id; documents without words are no duplicates.

    Documents without an id come after all others: they stay unless their text
    belongs to the group of another document. Of rows that repeat both id and
    text one stays; rows that share an id but not a text are kept or dropped together.
    """
    # Stand-in ids come from the upper half of the positive numbers, so that a given id is smaller.
    stand_in = F.expr("shiftrightunsigned(xxhash64('no id', text), 2) | shiftleft(1L, 62)")
    named = docs.withColumn("key", F.coalesce("doc_id", stand_in))
    kept = (shingle_components(named.select(F.col("key").alias("doc_id"), "text")).filter("doc_id = component_id")
            .select(F.col("doc_id").alias("key")).distinct())
    repeats = Window.partitionBy("key", F.xxhash64("text")).orderBy("source", "lang")
    return named.join(kept, "key", "left_semi").withColumn("nth", F.row_number().over(repeats)).filter("nth = 1").select(COLUMNS)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents of each source to its target weight; a document taken twice stands in two rows."""
    return mix_sources(docs).select(COLUMNS)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace each text by its token ids."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line removal", remove_boilerplate_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mixing", mix_by_source),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, storing each stage's result in the shared working folder."""
    docs = read_table(spark, folder, "documents")
    target = new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{target}/stage-{number}")
        docs = spark.read.parquet(f"{target}/stage-{number}")
    return docs
