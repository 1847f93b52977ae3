"""From raw documents to token sequences for training a language model.

Each stage reads all that the stage before kept and hands on documents of the same columns; the last one
returns tokens. Between stages the documents are written to the shared folder and read again, so a lost
executor costs one stage at most.

Run it with ``run(spark, folder)``, where the folder holds ``documents.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aitlens.llm import bpe, language_id, mixing, ngram_join, personal_data
from aitlens.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in no language that labelled documents are written in."""
    return language_id.recognised(docs, language_id.train(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return ngram_join.without_near_copies(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and terms that give it away, by the name of their kind."""
    clean = personal_data.sanitise(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources up to twice, so that large sources do not drown them."""
    return mixing.mix(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokens of every document, with the vocabulary in the folder named by TOKENIZER_DIR."""
    vocabulary = bpe.read_vocabulary(os.environ["TOKENIZER_DIR"])
    return bpe.tokenize(docs, vocabulary, keep_text=False).select("doc_id", "lang", "source", "n_tokens", "ids")


STAGES = [
    ("language ID", keep_known_languages),
    ("near copies", drop_near_copies),
    ("personal data", hide_personal_data),
    ("source mixing", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
