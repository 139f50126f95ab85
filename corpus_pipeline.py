"""From raw documents to a tokenised training mix: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, data_dir) and returns the documents that go on,
with all their columns; the last returns their tokens. ``run`` writes each
stage's result to the shared checkpoint folder and reads it for the next one, so
that a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostalytics.llm import bpe, exact_dedup, mixing, queries, simhash, toxicity
from hostalytics.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a lexicon learned from the labels finds toxic."""
    return toxicity.drop_toxic(docs, queries.learned_lexicon(spark, data_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_copies(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take the sources by their target weights; a document taken twice is repeated."""
    return mixing.take_mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the mix: doc_id, source, tokens and their number."""
    encoded = bpe.encode(docs.select("doc_id", "source", "text"), bpe.share_vocabulary(spark))
    return encoded.select("doc.*", "tokens", F.size("tokens").cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
