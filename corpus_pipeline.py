"""From raw documents to training tokens in five stages.

Toxic documents go first, then exact and near copies; what is left is mixed by source and
encoded.  Each stage works on what the one before has kept, written as Parquet, so a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chanscope.llm import bpe, exact_copies, mixing, shingle_join, toxic_spans
from chanscope.llm.corpus import documents
from chanscope.session import fresh_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    tagger = toxic_spans.fit_on_labels(spark, sf_dir)
    return (toxic_spans.score(docs, tagger, to="__toxicity")
            .where("__toxicity.score < 0.5").select(*docs.columns))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal text."""
    return exact_copies.drop_copies(docs).select(*docs.columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that near-copies connect."""
    return shingle_join.drop_near_copies(docs).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix by source weight takes them, in shuffled shards."""
    return mixing.mix(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the text they decode to."""
    codec = bpe.with_lexicon(docs, bpe.default_codec())
    return bpe.encode(docs, codec, decoded_to="text")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_copies),
    ("near copies", remove_near_copies),
    ("source mix", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        folder = fresh_folder(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
