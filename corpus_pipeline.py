"""Turn a table of raw documents into token ids for training.

Each stage works on all that the stage before it kept.  Its result is written as
Parquet and read again, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rivulet.llm import byte_pairs, mixing, repeats, simhash, toxicity
from rivulet.llm.splits import held_out
from rivulet.llm.storage import written
from rivulet.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier learnt from the table of labels calls toxic."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    return toxicity.drop_toxic(docs, toxicity.learn_toxicity(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out of the texts that occur elsewhere too."""
    return repeats.without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source as often as its weight asks for."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts to token ids."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    # Workers also hold what earlier stages left behind, so they remember fewer words here.
    return byte_pairs.encode_texts(docs, ranks, keep_ids=True, remembered=350_000)


STAGES = [
    ("toxicity", reject_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated-passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the last one's table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
