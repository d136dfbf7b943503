"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it left and returns the
same columns, except the last, which returns the packed pieces.  :func:`run`
writes every stage's result as Parquet into the shared folder and reads it
again, so a lost executor or a failed stage never costs more than that stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.llm import decontamination, line_dedup, packing, simhash, toxicity
from bidscope.llm.corpus import read_documents, saved_table
from bidscope.sources.tables import read_table


def without_toxic_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the lexicon finds toxic."""
    return toxicity.drop_toxic(docs, toxicity.learn_lexicon(docs, toxicity.training_labels(spark, base_dir)))


def without_common_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep only the first occurrence of lines found in ten or more documents, so that one copy of a popular text stays whole."""
    return line_dedup.drop_common_lines(docs, keep_first=True)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_leaked(docs, read_table(spark, base_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, packing.tokenizer_path())


STAGES = [
    ("toxicity", without_toxic_texts),
    ("line_dedup", without_common_lines),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The packed pieces of the cleaned ``documents`` table."""
    docs = read_documents(spark, base_dir)
    for name, stage in STAGES:
        docs = saved_table(stage(spark, docs, base_dir), f"corpus-{name}")
    return docs
