"""From raw documents to a clean, encoded training corpus.

Each stage takes (spark, docs, folder) and works on all that the one before
kept. Every stage's result is written, so a failed run can be looked at, and
later stages don't repeat earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.llm import bpe, decontaminate, line_dedup, quality, simhash
from cohortkit.llm.queries import SIMHASH_DISTANCE, SIMHASH_WORDS, table, rank_file
from cohortkit.operators import stored


def drop_unwanted(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the classifier finds of low quality or toxic."""
    scored = quality.score(docs, quality.fit(docs, table(spark, folder, "labels")))
    return scored.where("not rejected").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that repeat earlier ones, and documents that have nothing else."""
    return line_dedup.remove_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return simhash.first_of_each_group(docs, SIMHASH_WORDS, SIMHASH_DISTANCE)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out contaminated documents, and benchmark passages in the others."""
    return decontaminate.decontaminate(docs, table(spark, folder, "benchmark"))


def encode_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add packed token ids and their number."""
    return bpe.encode(docs, rank_file()).withColumn("n_tokens", bpe.token_count("token_ids"))


STAGES = [
    ("quality classifier", drop_unwanted),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("BPE encoding", encode_text),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
