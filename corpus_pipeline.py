"""Corpus pipeline: from raw documents to a training mixture.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps; it is
written as Parquet and read again as the next one's input, so a lost executor costs no
earlier stage.  The last stage returns the mixture: every reading of every kept document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.llm import contamination, mixing, secrets, simhash, toxicity
from creditlens.llm.common import documents, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that the toxicity model rejects; it learns from the folder's labelled documents."""
    model = toxicity.fitted_on(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that hold a passage of the benchmark."""
    return contamination.without_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def drop_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that hold credentials."""
    return secrets.without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat small sources up to the repetition limit and put all readings in training order."""
    return mixing.mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", drop_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
