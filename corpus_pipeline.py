"""From raw documents to a training mixture, in stages that are written and read again.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with the columns
they came with; the last adds how often to train on each. `folder` holds the tables that
stages learn from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewright.llm import queries
from lakewright.llm.contamination import decontaminate
from lakewright.llm.mixture import take_mixture
from lakewright.llm.credentials import mask_secrets
from lakewright.llm.simhash import drop_near_duplicates
from lakewright.llm.toxicity import drop_toxic
from lakewright.session import work_dir
from lakewright.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    return drop_toxic(docs, queries.toxicity_model(spark, folder))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs, shingle=3, most=2)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which one word in twenty or more stands in benchmark items; cut such passages from the others."""
    return decontaminate(docs, read_table(spark, folder, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials and random strings; no document is dropped."""
    return mask_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source up to its target; `copies` says how often to train on a document."""
    return take_mixture(docs, quality=queries.quality_weights(spark, folder))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash near-dedup", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("secret scans", hide_secrets),
    ("mixing sources", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs, out = read_table(spark, folder, "documents"), work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
