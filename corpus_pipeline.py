"""The corpus pipeline: from crawled documents to a training stream, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; its result is
written as Parquet and read again as the next stage's docs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwise.llm.decontamination import uncontaminated
from foldwise.llm.language_id import with_known_language
from foldwise.llm.line_dedup import unrepeated
from foldwise.llm.mixing import mixed_corpus
from foldwise.llm.ngram_join import one_of_each_group
from foldwise.llm.stored import stored

STAGES = [
    ("language ID", with_known_language),
    ("line dedup", unrepeated),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", uncontaminated),
    ("mixing sources to target weights", mixed_corpus),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table of `tables_dir`."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-").lower())
    return docs
