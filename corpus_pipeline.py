"""From raw documents to a training mix, stage by stage.

Each stage works on all documents that the one before it kept. Its result is written as
Parquet to the cluster's shared folder and read again, so that a stage can be repeated
alone and a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bitecast.llm import decontaminate, jaccard_join, mixing, personal_data, quality_rules
from bitecast.llm.tables import free_name, read, written


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the learned quality rules reject."""
    rules = quality_rules.rules_for(docs, read(spark, sf_dir, "labels"))
    return quality_rules.accepted(docs, rules)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id.

    Near copies share at least 0.8 of their five-word shingles. Ids may repeat or be null:
    rows are told apart all the same, and a null id comes last.
    """
    key = free_name(docs, "_key")
    keyed = written(docs.withColumn(key, F.monotonically_increasing_id()), "keyed")  # written, as a repeated task may number anew
    groups = written(jaccard_join.similar_groups(keyed, id_col=key, size=5, percent=80).select(key, "component_id"), "groups")
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", key))[key]
    kept = groups.join(keyed.select(key, "doc_id").hint("merge"), key).groupBy("component_id").agg(first.alias(key))
    copies = written(groups.select(key).join(kept.hint("merge"), key, "left_anti"), "copies")
    return keyed.join(copies.hint("merge"), key, "left_anti").drop(key)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.without_items(docs, read(spark, sf_dir, "benchmark"))


def privacy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.masked(docs, personal_data.train(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample towards more equal sources, languages and kinds of text."""
    return mixing.mixed(docs)


STAGES = [
    ("quality rules", quality),
    ("near copies", near_copies),
    ("benchmark decontamination", benchmark_leaks),
    ("personal data", privacy),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
