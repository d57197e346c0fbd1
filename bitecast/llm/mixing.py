"""Sampling documents so that sources, languages and topics reach target shares of words.

Iterative proportional fitting scales the word counts of all combinations until each
dimension has its target shares. Every document is then kept with the probability that
gives its combination its share of the wanted number of words. The combinations stay in a
table, however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bitecast.llm.tables import free_name, read, written


def word_count(text: str = "text") -> Column:
    """Runs without white space."""
    return F.size(F.filter(F.split(F.coalesce(text, F.lit("")), "[ \\t\\n\\x0B\\f\\r]+", -1), lambda w: w != ""))


def text_form(text: str = "text") -> Column:
    """A plain stand-in for a topic: what kind of text it is."""
    return (F.when(F.contains(F.col(text), F.lit(" | ")), "table")
            .when(F.length(text) < 500, "note").when(F.length(text) < 5000, "article").otherwise("long read"))


def smoothed(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Target shares that lie between the present ones (power 1) and equal ones (power 0)."""
    share = cells.groupBy(dimension).agg(F.pow(F.sum("words"), F.lit(power)).alias("target"))
    total = share.agg(F.sum("target")).first()[0] or 1.0
    return share.withColumn("target", F.col("target") / F.lit(total))


def raked(cells: DataFrame, targets: dict[str, DataFrame], rounds: int = 8) -> DataFrame:
    """Add ``weight`` to ``cells`` (dimensions and ``words``): its share after fitting.

    ``targets`` gives a table of ``target`` shares for each dimension. A category without
    words or without a target gets the weight 0.
    """
    fitted = cells.withColumn("weight", F.col("words").cast("double"))
    for name, target in targets.items():
        wanted = target.select(F.col(name).alias("_key"), F.col("target").alias(f"_{name}"))
        fitted = fitted.join(wanted, F.col(name).eqNullSafe(F.col("_key")), "left").drop("_key")
    for _ in range(rounds):
        for name in targets:
            present = F.sum("weight").over(Window.partitionBy(name))
            fitted = fitted.withColumn("weight", F.when(present > 0, F.col("weight") * F.coalesce(f"_{name}", F.lit(0.0))
                                                        / present).otherwise(0.0))
    return fitted.drop(*(f"_{name}" for name in targets))


def mixed(docs: DataFrame, power: float = 0.85, seed: int = 0, topic: Column | None = None,
          size: float | None = None, targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """Sample documents towards target shares of source, language and topic.

    ``targets`` may have a table for each of ``source``, ``lang`` and ``topic``, with a column of that name
    and one of ``target`` shares; a category that it leaves out is dropped. Other dimensions aim
    for smoothed shares. Returns the kept rows with all their columns, and ``mix_topic`` and
    ``mix_probability``, in place of columns of these names.
    ``size`` is the number of words to aim for, by default half of those in ``docs``. Each
    combination is expected to give its fitted share of them; one with fewer words is kept
    whole and falls short, which changes nothing for the others. Null categories count as a
    category of their own, and texts without words are dropped. The choice follows from the id, the
    text and ``seed``; rows equal in both are kept or dropped together.
    """
    own = docs.withColumn("mix_topic", text_form() if topic is None else topic).drop("mix_probability")
    names = {"source": "source", "lang": "lang", "topic": "mix_topic"}
    cells = written(own.groupBy(*(F.col(c).alias(n) for n, c in names.items())).agg(F.sum(word_count()).alias("words")), "cells")
    fitted = written(raked(cells, {name: smoothed(cells, name, power) for name in names} | (targets or {})).where("words > 0")
                     .select(*names, "words", (F.col("weight") / F.col("words")).alias("rate")), "rates")
    if size is None:
        size = (fitted.agg(F.sum("words")).first()[0] or 0) / 2
    other = {n: free_name(own, f"_{n}") for n in names}
    rates = fitted.select(*(F.col(n).alias(other[n]) for n in names),
                          F.least(F.lit(1.0), F.col("rate") * F.lit(float(size))).alias("mix_probability"))
    same = [F.col(c).eqNullSafe(F.col(other[n])) for n, c in names.items()]
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (own.where(F.col("text").rlike("[^ \\t\\n\\x0B\\f\\r]")).join(rates, same).drop(*other.values())
            .where(draw < F.col("mix_probability")))


def balanced_mix(spark, data_dir: str) -> DataFrame:
    """Documents sampled towards more equal sources, languages and kinds of text."""
    return mixed(read(spark, data_dir, "documents")).select("doc_id", "source", "lang", "mix_topic", "mix_probability")
