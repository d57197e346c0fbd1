"""Conversations as training texts, without the snapshots of longer ones.

Chat logs often hold a conversation again after each turn. Every conversation gets rolling
hashes of its turn prefixes; one whose whole hash is a proper prefix of another is such a
snapshot and goes, and of equal conversations the one with the smallest id stays. Only
hashes take part in the search; texts are read again for what remains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bitecast.llm.tables import read, written

START, END = "<|im_start|>", "<|im_end|>"


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Ids of conversations that are no prefix of another: ``conv_id, n_turns, n_copies``.

    ``n_copies`` counts the equal conversations that each stands for, itself included.
    """
    turn = F.struct("turn", F.xxhash64(F.coalesce("role", F.lit("user")), F.coalesce("text", F.lit(""))).alias("hash"))
    chains = (turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_set(turn)).alias("turns"))
              .select("conv_id", F.expr("""
                  aggregate(turns, array(0L), (seen, t) ->
                      array_append(seen, xxhash64(element_at(seen, -1), t.hash)))""").alias("prefixes")))
    chains = written(chains, "chains")
    prefixes = chains.select(F.explode(F.slice("prefixes", 2, F.greatest(F.size("prefixes") - 2, F.lit(0)))).alias("whole"))
    whole = chains.groupBy(F.element_at("prefixes", -1).alias("whole")).agg(
        F.min("conv_id").alias("conv_id"), F.min(F.size("prefixes") - 1).cast("long").alias("n_turns"),
        F.count(F.lit(1)).alias("n_copies"))
    return whole.join(prefixes.distinct(), "whole", "left_anti").select("conv_id", "n_turns", "n_copies")


def rendered(turns: DataFrame) -> DataFrame:
    """One text per maximal conversation: ``conv_id, n_turns, n_copies, text``.

    Turns stand in order between start and end markers, with the role on the first line.
    Markers inside a turn lose their bars, so that a text cannot end its own turn. A null
    role counts as the user and a null text as empty; repeated rows count once, and turns
    with equal numbers are ordered by their hash. Rows without conversation id are left out.
    """
    role, text = F.coalesce("role", F.lit("user")), F.coalesce("text", F.lit(""))
    body = text
    for marker in (START, END):
        body = F.replace(body, F.lit(marker), F.lit(marker.replace("|", "")))
    line = F.concat(F.lit(START), role, F.lit("\n"), body, F.lit(f"{END}\n"))
    kept = written(maximal_conversations(turns), "maximal")
    texts = (turns.join(kept.select("conv_id"), "conv_id", "left_semi").groupBy("conv_id")
             .agg(F.sort_array(F.collect_set(F.struct("turn", F.xxhash64(role, text).alias("hash"), line.alias("line"))))
                  .alias("turns"))
             .select("conv_id", F.array_join("turns.line", "").alias("text")))
    return kept.join(texts, "conv_id")


def chat_texts(spark, data_dir: str) -> DataFrame:
    """All maximal conversations as training texts."""
    return rendered(read(spark, data_dir, "conversations"))
