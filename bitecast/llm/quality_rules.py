"""Quality rules for documents, learned as a decision list from labelled statistics.

``with_statistics`` computes plain statistics of each text with built-in functions.
``learn_rules`` grows conjunctions of thresholds on them by sequential covering: each rule
takes the condition that best separates poor documents until it hits no good ones, is
pruned on rows held back from growing, and removes what it covers before the next rule
starts. The list becomes one Spark CASE expression, so applying it is a plain filter.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bitecast.llm.tables import free_name, read, written

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Columns that judging adds, or uses on the way.
ADDED = (*COUNTS, "n_capitals", "n_lines", "base_failed", "kept", "_words", "_windows", "_again")
#: Scale-free statistics that rules may test, as SQL over the counts.
RATIOS = {
    "words": "double(n_words)",
    "word_length": "word_chars / n_words",
    "symbol_share": "n_symbols / word_chars",
    "repeat_share": "n_repeat_words / n_words",
    "duplicate_lines": "double(n_dup_lines)",
    "capital_share": "n_capitals / word_chars",
    "line_share": "n_lines / n_words",
}
LABELLED_ROWS = 20_000  # bound on the labelled documents a list is learned from
CUTS = 15  # thresholds tried for each statistic


@dataclass(frozen=True)
class Rule:
    """Documents that meet every condition are rejected."""

    conditions: tuple[tuple[str, str, float], ...]

    def sql(self) -> str:
        return " AND ".join(f"{RATIOS[name]} {sign} {value!r}D" for name, sign, value in self.conditions)


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts that rules build on. A null text has no words. Columns named in ``ADDED`` are left out.

    ``n_repeat_words`` counts the words inside three-word windows that occur twice or more
    in the text: windows are sorted by hash and position, and each of the repeated ones
    adds the words up to the next, three at most.
    """
    docs = docs.drop(*ADDED)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    blank = "[ \\t\\n\\x0B\\f\\r]+"
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike("[^ \\t\\n\\x0B\\f\\r]"))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    bare = F.translate(text, " \t\n\x0b\f\r", "")
    df = docs.withColumn("_words", F.filter(F.split(text, blank, -1), lambda word: word != ""))
    df = df.withColumn("n_words", F.size("_words").cast("long"))
    windows = F.expr("""
        CASE WHEN n_words > 3 THEN sort_array(transform(sequence(0, int(n_words) - 3), i ->
            struct(xxhash64(_words[i], _words[i + 1], _words[i + 2]) AS h, i AS i))) END""")
    df = df.withColumn("_windows", windows)
    again = F.expr("""
        sort_array(transform(filter(_windows, (w, k) ->
            (k > 0 AND _windows[greatest(k - 1, 0)].h = w.h)
            OR (k < size(_windows) - 1 AND _windows[least(k + 1, size(_windows) - 1)].h = w.h)), w -> w.i))""")
    df = df.withColumn("_again", again)
    covered = F.expr("""
        coalesce(aggregate(_again, struct(0L AS n, -3 AS last),
            (s, i) -> struct(s.n + least(3, i - s.last) AS n, i AS last), s -> s.n), 0L)""")
    counts = F.struct(
        "n_words", F.length(bare).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
        (F.length(text) - F.length(F.translate(text, capitals, ""))).cast("long").alias("n_capitals"),
        F.size(lines).cast("long").alias("n_lines"))
    # A generator's columns are computed once; plain ones would be copied into every filter on them.
    return df.select(*docs.columns, F.inline_outer(F.array(counts)))


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of them in repeated windows."""
    return F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")


def rejected(rules: list[Rule]) -> Column:
    """The decision list as one ordered conditional expression."""
    if not rules:
        return F.lit(False)
    verdict = F.when(F.expr(rules[0].sql()), True)
    for rule in rules[1:]:
        verdict = verdict.when(F.expr(rule.sql()), True)
    return verdict.otherwise(False)


def _scores(rows: DataFrame, cuts: list[list[float]]) -> dict[tuple[int, str, int], tuple[int, int]]:
    """Poor and good rows on each side of each threshold, from one aggregation.

    Keys are the statistic, the side and the number of the threshold. ``bins`` of a row says
    for each statistic how many thresholds it reaches.
    """
    found = (rows.select("poor", F.posexplode("bins").alias("stat", "bin")).groupBy("stat", "bin")
             .agg(F.count_if("poor").alias("p"), F.count_if(~F.col("poor")).alias("g")).collect())
    out = {}
    for stat, values in enumerate(cuts):
        own = [(r.bin, r.p, r.g) for r in found if r.stat == stat]
        for k in range(len(values)):
            for side, part in ((">=", [r for r in own if r[0] > k]), ("<", [r for r in own if r[0] <= k])):
                out[stat, side, k] = sum(r[1] for r in part), sum(r[2] for r in part)
    return out


def learn_rules(labelled: DataFrame, max_rules: int = 6, max_conditions: int = 3, precision: float = 0.95,
                min_poor: int = 10) -> list[Rule]:
    """Learn an ordered list of rules from statistics with a boolean column ``poor``.

    Two thirds of the rows grow rules and one third prunes them. A rule is kept if, on the
    rows held back and on all rows, at least ``precision`` of what it rejects is poor; the
    search stops at the first rule that fails, or that covers under ``min_poor`` poor rows.
    """
    names = list(RATIOS)
    rows = written(labelled.where("n_words > 0 AND poor IS NOT NULL").select(
        "poor", F.pmod(F.xxhash64(*COUNTS), F.lit(3)).alias("part"), *(F.expr(RATIOS[n]).alias(n) for n in names)),
        "labelled")
    shares = F.array(*(F.lit(k / (CUTS + 1)) for k in range(1, CUTS + 1)))
    found = rows.where("poor").agg(*(F.percentile_approx(n, shares, 1000) for n in names)).first()  # where poor ones lie
    cuts = [sorted(set(values or [])) for values in found]

    def reached(name: str, values: list[float]) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, values)).cast("array<double>"), lambda cut: cut <= F.col(name)))

    bins = F.array(*map(reached, names, cuts))
    rows = written(rows.select("poor", "part", bins.alias("bins")), "binned")

    def meets(conditions) -> Column:
        tests = [F.col("bins")[stat] > k if side == ">=" else F.col("bins")[stat] <= k for stat, side, k in conditions]
        return reduce(Column.__and__, tests, F.lit(True))

    rules: list[Rule] = []
    while len(rules) < max_rules:
        conditions: list = []
        best = 0.0
        while len(conditions) < max_conditions:
            scored = [(p / (p + g + 1.0) * p / (p + 20.0), test)
                      for test, (p, g) in _scores(rows.where(F.col("part") < 2).where(meets(conditions)), cuts).items()
                      if p >= min_poor]
            score, test = max(scored, default=(0.0, None))
            if score <= best:
                break
            best = score
            conditions.append(test)
        if not conditions:
            break
        shorter = [conditions[:k] for k in range(1, len(conditions) + 1)]
        held = rows.agg(*(F.count_if(F.expr(f"{part} {poor}") & meets(c)) for c in shorter for part in ("part = 2 AND", "")
                          for poor in ("poor", "NOT poor"))).first()
        counts = [held[4 * k:4 * k + 4] for k in range(len(shorter))]
        k = max(range(len(shorter)), key=lambda k: ((counts[k][0] - counts[k][1]) / (sum(counts[k][:2]) + 1.0), -k))
        held_poor, held_good, poor, good = counts[k]
        if not held_poor or held_poor < precision * (held_poor + held_good) or poor < max(min_poor, precision * (poor + good)):
            break
        rules.append(Rule(tuple((names[stat], side, cuts[stat][cut]) for stat, side, cut in shorter[k])))
        rows = rows.where(~meets(shorter[k]))
    return rules


def rules_for(docs: DataFrame, labels: DataFrame, max_rows: int = LABELLED_ROWS) -> list[Rule]:
    """Learn the list from the documents that ``labels`` (doc_id, quality 0 or 1) covers.

    At most ``max_rows`` labelled documents are used, chosen by the hash of their id.
    """
    known = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", (F.col("quality") == 0).alias("poor"))
             .orderBy(F.xxhash64("doc_id"), "poor").limit(max_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")  # max_rows bounds the broadcast
    return learn_rules(with_statistics(texts))


def judged(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """Add the statistics, ``base_failed`` and ``kept`` to documents, in place of columns named in ``ADDED``.

    A document without words fails the base rules. Rows are judged one by one, so repeated
    ids or rows do not matter.
    """
    df = with_statistics(docs, text_col).withColumn("base_failed", base_failed())
    return df.withColumn("kept", F.when(F.col("base_failed"), False).otherwise(~rejected(rules)))


def accepted(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The documents that the rules keep, with all their own columns."""
    aside = {c: free_name(docs, f"own_{c}") for c in docs.columns if c.lower() in ADDED}
    return judged(docs.withColumnsRenamed(aside), rules).where("kept").select(
        *(F.col(aside.get(c, c)).alias(c) for c in docs.columns))


def document_quality(spark, data_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    docs = read(spark, data_dir, "documents")
    rules = rules_for(docs, read(spark, data_dir, "labels"))
    return judged(docs, rules).select("doc_id", *COUNTS, "base_failed", "kept")
