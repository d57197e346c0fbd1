"""A Merkle manifest of a dataset: one root digest, and a proof for every document.

Each source has a tree over its documents in order of id, and the sources' roots form a tree
of their own. The levels are built a few at a time, in groups that reduce to one node each.
What is stored is a table of nodes, each with a link to its ancestor at the top of the group
and the digests beside its way there. A recursive query starts at every document, follows the
links and collects the proof, and folds the digest of the document's present text on the way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bitecast.llm.tables import partitions, read, written

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 3  # digests that are hashed together
LEVELS = 6  # built in one step
WIDTH = ARITY ** LEVELS  # nodes in a group
STEPS = tuple(ARITY ** level for level in range(LEVELS))


def leaf(*values: Column) -> Column:
    """Digest of a row: each value with its length in bytes before it, or ``-`` for null."""
    parts = (F.coalesce(F.concat(F.octet_length(v.cast("string")), F.lit(":"), v.cast("string")), F.lit("-")) for v in values)
    return F.sha2(F.concat(*parts), 256)


def numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Number rows from 0 in ``order``, without a task that sees them all."""
    parted = rows.repartitionByRange(partitions(rows.sparkSession), *order).sortWithinPartitions(*order)
    kept = written(parted.withColumn("_at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("_at", 33)  # the id holds the partition above 33 bits of row number
    sizes = sorted(tuple(r) for r in kept.groupBy(part.alias("part")).count().collect())  # one row per partition
    starts, total = [(0, 0)], 0
    for number, size in sizes:
        starts.append((number, total))
        total += size
    begin = rows.sparkSession.createDataFrame(sorted(dict(starts).items()), "_part long, _begin long")
    return (kept.join(F.broadcast(begin), part == F.col("_part"))
            .withColumn(name, F.col("_begin") + F.col("_at").bitwiseAND((1 << 33) - 1)).drop("_at", "_part", "_begin"))


def _grown(nodes: DataFrame) -> DataFrame:
    """Reduce groups of neighbouring nodes by up to ``LEVELS`` levels.

    ``nodes`` has ``tree, at, size`` (place in the tree, and nodes in the tree), ``hash`` and other
    columns. Returns one row per group: ``tree, up`` (its place on the level reached), ``size``,
    ``members`` in order, ``depth`` (levels built) and ``levels``, the digests on each of them.
    """
    others = [c for c in nodes.columns if c not in ("tree", "at", "size")]
    groups = (nodes.groupBy("tree", "size", F.expr(f"at div {WIDTH}").alias("up"))
              .agg(F.array_sort(F.collect_list(F.struct("at", *others))).alias("members")))
    # A tree of one node is done; until then every level covers all its nodes.
    groups = groups.withColumn("depth", F.expr(f"size(filter(array{STEPS}, nodes -> nodes < size))"))
    return groups.withColumn("levels", F.expr(f"""
        aggregate(slice(array{STEPS}, 1, depth), array(members.hash), (levels, _) -> concat(levels, array(
            transform(sequence(0, int((size(element_at(levels, -1)) - 1) div {ARITY})), i ->
                sha2(array_join(slice(element_at(levels, -1), {ARITY} * i + 1, {ARITY}), ''), 256)))))"""))


def _linked(groups: DataFrame, name: str, step: int, above: Column) -> DataFrame:
    """A row for each member of the groups: its key ``node``, and the way up to the group's ``top``.

    ``way`` has the digests before and after it on every level, ``parent`` is the key of the top
    as a member of the next step, or ``above`` where the top is the root of the tree.
    """
    at = f"(p div array{STEPS}[l])"  # of the member's ancestor on level l
    members = F.expr(f"""
        transform(members, (member, p) -> struct(member, transform(slice(levels, 1, depth), (level, l) -> struct(
            unhex(array_join(slice(level, int({at} - {at} % {ARITY} + 1), int({at} % {ARITY})), '')) AS before,
            unhex(array_join(slice(level, int({at} + 2), int({ARITY - 1} - {at} % {ARITY})), '')) AS after)) AS way))""")
    parent = F.when(F.col("size") <= WIDTH, above).otherwise(F.concat_ws("/", F.lit(name), F.lit(step + 1), "tree", "up"))
    return (groups.select("tree", parent.alias("parent"), F.expr("element_at(levels, -1)[0]").alias("top"),
                          F.when(F.col("size") <= WIDTH, F.lit(name)).alias("root_of"), F.explode(members).alias("m"))
            .select(F.concat_ws("/", F.lit(name), F.lit(step), "tree", "m.member.at").alias("node"), "parent", "top",
                    "root_of", "m.way", "m.member.*").drop("at"))


def _trees(nodes: DataFrame, name: str, above: Column) -> tuple[list[DataFrame], DataFrame]:
    """Build the trees of ``nodes`` to their roots: the linked nodes of every step, and ``tree, hash`` of the roots."""
    linked: list[DataFrame] = []
    roots = None
    while not nodes.isEmpty() or roots is None:
        groups = written(_grown(nodes), f"{name}-levels")
        linked.append(_linked(groups, name, len(linked), above))
        tops = groups.select("tree", F.col("up").alias("at"), "size", F.expr("element_at(levels, -1)[0]").alias("hash"))
        done = tops.where(F.col("size") <= WIDTH).select("tree", "hash")
        roots = done if roots is None else roots.unionByName(done)
        nodes = tops.where(F.col("size") > WIDTH).withColumn("size", F.expr(f"(size + {WIDTH - 1}) div {WIDTH}"))
    return linked, roots


_FOLD = "aggregate({way}, {start}, (h, s) -> sha2(concat(lower(hex(s.before)), h, lower(hex(s.after))), 256))"
_PROOF = "aggregate({way}, {start}, (p, s) -> concat(p, s.before, s.after))"
_CLIMB = f"""
WITH RECURSIVE climb AS (
    SELECT doc_id, hash AS leaf, parent, top, IF(root_of = 'documents', top, NULL) AS subroot,
           {_FOLD.format(way="way", start="coalesce(now, hash)")} AS folded, {_PROOF.format(way="way", start="X''")} AS proof
    FROM {{leaves}}
    UNION ALL
    SELECT c.doc_id, c.leaf, n.parent, n.top, IF(n.root_of = 'documents', n.top, c.subroot),
           {_FOLD.format(way="n.way", start="c.folded")}, {_PROOF.format(way="n.way", start="c.proof")}
    FROM climb c JOIN {{nodes}} n ON n.node = c.parent
)
SELECT doc_id, leaf, subroot, top AS root, sha2(lower(hex(proof)), 256) AS proof_sha256, folded AS folded_root,
       folded = top AS verified
FROM climb WHERE parent IS NULL"""


def verified(leaves: DataFrame) -> DataFrame:
    """Build the manifest of ``leaves`` and check every document's present digest against it.

    ``leaves`` has ``doc_id``, ``source``, ``hash`` and ``now``: the digest that the manifest holds, and
    the one that the document has at present (null: the same). Returns ``doc_id, leaf, subroot, root,
    proof_sha256, folded_root, verified``. Sources and ids come in ascending order, null first; rows
    that repeat an id are documents of their own, in order of their digests.
    """
    spark = leaves.sparkSession
    own = written(leaves.select("doc_id", "source", "hash", "now"), "leaves")  # numbering reads them twice
    placed = numbered(own, ["source", "doc_id", "hash", "now"], "place")
    sources = placed.groupBy("source").agg(F.min("place").alias("begin"), F.count(F.lit(1)).alias("size"))
    sources = written(numbered(sources, ["begin"], "tree"), "sources")
    nodes = (placed.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
             .select("tree", (F.col("place") - F.col("begin")).alias("at"), "size", "hash", "doc_id", "now"))
    documents, subroots = _trees(nodes, "documents", F.concat_ws("/", F.lit("sources"), F.lit(0), F.lit(0), "tree"))
    subroots = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"),
                               F.lit(sources.count()).cast("long").alias("size"), "hash")
    upper = documents[1:] + _trees(subroots, "sources", F.lit(None).cast("string"))[0]
    links = upper[0]
    for more in upper[1:]:
        links = links.unionByName(more)
    links = written(links.select("node", "parent", "top", "root_of", "way"), "nodes")
    limit = "spark.sql.cteRecursionRowLimit"  # Spark ends a recursive query at a million rows unless told otherwise
    before = spark.conf.get(limit, None)
    spark.conf.set(limit, "-1")
    try:
        return written(spark.sql(_CLIMB, leaves=documents[0], nodes=links), "proofs")
    finally:
        spark.conf.unset(limit) if before is None else spark.conf.set(limit, before)


def altered_documents(spark, data_dir: str) -> DataFrame:
    """A manifest of all documents, checked against copies that lost their line breaks where the id's checksum is even."""
    docs = read(spark, data_dir, "documents").select(*FIELDS)
    lost = F.translate("text", "\n", "")
    changed = (F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & F.contains("text", F.lit("\n"))
    return verified(docs.select("doc_id", "source", leaf(*map(F.col, FIELDS)).alias("hash"),
                                F.when(changed, leaf(*map(F.col, FIELDS[:-1]), lost)).alias("now")))
