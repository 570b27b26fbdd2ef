"""A manifest that proves each document's content: one Merkle tree over the whole table.

Every document is hashed to a leaf.  A source's leaves, in order of ``doc_id``, are hashed in runs
of 16 to nodes, these again, and so on up to the source's own root; the roots of all sources are
hashed in the same way to the root of the table.  Whoever holds that one root can check a document
with the few hashes beside its path.

The built levels are stored as rows that name the row above them, and a recursive query climbs them
from every leaf at once.  Each step appends the hashes beside the path and folds in the hash of the
text that was received, so a changed document ends in another root.  No step reads a text, and none
needs more than the 16 hashes of a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.safe_write import StagedTable
from basketry.session import fresh_dir

#: Consecutive nodes that are hashed together.
FANOUT = 16

#: The tree over the sources' roots is a branch of its own, below the names of all others.
_TOP = ""


def _stored(df: DataFrame, name: str) -> DataFrame:
    return StagedTable(df, fresh_dir(df.sparkSession, "manifest", name)).df


def _hash(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _text(digests: Column) -> Column:
    """Digests as hexadecimal text, one after another."""
    return F.array_join(F.transform(digests, lambda x: F.lower(F.hex(x))), "")


def leaf_hash(fields: list[Column]) -> Column:
    """Hash of a row: each field as ``-`` if null, else its length in bytes, ``:`` and its text."""
    texts = [f.cast("string") for f in fields]
    return _hash(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def _numbered(nodes: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add each row's ``position`` within its ``branch`` and the branch's ``size``.

    Rows are dealt out by ranges and counted where they are, so a large branch spreads over tasks.
    """
    order = ["branch", *order]
    placed = nodes.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = _stored(placed.withColumn("at", F.monotonically_increasing_id()), name)
    part = F.shiftright("at", 33).alias("part")
    stretches = placed.groupBy("branch", part).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    branch = Window.partitionBy("branch")
    earlier = F.coalesce(F.sum("n").over(branch.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    stretches = stretches.select(
        "branch", "part", (F.col("first") - earlier).alias("shift"), F.sum("n").over(branch).alias("size")
    )
    return (
        placed.withColumn("part", part)
        .join(stretches, ["branch", "part"])
        .withColumn("position", F.col("at") - F.col("shift"))
        .drop("part", "shift")
    )


def _runs(nodes: DataFrame, name: str) -> DataFrame:
    """Hash ``nodes(branch, position, size, digest)`` in runs, level by level, up to one per branch.

    Gives a row per run: the digests in it, the digest of them all, and whether it is its branch's
    last.  A branch of a single node is its own root.
    """
    built, level = [], 0
    while True:
        members = F.array_sort(F.collect_list(F.struct("position", "digest")))["digest"]
        runs = nodes.groupBy("branch", F.expr(f"position DIV {FANOUT}").alias("run")).agg(
            F.max("size").alias("size"), members.alias("members")
        )
        digest = F.when(F.col("size") == 1, F.col("members")[0]).otherwise(_hash(_text(F.col("members"))))
        last = (F.col("size") <= FANOUT).alias("last")
        built.append(_stored(runs.select("branch", F.lit(level).alias("level"), "run", "size", "members", digest.alias("digest"), last), name))
        nodes = built[-1].where("NOT last").select(
            "branch", F.col("run").alias("position"), F.ceil(F.col("size") / FANOUT).alias("size"), "digest"
        )
        if nodes.isEmpty():
            break
        level += 1
    out = built[0]
    for runs in built[1:]:
        out = out.unionByName(runs)
    return out


def _linked(runs: DataFrame) -> DataFrame:
    """Name the run above each run, and the place there."""
    above = F.when(~F.col("last"), F.struct("branch", F.col("level") + 1, F.expr(f"run DIV {FANOUT}"), F.expr(f"run % {FANOUT}")))
    return runs.withColumn("up", above.cast("struct<branch: string, level: int, run: bigint, slot: bigint>"))


def build(leaves: DataFrame) -> DataFrame:
    """``leaves(branch, position, size, digest)`` -> one row per run of nodes, each naming its parent."""
    runs = _linked(_runs(leaves, "runs"))
    roots = runs.where("last").select(F.lit(_TOP).alias("branch"), F.col("branch").alias("source"), "digest")
    roots = _stored(_numbered(roots, ["source"], "roots"), "numbered_roots")
    top = _linked(_runs(roots, "top"))
    entry = F.struct(
        F.lit(_TOP).alias("branch"),
        F.lit(0).alias("level"),
        F.expr(f"position DIV {FANOUT}").alias("run"),
        F.expr(f"position % {FANOUT}").alias("slot"),
    )
    entries = roots.select(F.col("source").alias("branch"), entry.alias("up"))
    ends = runs.where("last").drop("up").join(entries, "branch")
    every = runs.where("NOT last").unionByName(ends).unionByName(top)
    return _stored(every.select("branch", "level", "run", "members", "digest", "up"), "nodes")


#: From every leaf up to the root: a row per step with the hashes passed.  ``folded`` starts as the
#: hash of the received text and takes the place of the stored one in every run.
CLIMB_SQL = f"""
WITH RECURSIVE climb AS (
  SELECT leaf_id, doc_id, 0 AS step, branch, 0 AS level, position DIV {FANOUT} AS run, position % {FANOUT} AS slot,
         received AS folded, digest, CAST(array() AS array<binary>) AS siblings
  FROM {{leaves}}
  UNION ALL
  SELECT c.leaf_id, c.doc_id, c.step + 1, n.up.branch, n.up.level, n.up.run, n.up.slot,
         CASE WHEN size(n.members) = 1 AND n.digest = n.members[0] THEN c.folded
              ELSE unhex(sha2(array_join(transform(n.members, (x, i) -> lower(hex(IF(i = c.slot, c.folded, x)))), ''), 256)) END,
         n.digest, filter(n.members, (x, i) -> i != c.slot)
  FROM climb c JOIN {{nodes}} n ON c.branch = n.branch AND c.level = n.level AND c.run = n.run
)
SELECT * FROM climb LIMIT ALL
"""


def proven(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """Check the ``received`` texts (by default the stored ones) of documents against their manifest.

    ``docs(doc_id, source, lang, n_chars, text)`` -> ``doc_id``, the hashes ``leaf``, ``subroot`` (of
    the source) and ``root``, ``proof_sha256`` over the hashes beside the path, ``folded_root`` that
    follows from the received text, and ``verified`` when that is the root.

    Null fields count as different from empty ones, and rows without a source are a source of their
    own.  Repeated rows are leaves of their own.  An empty table gives no rows; a lone document is
    its own root.  Other columns are ignored.
    """
    received = F.col("text") if received is None else received
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    hashed = docs.select(
        "doc_id",
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("-")).alias("branch"),
        leaf_hash([*fields, F.col("text")]).alias("digest"),
        leaf_hash([*fields, received]).alias("received"),
    )
    leaves = _stored(_numbered(_stored(hashed, "hashed"), ["doc_id", "digest"], "placed"), "leaves")
    steps = docs.sparkSession.sql(CLIMB_SQL, leaves=leaves.withColumnRenamed("at", "leaf_id"), nodes=build(leaves))

    step = F.struct("step", "siblings", "digest", "folded", ((F.col("branch") == _TOP) & (F.col("level") == 0)).alias("entered"))
    paths = steps.groupBy("leaf_id", "doc_id").agg(F.array_sort(F.collect_list(step)).alias("path"))
    path, last = F.col("path"), F.element_at("path", -1)
    subroot = F.filter(path, lambda x: F.coalesce(x["entered"], F.lit(False)))[0]["digest"]
    return paths.select(
        "doc_id",
        *[F.lower(F.hex(c)).alias(n) for n, c in (("leaf", path[0]["digest"]), ("subroot", subroot), ("root", last["digest"]))],
        F.sha2(_text(F.flatten(path["siblings"])), 256).alias("proof_sha256"),
        F.lower(F.hex(last["folded"])).alias("folded_root"),
        (last["folded"] == last["digest"]).alias("verified"),
    )

