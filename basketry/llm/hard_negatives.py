"""Hard negatives for contrastive training: rows of other labels that score just below a positive.

Scores are inner products, and the best ones are found without scoring everything.  Anchors that
point the same way form a cluster.  For each cluster the candidates are sorted once by the most that
any of its members could score with them, which follows from lengths and angles.  Every member walks
that shared list from the top and stops for certain where nothing further down can reach what it
already holds, or the least score that it may take.

Anchors and candidates meet in blocks of bounded size.  A block gives back only the best of its
candidates for each search, so the rows that remain to be ranked are few.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.safe_write import StagedTable
from basketry.session import fresh_dir

#: Positives per anchor, and negatives per positive.
POSITIVES = 5
NEGATIVES = 10
#: A negative scores between these percentages of its positive.
LEAST_PERCENT, MOST_PERCENT = 30, 90
#: Components are scored as whole numbers of this fraction, so scores do not depend on rounding.
STEPS = 256
#: Rows per block of candidates and of anchors, and anchors per cluster, on average.
BLOCK_VECTORS = 20_000
BLOCK_ANCHORS = 5_000
CLUSTER_ANCHORS = 64
#: Small tables are still spread over all cores, with at least so many candidates in a block.
LEAST_VECTORS = 1_000
#: Rounds of clustering, and candidates scored at a time (the first step; later ones are longer).
ROUNDS = 4
FIRST_STEP, LONGEST_STEP = 256, 4096


def _clusters(units: np.ndarray) -> np.ndarray:
    """Spherical k-means; every anchor's cluster."""
    k = ceil(len(units) / CLUSTER_ANCHORS)
    centres = units[np.linspace(0, len(units) - 1, k).astype(int)]
    for _ in range(ROUNDS):
        own = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, units)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.maximum(lengths, 1e-12), centres)
    return (units @ centres.T).argmax(axis=1)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(np.float64), axis=1)


class Searches:
    """Searches for the ``k`` best scores from ``low`` to ``high``, ties to smaller ids."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.low, self.high, self.k = low, high, k
        self.need = np.where(low <= high, low, np.inf)
        self.held = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))  # search, score, id

    def take(self, search: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        search, score, ids = (np.concatenate(x) for x in zip(self.held, (search, score, ids)))
        order = np.lexsort((ids, -score, search))
        search, score, ids = search[order], score[order], ids[order]
        first = np.flatnonzero(np.diff(search, prepend=-1))
        place = np.arange(len(search)) - np.repeat(first, np.diff(first, append=len(search)))
        full = place == self.k - 1
        self.need[search[full]] = score[full]
        self.held = tuple(x[place < self.k] for x in (search, score, ids))


def _walk(anchors, anchor_labels, anchor_ids, of, searches, listed, labels, ids, bounds, same: bool) -> None:
    """Walk a cluster's candidates, sorted by falling ``bounds``, for all searches of its anchors."""
    lengths, at, step = _lengths(anchors), 0, FIRST_STEP
    while at < len(listed):
        # a little more than the bound, for the rounding of angles
        reach = lengths[of] * bounds[at]
        active = np.flatnonzero(reach + 1e-9 * np.abs(reach) + 1e-6 * lengths[of] >= searches.need)
        if not len(active):
            return
        part = slice(at, at + step)
        scores = (anchors @ listed[part].T)[of[active]]
        fits = (anchor_labels[of[active], None] == labels[part]) == same
        fits &= anchor_ids[of[active], None] != ids[part]
        fits &= (scores >= searches.need[active, None]) & (scores <= searches.high[active, None])
        row, column = np.nonzero(fits)
        searches.take(active[row], scores[row, column], ids[part][column])
        at, step = at + step, min(2 * step, LONGEST_STEP)


def _whole(embeddings: pd.Series) -> np.ndarray:
    return np.floor(STEPS * np.stack(embeddings).astype(np.float64))


def _searcher(k: int, same: bool):
    def search(anchors: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        names = ["anchor_id", "positive_id", "positive_score", "found_id", "score"]
        if anchors.empty or candidates.empty:
            return pd.DataFrame({n: np.zeros(0, np.int64) for n in names})
        anchors = anchors.sort_values(["vec_id", "positive_id"], ignore_index=True)
        starts = np.flatnonzero(~anchors["vec_id"].duplicated().to_numpy())
        of = np.cumsum(~anchors["vec_id"].duplicated().to_numpy()) - 1
        own, listed = _whole(anchors["embedding"].iloc[starts]), _whole(candidates["embedding"])
        units = own / np.maximum(_lengths(own), 1e-12)[:, None]
        lengths = _lengths(listed)
        directions = listed / np.maximum(lengths, 1e-12)[:, None]
        if np.abs(own).max() * np.abs(listed).max() * own.shape[1] >= 2**53:
            own, listed = own.astype(np.int64), listed.astype(np.int64)  # slower, but exact
        own_ids, own_labels = (anchors[c].to_numpy()[starts] for c in ("vec_id", "label"))
        ids, labels = candidates["vec_id"].to_numpy(), candidates["label"].to_numpy()
        low, high = anchors["low"].to_numpy(np.float64), anchors["high"].to_numpy(np.float64)

        found, cluster = [], _clusters(units)
        for c in np.unique(cluster):
            members = np.flatnonzero(cluster == c)
            asked = np.flatnonzero(cluster[of] == c)
            centre = units[members].sum(axis=0)
            centre /= max(np.linalg.norm(centre), 1e-12)
            widest = np.arccos(np.clip(units[members] @ centre, -1, 1)).max()
            angles = np.arccos(np.clip(directions @ centre, -1, 1))
            bounds = lengths * np.cos(np.maximum(angles - widest, 0))
            order = np.argsort(-bounds, kind="stable")
            searches = Searches(low[asked], high[asked], k)
            _walk(
                own[members], own_labels[members], own_ids[members], np.searchsorted(members, of[asked]),
                searches, listed[order], labels[order], ids[order], bounds[order], same,
            )
            row, score, other = searches.held
            asked = anchors.iloc[asked[row]]
            found.append(pd.DataFrame(dict(zip(names, (asked["vec_id"].array, asked["positive_id"].array, asked["positive_score"].array, other, score.astype(np.int64))))))
        return pd.concat(found)

    return search


def _best(anchors: DataFrame, rows: DataFrame, n: int, n_anchors: int, k: int, same: bool) -> DataFrame:
    """The ``k`` best rows for every search ``anchors(..., positive_id, positive_score, low, high)``."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, ceil(n / BLOCK_VECTORS), min(cores, n // LEAST_VECTORS))
    groups = max(1, ceil(n_anchors / BLOCK_ANCHORS))
    dealt = F.xxhash64("vec_id")
    anchors = anchors.withColumns(
        {"group": F.pmod(dealt, F.lit(groups)), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))}
    )
    rows = rows.withColumns(
        {"block": F.pmod(dealt, F.lit(blocks)).cast("int"), "group": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))}
    )
    # both sides come from one table, and a cogroup needs columns of its own on each
    anchors = anchors.select(*[F.col(c).alias(c) for c in anchors.columns])
    keys = ("size", "group", "block")
    found = (
        anchors.groupBy(*keys)
        .cogroup(rows.groupBy(*keys))
        .applyInPandas(_searcher(k, same), "anchor_id long, positive_id long, positive_score long, found_id long, score long")
    )
    ranked = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def mined(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """``vectors(vec_id, embedding, label)`` -> the negatives for every anchor and positive.

    An anchor's positives are the 5 best-scoring other rows of its label.  For each of them, rows of
    other labels scoring 30 to 90 % of the positive follow, best first, 10 at most, with their
    ``rank``.  Ties go to the smaller ``vec_id``.  Rows with a null label or vector or with a null or
    non-finite component take no part; vectors are compared with those of their own length.  Of rows
    that share a ``vec_id`` one counts.  Other columns are ignored.  Scores must fit in 64 bits.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0)
    kept = vectors.select("vec_id", "label", "embedding", is_anchor.alias("is_anchor")).where(usable)
    rows = kept.groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "is_anchor")).alias("row"))
    rows = rows.select("vec_id", "row.*", F.size("row.embedding").alias("size"))
    rows = StagedTable(rows, fresh_dir(spark, "negatives", "rows")).df
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    sizes = rows.count(), anchors.count()

    anyone = {
        "positive_id": F.lit(-1).cast("long"),
        "positive_score": F.lit(0).cast("long"),
        "low": F.lit(float("-inf")),
        "high": F.lit(float("inf")),
    }
    positives = _best(anchors.withColumns(anyone), rows, *sizes, POSITIVES, same=True)
    positives = positives.select(
        F.col("anchor_id").alias("vec_id"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    # whole scores s with LEAST * positive <= 100 * s <= MOST * positive
    limits = {
        "low": F.expr(f"-((-{LEAST_PERCENT} * positive_score - pmod(-{LEAST_PERCENT} * positive_score, 100)) DIV 100)").cast("double"),
        "high": F.expr(f"({MOST_PERCENT} * positive_score - pmod({MOST_PERCENT} * positive_score, 100)) DIV 100").cast("double"),
    }
    positives = StagedTable(positives.withColumns(limits), fresh_dir(spark, "negatives", "positives")).df
    negatives = _best(anchors.join(positives, "vec_id"), rows, *sizes, NEGATIVES, same=False)
    return negatives.select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"),
        F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
