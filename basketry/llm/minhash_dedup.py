"""Near-duplicate documents: min-max hashing of word shingles, then exact set comparison.

Documents are linked when their sets of five-word shingles have a Jaccard similarity of at
least 0.75.  Candidates come from min-max signatures: every permutation yields its least and its
greatest shingle, two independent samples for one hash evaluation.  Four values form a band;
documents sharing a band are candidates, and every link is confirmed on the full shingle sets.

Large groups never meet in one task and never become all pairs:

* documents with equal shingle sets form one class, represented by its least id;
* a band's members are first compared with two of their number only.  Members that this joins
  need no comparison among themselves; the rest (usually few) meet all others of their bands;
* before that last step, shingles that no other remaining document has give an upper bound on
  what two documents can share, which rules out most heavily edited copies without a comparison.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.word_hashes import mixed, window_hashes, word_hashes
from basketry.operators.components import connected_components
from basketry.operators.safe_write import StagedTable
from basketry.session import fresh_dir
from basketry.sources.tables import read_table

#: Words per shingle.
SHINGLE_WORDS = 5
#: Documents are linked from this similarity on, in percent.
MIN_SIMILARITY = 75
#: Permutations; each gives two signature values.
PERMUTATIONS = 64
#: Signature values per band.  32 bands of 4 miss a pair at the threshold once in 130,000 to 190,000.
BAND_VALUES = 4
#: A small set's least and greatest shingle depend on each other, so 32 bands would miss more of its
#: pairs (once in 10,000 for sets of 3 and 4).  Sets up to this size get further permutations and bands,
#: which miss them once in 100 million.
SMALL_SET = 32
SMALL_SET_PERMUTATIONS = 128
#: Each pass drops documents that can't be linked, which leaves others with fewer partners to share
#: shingles with.  More passes save comparisons; the links are the same with any number.
PRUNING_PASSES = 3

_MULTIPLIERS = mixed(np.arange(1, SMALL_SET_PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted distinct shingle hashes; a text with fewer than five words is one shingle."""
    return np.unique(window_hashes(words, max(1, min(SHINGLE_WORDS, len(words)))))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """Band hashes of a non-empty shingle set; a small set has those of a large one and more."""
    multipliers = _MULTIPLIERS[: PERMUTATIONS if len(shingles) > SMALL_SET else SMALL_SET_PERMUTATIONS]
    low = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(len(multipliers), np.uint64)
    for i in range(0, len(shingles), 1024):
        permuted = shingles[i : i + 1024, None] * multipliers
        np.minimum(low, permuted.min(axis=0), out=low)
        np.maximum(high, permuted.max(axis=0), out=high)
    values = mixed(np.stack([low, high], axis=1).reshape(-1, BAND_VALUES))
    total = np.arange(1, len(values) + 1, dtype=np.uint64)  # equal values in other bands differ
    for column in values.T:
        total = mixed(total + column)
    return total


def _signatures(batches):
    for batch in batches:
        ids, sets, sizes, bands = batch.column(0), [], [], []
        for first, hashes, firsts in word_hashes(batch.column(1)):
            for i in range(len(firsts) - 1):
                shingles = shingle_set(hashes[firsts[i] : firsts[i + 1]])
                sizes.append(len(shingles))
                if len(shingles):
                    sets.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    bands.append(band_keys(shingles).view(np.int64))
                else:  # a class of its own
                    sets.append(b"%d" % ids[first + i].as_py())
                    bands.append(np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(sets, pa.binary()), pa.array(sizes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "shingle_set", "n_shingles", "bands"],
        )


def _shingle_sets(batches):
    for batch in batches:
        sets = [
            shingle_set(hashes[firsts[i] : firsts[i + 1]]).view(np.int64)
            for _, hashes, firsts in word_hashes(batch.column(1))
            for i in range(len(firsts) - 1)
        ]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])


def _similar(a: str, b: str) -> Column:
    """Whether two full shingle sets are similar enough for a link."""
    common = F.size(F.array_intersect(a, b))
    return 100 * common >= MIN_SIMILARITY * (F.size(a) + F.size(b) - common)


def _possible(common: Column) -> Column:
    """Whether documents of sizes ``n`` and ``other_n`` sharing at most ``common`` can be linked."""
    return 100 * common >= MIN_SIMILARITY * (F.col("n") + F.col("other_n") - common)


def _renamed(df: DataFrame, *kept: str) -> DataFrame:
    return df.select(*kept, *(F.col(c).alias(f"other_{c}") for c in df.columns if c not in kept))


def _links_to_one(members: DataFrame, sets: DataFrame, pick) -> DataFrame:
    """Links between each band's least (or greatest) member and the members not yet joined to it."""
    one = members.groupBy("band").agg(pick(F.struct("node", "n", "component")).alias("m")).select("band", "m.*")
    pairs = (
        members.join(_renamed(one, "band"), "band")
        .where((F.col("component") != F.col("other_component")) & _possible(F.least("n", "other_n")))
        .select("node", "other_node")
        .distinct()
    )
    return (
        pairs.join(sets, "node")
        .join(_renamed(sets), "other_node")
        .where(_similar("shingles", "other_shingles"))
        .select(F.col("node").alias("src"), F.col("other_node").alias("dst"))
    )


def _links_to_rest(members: DataFrame, sets: DataFrame, bands: DataFrame) -> DataFrame:
    """All links between different components that share a band.

    Everything outside a band's largest component meets all of the band.  The sets are compared
    in the join's own condition, in the first band that a pair shares, so pairs that are no
    links are never written anywhere.
    """
    counts = members.groupBy("band", "component").agg(F.count("*").alias("size"))
    main = (
        counts.groupBy("band")
        .agg(F.max(F.struct("size", "component")).alias("main"), F.count("*").alias("components"))
        .where("components > 1")
        .select("band", F.col("main.component").alias("main"))
    )
    divided = members.join(main, "band").withColumn("most", F.col("n")).checkpoint()
    for _ in range(PRUNING_PASSES):
        left = sets.join(divided.select("node").distinct(), "node", "left_semi")
        shingles = left.select("node", F.explode("shingles").alias("shingle"))
        alone = shingles.groupBy("shingle").agg(F.count("*").alias("size"), F.min("node").alias("node")).where("size = 1")
        unshared = alone.groupBy("node").agg(F.count("*").alias("unshared"))
        divided = (
            divided.join(unshared, "node", "left")
            .withColumn("most", F.col("n") - F.coalesce("unshared", F.lit(0)))
            .drop("unshared")
            .where(100 * F.col("most") >= MIN_SIMILARITY * F.col("n"))
            .checkpoint()
        )
        still = divided.groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a != b")
        divided = divided.join(still, "band", "left_semi").checkpoint()
    full = divided.join(sets, "node").join(bands, "node")
    compared = (
        (F.col("band") == F.col("other_band"))
        & (F.col("component") != F.col("other_component"))
        & _possible(F.least("most", "other_most"))
        & (F.array_min(F.array_intersect("bands", "other_bands")) == F.col("band"))
        & _similar("shingles", "other_shingles")
    )
    outside = full.where(F.col("component") != F.col("main"))
    return outside.join(_renamed(full), compared).select(F.col("node").alias("src"), F.col("other_node").alias("dst"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` -> ``(doc_id, n_shingles, component_id, kept)``.

    ``component_id`` is the least ``doc_id`` reachable over links and ``kept`` marks it.  Texts
    that are null or without words have no shingles and stand alone.  Other columns are ignored;
    an empty input gives an empty result.
    """
    spark = docs.sparkSession

    def staged(df: DataFrame) -> DataFrame:
        return StagedTable(df, fresh_dir(spark, "near-duplicates")).df

    docs = docs.select("doc_id", "text")
    signed = staged(docs.mapInArrow(_signatures, "doc_id long, shingle_set binary, n_shingles long, bands array<long>"))
    classes = staged(signed.groupBy("shingle_set").agg(F.min("doc_id").alias("node")))

    members = signed.join(classes.select(F.col("node").alias("doc_id")), "doc_id").select(
        F.explode("bands").alias("band"), F.col("doc_id").alias("node"), F.col("n_shingles").alias("n")
    )
    shared = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1").select("band")
    members = staged(members.join(shared, "band"))
    nodes = staged(members.select("node").distinct())
    sets = staged(
        docs.join(nodes.withColumnRenamed("node", "doc_id"), "doc_id", "left_semi").mapInArrow(
            _shingle_sets, "node long, shingles array<long>"
        )
    )

    components, links = nodes.withColumn("component", F.col("node")), None
    for step in (
        lambda m: _links_to_one(m, sets, F.min),
        lambda m: _links_to_one(m, sets, F.max),
        lambda m: _links_to_rest(m, sets, signed.select(F.col("doc_id").alias("node"), "bands")),
    ):
        found = staged(step(members.join(components, "node")))
        links = found if links is None else links.unionByName(found)
        components = connected_components(nodes, links)

    of_class = staged(
        classes.join(components, "node", "left").select(
            "shingle_set", F.coalesce("component", "node").alias("component_id")
        )
    )
    return signed.join(of_class, "shingle_set").select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near-duplicates of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
