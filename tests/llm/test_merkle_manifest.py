import hashlib

import pytest
from pyspark.sql import functions as F

from basketry.llm import merkle_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, run int"


def h(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*fields) -> str:
    return h("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def climb(nodes: list[str], at: int, own: str) -> tuple[str, list[str]]:
    """Root over ``nodes`` with ``own`` in place ``at``, and the hashes beside its path."""
    nodes, beside = [*nodes[:at], own, *nodes[at + 1 :]], []
    while len(nodes) > 1:
        run = at // 16 * 16
        beside += [x for i, x in enumerate(nodes[run : run + 16], run) if i != at]
        nodes, at = [h("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)], at // 16
    return nodes[0], beside


def expected(rows, received):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: [leaf(*r[:5]) for r in sorted(rows, key=lambda r: r[0]) if r[1] == s] for s in sources}
    subroots = [climb(leaves[s], 0, leaves[s][0])[0] for s in sources]
    root = climb(subroots, 0, subroots[0])[0]
    out = []
    for r in rows:
        own, branch = leaf(*r[:5]), leaves[r[1]]
        tampered, beside = climb(branch, branch.index(own), leaf(*r[:4], received(r)))
        folded, above = climb(subroots, sources.index(r[1]), tampered)
        out.append((r[0], own, subroots[sources.index(r[1])], root, h("".join(beside + above)), folded, folded == root))
    return sorted(out)


@pytest.mark.parametrize("sizes", [{"only": 1}, {"only": 17}, {None: 1, "": 300, "é": 16, "z": 2} | {f"s{i}": 1 for i in range(20)}])
def test_equals_a_tree_built_in_plain_python(spark, sizes):
    rows, n = [], 0
    for source, size in sizes.items():
        for i in range(size):
            n += 7
            text = [None, "", "Straße Ärger ÀB", "abc", "Long " * 9000 if n % 1000 == 0 else "Some Text"][n % 5]
            rows.append((n, source, None if i % 3 else "de", None if i % 4 == 1 else i, text, 5))
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = F.when(F.col("doc_id") % 2 == 0, F.translate("text", "ABLST", "ablst")).otherwise(F.col("text"))
    lowered = str.maketrans("ABLST", "ablst")
    want = expected(rows, lambda r: r[4] if r[0] % 2 or r[4] is None else r[4].translate(lowered))
    assert sorted(map(tuple, merkle_manifest.proven(docs, changed).collect())) == want


def test_untouched_repeated_and_missing_documents(spark):
    rows = [(1, "a", "de", 1, "x", 0), (1, "a", "de", 1, "x", 0), (2, None, None, None, None, 0)]
    out = merkle_manifest.proven(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == 3 and all(r.verified for r in out)
    assert merkle_manifest.proven(spark.createDataFrame([], SCHEMA)).count() == 0
