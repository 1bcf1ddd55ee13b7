"""The Merkle manifest against one computed row by row."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from eventide.llm.merkle import folded_root, manifest, path_digest, row_digest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def brute_tree(leaves: list[str], arity: int) -> tuple[str, list[list[str]], list[int]]:
    """The root, and each leaf's siblings from its own level up."""
    siblings = [[] for _ in leaves]
    nodes, at = leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            run = place - place % arity
            siblings[leaf] += [nodes[i] for i in range(run, min(run + arity, len(nodes))) if i != place]
        nodes = [digest(*nodes[i : i + arity]) for i in range(0, len(nodes), arity)]
        at = [place // arity for place in at]
    return nodes[0], siblings, at


@pytest.mark.parametrize("arity", [2, 3, 4])
def test_manifest_matches_brute_force(spark, arity):
    sizes = {None: 1, "": 2, "a": 3, "b": 4, "B": 28, "é": 10}
    rows = [(i * 7 % 101, name, f"text {i}") for name, size in sizes.items() for i in range(size)]
    rows.append((0, "a", "text 0"))  # a repeated row
    rows.append((None, "b", None))
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    leaves = docs.select("doc_id", F.col("source").alias("tree"), row_digest(F.col("doc_id"), F.col("text")).alias("path"))
    found = manifest(leaves, leaf="path", order="doc_id", group="tree", arity=arity)
    found = found.select("row.*", "subroot", "root", path_digest(F.col("path")), folded_root(F.col("row.path"), F.col("path")),
                         folded_root(F.sha2(F.lit("changed"), 256), F.col("path")))

    def leaf(i, text):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)))

    groups = defaultdict(list)
    for i, name, text in rows:
        groups[name].append((-1 if i is None else i, leaf(i, text)))
    order = sorted(groups, key=lambda name: b"" if name is None else b"=" + name.encode())
    trees = [brute_tree([d for _, d in sorted(groups[name])], arity) for name in order]
    root, above, _ = brute_tree([tree[0] for tree in trees], arity)
    wanted = []
    for name, (subroot, siblings, _), over in zip(order, trees, above, strict=True):
        for (i, own), beside in zip(sorted(groups[name]), siblings, strict=True):
            wanted.append((i, name or "-", own, subroot, root, digest(*beside, *over), root))
    rows = found.collect()
    assert sorted((-1 if r[0] is None else r[0], r[1] or "-", *r[2:7]) for r in rows) == sorted(wanted)
    assert all(r[7] != root for r in rows)


def test_a_single_row_and_an_empty_table(spark):
    one = spark.createDataFrame([(1, "s", digest("x"))], "id int, grp string, leaf string")
    (row,) = manifest(one, "leaf", "id", "grp").collect()
    assert (row.subroot, row.root, row.path) == (digest("x"), digest("x"), [])
    assert manifest(one.limit(0), "leaf", "id", "grp").count() == 0
