"""The Jaccard join and its signature trees against brute force."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from eventide.llm import jaccard_join, signature_trees
from eventide.llm.queries import similar_documents
from eventide.sources.tables import read_table
from tests.llm.conftest import prose
from tests.llm.test_duplicates import brute_groups


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_similar_documents_match_brute_force(spark, data_root, scale):
    docs = read_table(spark, f"{data_root}/{scale}", "documents")
    wanted = brute_groups({r.doc_id: r.text for r in docs.collect()}, 5, 80)
    found = similar_documents(spark, f"{data_root}/{scale}").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == wanted
    assert len(found) == len(wanted)


def test_chains_passages_and_small_blocks(spark, monkeypatch):
    """Texts that resemble only their neighbours, and texts that share a passage but aren't alike."""
    monkeypatch.setattr(jaccard_join, "BLOCK_NODES", 5)
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 200)
    words = [f"w{i}" for i in range(300)]
    texts = {i: " ".join(words[4 * i : 4 * i + 60]) for i in range(40)}
    texts |= {i: f"{prose(i, 60)} {prose(1, 45)}" for i in range(100, 130)} | {200: "one two", 201: "One  two", 202: None, 203: " "}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {r.id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_groups(docs).collect()}
    assert found == brute_groups(texts, 5, 80)


def test_odd_rows(odd_docs):
    rows = jaccard_join.jaccard_groups(odd_docs).collect()
    groups = sorted(((r.id, r.component_id) for r in rows), key=str)
    roots = {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10, 11: 10, 12: 12, 13: 13, None: None}
    assert groups == sorted([(i, roots[i]) for i in [*roots, 4, None]], key=str)
    assert jaccard_join.jaccard_groups(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("limits", [{}, {"TREE_BITS": 4096, "PAIRS": 7, "ELEMENTS": 50}])
def test_trees_find_the_groups_of_random_sets(monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(signature_trees, name, value)
    random = np.random.default_rng(3)
    for similarity in (Fraction(4, 5), Fraction(1, 2)):
        for _ in range(20):
            bases = [random.integers(0, 2**64, random.integers(1, 60), dtype=np.uint64) for _ in range(5)]
            sets = []
            for _ in range(60):
                base = bases[random.integers(5)]
                kept = base[random.random(len(base)) > random.choice([0, 0.05, 0.15])]
                sets.append(np.unique(np.append(kept, random.integers(0, 2**64, random.integers(1, 4), dtype=np.uint64))))
            root = np.arange(len(sets))
            for i, a in enumerate(sets):
                for j, b in enumerate(sets[:i]):
                    if len(np.intersect1d(a, b)) >= similarity * len(np.union1d(a, b)):
                        root[root == root[i]] = root[j]
            found = signature_trees.similar_groups(sets, similarity)
            assert len(set(zip(root.tolist(), found.tolist()))) == len(set(root.tolist())) == len(set(found.tolist()))


def test_a_large_group_of_short_near_copies_is_joined_quickly():
    """Fifty thousand sets of 11 elements that share 10: far too many pairs to look at each."""
    random = np.random.default_rng(4)
    common = random.integers(0, 2**64, 10, dtype=np.uint64)
    sets = [np.sort(np.append(common, own)) for own in random.integers(0, 2**64, 50_000, dtype=np.uint64)]
    assert len(set(signature_trees.similar_groups(sets, Fraction(4, 5)).tolist())) == 1


def test_long_texts_with_bitmaps_of_several_widths(spark):
    """Chains of texts around the sizes at which bitmaps grow, and long texts that share a passage only."""
    words = [f"w{i}" for i in range(9000)]
    texts = {i: " ".join(words[: 900 + 40 * i]) for i in range(12)}
    texts |= {100 + i: " ".join(f"{i}v{k}" for k in range(5000)) + " " + " ".join(words[8000:8900]) for i in range(6)}
    texts |= {200 + i: " ".join(words[4000 : 7900 + 90 * i]) for i in range(4)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {r.id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_groups(docs).collect()}
    assert found == brute_groups(texts, 5, 80)
    assert len({root for _, root in found.values()}) == 8
