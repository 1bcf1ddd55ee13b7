"""Exact and near duplicates against brute force."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eventide.llm import near_duplicates as near
from eventide.llm.components import components
from eventide.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from eventide.llm.queries import exact_duplicate_groups, near_duplicate_groups
from eventide.sources.tables import read_table

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_groups(texts: dict, words: int, percent: int) -> dict:
    """Each id's shingle count and smallest reachable id."""
    sets = {}
    for key, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        runs = zip(*(found[i:] for i in range(words)))
        sets[key] = set(runs) if len(found) >= words else {tuple(found)} - {()}
    holders = defaultdict(list)
    for key, held in sets.items():
        for shingle in held:
            holders[shingle].append(key)
    root = {key: key for key in texts}
    changed = True
    links = []
    for key, held in sets.items():
        for other, both in Counter(o for s in held for o in holders[s] if o > key).items():
            if 100 * both >= percent * (len(held) + len(sets[other]) - both):
                links.append((key, other))
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return {key: (len(sets[key]), root[key]) for key in texts}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_near_duplicate_groups_match_brute_force(spark, data_root, scale):
    docs = read_table(spark, f"{data_root}/{scale}", "documents")
    wanted = brute_groups({r.doc_id: r.text for r in docs.collect()}, 3, 85)
    found = near_duplicate_groups(spark, f"{data_root}/{scale}").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == wanted
    assert len(found) == len(wanted)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("hot_share", [1.0, 0.001])
def test_exact_duplicates_match_brute_force(spark, data_root, scale, hot_share):
    docs = read_table(spark, f"{data_root}/{scale}", "documents")
    groups = defaultdict(list)
    for row in docs.collect():
        groups[(row.text or "").translate(LOWER)].append(row.doc_id)
    wanted = {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    found = exact_duplicates(docs, "largest", hot_share=hot_share).collect()
    assert {r.id: (r.keep_id, r.group_size, r.kept) for r in found} == wanted
    assert len(found) == len(wanted)


def test_exact_duplicate_groups_hash_the_normalised_text(spark, data_root):
    found = exact_duplicate_groups(spark, f"{data_root}/sf0.001")
    docs = read_table(spark, f"{data_root}/sf0.001", "documents")
    lowered = F.sha2(F.translate("text", string.ascii_uppercase, string.ascii_lowercase), 256)
    assert found.join(docs, "doc_id").where(F.col("text_sha256") != lowered).count() == 0


@pytest.mark.parametrize("hot_share", [1.0, 0.001])
def test_one_row_of_equal_texts_stays(odd_docs, hot_share):
    left = drop_exact_duplicates(odd_docs, hot_share=hot_share)
    assert left.schema == odd_docs.schema
    rows = left.collect()
    # NULL texts count as empty, so ids 5 and 6 and a row without an id are one group.
    assert sorted((r.doc_id for r in rows), key=lambda i: (i is None, i)) == [1, 3, 4, 5, 7, 8, 9, 10, 11, 12, 13, None]


def test_one_document_of_near_duplicates_stays(odd_docs):
    left = near.drop_near_duplicates(odd_docs)
    assert left.schema == odd_docs.schema
    ids = Counter(r.doc_id for r in left.collect())
    # 2 and 3 follow 1, the repeated row 4 stays once, 9 follows 8, 11 follows 10; texts without words all stay.
    assert ids == Counter([1, 4, 5, 6, 7, 8, 10, 12, 13, None, None])


def test_empty_table_gives_empty_results(odd_docs):
    nothing = odd_docs.limit(0)
    assert exact_duplicates(nothing).count() == 0
    assert drop_exact_duplicates(nothing).count() == 0
    assert near.near_duplicates(nothing).count() == 0
    assert near.drop_near_duplicates(nothing).count() == 0


def test_families_in_several_blocks_lose_no_link(spark, monkeypatch):
    """A chain in which each text resembles only its neighbours, cut into blocks of a few texts."""
    monkeypatch.setattr(near, "BLOCK_SHINGLES", 200)
    words = [f"w{i}" for i in range(200)]
    texts = {i: " ".join(words[3 * i : 3 * i + 60]) for i in range(30)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    wanted = brute_groups(texts, 3, 85)
    assert {root for _, root in wanted.values()} == {0}
    found = near.near_duplicates(docs, 3, 0.85).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == wanted


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(200, 200)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a int, b int")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)}
