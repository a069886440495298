"""Near-duplicate groups against all pairs, and components against a plain search."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from conftest import data_folder
from odd_texts import odd_documents, prose

from reviewlens.llm import near_dedup
from reviewlens.llm.common import read_documents
from reviewlens.llm.components import connected_components
from reviewlens.llm.word_hashes import CHUNK, split_words


def plain_components(edges, nodes):
    least = {n: n for n in nodes}

    def root(n):
        while least[n] != n:
            n = least[n]
        return n

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        least[b] = a
    return {n: root(n) for n in nodes}


def plain_groups(rows):
    sets = {}
    for doc_id, text in rows:
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    holders, edges = defaultdict(list), []
    for doc_id, own in sets.items():
        shared = Counter(other for s in own for other in holders[s])
        edges += [(doc_id, o) for o, n in shared.items() if 100 * n >= 80 * (len(own) + len(sets[o]) - n)]
        for s in own:
            holders[s].append(doc_id)
    found = plain_components(edges, sets)
    return sorted((d, len(s), found[d], found[d] == d) for d, s in sets.items())


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_groups_match_all_pairs(spark, which):
    docs = read_documents(spark, data_folder(which))
    expected = plain_groups([tuple(r) for r in docs.select("doc_id", "text").collect()])
    assert sum(not kept for *_, kept in expected) > 20
    assert sorted(tuple(r) for r in near_dedup.find_near_duplicates(docs).collect()) == expected


def test_chains_and_unlinked_members_of_a_bucket(spark):
    """A chain of texts, each similar only to the next, and many texts that share less than the limit."""
    rng, base = random.Random(3), prose(8, 200).split()
    rows, words = [], list(base)
    for i in range(40):
        rows.append((100 - i, " ".join(words)))
        at = rng.randrange(190)
        words[at:at + 6] = prose(1000 + i, 6).split()
    for i in range(60):
        words = list(base)
        words[5 * (i % 30):5 * (i % 30) + 45] = prose(2000 + i, 45).split()
        rows.append((200 + i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in near_dedup.find_near_duplicates(docs).collect()) == plain_groups(rows)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = near_dedup.find_near_duplicates(docs).collect()
    known = {d: rest for d, *rest in plain_groups([(r.doc_id, r.text) for r in docs.collect() if r.doc_id is not None])}
    assert len(rows) == docs.count()
    assert all(r.component_id is None and r.kept if r.doc_id is None else list(r)[1:] == known[r.doc_id] for r in rows)
    assert near_dedup.find_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_paths_stars_and_loops(spark):
    rng = random.Random(4)
    path = list(range(1000, 1060))
    rng.shuffle(path)
    edges = list(zip(path, path[1:])) + [(5, i) for i in range(6, 90)] + [(7, 7), (3, 2), (2, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    expected = plain_components(edges, {n for e in edges for n in e})
    assert got == expected


def test_sets_have_the_same_bands_together_and_alone():
    texts = [None, "", "one", "a b c d e", "a b c d a b c d a", " ".join(map(str, range(5000))), "A B C D E"]
    sets = list(near_dedup.shingle_sets(pa.array(texts), 4))
    assert [len(s) for s in sets] == [0, 0, 1, 2, 4, 4997, 2]
    assert all((np.diff(s.astype(object)) > 0).all() for s in sets)
    together = near_dedup.band_keys(sets)
    assert together.tolist() == [near_dedup.band_keys([s])[0].tolist() for s in sets]
    assert len(set(map(tuple, together[1:].tolist()))) == 5
    assert near_dedup.band_keys([]).tolist() == []


def test_words_hash_alike_wherever_they_stand():
    long = "x" * (CHUNK + 5)
    words = (["same", "other"] * CHUNK + [long, "same", long])
    hashes = split_words(pa.array([" ".join(words), "same"])).hashes.tolist()
    assert len(set(zip([*words, "same"], hashes))) == len(set(hashes)) == 3
