"""Exact duplicates against a plain grouping of the texts."""

import hashlib
from collections import defaultdict

import pytest
from conftest import data_folder
from odd_texts import SPACES, odd_documents, prose

from reviewlens.llm import exact_dedup
from reviewlens.llm.common import read_documents


def plain_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        text = text or ""
        groups["".join(c for c in text if c not in SPACES)].append((-len(text), doc_id is None, doc_id))
    out = []
    for text, members in groups.items():
        best = min(members)
        digest = hashlib.sha256(text.encode()).hexdigest()
        for k, member in enumerate(sorted(members)):
            out.append((member[2], best[2], len(members), k == 0, digest))
    return sorted(out, key=repr)


@pytest.mark.parametrize("which, block_chars", [("odd", 8192), ("odd", 100), ("made up", 8192), ("made up", 1000)])
def test_duplicates_match_plain_grouping(spark, which, block_chars):
    docs = odd_documents(spark) if which == "made up" else read_documents(spark, data_folder(which))
    rows = exact_dedup.find_exact_duplicates(docs, block_chars).collect()
    assert sorted((tuple(r) for r in rows), key=repr) == plain_duplicates([(r.doc_id, r.text) for r in docs.collect()])


def test_texts_that_differ_in_one_block_only(spark):
    parts = [prose(i, 12).replace(" ", "")[:16].ljust(16, "x") for i in range(4)]
    texts = ["".join(parts[i] for i in order) for order in ([0, 1, 2], [0, 1, 2, 3], [0, 1], [1, 0], [0, 1, 2], [2, 1, 0], [0], [0, 1, 2, 3, 0])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = exact_dedup.find_exact_duplicates(docs, 16).collect()
    assert sorted((tuple(r) for r in rows), key=repr) == plain_duplicates(list(enumerate(texts)))


def test_a_key_shared_by_two_blocks_is_replaced(spark, monkeypatch):
    """The first hash is made worthless here, as if it collided."""
    good = exact_dedup.block_key
    monkeypatch.setattr(exact_dedup, "block_key", lambda b, seed: good(b if seed else b.substr(1, 1), seed))
    docs = spark.createDataFrame([(1, "abc"), (2, "abd"), (3, "a b c")], "doc_id long, text string")
    assert {(r.doc_id, r.keep_id) for r in exact_dedup.find_exact_duplicates(docs).collect()} == {(1, 3), (2, 2), (3, 3)}


def test_no_rows(spark):
    assert exact_dedup.find_exact_duplicates(odd_documents(spark).limit(0)).count() == 0
