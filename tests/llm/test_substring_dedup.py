"""Removal of repeated passages against a plain pass over all windows in order."""

import hashlib
import re

import numpy as np
import pytest
from conftest import data_folder
from odd_texts import odd_documents, prose

from reviewlens.llm import recompression, substring_dedup
from reviewlens.llm.common import read_documents

WORD = re.compile("[^\x20\x09-\x0D]+")


def plain_removal(rows, window=20):
    seen, out = {}, []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            own = tuple(words[i:i + window])
            if own in seen:
                gone.update(range(i, i + window))
            seen.setdefault(own, (doc_id, i))
        kept = [w for i, w in enumerate(words) if i not in gone]
        out.append((doc_id, len(words), len(gone), hashlib.sha256(" ".join(kept).encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_removed_words_match_plain_pass(spark, which):
    docs = read_documents(spark, data_folder(which))
    expected = plain_removal([(r.doc_id, r.text) for r in docs.collect()])
    assert sum(0 < removed < n for _, n, removed, _ in expected) > 20
    assert sorted(tuple(r) for r in substring_dedup.repeat_digests(docs).collect()) == expected


def test_passages_at_edges_runs_and_periods(spark):
    passage, run = prose(1, 30), "again " * 45
    texts = [passage, f"{passage} {prose(2, 9)}", f"{prose(3, 9)} {passage}", f"{prose(4, 5)} {run} {prose(5, 5)}", run,
             f"{prose(6, 3)} {run[:150]}", "a b " * 30, "b a " * 25, "x " + "a b c " * 20, passage.rsplit(" ", 11)[0], passage.rsplit(" ", 10)[0],
             f"{prose(7, 40)} {passage} {prose(7, 40)} {passage}"]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in substring_dedup.repeat_digests(docs).collect()) == plain_removal(rows)


def test_equal_windows_have_equal_anchors():
    rng = np.random.default_rng(7)
    for _ in range(200):
        inner = rng.integers(0, rng.integers(1, 9), 20).astype(np.uint64)
        anchors = set()
        for _ in range(4):
            before, after = (rng.integers(0, 4, rng.integers(0, 12)).astype(np.uint64) for _ in range(2))
            words = recompression.mix(np.concatenate([before, inner, after]) + np.uint64(1))
            first = np.array([0, len(words)])
            starts = recompression.window_starts(first, 20)
            names = recompression.window_anchors(words, recompression.compress(words, first), starts, 20)
            anchors.add(names[len(before)])
        assert len(anchors) == 1


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = substring_dedup.repeat_digests(docs).collect()
    unique = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    expected = {d: (n, gone, sha) for d, n, gone, sha in plain_removal(list(unique.items()))}
    assert len(rows) == docs.count()
    assert all(tuple(r)[1:] == expected[r.doc_id] for r in rows if r.doc_id is not None)
    assert sorted(r.n_removed for r in rows if r.doc_id is None) == [0, 300]
    assert substring_dedup.repeat_digests(docs.limit(0)).count() == 0


def test_cut_texts_hold_the_words_that_stay(spark):
    docs = odd_documents(spark)
    cut = substring_dedup.remove_repeats(docs)
    assert cut.columns == docs.columns
    digests = sorted((r.doc_id, r.n_words - r.n_removed, r.kept_sha256) for r in
                     substring_dedup.repeat_digests(docs).where("doc_id is not null").collect())
    words = [(r.doc_id, WORD.findall(r.text or "")) for r in cut.where("doc_id is not null").collect()]
    assert sorted((d, len(w), hashlib.sha256(" ".join(w).encode()).hexdigest()) for d, w in words) == digests
    untouched = {r.doc_id: r.text for r in docs.collect()}
    assert all(r.text == untouched[r.doc_id] for r in cut.where("doc_id in (0, 3, 9, 12, 15)").collect())
