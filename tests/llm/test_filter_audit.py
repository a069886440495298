"""The filter audit against a plain run of all orders over the documents."""

import re
from itertools import permutations

import pytest
from conftest import data_folder
from odd_texts import odd_documents

from reviewlens.llm.common import read_documents
from reviewlens.llm.filter_audit import audit_filters


def failures(rows):
    """For each row the set of filters that it fails."""
    first = {}
    for r in rows:
        if r.doc_id is not None:
            first[r.text or ""] = min(r.doc_id, first.get(r.text or "", r.doc_id))
    for r in rows:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        repeats = text in first and (r.doc_id is None or r.doc_id > first[text])
        checks = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search("[#$%&*|]", text), "E": repeats}
        yield {name for name, fails in checks.items() if fails}


def expected(rows, labels):
    good, toxic = ({r.doc_id for r in labels if r[c] == 1 and r.doc_id is not None} for c in ("quality", "toxic"))
    parts = {}
    for r, fails in zip(rows, failures(rows)):
        parts.setdefault(r.source or "", []).append((r.doc_id, fails))
    for part, documents in parts.items():
        steps, removals = {}, dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = documents
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if name in d[1]], [d for d in left if name not in d[1]]
                removals[name] += len(gone)
                steps[order, step] = (len(left), len(gone), sum(name in f for _, f in documents) - len(gone),
                                      sum(f == {name} for _, f in documents), sum(d in good for d, _ in gone), sum(d in toxic for d, _ in gone))
        for (order, step), counts in steps.items():
            yield (part, order, step, *counts, removals[order[step - 1]])


@pytest.mark.parametrize("table", ["made up", "sf0.001", "odd"])
def test_all_orders(spark, table):
    if table == "made up":
        documents = odd_documents(spark)
        labels = spark.createDataFrame([(3, 1, 0), (3, None, 1), (21, 1, 1), (None, 1, 1), (99999, 1, 1), (27, 0, None)], "doc_id long, quality int, toxic int")
    else:
        documents, labels = read_documents(spark, data_folder(table)), spark.read.parquet(f"{data_folder(table)}/labels.parquet")
    got = sorted(map(tuple, audit_filters(documents, labels).collect()))
    assert got == sorted(expected(documents.collect(), labels.collect()))


def test_no_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(odd_documents(spark).limit(0), labels).isEmpty()
