"""Operators that treat each document by itself, against the libraries or plain Python."""

import hashlib
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from conftest import data_folder
from odd_texts import SPACES, odd_documents
from pyspark.sql import functions as F

from reviewlens.llm import jobs, license_scan, packing, quality_rules, sentence_pieces
from reviewlens.llm.common import read_documents

PIECES = jobs.tokenizer_file("piece_bpe_32k.model")
WORDS = jobs.tokenizer_file("word_bpe_49k.json")


def documents(spark, which):
    return odd_documents(spark) if which == "made up" else read_documents(spark, data_folder(which))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("which", ["made up", "odd"])
def test_sentence_pieces_match_the_library(spark, which):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    docs = documents(spark, which)
    expected = []
    for row in docs.select("doc_id", "text").collect():
        ids = library.encode(row.text or "")
        expected.append((row.doc_id, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))))
    got = [tuple(r) for r in sentence_pieces.round_trip_digests(docs, PIECES).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_sentence_pieces_of_random_texts_and_ids():
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    with open(PIECES, "rb") as f:
        codec = sentence_pieces.PieceCodec(f.read())
    rng = random.Random(5)
    for _ in range(2000):
        text = "".join(rng.choice(" abtheing.\n▁é日<>/s0x1́") for _ in range(rng.randint(0, 60)))
        assert codec.encode(text).tolist() == library.encode(text), text
        ids = [rng.choice([0, 1, 2, rng.randint(3, 258), rng.randint(259, 31_999)]) for _ in range(rng.randint(1, 9))]
        assert codec.decode(ids) == library.decode(ids), ids


def test_encoded_documents_decode_to_their_texts(spark):
    docs = odd_documents(spark).where("doc_id is not null").dropDuplicates(["doc_id"])
    back = sentence_pieces.decode_documents(sentence_pieces.encode_documents(docs, PIECES), PIECES)
    for row in back.join(docs.select("doc_id", docs.text.alias("before")), "doc_id").collect():
        assert row.text == (row.before or "").replace("▁", " ")


@pytest.mark.parametrize("which", ["made up", "odd"])
def test_packing_cuts_every_document_into_powers_of_two(spark, which):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(WORDS)
    docs = documents(spark, which)
    expected = Counter()
    for row in docs.select("doc_id", "text").collect():
        ids = np.array(library.encode(row.text or "", add_special_tokens=False).ids + [2], "<u4")
        at = 0
        while at < len(ids):
            length = min(4096, 1 << (len(ids) - at).bit_length() - 1)
            expected[row.doc_id, at, length, zlib.crc32(ids[at:at + length].tobytes()), len(ids)] += 1
            at += length
    rows = packing.packed_piece_digests(docs, WORDS).collect()
    assert Counter(tuple(r)[:5] for r in rows) == expected
    assert len({r.sequence_id for r in rows}) == len(rows) and all(r.offset == 0 for r in rows)


def test_packing_composes_letters_with_their_marks():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(WORDS)
    with open(WORDS, encoding="utf-8") as f:
        words = packing.WordTokenizer(f.read())
    # Made-up words: H, J, T, W and Y have no composed form with these marks, but their small letters have one.
    texts = ["H\u0331amza J\u030cani", "T\u0308a, W\u030ab. Y\u030ac", "h\u0331amza j\u030cani T\u0344"]
    texts += [f"x{chr(letter)}{chr(mark)}y" for letter in range(65, 91) for mark in range(0x300, 0x370)]
    expected = [np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert words.encode([text.encode() for text in texts]) == expected


def plain_counts(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


@pytest.mark.parametrize("which", ["made up", "odd", "sf0.01"])
def test_quality_counts(spark, which):
    docs = documents(spark, which)
    rows = quality_rules.judge_documents(docs).collect()
    got = sorted((tuple(r)[:6] for r in rows), key=repr)
    assert got == sorted(((r.doc_id, *plain_counts(r.text)) for r in docs.select("doc_id", "text").collect()), key=repr)
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in rows)
    assert not any(r.kept and r.base_failed for r in rows)


def test_quality_verdicts_keep_clean_documents(spark):
    folder = data_folder("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    verdicts = jobs.quality_verdicts(spark, folder).join(labels, "doc_id")
    kept = {r.quality: r.share for r in verdicts.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    long_enough = verdicts.where("quality = 1 and n_words >= 50").agg(F.avg(F.col("kept").cast("int"))).first()[0]
    assert long_enough > 0.99 and kept[0] < 0.5


@pytest.mark.parametrize("which", ["made up", "odd"])
def test_license_places(spark, which):
    docs = documents(spark, which)
    expected = []
    for row in docs.select("doc_id", "text").collect():
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), row.text or "")
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(i, label) for phrase, label in license_scan.BASE_PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        at = [i for i, _ in places]
        expected.append((row.doc_id, len(words), len(at), min(at, default=None), max(at, default=None),
                         ",".join(sorted({label for _, label in places}))))
    rows = license_scan.scan_licenses(docs).collect()
    assert sorted((tuple(r)[:6] for r in rows), key=repr) == sorted(expected, key=repr)
    assert all(0 <= r.score <= 1 and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in rows)


@pytest.mark.parametrize("expression, labels, freedom", [
    ("mit", {"mit"}, 0.9),
    ("gpl-2.0-only or mit and cc-by-nc-4.0", {"gpl", "mit", "cc-by-nc"}, 0.4),
    ("(gpl-2.0-only or mit) and cc-by-nc-4.0", {"gpl", "mit", "cc-by-nc"}, 0.2),
    ("gpl-2.0-only with classpath-exception-2.0 or apache-2.0", {"gpl", "apache"}, 0.9),
    ("own-terms", {"own-terms"}, 0.5)])
def test_license_expressions(expression, labels, freedom):
    assert license_scan.evaluate(expression.encode()) == (labels, freedom)


@pytest.mark.parametrize("expression", ["", "mit or", "or mit", "(mit", "mit)", "mit apache-2.0", "()", "mit (or) isc"])
def test_malformed_license_expressions(expression):
    assert license_scan.evaluate(expression.encode()) is None


def test_license_tag_adds_its_labels():
    found = license_scan.scan(b"x\n# SPDX-License-Identifier: (MIT OR GPL-3.0-or-later)\nAll rights reserved")
    assert found[1:] == (1, 8 + 3, 11, "reserved", "gpl,mit,reserved", 0.0)


@pytest.mark.parametrize("behind, labels, freedom", [
    ("MIT -->", "mit", 0.9), ("MIT-->", "mit", 0.9), ("MIT.", "mit", 0.9), ("Apache-2.0 */ int main() {}", "apache", 0.9),
    ("EPL-2.0 Copyright 2020 The authors", "epl-2.0", 0.5), ("(MIT OR GPL-2.0-only) Copyright", "gpl,mit", 0.9),
    ("MIT AND GPL-2.0-only and the rest", "gpl,mit", 0.4), ("GPL-2.0+ or (at your option) later", "gpl", 0.4),
    ("MIT x SPDX-License-Identifier: GPL-2.0-only y", "gpl,mit", 0.4), ("curl", "curl", 0.5),
    ("tag is meant here", "", 0.5), ("(MIT OR", "", 0.5), ("", "", 0.5)])
def test_license_expression_ends_before_other_words(behind, labels, freedom):
    assert license_scan.scan(f"<!-- SPDX-License-Identifier: {behind}\nmore words".encode())[5:] == (labels, freedom)


def test_many_license_notices_take_linear_time():
    start = time.process_time()
    found = license_scan.scan(b"cc by " * 170_000 + b"all rights reserved")
    assert found[:4] == (340_003, 170_001, 0, 340_000) and time.process_time() - start < 3


def test_quality_ranges_change_little_with_one_more_document(spark):
    def range_of_small_source(n):
        rows = [("en", "large", 0.0, 0.0, 0.0, 5.0)] * 600 + [("en", "small", 0.5, 0.0, 0.0, 5.0)] * n
        rated = spark.createDataFrame(rows, ["lang", "source", *quality_rules.SPREADS])
        return quality_rules.usual_ranges(rated).where("range_source = 'small'").first().symbol_rate_to

    few, less, more, many = (range_of_small_source(n) for n in (1, 199, 200, 5000))
    assert few < 0.05 < less < more < many < 0.55 and more - less < 0.002
