"""Finding licence notices in texts.

One Aho-Corasick automaton looks for notice phrases and for the tag that introduces a licence
expression. Expressions after a tag (``MIT OR GPL-2.0-only WITH Classpath-exception-2.0``) are
ordered by a shunting-yard parser and evaluated to the freedom that the licence grants.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.common import map_batches, small_batches

#: Phrases that are counted, as lower-case words, and their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Further phrases that only add a label.
MORE_PHRASES = {
    "apache license": "apache", "mit license": "mit", "bsd license": "bsd", "mozilla public license": "mpl",
    "lesser general public license": "lgpl", "affero general public license": "agpl", "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa", "cc by nd": "cc-by-nd", "cc0": "cc0", "public domain": "public-domain",
}
#: How freely a text under each label may be reused: 1 without conditions, 0 not at all.
FREEDOM = {
    "public-domain": 1.0, "cc0": 1.0, "mit": 0.9, "bsd": 0.9, "apache": 0.9, "isc": 0.9, "cc-by": 0.8, "mpl": 0.6,
    "lgpl": 0.5, "cc-by-sa": 0.5, "gpl": 0.4, "agpl": 0.3, "cc-by-nc": 0.2, "cc-by-nd": 0.2, "reserved": 0.0,
}
#: Freedom where no notice is found, or one of an unknown licence.
UNKNOWN = 0.5
TAG = "spdx license identifier"
EXPRESSION_TAG = re.compile(rb"spdx-license-identifier:", re.I)
#: Brackets and words of an expression. Closing comment marks and full stops belong to none.
TOKEN = re.compile(rb"[()]|[a-z0-9](?:[a-z0-9.+:-]*[a-z0-9+])?", re.I)
BINDING = {b"or": 1, b"and": 2, b"with": 3}
#: Upper case to lower case, everything but letters, digits and bytes over 127 to a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def family(identifier: str) -> str:
    """The label of a licence identifier: its longest known prefix, or itself."""
    known = [k for k in FREEDOM if identifier == k or identifier.startswith(k + "-")]
    return max(known, key=len, default=identifier)


def postfix(expression: bytes) -> list[bytes] | None:
    """A lower-case licence expression in postfix order; None if it is malformed."""
    out: list[bytes] = []
    held: list[bytes] = []
    operand_next = True
    for token in TOKEN.findall(expression):
        if (token == b"(" or token not in BINDING and token != b")") != operand_next:
            return None
        if token == b"(":
            held.append(token)
        elif token == b")":
            while held and held[-1] != b"(":
                out.append(held.pop())
            if not held:
                return None
            held.pop()
        elif token in BINDING:
            while held and BINDING.get(held[-1], 0) >= BINDING[token]:
                out.append(held.pop())
            held.append(token)
            operand_next = True
        else:
            out.append(token)
            operand_next = False
    if operand_next or b"(" in held:
        return None
    return out + held[::-1]


def evaluate(expression: bytes) -> tuple[set[str], float] | None:
    """Labels and freedom of a licence expression; None if it is malformed.

    ``or`` lets the reader choose the freer side, ``and`` binds to both, and ``with`` names an
    exception that leaves the licence's label and freedom as they are.
    """
    order = postfix(expression)
    if order is None:
        return None
    values: list[tuple[set[str], float]] = []
    for token in order:
        if token in BINDING:
            right, left = values.pop(), values.pop()
            if token == b"with":
                values.append(left)
            else:
                values.append((left[0] | right[0], (max if token == b"or" else min)(left[1], right[1])))
        else:
            label = family(token.decode())
            values.append(({label}, FREEDOM.get(label, UNKNOWN)))
    return values[0]


def leading_expression(line: bytes) -> bytes:
    """The longest complete licence expression that a line begins with, in lower case.

    Other words may follow it, so an identifier of an unknown licence must look like one, by a capital,
    a digit or a hyphen.
    """
    depth, end, operand_next = 0, 0, True
    for match in TOKEN.finditer(line):
        token = match[0].lower()
        operand = token not in BINDING and token not in (b"(", b")")
        if (operand or token == b"(") != operand_next:
            break
        if operand and family(token.decode()) not in FREEDOM and not re.search(rb"[A-Z0-9-]", match[0]):
            break
        depth += (token == b"(") - (token == b")")
        if depth < 0:
            break
        operand_next = token == b"(" or token in BINDING
        if not depth and not operand_next:
            end = match.end()
    return line[:end].lower()


def tagged_expressions(text: bytes) -> Iterator[tuple[set[str], float]]:
    """Labels and freedom of the expression behind each tag, which ends where words follow that are no part of it."""
    for rest in EXPRESSION_TAG.split(text)[1:]:
        line = re.match(rb"[^\r\n]*", rest)[0]
        if value := evaluate(line.lower()) or evaluate(leading_expression(line)):
            yield value


@functools.lru_cache(maxsize=1)
def phrase_automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*BASE_PHRASES, *MORE_PHRASES, TAG]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: bytes) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels and score of one text in UTF-8."""
    words = text.translate(WORD_BYTES).split()
    line = f" {b' '.join(words).decode('latin-1')} "  # a byte a character: all phrases are ASCII
    starts, base, labels, freedom, tagged = [], set(), set(), [], False
    passed, counted = 0, 0  # words up to the last phrase, and the place they were counted to
    for end, phrase in phrase_automaton().iter(line):
        if phrase in BASE_PHRASES:
            passed, counted = passed + line.count(" ", counted, end), end
            starts.append(passed - phrase.count(" ") - 1)
            base.add(BASE_PHRASES[phrase])
        elif phrase == TAG:
            tagged = True
        else:
            labels.add(MORE_PHRASES[phrase])
    notices = base | labels
    if "cc-by-nc" in labels or "cc-by-nd" in labels or "cc-by-sa" in labels:
        notices.discard("cc-by")  # the words of the stricter licence contain those of the freer
    freedom = [FREEDOM[label] for label in notices]
    for named, value in tagged_expressions(text) if tagged else ():
        labels |= named
        freedom.append(value)
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | labels)), min(freedom, default=UNKNOWN))


SCAN_COLUMNS = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
                "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}


def scan_licenses(documents: DataFrame) -> DataFrame:
    """One row per document: its words, the places of the base phrases and the labels found.

    ``score`` is the freedom of reuse, from 0 (reserved) to 1 (public domain), that all notices of
    the text leave together; 0.5 without a notice. A null text counts as empty. A tag
    without a complete licence expression adds nothing. Rows are judged one by one, so repeated rows and rows without a doc_id
    are kept; other columns are ignored.
    """
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = zip(*(scan(t.as_py() or b"") for t in batch["text"]))
            columns = [pa.array(values, kind) for values, kind in zip(rows, SCAN_COLUMNS.values())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", *SCAN_COLUMNS])

    return map_batches(
        documents.select("doc_id", F.col("text").cast("binary")), scanned,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
        "labels string, score double")
