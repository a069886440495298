"""Removing passages that repeat, within a document or across documents.

Windows of 20 words are judged: a word goes if a window over it has occurred before. Hardly any window
of a corpus repeats, and recompression finds those that may without comparing them all: each window is
represented by one of its symbols, and where the symbol occurs once in the corpus, so do its windows.
Only windows with a shared symbol are then compared by the hash of all their words.

Documents whose whole sequence of words has occurred before are recognised by the symbol for it and
take no further part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm.common import map_batches, small_batches, stored
from reviewlens.llm.recompression import compress, window_anchors, window_starts
from reviewlens.llm.word_hashes import Words, run_hashes, split_words

WINDOW = 20
#: Stands for a missing doc_id, so that such documents count as the last.
NO_ID = (1 << 63) - 1
KEY = ["id", "version"]


def keyed(documents: DataFrame, *columns: str) -> DataFrame:
    """id, version, text and more columns; ``version`` tells texts under a repeated doc_id apart."""
    text = F.coalesce("text", F.lit(""))
    return documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
                            F.pmod(F.xxhash64(text), F.lit(1 << 16)).cast("int").alias("version"), text.alias("text"), *columns)


def _batch(source: pa.RecordBatch, rows: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """``columns`` beside the keys of the documents that ``rows`` counts out."""
    keys = [source[k].take(pa.array(rows)) for k in KEY]
    return pa.RecordBatch.from_arrays([*keys, *map(pa.array, columns.values())], [*KEY, *columns])


def first_in_text(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions of the first occurrence of every hash in its text, in order."""
    order = np.lexsort((np.arange(len(hashes)), hashes, rows))
    repeated = (rows[order][1:] == rows[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    return np.sort(order[np.append(True, ~repeated)]) if len(order) else order


def anchors(documents: DataFrame, window: int) -> DataFrame:
    """id, version and name of all symbols that stand for a window, each once for a document."""
    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = split_words(batch["text"])
            starts = window_starts(words.first, window)
            names = window_anchors(words.hashes, compress(words.hashes, words.first), starts, window)
            changed = np.ones(len(starts), bool)  # neighbouring windows often share their anchor
            changed[1:] = (names[1:] != names[:-1]) | (starts[1:] != starts[:-1] + 1)
            rows = np.searchsorted(words.first, starts[changed], "right") - 1
            once = first_in_text(rows, names[changed])
            yield _batch(batch, rows[once], name=names[changed][once].view(np.int64))

    return map_batches(documents, named, "id long, version int, name long")


def shared_windows(documents: DataFrame, shared: DataFrame, window: int) -> DataFrame:
    """id, version and hash of the windows whose anchor is among the ``names`` of their document in
    ``shared``, each once for a document."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = split_words(batch["text"])
            starts = window_starts(words.first, window)
            names = window_anchors(words.hashes, compress(words.hashes, words.first), starts, window)
            bounds = np.searchsorted(starts, words.first)
            wanted = [np.isin(names[a:b], own.values.to_numpy().view(np.uint64))
                      for a, b, own in zip(bounds[:-1], bounds[1:], batch["names"])]
            starts = starts[np.concatenate(wanted)]
            rows = np.searchsorted(words.first, starts, "right") - 1
            hashes = run_hashes(words.hashes, window)[starts] if len(starts) else np.empty(0, np.uint64)
            once = first_in_text(rows, hashes)
            yield _batch(batch, rows[once], window=hashes[once].view(np.int64))

    return map_batches(documents.join(shared, KEY).select(*KEY, "text", "names"), hashed,
                       "id long, version int, window long")


def whole_copies(documents: DataFrame, window: int) -> DataFrame:
    """id and version of the documents all of whose words are those of an earlier one."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = split_words(batch["text"])
            long = np.flatnonzero(np.diff(words.first) >= window)
            whole = [hashlib.blake2b(words.hashes[words.first[i]:words.first[i + 1]], digest_size=16).digest() for i in long]
            yield pa.RecordBatch.from_arrays([*(batch[k].take(pa.array(long)) for k in KEY), pa.array(whole, pa.binary())], [*KEY, "whole"])

    wholes = stored(map_batches(documents, summed, "id long, version int, whole binary"))
    first = wholes.groupBy("whole").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return wholes.join(first, "whole").where("id > first").select(*KEY).distinct()


def in_several(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` whose value in ``column`` occurs in more rows than one, with the smallest id that has it."""
    several = rows.groupBy(column).agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1").select(column, "first")
    return rows.join(several, column)


def find_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """id, version and ``windows``: hashes of the windows that a document has from an earlier one. All
    of a document is repeated where ``windows`` is null. Takes rows with id, version and text."""
    copies = stored(whole_copies(documents, window))
    shared = stored(in_several(stored(anchors(documents, window)), "name").groupBy(*KEY).agg(F.collect_list("name").alias("names"))
                    .join(copies, KEY, "left_anti"))
    later = in_several(stored(shared_windows(documents, shared, window)), "window").where("id > first")
    return stored(later.groupBy(*KEY).agg(F.collect_list("window").alias("windows"))
                  .unionByName(copies.withColumn("windows", F.lit(None).cast("array<long>"))))


def kept_words(words: Words, row: int, known: np.ndarray | None, window: int) -> np.ndarray:
    """Which words of a text stay, given the windows that occur in earlier texts (None: all)."""
    first, end = words.first[row], words.first[row + 1]
    if known is None:
        return np.zeros(end - first, bool)
    hashes = run_hashes(words.hashes[first:end], window)
    _, earliest = np.unique(hashes, return_index=True)
    repeated = np.ones(len(hashes), bool)
    repeated[earliest] = False
    if len(known):
        repeated |= np.isin(hashes, known.view(np.uint64))
    change = np.zeros(end - first + 1, np.int64)
    at = np.flatnonzero(repeated)
    change[at] += 1
    change[at + window] -= 1
    return np.cumsum(change[:-1]) == 0


def with_repeats(documents: DataFrame, window: int) -> DataFrame:
    """``documents`` (id, version, text and more) with ``windows`` and ``whole_copy`` beside them."""
    repeats = find_repeats(documents.select(*KEY, "text"), window)
    found = repeats.select(*KEY, F.coalesce("windows", F.array().cast("array<long>")).alias("windows"), F.col("windows").isNull().alias("whole_copy"))
    return documents.join(found, KEY, "left")


def kept_of_batch(batch: pa.RecordBatch, window: int) -> tuple[Words, list[np.ndarray]]:
    words = split_words(batch["text"])
    none = np.empty(0, np.int64)
    known = [None if whole else own.values.to_numpy() if own.is_valid else none
             for own, whole in zip(batch["windows"], batch["whole_copy"].to_pylist())]
    return words, [kept_words(words, i, own, window) for i, own in enumerate(known)]


def repeat_digests(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and the digest of the words that stay.

    A word is removed if a window over it has the words of one that starts earlier, in a document
    with a smaller doc_id or before it in the same document. Null texts have no words. Rows that repeat
    a doc_id are not compared with each other; rows without one count as the last documents. Other
    columns are ignored.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, kept = kept_of_batch(batch, window)
            data = words.data.tobytes()
            shas = []
            for first, stay in zip(words.first, kept):
                at = first + np.flatnonzero(stay)
                shas.append(hashlib.sha256(b" ".join(
                    [data[s:e] for s, e in zip(words.starts[at].tolist(), words.ends[at].tolist())])).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([len(k) for k in kept], pa.int64()),
                 pa.array([int(len(k) - k.sum()) for k in kept], pa.int64()), pa.array(shas, pa.string())],
                ["id", "n_words", "n_removed", "kept_sha256"])

    out = map_batches(with_repeats(keyed(documents), window).select("id", "text", "windows", "whole_copy"), digests,
                      "id long, n_words long, n_removed long, kept_sha256 string")
    return out.select(F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), "n_words", "n_removed", "kept_sha256")


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` without the words that ``repeat_digests`` counts as removed.

    A text that loses words becomes the passages between them, each with its own white space, on lines
    of their own; other texts stay as they are. All columns and rows are kept; texts of which nothing
    is left are empty, null texts stay null.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, kept = kept_of_batch(batch, window)
            data = words.data.tobytes()
            texts = []
            for i, (first, stay) in enumerate(zip(words.first, kept)):
                if stay.all():
                    texts.append(batch["text"][i].as_py())
                    continue
                # Runs of words that stay, each with the white space between its words.
                edges = np.flatnonzero(np.diff(np.concatenate([[0], stay, [0]]))) + first
                runs = [data[words.starts[s]:words.ends[e - 1]] for s, e in zip(edges[::2], edges[1::2])]
                texts.append(b"\n".join(runs).decode())
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], ["row", "text"])

    rows = keyed(documents, F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    schema = T.StructType([rows.schema["row"], T.StructField("text", T.StringType())])
    out = map_batches(with_repeats(rows, window).select("row", "text", "windows", "whole_copy"), cut, schema)
    text: Column = F.when(F.col("row.text").isNotNull(), F.col("text"))
    return out.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in documents.columns])
