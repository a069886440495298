"""Packing token sequences by powers of two.

Every document is tokenised and cut into pieces whose lengths are powers of two: as many of the
longest length as fit, then the binary digits of the rest. Each piece is a training sequence of its
own, so no sequence holds two documents and none needs padding; sequences of one length form a bucket
from which batches are drawn.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlens.llm.common import map_batches, small_batches

#: Words a worker remembers; the memory is emptied when full.
CACHED_WORDS = 1_500_000
#: A-Z in lower case, and a space for a line end.
LOWER = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 10 else b for b in range(256))
#: First bytes of the combining marks that compose with A-Z or a-z. Some small letters have a composed
#: form that their capitals lack (h and a macron below), and marks are composed before case is dropped.
MARKS = [b"\xcc", b"\xcd"]


class WordTokenizer:
    """Ids of texts for a tokenizer that ignores case and white space, so that words can be encoded apart."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        encode = self.tokenizer.encode
        if encode("A b.", add_special_tokens=False).ids != [
                i for part in ("a", "b", ".") for i in encode(part, add_special_tokens=False).ids]:
            raise ValueError("the tokenizer does not encode words apart and without their case")
        #: Texts with one of these keep their case: marks and added tokens are treated before it is dropped.
        self.cased = MARKS + [t.content.encode().translate(LOWER) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """For each text in UTF-8 its ids as little-endian unsigned 32-bit integers."""
        known = self.words
        if len(known) > CACHED_WORDS:
            known.clear()
        split = []
        for text in texts:
            lower = text.translate(LOWER)
            if any(part in lower for part in self.cased):
                lower = text.replace(b"\n", b" ")
            split.append(lower.split(b" "))
        new = {word for words in split for word in words if word not in known}
        # A word with a full stop or comma behind it is encoded as the word and the mark.
        marked = {word for word in new if word[-1:] in (b".", b",") and word[-2:-1].isalpha()}
        whole = [word for word in new - marked | {word[:-1] for word in marked} | {b".", b","} if word not in known]
        encodings = self.tokenizer.encode_batch_fast([word.decode() for word in whole], add_special_tokens=False)
        for word, encoding in zip(whole, encodings):
            known[word] = array("I", encoding.ids).tobytes()
        for word in marked:
            known[word] = known[word[:-1]] + known[word[-1:]]
        return [b"".join(map(known.__getitem__, words)) for words in split]


@functools.lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """A worker keeps one tokenizer, with the words it has seen, over all of its tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    return WordTokenizer(definition)


def binary_lengths(total: int, longest: int) -> list[int]:
    """``total`` as a sum of powers of two of at most ``longest``, largest first."""
    rest = total % longest
    return [longest] * (total // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_by_powers_of_two(documents: DataFrame, tokenizer_path: str, end_id: int = 2, longest: int = 4096) -> DataFrame:
    """One row per piece: doc_id, start, length, ids (binary, little-endian unsigned 32-bit),
    doc_tokens, sequence_id, offset.

    ``end_id`` closes every document; ``longest`` must be a power of two. ``length`` names the bucket:
    write with ``partitionBy("length")`` to store each bucket apart. A null text counts as empty and
    gives the one piece with the end id. Repeated rows are packed once each; a missing doc_id stays
    null; other columns are ignored.
    """
    if longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition)
        for batch in small_batches(batches, 64):
            rows = []
            texts = [t or b"" for t in batch["text"].to_pylist()]
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), tokenizer.encode(texts)):
                ids += end
                start = 0
                for length in binary_lengths(len(ids) // 4, longest):
                    rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4))
                    start += length
            columns = [pa.array(values, kind) for values, kind in zip(
                zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids", "doc_tokens"])

    return (map_batches(documents.select("doc_id", F.col("text").cast("binary")), pieces,
                        "doc_id long, start long, length long, ids binary, doc_tokens long")
            .withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))


def packed_piece_digests(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """The pieces of ``pack_by_powers_of_two`` with a CRC-32 in place of their ids."""
    return pack_by_powers_of_two(documents, tokenizer_path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
