"""SentencePiece encoding and decoding of whole texts.

For every prefix of a text exactly one piece can be the last one of its encoding: a piece that ends
there and that the merges would leave standing beside the last piece of the prefix before it. An
automaton over the vocabulary lists the pieces ending at each character, a memoised test on pairs
picks the one that fits, and following the table back from the end gives the ids. The cost is linear
in the text, however long a word is.

No piece of the vocabulary continues over the start of a word, so a text is encoded word by word and
each worker remembers the words it has seen, up to ``CACHED_WORDS``.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import itertools
import re
from array import array
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from reviewlens.llm.common import map_batches, small_batches

SPACE_MARK = "▁"
#: Words a worker remembers; the memory is emptied when full.
CACHED_WORDS = 800_000
DIGEST_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class PieceCodec:
    """Encodes and decodes with a byte-pair SentencePiece model given as the bytes of its file.

    The model must leave texts as they are but for a leading space (identity normaliser), fall back
    to bytes for unknown characters and never join a word's end to the next word's start.
    """

    def __init__(self, model: bytes):
        spm = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.score: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.byte_ids = [0] * 256
        self.unknown = spm.unk_id()
        #: Bytes that each id stands for in a decoded text.
        self.bytes_of: list[bytes] = []
        self.is_byte: list[bool] = []
        self.found = ahocorasick.Automaton()
        for i in range(spm.get_piece_size()):
            piece = spm.id_to_piece(i)
            self.is_byte.append(spm.is_byte(i))
            if spm.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                self.bytes_of.append(bytes([value]))
            elif spm.is_control(i):
                self.bytes_of.append(b"")
            elif spm.is_unknown(i):
                self.bytes_of.append(" ⁇ ".encode())
            else:
                self.bytes_of.append(piece.replace(SPACE_MARK, " ").encode())
                if not spm.is_unused(i):
                    if re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", piece):
                        raise ValueError(f"piece {piece!r} continues into a next word")
                    self.score[piece], self.ids[piece] = spm.get_score(i), i
                    self.found.add_word(piece, piece)
        if spm.normalize("a  b") != f"{SPACE_MARK}a{SPACE_MARK}{SPACE_MARK}b":
            raise ValueError("only models with the identity normaliser are supported")
        self.found.make_automaton()
        self.apart: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}

    def _merged(self, text: str) -> list[str]:
        """What the merges make of a short text: best score first, leftmost of equals."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.score.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether the merges leave two neighbouring pieces as they are; ``left`` may be empty."""
        if len(self.apart) > 1_000_000:
            self.apart.clear()
        apart = self.apart[left, right] = self._merged(left + right) == ([left, right] if left else [right])
        return apart

    def _word_ids(self, word: str) -> list[int]:
        last: list[str | None] = [""] + [None] * len(word)
        known = self.apart.get
        for end, piece in self.found.iter(word):
            end += 1
            if last[end] is None:
                start = end - len(piece)
                left = last[start]
                if left is None:  # a character without a piece stands alone
                    left = word[start - 1]
                apart = known((left, piece))
                if apart or apart is None and self._stay_apart(left, piece):
                    last[end] = piece
        ids: list[int] = []
        at = len(word)
        while at:
            piece = last[at]
            if piece is None:
                ids += [self.byte_ids[b] for b in reversed(word[at - 1].encode())]
                at -= 1
            else:
                ids.append(self.ids[piece])
                at -= len(piece)
        ids.reverse()
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text as int32, without begin or end ids."""
        if not text:
            return np.empty(0, np.int32)
        words, parts = self.words, []
        for word in re.findall(" +[^ ]*", " " + text.replace(SPACE_MARK, " ")):
            ids = words.get(word)
            if ids is None:
                if len(words) >= CACHED_WORDS:
                    words.clear()
                ids = array("i", self._word_ids(word.replace(" ", SPACE_MARK))).tobytes()
                if len(word) < 100:
                    words[word] = ids
            parts.append(ids)
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of any ids. Bytes that form no character become one U+FFFD each."""
        ids = list(ids)
        pieces = list(map(self.bytes_of.__getitem__, ids))
        first = next((k for k, piece in enumerate(pieces) if piece), None)  # control ids have no text
        if first is not None and ids[first] != self.unknown and not self.is_byte[ids[first]]:
            pieces[first] = pieces[first].removeprefix(b" ")
        runs = [pieces]
        if b"" in pieces:  # bytes on either side of a control id form no character together
            runs = [list(run) for _, run in itertools.groupby(pieces, bool)]
        return "".join(b"".join(run).decode(errors="single_bytes") for run in runs)


def _single_bytes(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("single_bytes", _single_bytes)


@functools.lru_cache(maxsize=1)
def codec(model: bytes) -> PieceCodec:
    """A worker keeps one codec, with the words it has seen, over all of its tasks."""
    return PieceCodec(model)


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """doc_id and ``ids`` (array of int) of every document; a null text counts as empty."""
    with open(model_path, "rb") as f:
        model = f.read()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in small_batches(batches):
            ids = [own.encode(t.as_py() or "") for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return map_batches(documents.select("doc_id", "text"), encoded, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """doc_id and ``text`` of rows with ``ids``; null ids give an empty text."""
    with open(model_path, "rb") as f:
        model = f.read()

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([own.decode(i.as_py() or []) for i in batch["ids"]], pa.string())],
                ["doc_id", "text"])

    return map_batches(encoded.select("doc_id", "ids"), decoded, "doc_id long, text string")


def round_trip_digests(documents: DataFrame, model_path: str) -> DataFrame:
    """One row per document: its number of ids and SHA-256 digests of the ids (decimal, joined by
    commas) and of the text decoded from them.

    A null text counts as empty: no ids, and the digest of the empty string twice. Repeated rows and
    rows without a doc_id are kept as they are; other columns are ignored.
    """
    with open(model_path, "rb") as f:
        model = f.read()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        decimal = [str(i) for i in range(len(own.bytes_of))]
        for batch in small_batches(batches):
            rows = []
            for text in batch["text"]:
                ids = own.encode(text.as_py() or "").tolist()
                rows.append((len(ids), hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest(),
                             hashlib.sha256(own.decode(ids).encode()).hexdigest()))
            counts, of_ids, of_text = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(of_ids), pa.array(of_text)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_batches(documents.select("doc_id", "text"), digests, DIGEST_SCHEMA)
