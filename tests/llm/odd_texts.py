"""Made-up documents with the odd cases that every corpus operator must get through."""

import random

from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()),
    # Names that operators use for columns of their own.
    T.StructField("kept", T.StringType()), T.StructField("n_words", T.StringType()), T.StructField("shard", T.StringType()),
])
SPACES = " \t\n\x0b\x0c\r"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    made = ["".join(rng.choice("abcdeéßñ") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    return " ".join(rng.choice(made) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Distinct doc_ids, but for the last rows: a repeated row and rows without a doc_id."""
    base, long_word = prose(1, 300), "x" * 50_000
    texts = [None, "", " ", "\n\n", "one", "two words", "a b c", base, base, base.replace(" ", "\n"), f" {base}\t",
             " ".join(base.split()[:280]) + " " + prose(2, 8), prose(3, 25) + " " + " ".join(base.split()[40:90]),
             prose(4, 30_000), long_word, "same " * 200, "same " * 30 + prose(5, 40), "ab " * 100 + " nbsp em \x1c\x85",
             "All Rights Reserved. CC-BY cc by", "é Å \U0001f600\x00 <|endoftext|> ▁ </s>", "#*$%&|<> " * 60,
             "line one here\nline one here\n\n \nline one here\nother"]
    rows = [(i * 3, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else "s", None, "x", "y", "z") for i, t in enumerate(texts)]
    return rows + [rows[7], (None, None, None, None, None, None, None, None), (None, base, "en", "s", 1, None, None, None)]


def odd_documents(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)
