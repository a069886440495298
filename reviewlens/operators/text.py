"""Text mining building blocks: model tokens, term statistics and dictionary tokens."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tokens of the dictionary view: a run of letters, digits and underscores, or
# else any single character that is not white space.
DICTIONARY_TOKEN = r"(?U)[\p{L}\p{Nd}_]+|\S"


def model_tokens(df: DataFrame, text: str = "text", out: str = "tokens") -> DataFrame:
    """Lower-cased white-space tokens without Spark's English stop words (the models' input)."""
    words = Tokenizer(inputCol=text, outputCol=f"_{out}_words").transform(df)
    # An empty text splits into one empty token; like any trailing empty token it is dropped.
    words = words.withColumn(f"_{out}_words", F.when(F.col(text) == "", F.array().cast("array<string>"))
                             .otherwise(F.col(f"_{out}_words")))
    kept = StopWordsRemover(inputCol=f"_{out}_words", outputCol=out).transform(words)
    return kept.drop(f"_{out}_words")


def term_frequencies(tokens: DataFrame, key: str = "review_id", col: str = "tokens") -> DataFrame:
    """(key, term, tf) for the distinct tokens of each row, whose keys are taken to be distinct.

    Tokens are counted within their row, as runs of equal ones in sorted order, so a task holds the terms of
    one row at a time and not those of all its rows.
    """
    def counted(words: Column, starts: Column) -> Column:
        return F.transform(starts, lambda at, k: F.struct(
            F.get(words, at).alias("term"), (F.coalesce(F.get(starts, k + 1), F.size(words)) - at).cast("long").alias("tf")))

    def runs(words: Column) -> Column:
        starts = F.filter(F.transform(words, lambda _, at: at), lambda at: (at == 0) | (F.get(words, at) != F.get(words, at - 1)))
        return F.get(F.transform(F.array(starts), lambda found: counted(words, found)), F.lit(0))

    # An array of one element gives its value a name, so that it isn't worked out again for each token.
    terms = F.get(F.transform(F.array(F.sort_array(col)), runs), F.lit(0))
    return tokens.select(key, F.inline(terms))


def dictionary_tokens(text: str | Column) -> Column:
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(DICTIONARY_TOKEN), F.lit(0))


def with_dictionary(tokens: DataFrame, dictionary: DataFrame, token: str = "token") -> DataFrame:
    """Left-joins dictionary entries (lemma, ent_type, is_stop) on the lower-cased token."""
    entries = dictionary.select(F.col("token").alias("_dict_token"), F.col("lemma").alias("_lemma"),
                                F.col("ent_type").alias("_ent_type"), F.col("is_stop").alias("_is_stop"))
    return tokens.join(entries, F.lower(F.col(token)) == F.col("_dict_token"), "left")
