"""A training corpus from a table of documents: filtered, de-duplicated and packed.

Five stages work one after another on what the one before has kept. Each takes (spark, docs, sf_dir)
and returns a DataFrame, which ``run`` writes to the shared folder and reads again, so no stage depends
on executors that worked for an earlier one. All but the last return the columns of ``docs``, including
any that the operators do not know.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm import exact_dedup, near_dedup, packing, quality_rules, substring_dedup
from reviewlens.llm.common import read_documents
from reviewlens.llm.jobs import tokenizer_file
from reviewlens.session import work_path

#: Runs of words that near duplicates are compared by.
SHINGLE_WORDS = 5
KEY = ("row_key_1", "row_key_2")


def with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with two hashes of the whole row, which find it again where a doc_id is missing or repeated."""
    columns = [F.col(f"`{name}`") for name, kind in docs.dtypes if "map<" not in kind]
    return docs.withColumns({KEY[0]: F.xxhash64(*columns), KEY[1]: F.xxhash64(F.lit(1), *columns)})


def kept_rows(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of ``docs`` (with keys) that ``verdicts`` keeps."""
    return docs.join(verdicts.where("kept").select(*KEY).distinct(), list(KEY), "left_semi")


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; without words, or with fewer than 50, none does."""
    keyed = with_key(docs)
    return kept_rows(keyed, quality_rules.judge_documents(keyed, KEY)).drop(*KEY)


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that differs in white space only. Of rows that are equal throughout, one stays."""
    keyed = with_key(docs)
    rows = kept_rows(keyed, exact_dedup.find_exact_duplicates(keyed, carry=KEY))
    number = F.row_number().over(Window.partitionBy(*KEY).orderBy(*KEY))
    return rows.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), number.alias("copy")).where("copy = 1").select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group linked by similarity; rows without a doc_id stay."""
    keyed = with_key(docs)
    return kept_rows(keyed, near_dedup.find_near_duplicates(keyed, SHINGLE_WORDS, carry=KEY)).drop(*KEY)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has; those with nothing left are dropped."""
    return substring_dedup.remove_repeats(docs).where("text != ''")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths, each from one document."""
    return packing.pack_by_powers_of_two(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact duplicates", keep_one_of_equal_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed corpus of the documents in ``sf_dir``. What each stage has kept stays in a folder of this run."""
    docs = read_documents(spark, sf_dir)
    folder = work_path(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
