"""How filters of a corpus interact: what each removes alone, in any order and on balance.

Each document either fails a filter or not, so documents with the same failures can be counted together.
From these counts follows, for each of the 32 coalitions of the five filters, how many documents it removes.
The difference of two coalitions is a step in some order of the filters. A filter's share on balance is its
Shapley value: the potential of all filters (Hart and Mas-Colell) minus the potential without that one, where
the potential of a coalition follows from those with one filter less.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.common import SPACE, checkpointed

#: A: under 200 words, B: most words are repeats, C: over 2 % capitals, D: markup characters, E: repeats an earlier text.
FILTERS = "ABCDE"
ALL = (1 << len(FILTERS)) - 1
ORDERS = ["".join(order) for order in permutations(FILTERS)]


def text_failures(text: Column, words: Column) -> list[Column]:
    """Whether a text fails the filters that need no other document, in the order of ``FILTERS``."""
    return [F.size(words) < 200,
            100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.char_length(text),
            text.rlike("[#$%&*|]")]


def as_bits(flags: list[Column]) -> Column:
    """An integer with bit i set where flag i holds."""
    return sum((F.when(flag, 1 << i).otherwise(0) for i, flag in enumerate(flags)), F.lit(0))


def count_failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """part, fails (bits in the order of ``FILTERS``), n, good and toxic: the documents with the same failures."""
    rated = labels.groupBy("doc_id").agg(F.max(F.expr("int(quality <=> 1)")).alias("good"), F.max(F.expr("int(toxic <=> 1)")).alias("toxic"))
    texts = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    split = texts.withColumn("words", F.array_remove(F.split("text", f"[{SPACE}]+"), ""))
    measured = split.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
                            as_bits(text_failures(F.col("text"), F.col("words"))).alias("fails"))
    # Equal rows are counted first, so neither a common text nor a repeated row is a hot key below.
    rows = checkpointed(measured.join(rated, "doc_id", "left").groupBy("doc_id", "part", "digest", "fails", "good", "toxic").agg(
        F.count("*").alias("n")))
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first_id")).withColumnRenamed("digest", "first_digest")
    is_first = (F.col("digest") == F.col("first_digest")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    repeats = F.when(F.col("first_digest").isNull(), 1 << FILTERS.index("E")).otherwise(0)
    return rows.join(first, is_first, "left").groupBy("part", (F.col("fails") + repeats).alias("fails")).agg(
        F.sum("n").alias("n"), *[F.sum(F.coalesce(c, F.lit(0)) * F.col("n")).alias(c) for c in ("good", "toxic")])


def removed_by_coalition(cells: Column, count: str) -> Column:
    """For each coalition (bits as index) the sum of ``count`` over the cells that fail any of its filters."""
    def removed(coalition: Column) -> Column:
        fail = F.filter(cells, lambda c: c["fails"].bitwiseAND(coalition) != 0)
        return F.aggregate(fail, F.lit(0).cast("long"), lambda total, c: total + c[count])

    return F.transform(F.sequence(F.lit(0), F.lit(ALL)), removed)


def potentials(removed: Column) -> Column:
    """The potential of each coalition, times the number of orders, which makes it a whole number."""
    def extended(known: Column, coalition: Column) -> Column:
        smaller = [F.when(coalition.bitwiseAND(1 << i) != 0, F.get(known, coalition - (1 << i))).otherwise(0) for i in range(len(FILTERS))]
        total = factorial(len(FILTERS)) * F.get(removed, coalition) + sum(smaller, F.lit(0))
        return F.concat(known, F.array((total / F.bit_count(coalition)).cast("long")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ALL)), F.array(F.lit(0).cast("long")), extended)


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part (source), order of the filters and step, with counts of the part's documents.

    kept: after the step; removed: by it; redundant: failing its filter but removed before; unique_fails:
    failing its filter only; good_lost and toxic_lost: removed by the step though labelled good, or toxic;
    shapley: what its filter removes, summed over all orders.

    A null text is empty, a null source the part ''. Repeated rows count one by one and aren't repeats of
    each other, since that takes an earlier doc_id; a row without a doc_id comes after all others. Of
    several labels for a doc_id any counts. Without documents there are no rows. Other columns are ignored.
    """
    cells = F.collect_list(F.struct("fails", "n", "good", "toxic"))  # 32 at most
    games = count_failures(documents, labels).groupBy("part").agg(F.sum("n").alias("documents"), cells.alias("cells")).select(
        "part", "documents", *[removed_by_coalition(F.col("cells"), c).alias(f"by_{c}") for c in ("n", "good", "toxic")])
    games = checkpointed(games.withColumn("potential", potentials(F.col("by_n"))))
    steps = (games.withColumn("filter_order", F.explode(F.lit(ORDERS)))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumns({"own": as_bits([F.instr("filter_order", f) == F.col("step") for f in FILTERS]),
                           "before": as_bits([F.instr("filter_order", f) < F.col("step") for f in FILTERS])}))

    def of(game: str, coalition: Column) -> Column:
        return F.get(game, coalition)

    own, before = F.col("own"), F.col("before")
    removed, good_lost, toxic_lost = (of(g, before + own) - of(g, before) for g in ("by_n", "by_good", "by_toxic"))
    return steps.select(
        "part", "filter_order", "step", (F.col("documents") - of("by_n", before + own)).alias("kept"), removed.alias("removed"),
        (of("by_n", own) - removed).alias("redundant"), (of("by_n", F.lit(ALL)) - of("by_n", ALL - own)).alias("unique_fails"),
        good_lost.alias("good_lost"), toxic_lost.alias("toxic_lost"),
        (of("potential", F.lit(ALL)) - of("potential", ALL - own)).alias("shapley"))
