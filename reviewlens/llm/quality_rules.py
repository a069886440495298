"""Quality rules with thresholds that the corpus sets itself.

Each text is measured once. Quantile sketches of the measures are kept for each language and source;
they merge into those of the language and of the whole corpus. The quartiles of a sketch give the range in
which a measure is usual there; the fewer documents a source has, the more its quartiles are drawn towards
those of its language, and these towards the corpus's. The documents are joined with the ranges of their
language and source: one that falls outside is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.common import SPACE, checkpointed

#: Measures with the smallest distance between quartiles to reckon with, so that a measure
#: that is nearly constant in a source does not reject every small deviation.
SPREADS = {"symbol_rate": 0.01, "dup_line_rate": 0.1, "repeat_rate": 0.1, "word_length": 0.5}
#: Distances between quartiles that a measure may lie beyond them.
REACH = 4.0
#: Documents at which a group's own quartiles weigh as much as those of the larger group around it.
EVEN_DOCUMENTS = 200


def repeated_words(words: Column) -> Column:
    """Words of an array that lie in a run of three words found twice or more in it.

    The hashes of all runs are sorted with their positions in the low bits, so equal runs become
    neighbours; neighbours are compared by their full hash.
    """
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                       lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def count(runs: Column) -> Column:
        width = F.length(F.bin(F.size(runs)))
        below = F.call_function("shiftleft", F.lit(1).cast("long"), width) - 1
        placed = F.array_sort(F.transform(runs, lambda h, i: h.bitwiseAND(F.bitwise_not(below)).bitwiseOR(i.cast("long"))))

        def run_at(x: Column) -> Column:
            return F.get(runs, x.bitwiseAND(below).cast("int"))

        def positions(placed: Column) -> Column:
            return F.filter(placed, lambda x, i: (run_at(x) == run_at(F.get(placed, i + 1)))
                            | ((i > 0) & (run_at(x) == run_at(F.get(placed, F.greatest(i - 1, F.lit(0)))))))

        found = once(placed, positions)
        first = F.transform(found, lambda x: x.bitwiseAND(below))
        return F.size(F.array_distinct(F.flatten(F.transform(first, lambda p: F.array(p, p + 1, p + 2)))))

    return F.when(F.size(words) >= 3, once(runs, count)).otherwise(0)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def measure_texts(documents: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, lang, source, ``carry`` and the counts that the rules are made of, one row per document."""
    measured = (documents.select("doc_id", "lang", "source", *carry, F.coalesce("text", F.lit("")).alias("text"))
                .withColumn("words", F.array_remove(F.split("text", f"[{SPACE}]+"), ""))
                .withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]"))))
    return measured.select(
        "doc_id", "lang", "source", *carry, F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"))


def usual_ranges(rated: DataFrame) -> DataFrame:
    """lang, source and for each measure the lowest and highest usual value there."""
    names = list(SPREADS)
    by_source = checkpointed(rated.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in names]))

    def merged(*keys: str) -> DataFrame:
        return by_source.groupBy(*keys).agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in names])

    by_lang = merged("lang").select(F.col("lang").alias("own_lang"), F.col("n").alias("lang_n"),
                                    *[F.col(m).alias(f"lang_{m}") for m in names])
    overall = merged().select(*[F.col(m).alias(f"all_{m}") for m in names])
    candidates = (by_source.join(by_lang, F.col("lang").eqNullSafe(F.col("own_lang")))
                  .join(F.broadcast(overall)))  # one row

    def limits(m: str) -> list[Column]:
        def quartile(q: float) -> Column:
            own, of_lang, of_all = (F.kll_sketch_get_quantile_double(c, F.lit(q)) for c in (m, f"lang_{m}", f"all_{m}"))
            around = of_all + F.col("lang_n") / (F.col("lang_n") + EVEN_DOCUMENTS) * (of_lang - of_all)
            return around + F.col("n") / (F.col("n") + EVEN_DOCUMENTS) * (own - around)

        low, high = quartile(0.25), quartile(0.75)
        reach = REACH * F.greatest(high - low, F.lit(SPREADS[m]))
        return [(low - reach).alias(f"{m}_from"), (high + reach).alias(f"{m}_to")]

    return candidates.select(F.col("lang").alias("range_lang"), F.col("source").alias("range_source"),
                             *[c for m in names for c in limits(m)])


def judge_documents(documents: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: its counts, base_failed, kept, measures and the columns named in ``carry``.

    Texts of fewer than 50 words, or with more than half of their words in repeated runs, fail the
    base rules. The others set the usual ranges and are kept inside of those. A null text has no
    words and fails. A missing language or source is a group of its own. Rows are judged one by one,
    so repeated rows get the same verdict; other columns are ignored.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = checkpointed(measure_texts(documents, carry)).withColumn("base_failed", failed)
    rated = measured.withColumns({
        "symbol_rate": F.try_divide(F.col("n_symbols"), F.col("word_chars")),
        "dup_line_rate": F.try_divide(F.col("n_dup_lines"), F.col("n_lines")),
        "repeat_rate": F.try_divide(F.col("n_repeat_words"), F.col("n_words")),
        "word_length": F.try_divide(F.col("word_chars"), F.col("n_words"))})
    ranges = usual_ranges(rated.where("not base_failed"))
    usual = F.lit(True)
    for m in SPREADS:
        usual &= F.col(m).between(F.col(f"{m}_from"), F.col(f"{m}_to"))
    same_group = F.col("lang").eqNullSafe(F.col("range_lang")) & F.col("source").eqNullSafe(F.col("range_source"))
    return rated.join(ranges, same_group, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(usual, F.lit(False))).alias("kept"), *SPREADS, *carry)
