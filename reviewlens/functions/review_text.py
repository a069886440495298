"""Per-review functions (rating tier, weekend flag, word-list sentiment, keywords,
length score, hashtags, city normalisation) as native column expressions.

They compile into whole-stage code like any built-in, so enriching a review
table needs no Python worker. The same definitions are registered as SQL
functions by :mod:`reviewlens.functions.sql_functions`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions.columns import review_time, trim_ws

# Word lists of the word-list sentiment score: fifteen positive and fifteen
# negative words, counted as substrings of the lower-cased text.
POSITIVE_WORDS = (
    "amazing", "awesome", "best", "delicious", "enjoyed", "excellent", "fantastic", "friendly",
    "great", "highly", "love", "outstanding", "perfect", "recommend", "wonderful")
NEGATIVE_WORDS = (
    "avoid", "awful", "bad", "dirty", "disappointing", "disgusting", "hate", "horrible",
    "never", "overpriced", "poor", "rude", "slow", "terrible", "worst")

# Words left out of review keywords.
KEYWORD_STOP_WORDS = (
    "about", "been", "from", "have", "that", "their", "there", "they", "this", "were", "with", "would")


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rating_tier(stars: str | Column = "stars") -> Column:
    s = _c(stars)
    return (F.when(s.isNull(), "Unknown").when(s >= 4.5, "Excellent").when(s >= 3.5, "Good")
             .when(s >= 2.5, "Average").otherwise("Poor"))


def weekend_flag(date: str | Column = "date") -> Column:
    """Saturday or Sunday for a ``yyyy-MM-dd HH:mm:ss`` time; null when it does not parse."""
    return F.dayofweek(review_time(date)).isin(1, 7)


def city_state(city: str | Column = "city") -> Column:
    """'City, ST' from the first two comma parts (trimmed); no comma: unchanged; null: 'Unknown'."""
    c = _c(city)
    parts = F.split(c, ",")
    two = F.concat_ws(", ", trim_ws(F.get(parts, 0)), trim_ws(F.get(parts, 1)))
    return F.when(c.isNull(), "Unknown").when(F.instr(c, ",") > 0, two).otherwise(c)


def occurrences(text: Column, word: str) -> Column:
    """Non-overlapping occurrences of ``word`` in ``text``.

    Byte lengths are read in constant time (character lengths need a scan);
    the removed bytes divided by the word's byte length count the hits.
    """
    removed = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(word), F.lit("")))
    return F.floor(removed / len(word.encode("utf-8")))


def lexicon_sentiment(text: str | Column = "text", positive: Sequence[str] = POSITIVE_WORDS,
                      negative: Sequence[str] = NEGATIVE_WORDS) -> Column:
    """pos / (pos + neg) over word-list hits in lower-cased text; 0.5 without any hit."""
    low = F.lower(_c(text))
    pos = sum((occurrences(low, w) for w in positive), F.lit(0))
    neg = sum((occurrences(low, w) for w in negative), F.lit(0))
    score = F.try_divide(pos.cast("double"), (pos + neg).cast("double"))
    return F.coalesce(score, F.lit(0.5))


def keyword_candidates(text: str | Column = "text",
                       stop_words: Sequence[str] = KEYWORD_STOP_WORDS) -> Column:
    """Words of 4+ letters a-z bounded by non-word characters, minus stop words, in text order."""
    words = F.regexp_extract_all(F.lower(F.coalesce(_c(text), F.lit(""))),
                                 F.lit(r"(?U)\b[a-z]{4,}\b"), F.lit(0))
    stop = F.array(*[F.lit(s) for s in stop_words])
    return F.filter(words, lambda w: ~F.array_contains(stop, w))


def top_keywords(text: str | Column = "text", k: int = 5,
                 stop_words: Sequence[str] = KEYWORD_STOP_WORDS) -> Column:
    """The k most frequent keywords (ties by first occurrence), joined by ', '; '' when none.

    The candidate words are sorted as (word, position) pairs once; a single
    pass over the sorted array measures each run of equal words and keeps only
    the best k runs seen so far. The sorted array is referenced once, so the
    cost is n log n per review however the optimiser rearranges the plan.
    """
    run_type = "array<struct<cnt:int,first:int,w:string>>"

    def by_rank(a, b):
        return F.when(a["cnt"] != b["cnt"], b["cnt"] - a["cnt"]).otherwise(a["first"] - b["first"])

    def run_of(acc):
        return F.struct(acc["cnt"].alias("cnt"), acc["first"].alias("first"), acc["w"].alias("w"))

    def keep_best(top, run):
        # A run enters only if the list is not full or it beats the current last entry;
        # most words occur once or twice, so most runs skip the sort.
        last = F.element_at(top, -1)
        beats = (run["cnt"] > last["cnt"]) | ((run["cnt"] == last["cnt"]) & (run["first"] < last["first"]))
        merged = F.slice(F.array_sort(F.array_append(top, run), by_rank), 1, k)
        return F.when((F.size(top) < k) | beats, merged).otherwise(top)

    pairs = F.array_sort(F.transform(keyword_candidates(text, stop_words),
                                     lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    start = F.struct(F.lit(None).cast("string").alias("w"), F.lit(0).alias("cnt"), F.lit(0).alias("first"),
                     F.array().cast(run_type).alias("top"))

    def step(acc, x):
        same = F.struct(acc["w"].alias("w"), (acc["cnt"] + 1).alias("cnt"), acc["first"].alias("first"),
                        acc["top"].alias("top"))
        closed = F.when(acc["w"].isNull(), acc["top"]).otherwise(keep_best(acc["top"], run_of(acc)))
        fresh = F.struct(x["w"].alias("w"), F.lit(1).alias("cnt"), x["i"].alias("first"), closed.alias("top"))
        return F.when(acc["w"] == x["w"], same).otherwise(fresh)

    def finish(acc):
        best = F.when(acc["w"].isNull(), acc["top"]).otherwise(keep_best(acc["top"], run_of(acc)))
        return F.array_join(F.transform(best, lambda r: r["w"]), ", ")

    return F.aggregate(pairs, start, step, finish)


def length_score(text: str | Column = "text") -> Column:
    """(characters - 10) / 490 clamped to [0, 1]; null text scores 0."""
    raw = (F.length(_c(text)) - 10) / 490.0
    return F.coalesce(F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0)), F.lit(0.0))


def hashtags(text: str | Column = "text") -> Column:
    """Lower-cased word after each '#', in order, repeats kept; [] when none."""
    tags = F.regexp_extract_all(F.coalesce(_c(text), F.lit("")), F.lit(r"(?U)#(\w+)"), F.lit(1))
    return F.transform(tags, F.lower)
