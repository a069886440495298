"""Text mining over reviews: model tokens, TF-IDF, vocabulary, dictionary tokens, valence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.prepare import distinct_reviews
from reviewlens.operators.relational import join_group_figures, top_k
from reviewlens.operators.text import dictionary_tokens, model_tokens, term_frequencies, with_dictionary
from reviewlens.session import checkpointed, stored


def review_tokens(reviews: DataFrame) -> DataFrame:
    texts = distinct_reviews(reviews, "text", where=F.col("text").isNotNull())
    return model_tokens(texts).select("review_id", "tokens", F.size("tokens").alias("n_tokens"))


def review_term_tfidf(reviews: DataFrame) -> DataFrame:
    """tf, idf = ln((N + 1) / (df + 1)) and tf * idf for every (review, term).

    Texts are read once. An empty term beside those of every review counts the reviews. Terms that many reviews
    have meet their counts by broadcast, so none of them has to pass through a single task.
    """
    tokens = review_tokens(reviews).select("review_id", F.concat(F.filter("tokens", lambda t: t != ""), F.array(F.lit(""))).alias("tokens"))
    tf = stored(term_frequencies(tokens))
    df = checkpointed(tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    n_docs = F.lit(df.where("term = ''").agg(F.max("df")).first()[0] or 0)
    idf = F.log((n_docs + 1).cast("double") / (F.col("df") + 1))
    found = join_group_figures(tf.where("term != ''"), df.where("term != ''"), "df")
    return found.select("review_id", "term", "tf", idf.alias("idf"), (F.col("tf") * idf).alias("tfidf"))


def fit_vocabulary(reviews: DataFrame, size: int = 10_000, min_df: int = 5) -> DataFrame:
    """Terms in at least ``min_df`` reviews, most frequent first; at most ``size`` terms."""
    tf = term_frequencies(review_tokens(reviews)).where("term != ''")
    stats = (tf.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"), F.sum("tf").alias("term_count"))
             .where(F.col("doc_freq") >= min_df))
    top = top_k(stats, [F.desc("term_count"), F.asc("term")], size)
    index = F.row_number().over(Window.orderBy(F.desc("term_count"), F.asc("term"))) - 1
    return top.select("term", "doc_freq", "term_count", index.cast("int").alias("index"))


def token_table(reviews: DataFrame, dictionary: DataFrame, stars: float = 1) -> DataFrame:
    """One row per dictionary token of the reviews with the given stars."""
    chosen = distinct_reviews(reviews, "text", where=(F.col("stars") == stars) & F.col("text").isNotNull())
    tokens = chosen.select("review_id", F.posexplode(dictionary_tokens("text")).alias("token_order", "token"))
    looked = with_dictionary(tokens, dictionary)
    tok = F.col("token")
    return looked.select(
        "review_id", F.col("token_order").cast("int"), "token",
        F.coalesce(F.col("_lemma"), F.lower(tok)).alias("lemma"), F.col("_ent_type").alias("ent_type"),
        F.coalesce(F.col("_is_stop"), F.lit(False)).alias("is_stop"),
        tok.rlike(r"^\p{L}+$").alias("is_alpha"), tok.rlike(r"^\p{Nd}+$").alias("is_digit"),
        tok.rlike(r"^\p{P}+$").alias("is_punct"))


def token_count_histogram(reviews: DataFrame, bins: int = 50, stars: float = 1) -> DataFrame:
    """Equal-width histogram of tokens per review (the maximum falls in the last bin).

    Reviews are counted by their number of tokens first; the bins come from that small table.
    """
    chosen = distinct_reviews(reviews, "text", where=(F.col("stars") == stars) & F.col("text").isNotNull())
    counts = checkpointed(chosen.groupBy(F.size(dictionary_tokens("text")).alias("t")).agg(F.count(F.lit(1)).alias("n")))
    lo = counts.agg(F.min("t")).scalar()
    hi = counts.agg(F.max("t")).scalar()
    span = hi - lo
    b = F.when(span == 0, F.lit(0)).otherwise(F.least(F.floor((F.col("t") - lo) * bins / span), F.lit(bins - 1)))
    per_bin = counts.groupBy(b.cast("int").alias("bin")).agg(F.sum("n").alias("review_count"))
    spark = reviews.sparkSession
    width = span.cast("double") / bins
    lower = lo.cast("double") + F.col("bin") * width
    return (spark.range(bins).select(F.col("id").cast("int").alias("bin"))
            .join(per_bin, "bin", "left")
            .select("bin", lower.alias("lower"), (lower + width).alias("upper"),
                    F.coalesce(F.col("review_count"), F.lit(0)).cast("long").alias("review_count"))
            .orderBy("bin"))


def entity_frequency(tokens: DataFrame) -> DataFrame:
    named = tokens.where(F.col("ent_type").isNotNull() & (F.col("ent_type") != ""))
    return (named.groupBy("ent_type").agg(F.count(F.lit(1)).alias("token_count"))
                 .orderBy(F.desc("token_count"), "ent_type"))


def top_bad_review_terms(tokens: DataFrame, n: int = 15) -> DataFrame:
    kept = tokens.where(~F.col("is_stop") & ~F.col("is_punct") & F.col("token").rlike(r"[\p{L}\p{Nd}]"))
    counts = kept.groupBy("lemma").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, [F.desc("count"), F.asc("lemma")], n)


# Valence scoring constants of the rule-based analyser (Hutto and Gilbert, ICWSM 2014):
# the normalisation constant of the compound score and the damping applied after a negation.
VALENCE_ALPHA = 15.0
NEGATION_SCALAR = -0.74
NEGATION_REACH = 3
# Contrast: valence before the first "but" is halved and after it raised by half.
BUT_BEFORE, BUT_AFTER = 0.5, 1.5
# Emphasis: each "!" (at most four) adds this much in the direction of the sum.
EXCLAMATION_STEP, EXCLAMATION_MAX = 0.292, 4


def valence_sentiment(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Rule-based valence per review: word valences, boosted by a preceding booster word and
    flipped and damped by a negation among the three preceding words, halved before and raised
    after a contrastive "but", summed, pushed outwards by exclamation marks and normalised to a
    compound score in (-1, 1); below 0 is negative, below 0.5 neutral, else positive.

    Words meet the lexicon in a join, so its size doesn't matter to the plan. What is gathered for
    a review are only its words that the lexicon knows, with their positions.
    """
    texts = distinct_reviews(reviews, "stars", "text", where=F.col("text").isNotNull())
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)[\p{L}\p{N}_']+"), F.lit(0))
    marks = F.least(F.length("text") - F.length(F.replace(F.col("text"), F.lit("!"), F.lit(""))), F.lit(EXCLAMATION_MAX))
    known = (texts.select("review_id", F.posexplode(words).alias("at", "token")).join(lexicon.select("token", "valence", "kind"), "token")
             .groupBy("review_id").agg(F.collect_list(F.struct("at", "kind", "valence")).alias("known")))
    scored = (texts.select("review_id", "stars", (F.array_position(words, "but") - 1).alias("but"), (marks * EXCLAMATION_STEP).alias("marks"))
              .join(known, "review_id", "left"))

    def before(word: Column, kind: str, reach: int) -> Column:
        return F.filter("known", lambda k: (k["kind"] == kind) & k["at"].between(word["at"] - reach, word["at"] - 1))

    def score(word: Column) -> Column:
        boost = F.coalesce(F.get(before(word, "booster", 1), F.lit(0))["valence"], F.lit(0.0))
        boosted = word["valence"] + F.signum(word["valence"]) * boost
        signed = F.when(F.size(before(word, "negation", NEGATION_REACH)) > 0, boosted * NEGATION_SCALAR).otherwise(boosted)
        return signed * (F.when((F.col("but") < 0) | (word["at"] == F.col("but")), 1.0)
                          .when(word["at"] < F.col("but"), BUT_BEFORE).otherwise(BUT_AFTER))

    valued = F.array_sort(F.filter("known", lambda k: (k["kind"] == "word") & (k["valence"] != 0)))
    total = F.coalesce(F.aggregate(F.transform(valued, score), F.lit(0.0), lambda a, x: a + x), F.lit(0.0))
    scored = scored.withColumn("words_sum", total).withColumn("valence_sum", F.col("words_sum") + F.signum("words_sum") * F.col("marks"))
    scored = scored.withColumn("compound", F.col("valence_sum") / F.sqrt(F.col("valence_sum") ** 2 + VALENCE_ALPHA))
    label = F.when(F.col("compound") < 0, "negative").when(F.col("compound") < 0.5, "neutral").otherwise("positive")
    return scored.select("review_id", "stars", "valence_sum", "compound", label.alias("sentiment"))
