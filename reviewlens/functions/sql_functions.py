"""The per-review functions registered as SQL functions of the session.

Each is a SQL function (``CREATE TEMPORARY FUNCTION ... RETURN``), so SQL
users get the same native expressions as the DataFrame API, with no Python
worker in the plan.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from reviewlens.functions.review_text import KEYWORD_STOP_WORDS, NEGATIVE_WORDS, POSITIVE_WORDS


def _quoted(words) -> str:
    return ", ".join(f"'{w}'" for w in words)


def _hits(words) -> str:
    return " + ".join(
        f"floor((octet_length(lower(t)) - octet_length(replace(lower(t), '{w}', ''))) / {len(w.encode())})"
        for w in words)


RUNS = "ARRAY<STRUCT<cnt: INT, first: INT, w: STRING>>"


def _keep_best(top: str, k: int = 5) -> str:
    """SQL: add the current run (acc) to ``top`` and keep the best k by count, then first position."""
    run = "named_struct('cnt', acc.cnt, 'first', acc.first, 'w', acc.w)"
    merged = (f"slice(array_sort(array_append({top}, {run}), "
              "(a, b) -> CASE WHEN a.cnt != b.cnt THEN b.cnt - a.cnt ELSE a.first - b.first END), 1, " + str(k) + ")")
    beats = (f"acc.cnt > element_at({top}, -1).cnt OR (acc.cnt = element_at({top}, -1).cnt "
             f"AND acc.first < element_at({top}, -1).first)")
    return f"CASE WHEN size({top}) < {k} OR {beats} THEN {merged} ELSE {top} END"

DEFINITIONS = {
    "rating_tier": "(stars DOUBLE) RETURNS STRING RETURN CASE WHEN stars IS NULL THEN 'Unknown' "
                   "WHEN stars >= 4.5 THEN 'Excellent' WHEN stars >= 3.5 THEN 'Good' "
                   "WHEN stars >= 2.5 THEN 'Average' ELSE 'Poor' END",
    "weekend_flag": "(d STRING) RETURNS BOOLEAN RETURN "
                    "dayofweek(try_to_timestamp(d, 'yyyy-MM-dd HH:mm:ss')) IN (1, 7)",
    "lexicon_sentiment": f"(t STRING) RETURNS DOUBLE RETURN coalesce(try_divide(CAST(({_hits(POSITIVE_WORDS)}) "
                         f"AS DOUBLE), CAST(({_hits(POSITIVE_WORDS)}) + ({_hits(NEGATIVE_WORDS)}) AS DOUBLE)), 0.5D)",
    "length_score": "(t STRING) RETURNS DOUBLE RETURN "
                    "coalesce(least(greatest((length(t) - 10) / 490.0D, 0.0D), 1.0D), 0.0D)",
    "hashtags": "(t STRING) RETURNS ARRAY<STRING> RETURN "
                "transform(regexp_extract_all(coalesce(t, ''), '(?U)#(\\\\w+)', 1), x -> lower(x))",
    "top_keywords": "(t STRING) RETURNS STRING RETURN aggregate(array_sort(transform(filter("
                    "regexp_extract_all(lower(coalesce(t, '')), '(?U)\\\\b[a-z]{4,}\\\\b', 0), "
                    f"w -> NOT array_contains(array({_quoted(KEYWORD_STOP_WORDS)}), w)), "
                    "(w, i) -> named_struct('w', w, 'i', i))), "
                    f"named_struct('w', CAST(NULL AS STRING), 'cnt', 0, 'first', 0, 'top', CAST(array() AS {RUNS})), "
                    "(acc, x) -> CASE WHEN acc.w = x.w THEN named_struct('w', acc.w, 'cnt', acc.cnt + 1, "
                    "'first', acc.first, 'top', acc.top) ELSE named_struct('w', x.w, 'cnt', 1, 'first', x.i, "
                    f"'top', CASE WHEN acc.w IS NULL THEN acc.top ELSE {_keep_best('acc.top')} END) END, "
                    f"acc -> array_join(transform(CASE WHEN acc.w IS NULL THEN acc.top ELSE {_keep_best('acc.top')} "
                    "END, r -> r.w), ', '))",
}


def register_review_functions(spark: SparkSession) -> list[str]:
    """Register the review functions for SQL in this session; returns their names."""
    for name, body in DEFINITIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(DEFINITIONS)
