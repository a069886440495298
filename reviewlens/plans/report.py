"""Whole jobs: the batch report, the export clean-up, search export and the CSV report."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.columns import review_time
from reviewlens.operators.prepare import materialize_distinct_reviews
from reviewlens.plans import advanced, core, quality
from reviewlens.session import checkpointed
from reviewlens.sinks import files, search
from reviewlens.sources import export_csv, json_lines

# The analyses of the batch report, each a function of (businesses, reviews) and its own parameters.
BATCH_ANALYSES: dict[str, Callable[..., DataFrame]] = {
    "top_selling": lambda b, r, **own: core.top_selling(r, b, **own),
    "diverse_stores": lambda b, r, **own: core.diverse_stores(b, **own),
    "best_rated": core.best_rated,
    "most_positive": core.most_positive,
    "monthly_activity": lambda b, r, **own: core.monthly_activity(r, **own),
    "top_categories": core.top_categories,
    "store_stats": core.store_stats,
    "trending_businesses": lambda b, r, **own: advanced.trending_businesses(r, b, **own),
    "category_city_cells": advanced.category_city_cells,
    "user_engagement": lambda b, r, **own: advanced.user_engagement(r, **own),
}
# What the analyses read of a review beside its id.
REVIEW_FIGURES = ("user_id", "business_id", "stars", "useful", "date")


def batch_report(spark: SparkSession, inputs: dict[str, DataFrame | None], out_dir: str,
                 formats: tuple[str, ...] = ("parquet",), analyses: Iterable[str] = tuple(BATCH_ANALYSES),
                 parameters: dict[str, dict] | None = None, reviews_table: str | None = None, buckets: int = 64) -> DataFrame:
    """Validate the inputs, run the analyses, write each result (overwriting) and report row counts.

    ``inputs`` holds businesses, reviews and optionally reviewers (None when
    absent); null keys stop the job. ``parameters`` has keyword arguments by analysis. With
    ``reviews_table``, reviews are de-duplicated once into a table of ``buckets`` files
    under ``out_dir`` and every analysis reads it. Results are always written
    as Parquet, from which other ``formats`` and the counts are taken.
    """
    for fmt in formats:
        if fmt not in files.FORMATS:
            raise ValueError(f"unknown output format {fmt!r}")
    b, r, u = inputs["businesses"], inputs["reviews"], inputs.get("reviewers")
    checks = quality.require_valid(quality.validate_tables(b, r, u).cache())
    counts = [(row.table_name, "input", row.row_count) for row in checks.collect()]
    checks.unpersist()
    if reviews_table is not None:
        r = materialize_distinct_reviews(r, REVIEW_FIGURES, f"{out_dir}/_distinct_reviews", reviews_table, buckets)
    for name in analyses:
        files.write_result(BATCH_ANALYSES[name](b, r, **(parameters or {}).get(name, {})), f"{out_dir}/{name}/parquet")
        written = spark.read.parquet(f"{out_dir}/{name}/parquet")
        for fmt in set(formats) - {"parquet"}:
            files.write_result(written, f"{out_dir}/{name}/{fmt}", fmt)
        counts.append((name, "result", written.count()))
    return spark.createDataFrame(counts, "name string, kind string, row_count long")


# The item, amount and rating that stand for a row of each result in the report from JSON lines.
LINE_FIGURES = {
    "top_selling": ("business_id", "recent_review_count", "avg_rating"),
    "diverse_stores": ("business_id", "category_count", "stars"),
    "best_rated": ("business_id", "total_reviews", "avg_review_stars"),
    "most_positive": ("business_id", "positive_review_count", "avg_positive_rating"),
    "monthly_activity": ("format_string('%04d-%02d', year, month)", "review_count", "null"),
    "top_categories": ("category", "total_reviews", "null"),
    "store_stats": ("business_id", "actual_review_count", "actual_avg_stars"),
}


def json_lines_report(lines: DataFrame, businesses: DataFrame, reviewers: DataFrame | None, out_dir: str,
                      formats: tuple[str, ...] = ("parquet",), parameters: dict[str, dict] | None = None) -> DataFrame:
    """The core analyses over raw JSON lines of reviews: analysis, item, amount and rating of each result row.

    Of lines with the same review_id the first counts; lines without a review_id or business_id are
    left out. Malformed lines, the results and their row counts are written below ``out_dir``.
    """
    spark = lines.sparkSession
    files.write_result(json_lines.malformed_lines(lines), f"{out_dir}/malformed_lines")
    good = json_lines.tolerant_json_scan(lines).where("review_id is not null and business_id is not null")
    fields = [F.col(c) for c in good.columns if c not in ("file_name", "line_number", "review_id", "text")]
    first = good.groupBy("review_id").agg(F.min_by(F.struct(*fields), F.struct("file_name", "line_number")).alias("r"))
    reviews = checkpointed(first.select("review_id", "r.*"))  # the lines are parsed once for all analyses
    counts = batch_report(spark, {"businesses": businesses, "reviews": reviews, "reviewers": reviewers}, out_dir, formats,
                          LINE_FIGURES, parameters)
    files.write_result(counts, f"{out_dir}/row_counts")
    parts = [spark.read.parquet(f"{out_dir}/{name}/parquet").selectExpr(
        f"'{name}' as analysis", f"{item} as item", f"cast({amount} as bigint) as amount", f"cast({rating} as double) as rating")
        for name, (item, amount, rating) in LINE_FIGURES.items()]
    return functools.reduce(DataFrame.unionByName, parts)


def clean_and_conform_export(export: DataFrame, csv_path: str) -> tuple[DataFrame, DataFrame]:
    """Canonical column names for the export, written as header CSV; returns (rows, null profile).

    The rows returned are read back from the CSV, so they show what the file
    holds; the profile has the null counts before and after, per column.
    """
    conformed = export_csv.conform_export(export)
    files.write_result(conformed, csv_path, "csv")
    back = export_csv.read_csv_table(conformed.sparkSession, csv_path, conformed.schema)
    before = quality.null_profile(export).select(F.lit("before").alias("stage"), "*")
    after = quality.null_profile(back).select(F.lit("after").alias("stage"), "*")
    return back, before.unionByName(after)


def search_results(reviews: DataFrame, businesses: DataFrame) -> dict[str, tuple[DataFrame, DataFrame]]:
    """By index: the monthly, category and top-selling results and their documents with stable ids."""
    monthly, categories = core.monthly_activity(reviews), core.top_categories(businesses, reviews)
    selling = core.top_selling(reviews, businesses)
    return {
        "reviews_monthly": (monthly, search.monthly_documents(monthly)),
        "reviews_categories": (categories, search.keyed_documents(categories, "reviews_categories", "category")),
        "reviews_top_selling": (selling, search.keyed_documents(selling, "reviews_top_selling", "business_id")),
    }


def export_results(results: dict[str, tuple[DataFrame, DataFrame]], sink, overwrite: bool = False) -> dict[str, int]:
    """Creates each index with a mapping from its result's columns and upserts the documents, or with
    ``overwrite`` replaces what the index holds; returns the documents sent per index."""
    sent = {}
    for index, (result, docs) in results.items():
        sink.create(index, search.mapping_for(result.schema, ["date_string"] if index.endswith("monthly") else []), overwrite)
        sent[index] = sink.send(search.bulk_lines(docs)).get(index, 0)
    return sent


def results_as_of(reviews: DataFrame, businesses: DataFrame, day: str) -> dict[str, tuple[DataFrame, DataFrame]]:
    """By index: top sellers, categories and store statistics from the reviews up to ``day``, and their documents."""
    known = reviews.where(F.to_date(review_time("date")) <= F.lit(day).cast("date"))
    results = {"reviews_top_selling": (core.top_selling(known, businesses, day), "business_id"),
               "reviews_categories": (core.top_categories(businesses, known), "category"),
               "store_stats": (core.store_stats(businesses, known), "business_id")}
    return {index: (result, result.select(F.lit(index).alias("index"), F.col(key).alias("doc_id"),
                                          F.to_json(F.struct(*result.columns)).alias("doc")))
            for index, (result, key) in results.items()}


def refresh_search_index(reviews: DataFrame, businesses: DataFrame, sink, before: str, after: str) -> DataFrame:
    """Replaces the export as of the day ``before`` by that of ``after`` and reports each document's change."""
    changes = None
    states = []
    for day in (before, after):
        results = results_as_of(reviews, businesses, day)
        export_results(results, sink, overwrite=True)
        states.append({index: sink.read(index) for index in results})
    for index, new in states[1].items():
        old = states[0][index].select("index", "doc_id", F.col("doc").alias("old"))
        both = old.join(new, ["index", "doc_id"], "full_outer")
        change = (F.when(F.col("old").isNull(), "added").when(F.col("doc").isNull(), "removed")
                   .when(F.col("old") == F.col("doc"), "unchanged").otherwise("changed"))
        both = both.select("index", "doc_id", change.alias("change"), "doc")
        changes = both if changes is None else changes.unionByName(both)
    return changes


def bulk_index_lines(businesses: DataFrame, reviews: DataFrame, index: str = "store_stats") -> DataFrame:
    stats = core.store_stats(businesses, reviews)
    docs = stats.select(F.lit(index).alias("index"), F.col("business_id").alias("doc_id"),
                        F.to_json(F.struct(*stats.columns)).alias("doc"))
    return search.bulk_lines(docs).drop("index")


def reviews_from_export(typed_export: DataFrame) -> DataFrame:
    """The review table carried by the typed export (dates written back in the review format)."""
    return typed_export.select(
        "review_id", F.col("reviewer_id").alias("user_id"), "business_id",
        F.col("review_stars").alias("stars"), F.col("review_useful").alias("useful"),
        F.lit(None).cast("long").alias("funny"), F.lit(None).cast("long").alias("cool"),
        F.col("review_text").alias("text"),
        F.date_format("review_date", "yyyy-MM-dd HH:mm:ss").alias("date"))


CSV_ANALYSES = ("top_selling", "diverse_stores", "best_rated", "most_positive", "monthly_activity",
                "top_categories", "store_stats_all_businesses")


def csv_report_to_index(export: DataFrame, businesses: DataFrame, reviewers: DataFrame | None,
                        sink) -> DataFrame:
    """Cast and validate exported tables, run seven analyses and publish each to its index."""
    reviews = reviews_from_export(export_csv.typed_csv_scan(export))
    quality.require_valid(quality.validate_tables(businesses, reviews, reviewers))
    results = {
        "top_selling": core.top_selling(reviews, businesses),
        "diverse_stores": core.diverse_stores(businesses),
        "best_rated": core.best_rated(businesses, reviews),
        "most_positive": core.most_positive(businesses, reviews),
        "monthly_activity": core.monthly_activity(reviews),
        "top_categories": core.top_categories(businesses, reviews),
        "store_stats_all_businesses": core.store_stats_all_businesses(businesses, reviews),
    }
    ids = {"monthly_activity": None, "top_categories": "category"}
    rows = []
    for name, result in results.items():
        index = f"reviews_{name}"
        if name == "monthly_activity":
            docs = search.monthly_documents(result, index)
        else:
            docs = search.keyed_documents(result, index, ids.get(name, "business_id"))
        rows += export_results({index: (result, docs)}, sink).items()
    return export.sparkSession.createDataFrame(rows, "index string, documents long")


def csv_report_job(spark: SparkSession, export_path: str, businesses_path: str, reviewers_path: str | None,
                   index_root: str) -> DataFrame:
    """Whole CSV job: read the exported header-CSV tables under fixed schemas, then
    :func:`csv_report_to_index` into the offline index folder ``index_root``."""
    from reviewlens import schemas

    export = export_csv.read_csv_table(spark, export_path, schemas.REVIEW_EXPORT)
    businesses = export_csv.read_csv_table(spark, businesses_path, schemas.BUSINESS)
    reviewers = export_csv.read_csv_table(spark, reviewers_path, schemas.USER) if reviewers_path else None
    return csv_report_to_index(export, businesses, reviewers, search.FolderIndex(spark, index_root))
