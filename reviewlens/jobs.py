"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

These are the entry points a scheduler or ``spark-submit`` wrapper calls; they
read the tables under their fixed schemas and hand DataFrames to the analyses.
Parameters default to the values the service reports with.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from reviewlens.plans import advanced, core, corpus, dashboards, enrichment, explore, listings, models, network, recommend, related, report, text_mining
from reviewlens.plans import quality
from reviewlens.sources import api, export_csv, json_lines, messages
from reviewlens.session import dataset_tag, path_exists, work_path
from reviewlens.sinks import search
from reviewlens.sources import tables as T
from reviewlens.streaming import current_tables, source

AS_OF = "2024-12-31"


def top_selling(spark: SparkSession, folder: str, as_of: str = AS_OF, days: int = 90,
                top_n: int = 10) -> DataFrame:
    return core.top_selling(T.reviews(spark, folder), T.businesses(spark, folder), as_of, days, top_n)


def diverse_stores(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    return core.diverse_stores(T.businesses(spark, folder), top_n)


def best_rated(spark: SparkSession, folder: str, min_reviews: int = 50, top_n: int = 10) -> DataFrame:
    return core.best_rated(T.businesses(spark, folder), T.reviews(spark, folder), min_reviews, top_n)


def most_positive(spark: SparkSession, folder: str, threshold: float = 4, top_n: int = 10) -> DataFrame:
    return core.most_positive(T.businesses(spark, folder), T.reviews(spark, folder), threshold, top_n)


def monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    return core.monthly_activity(T.reviews(spark, folder))


def top_categories(spark: SparkSession, folder: str, top_n: int = 20) -> DataFrame:
    return core.top_categories(T.businesses(spark, folder), T.reviews(spark, folder), top_n)


def store_stats(spark: SparkSession, folder: str) -> DataFrame:
    return core.store_stats(T.businesses(spark, folder), T.reviews(spark, folder))


def store_stats_all_businesses(spark: SparkSession, folder: str) -> DataFrame:
    return core.store_stats_all_businesses(T.businesses(spark, folder), T.reviews(spark, folder))


def business_category_rows(spark: SparkSession, folder: str) -> DataFrame:
    return core.business_category_rows(T.businesses(spark, folder))


def trending_businesses(spark: SparkSession, folder: str, as_of: str = AS_OF, window_days: int = 90,
                        top_n: int = 10) -> DataFrame:
    return advanced.trending_businesses(T.reviews(spark, folder), T.businesses(spark, folder), as_of,
                                        window_days, 30, top_n)


def business_weekly_series(spark: SparkSession, folder: str) -> DataFrame:
    return advanced.business_weekly_series(T.reviews(spark, folder))


def category_city_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return advanced.category_city_matrix(T.businesses(spark, folder), T.reviews(spark, folder))


def category_city_cells(spark: SparkSession, folder: str) -> DataFrame:
    return advanced.category_city_cells(T.businesses(spark, folder), T.reviews(spark, folder))


def category_city_summary(spark: SparkSession, folder: str) -> DataFrame:
    return advanced.category_city_summary(T.businesses(spark, folder), T.reviews(spark, folder))


def best_category_per_city(spark: SparkSession, folder: str) -> DataFrame:
    return advanced.best_category_per_city(T.businesses(spark, folder), T.reviews(spark, folder))


def best_city_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return advanced.best_city_per_category(T.businesses(spark, folder), T.reviews(spark, folder))


def user_engagement(spark: SparkSession, folder: str, as_of: str = AS_OF, lookback_days: int = 180) -> DataFrame:
    return advanced.user_engagement(T.reviews(spark, folder), as_of, lookback_days)


def review_cadence(spark: SparkSession, folder: str) -> DataFrame:
    return advanced.review_cadence(T.reviews(spark, folder))


def user_patterns(spark: SparkSession, folder: str, min_reviews: int = 10, top_n: int = 10) -> DataFrame:
    return advanced.user_patterns(T.reviews(spark, folder), min_reviews, top_n)


def top_users(spark: SparkSession, folder: str, min_reviews: int = 50, top_n: int = 10) -> DataFrame:
    return dashboards.top_users(T.reviews(spark, folder), T.reviewers(spark, folder), min_reviews, top_n)


def category_trends(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.category_trends(T.businesses(spark, folder), T.reviews(spark, folder))


def hidden_gems(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.hidden_gems(T.businesses(spark, folder))


def geographic_distribution(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    return dashboards.geographic_distribution(T.businesses(spark, folder), top_n)


def seasonal_trends(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.seasonal_trends(T.reviews(spark, folder), T.businesses(spark, folder))


def dashboard_terms(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.dashboard_terms(T.reviews(spark, folder), T.businesses(spark, folder))


def distinct_reviewers_approx(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.distinct_reviewers_approx(T.reviews(spark, folder), T.businesses(spark, folder))


def popular_top_rated(spark: SparkSession, folder: str) -> DataFrame:
    return explore.popular_top_rated(T.businesses(spark, folder))


def top_rated_categories(spark: SparkSession, folder: str) -> DataFrame:
    return explore.top_rated_categories(T.businesses(spark, folder))


def reviews_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return explore.reviews_per_year(T.reviews(spark, folder))


def business_reviews_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return explore.business_reviews_per_year(T.reviews(spark, folder), T.businesses(spark, folder))


def bad_review_categories(spark: SparkSession, folder: str, n: int = 15) -> DataFrame:
    return explore.bad_review_categories(T.reviews(spark, folder), T.businesses(spark, folder), n)


def enrich_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return enrichment.enrich_reviews(T.reviews(spark, folder))


def review_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return enrichment.review_hashtags(T.reviews(spark, folder))


def normalize_city_state(spark: SparkSession, folder: str) -> DataFrame:
    return enrichment.normalize_city_state(T.businesses(spark, folder))


def sql_review_functions(spark: SparkSession, folder: str) -> DataFrame:
    return enrichment.sql_review_functions(spark, T.reviews(spark, folder))


def tolerant_json_scan(spark: SparkSession, folder: str) -> DataFrame:
    return json_lines.tolerant_json_scan(T.read_table(spark, folder, "review_dump_lines"))


def typed_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    return export_csv.typed_csv_scan(T.read_table(spark, folder, "review_export"))


def parse_export_dates(spark: SparkSession, folder: str) -> DataFrame:
    return export_csv.parse_export_dates(T.read_table(spark, folder, "review_export"))


def decode_review_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.decode_records(messages.read_messages(spark, T.table_path(folder, "review_messages")), "review")


def ingest_api_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return api.ingest_api_payloads(T.read_table(spark, folder, "api_payloads"))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_profile(T.reviews(spark, folder))


def validate_tables(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_tables(T.businesses(spark, folder), T.reviews(spark, folder),
                                   T.reviewers(spark, folder, optional=True))


def publish_table_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.encode_messages(T.reviews(spark, folder), "review")


def sample_reviews(spark: SparkSession, folder: str, rate: float = 0.4, seed: int = 42) -> DataFrame:
    return corpus.sample_reviews(T.reviews(spark, folder), rate, seed)


def dedup_review_text(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.dedup_review_text(T.reviews(spark, folder))


def stratified_split(spark: SparkSession, folder: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    return corpus.stratified_split(T.reviews(spark, folder), test, seed)


def random_split(spark: SparkSession, folder: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    return corpus.random_split(T.reviews(spark, folder), test, seed)


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.label_distribution(corpus.stratified_split(T.reviews(spark, folder)))


def build_training_corpus(spark: SparkSession, folder: str, write: bool = True) -> DataFrame:
    """Builds the corpus, writes train and test sets to the shared folder and returns the rows."""
    built = corpus.build_training_corpus(T.reviews(spark, folder))
    if not write:
        return built
    path = work_path(spark, "corpus", dataset_tag(folder))
    corpus.write_corpus(built, path)
    return spark.read.parquet(path).select("review_id", "review", "label", "split")


def review_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return text_mining.review_tokens(T.reviews(spark, folder))


def review_term_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    return text_mining.review_term_tfidf(T.reviews(spark, folder))


def fit_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return text_mining.fit_vocabulary(T.reviews(spark, folder))


def token_table(spark: SparkSession, folder: str) -> DataFrame:
    return text_mining.token_table(T.reviews(spark, folder), T.read_table(spark, folder, "token_dictionary"))


def token_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return text_mining.token_count_histogram(T.reviews(spark, folder))


def entity_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return text_mining.entity_frequency(token_table(spark, folder))


def top_bad_review_terms(spark: SparkSession, folder: str) -> DataFrame:
    return text_mining.top_bad_review_terms(token_table(spark, folder))


def valence_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return text_mining.valence_sentiment(T.reviews(spark, folder), T.read_table(spark, folder, "valence_lexicon"))


def _model_path(spark: SparkSession, folder: str, name: str) -> str:
    return work_path(spark, "models", name, dataset_tag(folder))


def train_three_class_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.train_three_class_model(T.reviews(spark, folder), _model_path(spark, folder, "three_class"))


def train_binary_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.train_binary_model(T.reviews(spark, folder), _model_path(spark, folder, "binary"))


def binary_model(spark: SparkSession, folder: str):
    """The saved binary model of this input folder, trained first when none is saved yet."""
    from pyspark.ml import PipelineModel

    path = _model_path(spark, folder, "binary")
    if not path_exists(spark, path):
        train_binary_model(spark, folder).collect()
    return PipelineModel.load(path)


def score_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return models.score_reviews(binary_model(spark, folder), T.reviews(spark, folder))


def lexicon_score_auc(spark: SparkSession, folder: str) -> DataFrame:
    return models.lexicon_score_auc(T.reviews(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return models.confusion_matrix(T.reviews(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return models.classification_report(models.confusion_matrix(T.reviews(spark, folder)))


def batch_report(spark: SparkSession, folder: str, formats: tuple[str, ...] = ("parquet",),
                 parameters: dict[str, dict] | None = None, buckets: int = 64) -> DataFrame:
    """Whole batch job: read the three tables, run the ten analyses, write and count every result."""
    inputs = {"businesses": T.businesses(spark, folder), "reviews": T.reviews(spark, folder),
              "reviewers": T.reviewers(spark, folder, optional=True)}
    tag = dataset_tag(folder)
    return report.batch_report(spark, inputs, work_path(spark, "batch_report", tag), formats, parameters=parameters,
                               reviews_table=f"reviewlens_reviews_{tag}", buckets=buckets)


def batch_report_from_json(spark: SparkSession, folder: str, formats: tuple[str, ...] = ("parquet",),
                           parameters: dict[str, dict] | None = None, buckets: int = 64) -> DataFrame:
    """The batch report over the service's JSON dumps: business.json, review.json and, if there, user.json."""
    inputs = json_lines.load_json_tables(spark, *[f"{folder}/{name}.json" for name in ("business", "review", "user")])
    tag = dataset_tag(folder)
    return report.batch_report(spark, inputs, work_path(spark, "batch_report", tag), formats, parameters=parameters,
                               reviews_table=f"reviewlens_reviews_{tag}", buckets=buckets)


def json_lines_report(spark: SparkSession, folder: str, formats: tuple[str, ...] = ("parquet",),
                      parameters: dict[str, dict] | None = None) -> DataFrame:
    """The core analyses over the raw lines of the review dump, tolerating malformed ones."""
    own = {"top_selling": {"as_of": AS_OF}, "best_rated": {"min_reviews": 10}} if parameters is None else parameters
    return report.json_lines_report(T.read_table(spark, folder, "review_dump_lines"), T.businesses(spark, folder),
                                    T.reviewers(spark, folder, optional=True),
                                    work_path(spark, "json_lines_report", dataset_tag(folder)), formats, own)


def dashboard_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Four panels: businesses by city, places by state, months by category, and a category-city heat map."""
    panels = [dashboards.Panel("businesses", "name", 10, "city", 5), dashboards.Panel("places", "city", 15, "state", 5),
              dashboards.Panel("months", "month", None, "category", 10), dashboards.Panel("heatmap", "category", 10, "city", 10)]
    return dashboards.dashboard_panels(T.reviews(spark, folder), T.businesses(spark, folder), panels)


def clean_and_conform_export(spark: SparkSession, folder: str) -> DataFrame:
    rows, _profile = report.clean_and_conform_export(
        T.read_table(spark, folder, "review_export"), work_path(spark, "conformed_export", dataset_tag(folder)))
    return rows


def export_search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Upserts the monthly, category and top-selling documents into the offline index folder
    under the shared folder and returns the index contents (newest document per id)."""
    sink = search.FolderIndex(spark, work_path(spark, "search_index", dataset_tag(folder)))
    results = report.search_results(T.reviews(spark, folder), T.businesses(spark, folder))
    report.export_results(results, sink)
    return functools.reduce(DataFrame.unionByName, [sink.read(index) for index in results])


def refresh_search_index(spark: SparkSession, folder: str, before: str = "2024-09-30", after: str = AS_OF) -> DataFrame:
    """Fills the offline indexes as of one day, replaces them by a newer export and reports what changed."""
    sink = search.FolderIndex(spark, work_path(spark, "refreshed_index", dataset_tag(folder)))
    return report.refresh_search_index(T.reviews(spark, folder), T.businesses(spark, folder), sink, before, after)


def bulk_index_lines(spark: SparkSession, folder: str) -> DataFrame:
    return report.bulk_index_lines(T.businesses(spark, folder), T.reviews(spark, folder))


def tables_from_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Brings the current business, user and review tables up to date with the messages that have landed
    since the last run; returns the businesses."""
    path = work_path(spark, "current_tables", dataset_tag(folder))
    current_tables.update_tables(source.file_messages(spark, f"{folder.rstrip('/')}/review_messages*.parquet"), path)
    return current_tables.read_current(spark, path, "business")


def late_review_events(spark: SparkSession, folder: str) -> DataFrame:
    from reviewlens.streaming.events import late_review_events as late

    return late(messages.read_messages(spark, T.table_path(folder, "review_messages")))


def dump_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Good, blank and malformed line counts of the raw JSON-lines dump."""
    return json_lines.line_report(T.read_table(spark, folder, "review_dump_lines"))


def skipped_api_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """API responses that yield no document, counted by reason."""
    return api.skipped_payloads(T.read_table(spark, folder, "api_payloads"))


def corpus_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Rows left and removed at each training-corpus step."""
    return corpus.corpus_steps(T.reviews(spark, folder))


def export_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts per column of the review export before and after conforming it."""
    _rows, profile = report.clean_and_conform_export(
        T.read_table(spark, folder, "review_export"), work_path(spark, "conformed_export", dataset_tag(folder)))
    return profile


def train_binary_model_if_new_data(spark: SparkSession, folder: str) -> DataFrame | None:
    """Retrain the binary model only when the review input changed after the last training.

    The newest modification time of the review files is stored beside the
    model; a scheduler can call this daily and it trains only when new data
    has landed. Returns the training report, or None when nothing changed.
    """
    from pyspark.sql import functions as F

    path = _model_path(spark, folder, "binary")
    marker = f"{path}_input_version"
    newest = (spark.read.parquet(T.table_path(folder, "reviews"))
              .select(F.max("_metadata.file_modification_time").cast("long").alias("v")).first().v)
    if path_exists(spark, marker) and spark.read.parquet(marker).first().v >= newest:
        return None
    trained = train_binary_model(spark, folder)
    rows = trained.collect()
    spark.createDataFrame([(newest,)], "v long").write.mode("overwrite").parquet(marker)
    return spark.createDataFrame(rows, trained.schema)


def reviewer_network(spark: SparkSession, folder: str) -> DataFrame:
    return network.reviewer_network(T.reviewers(spark, folder))


def recommend_businesses(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    return recommend.recommend_businesses(T.reviews(spark, folder), T.businesses(spark, folder), top_n)


def corpus_label_report(spark: SparkSession, folder: str) -> DataFrame:
    """Label counts and shares of the finished training corpus."""
    return corpus.label_distribution(corpus.build_training_corpus(T.reviews(spark, folder)), digits=1).withColumnRenamed("count", "review_count")


def nearby_rivals(spark: SparkSession, folder: str) -> DataFrame:
    return related.nearby_rivals(T.businesses(spark, folder))


def also_reviewed(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    return related.also_reviewed(T.reviews(spark, folder), T.businesses(spark, folder), top_n)


def listing_search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Upserts one document per business into the offline index of listings and returns them."""
    sink = search.FolderIndex(spark, work_path(spark, "listing_index", dataset_tag(folder)))
    return listings.publish_listings(T.businesses(spark, folder), T.reviews(spark, folder), sink)


def review_listing_history(spark: SparkSession, folder: str) -> DataFrame:
    return listings.review_listing_history(messages.read_messages(spark, T.table_path(folder, "review_messages")), T.businesses(spark, folder))


def live_store_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Store figures of the loaded tables and all messages so far, of which only those landed since the last run are read."""
    path = work_path(spark, "live_tables", dataset_tag(folder))
    current_tables.update_tables(source.file_messages(spark, f"{folder.rstrip('/')}/review_messages*.parquet"), path,
                                 fields={"review": listings.REVIEW_FIELDS, "business": listings.LISTING_FIELDS})
    return listings.live_store_stats(T.reviews(spark, folder), T.businesses(spark, folder),
                                     *[current_tables.read_current(spark, path, topic) for topic in ("review", "business")])
