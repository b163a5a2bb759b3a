"""Check that each query expressible in SQL returns the same rows as its SQL does in DuckDB."""

import pytest

from moodmill.plans import (
    books,
    cleaning,
    customers,
    evaluation,
    features,
    feed,
    post_store,
    ratings,
    scoring,
    streams,
    training,
    weather,
)
from tests.support import assert_same_rows, run_sql

STATEMENTS = {
    training.hashed_bayes_model: training.HASHED_PARAMETERS_SQL,
    training.presence_bayes_model: training.PRESENCE_PARAMETERS_SQL,
    training.most_telling_words: training.INFORMATIVE_WORDS_SQL,
    scoring.classify_test_posts: scoring.CLASSIFIED_TEST_POSTS_SQL,
    scoring.classify_test_posts_idf: scoring.IDF_PREDICTIONS_SQL,
    scoring.hashed_bayes_scores: scoring.HASHED_SCORES_SQL,
    scoring.vocabulary_bayes_scores: scoring.VOCABULARY_SCORES_SQL,
    scoring.sentiment_by_author: scoring.AUTHOR_SENTIMENT_SQL,
    evaluation.class_distribution: evaluation.CLASS_DISTRIBUTION_SQL,
    evaluation.overall_accuracy: evaluation.OVERALL_ACCURACY_SQL,
    evaluation.confusion_matrix: evaluation.CONFUSION_MATRIX_SQL,
    evaluation.classification_report: evaluation.CLASSIFICATION_REPORT_SQL,
    evaluation.threshold_effect: evaluation.THRESHOLD_EFFECT_SQL,
    evaluation.threshold_sweep: evaluation.THRESHOLD_SWEEP_SQL,
    evaluation.accuracy_by_topic: evaluation.ACCURACY_BY_TOPIC_SQL,
    evaluation.describe_scored_posts: evaluation.SCORE_STATISTICS_SQL,
    evaluation.compare_classifiers: evaluation.CLASSIFIER_COMPARISON_SQL,
    features.build_vocabulary: features.VOCABULARY_SQL,
    features.top_vocabulary_list: features.TOP_VOCABULARY_SQL,
    features.presence_features: features.PRESENCE_FEATURES_SQL,
    features.hashed_term_counts: features.HASHED_COUNTS_SQL,
    features.count_vectors: features.COUNT_VECTORS_SQL,
    features.idf_weights: features.IDF_WEIGHTS_SQL,
    features.tfidf_vectors: features.TFIDF_VECTORS_SQL,
    features.label_index_table: features.LABEL_INDEX_SQL,
    cleaning.strip_post_markup: cleaning.PLAIN_POSTS_SQL,
    cleaning.mask_post_text: cleaning.MASKED_POSTS_SQL,
    cleaning.clean_posts: cleaning.CLEAN_POSTS_SQL,
    cleaning.clean_posts_light: cleaning.LIGHT_POSTS_SQL,
    feed.flatten_feed_posts: feed.FLAT_POSTS_SQL,
    feed.search_posts: feed.SEARCH_RESULTS_SQL,
    feed.transliterate_posts: feed.ASCII_POSTS_SQL,
    feed.hashtag_sentiment: feed.HASHTAG_SENTIMENT_SQL,
    streams.stream_filter_posts: streams.SUBSCRIBED_POSTS_SQL,
    streams.stream_relay_posts: streams.RELAYED_LINES_SQL,
    streams.stream_parse_relay_lines: streams.PARSED_LINES_SQL,
    streams.stream_classify_store: streams.RELAY_STORE_SQL,
    streams.stream_feed_to_store: streams.FEED_STORE_SQL,
    streams.stream_minute_summary: streams.MINUTE_SUMMARY_SQL,
    streams.stream_keyword_sentiment_hourly: streams.KEYWORD_HOURS_SQL,
    streams.stream_unknown_words: streams.UNKNOWN_WORDS_SQL,
    post_store.search_classify_store: post_store.SEARCH_STORE_SQL,
    post_store.merge_search_into_store: post_store.MERGED_STORE_SQL,
    post_store.export_store_csv: post_store.EXPORTED_STORE_SQL,
    customers.find_customers_by_address: customers.AT_ADDRESS_SQL,
    customers.find_customers_address_after: customers.ADDRESS_AFTER_SQL,
    customers.find_customers_address_pattern: customers.ADDRESS_PATTERN_SQL,
    customers.drop_customer_address: customers.WITHOUT_ADDRESS_SQL,
    customers.limit_customers: customers.FIRST_FIVE_SQL,
    customers.find_first_customer: customers.FIRST_CUSTOMER_SQL,
    customers.sort_customers_by_name: customers.RANKS_BY_NAME_SQL,
    customers.insert_customers_with_ids: customers.AFTER_INSERT_WITH_IDS_SQL,
    customers.rejected_customer_writes: customers.REJECTED_WRITES_SQL,
    customers.upsert_customers: customers.AFTER_UPSERT_SQL,
    customers.stream_upsert_customers: customers.AFTER_STREAMED_UPSERT_SQL,
    customers.delete_one_customer: customers.AFTER_DELETE_ONE_SQL,
    customers.delete_many_customers: customers.AFTER_DELETE_MANY_SQL,
    customers.update_one_customer: customers.AFTER_UPDATE_ONE_SQL,
    customers.update_many_customers: customers.AFTER_UPDATE_MANY_SQL,
    ratings.load_ratings: ratings.VALID_RATINGS_SQL,
    ratings.load_movie_titles: ratings.MOVIE_TITLES_SQL,
    ratings.ratings_histogram: ratings.RATINGS_HISTOGRAM_SQL,
    ratings.movie_average_ratings: ratings.MOVIE_AVERAGES_SQL,
    ratings.lowest_rated_movies: ratings.LOWEST_RATED_SQL,
    ratings.user_rating_history: ratings.USER_HISTORY_SQL,
    weather.load_weather_readings: weather.VALID_READINGS_SQL,
    weather.min_temperature_by_station: weather.MIN_TEMPERATURE_SQL,
    books.word_count: books.WORD_COUNT_SQL,
}

JOBS_WITH_LOOKUPS = [
    scoring.vocabulary_bayes_scores,
    features.presence_features,
    features.count_vectors,
    customers.insert_customers_with_ids,
    ratings.user_rating_history,
]


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_sql(data_dir, STATEMENTS[query])
    assert len(expected) > 0
    assert_same_rows(query(spark, data_dir), expected)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("query", JOBS_WITH_LOOKUPS)
def test_query_matches_reference_sql_without_broadcast_joins(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, STATEMENTS[query]))
