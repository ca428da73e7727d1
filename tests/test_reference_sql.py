"""Each job against reference SQL stating what it returns, on the sf0.01 tables."""

import pytest

from tests.compare import assert_same
from trailmetrics.plans import batch, calls, catalog, movies, recommend, search, web

CASES = [
    (batch.load_traffic, batch.LOADED_TRAFFIC_SQL),
    (batch.traffic_totals, batch.TRAFFIC_TOTALS_SQL),
    (batch.top_traffic, batch.TOP_TRAFFIC_SQL),
    (batch.sort_traffic_by_prefix, batch.TRAFFIC_BY_PREFIX_SQL),
    (batch.word_count, batch.WORD_COUNT_WHITESPACE_SQL),
    (batch.term_document_counts, batch.TERM_DOCUMENT_COUNTS_SQL),
    (batch.inverted_index, batch.INVERTED_INDEX_SQL),
    (batch.count_by_line_key, batch.LINE_KEY_COUNTS_SQL),
    (batch.join_orders_products, batch.ORDERS_WITH_PRODUCTS_SQL),
    (batch.broadcast_lookup, batch.ORDER_ROWS_WITH_NAMES_SQL),
    (batch.sort_order_lines, batch.SORTED_ORDER_LINES_SQL),
    (batch.route_by_keyword, batch.KEYWORD_ROUTES_SQL),
    (batch.clean_log_lines, batch.LONG_LOG_LINES_SQL),
    (search.load_search_log, search.LOADED_SEARCHES_SQL),
    (search.keyword_counts, search.KEYWORD_COUNTS_SQL),
    (search.top_keywords, search.TOP_KEYWORDS_SQL),
    (search.clicks_per_user_query, search.CLICKS_PER_USER_QUERY_SQL),
    (search.click_count_summary, search.CLICK_SUMMARY_SQL),
    (search.searches_per_hour, search.SEARCHES_PER_HOUR_SQL),
    (catalog.item_rating_counts, catalog.RATING_COUNTS_SQL),
    (catalog.monthly_rating_counts, catalog.MONTHLY_RATING_COUNTS_SQL),
    (catalog.item_average_scores, catalog.AVERAGE_SCORES_SQL),
    (catalog.rating_histogram, catalog.RATING_HISTOGRAM_SQL),
    (catalog.hot_items, catalog.HOT_ITEMS_SQL),
    (catalog.most_rated_items, catalog.MOST_RATED_SQL),
    (catalog.load_products, catalog.LOADED_PRODUCTS_SQL),
    (catalog.search_items_by_name, catalog.PRODUCTS_BY_NAME_SQL),
    (catalog.stream_extract_ratings_batch, catalog.STREAMED_RATINGS_SQL),
    (catalog.upsert_ratings, catalog.UPSERTED_RATINGS_SQL),
    (catalog.delete_by_keys, catalog.RATINGS_OF_LISTED_PRODUCTS_SQL),
    (catalog.lookup_by_keys, catalog.RATINGS_RATED_AGAIN_SQL),
    (catalog.user_rated_items, catalog.USER_RATED_ITEMS_SQL),
    (catalog.recent_ratings, catalog.RECENT_RATINGS_SQL),
    (calls.load_calls, calls.LOADED_CALLS_SQL),
    (calls.mirror_calls, calls.MIRRORED_CALLS_SQL),
    (calls.call_totals, calls.CALL_TOTALS_SQL),
    (calls.monthly_call_report, calls.MONTHLY_CALL_REPORT_SQL),
    (movies.newest_movies, movies.NEWEST_MOVIES_SQL),
    (movies.top_items_by_category, movies.GENRE_CHARTS_SQL),
    (movies.append_item_tags, movies.MOVIE_TAG_TEXT_SQL),
    (movies.fuzzy_category_search, movies.FUZZY_GENRE_MATCHES_SQL),
    (movies.text_search, movies.BM25_SEARCH_SQL),
    (web.normalize_regions, web.REGION_SPLIT_SQL),
    (web.ip_ranges_for_place, web.BEIJING_RANGES_SQL),
    (recommend.cooccurrence_similarity, recommend.ITEM_COOCCURRENCE_SQL),
    (recommend.tag_tfidf, recommend.TAG_TFIDF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)
