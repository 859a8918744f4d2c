"""Compare every query that has a SQL equivalent against DuckDB on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from papertone.plans import (
    formats,
    formats_sql,
    graphs,
    graphs_sql,
    harvests,
    harvests_sql,
    ingest,
    ingest_sql,
    learned,
    learned_sql,
    records,
    records_sql,
    sentiment,
    sentiment_sql,
    store,
    store_sql,
    streams,
    streams_sql,
    words,
    words_sql,
)
from tests.helpers import assert_same_table, run_sql
from tests.odd_tables import EdgeCaseTableGenerator, write_data_folder

EXPECTED_SQL = {
    ingest.dump_ingest: ingest_sql.DUMP_WORKS,
    ingest.backfill_ingest: ingest_sql.BACKFILL_WORKS,
    ingest.daily_ingest: ingest_sql.DAILY_WORKS,
    ingest.dump_rerun_replace: ingest_sql.REISSUED_DUMP_WORKS,
    ingest.backfill_resume: ingest_sql.RESUMED_HARVESTS,
    ingest.mixed_folder_import: ingest_sql.MIXED_WORKS,
    ingest.ingest_rejects: ingest_sql.REJECTED_INPUT,
    ingest.unwrap_api_pages: ingest_sql.RAW_PAGE_ITEMS,
    ingest.feeds_to_sentiment_chart: ingest_sql.SERIES_BY_FEED,
    ingest.feeds_to_word_cloud: ingest_sql.CLOUD_AFTER_FEEDS,
    ingest.feeds_to_shared_folder: ingest_sql.CURRENT_WORKS_OF_SHARED_FOLDER,
    harvests.cursor_harvest_audit: harvests_sql.CURSOR_ENDINGS,
    harvests.offset_harvest_audit: harvests_sql.OFFSET_RUNS,
    harvests.daily_catch_up_days: harvests_sql.CATCH_UP_DAYS,
    formats.read_dump: formats_sql.RAW_DUMP_ITEMS,
    formats.read_store: formats_sql.STORED_WORKS,
    formats.union_feeds: ingest_sql.MIXED_WORKS,
    formats.write_parquet_per_source: ingest_sql.DUMP_WORKS,
    formats.append_parquet: formats_sql.APPENDED_STORE,
    formats.append_csv: formats_sql.EXPORTED_WORKS,
    records.normalize_landed_records: records_sql.NORMALIZED_BY_FEED,
    records.normalize_dump: records_sql.NORMALIZED_DUMP,
    records.normalize_backfill: records_sql.NORMALIZED_BACKFILL,
    records.normalize_daily: records_sql.NORMALIZED_DAILY,
    records.first_title: records_sql.FIRST_TITLES,
    records.flatten_authors: records_sql.AUTHOR_LINES,
    records.strip_jats: records_sql.STRIPPED_ABSTRACTS,
    records.jats_paragraphs: records_sql.ABSTRACT_PARAGRAPHS,
    records.date_from_text: records_sql.DATES_FROM_TEXT,
    records.date_from_parts: records_sql.DATES_FROM_PARTS,
    records.date_from_iso: records_sql.DATES_FROM_ISO,
    records.filter_updated: records_sql.RECORDS_BY_UPDATE_DAY,
    records.abstract_rules_compared: records_sql.ABSTRACTS_BY_BOTH_RULES,
    records.date_rules_compared: records_sql.DATES_BY_ALL_RULES,
    records.field_completeness: records_sql.MISSING_FIELDS,
    records.item_key_census: records_sql.ITEM_KEYS,
    store.latest_works: store_sql.CURRENT_WORKS,
    store.store_upsert: store_sql.MERGED_WORKS,
    store.store_compact: store_sql.MONTHLY_CONTROL_TOTALS,
    store.work_version_history: store_sql.VERSION_HISTORY,
    store.ingest_counts: store_sql.BATCH_COUNTS,
    store.preview_works: store_sql.LOAD_PREVIEWS,
    store.feed_overlap: store_sql.SHARED_DOIS,
    store.arrival_lag: store_sql.ARRIVAL_LAGS,
    store.leftover_markup: store_sql.RESIDUAL_MARKUP,
    store.doi_spellings: store_sql.DOI_VARIANTS,
    sentiment.keyword_sentiment_chart: sentiment_sql.SENTIMENT_CHART,
    sentiment.answer_requests: sentiment_sql.ANSWER_LINES,
    sentiment.filter_created: sentiment_sql.WORKS_IN_RANGE,
    sentiment.filter_keyword: sentiment_sql.WORKS_WITH_KEYWORD,
    sentiment.keyword_search: sentiment_sql.PHRASE_MENTIONS,
    sentiment.score_sentiment: sentiment_sql.DATED_SCORES,
    sentiment.score_works: sentiment_sql.WORK_SCORES,
    sentiment.sentiment_series: sentiment_sql.DAILY_SERIES,
    sentiment.label_polarity: sentiment_sql.LABELLED_SERIES,
    sentiment.sort_series: sentiment_sql.SORTED_SERIES,
    sentiment.sentiment_by_grain: sentiment_sql.SERIES_BY_GRAIN,
    sentiment.sentiment_series_latest: sentiment_sql.SERIES_OF_CURRENT_WORKS,
    sentiment.word_day_sentiment: sentiment_sql.DAILY_WORD_SENTIMENT,
    sentiment.precomputed_sentiment_series: sentiment_sql.DAILY_SERIES,
    sentiment.sentiment_moving_mean: sentiment_sql.MOVING_MEAN,
    sentiment.keywords_against_corpus: sentiment_sql.KEYWORD_SHARES,
    sentiment.sentiment_restated: sentiment_sql.RESTATED_DAYS,
    sentiment.extreme_works: sentiment_sql.MONTHLY_EXTREMES,
    sentiment.sentiment_drivers: sentiment_sql.WORD_CONTRIBUTIONS,
    sentiment.words_by_sentiment: sentiment_sql.EXTREME_WORDS,
    sentiment.registrant_sentiment: sentiment_sql.REGISTRANT_SHARES,
    sentiment.author_sentiment: sentiment_sql.AUTHOR_SCORES,
    words.word_cloud: words_sql.WORD_CLOUD,
    words.tokenize: words_sql.WORD_POSITIONS,
    words.top_words: words_sql.TOP_WORDS,
    words.word_weights: words_sql.WORD_WEIGHTS,
    words.word_frequencies: words_sql.FREQUENCIES_BY_FIELD,
    words.word_counts_refresh: words_sql.RECOUNTED_WORDS,
    words.word_index: words_sql.WORD_INDEX,
    words.indexed_phrase_search: words_sql.CURRENT_PHRASE_MENTIONS,
    words.keyword_word_cloud: words_sql.KEYWORD_CLOUD,
    words.word_cloud_by_year: words_sql.YEARLY_CLOUDS,
    words.rising_words: words_sql.RISING_WORDS,
    words.phrase_cloud: words_sql.PHRASE_CLOUD,
    words.cloud_word_pairs: words_sql.CLOUD_PAIRS,
    words.stop_word_candidates: words_sql.STOP_WORD_CANDIDATES,
    streams.stream_daily_ingest: streams_sql.WORKS_OF_ALL_DAILY_PAGES,
    streams.stream_ingest: streams_sql.WORKS_OF_ALL_BACKFILL_PAGES,
    streams.stream_word_frequencies: streams_sql.CLOUD_OF_TITLES_AND_ABSTRACTS,
    streams.stream_word_cloud: words_sql.WORD_CLOUD,
    streams.stream_sentiment_series: sentiment_sql.LABELLED_SERIES,
    streams.stream_pages_to_sentiment: streams_sql.MONTHLY_SERIES_OF_PAGES,
    streams.stream_latest_works: streams_sql.LATEST_WITH_DELIVERIES,
    streams.stream_sentiment_latest: streams_sql.SERIES_OF_LATEST_ABSTRACTS,
    streams.stream_open_charts: streams_sql.OPEN_CHARTS,
    streams.stream_answer_requests: streams_sql.SERIES_BY_REQUEST,
    streams.stream_harvest_counts: streams_sql.HOURLY_RESPONSE_COUNTS,
    streams.stream_mixed_folder_charts: streams_sql.CHARTS_OF_MIXED_WORKS,
    streams.stream_request_service: streams_sql.REPLIES_WITH_OUTCOMES,
    graphs.central_words: graphs_sql.WORD_CENTRALITY,
    graphs.lexicon_expansion: graphs_sql.PROPAGATED_WEIGHTS,
    graphs.coauthor_groups: graphs_sql.AUTHOR_GROUPS,
    learned.learned_lexicon: learned_sql.LEARNED_WEIGHTS,
    learned.lexicon_against_labels: learned_sql.LEXICON_AGREEMENT,
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, spark, samples, tmp_path_factory):
    if request.param == "sample":
        return f"{samples}/sf0.01"
    tables = EdgeCaseTableGenerator(seed=1).tables() if request.param == "odd" else {}
    return write_data_folder(tmp_path_factory.mktemp(request.param), tables)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected queries in a thread pool, since each uses only one core on small tables."""

    def assert_matches_sql(query):
        assert_same_table(
            query(spark.newSession(), data_dir), run_sql(data_dir, EXPECTED_SQL[query])
        )

    tests = (
        test for test in request.session.items if "comparisons" in test.fixturenames
    )
    selected_queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(assert_matches_sql, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()


@pytest.mark.parametrize(
    "query",
    [
        ingest.dump_ingest,
        ingest.feeds_to_shared_folder,
        ingest.ingest_rejects,
        ingest.mixed_folder_import,
        store.work_version_history,
        streams.stream_daily_ingest,
    ],
    ids=lambda query: query.__name__,
)
def test_rerun_with_same_output_is_idempotent(spark, samples, folder, query):
    data_dir = f"{samples}/sf0.001"
    query(spark, data_dir, output=folder("out"))
    assert_same_table(
        query(spark, data_dir, output=folder("out")),
        run_sql(data_dir, EXPECTED_SQL[query]),
    )
