"""Keyword sentiment queries. Duplicate rows are included unless a query states otherwise."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertone.functions.columns import has_doi
from papertone.functions.dates import DateLike
from papertone.jobs.service import read_answers, serve_requests
from papertone.jobs.word_tables import (
    build_daily_sentiment_table,
    look_up_series,
    get_daily_sentiment_table,
)
from papertone.operators import breakdowns, filters, scoring, series
from papertone.operators.tokens import TITLE_AND_ABSTRACT, tokenize
from papertone.operators.versions import latest_versions, candidate_versions
from papertone.plans.defaults import KEYWORD, START, STORE_END, YEAR_END
from papertone.sources.data_folder import read_spread, read_table
from papertone.storage.scratch import new_scratch_path


def _read_works(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_works")


def _read_repartitioned_works(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_spread(spark, data_dir, "stored_works")


def _read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def keyword_sentiment_chart(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = KEYWORD,
    start: DateLike = START,
    end: DateLike = YEAR_END,
) -> DataFrame:
    """Return chart-ready daily sentiment for works that mention a keyword in a date range (the main query)."""
    return series.sentiment_chart(
        _read_works(spark, data_dir),
        keyword,
        start,
        end,
        _read_lexicon(spark, data_dir),
    )


def sentiment_series(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = KEYWORD,
    start: DateLike = START,
    end: DateLike = YEAR_END,
    grain: str = "day",
) -> DataFrame:
    """Return the count and mean score of works matching a keyword per day, month or year."""
    return series.sentiment_series(
        _read_works(spark, data_dir),
        keyword,
        start,
        end,
        _read_lexicon(spark, data_dir),
        grain,
    )


def label_polarity(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = KEYWORD,
    start: DateLike = START,
    end: DateLike = YEAR_END,
) -> DataFrame:
    """Return a keyword's sentiment series with polarity (bar colour) and display value (bar height)."""
    return series.label_polarity(
        sentiment_series(spark, data_dir, keyword=keyword, start=start, end=end)
    )


def sort_series(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = KEYWORD,
    start: DateLike = START,
    end: DateLike = YEAR_END,
) -> DataFrame:
    """Return a keyword's sentiment series sorted by date."""
    return series.sort_series(
        sentiment_series(spark, data_dir, keyword=keyword, start=start, end=end)
    )


def answer_requests(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Serve all series and word cloud requests, and quarantine the invalid ones."""
    output = output or new_scratch_path(spark, "answers")
    requests, stop_words = (
        read_table(spark, data_dir, table) for table in ("chart_requests", "stop_words")
    )
    works = _read_repartitioned_works(spark, data_dir)
    lexicon = _read_lexicon(spark, data_dir)
    serve_requests(
        requests,
        works,
        lexicon,
        stop_words,
        f"{output}/answers",
        f"{output}/quarantine",
    )
    return read_answers(spark, f"{output}/answers")


def filter_created(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = START,
    end: DateLike = YEAR_END,
) -> DataFrame:
    """Return the works created within a date range."""
    return filters.filter_created(_read_works(spark, data_dir), start, end)


def filter_keyword(
    spark: SparkSession, data_dir: str, *, keyword: str = KEYWORD
) -> DataFrame:
    """Return the works whose abstract mentions a keyword."""
    return filters.filter_keyword(_read_works(spark, data_dir), keyword).drop("words")


def keyword_search(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = "Climate Change",
    start: DateLike = START,
    end: DateLike = YEAR_END,
) -> DataFrame:
    """Return the works in a date range whose title or abstract mentions a phrase, for chart drill-down."""
    return filters.search_works(
        _read_works(spark, data_dir), keyword, start, end, TITLE_AND_ABSTRACT
    )


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored work's sentiment score and parsed creation date."""
    scored = scoring.score_sentiment(
        tokenize(_read_repartitioned_works(spark, data_dir)),
        _read_lexicon(spark, data_dir),
    )
    return filters.parse_creation_date(scored).select("doi", "creation_date", "score")


def score_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored work's sentiment score, word count, and positive and negative lexicon match counts."""
    return scoring.score_sentiment(
        tokenize(_read_repartitioned_works(spark, data_dir)),
        _read_lexicon(spark, data_dir),
    ).select(
        "doi",
        "update_date",
        "source_file",
        F.size("words").cast("bigint").alias("n_words"),
        F.size(F.filter("hits", lambda weight: weight > 0))
        .cast("bigint")
        .alias("n_positive"),
        F.size(F.filter("hits", lambda weight: weight < 0))
        .cast("bigint")
        .alias("n_negative"),
        "score",
    )


def sentiment_by_grain(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = "energy",
    start: DateLike = "2002-01-01",
    end: DateLike = STORE_END,
) -> DataFrame:
    """Roll up a keyword's sentiment by day, month and year, with work counts by polarity."""
    matches = filters.matching_works(_read_works(spark, data_dir), keyword, start, end)
    return series.series_by_grain(matches, _read_lexicon(spark, data_dir))


def sentiment_series_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = "neural network",
    start: DateLike = START,
    end: DateLike = STORE_END,
) -> DataFrame:
    """Return a phrase's daily sentiment over titles and abstracts, using only the latest version of each work."""
    works = _read_works(spark, data_dir)
    lexicon = _read_lexicon(spark, data_dir)
    matches = filters.matching_works(works, keyword, start, end, TITLE_AND_ABSTRACT)
    current_works = latest_versions(candidate_versions(works, matches)).unionByName(
        works.where(~has_doi())
    )
    return series.sentiment_series(
        current_works, keyword, start, end, lexicon, text_cols=TITLE_AND_ABSTRACT
    )


def word_day_sentiment(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Materialize daily sentiment for every word so that single-word requests can be served by lookup."""
    output = output or new_scratch_path(spark, "word-days")
    return build_daily_sentiment_table(
        _read_repartitioned_works(spark, data_dir),
        _read_lexicon(spark, data_dir),
        output,
    ).read()


def precomputed_sentiment_series(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = KEYWORD,
    start: DateLike = START,
    end: DateLike = YEAR_END,
    output: str | None = None,
) -> DataFrame:
    """Look up a keyword's series in the `word_day_sentiment` table, building it only if missing from `output`."""
    sentiment_table = get_daily_sentiment_table(
        spark, output or new_scratch_path(spark, "word-days")
    )
    if not sentiment_table.exists():
        word_day_sentiment(spark, data_dir, output=sentiment_table.path)
    return look_up_series(sentiment_table, keyword, start, end)


def sentiment_moving_mean(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = "vaccine",
    start: DateLike = START,
    end: DateLike = YEAR_END,
    days: int = 28,
) -> DataFrame:
    """Return a keyword's daily sentiment and its trailing moving average for every date in the range."""
    return series.moving_mean(
        _read_works(spark, data_dir),
        keyword,
        start,
        end,
        _read_lexicon(spark, data_dir),
        days,
    )


def keywords_against_corpus(
    spark: SparkSession,
    data_dir: str,
    *,
    keywords: Sequence[str] = ("climate", "energy", "network", "vaccine"),
    start: DateLike = START,
    end: DateLike = STORE_END,
) -> DataFrame:
    """Compare several keywords' monthly share and sentiment with the rest of the corpus."""
    return series.compare_keywords(
        _read_repartitioned_works(spark, data_dir),
        keywords,
        start,
        end,
        _read_lexicon(spark, data_dir),
    )


def sentiment_restated(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = KEYWORD,
    start: DateLike = START,
    end: DateLike = "2023-06-30",
    as_of: DateLike = "2023-06-30",
) -> DataFrame:
    """Return the days in a keyword's series restated by late-arriving works harvested after `as_of`."""
    matches = filters.matching_works(_read_works(spark, data_dir), keyword, start, end)
    return series.restated_daily_sentiment(
        matches, _read_lexicon(spark, data_dir), as_of
    )


def extreme_works(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = KEYWORD,
    start: DateLike = START,
    end: DateLike = YEAR_END,
    k: int = 3,
) -> DataFrame:
    """Return each month's `k` most positive and most negative works for a keyword, using their latest versions."""
    works = _read_works(spark, data_dir)
    latest = latest_versions(
        candidate_versions(works, filters.matching_works(works, keyword, start, end))
    )
    matches = filters.matching_works(latest, keyword, start, end)
    return breakdowns.extremes_per_month(matches, _read_lexicon(spark, data_dir), k)


def sentiment_drivers(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = KEYWORD,
    start: DateLike = START,
    end: DateLike = YEAR_END,
) -> DataFrame:
    """Return each lexicon word's contribution to a keyword's yearly sentiment."""
    matches = filters.matching_works(_read_works(spark, data_dir), keyword, start, end)
    return breakdowns.word_contributions(matches, _read_lexicon(spark, data_dir))


def words_by_sentiment(
    spark: SparkSession, data_dir: str, *, k: int = 50, min_works: int = 20
) -> DataFrame:
    """Return the keywords whose works have the highest and lowest mean sentiment across the corpus."""
    stop_words = read_table(spark, data_dir, "stop_words")
    return breakdowns.extreme_words(
        _read_repartitioned_works(spark, data_dir),
        _read_lexicon(spark, data_dir),
        stop_words,
        k,
        min_works,
    )


def registrant_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = KEYWORD,
    start: DateLike = START,
    end: DateLike = YEAR_END,
) -> DataFrame:
    """Group a keyword's sentiment by DOI prefix to show whether one registrant's bulk deposits skew the chart."""
    matches = filters.matching_works(_read_works(spark, data_dir), keyword, start, end)
    return breakdowns.sentiment_by_registrant(matches, _read_lexicon(spark, data_dir))


def author_sentiment(
    spark: SparkSession, data_dir: str, *, keyword: str = KEYWORD
) -> DataFrame:
    """Return the count and mean sentiment of works matching a keyword per author, using their latest versions."""
    works = _read_works(spark, data_dir)
    latest = latest_versions(
        candidate_versions(works, filters.filter_keyword(works, keyword))
    )
    return breakdowns.sentiment_by_author(
        filters.filter_keyword(latest, keyword), _read_lexicon(spark, data_dir)
    )
