"""Batch processing of chart requests in a single scan of the store."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papertone.functions.columns import evaluate_once
from papertone.functions.dates import to_date_strict
from papertone.functions.text import (
    contains_phrase,
    may_contain_any,
    build_ngrams,
    words,
)
from papertone.operators.clouds import CLOUD_SIZE, top_words
from papertone.operators.filters import filter_created, parse_creation_date
from papertone.operators.lookups import inline_lookup
from papertone.operators.scoring import mean_score, score_sentiment
from papertone.operators.tokens import tokenize, exclude_words
from papertone.storage.quarantine import as_rejects
from papertone.storage.scratch import staged

# Request type flags sent by the front end: sentiment series or word cloud.
SERIES_FLAG = 0
CLOUD_FLAG = 1

# Up to this many words, searching the raw text for all of them is faster than tokenizing it.
MAX_SEARCHED_WORDS = 8

CHART_KEY = ["keyword", "start_date", "end_date"]


def _rejection_reason() -> Column:
    start = to_date_strict(F.col("start_date"))
    end = to_date_strict(F.col("end_date"))
    series_error = (
        F.when(F.size(words("keyword")) == 0, "keyword_without_words")
        .when(start.isNull(), "bad_start_date")
        .when(end.isNull(), "bad_end_date")
        .when(start > end, "reversed_dates")
    )
    flag = F.col("flag")
    return F.when(flag == SERIES_FLAG, series_error).when(
        ~flag.eqNullSafe(CLOUD_FLAG), "unknown_flag"
    )


def request_rejects(requests: DataFrame) -> DataFrame:
    """Return invalid requests with their rejection reason, in the quarantine schema."""
    return as_rejects(
        requests.where(_rejection_reason().isNotNull()),
        F.lit("requests"),
        F.col("request_id"),
        _rejection_reason(),
    )


def requested_keywords(requests: DataFrame) -> DataFrame:
    """Return the non-empty keyword of each series request, normalized to space-separated tokens."""
    keywords = requests.where(F.col("flag") == SERIES_FLAG).select(
        F.array_join(words("keyword"), " ").alias("keyword")
    )
    return keywords.where(F.col("keyword") != "")


def series_requests(requests: DataFrame) -> DataFrame:
    """Return valid series requests with keywords normalized to space-separated tokens and dates parsed."""
    return requests.where(
        (F.col("flag") == SERIES_FLAG) & _rejection_reason().isNull()
    ).select(
        "request_id",
        F.array_join(words("keyword"), " ").alias("keyword"),
        to_date_strict(F.col("start_date")).alias("start_date"),
        to_date_strict(F.col("end_date")).alias("end_date"),
    )


def _build_keyword_matcher(charts: DataFrame) -> tuple[Column, Column]:
    """Build a cheap prefilter for the charts' keywords and an expression that extracts them from a work's `words`.

    Keywords are looked up by their first word. If there are too many for an inline lookup, all n-grams of the same
    lengths are generated instead, and the join with the charts filters the totals down to the keywords.
    """
    keywords = charts.select(
        "keyword", F.substring_index("keyword", " ", 1).alias("word")
    )
    first_word_lookup = inline_lookup(keywords, "word", "keyword", many=True)
    if first_word_lookup is None:
        lengths = keywords.agg(F.collect_set(F.size(F.split("keyword", " ")))).first()[
            0
        ]
        return F.lit(True), F.array_distinct(
            F.concat(*(build_ngrams("words", length) for length in lengths))
        )
    use_prefilter = len(first_word_lookup.keys) <= MAX_SEARCHED_WORDS
    candidates = F.array_distinct(F.flatten(first_word_lookup.get_all("words")))
    return (
        (
            may_contain_any(F.col("abstract"), first_word_lookup.keys)
            if use_prefilter
            else F.lit(True)
        ),
        F.filter(
            candidates,
            lambda keyword: ~keyword.contains(" ") | contains_phrase("words", keyword),
        ),
    )


def _daily_totals(scored: DataFrame) -> DataFrame:
    """Aggregate `n_works` and `score_sum` by day and element of `keywords`."""
    mentions = scored.select(
        "creation_date", "score", F.explode("keywords").alias("keyword")
    )
    aggregates = (F.count("*").alias("n_works"), F.sum("score").alias("score_sum"))
    return mentions.groupBy("keyword", "creation_date").agg(*aggregates)


def _join_charts_to_totals(charts: DataFrame, totals: DataFrame) -> DataFrame:
    """Join charts to pre-aggregated daily totals, so a keyword shared by many requests is aggregated only once."""
    return charts.join(totals, "keyword").where(
        F.col("creation_date").between(F.col("start_date"), F.col("end_date"))
    )


def chart_totals(works: DataFrame, charts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute `n_works` and `score_sum` for each row of `charts` and each day in its range that has matches."""
    min_date, max_date = charts.agg(
        F.min("start_date").cast("string"), F.max("end_date").cast("string")
    ).first()
    in_range = (
        filter_created(works, min_date, max_date)
        if min_date
        else parse_creation_date(works.where(F.lit(False)))
    )
    is_candidate, matched_keywords = _build_keyword_matcher(charts)
    with_keywords = tokenize(in_range.where(is_candidate)).withColumn(
        "keywords", evaluate_once(matched_keywords)
    )
    return _join_charts_to_totals(
        charts,
        _daily_totals(
            score_sentiment(with_keywords.where(F.size("keywords") > 0), lexicon)
        ),
    )


def _chart_totals_and_frequencies(
    works: DataFrame, charts: DataFrame, lexicon: DataFrame
) -> list[DataFrame]:
    """Compute `chart_totals` and word frequencies in one pass. Frequencies are aggregated under a null date."""
    _, matched_keywords = _build_keyword_matcher(charts)
    day = F.col("creation_date")
    keywords = evaluate_once(F.when(day.isNotNull(), matched_keywords))
    with_keywords = tokenize(parse_creation_date(works)).withColumn(
        "keywords", keywords
    )
    scored = score_sentiment(with_keywords, lexicon, only=F.array_size("keywords") > 0)
    cloud_struct = F.struct(
        F.lit(None).cast("date").alias("creation_date"),
        F.col("words").alias("keywords"),
    )
    totals = staged(
        _daily_totals(
            scored.select(
                "score", F.inline(F.array(F.struct(day, "keywords"), cloud_struct))
            )
        )
    )
    frequencies = (
        totals.where(day.isNull())
        .select("keyword", "n_works")
        .toDF("word", "frequency")
    )
    return [_join_charts_to_totals(charts, totals), frequencies]


def series_answers(
    requests: DataFrame, works: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Compute the series for each valid series request, with one row per `request_id` and day with matches."""
    totals = chart_totals(works, series_requests(requests), lexicon)
    return totals.select(
        "request_id", "creation_date", "n_works", mean_score().alias("sentiment")
    )


def _series_lines(totals: DataFrame) -> DataFrame:
    return totals.select(
        "request_id",
        F.row_number()
        .over(Window.partitionBy("request_id").orderBy("creation_date"))
        .alias("line_no"),
        F.col("creation_date").cast("string").alias("label"),
        mean_score().alias("value"),
    )


def answer_lines(
    requests: DataFrame,
    works: DataFrame,
    lexicon: DataFrame,
    stop_words: DataFrame,
    k: int = CLOUD_SIZE,
) -> DataFrame:
    """Return numbered `(label, value)` lines: date and sentiment for a series, word and count for a word cloud."""
    charts = series_requests(requests)
    cloud_requests = requests.where(F.col("flag") == CLOUD_FLAG)
    if cloud_requests.isEmpty():
        return _series_lines(chart_totals(works, charts, lexicon))
    totals, frequencies = _chart_totals_and_frequencies(works, charts, lexicon)
    line = F.struct("position", "word", "frequency").cast(
        "struct<line_no: int, label: string, value: double>"
    )
    cloud = (
        top_words(exclude_words(frequencies, stop_words), k)
        .agg(F.collect_list(line))
        .scalar()
    )
    cloud_lines = cloud_requests.withColumn("cloud", cloud).select(
        "request_id", F.inline("cloud")
    )
    return _series_lines(totals).unionByName(cloud_lines)


def replies(
    requests: DataFrame,
    works: DataFrame,
    lexicon: DataFrame,
    stop_words: DataFrame,
    k: int = CLOUD_SIZE,
) -> DataFrame:
    """Return `answer_lines` with `outcome` 'answered', plus a placeholder line 0 for each request without results.

    The placeholder's outcome is 'empty' for a valid request and 'rejected' for an invalid one.
    """
    fallback_outcome = F.when(_rejection_reason().isNull(), "empty").otherwise(
        "rejected"
    )
    lines = answer_lines(requests, works, lexicon, stop_words, k)
    joined = requests.select("request_id", fallback_outcome.alias("unanswered")).join(
        lines, "request_id", "left"
    )
    outcome = (
        F.when(F.col("line_no").isNull(), F.col("unanswered"))
        .otherwise("answered")
        .alias("outcome")
    )
    return joined.select(
        "request_id",
        F.coalesce("line_no", F.lit(0)).alias("line_no"),
        outcome,
        "label",
        "value",
    )
