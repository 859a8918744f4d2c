"""Sentiment time series.

Each series is aggregated to one row per day or period before sorting or smoothing, so those steps scale with
the length of the date range rather than the number of works.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from papertone.functions.columns import total
from papertone.functions.dates import DateLike, parse_date, parse_date_range
from papertone.functions.text import contains_phrase, tokenize_keyword
from papertone.operators.filters import filter_created, matching_works
from papertone.operators.scoring import mean_score, score_sentiment, sentiment_totals
from papertone.operators.tokens import ABSTRACT, tokenize

GRAINS = ("day", "month", "year")

# Display height for a sentiment of exactly 0, so that its bar remains visible.
ZERO_BAR_HEIGHT = 0.01


def period_start(grain: str) -> Column:
    """Truncate `creation_date` to the given grain: day, month or year."""
    if grain not in GRAINS:
        raise ValueError(f"the grain must be one of {GRAINS}, but is {grain!r}")
    return F.col("creation_date") if grain == "day" else F.trunc("creation_date", grain)


def calendar(
    spark: SparkSession, start: DateLike, end: DateLike, col_name: str
) -> DataFrame:
    """Build a date spine with one row per day from `start` to `end` inclusive."""
    start_date, end_date = parse_date_range(start, end)
    day = F.date_add(F.lit(str(start_date)).cast("date"), F.col("id").cast("int"))
    return spark.range((end_date - start_date).days + 1, numPartitions=1).select(
        day.alias(col_name)
    )


def with_sentiment(totals: DataFrame) -> DataFrame:
    """Replace `score_sum` with `sentiment`, the mean score."""
    return totals.withColumn("sentiment", mean_score()).drop("score_sum")


def sentiment_series(
    works: DataFrame,
    keyword: str,
    start: DateLike,
    end: DateLike,
    lexicon: DataFrame,
    grain: str = "day",
    text_cols: Sequence[str] = ABSTRACT,
) -> DataFrame:
    """Compute `n_works` and mean `sentiment` per period for works matching a keyword, in batch or streaming mode.

    Periods without matches are omitted. Missing or reversed dates, or a keyword without words, raise an error.
    """
    matches = matching_works(works, keyword, start, end, text_cols)
    return with_sentiment(
        sentiment_totals(matches, lexicon, period_start(grain).alias("creation_date"))
    )


def label_polarity(series: DataFrame) -> DataFrame:
    """Add the chart display columns `polarity` (0 counts as positive) and `display_value`."""
    sentiment = F.col("sentiment")
    return series.withColumns(
        {
            "polarity": F.when(sentiment >= 0, "positive").when(
                sentiment < 0, "negative"
            ),
            "display_value": F.when(sentiment == 0, ZERO_BAR_HEIGHT).otherwise(
                sentiment
            ),
        }
    )


def sort_series(series: DataFrame) -> DataFrame:
    """Sort a series by date and add a 1-based row number as `position`."""
    position = F.row_number().over(Window.orderBy("creation_date"))
    return series.withColumn("position", position).orderBy("creation_date")


def sentiment_chart(
    works: DataFrame,
    keyword: str,
    start: DateLike,
    end: DateLike,
    lexicon: DataFrame,
    grain: str = "day",
) -> DataFrame:
    """Return a keyword's sentiment series, labelled and sorted for plotting."""
    return sort_series(
        label_polarity(sentiment_series(works, keyword, start, end, lexicon, grain))
    )


def series_by_grain(matches: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Aggregate sentiment by day, month and year at once, with counts of positive, zero and negative scores."""
    periods = F.array(
        *(
            F.struct(F.lit(g).alias("grain"), period_start(g).alias("period_start"))
            for g in GRAINS
        )
    )
    score = F.col("score")
    return (
        score_sentiment(matches, lexicon)
        .select("score", F.inline(periods))
        .groupBy("grain", "period_start")
        .agg(
            F.count_if(score > 0).alias("n_positive"),
            F.count_if(score == 0).alias("n_zero"),
            F.count_if(score < 0).alias("n_negative"),
            mean_score(F.sum(score), F.count("*")).alias("sentiment"),
        )
    )


def moving_mean(
    works: DataFrame,
    keyword: str,
    start: DateLike,
    end: DateLike,
    lexicon: DataFrame,
    days: int = 28,
) -> DataFrame:
    """Return a keyword's gap-filled daily series with the mean score of all works in a trailing `days`-day window."""
    if days < 1:
        raise ValueError(f"the mean must span at least one day, but spans {days}")
    totals = sentiment_totals(
        matching_works(works, keyword, start, end), lexicon, "creation_date"
    )
    daily = (
        calendar(works.sparkSession, start, end, "creation_date")
        .join(totals, "creation_date", "left")
        .fillna(0)
    )
    rolling_window = Window.orderBy("creation_date").rowsBetween(
        1 - days, Window.currentRow
    )
    rolling_count = F.sum("n_works").over(rolling_window)
    return daily.select(
        "creation_date",
        "n_works",
        mean_score().alias("sentiment"),
        rolling_count.alias(f"n_works_{days}d"),
        mean_score(F.sum("score_sum").over(rolling_window), rolling_count).alias(
            f"sentiment_{days}d"
        ),
    )


def restated_daily_sentiment(
    matches: DataFrame, lexicon: DataFrame, as_of: DateLike
) -> DataFrame:
    """Return before and after values for days restated by late-arriving works, those harvested after `as_of`."""
    is_late = F.coalesce(F.col("update_date") > str(parse_date(as_of)), F.lit(False))
    totals = sentiment_totals(
        matches, lexicon, "creation_date", is_late.alias("is_late")
    )

    def sum_on_time(col_name: str) -> Column:
        return total(F.when(~F.col("is_late"), F.col(col_name)))

    daily = totals.groupBy("creation_date").agg(
        sum_on_time("n_works").alias("n_before"),
        mean_score(sum_on_time("score_sum"), sum_on_time("n_works")).alias(
            "sentiment_before"
        ),
        F.sum("n_works").alias("n_after"),
        mean_score(F.sum("score_sum"), F.sum("n_works")).alias("sentiment_after"),
    )
    polarity_changed = (F.col("sentiment_before") < 0) != (F.col("sentiment_after") < 0)
    return daily.where(F.col("n_after") > F.col("n_before")).withColumn(
        "flipped", F.coalesce(polarity_changed, F.lit(False))
    )


def compare_keywords(
    works: DataFrame,
    keywords: Sequence[str],
    start: DateLike,
    end: DateLike,
    lexicon: DataFrame,
) -> DataFrame:
    """Compute each keyword's monthly share and sentiment, plus the sentiment of non-matching works that have words.

    All keywords are matched in a single pass over the texts.
    """
    match_structs = (
        F.struct(
            F.lit(keyword).alias("keyword"),
            contains_phrase("words", tokenize_keyword(keyword)).alias("matches"),
        )
        for keyword in dict.fromkeys(keywords)
    )
    with_match_flags = score_sentiment(
        tokenize(filter_created(works, start, end)), lexicon
    ).select(
        period_start("month").alias("creation_month"),
        "score",
        (F.size("words") > 0).alias("has_words"),
        F.inline(F.array(*match_structs)),
    )
    is_match = F.col("matches")

    def mean_score_if(condition: Column) -> Column:
        return mean_score(
            F.sum(F.when(condition, F.col("score"))), F.count_if(condition)
        )

    return with_match_flags.groupBy("keyword", "creation_month").agg(
        F.count("*").alias("n_works"),
        F.count_if(is_match).alias("n_matching"),
        (F.count_if(is_match) / F.count("*")).alias("share"),
        mean_score_if(is_match).alias("keyword_sentiment"),
        mean_score_if(~is_match & F.col("has_words")).alias("other_sentiment"),
    )
