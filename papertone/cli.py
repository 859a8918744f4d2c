"""Command-line interface, with one subcommand for each manual or scheduled job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from papertone import schemas
from papertone.jobs import loads
from papertone.jobs.compaction import compact_folder
from papertone.jobs.daily_feed import DailyFeed, make_daily_fetcher
from papertone.jobs.harvest import HARVESTERS, harvest_days
from papertone.jobs.resumable_backfill import ResumableBackfill
from papertone.jobs.service import serve_requests
from papertone.operators.clouds import CLOUD_SIZE, word_cloud
from papertone.operators.series import GRAINS, sentiment_chart
from papertone.plans.catalog import named_queries
from papertone.session import build_session
from papertone.sources.api import HttpTransport, WorksApi
from papertone.sources.dumps import read_dump_files
from papertone.sources.store import read_store
from papertone.sources.word_lists import read_lexicon, read_stop_words
from papertone.storage.tables import VersionedTable
from papertone.streaming import charts, ingest, service
from papertone.streaming.batches import read_folder_stream
from papertone.streaming.shared_folder import read_store_stream, stream_csv_rejects

Arguments = argparse.Namespace

_OPTIONS = {
    "answers": {"help": "folder for the answer lines"},
    "data_dir": {"help": "folder with the input tables, each as NAME.parquet"},
    "end": {"help": "last creation day, YYYY-MM-DD"},
    "folder": {"help": "folder to read"},
    "keyword": {"help": "a word or phrase"},
    "landing": {"help": "folder of landed API responses"},
    "output": {"help": "folder to write"},
    "paging": {"choices": HARVESTERS},
    "query": {"help": "a name from the list command"},
    "requests": {"help": "Parquet table of chart requests"},
    "start": {"help": "first creation day, YYYY-MM-DD"},
    "store": {"help": "the works store"},
    "url": {"help": "address of the API's works endpoint"},
    "--checkpoint": {
        "required": True,
        "help": "folder in which the stream keeps its position and state",
    },
    "--connections": {
        "type": int,
        "default": WorksApi.connections,
        "help": "requests in flight at most",
    },
    "--every": {"help": "time between refreshes, such as '5 minutes'"},
    "--grain": {"choices": GRAINS, "default": "day"},
    "--latest-only": {
        "action": "store_true",
        "help": "count each DOI in its latest version only",
    },
    "--lexicon": {
        "help": "Parquet table of word and weight; a small English one by default"
    },
    "--load": {
        "help": "name of this load; a restart under the same name adds nothing twice"
    },
    "--narrow-by": {
        "nargs": "*",
        "default": (),
        "help": "disjoint API filters that split each day among tasks",
    },
    "--once": {"action": "store_true", "help": "take in what is there and stop"},
    "--quarantine": {"required": True, "help": "folder for rejected input"},
    "--save": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--set": {
        "nargs": "*",
        "default": (),
        "metavar": "NAME=VALUE",
        "help": "arguments of the query",
    },
    "--show": {"type": int, "default": 100, "help": "number of rows to show"},
    "--since": {"help": "first update day, YYYY-MM-DD"},
    "--size": {"type": int, "default": CLOUD_SIZE, "help": "number of words"},
    "--stop-words": {
        "help": "Parquet table of words to leave out; English ones by default"
    },
    "--until": {"help": "last update day, YYYY-MM-DD"},
}


def harvest(spark: SparkSession, args: Arguments) -> str:
    """Fetch works updated in a date range (default: today) and write the responses to the landing folder."""
    today = datetime.now(UTC).date()
    api = WorksApi(HttpTransport(args.url), connections=args.connections)
    date_range = (args.since or today, args.until or today)
    return f"{harvest_days(spark, api, args.paging, *date_range, args.landing, args.narrow_by, args.load)} responses landed"


def daily(spark: SparkSession, args: Arguments) -> list[loads.LoadReport]:
    """Fetch all works updated since the last complete day, and append them to the store as CSV."""
    api = WorksApi(HttpTransport(args.url), connections=args.connections)
    fetcher = make_daily_fetcher(spark, args.since, args.narrow_by)
    state_path = f"{args.store}/_daily"
    return DailyFeed(spark, api, fetcher, args.store, state_path, args.quarantine).load(
        datetime.now(UTC)
    )


def load_dump(spark: SparkSession, args: Arguments) -> loads.LoadReport:
    """Convert each JSON dump file in a folder to a separate Parquet output."""
    return loads.load_dump_folder(spark, args.folder, args.output, args.quarantine)


def append_dump(spark: SparkSession, args: Arguments) -> loads.LoadReport:
    """Append works from a folder of JSON dump files to the store."""
    return loads.dump_delivery(read_dump_files(spark, args.folder)).append_to(
        args.store, args.quarantine, args.load
    )


def load_backfill(spark: SparkSession, args: Arguments) -> loads.LoadReport:
    """Append works from landed cursor-paginated responses to the store."""
    responses = spark.read.schema(schemas.CURSOR_RESPONSES).parquet(args.landing)
    since = args.since or loads.BACKFILL_START
    return loads.load_backfill(
        responses, since, args.until, args.store, args.quarantine, args.load
    )


def resume_backfill(spark: SparkSession, args: Arguments) -> loads.LoadReport:
    """Append works from landed cursor-paginated responses, skipping pages this command has already loaded."""
    responses = spark.read.schema(schemas.CURSOR_RESPONSES).parquet(args.landing)
    backfill = ResumableBackfill(
        spark, args.store, f"{args.store}/_journal", args.quarantine
    )
    return backfill.run(loads.parse_and_stage_responses(responses))


def load_daily(spark: SparkSession, args: Arguments) -> loads.LoadReport:
    """Append works from landed offset-paginated responses to a folder of headerless CSV files."""
    responses = spark.read.schema(schemas.OFFSET_RESPONSES).parquet(args.landing)
    return loads.load_daily(
        responses, args.since, args.output, args.quarantine, args.load
    )


def import_folder(spark: SparkSession, args: Arguments) -> DataFrame:
    """Import a folder's Parquet and CSV files into one typed table that can be used as a store."""
    return (
        loads.import_mixed_folder(spark, args.folder, args.output, args.quarantine)
        .groupBy("file_format")
        .count()
    )


def compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a compacted copy of the store, partitioned by creation month, to another folder or the store itself."""
    return compact_folder(spark, args.store, args.output).orderBy("creation_month")


def chart(spark: SparkSession, args: Arguments) -> DataFrame:
    """Chart the sentiment of the works that mention a keyword between two dates."""
    works = read_store(spark, args.store, args.latest_only)
    lexicon = read_lexicon(spark, args.lexicon)
    return sentiment_chart(
        works, args.keyword, args.start, args.end, lexicon, args.grain
    )


def cloud(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build a word cloud from all abstracts."""
    works = read_store(spark, args.store, args.latest_only)
    return word_cloud(works, read_stop_words(spark, args.stop_words), args.size)


def answer(spark: SparkSession, args: Arguments) -> str:
    """Process a table of chart and word cloud requests."""
    requests = spark.read.schema(schemas.REQUESTS).parquet(args.requests)
    works = read_store(spark, args.store)
    word_lists = read_lexicon(spark, args.lexicon), read_stop_words(
        spark, args.stop_words
    )
    counts = serve_requests(
        requests, works, *word_lists, args.answers, args.quarantine, args.load
    )
    return "{} answer lines written, {} requests rejected".format(*counts)


def _get_trigger_interval(args: Arguments, default: str) -> str | None:
    return None if args.once else args.every or default


def follow_landing(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Stream works from newly landed daily pages into the store."""
    responses = read_folder_stream(spark, args.landing, schemas.OFFSET_RESPONSES)
    interval = _get_trigger_interval(args, ingest.LANDING_POLL_INTERVAL)
    return ingest.stream_ingest(
        responses, args.store, args.quarantine, args.checkpoint, every=interval
    )


def follow_chart(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Continuously update a keyword's sentiment chart as works are added to the store."""
    works = read_store_stream(spark, args.store)
    lexicon = read_lexicon(spark, args.lexicon)
    interval = _get_trigger_interval(args, charts.SERIES_REFRESH_INTERVAL)
    return charts.stream_sentiment_series(
        works,
        args.keyword,
        args.start,
        args.end,
        lexicon,
        args.output,
        args.checkpoint,
        interval,
    )


def follow_cloud(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Continuously update the word cloud as works are added to the store."""
    works = read_store_stream(spark, args.store)
    stop_words = read_stop_words(spark, args.stop_words)
    interval = _get_trigger_interval(args, charts.CLOUD_REFRESH_INTERVAL)
    return charts.stream_word_frequencies(
        works, stop_words, args.output, args.checkpoint, args.size, every=interval
    )


def follow_rejects(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Keep quarantining the store's CSV records that do not have five fields, which the live charts leave out."""
    interval = _get_trigger_interval(args, charts.SERIES_REFRESH_INTERVAL)
    return stream_csv_rejects(
        spark, args.store, args.quarantine, args.checkpoint, interval
    )


def serve(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Continuously serve chart and word cloud requests as they arrive in a folder."""
    requests = read_folder_stream(spark, args.requests, schemas.REQUESTS)
    read_works = partial(read_store, spark, args.store)
    word_lists = read_lexicon(spark, args.lexicon), read_stop_words(
        spark, args.stop_words
    )
    interval = _get_trigger_interval(args, service.REQUEST_POLL_INTERVAL)
    return service.stream_replies(
        requests,
        read_works,
        *word_lists,
        args.answers,
        args.quarantine,
        args.checkpoint,
        interval,
    )


def show(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the current snapshot of a versioned table, such as a chart or word cloud."""
    return VersionedTable(spark, args.folder).read()


def run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query over a data folder."""
    query = named_queries().get(args.query)
    if query is None:
        raise ValueError(f"there is no query {args.query!r}; see the list command")
    raw_kwargs = {
        name: text for name, _, text in (setting.partition("=") for setting in args.set)
    }
    signature = inspect.signature(query)
    try:
        signature.bind(spark, args.data_dir, **raw_kwargs)
    except TypeError as error:
        raise ValueError(f"{args.query}: {error}") from None
    query_kwargs = {
        name: _parse_argument(text, signature.parameters[name])
        for name, text in raw_kwargs.items()
    }
    return query(spark, args.data_dir, **query_kwargs)


def _parse_argument(text: str, parameter: inspect.Parameter) -> object:
    """Parse an argument based on the type of the parameter's default. Multiple values are comma-separated."""
    if isinstance(parameter.default, tuple):
        return text.split(",")
    return (
        type(parameter.default)(text)
        if isinstance(parameter.default, int | float)
        else text
    )


_RESULT_OPTIONS = "--show --save"
_STREAM_OPTIONS = "--checkpoint --every --once"
_COMMANDS: dict[Callable[[SparkSession, Arguments], object], str] = {
    harvest: "paging url landing --since --until --narrow-by --connections --load",
    daily: "url store --quarantine --since --narrow-by --connections",
    load_dump: "folder output --quarantine",
    append_dump: "folder store --quarantine --load",
    load_backfill: "landing store --quarantine --since --until --load",
    resume_backfill: "landing store --quarantine",
    load_daily: "landing output --quarantine --since --load",
    import_folder: f"folder output --quarantine {_RESULT_OPTIONS}",
    compact: f"store output {_RESULT_OPTIONS}",
    chart: f"store keyword start end --lexicon --grain --latest-only {_RESULT_OPTIONS}",
    cloud: f"store --stop-words --size --latest-only {_RESULT_OPTIONS}",
    answer: "store requests answers --quarantine --lexicon --stop-words --load",
    follow_landing: f"landing store --quarantine {_STREAM_OPTIONS}",
    follow_chart: f"store keyword start end output --lexicon {_STREAM_OPTIONS}",
    follow_cloud: f"store output --stop-words --size {_STREAM_OPTIONS}",
    follow_rejects: f"store --quarantine {_STREAM_OPTIONS}",
    serve: f"store requests answers --quarantine --lexicon --stop-words {_STREAM_OPTIONS}",
    show: f"folder {_RESULT_OPTIONS}",
    run: f"query data_dir --set {_RESULT_OPTIONS}",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "papertone", description="Sentiment and word analytics over scholarly metadata."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser


def _handle_result(result: object, args: Arguments) -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif not isinstance(result, DataFrame):
        print(result)
    elif args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=80)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. On invalid arguments, print an error message and exit with status 2."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is None:
        for name, query in named_queries().items():
            print(f"{name:28} {query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("papertone").setLevel(logging.INFO)
    try:
        _handle_result(args.command(build_session(), args), args)
    except ValueError as error:
        parser.exit(2, f"papertone: {error}\n")
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        parser.exit(2, f"papertone: {error.getMessage()}\n")
