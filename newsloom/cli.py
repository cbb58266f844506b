"""Run a news analytics job. Folders may be local paths or any URI that Spark can reach."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from newsloom.enrichment.curate import Dictionaries, Enricher
from newsloom.enrichment.gazetteer import Gazetteer
from newsloom.enrichment.models import SPACY_PIPELINE, ModelEnricher, SpacyModel
from newsloom.enrichment.space_topics import space_topics
from newsloom.enrichment.topics import TopicLexicon
from newsloom.enrichment.word_tags import WordTags
from newsloom.functions.text import is_one_of
from newsloom.plans.analysis import analyse
from newsloom.plans.ingest import ingest
from newsloom.plans.refresh import EmptyFeedError, RefreshPipeline
from newsloom.schemas import FEED_TYPES, TABLE_SCHEMAS
from newsloom.session import build_session
from newsloom.sources.landing import stream_lines
from newsloom.sources.remote import RemoteFeed
from newsloom.streaming.coverage import (
    CompanyMentions,
    CoverageWaves,
    SourceActivity,
    TopicTrend,
)
from newsloom.streaming.ingest import LandItems, RetryRecovery
from newsloom.streaming.warehouse import (
    CurateHistory,
    LatestArticles,
    StarUpsert,
    open_streamed_history,
)
from newsloom.warehouse.history import History
from newsloom.warehouse.star import Star
from newsloom.warehouse.views import Warehouse
from newsloom.workspace import releasing_intermediates, save, unique_name

_QUERY_PACKAGES = [
    "sources",
    "enrichment",
    "warehouse",
    "plans",
    "analytics",
    "streaming",
    "learning",
]


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of every package's ``queries`` module, by name."""
    modules = [
        import_module(f"newsloom.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _lexicon(spark: SparkSession, args: argparse.Namespace) -> TopicLexicon:
    return TopicLexicon(
        spark.read.parquet(args.lexicon) if args.lexicon else space_topics(spark)
    )


def _gazetteer(spark: SparkSession, args: argparse.Namespace) -> Gazetteer:
    if not args.gazetteer:
        raise SystemExit("This job needs --gazetteer.")
    return Gazetteer(spark.read.parquet(args.gazetteer))


def _enricher(spark: SparkSession, args: argparse.Namespace) -> Enricher:
    if not args.gazetteer and not args.word_tags:
        return ModelEnricher(
            partial(SpacyModel, args.spacy_pipeline), _lexicon(spark, args)
        )
    if not args.word_tags:
        raise SystemExit("This job needs --word-tags along with --gazetteer.")
    return Dictionaries(
        _lexicon(spark, args),
        _gazetteer(spark, args),
        WordTags(spark.read.parquet(args.word_tags)),
    )


def _read_responses(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS["feed_pages"]).parquet(
        folder, recursiveFileLookup=True
    )


# Each stream's job, the layout of its input, and what it needs besides a folder.
_STREAMS = {
    "land-items": (LandItems, "feed_pages", []),
    "retry-recovery": (RetryRecovery, "feed_pages", []),
    "curate-history": (CurateHistory, "landing_lines", [_enricher]),
    "star-upsert": (StarUpsert, "landing_lines", [_lexicon]),
    "latest-articles": (LatestArticles, "feed_articles", []),
    "topic-trend": (TopicTrend, "feed_articles", [_lexicon]),
    "source-activity": (SourceActivity, "feed_articles", []),
    "company-mentions": (CompanyMentions, "feed_articles", [_gazetteer]),
    "coverage-waves": (CoverageWaves, "feed_articles", [_gazetteer]),
}


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch the pages of a remote feed and store the responses."""
    remote = RemoteFeed(args.url, args.page_size, args.connections)
    for kind in args.kinds:
        folder = f"{args.responses}/run-{args.run_id}/{kind}"
        fetched = remote.extract(
            spark, kind, folder, args.run_id, args.offset, args.limit
        )
        print(f"{fetched.count()} responses stored in {folder}")


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the unique items of stored responses as JSON Lines."""
    report = ingest(
        _read_responses(spark, args.responses),
        args.landing,
        args.lost_pages,
        args.kinds,
    )
    print(f"Unique records landed: {report.records}. Pages lost: {report.lost_pages}.")


def _analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take a landing folder to the history and the star schema, and show the four reports."""
    star = Star(spark, args.database, args.star)
    for name, report in analyse(
        args.landing, args.history, star, _enricher(spark, args), args.rejects
    ).items():
        print(name)
        report.show(args.rows, truncate=False)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take a remote feed or stored responses to the landing, history, star schema and stored reports."""
    refresh = RefreshPipeline(spark, args.output, args.database, _enricher(spark, args))
    run_id = args.run_id or unique_name("run")
    print(f"If this run stops, resume it with --run-id {run_id}")
    try:
        if args.url:
            remote = RemoteFeed(args.url, args.page_size, args.connections)
            refresh.from_feed(partial(remote.extract, spark, "articles"), run_id)
        else:
            refresh.from_responses(_read_responses(spark, args.responses), run_id)
    except EmptyFeedError as error:
        raise SystemExit(str(error)) from error
    refresh.inventory().show(truncate=False)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer SQL over curated_articles, dim_author, dim_site, dim_category and fact_news."""
    _save_or_show(Warehouse(spark, args.warehouse).sql(args.statement), args)


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete authors from a history and its star schema. After a failure, run it again."""
    unwanted = is_one_of("author_name", args.names)
    History(spark, f"{args.warehouse}/history").erase(unwanted)
    Star(spark, args.database, f"{args.warehouse}/star").erase_authors(unwanted)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Gather the small files that a stopped curate-history stream has left."""
    print(f"{len(open_streamed_history(spark, args.output).compact())} years compacted")


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job over the files that appear in a folder."""
    job, layout, needs = _STREAMS[args.job]
    if layout == "landing_lines":
        stream = stream_lines(spark, args.input, maxBytesPerTrigger=args.batch_bytes)
    else:
        reader = spark.readStream.schema(TABLE_SCHEMAS[layout]).option(
            "maxBytesPerTrigger", args.batch_bytes
        )
        stream = reader.parquet(args.input, recursiveFileLookup=True)
    trigger = {"processingTime": args.every} if args.every else {}
    job(spark, args.output, *[load(spark, args) for load in needs]).start(
        stream, **trigger
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of tables, and show or store its result."""
    _save_or_show(discover_queries()[args.name](spark, args.tables), args)


def _save_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        save(result, args.output)
    else:
        result.show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="newsloom", description=__doc__)
    commands = parser.add_subparsers(required=True)

    feeds = argparse.ArgumentParser(add_help=False)
    feeds.add_argument(
        "--kinds",
        nargs="+",
        choices=FEED_TYPES,
        default=["articles"],
        help="the feeds to read",
    )
    remote = argparse.ArgumentParser(add_help=False)
    remote.add_argument(
        "--page-size", type=int, default=RemoteFeed.page_size, help="items per request"
    )
    remote.add_argument(
        "--connections",
        type=int,
        default=RemoteFeed.connections,
        help="requests under way at once",
    )
    shown = argparse.ArgumentParser(add_help=False)
    shown.add_argument("--rows", type=int, default=20, help="how many rows to show")
    enriched = argparse.ArgumentParser(add_help=False)
    enriched.add_argument(
        "--lexicon", help="Parquet topic terms; by default eleven topics of space news"
    )
    enriched.add_argument("--gazetteer", help="Parquet known names")
    enriched.add_argument("--word-tags", help="Parquet word classes")
    enriched.add_argument(
        "--spacy-pipeline",
        default=SPACY_PIPELINE,
        help="used without --gazetteer and --word-tags",
    )

    def command(
        run: Callable, *parents: argparse.ArgumentParser, **required: str
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.strip("_"),
            parents=parents,
            help=run.__doc__,
            description=run.__doc__,
        )
        added.set_defaults(run=run)
        for name, meaning in required.items():
            added.add_argument(
                f"--{name.replace('_', '-')}", required=True, help=meaning
            )
        return added

    responses = "folder of feed responses"
    landing = "JSON Lines folder"
    database = "database of the star schema"
    extract = command(
        _extract, feeds, remote, url="base URL of the service", responses=responses
    )
    extract.add_argument(
        "--run-id",
        type=int,
        required=True,
        help="a number that grows with each extraction",
    )
    extract.add_argument(
        "--offset", type=int, default=0, help="position of the first item"
    )
    extract.add_argument("--limit", type=int, help="number of items; by default all")

    command(
        _ingest,
        feeds,
        responses=responses,
        landing=landing,
        lost_pages="folder for the list of lost pages",
    )
    analysis = command(
        _analyse,
        enriched,
        shown,
        landing=landing,
        history="folder of the history",
        database=database,
    )
    analysis.add_argument(
        "--star",
        help="folder of the star's tables; needed unless the catalog is persistent",
    )
    analysis.add_argument(
        "--rejects", help="folder for the lines that are no JSON object"
    )
    refresh = command(
        _refresh, enriched, remote, output="folder for all outputs", database=database
    )
    source = refresh.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--url", help="base URL of the service to fetch the articles from"
    )
    source.add_argument("--responses", help=responses)
    refresh.add_argument(
        "--run-id",
        help="name of the run; given again, it resumes after the last finished stage",
    )

    warehouse = "output folder of a refresh"
    stored = "folder to store the result in, as Parquet"
    sql = command(_sql, shown, warehouse=warehouse)
    sql.add_argument("statement")
    sql.add_argument("--output", help=stored)
    command(_erase, warehouse=warehouse, database=database).add_argument(
        "names", nargs="+"
    )
    command(_compact, output="output folder of the stream")

    stream = command(
        _stream,
        enriched,
        input="folder to watch",
        output="folder for the checkpoint and outputs",
    )
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        default=2**36,
        help="the most input that one batch takes",
    )

    query = command(_query, shown, tables="folder of <table>.parquet inputs")
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("--output", help=stored)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("newsloom").setLevel(logging.INFO)
    with releasing_intermediates(spark := build_session()):
        args.run(spark, args)
