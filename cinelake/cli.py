"""Ingest and analyse crawled movie data with Spark."""

import argparse
import inspect
import logging
import signal
import time
import uuid
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cinelake import addresses
from cinelake.jobs import Lake, write_keywords
from cinelake.models.segmenter import train_statistical_tokenizer
from cinelake.operators.changes import (
    PRODUCTION_CAPTURE,
    TEST_DATABASE_CAPTURE,
    Capture,
)
from cinelake.operators.gc_logs import LOG_SUFFIX, SLOW_THRESHOLD_SECONDS, scan_gc_logs
from cinelake.operators.keywords import KEYWORD_COUNT
from cinelake.operators.reviews import CRAWLER_FORMAT, ReviewFormat
from cinelake.operators.segmentation import build_dictionary_tokenizer
from cinelake.operators.terms import (
    Tokenizer,
    cut_into_pairs,
    select_movie_texts,
    select_review_texts,
)
from cinelake.plans import (
    audience,
    catalogue,
    changes,
    gc_logs,
    keywords,
    learning,
    replication,
    review_feed,
    reviews,
    stores,
)
from cinelake.schemas import CDC_MESSAGE_SCHEMA
from cinelake.session import build_session
from cinelake.sinks.stores import ReviewStore
from cinelake.sources.jdbc import database_at
from cinelake.sources.kafka import MESSAGES_PER_BATCH
from cinelake.sources.tables import FILES_PER_BATCH, read_replicated_tables, read_table
from cinelake.sources.text_files import list_files
from cinelake.streaming.publishing import (
    preview_messages,
    publish_to_folder,
    publish_to_kafka,
)
from cinelake.streaming.replication import (
    CONSUMER_GROUP,
    MESSAGES_PER_PARTITION,
    Replica,
    backfill,
    catch_up,
    replicate,
)
from cinelake.streaming.review_ingest import (
    changed_files,
    ingest_review_files,
    ingest_reviews,
)
from cinelake.streaming.snapshots import (
    DATABASE,
    SERVER,
    publish_snapshot,
    publish_snapshot_to_kafka,
)
from cinelake.streaming.tailing import ReviewFileTailer
from cinelake.workspace import discarding_intermediates

log = logging.getLogger(__name__)

_PLAN_MODULES = (
    audience,
    catalogue,
    changes,
    gc_logs,
    keywords,
    learning,
    replication,
    review_feed,
    reviews,
    stores,
)
_FEED_HELP = "a Parquet file or folder of messages, or kafka://<brokers>/<topics>"
_FILES_HELP = "a folder of text files, or a *.parquet table with one row per file"
_PER_BATCH_HELP = f"the most files ({FILES_PER_BATCH} by default) or Kafka messages ({MESSAGES_PER_BATCH}) in one batch"
_WORDS_HELP = "a text file with one word per line, or a *.parquet table of word lists"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command in its own Spark session."""
    args = build_parser().parse_args(argv)
    if args.run is _list:
        return _list()
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cinelake").setLevel(logging.INFO)
    with build_session(f"cinelake {args.command}") as spark, discarding_intermediates(
        spark
    ):
        # Stop streams gracefully on either signal. PySpark's own handler would cancel their jobs and make them fail.
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, signal.default_int_handler)
        args.run(spark, args)


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the queries defined in :mod:`cinelake.plans`, keyed by name."""
    return {
        name: query
        for module in _PLAN_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Parsed arguments expose the command's handler as ``run(spark, args)``."""
    parser = argparse.ArgumentParser(prog="cinelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    (
        trigger_opts,
        batch_opts,
        offset_opts,
        seed_opts,
        cdc_opts,
        format_opts,
        keyword_opts,
        output_opts,
    ) = (argparse.ArgumentParser(add_help=False) for _ in range(8))
    trigger_opts.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep following the source at this interval",
    )
    batch_opts.add_argument("--per-batch", type=int, help=_PER_BATCH_HELP)
    offset_opts.add_argument(
        "--start",
        default="earliest",
        help="where a new job starts on Kafka: earliest or latest",
    )
    seed_opts.add_argument(
        "--seed",
        metavar="DATA_DIR",
        help="start a new target from the tables in this folder",
    )
    cdc_opts.add_argument(
        "--load-time",
        type=datetime.fromisoformat,
        help="with a zone; by default the clock",
    )
    cdc_opts.add_argument(
        "--test-database",
        action="store_true",
        help="load the test database's eight tables",
    )
    cdc_opts.add_argument(
        "--databases", nargs="+", help="the source databases to allow"
    )
    cdc_opts.add_argument(
        "--exclude", nargs="*", metavar="TABLE", help="the source tables to drop"
    )
    format_opts.add_argument("--delimiter", default=CRAWLER_FORMAT.delimiter)
    format_opts.add_argument("--url-prefix", default=CRAWLER_FORMAT.url_prefix)
    format_opts.add_argument("--min-units", type=int, default=CRAWLER_FORMAT.min_units)
    keyword_opts.add_argument("--stop-words", required=True, help=_WORDS_HELP)
    keyword_opts.add_argument(
        "--dictionary",
        help=f"cut text into these words rather than pairs of characters: {_WORDS_HELP}",
    )
    keyword_opts.add_argument(
        "--count", type=int, default=KEYWORD_COUNT, help="keywords per movie and scope"
    )
    output_opts.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its start",
    )

    add_argument = add_command(
        "replicate", _replicate, trigger_opts, batch_opts, seed_opts, cdc_opts
    )
    add_argument("--source", required=True, help=_FEED_HELP)
    add_argument("--target", required=True, help="the replica's folder")
    add_argument("--group", default=CONSUMER_GROUP, help="the consumer group")

    add_argument = add_command("catch-up", _catch_up, seed_opts, cdc_opts, output_opts)
    add_argument("--source", required=True, help=_FEED_HELP)
    add_argument("--target", required=True, help="the replica's folder")
    add_argument("--group", default=CONSUMER_GROUP, help="the consumer group")
    add_argument(
        "--limit",
        type=int,
        default=MESSAGES_PER_PARTITION,
        help="the most messages per partition and batch",
    )
    add_argument("--batches", type=int, help="stop after so many batches")

    add_argument = add_command("snapshot", _snapshot)
    add_argument("--tables", required=True, metavar="DATA_DIR")
    add_argument("--topics", required=True, help="a new folder, or kafka://<brokers>")
    add_argument("--server", default=SERVER)
    add_argument("--database", default=DATABASE)

    add_argument = add_command("backfill", _backfill, cdc_opts)
    add_argument("--source", required=True, help="a Parquet file or folder of messages")
    add_argument("--target", required=True, help="the replica's folder")
    add_argument(
        "--table",
        required=True,
        choices=[spec.name for spec in TEST_DATABASE_CAPTURE.tables],
    )

    add_argument = add_command(
        "ingest-reviews",
        _ingest_reviews,
        trigger_opts,
        batch_opts,
        offset_opts,
        seed_opts,
        format_opts,
    )
    add_argument("--source", required=True, help=_FEED_HELP)
    for folder in ("store", "metrics", "progress"):
        add_argument(f"--{folder}", required=True, metavar="FOLDER")
    add_argument("--jdbc-url", help="also append the run's summary to this database")

    add_argument = add_command(
        "ingest-files", _ingest_files, trigger_opts, batch_opts, seed_opts, format_opts
    )
    add_argument("--source", required=True, help=_FILES_HELP)
    for folder in ("store", "progress"):
        add_argument(f"--{folder}", required=True, metavar="FOLDER")

    add_argument = add_command(
        "tail-files", _tail_files, trigger_opts, seed_opts, format_opts
    )
    for folder in ("source", "store", "positions"):
        add_argument(f"--{folder}", required=True, metavar="FOLDER")

    add_argument = add_command(
        "publish-files", _publish_files, trigger_opts, batch_opts, format_opts
    )
    add_argument("--source", required=True, help=_FILES_HELP)
    add_argument(
        "--topic", required=True, help="a folder, or kafka://<brokers>/<topic>"
    )
    add_argument("--progress", required=True, metavar="FOLDER")

    add_argument = add_command(
        "preview", _preview, trigger_opts, batch_opts, offset_opts
    )
    add_argument("--source", required=True, help=_FEED_HELP)
    add_argument("--output", required=True, metavar="FOLDER")

    add_argument = add_command("keywords", _keywords, keyword_opts)
    add_argument(
        "--reviews", required=True, help="a review store's folder, or a *.parquet table"
    )
    add_argument(
        "--comments",
        required=True,
        help="a replica's table folder, a *.parquet table, or a JDBC address",
    )
    add_argument("--output", required=True, help="the Parquet dataset to append to")
    add_argument("--overwrite", action="store_true", help="replace the dataset instead")
    add_argument(
        "--learn-words",
        action="store_true",
        help="extend the dictionary by the words found in the texts",
    )

    add_argument = add_command(
        "refresh", _refresh, batch_opts, offset_opts, seed_opts, keyword_opts
    )
    add_argument("--changes", required=True, help=_FEED_HELP)
    add_argument("--reviews", required=True, help=_FEED_HELP)
    add_argument(
        "--lake",
        required=True,
        help="the folder for the replica, reviews, metrics and keywords",
    )

    add_argument = add_command("compact", _compact)
    add_argument("--replica", metavar="FOLDER")
    add_argument("--store", metavar="FOLDER")

    add_argument = add_command("gc-scan", _gc_scan, output_opts)
    add_argument("--logs", required=True, help=_FILES_HELP)
    add_argument(
        "--threshold", type=float, default=SLOW_THRESHOLD_SECONDS, metavar="SECONDS"
    )

    add_argument = add_command("query", _query, output_opts)
    add_argument("name", choices=get_builtin_queries(), metavar="NAME")
    add_argument("data_dir", metavar="DATA_DIR")

    add_command("list", _list)
    return parser


def _replicate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replicate a CDC stream into keyed tables."""
    offsets_df = _init_replica(spark, args).ledger.read()
    messages = addresses.read_change_stream(
        spark, args.source, offsets_df, args.group, args.per_batch
    )
    replicate(
        messages, args.target, args.group, args.load_time, _capture(args), args.every
    )


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process the CDC backlog in batches with a per-partition message limit."""
    messages = addresses.read_change_log(
        spark, args.source, _init_replica(spark, args).ledger.read(), args.group
    )
    options = {"group": args.group, "limit": args.limit, "batches": args.batches}
    _write_or_show(
        catch_up(
            messages,
            args.target,
            **options,
            load_time=args.load_time,
            capture=_capture(args),
        ),
        args,
    )


def _snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a snapshot of the stored tables as CDC messages."""
    tables = read_replicated_tables(spark, args.tables)
    if args.topics.startswith("kafka://"):
        publish_snapshot_to_kafka(
            tables, args.topics.removeprefix("kafka://"), args.server, args.database
        )
    else:
        publish_snapshot(tables, args.topics, args.server, args.database)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge one table's full change log into a replica."""
    (spec,) = (spec for spec in TEST_DATABASE_CAPTURE.tables if spec.name == args.table)
    messages = spark.read.schema(CDC_MESSAGE_SCHEMA).parquet(args.source)
    label = f"backfill-{uuid.uuid4().hex}"
    backfill(messages, args.target, spec, label, args.load_time, _capture(args))


def _ingest_reviews(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest a topic of raw reviews into the store and record ingestion metrics."""
    _seed_store(spark, args)
    messages = addresses.read_review_stream(
        spark, args.source, args.per_batch, args.start
    )
    database = database_at(spark, args.jdbc_url) if args.jdbc_url else None
    ingest_reviews(
        messages,
        args.store,
        args.metrics,
        args.progress,
        _layout(args),
        args.every,
        database,
    )


def _ingest_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest the crawler's review files into the store."""
    _seed_store(spark, args)
    files = addresses.load_text_file_stream(
        spark, args.source, args.delimiter, args.per_batch
    )
    ingest_review_files(files, args.store, args.progress, _layout(args), args.every)
    if folder := addresses.resolve_text_folder(args.source):
        modified_files = changed_files(list_files(spark, folder), args.progress)
        count, sample_path = modified_files.selectExpr("count(*)", "min(path)").first()
        if count:
            log.warning(
                "%d files changed after they were loaded, such as %s; tail-files follows those",
                count,
                sample_path,
            )


def _tail_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest reviews that the crawler has appended to new or existing files."""
    _seed_store(spark, args)
    tailer = ReviewFileTailer(spark, args.store, args.positions, _layout(args))
    tailer.follow_folder(args.source)
    with suppress(KeyboardInterrupt):
        while args.every is not None:
            time.sleep(args.every)
            tailer.follow_folder(args.source)


def _publish_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the delimited records in the crawler's review files to a topic."""
    files = addresses.load_text_file_stream(
        spark, args.source, args.delimiter, args.per_batch
    )
    if kafka := addresses.parse_kafka_address(args.topic):
        publish_to_kafka(files, *kafka, args.progress, _layout(args), args.every)
    else:
        publish_to_folder(files, args.topic, args.progress, _layout(args), args.every)


def _preview(spark: SparkSession, args: argparse.Namespace) -> None:
    """Preview a topic's message keys and values for each micro-batch."""
    messages = addresses.read_review_stream(
        spark, args.source, args.per_batch, args.start
    )
    preview_messages(messages, args.output, every_seconds=args.every)


def _keywords(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rank each movie's keywords from its reviews, its comments and both combined."""
    reviews_df = addresses.load_reviews(spark, args.reviews)
    comments_df = addresses.load_comments(spark, args.comments)
    stop_words = addresses.load_word_list(spark, args.stop_words, "stop")
    if args.learn_words:
        dictionary = (
            addresses.load_word_list(spark, args.dictionary, "dictionary")
            if args.dictionary
            else stop_words
        )
        known_words = dictionary.union(stop_words)
        tokenizer = train_statistical_tokenizer(
            select_review_texts(reviews_df).union(
                select_movie_texts(comments_df, "comment")
            ),
            known_words,
        )
    else:
        tokenizer = _build_tokenizer(spark, args)
    write_keywords(
        reviews_df,
        comments_df,
        stop_words,
        args.output,
        args.count,
        args.overwrite,
        tokenizer,
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new CDC and review messages, then rank keywords from the updated stores."""
    lake = Lake(spark, args.lake)
    if args.seed:
        lake.replica.seed(
            read_replicated_tables(spark, args.seed),
            read_table(spark, args.seed, "saved_offsets"),
        )
        lake.reviews.seed(read_table(spark, args.seed, "review_store"))
    streams = (
        addresses.read_change_stream(
            spark,
            args.changes,
            lake.replica.ledger.read(),
            CONSUMER_GROUP,
            args.per_batch,
        ),
        addresses.read_review_stream(spark, args.reviews, args.per_batch, args.start),
    )
    stop_words = addresses.load_word_list(spark, args.stop_words, "stop")
    lake.refresh(
        *streams, stop_words, count=args.count, tokenizer=_build_tokenizer(spark, args)
    ).show()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a stopped replica's tables or a review store by merging in all changes."""
    tables = (
        list(Replica(spark, args.replica, TEST_DATABASE_CAPTURE).tables.values())
        if args.replica
        else []
    )
    if args.store:
        tables.append(ReviewStore(spark, args.store).table)
    for table in tables:
        table.compact()


def _gc_scan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract garbage collection timings from JVM logs and flag slow collections."""
    _write_or_show(
        scan_gc_logs(
            addresses.load_text_files(spark, args.logs, names=f"*{LOG_SUFFIX}"),
            args.threshold,
        ),
        args,
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a folder of Parquet tables."""
    _write_or_show(get_builtin_queries()[args.name](spark, args.data_dir), args)


def _list() -> None:
    """List the built-in queries."""
    for name, query in get_builtin_queries().items():
        print(f"{name:32}{query.__doc__}")


def _capture(args: argparse.Namespace) -> Capture:
    capture = TEST_DATABASE_CAPTURE if args.test_database else PRODUCTION_CAPTURE
    excluded_tables = (
        capture.excluded_tables if args.exclude is None else tuple(args.exclude)
    )
    return replace(
        capture,
        databases=tuple(args.databases or capture.databases),
        excluded_tables=excluded_tables,
    )


def _layout(args: argparse.Namespace) -> ReviewFormat:
    return ReviewFormat(
        delimiter=args.delimiter, url_prefix=args.url_prefix, min_units=args.min_units
    )


def _build_tokenizer(spark: SparkSession, args: argparse.Namespace) -> Tokenizer:
    if not args.dictionary:
        return cut_into_pairs
    return build_dictionary_tokenizer(
        addresses.load_word_list(spark, args.dictionary, "dictionary")
    )


def _init_replica(spark: SparkSession, args: argparse.Namespace) -> Replica:
    replica = Replica(spark, args.target, _capture(args))
    if args.seed:
        replica.seed(
            read_replicated_tables(spark, args.seed),
            read_table(spark, args.seed, "saved_offsets"),
        )
    return replica


def _seed_store(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.seed:
        ReviewStore(spark, args.store).seed(
            read_table(spark, args.seed, "review_store")
        )


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show()
