"""Command-line interface for running built-in queries and the jobs that keep a target or index in sync."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from docloom.jobs.search_index import SearchIndex
from docloom.jobs.sync import SearchServerSink, Sync, run_polling_loop
from docloom.model import INDEX_NAME, POLL_SECONDS
from docloom.plans import all_queries, index, search, streams
from docloom.session import build_session
from docloom.sinks.search_server import HttpTransport, SearchServer
from docloom.sinks.target import DocumentTarget
from docloom.sources.catalog import Catalog, read_checked_catalog
from docloom.sources.database import Database
from docloom.sources.tables import read_table


def _read_json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text(encoding="utf-8"))


OPTIONS = {
    "query": {
        "choices": all_queries(),
        "metavar": "query",
        "help": "a name from the list command",
    },
    "job": {"choices": streams.JOBS},
    "--data": {"required": True, "help": "folder of <table>.parquet"},
    "--output": {
        "help": "new folder for the result as Parquet; by default its start is printed"
    },
    "--source": {"required": True, "help": "folder of <table>.parquet, or a jdbc: URL"},
    "--schema": {
        "default": Database.schema,
        "help": "database schema of the five tables",
    },
    "--jdbc-options": {
        "type": _read_json_file,
        "default": {},
        "help": "JSON file with user, password and so on",
    },
    "--scans": {
        "type": int,
        "default": Database.scans_per_table,
        "help": "database connections per table",
    },
    "--target": {"required": True, "help": "folder of the stored documents"},
    "--state": {"required": True, "help": "folder of the saved cursor"},
    "--adopt-state": {
        "type": Path,
        "help": "JSON file with the last_record_date to start a new job from",
    },
    "--limit": {"type": int, "help": "documents per poll; by default all that are due"},
    "--look-back": {
        "type": float,
        "help": "seconds by which a commit may trail its stamp",
    },
    "--follow": {
        "action": "store_true",
        "help": f"keep looking for more every {POLL_SECONDS} seconds",
    },
    "--server": {"help": "URL of a search server that also gets every change"},
    "--server-headers": {
        "type": _read_json_file,
        "default": {},
        "help": "JSON file with HTTP headers for the server",
    },
    "--server-index": {
        "default": INDEX_NAME,
        "help": "name of the index on the server",
    },
    "--connections": {"type": int, "help": "tasks that may send to the server at once"},
    "--index": {"required": True, "help": "folder of the stored index"},
    "--update": {
        "action": "store_true",
        "help": "index only what changed since the last run",
    },
    "--inbox": {"required": True, "help": "folder in which the stream's files arrive"},
    "--home": {"required": True, "help": "folder of the job's checkpoint and tables"},
    "--max-files": {"type": int, "help": "files per micro-batch"},
}
SOURCE_OPTIONS = (
    "--source",
    "--schema",
    "--jdbc-options",
    "--scans",
    "--target",
    "--state",
)
SERVER_OPTIONS = ("--server", "--server-headers", "--server-index", "--connections")


def _show_or_write(df: DataFrame, args: Namespace) -> None:
    if args.output is None:
        df.show()
    else:
        df.write.parquet(args.output)


def _get_database(args: Namespace) -> Database | None:
    if not args.source.startswith("jdbc:"):
        return None
    return Database(args.source, args.schema, args.jdbc_options, args.scans)


def _read_source_catalog(spark: SparkSession, args: Namespace) -> Catalog:
    database = _get_database(args)
    return (
        read_checked_catalog(spark, args.source)
        if database is None
        else database.snapshot(spark)
    )


def _get_forwarding_options(
    args: Namespace, base_dir: str
) -> dict[str, SearchServerSink]:
    """Return the keyword arguments that make a sync forward changes to the search server, if one is configured."""
    if args.server is None:
        return {}
    transport = HttpTransport(args.server, args.server_headers)
    server = SearchServer(transport, args.server_index, connections=args.connections)
    return {"forward": SearchServerSink(server, f"{base_dir}/refused")}


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a directory of Parquet tables."""
    _show_or_write(all_queries()[args.query](spark, args.data), args)


def _sync(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load films changed since the saved cursor; the first run is a full load."""
    database = _get_database(args)

    def poll(sync: Sync) -> None:
        watermark = (
            None
            if args.look_back is None
            else datetime.now(UTC) - timedelta(seconds=args.look_back)
        )
        if database is None:
            sync.poll(
                read_checked_catalog(spark, args.source),
                args.limit,
                complete_until=watermark,
            )
        else:
            sync.poll_database(spark, database, args.limit, complete_until=watermark)

    sync = Sync.at(
        spark, args.target, args.state, **_get_forwarding_options(args, args.state)
    )
    if args.adopt_state is not None:
        sync.state.adopt(args.adopt_state.read_text(encoding="utf-8"))
    run_polling_loop(spark, sync, poll, None if args.follow else 1)


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Reconcile changes that incremental sync misses: deletes, link table changes and backdated updates."""
    sync = Sync.at(
        spark, args.target, args.state, **_get_forwarding_options(args, args.state)
    )
    sync.repair(_read_source_catalog(spark, args)).groupBy("status").count().show()


def _resend(spark: SparkSession, args: Namespace) -> None:
    """Rebuild and reload the documents rejected by the target or the search server."""
    sync = Sync.at(
        spark, args.target, args.state, **_get_forwarding_options(args, args.state)
    )
    sync.resend(
        _read_source_catalog(spark, args),
        None if sync.forward is None else sync.forward.refused(spark),
    )
    sync.target.quarantine().groupBy("reason").count().show()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a stored target into one batch, so readers no longer have to deduplicate document versions."""
    DocumentTarget(spark, args.target).table.compact()


def _index(spark: SparkSession, args: Namespace) -> None:
    """Build, replace or incrementally update the stored search index."""
    if not args.update:
        index.search_index_build(spark, args.data, args.index).show()
        return
    search_index = SearchIndex.open(
        args.index, read_table(spark, args.data, "stop_words")
    )
    search_index.sync.poll(read_checked_catalog(spark, args.data))
    for table in (search_index.sync.target.table, search_index.table):
        table.compact_if_due()


def _search(spark: SparkSession, args: Namespace) -> None:
    """Run all saved searches against a stored index."""
    _show_or_write(search.stored_index_search(spark, args.data, args.index), args)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a directory."""
    job = streams.open_job(
        streams.JOBS[args.job],
        spark,
        args.data,
        args.home,
        **_get_forwarding_options(args, args.home),
    )
    job.start(job.read(args.inbox, args.max_files), args.follow).awaitTermination()
    _show_or_write(job.result(), args)


COMMANDS = {
    "run": (_run, "query", "--data", "--output"),
    "sync": (
        _sync,
        *SOURCE_OPTIONS,
        "--adopt-state",
        "--limit",
        "--look-back",
        "--follow",
        *SERVER_OPTIONS,
    ),
    "repair": (_repair, *SOURCE_OPTIONS, *SERVER_OPTIONS),
    "resend": (_resend, *SOURCE_OPTIONS, *SERVER_OPTIONS),
    "compact": (_compact, "--target"),
    "index": (_index, "--data", "--index", "--update"),
    "search": (_search, "--data", "--index", "--output"),
    "stream": (
        _stream,
        "job",
        "--data",
        "--inbox",
        "--home",
        "--max-files",
        "--follow",
        "--output",
        *SERVER_OPTIONS,
    ),
}


def _summary(func: Callable) -> str:
    return func.__doc__.splitlines()[0].replace("``", "")


def _parse(argv: Sequence[str] | None) -> Namespace:
    parser = ArgumentParser(prog="docloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one in Spark's own settings"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name the ready-made queries.")
    for name, (handler, *options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_summary(handler), description=_summary(handler)
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)
    if args.command == "stream" and args.server is not None and args.job != "sync":
        parser.error("only the sync job can feed a search server")
    return args


def main(argv: Sequence[str] | None = None) -> None:
    args = _parse(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name}: {_summary(query)}" for name, query in all_queries().items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("docloom").setLevel(logging.INFO)
    COMMANDS[args.command][0](build_session(master=args.master), args)
