"""Listing and location analytics on Apache Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from hearthgrid.catalog import all_queries
from hearthgrid.city import SEARCHES
from hearthgrid.feeds import FEEDS, RENTAL, SALE
from hearthgrid.plans.archive.backfill import backfill_snapshots
from hearthgrid.plans.archive.packing import archive_rental_pages, archive_sale_pages
from hearthgrid.plans.flood.loading import load_flood_map
from hearthgrid.plans.serving.daily import run_archive_day, run_day
from hearthgrid.plans.serving.keywords import description_keyword_search
from hearthgrid.plans.serving.views import ServingViews
from hearthgrid.plans.serving.wide import WIDE_TABLE
from hearthgrid.plans.streets.departures import save_departure_bands
from hearthgrid.plans.streets.graph import build_graph
from hearthgrid.plans.streets.isochrones import save_isochrones
from hearthgrid.plans.streets.network import StreetMap
from hearthgrid.plans.surroundings.bands import load_bands
from hearthgrid.plans.surroundings.inputs import read_surroundings
from hearthgrid.plans.surroundings.stored import read_stored_surroundings
from hearthgrid.plans.surroundings.stores import load_stores
from hearthgrid.session import build_session
from hearthgrid.sources.archives import stream_files
from hearthgrid.sources.tables import read_table, stream_table
from hearthgrid.sources.warehouse import Warehouse
from hearthgrid.streaming.ingest import start_ingest_stream
from hearthgrid.streaming.unpacking import unpack_archive


def daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a feed's pending days, load and enrich the latest, and publish its reports."""
    around = (
        read_stored_surroundings(Warehouse(spark, args.surroundings))
        if args.surroundings
        else None
    )
    options = {"surroundings": around, "force": args.force, "strict": args.strict}
    published = run_day(
        spark, FEEDS[args.feed], args.input, args.output, args.day, **options
    )
    published.groupBy("search_name", "report").count().orderBy(
        "search_name", "report"
    ).show()


def replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run both feeds' daily jobs from a folder of zipped JSON pages."""
    loaded = args.surroundings and read_stored_surroundings(
        Warehouse(spark, args.surroundings)
    )
    around = loaded or read_surroundings(spark, args.tables)
    published = run_archive_day(
        spark, args.input, around, args.output, args.day, args.force
    )
    published.groupBy("search_name", "report").count().orderBy(
        "search_name", "report"
    ).show()


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a feed's snapshots and current table up to date from its files as they land."""
    feed = FEEDS[args.feed]
    stream = stream_table(spark, args.input, feed.table, args.files_per_batch)
    start_ingest_stream(
        stream, Warehouse(spark, f"{args.output}/{feed.name}"), feed, args.every
    ).awaitTermination()


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write both feeds' raw pages as zipped JSON files."""
    for feed, write_pages in (
        (SALE, archive_sale_pages),
        (RENTAL, archive_rental_pages),
    ):
        raw = read_table(spark, args.input, feed.table)
        write_pages(
            raw.filter(raw.scrape_day == args.day) if args.day else raw, args.output
        )


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a feed's missing snapshots from a folder of zipped JSON pages."""
    warehouse = Warehouse(spark, f"{args.output}/{args.feed}")
    days = backfill_snapshots(warehouse, FEEDS[args.feed], args.input, args.force)
    print(f"wrote {len(days)} days")


def unpack(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the records of newly landed zipped pages to a table of raw JSON."""
    unpack_archive(
        stream_files(spark, args.input, args.files_per_batch), args.output, args.every
    ).awaitTermination()


def surroundings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load commute bands, flood scenarios or grocery stores from their providers' files."""
    warehouse = Warehouse(spark, args.output)
    with warehouse.transaction():
        if args.bands:
            load_bands(warehouse, args.bands, args.bands_are_array)
        if args.flood:
            load_flood_map(
                warehouse, {int(period): path for period, path in args.flood}
            )
        if args.stores:
            load_stores(warehouse, args.stores)


def isochrones(spark: SparkSession, args: argparse.Namespace) -> None:
    """Draw commute bands from the street map and save them as JSON."""
    save = save_departure_bands if args.leaving else save_isochrones
    save(
        StreetMap.read(spark, args.input),
        read_table(spark, args.input, "places"),
        args.output,
    )


def graph(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the routing graph from the street map, unless there is a finished one."""
    built = build_graph(
        Warehouse(spark, args.output), StreetMap.read(spark, args.input), args.force
    )
    print(f"{built.junctions.count()} junctions, {built.edges.count()} edges")


def find(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the current listings whose descriptions match some keywords best."""
    ranked = description_keyword_search(spark, args.input, [args.keywords])
    ranked.filter(ranked.position <= args.rows).drop("keywords").orderBy(
        "feed", "position"
    ).show(args.rows * len(FEEDS))


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a statement over the named tables and searches in the output folder of the daily runs."""
    for feed in FEEDS.values():
        warehouse = Warehouse(spark, f"{args.output}/{feed.name}")
        if WIDE_TABLE in warehouse:
            ServingViews(warehouse, feed, SEARCHES[feed.name]).create()
    spark.sql(args.statement).show(args.rows, truncate=False)


def superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that a feed's tables no longer use, including those still kept for readers."""
    for folder in Warehouse(spark, f"{args.output}/{args.feed}").superseded():
        print(folder)


def expired(spark: SparkSession, args: argparse.Namespace) -> None:
    """List what earlier runs have left of a feed's tables and is safe to remove, one path per line."""
    for path in Warehouse(spark, f"{args.output}/{args.feed}").expired():
        print(path)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query, and show its first rows or write all of them as Parquet."""
    result = all_queries()[args.name](spark, args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _get_docstring_summary(function: Callable) -> str:
    return (inspect.getdoc(function) or "").partition("\n")[0]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hearthgrid", description=__doc__)
    parser.add_argument("--master", help="a Spark master; leave out under spark-submit")
    commands = parser.add_subparsers(required=True)

    def command(run: Callable, *folders: str, **options) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__,
            help=_get_docstring_summary(run),
            description=_get_docstring_summary(run),
            **options,
        )
        added.set_defaults(run=run)
        for folder in folders:
            added.add_argument(
                f"--{folder}", required=True, help=f"the {folder} folder"
            )
        return added

    options = command(daily, "input", "output")
    options.add_argument("feed", choices=FEEDS)
    options.add_argument(
        "--day", type=date.fromisoformat, help="the day to load (default: the latest)"
    )
    options.add_argument(
        "--surroundings",
        help="a folder of loaded surroundings (default: the input tables)",
    )
    options.add_argument(
        "--force", action="store_true", help="clean finished days again"
    )
    options.add_argument(
        "--strict", action="store_true", help="fail on an unreadable record"
    )

    options = command(replay, "input", "output")
    options.add_argument(
        "--day",
        type=date.fromisoformat,
        help="the last day to load (default: the latest)",
    )
    options.add_argument(
        "--force", action="store_true", help="build finished days again"
    )
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument("--surroundings", help="a folder of loaded surroundings")
    source.add_argument(
        "--tables", help="a folder of input tables to take the surroundings from"
    )

    streaming = argparse.ArgumentParser(add_help=False)
    streaming.add_argument(
        "--every", help="keep running with this interval, such as '1 minute'"
    )
    streaming.add_argument(
        "--files-per-batch", type=int, help="take at most this many files at a time"
    )
    command(follow, "input", "output", parents=[streaming]).add_argument(
        "feed", choices=FEEDS
    )
    command(unpack, "input", "output", parents=[streaming])

    options = command(sql, "output")
    options.add_argument(
        "statement", help="such as 'SELECT * FROM commuter_candidates'"
    )
    options.add_argument("--rows", type=int, default=20, help="how many rows to show")
    command(superseded, "output").add_argument("feed", choices=FEEDS)
    command(expired, "output").add_argument("feed", choices=FEEDS)

    options = command(find, "input")
    options.add_argument("keywords", help="such as 'quiet sunny balcony'")
    options.add_argument(
        "--rows", type=int, default=10, help="how many listings of each feed to show"
    )

    command(graph, "input", "output").add_argument(
        "--force", action="store_true", help="build a finished graph again"
    )

    options = command(archive, "input", "output")
    options.add_argument(
        "--day", type=date.fromisoformat, help="the day to archive (default: all)"
    )

    options = command(backfill, "input", "output")
    options.add_argument("feed", choices=FEEDS)
    options.add_argument(
        "--force", action="store_true", help="build finished days again"
    )

    options = command(isochrones, "input", "output")
    options.add_argument(
        "--leaving",
        action="store_true",
        help="draw car bands for trips that start at the places",
    )

    options = command(surroundings, "output")
    options.add_argument("--bands", help="isochrones as JSON Lines")
    options.add_argument(
        "--bands-are-array", action="store_true", help="the isochrones are a JSON array"
    )
    options.add_argument(
        "--flood", nargs=2, action="append", metavar=("RETURN_PERIOD", "GEOJSON")
    )
    options.add_argument("--stores", help="stores as CSV")

    queries = all_queries()
    listing = "\n".join(
        f"{name}: {_get_docstring_summary(function)}"
        for name, function in queries.items()
    )
    options = command(
        query,
        "input",
        epilog=listing,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    options.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    options.add_argument("--output", help="a new folder for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hearthgrid").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(args.master), args)
