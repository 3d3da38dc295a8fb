"""Backfill daily snapshots from zipped pages. A corrupt file or record does not block the rest of its day."""

from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    count,
    from_json,
    json_object_keys,
    lit,
    sort_array,
    when,
)
from pyspark.sql.types import StructType

from hearthgrid.feeds import RENTAL, SALE, Feed
from hearthgrid.functions.dates import scrape_day_filter
from hearthgrid.functions.logic import any_of, prevent_pushdown
from hearthgrid.functions.text import ParseResult, is_full_match
from hearthgrid.plans.feeds.snapshots import SNAPSHOTS, write_snapshots
from hearthgrid.scratch import materialize, scratch_scope
from hearthgrid.sources.archives import (
    filter_page_files,
    read_archive_folder,
    unpack_records,
)
from hearthgrid.sources.tables import read_table
from hearthgrid.sources.warehouse import Warehouse

UNREADABLE_FILES = "unreadable_files"

# The pattern a JSON value must match to be cast to each non-string type.
_TYPE_PATTERNS = {
    "bigint": "[+-]?[0-9]+",
    "double": "[+-]?[0-9]+(?:[.][0-9]+)?(?:[eE][+-]?[0-9]+)?|NaN|-?Infinity",
    "boolean": "true|false",
}


def parse_typed_records(feed: Feed, records: DataFrame) -> DataFrame:
    """Parse raw_json into the columns of the feed's raw table, flagging type mismatches in `is_unfit`.

    Every leaf field is parsed as a string first, because a typed parse would silently turn mismatches into nulls.
    """
    types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(feed.record)
    }
    typed_columns, type_mismatches = [], []
    for key, data_type in types.items():
        raw_value = col("record")[key]
        if data_type in _TYPE_PATTERNS:
            value = when(
                is_full_match(raw_value, _TYPE_PATTERNS[data_type]),
                raw_value.try_cast(data_type),
            )
            type_mismatches.append(raw_value.isNotNull() & value.isNull())
        else:
            value = raw_value.cast(data_type.lower())
        typed_columns.append(value.alias(key.lower()))

    raw_schema = ", ".join(
        f"{key} {'string' if dtype in _TYPE_PATTERNS else dtype}"
        for key, dtype in types.items()
    )
    parsed = records.withColumn(
        "record", prevent_pushdown(from_json("raw_json", raw_schema))
    )
    return parsed.select(
        *typed_columns, any_of(type_mismatches).alias("is_unfit"), *records.columns
    )


@cache
def _to_archive_feed(feed: Feed) -> Feed:
    """Extend the feed's rules to retain each record's raw JSON and reject type mismatches."""
    fields = {"raw_json": ParseResult(col("raw_json"), is_bad=col("is_unfit"))}
    if feed.keeps_unknown_keys:
        unknown_keys = array_except(
            json_object_keys("raw_json"), lit(StructType.fromDDL(feed.record).names)
        )
        fields["extra_keys"] = array_join(sort_array(unknown_keys), ",")
    return feed.with_fields(fields, remarks=["raw_json"])


def backfill_snapshots(
    warehouse: Warehouse,
    feed: Feed,
    archive: DataFrame | str,
    force: bool = False,
    through: date | None = None,
) -> list[date]:
    """Write a snapshot for each pending day of an archive, up to `through` if given, and return those days.

    `archive` is the feed_archives table or a directory of zipped pages. Only files for pending days are opened, and
    unreadable files are quarantined with their status. A day with no readable records does not count as a load: it
    gets no snapshot and stays pending.
    """
    done_days = [] if force else list(warehouse.days(SNAPSHOTS))
    is_pending = (
        (col("feed") == feed.name)
        & ~scrape_day_filter(done_days)
        & (col("scrape_day") <= str(through or date.max))
    )
    status = col("status")
    with scratch_scope(warehouse.spark):
        files = (
            read_archive_folder(warehouse.spark, archive, is_pending)
            if isinstance(archive, str)
            else archive
        )
        parsed = materialize(
            parse_typed_records(
                feed,
                unpack_records(
                    filter_page_files(files).filter(is_pending).drop("feed")
                ),
            )
        )
        counts_by_day = dict(
            parsed.groupBy("scrape_day").agg(count("raw_json")).collect()
        )
        load_days = sorted(
            day for day, record_count in counts_by_day.items() if record_count
        )

        unreadable = parsed.filter(status != "ok").select(
            "file_path", status.alias("reasons"), "scrape_day"
        )
        warehouse.replace_partitions(UNREADABLE_FILES, unreadable, counts_by_day)
        records = parsed.dropna(subset="raw_json").drop("status")
        return write_snapshots(
            warehouse, _to_archive_feed(feed), records, load_days, force=True
        )


def _run_backfill(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    backfill_snapshots(warehouse, feed, read_table(spark, data_dir, "feed_archives"))
    return warehouse.read(SNAPSHOTS).drop("scrape_day", "raw_json")


def sale_archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily sale snapshots from the archive using the live feed's cleaning rules, and read them back."""
    return _run_backfill(spark, data_dir, SALE)


def rental_archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily rental snapshots backfilled from the archive, listing any JSON keys that are not in the schema.

    The stored snapshots also retain each record's raw JSON, so the values of those keys are not lost.
    """
    return _run_backfill(spark, data_dir, RENTAL)
