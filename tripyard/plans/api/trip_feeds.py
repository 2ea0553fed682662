"""Load trips from an API that uses page-number pagination.

A *feed* is one pagination run, from page 1 to the first empty page. It fails, and contributes no
rows, if any page in that range is missing, is an error response or is not an array of objects.
"""

import logging
import re
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.dataset import read_input
from tripyard.functions.columns import evaluate_once
from tripyard.functions.json_records import (
    ANY_OBJECT_SCHEMA,
    parse_json_as,
    build_struct_type,
)
from tripyard.functions.json_values import elements, json_type
from tripyard.functions.money import money_sum
from tripyard.functions.naming import snake_case_names
from tripyard.functions.times import parse_time, utc_now
from tripyard.operators.frames import repartition_if_few_splits
from tripyard.operators.nested import row_id
from tripyard.operators.running import with_running_sum
from tripyard.plans.api.loads import Destination
from tripyard.session import (
    allow_duplicate_json_keys,
    create_local_dataframe,
    force_skew_join_optimization,
)
from tripyard.sources.pages import MIN_ERROR_STATUS, fetch_numbered_pages
from tripyard.storage.scratch import materialize, create_scratch_folder
from tripyard.storage.table import Table, create_scratch_table

logger = logging.getLogger(__name__)

_TIMESTAMP_TYPE = "timestamp_ntz"

# JSON keys and their Spark types. Timestamps arrive as strings in yyyy-MM-dd HH:mm:ss format.
TRIP_RECORD = {
    "VendorID": "bigint",
    "tpep_pickup_datetime": _TIMESTAMP_TYPE,
    "tpep_dropoff_datetime": _TIMESTAMP_TYPE,
    "passenger_count": "bigint",
    "trip_distance": "double",
    "PULocationID": "bigint",
    "DOLocationID": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "tip_amount": "double",
    "total_amount": "double",
    "Airport_fee": "double",
}

AUDIT_SCHEMA = """
    feed_id bigint, status string, stop_page bigint, row_count bigint, new_fields bigint,
    schema_version bigint, loaded_at timestamp_ntz, field_names array<string>"""

_FEEDS_PER_CHUNK = 100_000
_RECORD_KEY = ("feed_id", "page_no", "position")


class FailedFeedError(Exception):
    """Raised by a strict load when a feed fails before reaching its final empty page."""


def _with_records(
    pages: DataFrame, element_type: str, *extra_cols: Column
) -> DataFrame:
    """Parse each page into `records`, a record count and a `state` of full, empty or broken."""
    body = F.col("body")
    records = F.col("parsed.value")
    # A page with a type mismatch fails the schema check but is still a valid array of objects.
    has_objects = (
        F.col("parsed.fits")
        | parse_json_as(body, f"array<{ANY_OBJECT_SCHEMA}>")["fits"]
    )
    is_http_ok = F.col("http_status") < MIN_ERROR_STATUS
    is_readable = is_http_ok & has_objects & F.forall(records, F.isnotnull)
    state = F.when(F.array_size(records) > 0, "full").otherwise("empty")
    return (
        repartition_if_few_splits(pages, "feed_id", "page_no")
        .withColumn(
            "parsed", evaluate_once(parse_json_as(body, f"array<{element_type}>"))
        )
        .select(
            "feed_id",
            "page_no",
            F.when(is_readable, state).otherwise("broken").alias("state"),
            F.array_size(records).alias("size"),
            records.alias("records"),
            *extra_cols,
        )
    )


def _get_feed_statuses(pages: DataFrame) -> DataFrame:
    """Return each feed's `status` and `stop_page` (first empty, broken or missing page from 1).

    Page 1 and each page's successor get placeholder rows, so a missing page appears with a null
    state. This takes two aggregations and avoids sorting an entire feed in a single task.
    """
    null_state = F.lit(None).cast("string")
    page_with_placeholders = F.stack(
        F.lit(3),
        *("page_no", "state"),
        *(F.lit(1).cast("bigint"), null_state),
        *(F.try_add("page_no", F.lit(1)), null_state),
    )
    page_states = (
        pages.select("feed_id", page_with_placeholders.alias("page_no", "state"))
        .filter(F.col("page_no") >= 1)
        .groupBy("feed_id", "page_no")
        .agg(F.coalesce(F.max("state"), F.lit("absent")).alias("state"))
    )
    stop_state = F.min_by("state", "page_no")
    feed_statuses = (
        page_states.filter(F.col("state") != "full")
        .groupBy("feed_id")
        .agg(
            F.when(stop_state == "empty", "completed")
            .otherwise("failed")
            .alias("status"),
            F.min("page_no").alias("stop_page"),
            stop_state.alias("stop_state"),
        )
    )
    return materialize(feed_statuses, "feed-outcomes")


def _filter_loadable_pages(pages: DataFrame, feed_statuses: DataFrame) -> DataFrame:
    force_skew_join_optimization(pages.sparkSession)
    completed_feeds = feed_statuses.filter(F.col("status") == "completed")
    is_in_range = (F.col("page_no") >= 1) & (F.col("page_no") < F.col("stop_page"))
    return pages.join(completed_feeds, "feed_id").filter(is_in_range)


def load_trip_pages(
    pages: DataFrame,
    destination: Destination,
    record: Mapping[str, str] = TRIP_RECORD,
    *,
    strict: bool = False,
) -> None:
    """Overwrite the `trips` table with the records from completed feeds.

    Fields declared in `record` become typed columns. Undeclared fields of any type are stored as
    rows in `trips__fields`, so an empty `record` preserves all values as received.

    Failed feeds are listed in `load_failed_feeds`. With `strict`, any failed feed aborts the load
    before the table is modified. The load is recorded in `load_history`.
    """
    with destination.load() as load:
        columns = dict(zip(snake_case_names(record), record.values(), strict=True))
        source_types = {
            key: "string" if dtype == _TIMESTAMP_TYPE else dtype
            for key, dtype in record.items()
        }
        body_to_reparse = F.when(
            _may_have_undeclared_keys(record), F.col("body")
        ).alias("body")
        typed_pages = _with_records(
            pages,
            build_struct_type(source_types) if record else ANY_OBJECT_SCHEMA,
            body_to_reparse,
        )
        typed_pages = materialize(typed_pages, "trip-pages")
        feed_statuses = _get_feed_statuses(typed_pages)
        failed_feeds = feed_statuses.filter(F.col("status") == "failed")
        _report_failures(failed_feeds, strict)

        loadable_pages = _filter_loadable_pages(typed_pages, feed_statuses)
        timestamps = {
            name: parse_time(name)
            for name, dtype in columns.items()
            if dtype == _TIMESTAMP_TYPE
        }
        trips = (
            loadable_pages.select(
                "feed_id",
                "page_no",
                F.posexplode("records").alias("position", "record"),
            )
            .select(*_RECORD_KEY, *(F.col("record")[key] for key in record))
            .toDF(*_RECORD_KEY, *columns)
            .withColumns(
                {
                    **timestamps,
                    "row_id": row_id("trips", *_RECORD_KEY),
                    "load_id": F.lit(load.id),
                }
            )
        )
        undeclared_fields = _extract_undeclared_fields(loadable_pages, record)
        load.replace(
            {"trips": trips, "trips__fields": undeclared_fields},
            {"failed_feeds": failed_feeds},
        )
        stored_fields = destination.table("trips__fields").read()
        load.note_fields("trips", stored_fields.select("field", "json_type"))


def _may_have_undeclared_keys(declared_keys: Collection[str]) -> Column:
    """Check for possible undeclared keys with a regex, so most pages can skip a second parse.

    Relies on every JSON key following an opening brace or a comma.
    """
    negative_lookaheads = "".join(f'(?!{re.escape(key)}")' for key in declared_keys)
    return F.col("body").rlike(rf'[{{,]\s*"{negative_lookaheads}')


def _extract_undeclared_fields(
    pages: DataFrame, declared_keys: Collection[str]
) -> DataFrame:
    """Return each non-null undeclared field value as a string, with its trip's `row_id`."""
    allow_duplicate_json_keys(pages.sparkSession)
    records = F.posexplode(elements(F.try_parse_json("body"))).alias(
        "position", "record"
    )
    fields = F.explode(F.col("record").cast("map<string, variant>")).alias(
        "field", "value"
    )
    return (
        pages.filter(F.isnotnull("body"))
        .select("feed_id", "page_no", records)
        .withColumn("row_id", row_id("trips", *_RECORD_KEY))
        .select("feed_id", "row_id", fields)
        .filter(~F.col("field").isin(list(declared_keys)))
        .withColumn("json_type", evaluate_once(json_type(F.col("value"))))
        .filter(F.isnotnull("json_type"))
        .withColumn("value", F.col("value").cast("string"))
    )


def _report_failures(failed_feeds: DataFrame, strict: bool) -> None:
    count, first = failed_feeds.agg(F.count("*"), F.min(F.struct("*"))).first()
    if not count:
        return
    message = f"page {first.stop_page} of feed {first.feed_id} is {first.stop_state}"
    if strict:
        raise FailedFeedError(message)
    logger.warning("%d failed feeds are left out; for one, %s", count, message)


def load_trip_api(url: str, destination: Destination) -> None:
    """Fetch and load pages from a URL template containing `{page}` and optionally `{page_size}`.

    If pagination fails before the empty page, the load fails and the existing table is unchanged.
    """
    feeds = create_local_dataframe(
        destination.spark, [(1, url)], "feed_id bigint, url string"
    )
    load_trip_pages(fetch_numbered_pages(feeds), destination, strict=True)


def trip_pages_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the typed trips from all completed feeds.

    Values of the wrong type become null. `row_id` is derived from the record's feed, page and
    position, so it is stable across reruns.
    """
    destination = Destination(spark, create_scratch_folder(spark, "trip-api"))
    load_trip_pages(read_input(spark, data_dir, "trip_pages"), destination)
    return destination.table("trips").read()


def trip_pages_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips with no declared fields and profile the values by feed, field and JSON type.

    The profile covers every value the API sent, reporting counts, numeric sums and string min/max.
    New fields and values of an unexpected type appear as separate rows.
    """
    destination = Destination(spark, create_scratch_folder(spark, "trip-api"))
    load_trip_pages(read_input(spark, data_dir, "trip_pages"), destination, {})
    numeric_value, string_value = (
        F.when(F.col("json_type") == type_name, F.col("value"))
        for type_name in ("number", "string")
    )
    return (
        destination.table("trips__fields")
        .read()
        .groupBy("feed_id", "field", "json_type")
        .agg(
            F.count("*").alias("records"),
            money_sum(numeric_value.try_cast("double")).alias("total"),
            F.min(string_value).alias("min_text"),
            F.max(string_value).alias("max_text"),
        )
    )


def audit_feeds(pages: DataFrame, audit_table: Table) -> None:
    """Append a row for each feed not yet in `audit_table`, treating feeds as loads in ID order.

    The schema version increments for each completed feed that introduces a new field.
    """
    audit_table.create_if_absent(AUDIT_SCHEMA)
    history = audit_table.read()
    field_names = F.array_distinct(F.flatten(F.transform("records", F.map_keys)))
    summaries = _with_records(
        pages.join(history, "feed_id", "left_anti"), "map<string, string>"
    )
    summaries = materialize(
        summaries.withColumn("names", field_names).drop("records"), "trip-pages"
    )
    feed_statuses = _get_feed_statuses(summaries)
    loadable_pages = _filter_loadable_pages(summaries, feed_statuses)

    known_fields = history.select(F.explode("field_names").alias("name"))
    new_fields = (
        loadable_pages.select("feed_id", F.explode("names").alias("name"))
        .groupBy("name")
        .agg(F.min("feed_id").alias("feed_id"))
        .join(known_fields, "name", "left_anti")
        .groupBy("feed_id")
        .agg(
            F.count("*").alias("new_fields"),
            F.collect_list("name").alias("field_names"),
        )
    )
    row_counts = loadable_pages.groupBy("feed_id").agg(F.sum("size").alias("row_count"))
    feeds = feed_statuses.join(row_counts, "feed_id", "left").join(
        new_fields, "feed_id", "left"
    )
    versioned_feeds = with_running_sum(
        materialize(feeds.fillna({"row_count": 0, "new_fields": 0}), "feeds"),
        "changes",
        (F.col("new_fields") > 0).cast("bigint"),
        by=[],
        order="feed_id",
        chunk=F.floor(F.col("feed_id") / _FEEDS_PER_CHUNK),
    )
    last_version = history.agg(F.coalesce(F.max("schema_version"), F.lit(0))).scalar()
    entries = versioned_feeds.withColumns(
        {"schema_version": last_version + F.col("changes"), "loaded_at": utc_now()}
    )
    audit_table.append(entries.select(*audit_table.schema.names))


def trip_feed_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit table with each feed's status, row count and schema version.

    `stop_page` is where pagination completed or failed. A version increase marks new API fields.
    """
    audit_table = create_scratch_table(spark, "feed-audit")
    audit_feeds(read_input(spark, data_dir, "trip_pages"), audit_table)
    return audit_table.read().drop("field_names")
