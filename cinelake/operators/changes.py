"""Convert change data capture (CDC) messages to typed rows.

A message's value is ``{"schema": {"name": "<server>.<database>.<table>.<kind>"}, "payload": ...}``, or null for a
tombstone. The payload is the new row or, for the ``Envelope`` kind, a full change event with the row under ``after``.
Parsing, routing and decoding are stateless, so batch and streaming jobs share them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.json_values import (
    get_field_text,
    get_field_texts,
    extract_nested_json,
    parse_strict_json_object,
    normalize_field_names,
    quote_floats,
    decode_json_value,
)
from cinelake.functions.times import get_load_timestamp
from cinelake.operators.grouping import latest_per_key, with_column_evaluated_once
from cinelake.schemas import (
    INGEST_METRICS,
    MESSAGE_POSITION_COLUMNS,
    REPLICATED_TABLES,
    SMOKE_TABLE,
    TableSpec,
)
from cinelake.workspace import repartition_small_input

REJECTED_OUTCOMES = ("malformed", "unknown_table", "bad_key")


@dataclass(frozen=True)
class Capture:
    """CDC configuration: load changes from ``databases``, except for ``excluded_tables``, into ``tables``."""

    databases: tuple[str, ...] = ("films",)
    excluded_tables: tuple[str, ...] = ("trick_url", "steaming_record")
    tables: tuple[TableSpec, ...] = REPLICATED_TABLES

    def admits(self) -> Column:
        """Return the filter predicate on the ``db_name`` and ``table_name`` columns added by :func:`parse_changes`."""
        return F.col("db_name").isin(list(self.databases)) & ~F.col("table_name").isin(
            list(self.excluded_tables)
        )

    def only(self, spec: TableSpec) -> "Capture":
        """Return a copy restricted to one table; the other tables are routed as filtered rather than unknown."""
        other_tables = (table.name for table in self.tables if table.name != spec.name)
        return Capture(self.databases, (*self.excluded_tables, *other_tables), (spec,))


PRODUCTION_CAPTURE = Capture()
TEST_DATABASE_CAPTURE = Capture(
    ("test",), (), (*REPLICATED_TABLES, INGEST_METRICS, SMOKE_TABLE)
)


def drop_tombstones(messages: DataFrame) -> DataFrame:
    """Drop tombstones, the null-valued messages that follow a delete."""
    return messages.filter(F.col("msg_value").isNotNull())


def prefilter_by_table(messages: DataFrame, spec: TableSpec) -> DataFrame:
    """Filter out messages that cannot belong to the given table, without parsing them.

    A change message contains its table name verbatim, unless plain letters are written as Unicode escapes.
    """
    value = F.col("msg_value")
    return messages.filter(value.contains(f".{spec.name}.") | value.contains("\\u00"))


def parse_changes(messages: DataFrame) -> DataFrame:
    """Parse each value and add ``db_name``, ``table_name``, ``is_event``, ``payload`` and the new ``row``.

    ``payload`` and ``row`` map raw field names to raw text values, and are null unless they were JSON objects.
    ``db_name`` and ``table_name`` are null for tombstones and for values that are malformed or have no table name.
    """
    value = quote_floats("msg_value")
    message = parse_strict_json_object(
        value, "schema struct<name string>, payload map<string, string>"
    )
    parsed = with_column_evaluated_once(
        repartition_small_input(messages), "message", message
    )
    schema_name = F.col("message.schema.name")
    # A schema name that is an array or an object is parsed as its JSON text.
    name_parts = F.when(
        ~schema_name.rlike(r"\A[\[{].*[\]}]\z"), F.split(schema_name, r"\.")
    )
    event = F.from_json(value, "payload struct<after map<string, string>>")
    is_event = schema_name.endswith(".Envelope")
    return parsed.withColumns(
        {
            "db_name": F.try_element_at(name_parts, F.lit(-3)),
            "table_name": F.when(
                F.size(name_parts) >= 3, F.try_element_at(name_parts, F.lit(-2))
            ),
            "is_event": is_event,
            "payload": F.col("message.payload"),
            "row": F.when(is_event, event["payload"]["after"]).otherwise(
                F.col("message.payload")
            ),
        }
    ).drop("message")


def route_changes(
    messages: DataFrame, capture: Capture = PRODUCTION_CAPTURE
) -> DataFrame:
    """Assign each message an ``outcome``, and add the ``id`` of loadable messages.

    The outcome is the first match among ``tombstone``, ``malformed``, ``filtered``, ``unknown_table``, ``no_row``
    (e.g. a delete), ``bad_key`` and ``load``. The row's fields are returned in ``field_names`` and ``field_values``.
    """
    parsed = with_column_evaluated_once(parse_changes(messages), "row", F.col("row"))
    normalized = with_column_evaluated_once(
        parsed, "field_names", normalize_field_names("row")
    )
    table_name = F.col("table_name")
    id_text = get_field_text("field_names", F.map_values("row"), "id")
    has_string_key = table_name.isin(
        [spec.name for spec in capture.tables if spec.columns["id"] == "string"]
    )
    outcome = (
        F.when(F.col("msg_value").isNull(), "tombstone")
        .when(table_name.isNull(), "malformed")
        .when(~capture.admits(), "filtered")
        .when(~table_name.isin([spec.name for spec in capture.tables]), "unknown_table")
        .when(F.col("row").isNull(), "no_row")
        .when(
            id_text.isNull()
            | (~has_string_key & decode_json_value(id_text, "bigint").isNull()),
            "bad_key",
        )
        .otherwise("load")
    )
    routed = normalized.withColumns(
        {"field_values": F.map_values("row"), "outcome": outcome}
    )
    with_id = routed.withColumn(
        "id", F.when(F.col("outcome") == "load", decode_json_value(id_text, "bigint"))
    )
    return with_id.drop("is_event", "payload", "row")


def decode_changes(
    routed: DataFrame, spec: TableSpec, columns: Sequence[str] | None = None
) -> DataFrame:
    """Decode one table's loadable changes to message position, ``msg_time`` and typed ``columns`` (all by default).

    Fields are matched to columns by name, ignoring case and underscores. A value that is missing or cannot be
    converted becomes null; the row is not dropped.
    """
    columns = list(columns or spec.payload_columns)
    loadable = routed.filter(
        (F.col("outcome") == "load") & (F.col("table_name") == spec.name)
    )
    extracted = with_column_evaluated_once(
        loadable, "texts", get_field_texts("field_names", "field_values", columns)
    )
    raw_values = F.col("texts")
    typed_columns = [
        decode_json_value(raw_values[i], spec.columns[name]).alias(name)
        for i, name in enumerate(columns)
    ]
    return extracted.select(*MESSAGE_POSITION_COLUMNS, "msg_time", *typed_columns)


def extract_table_changes(
    messages: DataFrame,
    spec: TableSpec,
    columns: Sequence[str] | None = None,
    capture: Capture = PRODUCTION_CAPTURE,
) -> DataFrame:
    """Route and decode in one step, for jobs that need a single table."""
    return decode_changes(
        route_changes(prefilter_by_table(messages, spec), capture), spec, columns
    )


def prepare_table_rows(
    routed: DataFrame, spec: TableSpec, load_time: datetime | None = None
) -> DataFrame:
    """Convert one table's changes to its target schema, setting the load time and appending the message position."""
    generated_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in spec.columns.items()
        if name in spec.not_copied
    }
    if "created_time" in generated_columns:
        generated_columns["created_time"] = get_load_timestamp(load_time)
    return (
        decode_changes(routed, spec)
        .withColumns(generated_columns)
        .select(*spec.columns, *MESSAGE_POSITION_COLUMNS)
    )


def get_rejected_changes(routed: DataFrame) -> DataFrame:
    """Return the distinct messages that failed validation, with the rejection ``reason``."""
    rejected = routed.filter(
        F.col("outcome").isin(*REJECTED_OUTCOMES)
    ).withColumnRenamed("outcome", "reason")
    return rejected.select(
        *MESSAGE_POSITION_COLUMNS,
        "msg_time",
        "msg_key",
        "msg_value",
        "table_name",
        "reason",
    ).distinct()


def unwrap_events(messages: DataFrame) -> DataFrame:
    """Extract the new row as JSON from each change event envelope, with the source table, operation and event time."""
    events = parse_changes(messages).filter(
        F.col("is_event") & F.col("row").isNotNull()
    )
    payload = F.col("payload")
    source = F.from_json(payload["source"], "db string, table string")
    return events.select(
        *MESSAGE_POSITION_COLUMNS,
        source["db"].alias("db_name"),
        source["table"].alias("table_name"),
        payload["op"].alias("op"),
        decode_json_value(payload["ts_ms"], "timestamp").alias("event_time"),
        F.col("row")["id"].alias("row_id"),
        extract_nested_json("msg_value", "payload", "after").alias("row_json"),
    )


def compact_log(messages: DataFrame) -> DataFrame:
    """Keep the latest non-tombstone message for each topic and key, with the key's number of ``versions``.

    Each message with a null key forms its own group. Versions are counted on the narrow columns, so values are
    shuffled only once, and only the latest per key from each task.
    """
    null_key_position = F.when(
        F.col("msg_key").isNull(), F.struct("msg_partition", "msg_offset")
    )
    non_tombstones = drop_tombstones(messages).withColumn(
        "key", F.struct("msg_key", null_key_position.alias("lone"))
    )
    group_keys = ["topic", "key"]
    version_counts = non_tombstones.groupBy(group_keys).agg(
        F.count_distinct("msg_partition", "msg_offset").alias("versions")
    )
    latest = latest_per_key(non_tombstones, group_keys, ["msg_partition", "msg_offset"])
    return latest.join(version_counts, group_keys).select(
        *MESSAGE_POSITION_COLUMNS, "msg_key", "msg_value", "versions"
    )
