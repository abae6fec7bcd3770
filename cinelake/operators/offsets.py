"""Operations on the offset ledger, which stores each consumer group's committed offset per partition.

A ledger has the string columns ``group_id``, ``ledger_key`` (``<topic>-<partition>``) and ``next_offset``. It is also
written by other programs and edited by hand, so entries may be malformed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.keys import (
    ledger_key,
    partition_of_key,
    topic_of_key,
    usable_offset,
)

_LEDGER_KEY_COLUMNS = ["group_id", "ledger_key"]
_TOPIC_PARTITION_COLUMNS = ["topic", "msg_partition"]


def get_group_offsets(ledger: DataFrame, group: str) -> DataFrame:
    """Return a consumer group's valid entries, with ``next_offset`` parsed as a number."""
    group_entries = ledger.filter(F.col("group_id") == group)
    return group_entries.select(
        "ledger_key", usable_offset("next_offset").alias("next_offset")
    ).dropna()


def get_pending_messages(
    messages: DataFrame, ledger: DataFrame, group: str
) -> DataFrame:
    """Return a consumer group's unread messages. A partition with no valid entry is treated as entirely unread."""
    return (
        _with_pending_flag(messages, ledger, group)
        .filter(F.col("pending"))
        .select(messages.columns)
    )


def get_consumed_messages(
    messages: DataFrame, ledger: DataFrame, group: str
) -> DataFrame:
    """Return the messages below a consumer group's committed offsets."""
    return (
        _with_pending_flag(messages, ledger, group)
        .filter(~F.col("pending"))
        .select(messages.columns)
    )


def compute_next_offsets(messages: DataFrame, group: str) -> DataFrame:
    """Return the ledger entries to commit after a consumer group has read these messages."""
    max_offsets = messages.groupBy("topic", "msg_partition").agg(
        F.max("msg_offset").alias("last")
    )
    return max_offsets.select(
        F.lit(group).alias("group_id"),
        ledger_key("topic", "msg_partition").alias("ledger_key"),
        (F.col("last").cast("decimal(20, 0)") + 1).cast("string").alias("next_offset"),
    )


def parse_ledger(ledger: DataFrame) -> DataFrame:
    """Parse each entry into ``topic``, ``msg_partition`` and a numeric ``next_offset``; all null if it is malformed."""
    fields = {
        "topic": topic_of_key("ledger_key"),
        "msg_partition": partition_of_key("ledger_key"),
        "next_offset": usable_offset("next_offset"),
    }
    is_valid = fields["topic"].isNotNull() & fields["next_offset"].isNotNull()
    return ledger.select(
        "group_id",
        "ledger_key",
        *(F.when(is_valid, field).alias(name) for name, field in fields.items())
    )


def with_resume_offsets(entries: DataFrame, messages: DataFrame) -> DataFrame:
    """Add ``resume_offset`` to parsed entries: the first existing offset at or above the committed one."""
    pending = messages.join(entries, _TOPIC_PARTITION_COLUMNS).filter(
        F.col("msg_offset") >= F.col("next_offset")
    )
    return entries.join(
        pending.groupBy(_LEDGER_KEY_COLUMNS).agg(
            F.min("msg_offset").alias("resume_offset")
        ),
        _LEDGER_KEY_COLUMNS,
        "left",
    )


def compute_consumer_lag(ledger: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each entry's ``status`` and lag. Offsets have gaps, so lag is a message count, not an offset delta."""
    entries = parse_ledger(ledger)
    is_pending = F.col("msg_offset") >= F.col("next_offset")
    backlog = (
        messages.join(entries, _TOPIC_PARTITION_COLUMNS)
        .groupBy(_LEDGER_KEY_COLUMNS)
        .agg(
            F.max("msg_offset").alias("last"),
            F.count_distinct(F.when(is_pending, F.col("msg_offset"))).alias("pending"),
            F.min(F.when(is_pending, F.col("msg_time"))).alias("oldest_pending"),
        )
    )
    status = (
        F.when(F.col("topic").isNull(), "malformed")
        .when(F.col("last").isNull(), "unknown_partition")
        .when(F.col("next_offset") - 1 > F.col("last"), "out_of_range")
        .when(F.col("pending") > 0, "behind")
        .otherwise("current")
    )
    pending_count = F.when(F.col("topic").isNotNull(), F.zeroifnull("pending"))
    return entries.join(backlog, _LEDGER_KEY_COLUMNS, "left").select(
        *_LEDGER_KEY_COLUMNS,
        *_TOPIC_PARTITION_COLUMNS,
        status.alias("status"),
        pending_count.alias("pending"),
        "oldest_pending"
    )


def _with_pending_flag(messages: DataFrame, ledger: DataFrame, group: str) -> DataFrame:
    keyed_messages = messages.withColumn(
        "ledger_key", ledger_key("topic", "msg_partition")
    )
    committed_offset = F.col("next_offset")
    is_pending = committed_offset.isNull() | (F.col("msg_offset") >= committed_offset)
    return keyed_messages.join(
        get_group_offsets(ledger, group), "ledger_key", "left"
    ).withColumn("pending", is_pending)
