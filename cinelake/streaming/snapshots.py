"""Export table snapshots as CDC messages to bootstrap a new replica or consumer without the historical change log."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.json_values import encode_json_value
from cinelake.schemas import CDC_MESSAGE_SCHEMA
from cinelake.sinks.batch_log import BatchLog

SERVER, DATABASE = "src-db1", "films"

_PARTITION_BITS = 5


def build_snapshot_messages(
    tables: Mapping[str, DataFrame], server: str = SERVER, database: str = DATABASE
) -> DataFrame:
    """Build one CDC message per table row, on the topic ``<server>.<database>.<table>``.

    The low bits of a row's id form the partition and the rest form the offset, so the pair is unique without a shuffle.
    """

    def build_table_messages(table_name: str, df: DataFrame) -> DataFrame:
        schema = F.struct(
            F.lit(f"{server.replace('-', '_')}.{database}.{table_name}.Value").alias(
                "name"
            )
        )
        payload = F.struct(
            *(
                encode_json_value(df[column], dtype).alias(column)
                for column, dtype in df.dtypes
            )
        )
        envelope = F.struct(schema.alias("schema"), payload.alias("payload"))
        return df.select(
            F.lit(f"{server}.{database}.{table_name}").alias("topic"),
            F.pmod("id", F.lit(1 << _PARTITION_BITS))
            .cast("int")
            .alias("msg_partition"),
            F.shiftrightunsigned("id", _PARTITION_BITS).alias("msg_offset"),
            F.current_timestamp().alias("msg_time"),
            F.to_json(F.struct(F.struct("id").alias("payload"))).alias("msg_key"),
            F.to_json(envelope, {"ignoreNullFields": "false"}).alias("msg_value"),
        )

    return reduce(
        DataFrame.union,
        (build_table_messages(table_name, df) for table_name, df in tables.items()),
    )


def publish_snapshot(
    tables: Mapping[str, DataFrame],
    output_dir: str,
    server: str = SERVER,
    database: str = DATABASE,
) -> DataFrame:
    """Idempotently write snapshot messages to ``output_dir`` for replication, and return the stored messages."""
    messages = build_snapshot_messages(tables, server, database)
    message_log = BatchLog(messages.sparkSession, output_dir, CDC_MESSAGE_SCHEMA)
    message_log.append(messages, "snapshot")
    return message_log.read()


def publish_snapshot_to_kafka(
    tables: Mapping[str, DataFrame],
    brokers: str,
    server: str = SERVER,
    database: str = DATABASE,
) -> None:
    """Publish snapshot messages with at-least-once delivery. Kafka assigns the partitions and offsets."""
    records = build_snapshot_messages(tables, server, database).select(
        "topic", "msg_key", "msg_value"
    )
    records.toDF("topic", "key", "value").write.format("kafka").option(
        "kafka.bootstrap.servers", brokers
    ).save()
