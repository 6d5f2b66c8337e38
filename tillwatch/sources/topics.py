"""Read and write message topics. An address is ``kafka://<servers>/<topic>`` or a Parquet directory emulating a topic.

Kafka addresses require the Spark Kafka connector on the classpath.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillwatch.functions.times import from_micros, timestamp_literal, utc_now
from tillwatch.schemas import TRANSACTION_EVENTS
from tillwatch.sources import files
from tillwatch.sources.files import WATCH_OPTIONS, make_folder, read_folder

KAFKA_SCHEME = "kafka://"
DEFAULT_TOPIC = "transaction_events"
# Limits the micro-batch size when processing a backlog, so that a failure loses little progress.
MAX_MESSAGES_PER_LOAD = 100_000_000


def parse_kafka_address(address: str) -> tuple[str, str] | None:
    """Parse a Kafka address into (bootstrap servers, topic), or return None for a directory path."""
    if not address.startswith(KAFKA_SCHEME):
        return None
    servers, _, topic = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not (servers and topic):
        raise ValueError(
            f"A Kafka address looks like {KAFKA_SCHEME}<servers>/<topic>, not {address}"
        )
    return servers, topic


def watch_folder(
    spark: SparkSession, folder: str, schema: str, in_order: bool = False
) -> DataFrame:
    """Stream existing and new Parquet files from a directory, at most MAX_FILES_PER_LOAD per micro-batch.

    Files delivered together have no defined order, so ``in_order`` disables the limit and puts all available
    files in a single micro-batch.
    """
    make_folder(spark, folder)
    rate_limit = {} if in_order else {"maxFilesPerTrigger": files.MAX_FILES_PER_LOAD}
    return (
        spark.readStream.schema(schema)
        .options(**WATCH_OPTIONS, **rate_limit)
        .parquet(folder)
    )


def watch_topic(spark: SparkSession, address: str, in_order: bool = False) -> DataFrame:
    """Stream a topic from its earliest offset with the TRANSACTION_EVENTS schema. See ``watch_folder``."""
    if kafka_address := parse_kafka_address(address):
        servers, topic = kafka_address
        options = {
            "kafka.bootstrap.servers": servers,
            "subscribe": topic,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": MAX_MESSAGES_PER_LOAD,
        }
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )
    return watch_folder(spark, address, TRANSACTION_EVENTS, in_order)


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map Kafka source columns to the TRANSACTION_EVENTS schema."""
    return records_df.selectExpr(
        "offset AS msg_offset",
        "partition AS msg_partition",
        "topic",
        f"{from_micros('unix_micros(timestamp)')} AS sent_at",
        "string(key) AS msg_key",
        "string(value) AS msg_value",
    )


def send_messages(messages_df: DataFrame, address: str) -> None:
    """Publish rows with msg_key, msg_value and send_rank columns to a topic.

    A directory acts as a single-partition topic, with new offsets assigned in send_rank order. With Kafka,
    ordering is preserved within each task but not across tasks.
    """
    if kafka_address := parse_kafka_address(address):
        servers, topic = kafka_address
        options = {
            "kafka.bootstrap.servers": servers,
            "topic": topic,
            "kafka.acks": "all",
            "kafka.retries": "3",
        }
        messages_df.selectExpr("msg_key AS key", "msg_value AS value").write.format(
            "kafka"
        ).options(**options).save()
        return
    existing_df = read_folder(messages_df.sparkSession, address, TRANSACTION_EVENTS)
    last_offset = existing_df.agg(expr("coalesce(max(msg_offset), 0)")).first()[0]
    messages_df.selectExpr(
        f"send_rank + {last_offset} AS msg_offset",
        "0 AS msg_partition",
        f"'{DEFAULT_TOPIC}' AS topic",
        f"{timestamp_literal(utc_now())} AS sent_at",
        "msg_key",
        "msg_value",
    ).write.mode("append").parquet(address)
