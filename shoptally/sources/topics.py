"""The record log, backed by Parquet files or Kafka. Both backends read and write the same record schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shoptally.events import KINDS
from shoptally.functions.sql import is_in
from shoptally.session import configure
from shoptally.sources.files import Folder, file_stream
from shoptally.sources.tables import SCHEMAS

EVENT_TOPICS = tuple(kind.topic for kind in KINDS)
STARTING_OFFSETS = ("earliest", "latest")
KAFKA_RECORDS_PER_CORE = 1_000_000

_RECORD_COLUMNS = (
    "topic",
    "partition_no",
    "record_offset",
    "record_key",
    "payload",
    "record_time",
)
_ATTACHED_MARKER = "attached/start"


class FileLog:
    """A Parquet-backed record log, partitioned by topic and partition number."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self.path = str(path)

    def read(self) -> DataFrame:
        """Read all records published so far."""
        return self.spark.read.schema(SCHEMAS["topic_records"]).parquet(self.path)

    def next_offset(self) -> int:
        """Return the maximum offset across all partitions plus one, or 0 if the log is empty."""
        if not Folder(self.spark, self.path).exists("."):
            return 0
        return self.read().selectExpr("coalesce(max(record_offset) + 1, 0)").first()[0]

    def stream(
        self,
        checkpoint_dir: str,
        start: str = "earliest",
        topics: Sequence[str] = EVENT_TOPICS,
    ) -> DataFrame:
        """Stream records for the consumer whose progress is stored in ``checkpoint_dir``."""
        stream_df = file_stream(self.spark, SCHEMAS["topic_records"]).parquet(self.path)
        return subscribe(stream_df, checkpoint_dir, start, topics)

    def append(self, records_df: DataFrame) -> None:
        """Publish a batch. Raise if a streaming sink writes to this log, since readers would not see the batch."""
        if Folder(self.spark, self.path).exists("_spark_metadata"):
            raise ValueError(
                f"{self.path} is written by a stream; publish batches to a log of their own"
            )
        self._stamped(records_df).write.partitionBy("topic", "partition_no").parquet(
            self.path, mode="append"
        )

    def sink(self, records_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer for the log. Readers see each micro-batch exactly once, after it commits."""
        writer = self._stamped(records_df).writeStream.format("parquet")
        return writer.partitionBy("topic", "partition_no").option("path", self.path)

    @staticmethod
    def _stamped(records_df: DataFrame) -> DataFrame:
        return records_df.selectExpr(
            *_RECORD_COLUMNS, "current_timestamp() AS appended_at"
        )


class KafkaLog:
    """A Kafka-backed record log. Requires Spark's Kafka connector, which provides at-least-once writes."""

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = configure(spark)
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def stream(
        self,
        checkpoint_dir: str,
        start: str = "earliest",
        topics: Sequence[str] = EVENT_TOPICS,
    ) -> DataFrame:
        """Stream records from Kafka. The connector gives checkpointed offsets precedence over ``start``."""
        reader = self.spark.readStream.format("kafka").options(
            **self.reader_options(start, topics)
        )
        return from_kafka_rows(reader.load())

    def reader_options(self, start: str, topics: Sequence[str]) -> dict[str, str]:
        """Build the Kafka source options. The default micro-batch size limit scales with the cluster's parallelism."""
        max_offsets = (
            KAFKA_RECORDS_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        defaults = {
            "subscribe": ",".join(topics),
            "startingOffsets": start,
            "maxOffsetsPerTrigger": str(max_offsets),
        }
        return defaults | self.options

    def append(self, records_df: DataFrame) -> None:
        """Publish a batch."""
        to_kafka_rows(records_df).write.format("kafka").options(**self.options).save()

    def sink(self, records_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes to Kafka."""
        return (
            to_kafka_rows(records_df)
            .writeStream.format("kafka")
            .options(**self.options)
        )


def to_kafka_rows(records_df: DataFrame) -> DataFrame:
    """Convert records to the Kafka sink schema. The broker assigns offsets and timestamps."""
    return records_df.selectExpr(
        "topic", "partition_no AS partition", "record_key AS key", "payload AS value"
    )


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the record schema. Kafka's single timestamp populates both time columns."""
    return kafka_df.selectExpr(
        "topic",
        "partition AS partition_no",
        "offset AS record_offset",
        "key AS record_key",
        "value AS payload",
        "timestamp AS record_time",
        "timestamp AS appended_at",
    )


def subscribe(
    stream_df: DataFrame,
    checkpoint_dir: str,
    start: str = "earliest",
    topics: Sequence[str] = EVENT_TOPICS,
) -> DataFrame:
    """Filter a file stream of records to ``topics`` and set a new consumer's starting position.

    Starting at ``latest`` marks the existing files as processed without reading them. An existing
    consumer resumes from its checkpoint regardless of ``start``.
    """
    if start not in STARTING_OFFSETS:
        raise ValueError(f"start {start!r} is not one of {STARTING_OFFSETS}")
    checkpoint = Folder(stream_df.sparkSession, checkpoint_dir)
    if not checkpoint.exists(_ATTACHED_MARKER):
        if start == "latest":
            noop_writer = stream_df.writeStream.foreachBatch(
                lambda batch_df, batch_id: None
            ).trigger(availableNow=True)
            noop_writer.start(checkpointLocation=checkpoint_dir).awaitTermination()
        checkpoint.create_text(_ATTACHED_MARKER, start)
    return stream_df.filter(is_in("topic", topics))
