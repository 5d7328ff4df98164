"""Helpers for streaming from a landing directory and managing a job's queries, sinks and checkpoints."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coursegauge import settings
from coursegauge.sources import storage
from coursegauge.sources.folders import Outputs
from coursegauge.sources.keyed_table import KeyedTable
from coursegauge.sources.schemas import declared

# State grows with the number of reviews or courses, so it is kept on disk rather than on the heap.
_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Streaming deduplication has no map-side step, so all duplicates of a key would be shuffled to
    one task. Deduplicating each Arrow batch first limits that skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


class StreamRun:
    """A single run of a streaming job.

    New Parquet files for a table may arrive anywhere under ``<landing>/<table>``. Offsets and state are
    checkpointed in the output directory, and every write is keyed by its batch ID, so replaying
    a micro-batch after a restart is idempotent. Without a trigger ``interval``, such as
    '5 minutes', the run ends once all available data has been processed.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        output: str,
        interval: str | None = None,
    ):
        self.spark = spark
        self.landing = landing
        self.outputs = Outputs(spark, output)
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._queries: list[StreamingQuery] = []
        self._write_empty: dict[str, Callable[[], bool]] = {}

    def read(self, table: str, *columns: str) -> DataFrame:
        """Read a table's landing files as a stream, using its declared schema."""
        reader = self.spark.readStream.schema(declared(table, *columns))
        # By default Spark skips files that are a week older than the newest, such as restored ones.
        rate_limited_reader = reader.options(
            maxBytesPerTrigger=settings.batch_bytes(self.spark), maxFileAge="36500d"
        )
        return rate_limited_reader.parquet(
            f"{self.landing}/{table}", recursiveFileLookup=True
        )

    def table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        """Return the keyed table ``name`` in the output directory."""
        return KeyedTable(self.spark, self.outputs.path(name), keys)

    def has_begun(self, name: str) -> bool:
        """Return whether the query ``name`` has checkpointed offsets, in which case it must resume in the same form."""
        return bool(
            storage.glob(
                self.spark, self.outputs.path(f"checkpoints/{name}/offsets/[0-9]*")
            )
        )

    def each_batch(
        self,
        stream_df: DataFrame,
        name: str,
        write_fn: Callable[[DataFrame, str], bool],
    ) -> None:
        """Start a ``foreachBatch`` query. ``write_fn(rows, batch)`` returns False if the batch was already written."""

        def process_batch(rows: DataFrame, batch_id: int) -> None:
            with storage.short_lived_stages(self.spark):
                is_new = write_fn(rows, f"batch{batch_id}")
            if not is_new:
                # Spark commits a batch's state only if its rows are computed, even on a replay.
                rows.write.save(format="noop", mode="append")

        checkpoint_dir = self.outputs.path(f"checkpoints/{name}")
        self._write_empty[checkpoint_dir] = lambda: write_fn(
            self.spark.createDataFrame([], stream_df.schema).limit(0), "empty"
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**self._trigger)
        )
        shuffle_config = {
            settings.SHUFFLE_PARTITIONS: str(settings.shuffle_partitions(self.spark))
        }
        with settings.defaults(
            self.spark, _ROCKSDB_STATE_STORE_CONFIG | shuffle_config
        ):
            self._queries.append(writer.start(checkpointLocation=checkpoint_dir))

    def upsert(
        self,
        stream_df: DataFrame,
        name: str,
        keys: Sequence[str],
        finish: Transform = _identity,
    ) -> KeyedTable:
        """Start upserting a streaming aggregate into the table ``name``, applying ``finish`` to each micro-batch."""
        table = self.table(name, keys)
        self.each_batch(
            stream_df, name, lambda rows, batch: table.upsert(finish(rows), batch)
        )
        return table

    def append(
        self, stream_df: DataFrame, name: str, finish: Transform = _identity
    ) -> None:
        """Start appending a stream to the table ``name``, applying ``finish`` to each micro-batch."""

        def write_batch(rows: DataFrame, batch: str) -> bool:
            return storage.write_once(
                finish(rows), self.outputs.path(f"{name}.parquet/batch={batch}")
            )

        self.each_batch(stream_df, name, write_batch)

    def appended(self, name: str) -> DataFrame:
        """Read all fully written batches of the append-only table ``name``."""
        markers = storage.glob(
            self.spark,
            self.outputs.path(f"{name}.parquet/batch=*/{storage.SUCCESS_MARKER}"),
        )
        return self.spark.read.parquet(
            *[marker.rpartition("/")[0] for marker in markers]
        )

    def wait(self) -> None:
        """Block until all queries have terminated. If one fails, the others are stopped.

        A query that has never committed a batch writes an empty one, so that its table exists.
        """
        try:
            active_queries = self._queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in self._queries:
                query.stop()
        for checkpoint_dir, write_empty in self._write_empty.items():
            if not storage.glob(self.spark, f"{checkpoint_dir}/commits/[0-9]*"):
                write_empty()
