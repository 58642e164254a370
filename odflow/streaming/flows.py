"""Emigrant state flows kept current over a stream of survey rows.

The stream's state holds one entry per (origin, destination, person) seen so far, so a person
seen again in a later micro-batch is not counted again, and no row is ever discarded for
lateness: survey rows can be entered months after their survey month, and an exact distinct
count must still include them. The state is partitioned by its key across the cluster and
checkpointed with every batch. The flow table is small (one row per observed pair of states), so each
batch writes it whole as a new snapshot of one file, which appears at once; readers take the newest.
A replayed batch replaces its own snapshot only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from odflow.operators.flows import PERSON, level_moves, survey_state_moves
from odflow.schema import SURVEY_SCHEMA


SNAPSHOT = "snapshot"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _stream_location(spark: SparkSession, source: str) -> tuple[str, str | None]:
    """A file stream reads a folder; a single stored file is read as its folder filtered to
    that file's name. Spark's own file listing tells the two apart, for any Hadoop URI."""
    name = source.rstrip("/").rsplit("/", 1)[-1]
    listed = spark.read.format("binaryFile").load(source).select("path").limit(2).collect()
    if len(listed) == 1 and listed[0].path.rstrip("/").endswith("/" + name):
        return source.rstrip("/").rsplit("/", 1)[0], name
    return source, None


def streaming_state_flows(moves_stream: DataFrame) -> DataFrame:
    """Distinct-person counts per (origin, destination) over a stream of oriented moves."""
    moves = level_moves(moves_stream, "state").select("origin", "destination", PERSON)
    seen = moves.dropDuplicates(["origin", "destination", PERSON])
    return seen.groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("count"))


def start_state_flows(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    direction: str = "Emigrated",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from Parquet files at ``source`` into snapshots of the flow table at ``target``.

    ``latest_state_flows`` reads the newest; older ones can be removed at any time.
    ``checkpoint`` holds the offsets and state, so a restart resumes after the last committed
    batch without loss or double counting. With ``available_now`` the query processes what is
    there and stops; otherwise it keeps running.
    """
    if spark.conf.get(STATE_PROVIDER_KEY, None) is None:
        # One state entry per (pair, person) seen: large, so keep it in RocksDB rather than on
        # the heap, unless the session already chose a provider.
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    reader = spark.readStream.schema(SURVEY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name = _stream_location(spark, source)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    rows = reader.parquet(folder)
    counts = streaming_state_flows(survey_state_moves(rows, direction))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        # A shuffle of the few flows; merging their partitions would put all state into one task.
        batch.repartition(1).write.mode("overwrite").parquet(f"{target}/{SNAPSHOT}={epoch_id}")

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_state_flows(spark: SparkSession, target: str) -> DataFrame:
    """The newest finished snapshot of the flow table."""
    snapshots = spark.read.parquet(target)
    newest = snapshots.agg(F.max(SNAPSHOT)).scalar()
    return snapshots.where(F.col(SNAPSHOT) == newest).drop(SNAPSHOT)


def run_state_flows(
    spark: SparkSession, source: str, target: str, checkpoint: str, direction: str = "Emigrated",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every row available at ``source``, then return the flow table as written."""
    query = start_state_flows(spark, source, target, checkpoint, direction, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return latest_state_flows(spark, target)
