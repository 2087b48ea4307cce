"""Stream of landed generation documents into the current-state gas-fired table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from gasledger.operators import generation as gen
from gasledger.sources.runlog import CommittedRuns, stream_id
from gasledger.specs import GENERATION, LANDED_SCHEMAS


class GenerationSink:
    """``foreachBatch`` handler upserting each batch's gas-fired records into a new committed
    snapshot of the current-state table (documents in landing order; a later document
    replaces a key even with an older publish time)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.runs = CommittedRuns(spark, root)

    def current(self) -> DataFrame:
        snapshot = self.runs.read("current", GENERATION.schema, last_only=True)
        if snapshot is None:
            return self.spark.createDataFrame([], GENERATION.schema)
        return snapshot.select(*GENERATION.columns)

    def __call__(self, batch: DataFrame, batch_id: str) -> None:
        name = self.runs.next_name(batch_id)
        if name is None:
            return
        incoming = gen.current_readings(gen.gas_fired(gen.parse_generation_docs(batch)))
        merged = gen.upsert_readings(self.current(), incoming, F.current_timestamp())
        attempt = self.runs.begin(name)
        self.runs.write(merged.select(*GENERATION.columns), "current", attempt)
        self.runs.commit(name, attempt)


def start(spark: SparkSession, landing_glob: str, sink: Callable[[DataFrame, str], None], checkpoint: str,
          files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    stream = (spark.readStream.schema(LANDED_SCHEMAS["generation_docs"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing_glob))
    name = stream_id(spark, checkpoint)
    writer = stream.writeStream.foreachBatch(lambda batch, number: sink(batch, f"{name}-{number}")).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
