"""Stream of landed generation documents into hourly electricity by fuel type, late records kept apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from gasledger.operators import generation as gen
from gasledger.operators.joins import broadcast_bounded
from gasledger.session import materialise
from gasledger.sources.runlog import CommittedRuns
from gasledger.specs import GENERATION, GENERATION_KEY

ORDER = ["fetched_at", "doc_id", "publish_time", "position"]
_TYPES = {"fetched_at": T.TimestampType(), "doc_id": T.LongType(), "position": T.IntegerType()}
READING_SCHEMA = T.StructType([GENERATION.schema[c] for c in (*GENERATION_KEY, "generation_mw", "start_time", "publish_time")]
                              + [T.StructField(name, kind) for name, kind in _TYPES.items()])
HOUR_SCHEMA = T.StructType([T.StructField("hour_start", T.TimestampType()), GENERATION.schema["fuel_type"],
                            T.StructField("late_records", T.LongType())])
NEWEST_SCHEMA = T.StructType([T.StructField("newest", T.TimestampType())])
MAX_BROADCAST_DOCS = 1_000_000


class HourlyGenerationSink:
    """``foreachBatch`` handler that adds each batch's records to hourly sums, unless they come too late.

    A record is late when it starts more than ``lateness_hours`` before the newest start in all earlier
    documents. That limit moves on with every document, not only with every batch, so the result doesn't
    depend on how documents are dealt to batches. Late records go to a table of their own. A batch writes
    its own records only; the current reading of each half hour is picked when the hours are read.
    """

    def __init__(self, spark: SparkSession, root: str, lateness_hours: int = 72):
        self.spark = spark
        self.runs = CommittedRuns(spark, root)
        self.lateness_hours = lateness_hours

    def __call__(self, batch: DataFrame, batch_id: str) -> None:
        name = self.runs.next_name(batch_id)
        if name is None:
            return
        attempt = self.runs.begin(name)
        known = self.runs.read("newest", NEWEST_SCHEMA)
        newest = known.agg(F.max("newest")).first()[0] if known is not None else None
        # The documents are parsed once; the steps below go over their records several times.
        records = materialise(gen.parse_generation_docs(batch).filter(F.col("start_time").isNotNull()))
        # One row a document of the batch.
        documents = records.groupBy("doc_id", "fetched_at").agg(F.max("start_time").alias("_newest"))
        earlier = Window.orderBy("fetched_at", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
        limits = documents.select("doc_id", F.greatest(F.max("_newest").over(earlier), F.lit(newest).cast("timestamp")).alias("_seen"))
        allowed = F.col("_seen") - F.make_interval(hours=F.lit(self.lateness_hours))
        judged = (records.join(broadcast_bounded(limits, MAX_BROADCAST_DOCS), "doc_id")
                  .withColumn("is_late", F.coalesce(F.col("start_time") < allowed, F.lit(False))))

        self.runs.write(judged.filter("is_late").select(*READING_SCHEMA.names), "late", attempt)
        current = gen.current_readings(judged.filter("not is_late"), ORDER)
        self.runs.write(current.select(*READING_SCHEMA.names), "readings", attempt)
        hours = judged.groupBy(F.date_trunc("hour", "start_time").alias("hour_start"), "fuel_type").agg(F.count_if("is_late").alias("late_records"))
        self.runs.write(hours, "hours", attempt)
        self.runs.write(documents.agg(F.max("_newest").alias("newest")), "newest", attempt)
        self.runs.commit(name, attempt)

    def _stored(self, part: str, schema: T.StructType) -> DataFrame:
        found = self.runs.read(part, schema)
        return found if found is not None else self.spark.createDataFrame([], schema)

    def late_records(self) -> DataFrame:
        """The records set aside, as they landed."""
        return self._stored("late", READING_SCHEMA)

    def hourly(self) -> DataFrame:
        """Energy and late records of each UTC hour and fuel type that any record names; energy is NULL without a value."""
        counting = gen.current_readings(self._stored("readings", READING_SCHEMA).withColumn("gas_day", F.lit(None).cast("date")), ORDER)
        energy = counting.select(F.date_trunc("hour", "start_time").alias("hour_start"), "fuel_type", (F.col("generation_mw") * 0.5).alias("mwh"))
        return (self._stored("hours", HOUR_SCHEMA).unionByName(energy, allowMissingColumns=True).groupBy("hour_start", "fuel_type")
                .agg(F.sum("mwh").alias("generation_mwh"), F.coalesce(F.sum("late_records"), F.lit(0)).alias("late_records")))
