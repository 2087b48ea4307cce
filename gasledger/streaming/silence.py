"""Stream of landed observation lines into alerts for items that stop publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from gasledger.plans.jobs import IncrementalRefresh
from gasledger.session import side_by_side

ALERT_SCHEMA = T.StructType([T.StructField("pubob_id", T.StringType()), T.StructField("silent_since", T.TimestampType()),
                             T.StructField("resumed_at", T.TimestampType())])
STATE_SCHEMA = T.StructType([T.StructField("pubob_id", T.StringType()), T.StructField("published_at", T.TimestampType()),
                             T.StructField("alerted", T.BooleanType()), T.StructField("clock", T.TimestampType())])


class SilenceSink:
    """``foreachBatch`` handler that raises an alert when an item has published nothing new for over ``hours``.

    An item publishes when a revision is written to the log; repeats don't count. Time is measured by
    the landing times in the stream, so a replay gives the same alerts. The state is one row an item:
    its last publication and whether its silence was already reported. Revisions, state and alerts of a
    batch become visible together, so a restart repeats no alert.
    """

    def __init__(self, spark: SparkSession, root: str, items: DataFrame, hours: int = 48):
        self.refresh = IncrementalRefresh(spark, root)
        self.items = items
        self.hours = hours

    def __call__(self, batch: DataFrame, batch_id: str) -> None:
        runs = self.refresh.runs
        name = runs.next_name(batch_id)
        if name is None:
            return
        self.refresh.apply(batch, self.items, name, derive=lambda attempt, fresh, _: self._check(attempt, fresh, batch))

    def _check(self, attempt: str, fresh: DataFrame, batch: DataFrame) -> None:
        runs = self.refresh.runs
        clock = batch.agg(F.max("fetched_at")).first()[0]
        published = fresh.select("pubob_id", F.col("first_fetched_at").alias("published_at")).distinct()
        state = runs.read("items", STATE_SCHEMA, last_only=True)
        state = state if state is not None else self.refresh.spark.createDataFrame([], STATE_SCHEMA)
        published = state.unionByName(published, allowMissingColumns=True)
        # Per item: its last publication so far and those of one batch, at most one a landed file.
        item = Window.partitionBy("pubob_id")
        now = F.greatest(F.max("clock").over(item), F.lit(clock).cast("timestamp"))
        ends = F.col("published_at") + F.make_interval(hours=F.lit(self.hours))
        steps = (published.withColumn("now", now)
                 .withColumn("next_at", F.lead("published_at").over(item.orderBy("published_at", F.col("alerted").desc_nulls_last())))
                 .withColumn("alerted", F.coalesce("alerted", F.lit(False)))
                 .withColumn("silent", F.coalesce("next_at", "now") > ends))
        # A silence is reported while it lasts, and once more with its end when the item publishes again.
        due = F.col("silent") & (F.col("next_at").isNotNull() | ~F.col("alerted"))
        alerts = steps.filter(due).select("pubob_id", F.col("published_at").alias("silent_since"), F.col("next_at").alias("resumed_at"))
        items = steps.filter("next_at is null").select("pubob_id", "published_at", F.col("silent").alias("alerted"), F.col("now").alias("clock"))
        side_by_side(self.refresh.spark, lambda: runs.write(alerts, "alerts", attempt), lambda: runs.write(items, "items", attempt))

    def raised(self) -> DataFrame:
        """Every report in the order it was made: the alert of a silence, and the report of its end."""
        found = self.refresh.runs.read("alerts", ALERT_SCHEMA)
        return found if found is not None else self.refresh.spark.createDataFrame([], ALERT_SCHEMA)

    def silences(self) -> DataFrame:
        """One row for each silence, with the time at which the item published again (NULL: it hasn't)."""
        return self.raised().groupBy("pubob_id", "silent_since").agg(F.max("resumed_at").alias("resumed_at"))
