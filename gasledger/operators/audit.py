"""Revision and landing analytics over the revision log and the landed lines.

All of them are aggregations or windows partitioned by the figure or item, so
they run in parallel across figures; the log's span and newest day are single values
taken from the materialised table of one row per item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from gasledger.functions.gasday import utc_date
from gasledger.operators.revisions import first_per_key
from gasledger.session import materialise
from gasledger.specs import FIGURE_KEY, LANDING_ORDER, REVISION_KEY


def revision_order() -> list:
    """Order of revisions within a figure: applicable_at, then generated_time with NULL first."""
    return [F.col("applicable_at").asc_nulls_first(), F.col("generated_time").asc_nulls_first()]


def revision_deltas(log: DataFrame) -> DataFrame:
    """Number each revision of a figure and give its change from the previous one."""
    w = Window.partitionBy(*FIGURE_KEY).orderBy(*revision_order())
    prev = F.lag("value_mcm").over(w)
    return (log.select(*REVISION_KEY, "value_mcm")
            .withColumn("revision_no", F.row_number().over(w).cast("int"))
            .withColumn("prev_value_mcm", prev)
            .withColumn("delta_mcm", F.col("value_mcm") - F.col("prev_value_mcm")))


def revision_history(log: DataFrame) -> DataFrame:
    """Per figure: revision count, first/last applicable times, first and latest values, range."""
    order = F.struct(F.col("applicable_at"), F.col("generated_time"))
    return (log.groupBy(*FIGURE_KEY)
            .agg(F.count(F.lit(1)).alias("revisions"),
                 F.min("applicable_at").alias("first_applicable_at"),
                 F.max("applicable_at").alias("last_applicable_at"),
                 F.min_by("value_mcm", order).alias("first_value_mcm"),
                 F.max_by("value_mcm", F.when(F.col("is_latest"), F.lit(1)).otherwise(F.lit(0))).alias("_lv"),
                 F.max(F.col("is_latest").cast("int")).alias("_has_latest"),
                 F.min("value_mcm").alias("min_value_mcm"),
                 F.max("value_mcm").alias("max_value_mcm"))
            .withColumn("latest_value_mcm", F.when(F.col("_has_latest") == 1, F.col("_lv")))
            .withColumn("revised_mcm", F.col("latest_value_mcm") - F.col("first_value_mcm"))
            .select(*FIGURE_KEY, "revisions", "first_applicable_at", "last_applicable_at", "first_value_mcm",
                    "latest_value_mcm", "min_value_mcm", "max_value_mcm", "revised_mcm"))


def publication_lag(log: DataFrame, items: DataFrame) -> DataFrame:
    """Per item: days with data, lower-median and maximum lag of the first revision after the gas day."""
    per_day = (log.groupBy(*FIGURE_KEY).agg(F.min("applicable_at").alias("_first"))
               .withColumn("lag_days", F.datediff(F.col("_first").cast("date"), F.col("gas_day"))))
    stats = (per_day.groupBy("pubob_id")
             .agg(F.count(F.lit(1)).alias("days_with_data"),
                  F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag_days)").cast("int").alias("median_lag_days"),
                  F.max("lag_days").cast("int").alias("max_lag_days")))
    return (stats.join(items.select("pubob_id", "frequency"), "pubob_id", "left")
            .select("pubob_id", "frequency", "days_with_data", "median_lag_days", "max_lag_days"))


def stale_items(log: DataFrame, items: DataFrame) -> DataFrame:
    """Per item: last gas day with data and days behind the newest gas day of the whole log."""
    last = materialise(log.groupBy("pubob_id").agg(F.max("gas_day").alias("last_gas_day")))
    newest = last.agg(F.max("last_gas_day")).first()[0]
    return (last.join(items.select("pubob_id", "frequency"), "pubob_id", "left")
            .withColumn("days_behind", F.datediff(F.lit(newest).cast("date"), F.col("last_gas_day")).cast("int"))
            .select("pubob_id", "frequency", "last_gas_day", "days_behind"))


def missing_item_days(log: DataFrame) -> DataFrame:
    """(item, gas day) pairs inside the log's span on which a publishing item has no row."""
    # An item's list of days is bounded by the calendar; only the missing ones become rows.
    present = materialise(log.groupBy("pubob_id").agg(F.collect_set("gas_day").alias("_days")))
    first, last = present.agg(F.min(F.array_min("_days")), F.max(F.array_max("_days"))).first()
    span = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    return present.select("pubob_id", F.explode(F.array_except(span, "_days")).alias("gas_day"))


def publication_frequency_check(log: DataFrame, items: DataFrame) -> DataFrame:
    """Per item, stored revisions per gas day against what its registered frequency leads one to expect.

    ``Daily`` expects one, ``Cyclic every N minutes`` 1440 / N; other frequencies expect nothing (NULL).
    """
    minutes = F.regexp_extract("frequency", r"(?i)^\s*cyclic every (\d+) minutes\s*\z", 1).try_cast("double")
    expected = F.when(F.col("frequency").rlike(r"(?i)^\s*daily\s*\z"), F.lit(1.0)).when(minutes > 0, 1440 / minutes)
    return (log.groupBy("pubob_id").agg(F.count_distinct("gas_day").alias("gas_days"), F.count(F.lit(1)).alias("revisions"))
            .join(items.select("pubob_id", "frequency"), "pubob_id", "left")
            .withColumn("revisions_per_day", F.try_divide("revisions", "gas_days")).withColumn("expected_per_day", expected)
            .select("pubob_id", "frequency", "gas_days", "revisions", "revisions_per_day", "expected_per_day",
                    (F.col("revisions_per_day") / F.col("expected_per_day")).alias("ratio")))


def upsert_run_stats(records: DataFrame, runs: DataFrame, key: list[str], stored: DataFrame | None = None) -> DataFrame:
    """Per run (run_at), how many of its records had a new key and how many a stored one.

    ``records`` has run_at and the key, ``runs`` every run_at, ``stored`` the keys known beforehand.
    Repeated records count each time; NULL key parts equal NULL.
    """
    counts = records.groupBy(*key, "run_at").agg(F.count(F.lit(1)).alias("_n"))
    new = F.min("run_at").over(Window.partitionBy(*key)) == F.col("run_at")
    if stored is not None:
        counts = counts.join(stored.select(*key).distinct().withColumn("_stored", F.lit(True)), key, "left")
        new = new & F.col("_stored").isNull()
    per_run = counts.withColumn("_new", new).groupBy("run_at").agg(
        F.sum(F.when(F.col("_new"), F.col("_n"))).alias("written"), F.sum(F.when(~F.col("_new"), F.col("_n"))).alias("updated"))
    return runs.select("run_at").distinct().join(per_run, "run_at", "left").fillna(0, ["written", "updated"])


def top_revised_items(log: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` items with most stored revisions, ties by pubob_id; a top-k report."""
    counts = log.groupBy("pubob_id").agg(F.count(F.lit(1)).alias("revisions"))
    top = counts.orderBy(F.col("revisions").desc(), F.col("pubob_id").asc()).limit(n)
    w = Window.orderBy(F.col("revisions").desc(), F.col("pubob_id").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "pubob_id", "revisions")


def landing_audit(parsed: DataFrame) -> DataFrame:
    """Per item: lines, files, distinct revisions, repeated lines and revisions landed with
    conflicting values (NULL counted as a value)."""
    per_key = (parsed.groupBy(*REVISION_KEY)
               .agg(F.count(F.lit(1)).alias("_lines"),
                    F.count_distinct(F.coalesce(F.col("value_raw").cast("string"), F.lit("<null>"))).alias("_values")))
    per_item_keys = (per_key.groupBy("pubob_id")
                     .agg(F.count(F.lit(1)).alias("distinct_revisions"),
                          F.count_if(F.col("_values") > 1).alias("conflicting_revisions")))
    per_item_lines = parsed.groupBy("pubob_id").agg(F.count(F.lit(1)).alias("lines"),
                                                     F.count_distinct("file_id").alias("files"))
    return (per_item_lines.join(per_item_keys, "pubob_id")
            .withColumn("repeated_lines", F.col("lines") - F.col("distinct_revisions"))
            .select("pubob_id", "lines", "files", "distinct_revisions", "repeated_lines", "conflicting_revisions"))


def conflicting_republications(lines: DataFrame) -> DataFrame:
    """Revisions that landed with more than one distinct value: count, value kept and last value seen."""
    order = F.struct(*[F.col(c) for c in LANDING_ORDER])
    value_key = F.coalesce(F.col("value_raw").cast("string"), F.lit("<null>"))
    return (lines.groupBy(*REVISION_KEY)
            .agg(F.count_distinct(value_key).cast("int").alias("n_values"),
                 F.min_by("value_raw", order).alias("kept_value_raw"),
                 F.max_by("value_raw", order).alias("last_value_raw"))
            .filter(F.col("n_values") > 1))


def first_landings(lines: DataFrame) -> DataFrame:
    """Per revision key, the landing time of its first landed line."""
    return first_per_key(lines, REVISION_KEY, LANDING_ORDER, [], keep_order=True).select(
        *REVISION_KEY, F.col("fetched_at").alias("first_fetched_at"))


def late_revisions(lines: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Revisions whose first landing came more than ``late_after_days`` after their gas day (UTC dates)."""
    firsts = first_landings(lines)
    days_late = F.datediff(utc_date("first_fetched_at"), F.col("gas_day")).cast("int")
    return firsts.withColumn("days_late", days_late).filter(F.col("days_late") > late_after_days)


def batch_write_stats(lines: DataFrame) -> DataFrame:
    """Replay of daily landing runs: per run date, lines received, keys first written, lines skipped,
    and keys stored after the run (cumulative)."""
    runs = lines.withColumn("run_date", utc_date("fetched_at"))
    per_run_lines = runs.groupBy("run_date").agg(F.count(F.lit(1)).alias("lines"))
    first_run = runs.groupBy(*REVISION_KEY).agg(F.min("run_date").alias("run_date"))
    written = first_run.groupBy("run_date").agg(F.count(F.lit(1)).alias("written"))
    per_run = per_run_lines.join(written, "run_date", "left").fillna(0, ["written"])
    # One row per landing day: a small ordered running total.
    cumulative = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (per_run.withColumn("skipped", F.col("lines") - F.col("written"))
            .withColumn("stored_after", F.sum("written").over(cumulative))
            .select("run_date", "lines", "written", "skipped", "stored_after"))


def approx_distinct_items_per_day(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct items with a line per gas day."""
    return (lines.groupBy("gas_day")
            .agg(F.approx_count_distinct("pubob_id", rsd).cast("double").alias("distinct_items")))


def approx_value_quantiles(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per item: count and approximate median and 95th percentile of latest non-NULL mcm values."""
    q = F.percentile_approx("value_mcm", [0.5, 0.95], accuracy)
    return (latest.filter(F.col("value_mcm").isNotNull())
            .groupBy("pubob_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("pubob_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def item_value_outliers(latest: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Latest daily values far from their item's own median, by robust z-score.

    ``z = (value - median) / (1.4826 * MAD)`` with the median absolute deviation
    of the item's latest non-NULL values; rows with ``|z| > threshold`` are kept.
    Items whose MAD is 0 give no z-score. Medians are exact per item: an item
    has one latest value per gas day, so its group is bounded by the calendar.
    """
    v = F.col("value_mcm")
    values = latest.filter(v.isNotNull()).select("gas_day", "pubob_id", "value_mcm")
    centre = values.groupBy("pubob_id").agg(F.median("value_mcm").alias("median_mcm"))
    spread = (values.join(centre, "pubob_id")
              .groupBy("pubob_id").agg(F.median(F.abs(v - F.col("median_mcm"))).alias("mad_mcm")))
    scored = (values.join(centre, "pubob_id").join(spread, "pubob_id")
              .withColumn("z", F.when(F.col("mad_mcm") > 0,
                                      (v - F.col("median_mcm")) / (F.lit(1.4826) * F.col("mad_mcm")))))
    return scored.filter(F.abs("z") > threshold).select("gas_day", "pubob_id", "value_mcm", "median_mcm", "mad_mcm", "z")
