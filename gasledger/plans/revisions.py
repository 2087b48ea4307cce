"""Revision-log queries: typing landed lines, quarantine, the log, its latest rows,
keyed writes against a stored log, and revision analytics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from gasledger.functions.gasday import gas_day_end, gas_day_start, hours_between
from gasledger.operators import audit
from gasledger.operators import observations as obs
from gasledger.operators.generation import gas_fired, parse_generation_docs
from gasledger.operators.revisions import LOG_VALUE_COLUMNS, first_landed, latest_landed, mark_latest
from gasledger.operators.writes import conform, new_keys_only
from gasledger.plans.jobs import refresh_observations_job
from gasledger.plans.inputs import REVISION_LOG_CTES, active_lines, latest, parsed_lines, revision_log, utc
from gasledger.session import materialise, scratch_dir
from gasledger.sources import landed as src
from gasledger.sources.store import TableStore
from gasledger.specs import GENERATION_KEY, REVISION_KEY, REVISION_LOG

LOG_VIEW_COLUMNS = ["gas_day", "pubob_id", "value_raw", "unit_raw", "value_mcm", "applicable_at",
                    "generated_time", "quality_indicator", "is_latest"]
#: Landing time that splits the stored log from the incoming batch in the keyed-write queries.
STORED_CUT = utc(2026, 3, 20)
#: As-of date and window length of the look-back query.
LOOKBACK_AS_OF = dt.date(2026, 3, 20)
LOOKBACK_DAYS = 3


def parse_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every usable landed file typed into a revision row."""
    return parsed_lines(spark, folder)


def quarantine_bad_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files that cannot be used, with their line and bad-line counts, from the quarantine table their lines are written to."""
    path = scratch_dir(spark, "quarantined-lines")
    obs.quarantined_lines(src.landed_readings(spark, folder)).write.parquet(path)
    return obs.quarantined_files(spark.read.parquet(path))


def refresh_observations(spark: SparkSession, folder: str) -> DataFrame:
    """The revision log built from all landed files of collected items."""
    return revision_log(spark, folder)


def mark_latest_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every revision row with the latest revision of each figure flagged."""
    rows = first_landed(active_lines(spark, folder))
    return mark_latest(rows).select("gas_day", "pubob_id", "applicable_at", "generated_time", "value_mcm",
                                    "is_latest")


def latest_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Current best estimate: the latest revision per gas day and item."""
    return latest(spark, folder).select(*LOG_VIEW_COLUMNS)


def lookback_window(spark: SparkSession, folder: str, as_of: dt.date = LOOKBACK_AS_OF,
                    days: int = LOOKBACK_DAYS) -> DataFrame:
    """Log rows whose gas day lies in the ``days + 1`` dates ending on ``as_of``."""
    log = revision_log(spark, folder)
    return log.filter(F.col("gas_day").between(F.date_sub(F.lit(as_of), days), F.lit(as_of))).select(*LOG_VIEW_COLUMNS)


def gas_day_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """UTC start, end and length in hours of every gas day in the log."""
    days = active_lines(spark, folder).select("gas_day").distinct()
    return (days.withColumn("start_utc", gas_day_start("gas_day")).withColumn("end_utc", gas_day_end("gas_day"))
            .withColumn("hours", hours_between("start_utc", "end_utc")))


def conform_log_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Typed observation rows brought to the exact revision-log schema."""
    return conform(parsed_lines(spark, folder), REVISION_LOG.schema)


def stored_log(spark: SparkSession, folder: str, cut: dt.datetime = STORED_CUT) -> DataFrame:
    return revision_log(spark, folder, fetched_before=cut)


def stored_revision_keys(spark: SparkSession, folder: str, cut: dt.datetime = STORED_CUT) -> DataFrame:
    """Distinct keys of the stored revision log, scanning only its key columns.

    The log is written by the refresh job from files landed before ``cut`` into a
    fresh store; a missing or empty log scans as no rows.
    """
    store = TableStore(spark, scratch_dir(spark, "stored-keys"))
    landed = src.landed_readings(spark, folder).filter(F.col("fetched_at") < F.lit(cut))
    if store.read_keys(REVISION_LOG).count() == 0:
        refresh_observations_job(spark, landed, src.catalogue(spark, folder), store)
    return store.read_keys(REVISION_LOG)


def stored_keys_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct keys of the log built from files landed before the cut, as a plan (no store)."""
    return stored_log(spark, folder).select(*REVISION_KEY).distinct()


def incoming_lines(spark: SparkSession, folder: str, cut: dt.datetime = STORED_CUT) -> DataFrame:
    return active_lines(spark, folder, fetched_from=cut)


def append_new_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming revisions (first landed line per key) whose key is not stored yet."""
    incoming = first_landed(incoming_lines(spark, folder))
    fresh = new_keys_only(incoming, stored_keys_plan(spark, folder), REVISION_KEY)
    return fresh.select(*REVISION_KEY, *LOG_VALUE_COLUMNS)


def write_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per item and in total: incoming lines written and lines skipped as already stored."""
    lines = incoming_lines(spark, folder)
    written = (new_keys_only(lines.select("pubob_id", *REVISION_KEY), stored_keys_plan(spark, folder),
                             REVISION_KEY).select(*REVISION_KEY).distinct()
               .groupBy("pubob_id").agg(F.count(F.lit(1)).alias("written")))
    per_item = (lines.groupBy("pubob_id").agg(F.count(F.lit(1)).alias("lines"))
                .join(written, "pubob_id", "left").fillna(0, ["written"]))
    freq = src.catalogue(spark, folder).select("pubob_id", "frequency")
    items = (per_item.join(freq, "pubob_id", "left")
             .select("pubob_id", "frequency", "written", (F.col("lines") - F.col("written")).alias("duplicates_skipped")))
    total = per_item.agg(F.sum("written").alias("written"), F.sum(F.col("lines") - F.col("written")).alias("d"))
    total = total.select(F.lit(None).cast("string").alias("pubob_id"), F.lit(None).cast("string").alias("frequency"),
                         F.coalesce("written", F.lit(0)).cast("long").alias("written"),
                         F.coalesce("d", F.lit(0)).cast("long").alias("duplicates_skipped"))
    return items.unionByName(total)


def revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """How each figure was revised."""
    return audit.revision_history(revision_log(spark, folder))


def revision_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Each revision numbered, with its change from the previous one."""
    return audit.revision_deltas(revision_log(spark, folder))


def publication_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Days from gas day to first revision per item: lower median and maximum."""
    return audit.publication_lag(revision_log(spark, folder), src.catalogue(spark, folder))


def missing_item_days(spark: SparkSession, folder: str) -> DataFrame:
    """Gas days on which a publishing item has no figure."""
    return audit.missing_item_days(revision_log(spark, folder))


def stale_items(spark: SparkSession, folder: str) -> DataFrame:
    """Last gas day with data per item and how far it lags the newest day."""
    return audit.stale_items(revision_log(spark, folder), src.catalogue(spark, folder))


def publication_frequency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stored revisions per gas day and item against the registered frequency."""
    return audit.publication_frequency_check(revision_log(spark, folder), src.catalogue(spark, folder))


def upsert_run_stats(spark: SparkSession, folder: str) -> DataFrame:
    """New and updated records of every landing run of the catalogue and of gas-fired generation."""
    updates = src.catalogue_updates(spark, folder).withColumnRenamed("delivered_at", "run_at")
    catalogue = audit.upsert_run_stats(updates, updates, ["pubob_id"], src.catalogue(spark, folder))
    docs = src.generation_docs(spark, folder)
    records = gas_fired(parse_generation_docs(docs)).withColumnRenamed("fetched_at", "run_at")
    generation = audit.upsert_run_stats(records, docs.withColumnRenamed("fetched_at", "run_at"), GENERATION_KEY)
    return (catalogue.withColumn("table_name", F.lit("catalogue")).unionByName(generation.withColumn("table_name", F.lit("generation")))
            .select("table_name", "run_at", "written", "updated"))


def top_revised_items(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty items with most stored revisions."""
    return audit.top_revised_items(revision_log(spark, folder))


def landing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition and conflicting values among landed lines, per item."""
    return audit.landing_audit(parsed_lines(spark, folder))


def conflicting_republications(spark: SparkSession, folder: str) -> DataFrame:
    """Revisions landed more than once with different values."""
    return audit.conflicting_republications(active_lines(spark, folder))


def late_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Revisions that first landed more than three days after their gas day."""
    return audit.late_revisions(active_lines(spark, folder))


def batch_write_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per daily landing run: lines, revisions newly written, lines skipped, keys stored after."""
    return audit.batch_write_stats(active_lines(spark, folder))


def approx_distinct_items_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct items with a landed line per gas day."""
    typed = obs.usable_lines(obs.type_lines(src.landed_readings(spark, folder)))
    return audit.approx_distinct_items_per_day(typed)


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of each item's daily latest mcm value."""
    return audit.approx_value_quantiles(latest_landed(active_lines(spark, folder)))


# ------------------------------------------------------------ reference SQL (DuckDB)
def _with(select: str, extra: str = "") -> str:
    return "WITH " + REVISION_LOG_CTES + extra + "\n" + select


_CUT = "TIMESTAMPTZ '2026-03-20 00:00:00+00'"
_STORED_CTES = f""",
stored_firsts AS (
  SELECT *, row_number() OVER (PARTITION BY gas_day, pubob_id, applicable_at, generated_time
                               ORDER BY fetched_at, file_id, line_no) AS rn
  FROM active_lines WHERE fetched_at < {_CUT}),
stored_keys AS (SELECT DISTINCT gas_day, pubob_id, applicable_at, generated_time FROM stored_firsts),
incoming AS (SELECT * FROM active_lines WHERE fetched_at >= {_CUT}),
incoming_new AS (
  SELECT i.* FROM incoming i WHERE NOT EXISTS (
    SELECT 1 FROM stored_keys s WHERE s.gas_day IS NOT DISTINCT FROM i.gas_day AND s.pubob_id = i.pubob_id
      AND s.applicable_at IS NOT DISTINCT FROM i.applicable_at
      AND s.generated_time IS NOT DISTINCT FROM i.generated_time))
"""

PARSE_OBSERVATIONS_SQL = _with("SELECT * FROM parsed")
QUARANTINE_BAD_FILES_SQL = _with(
    "SELECT file_id, min(pubob_id) AS pubob_id, min(fetched_at) AS fetched_at, count(*) AS lines, "
    "count(*) FILTER (WHERE gas_day IS NULL OR applicable_at IS NULL) AS bad_lines "
    "FROM lines WHERE file_id IN (SELECT file_id FROM bad_files) GROUP BY file_id")
REFRESH_OBSERVATIONS_SQL = _with(
    "SELECT gas_day, pubob_id, value_raw, unit_raw, value_mcm, applicable_at, generated_time, quality_indicator, "
    "is_latest, timezone('Europe/London', CAST(gas_day AS TIMESTAMP) + INTERVAL 6 HOUR) AS gas_day_start_utc, "
    "timezone('Europe/London', CAST(gas_day + 1 AS TIMESTAMP) + INTERVAL 6 HOUR) AS gas_day_end_utc FROM log")
MARK_LATEST_SQL = _with("SELECT gas_day, pubob_id, applicable_at, generated_time, value_mcm, is_latest FROM log")
LATEST_REVISIONS_SQL = _with(
    "SELECT gas_day, pubob_id, value_raw, unit_raw, value_mcm, applicable_at, generated_time, quality_indicator, "
    "is_latest FROM latest")
LOOKBACK_WINDOW_SQL = _with(
    "SELECT gas_day, pubob_id, value_raw, unit_raw, value_mcm, applicable_at, generated_time, quality_indicator, "
    "is_latest FROM log WHERE gas_day BETWEEN DATE '2026-03-17' AND DATE '2026-03-20'")
GAS_DAY_BOUNDS_SQL = _with(
    "SELECT gas_day, timezone('Europe/London', CAST(gas_day AS TIMESTAMP) + INTERVAL 6 HOUR) AS start_utc, "
    "timezone('Europe/London', CAST(gas_day + 1 AS TIMESTAMP) + INTERVAL 6 HOUR) AS end_utc, "
    "CAST((epoch(timezone('Europe/London', CAST(gas_day + 1 AS TIMESTAMP) + INTERVAL 6 HOUR)) "
    "- epoch(timezone('Europe/London', CAST(gas_day AS TIMESTAMP) + INTERVAL 6 HOUR))) / 3600 AS INTEGER) AS hours "
    "FROM (SELECT DISTINCT gas_day FROM log)")
CONFORM_LOG_SCHEMA_SQL = _with(
    "SELECT gas_day, pubob_id, value_raw, unit_raw, value_mcm, applicable_at, generated_time, quality_indicator, "
    "CAST(NULL AS BOOLEAN) AS is_latest, CAST(NULL AS TIMESTAMPTZ) AS gas_day_start_utc, "
    "CAST(NULL AS TIMESTAMPTZ) AS gas_day_end_utc, CAST(NULL AS TIMESTAMPTZ) AS ingested_at, "
    "CAST(NULL AS TIMESTAMPTZ) AS updated_at FROM parsed")
STORED_REVISION_KEYS_SQL = _with("SELECT * FROM stored_keys", _STORED_CTES)
APPEND_NEW_REVISIONS_SQL = _with(
    "SELECT gas_day, pubob_id, applicable_at, generated_time, value_raw, unit_raw, value_mcm, quality_indicator "
    "FROM (SELECT *, row_number() OVER (PARTITION BY gas_day, pubob_id, applicable_at, generated_time "
    "ORDER BY fetched_at, file_id, line_no) AS rn2 FROM incoming_new) WHERE rn2 = 1", _STORED_CTES)
WRITE_STATS_SQL = _with(r"""
, per_item AS (
  SELECT i.pubob_id, count(*) AS lines,
    coalesce(max(w.written), 0) AS written
  FROM incoming i LEFT JOIN (
    SELECT pubob_id, count(*) AS written FROM (
      SELECT DISTINCT gas_day, pubob_id, applicable_at, generated_time FROM incoming_new) GROUP BY pubob_id) w
    ON i.pubob_id = w.pubob_id
  GROUP BY i.pubob_id)
SELECT p.pubob_id, g.frequency, p.written, p.lines - p.written AS duplicates_skipped
FROM per_item p LEFT JOIN gas_items g ON p.pubob_id = g.pubob_id
UNION ALL
SELECT NULL, NULL, coalesce(sum(written), 0), coalesce(sum(lines - written), 0) FROM per_item
""".replace("\n, per_item", "per_item", 1), _STORED_CTES + ",")
REVISION_HISTORY_SQL = _with(
    "SELECT gas_day, pubob_id, count(*) AS revisions, min(applicable_at) AS first_applicable_at, "
    "max(applicable_at) AS last_applicable_at, "
    "arg_min_null(value_mcm, (applicable_at, coalesce(generated_time, TIMESTAMP '0001-01-01'))) AS first_value_mcm, "
    "max(value_mcm) FILTER (WHERE is_latest) AS latest_value_mcm, min(value_mcm) AS min_value_mcm, "
    "max(value_mcm) AS max_value_mcm, "
    "max(value_mcm) FILTER (WHERE is_latest) "
    "- arg_min_null(value_mcm, (applicable_at, coalesce(generated_time, TIMESTAMP '0001-01-01'))) AS revised_mcm "
    "FROM log GROUP BY gas_day, pubob_id")
REVISION_DELTAS_SQL = _with(
    "SELECT gas_day, pubob_id, applicable_at, generated_time, CAST(row_number() OVER w AS INTEGER) AS revision_no, "
    "value_mcm, lag(value_mcm) OVER w AS prev_value_mcm, value_mcm - lag(value_mcm) OVER w AS delta_mcm FROM log "
    "WINDOW w AS (PARTITION BY gas_day, pubob_id ORDER BY applicable_at ASC NULLS FIRST, "
    "generated_time ASC NULLS FIRST)")
PUBLICATION_LAG_SQL = _with(
    "SELECT d.pubob_id, g.frequency, count(*) AS days_with_data, "
    "CAST(quantile_disc(lag_days, 0.5) AS INTEGER) AS median_lag_days, CAST(max(lag_days) AS INTEGER) AS max_lag_days "
    "FROM (SELECT pubob_id, CAST(min(applicable_at) AS DATE) - gas_day AS lag_days FROM log "
    "GROUP BY gas_day, pubob_id) d LEFT JOIN gas_items g ON d.pubob_id = g.pubob_id GROUP BY d.pubob_id, g.frequency")
MISSING_ITEM_DAYS_SQL = _with(
    "SELECT i.pubob_id, CAST(d.gas_day AS DATE) AS gas_day FROM (SELECT DISTINCT pubob_id FROM log) i, "
    "(SELECT unnest(generate_series(min(gas_day), max(gas_day), INTERVAL 1 DAY)) AS gas_day FROM log) d "
    "WHERE NOT EXISTS (SELECT 1 FROM log l WHERE l.pubob_id = i.pubob_id AND l.gas_day = CAST(d.gas_day AS DATE))")
PUBLICATION_FREQUENCY_CHECK_SQL = _with(
    "SELECT *, revisions / gas_days AS revisions_per_day, revisions / gas_days / expected_per_day AS ratio FROM ("
    "SELECT l.pubob_id, g.frequency, count(DISTINCT l.gas_day) AS gas_days, count(*) AS revisions, "
    "CASE WHEN lower(trim(g.frequency)) = 'daily' THEN 1.0 WHEN regexp_matches(g.frequency, '(?i)^\\s*cyclic every 0*[1-9]\\d* minutes\\s*$') "
    "THEN 1440 / CAST(regexp_extract(g.frequency, '\\d+') AS DOUBLE) END AS expected_per_day "
    "FROM log l LEFT JOIN gas_items g ON l.pubob_id = g.pubob_id GROUP BY l.pubob_id, g.frequency)")
STALE_ITEMS_SQL = _with(
    "SELECT l.pubob_id, g.frequency, max(l.gas_day) AS last_gas_day, "
    "CAST((SELECT max(gas_day) FROM log) - max(l.gas_day) AS INTEGER) AS days_behind "
    "FROM log l LEFT JOIN gas_items g ON l.pubob_id = g.pubob_id GROUP BY l.pubob_id, g.frequency")
TOP_REVISED_ITEMS_SQL = _with(
    "SELECT CAST(row_number() OVER (ORDER BY revisions DESC, pubob_id) AS INTEGER) AS rank, pubob_id, revisions "
    "FROM (SELECT pubob_id, count(*) AS revisions FROM log GROUP BY pubob_id) "
    "QUALIFY rank <= 20")
LANDING_AUDIT_SQL = _with(
    "SELECT pubob_id, sum(n) AS lines, (SELECT count(DISTINCT file_id) FROM parsed p WHERE p.pubob_id = k.pubob_id) "
    "AS files, count(*) AS distinct_revisions, sum(n) - count(*) AS repeated_lines, "
    "count(*) FILTER (WHERE nv > 1) AS conflicting_revisions FROM (SELECT pubob_id, count(*) AS n, "
    "count(DISTINCT coalesce(CAST(value_raw AS VARCHAR), '<null>')) AS nv FROM parsed "
    "GROUP BY gas_day, pubob_id, applicable_at, generated_time) k GROUP BY pubob_id")
CONFLICTING_REPUBLICATIONS_SQL = _with(
    "SELECT gas_day, pubob_id, applicable_at, generated_time, "
    "CAST(count(DISTINCT coalesce(CAST(value_raw AS VARCHAR), '<null>')) AS INTEGER) AS n_values, "
    "arg_min_null(value_raw, (fetched_at, file_id, line_no)) AS kept_value_raw, "
    "arg_max_null(value_raw, (fetched_at, file_id, line_no)) AS last_value_raw FROM active_lines "
    "GROUP BY gas_day, pubob_id, applicable_at, generated_time "
    "HAVING count(DISTINCT coalesce(CAST(value_raw AS VARCHAR), '<null>')) > 1")
LATE_REVISIONS_SQL = _with(
    "SELECT gas_day, pubob_id, applicable_at, generated_time, first_fetched_at, "
    "CAST(CAST(first_fetched_at AS DATE) - gas_day AS INTEGER) AS days_late FROM log "
    "WHERE CAST(first_fetched_at AS DATE) - gas_day > 3")
BATCH_WRITE_STATS_SQL = _with(
    "SELECT r.run_date, r.lines, coalesce(w.written, 0) AS written, r.lines - coalesce(w.written, 0) AS skipped, "
    "sum(coalesce(w.written, 0)) OVER (ORDER BY r.run_date) AS stored_after "
    "FROM (SELECT CAST(fetched_at AS DATE) AS run_date, count(*) AS lines FROM active_lines GROUP BY 1) r "
    "LEFT JOIN (SELECT run_date, count(*) AS written FROM (SELECT min(CAST(fetched_at AS DATE)) AS run_date "
    "FROM active_lines GROUP BY gas_day, pubob_id, applicable_at, generated_time) GROUP BY run_date) w "
    "ON r.run_date = w.run_date")


def item_value_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Latest daily values more than five robust standard deviations from the item's median."""
    return audit.item_value_outliers(materialise(latest_landed(active_lines(spark, folder))))


ITEM_VALUE_OUTLIERS_SQL = _with(
    "SELECT v.gas_day, v.pubob_id, v.value_mcm, c.median_mcm, c.mad_mcm, "
    "(v.value_mcm - c.median_mcm) / (1.4826 * c.mad_mcm) AS z FROM latest v JOIN ("
    "SELECT l.pubob_id, m.median_mcm, median(abs(l.value_mcm - m.median_mcm)) AS mad_mcm FROM latest l JOIN "
    "(SELECT pubob_id, median(value_mcm) AS median_mcm FROM latest WHERE value_mcm IS NOT NULL GROUP BY pubob_id) m "
    "ON l.pubob_id = m.pubob_id WHERE l.value_mcm IS NOT NULL GROUP BY l.pubob_id, m.median_mcm) c "
    "ON v.pubob_id = c.pubob_id WHERE v.value_mcm IS NOT NULL AND c.mad_mcm > 0 "
    "AND abs((v.value_mcm - c.median_mcm) / (1.4826 * c.mad_mcm)) > 5.0")
