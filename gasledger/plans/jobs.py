"""Jobs that write stored tables: the refreshes, balance persistence, unit repair,
table initialisation, CSV publication and the restartable incremental refresh.

Each job takes DataFrames and a :class:`TableStore`; the functions at the end
of the module run them against a folder of landed tables into a fresh store
under the session's checkpoint folder and return the stored result.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from gasledger.functions.gasday import utc_date
from gasledger.functions.units import to_mcm
from gasledger.operators import balance as bal
from gasledger.operators import catalogue as cat
from gasledger.operators import generation as gen
from gasledger.operators import observations as obs
from gasledger.operators.revisions import (LOG_VALUE_COLUMNS, first_landed, latest_landed, mark_latest,
                                           with_day_bounds)
from gasledger.operators.joins import broadcast_bounded
from gasledger.operators.writes import conform, new_keys_only, replace_days
from gasledger.plans.balance import DAILY_BALANCE_SQL
from gasledger.plans.catalogue import REFRESH_CATALOGUE_SQL
from gasledger.plans.inputs import utc
from gasledger.session import materialise, scratch_dir, side_by_side
from gasledger.sources import landed as src
from gasledger.sources.csvfiles import landed_lines, read_table
from gasledger.sources.runlog import CommittedRuns
from gasledger.sources.store import TableStore, path_exists, remove_folder
from gasledger.specs import (CATALOGUE, CATALOGUE_ATTRIBUTES, COMPONENT_BREAKDOWN, DAILY_BALANCE, GENERATION,
                             LANDED_SCHEMAS,
                             REVISION_KEY, REVISION_LOG, STORED_TABLES)


def _now(now: Column | None) -> Column:
    return now if now is not None else F.current_timestamp()


def _materialise(spark: SparkSession, df: DataFrame) -> DataFrame:
    return materialise(df)


def active_usable_lines(landed: DataFrame, items: DataFrame) -> DataFrame:
    lines = obs.parse_observations(landed, items)
    collected = broadcast_bounded(cat.active_items(items).select("pubob_id"), obs.MAX_BROADCAST_ITEMS)
    return lines.join(collected, "pubob_id", "left_semi")


# ------------------------------------------------------------------ refreshes
def refresh_observations_job(spark: SparkSession, landed: DataFrame, items: DataFrame, store: TableStore,
                             now: Column | None = None, quarantine: str = "quarantined_lines") -> DataFrame:
    """Append unseen revisions of landed files to the stored log and re-flag touched days.

    Only the stored partitions of the gas days the landing carries are read, and
    only the days that receive new revisions are rewritten. Unusable files are
    set aside in a quarantine table. Returns written and skipped line counts per
    item and in total. Re-running with the same files writes nothing new.
    """
    now = _now(now)
    quarantine_path = f"{store.root}/{quarantine}"
    bad = obs.quarantined_lines(landed)
    if path_exists(spark, quarantine_path):
        seen = spark.read.parquet(quarantine_path).select("file_id").distinct()
        bad = bad.join(seen, "file_id", "left_anti")
    bad.write.mode("append").parquet(quarantine_path)

    lines = active_usable_lines(landed, items)
    candidates = materialise(first_landed(lines))
    # The gas days this landing carries: the look-back window plus any backfilled days.
    days = [r[0] for r in candidates.select("gas_day").distinct().collect()]
    stored = store.read(REVISION_LOG).filter(F.col("gas_day").isin(days))
    fresh = new_keys_only(candidates, stored.select(*REVISION_KEY), REVISION_KEY)
    fresh = _materialise(spark, fresh.withColumn("ingested_at", now).withColumn("updated_at", now))

    touched = [r[0] for r in fresh.select("gas_day").distinct().collect()]
    kept = stored.filter(F.col("gas_day").isin(touched)).drop("is_latest")
    days_rows = kept.unionByName(fresh, allowMissingColumns=True)
    rows = conform(with_day_bounds(mark_latest(days_rows)), REVISION_LOG.schema)
    store.replace_days(REVISION_LOG, _materialise(spark, rows))

    written = fresh.groupBy("pubob_id").agg(F.count(F.lit(1)).alias("written"))
    per_item = (lines.groupBy("pubob_id").agg(F.count(F.lit(1)).alias("lines"))
                .join(written, "pubob_id", "left").fillna(0, ["written"])
                .join(items.select("pubob_id", "frequency"), "pubob_id", "left")
                .select("pubob_id", "frequency", "written", (F.col("lines") - F.col("written")).alias("duplicates_skipped")))
    total = per_item.agg(F.lit(None).cast("string").alias("pubob_id"), F.lit(None).cast("string").alias("frequency"),
                         F.coalesce(F.sum("written"), F.lit(0)).cast("long").alias("written"),
                         F.coalesce(F.sum("duplicates_skipped"), F.lit(0)).cast("long").alias("duplicates_skipped"))
    return _materialise(spark, per_item.unionByName(total))


def refresh_generation_job(spark: SparkSession, docs: DataFrame, store: TableStore,
                           now: Column | None = None) -> DataFrame:
    """Upsert gas-fired records of landed documents into the current-state generation table.

    The table is partitioned by settlement date; only the dates the documents
    carry are read and rewritten.
    """
    incoming = materialise(gen.current_readings(gen.gas_fired(gen.parse_generation_docs(docs))))
    # Settlement dates carried by this landing: a few per document.
    dates = [r[0] for r in incoming.select("settlement_date").distinct().collect()]
    stored = store.read(GENERATION).filter(F.col("settlement_date").isin(dates))
    merged = gen.upsert_readings(stored, incoming, _now(now))
    store.replace_days(GENERATION, _materialise(spark, merged), day="settlement_date")
    return store.read(GENERATION)


def refresh_catalogue_job(spark: SparkSession, items: DataFrame, updates: DataFrame, store: TableStore,
                          now: Column | None = None) -> DataFrame:
    """Merge catalogue deliveries into the stored catalogue (loading ``items`` first if it is empty)."""
    from gasledger.operators.writes import stamp_lineage
    now = _now(now)
    stored = store.read(CATALOGUE)
    base = stored.select("pubob_id", *CATALOGUE_ATTRIBUTES).unionByName(
        items.join(stored.select("pubob_id"), "pubob_id", "left_anti").select("pubob_id", *CATALOGUE_ATTRIBUTES))
    merged = cat.merge_catalogue(base, updates)
    touched = updates.select("pubob_id").unionByName(
        items.join(stored.select("pubob_id"), "pubob_id", "left_anti").select("pubob_id"))
    rows = stamp_lineage(merged, stored, touched, ["pubob_id"], now)
    store.overwrite(CATALOGUE, _materialise(spark, conform(rows, CATALOGUE.schema)))
    return store.read(CATALOGUE)


# ------------------------------------------------------------------ balance
def persist_balance_job(spark: SparkSession, latest: DataFrame, rules: DataFrame, store: TableStore,
                        now: Column | None = None) -> DataFrame:
    """Recompute breakdown and balance and replace the stored rows of every affected gas day.

    The breakdown is computed once and materialised; the balance is derived from it.
    Returns the stored daily balance after the write.
    """
    now = _now(now)
    breakdown = _materialise(spark, bal.component_breakdown(latest, rules)
                             .withColumn("ingested_at", now).withColumn("updated_at", now))
    # A day is complete when it has every component of any day, stored ones included.
    every_day = replace_days(store.read(COMPONENT_BREAKDOWN), breakdown)
    balance = _materialise(spark, bal.daily_balance(every_day, totals_suffix="_mcm")
                           .join(breakdown.select("gas_day").distinct(), "gas_day", "left_semi")
                           .withColumn("ingested_at", now).withColumn("updated_at", now))
    store.replace_days(COMPONENT_BREAKDOWN, breakdown)
    store.replace_days(DAILY_BALANCE, balance)
    return store.read(DAILY_BALANCE)


def restate_balance_job(spark: SparkSession, rules: DataFrame, store: TableStore, now: Column | None = None) -> DataFrame:
    """Restate breakdown and balance of the gas days that received revisions since they were last computed.

    Those days follow from the run times stored in both tables, so days left over from a stopped run
    are restated by the next one. Completeness is judged over the stored breakdown. Balance rows that
    stay the same aren't written. Returns the changed ones, with the stored row before as ``old``.
    After a change of rules or repaired units, :func:`persist_balance_job` recomputes every day.
    """
    now = _now(now)
    log, stored = store.read(REVISION_LOG), store.read(COMPONENT_BREAKDOWN)
    arrived = log.groupBy("gas_day").agg(F.max("ingested_at").alias("arrived"))
    computed = stored.groupBy("gas_day").agg(F.min("updated_at").alias("computed"))
    behind = arrived.join(computed, "gas_day", "left").filter("computed is null or arrived > computed")
    # At most one entry for each day of the calendar.
    days = [row["gas_day"] for row in behind.select("gas_day").collect()]
    due = F.col("gas_day").isin(days)
    breakdown = _materialise(spark, bal.component_breakdown(log.filter(due & F.col("is_latest")), rules)
                             .withColumn("ingested_at", now).withColumn("updated_at", now))
    every_day = stored.filter(~due).unionByName(breakdown)
    changed = _materialise(spark, bal.changed_days(store.read(DAILY_BALANCE), bal.daily_balance(every_day, totals_suffix="_mcm"))
                           .withColumn("ingested_at", now).withColumn("updated_at", now))
    # The balance goes first: until the breakdown is stored, its days count as not yet computed.
    store.replace_days(DAILY_BALANCE, changed)
    store.replace_days(COMPONENT_BREAKDOWN, breakdown)
    return changed


def daily_run_job(spark: SparkSession, items: DataFrame, updates: DataFrame, landed: DataFrame, docs: DataFrame,
                  rules: DataFrame, store: TableStore, now: Column | None = None) -> DataFrame:
    """The whole daily job: catalogue, observations, generation, component breakdown and daily balance.

    The updated catalogue decides which items are collected and how their values convert. Unusable
    files go to the quarantine table and the run continues. Returns one row per stored table: rows
    new to it, rows whose key it had, and lines skipped as already stored. Breakdown and balance are
    restated for gas days with new revisions only. A rerun changes run times only.
    """
    stamp = now if now is not None else F.lit(dt.datetime.now(dt.timezone.utc))
    current = (CATALOGUE, GENERATION, COMPONENT_BREAKDOWN, DAILY_BALANCE)
    before = {spec.name: store.read(spec).count() for spec in current}
    refresh_catalogue_job(spark, items, updates, store, stamp)
    lines = refresh_observations_job(spark, landed, store.read(CATALOGUE), store, stamp).filter("pubob_id is null").first()
    refresh_generation_job(spark, docs, store, stamp)
    restate_balance_job(spark, rules, store, stamp)
    report = [(REVISION_LOG.name, lines.written, 0, lines.duplicates_skipped)]
    for spec in current:
        rows, touched = store.read(spec).agg(F.count(F.lit(1)), F.count_if(F.col("updated_at") == stamp)).first()
        written = rows - before[spec.name]
        report.append((spec.name, written, touched - written, 0))
    return spark.createDataFrame(report, "table_name string, written long, updated long, skipped long")


def backfill_job(spark: SparkSession, files: DataFrame, items: DataFrame, store: TableStore,
                 now: Column | None = None) -> DataFrame:
    """Append the revisions of downloaded per-item CSV files that the stored log lacks.

    Unusable files go to a quarantine table of their own. Returns the written and skipped counts of
    :func:`refresh_observations_job`; a rerun adds nothing.
    """
    lines = materialise(landed_lines(files))
    return refresh_observations_job(spark, lines, items, store, now, "quarantined_backfill_lines")


def load_snapshot(spark: SparkSession, csv_root: str, store: TableStore) -> None:
    """Load headed CSV copies of the stored tables, one folder or file a table, into ``store``."""
    for spec in STORED_TABLES.values():
        store.overwrite(spec, read_table(spark, spec, f"{csv_root}/{spec.name}"))


# ------------------------------------------------------------------ maintenance
def repair_units_job(spark: SparkSession, store: TableStore) -> DataFrame:
    """Recompute value_mcm of every stored revision from its own unit_raw and rewrite the log.

    Lineage columns are untouched; running it twice reports ``changed = 0`` the
    second time. Returns one row: rows, NULLs before and after, changed rows.
    """
    log = store.read(REVISION_LOG)
    repaired = log.withColumn("_new", to_mcm("value_raw", "unit_raw"))
    stats = _materialise(spark, repaired.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value_mcm").isNull()).alias("nulls_before"),
        F.count_if(F.col("_new").isNull()).alias("nulls_after"),
        F.count_if(~F.col("value_mcm").eqNullSafe(F.col("_new"))).alias("changed")))
    rows = repaired.withColumn("value_mcm", F.col("_new")).drop("_new")
    store.overwrite(REVISION_LOG, _materialise(spark, rows))
    return stats


def initialise_tables(spark: SparkSession, store: TableStore) -> DataFrame:
    """Create every stored table empty with its declared schema; existing tables are left alone."""
    created = [(spec.name, store.path(spec), store.initialise(spec)) for spec in STORED_TABLES.values()]
    return spark.createDataFrame(created, "table_name string, path string, created boolean")


def export_tables_csv(spark: SparkSession, store: TableStore, out_root: str) -> DataFrame:
    """Publish every stored table as a headed CSV folder; missing tables are initialised empty first."""
    rows = []
    for spec in STORED_TABLES.values():
        store.initialise(spec)
        rows.append((spec.name, store.export_csv(spec, out_root)))
    return spark.createDataFrame(rows, "table_name string, path string")


# ------------------------------------------------------------------ incremental refresh
#: Stored revision rows of committed runs: the revision key, values, first landing time, lineage.
RUN_ROWS_SCHEMA = T.StructType(
    [REVISION_LOG.schema[c] for c in REVISION_KEY + LOG_VALUE_COLUMNS]
    + [T.StructField("first_fetched_at", T.TimestampType()), REVISION_LOG.schema["ingested_at"],
       REVISION_LOG.schema["updated_at"]])
FILES_SCHEMA = T.StructType([T.StructField("file_id", T.LongType())])


class IncrementalRefresh:
    """Restartable run-by-run refresh of the revision log.

    Landed files are processed in landing order, by UTC landing date. A run
    writes its new revision rows (partitioned by gas day) and the ids of the
    files it processed as a new attempt, then commits it with one marker (see
    :class:`CommittedRuns`). A run stopped half-way is invisible and its files
    are processed again after a restart. The latest flag is derived when the log
    is read, so it always reflects every committed run.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.runs = CommittedRuns(spark, root)
        self._lookups: tuple[DataFrame, DataFrame, DataFrame] | None = None

    def _usable_lines(self, lines: DataFrame, items: DataFrame) -> DataFrame:
        """Like :func:`active_usable_lines`, without jobs of its own: what runs need of the catalogue is sized at
        the first one, and a run's unusable files are found within the job that reads its lines."""
        if self._lookups is None or self._lookups[0] is not items:
            self._lookups = (items, obs.item_units(items), broadcast_bounded(cat.active_items(items).select("pubob_id"), obs.MAX_BROADCAST_ITEMS))
        _, units, collected = self._lookups
        typed = obs.type_lines(lines)
        usable = typed.join(typed.filter(~F.col("line_ok")).select("file_id").distinct(), "file_id", "left_anti")
        return obs.convert_values(usable.join(collected, "pubob_id", "left_semi"), units)

    def processed_files(self) -> DataFrame:
        files = self.runs.read("files", FILES_SCHEMA)
        return files if files is not None else self.spark.createDataFrame([], FILES_SCHEMA)

    def stored_rows(self, days: list | None = None) -> DataFrame | None:
        """Committed revision rows, only of ``days`` when given (pruned by partition)."""
        if days is not None:
            return self.runs.read_days("rows", RUN_ROWS_SCHEMA, days)
        return self.runs.read("rows", RUN_ROWS_SCHEMA)

    def log(self) -> DataFrame:
        """The revision log of all committed runs with the latest flag and day bounds."""
        return log_of_rows(self.spark, self.stored_rows())

    def apply(self, lines: DataFrame, items: DataFrame, name: str, before_commit=None,
              now: Column | None = None, derive=None) -> str | None:
        """Append the unseen revisions of ``lines`` as run ``name``; a committed name is skipped.

        Only stored rows of the gas days the run carries are read for the
        comparison, so a run costs in proportion to the days it touches.
        ``derive(attempt, fresh, stored)`` writes what else the run stores, from its new rows and the
        stored ones of the same gas days (None without any), while the new rows are written.
        """
        if self.runs.is_committed(name):
            return None
        usable = self._usable_lines(lines, items)
        # The gas days of one run: a short list (the look-back window plus backfilled days).
        days = [r[0] for r in usable.select("gas_day").distinct().collect()]
        tasks = max(len(days), 1)
        candidates, stored = first_landed(usable, keep_order=True), self.stored_rows(days)
        fresh = candidates if stored is None else new_keys_only(candidates, stored.select(*REVISION_KEY), REVISION_KEY)
        stamp = _now(now)
        attempt = self.runs.begin(name)
        # Without coalesce, cached rows keep all partitions of the shuffle, and each step runs a task for every one.
        rows = (fresh.select(*REVISION_KEY, *LOG_VALUE_COLUMNS, F.col("fetched_at").alias("first_fetched_at"))
                .withColumn("ingested_at", stamp).withColumn("updated_at", stamp)).coalesce(tasks).persist()
        try:
            steps = [lambda: self.runs.write(rows, "rows", attempt, ("gas_day",), tasks=tasks),
                     lambda: self.runs.write(lines.select("file_id").distinct(), "files", attempt)]
            if derive is not None:
                steps.append(lambda: derive(attempt, rows, stored))
            side_by_side(self.spark, *steps)
        finally:
            rows.unpersist()
        if before_commit is not None:
            before_commit(name, attempt, days)
        self.runs.commit(name, attempt)
        return attempt

    def run(self, landed: DataFrame, items: DataFrame, max_runs: int | None = None, days_per_run: int = 1,
            before_commit=None, now: Column | None = None) -> int:
        """Process pending landing days in order; returns the number of runs committed.

        Each run covers ``days_per_run`` consecutive landing days (1 for the
        daily schedule, more to catch up a backlog); ``max_runs`` stops early.
        ``before_commit(name, attempt, days)`` is called after a run's data is written
        and before its commit marker, which is where a stop leaves an invisible run.
        """
        pending = landed.join(self.processed_files(), "file_id", "left_anti").withColumn("landed_on", utc_date("fetched_at"))
        # One entry per landing day: the schedule of runs, small by construction.
        days = [r[0] for r in pending.select("landed_on").distinct().orderBy("landed_on").collect()]
        runs = [days[i:i + days_per_run] for i in range(0, len(days), days_per_run)][:max_runs]
        if not runs:
            return 0
        # One pass sorts the pending lines by landing day, so that each run reads its own days only.
        sorted_lines = f"{self.runs.root}/pending-{uuid.uuid4().hex}"
        try:
            (pending.filter(F.col("landed_on").between(runs[0][0], runs[-1][-1]))
             .hint("rebalance", "landed_on").write.partitionBy("landed_on").parquet(sorted_lines))
            staged = self.spark.read.schema(pending.schema).parquet(sorted_lines)
            done = 0
            for run_days in runs:
                files = staged.filter(F.col("landed_on").between(run_days[0], run_days[-1])).drop("landed_on")
                # What is pending follows from the recorded file ids. The number keeps the run apart from
                # earlier ones of the same landing day, so files that land later that day get a run too.
                name = f"{run_days[-1].isoformat()}-{len(self.runs.committed_names()):08d}"
                if self.apply(files, items, name, before_commit, now) is not None:
                    done += 1
            return done
        finally:
            remove_folder(self.spark, sorted_lines)


def log_of_rows(spark: SparkSession, rows: DataFrame | None) -> DataFrame:
    """Revision-log view of stored revision rows: latest flag and day bounds added."""
    if rows is None:
        return spark.createDataFrame([], REVISION_LOG.schema)
    return conform(with_day_bounds(mark_latest(rows)), REVISION_LOG.schema)


# ------------------------------------------------------------------ queries over a folder
def _store(spark: SparkSession, name: str) -> TableStore:
    return TableStore(spark, scratch_dir(spark, name))


def persist_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Stored daily balance after persisting the breakdown and balance of all landed data (run twice)."""
    store = _store(spark, "persist-balance")
    latest = latest_landed(active_usable_lines(src.landed_readings(spark, folder), src.catalogue(spark, folder)))
    rules = src.balance_rules(spark, folder)
    persist_balance_job(spark, latest, rules, store)
    return persist_balance_job(spark, latest, rules, store)


def daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Stored daily balance after running the whole daily job over everything landed, twice."""
    store = _store(spark, "daily-run")
    tables = [read(spark, folder) for read in (src.catalogue, src.catalogue_updates, src.landed_readings, src.generation_docs,
                                               src.balance_rules)]
    daily_run_job(spark, *tables, store)
    daily_run_job(spark, *tables, store)
    return store.read(DAILY_BALANCE)


def backfill_revision_log(spark: SparkSession, folder: str) -> DataFrame:
    """The revision log of the landed lines after loading the downloaded files of past months, twice."""
    store = _store(spark, "backfill")
    items, files = src.catalogue(spark, folder), src.item_files(spark, folder)
    refresh_observations_job(spark, src.landed_readings(spark, folder), items, store)
    backfill_job(spark, files, items, store)
    backfill_job(spark, files, items, store)
    return store.read(REVISION_LOG)


def initialise_tables_query(spark: SparkSession, folder: str) -> DataFrame:
    """Initialise the stored tables, load the folder's catalogue, then initialise again.

    The second pass creates nothing and leaves the loaded catalogue as it was;
    the result lists each table, whether each pass created it, and its rows.
    """
    store = _store(spark, "initialise")
    first = initialise_tables(spark, store)
    no_deliveries = spark.createDataFrame([], LANDED_SCHEMAS["gas_item_updates"])
    refresh_catalogue_job(spark, src.catalogue(spark, folder), no_deliveries, store)
    second = initialise_tables(spark, store).withColumnRenamed("created", "created_again")
    counts = [(spec.name, store.read(spec).count()) for spec in STORED_TABLES.values()]
    return (first.join(second.drop("path"), "table_name")
            .join(spark.createDataFrame(counts, "table_name string, rows long"), "table_name"))


def export_tables_csv_query(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh every table from the folder's landed data, publish them as CSV and count what landed."""
    store = _store(spark, "export")
    items = src.catalogue(spark, folder)
    refresh_catalogue_job(spark, items, src.catalogue_updates(spark, folder), store)
    refresh_generation_job(spark, src.generation_docs(spark, folder), store)
    refresh_observations_job(spark, src.landed_readings(spark, folder), items, store)
    latest = store.read(REVISION_LOG).filter(F.col("is_latest"))
    persist_balance_job(spark, latest, src.balance_rules(spark, folder), store)
    out = f"{store.root}/csv"
    listing = export_tables_csv(spark, store, out)
    counts = [(spec.name, spark.read.option("header", True).csv(f"{out}/{spec.name}").count())
              for spec in STORED_TABLES.values()]
    return listing.join(spark.createDataFrame(counts, "table_name string, csv_rows long"), "table_name")


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Final revision log of a run-by-run refresh that is stopped after two daily runs and then
    restarted, catching up the backlog a week of landing days per run."""
    job = IncrementalRefresh(spark, scratch_dir(spark, "incremental"))
    landed, items = src.landed_readings(spark, folder), src.catalogue(spark, folder)
    job.run(landed, items, max_runs=2)
    job.run(landed, items, days_per_run=7)
    return job.log()


def refresh_observations_stored(spark: SparkSession, folder: str) -> DataFrame:
    """The stored revision log after running the refresh job twice over the folder's landed data."""
    store = _store(spark, "refresh")
    landed, items = src.landed_readings(spark, folder), src.catalogue(spark, folder)
    refresh_observations_job(spark, landed, items, store)
    refresh_observations_job(spark, landed, items, store)
    return store.read(REVISION_LOG)


#: Reference SQL (DuckDB): the stored balance after persisting equals the daily balance.
PERSIST_BALANCE_SQL = DAILY_BALANCE_SQL.replace(
    "SELECT * FROM daily", "SELECT gas_day, total_supply AS total_supply_mcm, total_demand AS total_demand_mcm, "
    "balance_mcm, status, complete FROM daily")


#: Reference SQL (DuckDB): the daily balance when the updated catalogue takes the place of the first one.
DAILY_RUN_SQL = PERSIST_BALANCE_SQL.replace("gas_items", "merged_items").replace(
    "WITH ", f"WITH merged_items AS ({REFRESH_CATALOGUE_SQL}), ", 1)


def refresh_generation_stored(spark: SparkSession, folder: str) -> DataFrame:
    """The stored generation table after running the refresh job twice over all landed documents."""
    store = _store(spark, "refresh-generation")
    docs = src.generation_docs(spark, folder)
    refresh_generation_job(spark, docs, store)
    return refresh_generation_job(spark, docs, store)


def refresh_catalogue_stored(spark: SparkSession, folder: str) -> DataFrame:
    """The stored catalogue after loading the items and merging every delivery, run twice."""
    store = _store(spark, "refresh-catalogue")
    items, updates = src.catalogue(spark, folder), src.catalogue_updates(spark, folder)
    refresh_catalogue_job(spark, items, updates, store)
    return refresh_catalogue_job(spark, items, updates, store)


#: Landing time that splits the stored log from the incoming batch.
APPEND_CUT = utc(2026, 3, 20)


def _stored_then_incoming(spark: SparkSession, folder: str, name: str):
    cut = F.lit(APPEND_CUT)
    store = _store(spark, name)
    landed, items = src.landed_readings(spark, folder), src.catalogue(spark, folder)
    refresh_observations_job(spark, landed.filter(F.col("fetched_at") < cut), items, store)
    return store, landed.filter(F.col("fetched_at") >= cut), items


def append_new_revisions_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the refresh appends for files landed after the cut to the log of earlier files;
    the same batch is then replayed and must append nothing more."""
    store, incoming, items = _stored_then_incoming(spark, folder, "append")
    before = materialise(store.read(REVISION_LOG).select(*REVISION_KEY))
    refresh_observations_job(spark, incoming, items, store)
    replay = refresh_observations_job(spark, incoming, items, store)
    if replay.filter(F.col("pubob_id").isNull() & (F.col("written") > 0)).count():
        raise RuntimeError("replaying a landed batch appended revisions")
    appended = new_keys_only(store.read(REVISION_LOG), before, REVISION_KEY)
    return appended.select(*REVISION_KEY, *LOG_VALUE_COLUMNS)


def write_stats_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Written and skipped line counts the refresh reports for files landed after the cut."""
    store, incoming, items = _stored_then_incoming(spark, folder, "write-stats")
    return refresh_observations_job(spark, incoming, items, store)
