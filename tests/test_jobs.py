"""Write jobs against a fresh store: replays add nothing, a run stopped before its commit
leaves nothing visible, day replacement keeps other days, repair is idempotent."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gasledger.operators import observations as obs
from gasledger.plans import jobs, revisions
from gasledger.session import scratch_dir
from gasledger.sources import landed as src
from gasledger.sources.store import TableStore, list_names
from gasledger.specs import COMPONENT_BREAKDOWN, DAILY_BALANCE, REVISION_LOG
from tests.conftest import assert_same_rows, sf_folder

LOG_COLS = ["gas_day", "pubob_id", "applicable_at", "generated_time", "value_raw", "unit_raw", "value_mcm",
            "quality_indicator", "is_latest", "gas_day_start_utc", "gas_day_end_utc"]


@pytest.fixture(scope="module")
def folder():
    return sf_folder("sf0.001")


def _rows(df, cols=LOG_COLS):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_refresh_twice_adds_nothing(spark, folder):
    store = TableStore(spark, scratch_dir(spark, "test-refresh"))
    landed, items = src.landed_readings(spark, folder), src.catalogue(spark, folder)
    first = jobs.refresh_observations_job(spark, landed, items, store)
    second = jobs.refresh_observations_job(spark, landed, items, store)
    total = lambda df: df.filter(F.col("pubob_id").isNull()).collect()[0]
    assert total(first).written > 0 and total(second).written == 0
    assert_same_rows(store.read(REVISION_LOG).select(*LOG_COLS), _rows(revisions.refresh_observations(spark, folder)))


class Stop(Exception):
    pass


def test_incremental_stop_inside_a_run_then_restart(spark, folder):
    job = jobs.IncrementalRefresh(spark, scratch_dir(spark, "test-incremental"))
    landed, items = src.landed_readings(spark, folder), src.catalogue(spark, folder)
    assert job.run(landed, items, max_runs=1) == 1
    visible = job.log().count()
    files = job.processed_files().count()

    def stop(name, attempt, days):
        raise Stop(name)

    with pytest.raises(Stop):
        job.run(landed, items, max_runs=1, before_commit=stop)
    assert job.log().count() == visible and job.processed_files().count() == files
    job.run(landed, items, days_per_run=3)
    assert job.run(landed, items) == 0
    assert_same_rows(job.log().select(*LOG_COLS), _rows(revisions.refresh_observations(spark, folder)))


def test_each_run_of_a_backlog_reads_its_own_landing_days(spark, folder, monkeypatch):
    job = jobs.IncrementalRefresh(spark, scratch_dir(spark, "test-backlog"))
    read = []
    apply = job.apply

    def watched(lines, *args):
        read.append({row[0] for row in lines.select(F.input_file_name()).distinct().collect()})
        return apply(lines, *args)

    monkeypatch.setattr(job, "apply", watched)
    assert job.run(src.landed_readings(spark, folder), src.catalogue(spark, folder), max_runs=3) == 3
    assert all(read) and not (read[0] & read[1] or read[1] & read[2] or read[0] & read[2])
    assert not [name for name in list_names(spark, job.runs.root) if name.startswith("pending")]


def test_later_runs_count_no_table_and_write_no_copy_of_their_lines(spark, folder, monkeypatch):
    job = jobs.IncrementalRefresh(spark, scratch_dir(spark, "test-light-runs"))
    landed, items = src.landed_readings(spark, folder).orderBy("fetched_at"), src.catalogue(spark, folder)
    assert job.apply(landed.limit(200), items, "a")
    extra = []
    for module in (jobs, obs):
        for name in ("broadcast_bounded", "materialise"):
            monkeypatch.setattr(module, name, lambda df, *args: extra.append(args) or df)
    assert job.apply(landed, items, "b") and not extra
    assert_same_rows(job.log().select(*LOG_COLS), _rows(revisions.refresh_observations(spark, folder)))


def test_persist_replaces_whole_days_only(spark):
    store = TableStore(spark, scratch_dir(spark, "test-persist"))
    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    schema = "gas_day date, pubob_id string, value_mcm double"
    rules = spark.createDataFrame([("A", "supply", "sum", 1, "P"), ("B", "demand", "sum", 1, "Q")],
                                  "component string, side string, mode string, tier int, pubob_id string")
    jobs.persist_balance_job(spark, spark.createDataFrame(
        [(d1, "P", 5.0), (d1, "Q", 1.0), (d2, "P", 1.0), (d2, "Q", 1.0)], schema), rules, store)
    after = jobs.persist_balance_job(spark, spark.createDataFrame([(d1, "P", 7.0)], schema), rules, store)
    got = {r.gas_day: (r.total_supply_mcm, r.total_demand_mcm) for r in after.collect()}
    assert got == {d1: (7.0, 0.0), d2: (1.0, 1.0)}
    comps = sorted((r.gas_day.day, r.component) for r in store.read(COMPONENT_BREAKDOWN).collect())
    assert comps == [(1, "A"), (2, "A"), (2, "B")]
    again = jobs.persist_balance_job(spark, spark.createDataFrame([], schema), rules, store)
    assert again.count() == 2


def test_repair_is_idempotent_and_keeps_lineage(spark, folder):
    store = TableStore(spark, scratch_dir(spark, "test-repair"))
    jobs.refresh_observations_job(spark, src.landed_readings(spark, folder), src.catalogue(spark, folder), store)
    before = store.read(REVISION_LOG).select("ingested_at").distinct().count()
    broken = store.read(REVISION_LOG).withColumn("value_mcm", F.lit(None).cast("double")).checkpoint()
    store.overwrite(REVISION_LOG, broken)
    first = jobs.repair_units_job(spark, store).collect()[0]
    second = jobs.repair_units_job(spark, store).collect()[0]
    assert first.nulls_before == first.rows and first.changed > 0
    assert second.changed == 0 and second.nulls_after == first.nulls_after
    assert store.read(REVISION_LOG).select("ingested_at").distinct().count() == before


def test_initialise_never_touches_existing_tables(spark):
    store = TableStore(spark, scratch_dir(spark, "test-init"))
    rows = spark.createDataFrame([(dt.date(2026, 3, 1), 1.0, 1.0, 0.0, "balanced", True, None, None)],
                                 DAILY_BALANCE.schema)
    store.replace_days(DAILY_BALANCE, rows)
    created = {r.table_name: r.created for r in jobs.initialise_tables(spark, store).collect()}
    assert created[DAILY_BALANCE.name] is False and created[REVISION_LOG.name] is True
    assert store.read(DAILY_BALANCE).count() == 1 and store.read(REVISION_LOG).count() == 0
