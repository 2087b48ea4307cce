"""Downloaded CSV files, table copies and run counts, with expected results written by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt

from gasledger.operators import audit, balance
from gasledger.plans import jobs
from gasledger.session import scratch_dir
from gasledger.sources.csvfiles import file_lines, read_table
from gasledger.sources.store import TableStore
from gasledger.specs import CATALOGUE, DAILY_BALANCE

HEADER = " Applicable At ,Applicable For,Data Item,Value,Generated Time"


def test_downloaded_file_with_padded_headers_quotes_and_blank_lines():
    body = HEADER + '\r\n01/02/2026 10:00,01/02/2026,"a, ""b""\r\nc","1,234.5",N/A\r\n\r\n'
    assert list(file_lines(body)) == [{"applicable_for": "01/02/2026", "applicable_at": "01/02/2026 10:00", "value": "1,234.5",
                                       "generated_time": "N/A", "quality_indicator": None}]


def test_files_without_data_give_nothing_and_files_without_columns_are_set_aside():
    assert [list(file_lines(b)) for b in (None, "", " \n ", HEADER)] == [[], [], [], []]
    assert [line["applicable_for"] for line in file_lines("Applicable For,Value\n01/02/2026,3\n")] == [None]


def test_backfill_adds_only_missing_revisions(spark):
    items = spark.createDataFrame([("P1", "k", "Demand", "mcm", "d", True, "flow", "Daily", "10:00")], jobs.LANDED_SCHEMAS["gas_items"])
    good = HEADER + "\n01/02/2026 10:00,01/02/2026,x,5,\n01/02/2026 10:00,01/02/2026,x,6,\n02/02/2026 10:00,01/02/2026,x,7,\n"
    bad = HEADER + "\n01/02/2026 10:00,31/02/2026,x,5,\n"
    at = dt.datetime(2026, 4, 2)
    files = spark.createDataFrame([(1, "P1", at, good), (2, "P1", at, bad), (3, "P1", at, None)], jobs.LANDED_SCHEMAS["gas_item_files"])
    store = TableStore(spark, scratch_dir(spark, "backfill-test"))
    for expected in ((2, 1), (0, 3)):
        total = jobs.backfill_job(spark, files, items, store).filter("pubob_id is null").first()
        assert (total.written, total.duplicates_skipped) == expected
    rows = store.read(jobs.REVISION_LOG).orderBy("applicable_at").collect()
    assert [(r.value_mcm, r.is_latest) for r in rows] == [(5.0, False), (7.0, True)]
    assert spark.read.parquet(f"{store.root}/quarantined_backfill_lines").count() == 1


def test_tables_come_back_from_csv_as_they_were(spark):
    texts = [' a,"b"\r\nc ', "N/A", "é\\", None]
    now = dt.datetime(2026, 4, 2, 1, 2, 3, 456789)
    rows = [(f"P{i}", t, t, t, t, True, t, t, t, now, now) for i, t in enumerate(texts)]
    store = TableStore(spark, scratch_dir(spark, "csv-test"))
    store.overwrite(CATALOGUE, spark.createDataFrame(rows, CATALOGUE.schema))
    back = read_table(spark, CATALOGUE, store.export_csv(CATALOGUE, f"{store.root}/csv"))
    assert back.orderBy("pubob_id").collect() == store.read(CATALOGUE).orderBy("pubob_id").collect()
    assert read_table(spark, CATALOGUE, f"{store.root}/none").count() == 0
    assert read_table(spark, DAILY_BALANCE, store.export_csv(DAILY_BALANCE, f"{store.root}/csv")).count() == 0


def test_csv_copies_are_cut_into_files_of_bounded_length(spark, monkeypatch):
    monkeypatch.setattr("gasledger.sources.store.CSV_ROWS_PER_FILE", 2)
    store = TableStore(spark, scratch_dir(spark, "csv-length-test"))
    rows = [(f"P{i}", *[None] * (len(CATALOGUE.columns) - 1)) for i in range(5)]
    store.overwrite(CATALOGUE, spark.createDataFrame(rows, CATALOGUE.schema).coalesce(1))
    back = read_table(spark, CATALOGUE, store.export_csv(CATALOGUE, f"{store.root}/csv"))
    assert len(back.inputFiles()) == 3
    assert sorted(map(str, back.collect())) == sorted(map(str, store.read(CATALOGUE).collect()))


def test_run_counts_tell_new_keys_from_stored_ones(spark):
    records = spark.createDataFrame([(1, "a"), (1, "b"), (1, "b"), (2, "b"), (2, None), (3, None)], "run_at int, k string")
    runs = spark.range(1, 5).selectExpr("cast(id as int) as run_at")
    stored = spark.createDataFrame([("a",)], "k string")
    got = audit.upsert_run_stats(records, runs, ["k"], stored).orderBy("run_at").collect()
    assert [tuple(r) for r in got] == [(1, 2, 1), (2, 1, 1), (3, 0, 1), (4, 0, 0)]


def test_day_without_a_stored_component_is_incomplete(spark):
    rules = spark.createDataFrame([("A", "supply", "sum", 1, "P1"), ("B", "demand", "sum", 1, "P2")],
                                  "component string, side string, mode string, tier int, pubob_id string")
    latest = lambda rows: spark.createDataFrame(rows, "gas_day date, pubob_id string, value_mcm double")
    store = TableStore(spark, scratch_dir(spark, "balance-test"))
    jobs.persist_balance_job(spark, latest([(dt.date(2026, 1, 1), "P1", 5.0), (dt.date(2026, 1, 1), "P2", 1.0)]), rules, store)
    jobs.persist_balance_job(spark, latest([(dt.date(2026, 1, 2), "P1", 5.0)]), rules, store)
    assert [r.complete for r in store.read(DAILY_BALANCE).orderBy("gas_day").collect()] == [True, False]


def test_storage_flow_counts_missing_values_and_directions_as_zero(spark):
    latest = spark.createDataFrame([(dt.date(2026, 1, 1), "P1", 5.0), (dt.date(2026, 1, 1), "P2", None), (dt.date(2026, 1, 2), "P2", 2.0)],
                                   "gas_day date, pubob_id string, value_mcm double")
    sites = spark.createDataFrame([("P1", "S", "withdrawal"), ("P2", "S", "injection")], "pubob_id string, site string, direction string")
    got = balance.storage_net_flow(latest, sites).orderBy("gas_day").collect()
    assert [tuple(r)[1:] for r in got] == [("S", 5.0, 0.0, 5.0), ("S", 0.0, 2.0, -2.0)]
