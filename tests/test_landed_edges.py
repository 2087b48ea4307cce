"""Edge cases of landed data, with expected results written by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gasledger.functions.parsing import day_first_date, day_first_timestamp
from gasledger.operators import generation as gen
from gasledger.plans import jobs
from gasledger.session import scratch_dir
from gasledger.sources import landed
from gasledger.sources.store import read_marker, write_marker
from gasledger.specs import GENERATION, ZONE_DEMAND_PATTERN
from tests.conftest import sf_folder


def test_times_with_a_60th_second_or_a_trailing_newline_are_invalid(spark):
    texts = ["01/02/2026 10:11:60", "01/02/2026 10:11\n", "01/02/2026 10:11:59", "01/02/2026 10:11"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(day_first_timestamp("t")).collect()]
    assert got == [None, None, dt.datetime(2026, 2, 1, 10, 11, 59), dt.datetime(2026, 2, 1, 10, 11)]
    assert spark.createDataFrame([("01/02/2026\n",)], "t string").select(day_first_date("t")).first()[0] is None


def test_zone_names_take_no_trailing_newline(spark):
    rows = spark.createDataFrame([("NDM_QA",), ("NDM_QA\n",)], "k string")
    assert rows.filter(F.col("k").rlike(ZONE_DEMAND_PATTERN)).count() == 1


def test_bare_array_after_a_newline_is_read(spark):
    body = '\n\t[{"settlementDate": "2026-01-02", "settlementPeriod": 3, "fuelType": "CCGT", "generation": 5}]'
    docs = spark.createDataFrame([(1, dt.datetime(2026, 1, 3), body)], "doc_id long, fetched_at timestamp, body string")
    assert gen.parse_generation_docs(docs).first().generation_mw == 5.0


def test_generation_without_a_period_replaces_itself(spark):
    docs = spark.createDataFrame([(1, dt.datetime(2026, 1, 3), '[{"settlementDate": "2026-01-02", "fuelType": "CCGT", "generation": 5}]')],
                                 "doc_id long, fetched_at timestamp, body string")
    incoming = gen.current_readings(gen.parse_generation_docs(docs))
    stored = spark.createDataFrame([], GENERATION.schema)
    for _ in range(3):
        stored = gen.upsert_readings(stored, incoming)
        assert stored.count() == 1


def test_unknown_mode_fails_even_where_the_mode_is_not_read(spark):
    rules = spark.createDataFrame([("Storage", "supply", "median", 1, "PUBOBJ1")],
                                  "component string, side string, mode string, tier int, pubob_id string")
    with pytest.raises(Exception, match="unknown component mode"):
        landed.validate_rules(rules).select("component").collect()


def test_marker_is_written_once_and_whole(spark):
    path = scratch_dir(spark, "marker") + "/commits/one"
    write_marker(spark, path, "first")
    with pytest.raises(FileExistsError):
        write_marker(spark, path, "second")
    assert read_marker(spark, path) == "first"


def test_files_landing_after_a_days_run_was_committed_are_added(spark):
    lines = landed.landed_readings(spark, sf_folder("sf0.001"))
    days = [r[0] for r in lines.select(F.to_date("fetched_at").alias("d")).distinct().orderBy("d").limit(2).collect()]
    lines = lines.filter(F.to_date("fetched_at").isin(days))
    items = landed.catalogue(spark, sf_folder("sf0.001"))
    job = jobs.IncrementalRefresh(spark, scratch_dir(spark, "second-landing"))
    job.run(lines.filter("file_id % 2 = 0"), items)
    job.run(lines, items)
    once = jobs.IncrementalRefresh(spark, scratch_dir(spark, "one-landing"))
    once.run(lines, items)
    key = ["gas_day", "pubob_id", "applicable_at", "generated_time"]
    assert job.processed_files().distinct().count() == lines.select("file_id").distinct().count()
    assert sorted(map(str, job.log().select(*key).collect())) == sorted(map(str, once.log().select(*key).collect()))
