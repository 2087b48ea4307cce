"""Restated balances, hourly generation, silence alerts and item reports against plain Python versions and reference SQL."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gasledger.functions.gasday import utc_date
from gasledger.operators.revisions import first_landed
from gasledger.plans import balance, items, jobs
from gasledger.session import scratch_dir
from gasledger.sources import landed as src
from gasledger.specs import  LANDED_SCHEMAS, REVISION_LOG
from gasledger.streaming.hourly import HourlyGenerationSink
from gasledger.streaming.silence import SilenceSink
from tests.conftest import assert_same_rows, duck, sf_folder

UTC = dt.timezone.utc


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query, sql", [(items.monthly_item_report, items.MONTHLY_ITEM_REPORT_SQL),
                                        (items.calorific_conversion, items.CALORIFIC_CONVERSION_SQL)])
def test_item_reports_agree_with_their_sql(spark, folder, query, sql):
    got = query(spark, sf_folder(folder))
    assert got.count() > 0
    assert_same_rows(got, duck(sf_folder(folder)).execute(f"SELECT {', '.join(got.columns)} FROM ({sql})").fetchall())


def _document(records):
    names = ("settlementDate", "settlementPeriod", "fuelType", "generation", "startTime", "publishTime")
    return json.dumps({"data": [dict(zip(names, record)) for record in records]})


@pytest.mark.parametrize("documents_per_batch", [1, 4])
def test_hourly_generation_sets_late_records_aside(spark, documents_per_batch):
    """Documents made up for the test: a revision, a record exactly 72 hours old, one older, one without a value."""
    published = "2026-01-10T00:00:00Z"
    documents = [
        [("2026-01-01", 1, "WIND", 100, "2026-01-01T00:00:00Z", published), ("2026-01-01", 2, "WIND", 50, "2026-01-01T00:30:00Z", published)],
        [("2026-01-01", 1, "WIND", 80, "2026-01-01T00:00:00Z", published), ("2026-01-04", 1, "WIND", None, "2026-01-04T00:00:00Z", published)],
        [("2026-01-01", 1, "WIND", 60, "2026-01-01T00:00:00Z", published), ("2025-12-31", 48, "WIND", 9, "2025-12-31T23:30:00Z", published)],
        [("2026-01-04", 2, "CCGT", 10, "2026-01-04T00:30:00Z", published), ("2026-01-04", 3, "CCGT", 10, None, published)],
    ]
    rows = [(i, dt.datetime(2026, 1, 5, i, tzinfo=UTC), _document(records)) for i, records in enumerate(documents)]
    sink = HourlyGenerationSink(spark, scratch_dir(spark, "test-hourly"))
    for start in range(0, len(rows), documents_per_batch):
        batch = spark.createDataFrame(rows[start:start + documents_per_batch], LANDED_SCHEMAS["generation_docs"])
        sink(batch, str(start))
        sink(batch, str(start))  # a replayed batch
    got = {(r.hour_start.isoformat()[:13], r.fuel_type): (r.generation_mwh, r.late_records) for r in sink.hourly().collect()}
    assert got == {("2026-01-01T00", "WIND"): (55.0, 0), ("2026-01-04T00", "WIND"): (None, 0), ("2025-12-31T23", "WIND"): (None, 1),
                   ("2026-01-04T00", "CCGT"): (5.0, 0)}
    assert [r.generation_mw for r in sink.late_records().collect()] == [9.0]


def test_hourly_generation_reads_each_document_once(spark):
    """Documents made up for the test, counted whenever their text is read."""
    text = _document([("2026-01-01", 1, "WIND", 100, "2026-01-01T00:00:00Z", "2026-01-01T00:00:00Z")])
    rows = [(i, dt.datetime(2026, 1, 5, i, tzinfo=UTC), text) for i in range(3)]
    read = spark.sparkContext.accumulator(0)

    def count(body):
        read.add(1)
        return body

    batch = spark.createDataFrame(rows, LANDED_SCHEMAS["generation_docs"]).withColumn("body", F.udf(count).asNondeterministic()("body"))
    HourlyGenerationSink(spark, scratch_dir(spark, "test-hourly-once"))(batch, "0")
    assert read.value == len(rows)


@pytest.mark.parametrize("dates_per_batch", [1, 5])
def test_silence_alerts_agree_with_a_plain_search(spark, dates_per_batch):
    folder = sf_folder("sf0.001")
    landed = src.landed_readings(spark, folder)
    dates = sorted(row[0] for row in landed.select(utc_date("fetched_at")).distinct().collect())[:10]
    # Half of the items are silenced for some days, a few of them to the end.
    silenced = (F.crc32("pubob_id") % 2 == 0) & (utc_date("fetched_at").isin(dates[3:6]) | (F.crc32("pubob_id") % 6 == 0) & (utc_date("fetched_at") > dates[5]))
    landed = landed.filter(utc_date("fetched_at").isin(dates) & ~silenced).cache()
    catalogue = src.catalogue(spark, folder)
    sink = SilenceSink(spark, scratch_dir(spark, "test-silence"), catalogue)
    for start in range(0, len(dates), dates_per_batch):
        sink(landed.filter(utc_date("fetched_at").isin(dates[start:start + dates_per_batch])), str(start))
    end = landed.agg({"fetched_at": "max"}).first()[0]
    log = first_landed(jobs.active_usable_lines(landed, catalogue), keep_order=True)
    published = {}
    for row in log.select("pubob_id", "fetched_at").distinct().collect():
        published.setdefault(row.pubob_id, []).append(row.fetched_at)
    expected = []
    for item, times in published.items():
        times.sort()
        for at, after in zip(times, [*times[1:], None]):
            if (after or end) - at > dt.timedelta(hours=48):
                expected.append((item, at, after))
    assert {after is None for _, _, after in expected} == {True, False}
    assert_same_rows(sink.silences(), expected)
    raised = sink.raised().filter("resumed_at is null")
    assert raised.count() == raised.distinct().count()


def test_silences_are_found_without_reading_the_new_rows_back(spark, monkeypatch):
    folder = sf_folder("sf0.001")
    sink = SilenceSink(spark, scratch_dir(spark, "test-silence-once"), src.catalogue(spark, folder))
    read, read_attempt = [], sink.refresh.runs.read_attempt
    monkeypatch.setattr(sink.refresh.runs, "read_attempt", lambda part, *rest: read.append(part) or read_attempt(part, *rest))
    for day in (10, 20):
        lines = src.landed_readings(spark, folder)
        sink(lines.filter(F.dayofmonth("fetched_at").between(day - 9, day)), str(day))
    assert "rows" not in read and sink.silences().count()
