"""Streams over a landing folder that the test fills day by day: the results after a stop
and a restart from the checkpoint equal the batch queries, with nothing duplicated."""

from __future__ import annotations

import datetime as dt

import pytest

from gasledger.functions.gasday import utc_date
from gasledger.plans import balance, generation, revisions
from gasledger.session import scratch_dir
from gasledger.sources import landed as src
from gasledger.streaming import generation as gen_stream
from tests.conftest import assert_same_rows, sf_folder

LOG_COLS = ["gas_day", "pubob_id", "applicable_at", "generated_time", "value_raw", "value_mcm", "is_latest"]


@pytest.fixture(scope="module")
def folder():
    return sf_folder("sf0.001")


def _land_in_two_halves(spark, table, start):
    root = scratch_dir(spark, "test-landing")
    checkpoint = scratch_dir(spark, "test-checkpoint")
    days = [r[0] for r in table.select(utc_date("fetched_at").alias("d")).distinct().orderBy("d").collect()]
    for i, half in enumerate((days[: len(days) // 2], days[len(days) // 2:])):
        for day in half:
            table.filter(utc_date("fetched_at") == day).write.parquet(f"{root}/{day.isoformat()}")
        start(f"{root}/*", checkpoint).awaitTermination()
        if i == 0:
            # A restart with nothing new landed must not change anything.
            start(f"{root}/*", checkpoint).awaitTermination()


def test_stream_generation_current(spark, folder):
    sink = gen_stream.GenerationSink(spark, scratch_dir(spark, "test-gen-stream"))
    _land_in_two_halves(spark, src.read_landed(spark, folder, "generation_docs"),
                        lambda glob, cp: gen_stream.start(spark, glob, sink, cp, files_per_batch=1))
    cols = ["settlement_date", "settlement_period", "fuel_type", "generation_mw", "publish_time", "gas_day"]
    expected = generation.refresh_generation(spark, folder).select(*cols)
    assert_same_rows(sink.current().select(*cols), [tuple(r) for r in expected.collect()])


def test_new_checkpoint_over_an_old_sink_loses_no_batch(spark, folder):
    docs = src.read_landed(spark, folder, "generation_docs")
    sink = gen_stream.GenerationSink(spark, scratch_dir(spark, "test-gen-again"))
    middle = docs.approxQuantile("doc_id", [0.5], 0.0)[0]
    for number, part in enumerate((docs.filter(docs.doc_id < middle), docs.filter(docs.doc_id >= middle))):
        landing = scratch_dir(spark, "test-landing")
        part.coalesce(1).write.parquet(f"{landing}/{number}")
        gen_stream.start(spark, f"{landing}/*", sink, scratch_dir(spark, "test-checkpoint")).awaitTermination()
    assert len(sink.runs.committed_names()) == 2
    keys = ["settlement_date", "settlement_period", "fuel_type"]
    wanted = generation.refresh_generation(spark, folder).select(*keys)
    assert_same_rows(sink.current().select(*keys), [tuple(r) for r in wanted.collect()])
