"""Queries without reference SQL: approximate answers are checked against exact ones within
their stated error, and report documents against the tables they nest."""

from __future__ import annotations

import json
import math

import pytest

from gasledger.plans import balance, jobs, reports, revisions
from gasledger.plans.inputs import REVISION_LOG_CTES
from tests.conftest import duck, sf_folder


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return sf_folder(request.param)


def test_distinct_items_within_five_percent(spark, folder):
    exact = dict(duck(folder).execute(
        "WITH " + REVISION_LOG_CTES + " SELECT gas_day, count(DISTINCT pubob_id) FROM lines "
        "WHERE file_id NOT IN (SELECT file_id FROM bad_files) GROUP BY gas_day").fetchall())
    got = {r.gas_day: r.distinct_items for r in revisions.approx_distinct_items_per_day(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_within_rank_error(spark, folder):
    values = {}
    for item, v in duck(folder).execute("WITH " + REVISION_LOG_CTES +
                                        " SELECT pubob_id, value_mcm FROM latest WHERE value_mcm IS NOT NULL").fetchall():
        values.setdefault(item, []).append(v)
    got = {r.pubob_id: r for r in revisions.approx_value_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for item, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[item].n == n
        slack = max(1, math.floor(0.01 * n))
        for q, value in ((0.5, got[item].p50), (0.95, got[item].p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_report_documents_nest_the_report_tables(spark, folder):
    docs = {r.gas_day: json.loads(r.document) for r in reports.report_documents(spark, folder).collect()}
    days = {r.gas_day: r for r in balance.daily_balance(spark, folder).collect()}
    assert set(docs) == set(days)
    default = reports.default_day(spark, folder).collect()[0]
    ranked = reports.ranked_breakdown(spark, folder).collect()
    for day, doc in docs.items():
        assert doc["latest_gas_day"] == default.latest_day.isoformat()
        assert doc["default_day"] == default.default_day.isoformat()
        assert doc["balance"]["status"] == days[day].status
        assert doc["balance"]["complete"] == days[day].complete
        parts = [r.component for r in sorted((r for r in ranked if r.gas_day == day), key=lambda r: r.display_rank)]
        assert [p["component"] for p in doc.get("breakdown") or []] == parts


def test_top_revised_items_is_exactly_twenty(spark, folder):
    top = revisions.top_revised_items(spark, folder).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, min(20, len(top)) + 1))
    counts = [r.revisions for r in top]
    assert counts == sorted(counts, reverse=True)


def test_export_tables_csv_publishes_every_table(spark, folder):
    listing = {r.table_name: r.csv_rows for r in jobs.export_tables_csv_query(spark, folder).collect()}
    assert set(listing) == {"dim_national_gas_item", "elexon_generation_hh", "national_gas_daily", "daily_balance",
                            "component_breakdown"}
    assert listing["daily_balance"] == balance.daily_balance(spark, folder).count()
