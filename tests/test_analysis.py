"""Joins in time, period estimates, totals at every level, full item lists and derived series, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from gasledger.operators import series, summaries, timelines
from gasledger.plans import analysis, revisions
from gasledger.plans.inputs import latest
from tests.conftest import assert_same_rows, duck, sf_folder

EXACT = {
    "known_demand_at_generation": (analysis.known_demand_at_generation, analysis.KNOWN_DEMAND_SQL),
    "concurrent_figures": (analysis.concurrent_figures, analysis.CONCURRENT_FIGURES_SQL),
    "volume_cube": (analysis.volume_cube, analysis.VOLUME_CUBE_SQL),
    "full_member_days": (analysis.full_member_days, analysis.FULL_MEMBER_DAYS_SQL),
    "derived_series": (analysis.derived_series, analysis.DERIVED_SERIES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", EXACT)
def test_query_agrees_with_its_sql(spark, name, folder):
    query, sql = EXACT[name]
    got = query(spark, sf_folder(folder))
    assert_same_rows(got, duck(sf_folder(folder)).execute(f"SELECT {', '.join(got.columns)} FROM ({sql})").fetchall(), abs_tol=1e-6)


@pytest.mark.parametrize("strict", [False, True])
def test_as_of_join_agrees_with_a_search_of_all_rows(spark, strict):
    draw = random.Random(3)
    left = [(draw.choice([1, 2, None]), draw.choice([None, *range(12)]), i) for i in range(60)]
    right = [(draw.choice([1, 2, None]), draw.choice([None, *range(12)]), draw.choice([None, 1, 2]), i / 2) for i in range(25)]
    got = timelines.as_of_join(spark.createDataFrame(left, "k int, t int, id int").repartition(3), spark.createDataFrame(right, "k int, s int, g int, v double"),
                               ["k"], "t", "s", ["g", "v"], strict)
    found = {r.id: r.matched and tuple(r.matched) for r in got.collect()}
    low = lambda x: (x is not None, x or 0)
    for k, t, i in left:
        known = [r for r in right if r[0] == k and None not in (r[1], t) and (r[1] < t or (r[1] == t and not strict))]
        assert found[i] == max(known, key=lambda r: (r[1], low(r[2]), r[3]), default=None)
    assert len(found) == len(left)


def test_concurrent_figures_agree_with_checking_every_moment(spark):
    draw = random.Random(5)
    day, start = dt.date(2026, 3, 1), dt.datetime(2026, 3, 1)
    rows = [(day, item, start + dt.timedelta(hours=draw.randrange(20)), draw.choice([None, start]), float(i))
            for i, item in enumerate(draw.choices(["T", "S1", "S2", "other"], k=50))]
    rows = list({r[:4]: r for r in rows}.values())
    rules = [("c", 1, "T"), ("c", 2, "S1"), ("c", 2, "S2"), ("d", 1, "other")]
    got = timelines.concurrent_figures(spark.createDataFrame(rows, "gas_day date, pubob_id string, applicable_at timestamp_ntz, generated_time timestamp_ntz, value_mcm double"),
                                       spark.createDataFrame(rules, "component string, tier int, pubob_id string")).collect()

    def valid(item, moment):
        known = [r for r in rows if r[1] == item and r[2] <= moment]
        return max(known, key=lambda r: (r[2], r[3] is not None), default=None)

    for hour in range(24):
        moment = start + dt.timedelta(hours=hour, minutes=1)
        now = sorted((r.site_id, r.total_mcm, r.site_mcm) for r in got if r.valid_from <= moment and (r.valid_to is None or moment < r.valid_to))
        total = valid("T", moment)
        assert now == [(s, total[4], site[4]) for s in ("S1", "S2") if total and (site := valid(s, moment))]


def test_period_estimates_are_within_their_errors_for_any_period(spark):
    draw = random.Random(9)
    first = dt.date(2026, 1, 20)
    rows = [(first + dt.timedelta(days=d), f"i{draw.randrange(600)}", draw.choice([None, 0.0, draw.gauss(0, 100)])) for d in range(30) for _ in range(300)]
    stored = summaries.day_summaries(spark.createDataFrame(rows, "gas_day date, pubob_id string, value_mcm double"))
    asked = [(first, first), (first, dt.date(2026, 2, 3)), (first, dt.date(2027, 1, 1)), (dt.date(2020, 1, 1), dt.date(2020, 1, 2))]
    periods = summaries.calendar_periods(stored).union(spark.createDataFrame(asked, "first_day date, last_day date"))
    got = {(r.first_day, r.last_day): r for r in summaries.period_estimates(stored, periods).collect()}
    assert len(got) == 6 and asked[3] not in got
    for (low, high), r in got.items():
        known = [(item, v) for day, item, v in rows if low <= day <= high and v is not None]
        values, items = sorted(v for _, v in known), {item for item, _ in known}
        assert r.figures == len(known) and abs(r.distinct_items - len(items)) <= 0.05 * len(items)
        for share, value in ((0.5, r.median_mcm), (0.95, r.p95_mcm)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            wanted, slack = math.ceil(share * len(values)), max(1, 0.02 * len(values))
            assert ranks[0] - slack <= wanted <= ranks[-1] + slack


def test_stored_estimates_cover_the_latest_figures(spark):
    folder = sf_folder("sf0.001")
    whole = max(analysis.period_estimates(spark, folder).collect(), key=lambda r: r.figures)
    assert whole.figures == latest(spark, folder).filter("value_mcm is not null").count()


def test_series_in_any_order_with_reasons_for_invalid_ones(spark):
    day = dt.date(2026, 3, 1)
    volumes = spark.createDataFrame([(day, "a b", 6.0), (day, "c", 0.0), (day + dt.timedelta(days=1), "a b", 1.0)], "gas_day date, component string, volume_mcm double")
    formulas = {"x": "([a b] - 2) * -[y] / 4", "y": "[a b] + 1.5e1 - 3 * 2", "z": "[a b] / [c]", "own": "[own] + 1", "user": "[own] * 2",
                "typo": "[A b]", "call": "max([c], 1)", "broken": "[c] +", "later": "[typo]", "none": "[quiet] + 1"}
    components = {"a b", "c", "quiet"}
    for order in (list(formulas), sorted(formulas, reverse=True)):
        some = {name: formulas[name] for name in order}
        got = {(r.series, r.gas_day.day): r.value for r in series.derived_series(volumes, some, components).collect()}
        assert got == {("x", 1): -15.0, ("x", 2): 2.5, ("y", 1): 15.0, ("y", 2): 10.0, ("z", 1): None, ("z", 2): None, ("none", 1): None, ("none", 2): None}
        reasons = series.check_series(some, components)[1]
        assert set(reasons) == {"own", "user", "typo", "call", "broken", "later"}
        assert reasons["own"] == "depends on itself" and "own" in reasons["user"] and "A b" in reasons["typo"] and "typo" in reasons["later"]


def test_landed_lines_are_not_shuffled_to_drop_bad_files(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = revisions.parse_observations(spark, sf_folder("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "hashpartitioning(file_id" not in plan and "LeftAnti" in plan
