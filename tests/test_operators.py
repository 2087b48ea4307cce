"""Operators on small hand-built tables, including the odd rows that break naive code:
NULL revision-time parts, repeated landings, all-NULL components, clamped residuals."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gasledger.operators import balance as bal
from gasledger.operators import reconcile as rec
from gasledger.operators import reports as rep
from gasledger.operators import revisions as rev
from gasledger.operators import writes
from gasledger.sources.landed import validate_rules

D1, D2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
T1, T2 = dt.datetime(2026, 3, 2, 10, 0), dt.datetime(2026, 3, 2, 11, 0)
UTC = dt.timezone.utc

LOG_SCHEMA = ("gas_day date, pubob_id string, applicable_at timestamp_ntz, generated_time timestamp_ntz, "
              "value_mcm double")
RULES_SCHEMA = "component string, side string, mode string, tier int, pubob_id string"


def test_latest_prefers_non_null_generated_time(spark):
    rows = spark.createDataFrame([(D1, "A", T1, None, 1.0), (D1, "A", T1, T2, 2.0), (D1, "B", T1, None, 3.0),
                                  (None, "C", T1, None, 4.0)], LOG_SCHEMA)
    flags = {(r.pubob_id, r.value_mcm): r.is_latest for r in rev.mark_latest(rows).collect()}
    assert flags == {("A", 1.0): False, ("A", 2.0): True, ("B", 3.0): True, ("C", 4.0): False}
    assert sorted(r.value_mcm for r in rev.latest_only(rows).collect()) == [2.0, 3.0]


def test_first_landed_line_wins_with_null_key_parts(spark):
    lines = spark.createDataFrame([
        (D1, "A", T1, None, 5.0, "kWh", 1.0, None, dt.datetime(2026, 3, 3, tzinfo=UTC), 2, 1),
        (D1, "A", T1, None, 6.0, "kWh", 2.0, None, dt.datetime(2026, 3, 2, tzinfo=UTC), 9, 7),
        (D1, "A", T1, None, 7.0, "kWh", 3.0, None, dt.datetime(2026, 3, 2, tzinfo=UTC), 9, 3),
    ], LOG_SCHEMA.replace("value_mcm double", "value_raw double, unit_raw string, value_mcm double, "
                          "quality_indicator string, fetched_at timestamp, file_id long, line_no int"))
    out = rev.first_landed(lines).collect()
    assert len(out) == 1 and out[0].value_raw == 7.0


def _rules(spark):
    return spark.createDataFrame([
        ("Entry", "supply", "sum", 1, "AGG"), ("Entry", "supply", "sum", 2, "S1"), ("Entry", "supply", "sum", 2, "S2"),
        ("Exports", "demand", "sum", 1, "EXP"), ("Net", "demand", "sign_negative", 1, "NET"),
    ], RULES_SCHEMA)


def test_fallback_null_and_zero_aggregates(spark):
    latest = spark.createDataFrame([
        (D1, "AGG", T1, None, 0.0), (D1, "S1", T1, None, 2.0), (D1, "S2", T1, None, 3.0),   # aggregate 0.0 wins
        (D2, "AGG", T1, None, None), (D2, "S1", T1, None, 2.0),                             # all-NULL counts as 0.0
        (dt.date(2026, 3, 3), "S1", T1, None, 2.0), (dt.date(2026, 3, 3), "S2", T1, None, 3.0),  # no aggregate: 5.0
    ], LOG_SCHEMA)
    got = {(r.gas_day.day, r.component): (r.tier, r.volume_mcm) for r in bal.component_fallback(latest, _rules(spark)).collect()}
    assert got == {(1, "Entry"): (1, 0.0), (2, "Entry"): (1, 0.0), (3, "Entry"): (2, 5.0)}


def test_signed_modes_and_missing_days(spark):
    latest = spark.createDataFrame([(D1, "NET", T1, None, -4.0), (D2, "NET", T1, None, 3.0)], LOG_SCHEMA)
    got = [(r.gas_day, r.volume_mcm) for r in bal.component_breakdown(latest, _rules(spark)).collect()]
    assert got == [(D1, 4.0)]


def test_unknown_mode_is_an_error(spark):
    rules = validate_rules(spark.createDataFrame([("X", "supply", "median", 1, "A")], RULES_SCHEMA))
    latest = spark.createDataFrame([(D1, "A", T1, None, 1.0)], LOG_SCHEMA)
    with pytest.raises(PySparkException):
        bal.component_breakdown(latest, rules).collect()


def test_status_thresholds_and_completeness(spark):
    breakdown = spark.createDataFrame([
        (D1, "A", "supply", 2.0), (D1, "B", "demand", 0.0),
        (D2, "A", "supply", 0.0), (D2, "B", "demand", 2.0),
        (dt.date(2026, 3, 3), "A", "supply", 2.001),
    ], "gas_day date, component string, side string, volume_mcm double")
    got = {r.gas_day.day: (r.status, r.complete) for r in bal.daily_balance(breakdown).collect()}
    assert got == {1: ("balanced", True), 2: ("balanced", True), 3: ("surplus", False)}
    empty = breakdown.limit(0)
    assert bal.daily_balance(empty).count() == 0 and bal.component_breakdown(
        spark.createDataFrame([], LOG_SCHEMA), _rules(spark)).columns == ["gas_day", "component", "side", "volume_mcm"]


def test_split_residual_clamps_and_defaults(spark):
    breakdown = spark.createDataFrame([(D1, "Subterminal entry (UKCS + Norway)", "supply", 10.0),
                                       (D2, "Subterminal entry (UKCS + Norway)", "supply", 7.0),
                                       (D1, "LNG", "supply", 1.0)],
                                      "gas_day date, component string, side string, volume_mcm double")
    latest = spark.createDataFrame([(D1, "U1", T1, None, 8.0), (D1, "PUBOB452", T1, None, 5.0)], LOG_SCHEMA)
    sites = spark.createDataFrame([("UKCS production", "U1", "x")], "drill_group string, pubob_id string, label string")
    got = {(r.gas_day.day, r.component): r.volume_mcm for r in rep.split_residual(breakdown, latest, sites).collect()}
    assert got == {(1, "UKCS production"): 8.0, (1, "Norway (Langeled)"): 5.0, (1, "Other entry sites"): 0.0,
                   (1, "LNG"): 1.0, (2, "UKCS production"): 0.0, (2, "Norway (Langeled)"): 0.0,
                   (2, "Other entry sites"): 7.0}


def test_drilldown_drops_null_and_zero_keeps_negative(spark):
    latest = spark.createDataFrame([(D1, "A", T1, None, 0.0), (D1, "B", T1, None, None), (D1, "C", T1, None, 0.00001),
                                    (D1, "D", T1, None, -1.0)], LOG_SCHEMA)
    members = spark.createDataFrame([("G", p, p.lower()) for p in "ABCD"], "drill_group string, pubob_id string, label string")
    got = [(r.pubob_id, r.volume_mcm, r.rank) for r in rep.drilldown(latest, members).orderBy("rank").collect()]
    assert got == [("C", 0.0, 1), ("D", -1.0, 2)]


def test_balance_sums_do_not_depend_on_row_order(spark):
    # Double addition is not associative: 0.1 + 0.2 + 0.3 differs in the last bit from
    # 0.3 + 0.2 + 0.1. Every arrangement of the rows must give the same bits.
    values = [0.3, 1e-17, 0.1, 0.2, -0.05, 1e16, -1e16]
    rules = spark.createDataFrame([("C", "supply", "sum", 1, f"I{n}") for n in range(len(values))]
                                  + [("D", "demand", "sum", 1, "J")], RULES_SCHEMA)
    results = set()
    for order in (values, values[::-1], sorted(values), values[3:] + values[:3]):
        rows = [(D1, f"I{values.index(v)}", T1, None, v) for v in order] + [(D1, "J", T1, None, 0.55)]
        for parts in (1, 3, 7):
            latest = spark.createDataFrame(rows, LOG_SCHEMA).repartition(parts)
            breakdown = bal.component_breakdown(latest, rules)
            day = bal.daily_balance(breakdown).collect()[0]
            volume = breakdown.filter("component = 'C'").collect()[0].volume_mcm
            results.add((volume, day.total_supply, day.balance_mcm))
    assert len(results) == 1
    expected = 0.0
    for v in sorted(values):
        expected += v
    assert results.pop()[0] == expected


def test_sites_against_total_counts_missing_site_values_as_zero(spark):
    d3 = dt.date(2026, 3, 3)
    # D1: total and two sites, one of them NULL; D2: total only; D3: a site only, with the
    # total NULL. "X" is no member, and its day gets no row.
    latest = spark.createDataFrame([(D1, "T", T1, None, 10.0), (D1, "S1", T1, None, 4.0), (D1, "S2", T1, None, None),
                                    (D2, "T", T1, None, 5.0), (d3, "T", T1, None, None), (d3, "S1", T1, None, 2.5),
                                    (dt.date(2026, 3, 4), "X", T1, None, 1.0)], LOG_SCHEMA)
    sites = spark.createDataFrame([("G", "S1", None), ("G", "S2", None), ("G", "S2", None), ("H", "X", None)],
                                  "drill_group string, pubob_id string, label string")
    got = {r.gas_day: (r.total_mcm, r.sites_mcm, r.diff_mcm)
           for r in rec.sites_against_total(latest, sites, "T", "G").collect()}
    assert got == {D1: (10.0, 4.0, 6.0), D2: (5.0, None, None), d3: (None, 2.5, None)}


def test_default_day_without_complete_day(spark):
    balance = spark.createDataFrame([(D1, False), (D2, False)], "gas_day date, complete boolean")
    row = rep.default_day(balance).collect()[0]
    assert (row.latest_day, row.default_day) == (D2, D2)
    assert rep.default_day(balance.limit(0)).count() == 0


def test_append_replay_with_null_key_part_writes_nothing(spark):
    stored = spark.createDataFrame([(D1, "A", T1, None)], "gas_day date, pubob_id string, applicable_at timestamp_ntz, "
                                                          "generated_time timestamp_ntz")
    incoming = spark.createDataFrame([(D1, "A", T1, None, 9.0), (D1, "A", T1, T2, 1.0)], LOG_SCHEMA)
    fresh = writes.new_keys_only(incoming, stored, ["gas_day", "pubob_id", "applicable_at", "generated_time"]).collect()
    assert [r.value_mcm for r in fresh] == [1.0]


def test_upsert_and_lineage(spark):
    now = F.lit(dt.datetime(2026, 4, 2, 12, tzinfo=UTC))
    old = dt.datetime(2026, 1, 1, tzinfo=UTC)
    stored = spark.createDataFrame([("A", 1.0, old, old), ("B", 2.0, old, old)],
                                   "k string, v double, ingested_at timestamp, updated_at timestamp")
    incoming = spark.createDataFrame([("A", None), ("C", 3.0)], "k string, v double")
    merged = writes.upsert(stored.drop("ingested_at", "updated_at"), incoming, ["k"])
    stamped = {r.k: (r.v, r.ingested_at.year, r.updated_at.year) for r in
               writes.stamp_lineage(merged, stored, incoming.select("k"), ["k"], now).collect()}
    assert stamped == {"A": (None, 2026, 2026), "B": (2.0, 2026, 2026), "C": (3.0, 2026, 2026)}
    rows = {r.k: r for r in writes.stamp_lineage(merged, stored, incoming.select("k"), ["k"], now).collect()}
    assert rows["A"].ingested_at.month == 1 and rows["A"].updated_at.month == 4
    assert rows["B"].updated_at.month == 1 and rows["C"].ingested_at.month == 4


def test_replace_days(spark):
    schema = "gas_day date, component string, volume_mcm double"
    stored = spark.createDataFrame([(D1, "A", 1.0), (D1, "B", 1.0), (D2, "A", 1.0)], schema)
    fresh = spark.createDataFrame([(D1, "A", 5.0)], schema)
    got = sorted((r.gas_day.day, r.component, r.volume_mcm) for r in writes.replace_days(stored, fresh).collect())
    assert got == [(1, "A", 5.0), (2, "A", 1.0)]
    assert writes.replace_days(stored, fresh.limit(0)).count() == 3


def test_conform_adds_drops_and_orders(spark):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("b", T.LongType()), T.StructField("a", T.StringType()),
                           T.StructField("c", T.DoubleType())])
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, extra int")
    out = writes.conform(df, schema)
    assert out.columns == ["b", "a", "c"] and tuple(out.collect()[0]) == (2, "1", None)
