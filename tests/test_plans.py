"""Shape of the physical plans: built-in expressions only, landed lines scanned once for
their values (plus the narrow bad-file check), and latest picks reduced before the shuffle."""

from __future__ import annotations

import contextlib
import io

import pytest

from gasledger.plans import balance, generation, reports, revisions
from tests.conftest import sf_folder


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder():
    return sf_folder("sf0.001")


@pytest.mark.parametrize("query", [balance.daily_balance, reports.drilldown, revisions.refresh_observations,
                                   revisions.revision_deltas, generation.fuel_mix_by_gas_day])
def test_no_python_in_plans(spark, folder, query):
    text = plan_text(query(spark, folder))
    assert "PythonUDF" not in text and "EvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_flagship_scans_landed_lines_twice_at_most(spark, folder):
    text = plan_text(balance.daily_balance(spark, folder))
    scans = [line for line in text.splitlines() if line.startswith("Location:") and "gas_readings_landed" in line]
    assert 1 <= len(scans) <= 2
    assert "WindowGroupLimit" in text


def test_landed_scan_prunes_columns(spark, folder):
    text = plan_text(revisions.gas_day_bounds(spark, folder))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema:") and "applicable_for" in line]
    assert read and all("quality_indicator" not in line and "value:" not in line for line in read)
