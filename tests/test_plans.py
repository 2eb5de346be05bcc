"""Physical plans stay on the JVM and never compare all pairs of rows.

Every product with a SQL statement is planned on the smallest data folder and its plan checked for
Python evaluation nodes and for joins without an equality key (nested-loop or Cartesian).
"""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from crosswalker import jobs
from crosswalker.plans.call_side import CallSide
from crosswalker.plans.forecast_side import ForecastSide
from crosswalker.plans.matching import Matching
from crosswalker.plans.reference_sql import QUERIES
from crosswalker.sources.tables import read_tables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_has_no_python_or_pairwise_join(spark, data_root, name):
    plan = plan_text(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    found = [node for node in FORBIDDEN if node in plan]
    assert not found, f"{name}: {found}"


def test_whole_plans_behind_written_products(spark, data_root):
    """Products that are read back from a written table show only that scan; here nothing is written."""
    tables = read_tables(spark, os.path.join(data_root, "sf0.001"))
    call, forecast = CallSide(tables), ForecastSide(tables)
    matching = Matching(call, forecast)
    for df in (call.panel, call.analysts, call.brokers, forecast.panel, forecast.analysts,
               forecast.brokers, matching.call_input, matching.forecast_input):
        plan = plan_text(df)
        assert "Join" in plan and not [node for node in FORBIDDEN if node in plan]
