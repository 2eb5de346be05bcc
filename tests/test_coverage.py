"""Coverage estimates from merged sketches against exact distinct counts for every period."""

from __future__ import annotations

import os

from crosswalker import jobs
from crosswalker.plans.approx import coverage_over_periods, coverage_sketches


def check(got, call, forecast):
    """Every period has its row, and every estimate is within 5% or 1 of the exact count."""
    years = sorted({r.year for r in call + forecast} - {None})
    assert {(r.first_year, r.last_year) for r in got} == {(a, b) for a in years for b in years if a <= b}
    assert len(got) == len({(r.first_year, r.last_year) for r in got})
    for r in got:
        for estimate, rows, who in ((r.call_brokers, call, "companyofperson"), (r.call_analysts, call, "transcriptpersonid"),
                                    (r.forecast_brokers, forecast, "estimid"), (r.forecast_analysts, forecast, "amaskcd")):
            exact = len({x[who] for x in rows if x.year is not None and r.first_year <= x.year <= r.last_year} - {None})
            assert abs(estimate - exact) <= max(1, 0.05 * exact) and (exact or estimate == 0)


def test_periods_of_the_panels(spark, data_root):
    root = os.path.join(data_root, "odd")
    panels = [side.panel.collect() for side in (jobs.call_side(spark, root), jobs.forecast_side(spark, root))]
    check(jobs.coverage_over_periods(spark, root).collect(), *panels)


def test_many_ids_gaps_and_missing_values(spark):
    call = spark.range(60_000).selectExpr("id % 50000 AS transcriptpersonid", "IF(id % 3 = 0, NULL, concat('b', id % 7)) AS companyofperson",
                                          "IF(id % 11 = 0, NULL, CAST(2001 + 2 * (id % 3) AS INT)) AS year")
    forecast = spark.createDataFrame([("A", 1, 2004), (None, 2, 2004), ("A", None, None)], "estimid string, amaskcd long, year int")
    check(coverage_over_periods(coverage_sketches(call, forecast)).collect(), call.collect(), forecast.collect())
