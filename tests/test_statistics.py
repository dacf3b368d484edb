"""Summaries and distributions against brute-force NumPy on the same rows, plus the
small edge cases every statistic must get right."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartprep.jobs import distributions, profiles
from chartprep.jobs.sql_fragments import LENIENT_CTE, RAW_COLS
from chartprep.operators import distributions as D
from chartprep.operators.quantiles import RankIndex, to_long
from tests.conftest import duck_query

# Java's number syntax after stripping ASCII control characters and spaces: what
# Spark's cast of text to a double accepts.
JAVA_NUMBER = re.compile(r"^[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?)$")


def _reads_as_number(s: str):
    t = s.strip("".join(chr(i) for i in range(33)))
    if JAVA_NUMBER.match(t):
        return float(t.rstrip("fFdD").replace("Infinity", "inf"))
    return None


def _numbers(col, values, is_text):
    out = []
    for v in values:
        if v is None:
            continue
        x = _reads_as_number(v) if is_text else float(v)
        if x is not None and math.isfinite(x):
            out.append(x)
    return np.array(out, dtype=float)


@pytest.fixture(scope="module")
def distinct_raw(sf):
    res = duck_query(sf, f"SELECT DISTINCT {RAW_COLS} FROM raw_tracks")
    return res


def _check_summary(spark, sf, distinct_raw, exact):
    job = profiles.profile_summary_exact if exact else profiles.profile_summary
    got = {r.column_name: r for r in job(spark, sf).collect()}
    cols = [c for c in distinct_raw.columns if c != "chart_week"]
    assert list(got) == cols
    for i, name in enumerate(distinct_raw.columns):
        if name == "chart_week":
            continue
        vals = [r[i] for r in distinct_raw.rows]
        present = [v for v in vals if v is not None]
        is_text = isinstance(present[0], str)
        row = got[name]
        assert row["count"] == len(present)
        if is_text:
            assert row["min"] == min(present) and row["max"] == max(present)
        else:
            assert row["min"] == str(min(present)) and row["max"] == str(max(present))
        x = np.sort(_numbers(name, vals, is_text))
        if len(x) == 0:
            assert row["mean"] is None and row["q1"] is None
            continue
        assert math.isclose(row["mean"], x.mean(), rel_tol=1e-9)
        if len(x) > 1:
            assert math.isclose(row["stddev"], x.std(ddof=1), rel_tol=1e-7)
        for p, key in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
            exact_rank = max(math.ceil(p * len(x)), 1)
            if exact:
                assert row[key] == x[exact_rank - 1]
            else:
                lo = np.searchsorted(x, row[key], "left") + 1
                hi = np.searchsorted(x, row[key], "right")
                slack = 0.0001 * len(x)
                assert lo - slack <= exact_rank <= hi + slack


def test_profile_summary_exact(spark, sf, distinct_raw):
    _check_summary(spark, sf, distinct_raw, exact=True)


def test_profile_summary_approximate(spark, sf, distinct_raw):
    _check_summary(spark, sf, distinct_raw, exact=False)


@pytest.fixture(scope="module")
def lenient_streams(sf):
    rows = duck_query(sf, f"WITH {LENIENT_CTE} SELECT streams_in_millions FROM lenient").rows
    return np.array([r[0] for r in rows if r[0] is not None], dtype=float)


def _kde(x, points=200, bins=250):
    n = len(x)
    h = x.std(ddof=1) * n ** (-0.2)
    grid = np.linspace(x.min(), x.max(), points)
    w = (x.max() - x.min()) / bins
    vals, counts = np.unique(x, return_counts=True)
    z = (grid[:, None] - vals[None, :]) / h
    dens = (np.exp(-0.5 * z * z) / math.sqrt(2 * math.pi) / h * counts[None, :]).sum(axis=1) * w
    return grid, dens


def test_density_matches_numpy(spark, sf, lenient_streams):
    grid, dens = _kde(lenient_streams)
    got = sorted(distributions.density_streams(spark, sf).collect())
    assert [r.point for r in got] == list(range(200))
    for r in got:
        assert math.isclose(r.x, grid[r.point], rel_tol=1e-12, abs_tol=1e-12)
        assert math.isclose(r.density, dens[r.point], rel_tol=1e-9)


def test_approx_density_within_one_percent(spark, sf, lenient_streams):
    grid, dens = _kde(lenient_streams)
    got = sorted(distributions.approx_density_streams(spark, sf).collect())
    assert len(got) == 200
    for r in got:
        assert r.x == pytest.approx(grid[r.point], rel=1e-12, abs=1e-12)
        assert abs(r.density - dens[r.point]) <= 0.01 * dens.max()


def test_histogram_matches_numpy(spark, sf, lenient_streams):
    counts, edges = np.histogram(lenient_streams, bins=250)
    got = sorted(distributions.histogram_streams(spark, sf).collect())
    assert [r["count"] for r in got] == counts.tolist()
    assert sum(r["count"] for r in got) == len(lenient_streams)


def test_box_stats_match_numpy(spark, sf, lenient_streams):
    x = lenient_streams
    q1, med, q3 = np.percentile(x, [25, 50, 75])
    iqr = q3 - q1
    lf, uf = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    (r,) = distributions.box_stats_streams(spark, sf).collect()
    assert (r.q1, r.median, r.q3) == (q1, med, q3)
    assert r.lower_whisker == min(q1, x[x >= lf].min())
    assert r.upper_whisker == max(q3, x[x <= uf].max())
    assert r.outliers == int(((x < lf) | (x > uf)).sum())
    assert distributions.box_outliers_streams(spark, sf).count() == r.outliers


def test_approx_box_stats_rank_error(spark, sf, lenient_streams):
    x = np.sort(lenient_streams)
    n = len(x)
    (r,) = distributions.approx_box_stats_streams(spark, sf).collect()
    for p, q in [(0.25, r.q1), (0.5, r.median), (0.75, r.q3)]:
        lo = np.searchsorted(x, q, "left")
        hi = np.searchsorted(x, q, "right") - 1
        exact = (n - 1) * p
        assert lo - 0.001 * n <= exact <= hi + 0.001 * n + 1
    lf, uf = r.q1 - 1.5 * r.iqr, r.q3 + 1.5 * r.iqr
    assert r.outliers == int(((x < lf) | (x > uf)).sum())


def _long(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    return to_long(df, ["x"])


def test_quartile_edge_cases(spark):
    index = RankIndex(_long(spark, [1, 2, 3, 4]))
    nearest = {r.p: r.value for r in index.nearest_rank([0.25, 0.5, 0.75]).collect()}
    assert nearest == {0.25: 1.0, 0.5: 2.0, 0.75: 3.0}
    linear = {r.p: r.value for r in index.interpolated([0.25, 0.5, 0.75]).collect()}
    assert linear == {0.25: 1.75, 0.5: 2.5, 0.75: 3.25}


def test_box_edge_case(spark):
    (r,) = D.box_stats(_long(spark, [1, 2, 3, 4, 100])).collect()
    assert (r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker, r.outliers) == (2, 3, 4, 1, 4, 1)


def test_histogram_edge_cases(spark):
    got = sorted(D.histogram(_long(spark, [0, 0, 10]), 5).collect(), key=lambda r: r.bin)
    assert [r["count"] for r in got] == [2, 0, 0, 0, 1]
    got = sorted(D.histogram(_long(spark, [3, 3]), 2).collect(), key=lambda r: r.bin)
    assert [(r.lower, r.upper, r["count"]) for r in got] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]
    assert D.density_curve(_long(spark, [3, 3])).count() == 0
    assert D.density_curve(_long(spark, [3])).count() == 0


def test_histogram_fine_edges_match_numpy(spark):
    values = [round(0.01 * i, 2) for i in range(1, 2502)]
    counts, _ = np.histogram(values, bins=250)
    got = sorted(D.histogram(_long(spark, values), 250).collect(), key=lambda r: r.bin)
    assert [r["count"] for r in got] == counts.tolist()


def test_empty_input_gives_no_bins(spark):
    empty = spark.createDataFrame([], "x double")
    assert D.histogram(to_long(empty, ["x"]), 20).count() == 0
    assert D.scatter_points(empty.withColumn("y", F.lit(1)), "x", ["y"]).count() == 0
