"""Silhouettes, correlations, irregular texts and yearly changes against plain versions, over made-up rows."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetseg.operators.separation import silhouettes
from fleetseg.operators.skyline import unbeaten, unbeaten_in_batches, unbeaten_rows
from fleetseg.plans.record_reports import calendar_day, consolidate_records, correlations, first_number, standard_number, unbeaten_vehicles_by_year
from fleetseg.session import new_work_folder
from fleetseg.sources.models import ClusterModel


def plain_silhouette(points, centres):
    near = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    apart = ((points[:, None] - points) ** 2).sum(axis=2)
    used, values = np.unique(near), []
    for i, own in enumerate(near):
        if (near == own).sum() == 1:
            values.append(0.0)
            continue
        a = apart[i, near == own].sum() / ((near == own).sum() - 1)
        b = min((apart[i, near == c].mean() for c in used if c != own), default=0.0)
        values.append((b - a) / max(a, b) if max(a, b) else 0.0)
    return len(used), len(points), np.mean(values) if len(used) > 1 else None


def test_silhouette_matches_all_pairs(spark):
    rng = np.random.default_rng(2)
    points = np.c_[rng.integers(2, 7, 300), rng.choice([1e11, 1.5e11, 4e11], 300) + rng.normal(0, 1e10, 300)]
    points = np.r_[points, np.zeros((40, 2)), [[3.0, 9e12]]]
    models = [np.array([[4.0, 1e11], [5.0, 4e11], [0.0, 0.0], [3.0, 9e12], [9.0, 9e20]]), np.array([[3.0, 2e11], [3.0, 2e11]]), np.array([[4.0, 3e11], [0.0, 1.0]])]
    df = spark.createDataFrame(points.tolist(), "standard double, score double")
    found = silhouettes(df, [ClusterModel(tuple((i, tuple(map(float, c))) for i, c in enumerate(m))) for m in models])
    for got, model in zip(found, models):
        want = plain_silhouette(points, model)
        assert got[:2] == want[:2] and (got[2] is want[2] or got[2] == pytest.approx(want[2], rel=1e-9))
    tight = spark.createDataFrame([(1e-9, 1e11)] * 7 + [(1e-9, 2e11)] * 3, df.schema)
    assert silhouettes(tight, [ClusterModel(((0, (0.0, 1e11)), (1, (0.0, 2e11))))])[0] == (2, 10, 1.0)
    assert silhouettes(df.limit(0), [ClusterModel(((0, (0.0, 1.0)),))]) == [(0, 0, None)]


def test_correlations_use_each_pairs_own_rows(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(200, 4)) @ rng.normal(size=(4, 4)) * [1, 1e9, 1e-6, 1]
    data[:, 3] = 0.1
    rows = [[None if rng.random() < 0.2 else float("nan") if rng.random() < 0.1 else float(x) for x in r] for r in data]
    got = correlations(spark.createDataFrame(rows, "a double, b double, c double, d double"), ("a", "b", "c", "d")).collect()
    clean = np.array([[np.nan if x is None else x for x in r] for r in rows])
    for row, (i, j) in zip(got, combinations(range(4), 2), strict=True):
        both = clean[~np.isnan(clean[:, [i, j]]).any(axis=1)]
        assert (row.factor_a, row.factor_b, row.n_records) == ("abcd"[i], "abcd"[j], len(both))
        assert row.correlation is None if j == 3 else row.correlation == pytest.approx(np.corrcoef(both[:, i], both[:, j])[0, 1])
    one = correlations(spark.createDataFrame([(1.0, 2.0)], "a double, b double"), ("a", "b")).first()
    assert (one.n_records, one.correlation) == (1, None)


def test_irregular_texts(spark):
    def read(parse, texts):
        return [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse(F.col("t"))).collect()]

    assert read(standard_number, ["4", " 5 ", "4.0", "4.5", "iv", "X", "XI", "IIII", "ı", "", None, "99999999999", "-4", "4\n"]) == [4, 5, 4, None, 4, 10, *[None] * 8]
    assert read(first_number, ["5AT", "A5", "M", None, "6 or 7", "99999999999"]) == [5, 5, None, None, 6, None]
    days = ["2004-02-29", "29/02/2004", "2003-02-29", "31/04/2004", "2004-2-1", " 2004-02-01", None, "01/13/2004"]
    assert read(calendar_day, days) == [dt.date(2004, 2, 29), dt.date(2004, 2, 29), *[None] * 6]


def test_unreadable_texts_are_counted_once_per_record(spark):
    schema = ("record_id long, year int, manufacturer string, model string, fuel_type string, engine_capacity int, euro_standard string, "
              "transmission string, date_of_change string")
    rows = [(1, 2000, "a", "b", "c", 1450, "?", "M", None), (1, 2000, "a", "b", "c", 1450, "?", "M", None), (2, 2000, "a", "b", "c", -1450, None, "M5", "never")]
    table, unread = consolidate_records(spark.createDataFrame(rows, schema), new_work_folder(spark, "test-consolidated"))
    assert unread == {"standard": 1, "gears": 1, "changed_on": 1}
    assert {r.record_id: r.engine_litres for r in table.collect()} == {1: 1.5, 2: -1.5}


def test_unbeaten_rows_match_all_pairs(spark):
    rng = np.random.default_rng(7)
    points = [(k, int(rng.integers(3)), *(int(x) for x in rng.integers(0, 12, 3))) for k in range(3000)]
    df = spark.createDataFrame(points, "id long, year int, a int, b int, c int").repartition(7)
    want = {p[0] for p in points if not any(
        q[1] == p[1] and q[2] >= p[2] and q[3] <= p[3] and q[4] <= p[4] and q[2:] != p[2:] for q in points)}
    assert {r.id for r in unbeaten_rows(df, "year", ["a"], ["b", "c"]).collect()} == want
    assert unbeaten_rows(df.limit(0), "year", ["a"], ["b", "c"]).count() == 0


def test_beaten_rows_are_dropped_where_they_are_read(spark):
    rows = spark.range(0, 3000, 1, 3).selectExpr("id", "cast(id % 2 as int) as year", "cast(id as int) as a", "3000 - id as b")
    left = unbeaten_in_batches(rows, "year", ["a"], ["b"])
    assert left.count() == 6 and "Exchange" not in left._jdf.queryExecution().executedPlan().toString()


def test_unbeaten_rows_with_missing_and_equal_values(spark):
    nan = float("nan")
    rows = [(1, 2000, 5, 1.0), (2, 2000, 5, 1.0), (2, 2000, 5, 1.0), (3, 2000, 5, 2.0), (4, None, 9, 0.0), (5, 2000, None, 0.0), (6, 2000, 9, None),
            (7, 2000, 1, nan), (8, 2001, 0, 0.0), (9, 2001, 0, -0.0), (10, 2002, None, None)]
    df = spark.createDataFrame(rows, "id long, year int, a int, b double")
    for parts in (1, 4):
        assert sorted(r.id for r in unbeaten_rows(df.repartition(parts), "year", ["a"], ["b"]).collect()) == [1, 2, 2, 7, 8, 9]


def test_unbeaten_vehicles_count_copies_once(spark, small, tmp_path):
    records = spark.read.parquet(f"{small}/vehicle_records.parquet")
    records.union(records).write.parquet(f"{tmp_path}/vehicle_records.parquet")
    once, twice = (sorted(map(tuple, unbeaten_vehicles_by_year(spark, folder).collect())) for folder in (small, str(tmp_path)))
    assert once and once == twice


def test_skyline_of_many_rows_keeps_blocks_apart():
    values = np.random.default_rng(8).normal(size=(9000, 2))
    values = np.r_[values, np.c_[np.arange(5000.0), -np.arange(5000.0)] * 1e3 + 1e7]
    kept = unbeaten(values)
    assert sorted(kept) == list(range(9000, 14000))
