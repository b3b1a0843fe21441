"""k-means: Lloyd updates against a brute-force NumPy version, seeded fits,
best of several starts, the approximate summaries, and saved models."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetseg.operators.clustering import (assign, cheapest, fit_seeded, lloyd_fit, model_cost, ordered_by_score,
                                           score_order)
from fleetseg.plans import inputs, model_jobs
from fleetseg.session import new_work_folder
from fleetseg.sources.models import ClusterModel, load_model, models_with_k, read_saved_model, save_model
from fleetseg.sources.tables import read_table
from tests.conftest import data_folder


def _numpy_lloyd(points, centres, iterations):
    """Plain Lloyd: nearest centre (ties to the lowest index), means, empty centres stay."""
    c = np.array(centres, dtype=float)
    for _ in range(iterations):
        d = ((points[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        near = d.argmin(axis=1)
        for j in range(len(c)):
            members = points[near == j]
            if len(members):
                c[j] = members.mean(axis=0)
    d = ((points[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    near = d.argmin(axis=1)
    return c, np.bincount(near, minlength=len(c)), d.min(axis=1).sum()


@pytest.fixture(scope="module")
def points(spark):
    folder = data_folder("sf0.001")
    return inputs.scored_records(spark, folder), folder


def test_lloyd_matches_numpy(spark, points):
    scored, folder = points
    start = inputs.model(spark, folder)
    result = lloyd_fit(scored, [start], 10)[0]
    pts = np.array([(r.standard, r.score) for r in scored.select("standard", "score").collect()])
    centres, sizes, cost = _numpy_lloyd(pts, [c for _, c in start.centres], 10)
    got = np.array([c for _, c in result.model.centres])
    assert np.allclose(got, centres, rtol=1e-9)
    assert [result.sizes[c] for c in start.clusters] == list(sizes)
    assert result.cost == pytest.approx(cost, rel=1e-9)


def test_best_of_starts_is_no_worse_than_any_start(spark, points):
    scored, folder = points
    starts = models_with_k(inputs.models(spark, folder), 5)
    results = lloyd_fit(scored, starts, 10)
    best = cheapest(results)
    assert all(best.cost <= r.cost for r in results)
    single = lloyd_fit(scored, [starts[-1]], 10)[0]
    assert single.cost == pytest.approx(results[-1].cost, rel=1e-12)


def test_empty_cluster_keeps_its_centre(spark):
    # Made-up points around two places and a far-away third centre that wins nothing.
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 1.0), (10.0, 10.0), (10.0, 11.0)], "standard DOUBLE, score DOUBLE")
    start = ClusterModel(((0, (0.0, 0.0)), (1, (10.0, 10.0)), (2, (1000.0, 1000.0))))
    result = lloyd_fit(df, [start], 3)[0]
    assert result.model.center(2) == (1000.0, 1000.0)
    assert result.model.center(0) == (0.0, 0.5) and result.sizes == {0: 2, 1: 2, 2: 0}


def test_ties_go_to_lowest_cluster(spark):
    df = spark.createDataFrame([(5.0, 5.0)], "standard DOUBLE, score DOUBLE")
    model = ClusterModel(((0, (0.0, 0.0)), (1, (5.0, 5.0)), (2, (5.0, 5.0))))
    assert assign(df, model).first().cluster == 1


def test_seeded_fit_assigns_nearest_and_sizes_sum(spark, points):
    scored, _ = points
    result = fit_seeded(scored, k=5, iterations=10, seeds=[1, 2])
    n = scored.count()
    assert sum(result.sizes.values()) == n
    recomputed = model_cost(scored, result.model).first()
    assert recomputed.n_points == n and recomputed.cost == pytest.approx(result.cost, rel=1e-9)


def test_seeded_fit_recovers_separated_groups(spark):
    rng = np.random.default_rng(0)
    # Made-up points: three tight groups far apart.
    centres = [(0.0, 0.0), (100.0, 0.0), (0.0, 100.0)]
    data = [(float(cx + rng.normal()), float(cy + rng.normal())) for cx, cy in centres for _ in range(50)]
    df = spark.createDataFrame(data, "standard DOUBLE, score DOUBLE")
    result = fit_seeded(df, k=3, iterations=20, seeds=[7])
    found = sorted(tuple(round(v / 10) * 10 for v in c) for _, c in result.model.centres)
    assert found == sorted(centres)


def test_save_and_load_round_trip(spark, points):
    _, folder = points
    model = inputs.model(spark, folder)
    path = new_work_folder(spark, "test-model")
    save_model(spark, model, path)
    with pytest.raises(Exception):
        save_model(spark, model, path)
    assert read_saved_model(spark, path).centres == model.centres
    save_model(spark, model, path, overwrite=True)


def test_latest_model_and_ordering(spark, points):
    _, folder = points
    models = inputs.models(spark, folder)
    latest = load_model(models)
    newest = models.orderBy(F.desc("trained_at"), F.desc("model_id")).first().model_id
    assert latest.model_id == newest
    ordered = ordered_by_score(latest)
    scores = [c[1] for _, c in ordered.centres]
    assert scores == sorted(scores)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_bound(spark, scale):
    folder = data_folder(scale)
    approx = {r.cluster: r for r in model_jobs.approx_score_quantiles(spark, folder).collect()}
    assigned, _ = inputs.assigned_records(spark, folder)
    scores = {}
    for r in assigned.select("cluster", "score").collect():
        scores.setdefault(r.cluster, []).append(r.score)
    for cluster, values in scores.items():
        values.sort()
        n = len(values)
        row = approx[cluster]
        assert row.size == n
        for q, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            exact_rank = int(np.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_models_within_five_percent(spark, scale):
    folder = data_folder(scale)
    approx = {r.cluster: r for r in model_jobs.approx_distinct_models_per_cluster(spark, folder).collect()}
    assigned, _ = inputs.assigned_records(spark, folder)
    exact = {r.cluster: r for r in assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.count_distinct(F.col("manufacturer"), F.col("model")).alias("d")).collect()}
    assert approx.keys() == exact.keys()
    for c, r in exact.items():
        assert approx[c].size == r.size
        assert abs(approx[c].distinct_models - r.d) <= 0.05 * r.d


def test_lloyd_in_many_dimensions_matches_numpy(spark):
    emb = read_table(spark, data_folder("sf0.001"), "embeddings")
    dims = 64
    coords = [f"e{i}" for i in range(dims)]
    points = emb.select(*[F.col("embedding")[i].cast("double").alias(c) for i, c in enumerate(coords)])
    first = points.orderBy(*coords).limit(4).collect()
    start = ClusterModel(tuple((j, tuple(float(v) for v in row)) for j, row in enumerate(first)))
    result = lloyd_fit(points, [start], 5, coords)[0]
    pts = np.array([[float(v) for v in r] for r in points.collect()])
    centres, sizes, cost = _numpy_lloyd(pts, [c for _, c in start.centres], 5)
    assert np.allclose(np.array([c for _, c in result.model.centres]), centres, rtol=1e-9, atol=1e-12)
    assert [result.sizes[c] for c in start.clusters] == list(sizes)
    assert result.cost == pytest.approx(cost, rel=1e-9)


def test_score_order_breaks_ties_by_standard_then_id():
    model = ClusterModel(((0, (4.0, 2.0)), (1, (3.0, 1.0)), (2, (5.0, 1.0)), (3, (3.0, 1.0))), 7)
    assert score_order(model) == [1, 3, 2, 0]
    assert ordered_by_score(model).centres == ((0, (3.0, 1.0)), (1, (3.0, 1.0)), (2, (5.0, 1.0)), (3, (4.0, 2.0)))


def test_centre_literals_read_back_exactly(spark):
    from fleetseg.operators.clustering import double_literal

    values = [0.1, -3.5, 1.2345678901234567e11, 5e-324, -1.7976931348623157e308, 2.0 / 3.0, -0.0]
    row = spark.range(1).selectExpr(*[f"{double_literal(v)} AS v{i}" for i, v in enumerate(values)]).first()
    assert [row[f"v{i}"] for i in range(len(values))] == values
    for bad in (float("nan"), float("inf")):
        with pytest.raises(ValueError):
            double_literal(bad)
