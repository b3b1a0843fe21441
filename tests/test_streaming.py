"""Streaming jobs give the batch result however often they are stopped and restarted."""

import pytest
from pyspark.sql import functions as F

from fleetseg import layout as L
from fleetseg.operators.clustering import assign
from fleetseg.operators.lines import assess_lines, valid_points
from fleetseg.operators.reports import count_by
from fleetseg.plans import inputs, line_jobs
from fleetseg.session import new_work_folder
from fleetseg.streaming import stream_jobs as S
from tests.conftest import data_folder


@pytest.fixture(scope="module")
def arrivals(spark):
    """The sf0.001 lines cut into four arrival files in ingestion order."""
    folder = data_folder("sf0.001")
    lines = inputs.lines(spark, folder)
    ordered = lines.withColumn("_slot", F.ntile(4).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("ingested_at", "line_id")))
    source = new_work_folder(spark, "test-arrivals")
    return folder, ordered, source


def _land(ordered, source, slots):
    for s in slots:
        (ordered.where(F.col("_slot") == s).drop("_slot").coalesce(1)
         .write.mode("overwrite").parquet(f"{source}/arrival={s}"))


def _phases(spark, arrivals, start):
    folder, ordered, source = arrivals
    source = new_work_folder(spark, "test-arrivals")
    checkpoint = new_work_folder(spark, "test-checkpoint")
    _land(ordered, source, [1, 2])
    S.run_to_end(start(S.line_stream(spark, source), checkpoint))
    _land(ordered, source, [3, 4])
    S.run_to_end(start(S.line_stream(spark, source), checkpoint))
    S.run_to_end(start(S.line_stream(spark, source), checkpoint))
    return folder


def test_cluster_sizes_survive_restarts(spark, arrivals):
    folder = arrivals[0]
    model = inputs.model(spark, folder)
    out = new_work_folder(spark, "test-sizes")
    _phases(spark, arrivals, lambda stream, ck: S.start_cluster_sizes(stream, model, ck, out))
    got = {r.cluster: r.size for r in S.read_cluster_sizes(spark, out, model).collect()}
    valid = assign(valid_points(assess_lines(inputs.lines(spark, folder))), model)
    want = {c: 0 for c in model.clusters}
    want.update({r.cluster: r.vehicle_count for r in count_by(valid, ["cluster"]).collect()})
    assert got == want


def test_member_ranking_and_stage_counts_survive_restarts(spark, arrivals):
    folder = arrivals[0]
    model = inputs.model(spark, folder)
    members_out, stages_out = new_work_folder(spark, "test-members"), new_work_folder(spark, "test-stages")
    _phases(spark, arrivals, lambda stream, ck: S.start_member_counts(stream, model, L.DEFAULT_CLUSTER, ck,
                                                                       members_out))
    _phases(spark, arrivals, lambda stream, ck: S.start_stage_counts(stream, model, L.DEFAULT_CLUSTER, ck,
                                                                      stages_out))
    assert S.read_top_members(spark, members_out).collect() == \
        line_jobs.rank_cluster_manufacturers(spark, folder).orderBy("rank").collect()
    assert tuple(spark.read.parquet(stages_out).select(
        "raw_lines", "width_ok", "kept", "invalid", "valid", "fallback", "members").first()) == \
        tuple(line_jobs.stage_counts(spark, folder).first())


def test_assignments_are_written_once_per_line(spark, arrivals):
    folder = arrivals[0]
    model = inputs.model(spark, folder)
    out = new_work_folder(spark, "test-assigned")
    _phases(spark, arrivals, lambda stream, ck: S.start_assignments(stream, model, ck, out))
    got = spark.read.parquet(f"{out}/assigned")
    assert got.count() == got.select("line_id").distinct().count()
    want = line_jobs.cluster_members(spark, folder).select("line_id").collect()
    assert sorted(r.line_id for r in got.where(F.col("cluster") == L.DEFAULT_CLUSTER).collect()) == \
        sorted(r.line_id for r in want)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() == line_jobs.quarantine_invalid_lines(spark, folder).count()
