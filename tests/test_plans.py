"""Plan shape: JVM-only expressions, pruned and filtered scans, no needless shuffles."""

import contextlib
import io
import re

import pytest

from fleetseg.operators.cleaning import collapse_copies
from fleetseg.operators.lines import assess_lines, valid_points
from fleetseg.plans import inputs, line_jobs, model_jobs, record_jobs
from fleetseg.session import file_names, new_work_folder
from fleetseg.sources.tables import read_table
from tests.conftest import data_folder

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def ranked_lines(spark, folder):
    """The ranking job's work from the raw lines to the top ten, without the copy that it writes between."""
    assigned, _ = inputs.assigned_lines(spark, folder)
    return line_jobs.rank_members(line_jobs.members(assigned, 4))


def prepared_lines(spark, folder):
    return valid_points(inputs.assessed_lines(spark, folder, line_jobs.STORED_COLUMNS))


@pytest.mark.parametrize("job", [
    ranked_lines, line_jobs.stage_counts, prepared_lines,
    record_jobs.factor_product, model_jobs.kmeans_assign, model_jobs.cluster_profile,
    model_jobs.top_manufacturers_each_cluster, model_jobs.compare_model_assignments,
], ids=lambda f: f.__name__)
def test_no_python_and_no_pairs(spark, job):
    plan = plan_of(job(spark, data_folder("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES + PAIR_NODES), plan


def test_preparation_is_one_narrow_stage(spark):
    lines = read_table(spark, data_folder("sf0.001"), "vehicle_lines")
    plan = plan_of(valid_points(assess_lines(lines, columns=["line_id", "outcome", "standard", "score"])))
    assert "Exchange" not in plan
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan


def test_scan_reads_only_needed_columns_and_pushes_filters(spark):
    plan = plan_of(record_jobs.require_fuel_cost(spark, data_folder("sf0.001")))
    assert "ReadSchema: struct<record_id:bigint,fuel_cost_6000_miles:double,fuel_cost_12000_miles:double>" in plan
    assert "PushedFilters: [Or(IsNotNull(fuel_cost_6000_miles),IsNotNull(fuel_cost_12000_miles))]" in plan


def test_top_n_is_a_per_task_top_n(spark):
    plan = plan_of(ranked_lines(spark, data_folder("sf0.001")))
    assert "TakeOrderedAndProject" in plan
    exchanges = re.findall(r"^\(\d+\) Exchange", plan, re.M)
    assert len(exchanges) <= 2  # the spread of a single-split input and the count's shuffle


def test_count_is_partial_then_final(spark):
    plan = plan_of(model_jobs.manufacturer_counts(spark, data_folder("sf0.001")))
    assert "partial_count" in plan


def test_copies_collapse_with_one_kept_value_per_row(spark):
    rows = [(1, "a", None, 2.5), (1, "a", None, 2.5), (2, None, None, None), (None, "b", 3, 1.0), (None, "b", 3, 1.0), (3, "", 0, float("inf"))]
    once = collapse_copies(spark.createDataFrame(rows, "id long, name string, n int, x double").repartition(3), "id", ["id", "name", "n", "x"])
    assert once._jdf.queryExecution().executedPlan().toString().count("partial_first") == 1
    assert once.columns == ["id", "name", "n", "x", "copies"]
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(
        [(1, "a", None, 2.5, 2), (2, None, None, None, 1), (None, "b", 3, 1.0, 2), (3, "", 0, float("inf"), 1)], key=repr)


def test_a_ranking_leaves_only_its_quarantine(spark):
    lines = read_table(spark, data_folder("sf0.001"), "vehicle_lines")
    work = new_work_folder(spark, "test-ranking")
    report = line_jobs.run_ranking_job(lines, inputs.model(spark, data_folder("sf0.001")), work=work)
    assert [name for name in file_names(spark, work) if name != "_SUCCESS"] == ["outcome=rejected"]
    assert report.ranking.count() == 10 and report.quarantine.count() == report.counts["raw_lines"] - report.counts["valid"] - (
        report.counts["width_ok"] - report.counts["kept"])
