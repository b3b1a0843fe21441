"""Ingestion: latest delivery wins, stops and restarts leave the same table,
and text-file drops read back line by line."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetseg.plans import inputs
from fleetseg.plans.ingest_jobs import DeliveryLog, ingest_in_batches, take_in_batches, vehicle_table
from fleetseg.session import new_work_folder
from fleetseg.sources.text_files import read_text_lines
from tests.conftest import data_folder
from tests.oracle import rows_of_spark
from tests.test_lines import EDGE

HEADER = ",".join(["file", "year", "manufacturer", "model", "description", "euro_standard", "tax_band",
                   "transmission", "transmission_type", "engine_capacity", "fuel_type", "urban_metric",
                   "extra_urban_metric", "combined_metric", "urban_imperial", "extra_urban_imperial",
                   "combined_imperial", "noise_level", "co2", "thc_emissions", "co_emissions", "nox_emissions",
                   "thc_nox_emissions", "particulates", "fuel_cost_6000_miles", "fuel_cost_12000_miles",
                   "date_of_change"])


def _deliveries(spark):
    """Made-up deliveries: a header, good and bad lines, and a later re-delivery that fixes one line."""
    t0 = dt.datetime(2005, 1, 1)
    rows = [
        (1, "a.csv", 1, t0, HEADER),
        (2, "a.csv", 2, t0, EDGE["r01"]),
        (3, "a.csv", 3, t0, EDGE["r22"]),
        (4, "a.csv", 4, t0, EDGE["r18"]),
        (5, "b.csv", 1, t0 + dt.timedelta(days=400), EDGE["r02"]),
        (6, "a.csv", 3, t0 + dt.timedelta(days=800), EDGE["r03"]),
        (7, "a.csv", 2, t0 + dt.timedelta(days=800), EDGE["r18"]),
    ]
    return spark.createDataFrame(rows, "line_id BIGINT, source_file STRING, line_no INT, ingested_at TIMESTAMP, "
                                       "line STRING")


def test_latest_delivery_wins(spark, small):
    table = vehicle_table(spark, small, "test-ingest")
    table.merge(_deliveries(spark))
    typed = {(r.source_file, r.line_no): r for r in table.typed().collect()}
    quarantine = {(r.source_file, r.line_no): r for r in table.quarantine().collect()}
    assert set(typed) == {("a.csv", 3), ("b.csv", 1)}
    assert typed[("a.csv", 3)].line_id == 6 and typed[("a.csv", 3)].engine_capacity == 2000
    assert quarantine[("a.csv", 1)].reason.startswith("type:") and "year" in quarantine[("a.csv", 1)].reason
    assert quarantine[("a.csv", 2)].line_id == 7 and quarantine[("a.csv", 2)].reason == "width"
    assert quarantine[("a.csv", 4)].reason == "width"
    assert len(quarantine) == 3


def _rows(table):
    return sorted(rows_of_spark(table.typed()), key=repr), sorted(rows_of_spark(table.quarantine()), key=repr)


def test_restart_after_any_batch_gives_same_table(spark):
    folder = data_folder("sf0.01")
    lines = inputs.lines(spark, folder)
    once = vehicle_table(spark, folder, "test-once")
    once.merge(lines)

    table = vehicle_table(spark, folder, "test-table")

    root = new_work_folder(spark, "test-log")
    assert len(ingest_in_batches(lines, root, "year", max_batches=3)) == 3
    # A run that died while writing the next batch: data written, ledger not updated.
    (lines.limit(5).select("line_id", "source_file", "line_no", "ingested_at", "line")
     .write.mode("overwrite").parquet(f"{root}/log/batch=20050101-00000003"))
    take_in_batches(DeliveryLog(spark, root), table)
    ingest_in_batches(lines, root, "year", max_batches=2)
    ingest_in_batches(lines, root, "year")
    batches = ingest_in_batches(lines, root, "year")
    log = DeliveryLog(spark, root)
    assert log.committed(batches).count() == lines.count()
    take_in_batches(log, table)
    assert _rows(table) == _rows(once)
    quarantine = table.quarantine()
    assert quarantine.count() == quarantine.select("source_file", "line_no").distinct().count()


def test_lines_that_arrive_later_in_an_ingested_year_are_applied(spark):
    lines = _deliveries(spark)
    root = new_work_folder(spark, "test-late")
    ingest_in_batches(lines.where("line_id <= 3"), root)
    batches = ingest_in_batches(lines, root)
    held = DeliveryLog(spark, root).committed(batches)
    assert sorted(r.line_id for r in held.collect()) == sorted(r.line_id for r in lines.collect())


def test_ingestion_of_nothing_and_of_bad_lines_only(spark, small):
    for lines, rejected in ((_deliveries(spark).limit(0), 0), (_deliveries(spark).withColumn("line", F.lit("bad")), None)):
        table = vehicle_table(spark, small, "test-empty")
        table.merge(lines)
        assert table.typed().count() == 0
        assert rejected is None or table.quarantine().count() == rejected


def test_a_merge_rewrites_only_what_it_touches(spark, small):
    table = vehicle_table(spark, small, "test-merge")
    rows = _deliveries(spark)
    many = rows.union(rows.where("line_id = 2").crossJoin(spark.range(100, 140)).selectExpr("id", "concat(id, '.csv')", "1", "ingested_at", "line"))
    table.merge(many)
    before, folders, old = _rows(table), table.table.folders(), table.table.read()
    batch = rows.where("line_id = 2").selectExpr("1000L as line_id", "source_file", "3 as line_no", "timestamp'2010-01-01' as ingested_at", "line")
    table.merge(batch, priority=1)
    after = table.table.folders()
    assert len(folders) > 10 and sum(after[part] != folder for part, folder in folders.items()) == 1
    assert _rows(table) != before and old.count() == 45
    assert {r.line_id: r.change for r in table.changes().where("change <> 'kept'").collect()} == {1000: "updated"}
    merged = _rows(table)
    table.merge(batch, priority=1)
    table.merge(many)
    assert _rows(table) == merged and table.changes().where("change = 'updated'").count() == 1


def test_new_parts_get_their_lines_as_text(spark, small, monkeypatch):
    table, plans = vehicle_table(spark, small, "test-plan"), []
    monkeypatch.setattr(table.table, "exchange", lambda rows, *_: plans.append(rows._jdf.queryExecution().executedPlan().toString()))
    table.merge(_deliveries(spark))
    assert plans[0].index("Generate inline") < plans[0].index("Exchange")


def test_merges_with_missing_keys_and_texts(spark, small):
    """Missing file names and line numbers are keys like any other, and a missing text is a line without values."""
    t0, t1 = dt.datetime(2005, 1, 1), dt.datetime(2006, 1, 1)
    schema = "line_id BIGINT, source_file STRING, line_no INT, ingested_at TIMESTAMP, line STRING"
    first = [(1, None, 1, t0, EDGE["r01"]), (2, None, 1, t1, EDGE["r02"]), (3, "a.csv", None, t0, EDGE["r01"]), (4, "a.csv", 5, t0, None), (5, "", 7, t0, EDGE["r01"]), (6, "", 7, t0, EDGE["r02"]), (6, "", 7, t0, EDGE["r02"])]
    table = vehicle_table(spark, small, "test-missing")
    table.merge(spark.createDataFrame(first, schema))
    assert sorted(r.line_id for r in table.typed().collect()) == [2, 3, 4, 6]
    table.merge(spark.createDataFrame([(7, None, 1, t0, EDGE["r01"]), (8, "a.csv", None, t0, EDGE["r02"]), (9, "", 7, t1, None), (10, None, None, t0, EDGE["r01"])], schema), priority=1)
    assert sorted((r.line_id, r.change) for r in table.changes().collect()) == [(2, "kept"), (4, "kept"), (8, "updated"), (9, "updated"), (10, "inserted")]
    assert table.quarantine().count() == 0


def test_a_stopped_merge_leaves_the_table_whole(spark, small, monkeypatch):
    table = vehicle_table(spark, small, "test-stopped")
    table.merge(_deliveries(spark).where("line_id < 6"))
    before = _rows(table)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr("fleetseg.sources.parted_table.move", stop)
        with pytest.raises(KeyboardInterrupt):
            table.merge(_deliveries(spark))
    assert _rows(table) == before
    table.merge(_deliveries(spark))
    assert _rows(table) != before


def test_text_files_read_back_by_line(spark, tmp_path):
    # Made-up files: an empty line, accents, a carriage return inside a line and no trailing text.
    (tmp_path / "x.csv").write_text("first\n\nLumière, \"q\"\nwith\rreturn\nlast\n", encoding="utf-8")
    (tmp_path / "y.csv").write_text("only\n", encoding="utf-8")
    rows = sorted(tuple(r) for r in read_text_lines(spark, str(tmp_path)).collect())
    assert rows == [("x.csv", 1, "first"), ("x.csv", 2, ""), ("x.csv", 3, 'Lumière, "q"'),
                    ("x.csv", 4, "with\rreturn"), ("x.csv", 5, "last"), ("y.csv", 1, "only")]


def test_large_file_split_across_tasks_keeps_line_numbers(spark, tmp_path):
    # A made-up file read in many small splits.
    lines = [f"line {i}," + "x" * (i % 7) for i in range(1, 20001)]
    (tmp_path / "big.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = read_text_lines(spark, str(tmp_path))
        got = {r.line_no: r.line for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {i: line for i, line in enumerate(lines, start=1)}
