"""Maker names that differ by accents, written for the test."""

from __future__ import annotations

from fleetseg.plans import record_jobs


def test_accents_match_and_other_scripts_stay_apart(spark, monkeypatch):
    names = ["Citroën", "Citroen", "CITRON ", "Škoda", "Skoda", "Лада", "Волга", "", " ", None, "Ford"]
    rows = spark.createDataFrame([(n,) for n in names], "manufacturer string")
    monkeypatch.setattr(record_jobs.inputs, "records", lambda *_: rows)
    found = {r["name_key"]: set(r["variants"]) for r in record_jobs.manufacturer_name_variants(spark, "").collect()}
    assert found == {"citroen": {"Citroën", "Citroen", "CITRON "}, "skoda": {"Škoda", "Skoda"}}
