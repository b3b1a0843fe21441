"""The corpus pipeline over small made-up tables: what stays, empty input, and starting again after a stop."""

import random

import pytest

import corpus_pipeline
from fleetseg.session import file_names, new_work_folder

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(11)
    words = "the and of to in is that it for was with river stone bridge market window letter garden summer winter".split()
    story = [" ".join(rng.choice(words) + rng.choice(["", "", str(rng.randrange(99))]) for _ in range(60)) for _ in range(8)]
    item = "which of these old stone bridges was built before the great market fire of the north"
    texts = [*story[:5], story[0], story[1] + " again", story[5] + " " + item, "too short", None, ""]
    folders = {}
    for name, rows in (("some", [(k, t, "en", "s", len(t or "")) for k, t in enumerate(texts)]), ("none", [])):
        folders[name] = new_work_folder(spark, "test-tables")
        spark.createDataFrame(rows, DOCUMENT).write.parquet(f"{folders[name]}/documents.parquet")
        spark.createDataFrame([(1, item)] if rows else [], "item_id long, text string").write.parquet(f"{folders[name]}/benchmark.parquet")
    return folders


def test_documents_that_stay(spark, tables):
    kept = corpus_pipeline.run(spark, tables["some"])
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4] and all(len(r.token_ids) > 50 for r in kept.collect())
    assert corpus_pipeline.run(spark, tables["none"]).collect() == []


def test_a_second_start_skips_finished_stages(spark, tables, monkeypatch):
    calls = []

    def stage(name):
        def called(spark, docs, folder):
            calls.append(name)
            if name == "c" and calls.count("c") == 1:
                raise KeyboardInterrupt
            return docs.where("doc_id > 0")
        return name, called

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage(name) for name in "abcd"])
    work = new_work_folder(spark, "test-run")
    with pytest.raises(KeyboardInterrupt):
        corpus_pipeline.run(spark, tables["some"], work)
    assert corpus_pipeline.run(spark, tables["some"], work).count() == 10
    assert calls == ["a", "b", "c", "c", "d"] and file_names(spark, work) == ["2-b", "4-d"]
    assert corpus_pipeline.run(spark, tables["some"], work).count() == 10 and len(calls) == 5
