"""Web captures, archive records and learned scores, over small made-up rows."""

import datetime as dt
import random

import numpy as np

from fleetseg.llm import line_quality, toxicity
from fleetseg.llm.revisits import resolve_revisits
from fleetseg.llm.url_filters import judge_captures


def day(n):
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=n)


def test_captures_meet_the_list_of_their_day(spark):
    entries = spark.createDataFrame(
        [("bad.org", True, day(2)), ("bad.org", False, day(5)), ("ok.org/spam", True, day(0)), ("ok.org/spam/fine", False, day(0)), (None, True, day(0))],
        "entry string, blocks boolean, dated timestamp")
    rows = [("http://www.Bad.org/x", 1, False), ("http://a.bad.org:80/", 2, True), ("https://bad.org/y#z", 5, False), ("http://ok.org/spam/1", 1, True),
            ("http://ok.org/spam/fine/2", 1, False), ("http://ok.org/spammer", 1, False), (None, 1, False)]
    captures = spark.createDataFrame([(k, u, day(d)) for k, (u, d, _) in enumerate(rows)], "capture_id long, url string, fetched_at timestamp")
    assert {r.capture_id: r.blocked for r in judge_captures(captures, entries).collect()} == {k: b for k, (_, _, b) in enumerate(rows)}


def test_entries_with_a_query_string(spark):
    entries = spark.createDataFrame([("http://a.org/p?id=1", True, day(0)), ("b.org?q=/x", True, day(0))], "entry string, blocks boolean, dated timestamp")
    urls = {"https://www.a.org/p/?id=1#top": True, "http://a.org/p?id=12": False, "http://a.org/p": False, "http://b.org/?q=/x": True, "http://b.org/": False}
    captures = spark.createDataFrame([(k, u, day(1)) for k, u in enumerate(urls)], "capture_id long, url string, fetched_at timestamp")
    assert {r.url: r.blocked for r in judge_captures(captures, entries).collect()} == urls


def test_revisits_get_the_latest_earlier_response(spark):
    url = "http://a.org/p"
    rows = [(1, url, day(0), "response", "d1", {"ETag": "1", "Server": "s"}, "old"), (2, url + "#x", day(3), "response", "d2", {"ETag": "2", "Server": "t"}, "new"),
            (3, url, day(1), "revisit", None, {"etag": "1", "Date": "now", "Server": "u"}, None), (4, url, day(9), "revisit", "d2", {}, None),
            (5, url, day(9), "revisit", "d1", None, None), (6, "http://b.org", day(1), "revisit", None, {}, None), (7, None, None, "revisit", None, None, None)]
    records = spark.createDataFrame(rows, "record_id long, url string, fetched_at timestamp, kind string, digest string, headers map<string,string>, body string")
    got = {r.record_id: (r.resolution, r.refers_to, r.body) for r in resolve_revisits(records).collect()}
    assert got == {1: ("response", None, "old"), 2: ("response", None, "new"), 3: ("resolved", 1, "old"), 4: ("resolved", 2, "new"),
                   5: ("changed", None, None), 6: ("missing", None, None), 7: ("missing", None, None)}
    headers = {r.record_id: r.headers for r in resolve_revisits(records).collect()}
    assert headers[3] == {"etag": "1", "date": "now", "server": "s"}


def test_revisits_match_a_plain_search(spark):
    rng = random.Random(9)
    schema = "record_id long, url string, fetched_at timestamp, kind string, digest string, headers map<string,string>, body string"
    rows = []
    for k in range(400):
        kind = rng.choice(["response", "revisit", "revisit", None])
        rows.append((k, rng.choice([None, "http://a.org/p", "http://b.org/q"]), rng.choice([None, *(day(n / 4) for n in range(40))]), kind,
                     rng.choice([None, "d"]) if kind == "revisit" else rng.choice("de"), {}, None if kind == "revisit" else f"body {k}"))

    def expected(row):
        if row[3] != "revisit":
            return row[3], None, row[6]
        earlier = [r for r in rows if r[3] == "response" and None not in (r[1], r[2], row[1], row[2]) and r[1] == row[1] and (r[2], r[0]) < (row[2], row[0])]
        full = max(earlier, key=lambda r: (r[2], r[0]), default=None)
        if full is None:
            return "missing", None, None
        return ("changed", None, None) if row[4] and row[4] != full[4] else ("resolved", full[0], full[6])

    got = {r.record_id: (r.resolution, r.refers_to, r.body) for r in resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert got == {r[0]: expected(r) for r in rows}
    assert resolve_revisits(spark.createDataFrame([], schema)).collect() == []


def accuracy(scored, labels, column):
    rows = scored.join(labels, "doc_id").where("held_out").collect()
    hits = [np.mean([r.predicted == r[column] for r in rows if r[column] == k]) for k in (0, 1)]
    return sum(hits) / 2


def test_held_out_accuracy(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    assert accuracy(line_quality.score_quality(spark, medium), labels, "quality") > 0.9
    assert accuracy(toxicity.score_toxicity(spark, medium), labels, "toxic") > 0.6


def test_windows_reach_the_end_of_a_text(monkeypatch):
    seen = []

    class Recorder:
        def compress(self, window):
            seen.append(window)
            return window

    monkeypatch.setattr(toxicity, "compressor", lambda dictionary: Recorder())
    for length in range(400):
        toxicity.distances("x" * length + " end", b"", b"")
        assert seen[-1].endswith(b" end ")


def test_scores_of_odd_texts(spark):
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "\n\n"), (4, "x" * 100_000), (None, "a\nb")], "doc_id long, text string")
    texts, labels = ["fine words here"] * 20 + ["### %%% ###"] * 20, np.repeat([1.0, 0.0], 20)
    for score, train in ((line_quality.score, line_quality.train), (toxicity.score, toxicity.train)):
        assert all(0 <= r.score <= 1 for r in score(odd, train(texts, labels)).collect())


def test_scores_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    for operator in (line_quality, toxicity):
        model = operator.train([], np.zeros(0))
        assert [r.score for r in operator.score(docs, model).collect()] == [0.5, 0.5]
        assert operator.score(docs.limit(0), model).collect() == []
