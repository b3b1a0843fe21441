"""Hard negatives against all pairs, over made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetseg.llm import hard_negatives
from fleetseg.llm.hard_negatives import mine_negatives


def plain_negatives(rows, every):
    held = [(i, lab, np.floor(256 * np.array(v, float))) for i, lab, v in rows if lab is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for a, label, vector in held:
        if a % every:
            continue
        ranked = sorted((-int(sum(x * y for x, y in zip(vector, v))), i, lab) for i, lab, v in held if i != a)
        for p_score, p, _ in [r for r in ranked if r[2] == label][:5]:
            near = [r for r in ranked if r[2] != label and 50 * -p_score <= 100 * -r[0] <= 95 * -p_score][:3]
            out |= {(a, p, k + 1, n, -p_score, -score) for k, (score, n, _) in enumerate(near)}
    return out


@pytest.mark.parametrize("cell", [(16_384, 8_192, 1_024), (50, 7, 16)])
def test_negatives_match_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(hard_negatives, "ROWS", cell[0])
    monkeypatch.setattr(hard_negatives, "ANCHORS", cell[1])
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 6))
    rows = [(k, int(rng.integers(4)), (centres[k % 12] + rng.normal(size=6) * 0.15).round(1).tolist()) for k in range(600)]
    rows += [(700, None, [1.0] * 6), (701, 1, None), (702, 1, [float("nan")] * 6), (703, 1, [None, 1.0]), (704, 2, [float("inf")] * 6),
             (705, 2, [0.0] * 6), (710, 3, [1.0, 2.0]), (720, 9, [0.5] * 6), (730, 3, [])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, score string")
    got = mine_negatives(table, F.col("vec_id") % 10 == 0).collect()
    rounded = [(i, lab, v if v is None else [x if x is None else float(np.float32(x)) for x in v]) for i, lab, v in rows]
    assert len(got) > 500 and sorted(tuple(r) for r in got) == sorted(plain_negatives(rounded, 10))


def test_lists_end_early_for_close_anchors():
    rng = np.random.default_rng(5)
    rows = np.floor(256 * rng.normal(size=(8192, 8)))
    rows[:50] = np.floor(256 * (5 + rng.normal(size=(50, 8)) * 0.01))
    seen = []

    def allowed(scores, chosen, active):
        seen.append(len(chosen))
        return [np.ones(scores.shape, bool)]

    members = rows[:10]
    best = hard_negatives.walk(rows, members, allowed, 1, 5, np.full((10, 1), hard_negatives.NONE))
    assert sum(seen) < len(rows) / 2
    assert (best[:, 0] // len(rows) == -np.sort(-(members @ rows.T), axis=1)[:, :5]).all()


def test_no_rows(spark):
    assert mine_negatives(spark.createDataFrame([], "vec_id long, label int, embedding array<float>"), F.col("vec_id") % 10 == 0).collect() == []
