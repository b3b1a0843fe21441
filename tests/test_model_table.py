"""Saved models get their own ids, are never replaced, and are found as the latest."""

import pytest

from fleetseg.plans import inputs
from fleetseg.session import new_work_folder
from fleetseg.sources.model_table import ModelTable
from fleetseg.sources.models import ClusterModel

MODEL = ClusterModel(((0, (1.0, 2.0)), (1, (0.1 + 0.2, 4.0))))


def test_ids_and_refusals(spark, small):
    table = ModelTable(spark, new_work_folder(spark, "test-models"))
    assert table.models().count() == 0
    table.take_over(inputs.models(spark, small))
    assert sorted(table.models().collect()) == sorted(inputs.models(spark, small).collect())
    known = [r[0] for r in table.models().select("model_id").distinct().collect()]
    saved = table.save(MODEL)
    assert saved.model_id == max(known) + 1 and table.latest() == saved and saved.centres == MODEL.centres
    with pytest.raises(FileExistsError):
        table.save(MODEL, saved.model_id)
    assert table.save(MODEL).model_id == saved.model_id + 1
    assert table.save(MODEL, 1000).model_id == table.latest().model_id == 1000
