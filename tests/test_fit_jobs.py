"""How the jobs that need a forecaster fit it: from which rows, and how many at a time."""

import threading

from aircast.operators import model as M
from aircast.plans import training


def test_the_fit_reads_written_rows_not_the_responses(spark, odd, monkeypatch):
    read, fit = [], M.fit_forecaster
    monkeypatch.setattr(M, "fit_forecaster", lambda train, **_: read.extend(train.inputFiles()) or fit(train, max_iter=1))
    root = f"file://{odd}"  # by this name, no forecaster has been saved for the folder
    bands = training.forecast_band_confusion(spark, root)
    assert read and not [f for f in read if odd in f]
    tests = training.ordered_split(spark, odd).where("split = 'test'").count()
    assert sum(r["rows"] for r in bands.collect()) == tests
    # The rows of a later call don't replace those that an earlier result still reads.
    assert sum(r["rows"] for r in training.monthly_model_error(spark, root).collect()) == sum(r["rows"] for r in bands.collect()) == tests
