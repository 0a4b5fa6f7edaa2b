"""Features, splits, metrics and permutation importance."""

import numpy as np
from pyspark.sql import functions as F
from aircast.operators import split as SP
from aircast.plans import training
from aircast.schema import FEATURES, LABEL


def test_ordered_split_is_the_tail_in_key_then_time_order(spark, small):
    rows = training.training_table(spark, small)
    got = SP.ordered_split(rows).select("location", "date", "position", "split").toPandas()
    want = rows.select("location", "date").toPandas().sort_values(["location", "date"]).reset_index(drop=True)
    n = len(want)
    cut = n - int(np.ceil(n * 0.1))
    want["position"] = np.arange(1, n + 1)
    want["split"] = np.where(want["position"] > cut, "test", "train")
    merged = got.merge(want, on=["location", "date"], suffixes=("", "_w"))
    assert len(merged) == n
    assert (merged["position"] == merged["position_w"]).all()
    assert (merged["split"] == merged["split_w"]).all()


def test_training_rows_are_complete_and_in_model_order(spark, small):
    t = training.training_table(spark, small)
    assert t.columns == ["location", "date", *FEATURES[1:], LABEL]
    assert t.dropna().count() == t.count()


def test_stopping_round():
    assert training.stopping_round([5.0 - i for i in range(30)]) == 30
    losses = [10, 9, 8, 7] + [7.5] * 20
    assert training.stopping_round(losses) == 14


def test_per_location_model_error_matches_its_rows(spark, small):
    got = training.per_location_model_error(spark, small).toPandas().set_index("location").sort_index()
    base = training.per_location_persistence_metrics(spark, small).toPandas().set_index("location").sort_index()
    assert list(got.index) == list(base.index)
    assert (got["n"] == base["n"]).all()
    for col in ("mae", "rmse", "r2"):
        assert np.allclose(got[f"persistence_{col}"], base[col], atol=1e-9)

    from aircast.operators import model as M
    from aircast.sources.tables import Landing
    model = M.load_model(training.default_model_path(spark, small) + "-per-location")
    split = SP.per_key_split(training.training_rows(Landing(spark, small)))
    scored = M.predict(model, split.where(F.col("split") == "test")).select(
        "location", LABEL, "prediction").toPandas()
    train_keys = split.where(F.col("split") == "train").select("location", "date").toPandas()
    test_keys = split.where(F.col("split") == "test").select("location", "date").toPandas()
    assert len(train_keys.merge(test_keys, on=["location", "date"])) == 0
    for loc, g in scored.groupby("location"):
        err = g["prediction"] - g[LABEL]
        assert abs(got.loc[loc, "mae"] - err.abs().mean()) < 1e-9
        assert abs(got.loc[loc, "rmse"] - np.sqrt((err ** 2).mean())) < 1e-9
        want_skill = 1 - got.loc[loc, "mae"] / got.loc[loc, "persistence_mae"]
        assert abs(got.loc[loc, "mae_skill"] - want_skill) < 1e-12


def test_forecaster_beats_the_mean_on_an_unseen_location(spark, data_root):
    """Most test rows of this folder belong to a location that training never saw."""
    from aircast.operators import model as M
    from aircast.sources.tables import Landing
    rows = training.split_rows(Landing(spark, f"{data_root}/sf0.01")).cache()
    model = M.fit_forecaster(rows.where("split = 'train'"), max_iter=40, step_size=0.1)
    metrics = training.evaluate(model, rows).first()
    rows.unpersist()
    assert metrics.mae < metrics.mae_mean_baseline


def test_only_a_missing_model_counts_as_missing(spark, tmp_path):
    import pytest
    from aircast.operators import model as M
    with pytest.raises(FileNotFoundError):
        M.load_model(f"{tmp_path}/none")
    # A model folder deliberately damaged for the test.
    (tmp_path / "damaged" / "metadata").mkdir(parents=True)
    (tmp_path / "damaged" / "metadata" / "part-00000").write_text("no json")
    with pytest.raises(Exception) as error:
        M.load_model(f"{tmp_path}/damaged")
    assert not isinstance(error.value, FileNotFoundError)


def test_model_paths_do_not_depend_on_the_working_folder(spark, tmp_path, monkeypatch):
    before = training.default_model_path(spark, "s3://bucket/landing")
    monkeypatch.chdir(tmp_path)
    assert training.default_model_path(spark, "s3://bucket/landing/") == before
