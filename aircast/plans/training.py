"""Training: daily table to features, ordered split, forecaster, metrics and diagnostics."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aircast.functions.bands import band_label, risk_band
from aircast.functions.timefmt import month_start
from aircast.operators import features as FT
from aircast.operators import importance as IMP
from aircast.operators import model as M
from aircast.operators import split as SP
from aircast.operators.metrics import r2_expr, regression_metrics
from aircast.plans.history import combined_daily
from aircast.plans.published import publish
from aircast.plans.store import fingerprint, model_dir, table_dir
from aircast.schema import DEFAULT_AS_OF, FEATURES, LABEL
from aircast.sources.tables import Landing


# ---- features --------------------------------------------------------------

def training_rows(land: Landing, as_of=DEFAULT_AS_OF) -> DataFrame:
    return FT.training_table(combined_daily(land, as_of))


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Month, day of year and weekend flag of every row of the daily table."""
    d = combined_daily(Landing(spark, root)).select("location_id", "date")
    return FT.calendar_features(d).select("location_id", "date", "month", "day_of_year", "is_weekend")


def lag_and_target(spark: SparkSession, root: str) -> DataFrame:
    """AQI one and two rows back and the next row's AQI, per location."""
    d = combined_daily(Landing(spark, root)).select("location_id", "date", "aqi")
    return FT.lag_and_target(d).select("location_id", "date", "aqi", "aqi_lag1", "aqi_lag2", LABEL)


def training_table(spark: SparkSession, root: str) -> DataFrame:
    """The model's training rows: sixteen features in order plus the next-day label."""
    return training_rows(Landing(spark, root))


def split_rows(land: Landing) -> DataFrame:
    return SP.ordered_split(training_rows(land))


def ordered_split(spark: SparkSession, root: str) -> DataFrame:
    """Train/test split by position in location-then-date order; the last tenth is test."""
    return split_rows(Landing(spark, root)).select("location", "date", "position", "split")


def per_location_split(spark: SparkSession, root: str) -> DataFrame:
    """Each location's latest tenth of training rows held out as test."""
    return SP.per_key_split(training_rows(Landing(spark, root))).select("location", "date", "split")


def split_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sizes of the train and test sets of the ordered split."""
    return SP.split_counts(split_rows(Landing(spark, root)))


def encode_locations(spark: SparkSession, root: str) -> DataFrame:
    """Category index per location: seen ones 0..k-1 by id, all others share k."""
    land = Landing(spark, root)
    seen = split_rows(land).where(F.col("split") == "train").select(
        F.col("location").alias("location_id")).distinct()
    w = Window.orderBy("location_id")
    indexed = seen.select("location_id", (F.row_number().over(w) - 1).cast("int").alias("idx"))
    k = indexed.agg(F.count(F.lit(1)).cast("int").alias("k"))
    ids = land.locations.select("location_id").unionByName(seen).distinct()
    return ids.join(indexed, "location_id", "left").crossJoin(k).select(
        "location_id", F.coalesce("idx", "k").cast("int").alias("idx"),
        F.when(F.col("idx").isNotNull(), 1).otherwise(0).cast("int").alias("seen"))


# ---- the stand-in forecast: tomorrow equals today ---------------------------

def persistence_scores(land: Landing) -> DataFrame:
    test = split_rows(land).where(F.col("split") == "test")
    return test.select("location", "date", "position",
                       F.col(LABEL).alias("actual"), F.col("aqi").alias("predicted"))


def persistence_metrics(spark: SparkSession, root: str) -> DataFrame:
    """R squared, MAE and RMSE of predicting tomorrow's AQI by today's, on the test set."""
    s = persistence_scores(Landing(spark, root))
    return regression_metrics(s, "actual", "predicted").select("n", "r2", "mae", "rmse")


def per_location_persistence_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The stand-in forecast scored on each location's own held-out tail."""
    rows = SP.per_key_split(training_rows(Landing(spark, root))).where(F.col("split") == "test")
    return regression_metrics(rows, LABEL, "aqi", by=["location"]).select("location", "n", "mae", "rmse", "r2")


def with_range(scored: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Attach the joint minimum and maximum of actuals and predictions to every row."""
    rng = scored.agg(F.least(F.min(actual), F.min(predicted)).alias("lo"),
                     F.greatest(F.max(actual), F.max(predicted)).alias("hi"))
    return scored.crossJoin(rng)


def actual_vs_predicted(spark: SparkSession, root: str) -> DataFrame:
    """Actual and stand-in predicted AQI per test row, with the joint range."""
    s = persistence_scores(Landing(spark, root))
    return with_range(s, "actual", "predicted").select("location", "date", "actual", "predicted", "lo", "hi")


def trace(scored: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` test rows by position, numbered from 0."""
    first = scored.orderBy("position").limit(n)
    w = Window.orderBy("position")
    return first.select((F.row_number().over(w) - 1).cast("int").alias("step"),
                        "location", "date", "actual", "predicted")


def backtest_trace(spark: SparkSession, root: str) -> DataFrame:
    """First hundred test rows as a numbered trace of actual and stand-in AQI."""
    return trace(persistence_scores(Landing(spark, root)))


def band_confusion(scored: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Counts of (band of actual, band of prediction) pairs."""
    return scored.groupBy(risk_band(F.col(actual)).alias("actual_band"),
                          risk_band(F.col(predicted)).alias("predicted_band")) \
        .agg(F.count(F.lit(1)).alias("rows"))


def persistence_band_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Actual versus stand-in predicted risk bands on the test set."""
    return band_confusion(persistence_scores(Landing(spark, root)), "actual", "predicted")


# ---- the forecaster -------------------------------------------------------

def default_model_path(spark: SparkSession, root: str) -> str:
    """Where the training job saves the forecaster fitted on a data folder."""
    return f"{model_dir(spark)}/forecaster-{fingerprint(root)}"


def fit_on_train(land: Landing, max_iter: int = M.DEFAULTS["max_iter"]):
    rows = split_rows(land)
    train = rows.where(F.col("split") == "train")
    return M.fit_forecaster(train, max_iter=max_iter), rows


def written_split(spark: SparkSession, root: str) -> DataFrame:
    """The split rows, written once and read back, in a folder of their own for every call.

    A fit starts many small jobs, and each takes longer when the rows come from the raw responses.
    """
    return materialise(split_rows(Landing(spark, root)), f"{job_dir(spark, root, 'split')}/rows-{uuid.uuid4().hex}")


def forecaster(spark: SparkSession, root: str, rows: DataFrame):
    """The saved forecaster of this data folder, fitted on the train rows of split ``rows`` and saved first when absent."""
    path = default_model_path(spark, root)
    try:
        return M.load_model(path)
    except FileNotFoundError:
        model = M.fit_forecaster(rows.where(F.col("split") == "train"))
        M.save_model(model, path)
        return model


def scored_test(spark: SparkSession, root: str, model=None) -> DataFrame:
    rows = written_split(spark, root)
    model = model or forecaster(spark, root, rows)
    return M.predict(model, rows.where(F.col("split") == "test")).select(
        "location", "date", "position", F.col(LABEL).alias("actual"), "prediction", *FEATURES[1:])


def score_test_set(spark: SparkSession, root: str) -> DataFrame:
    """The forecaster's unclipped prediction for every test row."""
    return scored_test(spark, root).select("location", "date", "actual", "prediction")


def forecast_band_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Actual versus predicted risk bands of the forecaster on the test set."""
    return band_confusion(scored_test(spark, root), "actual", "prediction")


def monthly_model_error(spark: SparkSession, root: str) -> DataFrame:
    """Forecaster error on the test set by location and month."""
    s = scored_test(spark, root)
    err = F.col("prediction") - F.col("actual")
    return s.groupBy("location", month_start(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"), F.avg("actual").alias("mean_actual"))


def per_location_forecaster(spark: SparkSession, root: str, split: DataFrame):
    """The forecaster fitted on every location's head rows, saved beside the main one.

    The main forecaster is trained on the ordered split, whose train rows
    include other locations' tails; scoring it on each location's tail would
    score it on rows it was fitted on.  This one never sees a tail.
    """
    path = default_model_path(spark, root) + "-per-location"
    try:
        return M.load_model(path)
    except FileNotFoundError:
        model = M.fit_forecaster(split.where(F.col("split") == "train"))
        M.save_model(model, path)
        return model


def per_location_model_error(spark: SparkSession, root: str) -> DataFrame:
    """The forecaster scored on each location's own held-out tail, next to the stand-in forecast.

    Each location keeps its latest tenth of rows as its test set (the same
    split as the per-location stand-in metrics); one model is fitted on all
    the remaining rows.  Model and stand-in errors come from one aggregation
    per location, so ``mae_skill`` (1 - model MAE / stand-in MAE) compares
    them on exactly the same rows.  The split rows are written once and read
    back, so the fit and the scoring start from the daily table, not the raw
    feeds.
    """
    split = materialise(SP.per_key_split(training_rows(Landing(spark, root))),
                        job_dir(spark, root, "per-location-split"))
    model = per_location_forecaster(spark, root, split)
    scored = M.predict(model, split.where(F.col("split") == "test"))
    y = F.col(LABEL)
    model_err, base_err = F.col("prediction") - y, F.col("aqi") - y
    agg = scored.groupBy("location").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(model_err)).alias("mae"), F.sum(model_err * model_err).alias("_sse"),
        F.avg(F.abs(base_err)).alias("persistence_mae"), F.sum(base_err * base_err).alias("_sse_base"),
        F.var_pop(y).alias("_var"))
    n = F.col("n")
    return agg.select(
        "location", "n", "mae", F.sqrt(F.col("_sse") / n).alias("rmse"),
        r2_expr(F.col("_sse"), n, F.col("_var")).alias("r2"),
        "persistence_mae", F.sqrt(F.col("_sse_base") / n).alias("persistence_rmse"),
        r2_expr(F.col("_sse_base"), n, F.col("_var")).alias("persistence_r2"),
        F.when(F.col("persistence_mae") > 0, 1.0 - F.col("mae") / F.col("persistence_mae"))
        .alias("mae_skill"))


def evaluate(model, rows: DataFrame) -> DataFrame:
    """One metrics row of a fitted model: split sizes, test metrics, mean baseline."""
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    scored = M.predict(model, test)
    mean_label = train.agg(F.avg(LABEL).alias("_mean"), F.count(F.lit(1)).alias("n_train"))
    m = regression_metrics(scored.withColumnRenamed(LABEL, "actual"), "actual", "prediction")
    base = test.crossJoin(mean_label).agg(F.avg(F.abs(F.col(LABEL) - F.col("_mean"))).alias("mae_mean_baseline"))
    return mean_label.crossJoin(m).crossJoin(base).select(
        F.col("n_train").cast("bigint"), F.col("n").alias("n_test").cast("bigint"),
        "r2", "mae", "rmse", "mae_mean_baseline")


# ---- the training job --------------------------------------------------------

def job_dir(spark: SparkSession, root: str, name: str) -> str:
    """Output folder of one job over one data folder, under the shared work root."""
    return f"{table_dir(spark)}/{name}-{fingerprint(root)}"


def materialise(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (overwriting) and read it back, cutting the lineage.

    Later stages restart from the written table instead of re-parsing the raw
    responses, and a lost executor only costs the stage that was running.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def importance_table(model, test: DataFrame, repeats: int = 10, seed: int = 42) -> DataFrame:
    """Permutation importance of the sixteen features on the test rows."""
    return IMP.permutation_importance(
        test.select("location", "date", "position", *FEATURES[1:], LABEL),
        lambda df: M.predict(model, df), FEATURES, LABEL, "position", repeats, seed)


def train_and_evaluate(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Training job: fit on the train split, save, score the test split, write reports.

    Writes under the job folder: the split rows, the metrics row, actual
    versus predicted pairs with their range, the first hundred test rows as a
    trace and the permutation importances.  The saved model is reloaded and
    must give the same test predictions as the fitted one.
    """
    out = job_dir(spark, root, "training")
    rows = materialise(split_rows(Landing(spark, root)), f"{out}/rows")
    return fit_and_report(rows, model_path or default_model_path(spark, root), out)


def fit_and_report(rows: DataFrame, path: str, out: str) -> DataFrame:
    """Fit on the train rows of split ``rows``, save to ``path``, write the reports under ``out``."""
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    fitted = M.fit_forecaster(train)
    M.save_model(fitted, path)
    model = M.load_model(path)

    a = M.predict(fitted, test).select("position", F.col("prediction").alias("_a"))
    b = M.predict(model, test).select("position", F.col("prediction").alias("_b"))
    differing = a.join(b, "position", "full").where(~F.col("_a").eqNullSafe(F.col("_b"))).count()
    if differing:
        raise RuntimeError(f"reloaded forecaster at {path!r} differs on {differing} test rows")

    metrics = materialise(evaluate(model, rows), f"{out}/metrics")
    scored = M.predict(model, test).select(
        "location", "date", "position", F.col(LABEL).alias("actual"), "prediction")
    with_range(scored, "actual", "prediction").select(
        "location", "date", "actual", "prediction", "lo", "hi") \
        .write.mode("overwrite").parquet(f"{out}/actual_vs_predicted")
    trace(scored.withColumnRenamed("prediction", "predicted")) \
        .write.mode("overwrite").parquet(f"{out}/trace")
    importance_table(model, test).write.mode("overwrite").parquet(f"{out}/permutation_importance")
    return metrics


def permutation_importance(spark: SparkSession, root: str, repeats: int = 10, seed: int = 42) -> DataFrame:
    """Features ranked by the R squared lost when each is shuffled on the test set.

    The test rows are written once and read back: they are numbered, paired and
    scored several times, and each time would start from the raw responses.
    """
    rows = written_split(spark, root)
    return importance_table(forecaster(spark, root, rows), rows.where(F.col("split") == "test"), repeats, seed).select(
        "feature", "importance_mean", "importance_std", "position")


# ---- early stopping -----------------------------------------------------------

EARLY_STOP_MIN_ROWS = 10_000
PATIENCE = 10
VALIDATION_FRACTION = 0.1


def stopping_round(losses, patience: int = PATIENCE, tol: float = 1e-7) -> int:
    """Rounds kept: boosting stops once ``patience`` rounds in a row fail to beat
    the loss reached ``patience`` rounds earlier by more than ``tol``.

    ``losses[i]`` is the validation loss after ``i + 1`` rounds.
    """
    for i in range(patience, len(losses)):
        if min(losses[i - patience + 1:i + 1]) >= losses[i - patience] - tol:
            return i + 1
    return len(losses)


def validation_flag(seed: int = 42, fraction: float = VALIDATION_FRACTION):
    """Seeded hash of the row key: independent of partitioning, so reruns hold the same rows."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("location"), F.col("date")), F.lit(1_000_000))
    return bucket < F.lit(int(fraction * 1_000_000))


def train_with_early_stopping(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Fit with early stopping on a held-back tenth of large train sets; report rounds and test scores.

    Boosting is deterministic here (no subsampling), so the first ``k`` trees
    of a 300-round fit are the model a ``k``-round fit gives: the fit runs the
    full budget once, reads the validation loss after every round from the
    fitted ensemble, and keeps the trees of the rounds before the stop.
    """
    out = job_dir(spark, root, "early-stopping")
    rows = materialise(split_rows(Landing(spark, root)), f"{out}/rows")
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    n_train = train.count()
    max_iter = M.DEFAULTS["max_iter"]
    if n_train > EARLY_STOP_MIN_ROWS:
        flagged = train.withColumn("_validation", validation_flag())
        fit_rows = flagged.where(~F.col("_validation"))
        validation = flagged.where(F.col("_validation"))
        full = M.fit_forecaster(fit_rows, max_iter=max_iter)
        prepared = M.prepare(full, validation)
        losses = M.gbt_stage(full).evaluateEachIteration(prepared, "squared")
        rounds = stopping_round(list(losses))
        model = full if rounds == max_iter else M.first_rounds(full, rounds)
        n_fit, n_val = fit_rows.count(), validation.count()
    else:
        model = M.fit_forecaster(train, max_iter=max_iter)
        rounds, n_fit, n_val = max_iter, n_train, 0
    M.save_model(model, model_path or f"{model_dir(spark)}/forecaster-early-{fingerprint(root)}")
    scored = M.predict(model, test).withColumnRenamed(LABEL, "actual")
    m = regression_metrics(scored, "actual", "prediction")
    return m.select(F.lit(n_train).cast("bigint").alias("n_train"), F.lit(n_fit).cast("bigint").alias("n_fit"),
                    F.lit(n_val).cast("bigint").alias("n_validation"), F.lit(rounds).cast("int").alias("rounds"),
                    "mae", "r2")


# ---- scoring the whole history ---------------------------------------------------

def backfill_forecasts(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Publish the saved forecaster's forecast for every complete daily row, last days included."""
    model = M.load_model(model_path or default_model_path(spark, root))
    land = Landing(spark, root)
    rows = FT.training_table(combined_daily(land), require_label=False)
    split = split_rows(land).select("location", "date", "split")
    scored = M.predict(model, rows).join(split, ["location", "date"], "left")
    band = risk_band(F.col("prediction"))
    return publish(scored.select("location", "date", F.date_add("date", 1).alias("forecast_date"), "prediction",
                                 band.alias("band"), band_label(band).alias("label"),
                                 F.coalesce("split", F.lit("none")).alias("split")), root, "past_forecasts")


# ---- walk-forward backtest -------------------------------------------------------

BACKTEST_MONTHS = [f"2024-{m:02d}-01" for m in range(1, 13)]


def backtest_month(rows: DataFrame, month: str, out: str) -> DataFrame:
    """Fit on rows whose label was known before ``month`` and score the month's rows."""
    first = F.to_date(F.lit(month))
    train = rows.where(F.date_add("date", 1) < first)
    test = rows.where((F.col("date") >= first) & (F.col("date") < F.add_months(first, 1)))
    if train.isEmpty() or test.isEmpty():
        return None
    n_train = train.count()
    model = M.fit_forecaster(train)
    scored = M.predict(model, test).select("location", "date", LABEL, "aqi", "prediction")
    scored = scored.withColumns({"month": first, "n_train": F.lit(n_train).cast("bigint")})
    return materialise(scored, f"{out}/scores/{month}")


def walk_forward_backtest(spark: SparkSession, root: str, months=BACKTEST_MONTHS,
                          parallel: int = 12) -> DataFrame:
    """Month-by-month test scores of a forecaster refitted on everything known before each month.

    Months are independent fits, submitted as concurrent Spark jobs from a
    small thread pool; each month's scores are written before the report is
    assembled, so the report reads only written tables.
    """
    from concurrent.futures import ThreadPoolExecutor

    out = job_dir(spark, root, "backtest")
    rows = materialise(training_rows(Landing(spark, root)), f"{out}/rows")
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        done = [s for s in pool.map(lambda m: backtest_month(rows, m, out), months) if s is not None]
    if not done:
        return spark.createDataFrame(
            [], "month date, n_train bigint, n_test bigint, r2 double, mae double, rmse double, "
                "persistence_mae double")
    scored = done[0]
    for s in done[1:]:
        scored = scored.unionByName(s)
    m = regression_metrics(scored, LABEL, "prediction", by=["month", "n_train"])
    persistence = scored.groupBy("month").agg(F.avg(F.abs(F.col(LABEL) - F.col("aqi"))).alias("persistence_mae"))
    return m.join(persistence, "month").select(
        "month", F.col("n_train").cast("bigint"), F.col("n").alias("n_test").cast("bigint"),
        "r2", "mae", "rmse", "persistence_mae")
