"""Serving: live responses to filled series, current conditions, features and forecasts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.functions.bands import band_label, risk_band
from aircast.operators import gaps as G
from aircast.operators import model as M
from aircast.operators import serving as SV
from aircast.operators.latest import registry
from aircast.plans.published import publish
from aircast.schema import CONDITION_CARDS, DAILY_MEASURES, FORECAST, HOURLY_MEASURES
from aircast.sources import responses as S
from aircast.sources.tables import Landing

SERIES = ("response_id",)
LIVE_COLUMNS = ["response_id", "pos", "time", *HOURLY_MEASURES]


def live(land: Landing) -> DataFrame:
    return S.live_rows(land.forecast, FORECAST)


def filled(land: Landing) -> DataFrame:
    return G.fill_gaps(live(land), SERIES, "pos", HOURLY_MEASURES)


def interpolate_linear(spark: SparkSession, root: str) -> DataFrame:
    """Interior gaps of each live series filled linearly by row position."""
    return G.interpolate_linear(live(Landing(spark, root)), SERIES, "pos", HOURLY_MEASURES).select(*LIVE_COLUMNS)


def forward_fill(spark: SparkSession, root: str) -> DataFrame:
    """Each live measure's last known value carried forward within its series."""
    return G.forward_fill(live(Landing(spark, root)), SERIES, "pos", HOURLY_MEASURES).select(*LIVE_COLUMNS)


def backward_fill(spark: SparkSession, root: str) -> DataFrame:
    """Each live measure's next known value carried backward within its series."""
    return G.backward_fill(live(Landing(spark, root)), SERIES, "pos", HOURLY_MEASURES).select(*LIVE_COLUMNS)


def fill_live_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Live series repaired by interpolation, then forward and backward fill."""
    return filled(Landing(spark, root)).select(
        "response_id", "location_id", "requested_at", "pos", "time", *HOURLY_MEASURES)


def nearest_observation(spark: SparkSession, root: str) -> DataFrame:
    """The filled hour nearest each request time."""
    return SV.nearest_observation(filled(Landing(spark, root)))


def last_positive(spark: SparkSession, root: str) -> DataFrame:
    """Latest strictly positive filled value of each measure per request."""
    return SV.last_positive(filled(Landing(spark, root)))


def conditions(land: Landing) -> DataFrame:
    return conditions_of(filled(land))


def conditions_of(series: DataFrame) -> DataFrame:
    """Current conditions of filled live series."""
    return SV.current_conditions(series)


def current_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Nearest reading per request with missing or zero values repaired for display."""
    return conditions(Landing(spark, root))


def conditions_report(spark: SparkSession, root: str) -> DataFrame:
    """Current conditions as eight display cards per request."""
    return SV.conditions_report(conditions(Landing(spark, root)))


def daily(land: Landing) -> DataFrame:
    return SV.live_daily(filled(land))


def live_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Filled live hours rolled up to days, with empty days inside the window added."""
    return daily(Landing(spark, root)).select("response_id", "date", "filled", *DAILY_MEASURES)


def targets(land: Landing) -> DataFrame:
    return SV.target_day(daily(land))


def target_day(spark: SparkSession, root: str) -> DataFrame:
    """Day to forecast per request: tomorrow when present, else the last day."""
    return targets(Landing(spark, root))


def features(land: Landing, alignment: str = "target") -> DataFrame:
    return SV.serving_features(daily(land), alignment).drop("target_date")


def serving_features(spark: SparkSession, root: str) -> DataFrame:
    """Model features per request: target-day weather, previous-day pollution."""
    return features(Landing(spark, root), "target")


def serving_features_training_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Model features per request built as training builds them, for the day before target."""
    return features(Landing(spark, root), "training")


def forecasts(model, land: Landing) -> DataFrame:
    """Score every valid live request: prediction, band, label and display text."""
    return score_requests(model, filled(land))


def score_requests(model, f: DataFrame) -> DataFrame:
    """Forecast rows of filled live series (one series per response)."""
    feats = SV.serving_features(SV.live_daily(f), "target")
    scored = M.predict(model, feats)
    band = risk_band(F.col("prediction"))
    return scored.select("response_id", F.col("location").alias("location_id"), "target_date", "prediction",
                         band.alias("band"), band_label(band).alias("label"),
                         SV.whole_number(F.col("prediction")).alias("display"))


def forecast_next_day(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Next-day AQI forecast per live request with the saved forecaster.

    Publishes the forecasts, the current conditions and their display cards.
    Fails with a clear error, before anything is computed or written, when no
    forecaster has been saved for this data folder.
    """
    from aircast.plans.training import default_model_path
    model = M.load_model(model_path or default_model_path(spark, root))
    series = publish(filled(Landing(spark, root)), root, "live_series")
    now = publish(conditions_of(series), root, "current_conditions")
    publish(SV.conditions_report(now), root, "condition_cards")
    return publish(score_requests(model, series), root, "forecasts")


def location_report(spark: SparkSession, root: str, location_ids=None, model_path: str | None = None) -> DataFrame:
    """Publish each location's latest request with its forecast and current conditions as shown to readers.

    ``location_ids`` names the locations to report, by default all registered
    ones.  Rejected responses are published with their reasons.
    """
    from aircast.plans.history import quarantine_responses
    from aircast.plans.training import default_model_path
    model = M.load_model(model_path or default_model_path(spark, root))
    land = Landing(spark, root)
    quarantine_responses(spark, root)
    places = registry(land.locations)
    if location_ids is not None:
        places = places.where(F.col("location_id").isin([int(i) for i in location_ids]))
    latest = F.max(F.struct("requested_at", "response_id")).alias("_r")
    requests = S.valid_responses(land.forecast, FORECAST).groupBy("location_id").agg(latest).join(places, "location_id").select(
        "location_id", "city", "_r.response_id", "_r.requested_at")
    rows = G.fill_gaps(live(land).join(requests.select("response_id"), "response_id", "left_semi"), SERIES, "pos", HOURLY_MEASURES)
    series = publish(rows, root, "reported_series")
    texts = conditions_of(series).select("response_id", *[SV.one_decimal(F.col(m)).alias(m) for m, _, _ in CONDITION_CARDS])
    scored = score_requests(model, series).select(
        "response_id", "target_date", "prediction", F.col("display").alias("forecast"), "label")
    report = requests.join(scored, "response_id").join(texts, "response_id")
    return publish(report.select(*requests.columns[:2], "response_id", "requested_at", *scored.columns[1:], *texts.columns[1:]),
                   root, "location_report")


def realized_forecast_error(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Each live forecast against the daily AQI later collected for its place and target day."""
    from aircast.plans.history import combined_daily
    from aircast.plans.training import default_model_path
    land = Landing(spark, root)
    f = forecasts(M.load_model(model_path or default_model_path(spark, root)), land)
    actual = combined_daily(land).select("location_id", F.col("date").alias("target_date"),
                                         F.col("aqi").alias("actual"))
    p, a = F.col("prediction"), F.col("actual")
    return f.join(actual, ["location_id", "target_date"]).select(
        "response_id", "location_id", "target_date", "prediction", "actual",
        F.abs(p - a).alias("abs_error"),
        F.when(p.isNull(), F.lit(None)).otherwise(
            (risk_band(p) == risk_band(a)).cast("int")).alias("band_match"))


def serving_training_skew(spark: SparkSession, root: str) -> DataFrame:
    """Per numeric feature: served versus training counts, NULLs, means and standardised gap."""
    from aircast.plans.training import training_rows
    from aircast.schema import NUMERIC_FEATURES
    land = Landing(spark, root)

    def long(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES]).unpivot(
            [], list(NUMERIC_FEATURES), "feature", "value")

    train = long(training_rows(land)).groupBy("feature").agg(
        F.count(F.lit(1)).alias("train_rows"), F.avg("value").alias("train_mean"),
        F.stddev_pop("value").alias("_sd"))
    serve = long(features(land, "target")).groupBy("feature").agg(
        F.count(F.lit(1)).alias("serve_rows"), F.count_if(F.col("value").isNull()).alias("serve_nulls"),
        F.avg("value").alias("serve_mean"))
    names = spark.createDataFrame([(f,) for f in NUMERIC_FEATURES], "feature string")
    gap = F.when(F.col("_sd") > 0, (F.col("serve_mean") - F.col("train_mean")) / F.col("_sd"))
    return names.join(train, "feature", "left").join(serve, "feature", "left").select(
        "feature", F.coalesce("train_rows", F.lit(0)).cast("bigint").alias("train_rows"),
        F.coalesce("serve_rows", F.lit(0)).cast("bigint").alias("serve_rows"),
        F.coalesce("serve_nulls", F.lit(0)).cast("bigint").alias("serve_nulls"),
        "train_mean", "serve_mean", gap.alias("std_diff"))


def refresh_dir(spark: SparkSession, root: str, as_of) -> str:
    """Folder of the nightly run for one ``as_of`` over the files that have landed by now."""
    from aircast.plans.training import job_dir
    landed = Landing(spark, root).files(["locations", "air_responses", "weather_responses", "forecast_responses", "daily_archive"])
    return job_dir(spark, root, f"nightly-{as_of}-{landed & (1 << 64) - 1:016x}")


def nightly_refresh(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Collect settled history, merge it into the daily table, retrain, forecast live requests.

    Each stage writes its output under the run's folder (one per data folder,
    ``as_of`` and set of landed files, so that new fetches and requests start
    a new run) and later stages read only those outputs.  A stage whose
    output is complete (``_SUCCESS`` present) is not run again, so a run that
    stopped resumes at the first unfinished stage; a failing stage leaves the
    earlier outputs and writes nothing for later ones.
    """
    from aircast.plans import history as H
    from aircast.plans import training as TR
    from aircast.operators import features as FT
    from aircast.operators import split as SP
    from aircast.schema import DEFAULT_AS_OF
    from aircast.sources.archive import read_daily_archive
    from aircast.streaming.tables import path_exists

    as_of = as_of or DEFAULT_AS_OF
    land = Landing(spark, root)
    work = refresh_dir(spark, root, as_of)

    def stage(name: str, build) -> DataFrame:
        path = f"{work}/{name}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            build(path)
        return spark.read.parquet(path)

    daily = stage("daily", lambda p: H.history(land, as_of).write.mode("overwrite").parquet(p))
    merged = stage("merged", lambda p: H.merge_daily(read_daily_archive(land.archive), daily)
                   .write.mode("overwrite").parquet(p))

    def train(p: str) -> None:
        rows = TR.materialise(SP.ordered_split(FT.training_table(merged)), f"{work}/split_rows")
        # The metrics row is written last, so its _SUCCESS marks a saved model.
        TR.fit_and_report(rows, f"{work}/model", f"{work}/reports")
        spark.read.parquet(f"{work}/reports/metrics").write.mode("overwrite").parquet(p)

    stage("metrics", train)
    model = M.load_model(f"{work}/model")

    def serve(p: str) -> None:
        conditions(land).write.mode("overwrite").parquet(f"{work}/conditions")
        forecasts(model, land).write.mode("overwrite").parquet(p)

    return stage("forecasts", serve)


def forecast_explanations(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Each live forecast broken into per-feature contributions that add up to its prediction.

    Contributions are measured from a reference request (training medians,
    the most common training location); the reference's distance from the
    model's average training prediction is reported as ``offset``.
    """
    from aircast.operators import explain as X
    from aircast.plans.training import default_model_path, split_rows
    from aircast.schema import FEATURES
    model = M.load_model(model_path or default_model_path(spark, root))
    land = Landing(spark, root)
    train = split_rows(land).where(F.col("split") == "train")
    reference = X.reference_row(train, FEATURES, category="location")
    average = M.predict(model, train).agg(F.avg("prediction").alias("average_prediction"))
    return X.explain(features(land, "target"), "response_id", lambda df: M.predict(model, df),
                     FEATURES, reference, average)
