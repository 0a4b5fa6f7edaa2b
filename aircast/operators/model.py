"""The next-day AQI forecaster: an MLlib pipeline around gradient-boosted trees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, SQLTransformer, StringIndexer, TargetEncoder, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, SparkSession

from aircast.schema import FEATURES, LABEL, NUMERIC_FEATURES

# Internal columns the pipeline adds; dropped from scored output.
STAGE_COLUMNS = ["_loc_key", "_loc_idx", "_loc_level", "_loc_mean", "_features"] + [f"_imp_{c}" for c in NUMERIC_FEATURES]

# Gradient boosting settings.  MLlib fits each tree to twice the residual of
# the squared loss, so a step of 0.05 matches a learning rate of 0.1.
DEFAULTS = dict(max_iter=300, step_size=0.05, max_depth=5, min_instances_per_node=20,
                max_bins=255, seed=42)

# Rows a location needs before its own mean label outweighs the overall mean.
LEVEL_SMOOTHING = 100.0

# Training rows of one task, on average: fewer cost more to schedule than to read, more take too much memory.
LEAST_TASK_ROWS, MOST_TASK_ROWS = 20_000, 500_000


def location_key():
    """Zero-padded location id, so alphabetical category order is numeric order."""
    return SQLTransformer(statement=(
        "SELECT *, lpad(CAST(location AS STRING), 20, '0') AS _loc_key FROM __THIS__"))


def location_indexer():
    """Seen locations get 0..k-1 in ascending id; unseen ones share index k."""
    return StringIndexer(inputCol="_loc_key", outputCol="_loc_idx",
                         stringOrderType="alphabetAsc", handleInvalid="keep")


def location_level():
    """A location as its mean label in training, pulled towards the overall mean; unseen ones get that mean."""
    return TargetEncoder(inputCols=["_loc_idx"], outputCols=["_loc_level"], labelCol=LABEL, targetType="continuous",
                         smoothing=LEVEL_SMOOTHING, handleInvalid="keep")


def build_pipeline(max_iter: int = DEFAULTS["max_iter"],
                   step_size: float = DEFAULTS["step_size"], max_depth: int = DEFAULTS["max_depth"],
                   min_instances_per_node: int = DEFAULTS["min_instances_per_node"],
                   max_bins: int = DEFAULTS["max_bins"], seed: int = DEFAULTS["seed"],
                   features: Sequence[str] = FEATURES) -> Pipeline:
    """Location level -> median imputer for serving gaps -> vector -> GBT regressor.

    The location enters as one number, so the trees cost the same for any
    number of locations and have a neutral value for new ones.  Training rows
    have no NULLs, so the imputer only acts on serving rows whose window
    lacked a day.
    """
    numeric = [c for c in features if c != "location"]
    imputer = Imputer(strategy="median", inputCols=numeric, outputCols=[f"_imp_{c}" for c in numeric])
    assembler = VectorAssembler(inputCols=["_loc_mean"] + [f"_imp_{c}" for c in numeric],
                                outputCol="_features", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="_features", labelCol=LABEL, predictionCol="prediction",
                       lossType="squared", maxIter=max_iter, stepSize=step_size, maxDepth=max_depth,
                       minInstancesPerNode=min_instances_per_node, maxBins=max_bins, seed=seed, subsamplingRate=1.0,
                       cacheNodeIds=False, checkpointInterval=10)
    # A plain number: the encoder's output still carries the categories of its input.
    mean = SQLTransformer(statement="SELECT *, _loc_level + 0.0D AS _loc_mean FROM __THIS__")
    return Pipeline(stages=[location_key(), location_indexer(), location_level(), mean, imputer, assembler, gbt])


def fit_tasks(rows: int, parallelism: int) -> int:
    """Parts to cut the training rows into: one for each core, unless they would be very small or large."""
    each = min(max(-(-rows // parallelism), LEAST_TASK_ROWS), MOST_TASK_ROWS)
    return max(1, -(-rows // each))


def fit_forecaster(train: DataFrame, **params) -> PipelineModel:
    """Fit on the given rows (features and ``target_aqi``).

    The encoders and the imputer each read the rows, and the trees read what
    these make of them in every level of every round.  Both are persisted
    (memory, then disk) for the fit, the second in even parts whose number
    follows the rows and the cores, not the plan that the rows come from.
    """
    *encoders, trees = build_pipeline(**params).getStages()
    rows = train.select("location", *NUMERIC_FEATURES, LABEL).persist(StorageLevel.MEMORY_AND_DISK)
    prepared = None
    try:
        tasks = fit_tasks(rows.count(), train.sparkSession.sparkContext.defaultParallelism)
        even = rows.repartition(tasks, *rows.columns).sortWithinPartitions(*rows.columns)
        encoded = Pipeline(stages=encoders).fit(rows)
        prepared = encoded.transform(even).select("_features", LABEL).persist(StorageLevel.MEMORY_AND_DISK)
        return PipelineModel([*encoded.stages, trees.fit(prepared)])
    finally:
        rows.unpersist()
        if prepared:
            prepared.unpersist()


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Score rows; the prediction is left unclipped."""
    scored = model.transform(rows)
    return scored.drop(*[c for c in STAGE_COLUMNS if c in scored.columns])


def prepare(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows as the regressor sees them: every stage but the last applied."""
    for stage in model.stages[:-1]:
        rows = stage.transform(rows)
    return rows


def gbt_stage(model: PipelineModel):
    return model.stages[-1]


def first_rounds(model: PipelineModel, rounds: int) -> PipelineModel:
    """The forecaster as it stood after the first ``rounds`` rounds of boosting."""
    full = gbt_stage(model)
    trees = full._java_obj.trees()
    jvm = SparkSession.active()._jvm
    kept = GBTRegressionModel(jvm.org.apache.spark.ml.regression.GBTRegressionModel(
        f"{full.uid}-{rounds}", JavaWrapper._new_java_array(list(trees)[:rounds], jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel),
        JavaWrapper._new_java_array(full.treeWeights[:rounds], jvm.double), full.numFeatures))
    return PipelineModel([*model.stages[:-1], full._copyValues(kept)])


def save_model(model: PipelineModel, path: str) -> None:
    """Persist the fitted pipeline, overwriting."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline; ``FileNotFoundError`` only when nothing was saved there.

    A damaged model or a storage fault raises its own error, so that no caller
    takes it for a missing model and replaces it.
    """
    try:
        SparkSession.active().read.text(f"{path}/metadata")
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"no saved forecaster at {path!r}; run the training job first") from e
        raise
    return PipelineModel.load(path)
