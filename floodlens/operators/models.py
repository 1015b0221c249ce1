"""Model helpers on MLlib: feature assembly by name, saved pipelines with
their feature names, probability extraction, and a small model store."""

from __future__ import annotations

import hashlib

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlens.session import checkpoint_dir
from floodlens.sources.sinks import file_system

ROWS_PER_PARTITION = 50_000


def model_path(spark: SparkSession, name: str, data_dir: str, spec: str = "") -> str:
    """Where a model fitted on `data_dir` is stored: under the shared
    checkpoint folder, keyed by model name, input files and `spec` (a text
    describing rows, features and settings), so that changed data or settings
    never load a model fitted under others."""
    tag = hashlib.sha1(f"{input_files(spark, data_dir)}|{spec}".encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark).rstrip('/')}/models/{name}-{tag}"


def input_files(spark: SparkSession, data_dir: str) -> list[str]:
    """Name, size and time of every file under `data_dir`, in order."""
    fs, folder = file_system(spark, data_dir)
    found, files = [], fs.listFiles(folder, True)
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return sorted(found)


def compact(train: DataFrame) -> DataFrame:
    """Training rows written once, in partitions of a fixed number of rows:
    boosting passes over them at every tree level."""
    checkpoint_dir(train.sparkSession)
    train = train.checkpoint()
    return train.repartition(1 + train.count() // ROWS_PER_PARTITION).checkpoint()


def estimator_spec(estimator, features: list[str], rows: str = "") -> str:
    """Stable description of an estimator's explicit settings and inputs."""
    params = sorted((p.name, repr(v)) for p, v in estimator.extractParamMap().items())
    return f"{type(estimator).__name__}|{params}|{features}|{rows}"


def fit_pipeline(train: DataFrame, features: list[str], estimator, features_col: str = "features") -> PipelineModel:
    """Assemble the named feature columns and fit `estimator`; the saved
    pipeline keeps the assembler, so the feature names travel with the model."""
    assembler = VectorAssembler(inputCols=features, outputCol=features_col, handleInvalid="keep")
    return Pipeline(stages=[assembler, estimator]).fit(train)


def load_or_fit(spark: SparkSession, path: str, fit) -> PipelineModel:
    """Load the pipeline saved at `path`, or fit it with `fit()` and save it.
    Only a pipeline saved whole has its marker file."""
    fs, marker = file_system(spark, f"{path}/complete")
    if not fs.exists(marker):
        fit().write().overwrite().save(path)
        fs.create(marker).close()
    return PipelineModel.load(path)


def feature_names(model: PipelineModel) -> list[str]:
    return list(model.stages[0].getInputCols())


def positive_probability(df: DataFrame, col: str = "probability") -> F.Column:
    """P(class 1) from a probability vector column."""
    return vector_to_array(F.col(col))[1]
