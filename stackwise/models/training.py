"""Trip-prediction models with Spark ML: preparation, fitting, scoring, saving.

A fitted model is one ``PipelineModel``: a ``SQLTransformer`` that imputes
each input with its training mean and scales it with the training mean and
population standard deviation (a zero std counts as 1), a ``VectorAssembler``,
and the classifier. The fitted constants travel inside the pipeline, so a
saved model scores new frames exactly as it scored its test rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackwise.operators import metrics as mo

FEATURES_COL = "_features"
LABEL_COL = "label"
WEIGHT_COL = "weight"


class NoTrainingData(ValueError):
    """Raised when there is no labelled row to train on."""


class SingleClassError(ValueError):
    """Raised when the training rows hold only one class."""


@dataclass(frozen=True)
class BoostedParams:
    trees: int = 100
    depth: int = 6
    rate: float = 0.1
    seed: int = 42
    weighted: bool = True
    # Node-id caching pays off for deep trees; at depth 6 shipping the trees is cheaper.
    cache_node_ids: bool = False


@dataclass(frozen=True)
class LogisticParams:
    max_iter: int = 1000
    c: float = 1.0
    weighted: bool = True


@dataclass
class TripModel:
    kind: str
    pipeline: PipelineModel
    features: list[str]
    horizon: int
    extra: dict = field(default_factory=dict)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` (positive class) and ``predicted`` (probability > 0.5)."""
        scored = self.pipeline.transform(df)
        prob = vector_to_array(F.col("probability"))[1]
        return scored.withColumn("_p", prob).drop("probability", "rawPrediction", "prediction", FEATURES_COL).withColumnRenamed(
            "_p", "probability"
        ).drop(*[f"{c}__z" for c in self.features]).withColumn(
            "predicted", F.when(F.col("probability") > 0.5, 1).otherwise(0)
        )

    def importances(self) -> list[tuple[str, float]]:
        clf = self.pipeline.stages[-1]
        if hasattr(clf, "featureImportances"):
            vec = clf.featureImportances.toArray()
        else:
            vec = [abs(v) for v in clf.coefficients.toArray()]
        return list(zip(self.features, [float(v) for v in vec]))


def class_counts(train: DataFrame, label: str = LABEL_COL) -> tuple[int, int]:
    row = train.agg(
        F.count_if(F.col(label) == 0).alias("neg"), F.count_if(F.col(label) == 1).alias("pos")
    ).first()
    return int(row["neg"]), int(row["pos"])


def check_classes(neg: int, pos: int) -> None:
    if neg + pos == 0:
        raise NoTrainingData("no labelled rows to train on")
    if neg == 0 or pos == 0:
        raise SingleClassError(
            f"training rows hold one class only ({neg} negative, {pos} positive); a classifier needs both"
        )


def preparation_statement(train: DataFrame, features: list[str]) -> str:
    """SQL that imputes training means and scales by training mean and population std."""
    means_row = train.agg(*[F.avg(c).alias(c) for c in features]).first()
    means = {c: (means_row[c] if means_row[c] is not None else 0.0) for c in features}
    imputed = train.select(*[F.coalesce(F.col(c), F.lit(means[c])).alias(c) for c in features])
    stats = imputed.agg(*[F.avg(c).alias(f"{c}__m") for c in features], *[F.stddev_pop(c).alias(f"{c}__s") for c in features]).first()
    parts = []
    for c in features:
        mu = stats[f"{c}__m"] if stats[f"{c}__m"] is not None else 0.0
        sd = stats[f"{c}__s"]
        sd = 1.0 if sd in (None, 0.0) else sd
        parts.append(f"(coalesce(`{c}`, {means[c]!r}D) - {mu!r}D) / {sd!r}D AS `{c}__z`")
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def with_weights(train: DataFrame, mode: str | None, neg: int, pos: int, label: str = LABEL_COL) -> DataFrame:
    """Class weights: 'boosting' gives positives neg/pos; 'balanced' gives n/(2 n_class)."""
    n = neg + pos
    if mode == "boosting":
        w = F.when(F.col(label) == 1, F.lit(neg / pos)).otherwise(F.lit(1.0))
    elif mode == "balanced":
        w = F.when(F.col(label) == 1, F.lit(n / (2.0 * pos))).otherwise(F.lit(n / (2.0 * neg)))
    else:
        w = F.lit(1.0)
    return train.withColumn(WEIGHT_COL, w)


def fit_trip_model(
    train: DataFrame,
    features: list[str],
    kind: str = "boosted",
    params: BoostedParams | LogisticParams | None = None,
    horizon: int = 60,
    label: str = "y",
) -> TripModel:
    """Fit a boosted-tree or logistic trip model on ``train`` (label column ``label``)."""
    data = train.withColumn(LABEL_COL, F.col(label).cast("double"))
    neg, pos = class_counts(data)
    check_classes(neg, pos)
    prep = SQLTransformer(statement=preparation_statement(data, features))
    assembler = VectorAssembler(inputCols=[f"{c}__z" for c in features], outputCol=FEATURES_COL)
    if kind == "boosted":
        p = params or BoostedParams()
        clf = GBTClassifier(
            featuresCol=FEATURES_COL, labelCol=LABEL_COL, maxIter=p.trees, maxDepth=p.depth,
            stepSize=p.rate, seed=p.seed, cacheNodeIds=p.cache_node_ids, checkpointInterval=10,
        )
        mode = "boosting" if p.weighted else None
    elif kind == "logistic":
        p = params or LogisticParams()
        # L2 with inverse strength C on a weight-summed loss equals Spark's weight-averaged
        # loss with regParam 1 / (C * sum of weights); balanced weights (and unit weights) sum to n.
        total_weight = float(neg + pos)
        clf = LogisticRegression(
            featuresCol=FEATURES_COL, labelCol=LABEL_COL, maxIter=p.max_iter,
            regParam=1.0 / (p.c * total_weight), elasticNetParam=0.0, standardization=False,
        )
        mode = "balanced" if p.weighted else None
    else:
        raise ValueError(f"unknown model kind {kind!r}")
    if mode:
        clf.setWeightCol(WEIGHT_COL)
    weighted = with_weights(data, mode, neg, pos)
    if kind == "boosted":
        # For each level of a tree, every task sends statistics of all features. With one
        # task per core their size depends on the cluster and no longer on the rows.
        weighted = weighted.coalesce(data.sparkSession.sparkContext.defaultParallelism)
    pipeline = Pipeline(stages=[prep, assembler, clf]).fit(weighted)
    return TripModel(kind, pipeline, list(features), horizon, {"neg": neg, "pos": pos})


def save_model(model: TripModel, path: str) -> None:
    """Persist the pipeline (with its fitted scaler) plus a one-row metadata table."""
    model.pipeline.write().save(f"{path}/pipeline")
    # The active session is per thread; fall back to the application's session.
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    meta = spark.createDataFrame(
        [(model.kind, model.features, model.horizon)],
        T.StructType(
            [
                T.StructField("kind", T.StringType()),
                T.StructField("features", T.ArrayType(T.StringType())),
                T.StructField("horizon", T.IntegerType()),
            ]
        ),
    )
    meta.coalesce(1).write.json(f"{path}/meta")


def load_model(spark: SparkSession, path: str) -> TripModel:
    meta = spark.read.json(f"{path}/meta").first()
    return TripModel(meta["kind"], PipelineModel.load(f"{path}/pipeline"), list(meta["features"]), int(meta["horizon"]))


def evaluate(scored: DataFrame, by: list[str], label: str = "y", score: str = "probability", pred: str = "predicted") -> DataFrame:
    """Row count, confusion counts, precision, recall, F1 and AUC per group."""
    counts = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if((F.col(label) == 0) & (F.col(pred) == 0)).alias("tn"),
        F.count_if((F.col(label) == 0) & (F.col(pred) == 1)).alias("fp"),
        F.count_if((F.col(label) == 1) & (F.col(pred) == 0)).alias("fn"),
        F.count_if((F.col(label) == 1) & (F.col(pred) == 1)).alias("tp"),
    )
    auc = mo.roc_auc(scored, by, label=label, score=score)
    return mo.with_prf(counts).join(auc, on=by, how="left")


def f1_by(scored: DataFrame, by: list[str], label: str = "y", pred: str = "predicted") -> DataFrame:
    counts = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if((F.col(label) == 0) & (F.col(pred) == 1)).alias("fp"),
        F.count_if((F.col(label) == 1) & (F.col(pred) == 0)).alias("fn"),
        F.count_if((F.col(label) == 1) & (F.col(pred) == 1)).alias("tp"),
    )
    return mo.with_prf(counts)
