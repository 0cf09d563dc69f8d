"""Jobs that split and prepare the labelled frames for training and stress tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwise.operators import prep as po
from stackwise.operators import splits as so
from stackwise.plans.frames import labelled_frames
from stackwise.schemas import MEASURES

KEY = ["run_id", "timestamp"]


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_frames(spark, data_dir).withColumn("y", F.col("will_fail"))


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return so.ordered_split(_labelled(spark, data_dir), 0.8).select(*KEY, "split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return so.stratified_split(_labelled(spark, data_dir), "y").select(*KEY, "y", "split")


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return so.expanding_folds(_labelled(spark, data_dir), 3).select("fold", *KEY, "role")


def group_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return so.group_holdout(_labelled(spark, data_dir), "fault_type", 0.7).select(
        "fault_type", "first_run_id", "first_timestamp", "order", "split"
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17 measures scaled with the training rows' mean and population std."""
    split = so.ordered_split(_labelled(spark, data_dir), 0.8)
    scaled = po.standardize(split.filter(F.col("split") == "train"), split, MEASURES, "_z")
    return scaled.select(*KEY, "split", *[f"{m}_z" for m in MEASURES])


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    split = so.ordered_split(_labelled(spark, data_dir), 0.8)
    return po.class_weights(split.filter(F.col("split") == "train"), "y")


def add_noise(spark: SparkSession, data_dir: str, level: float = 0.2, seed: int = 42) -> DataFrame:
    return po.add_noise(_labelled(spark, data_dir), MEASURES, level, seed).select(*KEY, *MEASURES)


def mask_and_impute(spark: SparkSession, data_dir: str, rate: float = 0.3, seed: int = 42) -> DataFrame:
    return po.mask_and_impute(_labelled(spark, data_dir), MEASURES, rate, seed).select(*KEY, *MEASURES)
