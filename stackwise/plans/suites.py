"""End-to-end suites that run several jobs and save every result table.

Each suite writes its tables as JSON reports below one output folder and
returns an index: one row per saved table with its row count and path.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stackwise.plans import frames as fp
from stackwise.plans import models as mp
from stackwise.plans import scores as sp
from stackwise.session import work_path
from stackwise.sources import files

#: Tables with rows for every run.
PER_RUN = {"edt_per_run"}

INDEX_DDL = "table string, n_rows bigint, path string"


def _run_all(spark: SparkSession, data_dir: str, jobs: dict[str, Callable], out_dir: str) -> DataFrame:
    index = []
    for name, job in jobs.items():
        path = f"{out_dir}/{name}"
        table = job(spark, data_dir)
        files.write_report(table, path, grows=name in PER_RUN)
        index.append((name, spark.read.json(path).count(), path))
    return spark.createDataFrame(index, INDEX_DDL)


def validate_fault_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full validation of the trained model: lead time of the external scores per
    run and summarised, noise and missing-data robustness, ablation, unseen
    faults, credibility checks and the risk verdict."""
    jobs = {
        "edt_per_run": sp.edt_per_run,
        "edt_summary": sp.edt_summary,
        "edt_gates": sp.edt_gates,
        "noise_robustness": mp.noise_robustness,
        "missing_robustness": mp.missing_robustness,
        "ablation": mp.ablation,
        "generalization": mp.generalization,
        "credibility_report": sp.credibility_report,
        "validation_verdict": mp.validation_verdict,
    }
    return _run_all(spark, data_dir, jobs, out_dir or work_path(spark, "validation"))


def run_experiment_suite(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Features once, then multi-horizon training, baseline comparison, feature
    importance and per-fault metrics of the trained model."""
    jobs = {
        "class_balance": fp.class_balance,
        "multi_horizon": mp.multi_horizon,
        "compare_baselines": mp.compare_baselines,
        "top_features": mp.top_features,
        "metrics_by_fault": mp.metrics_by_fault,
    }
    return _run_all(spark, data_dir, jobs, out_dir or work_path(spark, "experiments"))
