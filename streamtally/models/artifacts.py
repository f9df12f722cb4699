"""Versioned storage for trained models and their evaluation reports."""

import json
import logging

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from streamtally.sinks.folders import (
    ManagedDirectory,
    list_partition_numbers,
    read_text,
)

_log = logging.getLogger(__name__)


def save_model(
    spark: SparkSession, output: str, model: PipelineModel, report: dict
) -> None:
    """Publish a model and its report as the next `<output>/model/version=<n>`."""
    model_root = f"{output}/model"
    version = max(list_partition_numbers(spark, model_root, "version"), default=-1) + 1
    with ManagedDirectory(spark, model_root) as staging_dir:
        model.save(f"{staging_dir.path}/pipeline")
        staging_dir.write_text("report.json", json.dumps(report, indent=2))
        staging_dir.publish(f"{model_root}/version={version}")
    _log.info("saved %s: %s", staging_dir.path, report)


def load_model(spark: SparkSession, output: str) -> tuple[PipelineModel, dict]:
    """Load the latest model version and its report from an output directory."""
    versions = list_partition_numbers(spark, f"{output}/model", "version")
    if not versions:
        raise FileNotFoundError(f"no model was saved under {output}")
    version_dir = f"{output}/model/version={versions[-1]}"
    report = json.loads(read_text(spark, f"{version_dir}/report.json"))
    return PipelineModel.load(f"{version_dir}/pipeline"), report
