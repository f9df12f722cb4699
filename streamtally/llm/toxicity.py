"""Toxicity scoring with a CNN text classifier, and filtering with per-language thresholds.

The network is trained on a bounded sample of the labelled documents and then scores every text
map-side. Each language's threshold is calibrated on all labelled documents in a held-out fold.
Only ids, labels and counts are shuffled, never the corpus.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    lower,
    min_by,
    octet_length,
    sequence,
    struct,
    when,
    xxhash64,
)

from streamtally.llm.common.frames import (
    bounded_sample,
    unique_column_name,
    with_struct_fields,
)
from streamtally.llm.common.sharing import share
from streamtally.llm.common.workspace import Workspace
from streamtally.llm.kernels.text_cnn import TextCnnConfig, TextCnn
from streamtally.llm.kernels.texts import chunks

_SCORE_STEPS = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Training and calibration settings for a toxicity model.

    Attributes:
        sample_rows, sample_bytes: Size limits for the training sample. Each class may use up to
            half of each limit.
        calibration_folds: Number of hash folds. One is held out for threshold calibration.
        default_threshold: Threshold for languages without a calibrated one.
        least_examples: Minimum documents per class required to calibrate a language's threshold.
    """

    sample_rows: int = 6000
    sample_bytes: int = 1 << 24
    calibration_folds: int = 8
    default_threshold: float = 0.7
    least_examples: int = 10
    architecture: TextCnnConfig = TextCnnConfig()


@dataclass(frozen=True)
class ToxicityModel:
    """A fixed-size broadcast network and a table with the `threshold` of each calibrated `lang`."""

    network: Broadcast
    thresholds: DataFrame
    default_threshold: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on documents (`doc_id`, `text`, `lang`) and their boolean `toxic` labels.

    Labels with a null id or value, or with no matching document, are ignored. Conflicting labels
    for an id resolve to toxic. Training texts are deduplicated. Unless both classes are present,
    the model predicts a constant score, which is 0.5 if there are no examples at all.
    """
    docs = docs.select("doc_id", col("text").cast("string"), col("lang").cast("string"))
    labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    is_held_out = xxhash64(col("doc_id").cast("string")) % config.calibration_folds == 0
    with Workspace(docs.sparkSession, "toxicity") as workspace:
        doc_labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        doc_labels = workspace.table(doc_labels.join(docs, "doc_id", "semi"))
        sample = _sample_training_data(
            docs, doc_labels.filter(~is_held_out), config, workspace
        )
        classifier = TextCnn.train(
            sample["text"], sample["toxic"].to_numpy(), config.architecture
        )
        network = share(docs.sparkSession, classifier)
        scored = docs.filter(is_held_out).select(
            "doc_id", "lang", _score_text(network).alias("score")
        )
        thresholds = workspace.result(
            calibrate_thresholds(scored.join(doc_labels, "doc_id"), config)
        )
    return ToxicityModel(network, thresholds, config.default_threshold)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score`, the language's `threshold` and a `rejected` flag to each row.

    The score is between 0 and 1 and depends only on the full `text`, so duplicate rows get the same
    result. Null text is scored as an empty string. A score equal to the threshold is rejected, and
    a null or unknown `lang` uses the default threshold. Existing columns with these names are
    overwritten. Empty input produces empty output.
    """
    scored = with_struct_fields(docs, struct(_score_text(model.network).alias("score")))
    temp_col = unique_column_name(scored, "_calibration")
    calibrations = model.thresholds.select(struct("*").alias(temp_col))
    calibration = col(temp_col)
    threshold = coalesce(calibration["threshold"], lit(model.default_threshold))
    return (
        scored.join(
            calibrations, col("lang").cast("string") == calibration["lang"], "left"
        )
        .withColumns({"threshold": threshold, "rejected": col("score") >= threshold})
        .drop(temp_col)
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows rejected by `score_toxicity`, preserving the input schema."""
    scored = score_toxicity(
        docs.select(struct("*").alias("row"), "text", "lang"), model
    )
    return scored.filter(~col("rejected")).select("row.*")


def calibrate_thresholds(
    scored: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Find the `threshold` on `score` that minimises misclassifications of `toxic` per `lang`.

    Candidates are multiples of 0.01. Ties go to the candidate closest to the default threshold.
    """
    histograms = (
        scored.filter(col("lang").isNotNull())
        .groupBy("lang", "toxic", floor(col("score") * _SCORE_STEPS).alias("step"))
        .count()
    )
    threshold = col("cut") / _SCORE_STEPS

    def count_docs_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        histograms.withColumn("cut", explode(sequence(lit(1), lit(_SCORE_STEPS - 1))))
        .groupBy("lang", "cut")
        .agg(
            count_docs_where((col("step") >= col("cut")) != col("toxic")).alias(
                "errors"
            ),
            least(
                count_docs_where(col("toxic")), count_docs_where(~col("toxic"))
            ).alias("examples"),
        )
        .filter(col("examples") >= config.least_examples)
        .withColumn(
            "cost", struct("errors", F.abs(threshold - config.default_threshold), "cut")
        )
        .groupBy("lang")
        .agg(min_by(threshold, "cost").alias("threshold"))
    )


def _score_text(network: Broadcast) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        scores = [network.value.score(texts[chunk]) for chunk in chunks(texts)]
        return pa.array(np.concatenate([[], *scores]))

    return arrow_udf(score_batch, "double")(lower(col("text").cast("string")))


def _sample_training_data(
    docs: DataFrame, doc_labels: DataFrame, config: TrainingConfig, workspace: Workspace
) -> pa.Table:
    """Sample untruncated, lowercased texts with their labels, ordered by text hash."""
    class_counts = dict(doc_labels.groupBy("toxic").count().collect())
    clean_sample, toxic_sample = (
        bounded_sample(
            doc_labels.filter(col("toxic") == label),
            "doc_id",
            config.sample_rows // 2,
            class_counts.get(label, 0),
        )
        for label in (False, True)
    )
    max_class_bytes = config.sample_bytes // 2
    # The broadcast side has at most `sample_rows` ids.
    texts = workspace.table(
        docs.join(broadcast(clean_sample.union(toxic_sample)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(lower(coalesce(F.max("text"), lit(""))).alias("text"))
        .select("toxic", "text", xxhash64("text").alias("draw"))
        .withColumn("bytes", octet_length("text"))
        .filter(col("bytes") <= max_class_bytes)
    )
    cumulative_bytes = F.sum("bytes").over(Window.partitionBy("toxic").orderBy("draw"))
    within_budget = (
        texts.drop("text")
        .distinct()
        .withColumn("used", cumulative_bytes)
        .filter(col("used") <= max_class_bytes)
    )
    sample = (
        texts.join(broadcast(within_budget), ["toxic", "draw"], "semi")
        .distinct()
        .toArrow()
    )
    return sample.sort_by([("draw", "ascending"), ("toxic", "ascending")])
