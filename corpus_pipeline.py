"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mix and tokenize documents.

Each stage consumes the full output of the previous one, and all but the last preserve the document
schema. See each stage's underlying operator for how it handles null, empty, very long and duplicate
rows, ties, extra columns and empty tables.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from streamtally.llm.common.batches import limit_arrow_batch_size
from streamtally.llm.decontamination import decontaminate
from streamtally.llm.mixing import mix
from streamtally.llm.near_dedup import drop_near_duplicates
from streamtally.llm.queries import STANDARD_MIX, write_and_list_tokens
from streamtally.llm.tables import read
from streamtally.llm.toxicity import drop_toxic, fit_toxicity
from streamtally.session import get_spark_session
from streamtally.sinks.folders import exists
from streamtally.sinks.scratch import materialize, create_scratch_directory
from streamtally.sources.files import repartition_small_table

TOKENS_PATH_CONFIG_KEY = "spark.streamtally.tokens.path"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the `labels` table."""
    limit_arrow_batch_size(spark)
    return drop_toxic(docs, fit_toxicity(docs, read(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the `benchmark` table, as their other text may leak answers."""
    limit_arrow_batch_size(spark)
    return decontaminate(docs, read(spark, sf_dir, "benchmark"), max_coverage=0)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, keeping its ID, to match the target source weights."""
    return mix(docs, **STANDARD_MIX)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files, then read them back to return each row's location and checksum.

    Files go to the new directory set by `TOKENS_PATH_CONFIG_KEY`, or to scratch space if unset.
    """
    limit_arrow_batch_size(spark)
    return write_and_list_tokens(docs, spark.conf.get(TOKENS_PATH_CONFIG_KEY, None))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = repartition_small_table(read(spark, sf_dir, "documents"), "doc_id")
    stage_dir = None
    for name, stage in STAGES:
        previous_dir = stage_dir
        stage_dir = create_scratch_directory(spark, name)
        docs = materialize(stage(spark, docs, sf_dir), stage_dir)
        if previous_dir:
            previous_dir.remove()
    return docs


def main(command_line: Sequence[str] | None = None) -> None:
    """Run the pipeline, writing the token files to `tokens` and their index to `index`."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder that holds the Parquet tables"
    )
    parser.add_argument("--output", required=True, help="a new folder for the results")
    arguments = parser.parse_args(command_line)
    spark = get_spark_session("corpus pipeline")
    if exists(spark, arguments.output):
        parser.error(f"{arguments.output} exists already")
    spark.conf.set(TOKENS_PATH_CONFIG_KEY, f"{arguments.output}/tokens")
    run(spark, arguments.data).write.parquet(f"{arguments.output}/index")


if __name__ == "__main__":
    main()
