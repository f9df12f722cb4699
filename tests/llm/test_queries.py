"""The ready-made queries and the pipeline on the sample tables."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from streamtally.llm import queries
from streamtally.llm.common.tokenizing import resolve_tokenizer_path
from streamtally.llm.tables import read
from streamtally.llm.token_files import read_documents
from streamtally.sinks.scratch import materialize
from tests.llm.support import random_text
from tests.support import bag, create_df, open_database, setting, write_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.document_groups]
)
def test_query_matches_sql_definition(spark, data_dir, query):
    expected = (
        open_database(data_dir)
        .sql(queries.get_sql_definition(query.__name__))
        .to_arrow_table()
    )
    actual = query(spark, data_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert set(expected.columns[-1].to_pylist()) == {False, True}
    assert bag(actual) == bag(expected)


def test_predicts_toxicity_on_held_out_documents(spark, data_dir):
    scores = queries.toxicity_scores(spark, data_dir).filter("held_out")
    confusion_matrix = bag(
        scores.join(read(spark, data_dir, "labels"), "doc_id")["toxic", "predicted"]
    )
    assert confusion_matrix[1, 1] > 2 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] > 20 * confusion_matrix[0, 1]


def test_token_checksums_match_reference_tokenizer(spark, data_root):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.STANDARD_TOKENIZER))
    start, expected = 0, []
    for doc in sorted(read(spark, f"{data_root}/sf0.001", "documents").collect()):
        ids = [
            *tokenizer.encode(doc.text, add_special_tokens=False).ids,
            queries.EOS_TOKEN_ID,
        ]
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert bag(queries.token_round_trip(spark, f"{data_root}/sf0.001")) == bag(expected)


def test_each_pipeline_stage_removes_exactly_the_expected_documents(spark, tmp_path):
    # "grozzle" is a made-up word that stands in for a toxic term.
    texts = {
        doc_id: random_text(40, doc_id) + " grozzle" * (doc_id < 20)
        for doc_id in range(100)
    }
    texts |= {
        100: texts[50],
        101: f"{texts[51]} more",
        102: f"{random_text(200, 102)} {random_text(10, 999)}",
    }
    texts |= {
        103: None,
        104: "",
        105: random_text(20_000, 105),
        None: random_text(30, 106),
    }
    rows = [
        (doc_id, text, None, ["a", "b", None][(doc_id or 0) % 3], 0)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(5, 80)]
    write_table(tmp_path, "labels", labels, "doc_id bigint, toxic int")
    write_table(
        tmp_path,
        "benchmark",
        [(1, random_text(15, 999))],
        "item_id bigint, text string",
    )

    colliding_cols = dict.fromkeys(
        ["score", "kept", "n_hit", "size", "copies", "row"], lit("mine")
    )
    docs = create_df(spark, [*rows, rows[60]], DOCUMENT_SCHEMA).withColumns(
        colliding_cols
    )
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])

    raw, non_toxic, deduplicated, decontaminated, mixed = map(bag, results[:-1])
    assert {row[0] for row in raw - non_toxic} == set(range(20))
    assert {row[0] for row in non_toxic - deduplicated} == {60, 100, 101}
    assert {row[0] for row in deduplicated - decontaminated} == {102}
    assert mixed.keys() <= decontaminated.keys()
    assert max(mixed.values()) == 2
    assert bag(results[-1].select("doc_id")) == bag(results[-2].select("doc_id"))


def test_pipeline_cli_handles_empty_tables_and_rejects_existing_output_dir(
    spark, tmp_path
):
    write_table(tmp_path, "documents", [], DOCUMENT_SCHEMA)
    write_table(tmp_path, "labels", [], "doc_id bigint, toxic int")
    write_table(tmp_path, "benchmark", [], "item_id bigint, text string")
    argv = ["--data", str(tmp_path), "--output", str(tmp_path / "out")]
    with setting(
        spark, corpus_pipeline.TOKENS_PATH_CONFIG_KEY, "replaced by the command"
    ):
        corpus_pipeline.main(argv)
    assert spark.read.parquet(str(tmp_path / "out" / "index")).collect() == []
    assert read_documents(spark, str(tmp_path / "out" / "tokens")).collect() == []
    with pytest.raises(SystemExit, match="2"):
        corpus_pipeline.main(argv)
