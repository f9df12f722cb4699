import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from streamtally.llm.kernels.text_cnn import TextCnnConfig, TextCnn
from streamtally.llm.toxicity import (
    TrainingConfig,
    calibrate_thresholds,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import index_by_id, random_words
from tests.support import bag, create_df

DOCS = "doc_id bigint, text string, lang string"
LABELS = "doc_id bigint, toxic int"
VOCABULARY = random_words(400, 0)
# Synthetic toxic terms: inflections of a single made-up stem.
INSULTS = ["grozzle", "grozzled", "grozzling", "grozzler"]


def make_synthetic_text(seed: int, *extra_words: str, length: int = 60) -> str:
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, k=length)
    for word in extra_words:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    rows = [
        (doc_id, make_synthetic_text(doc_id, *[INSULTS[doc_id % 4]] * toxic), "en")
        for doc_id, toxic in labels
    ]
    rows += [rows[0], (600, None, None), (None, "nameless", "en")]
    labels += [(0, 0), (1, None), (None, 1), (600, 0), (9999, 1)]
    config = TrainingConfig(sample_rows=400, sample_bytes=150_000)
    return fit_toxicity(
        create_df(spark, rows, DOCS), create_df(spark, labels, LABELS), config
    )


def test_classifies_unseen_documents_and_inflections(spark, model):
    toxic_words = [["Grozzle!"], ["grozzlish"], [], []] * 25
    rows = [
        (seed, make_synthetic_text(1000 + seed, *words), "en")
        for seed, words in enumerate(toxic_words)
    ]
    actual = index_by_id(score_toxicity(create_df(spark, rows, DOCS), model))
    assert [actual[seed].rejected for seed in range(100)] == list(
        map(bool, toxic_words)
    )


def test_scores_depend_only_on_full_text(spark, model):
    long_text = make_synthetic_text(1, length=50_000)
    rows = [
        (1, None, None),
        (2, "", "xx"),
        (3, long_text, "en"),
        (4, f"{long_text} grozzle", None),
    ]
    rows += [(None, long_text, "de")]
    docs_df = create_df(spark, rows, DOCS).withColumns(
        {"score": lit("mine"), "rejected": lit(7)}
    )
    actual = index_by_id(score_toxicity(docs_df, model))
    assert 0 <= actual[1].score == actual[2].score < 0.5 < actual[4].score <= 1
    assert actual[3].score == actual[None].score
    assert actual[1].threshold == actual[2].threshold == 0.7
    assert bag(drop_toxic(docs_df, model)) == bag(
        (*row, "mine", 7) for row in rows if row[0] != 4
    )
    assert drop_toxic(docs_df.limit(0), model).collect() == []


def test_wider_convolution_filters_learn_word_order():
    phrases = ["snarg blip", "blip snarg"]
    texts = pa.array(
        make_synthetic_text(seed, phrases[seed % 2], length=6) for seed in range(1200)
    )
    labels = np.arange(1200) % 2 == 1
    network = TextCnn.train(texts[:1000], labels[:1000], TextCnnConfig())
    assert ((network.score(texts[1000:]) >= 0.5) == labels[1000:]).mean() > 0.95


def test_score_is_independent_of_word_position(model):
    lengths = [10, *range(2**14 - 8, 2**14 + 8)]
    scores = model.network.value.score(
        pa.array("0 " * length + "grozzle" for length in lengths)
    )
    assert scores == pytest.approx(scores[0])


def test_calibrates_thresholds_per_language(spark):
    scores = {
        "low": (0.1, 0.305),
        "high": (0.855, 0.95),
        "clear": (0.0, 1.0),
        None: (0.1, 0.2),
    }
    rows = [
        (lang, pair[toxic], bool(toxic))
        for lang, pair in scores.items()
        for toxic in (0, 1)
    ]
    rows = rows * 10 + [("rare", 0.2, True), ("rare", 0.1, False)]
    thresholds_df = calibrate_thresholds(
        create_df(spark, rows, "lang string, score double, toxic boolean")
    )
    assert dict(thresholds_df.collect()) == {"low": 0.3, "high": 0.86, "clear": 0.7}


def test_model_trained_without_labels_rejects_nothing(spark):
    docs_df = create_df(spark, [(1, "grozzle", "en")], DOCS)
    [row] = score_toxicity(
        docs_df, fit_toxicity(docs_df.limit(0), create_df(spark, [], LABELS))
    ).collect()
    assert (row.score, row.rejected) == (0.5, False)
