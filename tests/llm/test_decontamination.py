import re

import pytest
from pyspark.sql.functions import lit

from streamtally.llm.decontamination import (
    MatchConfig,
    decontaminate,
    find_contamination,
)
from tests.llm.support import documents, random_text, random_words
from tests.support import bag, create_df, get_physical_plan

ITEM_SCHEMA = "item_id bigint, text string"


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_hits(text: str | None, items: list[tuple]) -> tuple:
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        size = min(len(item), 10)
        ngrams = {
            item[start : start + size] for start in range(len(item) - size + 1) if size
        }
        for start in range(len(words) - size + 1):
            if words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), tuple(sorted(map(str, matched_ids - {None})))


@pytest.mark.parametrize("shard_words", [200_000, 1200])
def test_hits_match_reference_implementation(spark, shard_words):
    long_item = random_words(2500, 5)
    items = [
        (2, random_text(30, 1)),
        (10, random_text(15, 1)),
        (10, random_text(15, 1)),
        (3, "Red, fox!"),
    ]
    items += [
        (4, None),
        (5, "?!"),
        (None, random_text(12, 2)),
        (6, " ".join(long_item)),
    ]
    texts = [
        None,
        "",
        "RED-FOX red_fox redfox",
        random_text(9, 1),
        random_text(10, 1),
        random_text(12, 2),
    ]
    texts += [
        random_text(40, 1).replace(" ", ",\n"),
        random_text(30, 1).upper(),
        random_text(10, 1),
    ]
    texts += [
        " ".join(long_item[start : start + 10]) for start in (990, 995, 999, 1000, 2490)
    ]
    texts += [f"{random_text(30_000, 8)} {' '.join(long_item)} red fox"]
    actual = find_contamination(
        documents(spark, texts),
        create_df(spark, items, ITEM_SCHEMA),
        MatchConfig(shard_words=shard_words),
    )
    expected = [
        (doc_id, *reference_hits(text, items)) for doc_id, text in enumerate(texts)
    ]
    assert bag(actual.select("doc_id", "n_words", "n_hit", "item_ids")) == bag(expected)


def test_removes_matched_spans_and_drops_heavily_contaminated_documents(spark):
    benchmark_text = random_text(12, 1)
    clean_text = random_text(100, 2)
    benchmark = create_df(spark, [(1, benchmark_text)], ITEM_SCHEMA)
    rows = [
        (1, f"{clean_text}: «x» {benchmark_text}. End"),
        (2, f"{benchmark_text} too"),
        *[(None, clean_text)] * 2,
        (3, None),
    ]
    docs = create_df(spark, rows, "doc_id bigint, text string")
    docs = docs.withColumns({"n_hit": lit("mine"), "row": lit(0)})
    clean_rows = [(*row, "mine", 0) for row in rows[2:]]
    trimmed_row = (1, f"{clean_text}: «x» . End", "mine", 0)
    assert bag(decontaminate(docs, benchmark)) == bag([trimmed_row, *clean_rows])
    strict_df = decontaminate(docs, benchmark, max_coverage=0)
    assert get_physical_plan(strict_df).count("ArrowEvalPython") == 1
    assert "Exchange" not in get_physical_plan(strict_df)
    assert bag(strict_df) == bag(clean_rows)


def test_empty_tables(spark):
    [row] = find_contamination(
        documents(spark, ["a b"]), create_df(spark, [], ITEM_SCHEMA)
    ).collect()
    assert (row.n_words, row.n_hit, row.longest_match, row.cut_text) == (2, 0, 0, None)
    assert (
        decontaminate(
            documents(spark, []), create_df(spark, [(1, "a")], ITEM_SCHEMA)
        ).collect()
        == []
    )
