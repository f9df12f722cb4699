import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from streamtally.llm.mixing import cycled_weights, fixed_weights, mix, plan_mix
from tests.support import bag, create_df, get_physical_plan

TOKEN_COUNT_SCHEMA = "doc_id bigint, source string, tokens bigint"
TEXT_SCHEMA = "doc_id bigint, source string, text string"


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    capped = {}
    while uncapped := {
        source: weights[source] for source in sizes if source not in capped
    }:
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = [
            source for source in uncapped if shares[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | shares
        capped |= {source: max_epochs * sizes[source] for source in over_cap}
    return capped


def test_sources_meet_capped_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    counts = {
        "": 30,
        "B": 9000,
        "a": 400,
        "b": 900,
        "é": 50,
        "\uffff": 3000,
        "😀": 2000,
        None: 700,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, rng.randrange(200)) for doc_id, source in enumerate(sources)
    ]
    docs = create_df(spark, rows, TOKEN_COUNT_SCHEMA)
    mix_args = (cycled_weights(5, 2, 1), 1.1, 2)
    plan_rows = plan_mix(docs, *mix_args, size="tokens").collect()

    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.tokens for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    targets = reference_targets(
        sizes, dict(zip(counts, [5, 2, 1] * 3, strict=False)), 1.1, 2
    )
    for source, source_rows in rows_by_source.items():
        assert source_rows[0].source_size == sizes[source]
        assert source_rows[0].target == pytest.approx(targets[source])
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= 100
        assert {
            row.copies - int(targets[source] / sizes[source]) for row in source_rows
        } <= {0, 1}
    assert max(row.copies for row in plan_rows) == 2
    assert bag(plan_mix(docs.repartition(5), *mix_args, size="tokens")) == bag(
        plan_rows
    )
    assert bag(plan_mix(docs, *mix_args, seed=1, size="tokens")) != bag(plan_rows)


def test_handles_edge_case_rows_and_budget_exceeding_all_caps(spark):
    rows = [(1, "a", "x\ty\x0b z\xa0z"), (None, "a", None), (2, None, "w " * 100_000)]
    rows += [(3, "a", "x"), (3, "a", "x"), (4, "blank", " "), (5, "unweighted", "x y")]
    docs = create_df(spark, rows, TEXT_SCHEMA).withColumns(
        {"Size": lit("mine"), "_plan": lit(0)}
    )
    weights = fixed_weights({"a": 1, None: 1, "blank": 1})
    plan_df = plan_mix(docs, weights, budget=9, max_epochs=3)
    assert bag(plan_df.select("size", "copies", "_plan")) == bag(
        [
            (3, 3, 0),
            (0, 3, 0),
            (100_000, 3, 0),
            (1, 3, 0),
            (1, 3, 0),
            (0, 0, 0),
            (2, 0, 0),
        ]
    )
    mixed_df = mix(docs, weights, budget=9, max_epochs=3)
    assert bag(mixed_df) == bag((*row, "mine", 0) for row in rows[:5] * 3)
    assert "Python" not in get_physical_plan(mixed_df)


def test_empty_input(spark):
    assert mix(create_df(spark, [], TEXT_SCHEMA), cycled_weights(1)).collect() == []
