import pytest

from streamtally.plans.catalog import (
    discover_queries,
    get_sql_definition,
    with_shared_relations,
)
from tests.support import bag, compute_reference_page_rank

QUERIES = discover_queries()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if get_sql_definition(QUERIES[name])]
)
def test_query_matches_sql_definition(results, name):
    expected = results.database.sql(get_sql_definition(QUERIES[name])).to_arrow_table()
    actual = results.table(name)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert expected.num_rows > 0
    assert bag(actual) == bag(expected)


@pytest.mark.parametrize("name", ["custom_reducer_stream", "custom_reducer_table"])
def test_smoothing_matches_sequential_fold(results, name):
    pairs = results.database.sql(
        with_shared_relations("FROM complete_pairs")
    ).fetchall()
    states, expected = {}, []
    for seq, key, value in sorted(pairs):
        states[key] = (states.get(key, value) + value) // 2
        expected.append((seq, key, states[key]))
    assert bag(results.rows(name)) == bag(expected)


@pytest.mark.parametrize("name", ["item_browse_rank"])
def test_browse_rank_matches_reference_page_rank(results, name):
    edges = results.database.sql(with_shared_relations("FROM item_moves")).fetchall()
    assert dict(results.rows(name)) == pytest.approx(
        compute_reference_page_rank(edges, 20), rel=1e-9
    )
