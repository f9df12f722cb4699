from streamtally.functions.times import HOUR
from streamtally.jobs.ranking_repair import publish_on_time_ranking, repair_ranking
from streamtally.sources.shop import EVENT_SCHEMA
from tests.support import bag, create_df


def test_repair_rewrites_only_changed_partitions_and_is_idempotent(spark, tmp_path):
    views = [(10, 0), (10, 3600), (20, 5), (20, 6), (30, 90_000)]
    rows = [
        (seq, 1, item, 100, "pv", second) for seq, (item, second) in enumerate(views)
    ]
    events = create_df(spark, rows, EVENT_SCHEMA)
    output = str(tmp_path)
    unchanged_rows = [(2 * HOUR, 1, 10, 1), (26 * HOUR, 1, 30, 1)]

    rankings = publish_on_time_ranking(events, output)
    assert bag(rankings.read()) == bag([(HOUR, 1, 10, 1), *unchanged_rows])

    changes = repair_ranking(events, output).read()
    assert bag(changes) == bag([(HOUR, 1, 10, 1, 20, 2), (HOUR, 2, None, None, 10, 1)])
    assert repair_ranking(events, output).read().isEmpty()
    assert bag(rankings.read()) == bag(
        [(HOUR, 1, 20, 2), (HOUR, 2, 10, 1), *unchanged_rows]
    )
    assert rankings.superseded() == [f"{rankings.path}/version=0/part=0"]
