import random
from itertools import combinations

from pyspark.sql.functions import lit

from streamtally.llm.common.components import connected_components
from streamtally.llm.common.workspace import Workspace
from streamtally.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import documents, random_text, random_words, reference_components
from tests.support import bag, create_df, work_done


def reference_groups(texts: list[str | None]) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }
        for words in tokenized
    ]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= 75 * len(left | right)
    ]
    components = reference_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in components.items()
    ]


def make_edited_text(words: list[str], n_edits: int, seed: int) -> str:
    positions = set(random.Random(seed).sample(range(len(words)), n_edits))
    return " ".join(
        f"edit{seed}" if i in positions else word for i, word in enumerate(words)
    )


def test_groups_match_reference_at_and_near_threshold(spark):
    texts = [
        None,
        "",
        " \n",
        " ",
        "One two",
        "one\tTWO ",
        "one two three",
        "É a",
        "é a",
    ]
    for seed in range(40):
        words = random_words(44, seed)
        # Each pair shares 30 or 29 of 40 shingles: at or just below the 0.75 Jaccard threshold.
        texts += [" ".join(words), " ".join(words[: 34 - seed % 2])]
    chain = random_words(400, 99)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    texts += [random_text(60_000, 77), random_text(59_000, 77), "la " * 500, "la " * 9]
    assert bag(find_near_duplicate_groups(documents(spark, texts))) == bag(
        reference_groups(texts)
    )


def test_large_clusters_split_across_blocks_match_reference(spark):
    base_words = random_words(120, 1)
    passage = random_text(70, 2)
    texts = [make_edited_text(base_words, 1 + seed % 4, seed) for seed in range(150)]
    texts += [
        f"{passage} {random_text(4 + seed % 30, 1000 + seed)}" for seed in range(120)
    ]
    texts += [f"{passage} {random_text(40, seed // 2)} {seed}" for seed in range(20)]
    texts += [random_text(30, 3)] * 100
    actual = find_near_duplicate_groups(
        documents(spark, texts), NearDedupConfig(block_docs=12)
    )
    assert bag(actual) == bag(reference_groups(texts))


def test_long_shared_passage_does_not_cause_all_pairs_comparison(spark):
    passage = random_text(60, 1)
    texts = [
        f"{passage} {random_text(22, 10 + seed // 2)} {seed}" for seed in range(2000)
    ]
    with work_done(spark) as metrics:
        actual = find_near_duplicate_groups(
            documents(spark, texts), NearDedupConfig(block_docs=4)
        )
    assert bag(actual.select("doc_id", "component_id")) == bag(
        (n, n - n % 2) for n in range(2000)
    )
    # Replicating every document to all 500 blocks would by itself shuffle a million rows.
    assert metrics["shuffled"] < 600_000


def test_keeps_one_row_per_group_and_preserves_input_columns(spark):
    text = random_text(50, 1)
    other_text = random_text(50, 2)
    rows = [(5, text), (3, f"{text} more"), (7, other_text), (7, other_text)]
    rows += [(None, text), (8, None), (9, None)]
    docs = create_df(spark, rows, "doc_id bigint, text string").withColumn(
        "kept", lit("mine")
    )
    deduplicated_df = drop_near_duplicates(docs.select("kept", "text", "doc_id"))
    assert bag(deduplicated_df) == bag(
        ("mine", rows[i][1], rows[i][0]) for i in (1, 2, 4, 5, 6)
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_connected_components_contracts_graphs_too_large_for_one_task(spark):
    edges = [(node, node + 1) for node in range(60)] + [
        (200, node) for node in range(100, 150)
    ]
    edges += [(-4, 300), (300, -4), (500, 500)]
    with Workspace(spark, "test") as workspace:
        actual = connected_components(
            create_df(spark, edges, "left bigint, right bigint"), workspace, 12
        )
        nodes = {node for edge in edges[:-1] for node in edge}
        assert bag(actual) == bag(reference_components(nodes, edges[:-1]).items())
