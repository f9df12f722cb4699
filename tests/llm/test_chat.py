import hashlib
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from streamtally.llm.chat import digest_conversations, format_conversations
from streamtally.llm.chat_parts import Text, text_parts
from streamtally.llm.chat_template import (
    TurnFormatter,
    ChatTemplate,
    parse_turns,
    unescape,
)
from streamtally.llm.common.tokenizing import resolve_tokenizer_path
from tests.llm.support import index_by_id, random_text
from tests.support import bag, create_df, work_done

# All chat turns in this module are synthetic test data.
PLAIN_TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TYPED_TURN_SCHEMA = (
    "conv_id bigint, turn bigint, role string, parts array<struct<kind: string, text: string, "
    "uri: string, width: int, height: int, seconds: double, pages: int>>"
)
FRAGMENTS = [
    *"<>\\/",
    "turn",
    "<turn>",
    "</turn>\n",
    "<body>",
    "<image>",
    "😀",
    "assistant",
]
adversarial_text = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def make_plain_turns(spark, rows):
    return (
        create_df(spark, rows, PLAIN_TURN_SCHEMA)
        .repartition(3)
        .withColumn("parts", text_parts("text"))
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(adversarial_text, st.lists(adversarial_text, max_size=3)), max_size=4
    )
)
def test_escaping_prevents_marker_injection(turns):
    formatter = TurnFormatter(ChatTemplate())
    for role, texts in turns:
        formatter.add_turn(role, map(Text, texts))
    text = formatter.formatted
    assert list(parse_turns(text)) == [(role, "".join(texts)) for role, texts in turns]
    assert (text.count("<turn>"), text.count("<image>")) == (len(turns), 0)
    loss_text = "".join(
        unescape(text[start:end]) for start, end in formatter.loss_spans
    )
    assert loss_text == "".join(
        "".join(texts) for role, texts in turns if role == "assistant"
    )


def test_typed_parts_become_placeholders_with_uris_and_token_counts(spark):
    question = [
        {"kind": "text", "text": "😀 see <image> "},
        {"kind": "image", "uri": "cat.png", "width": 57, "height": 28},
        {"kind": "audio", "uri": "purr.wav", "seconds": 2.5},
        {"kind": "document", "uri": "vet.pdf", "pages": 3},
    ]
    answer = [
        {"kind": "text", "text": "a cat"},
        {"kind": "audio", "seconds": math.nan},
        None,
        {"kind": "video", "uri": "nap.mp4"},
        {"text": "asleep"},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, None, None)]
    [row] = format_conversations(create_df(spark, rows, TYPED_TURN_SCHEMA)).collect()
    assert row.text == (
        "<turn>user<body>😀 see <\\image> <image><audio><document></turn>\n"
        "<turn>assistant<body>a cat<audio><document>asleep</turn>\n<turn><body></turn>\n"
    )
    assert [(part.uri, part.n_tokens) for part in row.attachments] == [
        ("cat.png", 3),
        ("purr.wav", 63),
        ("vet.pdf", 1536),
        (None, 1),
        ("nap.mp4", 1),
    ]
    assert all(
        row.text.startswith(f"<{part.kind}>", part.position) for part in row.attachments
    )
    assert [row.text[span.start : span.end] for span in row.loss_spans] == [
        "a cat",
        "asleep",
    ]
    n_words, n_markers = 8, 9
    assert row.n_tokens == n_words + n_markers + sum(
        part.n_tokens for part in row.attachments
    )


def test_long_and_edge_case_conversations_round_trip_in_order(spark):
    conversations = {
        1: [
            (turn, ["user", "assistant"][turn % 2], random_text(20, turn))
            for turn in range(-5, 300)
        ],
        2: [
            (0, "assistant", "b"),
            *[(0, "user", "a")] * 2,
            (1, None, None),
            (None, "user", "z"),
        ],
        3: [(0, "assistant", random_text(50_000, 1)), (1, "assistant", "")],
        None: [(0, "user", "</turn>"), (1, "assistant", r"<\/turn>")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns = make_plain_turns(spark, rows).withColumns(
        {"section": lit("mine"), "n_turns": lit(0)}
    )
    formatted_df = format_conversations(turns, section_turns=64, piece_chars=2000)
    assert (
        formatted_df.filter("conv_id = 1").agg(F.max(length("text"))).first()[0] < 2300
    )

    digests = index_by_id(digest_conversations(formatted_df), "conv_id")
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        assert digests[conv_id][1:5] == (
            len(turns),
            sha256(full_text),
            len(loss_text),
            sha256(loss_text),
        )


def test_is_whole_is_true_only_for_rows_with_a_complete_conversation(spark):
    turn_numbers = {
        1: [0, 3],
        2: [0, 4],
        3: [-1, 0],
        4: [0, None],
        5: [0, 1, 2],
        6: [4, 8],
    }
    rows = [
        (conv_id, turn, "user", "hi")
        for conv_id, turns in turn_numbers.items()
        for turn in turns
    ]
    formatted_df = format_conversations(
        make_plain_turns(spark, rows), section_turns=4, piece_chars=40
    )
    assert bag(formatted_df.select("conv_id", "is_whole")) == bag(
        [(1, True), *[(conv_id, False) for conv_id in range(2, 7)] * 2]
    )


def test_digest_does_not_shuffle_single_row_conversations(spark, tmp_path):
    rows = [(conv_id, turn, "user", "hi") for conv_id in range(200) for turn in (0, 1)]
    turns = make_plain_turns(spark, [*rows, (0, 5000, "assistant", "late")])
    format_conversations(turns).write.parquet(f"{tmp_path}/formatted")
    with work_done(spark) as metrics:
        digests = index_by_id(
            digest_conversations(spark.read.parquet(f"{tmp_path}/formatted")), "conv_id"
        )
    assert [digests[conv_id].n_turns for conv_id in range(200)] == [3, *[2] * 199]
    assert metrics["shuffled"] == 2


def test_counts_tokens_with_given_tokenizer(spark):
    turns = make_plain_turns(spark, [(1, 0, "user", "Hello, world!")])
    formatted_df = format_conversations(
        turns, tokenizer_path=resolve_tokenizer_path("word_bpe_49k.json")
    )
    assert formatted_df.first().n_tokens == 3 + 1 + 4


def test_empty_input(spark):
    assert (
        digest_conversations(
            format_conversations(make_plain_turns(spark, []))
        ).collect()
        == []
    )
