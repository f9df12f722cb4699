import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from streamtally.llm.common.tokenizing import TextEncoder, resolve_tokenizer_path
from streamtally.llm.token_files import read_documents, read_range, write_tokens
from tests.llm.support import documents, random_text
from tests.support import create_df, setting

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *"aJİΣ1.,' \n\x0b\x1c\x00\x85\xa0\u0301\u030c\u2003😀",
    "'s",
    "<|endoftext|>",
    "</w>",
]


@pytest.fixture(scope="module", params=[WORD_LEVEL, BYTE_LEVEL])
def encoders(request):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(request.param))
    return tokenizer, TextEncoder(tokenizer.to_str(), memory_bytes=2000)


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(encoders, texts):
    tokenizer, encoder = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [
        ids[start:end].tolist()
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_word_boundaries_match_tokenizer_across_code_points(encoders):
    tokenizer, encoder = encoders
    texts = [f"{char} a{char}Z J{char}. {char}s," for char in map(chr, range(0x600))]
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_token_ids_round_trip_in_order_by_document_and_by_range(spark, tmp_path):
    rows = [(doc_id, random_text(doc_id % 90, doc_id)) for doc_id in range(-20, 400)]
    rows += [
        (400, None),
        (401, random_text(30_000, 1)),
        (402, "Twice!"),
        (402, "Twice!"),
        (None, "last"),
    ]
    docs = create_df(spark, rows, "doc_id bigint, text string").withColumn(
        "tie_break", lit(1)
    )
    path = str(tmp_path / "tokens")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        write_tokens(
            docs.repartition(4), path, resolve_tokenizer_path(WORD_LEVEL), 70_000, 5000
        )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_LEVEL))
    token_stream = []
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 70_000]
        expected.append((doc_id, len(token_stream), len(ids), ids))
        token_stream += ids
    actual = read_documents(spark, path).orderBy("start").collect()
    assert [(*row[:3], unpack_token_ids(row.ids)) for row in actual] == expected
    assert len(list(tmp_path.glob("tokens/blocks/shard=*"))) > 1

    parts = sorted(read_range(spark, path, 777, 90_000).collect())
    assert [
        token for part in parts for token in unpack_token_ids(part.ids)
    ] == token_stream[777:90_000]


def test_rejects_corrupt_block_and_existing_output_dir(spark, tmp_path):
    docs = documents(spark, [random_text(300, 1)])
    path = str(tmp_path / "tokens")
    write_tokens(docs, path, resolve_tokenizer_path(BYTE_LEVEL), 2)
    with pytest.raises(FileExistsError):
        write_tokens(docs, path, resolve_tokenizer_path(BYTE_LEVEL), 2)

    # Simulate corruption by writing a copy of the block with its `words` payload reversed.
    [block_file] = tmp_path.glob("tokens/blocks/*/*.parquet")
    [block] = pq.ParquetFile(block_file).read().to_pylist()
    corrupt_table = pa.Table.from_pylist([block | {"words": block["words"][::-1]}])
    pq.write_table(corrupt_table, block_file.with_name("damaged.parquet"))
    with pytest.raises(PythonException, match="checksum"):
        read_documents(spark, path).collect()


def test_empty_input(spark, tmp_path):
    write_tokens(
        documents(spark, []),
        str(tmp_path / "tokens"),
        resolve_tokenizer_path(WORD_LEVEL),
        2,
    )
    assert read_documents(spark, str(tmp_path / "tokens")).collect() == []
