import subprocess
import sys

from streamtally.llm.common.tokenizing import (
    broadcast_tokenizer,
    resolve_tokenizer_path,
)

LOAD_AND_ENCODE_SCRIPT = """
import pickle, sys, pyarrow
sys.modules["streamtally"] = None
with open(sys.argv[1], "rb") as file:
    print(len(pickle.load(file).encode(pyarrow.array(["Hello, world!"])).ids))
"""


def test_broadcast_tokenizer_works_when_package_is_not_importable(spark):
    broadcast = broadcast_tokenizer(spark, resolve_tokenizer_path("word_bpe_49k.json"))
    assert (
        int(
            subprocess.check_output(
                [sys.executable, "-c", LOAD_AND_ENCODE_SCRIPT, broadcast._path]
            )
        )
        == 4
    )
