import base64
import os
import subprocess
import sys
from pathlib import Path

import numpy as np
import tiktoken

from starmart.llm.bpe import PATTERN, RANKS_FILE, Tokenizer
from tests.llm.texts import SCHEMA, documents


def test_ids_equal_one_pass_and_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, "rb") as f:
        ranks = {base64.b64decode(t): int(i) for t, i in (line.split() for line in f)}
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = documents(150)
    rows.append((900, "they'll we've " * 400 + "<|endoftext|>" + "  \n  " * 300 + "1234567" * 90, "s", ""))
    for i, gap in enumerate(("\n\n", "\r\n", " \t", "\n\n\n")):  # the last white space before a word is a pre-token of its own
        rows.append((901 + i, "".join("word"[: 1 + k % 4] + gap for k in range(900)), "s", ""))
    docs = spark.createDataFrame(rows, SCHEMA)
    for chunk, overlap in ((1 << 16, 1 << 10), (257, 40), (64, 9)):  # runs longer than the overlap never resynchronise
        tokenizer = Tokenizer(spark, path, chunk, overlap)
        encoded = tokenizer.encode(docs)
        got = encoded.select("row.doc_id", "row.text", "ids", tokenizer.decode(encoded["ids"]).alias("decoded")).collect()
        assert len(got) == len(rows)
        for r in got:
            assert np.frombuffer(r.ids, "<u4").tolist() == plain.encode_ordinary(r.text or "")
            assert r.decoded.decode() == (r.text or "")


def test_empty_table(spark):
    assert Tokenizer(spark).encode(spark.createDataFrame([], SCHEMA)).count() == 0


def test_encoding_a_column_leaves_no_memory_behind():
    measured = r"""
import os, random, re
import pyarrow as pa
from starmart.llm.bpe import RANKS_FILE, encoding, packed_ids, read_ranks

def held():
    return int(re.search(r"RssAnon:\s+(\d+)", open("/proc/self/status").read())[1]) / 1024

encoder = encoding(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)))[0]
words = random.Random(3)
texts = pa.array([" ".join(str(words.random()) for _ in range(100)) for _ in range(8000)])
packed_ids(encoder, texts[:100])
before = held()
ids = packed_ids(encoder, texts)
size = ids.nbytes / 2**20
del ids
print(size, held() - before)
"""
    root = Path(__file__).parents[2]
    size, left = map(float, subprocess.check_output([sys.executable, "-c", measured], text=True, cwd=root).split())
    assert size > 20
    assert left < size / 4
