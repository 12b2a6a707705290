"""Token ids against those of the tiktoken library; decoding gives the texts back."""

import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from rows import ODD, documents, prose

from revstar.llm.byte_bpe import PRE_TOKENS, ByteBPE, decode_ids, encode_texts, read_ranks


@pytest.fixture(scope="module")
def rank_file():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(rank_file):
    return tiktoken.Encoding("own", pat_str=PRE_TOKENS, mergeable_ranks=ByteBPE(rank_file).ranks, special_tokens={})


def _encode(coder, texts):
    ids, counts = coder.encode(texts)
    return [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]


def test_ids_are_those_of_the_library(rank_file, library):
    coder, r = ByteBPE(rank_file), random.Random(4)
    texts = [prose(i) for i in range(50)] + ["<|endoftext|>", "it's we'LL\r\n\n  x   é　", "=" * 5000 + "ab" * 3000]
    texts += ["".join(r.choice("aabxyz'st .,\n\t19é　ñ😀") for _ in range(r.randrange(90))) for _ in range(2000)]
    for text, ids in zip(texts, _encode(coder, texts), strict=True):
        assert ids == library.encode_ordinary(text) and coder.decode(np.array(ids, int)).decode() == text


def test_ranks_in_no_merge_order():
    """Made-up ranks by which a merge often makes a pair that comes before those still waiting."""
    r = random.Random(8)
    for _ in range(60):
        tokens = {"".join(r.choice("abc") for _ in range(r.randrange(2, 6))).encode() for _ in range(25)}
        table = [bytes([i]) for i in range(256)] + r.sample(sorted(tokens), len(tokens))
        coder = ByteBPE(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(table)))
        plain = tiktoken.Encoding("own", pat_str=PRE_TOKENS, mergeable_ranks=coder.ranks, special_tokens={})
        texts = ["".join(r.choice("abc") for _ in range(r.randrange(1, 40))) for _ in range(60)]
        assert _encode(coder, texts) == [plain.encode_ordinary(t) for t in texts]


def test_tables_there_and_back(spark, rank_file, library):
    texts = [*ODD, prose(1), "y" * 100_000]
    encoded = encode_texts(documents(spark, texts), rank_file)
    for row in decode_ids(encoded, rank_file).collect():
        text = texts[row.doc_id] or ""
        assert bytes(row.decoded).decode() == text and row.ids == library.encode_ordinary(text)
    assert decode_ids(encode_texts(documents(spark, ["a"]).limit(0), rank_file), rank_file).count() == 0
    nothing = spark.createDataFrame([(1, None)], "doc_id long, ids array<int>")
    assert bytes(decode_ids(nothing, rank_file).first().decoded) == b""
