"""Byte-level BPE against an established encoder. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

from vaultline.llm.byte_pairs import SPLIT, BytePairs, decode_documents, encode_documents, read_ranks, tokens_report


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def expected(ranks):
    import tiktoken
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def merge_pairs(raw: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Plain pairwise merging, the lowest rank first and from left to right."""
    parts = [raw[i:i + 1] for i in range(len(raw))]
    while len(parts) > 1 and raw not in ranks:
        rank, at = min((ranks.get(a + b, 1 << 40), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == 1 << 40:
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[raw]] if raw in ranks else [ranks[p] for p in parts]


def test_a_small_vocabulary_merges_like_pair_by_pair():
    rng = random.Random(5)
    for _ in range(30):
        ranks = {bytes([i]): i for i in range(256)}
        while len(ranks) < 290:     # grow a vocabulary as training would, from pairs of known tokens
            text = bytes(rng.choices(b"abc", k=12))
            ids = merge_pairs(text, ranks)
            back = {i: t for t, i in ranks.items()}
            if len(ids) > 1:
                ranks.setdefault(back[ids[0]] + back[ids[1]], len(ranks))
        coder = BytePairs(ranks)
        for _ in range(100):
            raw = bytes(rng.choices(b"abc", k=rng.randint(1, 25)))
            assert coder.encode_piece(raw) == merge_pairs(raw, ranks), raw


def test_ids_equal_the_established_encoder(ranks, expected):
    coder, rng = BytePairs(ranks), random.Random(3)
    tokens = [t.decode("utf-8", "ignore") for t in ranks]
    for k in range(3000):
        text = ("".join(rng.choices(tokens, k=rng.randint(1, 8))) if k % 2 else
                "".join(rng.choices("aeinost hl'\n\té中文1!<|>", k=rng.randint(1, 60))))
        assert np.frombuffer(coder.encode(text), np.int32).tolist() == expected(text), text


def test_documents_survive_the_round_trip(spark, ranks, expected):
    texts = [None, "", " ", "Don't  stop\r\n\n", "<|endoftext|>", "ab" * 30_000, "naïve 中文 \U0001f600‍", "same", "same"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, tokens int")
    rows = {r["doc_id"]: r for r in decode_documents(encode_documents(docs, ranks), ranks).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert rows[i]["tokens"] == expected(text or "") and bytes(rows[i]["decoded"]) == (text or "").encode()
    report = {r["doc_id"]: r for r in tokens_report(docs, ranks).collect()}
    ids = expected(texts[3])
    assert report[3]["n_tokens"] == len(ids) and report[0]["n_tokens"] == 0
    assert report[3]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert report[3]["decoded_sha256"] == hashlib.sha256(texts[3].encode()).hexdigest()
    assert encode_documents(docs.limit(0), ranks).count() == 0
