import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cellcensus.llm import packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@settings(max_examples=300, deadline=None)
@given(text=st.lists(st.sampled_from([*" \n\tab'sZ1é ,.|<>漢", packing.SPECIAL]), max_size=40).map("".join))
def test_word_cache_gives_the_ids_of_the_whole_text(tokenizer, text):
    ids = np.frombuffer(packing._cache(VOCABULARY).encode(text), "<u4").tolist()
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_special_text_is_one_token(tokenizer):
    text = "one <|endoftext|> two<|endoftext|>"
    ids = np.frombuffer(packing._cache(VOCABULARY).encode(text), "<u4").tolist()
    assert ids.count(50256) == 2
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("n", [1, 40, 5000])
def test_patterns_hold_all_pieces(n):
    rng = random.Random(n)
    demand = Counter(min(64, max(1, int(rng.lognormvariate(2.5, 1)))) for _ in range(n))
    patterns = packing.cutting_patterns(demand, 64)
    room = Counter()
    for times, pattern in patterns:
        assert sum(size * count for size, count in pattern.items()) <= 64
        for size, count in pattern.items():
            room[size] += times * count
    assert all(room[size] >= count for size, count in demand.items())
    least = -(-sum(size * count for size, count in demand.items()) // 64)
    assert sum(times for times, _ in patterns) <= least * 1.01 + 5


def test_documents_are_packed_whole(spark, tokenizer):
    rng = random.Random(1)
    texts = [None, "", "one", "a  b \n c ", "<|endoftext|> is text"]
    texts += [" ".join(rng.choice(["the", "of", "ands", "x1"]) for _ in range(rng.randint(1, 900))) for _ in range(200)]
    texts += ["word " * 9000] + ["same text"] * 50
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, offset string")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, VOCABULARY).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert len(pieces) == len(texts)
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for members in sequences.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048
    tokens = sum(r.length for members in sequences.values() for r in members)
    assert len(sequences) <= tokens / 2048 * 1.05 + 2
    assert packing.pack_documents(docs.limit(0), VOCABULARY).count() == 0
