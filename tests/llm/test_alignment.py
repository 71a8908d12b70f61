"""Aligned tokens against a plain comparison of where tokens end."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quotelake.llm import alignment
from quotelake.llm.tokens import _byte_characters, tokenizer_path

TEXTS = [
    None, "", " ", "plain words, and more.", "plain words, and more.", "  two  spaces \n\ttabs\r\n", "naïve Ωmega 漢字 🙂 é", "<s> [INST] <|endoftext|> </s>",
    "a▁b is written with the mark that pieces use for spaces", "x" * 5000, "1234567 89.01", "\0 and \x7f", "ok " * 3000,
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, a long, groups string")


@lru_cache
def tokenizers():
    a = Tokenizer.from_file(tokenizer_path())
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))


def plain_groups(text):
    """(A ids, B ids) of each group; none where a tokenizer changes the text."""
    a, b = tokenizers()
    byte = _byte_characters()
    sides = [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(f" {text}", add_special_tokens=False).ids]
    other = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i in b.encode(text) for p in [b.id_to_piece(i)]]
    if not text or any(b"".join(t for _, t in side) != f" {text}".encode() for side in (sides, other)):
        return []
    ends = [{}, {}]
    for found, side in zip(ends, (sides, other)):
        at = 0
        for i, token in side:
            at += len(token)
            found[at] = i
    shared, start, groups = sorted(set(ends[0]) & set(ends[1])), 0, []
    for end in shared:
        groups.append(tuple([i for at, i in found.items() if start < at <= end] for found in ends))
        start = end
    return groups


def test_groups_and_links_match_plain_comparison(docs):
    path, pieces = tokenizer_path(), tokenizer_path("piece_bpe_32k.model")
    want = {i: plain_groups(t or "") for i, t in enumerate(TEXTS)}
    links = Counter((a[-1], b[-1]) for groups in want.values() for a, b in groups)
    highest = Counter()
    for (_, b), n in links.items():
        highest[b] = max(highest[b], n)
    size = SentencePieceProcessor(model_file=pieces).get_piece_size()
    got = {r.doc_id: r for r in alignment.link_weights(alignment.token_groups(docs, path, pieces), size).collect()}
    assert set(got) == set(want)
    assert not want[8] and want[7]
    for i, groups in want.items():
        own = [links[a[-1], b[-1]] for a, b in groups]
        assert got[i].groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert (got[i].a, got[i].b, got[i].shared) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        assert (got[i].total, got[i].best) == (sum(own), sum(n == highest[b[-1]] for n, (_, b) in zip(own, groups)))


def test_registered_columns_hold_the_digest_of_the_groups(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in alignment.aligned_documents(spark, str(tmp_path)).collect()}
    groups = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in plain_groups(TEXTS[3]))
    assert got[3].groups_sha256 == got[4].groups_sha256 == hashlib.sha256(groups.encode()).hexdigest()
    assert [tuple(got[i])[1:] for i in (0, 1, 8)] == [(0, 0, 0, 0, 0, 0, "")] * 3
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert alignment.aligned_documents(spark, f"{tmp_path}/none").count() == 0


@pytest.mark.parametrize("work", [1, 2, 7, 1000])
def test_pieces_of_a_merge_are_even_and_lose_nothing(work):
    source = random.Random(work)
    for size_a, size_b in [(0, 0), (0, 9), (40, 3), (60, 60)]:
        a, b = (np.array(sorted(source.sample(range(100), n)), np.int64) for n in (size_a, size_b))
        at_a, at_b = alignment.overlaps(a, b, work)
        assert a[at_a].tolist() == b[at_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
        cuts = alignment.diagonal_cuts(a, b, work)
        assert max(np.diff(cuts[0]) + np.diff(cuts[1]), default=0) <= work + 1
