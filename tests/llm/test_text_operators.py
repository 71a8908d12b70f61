"""Operators on texts against plain versions, round trips and held-out rows.

Texts, personal data, credentials and insults in these tests are made up.
"""

from __future__ import annotations

import bisect
import hashlib
import random
import re
import struct
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotelake.llm import fingerprints, language, licenses, mixing, packing, pii, sketches, toxicity
from quotelake.llm.networks import Recurrent, sigmoid
from quotelake.llm.tokens import Encoder, tokenizer_path

DOCS = "doc_id long, text string, source string, fingerprint string"
WORDS = [a + b + c for a in ("lo", "mi", "ra", "ten", "so") for b in ("ka", "ne", "vi") for c in ("", "r", "st", "nu")]
# A clash of column names, nulls, empty and repeated texts and one long word.
ODD = [(1, None, None, "x"), (2, "", "b", "x"), (3, " \n\t ", None, None), (4, "a" * 50_000, "a", "x"), (5, "same text", "a", "x"), (6, "same text", "a", "x")]


def prose(seed, words=80):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [(10 + i, prose(i // 2) + (" end" if i % 2 else ""), "ab"[i % 2], "x") for i in range(60)]
    return spark.createDataFrame(ODD + texts, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_mix_meets_targets_and_is_repeatable(docs):
    got = mixing.mix(docs).collect()
    again = {r.doc_id: r.taken for r in mixing.mix(docs.repartition(5)).collect()}
    assert {r.doc_id: r.taken for r in got} == again
    assert all(r.taken <= 3 * r.size for r in got)
    for name in "ab":
        own = [r for r, d in zip(sorted(got, key=lambda r: r.doc_id), sorted(docs.collect(), key=lambda d: d.doc_id)) if d.source == name]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 41, name
    assert all(r.copies <= 3 for r in got)
    assert mixing.taken_documents(docs).count() == sum(r.copies for r in got)


def test_packing_round_trip(docs, tmp_path):
    path = tokenizer_path()
    plain = Tokenizer.from_file(path)
    capacity = 64
    pieces = packing.token_pieces(docs, path, capacity=capacity)
    got = packing.pack(pieces, [F.col("doc_id"), F.col("piece")], capacity).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for doc_id, text in texts.items():
        own = sorted((r for r in got if r.doc_id == doc_id), key=lambda r: r.piece)
        ids = [i for r in own for i in struct.unpack(f"<{r.length}I", bytes(r.ids))]
        assert ids == [*plain.encode(text, add_special_tokens=False).ids, 0]
        assert all(r.length == capacity for r in own[1:])
    for sequence in {r.sequence_id for r in got}:
        place = 0
        for r in sorted((r for r in got if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == place
            place += r.length
        assert place <= capacity


def plain_best_fit(lengths, capacity):
    """How many sequences a best fit of one piece at a time opens."""
    gaps, opened = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(gaps, length)
        if at == len(gaps):
            opened += 1
            gap = capacity
        else:
            gap = gaps.pop(at)
        bisect.insort(gaps, gap - length)
    return opened


@pytest.mark.parametrize("kind", ["mixed", "short", "one length", "over half", "hot"])
def test_packing_needs_hardly_more_sequences_than_plain_best_fit(spark, kind):
    source, capacity = random.Random(7), 256
    lengths = {
        "mixed": [min(capacity, 1 + int(source.expovariate(1 / 60))) for _ in range(2000)],
        "short": [source.randint(1, 5) for _ in range(3000)],
        "one length": [100] * 501,
        "over half": [source.randint(129, 256) for _ in range(300)],
        "hot": [capacity] * 700 + [1] * 700 + [source.randint(1, 256) for _ in range(700)],
    }[kind]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length int")
    got = packing.pack(pieces, [F.col("doc_id")], capacity).collect()
    assert sorted((r.doc_id, r.length) for r in got) == list(enumerate(lengths))
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= capacity
    assert len(ends) <= 1.01 * plain_best_fit(lengths, capacity) + 1


def test_pieces_keep_columns_of_any_name(spark):
    pieces = spark.createDataFrame([(i, 3, i, "x", 7) for i in range(5)], "doc_id long, length int, rank long, place string, first_rank int")
    got = packing.pack(pieces, [F.col("doc_id")], 6).collect()
    assert sorted((r.rank, r.place, r.first_rank) for r in got) == [(i, "x", 7) for i in range(5)]
    assert len({r.sequence_id for r in got}) == 3


@pytest.mark.parametrize("text", ["a  b", " \n x", "it's  'll don't", "a<|endoftext|>  b", "\x1c a\x1cb", "x²3 a²", "naïveΩmega αβγ,δ", "　　x", "12 345  6,7!?  .."])
def test_remembered_stretches_keep_the_tokenizers_ids(text):
    encoder = Encoder(tokenizer_path())
    assert list(struct.unpack(f"<{len(encoder.encode(text)) // 4}I", encoder.encode(text))) == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_personal_data_by_form_matches_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    source = random.Random(1)
    for _ in range(20_000):
        text = "".join(source.choices(["a", "b.c", "@", ".", "1", "300", "255.", "+", " ", "%", "é", "00"], k=12))
        want = [("email", *m.span()) for m in email.finditer(text)]
        want += [("ip", *m.span()) for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [tuple(s) for s in pii.find_personal_data(text) if s.kind in ("email", "ip")] == want, text


def test_contexts_of_known_identifiers_find_unseen_ones(spark):
    texts = [(i, f"{prose(i, 5)} write to me{i}@mail.example.com {prose(i, 5)}", None, None) for i in range(30)]
    docs = spark.createDataFrame([*texts, (99, "please write to agent-7731 now", None, None), (100, "room 7731", None, None)], DOCS)
    found = {r.doc_id: r.spans for r in pii.personal_data(docs).collect()}
    assert found[99] == "identifier:16:26"
    assert found[100] == ""
    masked = {r.doc_id: r.text for r in pii.without_personal_data(docs).collect()}
    assert masked[99] == "please write to [identifier] now"
    assert "@" not in masked[3]


def test_trust_passes_along_any_number_of_contexts(spark):
    # Each pattern shares its values with the next; only the first holds known ones.
    places = [(0, i, True) for i in range(200)]
    for step in range(8):
        places += [(pattern, 1000 * (step + 1) + i, False) for pattern in (step, step + 1) for i in range(60 if step else 9)]
    known = [(pattern, 50_000 + 1000 * pattern + i, True) for pattern in range(1, 9) for i in range(4)]
    got = pii.trusted_patterns(spark.createDataFrame([*places, *known], "pattern long, instance long, seed boolean"))
    assert 0 in {r.pattern for r in got.collect()}


def test_personal_data_is_masked_beside_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "call +1 555 0100 200", "x")], "doc_id long, text string, of string")
    assert [tuple(r) for r in pii.without_personal_data(docs).collect()] == [(1, "call [phone]", "x")]


def test_contexts_count_by_what_other_contexts_tell(spark):
    # Pattern 1 has 100 seeds and 190 other values that stand nowhere else.
    places = [(1, i, i < 100) for i in range(290)]
    # Pattern 2 has 200 seeds and 9 other values, all that pattern 3 has; pattern 4 has 9 that stand in a weak pattern too.
    places += [(2, 1000 + i, i < 200) for i in range(218)] + [(3, 1200 + i, False) for i in range(9)]
    places += [(4, 1209 + i, False) for i in range(9)] + [(10 + i, 1209 + i, False) for i in range(9)]
    got = pii.trusted_patterns(spark.createDataFrame(places, "pattern long, instance long, seed boolean"))
    assert sorted(r.pattern for r in got.collect()) == [2, 3]


def test_subtracted_sketches_give_back_the_difference():
    source = np.random.default_rng(0)
    left = [source.integers(0, 1 << 63, n).astype(np.uint64) for n in (0, 5, 400, 3)]
    right = [left[0], np.append(left[1][1:], np.uint64(7)), source.integers(0, 1 << 63, 300).astype(np.uint64), left[3]]
    first = fingerprints.sketched(left).minus(fingerprints.sketched(right))
    for a, b, found in zip(left, right, sketches.differences(left, right, first)):
        assert set(found.tolist()) == set(a.tolist()) ^ set(b.tolist())


def test_version_fingerprints_follow_the_order_of_keys(docs):
    rows = sorted(docs.collect(), key=lambda r: r.doc_id)
    got = {r.doc_id: r for r in fingerprints.version_fingerprints(docs).collect()}
    assert len(got) == len(rows)
    assert got[5].fingerprint == got[6].fingerprint and got[5].near_next == 1
    text, following = rows[20].text, rows[21].text
    quarter = len(text) // 4
    assert got[rows[20].doc_id].edited_sha256 == hashlib.sha256((text[: len(text) - quarter] + following[:quarter]).encode()).hexdigest()


def test_license_notices_match_a_plain_comparison(spark):
    lines = ["Released under the MIT License.", "released  under the mit license", "Released under the moon", "This work is licensed under the GNU General Public License, version 3.", ""]
    docs = spark.createDataFrame([(1, "\n".join(lines), None, None), *((k + 10, t, s, f) for k, t, s, f in ODD)], DOCS)
    got = {(r.line, r.license) for r in licenses.license_notices(docs).collect()}
    assert got == {(0, "MIT"), (1, "MIT"), (3, "GPL-3.0")}


@pytest.mark.parametrize("notice, license", [
    ("Licensed under the Apache License, Version 1.1.", None), ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
    ("This work is licensed under the GNU General Public License, version 1.", None), ("This work is licensed under the GNU General Public License.", None),
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
    ("This work is licensed under the GNU Lesser General Public License, version 2.1.", None), ("Licensed under CC BY-NC-SA 4.0.", None), ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    ("This work is licensed under a Creative Commons Attribution 3.0 International License.", None),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", None),
])
def test_other_versions_and_families_are_other_licenses(spark, notice, license):
    got = licenses.license_notices(spark.createDataFrame([(1, notice, None, None)], DOCS)).collect()
    assert [r.license for r in got] == ([license] if license else [])


def test_license_notices_wrapped_or_inside_a_paragraph_are_found(spark):
    wordings = [(name, wording) for name, wording in licenses.TEMPLATES if len(wording) > 100]
    wrapped = [(i, f"{prose(i, 9)}\n\n# {textwrap.fill(wording, 76)}\n{prose(-i, 9)}", None, None) for i, (_, wording) in enumerate(wordings)]
    inside = (99, f"{prose(1, 9)}. Released under the MIT License. {prose(2, 9)}.\n{prose(3, 9)} Licensed under CC BY-SA 4.0. Licensed under the BSD 2-Clause License.", None, None)
    got = [(r.doc_id, r.line, r.license, r.notice) for r in licenses.license_notices(spark.createDataFrame([*wrapped, inside], DOCS)).collect()]
    want = [(i, 2, name, textwrap.fill(wording, 76)) for i, (name, wording) in enumerate(wordings)]
    want += [(99, 0, "MIT", "Released under the MIT License."), (99, 1, "CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."), (99, 1, "BSD-2-Clause", "Licensed under the BSD 2-Clause License.")]
    assert sorted(got) == sorted(want)


def test_languages_of_held_out_documents(spark):
    words = {"one": ["the", "thing", "andor"], "two": ["el", "niño", "casa"]}
    rows = [(i, " ".join(random.Random(i).choices(words[name], k=12)), name, None) for i in range(80) for name in [("one", "two")[i % 2]]]
    docs = spark.createDataFrame(rows, DOCS)
    model = language.learn_languages(docs.where("doc_id < 60"), language="source")
    extra = spark.createDataFrame([(100, None, None, None), (101, "12 !", None, None), (102, "niñita", None, None)], DOCS)
    got = {r.doc_id: r.lang_pred for r in language.predict_languages(docs.union(extra), model).collect()}
    assert all(got[i] == ("one", "two")[i % 2] for i in range(80))
    assert (got[100], got[101], got[102]) == ("und", "und", "two")


def test_languages_whose_words_never_repeat_are_told_apart(spark):
    source = random.Random(1)
    rows = [(i, " ".join("".join(source.choices(["bdgkt", "mnrlw"][i % 2], k=9)) for _ in range(6)), "ab"[i % 2], None) for i in range(60)]
    docs = spark.createDataFrame(rows, DOCS)
    model = language.learn_languages(docs.where("doc_id < 40"), language="source")
    assert not model.words
    assert all(r.lang_pred == "ab"[r.doc_id % 2] for r in language.predict_languages(docs, model).collect())


def test_toxic_documents_are_found_by_their_words_and_parts(spark):
    rows = [(prose(i, 120) + (f" grumpf{WORDS[i % 60]} " + prose(-i, 60) if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(600)]
    model = toxicity.learn_toxicity(rows[:400])
    docs = spark.createDataFrame([(i, text, None, None) for i, (text, _) in enumerate(rows[400:])], DOCS)
    got = {r.doc_id: r.score >= 0.5 for r in toxicity.score_toxicity(docs, model).collect()}
    assert np.mean([got[i] == bool(label) for i, (_, label) in enumerate(rows[400:])]) > 0.97
    assert toxicity.without_toxic(docs, model).count() == sum(not x for x in got.values())


def test_recurrent_slopes_match_small_steps():
    source, network = np.random.default_rng(0), Recurrent(3, 4)
    x, mask = source.standard_normal((5, 6, 3)), np.arange(6) < np.array([1, 3, 6, 6, 2])[:, None]
    y, importance = np.array([0.0, 1, 1, 0, 1]), np.ones(5)
    network.weights = {k: w.astype(float) for k, w in network.weights.items()}
    slopes = network.gradient(x, mask, y, importance)

    def loss():
        p = sigmoid(network.logits(network.project(x), mask))
        return -(y * np.log(p) + (1 - y) * np.log(1 - p)).mean()

    for name, weight in network.weights.items():
        at = (0,) * weight.ndim
        middle = weight[at]
        weight[at] = middle + 1e-2
        above = loss()
        weight[at] = middle - 1e-2
        below = loss()
        weight[at] = middle
        assert slopes[name][at] == pytest.approx((above - below) / 2e-2, abs=1e-4)
