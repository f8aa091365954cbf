import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpusrank.llm import repeats
from corpusrank.llm.repeats import remove_repeats
from corpusrank.llm.suffixes import common_with_next, suffix_array
from tests.llm.samples import documents, prose


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(b"aab\x00\xff"), max_size=80).map(bytes))
def test_suffix_array_is_sorted(text):
    assert suffix_array(text, len(text) + 1).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_common_prefixes():
    text = b"abcdefghijklmnopqrst" * 2 + b"abcdefghijklXXXXXXXXXXXX"
    common = common_with_next(text, np.array([0, 20, 40]), 20)
    assert common.tolist() == [20, 8]


def plain(texts, length):
    texts = [(text or "").encode() for text in texts]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for doc_id, text in enumerate(texts):
        covered = [False] * len(text)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                covered[i : i + length] = [True] * length
        kept = bytes(b for b, gone in zip(text, covered) if not gone)
        stretches = sum(gone and (i == 0 or not covered[i - 1]) for i, gone in enumerate(covered))
        out.append((doc_id, len(text), sum(covered), stretches, hashlib.sha256(kept).hexdigest()))
    return out


def test_every_window_of_a_long_text_is_in_one_context(monkeypatch):
    monkeypatch.setattr(repeats, "BUFFER", 300)
    texts = [prose(1, 400).encode(), b"short", b"x" * 64, prose(2, 5).encode() * 30]
    windows = Counter()
    for joined, ends, numbers, offsets in repeats._batches_of_texts(texts, 64):
        assert len(joined) <= 300
        _, _, starts, counts = repeats.anchored_contexts(joined, ends, 64, 32)
        for start, count in zip(starts.tolist(), counts.tolist()):
            part = int(np.searchsorted(ends, start, side="right"))
            begin = int(ends[part - 1]) if part else 0
            windows.update((int(numbers[part]), start - begin + int(offsets[part]) + i) for i in range(count))
    assert windows == Counter((n, i) for n, text in enumerate(texts) for i in range(len(text) - 63))


@pytest.mark.parametrize("compared_in_task", [repeats.COMPARED_IN_TASK, 2])
def test_removal_matches_brute_force(spark, monkeypatch, compared_in_task):
    monkeypatch.setattr(repeats, "COMPARED_IN_TASK", compared_in_task)
    rng = random.Random(1)
    passages = [prose(i, 40) for i in range(4)]
    texts = [None, "", "short", "a" * 150, "é" * 90, prose(50, 900), prose(51, 30)]
    for i in range(40):
        parts = [prose(100 + i * 10 + j, rng.randint(1, 20)) for j in range(3)] + rng.sample(passages, rng.randint(0, 2))
        texts.append(" ".join(rng.sample(parts, len(parts))))
    near = texts[20]
    texts += [near, near[:100] + "#" + near[101:], near[5:], passages[0][:64], passages[0] + passages[0]]
    rows = remove_repeats(documents(spark, texts), length=64).collect()
    assert sorted(tuple(row)[:-1] for row in rows) == plain(texts, 64)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.text == text or row.n_removed
        if text.isascii():
            assert hashlib.sha256(row.text.encode()).hexdigest() == row.kept_sha256


def test_shared_text_shorter_than_a_passage_stays(spark):
    shared = prose(9, 200)[:300]
    texts = [prose(i, 150)[:500] + shared + prose(10 + i, 150)[:500] for i in range(2)]
    rows = remove_repeats(documents(spark, texts), length=400).collect()
    assert sorted((row.doc_id, row.n_removed, row.text) for row in rows) == [(0, 0, texts[0]), (1, 0, texts[1])]


def test_a_passage_that_many_different_texts_share(spark, monkeypatch):
    """Over the number of contexts of one anchor that a task compares by default."""
    passage = prose(1, 40)[:90]
    texts = [f"{i:05d} {passage} {i * 7919 % 100003:06d}" for i in range(repeats.COMPARED_IN_TASK + 500)]
    rows = remove_repeats(documents(spark, texts), length=64).collect()
    assert sorted(tuple(row)[:-1] for row in rows) == plain(texts, 64)


def test_no_documents(spark):
    assert remove_repeats(documents(spark, ["x"]).where("false")).count() == 0
