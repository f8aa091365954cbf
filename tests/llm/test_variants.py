import random
import re
import zlib
from collections import Counter

import numpy as np

from corpusrank.llm import variants
from corpusrank.llm.variants import spelling_variants
from corpusrank.llm.vocabulary_index import VocabularyIndex


def edits(word, letters):
    """Every string one edit away."""
    cuts = range(len(word) + 1)
    near = {word[:i] + word[i + 1 :] for i in cuts[:-1]}
    near |= {word[:i] + c + word[i + 1 :] for i in cuts[:-1] for c in letters}
    near |= {word[:i] + c + word[i:] for i in cuts for c in letters}
    return near - {word}


def plain(rows, one_in):
    """The same groups by trying every edit of every word."""
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            checksum = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if one_in and checksum % one_in == 0:
                run = run[: checksum % len(run)] + run[checksum % len(run) + 1 :]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    letters = set("".join(words))
    forms, out = {}, []
    for word, n in words.items():
        near = sorted((w for w in edits(word, letters) if w in words), key=lambda w: (-words[w], w))
        forms[word] = (near[0] if near and words[near[0]] >= 2 * n else None, len(near))
    for word, n in words.items():
        form, root = forms[word][0], word
        while forms[root][0]:
            root = forms[root][0]
        out.append((word, form, root, n, forms[word][1], words.get(form)))
    return sorted(out, key=repr)


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, word string")


def sample(seed, texts):
    """Invented words that often differ by one letter."""
    rng = random.Random(seed)
    stems = ["".join(rng.choices("abÀéñ", k=rng.randint(4, 9))) for _ in range(60)] + ["aaaaa", "aaaaaa", "aaaaaaa", "banana"]
    rows = []
    for i in range(texts):
        words = []
        for _ in range(rng.randint(0, 120)):
            word = stems[int(len(stems) * rng.random() ** 3)]
            at = rng.randint(0, len(word))
            words.append(rng.choice([word, word, word.upper(), word[:at] + word[at + 1 :], word[:at] + "b" + word[at:]]))
        rows.append((i, rng.choice([" ", "-", "1"]).join(words)))
    return rows


def test_groups_equal_those_of_all_edits(spark, monkeypatch):
    rows = sample(5, 150) + [(None, "banana banana banana banan"), (7, None), (8, ""), (9, "q" * 3000 + " " + "q" * 3001), (9, "")]
    rows += [(i, "q" * 3000 + " " + "q" * 3001) for i in range(10, 13)]
    for letters in (1 << 20, 2000):
        monkeypatch.setattr(variants, "LETTERS_INDEXED", letters)
        got = spelling_variants(documents(spark, rows), one_in=7).collect()
        assert sorted(map(tuple, got), key=repr) == plain(rows, 7)
    assert max(row.n_near for row in got) > 5 and any(row.form and row.root != row.form for row in got)


def test_each_near_word_is_found_by_one_search():
    rng = random.Random(1)
    words = sorted({"".join(rng.choices("aab", k=rng.randint(5, 8))) for _ in range(300)})
    index, numbers = VocabularyIndex(words), np.arange(len(words))
    found = [pair for right in (0, 1) for pair in zip(*map(np.ndarray.tolist, index.one_edit_away(numbers, right)))]
    near = {(i, words.index(w)) for i, word in enumerate(words) for w in edits(word, "ab") if w in words}
    assert len(found) == len(set(found)) and set(found) == near


def test_no_words(spark):
    assert spelling_variants(documents(spark, [(1, "a b c"), (2, None)])).count() == 0
    assert spelling_variants(documents(spark, []).where("false")).count() == 0
