import random
import re
from collections import Counter

from corpusrank.llm import phrase_trie, phrases
from corpusrank.llm.phrases import phrase_table


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def plain(rows, least=30, covered=80, most=2000):
    """The same table by counting everything in memory."""
    counts, totals, out = {}, Counter(), []
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered(text or "")):
            words = tuple(re.findall("[^ \t]+", piece))
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                found.update(words[i : i + size] for i in range(len(words) - size + 1))
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        scored = []
        for phrase, a in frequent.items():
            around = [b for p, b in frequent.items() if len(p) > len(phrase) and f" {' '.join(phrase)} " in f" {' '.join(p)} "]
            if any(100 * b >= covered * a for b in around):
                continue
            cuts = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def table(spark, rows):
    return spark.createDataFrame([(t, l, 7) for l, t in rows], "text string, lang string, n int")


def sample(seed, texts):
    rng = random.Random(seed)
    words = ["the", "The", "of", "river", "Éa", "éa", "x-ray", "wind", "#", "mill", "a"]
    fixed = ["strong river wind", "mill of the river", "éa éa", "x-ray, the", "wind\tmill\nof"]
    rows = []
    for _ in range(texts):
        parts = [rng.choice(words) if rng.random() < 0.7 else rng.choice(fixed) for _ in range(rng.randint(0, 60))]
        rows.append((rng.choice(["en", "fr", None]), "".join(p + rng.choice([" ", " ", " ", ". ", "  "]) for p in parts)))
    return rows


def test_table_equals_a_plain_count(spark):
    rows = sample(1, 300) + [("en", None), ("en", ""), ("fr", " . ,\n"), ("de", "short text"), ("en", "long " * 30000)]
    got = sorted(tuple(r) for r in phrase_table(table(spark, rows)).collect())
    assert got == plain(rows) and len({r[0] for r in got}) == 3
    assert sorted(tuple(r) for r in phrase_table(table(spark, rows), most=3).collect()) == plain(rows, most=3)


def test_counts_survive_bursts_spills_and_a_full_dictionary(spark, monkeypatch):
    rows = sample(2, 60)
    kept = [(2, 1), (3, 1)]
    expected = Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered(text)):
            words = piece.split()
            expected.update((lang or "und", " ".join(words[i : i + n])) for n, _ in kept for i in range(len(words) - n + 1))
    trie = phrase_trie.PhraseTrie()
    monkeypatch.setattr(phrase_trie, "BURST_AT", 3)
    monkeypatch.setattr(phrases, "BYTES_AT_ONCE", 300)
    numbers, got = phrases.WordNumbers(None), Counter()

    def spill(down_to):
        found, counts = trie.spilled(down_to)
        firsts = [int(found[0, 0])] if len(found) else []
        firsts += [int(b[0]) for a, b in zip(found, found[1:]) if a[0] != b[0]]
        assert len(firsts) == len(set(firsts))
        for first in firsts:
            subtree = found[found[:, 0] == first].tolist()
            assert subtree == sorted(subtree)
        for row in phrases._sorted_run(numbers, found, counts).to_pylist():
            got[row["lang"], f"{row['prefix']} {row['last']}".strip()] += row["n"]

    import numpy as np

    for turn, (lang, words) in enumerate(phrases._pieces((lang or "und", text) for lang, text in rows)):
        ids = np.array([numbers[lang][word] for word in words], dtype=np.int64)
        for size, _ in kept:
            trie.add(phrases.phrases_of(ids, np.array(numbers.hashes, dtype=np.uint64), size, None))
        if trie.entries > 100:
            spill(50)
            assert trie.entries <= 50
        if turn % 7 == 6:
            spill(0)
            numbers.clear()
    spill(0)
    assert got == expected


def test_large_counts_keep_their_digits(spark):
    rows = [("en", "a", 3 * 10**18), ("en", "b", 3 * 10**18 + 7), ("en", "a b", 2 * 10**18 + 1)]
    scored = phrases.scored_phrases(spark.createDataFrame(rows, "lang string, phrase string, n bigint")).first()
    assert scored.score == 2000000 * (2 * 10**18 + 1) // (6 * 10**18 + 7)


def test_no_documents(spark):
    assert phrase_table(table(spark, []).where("false")).count() == 0
