import random

from corpusrank.operators.misspellings import misspelled_titles
from tests.helpers import title_frame


def edits(a, b):
    """Fewest edits between two texts, by the full table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(titles):
    numbered = list(enumerate(titles, 1))
    found = [(i, a, j, b, edits(a, b)) for i, a in numbered for j, b in numbered if i < j]
    return sorted(row for row in found if 1 <= row[-1] <= 2)


def test_random_titles(spark):
    rng = random.Random(5)
    titles = ["".join(rng.choice("ab\u00e9\U0001d538_") for _ in range(rng.randint(0, 7))) for _ in range(120)]
    titles += ["a" * 250, "a" * 249, "ab" * 60, "ba" * 60, "Alps", "Apls", "alps", "Alps ", "Alps"]
    rows = sorted(map(tuple, misspelled_titles(title_frame(spark, titles)).collect()))
    assert rows == plain(titles)


def test_no_titles(spark):
    assert misspelled_titles(title_frame(spark, ["x"]).where("id < 0")).count() == 0
