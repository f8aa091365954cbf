"""Small document and page tables. All texts, keys and passwords in these tests are made up."""

import random


def documents(spark, texts, sources=None):
    """A document table with a clashing extra column; ids count from 0."""
    rows = [
        (i, text, "en", (sources or ["a"] * len(texts))[i], None if text is None else len(text), "kept as it is")
        for i, text in enumerate(texts)
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string"
    return spark.createDataFrame(rows, schema)


def prose(seed, words):
    """Invented words without meaning."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "ru", "sta", "ve", "tor", "é", "un"]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


def collected(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)
