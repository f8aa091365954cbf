"""Quality rules for documents: simple text statistics, and lines that too many documents of a host share."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusrank.llm.repeats import join_counted
from corpusrank.session import fresh_dir, materialize

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"000000000")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
IDENTITY = ["identity_a", "identity_b"]


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """The number of words inside ``size``-word windows that occur at least twice in the text."""
    if len(words) <= size:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words], dtype=np.int64)
    windows = ids
    for _ in range(size - 1):
        windows = windows[:-1] * len(numbers) + ids[len(ids) - len(windows) + 1 :]
        windows = np.unique(windows, return_inverse=True)[1]
    repeated = np.flatnonzero(np.bincount(windows)[windows] > 1)
    covered = np.zeros(len(words), dtype=bool)
    for step in range(size):
        covered[repeated + step] = True
    return int(covered.sum())


def line_key(host: str, words: list[bytes]) -> int:
    """A hash of a host and a line that ignores case, spacing and which digits stand in it."""
    line = b" ".join(words).lower().translate(DIGITS_AS_ZERO)
    return int(np.uint64(xxhash.xxh64_intdigest(line, xxhash.xxh64_intdigest(host))).astype(np.int64))


def measure(text: str, host: str) -> tuple:
    """The counts of ``COUNTS``, then the keys and word counts of the distinct lines that hold a word."""
    data = text.encode()
    words = data.split()
    lines = [(line, line.split()) for line in data.split(b"\n")]
    lines = [(line, found) for line, found in lines if found]
    by_key: dict[int, int] = {}
    for _, found in lines:
        key = line_key(host, found)
        by_key[key] = by_key.get(key, 0) + len(found)
    word_chars = len(text) - (len(data) - len(data.translate(None, SPACES)))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    duplicates = len(lines) - len({line for line, _ in lines})
    return len(words), word_chars, symbols, duplicates, repeated_words(words), list(by_key), list(by_key.values())


def without_lines(text: str, host: str, keys: set[int]) -> str:
    """The text without the lines whose keys are among ``keys``."""
    lines = ((line, line.encode().split()) for line in text.split("\n"))
    return "\n".join(line for line, words in lines if not words or line_key(host, words) not in keys)


def measured_documents(documents: DataFrame, host: str = "source") -> DataFrame:
    """One row per document with its counts and hashed lines, written to the work folder.

    ``row`` numbers the rows, so repeated or null document ids stay apart. ``IDENTITY`` finds the document again, and
    repeated rows share it. ``content`` is a hash of all line keys of
    a document: it is the same in copies of it and differs between others.
    """
    schema = (
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, line_keys array<bigint>, line_words array<bigint>"
    )

    @F.pandas_udf(schema)
    def measures(texts: pd.Series, hosts: pd.Series) -> pd.DataFrame:
        rows = [measure(text, at) for text, at in zip(texts, hosts)]
        return pd.DataFrame(rows, columns=[*COUNTS, "line_keys", "line_words"])

    text = F.coalesce("document.text", F.lit(""))
    measured = identified(documents).select(
        *IDENTITY, F.col("document.doc_id").cast("bigint").alias("doc_id"), measures(text, host_name(host)).alias("measured")
    ).select(
        F.monotonically_increasing_id().alias("row"), *IDENTITY, "doc_id", "measured.*"
    )
    measured = measured.withColumn("content", F.xxhash64(F.array_sort("line_keys")))
    return materialize(measured, fresh_dir(documents.sparkSession, "line-quality"))


def identified(documents: DataFrame) -> DataFrame:
    """Every row as ``document``, with a 128-bit hash of its values in the columns ``IDENTITY``."""
    values = [*documents.columns, *[F.col(name).isNull() for name in documents.columns]]
    hashes = F.xxhash64(*values), F.xxhash64(F.lit(1), *values)
    return documents.select(*[h.alias(name) for h, name in zip(hashes, IDENTITY)], F.struct(*documents.columns).alias("document"))


def host_name(host: str) -> Column:
    return F.coalesce(F.col(f"document.{host}").cast("string"), F.lit(""))


def frequent_lines(lines: DataFrame, most_documents: int) -> DataFrame:
    """Keys of lines (``key, doc_id, content``) that more than ``most_documents`` different documents of one host hold.

    Copies of a document count once, as they share their ``content``. ``first`` is the one document that keeps the line,
    so no text disappears from the corpus: the one with the smallest id. ``places`` is the number of rows with the line.
    """
    documents = lines.groupBy("key", "content").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("places"))
    counted = documents.groupBy("key").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "content")).alias("first"), F.sum("places").alias("places")
    )
    return counted.where(F.col("n") > most_documents).select("key", "first", "places")


def judge_documents(
    documents: DataFrame,
    host: str = "source",
    fewest_words: int = 50,
    most_repeated_percent: int = 50,
    most_documents: int = 50,
    fewest_left_percent: int = 50,
) -> DataFrame:
    """Judge every document (``doc_id, text`` and its host) and take out the lines that too many of its host share.

    Returns ``row`` (a number for each input row), ``document`` (the input row, its text without those lines), the
    counts of the whole text, ``base_failed`` (too short or too repetitive), ``kept``, and ``n_words_left``, the words
    of the text that is left. A document with less than ``fewest_left_percent`` of its words left is depleted and not
    kept. A null text is empty and fails; a null host is one host; repeated rows are judged one by one; an empty table
    gives no rows. ``documents`` is read twice and must hold the same rows both times.
    """
    measured = measured_documents(documents, host)
    lines = measured.select(
        "row", "doc_id", "content", F.explode(F.arrays_zip("line_keys", "line_words")).alias("line")
    ).select("row", "doc_id", "content", F.col("line.line_keys").alias("key"), F.col("line.line_words").alias("words"))
    frequent = materialize(
        frequent_lines(lines.select("key", "doc_id", "content"), most_documents), fresh_dir(documents.sparkSession, "frequent-lines")
    )
    removed = (
        join_counted(lines, frequent, ["key"], "places")
        .where(~F.struct("doc_id", "content").eqNullSafe(F.col("first")))
        .groupBy("row")
        .agg(F.sum("words").alias("removed"), F.collect_list("key").alias("removed_keys"))
    )

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, hosts: pd.Series, keys: pd.Series) -> pd.Series:
        rows = zip(texts, hosts, keys)
        return pd.Series([None if k is None else without_lines(text, at, set(k)) for text, at, k in rows], dtype=object)

    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    failed = (F.col("n_words") < fewest_words) | (
        100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words")
    )
    depleted = 100 * left < fewest_left_percent * F.col("n_words")
    changed = F.col("removed_keys").isNotNull()
    text = cleaned(F.when(changed, F.col("document.text")), host_name(host), "removed_keys")
    judged = measured.drop("line_keys", "line_words", "content", "doc_id").join(removed, "row", "left")
    # Texts move once, and only here; none is written to the work folder.
    return judged.join(identified(documents).dropDuplicates(IDENTITY), IDENTITY).select(
        "row",
        F.col("document").withField("text", F.coalesce(text, "document.text")).alias("document"),
        *COUNTS, failed.alias("base_failed"), (~failed & ~depleted).alias("kept"), left.alias("n_words_left"),
    )
