"""Spelling variants: the words of a corpus that differ by one letter, and the form that most of its writers use.

Of two words one edit apart, one half is the same in both. Words therefore meet by half: each goes where those with its
left half are, and where those with its right half are. Every task indexes the words it gets and searches them for
each of its own.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusrank.llm.vocabulary_index import VocabularyIndex
from corpusrank.session import fresh_dir, materialize

RUNS = re.compile("[a-zÀ-ÿ]+")
MOST_WORDS = 1 << 19
LETTERS_INDEXED = 1 << 20


def with_slips(doc_id: int | None, text: str, one_in: int) -> Iterator[tuple[str, int]]:
    """Words of a text with their counts. The checksum of id and word picks one word in ``one_in``, which loses a letter."""
    start = zlib.crc32(b"%d:" % doc_id if doc_id is not None else b":")
    for run, count in Counter(RUNS.findall(text.encode().lower().decode())).items():
        checksum = zlib.crc32(run.encode(), start)
        if one_in and checksum % one_in == 0:
            at = checksum % len(run)
            run = run[:at] + run[at + 1 :]
        yield run, count


def vocabulary(documents: DataFrame, shortest: int = 5, least: int = 3, one_in: int = 0) -> DataFrame:
    """``word, n`` of all words of ``shortest`` letters that occur ``least`` times in documents (``doc_id, text``)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                for word, n in with_slips(None if doc_id is pd.NA else int(doc_id), text, one_in):
                    if len(word) >= shortest:
                        counts[word] += n
                if len(counts) > MOST_WORDS:
                    yield pd.DataFrame(counts.items(), columns=["word", "n"])
                    counts.clear()
        yield pd.DataFrame(counts.items(), columns=["word", "n"]).astype({"word": "object", "n": "int64"})

    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def words_by_half(words: DataFrame) -> DataFrame:
    """``key, word, n, asks``: every word under the halves of the words that it could be one edit away from.

    A word of that length takes its half from the first or last letters. ``asks`` is ``left`` or ``right`` for a word under its own
    half, where its near words are to be searched.
    """
    length = F.length("word")
    lengths = F.array(*[length + step for step in (-1, 0, 1)])
    half = lambda size: (size / 2).cast("int")
    places = F.flatten(F.transform(lengths, lambda size: F.array(
        F.struct(F.lit("left").alias("side"), size.alias("size"), F.substring("word", F.lit(1), half(size)).alias("half")),
        F.struct(F.lit("right").alias("side"), size.alias("size"), F.right("word", size - half(size)).alias("half")),
    )))
    return words.select("word", "n", length.alias("length"), F.explode(places).alias("p")).select(
        F.xxhash64("p.side", "p.size", "p.half").alias("key"), "word", "n",
        F.when(F.col("p.size") == F.col("length"), F.col("p.side")).alias("asks"),
    )


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, form, form_n`` of all words (``word, n``) that have others one edit away.

    ``form`` is the most frequent of these, the first in code-point order of several.
    """

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        counted = dict(zip(rows["word"], rows["n"]))
        known = sorted(counted)
        number = {word: place for place, word in enumerate(known)}
        index, n = VocabularyIndex(known), np.array([counted[word] for word in known], dtype=np.int64)
        parts = []
        for right, side in enumerate(("right", "left")):
            asked = sorted({number[word] for word in rows["word"][rows["asks"] == side]})
            word, near = index.one_edit_away(np.array(asked, dtype=np.int64), right)
            order = np.lexsort((near, -n[near], word))
            word, near = word[order], near[order]
            firsts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))[: len(word)]
            parts.append(pd.DataFrame({
                "word": [known[i] for i in word[firsts]], "n_near": np.diff(np.append(firsts, len(word))),
                "form": [known[i] for i in near[firsts]], "form_n": n[near[firsts]],
            }))
        return pd.concat(parts).astype({"word": "object", "form": "object", "n_near": "int64"})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        letters = 0
        for batch in batches:
            keys = batch["key"].to_numpy()
            sizes = np.cumsum(batch["word"].str.len().to_numpy())
            first = 0
            for cut in np.flatnonzero(np.append(True, keys[1:] != keys[:-1])).tolist():
                read = int(sizes[cut - 1] - (sizes[first - 1] if first else 0)) if cut else 0
                if letters + read >= LETTERS_INDEXED and not (cut == 0 and waiting[-1]["key"].iloc[-1] == keys[0]):
                    yield search(pd.concat([*waiting, batch.iloc[first:cut]]))
                    waiting, letters, first = [], 0, cut
            waiting.append(batch.iloc[first:])
            letters += int(sizes[-1] - (sizes[first - 1] if first else 0)) if len(batch) else 0
        if letters:
            yield search(pd.concat(waiting))

    dealt = words_by_half(words).repartition("key").sortWithinPartitions("key")
    found = dealt.mapInPandas(run, "word string, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("least"), "form", "form_n")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", "best.form_n")


def with_roots(words: DataFrame, folder: str) -> DataFrame:
    """Add ``root``, where following ``form`` from word to word ends.

    Every round doubles the length of the path that a word has followed.
    """
    paths = materialize(words.select("word", F.coalesce("form", "word").alias("root")), f"{folder}/0")
    step = 0
    while True:
        onward = paths.where("word != root").select(F.col("word").alias("at"), F.col("root").alias("onward"))
        moved = paths.join(onward, paths["root"] == onward["at"], "left")
        step += 1
        after = materialize(moved.select("word", F.coalesce("onward", "root").alias("root"), F.col("at").isNotNull().alias("moved")), f"{folder}/{step}")
        if after.where("moved").isEmpty():
            return words.join(after.drop("moved"), "word")
        paths = after.drop("moved")


def spelling_variants(
    documents: DataFrame, shortest: int = 5, least: int = 3, more_frequent: int = 2, one_in: int = 0
) -> DataFrame:
    """Group the spellings of a corpus (``doc_id, text``): each word with the more frequent form that it varies.

    Words are runs of Latin letters, ASCII ones in lower case, with ``shortest`` letters and ``least`` occurrences
    (``n``). ``n_near`` counts the words that are one inserted, deleted or replaced letter away. The most frequent of them
    is the word's ``form`` if it occurs ``more_frequent`` times as often (``form_n``), else null. ``root`` is the last word on the
    path of forms, or the word itself. With ``one_in``, one of so many words of every document first loses a letter,
    chosen by a checksum, which shows how well slips are put right. A null text is empty, a null id counts as an
    empty one, repeated rows count each time, and an empty table gives no rows.
    """
    if shortest < 3 or more_frequent < 2:
        raise ValueError("words need three letters at least, and a form twice the occurrences")
    folder = fresh_dir(documents.sparkSession, "variants")
    words = materialize(vocabulary(documents, shortest, least, one_in), f"{folder}/words")
    near = near_words(words)
    is_form = F.col("form_n") >= more_frequent * F.col("n")
    formed = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n"),
    )
    return with_roots(materialize(formed, f"{folder}/forms"), f"{folder}/roots").select(
        "word", "form", "root", "n", "n_near", "form_n"
    )
