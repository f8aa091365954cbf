"""Phrases of two to four words whose words belong together, counted exactly over a whole corpus.

Every task counts phrases in a burst trie. When it grows too large, whole subtrees leave it as sorted runs, and the
runs of all tasks are merged by the first words of their phrases. Most phrases of a corpus are rare and would only
fill the shuffle, so counting goes by length: a phrase can be frequent only if its words and its pairs of words are.
These are marked in a bitmap of fixed size. Two of them can share a mark, which lets a rare phrase through to be
counted, but never keeps a frequent one out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from corpusrank.llm.phrase_trie import LONGEST, MOST_ENTRIES, PhraseTrie
from corpusrank.session import fresh_dir, materialize

#: The signs that end a piece become points, and tabs become spaces.
ENDS = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", b"......... ")
BYTES_AT_ONCE = 1 << 22
MOST_WORDS = 1 << 19
MARK_BITS = 25
ODD = np.uint64(0x9E3779B97F4A7C15)
COUNT_SCHEMA = "lang string, prefix string, last string, n bigint"


@cache
def _seed(lang: str) -> int:
    return xxhash.xxh64_intdigest(lang)


def word_hash(lang: str, word: bytes) -> int:
    return xxhash.xxh64_intdigest(word, _seed(lang))


def pair_marks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The places of word pairs in the bitmap, from the hashes of their words."""
    mixed = (left * ODD) ^ (right >> np.uint64(7)) ^ (right << np.uint64(57))
    return (mixed * ODD) >> np.uint64(64 - MARK_BITS)


class WordNumbers:
    """Numbers from 1 for the words of every language that are marked as frequent; all others have the number 0."""

    def __init__(self, marks: bytes | None):
        self.marks = marks
        self.clear()

    def clear(self) -> None:
        self.words, self.langs, self.hashes, self.seen = [b""], [""], [0], 0
        self.by_lang: dict[str, _Numbers] = {}

    def __getitem__(self, lang: str) -> _Numbers:
        if lang not in self.by_lang:
            self.by_lang[lang] = _Numbers(self, lang)
        return self.by_lang[lang]


class _Numbers(dict):
    def __init__(self, shared: WordNumbers, lang: str):
        super().__init__({b".": 0})
        self.shared, self.lang = shared, lang

    def __missing__(self, word: bytes) -> int:
        shared, number = self.shared, 0
        digest = word_hash(self.lang, word)
        mark = digest >> (64 - MARK_BITS)
        if shared.marks is None or shared.marks[mark >> 3] >> (mark & 7) & 1:
            number = len(shared.words)
            shared.words.append(word)
            shared.langs.append(self.lang)
            shared.hashes.append(digest)
        shared.seen += 1
        self[word] = number
        return number


def _pieces(texts: Iterator[tuple[str, str]]) -> Iterator[tuple[str, list[bytes]]]:
    """Language and words of up to some megabytes of text; points stand between pieces."""
    waiting: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for lang, text in texts:
        data = text.encode()
        waiting.setdefault(lang, []).append(data)
        sizes[lang] = sizes.get(lang, 0) + len(data)
        if sum(sizes.values()) >= BYTES_AT_ONCE:
            fullest = max(sizes, key=sizes.get)
            yield fullest, _words(waiting.pop(fullest))
            del sizes[fullest]
    for lang, parts in waiting.items():
        yield lang, _words(parts)


def _runs(texts: Iterator[tuple[str, str]]) -> Iterator[tuple[str, list[bytes], int]]:
    """Language, words in runs of bounded length, and how many are the run's own; the others belong to the next run."""
    for lang, words in _pieces(texts):
        for start in range(0, len(words), MOST_WORDS):
            found = words[start : start + MOST_WORDS + LONGEST - 1]
            yield lang, found, min(len(found), MOST_WORDS)


def _words(texts: list[bytes]) -> list[bytes]:
    return b".".join(texts).lower().translate(ENDS).replace(b".", b" . ").split()


def phrases_of(numbers: np.ndarray, hashes: np.ndarray, size: int, pairs: np.ndarray | None) -> np.ndarray:
    """All runs of ``size`` numbers without a zero, whose neighbouring pairs are marked."""
    count = max(0, len(numbers) - size + 1)
    whole = np.ones(count, dtype=bool)
    for place in range(size):
        whole &= numbers[place : place + count] > 0
    if pairs is not None and len(numbers) > 1:
        marks = pair_marks(hashes[numbers[:-1]], hashes[numbers[1:]])
        marked = (pairs[marks >> np.uint64(3)] >> (marks & np.uint64(7)).astype(np.uint8)) & 1 > 0
        for place in range(size - 1):
            whole &= marked[place : place + count]
    starts = np.flatnonzero(whole)
    return numbers[starts[:, None] + np.arange(size)]


def phrase_counts(texts: DataFrame, sizes: list[int], words: bytes | None = None, pairs: bytes | None = None) -> DataFrame:
    """``lang, phrase, n`` of all phrases with the given numbers of words in ``lang, text``.

    Only phrases of words and word pairs marked in the given bitmaps are counted. With ``sizes`` [1], the empty
    phrase has the number of all words of a language.
    """
    spark = texts.sparkSession
    shared_words, shared_pairs = (spark.sparkContext.broadcast(marks) for marks in (words, pairs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, trie, totals = WordNumbers(shared_words.value), PhraseTrie(), {}
        marked = None if shared_pairs.value is None else np.frombuffer(shared_pairs.value, dtype=np.uint8)
        rows = ((lang, text) for batch in batches for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()))
        for lang, found, own in _runs(rows):
            known = numbers[lang]
            ids = np.fromiter(map(known.__getitem__, found), np.int64, len(found))
            hashes = np.array(numbers.hashes, dtype=np.uint64)
            totals[lang] = totals.get(lang, 0) + own - found[:own].count(b".")
            for size in sizes:
                trie.add(phrases_of(ids[: own + size - 1], hashes, size, marked))
            full = numbers.seen > MOST_WORDS
            if full or trie.entries > MOST_ENTRIES:
                yield _sorted_run(numbers, *trie.spilled(0 if full else MOST_ENTRIES // 2))
            if full:
                numbers.clear()
        yield _sorted_run(numbers, *trie.spilled(0))
        if sizes == [1]:
            empty = pa.array([""] * len(totals), pa.string())
            columns = [pa.array(list(totals), pa.string()), empty, empty, pa.array(list(totals.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "prefix", "last", "n"])

    runs = texts.mapInArrow(run, COUNT_SCHEMA).repartition("lang", "prefix")
    return runs.groupBy("lang", "prefix", "last").agg(F.sum("n").alias("n")).select(
        "lang", F.concat_ws(" ", "prefix", F.when(F.col("last") != "", F.col("last"))).alias("phrase"), "n"
    )


def _sorted_run(numbers: WordNumbers, phrases: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """A run of phrases as texts, split into up to three first words and the fourth, if any."""
    words = pa.array(numbers.words, pa.binary())
    texts = [pc.if_else(pa.array(column > 0), words.take(pa.array(column)), None) for column in phrases.T]
    options = {"null_handling": "skip"}
    prefix = pc.binary_join_element_wise(*texts[: LONGEST - 1], b" ", **options).cast(pa.string())
    last = pc.fill_null(texts[-1], b"").cast(pa.string())
    langs = pa.array(numbers.langs, pa.string()).take(pa.array(phrases[:, 0]))
    return pa.RecordBatch.from_arrays([langs, prefix, last, pa.array(counts)], ["lang", "prefix", "last", "n"])


def bitmap(phrases: DataFrame) -> bytes:
    """A bitmap with the marks of single words or of word pairs (``lang, phrase``); its size is fixed."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes = [
                [word_hash(lang, word) for word in phrase.encode().split(b" ")]
                for lang, phrase in zip(batch["lang"], batch["phrase"])
            ]
            parts = np.array(hashes, dtype=np.uint64).reshape(len(batch), -1)
            single = parts.shape[1] < 2
            marks = parts[:, 0] >> np.uint64(64 - MARK_BITS) if single else pair_marks(parts[:, 0], parts[:, 1])
            bits = np.uint64(1) << (marks & np.uint64(63))
            yield pd.DataFrame({"slot": (marks >> np.uint64(6)).astype(np.int64), "bits": bits.view(np.int64)})

    slots = phrases.mapInPandas(run, "slot bigint, bits bigint").groupBy("slot").agg(F.bit_or("bits").alias("bits"))
    # At most one row for each 64 bits of the bitmap reaches the driver.
    filled = slots.toArrow()
    whole = np.zeros(1 << (MARK_BITS - 6), dtype=np.int64)
    whole[filled["slot"].to_numpy()] = filled["bits"].to_numpy()
    return whole.tobytes()


def frequent_phrases(documents: DataFrame, least: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, n`` of all phrases of up to four words that occur ``least`` times, and ``lang, n`` of all words."""
    texts = documents.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text")
    )
    often = F.col("n") >= least
    words = materialize(phrase_counts(texts, [1]).where(often | (F.col("phrase") == "")), f"{folder}/words")
    totals, words = words.where("phrase = ''").select("lang", "n"), words.where("phrase != ''")
    marked_words = bitmap(words)
    pairs = materialize(phrase_counts(texts, [2], marked_words).where(often), f"{folder}/pairs")
    longer = phrase_counts(texts, [3, 4], marked_words, bitmap(pairs)).where(often)
    return words.unionByName(pairs).unionByName(materialize(longer, f"{folder}/longer")), totals


def _joined(words: Column, start: int | Column, size: int | Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def scored_phrases(frequent: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of every phrase of two words or more, by its lowest-scoring cut."""
    words = F.split("phrase", " ")
    phrases = frequent.withColumn("words", words).where(F.size("words") > 1)
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    sides = F.array(
        F.struct(F.lit("l").alias("side"), _joined(F.col("words"), 1, F.col("cut")).alias("part")),
        F.struct(F.lit("r").alias("side"), _joined(F.col("words"), F.col("cut") + 1, F.size("words")).alias("part")),
    )
    asked = cuts.select("lang", "phrase", "a", "cut", F.explode(sides).alias("s")).select("lang", "phrase", "a", "cut", "s.*")
    counted = asked.join(frequent.select("lang", F.col("phrase").alias("part"), "n"), ["lang", "part"])
    side = lambda name: F.max(F.when(F.col("side") == name, F.col("n"))).alias(name)
    both = counted.groupBy("lang", "phrase", "a", "cut").agg(side("l"), side("r"))
    score = F.expr("(cast(a as decimal(19, 0)) * 2000000BD) div (cast(l as decimal(19, 0)) + cast(r as decimal(19, 0)))")
    lowest = both.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("m"))
    return lowest.select("lang", "phrase", "a", "m.l", "m.r", "m.score")


def without_parts(scored: DataFrame, covered_percent: int) -> DataFrame:
    """Drop phrases that mostly occur inside one longer phrase."""
    words = F.split("phrase", " ")
    size = F.size(words)
    # Inside four words lie two phrases of three and three of two.
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda at: _joined(words, at, n)
    )))
    inside = scored.where(size > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    longest = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    share = F.col("longer").cast("decimal(19,0)") * 100 >= F.col("a").cast("decimal(19,0)") * covered_percent
    return scored.join(longest, ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~share).drop("longer")


def phrase_table(documents: DataFrame, least: int = 30, covered_percent: int = 80, most: int = 2000) -> DataFrame:
    """The phrases of each language whose words belong together most, from documents (``lang, text``).

    A phrase has two to four words without a sign of ``.,;:!?`` or a line break between them, and occurs ``least`` times.
    Each cut compares it (``a`` times) with its two parts (``l`` and ``r`` times): two million times a / (l + r), rounded
    down. The lowest cut counts. A phrase is left out if a longer one around it has ``covered_percent`` of its
    occurrences. Returns the first ``most`` of each language: ``lang, rank, phrase, a, l, r, n, score``, with ``n`` the number of all
    words. ASCII letters are lower-cased. A null text is empty, a null language is ``und``, repeated rows count each
    time, and an empty table gives no rows.
    """
    frequent, totals = frequent_phrases(documents, least, fresh_dir(documents.sparkSession, "phrases"))
    kept = without_parts(scored_phrases(frequent), covered_percent)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")
