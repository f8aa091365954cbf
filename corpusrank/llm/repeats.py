"""Remove passages that occur more than once in a corpus, found with suffix arrays.

Every string of ``length`` bytes, a window, holds an anchor: the half-length substring with the smallest hash. Equal
windows have equal anchors, so only places that share an anchor can repeat each other. The steps:

1. Each document is cut at its anchors into contexts: all text of the consecutive windows that have one anchor.
   Anchors and contexts are hashed, and anchors that occur once in the corpus are out.
2. Contexts that occur more than once repeat as a whole and stand for all their copies from here on.
3. The different contexts of one anchor meet in one task. A suffix array over them puts equal windows side by side,
   and the common prefixes of neighbours tell which windows repeat.
4. A passage that very many documents have, each with other text around it, gives its anchors more contexts than one
   task should hold. These contexts go through the same steps again with longer anchors, which part windows that
   reach into different surroundings. Anchors as long as a window end this: their contexts cannot differ.
5. Repeated windows are joined into spans, and the bytes they cover are removed.

Only contexts of shared anchors are sorted, a small part of a corpus, and copies count once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusrank.llm.suffixes import repeated_starts
from corpusrank.session import fresh_dir, materialize

BUFFER = 1 << 21
SORTED_AT_ONCE = 1 << 18
#: Different contexts of one anchor that one task compares; those of more frequent anchors are split further.
COMPARED_IN_TASK = 1 << 12
POSITION = np.uint64((1 << 24) - 1)
ODD = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)


@cache
def _hash_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte, and the powers of an odd number and of its inverse modulo 2^64."""
    values = np.random.default_rng(42).integers(0, 2**64, 256, dtype=np.uint64)
    powers = []
    for factor in (ODD, pow(ODD, -1, 2**64)):
        steps = np.full(BUFFER + 1, factor, dtype=np.uint64)
        steps[0] = 1
        powers.append(np.multiply.accumulate(steps))
    return values, *powers


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX
    return hashes ^ (hashes >> np.uint64(32))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    padded = np.append(values, np.full(-len(values) % width, np.iinfo(np.uint64).max, dtype=np.uint64)).reshape(-1, width)
    before = np.minimum.accumulate(padded, axis=1).ravel()
    after = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(after[:count], before[width - 1 : width - 1 + count])


def anchored_contexts(text: bytes, ends: np.ndarray, length: int, width: int) -> tuple[np.ndarray, ...]:
    """Cut joined texts, which end at ``ends``, into contexts by anchors of ``width`` bytes.

    Returns for each context the hash of its anchor, the hash of its text, the start of its first window and the
    number of its windows. No window crosses the end of a text.
    """
    values, powers, inverse = _hash_tables()
    data = np.frombuffer(text, dtype=np.uint8)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * powers[: len(data)], out=sums[1:])
    hashes = _mixed((sums[width:] - sums[:-width]) * inverse[: len(data) - width + 1])
    # The position breaks ties, the same way in equal windows.
    keys = (hashes & ~POSITION) | np.arange(len(hashes), dtype=np.uint64)
    anchors = (_sliding_minimum(keys, length - width + 1) & POSITION).astype(np.int64)
    inside = np.repeat(ends, np.diff(ends, prepend=0))[: len(anchors)] >= np.arange(len(anchors)) + length
    windows = np.flatnonzero(inside)
    own = anchors[windows]
    firsts = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else np.array([], dtype=np.int64)
    starts, counts = windows[firsts], np.diff(np.append(firsts, len(own)))
    stops = starts + counts - 1 + length
    anchor = own[firsts]
    content = _mixed((sums[stops] - sums[starts]) * inverse[starts] + (anchor - starts).astype(np.uint64) * MIX)
    return hashes[anchor], content ^ counts.astype(np.uint64), starts, counts


def _batches_of_texts(texts: list[bytes], length: int) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined up to the size of the buffer: joined text, ends, number of each text, offset of each part.

    A longer text goes in parts that overlap by less than a window, so each window is in one part.
    """
    parts, numbers, offsets, size = [], [], [], 0
    for number, text in enumerate(texts):
        for offset in range(0, len(text) - length + 1, BUFFER - length + 1):
            part = text[offset : offset + BUFFER]
            if size + len(part) > BUFFER:
                yield b"".join(parts), np.cumsum(list(map(len, parts))), np.array(numbers), np.array(offsets)
                parts, numbers, offsets, size = [], [], [], 0
            parts.append(part)
            numbers.append(number)
            offsets.append(offset)
            size += len(part)
    if parts:
        yield b"".join(parts), np.cumsum(list(map(len, parts))), np.array(numbers), np.array(offsets)


def hashed_contexts(texts: DataFrame, length: int, width: int) -> DataFrame:
    """``anchor, context, doc_id, text_hash, origin, start, windows`` for every context of every text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, text_hashes = batch["doc_id"].astype("Int64"), batch["text_hash"].to_numpy()
            origins = batch["origin"].to_numpy()
            for joined, ends, numbers, offsets in _batches_of_texts(batch["text"].tolist(), length):
                anchors, contexts, starts, counts = anchored_contexts(joined, ends, length, width)
                part = np.searchsorted(ends, starts, side="right")
                begin = np.append(0, ends)[part]
                yield pd.DataFrame({
                    "anchor": anchors.view(np.int64), "context": contexts.view(np.int64),
                    "doc_id": ids.take(numbers[part]).array, "text_hash": text_hashes[numbers[part]],
                    "origin": origins[numbers[part]], "start": starts - begin + offsets[part], "windows": counts,
                })

    schema = "anchor bigint, context bigint, doc_id bigint, text_hash bigint, origin bigint, start bigint, windows bigint"
    return texts.mapInPandas(run, schema)


def repeated_in_contexts(contexts: DataFrame, length: int) -> DataFrame:
    """``doc_id, text_hash, start, stop`` of the repeated windows' text in contexts that occur once.

    ``contexts`` holds ``anchor, copies, doc_id, text_hash, start, windows, piece``, the piece being the text.
    """

    def spans(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows["piece"].map(len).to_numpy()
        begin = np.cumsum(sizes) - sizes
        windows = rows["windows"].to_numpy()
        row_of = np.repeat(np.arange(len(rows)), windows)
        starts = np.arange(len(row_of)) - np.repeat(np.cumsum(windows) - windows, windows) + begin[row_of]
        found = repeated_starts(b"".join(rows["piece"]), starts, length)
        if not len(found):
            return pd.DataFrame({name: [] for name in ("doc_id", "text_hash", "start", "stop")}, dtype="int64")
        row_of = np.searchsorted(begin, found, side="right") - 1
        new = np.append(True, (np.diff(found) > 1) | (np.diff(row_of) > 0))[: len(found)]
        firsts = np.flatnonzero(new)
        lasts = np.append(firsts[1:], len(found)) - 1
        out = rows.iloc[row_of[firsts]][["doc_id", "text_hash", "start", "copies"]].reset_index(drop=True)
        at = out["start"] - begin[row_of[firsts]]
        out["start"], out["stop"] = at + found[firsts], at + found[lasts] + length
        return out[out.pop("copies") == 1].astype({"doc_id": "Int64"})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        size = 0
        for batch in batches:
            anchors = batch["anchor"].to_numpy()
            cuts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1])).tolist()
            ends = np.cumsum(batch["piece"].map(len).to_numpy())
            first = 0
            for cut in cuts:
                read = int(ends[cut - 1]) - (int(ends[first - 1]) if first else 0) if cut else 0
                same = cut == 0 and waiting and waiting[-1]["anchor"].iloc[-1] == anchors[0]
                if size + read >= SORTED_AT_ONCE and not same:
                    yield spans(pd.concat([*waiting, batch.iloc[first:cut]], ignore_index=True))
                    waiting, size, first = [], 0, cut
            waiting.append(batch.iloc[first:])
            size += int(ends[-1]) - (int(ends[first - 1]) if first else 0) if len(ends) else 0
        if size:
            yield spans(pd.concat(waiting, ignore_index=True))

    dealt = contexts.repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInPandas(run, "doc_id bigint, text_hash bigint, start bigint, stop bigint")


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the given spans, and the number of separate stretches they make up."""
    kept, at, stretches = [], 0, 0
    for start, stop in sorted(spans):
        if start > at or not stretches:
            kept.append(text[at:start])
            stretches += 1
        at = max(at, stop)
    kept.append(text[at:])
    return b"".join(kept), stretches


def same_text(left: DataFrame, right: DataFrame, *more: str) -> F.Column:
    """Joins on the id and hash of a text, and on ``more`` columns; a null id equals a null id."""
    same = left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_hash"] == right["text_hash"])
    for name in more:
        same &= left[name] == right[name]
    return same


def join_counted(rows: DataFrame, keys: DataFrame, on: list[str], count: str) -> DataFrame:
    """Join rows with unique ``keys``, whose column ``count`` says how many rows have each key.

    Keys with more than a thousandth of all these rows, at most a thousand of them, are broadcast: their rows stay where
    they are instead of meeting in one task. All other rows are shuffled by key.
    """
    total = keys.agg(F.sum(count)).first()[0] or 0
    frequent = F.col(count) * 1000 > total
    hot = F.broadcast(keys.where(frequent))
    others = rows.join(hot, on, "left_anti").join(keys.where(~frequent), on)
    return rows.join(hot, on).unionByName(others)


def repeated_spans(texts: DataFrame, length: int, width: int, folder: str) -> DataFrame:
    """Find what repeated windows cover in texts (``doc_id, text_hash, origin, text``), by anchors of ``width`` bytes.

    ``origin`` is the place of a text in its document. Returns the spans as ``doc_id, text_hash, start, stop``; they may
    overlap.
    """
    identity = ["doc_id", "text_hash", "origin"]
    hashed = materialize(hashed_contexts(texts, length, width), f"{folder}/hashed")
    anchors = hashed.groupBy("anchor").agg(F.count("*").alias("places")).where("places > 1")
    anchors = materialize(anchors, f"{folder}/anchors")
    shared = materialize(join_counted(hashed, anchors, ["anchor"], "places").drop("places"), f"{folder}/shared")

    contexts = shared.groupBy("anchor", "context").agg(
        F.count("*").alias("copies"), F.min(F.struct(*identity, "start", "windows")).alias("at")
    )
    contexts = materialize(contexts, f"{folder}/contexts")
    several = contexts.groupBy("anchor").agg(F.count("*").alias("rivals")).where("rivals > 1")
    several = materialize(several, f"{folder}/several")
    asked = join_counted(contexts, several, ["anchor"], "rivals").groupBy(*[f"at.{name}" for name in identity]).agg(
        F.collect_list(F.struct("anchor", "rivals", "copies", "at.start", "at.windows")).alias("asked")
    )
    concerned = shared.select(*identity).distinct()
    concerned = concerned.join(asked, same_text(concerned, asked, "origin"), "left").select(
        *[concerned[name] for name in identity], "asked"
    )
    concerned = texts.join(concerned, same_text(texts, concerned, "origin")).select(
        *[texts[name] for name in identity], "text", "asked"
    )
    concerned = materialize(concerned, f"{folder}/texts")

    pieces = concerned.select(*identity, "text", F.explode("asked").alias("a")).select(
        "a.anchor", "a.rivals", "a.copies", "a.windows", "doc_id", "text_hash",
        (F.col("origin") + F.col("a.start")).alias("start"),
        F.substring("text", (F.col("a.start") + 1).cast("int"), (F.col("a.windows") + length - 1).cast("int")).alias("piece"),
    )
    copied = contexts.where("copies > 1").select("anchor", "context", "copies")
    whole = join_counted(shared, copied, ["anchor", "context"], "copies").select(
        "doc_id", "text_hash", (F.col("origin") + F.col("start")).alias("start"),
        (F.col("origin") + F.col("start") + F.col("windows") + length - 1).alias("stop"),
    )
    few = F.col("rivals") <= COMPARED_IN_TASK
    spans = whole.unionByName(repeated_in_contexts(pieces.where(few).drop("rivals"), length))
    if not several.where(~few).isEmpty():
        split = pieces.where(~few).select("doc_id", "text_hash", F.col("start").alias("origin"), F.col("piece").alias("text"))
        longer = length - (length - width) // 8
        spans = spans.unionByName(repeated_spans(split, length, longer, f"{folder}/{longer}"))
    return spans


def remove_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere in the corpus.

    Texts are taken as UTF-8; matches stay within a document, may overlap and are judged on the input. Returns one
    row per document: ``doc_id, n_bytes, n_removed, n_spans`` (separate removed stretches), ``kept_sha256`` of the bytes
    that are left, and ``text``, these bytes as text, without characters that were cut in the middle. A null text is empty.
    Repeated rows repeat each other. An empty table gives no rows.
    """
    if length < 16:
        raise ValueError("passages have at least 16 bytes")
    folder = fresh_dir(documents.sparkSession, "repeats")
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    long_enough = texts.where(F.octet_length("text") >= length).select(
        "doc_id", "text_hash", F.lit(0).cast("bigint").alias("origin"), F.col("text").cast("binary").alias("text")
    )
    spans = repeated_spans(long_enough, length, length // 2, folder)
    spans = materialize(
        spans.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "stop")).alias("spans")), f"{folder}/spans"
    )

    @F.pandas_udf("n_bytes bigint, n_spans bigint, sha256 string, text string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, removed in zip(texts, spans):
            if text is None:
                rows.append((pd.NA, pd.NA, None, None))
                continue
            left, stretches = without_spans(text.encode(), [(s["start"], s["stop"]) for s in removed])
            rows.append((len(left), stretches, hashlib.sha256(left).hexdigest(), left.decode(errors="ignore")))
        columns = ["n_bytes", "n_spans", "sha256", "text"]
        return pd.DataFrame(rows, columns=columns).astype({"n_bytes": "Int64", "n_spans": "Int64"})

    # Only texts that lose something go through Python.
    changed = F.when(F.col("spans").isNotNull(), F.col("text"))
    n_bytes = F.octet_length("text").cast("bigint")
    return texts.join(spans, same_text(texts, spans), "left").select(
        texts["doc_id"], "text", cut(changed, "spans").alias("left")
    ).select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.coalesce("left.n_bytes", n_bytes)).alias("n_removed"),
        F.coalesce("left.n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("left.sha256", F.sha2("text", 256)).alias("kept_sha256"), F.coalesce("left.text", "text").alias("text"),
    )
