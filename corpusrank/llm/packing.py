"""Best-fit packing of documents into fixed-length training sequences.

Texts become token ids, each document closed by an end id; only a document longer than a sequence is cut.
Which lengths go together is decided on the histogram of piece lengths alone, which has at most one row per
length up to the capacity, so the plan costs the same for a thousand documents and for a trillion:

1. *Exact complements*: from the longest length down, the gap a piece leaves is looked up among the sums of
   one, two and three available lengths, and the combination is used as often as its lengths last.
2. *Best fit*: what no combination fills goes to the open sequence with the smallest sufficient gap.

Pieces are then numbered within their length and take the places the plan gives that length.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusrank.llm.tokens import encoder
from corpusrank.session import fresh_dir, materialize

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
ROWS_PER_BUCKET = 100_000
DOCUMENTS_AT_ONCE = 1000


def document_pieces(documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Encode ``doc_id, text`` and cut each document into pieces of at most ``capacity`` ids.

    ``ids`` holds the token ids of a piece, four bytes each, lowest first. A null text is empty, so its document is
    the end id alone.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_path).encode
        for batch in batches:
            for first in range(0, len(batch), DOCUMENTS_AT_ONCE):
                some = batch.iloc[first : first + DOCUMENTS_AT_ONCE]
                rows = []
                for doc_id, ids in zip(some["doc_id"], encode(some["text"].tolist())):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        rows.append((doc_id, piece, at // 4, len(part) // 4, part))
                out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
                yield out.astype({"doc_id": "Int64"})

    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(cut, PIECE_SCHEMA)


class SequencePlan:
    """Places for pieces: the n-th piece of a length finds its sequence and offset here."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = np.zeros(capacity + 1, dtype=np.int64)
        for length, count in counts.items():
            self.left[length] = count
        self.pairs: dict[int, tuple[int, ...] | None] = {}
        self.triples: dict[int, tuple[int, ...] | None] = {}
        self.used: Counter[int] = Counter()
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int]] = []
        self._fill_exactly()
        self._fit_best()
        runs = np.array(sorted(self.runs), dtype=np.int64).reshape(-1, 5)
        self.keys, self.first, self.base, self.offset, self.repeat = (runs[:, 0] << 40) + runs[:, 1], *runs[:, 1:].T

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence number and offset of the ``rank``-th piece (from 0) of each ``length``."""
        run = np.searchsorted(self.keys, (length << 40) + rank, side="right") - 1
        beyond = rank - self.first[run]
        repeat = self.repeat[run]
        return self.base[run] + beyond // repeat, self.offset[run] + beyond % repeat * length

    def _use(self, lengths: dict[int, int], copies: int) -> None:
        """Fill ``copies`` sequences, each holding every length the given number of times."""
        offset = 0
        for length, repeat in lengths.items():
            self.runs.append((length, self.used[length], self.sequences, offset, repeat))
            self.used[length] += copies * repeat
            offset += length * repeat
        self.sequences += copies

    def _fill_exactly(self) -> None:
        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                self.left[length] -= 1
                others = self._complement(self.capacity - length)
                self.left[length] += 1
                if others is None:
                    break
                lengths = Counter((length, *others))
                copies = min(int(self.left[n]) // k for n, k in lengths.items())
                for n, k in lengths.items():
                    self.left[n] -= copies * k
                self._use(lengths, copies)

    def _complement(self, gap: int) -> tuple[int, ...] | None:
        """Up to three available lengths that add up to ``gap``."""
        if gap == 0:
            return ()
        if self.left[gap]:
            return (gap,)
        return self._pair(gap) or self._triple(gap)

    def _available(self, lengths: tuple[int, ...]) -> bool:
        return all(self.left[n] >= k for n, k in Counter(lengths).items())

    def _pair(self, total: int) -> tuple[int, ...] | None:
        """A pair with the sum ``total``; a sum once out of pairs stays so, as lengths only run out."""
        known = self.pairs.get(total, ())
        if known is None or (known and self._available(known)):
            return known
        low = np.arange(1, total // 2 + 1)
        fits = (self.left[low] > 0) & (self.left[total - low] > 0)
        fits[low * 2 == total] &= self.left[total // 2] > 1
        found = np.flatnonzero(fits)
        pair = (int(low[found[0]]), int(total - low[found[0]])) if found.size else None
        if pair or not self._held:
            self.pairs[total] = pair
        return pair

    _held = False

    def _triple(self, total: int) -> tuple[int, ...] | None:
        known = self.triples.get(total, ())
        if known is None or (known and self._available(known)):
            return known
        triple = None
        for longest in (np.flatnonzero(self.left[1 : total - 1])[::-1] + 1).tolist():
            if longest * 3 < total:
                break
            self.left[longest] -= 1
            self._held = self.left[longest] == 0
            pair = self._pair(total - longest)
            self._held = False
            self.left[longest] += 1
            if pair:
                triple = (longest, *pair)
                break
        self.triples[total] = triple
        return triple

    def _fit_best(self) -> None:
        """Place the rest, longest first, each into the fullest open sequences that still have room."""
        open_groups: dict[int, list[tuple[dict[int, int], int]]] = defaultdict(list)
        is_open = np.zeros(self.capacity + 1, dtype=bool)

        def put(gap: int, lengths: dict[int, int], copies: int) -> None:
            open_groups[gap].append((lengths, copies))
            is_open[gap] = True

        for length in range(self.capacity, 0, -1):
            count = int(self.left[length])
            while count:
                room = np.flatnonzero(is_open[length:])
                if not room.size:
                    fit = self.capacity // length
                    if count >= fit:
                        put(self.capacity - fit * length, {length: fit}, count // fit)
                    if count % fit:
                        put(self.capacity - count % fit * length, {length: count % fit}, 1)
                    break
                gap = length + int(room[0])
                lengths, copies = open_groups[gap].pop()
                is_open[gap] = bool(open_groups[gap])
                taken = min(copies, count)
                each = min(gap // length, count // taken)
                if copies > taken:
                    put(gap, lengths, copies - taken)
                put(gap - each * length, {**lengths, length: lengths.get(length, 0) + each}, taken)
                count -= taken * each
        for groups in open_groups.values():
            for lengths, copies in groups:
                self._use(lengths, copies)


def numbered_by_length(pieces: DataFrame, buckets: int) -> DataFrame:
    """Add ``rank``, the number (from 0) of each piece (``row, length``) within its length.

    Pieces of one length are dealt over hashed buckets and numbered there, behind the counts of the buckets
    before, so a length that a third of all pieces share is spread over many tasks.
    """
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(buckets)))
    counts = dealt.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("bucket")
    starts = counts.select("length", "bucket", (F.sum("n").over(before) - F.col("n")).alias("before"))
    within = Window.partitionBy("length", "bucket").orderBy("row")
    ranked = dealt.withColumn("within", F.row_number().over(within) - 1)
    return ranked.join(starts, ["length", "bucket"]).withColumn("rank", F.col("before") + F.col("within"))


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack documents (``doc_id, text``) into as few sequences of ``capacity`` tokens as the plan finds.

    Returns one row per piece: ``doc_id, piece, start, length, ids, sequence_id, offset``. A sequence is the ``ids``
    of its pieces, joined in the order of ``offset``. Repeated rows are packed once each, a null ``doc_id`` stays null,
    and an empty table gives an empty result.
    """
    spark = documents.sparkSession
    pieces = document_pieces(documents, tokenizer_path, capacity, end_id)
    pieces = materialize(pieces.withColumn("row", F.monotonically_increasing_id()), fresh_dir(spark, "pieces"))
    # At most one row per length up to the capacity reaches the driver.
    counts = {row.length: row.n for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(SequencePlan(counts, capacity))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def seat(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("sequence_id", "offset"), plan.value.place(length.to_numpy(), rank.to_numpy()))))

    # Places are found for row numbers and lengths alone; the token ids move once, when they join their places.
    numbered = numbered_by_length(pieces.select("row", "length"), 1 + sum(counts.values()) // ROWS_PER_BUCKET)
    seats = numbered.select("row", seat("length", F.col("rank").cast("bigint")).alias("seat"))
    return pieces.join(seats, "row").select("doc_id", "piece", "start", "length", "ids", "seat.*")
