"""Near-duplicate documents by SimHash fingerprints within a small Hamming distance.

Fingerprints at most three bits apart are found by equality alone: of two 32-bit halves one differs in at most one
bit, so the two agree on that half once the right bit is left out. Each fingerprint is indexed under all 64 halves
with one bit left out, and fingerprints that meet under a key are compared in full.

A key that very many fingerprints share is split. They differ in three bits at most in the other half as well, so of its
four bytes one is the same, and only fingerprints with an equal byte in its place are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusrank.llm.components import connected_components
from corpusrank.session import fresh_dir, materialize

HALF = 32
MOST_BITS = 3
SEED = 42
#: A signature has 32 bits of a half and the number of the bit that is left out.
SIGNATURE_BITS = 38
AT_ONCE = 1 << 15
COMPARED_AT_ONCE = 1 << 22
#: Fingerprints with one signature that a task compares with each other; more are split by a further byte.
COMPARED_IN_TASK = 1 << 13


def fingerprint(text: str, words_per_shingle: int) -> int:
    """The SimHash of a text: each bit is 1 if over half of its shingles' hashes have it.

    Upper-case ASCII letters count as lower case. A text with fewer words than a shingle is one shingle; without
    any word the fingerprint is 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    data = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(words_per_shingle, len(words))
    starts = np.concatenate([[0], ends[: len(words) - size] + 1]).tolist()
    ends = ends[size - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for first in range(0, len(starts), AT_ONCE):
        part = zip(starts[first : first + AT_ONCE], ends[first : first + AT_ONCE])
        hashes = np.array([digest(data[start:end], SEED) for start, end in part], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.uint16 if len(hashes) < 1 << 16 else np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (as a signed number) of every document; a null text is empty."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(text, words_per_shingle) for text in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "fingerprint": prints.view(np.int64)})

    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(run, "doc_id bigint, fingerprint bigint")


def signatures(prints: DataFrame) -> DataFrame:
    """``signature, fingerprint``: each fingerprint under its two halves with one bit left out, 64 keys in all.

    The number of half and bit stands in the upper part of a signature.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bit = np.arange(HALF, dtype=np.uint64)
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for half in range(2):
                part = (values >> np.uint64(HALF * half)) & np.uint64(2**HALF - 1)
                keys = (part[:, None] & ~(np.uint64(1) << bit)) | ((np.uint64(HALF * half) + bit) << np.uint64(HALF))
                yield pd.DataFrame({
                    "signature": keys.ravel().view(np.int64), "fingerprint": np.repeat(values, HALF).view(np.int64)
                })

    return prints.select("fingerprint").mapInPandas(run, "signature bigint, fingerprint bigint")


def spanning_links(members: np.ndarray, bit: int, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever fingerprints of one signature are close, without listing every close pair.

    Fingerprints that agree on the left-out bit agree on the whole half and meet under its first bit already, so
    under all other bits only those that differ in it are compared.
    """
    local = bit % HALF
    ones = (members >> np.uint64(bit)) & np.uint64(1) == 1
    groups = (members, members) if local == 0 else (members[ones], members[~ones])
    left, right = groups
    heads, tails = [], []
    rows = max(1, COMPARED_AT_ONCE // max(1, len(right)))
    for first in range(0, len(left), rows):
        near = np.bitwise_count(left[first : first + rows, None] ^ right[None, :]) <= most_bits
        i, j = np.nonzero(near)
        a, b = left[first + i], right[j]
        keep = a != b
        a, b = _joined(a[keep], b[keep])
        heads.append(a)
        tails.append(b)
    return np.concatenate(heads or [members[:0]]), np.concatenate(tails or [members[:0]])


def _joined(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same connections with one link per value: to the smallest value reachable."""
    values, numbers = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = numbers[: len(a)], numbers[len(a) :]
    root = np.arange(len(values))
    while True:
        least = np.minimum(root[i], root[j])
        after = root.copy()
        for ends in (i, j):
            np.minimum.at(after, ends, least)
            np.minimum.at(after, root[ends], least)
        after = after[after]
        if (after == root).all():
            break
        root = after
    moved = root != np.arange(len(values))
    return values[moved], values[root[moved]]


def near_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Pairs ``a, b`` of different fingerprints whose links connect all that are at most ``most_bits`` apart."""
    if most_bits > MOST_BITS:
        raise ValueError(f"two halves find fingerprints up to {MOST_BITS} bits apart")
    keyed = signatures(prints.select("fingerprint").distinct())
    folder = fresh_dir(prints.sparkSession, "fingerprint-links")
    found = materialize(_compared(keyed, most_bits, COMPARED_IN_TASK), f"{folder}/found")
    links, crowded = found.where("NOT crowded"), found.where("crowded")
    if not crowded.isEmpty():
        links = links.unionByName(_compared(split_signatures(crowded), most_bits, None))
    return links.select("a", "b").distinct()


def split_signatures(crowded: DataFrame) -> DataFrame:
    """Fingerprints ``b`` of crowded signatures ``a``, under four longer signatures: one for each byte of the other half."""
    other = F.when(F.shiftright("a", HALF) < HALF, F.shiftright("b", HALF)).otherwise(F.col("b"))
    byte = lambda place: F.shiftright(other, 8 * place).bitwiseAND(F.lit(255))
    longer = [
        F.col("a").bitwiseOR(F.shiftleft(byte(place) * 4 + place, SIGNATURE_BITS)) for place in range(HALF // 8)
    ]
    return crowded.select(F.explode(F.array(*longer)).alias("signature"), F.col("b").alias("fingerprint"))


def _compared(keyed: DataFrame, most_bits: int, most: int | None) -> DataFrame:
    """Links ``a, b`` among the fingerprints of each signature.

    Of a signature with more than ``most``, each ``fingerprint`` comes back as ``b`` with the signature as ``a``, and
    ``crowded`` is true.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, values = np.array([], dtype=np.int64), np.array([], dtype=np.uint64)
        crowded: int | None = None
        for batch in batches:
            keys = np.concatenate([keys, batch["signature"].to_numpy()])
            values = np.concatenate([values, batch["fingerprint"].to_numpy().view(np.uint64)])
            if not len(keys):
                continue
            if crowded is not None:  # more of a signature that is known to be crowded
                end = int(np.searchsorted(keys, crowded, side="right"))
                yield _put_off(keys[:end], values[:end])
                keys, values = keys[end:], values[end:]
                crowded = None if len(keys) else crowded
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            yield from _links_of_runs(keys[:whole], values[:whole], most_bits, most)
            keys, values = keys[whole:], values[whole:]
            if most and len(keys) > most:
                crowded = int(keys[0])
                yield _put_off(keys, values)
                keys, values = keys[:0], values[:0]
        yield from _links_of_runs(keys, values, most_bits, most)

    dealt = keyed.repartition("signature").sortWithinPartitions("signature")
    return dealt.mapInPandas(run, "a bigint, b bigint, crowded boolean")


def _put_off(keys: np.ndarray, values: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"a": keys, "b": values.view(np.int64), "crowded": True})


def _links_of_runs(keys: np.ndarray, values: np.ndarray, most_bits: int, most: int | None) -> Iterator[pd.DataFrame]:
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.array([], dtype=int)
    ends = np.append(starts[1:], len(keys))
    heads, tails = [np.array([], dtype=np.uint64)], [np.array([], dtype=np.uint64)]
    shared = ends - starts > 1
    for start, end in zip(starts[shared].tolist(), ends[shared].tolist()):
        if most and end - start > most:
            yield _put_off(keys[start:end], values[start:end])
            continue
        a, b = spanning_links(values[start:end], (int(keys[start]) >> HALF) % (2 * HALF), most_bits)
        heads.append(a)
        tails.append(b)
    pairs = pd.DataFrame({"a": np.concatenate(heads).view(np.int64), "b": np.concatenate(tails).view(np.int64)})
    yield pairs.drop_duplicates().assign(crowded=False)


def near_duplicates(documents: DataFrame, words_per_shingle: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """Group documents (``doc_id, text``) whose fingerprints are linked, directly or through others.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and ``component_id``, the
    smallest document id of the group. Texts without words share the fingerprint 0 and are grouped like any other;
    repeated rows stay; an empty table gives no rows.
    """
    prints = materialize(fingerprints(documents, words_per_shingle), fresh_dir(documents.sparkSession, "fingerprints"))
    groups = connected_components(near_links(prints, most_bits), "a", "b")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).join(
        groups, F.col("fingerprint") == F.col("node"), "left"
    ).select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    classes = materialize(classes, fresh_dir(documents.sparkSession, "fingerprint-groups"))
    leaders = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = classes.join(leaders, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
