"""Secrets in texts: fixed patterns, and random-looking strings that only one owner has.

A pattern finds what is announced as a secret. A key that stands alone looks like any other random string: an
example from a manual, a checksum, or a live credential. What tells them apart is who has it. Candidate strings are
hashed and counted over the whole corpus by distinct owners and repositories; those copied around are examples, and
those that stay with one owner are reported.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusrank.session import fresh_dir, materialize

#: Kinds in the order that breaks ties between spans with the same start.
KINDS = ["assign", "access", "hex", "owned"]

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
UUID = re.compile("[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.I)
OWNED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}(?![A-Za-z0-9+/_-])")

#: A part of a path, address or compound name: a word, joined capitalised words, a number, or a few signs of any kind.
READABLE = re.compile(r"[A-Za-z0-9]{0,4}|[0-9]+|[0-9]{0,4}(?:[A-Z]+|[A-Z]?[a-z]+|[a-z]*(?:[A-Z][a-z]{2,})+)[0-9]{0,4}")

#: Stand-ins for whole texts, one sign per byte, in which a long run is found by a plain search.
HEX_RUNS = bytes(49 if chr(b) in "0123456789abcdef" else 48 for b in range(256))
OWNED_RUNS = bytes(49 if chr(b).isalnum() and b < 128 or chr(b) in "+/_-" else 48 for b in range(256))

LEAST_ENTROPY = 3.5
#: So many repositories of one owner never make a template.
FEW = 3


def announced_spans(text: str, data: bytes) -> list[tuple[int, str, int]]:
    """Spans ``start, kind, end`` of the fixed patterns; ``data`` is the text in UTF-8."""
    spans = []
    lower = data.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if b"AKIA" in data:
        spans += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    if b"1" * 16 in data.translate(HEX_RUNS):
        spans += [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[1])))


def looks_random(value: str) -> bool:
    """True for a mix of letters and digits without much repetition, in one case or both.

    Paths, addresses and compound names have such a mix too, but all their parts can be read. A UUID names something.
    """
    if not (re.search("[A-Za-z]", value) and re.search("[0-9]", value)) or UUID.fullmatch(value):
        return False
    if all(READABLE.fullmatch(part) for part in re.split("[/_+-]", value)):
        return False
    counts = Counter(value).values()
    return -sum(n / len(value) * math.log2(n / len(value)) for n in counts) >= LEAST_ENTROPY


def lone_candidates(text: str, data: bytes, taken: list[tuple[int, str, int]]) -> list[tuple[int, int, str]]:
    """``start, end, hash`` of random-looking strings that no fixed pattern covers. The value itself stays here."""
    if b"1" * 20 not in data.translate(OWNED_RUNS):
        return []
    starts = [start for start, _, _ in taken]
    reached = [0, *accumulate((end for _, _, end in taken), max)]
    return [
        (m.start(), m.end(), hashlib.sha256(m[0].encode()).hexdigest())
        for m in OWNED.finditer(text)
        if reached[bisect_left(starts, m.end())] <= m.start() and looks_random(m[0])
    ]


def scanned_documents(documents: DataFrame, repository: str | None, owner: str) -> DataFrame:
    """``row, doc_id, text_hash, repository, owner, spans, candidates`` of every document, written to the work folder."""
    schema = (
        "doc_id bigint, text_hash bigint, repository string, owner string, "
        "spans array<struct<start:bigint,kind:string,end:bigint>>, "
        "candidates array<struct<start:bigint,end:bigint,hash:string>>"
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans, candidates = [], []
            for text in batch.pop("text"):
                data = text.encode()
                found = announced_spans(text, data)
                lone = lone_candidates(text, data, found)
                spans.append([dict(zip(("start", "kind", "end"), span)) for span in found])
                candidates.append([dict(zip(("start", "end", "hash"), span)) for span in lone])
            yield batch.assign(spans=spans, candidates=candidates).astype({"doc_id": "Int64"})

    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
        (F.col(repository) if repository else F.xxhash64(F.coalesce("text", F.lit("")))).cast("string").alias("repository"),
        F.col(owner).cast("string").alias("owner"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    scanned = texts.mapInPandas(run, schema).select(F.monotonically_increasing_id().alias("row"), "*")
    return materialize(scanned, fresh_dir(documents.sparkSession, "secret-scan"))


def owned_hashes(scanned: DataFrame, candidates: DataFrame, most_owners: int, most_percent: int) -> DataFrame:
    """Hashes of the candidates that stay with few owners, as ``hash``.

    What over ``most_percent`` of an owner's repositories hold, and more than ``FEW`` of them, is part of a template.
    """
    once = lambda df, *names: df.select(*names).distinct()
    sizes = once(scanned, "owner", "repository").groupBy("owner").agg(F.count("*").alias("all_repositories"))
    places = once(candidates, "hash", "owner", "repository").groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
    sizes = sizes.withColumnRenamed("owner", "of")
    limit = F.greatest(F.lit(FEW * 100), F.col("all_repositories") * most_percent)
    judged = places.join(sizes, places["owner"].eqNullSafe(sizes["of"])).groupBy("hash").agg(
        F.count("*").alias("owners"), F.max(F.col("repositories") * 100 > limit).alias("is_template")
    )
    return judged.where((F.col("owners") <= most_owners) & ~F.col("is_template")).select("hash")


def find_secrets(
    documents: DataFrame,
    repository: str | None = None,
    owner: str = "source",
    most_owners: int = 1,
    most_percent: int = 50,
) -> DataFrame:
    """Find secrets in every document (``doc_id, text``, its owner and, if named, its repository).

    Without a repository, every different text is one, so copies count once. Returns ``row`` (a number for each input
    row), ``doc_id``, ``text_hash`` and ``found``, the spans ``start, kind, end`` in code
    points, end exclusive, ordered by start and then kind. ``assign``, ``access`` and ``hex`` spans follow from the text
    alone, ``owned`` spans from the corpus. A null text is empty, a null owner or repository is one of its own,
    repeated rows are reported each, and an empty table gives no rows.
    """
    scanned = scanned_documents(documents, repository, owner)
    candidates = scanned.select("row", "owner", "repository", F.explode("candidates").alias("c")).select(
        "row", "owner", "repository", "c.*"
    )
    owned = candidates.join(owned_hashes(scanned, candidates, most_owners, most_percent), "hash").groupBy("row").agg(
        F.collect_list(F.struct("start", F.lit("owned").alias("kind"), "end")).alias("owned")
    )
    # No two spans with the same start meet out of order: an owned span never overlaps another.
    found = F.array_sort(F.concat("spans", F.coalesce("owned", F.array().cast("array<struct<start:bigint,kind:string,end:bigint>>"))), _by_start)
    return scanned.join(owned, "row", "left").select("row", "doc_id", "text_hash", found.alias("found"))


def _by_start(a, b):
    order = F.array(*[F.lit(kind) for kind in KINDS])
    place = lambda span: F.struct(span["start"], F.array_position(order, span["kind"]))
    return F.when(place(a) < place(b), -1).when(place(a) > place(b), 1).otherwise(0)


def span_text(spans) -> F.Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def summarised_secrets(found: DataFrame) -> DataFrame:
    """Per document, the number of spans of each fixed kind, a digest of those spans, and all spans as text."""
    fixed = F.filter("found", lambda span: span["kind"] != "owned")
    count = lambda kind: F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in KINDS[:3]], F.sha2(span_text(fixed), 256).alias("base_sha256"),
        span_text(F.col("found")).alias("spans"),
    )


def without_secrets(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with every span ``start, end, kind`` replaced by ``[kind]``; overlapping spans are masked together."""
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def masked(text: F.Column, spans: F.Column) -> F.Column:
    """The text without its secrets, given the ``found`` of :func:`find_secrets`; null where that is null."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([
            None if text is None else without_secrets(text, [(s["start"], s["end"], s["kind"]) for s in spans])
            for text, spans in zip(texts, found)
        ], dtype=object)

    return mask(F.when(spans.isNotNull(), text), spans)
