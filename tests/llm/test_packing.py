import json
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from corpusrank.llm.lengths import length_histogram, token_lengths
from corpusrank.llm.packing import SequencePlan, pack_documents
from corpusrank.llm.tokens import TextEncoder
from tests.llm.samples import documents, prose


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def library_ids(tokenizer_path, text):
    return Tokenizer.from_file(tokenizer_path).encode(text, add_special_tokens=False).ids


def test_encoder_gives_the_ids_of_the_library(tokenizer_path):
    texts = [
        "", "  \n\n", "Don't STOP, it's 3½ µ", "İΣ ΑΣ ς", "a\xa0b\x1cc\x85d\tx", "中文 テスト", "é ́x",
        "<|endoftext|>a <|endoftext|>", "x" * 300, prose(1, 500),
    ]
    encoded = TextEncoder(tokenizer_path).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [library_ids(tokenizer_path, t) for t in texts]


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30), max_size=25))
def test_plan_places_every_piece_without_gaps_or_overflow(counts):
    plan = SequencePlan(counts, 40)
    sequences = defaultdict(list)
    for length, count in counts.items():
        for sequence, offset in zip(*plan.place(np.full(count, length), np.arange(count))):
            sequences[int(sequence)].append((int(offset), length))
    assert len(sequences) == plan.sequences
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 40
    total = sum(length * count for length, count in counts.items())
    assert plan.sequences <= 2 * total / 40 + 1


def test_plan_fills_gaps_exactly():
    # 70+30, 60+25+15 and 50+20+20+10 all make 100.
    plan = SequencePlan(Counter({70: 5, 30: 5, 60: 4, 25: 4, 15: 4, 50: 3, 20: 6, 10: 3}), 100)
    assert plan.sequences == 12


@pytest.mark.parametrize("seed", range(5))
def test_plan_needs_hardly_more_sequences_than_the_tokens_do(seed):
    """Many lengths of ordinary documents: short ones fill every gap, but perhaps one at the end."""
    rng = np.random.default_rng(seed)
    lengths = np.minimum(4096, np.ceil(rng.lognormal(5.5, 1.2, 20_000))).astype(int)
    assert SequencePlan(Counter(lengths.tolist()), 4096).sequences <= -(-int(lengths.sum()) // 4096) + 1


def test_plan_needs_no_more_sequences_than_the_tokens_do():
    counts = Counter({length: 100 for length in range(1, 101)})
    assert SequencePlan(counts, 100).sequences == 101 * 50


def test_packing_keeps_every_token(spark, tokenizer_path):
    texts = [None, "", prose(2, 900), *[prose(i, 3 + i % 40) for i in range(60)], "one two", "one two"]
    rows = pack_documents(documents(spark, texts), tokenizer_path, capacity=128, end_id=1).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, text in enumerate(texts):
        ids = np.array(library_ids(tokenizer_path, text or "") + [1], dtype="<u4")
        expected = [(n, at, len(ids[at : at + 128]), ids[at : at + 128].tobytes()) for n, at in enumerate(range(0, len(ids), 128))]
        assert sorted((r.piece, r.start, r.length, bytes(r.ids)) for r in pieces[doc_id]) == expected
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 128


def test_empty_tables(spark, tokenizer_path):
    empty = documents(spark, ["x"]).where("false")
    assert pack_documents(empty, tokenizer_path).count() == 0
    assert length_histogram(token_lengths(empty, tokenizer_path)).count() == 0


def test_histogram_answers_every_limit(spark, tokenizer_path):
    lengths = [0, 0, 3, 3, 3, 9000, 5000, 17]
    rows = length_histogram(spark.createDataFrame([(n,) for n in lengths], "tokens bigint")).collect()
    assert sorted(row.context_limit for row in rows) == sorted(set(lengths))
    for row in rows:
        limit = row.context_limit
        assert row.documents == lengths.count(limit)
        assert row.documents_within == sum(n <= limit for n in lengths)
        assert row.documents_over == sum(n > limit for n in lengths)
        assert row.tokens_within == sum(n for n in lengths if n <= limit)
        assert row.tokens_kept == sum(min(n, limit) for n in lengths)
        assert row.tokens_kept + row.tokens_lost == sum(lengths)


def test_token_lengths_match_the_library(spark, tokenizer_path):
    texts = [None, "one two three", prose(3, 50)]
    got = sorted(row.tokens for row in token_lengths(documents(spark, texts), tokenizer_path).collect())
    assert got == sorted(len(library_ids(tokenizer_path, text or "")) for text in texts)


def test_other_tokenizers_are_used_as_they_are():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert json.load(open(path))["model"]["type"] == "BPE"
    text = "Two  spaces and\na line"
    assert np.frombuffer(TextEncoder(path).encode([text])[0], "<u4").tolist() == library_ids(path, text)
