from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from corpusrank.llm import queries
from tests.llm.samples import documents, prose

# Every key here is made up for the test.
TEXTS = [
    prose(1, 300), prose(1, 300), prose(2, 300) + " token=abcdefabcdef0123", None, "", "too short", "a b c " * 40,
    *[prose(i, 80) for i in range(10, 40)],
]
SOURCES = ["a"] * 20 + ["b"] * 16 + [None]


@pytest.fixture()
def table(spark):
    return documents(spark, TEXTS, SOURCES)


def ids(df):
    return sorted(row.doc_id for row in df.collect())


def test_quality_rules_keep_documents_with_enough_to_say(spark, table):
    kept = corpus_pipeline.quality_rules(spark, table, "")
    assert kept.columns == table.columns and ids(kept) == [0, 1, 2, *range(7, 37)]


def test_one_document_of_each_group_stays(spark, table):
    kept = corpus_pipeline.near_duplicates(spark, table, "")
    assert kept.columns == table.columns and ids(kept) == [0, 2, 3, 5, 6, *range(7, 37)]


def test_secrets_are_masked_and_nothing_else_changes(spark, table):
    # A second row with the id 2 keeps its text.
    rows = table.unionByName(documents(spark, ["x", "y", "plain text without any secret"]).where("doc_id = 2"))
    scanned = corpus_pipeline.secret_scan(spark, rows, "")
    before, after = (Counter(map(tuple, df.select("doc_id", "text", "n_chars", "source", "row").collect())) for df in (rows, scanned))
    masked = prose(2, 300) + " [assign]"
    (new,) = after - before
    assert new == (2, masked, len(masked), "a", "kept as it is") and sum((before - after).values()) == 1


def test_sources_are_mixed_from_whole_documents(spark, table):
    mixed = corpus_pipeline.source_mix(spark, table, "").collect()
    assert mixed and {(r.doc_id, r.text, r.source) for r in mixed} <= {(i, t, s) for i, (t, s) in enumerate(zip(TEXTS, SOURCES))}


def test_sequences_hold_the_tokens_of_all_documents(spark, table):
    pieces = corpus_pipeline.packed(spark, table, "").collect()
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append(piece)
    encode = Tokenizer.from_file(queries.tokenizer_path()).encode
    expected = Counter(tuple(encode(text or "", add_special_tokens=False).ids + [1]) for text in TEXTS)
    assert Counter(tuple(np.frombuffer(piece.ids, "<u4").tolist()) for piece in pieces) == expected
    assert all(sum(piece.length for piece in held) <= 4096 for held in sequences.values())


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_an_empty_table(spark, table, name, stage):
    assert stage(spark, table.where("false"), "").count() == 0


def test_all_stages_in_a_row(spark, table, scratch):
    table.unionByName(table.where("doc_id > 30")).write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {piece.doc_id for piece in pieces} <= {0, 2, *range(7, 37)} and len(pieces) > 10
