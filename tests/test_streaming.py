"""Streaming jobs: results equal the batch jobs over all input, across stops and restarts."""

from collections import Counter
from datetime import datetime
from fractions import Fraction
from pathlib import Path

from tests.helpers import dump_frame, link_frame
from corpusrank.operators import graph, profiles
from corpusrank.plans import streaming_jobs
from corpusrank.sources import dump
from corpusrank.sources.links import read_adjacency
from corpusrank.sources.tables import append_batch, read_batches

LINES = [
    "A<====>1<====>alpha beta beta",
    "",
    "B<====>2<====>",
    "A<====>1<====>alpha gamma",
    "C<====>x3<====>bad id",
    "D<====>4<====>delta",
    "A<====>1<====>alpha beta beta",
]
TIMES = [datetime(2026, 3, 2), None, None, datetime(2026, 3, 9), None, datetime(2026, 3, 1), datetime(2026, 3, 3)]


def land(df, folder, part):
    df.coalesce(1).write.mode("append").parquet(folder) if part else df.coalesce(1).write.parquet(folder)


def test_term_counts_survive_restart(spark, scratch):
    lines = dump_frame(spark, LINES, times=TIMES)
    source, state = f"{scratch}/landing", f"{scratch}/state"
    land(lines.where("line_id <= 3"), source, 0)
    streaming_jobs.corpus_term_counts_stream(spark, source, state)
    land(lines.where("line_id > 3"), source, 1)
    streaming_jobs.corpus_term_counts_stream(spark, source, state)
    again = streaming_jobs.corpus_term_counts_stream(spark, source, state)
    expected = profiles.corpus_term_counts(dump.valid_articles(lines))
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in expected.collect())


def plain_bursts(lines):
    """The same bursts from (day, words) pairs, with exact fractions."""
    days = {}
    for day, words in lines:
        if day is not None:
            days.setdefault(day.date(), Counter()).update(words.lower().split())
    found = []
    for day, counts in days.items():
        earlier = sum((c for d, c in days.items() if d < day), Counter())
        for term, freq in counts.items():
            if earlier and freq >= 10:
                if Fraction(freq, counts.total()) >= 3 * Fraction(earlier[term], earlier.total()):
                    found.append((day, term, freq, earlier[term]))
    return sorted(found)


def test_late_lines_change_term_bursts(spark, scratch):
    texts = [
        (datetime(2026, 3, 2, 23, 59, 59), "kite " * 5 + "wind " * 45),
        (datetime(2026, 3, 3), "kite " * 15 + "sail " * 10 + "Wind " * 25),
        (datetime(2026, 3, 4), "sail " * 30 + "reef " * 9 + "kite " * 11),
        (None, "reef " * 50),
        (datetime(2026, 3, 1, 12), "sail " * 40 + "kite " * 60),
        (datetime(2026, 3, 4, 5), "reef"),
    ]
    lines = dump_frame(spark, [f"A<====>{i}<====>{words}" for i, (_, words) in enumerate(texts)], times=[t for t, _ in texts])
    source, state = f"{scratch}/landing", f"{scratch}/state"
    for part, (first, last) in enumerate([(1, 4), (5, 6)]):
        land(lines.where(f"line_id BETWEEN {first} AND {last}"), source, part)
        got = streaming_jobs.term_bursts_stream(spark, source, state)
        assert sorted(map(tuple, got.collect())) == plain_bursts(texts[:last])
    assert plain_bursts(texts[:4]) != plain_bursts(texts)


def test_quarantine_exactly_once(spark, scratch):
    lines = dump_frame(spark, LINES, times=TIMES)
    source, state = f"{scratch}/landing", f"{scratch}/state"
    land(lines.where("line_id % 2 = 0"), source, 0)
    streaming_jobs.dump_quarantine_stream(spark, source, state)
    land(lines.where("line_id % 2 = 1"), source, 1)
    streaming_jobs.dump_quarantine_stream(spark, source, state)
    got = streaming_jobs.dump_quarantine_stream(spark, source, state)
    assert sorted((r.line_id, r.reason) for r in got.collect()) == [(3, "short"), (5, "bad_id")]
    articles = streaming_jobs.valid_articles_of(spark, state)
    assert sorted(r.line_id for r in articles.collect()) == [1, 4, 6, 7]


def test_adjacency_merge_counts_repeated_lines_once(spark, scratch):
    lines = link_frame(spark, ["1: 2 3", "2: 1", "1: 2 3", "1: 4", "3: "])
    source, state = f"{scratch}/landing", f"{scratch}/state"
    land(lines.where("line_id <= 2"), source, 0)
    streaming_jobs.adjacency_merge_stream(spark, source, state)
    land(lines.where("line_id > 2"), source, 1)
    got = streaming_jobs.adjacency_merge_stream(spark, source, state)
    expected = graph.merge_adjacency(read_adjacency(lines))
    assert sorted((r.src, r.dsts) for r in got.collect()) == sorted((r.src, r.dsts) for r in expected.collect())
    assert {r.src: r.dsts for r in got.collect()} == {1: [2, 3, 4], 2: [1]}


def test_a_repeated_micro_batch_counts_once(spark, scratch):
    log, rows = f"{scratch}/log", spark.createDataFrame([("kite", 2)], "term string, freq bigint")
    for batch_id in (0, 1, 1):
        append_batch(rows, log, batch_id)
    (Path(log) / "batch-000000000001" / "attempt-0-stopped").mkdir()
    assert read_batches(spark, log, rows.schema).count() == 2
