"""Text sources and sinks: line numbering, delimited round trips, sharded exports and snapshot tables."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tests.helpers import dump_frame
from corpusrank.operators import profiles
from corpusrank.operators.numbering import sequence_number
from corpusrank.sources import dump
from corpusrank.sources.delimited import read_delimited, write_delimited
from corpusrank.sources.current_articles import merge_current_articles
from corpusrank.sources.tables import read_snapshot
from corpusrank.sources.text_files import read_lines, read_titles


def write_files(folder, contents):
    import os

    os.makedirs(folder)
    for i, text in enumerate(contents):
        with open(f"{folder}/part-{i:05d}.txt", "w", newline="") as handle:
            handle.write(text)
    return folder


def test_read_lines_splits_at_every_line_end(spark, scratch):
    folder = write_files(f"{scratch}/lines", ["a\r\nb\rc\n", "\n  x \n"])
    assert sorted(r.text for r in read_lines(spark, folder).collect()) == sorted(["a", "b", "c", "", "  x "])


def test_read_titles_numbers_lines_across_files_and_splits(spark, scratch):
    titles = [f"Title_{i}" for i in range(1, 3001)]
    titles[10] = ""
    chunks = ["".join(t + "\n" for t in titles[i:i + 1000]) for i in range(0, 3000, 1000)]
    folder = write_files(f"{scratch}/titles", chunks)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = sorted((r.id, r.title) for r in read_titles(spark, folder, ranges=5).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(i + 1, t) for i, t in enumerate(titles)]


def test_small_dictionary_blank_line_uses_an_id(spark, scratch):
    folder = write_files(f"{scratch}/small", ["A\n\nC\n"])
    assert sorted(tuple(r) for r in read_titles(spark, folder).collect()) == [(1, "A"), (2, ""), (3, "C")]


def test_sequence_number_is_gap_free(spark):
    df = spark.range(0, 5000).withColumn("key", F.format_string("%05d", (F.col("id") * 7919) % 5000))
    rows = sequence_number(df, ["key"], ranges=7).collect()
    assert sorted(r.seq for r in rows) == list(range(1, 5001))
    assert all(r.seq == int(r.key) + 1 for r in rows)


SCHEMA = StructType([StructField("doc_id", LongType()), StructField("term", StringType()), StructField("tfidf", DoubleType())])


def test_delimited_round_trip(spark, scratch):
    rows = [(1, "a", 0.1), (2, "b", 1e-7), (3, "c", 123456789.125)]
    df = spark.createDataFrame(rows, SCHEMA)
    write_delimited(df, f"{scratch}/out", ["doc_id", "term", "tfidf"])
    assert sorted(tuple(r) for r in read_delimited(spark, f"{scratch}/out", SCHEMA).collect()) == rows


def test_delimited_writer_refuses_separator_and_existing_path(spark, scratch):
    df = spark.createDataFrame([(1, "a\tb", 0.5)], SCHEMA)
    with pytest.raises(Exception, match="separator or a line break"):
        write_delimited(df, f"{scratch}/bad", ["doc_id", "term", "tfidf"])
    ok = spark.createDataFrame([(1, "a", 0.5)], SCHEMA)
    write_delimited(ok, f"{scratch}/twice", ["doc_id", "term", "tfidf"])
    with pytest.raises(Exception, match="already exists"):
        write_delimited(ok, f"{scratch}/twice", ["doc_id", "term", "tfidf"])
    assert read_delimited(spark, f"{scratch}/twice", SCHEMA).count() == 1


def test_repeated_export_becomes_the_newest_version(spark, scratch):
    path = f"{scratch}/export"
    for value in (0.5, 0.25, 0.125):
        df = spark.createDataFrame([(1, "a", value)], SCHEMA)
        write_delimited(df, path, ["doc_id", "term", "tfidf"], overwrite=True)
        assert [row.tfidf for row in read_delimited(spark, path, SCHEMA).collect()] == [value]
    assert [row.value for row in spark.read.text(path).collect()] == ["1\ta\t0.5"]


def test_escaped_free_text_stays_on_one_line(spark, scratch):
    df = spark.createDataFrame([(1, "a\tb\r\\")], "doc_id bigint, summary string")
    write_delimited(df, f"{scratch}/esc", ["doc_id", "summary"], escape=True)
    assert [r.value for r in spark.read.text(f"{scratch}/esc").collect()] == ["1\ta\\tb\\r\\\\"]


def test_reader_rejects_wrong_field_count(spark, scratch):
    folder = write_files(f"{scratch}/short", ["1\ta\n"])
    with pytest.raises(Exception, match="expected 3 fields"):
        read_delimited(spark, folder, SCHEMA).collect()


def test_current_articles_merge_is_idempotent(spark, scratch):
    lines = ["A<====>1<====>old", "A<====>1<====>new", "B<====>2<====>only", "A<====>1<====>untimed"]
    times = [datetime(2026, 3, 1), datetime(2026, 3, 5), None, None]
    candidates = dump.valid_articles(dump_frame(spark, lines, times=times))
    table = f"{scratch}/current"
    first = sorted((r.doc_id, r.text) for r in merge_current_articles(candidates, table).collect())
    assert first == [(1, "new"), (2, "only")]
    late = dump.valid_articles(dump_frame(spark, ["A<====>1<====>late"], times=[datetime(2026, 2, 20)]))
    merge_current_articles(late, table)
    again = sorted((r.doc_id, r.text) for r in merge_current_articles(candidates, table).collect())
    assert again == first
    assert sorted((r.doc_id, r.text) for r in read_snapshot(spark, table).collect()) == first


def read_in_file_order(folder):
    import glob

    lines = []
    for part in sorted(glob.glob(f"{folder}/part-*")):
        lines += open(part).read().splitlines()
    return lines


def test_global_order_survives_across_part_files(spark, scratch):
    counts = spark.createDataFrame(
        [(f"t{i:04d}", (i * 37) % 11) for i in range(2000)], "term string, freq bigint"
    ).repartition(6)
    write_delimited(counts.orderBy(F.desc("freq"), "term"), f"{scratch}/profile", ["term", "freq"])
    keys = [(-int(f), t) for t, f in (line.split("\t") for line in read_in_file_order(f"{scratch}/profile"))]
    assert len(keys) == 2000 and keys == sorted(keys)


def test_frequency_bands_have_inclusive_upper_bounds(spark):
    freqs = [10001, 10000, 101, 100, 11, 10, 6, 5, 4, 3]
    df = spark.createDataFrame([(f,) for f in freqs], "freq bigint")
    got = [r.band for r in df.select(profiles.frequency_band(F.col("freq")).alias("band")).collect()]
    assert got == [0, 1, 1, 2, 2, 3, 3, 4, 4, 5]
