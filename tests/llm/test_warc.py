import gzip
import hashlib
import io

from pyspark.sql import functions as F

from corpusrank.llm import warc
from tests.llm.samples import prose


def pages(spark, htmls):
    rows = [(i, None if i == 1 else f"https://example.org/é/{i}", html, "extra") for i, html in enumerate(htmls)]
    return spark.createDataFrame(rows, "page_id bigint, url string, html string, held_by string")


def test_pages_survive_the_round_trip(spark):
    long, short = prose(1, 400), "<p>short</p>"
    htmls = [long, None, "", short, long, short, prose(2, 3000), "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", long]
    rows = {row.page_id: row for row in warc.archive_pages(pages(spark, htmls)).collect()}
    assert len(rows) == len(htmls)
    for page_id, html in enumerate(htmls):
        payload, row = (html or "").encode(), rows[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        expected = ("revisit", 8) if page_id in (0, 4) else ("response", None)
        assert (row.record_type, row.refers_to) == expected


def test_each_record_is_a_member_found_by_its_offset(spark, scratch):
    htmls = [prose(i, 50) for i in range(20)]
    entries = warc.write_streams(pages(spark, htmls).coalesce(1), f"{scratch}/streams")
    marked = entries.withColumn("held_by", F.lit(None).cast("string"))
    archives = warc.normalise_streams(marked, f"{scratch}/members").collect()
    assert [row.records for row in archives] == [20]
    with open(archives[0].archive, "rb") as file:
        data = file.read()
    with open(archives[0].archive + warc.INDEX_SUFFIX) as file:
        places = [eval(line) for line in file]
    payloads = []
    for place in places:
        record = gzip.decompress(data[place["offset"] : place["offset"] + place["length"]])
        payloads.append(warc.parse_record(record)[1].partition(b"\r\n\r\n")[2].decode())
    assert payloads == htmls
    # The whole file is still an ordinary gzip file with the same records in the same order.
    assert len(list(warc.records_of_stream(io.BytesIO(data)))) == 20


def test_no_pages(spark):
    assert warc.archive_pages(pages(spark, ["x"]).where("false")).count() == 0
