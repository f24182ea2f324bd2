import base64
import hashlib
import io

import zstandard

from formline.llm import warc
from formline.session import work_path


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_back(spark, pages):
    folder = work_path(spark, "archive-test")
    index = warc.write_archive(pages, folder)
    return index, [tuple(r) for r in warc.read_archive(index, folder, payloads=True).select(
        "page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload").collect()]


def plain_records(rows):
    keeper = {}
    for page_id, _, html in rows:
        keeper[html or ""] = max(page_id, keeper.get(html or "", page_id))
    for page_id, url, html in rows:
        data = (html or "").encode()
        first = keeper[html or ""] == page_id
        yield (page_id, url, len(data), digest(data), "response" if first else "revisit",
               None if first else keeper[html or ""], data if first else None)


def test_round_trip_of_pages(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").select("page_id", "url", "html")
    rows = [tuple(r) for r in table.collect()]
    _, got = read_back(spark, table)
    assert sorted(got, key=str) == sorted(plain_records(rows), key=str)


def test_odd_rows(spark):
    rows = [(1, "http://a", "\r\n\r\nWARC/1.1"), (2, None, "é" * 2_000_000), (3, "http://b\r\nX: y", None),
            (4, "http://c", ""), (5, "http://a", "\r\n\r\nWARC/1.1")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    _, got = read_back(spark, pages)
    want = [(i, u.replace("\r\n", "%0D%0A").replace(" ", "%20") if u else u, *rest)
            for i, u, *rest in plain_records(rows)]
    assert sorted(got, key=str) == sorted(want, key=str)
    # Rows without an id, and the same row twice: one keeps the payload, all are kept.
    again = spark.createDataFrame([(7, "u", "same"), (7, "u", "same"), (None, "u", "same"), (None, "v", "own")],
                                  "page_id bigint, url string, html string")
    _, got = read_back(spark, again)
    assert sorted((str(r[0]), r[4], r[5]) for r in got) == [
        ("7", "response", None), ("7", "revisit", 7), ("None", "response", None), ("None", "revisit", 7)]
    assert read_back(spark, pages.limit(0))[1] == []


def test_frames_are_independent_and_listed_at_the_end():
    stream = io.BytesIO()
    bundle = warc.BundleWriter(stream, frame_bytes=100)
    records = [bytes([65 + k]) * (30 + 40 * (k % 3)) for k in range(20)]
    places = [bundle.add(r) for r in records]
    bundle.close()
    data = stream.getvalue()
    stream.size = lambda: len(data)
    reader = warc.BundleReader(stream)
    for record, (frame, offset) in zip(records, places):
        assert reader.frame(frame)[offset:offset + len(record)] == record
    # Any Zstandard reader can read the bundle as a whole.
    whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
    assert whole == b"".join(records)
