import base64
import hashlib

from pyspark.sql import functions as F

from bitecast.llm import warc
from bitecast.llm.tables import scratch_path


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def sha(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def test_round_trip(spark):
    # Made-up pages: equal payloads, empty and null ones, odd URLs.
    rows = [(1, "http://a.test/ü x", "<p>é\r\n\r\nWARC/1.1"), (2, None, None), (3, "http://b.test/\n", ""),
            (4, "u", "same"), (6, "v", "same"), (5, "w", "same"), (None, "n", "same"), (7, "long", "x" * 300_000)]
    index = warc.write_archives(pages(spark, rows).repartition(3), scratch_path(spark, "archives"))
    got = {r.page_id: r for r in warc.read_records(index).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        html = html or ""
        r = got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(html.encode()), sha(html))
        assert (r.payload is None) == (r.record_type == "revisit")
        if r.payload is not None:
            assert r.payload.decode() == html
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {3: 2, 5: 4, 6: 4}
    assert got[1].url == "http://a.test/ü%20x" and got[3].url == "http://b.test/%0A" and got[2].url is None


def test_small_payloads_stay_whole_and_selection(spark):
    index = warc.write_archives(pages(spark, [(i, "u", "ab") for i in range(40)]).coalesce(1),
                                scratch_path(spark, "archives"), min_bytes=3)
    chosen = warc.read_records(index.where(F.col("page_id") % 7 == 0)).collect()
    assert sorted(r.page_id for r in chosen) == [0, 7, 14, 21, 28, 35]
    assert {r.record_type for r in chosen} == {"response"}
    assert warc.read_records(index.limit(0)).collect() == []


def test_neighbours_share_a_read():
    import pyarrow as pa

    rows = [("a", 0, 10), ("a", 10, 10), ("a", 20 + warc.GAP_BYTES, 5), ("a", 26 + 2 * warc.GAP_BYTES, 5), ("b", 0, 1)]
    batch = pa.record_batch([pa.array(c) for c in zip(*rows)], ["file", "offset", "length"])
    assert [len(part) for part in warc._ranges([batch])] == [3, 1, 1]
