import base64
import hashlib
import io

import pytest
import zstandard
from pyarrow import fs
from pyspark.sql import functions as F

from paddock.llm import warc


def test_round_trip_and_revisits(spark, scratch):
    pages = [(i, f"http://h/{i}?a b%20c", f"<p>page {i % 7} é</p>" * (1 + i % 7 * 500)) for i in range(5, 200)]
    pages += [(300, None, None), (301, "u", ""), (302, "line\r\nbreak", "x"), (302, "line\r\nbreak", "x"), (None, "n", "only"), (400, "big", "z\r\n\r\n" * 500_000)]
    docs = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string").repartition(3)
    index = warc.write_bundles(docs, scratch + "/archives")
    found = warc.read_bundles(index).collect()
    first = {}
    for i, _, html in pages:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    expected = []
    for i, url, html in pages:
        payload = (html or "").encode()
        again = i is not None and first[html or ""] != i
        expected.append((i, url, "revisit" if again else "response", first[html or ""] if again else None, len(payload),
                         base64.b32encode(hashlib.sha1(payload).digest()).decode(), None if again else html or ""))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)

    one = warc.read_records(index.where("page_id in (6, 302)")).collect()
    assert sorted(r.page_id for r in one) == [6, 302, 302] and {r.payload for r in one} == {pages[1][2], "x"}

    bundle = index.where(F.col("page_id") == 400).first().bundle
    data = fs.LocalFileSystem().open_input_file(bundle).read()
    plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
    assert plain.startswith(b"WARC/1.1\r\n") and b"<urn:page:400>" in plain


def test_small_payloads_are_no_revisits(spark, scratch):
    docs = spark.createDataFrame([(1, "a", "same"), (2, "b", "same")], "page_id long, url string, html string")
    found = warc.read_bundles(warc.write_bundles(docs, scratch, min_revisit_bytes=5)).collect()
    assert {r.record_type for r in found} == {"response"}


def test_no_rows_and_cut_bundle(spark, scratch):
    docs = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_bundles(warc.write_bundles(docs, scratch)).collect() == []
    with pytest.raises(ValueError, match="cut short"):
        warc.seek_table(io.BytesIO(b"0" * 50), 50)
