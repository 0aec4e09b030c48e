"""Pages written to archives and read back."""

from __future__ import annotations

import base64
import hashlib

from arrearage.llm.queries import page_captures
from arrearage.llm.stored import new_folder
from arrearage.llm.warc import read_archives, write_archives


def test_round_trip(spark):
    pages = {1: "<p>one</p>", 2: "twice", 5: "twice", 3: None, 4: "", 6: "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nb é\n", 7: "twice"}
    df = spark.createDataFrame([(i, f"http://e.example/{i} x" if i != 2 else None, h, 0) for i, h in pages.items()],
                               "page_id long, url string, html string, payload int")
    folder = new_folder(spark, "archives")
    write_archives(df, folder)
    found = {int(r.metadata.split("\r\n")[0].split(": ")[1]): r for r in read_archives(spark, folder).collect()}
    assert set(found) == set(pages)
    for i, row in found.items():
        payload = (pages[i] or "").encode()
        assert row.response.digest == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert f"payload-length: {len(payload)}" in row.metadata and row.request.startswith("GET ")
        assert row.response.url == (None if i == 2 else f"http://e.example/{i}%20x")
        largest = max(k for k, h in pages.items() if (h or "") == (pages[i] or ""))
        assert row.response.type == ("response" if i == largest else "revisit")
        assert row.response.payload == (payload.decode() if i == largest else None)
        assert (row.response.refers_to or "").startswith(f"<urn:page:{largest}:" if i != largest else "")


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, "u", "x"), (1, "u", "x"), (None, None, None), (None, None, None), (2, "u", "x" * 300_000)],
                               "page_id long, url string, html string")
    folder, empty = new_folder(spark, "archives"), new_folder(spark, "archives")
    write_archives(df, folder)
    types = sorted(r.response.type for r in read_archives(spark, folder).collect())
    assert types == ["response"] * 3 + ["revisit"] * 2
    write_archives(df.limit(0), empty)
    assert read_archives(spark, empty).count() == 0


def test_unused_payloads_are_not_moved(spark, tmp_path):
    spark.createDataFrame([(1, "u", "x"), (2, "u", "x")], "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet")
    found = page_captures(spark, str(tmp_path))
    assert " AS payload#" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in found.collect()} == {
        (1, 1, "revisit", 2), (2, 1, "response", None)}
