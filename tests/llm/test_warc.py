"""Archives as exact round trips, and damaged ones; all pages are made up."""

from __future__ import annotations

import gzip
import hashlib
import random

from carelake.llm.warc import read_archives, record, salvage, write_archives
from carelake.session import run_folder


def test_pages_come_back_with_copies_as_revisits(spark):
    long = "é" * 700
    htmls = [None, "", "short", "short", long, long, "x" * 999, "x" * 999, "y" * 1000, "y" * 1000, long + "\r\n\r\nWARC/1.1\r\n", "z" * 300_000]
    rows = [(i, f"http://a.example/{i}\n", h, "clash") for i, h in enumerate(htmls)] + [(4, None, long, "clash")]
    path = run_folder(spark, "test")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, digest string"), path)
    got = read_archives(spark, path).collect()
    assert len(got) == len(rows) and not any(r.gap for r in got)
    for r in got:
        i = int(r.record_id.rpartition(":")[2])
        payload = (htmls[i] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        first = {4: 5, 8: 9}.get(i)
        assert (r.record_type, r.refers_to) == (("revisit", f"urn:page:{first}") if first else ("response", None))
        assert r.payload == (b"" if first else payload)
    empty = run_folder(spark, "test")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), empty)
    assert read_archives(spark, empty).count() == 0


def test_records_around_damage_are_recovered():
    # Deliberately corrupted archives, made for this test.
    rng = random.Random(6)
    records = [record("response", f"urn:page:{i}", "u", rng.randbytes(3000), None, "2024-01-01T00:00:00Z") for i in range(9)]
    for parts in ([gzip.compress(r) for r in records], records):
        places = [sum(map(len, parts[:i])) for i in range(10)]
        data = bytearray(b"".join(parts))
        data[places[2] + 1500] ^= 0xFF
        del data[places[5] : places[5] + 40]
        data = bytes(data[:-700]) + b"junk"
        found = list(salvage(data))
        assert [r["record_id"][9:] for r in found if "gap" not in r] == [str(i) for i in (0, 1, 3, 4, 6, 7)]
        gaps = [(r["offset"], r["length"]) for r in found if "gap" in r]
        assert gaps == [(places[2], places[3] - places[2]), (places[5], places[6] - places[5] - 40), (places[8] - 40, len(data) - places[8] + 40)]
    whole = gzip.compress(b"".join([*records[:3], b"damaged" + records[3], records[4]]))
    assert [r.get("record_id", "gap")[-1] for r in salvage(whole)] == ["0", "1", "2", "3", "4", "p"]
    assert list(salvage(b"")) == []
