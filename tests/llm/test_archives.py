"""WARC archives: round trips, revisits and the order of the index."""

import base64
import hashlib
import heapq
import random

import pytest

from starweave.llm.loser_tree import merge_runs
from starweave.llm.warc import capture_index, url_key, write_archives

BETWEEN = "\r\n\r\nWARC/1.1\r\n"


@pytest.mark.parametrize("runs", [0, 1, 2, 3, 7, 16])
def test_merge_equals_sorting(runs):
    rng = random.Random(runs)
    lists = [sorted(rng.choices(range(30), k=rng.randint(0, 20))) for _ in range(runs)]
    assert list(merge_runs(lists)) == list(heapq.merge(*lists))


def test_round_trip(spark, scratch):
    payloads = ["a" + BETWEEN + "b", "a\r\n", "\r\n\r\n", "", None, BETWEEN, "a" + BETWEEN + "b", "é" * 5000, "same", "same", "same"]
    urls = ["http://b.org/x", "https://www.a.org/?q=1", None, "no url", "http://b.org/\r\nWARC-Type: x", *["http://b.org/"] * 6]
    rows = [(i, u, p, "x") for i, (u, p) in enumerate(zip(urls, payloads, strict=True))]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(2), f"{scratch}/archives")
    found = capture_index(spark, f"{scratch}/archives").collect()
    holder = {p or "": i for i, p in enumerate(payloads)}
    for r in found:
        payload = payloads[r["page_id"]] or ""
        last, data = holder[payload], payload.encode()
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert r["payload_bytes"] == len(data)
        assert (r["record_type"], r["refers_to"]) == (("response", None) if r["page_id"] == last else ("revisit", last))
    order = [(r["url_key"], r["captured_at"], r["page_id"]) for r in found]
    assert order == sorted(order) and len(order) == len(rows)


def test_small_payloads_are_not_revisited(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    write_archives(pages, f"{scratch}/archives", least_revisit_bytes=3)
    assert {r["record_type"] for r in capture_index(spark, f"{scratch}/archives").collect()} == {"response"}


def test_no_pages(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/archives")
    assert capture_index(spark, f"{scratch}/archives").collect() == []


def test_url_key_ignores_scheme_and_orders_by_domain():
    assert url_key("HTTPS://www.Example.org/A?b") == "org,example,www)/a?b"
    assert url_key("http://[bad") == "http://[bad"
