"""Dated URL lists against a plain check of every entry. Hosts are made up for the test."""

import random
from datetime import datetime, timedelta

from tidepool.llm import url_lists

DAY = datetime(2021, 1, 1)


def _plain(host, fetched, changes):
    """Whether any list had the host or a parent of it listed at the time."""
    for entry in {c[0] for c in changes}:
        if host == entry or host.endswith("." + entry):
            for name in {c[1] for c in changes}:
                past = [(c[3], c[2]) for c in changes if c[:2] == (entry, name) and c[3] <= fetched]
                if past and max(past)[1]:
                    return True
    return False


def test_captures_meet_the_entries_of_their_time(spark):
    rng = random.Random(4)
    hosts = ["a.test", "www.a.test", "x.www.a.test", "ba.test", "b.test", "c.b.test"]
    changes = [(rng.choice(hosts), rng.choice(["ads", "malware"]), rng.random() < 0.6, DAY + timedelta(rng.randrange(40)))
               for _ in range(40)]
    pages = [(i, f"https://{rng.choice(hosts)}/p?q=//b.test", DAY + timedelta(rng.randrange(45)), "clash") for i in range(300)]
    pages += pages[:2]
    got = url_lists.judge_captures(
        spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp, listing string"),
        spark.createDataFrame(changes + changes[:5], "host string, list string, listed boolean, changed_at timestamp")).collect()
    assert len(got) == len(pages)
    for r in got:
        assert (r.listing is not None) == _plain(r.url.split("/")[2], r.fetched_at, changes)
        if r.listing:
            assert r.listing.since <= r.fetched_at and (r.listing.until is None or r.fetched_at < r.listing.until)


def test_odd_urls_and_empty_tables(spark):
    urls = ["HTTP://User:pw@A.Test.:80/x", "//a.test", "a.test/x", "", None, "https://", "https://[::1]/", "x" * 100_000,
            "https://" + "a." * 50_000 + "test/"]
    hosts = spark.createDataFrame([(u,) for u in urls], "url string").select(url_lists.host_of("url").alias("h")).collect()
    assert [r.h for r in hosts[:6]] == ["a.test", "a.test", None, None, None, None] and hosts[-1].h is None
    changes = spark.createDataFrame([("a.test", None, True, DAY), (None, "x", True, DAY), ("a.test", "x", None, None)],
                                    "host string, list string, listed boolean, changed_at timestamp")
    pages = spark.createDataFrame([("//a.test", DAY), ("//a.test", None), (None, DAY)], "url string, fetched_at timestamp")
    assert [r.listing is not None for r in url_lists.judge_captures(pages, changes).collect()].count(True) == 1
    assert all(r.listing is None for r in url_lists.judge_captures(pages, changes.limit(0)).collect())
    assert url_lists.judge_captures(pages.limit(0), changes).count() == 0
