"""The dated block list on made-up addresses."""

from funnelcast.operators.blocklist import blocked_captures
from tests.builders import ts

ENTRIES = [
    ("Bad.example/", "add", "2026-01-01"), ("bad.example", "remove", "2026-02-01"), ("bad.example", "add", "2026-02-01"),
    ("bad.example", "remove", "2026-03-01"), ("site.example/Ads", "add", "2026-01-15"), ("site.example/Ads/", "add", "2026-02-15"),
    ("late.example", "add", None), ("deep.example/a//b", "add", "2025-01-01"),
]
CAPTURES = {
    ("http://bad.example/x", "2026-01-01"): True, ("HTTPS://me:pw@www.BAD.example:80?q", "2026-02-01"): True,
    ("http://bad.example", "2026-03-01"): False, ("http://bad.example", "2025-12-31"): False,
    ("http://notbad.example", "2026-01-05"): False, ("http://bad.example.org", "2026-01-05"): False,
    ("http://m.site.example/Ads/1", "2026-01-16"): True, ("http://site.example/Ads#top", "2026-04-01"): True,
    ("http://site.example/ads", "2026-01-16"): False, ("http://site.example/Ads2", "2026-01-16"): False,
    ("http://late.example", "2026-01-05"): False, ("ftp://bad.example", "2026-01-05"): False, ("bad.example", "2026-01-05"): False,
    ("http://deep.example/a//b/c", "2026-01-05"): True, ("http://deep.example/a/b", "2026-01-05"): False,
    (None, "2026-01-05"): None, ("http://bad.example", None): None,
    ("http://site.example/Ads/" + "x/" * 16_000, "2026-01-16"): True,
}


def test_captures_are_judged_at_their_time(spark):
    entries = spark.createDataFrame([(n, a, ts(at)) for n, a, at in ENTRIES], "name string, action string, listed_at timestamp_ntz")
    rows = [(i, url, ts(at)) for i, (url, at) in enumerate(CAPTURES)]
    captures = spark.createDataFrame(rows + rows[:3], "capture_id bigint, url string, fetched_at timestamp_ntz")
    got = blocked_captures(captures, entries).orderBy("capture_id").collect()
    assert {(r.url, str(r.fetched_at.date()) if r.fetched_at else None): r.blocked for r in got} == CAPTURES
    assert len(got) == len(CAPTURES)
    assert {r.blocked for r in blocked_captures(captures, entries.where("false")).collect()} == {None, False}
    assert blocked_captures(captures.where("false"), entries).count() == 0
