"""The paged feed: pages are asked for until the snapshot ends, by one reader or several."""

import json

import pytest

from roadmart.sources.paged_feed import land_feed, read_feed


@pytest.mark.parametrize("readers", [1, 3])
def test_pages_are_read_until_the_snapshot_ends(spark, tmp_path, readers):
    """Made-up snapshots: one ends with a short page, one with a full one, one holds nothing."""
    sizes = {1: [4, 4, 1], 2: [4, 4], 3: [0], 10: [2]}
    expected = []
    for poll, pages in sizes.items():
        for page, size in enumerate(pages, 1):
            folder = tmp_path / "feed" / f"poll_id={poll}" / f"page={page}"
            folder.mkdir(parents=True)
            records = [{"segmentid": str(k % 3), "_last_updt": f"2024-12-30 10:0{k}:00.0", "street": "a\n\"é", "more": 1} for k in range(size)]
            (folder / "part-0.txt").write_text(json.dumps(records))
            (folder / "_SUCCESS").write_text("")
            expected += [(poll, page, r["segmentid"], r["_last_updt"], r["street"], None) for r in records]
    feed = str(tmp_path / "feed")
    got = read_feed(spark, feed, 4, readers).select("poll_id", "page", "segmentid", "_last_updt", "street", "_traffic")
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))
    report = {(r.poll_id, r.page): (r.records, r.newest.minute, r.oldest.minute)
              for r in land_feed(spark, feed, str(tmp_path / "landed"), 4, readers).collect()}
    assert report == {(poll, page): (n, n - 1, 0) for poll, pages in sizes.items() for page, n in enumerate(pages, 1) if n}
