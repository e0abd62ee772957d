"""Web archives of limited size hold every record; the pages are made up for the test."""

from __future__ import annotations

from pathlib import Path

from wardmart.llm import warc


def test_archives_end_at_their_size(spark):
    html = "repeat(sha2(cast(id as string), 512), 20)"  # 2,560 bytes that hardly compress below half
    pages = spark.range(0, 300, 1, 2).selectExpr("id as page_id", "concat('http://example.org/', id) as url", f"{html} as html")
    path = warc.write_archives(pages, archive_bytes=60_000)
    files = [p for p in Path(path.removeprefix("file:")).glob("part-*") if p.stat().st_size]
    assert len(files) >= 300 * 2_560 // 66_000
    records = [len(list(warc.read_records(p.read_bytes()))) for p in files]
    assert sum(records) == 300 and max(records) <= 60_000 // 2_560 + 1
    back = {r.page_id: (r.url, r.payload.decode()) for r in warc.read_archives(spark, path).collect()}
    assert back == {r.page_id: (r.url, r.html) for r in pages.collect()}
