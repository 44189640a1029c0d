import hashlib

from chemtide.llm import web_archive as W
from chemtide.llm.store import shared_folder

SCHEMA = "page_id long, url string, html string"


def expected(rows):
    first = {}
    for page, _, html in sorted(rows, key=lambda r: r[0]):
        first.setdefault(html, page)
    out = set()
    for page, _, html in rows:
        data = (html or "").encode()
        again = len(data) >= 100 and first[html] != page
        out.add((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response",
                 first[html] if again else None))
    return out


def archived(spark, rows, wanted=None, **columns):
    folder = shared_folder(spark, "archive-test")
    pages = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as key", "2 as digest", "3 as first_id")
    parts = W.write_archive(pages, folder)
    urls = pages.where("page_id is not null") if wanted is None else spark.createDataFrame([(u,) for u in wanted], "url string")
    return W.captures(parts, folder, urls)


def results(df):
    return sorted(map(tuple, df.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()))


def test_round_trip_with_odd_rows(spark):
    page = "<p>ä page</p>\r\n\r\n" * 20
    rows = [(1, "http://a.org/x", page), (2, "https://www.b.org/?q=1#part", page), (3, None, None), (4, "", ""),
            (5, "http://a.org/x", "short"), (6, "http://c.org/", "short"), (7, "not a url\tat all\n", page),
            (8, "http://a.org/x", "long " * 300_000), (9, "http://é.org/ü", "x" * 99), (10, "http://é.org/ü", "x" * 99),
            (11, "http://é.org/ü", "y" * 100), (12, "http://user@a.org:80/x", "y" * 100)]
    assert results(archived(spark, [*rows, (None, "http://a.org/x", page)])) == sorted(expected(rows))


def test_many_captures_of_one_url_go_over_blocks(spark):
    rows = [(k, "http://a.org/" if k % 3 else f"http://a.org/{k}", f"page {k % 50} " * 20) for k in range(2000)]
    assert results(archived(spark, rows)) == sorted(expected(rows))


def test_lookup_reads_only_the_wanted_urls(spark):
    rows = [(k, f"http://site{k % 40}.org/{k}", f"text {k}") for k in range(1500)]
    found = archived(spark, rows, ["http://site7.org/7", "http://site9.org/missing", "https://SITE8.org/48#top"])
    assert sorted(r.page_id for r in found.collect()) == [7, 48]


def test_empty_table(spark):
    assert archived(spark, []).count() == 0
