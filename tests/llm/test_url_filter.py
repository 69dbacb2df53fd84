from urllib.parse import urlsplit

from pyspark.sql import functions as F

from ferrule.llm import url_filter as uf

RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]


def test_verdicts(spark):
    urls = {1: "http://a.com/x", 2: "HTTP://B.Example.COM/en/1?q#f", 3: "https://www.example.com/en/1", 4: "http://x.net/es/1",
            5: "http://x.net/en/1/?utm_source=a&b=2&a=1#top", 6: "http://x.net/en/2", 7: None, 8: "no scheme/x", 9: "http://com",
            10: "http://notexample.com/en/1", 11: "http://x.org/a?u=http://y.com/b", 12: "", 13: "http://x.net?/es/"}
    pages = spark.createDataFrame(list(urls.items()) + [(5, urls[5])], "page_id bigint, url string").withColumn("host", F.lit(1))
    listed = spark.createDataFrame([("https://www.x.net/en/1?a=1&b=2",), (None,), ("http://a.com/x",), ("https://www.x.net/en/1?a=1&b=2",)], "url string")
    rows = uf.filter_urls(pages, RULES, listed).collect()
    assert len(rows) == len(urls) + 1
    got = {r.page_id: (r.rule, r.verdict) for r in rows}
    assert got == {1: ("com/", "allow"), 2: ("example.com/en/", "block"), 3: ("www.example.com/en/", "allow"), 4: ("net/es/", "block"),
                   5: (None, "block"), 6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow"), 9: (None, "allow"),
                   10: ("com/", "allow"), 11: (None, "allow"), 12: (None, "allow"), 13: (None, "allow")}
    for r in rows:
        url = urls[r.page_id] or ""
        parts = urlsplit(url) if "://" in url else urlsplit("")
        assert (r.host, r.path) == (parts.netloc.lower(), parts.path)
    assert uf.filter_urls(pages.limit(0), RULES, listed).count() == 0
    assert uf.filter_urls(pages, [], listed.limit(0)).where("verdict = 'block'").count() == 0


def test_filter_passes_all_listed_urls_and_few_others(spark):
    listed = spark.range(20_000).selectExpr("concat('a.com/', id) as listed")
    rows = spark.range(40_000).selectExpr("id", "concat('a.com/', id) as url")
    rows = rows.union(spark.createDataFrame([(-1, None)], "id bigint, url string"))
    passed, cleared = ({r.id for r in part.collect()} for part in uf.split_by_filter(rows, "url", listed, "listed"))
    assert set(range(20_000)) <= passed and len(passed) < 20_200
    assert passed | cleared == set(range(-1, 40_000)) and not passed & cleared and -1 in cleared
