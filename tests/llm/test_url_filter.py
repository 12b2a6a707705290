from pyspark.sql import functions as F

from revstar.llm.url_filter import judge_urls, linked_address

PAGES = [  # url, html, verdict, rule
    ("http://Shop.EXAMPLE.net/en/1?x=/y", None, "allow", "example.net/en/"),
    ("http://example.net/de/1", None, "block", "net/"),
    ("https://notexample.com/de/1", "", "allow", None),
    ("https://www.example.com/de/5#top", "<p>", "block", "example.com/de/"),
    ("https://www.example.com/fr/5", None, "allow", None),
    ("https://other.info/a", '<link rel="canonical" href="https://www.example.com/de/9">', "block", None),
    ("http://other.info/a/?utm_source=feed", None, "block", None),                     # same page as the one above
    ("https://third.info/b", "<meta http-equiv='refresh' content='0; url=https://bad.net/x'>", "block", None),
    ("https://fourth.info/c", '<link href="https://bad.net/y" rel=canonical><link rel="canonical" href="https://x.org/fr/1">',
     "allow", None),                                                                     # an allowed alias wins
    ("https://fifth.info/d", '<link rel="stylesheet" href="https://bad.net/z">', "allow", None),
    ("no address", None, "allow", None), (None, None, "allow", None), ("https://x.org/fr/", None, "allow", "org/fr/")]


def test_verdicts(spark):
    rows = [(i, url, html, "x") for i, (url, html, _, _) in enumerate(PAGES)]
    pages = spark.createDataFrame(rows + [(len(rows), PAGES[5][0], None, "x")],
                                  "page_id long, url string, html string, label string")
    got = {r.page_id: r for r in judge_urls(pages).collect()}
    assert [(got[i].verdict, got[i].rule) for i in range(len(PAGES))] == [(v, r) for _, _, v, r in PAGES]
    assert got[len(rows)].verdict == "block"                                            # a repeated address
    assert (got[0].host, got[0].path, got[10].host, got[11].path) == ("shop.example.net", "/en/1", "", "")
    assert judge_urls(pages.limit(0)).count() == 0


def test_relative_links(spark):
    page = "http://a.info/de/x.html?k=1"
    want = {"page.html": "http://a.info/de/page.html", "//bad.net/y": "http://bad.net/y", "/z": "http://a.info/z",
            "../fr/./y?u=../v": "http://a.info/fr/y?u=../v", "..": "http://a.info/", "?k=2": "http://a.info/de/x.html?k=2",
            "in?to=https://b.info/": "http://a.info/de/in?to=https://b.info/", "https://b.info/c": "https://b.info/c", "#top": None}
    links = spark.createDataFrame([(x,) for x in want], "link string")
    assert {r[0]: r[1] for r in links.select("link", linked_address(F.col("link"), F.lit(page))).collect()} == want
    pages = spark.createDataFrame([(1, "https://a.info/1", '<link rel="canonical" href="//bad.net/y">'),
                                   (2, "https://www.example.com", '<link rel="canonical" href="de/9">')],
                                  "page_id long, url string, html string")
    assert {r.verdict for r in judge_urls(pages).collect()} == {"block"}
