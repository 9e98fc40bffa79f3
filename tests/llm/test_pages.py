"""Url rules and main text.  All urls and pages are made up for the tests."""

from tally.llm import main_text, url_rules

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("com/de/", "block"), ("bad.net/", "block"), ("good.net/", "allow")]


def judged(spark, urls, links=()):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    found = url_rules.judge(pages, rules, spark.createDataFrame(list(links), "url string, target string")).collect()
    assert len(found) == len(urls)
    return [(r.host, r.path, r.rule, r.verdict) for r in sorted(found, key=lambda r: r.page_id)]


def test_longest_rule_decides(spark):
    urls = ["http://A.Example.org/es/1?x#y", "https://example.org/en", "x://notexample.com/de/", "http://org", None, "example.org/es/", ""]
    assert judged(spark, urls) == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en", "org/", "allow"),
        ("notexample.com", "/de/", "com/de/", "block"), ("org", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
    ]


def test_aliases_follow_rules(spark):
    links = [
        ("http://a.io/1", "http://b.io/1"), ("http://b.io/1", "http://bad.net/"), ("http://c.io/", "http://bad.net/2"),
        ("http://c.io/", "https://good.net/"), (None, "http://a.io/1"),
    ]
    urls = ["https://a.io/1/?utm_source=feed#top", "http://b.io/1", "http://c.io", "http://bad.net/2", "http://d.io/1"]
    assert [v for *_, v in judged(spark, urls, links)] == ["block", "block", "allow", "block", "allow"]


def test_link_targets_are_resolved(spark):
    targets = {
        "//other.org/x": "http://other.org/x", "page.html": "http://a.org/d/page.html", "../up": "http://a.org/up",
        "/r?a=1&amp;b=2": "http://a.org/r?a=1&b=2", "http://[bad": None, "mailto:x": None,
    }
    rows = [("http://a.org/d/e?q", f'<link rel="canonical" href="{target}">') for target in targets]
    found = url_rules.page_links(spark.createDataFrame(rows, "url string, html string")).collect()
    assert sorted(r.target for r in found) == sorted(filter(None, targets.values()))


def test_links_of_a_page(spark):
    html = '<LINK href="/x" rel="canonical"><meta http-equiv=refresh content="0; url=http://t.io/y">'
    pages = spark.createDataFrame([("http://s.io/a", html), ("http://s.io/b", None), (None, html)], "url string, html string")
    assert {tuple(r) for r in url_rules.page_links(pages).collect()} == {
        ("http://s.io/a", "http://s.io/x"), ("http://s.io/a", "http://t.io/y")
    }


PAGE = """<html><head><title>No</title><style>p{}</style></head><body><header><h2>Site</h2></header>
<nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><header><h1>A title</h1></header><!-- no --><p>First &amp; <b>bold</b>  text
here.<p>Short.<div class="ad">Buy now</div><form><label>Mail</label></form><script>var x = "</p>";</script>
<ul><li>one<li>two</ul><p>a &lt; b</p><section id="comments"><p>I liked this long comment about the article.</p></section></article>
<aside>Other news</aside><footer>&copy; us</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text.extract(PAGE) == "A title First & bold text here. Short. one two a < b"


def test_odd_pages():
    assert main_text.extract(None) == main_text.extract("") == main_text.extract("<p") == ""
    assert main_text.extract("<article><p>cut off &amp; <b>here</b></arti") == "cut off & here"
    assert main_text.extract("<article>" + "<p>word word</p>" * 20000) == " ".join(["word"] * 40000)


def test_page_without_sections():
    text = " ".join(["plain words of a story"] * 12)
    page = f"<div><a href=/>Home</a></div><div><a href=/b>News</a></div><h1>The long road home again</h1><p>{text}</p><p>{text}</p><p>(c) us</p>"
    assert text in main_text.extract(page) and "News" not in main_text.extract(page)
