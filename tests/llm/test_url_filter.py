from cellcensus.llm import url_filter


def judged(spark, rows):
    pages = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(rows)],
                                  "page_id long, url string, html string, host string")
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}


def test_rules(spark):
    rows = [("http://A.Example.NET/en/x?y#z", None), ("https://net", ""), ("https://net/", ""), ("http://x.net?a=/b", ""),
            ("http://example.com/de/1", ""), ("http://badexample.com/de/1", ""), ("http://a.org/fr/#t", ""),
            (None, None), ("no scheme", "x"), ("http://x.net/a", ""), ("http://u/?r=http://b.net/", ""), ("", "")]
    assert judged(spark, rows) == {
        0: ("a.example.net", "/en/x", "example.net/en/", "allow"), 1: ("net", "", None, "allow"),
        2: ("net", "/", "net/", "block"), 3: ("x.net", "", None, "allow"),
        4: ("example.com", "/de/1", "example.com/de/", "block"), 5: ("badexample.com", "/de/1", None, "allow"),
        6: ("a.org", "/fr/", "org/fr/", "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"),
        9: ("x.net", "/a", "net/", "block"), 10: ("u", "/", None, "allow"), 11: ("", "", None, "allow"),
    }


def test_blocks_reach_aliases_unless_one_is_allowed(spark):
    canonical, refresh = '<link rel="canonical" href="%s">', "<META http-equiv=refresh content='0; url=%s'>"
    rows = [
        ("http://one.com/a", canonical % "http://bad.net/x"),
        ("http://two.com/a#part", refresh % "http://one.com/a"),
        ("http://two.com/b", canonical % "/a"),
        ("http://three.com/a", canonical % "http://other.net/x"),
        ("http://three.com/b", "<link href='http://three.com/a' rel='canonical'>"),
        ("http://fine.org/fr/1", canonical % "http://three.com/b"),
        ("http://four.com/a", canonical % "http://five.com/a"),
        ("http://bad.net/x", None),
    ]
    got = judged(spark, rows)
    assert [got[i][3] for i in range(8)] == ["block", "block", "block", "allow", "allow", "allow", "allow", "block"]


def test_addresses_in_a_query_decide_nothing(spark):
    canonical = '<link rel="canonical" href="http://good.com/">'
    rows = [("http://good.com?u=evil.net/x", canonical), ("http://good.com/", ""), ("http://good.com?u=http://b.net/x", canonical),
            ("http://evil.net/?u=a", '<link rel="canonical" href="http://else.com?q">'), ("http://else.com?q", None)]
    assert [v[3] for _, v in sorted(judged(spark, rows).items())] == ["allow", "allow", "allow", "block", "block"]


def test_no_pages(spark):
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
