from cellcensus.llm import main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body class="share">
<nav><ul><li><a href="/x">Menu</a></ul></nav><!-- <p>no</p> --><div class="top-ad">Buy</div>%s<footer>&copy; me</footer></body></html>"""


def test_articles(spark):
    rows = [
        ("http://a/1", PAGE % "<article><h1>One &amp;amp; two</h1><p><b>Bold\n  text.<br><p>Next<p class=ad>Spam<p>La<i>st</i></article>"),
        ("http://a/2", PAGE % "<main><header><h1>Title</h1></header><div id='comments'><p>Reader</div>1 < 2 &eacute;</main>"),
        ("http://a/3", None), (None, ""), ("http://a/4", "plain  text"), ("http://a/5", PAGE % "<article></article>"),
    ]
    # On this host, two lines stand on every page and no element marks the article.
    rows += [(f"http://b/{i}", f"<body><div>Welcome</div><p>Story {i}</p><div>Call us</div>") for i in range(5)]
    pages = spark.createDataFrame([(i, *r, "x") for i, r in enumerate(rows)], "page_id long, url string, html string, host string")
    got = {r.page_id: r for r in main_text.extract_articles(pages).collect()}
    assert [got[i].text for i in range(6)] == [
        "One &amp; two\nBold text.\nNext\nLast", "Title\n1 < 2 é", "", "", "plain text", ""]
    assert [got[i].text for i in range(6, 11)] == [f"Story {i}" for i in range(5)]
    assert all(r.n_chars == len(r.text) for r in got.values())
    assert main_text.extract_articles(pages.limit(0)).count() == 0


def test_wrapped_pages_keep_their_text():
    story = "<article><p>Story</p><div class='share'>Share</div></article>"
    for wrapper in ("form", "div class='has-sidebar'", "div class='page no-sidebar'", "div class='sticky-footer'", "div class='sidebar-left'"):
        page = f"<body><{wrapper}><nav>Menu</nav>{story}</{wrapper.split()[0]}></body>"
        assert main_text.article_text(page, set()) == "Story", wrapper
    assert main_text.article_text("<body><form><p>Story</p><select><option>One</select></form></body>", set()) == "Story"
    assert main_text.article_text("<body><div class='has-sidebar'><p>Story</p></div></body>", set()) == "Story"
    # Reader comments and teasers are often articles too.
    for aside in ("<div id='comments'>%s</div>", "<aside>%s</aside>"):
        page = f"<body>{story}{aside % '<article>Reader</article>'}<div><form>Search</form></div></body>"
        assert main_text.article_text(page, set()) == "Story"


def test_optional_end_tags_and_names_of_sections():
    text = main_text.article_text
    assert text("<html><head><title>T</title><meta charset=utf-8><div>Story</div>") == "Story"
    assert text("<head><title>T</title>Story") == "Story"
    assert text("<article><ul><li class=share>Share<li>Real item<li>Next</ul></article>") == "Real item\nNext"
    assert text("<article><h2 id='social-history'>Past</h2><section id='related-work'>Work</section>"
                "<div class='relatedPosts'>More</div><div class='ad-slot-2'>Buy</div></article>") == "Past\nWork"
    assert text("<article>Teaser</article><div><p>The story is much longer.</div>") == "Teaser\nThe story is much longer."


def test_templates_separate_slots(spark):
    story = "A long enough story number {i} that no other page tells."
    rows = [("http://mail/", f"<body><article><h1>News</h1><p>{story}<p>Subscribe to our daily mail</article>") for _ in range(6)]
    # Unlabelled menus differ from page to page.
    rows += [("http://menu/", f"<body><div><a href=x>Go {{i}}</a><p><a href=y>To {{i}}</a></div><h4>Welcome</h4><p>{story}"
              "<p><i>Call us</i>") for _ in range(6)]
    # Copies of one article are no template.
    rows += [("http://copies/", "<body><article><p>One text<p>on all pages</article>")] * 5
    pages = spark.createDataFrame([(i, u, h.replace("{i}", str(i))) for i, (u, h) in enumerate(rows)], "page_id long, url string, html string")
    got = [r.text for r in main_text.extract_articles(pages).orderBy("page_id").collect()]
    told = [story.replace("{i}", str(i)) for i in range(len(rows))]
    assert got[:6] == [f"News\n{t}" for t in told[:6]]
    assert got[6:12] == told[6:12]
    assert got[12:] == ["One text\non all pages"] * 5


def test_order_of_separators():
    assert main_text.in_order([]) == set()
    assert main_text.in_order([-1, 5, 0, -1, 1, 1, 2]) in ({2, 4, 6}, {2, 5, 6})
