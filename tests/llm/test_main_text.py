"""Main text of web pages: held-out layouts, awkward markup and a generated corpus."""

from __future__ import annotations

import os
import random
import re
from html import unescape

from rxpeer.llm.main_text import main_texts, text_blocks
from rxpeer.sources.tables import read_table

# Made-up pages that the tree is not trained on, with their main text.
HELD_OUT = {
    """<!doctype html><html><head><title>Site | Bees</title><style>p{color:red}</style></head><body class="nav-open">
    <div id="cookieNotice">We use cookies to make this site better for all of our readers.</div>
    <header><a href=/>Home</a> The Daily Bee</header><div class="top menu"><a href=/a>News</a><a href=/b>Sport</a></div>
    <div class="page has-sidebar"><main><article><header><h1>Bees&nbsp;return</h1></header>
    <p>The bees are <b>ba</b>ck, and the hives of the town fill up.</p>
    <div class="ad-slot"><p>Buy honey now, it is the best honey you can buy in this whole town.</p></div>
    <p>Short &lt;one&gt;.</p><ul><li>wax</li><li><a href=/honey>honey</a></li></ul>
    <form><p>Enter your address to hear from us every week.</p><input name=x><button>Go</button></form>
    <footer>Filed under insects</footer></article></main>
    <div class=sidebar><article><h2>Wasps</h2><p>Other news about other insects, with a long teaser text.</p></article></div></div>
    <section id="comments"><article class="comment"><p>Great article, I really liked to read about the bees!</p></article>
    </section><footer>&copy; The Daily Bee</footer><script>document.write("<p>not a text</p>")</script></body></html>""":
        "Bees return The bees are back, and the hives of the town fill up. Short <one>. wax honey",
    """<body><table><tr><td><a href=1>Index</a><td><a href=2>Contact us</a></table><h1>How to boil an egg</h1>
    <p>Put the egg into cold water and heat it until the water boils, then wait for some minutes.
    <p>Take it out.<br>Let it cool down in cold water for a while before you peel it, and enjoy it with salt.
    <div>Egg tips 2001</div></body>""":
        "How to boil an egg Put the egg into cold water and heat it until the water boils, then wait for some "
        "minutes. Take it out. Let it cool down in cold water for a while before you peel it, and enjoy it with salt.",
    """<form id=aspnet><nav>Start Shop</nav><div class=post><h2>Rain</h2><p hidden>draft</p><p title="a > b">It rains
    <!-- <p>old</p> --> <i>again</i>.</p></div><div class="share-buttons"><span>Share this</span></div></form>""":
        "Rain It rains again.",
}


def test_held_out_layouts(spark):
    rows = spark.createDataFrame(list(enumerate(HELD_OUT)), "page_id int, html string").selectExpr(
        "*", "'u' as url", "'x' as text", "1 as n_kept")
    got = {r.page_id: r.text for r in main_texts(rows).collect()}
    assert [got[i] for i in range(len(HELD_OUT))] == list(HELD_OUT.values())


def test_marked_layouts_with_blocks_of_any_size(spark):
    # Made-up pages: "kept" words lie in the article, "gone" ones around it.
    rng = random.Random(5)

    def blocks(word, n):
        texts = [" ".join([word] * rng.choice((1, 2, 5, 9, 20, 60, 200))) for _ in range(n)]
        return "".join(f"<p>{f'<a href=x>{t}</a>' if rng.random() < 0.2 else t}</p>" for t in texts)

    around = ["<nav>%s</nav>", '<div class="x sidebar">%s</div>', "<footer>%s</footer>", "<ol id=comments>%s</ol>"]
    pages = []
    for i in range(300):
        other = [rng.choice(around) % blocks("gone", rng.randint(1, 4)) for _ in range(4)]
        main = rng.choice(("<article>%s</article>", "<div class=post-content>%s</div>", "<main>%s</main>"))
        other.insert(rng.randint(0, 4), main % blocks("kept", rng.randint(1, 9)))
        pages.append((i, "".join(other)))
    for r in main_texts(spark.createDataFrame(pages, "page_id int, html string").selectExpr("*", "null as url")).collect():
        assert r.text.split() == ["kept"] * pages[r.page_id][1].count("kept")


def test_generated_pages_give_their_articles(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
        expected = []
        for r in pages.collect():
            article = re.search("<article>(.*?)</article>", r.html or "", re.S)
            text = re.sub("</?b>", "", article[1]) if article else ""
            text = " ".join(unescape(re.sub("<[^>]*>", " ", text)).split())
            expected.append((r.page_id, r.url, text, len(text)))
        got = [tuple(r)[:4] for r in main_texts(pages).collect()]
        assert sorted(got, key=str) == sorted(expected, key=str)


def test_odd_pages(spark):
    rows = [(1, None), (1, ""), (None, "  "), (2, "plain"), (3, "<p"), (4, "<!-- open"), (5, "</div></p>"),
            (6, "<script>var a = '<article>x</article>'"), (7, "<article>" * 5000 + "deep &amp;amp; &#x41;&notanentity;"),
            (8, "<article>a < b <3 <p class='it's'>c")]
    got = main_texts(spark.createDataFrame(rows, "page_id int, html string").selectExpr("*", "'u' as url")).collect()
    texts = [r.text for r in got]
    assert len(got) == len(rows) and texts[0] == texts[1] == texts[2] == "" and texts[4:8] == [""] * 4
    assert texts[8] == "deep &amp; A" + unescape("&notanentity;") and texts[9] == "a < b <3 c"
    assert main_texts(spark.createDataFrame(rows[:1], "page_id int, html string").selectExpr(
        "*", "'u' as url").limit(0)).count() == 0
    assert text_blocks("<p>" + "word " * 200_000)[0][1] == 200_000
