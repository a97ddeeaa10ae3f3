import time

import pytest

from starmart.llm.page_text import extract, main_text

PROSE = "It was the best of the roads that led to the sea, and for a while nobody who came by it had a reason to ask where it would end. "

# Made-up pages: each expected text is what a reader would call the article.
PAGES = {
    "article among page furniture": (
        "<!DOCTYPE html><html><head><title>Title</title><style>p{}</style><script>var t='</p>';</script></head>"
        "<body class='has-sidebar'><header><a href='/'>Home</a> A site for the ages</header><nav><ul><li><a href=x>The</a></ul></nav>"
        f"<div class='ad'>{PROSE}</div><article><header><h1>Roads &amp; seas</h1></header><p><b>Short.<br><p>{PROSE}"
        f"<aside>{PROSE}</aside><form>Join the list <input><button>Go</button></form><p>An  end&hellip;\n</p></article>"
        f"<section id='comments'><article><p>{PROSE}</p></article></section><footer>&copy; Us</footer>",
        f"Roads & seas Short. {PROSE}An end…",
    ),
    "no article element": (
        f"<div class=menu><a href=1>One</a> <a href=2>Two</a></div><p>Buy it now.</p><h1>Roads</h1><p>{PROSE}</p><p>So it goes.</p>"
        f"<p>{PROSE}</p><div class='cookie-notice'>{PROSE}</div><div id=siteFooter>Contact</div>",
        f"Roads {PROSE}So it goes. {PROSE.strip()}",
    ),
    "only short blocks": ("<article><h1>Hi</h1><div class=ad>Buy</div><p>One.</p><p>Two.</p></article>", "Hi One. Two."),
    "links only": ("<ul><li><a href=1>One</a><li><a href=2>Two</a></ul>", ""),
    "page within a form": (f"<form id=aspnet><nav>Menu</nav><main><p>{PROSE}</main>Send</form>", PROSE.strip()),
    "words across inline markup": ("<article>wo<b>r</b>ds<br>and&#x20;m<!-- > -->ore 1 < 2 &lt;p&gt;</article>", "words and more 1 < 2 <p>"),
    "unknown language": ("<p>" + "zorka plimu " * 30 + "</p><nav>zorka</nav>", ("zorka plimu " * 30).strip()),
    "heading of a list of links": (
        f"<article><p>{PROSE}</p><h2>Read on</h2><ul><li><a href=1>Another road</a></ul></article>", PROSE.strip()),
    "unclosed comment": (f"<p>{PROSE}<!-- {PROSE}", PROSE.strip()),
    "no markup": ("Plain  text", "Plain text"),
    "null": (None, ""),
    "empty": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    page, text = PAGES[name]
    assert main_text(page) == text


@pytest.mark.parametrize("piece", ["<!-- a", "<a ", '<p class="', "<div>", "<b></i>", "<script>", "</", "<a href='"])
def test_broken_markup_takes_time_in_proportion(piece):
    begin = time.process_time()
    main_text(piece * 200_000)
    assert time.process_time() - begin < 20


def test_rows_keep_their_columns(spark):
    rows = [(i, html, "x", None) for i, (html, _) in enumerate(PAGES.values())]
    pages = spark.createDataFrame(rows + rows[:1], "page_id long, html string, text string, row string")
    got = extract(pages).select("row.page_id", "row.text", "text").collect()
    texts = [text for _, text in PAGES.values()]
    assert sorted(map(tuple, got)) == sorted((i, "x", text) for i, text in enumerate(texts + texts[:1]) for i in [i % len(texts)])
    assert extract(pages.limit(0)).count() == 0
