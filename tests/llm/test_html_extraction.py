"""Articles from made-up hosts whose templates differ, and from odd pages."""

from __future__ import annotations

import pytest

from syncweave.llm import html_extraction

ARTICLE = "<h1>Title {i}</h1><p>First &amp; best,\n  page <b>{i}</b>.</p><p>Second<br>line &eacute; {i} {i} {i} {i}.<div>Rare {i}</div>"
TEXT = "Title {i}\nFirst & best, page {i}.\nSecond line é {i} {i} {i} {i}.\nRare {i}"
AROUND = {
    "semantic.test": "<nav><ul><li>Menu</ul></nav><article>{a}</article><div class='comments'><p>Nice {i}!</p></div><footer>End</footer>",
    "plain.test": "<div id=top-menu>Home</div><div class='cookie-notice'>We use cookies</div><div class=text>{a}</div><div class='sidebar'>See also {i}</div>",
    "repeated.test": "<div class=box>Please read our terms.</div><div class=story>{a}</div><form><p>Write to us</form><script>var a='<p>no</p>';</script>",
}


def pages(spark):
    rows = []
    for host, around in AROUND.items():
        for i in range(12):
            html = "<!DOCTYPE html><head><title>T</title></head><body>" + around.replace("{a}", ARTICLE).replace("{i}", str(i)) + "</body>"
            rows.append((len(rows), f"https://{host}/{i}", html, TEXT.replace("{i}", str(i))))
    alone = "<body><div class='ads'>Buy</div><article>" + ARTICLE.replace("{i}", "x")
    rows += [(100, "http://alone.test", alone, TEXT.replace("{i}", "x"))]
    rows += [(101, None, None, ""), (102, "no url", "", ""), (103, "http://alone.test", "<p", "<p"), (104, "", "<nav>only</nav>", "")]
    return spark.createDataFrame(rows, "page_id long, url string, html string, text string")


def test_only_the_article_is_left(spark):
    rows = pages(spark)
    wanted = {r.page_id: r.text for r in rows.collect()}
    got = {r.id: r.text for r in html_extraction.extract_main_text(rows).collect()}
    assert got == wanted


def test_text_of_few_pages_and_of_copies_is_kept(spark):
    # Made-up pages: five of 40 have text right in <main>, and one page with a table exists six times.
    story = "<section><p>Story {i} is told at some length here, number {i}.</p></section>"
    bodies = [("<p>Foreword.</p>" if i % 8 == 0 else "") + story.replace("{i}", str(i)) for i in range(40)]
    bodies += ["<section><p>The same story.</p><table><tr><td>Cell</table></section>"] * 6
    notice = "<div class=box>Please read our terms.</div>"
    rows = [(i, f"https://wrapped.test/{i}", f"<body><main>{notice}{body}</main>") for i, body in enumerate(bodies)]
    got = html_extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    wanted = [("Foreword.\n" if i % 8 == 0 else "") + f"Story {i} is told at some length here, number {i}." for i in range(40)]
    wanted += ["The same story.\nCell"] * 6
    assert {r.id: r.text for r in got.collect()} == dict(enumerate(wanted))


@pytest.mark.parametrize(
    "around",
    [
        "<div class='content has-sidebar'><article>{a}</article><div class=sidebar>See also {i}</div></div>",
        "<div class='content has-sidebar'><div class=text>{a}</div></div><div class=sidebar>See also {i}</div>",
        "<nav>Menu</nav><article class='post no-comments'>{a}</article><div class=comments><p>Nice {i}!</div>",
        "<section class=legal-news><article>{a}</article></section><footer>End</footer>",
        "<form class=search-page><main class=banner>{a}<nav>Up</nav></main></form>",
    ],
)
def test_names_around_an_article_do_not_remove_it(spark, around):
    rows = []
    for i in range(12):
        html = "<body>" + around.replace("{a}", ARTICLE).replace("{i}", str(i))
        rows.append((i, f"https://named.test/{i}", html))
    got = html_extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.id: r.text for r in got.collect()} == {i: TEXT.replace("{i}", str(i)) for i in range(12)}


@pytest.mark.parametrize(
    "unseen",
    [
        "<svg viewBox='0 0 1 1'/>",
        "<svg><text>a</text><svg><text>b</text></svg><text>c</text></svg>",
        "<button>",
        "<button><button type=submit>Send</button>",
        "<script src='a.js'/>",
        "<script>var a = '<button>'</script>",
        "<iframe src='b'>",
    ],
)
def test_text_after_an_unseen_element_is_kept(unseen):
    found = html_extraction.blocks(f"<article><p>Before</p>{unseen}<p>After</p><!-- <p>never closed</p></article>")
    assert [text for _, text in found if text] == ["Before", "After"]


def test_no_pages(spark):
    assert html_extraction.extract_main_text(pages(spark).where("false")).collect() == []
