"""Main text of small made-up pages."""

from __future__ import annotations

from carelake.llm.html_text import Page, main_text


def test_articles_without_what_surrounds_them():
    html = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body><nav><ul><li><a href="/x>y">Menu</a></ul></nav>
    <div class="ad">Buy</div><article><h1>A &amp; B</h1><p><b>One<br><p>tw<i>o</i>&nbsp;\n three &am</p><!-- no --><aside>No</aside>
    <div class='reader-comments'><p>No</div><form>No<input></form>four</article><footer>&copy; No</footer></body></html>"""
    assert Page(html).text(set()) == "A & B One two three &am four"
    for odd, text in [("", ""), ("just text", "just text"), ("<p>a<p>b", "a b"), ("<article>cut <b", "cut <b"), ("<article><nav>x</article>y", ""), ("1 < 2", "1 < 2")]:
        assert Page(odd).text(set()) == text


def test_labels_of_what_holds_the_text_do_not_count():
    words = "A story that is longer than all the rest of its page."
    for html in [
        f'<html class="header"><body class="no-sidebar"><p>{words}</p></body></html>', f'<div class="content with-sidebar"><p>{words}</p><div class="sidebar">No</div></div>',
        f'<div class="social"><article class="post comment">{words}</article>{"No " * 90}</div>', f'<div class="main-menu">No</div><div><p>{words}</p></div>',
    ]:
        assert Page(html).text(set()) == words


def test_templates_of_a_host_go_and_shared_passages_stay(spark):
    def page(i: int, host: str, body: str) -> tuple:
        return i, f"https://{host}/{i}", f"<body><div><p>Welcome to {host}</p></div>{body}<div>Call us</div></body>", "x"

    rows = [page(i, "a.example", f"<div><p>Story number {i} is long enough to stand out</p></div>") for i in range(8)]
    rows += [page(20 + i, "b.example", "<div><p>One story, copied many times over</p></div>") for i in range(8)]
    rows += [(40, None, None, "x"), (41, "odd", "<article>shared</article>", "x")]
    rows += [(50 + i, "http://c.example/", f"<div>Menu</div><article><p>A shared passage.</p><p>New {i}</p></article>", "x") for i in range(9)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string, text string")).collect()}
    assert got[3] == "Story number 3 is long enough to stand out"
    assert got[22] == "Welcome to b.example One story, copied many times over Call us"
    assert (got[40], got[41], got[52]) == ("", "shared", "A shared passage. New 2")
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_what_a_few_pages_of_a_large_host_share_is_text(spark):
    def page(i: int) -> tuple:
        heading = "<h2>References</h2>" if i % 5 == 0 else ""
        return i, "https://a.example/", f"<body><div>Menu</div><p>Story number {i} is long enough to stand out</p>{heading}</body>"

    got = {r.page_id: r.text for r in main_text(spark.createDataFrame([page(i) for i in range(40)], "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story number {i} is long enough to stand out" + " References" * (i % 5 == 0) for i in range(40)}


def test_adverts_and_comments_in_articles_go_and_recurring_text_stays(spark):
    """Comments differ on every page; notes within the story, and sections that hold it, have labels that recur as well."""

    def page(i: int) -> tuple[str, str]:
        said = "".join(f"<div class='entry' id='c{i}{j}'><b>Reader {i * j}</b><p>I say {i + j}</p></div>" for j in range(i % 3 + 1))
        story = f"<h1>Title {i}</h1><p>Story number {i} is long enough to be the main part of its page, whatever readers may have to say about it.</p>"
        note = f"<div class='note'>Note {i}</div><p>All rights and wrongs.</p>"
        html = f"<article>{story}<div class='tools'>Get our app</div>{note}<div class='replies' id='r-{i}'>{said}</div></article>"
        return f"<body><div>Menu</div>{html}</body>", f"Title {i} {story.split('<p>')[1][:-4]} Note {i} All rights and wrongs."

    def parted(i: int) -> tuple[str, str]:
        parts = [f"Opening {i}.", f"The story of day {i} follows, and it is much longer than its opening.", f"Closing {i}."]
        return "<article>" + "".join(f"<div class='{c}'><p>{p}</p></div>" for c, p in zip(("lead", "body", "end"), parts)) + "</article>", " ".join(parts)

    pages = [(i, "https://a.example/", *page(i)) for i in range(20)] + [(100 + i, "https://b.example/", *parted(i)) for i in range(20)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame([p[:3] for p in pages], "page_id long, url string, html string")).collect()}
    assert got == {i: text for i, _, _, text in pages}
