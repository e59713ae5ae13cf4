"""Main text of ordinary page layouts, learned from plain ones. All pages are made up for these tests."""

from __future__ import annotations

import pytest

from basketlake.llm.html_text import extract_text, train_extractor

LONG = ("The river rose slowly through the night and by the morning, when the ferry usually leaves, "
        "the lower road was under water and the school had closed its doors. ")
SIDES = ('<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav>',
         "<footer>&copy; example.org &middot; All rights reserved</footer>")
PARTS = {
    "subheading": ("<h2>After the flood</h2>", "After the flood"),
    "list": ("<ul><li>Boats</li><li>Sand bags</li></ul>", "Boats\nSand bags"),
    "links": ('<ul><li><a href="/r">The river board</a> meets today</li></ul>',
              "The river board meets today"),
    "table": ("<table><tr><th>Day</th><th>Level</th></tr><tr><td>Monday</td><td>4.1 m</td></tr></table>",
              "Day\nLevel\nMonday\n4.1 m"),
    "quotation": ("<blockquote><p>We have never seen it so high.</p></blockquote>",
                  "We have never seen it so high."),
    "code": ("<pre>level = 4.1</pre>", "level = 4.1"),
    "caption": ("<figure><img src=x><figcaption>The lower road</figcaption></figure>", "The lower road"),
    "division": ("<div>Nobody was hurt.</div>", "Nobody was hurt."),
}
WRAPPERS = {
    "article": "<article>{}</article>",
    "article in main": "<main><article class='post'>{}</article></main>",
    "entry": "<div class='entry-content'>{}</div>",
    "blocks": "<div class='wp-site-blocks'><div class='wp-block-post-content'>{}</div></div>",
    "no name": "<div><div>{}</div></div>",
    "table layout": "<table><tr><td>{}</td></tr></table>",
}
SIDE_MATTER = {
    "comments": "<section class='comments'><h3>2 comments</h3><div class='comment-body'><p>" + LONG
                + "</p></div><div class='comment-body'><p>I agree.</p></div></section>",
    "notice": "<div class='cookie-notice'><p>We use cookies to improve this site.</p></div>",
    "advert": "<div class='ad'>Buy two boats and pay for one.</div>",
    "newsletter": "<form class='newsletter'><p>Get our letter every week</p></form>",
}


def _page(body: str) -> str:
    return (f"<!DOCTYPE html><html><head><title>t</title></head><body>{SIDES[0]}"
            f"<div class='ad'>Cheap boats.</div>{body}{SIDES[1]}</body></html>")


@pytest.fixture(scope="module")
def model(spark):
    pages = [_page("<article><h1>Flood " + str(i) + "</h1>"
                   + "".join(f"<p>{LONG * (1 + (i + j) % 3)}</p>" for j in range(1 + i % 7)) + "</article>")
             for i in range(60)]
    return train_extractor(spark.createDataFrame([(p,) for p in pages], "html string"))


def _texts(spark, model, bodies: dict) -> dict:
    pages = spark.createDataFrame([(str(k), _page(b)) for k, b in bodies.items()], "name string, html string")
    return {r.name: r.text for r in extract_text(pages, model).collect()}


def test_whole_articles_in_any_wrapper(spark, model):
    first, last = f"<h1>High water</h1><p>{LONG * 2}</p><p>{LONG}</p>", f"<p>{LONG}</p><p>{LONG * 2}</p>"
    bodies, expected = {}, {}
    for wrapper, around in WRAPPERS.items():
        for part, (html, text) in PARTS.items():
            bodies[f"{wrapper}, {part}"] = around.format(first + html + last)
            expected[f"{wrapper}, {part}"] = "\n".join([
                "High water", (LONG * 2).strip(), LONG.strip(), text, LONG.strip(), (LONG * 2).strip()])
    found = _texts(spark, model, bodies)
    assert {k for k in expected if found[k] != expected[k]} == set()


def test_side_matter_is_left_out(spark, model):
    text = f"<h1>High water</h1><p>{LONG * 2}</p><p>{LONG}</p><ul><li>Boats</li><li>Sand bags</li></ul><p>{LONG}</p>"
    bodies = {}
    for wrapper in ("article", "article in main", "entry", "blocks"):
        for kind, html in SIDE_MATTER.items():
            bodies[f"{kind} in {wrapper}"] = WRAPPERS[wrapper].format(text + html)
            bodies[f"{kind} behind {wrapper}"] = WRAPPERS[wrapper].format(text) + html
    expected = "\n".join(["High water", (LONG * 2).strip(), LONG.strip(), "Boats", "Sand bags", LONG.strip()])
    found = _texts(spark, model, bodies)
    assert {k for k in bodies if found[k] != expected} == set()


def test_pages_without_main_text(spark, model):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<html><body></body></html>"), (4, " \n ")],
                                  "page_id int, html string")
    assert {r.text for r in extract_text(pages, model).collect()} == {""}
    assert extract_text(pages.limit(0), model).count() == 0
    assert train_extractor(pages) is None
