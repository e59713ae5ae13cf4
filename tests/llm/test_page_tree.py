"""Hidden elements end where a browser ends them. The pages are made up for these tests."""

from __future__ import annotations

import pytest

from basketlake.llm.page_tree import parse_page


@pytest.mark.parametrize(("html", "texts"), [
    ("<article><p>One<svg/>two<p>Three</article>", ["One", "two", "Three"]),
    ("<div>One<svg><title/><path d='M0 0'/>no</svg>two</div>", ["One", "two"]),
    ("<head><title>no</title><meta charset=utf-8><h1>One</h1><p>Two", ["One", "Two"]),
    ("<html><head><style>no</style>\n<script>no</script>\n One <b>two</b>", ["One two"]),
    ("<head><noscript><img src=x>no</noscript><title>no</title></head><body>One", ["One"]),
    ("<head><title>no</title><noscript>no<body>One", ["One"]),
])
def test_texts_of_a_page(html, texts):
    assert [text for _, text in parse_page(html).texts] == texts
