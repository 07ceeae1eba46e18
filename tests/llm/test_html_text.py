"""Main text of pages whose article is written down in the test. All pages are made up."""

import time

import pytest

from bailwatch.llm import html_text

TEXTS = [f"Paragraph {i} of the article says a few things, at some length, about the matter of {i} hands." for i in range(10)]
PARAGRAPHS = "".join(f"<p>{t}</p>" for t in TEXTS)
MENU = "<ul>" + "".join(f"<li><a href={i}>Section {i}</a>" for i in range(8)) + "</ul>"


@pytest.mark.parametrize("name", ["has-sidebar", "content related", "share-wrapper", "social page", "notice-board"])
def test_the_class_of_a_container_costs_no_article(name):
    page = f'<body>{MENU}<div class="{name}">{PARAGRAPHS}</div><p>A line beside it.</p></body>'
    assert html_text.main_text(page) == "\n\n".join([*TEXTS, "A line beside it."])


def test_plain_parts_beside_the_main_block_stay():
    page = f"""<body><div>{MENU}</div><div><h1>Title</h1><div>{PARAGRAPHS}</div><p>The end.</p><ul><li>one<li>two</ul>
      <div><h2>More</h2><p>A second section.</p></div><div class=comments><p>First!</p></div></div><div class=ad>Buy</div>"""
    assert html_text.main_text(page) == "\n\n".join(["Title", *TEXTS, "The end.", "one", "two", "More", "A second section."])


def test_comments_longer_than_the_article_go():
    comments = "".join(f"<div class=comment><p>{t}</p></div>" for t in TEXTS)
    page = f"<body><div><h1>Title</h1><p>{TEXTS[0]}</p><p>{TEXTS[1]}</p></div><div id=comments>{comments}</div>"
    assert html_text.main_text(page) == "\n\n".join(["Title", *TEXTS[:2]])


def test_deep_nesting_takes_linear_time():
    began = time.process_time()
    assert html_text.main_text("<div>" * 50_000 + "deep" + "</div>" * 50_000) == "deep"
    assert time.process_time() - began < 10
