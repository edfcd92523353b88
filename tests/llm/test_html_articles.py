"""Class names that mention page furniture must not cost the article; the pages are made up."""

import time

import pytest

from forgelens.llm.html_text import main_text

ARTICLE = [f"Paragraph {i} tells, at some length, what happened on that day, and why it matters to those who read it." for i in range(5)]
BODY = "".join(f"<p>{p}</p>" for p in ARTICLE)
REST = "<nav><a href='/'>Home</a></nav><div class='sidebar'><p>Read this too, it is short.</p></div><footer>Imprint</footer>"


@pytest.mark.parametrize("name", ["content has-sidebar", "post comments-open", "no-sidebar", "page-with-banner", "banner"])
def test_articles_stay_whatever_their_class_mentions(name):
    assert main_text(f"<html><body>{REST}<div class='{name}'>{BODY}</div></body></html>") == "\n".join(ARTICLE)


def test_inline_elements_stay():
    page = f"<div>{BODY}<p>Search <span class='search'>terms</span> such as these, in long texts, matter.</p></div>"
    assert main_text(page).endswith("Search terms such as these, in long texts, matter.")


@pytest.mark.parametrize("name", ["comments", "comment-list", "post-comments"])
def test_long_comments_beside_a_short_article_go(name):
    comments = "".join(f"<p>Reader {i} writes, as so often, that all of this was known, and better, before.</p>" for i in range(60))
    assert main_text(f"<body><div class='text'>{BODY}</div><section class='{name}'>{comments}</section></body>") == "\n".join(ARTICLE)


def test_unmatched_closing_tags_take_linear_time():
    start = time.time()
    assert main_text(f"<div>{BODY}</div>" + "<div><p>" + "</section>" * 100_000) == "\n".join(ARTICLE)
    assert time.time() - start < 2
