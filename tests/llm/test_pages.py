"""Main text of pages made up for the tests."""

from __future__ import annotations

import pytest

from tunecast.llm.main_text import main_text


@pytest.mark.parametrize("page, text", [
    ('<p class="notice">Old page<p>First.</p><p>Second.</p>', "First. Second."),
    ('<ul><li class="ad">Buy<li>One<li>Two</ul>', "One Two"),
    ('<dl><dt class="ad">Buy<dd>One</dl>', "One"),
    ('<table><tr><td class="ad">Buy<td>One<tr class="ad"><td>Buy<tr><td>Two</table>', "One Two"),
    ('<div><span class="ad">Buy <b>now</div><p>One</p>', "One"),
    ('<div class="ad"><ul><li>Buy<li>more</ul><p>now</div><p>One</p>', "One"),
    ('<div class="ad"><div>Buy</div> now</div></div><p>One</p>', "One"),
])
def test_left_out_elements_end_without_their_end_tag(page, text):
    assert main_text(page) == text


PARAGRAPHS = ["The ferry left the harbour at dawn, with forty passengers and a cargo of oranges on its deck.",
              "Nobody spoke.", "By noon the wind had turned, and the captain ordered everyone to go below until the evening."]
ARTICLE = f"<h2>At sea</h2><p>{PARAGRAPHS[0]}</p><div>{PARAGRAPHS[1]}</div><p>{PARAGRAPHS[2]}</p>"


@pytest.mark.parametrize("before, after", [
    ("<div>Home</div><div>News</div><div>Contact</div>", "<div>Home</div><div>Imprint</div>"),
    ('<div><a href="/1">All our travel offers for the summer</a></div><div><a href="/2">Cheap flights to the '
     'islands of the north</a></div>', '<div><a href="/3">Ten more stories that you might like to read today</a></div>'),
    ("<div>Log in</div>", "<div>Buy two, pay one!</div><div>Only today</div>"),
])
def test_line_lengths_find_the_text_without_an_article_element(before, after):
    page = f"<body>{before}<div>{ARTICLE}</div>{after}</body>"
    assert main_text(page) == " ".join(["At sea", *PARAGRAPHS])


def test_short_lines_of_a_text_are_kept():
    verses = [f"A line of verse, number {k}" for k in range(12)]
    assert main_text("<div>Menu</div>" + "<br>".join(verses)) == " ".join(verses)


@pytest.mark.parametrize("wrapper", ['class="page menu-open"', 'id="content-with-sidebar"', 'class="has-sidebar"', 'class="sidebar-left"'])
def test_an_article_is_kept_whatever_its_wrapper_is_called(wrapper):
    page = (f'<div class="menu">Home</div><div {wrapper}><div class="ad">Buy</div><article>{ARTICLE}'
            '<div class="share">Share this</div></article></div>')
    assert main_text(page) == " ".join(["At sea", *PARAGRAPHS])
    assert main_text(page.replace("article>", "main>")) == " ".join(["At sea", *PARAGRAPHS])
