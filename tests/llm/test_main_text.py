"""Main texts of pages made up for the tests, with the mistakes that real pages have."""

import time

import pytest

from tasadora.llm import main_text

PROSE = "The council met on Monday and agreed on the new plan for the old harbour. " * 4
ONE, TWO = "First. " + PROSE.strip(), "Second. " + PROSE.strip()
POST = f"<h1>Title</h1><p>{ONE}<p>{TWO}"
TEXT = f"Title\n{ONE}\n{TWO}"
LINKS = "<ul><li><a href=/>Home</a><li><a href=/>News</a></ul>"


def extracted(body):
    return main_text.Page(f"<html><head><title>T</title></head><body>{body}</body></html>").main_text()


@pytest.mark.parametrize("body", [
    f"<form id=page>{LINKS}<article>{POST}</article></form><footer>x</footer>",
    f"<form id=page><div>{POST}</div></form><form>Your name <input></form>",
    f"<svg class=i/><div>{POST}</div>",
    f"<svg><path d=1 /><text>no</text></svg><div>{POST}</div>",
    f"<svg><div>{POST}</div>",
    f"<nav>{LINKS}<div>{POST}</div>",
    f"<nav>{LINKS}<article>{POST}</article>",
    f"<div class=post>{POST}</div><div id=comments><p>{PROSE * 3}<p>{PROSE * 5}</div>",
    f"<select><option>a<article>{POST}</article>",
], ids=["form and article", "form", "closed svg", "svg", "open svg", "open nav", "open nav and article", "long comments",
        "open select"])
def test_the_article_is_found(body):
    assert extracted(body) == TEXT


def test_names_that_only_hold_a_listed_word_are_no_surroundings():
    page = (f"<article><p>{ONE}<p class=share-price>Up 3.<blockquote class=related-quote>Fine.</blockquote>"
            "<div class=share-buttons>Tell a friend</div><div class=related-stories><a href=/>More</a></div></article>")
    assert extracted(page) == f"{ONE}\nUp 3.\nFine."


#: Without an article element: a directory of many short entries beside two paragraphs.
DIRECTORY = f"<div>{''.join(f'<p><a href=/{k}>Entry</a> {k}' for k in range(40))}</div><div>{POST}</div>"


def test_densities_choose_the_subtree(monkeypatch):
    assert extracted(DIRECTORY) == TEXT
    monkeypatch.setattr(main_text.Page, "densities", lambda page: [1.0] * len(page.names))
    assert extracted(DIRECTORY) != TEXT


def test_deep_nesting_takes_no_longer_than_flat_pages():
    start = time.process_time()
    assert extracted("<b>" * 50_000 + "x" + "</i>" * 50_000 + "<div>" * 50_000 + "y") == "x\ny"
    assert time.process_time() - start < 10
