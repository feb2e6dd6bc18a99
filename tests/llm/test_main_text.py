"""Layout wrappers whose class names hold a mark. All pages are made up for the test."""

from __future__ import annotations

import pytest

from ledgerfold.llm.main_text import extract_main_text, main_text

TEXT = "This is the article, long enough to matter. It has two sentences."


@pytest.mark.parametrize("name", ["content has-sidebar", "elementor-widget", "sidebar-right"])
def test_wrappers_keep_the_article(name):
    assert main_text(f"<div class='{name}'><p>{TEXT}</p><div class=ad>Buy this, now!</div></div>") == TEXT
    assert main_text(f"<div class='{name}'><article><p>{TEXT}</p></article></div>") == TEXT


def test_marked_parts_beside_the_article_go():
    comment = "<div class=comment-list><article><p>I think, really, that this is good.</p></article></div>"
    assert main_text(f"<main><p>{TEXT}</p></main>{comment}") == TEXT
    assert main_text(f"<div class=widget><article><p>{TEXT}</p></article></div>") == TEXT


def test_a_form_around_the_page_keeps_the_article():
    search = "<form><label>Search this site</label><input></form>"
    assert main_text(f"<form><div><p>{TEXT}</p><p>{TEXT}</p></div></form>") == f"{TEXT}\n{TEXT}"
    assert main_text(f"<form><nav>Home</nav><article><p>{TEXT}</p></article></form>") == TEXT
    assert main_text(f"<div><p>{TEXT}</p></div>{search}") == TEXT
    assert main_text(f"<article><p>{TEXT}</p>{search}</article>") == TEXT


def test_a_paragraph_whose_name_begins_like_a_mark_stays():
    page = f"<p>{TEXT}</p><p class=notice-period>The notice period, by law, is one month.</p><p>{TEXT}</p>"
    for wrapped in (f"<article>{page}</article>", f"<div>{page}</div>"):
        assert main_text(wrapped) == f"{TEXT}\nThe notice period, by law, is one month.\n{TEXT}"
    assert main_text(f"<article><p>{TEXT}</p><p class=notice>This site, like others, uses cookies.</p></article>") == TEXT


def test_odd_tables(spark):
    rows = [(1, "u", f"<p>{TEXT}</p>", "mine"), (1, "u", f"<p>{TEXT}</p>", "mine"), (2, None, None, None), (3, "u", "", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted(tuple(r) for r in extract_main_text(pages).select("page_id", "text", "n_chars").collect()) == [
        (1, TEXT, len(TEXT)), (1, TEXT, len(TEXT)), (2, "", 0), (3, "", 0)]
    assert extract_main_text(pages.where("false")).count() == 0
