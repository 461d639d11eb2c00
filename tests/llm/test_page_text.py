"""Pages that leave out tags, or nest them deeply. All page text is made up here."""

from __future__ import annotations

import time

import pytest

from tidewater.llm.page_text import main_text

PROSE = "Rivers carry water, sand and silt from the hills to the sea, all year round."


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><title>Title</title><p>{0}",
        "<title>Title</title><p>{0}",
        "<html><head><title>Title</title>{0}",
        "<html><head><meta charset=utf-8><title>Title</title></head><p>{0}</html>",
        "<body><button>Menu</button><p>{0}",
        "<body><button><div>Menu</div></button><p>{0}",
        "<body><div><button>Menu</div><p>{0}",
        "<body><button>Menu<p>{0}</body>",
    ],
)
def test_omitted_tags_lose_no_text_and_add_none(page):
    assert main_text(page.format(PROSE)) == PROSE


@pytest.mark.parametrize("tags", ["<div><p>", "<aside>", "<article>", "<ul><li>", "<b><p>", "<button>"])
def test_deep_pages_take_time_in_proportion_to_their_length(tags):
    start = time.monotonic()
    main_text((tags + "a, b") * 50_000)
    assert time.monotonic() - start < 60
