"""Articles of made-up pages in several layouts."""

from __future__ import annotations

import json
import random

import pytest

from cohort_rates.llm.page_wrappers import Element, align, article_slots, article_text, main_texts, read_page
from tests.llm.texts import sentence

SCHEMA = "host string, page_id long, url string, html string, slots string"


def _semantic(i: int, title: str, paragraphs: list[str]) -> str:
    related = "<aside><h2>Related</h2><p>Read this</p></aside>" if i % 3 else ""
    body = "".join(f"<p class='p{i}'>{p}" for p in paragraphs)  # never closed
    return (
        f"<!DOCTYPE html><html><head><title>{title}</title><style>p > a {{}}</style><script>if (a<b) x='</p>'</script></head>"
        f"<body><header><h1>Site</h1></header><nav><ul><li><a href=/a>A</a><li><a href=/b>B{i}</a></ul></nav>"
        f"<div class='cookie-notice'>We use cookies {i}</div><!-- <p>hidden</p> --><article><h1>{title}</h1>{body}"
        f"<div class=\"ad\">Buy {i} > 2!</div></article>{related}<section id=comments><article><p>I agree {i}</p></article>"
        f"</section><form><label>Search</label><input></form><footer>&copy; {i}</footer></body></html>"
    )


def _plain(i: int, title: str, paragraphs: list[str]) -> str:
    links = "".join(f"<li><a href='/{k}'>Part {k} {i}</a></li>" for k in range(i % 4 + 2))
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    return (
        f"<html><body><div class='top'>The Daily Page</div><ul>{links}</ul><div class='text'><h1>{title}</h1>{body}</div>"
        f"<div class='legal'>All rights reserved by the publisher</div></body>"
    )


@pytest.mark.parametrize("layout", [_semantic, _plain])
def test_articles_of_a_template(spark, layout):
    chance, rows, want = random.Random(6), [], {}
    for i in range(40):
        title, paragraphs = f"{sentence(i, 4)} & more", [sentence(100 * i + k, 25) for k in range(1 + i % 5)]
        if i % 7 == 0:
            paragraphs = paragraphs[:1] * 2  # repeated text is text
        page = layout(i, title.replace("&", "&amp;"), [p.replace(" ", " \n ", 2) for p in paragraphs])
        rows.append(("x", i, f"https://{'WWW.' if i % 2 else 'www.'}example.org/{i}?a", page, "y"))
        want[i] = "\n".join([title, *paragraphs])
    chance.shuffle(rows)
    found = main_texts(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert {r.page_id: r.text for r in found.collect()} == want
    assert all(r.n_chars == len(r.text) for r in found.collect())


def test_odd_pages(spark):
    pages = {
        1: (None, None, ""),
        2: ("http://[::1", "", ""),
        3: ("a", "no markup &lt; at all", "no markup < at all"),
        4: ("http://b.example/", "<article>" + "<div>" * 3000 + "deep", "deep"),
        5: ("http://b.example/", "<p>One<br>two <b>th<i>ree</b> 4 < 5</p>", "One two three 4 < 5"),
        6: ("http://c.example/", "<article><p>Caf&eacute;&nbsp;&#8212; <a href='x>y'>link</a>, &amp</p><script>", "Café — link, &"),
        7: ("http://c.example/", "<article>" + "<p>word " * 20000, "\n".join(["word"] * 20000)),
    }
    rows = [("x", i, url, page, "y") for i, (url, page, _) in pages.items()] + [("x", 5, *pages[5][:2], "y")]
    found = [(r.page_id, r.text) for r in main_texts(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(found) == sorted([(i, text) for i, (_, _, text) in pages.items()] + [(5, pages[5][2])])
    assert main_texts(spark.createDataFrame([], SCHEMA)).collect() == []


def _expression(element: Element) -> str:
    inside = " ".join(map(_expression, element.parts))
    text = {"#": "#", "+": f"({inside})+"}.get(element.tag, f"{element.tag}[{inside}]")
    return text + "?" * element.optional


def test_wrappers_grow_by_options_and_repeats():
    pages = ["<h1>A</h1><p>b</p>", "<h1>B</h1><p>c</p><p>d</p>", "<h1>C</h1><table></table><p>e</p>"]
    wrapper = read_page(pages[0])
    for page in pages[1:]:
        align(wrapper, read_page(page))
    assert _expression(wrapper) == "page[h1[#] table[]? (p[#])+]"
    again = Element.unpacked(json.loads(json.dumps(wrapper.packed())))
    assert _expression(align(again, wrapper)) == _expression(wrapper)
    mixed = align(read_page("<h2>A</h2><p>b</p>"), read_page("<h2>A</h2><p>b</p><h2>C</h2><p>d</p><p>e</p>"))
    assert _expression(mixed) == "page[(h2[#] p[#])+]"
    page = read_page("<h2>A</h2><p>b</p><p>c</p><h2>D</h2>")
    assert article_text(page, article_slots(mixed)).endswith("D")
