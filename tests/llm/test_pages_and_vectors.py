"""Page text and vector links on small invented tables."""

from __future__ import annotations

import time

import numpy as np
import pytest

from stakelens.llm import page_text, vector_links


def test_template_and_marked_elements_go(spark):
    box = "<div>Read more on our site</div>"
    page = "<html><head><title>T</title></head><body><nav>menu</nav>{}<p>Text {} &lt;b&gt;\n of <i>i</i>t<p>End<footer>f</footer>"
    rows = [(i, f"http://a.example/{i}", page.format(box, i)) for i in range(12)]
    rows += [(20, None, None), (21, "http://b.example/", ""), (22, "http://b.example/", page.format(box, 22)), (23, "no url", "<article><h1>A</h1><div class='comments'>c</div><p>x<br>y</article>out")]
    frame = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in page_text.extract_text(frame).collect()}
    assert {i: got[i] for i in range(12)} == {i: f"Text {i} <b> of it" for i in range(12)}
    assert (got[20], got[21], got[23]) == ("", "", "A\nx y")
    assert got[22].startswith("Read more on our site\nText 22")


def test_repeated_content_is_not_template(spark):
    article = "<article><div>The same words</div><table><tr><td>Yes</td></tr></table><p>Part {}</article>"
    rows = [(i, "http://a.example/", article.format(i)) for i in range(12)]
    rows += [(100 + i, "http://b.example/", "<div>A copied page</div>") for i in range(12)]
    rows += [(200 + i, "http://c.example/", f"<div>Page {i}</div><ul><li>{'Yes' if i < 12 else i}</li></ul>") for i in range(40)]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: got[i] for i in range(12)} == {i: f"The same words\nYes\nPart {i}" for i in range(12)}
    assert {got[100 + i] for i in range(12)} == {"A copied page"}
    assert [got[200 + i] for i in range(12)] == [f"Page {i}\nYes" for i in range(12)]


def test_ids_made_from_titles_are_not_marks():
    body = "<h2 id='related-work'>Related work</h2><section id='search-algorithms'>Trees</section><section id='search'>Search</section>"
    parts = "<div id='comments'>c</div><div class='share-buttons'>s</div>"
    text = lambda html: [*page_text.parse_page(html)[0], *page_text.parse_page(html)[1]]
    assert text(f"<article>{body}{parts}</article>") == ["Related work", "Trees", "Search"]
    assert text(f"<div>{body}{parts}<div class='site-menu'>m</div></div>") == ["Related work", "Trees"]


ARTICLE = "<p>The first part of the story, which is long enough.</p><p>The second.</p>"
STORY = "The first part of the story, which is long enough.\nThe second."


@pytest.mark.parametrize(
    "html, text",
    [
        (f"<article>{ARTICLE}<div class='ad'>Buy</div><div class='newsletter'>Join</div><div class='cookie'>ok</div></article>", STORY),
        (f"<article>{ARTICLE}<ul class='related'><li>More</ul><div role='navigation'>Next</div></article>", STORY),
        (f"<article>{ARTICLE}</article><article class='comment'>I agree with every word of this story.</article>", STORY),
        (f"<div>{ARTICLE}</div><article>Read this too</article>", STORY),
        (f"<form action='/'><div>{ARTICLE}</div><input name='q'></form>", STORY),
        (f"<div>{ARTICLE}</div><form><label>Name</label><input></form>", STORY),
        ("<article><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> and <label>this</label> holds<script>x()</script>.</article>", "So x=2 and this holds."),
        ("<form><label>Name</label></form>", ""),
    ],
)
def test_main_text_is_chosen_by_its_text(spark, html, text):
    """Made-up pages; the same page under two rows with one page_id stays two rows."""
    frame = spark.createDataFrame([(1, "http://a.example/", html)] * 2, "page_id long, url string, html string")
    assert [r.text for r in page_text.extract_text(frame).collect()] == [text, text]


def test_template_goes_beside_marked_articles(spark):
    """A box without a name that most pages repeat goes, also where it is longer than the article."""
    box = "<div><div>About us and all that we have done since we began</div><div>Call now</div></div>"
    rows = [(i, "http://a.example/", f"{box}<article>Part {i}</article>") for i in range(15)]
    rows += [(100 + i, "http://b.example/", f"{box}<div>Part {i}</div>") for i in range(15)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in page_text.extract_text(frame).collect()} == {r[0]: f"Part {r[0] % 100}" for r in rows}
    assert page_text.extract_text(frame.limit(0)).count() == 0


def test_deep_pages_take_linear_time():
    def seconds(depth: int) -> float:
        html, start = "<div>x" * depth, time.process_time()
        assert len(page_text.parse_page(html)[1]) == depth
        return time.process_time() - start

    seconds(1000)
    assert seconds(40_000) < 16 * max(seconds(10_000), 0.05)


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(30, 24))
    near = np.concatenate([base, base[:10] + rng.normal(size=(10, 24)) * 0.2, base[:5], base[:5] * 3])
    rows = [(i, v.tolist()) for i, v in enumerate(near)]
    odd = [(100, None), (101, []), (102, [0.0] * 24), (103, [float("nan")] * 24), (104, [None, *[1.0] * 23]), (105, [1.0, 2.0])]
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    label = np.arange(len(near))
    for _ in near:
        label = np.array([label[linked[i]].min() for i in range(len(near))])
    want = {i: (int(linked[i].sum()) - 1, int(label[i])) for i in range(len(near))} | {i: (0, i) for i, _ in odd}
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    assert {r.vec_id: tuple(r)[1:] for r in vector_links.link_vectors(frame).collect()} == want
    assert vector_links.link_vectors(frame.limit(0)).count() == 0
