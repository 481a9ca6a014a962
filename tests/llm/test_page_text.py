"""Blocks of awkward markup, held-out pages, and the articles of the tables' pages."""

from __future__ import annotations

import html
import random
import re
import time

from strata.llm.page_text import extract_main_text, labelled_page, leaf_blocks, main_text, page_main_texts, train_block_model


def test_blocks_of_awkward_markup():
    page = ("<p>One &amp; <b>two</b><br>three<p>fo<i>ur</i>&nbsp;&#233;<script>if (a < b) '</p>'</script> five"
            "<!-- <p>gone</p> --><ul><li>x<li>y</ul>1 < 2 <img alt='a>b'>end")
    assert [b.text for b in leaf_blocks(page)] == ["One & two three", "four é five", "x", "y", "1 < 2 end"]


def test_held_out_pages_are_labelled_right():
    model, chance = train_block_model(), random.Random(123)
    pages = [labelled_page(chance) for _ in range(200)]
    labels = [(model.label(leaf_blocks(page)), expected) for page, expected in pages]
    assert all(len(found) == len(expected) for found, expected in labels)
    wrong = sum(a != b for found, expected in labels for a, b in zip(found, expected, strict=True))
    assert wrong / sum(len(expected) for _, expected in labels) < 0.01


def test_articles_of_pages(spark, medium_dir):
    """These pages keep their whole main text, and nothing else, in one article element."""
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{medium_dir}/pages.parquet").collect()}
    for row in page_main_texts(spark, medium_dir).collect():
        article = re.search(r"<article>(.*?)(</article>|\Z)", pages[row.page_id], re.DOTALL)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]+>", "", b.replace("<br>", " "))).split())
                  for b in re.split(r"</?(?:p|h\d)>", article)]
        assert row.text == "\n\n".join(b for b in blocks if b) and row.n_chars == len(row.text)


def test_odd_rows(spark):
    pages = spark.createDataFrame([(None, None, "old"), (1, "", "old"), (2, "<", "old"), (2, "<p" * 9000, "old")],
                                  "page_id long, html string, text string")
    assert [r.page_id for r in extract_main_text(pages).collect()] == [None, 1, 2, 2]
    assert extract_main_text(pages.limit(0)).count() == 0 and main_text("", train_block_model()) == ""


def test_empty_icons_and_custom_elements_hide_nothing():
    page = ("<p>One <svg class='a>b' /> two</p><select-menu>three</select-menu><template-part>four</template-part>"
            "<svg><text>hidden</text></svg><p>five<svg/></p><p>six</p><script src='x'/>hidden</script>")
    assert [b.text for b in leaf_blocks(page)] == ["One two", "three", "four", "five", "six"]


def test_articles_of_other_layouts_are_kept_whole():
    """Sections, tables, captions, quotes and lists of links belong to the article around them."""
    page = """<html><body><nav><a href=/>Home</a> <a href=/news>News</a></nav>
    <article class="story"><h1>River levels</h1><section id="intro"><h2>Overview</h2><p>The river rose again this week.</p></section>
    <section><h2>Figures</h2><table><thead><tr><th>Day</th><th>Level</th></tr></thead><tbody><tr><td>Monday</td><td>2.1</td></tr>
    <tr><td>Tuesday</td><td>2.4</td></tr></tbody></table><div class="caption">Levels in metres</div>
    <figure><img src="x.png"><figcaption>The old bridge</figcaption></figure><blockquote><p>We have seen worse.</p></blockquote>
    <p>Read the sources:</p><ul><li><a href="/a">Survey of the river</a></li><li><a href="/b">Flood map</a></li></ul></section></article>
    <section class="comments"><p>First comment, I was there too.</p><p>Nice photographs, thank you.</p></section>
    <footer>© River News</footer></body></html>"""
    assert main_text(page, train_block_model()).split("\n\n") == [
        "River levels", "Overview", "The river rose again this week.", "Figures", "Day", "Level", "Monday", "2.1", "Tuesday",
        "2.4", "Levels in metres", "The old bridge", "We have seen worse.", "Read the sources:", "Survey of the river", "Flood map"]
    parts = "<main><h1>Two parts</h1><section><p>The first part is short.</p></section><section><p>So is the second.</p></section></main>"
    assert main_text(parts, train_block_model()) == "Two parts\n\nThe first part is short.\n\nSo is the second."


def test_deep_nesting_and_unfinished_tags_take_seconds():
    start = time.perf_counter()
    assert len(leaf_blocks("<div>x" * 100_000)) == 100_000
    assert leaf_blocks("a" + "<p " * 100_000)[0].text == "a" and leaf_blocks("a" + "<!" * 100_000)[0].text == "a"
    assert leaf_blocks("<b>" * 50_000 + "x" + "</i>" * 50_000)[0].text == "x"
    assert time.perf_counter() - start < 20
