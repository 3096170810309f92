"""Main text of small pages made up for the test."""

import pytest

from tablelearn.llm.html_text import extract_text, main_text, template_blocks


@pytest.mark.parametrize("wrapper", ["div class='has-sidebar'", "div class='page no-sidebar'", "div id='social'", "div class='widget'", "form"])
def test_wrappers_around_the_article_stay(wrapper):
    page = (f"<body><{wrapper}><article><p>The story.</p></article><div class='sidebar'>Links</div>"
            f"<div class='comments'><article>A reply.</article></div></{wrapper.split()[0]}></body>")
    assert main_text(page, set()) == "The story."


def test_layout_names_without_an_article():
    assert main_text("<div class='layout-with-sidebar'><p>The story.</p><div class='sidebar'>Links</div></div>", set()) == "The story."


def test_marked_sections_and_buttons_do_not_disturb():
    assert main_text("<p>One<![foo[x]]> line, <button>press</button>unbroken.</p>", set()) == "One line, unbroken."
    assert main_text("<article><p>Text.</p><div class='alert'>New terms!</div></article>", set()) == "Text."


def test_long_pages_are_aligned_in_little_time():
    pages = ["<div>Our <b>motto</b></div>" + "".join(f"<p>{k} {i}</p>" + "<h2>Part</h2>" * (i % (k + 3) == 0) for i in range(3000)) for k in (1, 2, 3)]
    assert "/div\nOur motto" in template_blocks(pages)


def test_what_a_site_repeats_is_its_template(spark):
    story = lambda i: f"<p>Story number {i} is told in a sentence of its own.</p>" * 3
    pages = [(i, f"http://a.org/{i}", f"<article>{story(i)}<p>Write to <i>us</i>.</p></article>") for i in range(9)]
    # Only the pages of the sample could share this, not most of the site.
    pages += [(i, f"http://b.org/{i}", f"<article>{story(i)}<p>{'Rare' if i < 14 else i}</p></article>") for i in range(10, 40)]
    pages += [(i, f"http://copies.org/{i}", f"<article>{story(0)}<p>{i}</p></article>") for i in range(40, 50)]
    pages += [(50, None, "<p>x</p>"), (51, "http://a.org/empty", None), (51, "http://a.org/empty", None)]
    found = extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    text = {r.page_id: r.text for r in found}
    line = lambda i: "\n".join([f"Story number {i} is told in a sentence of its own."] * 3)
    assert len(found) == len(pages) and text[50] == "x" and text[51] == ""
    assert all(text[i] == line(i) for i in range(9))
    assert all(text[i] == f"{line(i)}\n{'Rare' if i < 14 else i}" for i in range(10, 40))
    assert all(text[i] == f"{line(0)}\n{i}" for i in range(40, 50))
