"""Rendering rules on small pages, and every page of the odd table."""

import os

import pytest

from loglens.llm.page_text import page_texts, parse, render


@pytest.mark.parametrize("html,text", [
    ("<title>t</title><p>One <b>two</b>\n three<p>four<br>five", "One two three\n\nfour\nfive"),
    ("<div>a<div>b</div>c</div><span> d </span>e", "a\nb\nc\nd e"),
    ("<ul><li>x<li>y<ol start=3><li>p<li>q</ol></ul>z", "- x\n- y\n  3. p\n  4. q\n\nz"),
    ("<table><tr><th>name<th>n<tr><td>long name<td>1<tr><td>b<td>22</table>", "name       n\nlong name  1\nb          22"),
    ("<p hidden>no</p><p style='display: none'>no</p><script>var a='<p>'</script>yes&amp;&copy;", "yes&©"),
    ("<pre>a  b\n  c</pre>d", "a  b\n  c\n\nd"),
    ("<table><tr><td>a<table><tr><td>x<td>y</table><td>b</table>", "a     b\n\nx  y"),
    ("<html><head><title>t</title><p>Hello", "Hello"), ("<head><meta charset=utf-8>\n Hello <b>you</b>", "Hello you"),
    ("<head><style>p {}</style></head><p>a<head>b", "ab"), ("<html><head><script>1</script><body>c", "c"),
    ("so <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds", "so x=2 holds"),
    ("<svg><title>no</title><defs><text>no</text></defs><text>north</text><text>south</text></svg>", "north\nsouth"),
    ("<p>Note: <textarea>one\n  two</textarea>", "Note: one\n  two"),
    ("Size <select><option>S<option selected>M<option>L</select> left", "Size M left"),
    ("<select><option disabled>Pick<optgroup label=g><option>S<option>M</select>", "S"),
    ("<select multiple><option>S<option>M</select>", "S\nM"),
    ("", ""), ("plain < text", "plain < text"), ("</p></td></table><td>cell", "cell"), ("<div>" * 5000 + "deep", "deep"),
])
def test_rules(html, text):
    assert render(parse(html)) == text


def test_a_long_cell_does_not_pad_other_rows():
    rows = "<tr><td>a<td>b" * 3000
    text = render(parse(f"<table>{rows}<tr><td>{'long ' * 10_000}<td>end</table>"))
    assert len(text) < 70_000 and text.startswith("a  b\na  b") and text.endswith("long  end")
    wide = render(parse(f"<table><tr>{'<td>a' * 2000}<td>{'x<br>' * 2000}</table>"))
    assert len(wide) < 600_000 and wide.split()[-1] == "x"


def test_end_tags_of_many_open_elements():
    """A search through all open elements for each end tag would take minutes."""
    page = "<i><table>" + "<font>" * 60_000 + "</i>" * 60_000 + "<p>text" + "</b>" * 60_000
    assert render(parse(page)) == "text"


def test_all_pages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = page_texts(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/pages.parquet").count()
    assert not any("track(" in (r.text or "") or "</" in (r.text or "") for r in rows)
