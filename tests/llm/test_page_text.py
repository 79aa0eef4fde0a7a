"""Layout of made-up pages."""

import pytest

from riskbands.llm.page_text import page_text, render_pages


@pytest.mark.parametrize("html, text", [
    ("<p>One<p>Two <b>bold</b>face<br>next", "One\n\nTwo boldface\nnext"),
    ("<ul><li>a<li>b<ol start=3><li>x<li>y</ol></ul>", "- a\n- b\n  3. x\n  4. y"),
    ("<table><tr><th>Name<th>Qty<tr><td>pear<td>3<tr><td>long name<td>12</table>", "Name       Qty\npear       3\nlong name  12"),
    ("<div hidden>no</div><div style='display: none'>no</div><script>no</script>yes", "yes"),
    ("a &amp; b<pre>x  y\n z</pre>", "a & b\n\nx  y\n z"),
    ("</p></td><td>loose</div>", "loose"),
    ("<details><summary>S</summary>no</details>", "S"),
    ("<div>" * 5000 + "deep", "deep"),
    (None, ""), ("", ""), ("  \n ", ""),
])
def test_layout(html, text):
    assert page_text(html) == text


@pytest.mark.parametrize("html, text", [
    ("<head><title>T</title><p>Hello", "Hello"),
    ("<html><head>\n<meta charset=utf-8><title>T</title>\nHello <b>you</b>", "Hello you"),
    ("<head><noscript><img alt=no></noscript><style>no</style><template><p>no</template><link><div>a</div></head>b", "a\nb"),
    ("<head><head><title>T</title></head><body>a", "a"),
])
def test_head_ends_where_content_begins(html, text):
    assert page_text(html) == text


@pytest.mark.parametrize("html, text", [
    ("<div>a <svg/> b</div>", "a b"),
    ("<body>a <math/> b<p>c", "a b\n\nc"),
    ("x<svg><title>no</title><desc/><defs><text>no</text></defs>no<g><text>Up</text><text>Down</text></g></svg>y", "x Up Down y"),
    ("<svg><text><tspan x=0>one</tspan><tspan x=0>t<tspan>wo</tspan></tspan></text><text display=none>no</text></svg>", "one two"),
    ("<svg><switch><foreignObject><p>Label</p></foreignObject><text>no</text></switch></svg>", "Label"),
    ("<svg><text><![CDATA[a < b]]></text></svg>", "a < b"),
    ("<div><svg><path d=''><p>after an open drawing</div>", "after an open drawing"),
    ("so <math><semantics><mrow><mi>a</mi> <mo>=</mo> <mfrac><mn>1</mn><mrow><mi>b</mi><mo>+</mo><mi>c</mi></mrow></mfrac></mrow>"
     "<annotation>no</annotation></semantics></math>.", "so a=1/(b+c)."),
    ("<math><mtable><mtr><mtd><mn>1</mn></mtd><mtd><mn>2</mn></mtd></mtr></mtable></math>", "1 2"),
])
def test_text_of_drawings_and_formulas(html, text):
    assert page_text(html) == text


@pytest.mark.parametrize("html, text", [
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c</table>", "a  b\n   c"),
    ("<table><tr><td>a<td rowspan=3 colspan=2>b<td>c<tr><td>d<td>e<tr><td>f</table>", "a  b   c\nd      e\nf"),
    ("<table><tbody><tr><td rowspan=0>a<td>b<tr><td>c<tbody><tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
    ("<table><tbody><td rowspan=x>a<td colspan=0>b</table>", "a  b"),
])
def test_cells_stand_beside_those_that_span_rows(html, text):
    assert page_text(html) == text


@pytest.mark.parametrize("html, text", [
    ("<div style='visibility: hidden'>no<br><b style='visibility:visible'>yes</b><img alt=no></div>", "yes"),
    ("<div style='display:none'>no<b style='visibility:visible'>no</b></div>a", "a"),
    ("<ul><li>a<li style='visibility:hidden'>no<li>b</ul>", "- a\n- b"),
    ("<svg><text visibility=hidden>no<tspan visibility=visible>yes</tspan></text></svg>", "yes"),
])
def test_visible_parts_of_invisible_elements_are_kept(html, text):
    assert page_text(html) == text


def test_table_of_pages(spark):
    pages = spark.createDataFrame([(1, "<p>a"), (1, "<p>a"), (None, None)], "page_id long, html string")
    assert sorted((tuple(r) for r in render_pages(pages).collect()), key=repr) == [(1, "a"), (1, "a"), (None, "")]
    assert render_pages(pages.limit(0)).count() == 0
