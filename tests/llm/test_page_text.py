"""Block cutting on small pages, and main text of invented layouts that training has not seen."""

import random

import pytest

from clientele.llm.html_blocks import page_blocks
from clientele.llm.page_layouts import layout
from clientele.llm.page_text import extract_main_text, trained_labeller


@pytest.mark.parametrize("page, texts", [
    (None, []), ("", []), ("plain  &amp; text", ["plain & text"]),
    ("<p>a<p>b<br>c</p>d", ["a", "b c", "d"]),
    ("<p>x<script>var t='</p>'</script>y<style>p{}</style>", ["xy"]),
    ("<p>one &eacute;&#233;&nbsp;\n two<!-- <p>no</p> --> three</p>", ["one éé two three"]),
    ("<ul><li>1<li>2<ul><li>3</ul></ul>4", ["1", "2", "3", "4"]),
    ("<p title='a > b'>t</p><div class=", ["t"]), ("<p>cut &am", ["cut &am"]), ("a < b <3", ["a < b <3"]),
    ("<p>a<svg class='i'/>b</p><p>c<SVG title='x > y' /> d<svg><path d='M0'/></svg>e", ["ab", "c de"]),
    ("<p>a<svg><svg/>no</svg>b<script src='x'/>no</script>c", ["abc"]), ("<p>a<svg title='/>'>no</svg>b", ["ab"]),
    ("<script>never closed <p>x", []), ("<p>" * 3000 + "deep" + "<div>" * 3000, ["deep"]),
])
def test_blocks(page, texts):
    assert [b.text for b in page_blocks(page)] == texts


def test_main_text_of_unseen_layouts(spark):
    chance = random.Random(1234)
    examples = [layout(chance) for _ in range(300)]
    rows = [(i, page, "clash") for i, (page, _) in enumerate(examples)] + [(900, None, ""), (901, "", "")]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()}
    right = sum(found[i] == "\n".join(main) for i, (_, main) in enumerate(examples))
    assert right >= 0.9 * len(examples)
    assert found[900] == found[901] == "" and len(found) == 302
    assert trained_labeller() is trained_labeller()
