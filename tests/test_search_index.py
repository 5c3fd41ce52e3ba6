"""The search index of article text against a character-by-character scanner."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from brute import _attrs, _tag_end
from quarry.functions.html import article_text
from quarry.operators import links as L


def visible(html: str) -> str:
    out, depth, at = [], 0, 0
    while at < len(html):
        if html.startswith("<!--", at):
            end, tag = html.find("-->", at + 4) + 2, ""
            end = len(html) if end < 2 else end
        elif html[at] == "<" and re.match("[A-Za-z/]", html[at + 1 : at + 2]):
            end = _tag_end(html, at)
            end = len(html) if end < 0 else end
            tag = html[at : end + 1]
        else:
            if depth:
                out.append(html[at])
            at += 1
            continue
        if depth:
            out.append(" ")
        if re.match(r"</div[\s/>]", tag, re.I):
            depth = max(0, depth - 1)
        elif re.match(r"<div[\s/>]", tag, re.I) and not tag.endswith("/>"):
            if depth or (_attrs(tag[4:-1]) or {}).get("id", "").lower() == "bodycontent":
                depth += 1
        at = end + 1
    return "".join(out)


def test_text_of_odd_markup(spark):
    # Made-up pages: what counts as text, and what broken markup hides.
    pages = {
        '<p>out</p><DIV class=x id="bodycontent">a<b>b</b>c<!-- > no -->d &amp; 1 < 2 <3</DIV>out<div id=\'bodyContent\'>e</div>': " a b c d &amp; 1 < 2 <3  e ",
        '<div id="bodyContent">a<div/>b<div>c</div>d<a title="x > y">e</a>f</div>g': " a b c d e f ",
        '<div id="bodyContent">a<a href="cut off>b</a>': " a ",
        '<div id="bodyContent">a<!-- cut off</div>': " a ",
        "<div id=bodyContent>unquoted</div>": "",
        "": "",
        None: "",
    }
    frame = spark.createDataFrame([(k, *p) for k, p in enumerate(pages.items())], "k int, html string, want string")
    for row in frame.select("want", article_text(frame.html).alias("got"), "html").collect():
        assert row.got == row.want, row.html
        assert visible(row.html or "").split() == row.want.split()


def test_a_page_of_very_many_links(spark):
    links = "".join(f'<a href="../a/P{k}.html">p</a>' for k in range(60_000))
    (row,) = L.record_links(spark.createDataFrame([(1, f'Big:<div id="bodyContent">{links}</div>')], "line_id long, line string")).collect()
    assert len(row.outlinks) == 60_000
