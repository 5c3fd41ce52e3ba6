"""Tolerant extraction of anchors inside an article container, as built-in
Spark expressions (no UDF, no XML parser that could fail a job on one bad page).

Method, per page:

1. remove comments (an unclosed comment runs to the end of the page);
2. list every ``div`` start/end tag and every ``a`` start tag with one regular
   expression that allows ``>`` inside quoted attribute values; a tag cut off
   before its ``>`` is not listed;
3. fold over the div tags with ``aggregate``: the container
   ``<div id="bodyContent">`` (tag name and id value in any case) opens the
   scope at depth 1, any other ``<div>`` inside adds 1, ``</div>`` subtracts 1
   and ``<div/>`` changes nothing. A later container opens another scope;
4. keep the anchors whose place lies in a scope, and take their quoted
   ``href`` values in document order.

The visible text of the container comes from the same scopes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTAINER_ID = "bodyContent"

# Comments, closed or running to the end of the text.
COMMENT_PATTERN = r"(?s)<!--.*?(?:-->|\z)"
# div start/end tags and a start tags; quoted values may contain '>'.
TAG_PATTERN = r"""(?i)<(?:/?div|a)(?=[\s/>])(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
# Walk the attributes of a start tag up to the one named NAME (exact case) and
# capture its quoted value, quotes included. The walk is possessive: attributes
# are consumed whole, so a name inside another attribute's value never counts.
_ATTR_TEMPLATE = (
    r"""^<[A-Za-z]++(?:(?:\s++|(?<=["']))(?!{name}\s*=)[^\s=/>"']++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>]++))?+)*+"""
    r"""(?:\s++|(?<=["'])){name}\s*+=\s*+("[^"]*+"|'[^']*+')"""
)


def _quoted_attr(tag: Column, name: str) -> Column:
    """The value of attribute ``name`` (exact, case-sensitive name) of a start tag with its quotes; empty when absent or unquoted."""
    return F.regexp_extract(tag, _ATTR_TEMPLATE.format(name=name), 1)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _container_spans(pieces: Column, container_id: str) -> Column:
    """First and last positions of the containers in ``pieces``. Only div tags are looked at, and spans are few."""
    placed = F.transform(pieces, lambda piece, at: F.struct(at.alias("at"), piece.alias("tag")))
    divs = F.filter(placed, lambda p: p["tag"].rlike(r"(?i)^</?div[\s/>]") & (p["tag"].startswith("</") | ~p["tag"].endswith("/>")))
    names = [f"{quote}{container_id.lower()}{quote}" for quote in ("'", '"')]
    steps = F.transform(
        divs,
        lambda d: F.struct(
            d["at"].alias("at"),
            F.when(d["tag"].startswith("</"), -1).otherwise(1).alias("step"),
            F.lower(_quoted_attr(d["tag"], "id")).isin(names).alias("container"),
        ),
    )

    def closed(acc: Column, last: Column) -> Column:
        return F.concat(acc["spans"], F.array(F.struct(acc["since"].alias("first"), last.alias("last"))))

    return F.aggregate(
        steps,
        F.struct(F.lit(0).alias("depth"), F.lit(0).alias("since"), F.array().cast("array<struct<first:int,last:int>>").alias("spans")),
        lambda acc, d: F.struct(
            F.when(acc["depth"] > 0, acc["depth"] + d["step"]).when((d["step"] == 1) & d["container"], 1).otherwise(0).alias("depth"),
            F.when(acc["depth"] == 0, d["at"]).otherwise(acc["since"]).alias("since"),
            F.when((acc["depth"] == 1) & (d["step"] == -1), closed(acc, d["at"])).otherwise(acc["spans"]).alias("spans"),
        ),
        lambda acc: F.when(acc["depth"] > 0, closed(acc, F.size(pieces))).otherwise(acc["spans"]),
    )


def within_container(pieces: Column, container_id: str = CONTAINER_ID) -> Column:
    """Those of a page's ``pieces``, its div tags among them, that stand in a container, the container's own tags included.
    The time grows with the number of pieces, however many links or words a page has."""

    def inside(pieces: Column, spans: Column) -> Column:
        placed = F.transform(pieces, lambda piece, at: F.struct(at.alias("at"), piece.alias("piece")))
        kept = F.filter(placed, lambda p: F.exists(spans, lambda s: (p["at"] >= s["first"]) & (p["at"] <= s["last"])))
        return F.transform(kept, lambda p: p["piece"])

    return _bound(pieces, lambda bound: _bound(_container_spans(bound, container_id), lambda spans: inside(bound, spans)))


def anchor_hrefs(html: Column, container_id: str = CONTAINER_ID) -> Column:
    """``array<string>``: raw ``href`` values of the anchors inside the container,
    in document order, duplicates kept. Never fails: broken markup yields the
    anchors found in the intact part."""
    clean = F.regexp_replace(F.coalesce(html, F.lit("")), COMMENT_PATTERN, "")
    tags = within_container(F.regexp_extract_all(clean, F.lit(TAG_PATTERN), 0), container_id)
    anchors = F.filter(tags, lambda t: F.lower(t.substr(1, 2)) == "<a")
    quoted = F.filter(F.transform(anchors, lambda t: _quoted_attr(t, "href")), lambda value: value != "")
    return F.transform(quoted, lambda value: value.substr(F.lit(2), F.length(value) - 2))


# A comment, a complete tag, a tag cut off (both run to the end of the text if nothing closes them), or text.
PIECE_PATTERN = r"""(?s)<!--.*?(?:-->|\z)|<[A-Za-z/](?:[^>"']++|"[^"]*+"|'[^']*+')*+>|<[A-Za-z/].*|[^<]++|<"""


def article_text(html: Column, container_id: str = CONTAINER_ID) -> Column:
    """What a reader sees inside the container: its text, with a space for every tag and comment. Entities stay as written."""
    pieces = within_container(F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(PIECE_PATTERN), 0), container_id)
    return F.array_join(F.transform(pieces, lambda p: F.when(p.startswith("<") & (F.length(p) > 1), " ").otherwise(p)), "")


# Relative wiki links: start with '.', end in '.html'; the target is the last
# path segment without '~'.
WIKI_LINK_PATTERN = r"^\..*/([^~]+)\.html$"


def link_targets(hrefs: Column, page: Column, pattern: str = WIKI_LINK_PATTERN) -> Column:
    """Distinct target names of one record in order of first appearance: hrefs
    are URL-decoded as form data (``+`` is a space; a bad escape leaves the href
    raw), kept if they match ``pattern`` (capture group 1 is the target), and
    self-links to ``page`` (undecoded name) are removed."""
    decoded = F.transform(hrefs, lambda h: F.coalesce(F.try_url_decode(h), h))
    targets = F.transform(
        F.filter(decoded, lambda h: h.rlike(pattern)), lambda h: F.regexp_extract(h, pattern, 1)
    )
    return F.array_distinct(F.filter(targets, lambda t: t != page))
