"""Link extraction and adjacency on hand-made pages."""

from __future__ import annotations

from quarry.operators import links as L

# A made-up page exercising every link rule.
PAGE_A = (
    '<html><body><a href="../n/Nav.html">outside</a>'
    '<DIV id="BODYCONTENT"><div><A href="../a/B.html">nested</A></div><div/>'
    '<a href="../a/B.html">duplicate</a><a href="../a/A.html">self</a><a name="x">no href</a>'
    '<!-- <a href="../a/Hidden.html"> -->'
    "<a href='../a/Caf%C3%A9.html'>escape</a><a href=\"../a/New+York.html\">plus</a>"
    '<a href="../a/100%.html">bad escape</a><a href="../a/AT&amp;T.html">entity</a>'
    '<a href="../a/U%7Ex.html">tilde</a><a title="a>b" href="../x~y/Dir.html">tilde in directory</a>'
    '<a href="../a/Frag.html#s">fragment</a><a href="http://example.org/E.html">absolute</a></DIV>'
    '<a href="../f/Foot.html">outside</a><div id="bodyContent"><a href="./Z.html">reopened</a></div>'
    "</body></html>"
)


def _dump(spark, lines):
    return spark.createDataFrame([(i + 1, x) for i, x in enumerate(lines)], "line_id bigint, line string")


def test_outlinks_follow_every_rule(spark):
    got = L.record_links(_dump(spark, ["A:" + PAGE_A])).first()
    assert got.outlinks == ["B", "Café", "New York", "100%", "AT&amp;T", "Dir", "Z"]


def test_names_filter_and_colonless_lines(spark):
    dump = _dump(spark, ["Talk~A:<p/>", ":<p/>", "no colon", "Ok:<p/>", "Ok:x:y"])
    recs = L.page_records(dump)
    assert sorted((r.page, r.html) for r in recs.collect()) == [("", "<p/>"), ("Ok", "<p/>"), ("Ok", "x:y"), ("Talk~A", "<p/>")]
    assert [r.page for r in L.filter_page_names(recs).collect()] == ["Ok", "Ok"]
    assert [r.line for r in L.colonless_lines(dump).collect()] == ["no colon"]


def test_broken_markup_keeps_anchors_before_the_break(spark):
    pages = [
        "T:<div id='bodyContent'><a href=\"../a/X.html\">x</a><a href=\"../a/Y.ht",  # cut mid-tag
        "U:",  # empty html
        "V:<div id=\"bodyContent\"><!-- <a href=\"../a/Q.html\"> unclosed comment",
        "W:<div id=\"bodyContent\"><a href=\"../a/K.html\">k</a>",  # never closed
        "X:<div id=\"other\"><a href=\"../a/K.html\">k</a></div>",  # no container
    ]
    got = {r.page: r.outlinks for r in L.record_links(_dump(spark, pages)).collect()}
    assert got == {"T": ["X"], "U": [], "V": [], "W": ["K"], "X": []}


def test_adjacency_concatenates_records_and_adds_dangling_targets(spark):
    body = '<div id="bodyContent"><a href="../a/B.html">b</a><a href="../a/Rock;Paper.html">r</a></div>'
    adj = L.build_adjacency(L.record_links(_dump(spark, ["A:" + body, "A:" + body, "C:"])))
    got = {r.page: sorted(r.outlinks) for r in adj.collect()}
    assert got == {"A": ["B", "B", "Rock;Paper", "Rock;Paper"], "B": [], "Rock;Paper": [], "C": []}
    stats = L.graph_stats(adj).first()
    assert (stats.n_pages, stats.n_dangling) == (4, 3)
