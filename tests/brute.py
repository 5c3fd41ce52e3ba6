"""Plain-Python reference implementations used only by the tests: a
character-level HTML scanner for anchors, the link rules, the adjacency, and
power-iteration PageRank, written independently of the Spark code."""

from __future__ import annotations

import re
import unicodedata
from urllib.parse import unquote_plus


def _attrs(tag_body: str) -> dict[str, str] | None:
    """Quoted attributes of a start tag body (text after the tag name)."""
    out: dict[str, str] = {}
    i, n = 0, len(tag_body)
    while i < n:
        while i < n and tag_body[i].isspace():
            i += 1
        if i >= n or tag_body[i] in "/>":
            break
        j = i
        while j < n and not tag_body[j].isspace() and tag_body[j] not in "=/>\"'":
            j += 1
        name = tag_body[i:j]
        if not name:
            i = j + 1
            continue
        k = j
        while k < n and tag_body[k].isspace():
            k += 1
        if k < n and tag_body[k] == "=":
            k += 1
            while k < n and tag_body[k].isspace():
                k += 1
            if k < n and tag_body[k] in "\"'":
                q = tag_body[k]
                end = tag_body.find(q, k + 1)
                if end < 0:
                    return out
                out.setdefault(name, tag_body[k + 1:end])
                i = end + 1
            else:
                while k < n and not tag_body[k].isspace() and tag_body[k] != ">":
                    k += 1
                i = k
        else:
            i = k
    return out


def _tag_end(html: str, start: int) -> int:
    """Index of the '>' closing the tag at ``start`` (quotes respected), or -1."""
    i, q = start, None
    while i < len(html):
        c = html[i]
        if q:
            if c == q:
                q = None
        elif c in "\"'":
            q = c
        elif c == ">":
            return i
        i += 1
    return -1


def anchor_hrefs(html: str, container: str = "bodycontent") -> list[str]:
    hrefs: list[str] = []
    depth, i, n = 0, 0, len(html)
    while i < n:
        if html.startswith("<!--", i):
            j = html.find("-->", i + 4)
            if j < 0:
                break
            i = j + 3
            continue
        if html[i] != "<":
            i += 1
            continue
        m = re.match(r"<(/?)(div|a)(?=[\s/>])", html[i:i + 6], re.IGNORECASE)
        if not m:
            i += 1
            continue
        end = _tag_end(html, i)
        if end < 0:
            break
        closing, name, body = m.group(1), m.group(2).lower(), html[i + len(m.group(0)):end]
        if name == "div" and closing:
            depth = max(depth - 1, 0)
        elif name == "div":
            if not body.rstrip().endswith("/"):
                if depth > 0:
                    depth += 1
                elif (_attrs(body) or {}).get("id", "").lower() == container:
                    depth = 1
        elif name == "a" and not closing and depth > 0:
            href = (_attrs(body) or {}).get("href")
            if href is not None:
                hrefs.append(href)
        i = end + 1
    return hrefs


WIKI_LINK = re.compile(r"^\..*/([^~]+)\.html\Z")


def targets(hrefs: list[str], page: str) -> list[str]:
    out: list[str] = []
    for h in hrefs:
        try:
            if re.search(r"%(?![0-9A-Fa-f]{2})", h):
                raise ValueError(h)
            d = unquote_plus(h, errors="strict")
        except (ValueError, UnicodeDecodeError):
            d = h
        m = WIKI_LINK.match(d)
        if m and "\n" not in d and m.group(1) != page and m.group(1) not in out:
            out.append(m.group(1))
    return out


def records(lines: list[tuple[int, str]]) -> list[tuple[int, str, list[str]]]:
    out = []
    for line_id, line in lines:
        if ":" not in line:
            continue
        page, html = line.split(":", 1)
        if not page or "~" in page:
            continue
        out.append((line_id, page, targets(anchor_hrefs(html), page)))
    return out


def adjacency(recs) -> dict[str, list[str]]:
    adj: dict[str, list[str]] = {}
    for _, page, outs in recs:
        adj.setdefault(page, []).extend(outs)
    for _, _, outs in recs:
        for t in outs:
            adj.setdefault(t, [])
    return adj


def pagerank(adj: dict[str, list[str]], rounds: int, teleport: float = 0.85) -> dict[str, float]:
    n = len(adj)
    r = {v: 1.0 / n for v in adj}
    for _ in range(rounds):
        d = sum(r[v] for v, o in adj.items() if not o)
        inflow = {v: 0.0 for v in adj}
        for u, outs in adj.items():
            for v in outs:
                inflow[v] += r[u] / len(outs)
        r = {v: teleport / n + (1 - teleport) * (d / n + inflow[v]) for v in adj}
    return r


def components(adj: dict[str, list[str]]) -> dict[str, str]:
    parent = {v: v for v in adj}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, outs in adj.items():
        for v in outs:
            a, b = find(u), find(v)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {v: find(v) for v in adj}


def _punct(ch: str) -> bool:
    return unicodedata.category(ch).startswith("P")


def normalized_words(line: str) -> list[str]:
    words = []
    spaces = {c for c in map(chr, range(0x3001)) if c.isspace()} - set("\x1c\x1d\x1e\x1f")
    spaced = "".join(" " if c in spaces else c for c in unicodedata.normalize("NFC", line).lower())
    for piece in filter(None, spaced.split(" ")):
        w = piece
        while w and _punct(w[0]):
            w = w[1:]
        while w and _punct(w[-1]):
            w = w[:-1]
        if w:
            words.append(w)
    return words
