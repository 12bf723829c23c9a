"""Plain-Python statements of the matching rules, used as test oracles.

They compare every request with every catalog pair, which is only feasible on
the small tables the tests use; the Spark jobs must agree with them exactly.
"""

from __future__ import annotations

import re

PUNCT = re.compile(r"[!-/:-@\[-`{-~]")
WS_RUN = re.compile(r"[ \t\n\x0b\f\r]{2,}")
EDGE = re.compile(r"^[\x00-\x20]+|[\x00-\x20]+$")
WS = re.compile(r"[ \t\n\x0b\f\r]+")


def normalize(s):
    if s is None:
        return None
    s = PUNCT.sub("", s.lower())
    s = WS_RUN.sub(" ", s)
    return EDGE.sub("", s)


def words(s):
    return [w for w in WS.split(s) if w] if s else []


def osa(a, b):
    m, n = len(a), len(b)
    d = [[0] * (n + 1) for _ in range(m + 1)]
    for i in range(m + 1):
        d[i][0] = i
    for j in range(n + 1):
        d[0][j] = j
    for i in range(1, m + 1):
        for j in range(1, n + 1):
            c = 0 if a[i - 1] == b[j - 1] else 1
            d[i][j] = min(d[i - 1][j] + 1, d[i][j - 1] + 1, d[i - 1][j - 1] + c)
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                d[i][j] = min(d[i][j], d[i - 2][j - 2] + 1)
    return d[m][n]


def cover(req_name, cat_name, k=2):
    """Total edits when cat_name covers req_name, else None."""
    rw, cw = words(req_name), words(cat_name)
    if not rw or not cw:
        return None
    total = 0
    for w in rw:
        best = min(osa(w, c) for c in set(cw))
        if best > k:
            return None
        total += best
    return total


def best_hit(request, pairs, fields, block=None, k=2):
    """(catalog_id, total_edits) of the best covering pair, or (None, None).

    ``request`` is (artist, title); ``pairs`` is [(catalog_id, artist, title)].
    """
    art, tit = request
    best = None
    for cid, ca, ct in pairs:
        if block == "artist" and (art is None or ca != art):
            continue
        if block == "title" and (tit is None or ct != tit):
            continue
        edits, diff = 0, 0
        ok = True
        for f in fields:
            rq, cn = (art, ca) if f == "artist" else (tit, ct)
            if rq is None or cn is None:
                ok = False
                break
            e = cover(rq, cn, k)
            if e is None:
                ok = False
                break
            edits += e
            diff += abs(len(words(rq)) - len(words(cn)))
        if ok:
            key = (edits, diff, cid)
            if best is None or key < best:
                best = key
    return (best[2], best[0]) if best else (None, None)


ROUTE_SPEC = {"fuzzy_title": (["title"], "artist"), "fuzzy_artist": (["artist"], "title"),
              "fuzzy_both": (["artist", "title"], None)}


def cascade(request, pairs, k=2):
    """(match_kind, catalog_id) of the cascade for one parsed request."""
    art, tit = request
    if tit is None:
        return "none", None
    exact = [cid for cid, ca, ct in pairs if ca == art and ct == tit]
    if exact:
        return "exact", min(exact)
    artists = {ca for _, ca, _ in pairs}
    titles = {ct for _, _, ct in pairs}
    if art in artists:
        route = "fuzzy_title"
    elif tit in titles:
        route = "fuzzy_artist"
    else:
        route = "fuzzy_both"
    fields, block = ROUTE_SPEC[route]
    cid, _ = best_hit(request, pairs, fields, block, k)
    if cid is not None:
        return route, cid
    return ("artist_median" if route == "fuzzy_title" else "none"), None


def parse_line(line):
    parts = (line or "").split(";")
    artist = normalize(parts[0]) if parts else ""
    second = parts[1] if len(parts) > 1 else None
    title = normalize(second) if second else None
    return artist, title
