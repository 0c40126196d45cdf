"""Plain-Python statements of the landing-file jobs, used to test the Spark versions."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

from outlierlab.functions.dates import DATE_PATTERNS
from outlierlab.operators.landing import KNOWN_SEPARATORS

_PY = {"yyyy": "%Y", "MMM": "%b", "SSS": "%f", "MM": "%m", "dd": "%d", "HH": "%H", "mm": "%M", "ss": "%S"}


def _py_format(p: str) -> str:
    out, i = [], 0
    while i < len(p):
        if p[i] == "'":
            j = p.index("'", i + 1)
            out.append(p[i + 1 : j])
            i = j + 1
            continue
        for tok in ("yyyy", "MMM", "SSS", "MM", "dd", "HH", "mm", "ss"):
            if p.startswith(tok, i):
                out.append(_PY[tok])
                i += len(tok)
                break
        else:
            out.append(p[i])
            i += 1
    return "".join(out)


PY_FORMATS = [_py_format(p) for p in DATE_PATTERNS]


def parse_date(s: str):
    for f in PY_FORMATS:
        if "%f" in f and not re.search(r"\.\d{3}$", s):
            continue
        try:
            return dt.datetime.strptime(s, f)
        except ValueError:
            continue
    return None


def split_outside_quotes(line: str, sep: str) -> list[str]:
    fields, cur, inq = [], [], False
    for ch in line:
        if ch == '"':
            inq = not inq
            cur.append(ch)
        elif ch == sep and not inq:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def unquote(s: str) -> str:
    return s[1:-1] if len(s) >= 2 and s[0] == '"' and s[-1] == '"' else s


def by_file(rows):
    files = defaultdict(list)
    for fp, no, line in rows:
        files[fp].append((no, line))
    for fp in files:
        files[fp].sort()
    return files


def detect(rows):
    out = []
    for fp, lines in by_file(rows).items():
        ne = [l for _, l in lines if l != ""]
        counts = []
        for l in ne:
            outside = re.sub(r'"[^"]*("|$)', "", l)
            cands = [c for c in outside if not (c.isascii() and (c.isalnum() or c in ' :/"'))]
            counts.append(Counter(cands))
        common = set(counts[0]) if counts else set()
        for c in counts[1:]:
            common &= set(c)
        qual = [ch for ch in common if len({c[ch] for c in counts}) == 1]
        pref = [",", "\t", "|", ";"]
        qual.sort(key=lambda ch: (pref.index(ch) if ch in pref else 4, ch))
        d = qual[0] if qual else None
        out.append((fp, d, counts[0][d] if d else None, len(ne)))
    return out


def cell_type(c: str) -> str:
    if re.fullmatch(r"[+-]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", c):
        return "DOUBLE"
    if re.fullmatch(r"[+-]?[0-9]+", c) and -(2**63) <= int(c) < 2**63:
        return "BIGINT"
    if parse_date(c) is not None:
        return "DATE"
    if c.lower() in ("true", "false"):
        return "BOOLEAN"
    return "STRING"


TYPES = ["DOUBLE", "BIGINT", "DATE", "BOOLEAN", "STRING"]


def decide(votes: Counter) -> str:
    seen = {t for t in TYPES if votes[t] > 0}
    if len(seen) == 1:
        return seen.pop()
    if seen == {"DOUBLE", "BIGINT"}:
        return "DOUBLE"
    return "STRING"


def profile(rows):
    delims = {fp: d for fp, d, _, _ in detect(rows)}
    out = []
    for fp, lines in by_file(rows).items():
        d = delims[fp]
        ne = [l for _, l in lines if l != ""]
        if d is None or not ne:
            continue
        votes = defaultdict(Counter)
        for l in ne[1:]:
            for p, c in enumerate(split_outside_quotes(l, d)):
                c = unquote(c)
                votes[p]
                if c != "":
                    votes[p][cell_type(c)] += 1
        for p, v in votes.items():
            out.append((fp, p, decide(v), *[v[t] for t in TYPES]))
    return out


def drafts(rows):
    delims = {fp: d for fp, d, _, _ in detect(rows)}
    out = []
    for fp, lines in by_file(rows).items():
        d = delims[fp]
        ne = [l for _, l in lines if l != ""]
        split = (lambda l: [l]) if d is None else (lambda l: split_outside_quotes(l, d))
        names = [unquote(n) for n in split(ne[0])]
        votes = defaultdict(Counter)
        for l in ne[1:]:
            for p, c in enumerate(split(l)):
                c = unquote(c)
                if c != "":
                    votes[p][cell_type(c)] += 1
        out.append((fp, d, [(p, n, decide(votes[p])) for p, n in enumerate(names)]))
    return out


def _sep(fp):
    for suffix, sep in KNOWN_SEPARATORS.items():
        if fp.endswith(suffix):
            return sep
    return None


def cells(rows):
    out = []
    for fp, lines in by_file(rows).items():
        sep = _sep(fp)
        ne = [(n, l) for n, l in lines if l != ""]
        if sep is None or not ne:
            continue
        names = [unquote(x) for x in split_outside_quotes(ne[0][1], sep)]
        for n, l in ne[1:]:
            f = split_outside_quotes(l, sep)
            for p, name in enumerate(names):
                v = unquote(f[p]) if p < len(f) else None
                out.append((fp, n, p, name, v if v != "" else None))
    return out


def quarantine(rows):
    out = []
    for fp, lines in by_file(rows).items():
        sep = _sep(fp)
        ne = [(n, l) for n, l in lines if l != ""]
        if sep is None or not ne:
            continue
        hno, header = ne[0]
        h = len(split_outside_quotes(header, sep))
        for n, l in lines:
            if n <= hno:
                continue
            if l == "":
                out.append((fp, n, "empty", 0, h))
            elif len(split_outside_quotes(l, sep)) != h:
                out.append((fp, n, "field_count", len(split_outside_quotes(l, sep)), h))
    return out
