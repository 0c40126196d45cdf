"""SQL fragments for DuckDB statements that state what a query returns.

The queries themselves run on Spark; these fragments let the reference statements
beside them (the ``*_SQL`` constants) be written once for DuckDB over the same tables.
"""

from __future__ import annotations

from outlierlab.functions.dates import DATE_PATTERNS
from outlierlab.functions.text import STOP_WORDS

STOPS = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in STOP_WORDS) + "]"


def amount(x: str) -> str:
    """Trimmed text that is a plain decimal number, as DOUBLE, else NULL."""
    return f"(CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(trim({x}) AS DOUBLE) END)"


def _upper(x: str) -> str:
    # Spark upper-cases 'ß' to 'SS'; DuckDB keeps one letter.
    return f"upper(replace({x}, 'ß', 'ss'))"


def canonical(x: str) -> str:
    toks = f"regexp_split_to_array({_upper(x)}, '[\\s,.]+')"
    kept = f"list_filter({toks}, lambda t: length(t) >= 2 AND NOT list_contains({STOPS}, lower(t)))"
    return f"array_to_string(list_sort(list_distinct({kept})), ' ')"


def bag(x: str) -> str:
    toks = f"regexp_split_to_array({_upper(x)}, '[\\s,]+')"
    kept = f"list_filter({toks}, lambda t: length(t) >= 2 AND NOT list_contains({STOPS}, lower(t)))"
    return f"array_to_string(list_sort({kept}), ' ')"


_STRPTIME = {
    "yyyy": "%Y",
    "MMM": "%b",
    "MM": "%m",
    "dd": "%d",
    "HH": "%H",
    "mm": "%M",
    "ss": "%S",
    "SSS": "%g",
}


def _strptime_format(pattern: str) -> str:
    out, i = [], 0
    while i < len(pattern):
        if pattern[i] == "'":
            j = pattern.index("'", i + 1)
            out.append(pattern[i + 1 : j])
            i = j + 1
            continue
        for tok in ("yyyy", "MMM", "SSS", "MM", "dd", "HH", "mm", "ss"):
            if pattern.startswith(tok, i):
                out.append(_STRPTIME[tok])
                i += len(tok)
                break
        else:
            out.append(pattern[i])
            i += 1
    return "".join(out)


def parse_datetime(x: str) -> str:
    """First of the project's date patterns that reads the whole text, else NULL."""
    tries = ", ".join(f"try_strptime({x}, '{_strptime_format(p)}')" for p in DATE_PATTERNS)
    return f"coalesce({tries})"


def format_datetime(x: str) -> str:
    return f"strftime({x}, '%m/%d/%Y %H:%M:%S')"


def robust(dev: str, mad: str) -> str:
    return f"(CASE WHEN {mad} = 0 THEN CASE WHEN {dev} > 0 THEN 'Infinity'::DOUBLE END ELSE {dev} / (1.4296 * {mad}) END)"


def multi_part(x: str) -> str:
    return f"regexp_matches({x}, '[ \\-._]')"


def initials(x: str) -> str:
    parts = f"list_filter(regexp_split_to_array({x}, '[ \\-._]+'), lambda p: p <> '')"
    return f"array_to_string(list_transform({parts}, lambda p: p[1]), '')"


def name_distance(a: str, b: str) -> str:
    plain = f"levenshtein(lower({a}), lower({b}))"
    return (
        f"(CASE WHEN {multi_part(a)} AND NOT {multi_part(b)} "
        f"THEN least({plain}, levenshtein(lower({initials(a)}), lower({b}))) "
        f"WHEN {multi_part(b)} AND NOT {multi_part(a)} "
        f"THEN least({plain}, levenshtein(lower({initials(b)}), lower({a}))) ELSE {plain} END)"
    )


def fuzzy_buckets_sql(values: str, tolerance: int) -> str:
    """Brute-force statement of the fuzzy-bucket mapping over a one-column relation ``value``."""
    return f"""
    WITH v AS (SELECT value, count(*) AS frequency FROM {values} WHERE value IS NOT NULL GROUP BY value),
    p AS (SELECT a.value AS a, b.value AS b, a.frequency AS fa, b.frequency AS fb,
                 {name_distance('a.value', 'b.value')} AS d
          FROM v a, v b WHERE a.value <> b.value),
    near AS (SELECT * FROM p WHERE d <= {tolerance}),
    fol AS (SELECT DISTINCT a AS value FROM near WHERE fb > fa OR (fb = fa AND b < a)),
    lead AS (SELECT value FROM v WHERE value NOT IN (SELECT value FROM fol)),
    best AS (SELECT a AS value, arg_min(b, (d, -fb, b)) AS rep
             FROM near WHERE b IN (SELECT value FROM lead) GROUP BY a)
    SELECT v.value, v.frequency, v.value NOT IN (SELECT value FROM fol) AS leader,
           coalesce(best.rep, v.value) AS representative
    FROM v LEFT JOIN best ON v.value = best.value
    """
