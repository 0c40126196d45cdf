"""Finding and removing benchmark items that have leaked into training documents.

All items go into one generalised suffix automaton over words: it knows every stretch of
words that any item contains, and each of its states stands for stretches with the same
ends. A document's words run through it once, which gives, at every word, the longest stretch
of item text that ends there. The document's own length doesn't matter, nor does the number
of items.

A stretch counts as leaked when it is as long as the length limit, or when it covers enough
of a shorter item. Words are runs of digits, letters a to z and anything beyond ASCII;
letters A to Z count as a to z.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from outlierlab.operators.lineage import checkpointed

#: Item words in one automaton, about, and at most in one part of a long item.
AUTOMATON_WORDS = 100_000
PART_WORDS = 10_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Bytes of UTF-8 text with everything between words made blank, in lower case.
_PLAIN = bytes(c if chr(c).isalnum() or c >= 128 else 32 for c in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_PLAIN).split()


class ItemAutomaton:
    """The suffix automaton of items given as (item_id, words, needed): a stretch of
    ``needed`` words of an item counts as leaked."""

    def __init__(self, items: list[tuple[str | None, list[bytes], int]]):
        self.edges: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words, _ in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        # For each state the stretches that count: their length and items.
        self.leaks: list[dict[int, set] | None] = [None] * len(self.link)
        self.shortest = min((needed for _, _, needed in items), default=0)
        for item, words, needed in items:
            state = 0
            for at, word in enumerate(words, 1):
                state = self.edges[state][word]
                if at >= needed:
                    end = state
                    while self.length[self.link[end]] >= needed:
                        end = self.link[end]
                    self.leaks[end] = self.leaks[end] or {}
                    self.leaks[end].setdefault(needed, set()).add(item)
        # The nearest such state among a state and the ends of its stretches; 0 is none.
        self.nearest = [0] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.nearest[state] = state if self.leaks[state] else self.nearest[self.link[state]]

    def _state(self, length: int, link: int, edges: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.edges.append(edges)
        return len(self.link) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state that ``word`` leads to, reduced to stretches that continue ``state``'s."""
        target = self.edges[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._state(self.length[state] + 1, self.link[target], dict(self.edges[target]))
        self.link[target] = part
        while state >= 0 and self.edges[state].get(word) == target:
            self.edges[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.edges[state]:
            return self._split(state, word)
        new = self._state(self.length[state] + 1, 0, {})
        while state >= 0 and word not in self.edges[state]:
            self.edges[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """The spans of ``words`` that are leaked, not merged, and their items."""
        edges, link, lengths, nearest, leaks = self.edges, self.link, self.length, self.nearest, self.leaks
        spans, found = [], set()
        state = length = 0
        start, shortest = edges[0], self.shortest
        for at, word in enumerate(words, 1):
            following = edges[state].get(word)
            if following is None:
                if word not in start:
                    state = length = 0
                    continue
                while word not in edges[state]:
                    state = link[state]
                length, following = lengths[state], edges[state][word]
            state, length = following, length + 1
            if length < shortest:
                continue
            end = nearest[state]
            while end:
                for needed, items in leaks[end].items():
                    if needed <= length:
                        spans.append((at - needed, at))
                        found |= items
                end = nearest[link[end]]
        return spans, found


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that touch or overlap as one."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


@lru_cache(maxsize=1)
def _automaton(items: tuple) -> ItemAutomaton:
    return ItemAutomaton([(item, text.encode().split(b" "), needed) for item, text, needed in items])


def _item_parts(items: DataFrame, id_col: str, text_col: str, length: int, coverage: float) -> DataFrame:
    """(item, text, needed, words): the items' words, long items in parts that overlap so
    far that every stretch of ``needed`` words lies whole in one of them."""
    words = F.filter(F.split(F.translate(text_col, UPPER, LOWER), BETWEEN_WORDS), lambda word: word != "")
    rows = items.select(F.col(id_col).cast("string").alias("item"), words.alias("all")).filter(F.size("all") > 0)
    covered = F.ceil(F.size("all") * F.lit(float(coverage))).cast("int")
    rows = rows.withColumn("needed", F.least(F.lit(length), F.greatest(covered, F.lit(1))))
    starts = F.sequence(F.lit(1), F.size("all") - F.col("needed") + 1, F.lit(PART_WORDS))
    rows = rows.select("item", "needed", "all", F.explode(starts).alias("start"))
    part = F.slice("all", F.col("start"), F.col("needed") + PART_WORDS - 1)
    return rows.select("item", F.array_join(part, " ").alias("text"), "needed", F.size(part).alias("words")).distinct()


def _found(rows: DataFrame, items: list[Row]) -> DataFrame:
    """``rows`` (row, text, leaked) with what these items add to ``leaked``."""
    items = tuple((r["item"], r["text"], r["needed"]) for r in items)

    @F.pandas_udf("n_words long, n_hit long, bounds array<int>, items array<string>")
    def scan(texts: pd.Series, bounds: pd.Series, known: pd.Series) -> pd.DataFrame:
        automaton, out = _automaton(items), []
        for text, before, had in zip(texts, bounds, known):
            words = words_of(text) if text else []
            spans, found = automaton.scan(words)
            if before is not None and len(before):
                spans += zip(before[::2].tolist(), before[1::2].tolist())
            spans = merged(spans)
            found |= set(had if had is not None else [])
            flat = [bound for span in spans for bound in span]
            out.append((len(words), sum(b - a for a, b in spans), flat, sorted(found, key=lambda i: (i is not None, i))))
        return pd.DataFrame(out, columns=["n_words", "n_hit", "bounds", "items"])

    leaked = scan(F.col("text").cast("binary"), F.col("leaked.bounds"), F.col("leaked.items"))
    return rows.withColumn("leaked", leaked)


def _scanned(documents: DataFrame, columns: list[str], text_col: str, items: DataFrame) -> DataFrame:
    rows = documents.select(F.struct(*columns).alias("row"), F.col(text_col).alias("text"))
    nothing = "struct<n_words: bigint, n_hit: bigint, bounds: array<int>, items: array<string>>"
    rows = rows.withColumn("leaked", F.lit(None).cast(nothing))
    items = checkpointed(items)
    blocks = 1 + (items.agg(F.sum("words")).first()[0] or 0) // AUTOMATON_WORDS
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    for at in range(blocks):
        if at:
            rows = checkpointed(rows)  # so that a worker holds one automaton at a time
        rows = _found(rows, items.filter(block == at).collect())
    return rows


def find_benchmark_text(
    documents: DataFrame,
    items: DataFrame,
    length: int = 10,
    coverage: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """What each document shares with benchmark items: (id, n_words, n_hit, spans, items).

    ``length`` words in a row of any item count as leaked; of an item whose ``coverage``
    share is fewer words, that many do. By default those are short items as a whole.
    ``spans`` are the leaked stretches as (start, stop) in words, ``n_hit`` their words,
    ``items`` the ids of their items as text, in order, each once.

    One row per document, repeats included. Null and empty texts have no words. Items
    without words are never found; those without an id are found and listed as null. No
    items give no hits."""
    parts = _item_parts(items, item_id_col, item_text_col, length, coverage)
    rows = _scanned(documents, [id_col], text_col, parts)
    bounds = F.col("leaked.bounds")
    starts = F.transform(
        F.filter(bounds, lambda _, i: i % 2 == 0), lambda start, i: F.struct(start.alias("start"), F.get(bounds, 2 * i + 1).alias("stop"))
    )
    return rows.select(f"row.{id_col}", "leaked.n_words", "leaked.n_hit", starts.alias("spans"), "leaked.items")


def remove_benchmark_text(
    documents: DataFrame,
    items: DataFrame,
    length: int = 10,
    coverage: float = 1.0,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``documents`` without the stretches that :func:`find_benchmark_text` finds, each cut
    from its first to its last word. Texts without any stay as they are."""
    parts = _item_parts(items, item_id_col, item_text_col, length, coverage)
    rows = _scanned(documents, documents.columns, text_col, parts)

    @F.pandas_udf("string")
    def cut(texts: pd.Series, bounds: pd.Series) -> pd.Series:
        out = []
        for text, flat in zip(texts, bounds):
            if text is None or not len(flat):
                out.append(None)
                continue
            places, at, kept = [m.span() for m in _WORD.finditer(text)], 0, []
            for start, stop in zip(flat[::2], flat[1::2]):
                kept.append(text[at : places[start][0]])
                at = places[stop - 1][1]
            out.append(b"".join([*kept, text[at:]]).decode())
        return pd.Series(out, dtype=object)

    rest = cut(F.col("text").cast("binary"), F.col("leaked.bounds"))
    text = F.when(F.col("leaked.n_hit") > 0, rest).otherwise(F.col("text"))
    return rows.select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in documents.columns])
