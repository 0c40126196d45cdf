"""Predicting the language of texts by cross-parsing.

For every language a suffix automaton is built from a bounded sample of labelled text.
It reads a new text and finds, from left to right, the longest phrases that occur in the
sample. The better a language fits, the fewer phrases it needs. Phrase counts are
normalised to bits per character, phrases * log2(sample length) / text length, and the
language with the lowest value wins.

The model is the samples themselves; each Python worker builds the automata from them
once. Texts are read many at a time, and long ones are cut into stretches that are parsed
side by side. Each stretch first starts a new phrase; then its beginning is parsed again as the
continuation of the stretch before it, up to where both ways are in the same state.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Labelled texts sampled per language, and characters taken from each.
SAMPLE_TEXTS = 80
SAMPLE_CHARS = 400
UNKNOWN = "und"

#: Columns per state of an automaton's table: 0 for whatever is no letter, then the most common
#: letters of all samples. The last one, RARE, stands for all others, which are looked up.
CLASSES = 64
RARE = CLASSES - 1
#: Letters that are parsed at a time, side by side with other stretches.
STRETCH = 1024
#: Texts whose letters a worker holds at once.
TEXTS_AT_ONCE = 1_000


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")


def _letters(text: str) -> np.ndarray:
    """Lower-case code points with every run of other characters made one 0."""
    points = _code_points(text)
    points = np.where(_is_letter()[points], points, 0)
    keep = points != 0
    keep[1:] |= points[:-1] != 0
    return points[keep]


class _Automaton:
    """The suffix automaton of a text (its letters as columns, rare ones as CLASSES + code
    point). A state is the place of its row in ``moves``; an entry there is the next state, plus
    1 where a new phrase begins. The last row is the state to begin with. Moves by rare letters
    are in ``targets``, sorted by their ``keys``."""

    def __init__(self, text: list[int]):
        steps = _suffix_states(text)
        self.begin = len(steps) * CLASSES  # also after an unseen letter, a phrase of its own
        row = np.full(CLASSES, self.begin + 1, np.int32)
        rare = {-1: 0}
        for c, to in steps[0].items():
            if c < CLASSES:
                row[c] = to * CLASSES + 1
            else:
                rare[self._key(self.begin, c - CLASSES)] = to * CLASSES + 1
        moves = np.tile(row, (len(steps) + 1, 1))
        for state, to in enumerate(steps):
            for c, target in to.items():
                if c < CLASSES:
                    moves[state, c] = target * CLASSES
                else:
                    rare[self._key(state * CLASSES, c - CLASSES)] = target * CLASSES
        self.moves = moves.reshape(-1)
        self.keys = np.array(sorted(rare), np.int64)
        self.targets = np.array([rare[key] for key in self.keys.tolist()], np.int32)

    @staticmethod
    def _key(state, point):
        return state * 0x110000 + point

    def read(self, state: np.ndarray, column: np.ndarray, point: np.ndarray) -> np.ndarray:
        """The entries for one more letter of several texts."""
        to = self.moves[state + column]
        rare = np.flatnonzero(column == RARE)
        if len(rare) and len(self.keys) > 1:
            for source in (np.int64(self.begin), state[rare].astype(np.int64)):  # the second goes first
                key = self._key(source, point[rare].astype(np.int64))
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                found = self.keys[at] == key
                to[rare[found]] = self.targets[at[found]]
        return to


def _suffix_states(text: list[int]) -> list[dict[int, int]]:
    """The moves of each state of the suffix automaton of ``text``."""
    steps, link, length, last = [{}], [-1], [0], 0
    for c in text:
        new = len(steps)
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and c not in steps[at]:
            steps[at][c] = new
            at = link[at]
        if at >= 0:
            to = steps[at][c]
            if length[at] + 1 == length[to]:
                link[new] = to
            else:
                copy = len(steps)
                steps.append(dict(steps[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                while at >= 0 and steps[at].get(c) == to:
                    steps[at][c] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    return steps


@lru_cache(maxsize=2)
def _automata(samples: tuple[tuple[str, str], ...]) -> tuple:
    """(column of each code point, automata, bits per phrase)."""
    texts = [_letters(sample) for _, sample in samples]
    points, counts = np.unique(np.concatenate(texts), return_counts=True)
    columns = np.full(0x110000, RARE, np.uint8)
    common = points[np.lexsort((points, -counts))]
    common = common[common != 0][: RARE - 1]
    columns[common] = np.arange(1, len(common) + 1)
    columns[0] = 0
    automata = [_Automaton(np.where(columns[t] == RARE, CLASSES + t, columns[t]).tolist()) for t in texts]
    return columns, automata, np.log2([len(t) + 2.0 for t in texts])


def _phrases(texts: list[np.ndarray], columns: np.ndarray, automata: list[_Automaton]) -> np.ndarray:
    """Phrases that each text (an array of letters) needs with each automaton."""
    out = np.zeros((len(texts), len(automata)), np.int64)
    lengths = np.array([len(t) for t in texts], np.int64)
    if not lengths.sum():
        return out
    pieces = -(-lengths // STRETCH)
    owner = np.repeat(np.arange(len(texts)), pieces)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = np.repeat(np.cumsum(lengths) - lengths, pieces) + nth * STRETCH
    size = np.minimum(lengths[owner] - nth * STRETCH, STRETCH)
    points = np.concatenate(texts)
    letters = columns[points]

    order = np.argsort(-size, kind="stable")
    position, longest = start[order], size[order]
    active = np.searchsorted(-longest, -np.arange(longest[0]), side="left")  # stretches longer than each step
    state = np.array([[a.begin] for a in automata], np.int32).repeat(len(order), axis=1)
    count = np.zeros((len(automata), len(order)), np.int64)
    for step, n in enumerate(active.tolist()):
        at = position[:n] + step
        column, point = letters[at], points[at]
        for automaton, s, c in zip(automata, state, count):
            to = automaton.read(s[:n], column, point)
            new = to & 1
            c[:n] += new
            s[:n] = to - new
    back = np.argsort(order)
    for k, automaton in enumerate(automata):
        needed = count[k][back] + _continued(automaton, letters, points, start, size, nth > 0, state[k][back])
        np.add.at(out[:, k], owner, needed)
    return out


def _continued(
    automaton: _Automaton,
    letters: np.ndarray,
    points: np.ndarray,
    start: np.ndarray,
    size: np.ndarray,
    continues: np.ndarray,
    alone: np.ndarray,
) -> np.ndarray:
    """How many phrases more (or fewer) each stretch needs if it goes on from the one before it.
    ``alone`` holds the states in which the stretches end when each starts a new phrase."""
    more, last = np.zeros(len(start), np.int64), alone.copy()
    redo = np.flatnonzero(continues)
    while len(redo):
        going, fresh = last[redo - 1], np.full(len(redo), automaton.begin, np.int32)
        change, step = np.zeros(len(redo), np.int64), 0
        apart = np.flatnonzero(going != fresh)
        while len(apart):
            at = start[redo[apart]] + step
            column, point = letters[at], points[at]
            for states, sign in ((going, 1), (fresh, -1)):
                to = automaton.read(states[apart], column, point)
                change[apart] += sign * (to & 1)
                states[apart] = to - (to & 1)
            step += 1
            apart = apart[(going[apart] != fresh[apart]) & (step < size[redo[apart]])]
        more[redo] = change
        end = np.where(going == fresh, alone[redo], going)
        after = redo[end != last[redo]] + 1  # what follows was parsed from another state
        last[redo] = end
        after = after[after < len(start)]
        redo = after[continues[after]]
    return more


def sample_languages(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    texts: int = SAMPLE_TEXTS,
    chars: int = SAMPLE_CHARS,
) -> tuple[tuple[str, str], ...]:
    """The model: (language, sample text) pairs. Of each language, the ``texts`` rows whose
    id has the smallest hash give up to ``chars`` characters each, from anywhere in the
    text; rows without a language, without text or with a null id give none."""
    hashed = F.xxhash64(id_col)
    rows = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & F.col(id_col).isNotNull())
    ranked = rows.select(id_col, lang_col).withColumn(
        "rank", F.row_number().over(Window.partitionBy(lang_col).orderBy(hashed, id_col))
    )
    chosen = ranked.filter(F.col("rank") <= texts).select(id_col).distinct()
    # From a place that the id decides, so that all parts of texts are learned from.
    room = F.greatest(F.char_length(text_col) - chars + 1, F.lit(1))
    part = F.substring(text_col, F.pmod(hashed, room).cast("int") + 1, chars)
    sample = rows.join(F.broadcast(chosen), id_col).select(lang_col, id_col, part).collect()
    found: dict[str, list[str]] = {}
    for lang, _, text in sorted(sample):
        found.setdefault(lang, []).append(text)
    model = ((lang, "\n".join(parts)) for lang, parts in sorted(found.items()))
    return tuple((lang, text) for lang, text in model if len(_letters(text)) > 1)


def with_letters(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``documents`` whose text has a letter."""

    @F.pandas_udf("boolean")
    def lettered(texts: pd.Series) -> pd.Series:
        return pd.Series([bool(_letters(t or "").any()) for t in texts], dtype=bool)

    return documents.filter(lettered(text_col))


def predict_languages(documents: DataFrame, samples: tuple[tuple[str, str], ...], text_col: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``lang_score`` added.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if
    the model is empty. The score, from 0 to 1, is the part by which the best language
    needs fewer bits than the second best; with a single language it is 1. Ties go to the
    language that sorts first."""
    names = [lang for lang, _ in samples]

    def predict(texts: pd.Series) -> pd.DataFrame:
        lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        for at in range(0, len(texts) if names else 0, TEXTS_AT_ONCE):
            columns, automata, bits = _automata(samples)
            read = [_letters(t or "") for t in texts.iloc[at : at + TEXTS_AT_ONCE]]
            some = [i for i, t in enumerate(read) if t.any()]
            if some:
                cost = _phrases([read[i] for i in some], columns, automata) * bits
                some = np.array(some) + at
                lang[some] = np.array(names, object)[cost.argmin(axis=1)]
                ranked = np.sort(cost, axis=1)
                score[some] = 1 - ranked[:, 0] / ranked[:, 1] if len(names) > 1 else 1.0
        return pd.DataFrame({"lang": lang, "score": score})

    found = F.pandas_udf(predict, "lang string, score double")(F.col(text_col))
    parts = documents.withColumn("language_found", found)
    return parts.select(
        *documents.columns,
        F.col("language_found.lang").alias("lang_pred"),
        F.col("language_found.score").alias("lang_score"),
    )
