"""Operators on single texts, tested without Spark. All texts are made up for the tests."""

import os

import numpy as np
import pytest
import xxhash

from outlierlab.llm import language, packing, repeats
from outlierlab.llm.main_text import main_text
from outlierlab.llm.secrets import RULES, masked
from outlierlab.llm.simhash import simhash


def test_simhash_takes_the_majority_of_each_bit():
    text = "The cat  sat\ton THE mat Été"
    words = ["the", "cat", "sat", "on", "the", "mat", "Été"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(5)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 5)
    assert simhash(text, 3) % 2**64 == want
    assert simhash("One two", 3) % 2**64 == xxhash.xxh64_intdigest("one two", 42)
    assert simhash(None, 3) == simhash("", 3) == simhash(" \n", 3) == 0


def brute_repeats(texts, length):
    seen = {}
    for t in texts:
        for s in range(len(t) - length + 1):
            seen[t[s : s + length]] = seen.get(t[s : s + length], 0) + 1
    return seen


@pytest.mark.parametrize("seed", range(5))
def test_repeated_strings_meet_in_one_group_and_are_found(seed):
    random = np.random.default_rng(seed)
    texts = [bytes(random.choice(list(b"abcd "), random.integers(0, 900)).tolist()) for _ in range(6)]
    for _ in range(6):
        source, at = texts[random.integers(6)], random.integers(0, 500)
        texts.append(texts[random.integers(6)][:200] + source[at : at + 350] + b"xy" * random.integers(0, 80))
    seen = brute_repeats(texts, 200)
    text, start, stop, group, _ = repeats.blocks_of(texts, 200)
    strings = [(t, s) for t, a, b in zip(text, start, stop) for s in range(a, b)]
    assert sorted(strings) == [(i, s) for i, t in enumerate(texts) for s in range(len(t) - 199)]
    groups = {}
    for t, a, b, g in zip(text, start, stop, group):
        for s in range(a, b):
            assert groups.setdefault(texts[t][s : s + 200], g) == g
    found = repeats.repeated_starts([texts[t][a : b + 199] for t, a, b in zip(text, start, stop)], 200)
    for t, a, b, hits in zip(text, start, stop, found):
        assert set(hits.tolist()) == {s - a for s in range(a, b) if seen[texts[t][s : s + 200]] > 1}


def test_runs():
    assert repeats.runs(np.array([1, 2, 3, 7, 9, 10])) == [(1, 4), (7, 8), (9, 11)]
    assert repeats.runs(np.array([], int)) == []


def phrases_by_search(text, sample):
    at = count = 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at : at + size + 1] in sample:
            size += 1
        at, count = at + size, count + 1
    return count


def test_phrases_are_longest_matches():
    samples = (("x", "the cat sat on the mat and the dog"), ("y", "le chat et le chien sur la table"))
    classes, tables, _ = language._automata(samples)
    texts = ["the dog sat on the cat", "le chien et la table", "zzz the zz", "q"]
    read = [language._letters(t) for t in texts]
    found = language._phrases(read, classes, tables)
    want = [[phrases_by_search(t, s) for _, s in samples] for t in texts]
    assert found.tolist() == want


def test_pieces_are_full_but_the_first():
    assert packing.piece_starts(1, 4) == [0]
    assert packing.piece_starts(4, 4) == [0]
    assert packing.piece_starts(5, 4) == [0, 1]
    assert packing.piece_starts(12, 4) == [0, 4, 8]


def test_very_long_runs_of_blanks_are_encoded():
    folder = os.environ["TOKENIZER_DIR"]
    exact = packing.load_exact_tokenizer(folder)
    for text in ["a" + " " * 2_000_000 + "b", "\n" * 2_000_000, " \t\n" * 9 + "<|endoftext|> Été", "a" * 5_000]:
        assert packing.encode(text, folder).tolist() == exact.encode(text, add_special_tokens=False).ids


def test_placing_fills_sequences_without_gaps_or_overflow():
    random = np.random.default_rng(0)
    lengths = np.minimum(random.lognormal(6, 1, 5000).astype(int) + 1, 2048)
    sequence, offset = packing.place(lengths, 2048)
    order = np.lexsort((offset, sequence))
    ends = {}
    for s, o, n in zip(sequence[order], offset[order], lengths[order]):
        assert ends.get(s, 0) == o
        ends[s] = o + n
    assert max(ends.values()) <= 2048
    assert len(ends) <= 1.01 * lengths.sum() / 2048 + 1


def found(text):
    return [(r.kind, *span) for r in RULES for span in r.spans(text, text.lower())]


def test_secret_rules():
    # The keys below are made up for this test.
    assert found('API_Key = "abcd1234"') == [("assign", 0, 19)]
    assert found("token: short") == []
    assert found("secret=token=abcdefgh") == [("assign", 0, 21)]
    assert found("ſecret=abcdefgh") == []
    assert found("AKIA" + "A1" * 6) == [("access", 0, 16)]
    assert found("AKIA" + "A1" * 5) == []
    assert found("x" + "0a" * 16 + "g") == [("hex", 1, 33)]
    assert found("0a" * 15) == []


def test_masking_merges_overlaps():
    spans = [{"start": 2, "end": 6, "kind": "a"}, {"start": 4, "end": 8, "kind": "b"}]
    assert masked("0123456789", spans) == "01[a]89"


PARAGRAPH = "<p>This sentence is long enough to count as running text on a page.</p>"
SENTENCE = PARAGRAPH[3:-4]


def test_main_text_of_an_article():
    page = f"<nav><a>Home</a></nav><div class='ad'>Buy now</div><article><h1>A &amp; B</h1><p>one\n two<br>three{PARAGRAPH}</article><footer>c"
    assert main_text(page) == f"A & B\none two three\n{SENTENCE}"


@pytest.mark.parametrize("name", ["post category-social", "post tag-web-search", "post related", "share"])
def test_words_in_the_class_of_an_article_do_not_drop_it(name):
    comments = f"<div class=comments><article class='comment-body'>{PARAGRAPH}</article></div>"
    page = f"<div class='search page'><article class='{name}'><p>Start{PARAGRAPH}<div class='ads'>Buy</div></article></div>{comments}"
    assert main_text(page) == f"Start\n{SENTENCE}"
    assert main_text(f"<div class='{name}'><main id=login>{PARAGRAPH}</main></div>") == SENTENCE


def test_main_text_beside_articles_that_are_teasers():
    teaser = "<article><h3>More news</h3></article>"
    page = f"<div>{PARAGRAPH * 3}</div>{teaser * 2}<div>(c) 2020</div>"
    assert main_text(page) == "\n".join([SENTENCE] * 3 + ["More news"] * 2)
    assert main_text(f"<div>{PARAGRAPH * 2}</div><article>{PARAGRAPH * 3}</article>") == "\n".join([SENTENCE] * 3)


def test_main_text_without_an_article_element():
    menu = "<div><a href='/1'>Home page of this site</a> <a href='/2'>All the news that there is</a></div>"
    page = f"<body>{menu}<div><h2>Title</h2>{PARAGRAPH * 2}</div><ol class=comments><li>{SENTENCE}</ol><div>(c) 2020</div>"
    assert main_text(page) == f"Title\n{SENTENCE}\n{SENTENCE}"


def test_main_text_goes_on_after_a_removed_part():
    advert = "<div class=advert>Buy <div>now</div></div>"
    page = f"<body><div>{PARAGRAPH * 2}{advert}<p>Short end.</p></div>{advert}<div>(c) 2020</div>"
    assert main_text(page) == f"{SENTENCE}\n{SENTENCE}\nShort end."


@pytest.mark.parametrize(
    "part",
    [
        "<h2 id='related-work'>{}</h2>", "<section id='search-algorithms'>{}</section>", "<h2 id='comments'>{}</h2>",
        "<section class='social history'>{}</section>", "<p data-id='share-price'>{}</p>", "<p class='notice'>{}</p>",
    ],
)
def test_parts_of_an_article_stay_whatever_their_subject_is(part):
    page = f"<article>{PARAGRAPH}{part.format('The sea rises and falls, and nobody on the shore minds it.')}{PARAGRAPH}</article>"
    assert main_text(page) == f"{SENTENCE}\nThe sea rises and falls, and nobody on the shore minds it.\n{SENTENCE}"


@pytest.mark.parametrize(
    "part",
    [
        "<div class='share'>Share this</div>", "<div class='related'><a>Another long story of the sea</a> and <a>one of the shore</a></div>",
        "<div id='comments'>{0}{0}</div>", "<section class='comments'>{0}{0}</section>", "<div class='advert big'>{0}</div>",
        "<form><label>Mail</label><input>{0}<button>Send</button></form>",
    ],
)
def test_parts_around_an_article_go_from_inside_it(part):
    assert main_text(f"<article>{PARAGRAPH * 2}{part.format(PARAGRAPH)}{PARAGRAPH}</article>") == "\n".join([SENTENCE] * 3)


def test_main_text_in_a_form_around_the_page():
    page = f"<form id=aspnetForm><nav>Home</nav><div>{PARAGRAPH * 5}<select><option>A</select><button>Go</button></div></form>"
    assert main_text(page) == main_text(f"<body>{page}</body>") == "\n".join([SENTENCE] * 5)


def test_main_text_of_odd_pages():
    assert main_text(None) == main_text("") == main_text("<script>if (a < b) x()</script>") == ""
    assert main_text("plain text") == "plain text"
    assert main_text("<p>a &lt;b&gt; <!-- x > y --> c") == "a <b> c"
