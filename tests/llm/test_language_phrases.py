"""Phrase counts of texts cut into stretches equal those of a plain left-to-right search."""

import random

import pytest

from outlierlab.llm import language


def plain_phrases(text: str, sample: str) -> int:
    count = at = 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in sample:
            end += 1
        count, at = count + 1, end
    return count


@pytest.mark.parametrize("stretch", [1, 4, 50, 1024])
@pytest.mark.parametrize("letters", ["ab", "abcdefgh", "".join(map(chr, range(0x4E00, 0x4E00 + 150)))])
def test_phrases(monkeypatch, stretch, letters):
    monkeypatch.setattr(language, "STRETCH", stretch)
    rng = random.Random(stretch)
    word = lambda n: "".join(rng.choice(letters) for _ in range(n))
    samples = (("x", word(300)), ("y", word(200) + "z" + letters[0] * 40), ("z", letters[0] * 60))
    texts = [word(rng.randrange(1, 200)) for _ in range(30)]
    texts += [samples[0][1][40:160], letters[0] * 300, "é" + samples[1][1][150:] + "éé字", "q"]
    columns, automata, _ = language._automata(samples)
    found = language._phrases([language._letters(t) for t in texts], columns, automata)
    assert found.tolist() == [[plain_phrases(t, sample) for _, sample in samples] for t in texts]
