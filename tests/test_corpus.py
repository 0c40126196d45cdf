"""Corpus queries against their reference statements, hashed features against a
direct MurmurHash3 computation, and word vectors against their laws."""

import struct

import pytest

from outlierlab.plans import corpus as C
from tests.compare import compare_rows, duck_rows, spark_rows

CASES = [
    (C.word_count, C.WORD_COUNT_SQL),
    (C.word_count_raw, C.WORD_COUNT_RAW_SQL),
    (C.stop_words_removed, C.STOP_WORDS_REMOVED_SQL),
    (C.content_word_count, C.CONTENT_WORD_COUNT_SQL),
    (C.token_bigrams, C.TOKEN_BIGRAMS_SQL),
    (C.bigram_counts, C.BIGRAM_COUNTS_SQL),
    (C.tf_idf_weights, C.TF_IDF_WEIGHTS_SQL),
    (C.document_frequency_vocabulary, C.DOCUMENT_FREQUENCY_VOCABULARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    got = spark_rows(query(spark, folder))
    want = duck_rows(folder, sql)
    assert compare_rows(got, want, rel=1e-9) == []


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Reference MurmurHash3 x86 32-bit, signed result."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        (k,) = struct.unpack_from("<I", data, 4 * i)
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n :]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_hashed_term_frequencies_match_direct_hash(spark, odd_dir):
    tokens = {(r.doc_name, r.line_no): r.words for r in C.stop_words_removed(spark, odd_dir).collect()}
    rows = C.hashed_term_frequencies(spark, odd_dir).collect()
    assert len(rows) == len(tokens)
    for r in rows:
        want = [0.0] * 20
        for t in tokens[(r.doc_name, r.line_no)]:
            want[murmur3_32(t.encode("utf-8")) % 20] += 1.0
        assert list(r.tf) == want


def test_word_vectors_laws(spark, sf_small):
    rows = C.word_vectors(spark, sf_small).collect()
    tokens = {(r.doc_name, r.line_no): r.words for r in C.stop_words_removed(spark, sf_small).collect()}
    assert len(rows) == len(tokens)
    by_bag = {}
    for r in rows:
        assert len(r.vector) == 10
        toks = tokens[(r.doc_name, r.line_no)]
        if not toks:
            assert list(r.vector) == [0.0] * 10
        by_bag.setdefault(tuple(sorted(toks)), []).append(list(r.vector))
    for vecs in by_bag.values():
        for v in vecs[1:]:
            assert v == pytest.approx(vecs[0], abs=1e-9)
    again = {(r.doc_name, r.line_no): list(r.vector) for r in C.word_vectors(spark, sf_small).collect()}
    for r in rows:
        assert again[(r.doc_name, r.line_no)] == pytest.approx(list(r.vector), abs=1e-9)
