"""Queries over whole tables, compared with plain Python. All rows are made up."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from outlierlab.llm import benchmark_text, hard_negatives, merkle, queries

LOWER = str.maketrans(benchmark_text.UPPER, benchmark_text.LOWER)


@pytest.fixture
def folder(spark, tmp_path):
    """Writes tables into a folder of their own, in several files each."""

    def write(**tables):
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


# Hard negatives ---------------------------------------------------------------------------

VECTORS = "vec_id long, embedding array<float>, label int, id string, bucket string, row int"


def vectors():
    random = np.random.default_rng(5)
    centres = random.standard_normal((12, 8))
    rows = [centres[i % 12] + 0.4 * random.standard_normal(8) for i in range(420)]
    rows = [(i, [float(x) for x in v / np.linalg.norm(v)], i % 10 if i % 3 else 2, "x", "y", 1) for i, v in enumerate(rows)]
    rows[50] = (50, rows[100][1], *rows[50][2:])  # an exact copy of an anchor
    rows[51] = (51, rows[100][1], *rows[51][2:])
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [nan] * 8, [inf] + [1.0] * 7, [None] + [1.0] * 7, [0.5, 0.5], [0.5, 0.5]]
    odd = [(500 + 100 * i, v, 1, "x", "y", 1) for i, v in enumerate(odd)]
    return rows + odd + [(1300, rows[0][1], None, "x", "y", 1)]


def hard_negatives_by_force(rows, low=80, high=100):
    good = {}
    for i, v, label, *_ in rows:
        if v and label is not None and all(x is not None and np.isfinite(x) for x in v):
            good[i] = ([int(np.floor(256 * np.float64(np.float32(x)))) for x in v], (label + 1) % 10 if i % 7 == 0 else label)
    found = set()
    for a, (v, label) in good.items():
        if a % 100:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i) for i, (w, _) in good.items() if i != a and len(w) == len(v))
        for p, positive in [(p, i) for p, i in scored if good[i][1] == label][:5]:
            near = [(n, i) for n, i in scored if good[i][1] != label and -low * p <= -100 * n <= -high * p]
            found |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(near[:5], 1)}
    return found


@pytest.mark.parametrize("rows_at_once", [20_000, 60])
def test_hard_negatives(spark, folder, monkeypatch, rows_at_once):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", rows_at_once)
    monkeypatch.setattr(hard_negatives, "PART_ROWS", max(16, rows_at_once // 20))
    found = [tuple(r) for r in queries.mined_hard_negatives(spark, folder(embeddings=(vectors(), VECTORS))).collect()]
    assert len(found) == len(set(found)) > 40
    assert set(found) == hard_negatives_by_force(vectors())


def test_hard_negatives_of_an_empty_table(spark, folder):
    assert queries.mined_hard_negatives(spark, folder(embeddings=([], VECTORS))).count() == 0


@pytest.mark.parametrize("largest", [1, 3, 300, 10**6, 10**9, 2**40])
def test_packed_products_are_exact(largest):
    random = np.random.default_rng(1)
    pool, asked = random.integers(-largest, largest + 1, (37, 6)), random.integers(-largest, largest + 1, (5, 6))
    products = hard_negatives.PackedProducts(pool, asked)
    exact = np.clip(pool.astype(object) @ asked.astype(object).T, -(2**63), 2**63 - 1)
    assert (products.scores(products.pack(pool), pool, asked) == exact).all()
    assert (products.fields > 1) == (largest < 10**6 or largest > 10**7)


# Merkle manifest --------------------------------------------------------------------------

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id string, number int, digest string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def manifest_by_force(rows):
    def leaf(row, text):
        fields = [None if f is None else str(f) for f in (row[0], row[3], row[2], row[4], text)]
        return digest("".join("-" if f is None else f"{len(f.encode())}:{f}" for f in fields))

    def tree(nodes, levels=()):
        """The root, and each node's siblings by level with its place among them."""
        paths, at, level = [[] for _ in nodes], list(range(len(nodes))), list(nodes)
        while len(level) > 1:
            for path, i in zip(paths, at):
                first = i - i % 8
                path.append((level[first:i], level[i + 1 : first + 8]))
            level = [digest("".join(level[i : i + 8])) for i in range(0, len(level), 8)]
            at = [i // 8 for i in at]
        return level[0], paths

    by_lang = defaultdict(list)
    for row in rows:
        by_lang[row[2]].append(row)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {k: tree([leaf(r, r[1]) for r in sorted(by_lang[k], key=lambda r: r[0])]) for k in langs}
    root, tops = tree([trees[k][0] for k in langs])
    found = {}
    for lang, top in zip(langs, tops):
        for row, path in zip(sorted(by_lang[lang], key=lambda r: r[0]), trees[lang][1]):
            changed = zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[1] is not None
            folded = leaf(row, row[1].translate(LOWER) if changed else row[1])
            for left, right in path + top:
                folded = digest("".join([*left, folded, *right]))
            siblings = "".join(x for left, right in path + top for x in left + right)
            found[row[0]] = (leaf(row, row[1]), trees[lang][0], root, digest(siblings), folded, folded == root)
    return found


def documents():
    rows = []
    for i in range(300):
        lang = "en" if i % 3 else ["de", None, "", "fr", "ü", "-"][i // 3 % 6]
        text = [f"Text {i} MÜNCHEN", None, "", "lower", "X" * 5000][i % 5]
        rows.append((i * 3, text, lang, None if i % 7 == 0 else "web", None if i % 11 == 0 else i, "x", 5, "z"))
    return rows + [(5000, "Alone", "it", "web", 5, "x", 5, "z")]


@pytest.mark.parametrize("levels", [5, 1])
def test_manifest(spark, folder, monkeypatch, levels):
    monkeypatch.setattr(merkle, "TASK_LEVELS", levels)
    rows = queries.dataset_manifest(spark, folder(documents=(documents(), DOCS)))
    assert rows.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    found = {r[0]: tuple(r[1:]) for r in rows.collect()}
    assert found == manifest_by_force(documents())
    assert {v[-1] for v in found.values()} == {True, False}


@pytest.mark.parametrize("rows", [0, 1, 8, 9])
def test_manifest_of_few_rows(spark, folder, rows):
    table = [(i, "A", None, None, 1, "x", 5, "z") for i in range(rows)]
    found = {r[0]: tuple(r[1:]) for r in queries.dataset_manifest(spark, folder(documents=(table, DOCS))).collect()}
    assert found == (manifest_by_force(table) if rows else {})


def test_manifest_keeps_repeated_rows_and_rows_without_an_id(spark):
    table = [(None, "a"), (None, "a"), (7, "b"), (7, "b"), (2**60 + 1, "c")]
    rows = spark.createDataFrame(table, "key long, part string").withColumn("leaf", merkle.row_digest(["key", "part"]))
    found = merkle.manifest(rows, "key", "part", "leaf").collect()
    assert sorted((r["key"] or 0) for r in found) == [0, 0, 7, 7, 2**60 + 1]
    assert all(r["verified"] for r in found) and len({r["root"] for r in found}) == 1


# Benchmark text ---------------------------------------------------------------------------

ITEMS = "item_id long, text string, words int"


def leaks_by_force(rows, items, length=10):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    windows = defaultdict(set)
    for item, text, _ in items:
        own = words(text)
        for i in range(max(1, len(own) - length + 1) if own else 0):
            windows[tuple(own[i : i + length])].add(str(item))
    found = {}
    for row in rows:
        own, hit, leaked = words(row[1]), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(own) - n + 1):
                if tuple(own[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    leaked |= windows[tuple(own[i : i + n])]
        ids = hashlib.sha256(",".join(sorted(leaked)).encode()).hexdigest()
        found[row[0]] = (len(own), len(hit), len(leaked), ids, len(hit) > 0)
    return found


def leaky():
    random = np.random.default_rng(2)
    text = lambda n, letters=4: " ".join(random.choice(list("abcdefgh"[:letters]), n))
    items = [(i, text(n, 3), 0) for i, n in enumerate([1, 2, 5, 9, 10, 11, 14, 40, 40, 300])]
    items += [(20, None, 0), (21, " -- ", 0), (22, items[7][1].upper().replace(" ", ", "), 0), (23, "Größe É2 zwei", 0)]
    items[0] = (0, "h", 0)
    rows = [text(200), text(80, 5), text(60, 8), None, "", "...", "x " + items[6][1] + "! y", items[9][1][3:400], items[5][1][:-2],
            "die GRößE, É2 (zwei)", "die grösse é2 zwei", text(4000, 3)]
    rows += [" ".join([text(12, 8), items[8][1], items[8][1], text(5, 8)]).replace(" ", "\n\t")]
    return [(i, t, "en", None, 1, "x", 5, "z") for i, t in enumerate(rows)], items


@pytest.mark.parametrize("automaton,part", [(100_000, 10_000), (60, 7)])
def test_benchmark_leaks(spark, folder, monkeypatch, automaton, part):
    monkeypatch.setattr(benchmark_text, "AUTOMATON_WORDS", automaton)
    monkeypatch.setattr(benchmark_text, "PART_WORDS", part)
    rows, items = leaky()
    found = queries.benchmark_leaks(spark, folder(documents=(rows, DOCS), benchmark=(items, ITEMS)))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == leaks_by_force(rows, items)


def test_benchmark_text_is_cut_out(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    docs = [(1, f"Before. {item.title()}! After.", "en"), (2, "one two three, nothing more", "en"), (3, None, "en"),
            (4, "é one two three four five six SEVEN é", "en"), (None, item, "en")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, leaked string")
    items = spark.createDataFrame([(None, item)], "item_id long, text string")
    cut = lambda **limits: [r["text"] for r in benchmark_text.remove_benchmark_text(docs, items, **limits).collect()]
    assert cut() == ["Before. ! After.", docs.collect()[1]["text"], None, docs.collect()[3]["text"], ""]
    assert cut(coverage=0.5)[3] == "é  é"
    assert benchmark_text.remove_benchmark_text(docs, items).columns == docs.columns
    assert cut() == cut() and benchmark_text.find_benchmark_text(docs, items.limit(0)).filter("n_hit > 0").count() == 0


# Secrets, URL rules, packing, fingerprints and inner products -----------------------------

def secret_texts():
    # The keys below are made up for this test.
    texts = ['API_Key = "abcd1234" and token: short', "AKIA" + "A1" * 8 + " " + "0a" * 20, None, "", "é secret=token=abcdefgh", "plain"]
    return [(i, t, "en", None, 1, "x", 5, "z") for i, t in enumerate(texts * 2)]


def spans_by_force(text):
    kinds = {
        "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
        "access": (r"()AKIA[A-Z0-9]+", 16),
        "hex": (r"()[0-9a-f]+", 32),
    }
    found = []
    for order, (kind, (pattern, least)) in enumerate(kinds.items()):
        hits = [m for m in re.finditer(pattern, text or "") if len(m[1] or m[0]) >= least]
        found += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in hits]
    found.sort()
    counts = [sum(order == o for _, o, _ in found) for order in range(3)]
    return (*counts, hashlib.sha256(",".join(s for _, _, s in found).encode()).hexdigest())


def test_secret_spans_and_their_ledger(spark, folder, tmp_path):
    data, ledger = folder(documents=(secret_texts(), DOCS)), str(tmp_path / "ledger")
    for kept in (None, ledger, ledger):
        found = {r[0]: tuple(r[1:5]) for r in queries.secret_spans(spark, data, kept).collect()}
        assert found == {i: spans_by_force(text) for i, text, *_ in secret_texts()}
    seen = spark.read.parquet(ledger)
    assert seen.count() == seen.distinct().count() == 5 * 5  # five texts, null being empty, and five rules


def test_masking_with_columns_of_any_name(spark):
    names = ["spans", "blob", "masked_blob", "text", "row", "doc_id"]
    # The key is made up for this test.
    docs = spark.createDataFrame([("a", "b", "c", "token=abcdefgh!", "d", 1), ("a", "b", "c", None, "d", 2)], names)
    from outlierlab.llm.secrets import mask_secrets

    assert sorted(map(tuple, mask_secrets(docs).collect()), key=lambda r: r[-1]) == [
        ("a", "b", "c", "[assign]!", "d", 1), ("a", "b", "c", None, "d", 2)
    ]


PAGES = "page_id long, url string, html string, address string, host string, page_group int, url_rule string"


def url_by_force(url):
    head, sep, rest = (url or "").partition("://")
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest if sep else "").groups()
    host = host.translate(LOWER)
    fits = [(len(h + p), h + p, v) for h, p, v in queries.URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


@pytest.mark.parametrize("html", ["<p>x", "<link rel=canonical href='http://blocked.com/de/'>"])
def test_url_verdicts(spark, folder, html):
    urls = ["http://a.org/x", "http://EXAMPLE.org/es/1?q", "https://www.example.org/en/12#a", "http://b.com/de/", "x://c.com/fr/de/", "http://d.net",
            "http://myorg/", "nothing", None, "", "http://example.org/en/2", "http://b.com?/de/"]
    rows = [(i, url, html if i in (3, 5, 11) else None, "a", "b", 3, "c") for i, url in enumerate(urls)]
    found = {r[0]: tuple(r[1:]) for r in queries.url_verdicts(spark, folder(pages=(rows, PAGES))).collect()}
    for i, url in enumerate(urls):
        want = url_by_force(url)
        moved = "canonical" in html and i in (5, 11)
        assert found[i] == ((*want[:3], "block") if moved else want)


def test_packed_sequences(spark, folder):
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["one two", None, "", "Été " * 3000, " " * 1_100_000, "x", "x"]
    rows = [(i, t, "en", None, 1, "x", 5, "z") for i, t in enumerate(texts)]
    found = queries.packed_sequences(spark, folder(documents=(rows, DOCS))).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = np.array([*exact.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = [p[1] for p in sorted(pieces[i])] + [len(ids)]
        assert sorted(pieces[i]) == [(n, a, b - a, zlib.crc32(ids[a:b].tobytes())) for n, (a, b) in enumerate(zip(at, at[1:]))]
        assert at[0] == 0 and all(b - a == 2048 for a, b in zip(at[1:], at[2:]))
    for inside in places.values():
        inside.sort()
        assert inside[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(inside, inside[1:])) and sum(inside[-1]) <= 2048


def test_text_near_duplicates(spark, folder):
    rows, _ = leaky()
    rows += [(i + 100, text and text.upper(), *rest) for i, text, *rest in rows[:6]]
    found = {r[0]: (r[1], r[2]) for r in queries.text_near_duplicates(spark, folder(documents=(rows, DOCS))).collect()}
    prints = {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_top_vectors(spark, folder):
    rows = vectors()
    good = {i: [int(np.floor(256 * np.float64(np.float32(x)))) for x in v] for i, v, *_ in rows if v and len(v) == 8 and all(x is not None and np.isfinite(x) for x in v)}
    rows = [r for r in rows if r[1] is None or len(r[1]) != 2]
    found = {tuple(r) for r in queries.top_vectors(spark, folder(embeddings=(rows, VECTORS))).collect()}
    want = set()
    for q in (i for i in good if i % 50 == 0):
        scored = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q)
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:5], 1)}
    assert found == want
