"""Operators on small tables with odd rows. All texts, pages and keys are made up."""

import hashlib
import pathlib

import numpy as np
import pytest

import corpus_pipeline
from outlierlab.llm import inner_products, language, mixing, packing, repeats, secrets, simhash, url_filter, vector_forest
from outlierlab.llm.main_text import extract_main_text
from outlierlab.operators.lineage import intermediate_folder

DOCS = "doc_id long, text string, lang string, source string, n_chars int, id string, value int, length int"


def docs(spark, rows):
    """Tables with extra columns whose names the operators use inside."""
    rows = [(i, text, lang, source, len(text or ""), "x", 7, 8) for i, text, lang, source in rows]
    return spark.createDataFrame(rows, DOCS)


LONG = " ".join(f"w{i * 7919 % 1000}" for i in range(400))
ODD = [
    (1, LONG, "en", "a"), (2, LONG, "en", "a"), (3, None, None, None), (4, "", "en", None), (5, " \n", "de", "b"),
    (6, "one", "de", "b"), (7, "tail " + LONG[500:900], "en", "b"), (8, "one", "de", "b"), (8, "one", "de", "b"),
    (None, LONG, "en", "a"),
]


def test_near_duplicate_texts(spark):
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs(spark, ODD)).collect()}
    assert found == {1: 1, 2: 1, None: 1, 3: 3, 4: 3, 5: 3, 6: 6, 8: 6, 7: 7}
    assert simhash.near_duplicates(docs(spark, [])).count() == 0


def test_one_row_of_each_group_stays(spark):
    kept = simhash.keep_one_of_each_group(docs(spark, [*ODD, (None, "only without an id", "en", "a"), (6, "another text", "en", "a")]))
    found = sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect())
    assert found == [(0, "only without an id"), (1, LONG), (3, None), (6, "another text"), (6, "one"), (7, "tail " + LONG[500:900])]
    assert kept.columns == docs(spark, []).columns


@pytest.mark.parametrize("paired", [64, 1])
def test_near_links_connect_what_brute_force_connects(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED_MEMBERS", paired)
    random = np.random.default_rng(3)
    centres = random.integers(-(2**63), 2**63 - 1, 4)
    values = {int(c) for c in centres}
    for c in centres:
        for _ in range(25):
            value = int(c)
            for bit in random.integers(0, 64, random.integers(1, 5)):
                value ^= -(2**63) if bit == 63 else 1 << int(bit)
            values.add(value)
    values = sorted(values)
    near = [(a, b) for i, a in enumerate(values) for b in values[i + 1 :] if ((a ^ b) % 2**64).bit_count() <= 2]
    found = simhash.near_links(spark.createDataFrame([(v,) for v in values], "v long")).collect()
    assert components(values, near) == components(values, [tuple(r) for r in found])
    assert {tuple(sorted(r)) for r in found} <= set(near)


@pytest.mark.parametrize("paired", [64, 1])
def test_near_links_are_not_gathered_in_one_place(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED_MEMBERS", paired)
    monkeypatch.setattr(simhash, "BROADCAST_ROWS", 0)
    links = simhash.near_links(spark.createDataFrame([(0,), (1,), (2,), (2**40,)], "v long"))
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()
    assert components([0, 1, 2, 2**40], [tuple(r) for r in links.collect()]) == dict.fromkeys([0, 1, 2, 2**40], 0)


def test_many_shared_signatures_are_not_sent_to_every_executor(spark):
    signed = spark.range(150_000).selectExpr("id AS value", "0 AS slot", "id AS rest")
    members = simhash._members(signed, signed.select("slot", "rest"))
    assert "Broadcast" not in members._jdf.queryExecution().executedPlan().toString()


def components(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_repeated_passages(spark):
    found = {r["doc_id"]: r for r in repeats.remove_repeats(docs(spark, ODD)).collect()}
    assert found[1]["kept"] == found[2]["kept"] == b""
    assert found[1]["spans"] == [(0, len(LONG))]
    assert found[7]["kept"] == b"tail "[: len(found[7]["kept"])] and len(found[7]["kept"]) >= 4
    assert found[None]["kept"].decode() == LONG and not found[None]["spans"]
    assert found[3]["text_bytes"] == 0 and found[6]["kept"] == b"one"
    assert repeats.remove_repeats(docs(spark, [])).count() == 0


def test_a_passage_in_very_many_texts_is_found_by_digests(spark, monkeypatch):
    rows = [(i, hashlib.sha256(bytes([i])).hexdigest() * 2 + LONG[:300], "en", "a") for i in range(12)]
    def removed():
        found = repeats.remove_repeats(docs(spark, rows)).collect()
        return {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in found}
    sorted_apart = removed()
    monkeypatch.setattr(repeats, "SORTED_BLOCKS", 3)
    assert removed() == sorted_apart
    assert all(stop == 428 and 126 <= start <= 128 for ((start, stop),) in sorted_apart.values())


VECTORS = "vec_id long, embedding array<float>, label int, id string"


def test_near_duplicate_vectors(spark):
    random = np.random.default_rng(0)
    centres = random.standard_normal((40, 16))
    rows = [(i, [float(x) for x in centres[i % 40] + 0.05 * random.standard_normal(16)], i % 2, "x") for i in range(200)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 16, [nan] * 16, [inf] + [1.0] * 15, [None] + [1.0] * 15, [1.0]]
    odd = [(200 + i, v, 0, "x") for i, v in enumerate(odd)] + [(300, rows[0][1], None, "x"), rows[0]]
    table = spark.createDataFrame(rows + odd, VECTORS)
    unit = np.array([v for _, v, _, _ in rows], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.93
    near &= np.equal.outer(np.arange(200) % 2, np.arange(200) % 2) & ~np.eye(200, dtype=bool)
    for sizes in ({}, {"leaf_rows": 60, "cell_rows": 10}):
        found = vector_forest.near_duplicate_vectors(table, **sizes).collect()
        links = {r["vec_id"]: r["n_links"] for r in found}
        assert len(found) == len(links) == 208
        assert sum(links.values()) >= 0.97 * near.sum()
        assert all(links[i] <= near[i].sum() for i in range(200))
        assert all(links[i] == 0 for i in links if i >= 200)
        if not sizes:
            assert [links[i] for i in range(200)] == near.sum(axis=1).tolist()
    assert vector_forest.near_duplicate_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_a_group_of_near_copies_larger_than_many_leaves_keeps_its_links(spark):
    random = np.random.default_rng(2)
    vectors = random.standard_normal((1500, 32))
    vectors[:500] = vectors[0] + 0.22 * random.standard_normal((500, 32))
    vectors[501::4] = vectors[500::4] + 0.1 * random.standard_normal((250, 32))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = vector_forest.near_duplicate_vectors(table, leaf_rows=25, cell_rows=200).orderBy("vec_id").collect()
    links = np.array([r["n_links"] for r in found])
    assert np.median(near[:500]) > 10 * 25
    assert links[:500].tolist() == near[:500].tolist()
    assert (links <= near).all() and links[500:].sum() >= 0.97 * near[500:].sum()
    assert {r["component_id"] for r in found[:500]} == {0}


def test_top_inner_products(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "BLOCK", 70)
    monkeypatch.setattr(inner_products, "QUERY_BLOCK", 10)
    random = np.random.default_rng(1)
    vectors = random.integers(-9, 9, (300, 6)) * random.integers(1, 9, (300, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, rows[1], (900, None), (901, [None] * 6), (None, [1] * 6)], "vec_id long, vector array<long>")
    found = inner_products.top_inner_products(table.filter("vec_id % 10 = 0"), table, k=4).collect()
    want = []
    for q in range(0, 300, 10):
        scores = sorted((-int(vectors[q] @ vectors[i]), i) for i in range(300) if i != q)[:4]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, found)) == want
    assert inner_products.top_inner_products(table.limit(0), table.limit(0)).count() == 0


def test_url_verdicts_reach_aliases(spark):
    pages = [
        (1, "http://a.net/x", '<link rel="canonical" href="http://Bad.org/p?q#f">'),
        (2, "http://c.net/y", '<meta http-equiv="refresh" content="0; url=/z">'),
        (3, "http://c.net/z", "<link href='http://a.net/x' rel=canonical>"),
        (4, "http://good.org/k", '<link rel="canonical" href="http://bad.org/p?q">'),
        (5, "https://www.bad.org/other", None), (6, None, ""), (7, "no scheme", "x"), (8, "HTTP://E.net", ""),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rules = [("bad.org", "/", "block"), ("good.org", "/k", "allow")]
    rules = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = {r["page_id"]: (r["url_rule"], r["url_verdict"]) for r in url_filter.judge_urls(table.filter("page_id <> 4"), rules).collect()}
    blocked = (None, "block")
    assert found == {1: blocked, 2: blocked, 3: blocked, 5: ("bad.org/", "block"), 6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow")}
    found = {r["page_id"]: r["url_verdict"] for r in url_filter.judge_urls(table, rules).collect()}
    assert [found[i] for i in (1, 2, 3, 4, 5)] == ["allow"] * 4 + ["block"]


def test_mixing(spark):
    rows = [(i, "w " * (i % 7 + 1), "en", s) for i, s in enumerate(["a"] * 300 + ["b"] * 10 + ["c"] * 100 + [None] * 50)]
    table = docs(spark, rows)
    sized = mixing.sized_rows(table)
    targets = {r["source"]: r for r in mixing.source_targets(sized).collect()}
    total = sum(r["source_size"] for r in targets.values())
    assert sum(r["target"] for r in targets.values()) == pytest.approx(total)
    assert targets["b"]["target"] == 3 * targets["b"]["source_size"]
    assert targets["a"]["target"] / 5 == pytest.approx(targets["c"]["target"] / 1)
    mixed = mixing.mix_sources(table)
    assert mixed.columns == table.columns
    taken = {r["source"]: r["size"] for r in mixing.sized_rows(mixed).groupBy("source").sum("size").toDF("source", "size").collect()}
    assert all(abs(taken[s] / r["target"] - 1) < 0.05 for s, r in targets.items())
    assert mixing.mix_sources(docs(spark, [])).count() == 0
    assert mixing.mix_sources(docs(spark, [(1, None, None, None)])).count() == 0


def test_ledger_scans_only_what_is_new(spark):
    key = "token=abcdefgh12"
    table = docs(spark, [(1, key, "en", "a"), (2, key, "en", "a"), (3, None, "en", "a"), (None, "x " + key, "en", "a")])
    found, new = secrets.find_secrets(table)
    spans = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in found.collect()}
    assert spans == {1: [("assign", 0, 16)], 2: [("assign", 0, 16)], 3: [], None: [("assign", 2, 18)]}
    assert new.count() == 3 * len(secrets.RULES)
    changed = (secrets.Rule("assign", "token=[a-h]+"), *secrets.RULES[1:])
    more = table.union(docs(spark, [(9, "fresh", "en", "a")]))
    again, newer = secrets.find_secrets(more, new, changed)
    assert newer.count() == 3 + len(changed)
    assert {r["doc_id"]: r["spans"] for r in again.collect()}[1][0]["end"] == 14
    assert [r["text"] for r in secrets.mask_secrets(table).orderBy("doc_id").collect()] == ["x [assign]", "[assign]", "[assign]", None]


def test_languages(spark):
    english, german = "the cat sat on the mat and the dog was there ", "der hund und die katze sitzen auf der matte "
    rows = [(i, (english, german)[i % 2] * 3, ("en", "de")[i % 2], "a") for i in range(10)]
    model = language.sample_languages(docs(spark, [*rows, (None, "x", "en", "a"), (11, None, "fr", "a")]))
    assert [lang for lang, _ in model] == ["de", "en"]
    asked = docs(spark, [(1, "the dog sat there", None, None), (2, "Die Katze und der Hund", None, None), (3, None, None, None), (4, "12 !", None, None)])
    found = {r["doc_id"]: (r["lang_pred"], r["lang_score"]) for r in language.predict_languages(asked, model).collect()}
    assert [found[i][0] for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert all(0 <= score <= 1 for _, score in found.values())
    assert language.sample_languages(docs(spark, [])) == ()
    assert {r["lang_pred"] for r in language.predict_languages(asked, ()).collect()} == {"und"}


def test_packing_gives_back_every_token(spark):
    tokenizers = pytest.importorskip("tokenizers")
    table = docs(spark, [*ODD, (20, LONG * 5 + "<|endoftext|> 'll  é\n\n x", "en", "a")])
    path = packing.os.path.join(packing.os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode = tokenizers.Tokenizer.from_file(path).encode
    pieces = packing.token_pieces(table, limit=512).filter("doc_id = 20").orderBy("piece").collect()
    ids = np.frombuffer(b"".join(p["ids"] for p in pieces), "<u4").tolist()
    assert ids == [*encode(table.filter("doc_id = 20").first()["text"], add_special_tokens=False).ids, 0]
    assert len(pieces) > 1 and {p["length"] for p in pieces[1:]} == {512}
    packed = packing.pack_documents(table, limit=512).collect()
    assert sum(p["piece"] == 0 for p in packed) == len(ODD) + 1
    assert packing.pack_documents(docs(spark, [])).count() == 0


def test_main_text_table(spark):
    table = spark.createDataFrame([(1, None, "a"), (2, "<p>x", "b")], "page_id long, html string, main_text string")
    assert sorted(map(tuple, extract_main_text(table).collect())) == [(1, ""), (2, "x")]


def test_texts_stay_if_no_language_is_known(spark):
    table = docs(spark, [(1, "some text", None, "a"), (2, None, None, "a"), (3, "12 !", None, "a"), (4, "ein Text", None, "b"), (5, "", None, "b")])
    kept = corpus_pipeline.keep_known_languages(spark, table, "")
    assert kept.columns == table.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4]


def test_pipeline_stages_keep_the_columns(spark):
    table = docs(spark, [(i, f"{LONG[i * 9 :]} and {i}", "en", "a") for i in range(20)] + ODD)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, table, "")
        assert after.columns == table.columns
        table = after
    assert corpus_pipeline.STAGES[-1][1](spark, table, "").filter("sequence_id IS NULL").count() == 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs(spark, []), "").count() == 0


def test_the_pipeline_leaves_only_its_result(spark, tmp_path):
    docs(spark, ODD).write.parquet(str(tmp_path / "documents.parquet"))
    tables = pathlib.Path(intermediate_folder(spark).removeprefix("file:")) / "tables"
    before = set(tables.glob("*")) if tables.exists() else set()
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert len(set(tables.glob("*")) - before) == 1 and packed.count() > 0
