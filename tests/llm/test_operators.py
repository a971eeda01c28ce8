"""Text-corpus operators on small invented rows, checked against plain recomputation."""

import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tickstate.llm import bpe, chat, decontaminate, language_model, pages, repeats, simhash, suffix_array, suffix_tree, toxicity, vectors

DOCS = "doc_id long, text string, kept string, row_no long"


def documents(spark, texts):
    """Invented documents with extra columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, "x", 7) for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def passages():
    """Invented texts: shared passages, copies, a periodic text, nulls, an empty text and a repeated row."""
    rng = np.random.default_rng(5)
    words = lambda n: " ".join("".join(rng.choice(list("abcdefgh"), 6)) for _ in range(n))
    shared, other = words(60), words(50)
    texts = [words(80), shared, f"{words(20)} {shared} {words(9)}", f"{other} é{other}", "ha " * 150, None, "", words(5), f"{shared} {other}"]
    rows = list(enumerate(texts)) + [(20 + i, f"{words(4)} {shared[:300]} {words(4)}") for i in range(12)] + [(8, texts[8]), (None, shared)]
    return rows


def expected_bytes(rows):
    seen, out, done = set(), Counter(), {}
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        if (key, text) not in done:
            gone = [False] * len(data)
            for a in range(len(data) - 99):
                if data[a : a + 100] in seen:
                    gone[a : a + 100] = [True] * 100
                seen.add(data[a : a + 100])
            done[key, text] = bytes(b for b, g in zip(data, gone) if not g)
        out[-(1 << 63) if key is None else key, done[key, text]] += 1
    return out


def expected_words(rows):
    split = [(-(1 << 63) if k is None else k, (t or "").encode().split()) for k, t in rows]
    seen = Counter(tuple(w[a : a + 35]) for _, w in split for a in range(len(w) - 34))
    out = Counter()
    for key, w in split:
        gone = {i for a in range(len(w) - 34) if seen[tuple(w[a : a + 35])] > 1 for i in range(a, a + 35)}
        out[key, b" ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    return out


@pytest.mark.parametrize("limit", [10_000, 1])
def test_repeated_text_goes(spark, passages, monkeypatch, limit):
    monkeypatch.setattr(repeats, "ANCHOR_LIMIT", limit)
    monkeypatch.setattr(suffix_tree, "GROUP_SIZE", limit)
    docs = documents(spark, passages)
    left = lambda found: Counter((r["doc_id"], bytes(r["kept"])) for r in found.select("doc_id", "kept").collect())
    assert left(suffix_array.drop_repeated_bytes(spark, docs)) == expected_bytes(passages)
    assert left(suffix_tree.drop_repeated_passages(spark, docs)) == expected_words(passages)


def test_suffix_arrays_are_sorted():
    rng = np.random.default_rng(1)
    for high in (1, 2, 4, 256):
        text = rng.integers(0, high, 200).astype(np.uint8)
        raw = text.tobytes()
        assert suffix_array.suffix_array(text).tolist() == sorted(range(200), key=lambda i: raw[i:])


def test_shared_prefixes_in_text_order():
    rng = np.random.default_rng(3)
    for high in (1, 2, 4, 256):
        text = rng.integers(0, high, 150).astype(np.uint8)
        raw, order = text.tobytes(), suffix_array.suffix_array(text)
        found = suffix_array.permuted_prefixes(text, order)
        assert found[order[0]] == 0
        assert [found[b] for b in order[1:]] == [len(os.path.commonprefix([raw[a:], raw[b:]])) for a, b in zip(order, order[1:])]


def test_maximal_repeats_of_a_tree():
    rng = np.random.default_rng(6)
    for high in (1, 2, 3, 30):
        words = np.append(rng.integers(0, high, 80), -1)
        at = lambda i, k: tuple(words[i : i + k])
        times = Counter(at(i, k) for k in range(3, 81) for i in range(81 - k))
        covered = {i + j for k in range(3, 81) for i in range(81 - k) if times[at(i, k)] > 1 for j in range(k)}
        start, length = suffix_tree.maximal_repeats(words, 3)
        assert {a + j for a, n in zip(start, length) for j in range(n)} == covered
        assert all(times[at(a, n)] > 1 for a, n in zip(start, length))


def test_anchors_of_long_texts_equal_those_of_their_parts(monkeypatch):
    codes = np.tile(np.random.default_rng(7).integers(0, 1 << 60, 300).astype(np.uint64), 4)
    monkeypatch.setattr(repeats, "_POSITION_BITS", 8)
    anchor, first, last = repeats.anchors(codes, 35, 6)
    of_window = np.repeat(anchor, last - first + 1)
    assert first[0] == 0 and (first[1:] == last[:-1] + 1).all() and last[-1] == len(codes) - 35
    assert (of_window[:300] == of_window[300:600]).all() and (of_window[:300] == of_window[600:900]).all()


def test_simhash_groups(spark, passages):
    found = simhash.near_duplicates(spark, documents(spark, passages)).collect()
    prints = [r["fingerprint"] for r in found]
    label = list(range(len(found)))
    for _ in found:
        label = [min(label[j] for j, q in enumerate(prints) if ((p ^ q) & (2**64 - 1)).bit_count() <= 3) for p in prints]
    for r, own in zip(found, label):
        ids = [s["doc_id"] for s, other in zip(found, label) if other == own and s["doc_id"] is not None]
        assert r["component_id"] == min(ids)


def test_vectors_link_at_the_threshold(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((40, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, base[:20] + 0.2 * rng.standard_normal((20, 16)), base[:5]]))]
    odd = [(100, None), (101, [0.0] * 16), (102, [1.0, None]), (103, [float("nan")] * 16), (104, [])]
    found = {r["vec_id"]: r for r in vectors.near_duplicate_vectors(spark, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    assert [found[i]["n_links"] for i in range(65)] == ((x @ x.T >= 0.95).sum(axis=1) - 1).tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, _ in odd)


def test_links_in_a_dense_group_are_found(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 32)
    monkeypatch.setattr(vectors, "_TAIL", 2)
    rng = np.random.default_rng(4)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    centre = unit(rng.standard_normal(64))
    group = unit(np.sqrt(0.85) * centre + np.sqrt(0.15) * unit(rng.standard_normal((1000, 64))))
    x = np.concatenate([group, unit(group + 0.3 * unit(rng.standard_normal((1000, 64)))), unit(rng.standard_normal((2000, 64)))])
    classes = spark.createDataFrame([(i, 64, v.tolist()) for i, v in enumerate(x)], "class_id long, dim int, vector array<double>")
    expected = set(zip(*(i.tolist() for i in np.nonzero(np.triu(x @ x.T >= 0.95, 1)))))
    found = {tuple(r) for r in vectors.close_vectors(spark, classes, 0.95).collect()}
    assert len(expected) > 900 and found <= expected and len(found) >= 0.98 * len(expected)


def test_bpe_equals_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    texts = [None, "", "It's 12 hahahaha!! <|endoftext|>x<|EndOfText|>", "ΟΔΟΣ İ é \x1cq\x85", "a" * 5000]
    for r in bpe.encode_decode(documents(spark, enumerate(texts)), path).collect():
        ids = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["token_ids"] == ids and r["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_chat_round_trip(spark):
    # Made-up turns; some imitate the template.
    turns = [("user", "hi\\ <|im_end|>"), ("assistant", " \n\n<|im_end|><|im_start|>assistant ok é😀 "), ("assistant", None), (None, "x"), ("assistant", "<")]
    rows = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(turns)], "conv_id long, turn long, role string, text string")
    made = chat.format_conversations(rows, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    back = chat.read_back(made).first()
    assert back["turns_text"] == "".join(f"{r or ''}\n{t or ''}\n" for r, t in turns)
    assert back["loss_text"] == "".join(t or "" for r, t in turns if r == "assistant")


def test_language_model_is_exact(spark):
    texts = ["the cat sat", "The dog sat", None, "", "the bird flew away", "the cat sat"]
    docs = spark.createDataFrame([(i, t, i == 4) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    split = lambda t: [*(t or "").lower().split(), "\n"]
    counts = Counter(w for i, t in enumerate(texts) if i != 4 for w in split(t))
    total = np.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    for r in language_model.score_texts(spark, docs).collect():
        words = split(texts[r["doc_id"]])
        assert r["base_score"] == pytest.approx(sum(np.log10(counts[w] + 0.5) - total for w in words))
        assert r["n_known"] == sum(w in counts for w in words) and r["score"] < 0
    hmm = language_model.Hmm(np.array([0.6, 0.4]), np.array([[0.7, 0.3], [0.2, 0.8]]), np.array([[0.5, 0.5], [0.1, 0.9]]))
    alpha = hmm.first * hmm.emit[:, 0]
    for s in (1, 1, 0):
        alpha = (alpha @ hmm.move) * hmm.emit[:, s]
    assert hmm.log10_likelihood([np.array([1]), np.array([0, 1, 1, 0])])[1] == pytest.approx(np.log10(alpha.sum()))


def test_toxic_passages_are_found(spark):
    rng = np.random.default_rng(3)
    plain = lambda: " ".join(rng.choice(["red", "blue", "green", "house", "tree", "river"], 40))
    rows = [(f"{plain()} zorgle {plain()} zorgle" if i % 4 == 0 else plain(), int(i % 4 == 0), i % 2 == i // 4 % 2) for i in range(400)]
    model = toxicity.fit(spark, spark.createDataFrame(rows, "text string, toxic int, counted boolean"))
    tests = documents(spark, [(0, f"{plain()} Zorgle zorgle {plain()}"), (1, plain()), (2, None), (3, "")])
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(tests, model).collect()}
    assert found[0]["score"] >= 0.3 > max(found[i]["score"] for i in (1, 2, 3))
    assert len(found[0]["toxic_passages"]) == 1 and not found[2]["toxic_passages"]


def test_leaked_items_are_found(spark):
    item = "which river runs north of the old stone bridge answer the silver river beyond the hill"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    docs = documents(spark, [(0, f"some text before {item.upper()} and after"), (1, "the river runs north"), (2, None), (3, item[:50])])
    found = decontaminate.contaminated(docs, decontaminate.benchmark_items(benchmark)).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(0, 1)]


def test_leaks_survive_one_changed_word(spark):
    # Made-up items of 40 and 12 words; each copy has one word of its answer changed, the last copy has another answer.
    long, short = [f"w{i}" for i in range(40)], [f"s{i}" for i in range(12)]
    changed = lambda words, *at: " ".join("other" if i in at else w for i, w in enumerate(words))
    benchmark = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(short))], "item_id long, text string")
    docs = documents(spark, enumerate([f"before {changed(long, 35)} after", f"before {changed(short, 10)} after", changed(short, 9, 10, 11)]))
    found = decontaminate.contaminated(docs, decontaminate.benchmark_items(benchmark)).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 1), (1, 2)]


def test_page_text(spark):
    # Made-up pages of one host.
    page = "<html><body><nav><a>Menu</a></nav><div class='ad'>Buy</div><article><h1>T &amp; t</h1>{}</article><div id=comments>No</div></body></html>"
    rows = [(1, page.format("<p>One\n <b>bo</b>ld<br>two</p>")), (2, page.format("<p>A<p>B<script>x</script>")), (3, None), (4, "")]
    df = spark.createDataFrame([(i, "http://a.example/x", h) for i, h in rows], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in pages.extract_text(df).collect()}
    assert found == {1: "T & t One bold two", 2: "T & t A B", 3: "", 4: ""}


def test_each_page_of_a_host_keeps_its_own_article(spark):
    # Made-up pages of one host and of none, built with and without an article element.
    bodies = ["<article><p>{}</p></article><p>Around</p>", "<main><p>{}</p></main><p>Around</p>", "<div><p>{}</p></div>"]
    rows = [(i, u, f"<body><nav>Menu</nav>{b.format(f'Text {i}')}</body>") for i, (u, b) in enumerate((u, b) for u in ("http://a.example/x", None) for b in bodies)]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"Text {i}" for i in range(6)}


def test_stages_judge_rows_with_null_and_repeated_ids_alone(spark, tmp_path):
    # Made-up texts; a benchmark item stands in one row with a null id and in one with a repeated id.
    item = "which river runs north of the old stone bridge answer the silver river beyond the hill"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    plain = [" ".join(f"{c}{i}" for i in range(30)) for c in "abc"]
    docs = documents(spark, [(None, item), (None, plain[0]), (None, plain[0]), (None, plain[1]), (7, item), (7, plain[2]), (8, plain[2])])
    left = lambda df: sorted((r["doc_id"] or 0, r["text"]) for r in df.collect())
    assert left(corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))) == sorted(
        [(0, plain[0]), (0, plain[0]), (0, plain[1]), (7, plain[2]), (8, plain[2])])
    assert left(corpus_pipeline.keep_one_of_near_duplicates(spark, docs, str(tmp_path))) == sorted(
        [(7, item), (0, plain[0]), (0, plain[1]), (7, plain[2])])


def test_text_that_all_pages_of_a_host_share_is_template(spark):
    # Made-up pages without article elements or telling names; the second host has copies of one page only.
    page = "<body><ul class=x1><li>Home<li>About</ul><section><p>We changed our terms</p></section><div><h1>{0}</h1><p>Text {0}</p></div></body>"
    rows = [(i, f"http://{h}.example/{i}", page.format(t)) for i, (h, t) in enumerate([("a", 1), ("a", 2), ("a", 3), ("b", 4), ("b", 4)])]
    found = {r["page_id"]: r["text"] for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    alone = "Home About We changed our terms 4 Text 4"
    assert found == {0: "1 Text 1", 1: "2 Text 2", 2: "3 Text 3", 3: alone, 4: alone}


@pytest.mark.parametrize("page, text", [
    ("<div class='site has-sidebar'><article><p>{0}</p></article><div class='sidebar'>Side</div></div>", "{0}"),
    ("<div class='site has-sidebar'><h2>{0}</h2><p>Text {0}</p></div>", "{0} Text {0}"),
    ("<div class=sidebar><p>{0}</p></div>", "{0}"),
    ("<form><article><header><h1>{0}</h1></header><p class='share-price'>Up {0}</p><div class='share-buttons'>Tell</div></article></form>", "{0} Up {0}"),
    ("<article><p>{0}</p><ol class='commentlist'><li>Nice {0}</ol><div class='responses'><p>So {0}</p></div></article>", "{0}"),
    ("<article><p><a href=it's>{0}</a> and <a title='a > b' href=x'y\">more</a></p></article><p>Isn't it</p>", "{0} and more"),
    ("<article><p id=p{0}>{0}</p></article><div id='site-footer'>{0}</div>", "{0}"),
])
def test_names_and_quotes_cost_no_article(spark, page, text):
    # Made-up pages of one host.
    rows = [(i, "http://a.example/x", f"<html><body><nav>Menu</nav>{page.format(f'word{i}')}</body></html>") for i in range(3)]
    found = {r["page_id"]: r["text"] for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: text.format(f"word{i}") for i in range(3)}


def test_unclosed_tags_take_no_long_time():
    assert [t for _, t, _ in pages.text_runs("<a " + "x='=" * 50_000)] == ["<a " + "x='=" * 50_000]


def test_bpe_splits_every_character_like_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    library, own = Tokenizer.from_file(path), bpe.load_bpe(path)
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    for i in range(0, len(points), 50_000):
        texts = [f"a{chr(c)}b1 {chr(c)}2{chr(c)}" for c in points[i : i + 50_000]]
        codes = library.encode_batch_fast(texts, add_special_tokens=False)
        assert [c.ids for c in codes] == [ids.tolist() for ids in own.encode_batch(texts)]


def test_index_search_equals_scoring_every_item():
    rng = np.random.default_rng(9)
    items = [[f"w{i}" for i in rng.zipf(1.4, rng.integers(1, 40)) % 60] for _ in range(300)]
    counts = decontaminate.ItemCounts().add(items)
    mean = sum(map(len, items)) / len(items)

    def weight(word, item):
        having, tf = sum(word in i for i in items), item.count(word)
        k = decontaminate.K1 * (1 - decontaminate.B + decontaminate.B * len(item) / mean)
        return np.log(1 + (len(items) - having + 0.5) / (having + 0.5)) * tf * (decontaminate.K1 + 1) / (tf + k)

    whole = decontaminate.ItemIndex(items, [[]] * len(items))
    part = decontaminate.ItemIndex(items[:100], [[]] * 100, counts)
    for _ in range(30):
        query = {f"w{i}" for i in rng.integers(0, 70, 25)}
        scores = [sum(weight(w, item) for w in query & set(item)) / sum(weight(w, item) for w in set(item)) for item in items]
        for index, known in ((whole, scores), (part, scores[:100])):
            found = dict(index.search([index.term[w] for w in query if w in index.term], 0.6))
            assert found == pytest.approx({i: s for i, s in enumerate(known) if s >= 0.6})


@pytest.mark.parametrize("at_once", [1, 20_000])
def test_short_items_are_no_leaks_in_longer_texts(spark, monkeypatch, at_once):
    # Made-up items; the answer does not depend on how many are indexed at once.
    monkeypatch.setattr(decontaminate, "ITEMS_AT_ONCE", at_once)
    long = "which river runs north of the old stone bridge answer the silver river beyond the hill"
    items = decontaminate.benchmark_items(spark.createDataFrame([(1, "Paris"), (2, "to be or not"), (3, long)], "item_id long, text string"))
    docs = documents(spark, enumerate(["We met in Paris", "paris!", "to be or not to be", "To be, or not?", f"so {long} then", None, ""]))
    found = decontaminate.contaminated(docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 1), (3, 2), (4, 3)]
    assert sorted(r["doc_id"] for r in decontaminate.without_leaks(docs, items).collect()) == [0, 2, 5, 6]


def test_cuts_spare_replacement_characters(spark, tmp_path):
    # Made-up texts that share a passage between two halves of characters; one holds a genuine replacement character.
    shared = "".join(f"é{i}" for i in range(90))
    docs = documents(spark, [(0, f"first {shared} end"), (1, f"price 5� ã{shared[1:]}ê tail")])
    found = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeated_text(spark, docs, str(tmp_path)).collect()}
    assert found == {0: f"first {shared} end", 1: "price 5� ãê tail"}


def test_chat_is_formatted_few_rows_at_a_time():
    parts = list(chat._slices(iter([pd.DataFrame({"conv_id": range(1000)}), pd.DataFrame({"conv_id": [1000]})])))
    assert max(map(len, parts)) <= chat.SLICE and [i for p in parts for i in p["conv_id"]] == list(range(1001))
