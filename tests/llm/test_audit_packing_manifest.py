"""Filter audit, sequence packing and Merkle manifest on small invented rows, checked against plain recomputation."""

import os
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickstate.llm import filter_audit, merkle, packing

DOCS = "doc_id long, text string, lang string, source string, n_chars long, removed long, ids string"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, null fields, an empty and a very long text, a null id, a repeated row; two columns clash."""
    rng = np.random.default_rng(8)
    words = lambda n: " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))
    texts = [words(300), words(250) + " #tag", "LOUD " * 250, None, "", "\x0b x\n", "z" * 30_000, words(9000), "é😀 <|endoftext|> " * 40]
    out = [(i, t, lang, "web", len(t or "")) for i, t in enumerate(texts) for lang in [["en", None, "", "中"][i % 4]]]
    out += [(20 + i, texts[0], "en", None, 1) for i in range(9)] + [(None, texts[0], "en", "x", None), (40, texts[1], "de", "x", 5), (40, texts[1], "de", "x", 5)]
    return [(*r, 7, "x") for r in out]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def test_filter_audit_equals_applying_every_order(spark, docs, rows):
    labels = [(0, 1, 0), (1, 0, 1), (2, 1, 1), (21, 1, 0), (21, 0, 1), (3, None, None), (99, 1, 1), (None, 1, 1)]
    good, toxic = ({i for i, *q in labels if q[k] == 1 and i is not None} for k in (0, 1))
    order = lambda i: (i is None, i or 0)
    first = {}
    for i, t, *_ in rows:
        first[t or ""] = min(first.get(t or "", (True, 0)), order(i))
    parts = defaultdict(list)
    for i, t, lang, *_ in rows:
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        fails = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", t)) > 3 * len(t),
                 bool(re.search(r"[#$%&*|]", t)), first[t] < order(i)]
        parts[lang or ""].append(({x for x, f in zip("ABCDE", fails) if f}, i in good, i in toxic))
    expected, totals = {}, Counter()
    for part, members in parts.items():
        for chosen in permutations("ABCDE"):
            left = members
            for step, x in enumerate(chosen, 1):
                gone = [m for m in left if x in m[0]]
                left = [m for m in left if x not in m[0]]
                totals[part, x] += len(gone)
                redundant = sum(x in m[0] for m in members) - len(gone)
                expected[part, "".join(chosen), step] = (
                    len(left), len(gone), redundant, sum(m[0] == {x} for m in members), sum(m[1] for m in gone), sum(m[2] for m in gone))
    found = filter_audit.audit_text_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {tuple(r)[:3]: tuple(r)[3:9] for r in found} == expected and len(found) == len(expected)
    assert all(r["shapley"] == totals[r["part"], r["filter_order"][r["step"] - 1]] for r in found)


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 60).flatmap(lambda size: st.tuples(st.just(size), st.dictionaries(st.integers(1, size), st.integers(0, 30)))))
def test_every_piece_has_its_own_place(case):
    capacity, counts = case
    sequences, ranks = defaultdict(list), Counter()
    for length, first, n, sequence, each, offset in packing.plan_packing(counts, capacity):
        assert first == ranks[length]
        ranks[length] += n
        for i in range(n):
            sequences[sequence + i // each].append((offset + i % each * length, length))
    assert ranks == Counter(counts)
    for members in sequences.values():
        members.sort()
        ends = np.cumsum([length for _, length in members])
        assert [at for at, _ in members] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert sorted(sequences) == list(range(len(sequences)))


def test_large_pieces_fill_as_few_sequences_as_any_pairing():
    # Lengths over a third: the fewest sequences follow from the greatest number of pairs that fit.
    rng = np.random.default_rng(3)
    for _ in range(100):
        lengths = rng.integers(8, 21, rng.integers(1, 9)).tolist()

        def fewest(left):
            if not left:
                return 0
            head, rest = left[0], left[1:]
            return 1 + min([fewest(rest)] + [fewest(rest[:i] + rest[i + 1:]) for i, x in enumerate(rest) if x + head <= 21])

        plan = packing.plan_packing(Counter(lengths), 21)
        assert len({s + i // each for _, _, n, s, each, _ in plan for i in range(n)}) == fewest(lengths)


def test_packed_sequences_hold_the_documents(spark, docs, rows, tmp_path):
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    packing.tokenized_pieces(docs, os.path.join(folder, packing.RANKS_FILE), 64).withColumn("ids_crc32", F.crc32("ids")).write.parquet(str(tmp_path / "p"))
    pieces = spark.read.parquet(str(tmp_path / "p"))
    placed = packing.place_pieces(pieces.drop("ids"), 64)
    sequences = {r["sequence_id"]: r for r in packing.packed_sequences(pieces, placed).collect()}
    assert all(len(r["ids"]) <= 64 * 4 for r in sequences.values())
    expected, found = Counter(), Counter()
    for i, text, *_ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        at = 0
        for piece in range(-(-len(ids) // 64)):
            n = (len(ids) - 1) % 64 + 1 if piece == 0 else 64
            expected[i, piece, at, ids[at : at + n].tobytes()] += 1
            at += n
    for r in placed.collect():
        held = bytes(sequences[r["sequence_id"]]["ids"])[4 * r["offset"] : 4 * (r["offset"] + r["length"])]
        assert zlib.crc32(held) == r["ids_crc32"]
        found[r["doc_id"], r["piece"], r["start"], held] += 1
    assert found == expected and sum(len(r["ids"]) for r in sequences.values()) == 4 * placed.agg(F.sum("length")).first()[0]


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def plain_tree(nodes, fanout):
    """The root over ``nodes`` and, for each, what lies left and right of its path."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, own):
            a = i // fanout * fanout
            path.append(("".join(nodes[a:i]), "".join(nodes[i + 1 : a + fanout])))
        nodes, own = [digest(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)], [i // fanout for i in own]
    return nodes[0], paths


@pytest.mark.parametrize("fanout, levels", [(2, 13), (2, 1), (3, 1)])
def test_manifest_equals_plain_trees(spark, fanout, levels):
    rng = np.random.default_rng(fanout)
    sizes = {None: 1, "": 2, "a": 23, "b": 9, "é": 5}
    leaves = [(g, int(i), digest(f"{g}{i}"), "x") for g, n in sizes.items() for i in rng.permutation(n)] + [("a", None, digest("n"), "x")]
    found = merkle.merkle_manifest(spark, spark.createDataFrame(leaves, "group string, doc_id long, leaf string, node string"), fanout, levels)
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    members = [sorted((r for r in leaves if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0)) for g in groups]
    trees = [plain_tree([r[2] for r in m], fanout) for m in members]
    root, above = plain_tree([t[0] for t in trees], fanout)
    expected = {(r[0], r[1]): (subroot, root, path + up) for m, (subroot, paths), up in zip(members, trees, above) for r, path in zip(m, paths)}
    assert {(r["group"], r["doc_id"]): (r["subroot"], r["root"], [tuple(p) for p in r["proof"]]) for r in found.collect()} == expected
    assert found.filter(merkle.fold("leaf", "proof") != F.col("root")).count() == 0


def test_manifest_notices_changed_documents(spark, docs, rows):
    found = merkle.verified_manifest(spark, docs).collect()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    assert Counter(r["leaf"] for r in found) == Counter(digest(*map(field, (i, s, lang, n, t))) for i, t, lang, s, n, *_ in rows)
    changed = {i for i, *_, n, _, _ in rows if i is not None and n is not None and zlib.crc32(str(i).encode()) % 7 == 0}
    assert changed and {r["doc_id"] for r in found if not r["verified"]} == changed


def test_no_documents_give_no_rows(spark, docs, tmp_path):
    none = docs.limit(0)
    assert filter_audit.audit_text_filters(none, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
    assert merkle.verified_manifest(spark, none).count() == 0
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS_FILE)
    assert packing.place_pieces(packing.tokenized_pieces(none, path).withColumn("ids_crc32", F.crc32("ids"))).count() == 0
