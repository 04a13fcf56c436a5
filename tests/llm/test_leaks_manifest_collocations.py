"""Benchmark passages, the Merkle manifest and collocations against brute force on small rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from grantlens.llm import collocations, decontamination
from grantlens.llm.decontamination import find_leaks, remove_leaks
from grantlens.llm.manifest import prove_rows, row_digest

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD_TEXTS = [None, "", " \n\t", "one", "Éa É-b", "." * 300_000 + "a", "a " * 30_000]


def prose(seed, n, vocabulary=30):
    draw = random.Random(seed)
    return " ".join(f"W{draw.randrange(vocabulary)}" + draw.choice(["", "", ",", ".\n"]) for _ in range(n))


def documents(spark, texts, langs=("en", "de", None)):
    """Rows with repeated and missing ids; the other columns clash with names of results."""
    rows = [(None if i == 3 else i // 2 if i < 4 else i, t, langs[i % len(langs)], i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int, items string").repartition(3)


def leaks_by_hand(texts, items, window=10):
    words = lambda t: WORD.findall((t or "").translate(ASCII_LOWER))
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        n = min(window, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[i:i + n])].add(str(item))
    found = []
    for text in texts:
        w, hit, names = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    names |= windows[tuple(w[i:i + n])]
        found.append((len(w), len(hit), sorted(names)))
    return found


@pytest.mark.parametrize("most", [500_000, 40])
@pytest.mark.parametrize("short", [[], [(8, "w1 w2"), (9, "One!"), (10, None), (11, "?")]])
def test_leaks_match_brute_force(spark, monkeypatch, short, most):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", most)
    items = [(i, prose(100 + i, 25, 1000)) for i in range(6)] + [(0, prose(100, 25, 1000))] + short
    texts = [prose(i, 60) for i in range(4)] + ODD_TEXTS
    texts += [prose(7, 20) + " ! " + text.upper()[5 * i:] + " " + prose(8, 5) for i, (_, text) in enumerate(items[:6])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((r.n_words, r.n_hit, r["items"]) for r in find_leaks(documents(spark, texts), benchmark).collect())
    assert got == sorted(leaks_by_hand(texts, items))


def test_removing_leaks_keeps_the_rest(spark):
    item = prose(5, 15, 1000)
    texts = ["Before, it... " + item + "! After it: all; the rest stays here as it was, word for word.", item, "clean -- text ", None]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = documents(spark, texts)
    kept = remove_leaks(rows, benchmark, drop_share=0.6)
    assert kept.columns == rows.columns
    assert {r.text for r in kept.collect()} == {
        "Before, it" + re.search(r"\W*$", item)[0] + "! After it: all; the rest stays here as it was, word for word.", "clean -- text ", None}


def test_leaks_of_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(documents(spark, ["some text"]), none).first().n_hit == 0
    assert find_leaks(documents(spark, ["some text"]).limit(0), none).count() == 0


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_by_hand(nodes):
    """The last node, and for each first one its runs and its places in them."""
    below, ways = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for slot, i in enumerate(run):
                for leaf in below[i]:
                    ways[leaf].append(([nodes[j] for j in run], slot))
        nodes, below = [digest(*(nodes[j] for j in run)) for run in runs], [sum((below[j] for j in run), []) for run in runs]
    return nodes[0], ways


@pytest.mark.parametrize("sizes", [{"b": 1}, {None: 3, "a": 9, "z": 4200, "é": 70}])
def test_manifest_matches_trees_by_hand(spark, sizes):
    rows = [(10 ** 17 + i, lang, f"{lang} {i}", None if i % 7 else "x") for lang, n in sizes.items() for i in range(n)]
    leaf = lambda r, text: digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], text, r[3])))
    changed = lambda r: r[2].upper() if r[0] % 5 == 0 else r[2]
    roots, ways = zip(*(tree_by_hand([leaf(r, r[2]) for r in rows if r[1] == lang]) for lang in sizes))
    root, above = tree_by_hand(list(roots))
    want = set()
    for k, lang in enumerate(sizes):
        for r, way in zip([r for r in rows if r[1] == lang], ways[k]):
            folded = leaf(r, changed(r))
            for run, slot in way + above[k]:
                folded = digest(*run[:slot], folded, *run[slot + 1:])
            siblings = [x for run, slot in way + above[k] for x in run[:slot] + run[slot + 1:]]
            want.add((r[0], leaf(r, r[2]), roots[k], root, digest(*siblings), folded, folded == root))
    frame = spark.createDataFrame(rows, "digest long, tree string, text string, place string").repartition(5)
    frame = frame.selectExpr("*", "if(digest % 5 = 0, upper(text), text) as copy")
    got = prove_rows(frame, row_digest("digest", "text", "place"), "tree", "digest", row_digest("digest", "copy", "place"))
    assert {tuple(r) for r in got.collect()} == want


def test_manifest_of_repeated_missing_and_no_rows(spark):
    rows = documents(spark, ODD_TEXTS + ODD_TEXTS)
    got = prove_rows(rows, row_digest("doc_id", "text"), "lang", "doc_id").collect()
    assert len(got) == 2 * len(ODD_TEXTS) and all(r.verified for r in got) and len({r.root for r in got}) == 1
    assert prove_rows(rows.limit(0), row_digest("doc_id"), "lang", "doc_id").count() == 0


def collocations_by_hand(rows, least, top):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(k))))
    found = set()
    for lang, f in counts.items():
        explained = {part for p, a in f.items() if len(p) == 3 and a >= least for part in (p[:2], p[1:]) if 2 * a >= f[part]}
        scored = []
        for p, a in f.items():
            if len(p) > 1 and a >= least and p not in explained:
                score, _, l, r = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        found |= {(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)}
    return found


@pytest.mark.parametrize("settings", [{}, {"RANGE_BYTES": 2000, "CUTS_TRIED": 3}, {"TASK_WORDS": 500, "CHUNK_BYTES": 50, "LABEL_BITS": 3}])
def test_collocations_match_brute_force(spark, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(collocations, name, value)
    draw = random.Random(1)
    texts = [" ".join(draw.choice(["the", "the", "new York city", "é à", f"w{draw.randrange(40)}"]) + draw.choice(["", "", ";", "\t"])
                      for _ in range(150)) for _ in range(30)] + ODD_TEXTS[:5] + ["a " * 3000, "." * 1000 + "b"]
    rows = documents(spark, texts)
    got = collocations.mine_collocations(rows, least_count=4, top=60)
    assert {tuple(r) for r in got.collect()} == collocations_by_hand([(r.lang, r.text) for r in rows.collect()], 4, 60)
    assert collocations.mine_collocations(rows.limit(0)).count() == 0


def test_gathering_leaks_leaves_the_words_behind(spark):
    """Only places and counts are gathered by document, or a task would hold all words of its documents."""
    docs = spark.createDataFrame([(1, "a b c"), (2, "d e f")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "b c")], "item_id string, text string")
    found = find_leaks(docs, items)
    assert [(r.doc_id, r.n_hit) for r in found.orderBy("doc_id").collect()] == [(1, 2), (2, 0)]
    gathered = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in line]
    assert gathered and not any(re.search(r"\b_words", line) for line in gathered)
