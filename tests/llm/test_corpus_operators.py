"""The corpus operators on small rows: against brute force, round trips and odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import time
import zlib

import pytest

from grantlens.llm import toxicity
from grantlens.llm.fingerprints import fingerprint_texts
from grantlens.llm.language import fit_language_filters, identify_language
from grantlens.llm.naming import find_copies, name_texts
from grantlens.llm.ngram_join import similar_documents
from grantlens.llm.packing import WordIds, pack_documents, pack_lengths
from grantlens.llm.pieces import decode_ids, encode_texts
from grantlens.llm.quality import fit_quality, grade_texts
from grantlens.llm.sharding import assign_shards, write_shards
from grantlens.llm.toxicity import fit_toxicity, score_toxicity
from grantlens.llm.url_reputation import filter_urls

WORDS = "river stone cloud garden window table silver morning paper winter bridge letter".split()
ODD_TEXTS = [None, "", " \n\t", "one", "Tabs\tand  spaces \n here ", "ends with spaces  ", "日本語 text é", "a " * 5000]


def frame(spark, texts, **columns):
    """Rows with ids from 1 up; the last one has no id, and ``score`` clashes with result columns."""
    rows = [(i + 1 if i < len(texts) - 1 else None, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)


def tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder with tokenizer files")
    return os.path.join(folder, name)


def sentences(seed, n, length=40):
    draw = random.Random(seed)
    return [" ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(length)) for _ in range(n)]


@pytest.mark.parametrize("options", [{}, {"block_sets": 2, "unlucky": 0.9}])
def test_similar_documents_match_brute_force(spark, options):
    texts = []
    for i, text in enumerate(sentences(1, 12)):   # copies edited at more and more places
        words = text.split()
        for edits in range(0, 6):
            texts.append(" ".join("new%d" % i if k % 13 == 5 and k // 13 < edits else w for k, w in enumerate(words)))
    texts += ["short text", "SHORT  text", "a b c d e f", "a b c d e f g", "a b c d e f g h i"] + ODD_TEXTS
    got = {r[0]: (r[1], r[2]) for r in similar_documents(frame(spark, texts), **options).collect()}

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets = {i + 1: shingles(t) for i, t in enumerate(texts[:-1])}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if sets[a] and sets[b] and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                    component[a] = component[b] = min(component[a], component[b])
        if all(component[component[i]] == component[i] for i in sets):
            break
    assert {i: g for i, g in got.items() if i} == {i: (len(s), component[i]) for i, s in sets.items()}
    assert got[None][1] is None


@pytest.mark.parametrize("block_bytes, hash_bits", [(16_384, 64), (7, 3)])
def test_names_are_equal_exactly_for_equal_texts(spark, block_bytes, hash_bits):
    texts = sentences(2, 6) + sentences(2, 6) + [t + "." for t in sentences(2, 3)] + ODD_TEXTS
    rows = name_texts(frame(spark, texts), block_bytes=block_bytes, hash_bits=hash_bits).collect()
    by_name, by_text = {}, {}
    for r in rows:
        by_name.setdefault((r["level"], r["name"]), set()).add(r["sha256"])
        by_text.setdefault(r["sha256"], set()).add((r["level"], r["name"]))
    assert len(rows) == len(texts)
    assert all(len(v) == 1 for v in [*by_name.values(), *by_text.values()])
    assert set(by_text) == {hashlib.sha256((t or "").encode()).hexdigest() for t in texts}


def test_largest_id_of_each_group_of_copies_stays(spark):
    rows = {r["doc_id"]: r for r in find_copies(frame(spark, ["a", "b", "a", None, "", "a", "z"])).collect()}
    assert [rows[i]["keep_id"] for i in (1, 2, 3, 4, 5, 6)] == [6, 2, 6, 5, 5, 6]
    assert rows[1]["group_size"] == 3 and rows[6]["kept"] and not rows[3]["kept"]
    assert find_copies(frame(spark, ["a"]).limit(0)).count() == 0


def test_packed_pieces_hold_all_tokens_once(spark):
    file = tokenizer("byte_bpe_50k.json")
    texts = sentences(3, 30, 60) + ODD_TEXTS
    words = WordIds(file)
    pieces = pack_documents(frame(spark, texts), file, capacity=256, with_ids=True).collect()
    sequences, found = {}, {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
        found.setdefault(p["doc_id"], []).append(p)
    for places in sequences.values():
        assert sum(n for _, n in places) <= 256
        assert [o for o, _ in sorted(places)] == [sum(n for _, n in sorted(places)[:i]) for i in range(len(places))]
    for i, text in enumerate(texts):
        own = sorted(found[i + 1 if i < len(texts) - 1 else None], key=lambda p: p["piece"])
        ids = [x for p in own for x in p["ids"]]
        assert ids == words.tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(p["length"] == 256 for p in own[1:])
        assert own[0]["ids_crc32"] == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in own[0]["ids"]))


def test_words_encode_as_whole_texts_do():
    words = WordIds(tokenizer("byte_bpe_50k.json"))
    for text in ["a  b", "a   b", " a", "a  ", "x\n y", "x \n y", "x\n \ny", "<|endoftext|> a", "it's 's", "12 34, !!", "end.\nNext"]:
        assert words.of_text(text) == words.encode(text), repr(text)


def test_large_pieces_are_paired(spark):
    import numpy as np
    bins, _ = pack_lengths(np.array([60, 60, 40, 40, 55, 45, 10, 5]), 100)
    assert len(set(bins)) == 4


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    file = tokenizer("piece_bpe_32k.model")
    texts = sentences(4, 5) + ["unbroken" * 40, "   ", "a  b   c"] + ODD_TEXTS
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=file)
    rows = decode_ids(encode_texts(frame(spark, texts), file, chunk_chars=23), file, text="back").collect()
    got = {r["doc_id"]: (list(r["ids"]), r["back"]) for r in rows}
    assert got == {(i + 1 if i < len(texts) - 1 else None): (library.encode(t or ""), t or "") for i, t in enumerate(texts)}


def test_shards_stay_within_the_limit(spark, tmp_path):
    texts = sentences(5, 80) + ["long" * 1000] + ODD_TEXTS
    rows = assign_shards(frame(spark, texts), limit_bytes=2000).collect()
    shards = {}
    for r in rows:
        shards.setdefault(r["shard"], []).append(r["bytes"])
    assert len(rows) == len(texts)
    assert all(sum(b) <= 2000 or len(b) == 1 for b in shards.values())
    back = write_shards(frame(spark, texts), str(tmp_path / "shards"), limit_bytes=2000)
    assert back.count() == len(texts)


def test_equal_and_nameless_rows_are_sharded_one_by_one(spark, tmp_path):
    rows = [(1, c * 50, 7) for c in "abcdefgh"] * 5 + [(None, "x" * 50, 7)] * 40
    table = spark.createDataFrame(rows, "doc_id long, text string, bytes int")
    sizes = assign_shards(table, limit_bytes=200).groupBy("shard").agg({"bytes": "sum"}).collect()
    assert sum(r[1] for r in sizes) == 50 * len(rows) and max(r[1] for r in sizes) <= 200
    back = write_shards(table, str(tmp_path / "shards"), limit_bytes=200)
    assert sorted(map(str, back.select(table.columns).collect())) == sorted(map(str, table.collect()))
    assert back.groupBy("shard").agg({"text": "count"}).agg({"count(text)": "max"}).first()[0] <= 4


def test_fingerprints_survive_shifts(spark):
    text, other = sentences(6, 2, 400)
    rows = spark.createDataFrame([(text, "new beginning " + text, other), (None, "", "x")], "text string, moved string, other string")
    first, empty = (r[0] for r in rows.select(fingerprint_texts(rows, "text", ("moved", "other"))).collect())
    assert first["moved_likeness"] > 0.9 and first["other_likeness"] < 0.1
    assert empty["fingerprint"] == "" and empty["moved_likeness"] == 1 and empty["other_likeness"] == 0


def test_languages_of_held_out_texts(spark):
    known = {"en": "the and of with this that from which", "de": "der und mit nicht eine schön über auch"}
    draw = random.Random(7)
    text = lambda lang, n: " ".join(draw.choice(known[lang].split()) for _ in range(n))
    rows = [(i, text(lang, 20), lang) for i, lang in enumerate(["en", "de"] * 20)]
    filters = fit_language_filters(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [text("en", 5), text("de", 5), None, "", "123 !", "x"]
    got = identify_language(frame(spark, texts), filters).orderBy(*["doc_id"]).collect()
    by_id = {r["doc_id"]: r for r in got}
    assert [by_id[i]["lang_pred"] for i in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in got)


def test_every_language_is_learned(spark):
    draw = random.Random(12)
    letters = [chr(0x4E00 + i) for i in range(70 * 4)]   # four letters of its own for each language
    text = lambda i: "".join(draw.choices(letters[4 * i:4 * i + 4], k=40))
    rows = [(i, text(i % 70), f"l{i % 70}") for i in range(70 * 6)]
    filters = fit_language_filters(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    got = identify_language(frame(spark, [text(i) for i in range(70)] + [""]), filters).where("doc_id is not null").collect()
    assert {r["doc_id"]: r["lang_pred"] for r in got} == {i + 1: f"l{i}" for i in range(70)}


def test_disguised_insults_are_found(spark):
    """The insults and the texts around them are made up for this test."""
    draw = random.Random(8)
    syllables = ["ta", "re", "mi", "lo", "vu", "ne", "sa", "ki"]
    clean = [" ".join("".join(draw.choices(syllables, k=3)) for _ in range(12)) for _ in range(180)]
    rows = [(i, t + (" idiot", " moron")[i % 2] * (i % 3 == 0)) for i, t in enumerate(clean)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in rows], "doc_id long, toxic int")
    model = fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels)
    texts = ["an idiot", "an 1d10t!", "i d i o t", "idiooot", "m0r0n", "river stone", None, "", "x"]
    got = {r["doc_id"]: r["score"] for r in score_toxicity(frame(spark, texts), model).collect()}
    assert all(got[i] >= 0.5 for i in range(1, 6)) and all(got[i] < 0.5 for i in (6, 7, 8, None))
    hidden = ["you are a m o r o n", "t a r e m i m o r o n", "idi" + "o" * 60 + "t", "idio+", "idiot!!",
              " ".join("taremi" * 8 + "1d10t"), "taremi-" * 8 + "m0r0n", "taremi!", " ".join("taremi" * 8), ""]
    got = {r["doc_id"]: r["score"] for r in score_toxicity(frame(spark, hidden), model).collect()}
    assert [i for i in range(1, 10) if got[i] >= 0.5] == [1, 2, 3, 4, 5, 6, 7]


def test_texts_with_common_words_are_all_learned_from(spark):
    """The insult and the texts around it are made up for this test."""
    draw = random.Random(10)
    rows = [(i, " ".join(draw.sample(WORDS, 8)) + " idiot" * (i % 8 == 0)) for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int")
    model = fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels)
    assert any(t.startswith("idio") for t in model.terms)


def test_terms_are_judged_by_their_share_among_all_labelled_texts(spark):
    """The insult and the texts around it are made up for this test."""
    draw = random.Random(11)
    # "kettle" is in 60 toxic and 90 clean texts, "idiot" in 60 toxic ones
    ends = [" kettle"] * 60 + [" idiot"] * 60 + [" kettle"] * 90 + [""] * 990
    rows = [(i, " ".join(draw.sample(WORDS, 9)) + end) for i, end in enumerate(ends)]
    labels = spark.createDataFrame([(i, int(i < 120)) for i, _ in rows], "doc_id long, toxic int")
    model = fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels, texts_per_label=120)
    assert {t[:4] for t in model.terms} == {"idio"}
    assert model.rest < 0.2


def test_grades_follow_the_ratings(spark):
    draw = random.Random(9)
    text = lambda grade: " ".join(draw.choice(WORDS) + "#!" * (draw.random() < (0.9, 0.4, 0)[grade]) for _ in range(30))
    rows = [(i, text(i % 3), i % 3) for i in range(150)]
    table = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = fit_quality(table.select("doc_id", "text"), table.select("doc_id", "grade"))
    got = {r["doc_id"]: r for r in grade_texts(frame(spark, [text(0), text(1), text(2), None, "x"]), model).collect()}
    assert got[1]["expected_grade"] < got[2]["expected_grade"] < got[3]["expected_grade"]
    assert got[3]["tail_probability"] > 0.5 and 0 <= got[4]["expected_grade"] <= 2


def test_hosts_with_bad_pages_are_blocked_unless_a_rule_says_otherwise(spark):
    urls = [f"http://Bad.example.com/a/{i}" for i in range(40)] + [f"https://good.example.com/b/{i}?q" for i in range(40)]
    urls += ["http://bad.example.com/ok/1", "https://x.good.example.com/b/no#f", None, "no scheme", "http://new.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([(i, int(i < 40)) for i in range(80)], "page_id long, bad int")
    rules = [("allow", "example.com/ok/"), ("block", "good.example.com/b/no")]
    got = {r["page_id"]: r for r in filter_urls(pages, outcomes, rules).collect()}
    assert [got[i]["verdict"] for i in (0, 40, 80, 81, 82, 83, 84)] == ["block", "allow", "allow", "block", "allow", "allow", "allow"]
    assert (got[0]["host"], got[0]["path"], got[80]["rule"], got[82]["host"]) == ("bad.example.com", "/a/0", "example.com/ok/", "")


def test_hosts_without_outcomes_are_judged_by_their_domain_or_suffix(spark):
    known = [(f"http://{h}{i}.{d}/", bad) for d, bad in (("worse.com", 1), ("fine.com", 0), ("one.biz", 1), ("two.biz", 1), ("ok.org", 0))
             for h in "abc" for i in range(10)]
    new = ["http://new.worse.com/", "http://new.fine.com/", "http://new.biz/", "http://new.org/", "http://new.net/"]
    pages = spark.createDataFrame(list(enumerate([u for u, _ in known] + new)), "page_id long, url string")
    outcomes = spark.createDataFrame([(i, bad) for i, (_, bad) in enumerate(known)], "page_id long, bad int")
    got = {r["page_id"] - len(known): r for r in filter_urls(pages, outcomes).collect()}
    assert [got[i]["verdict"] for i in range(5)] == ["block", "allow", "block", "allow", "allow"]
    assert got[4]["bad_share"] == pytest.approx(90.5 / 151)
    unknown = filter_urls(pages, outcomes.limit(0)).collect()
    assert len(unknown) == len(known) + 5 and {r["verdict"] for r in unknown} == {"allow"}


def test_empty_tables(spark):
    rows = frame(spark, ["a", "b"]).limit(0)
    assert similar_documents(rows).count() == 0
    assert assign_shards(rows).count() == 0


@pytest.mark.parametrize("text", ["name: " + "_" * 10 ** 6 + "date", "a" + "." * 10 ** 6 + "b", "a " + "- " * 10 ** 6 + "bb",
                                  "!.+" * 10 ** 5 + "b", "@" * 10 ** 6 + "b", "10" * 10 ** 5 + "x", "*" * 10 ** 6 + " x"])
def test_long_runs_of_signs_are_scored_in_time(text):
    model = toxicity.ToxicityModel({"idiot": 0.9}, 0.1, toxicity.CharacterModel({c: 5 for c in "^idot$"}, 50))
    began = time.process_time()
    assert "idiot" in toxicity._Readings(model).of(text + " i d i o t 1d1o7 idiot")
    toxicity._text_terms(text)
    assert time.process_time() - began < 10
