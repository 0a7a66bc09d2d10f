"""Rules, scans, models and packing against plain versions of the same definitions."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from ridelake.llm import decontaminate, language_id, license_scan, line_rules, packing, subword_lm, toxicity

ODD_TEXTS = ["", None, " \n\t", "a", "A b c", "x " * 3000, "1 2 3 4 5 6 7 8 9 10 11", "line\nline\n\nline", "Ünï©ode ’t was 中文。", "ab" * 20000, "*** $$$ %%%"]


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def blank_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def some_docs(spark, tables, docs_of):
    texts = [r["text"] for r in spark.read.parquet(f"{tables}/documents.parquet").select("text").collect()]
    return docs_of(list(enumerate(texts + ODD_TEXTS + texts[:3])))


def test_quality_counts(some_docs):
    found = {r["doc_id"]: r for r in line_rules.judge_documents(some_docs).collect()}
    for row in some_docs.collect():
        text, words = row["text"] or "", blank_words(row["text"])
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often, covered = Counter(windows), set()
        for i, window in enumerate(windows):
            if often[window] > 1:
                covered |= set(range(i, i + 5))
        lines = [x for x in text.split("\n") if blank_words(x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), len(words) < 10 or 100 * len(covered) > 20 * len(words))
        got = found[row["doc_id"]]
        assert tuple(got)[1:7] == expected
        assert not (got["base_failed"] and got["kept"])


def test_failing_lines_go_and_prose_stays(docs_of):
    prose = "The river rose during the night, and by morning the lower road was gone."
    page = f"Home | News | Sport | Weather | Jobs | Login | Help | Shop\n{prose}\n{prose[::-1]}.\nWe use cookies."
    menu = "Home | News | Sport | Weather | Jobs | Login | Help | Shop\n" * 3 + "Read on."
    found = {r["doc_id"]: r["text"] for r in line_rules.keep_good(docs_of([(1, page), (2, menu), (3, None), (4, prose)])).collect()}
    assert found == {1: f"{prose}\n{prose[::-1]}.", 4: prose}


def test_licenses_equal_a_search_word_by_word(some_docs, docs_of):
    # Made up for the test: notices with separators, cases and spellings that vary.
    extra = ["MIT-License; mit license MIT LICENSE", "permit license", "the GNU Général public license", "Licensd under teh Apache License, Version 2.0", "Released under thee MIT Licence"]
    docs = some_docs.unionByName(docs_of([(9000 + i, t) for i, t in enumerate(extra)]))
    found = {r["doc_id"]: r for r in license_scan.find_notices(docs).collect()}
    for row in docs.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(row["text"]))
        places = sorted((label, i) for phrase, label in license_scan.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split())
        got = found[row["doc_id"]]
        assert got["n_words"] == len(words) and sorted((p["label"], p["word"]) for p in got["phrases"]) == places
    assert [n["label"] for n in found[9003]["notices"]] == ["apache"] and found[9003]["notices"][0]["errors"] == 3
    assert [(n["label"], n["first_word"], n["last_word"]) for n in found[9004]["notices"]] == [("mit", 0, 4)]


def test_every_seed_split_leaves_one_piece_whole():
    for notice in license_scan.NOTICES:
        parts = license_scan.seeds(notice)
        assert "".join(seed for _, seed in parts) == notice and len(parts) == len(notice) // license_scan.CHARACTERS_PER_ERROR + 1


def test_languages_of_held_out_texts(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = language_id.fit(docs.where("doc_id % 4 <> 0"))
    found = language_id.identify(docs.where("doc_id % 4 = 0"), model).join(docs.select("doc_id", "lang", "n_chars"), "doc_id").where("n_chars > 40").collect()
    assert sum(r["language"] == r["lang"] for r in found) >= 0.95 * len(found)


def test_language_of_odd_texts(spark, docs_of):
    rows = [(1, "the house and the garden", "en"), (2, "das Haus und der Garten", "de"), (3, None, "de"), (4, "12 34", "en"), (5, "lost", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language_id.identify(docs, language_id.fit(docs)).collect()}
    assert [found[i]["language"] for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found.values()) and found[5]["language"] in ("en", "de")
    empty = language_id.fit(docs.where("false"))
    assert {r["language"] for r in language_id.identify(docs, empty).collect()} == {"und"}


def test_packing_returns_every_token_once(some_docs, tokenizers):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/word_bpe_49k.json"
    pieces = packing.pack_documents(some_docs, path, step_tokens=8192).collect()
    whole = Tokenizer.from_file(path)
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    for row in some_docs.collect():
        ids = b"".join(bytes(p["ids"]) for p in sorted(by_doc[row["doc_id"]], key=lambda p: p["start"]))
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(row["text"] or "", add_special_tokens=False).ids + [2]
    rests, steps = 0, Counter()
    for sequence in by_sequence.values():
        filled = 0
        for p in sorted(sequence, key=lambda p: p["offset"]):
            assert p["offset"] == filled
            filled += p["length"]
        size = sequence[0]["context_size"]
        steps[sequence[0]["step_id"]] += size
        rests += filled != size
        assert filled == size or size == 4096 and filled < 512
    assert rests <= some_docs.rdd.getNumPartitions() and max(steps.values()) <= 8192
    assert packing.pack_documents(some_docs.where("false"), path).count() == 0


def index_of(spark, items):
    return decontaminate.build_index(items, decontaminate.item_statistics(spark.createDataFrame(items, "item long, question string, answer string")))


def test_dividing_the_benchmark_changes_no_result(spark, docs_of, monkeypatch):
    rng = random.Random(6)
    items = [(i, " ".join(rng.choices([f"w{k}" for k in range(300)], k=rng.randint(8, 40)))) for i in range(120)] + [(200, None), (201, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = docs_of([(i, " ".join(w if rng.random() > 0.1 else "x" for w in (items[i][1] + " and " + items[i + 60][1]).split())) for i in range(60)] + [(99, None)])
    search = lambda: sorted((*r[:2], *(round(x, 9) for x in r[2:])) for r in decontaminate.find_benchmark_items(docs, benchmark).collect())
    whole = search()
    monkeypatch.setattr(decontaminate, "INDEX_ITEMS", 25)
    assert search() == whole and len(whole) > 80
    assert decontaminate.find_benchmark_items(docs, benchmark.limit(0)).collect() == decontaminate.find_benchmark_items(docs.limit(0), benchmark).collect() == []


def test_benchmark_search_equals_scoring_every_item(spark):
    rng = random.Random(2)
    words = [f"w{int(rng.paretovariate(0.6)) % 500}" for _ in range(20000)]
    items = [(i, " ".join(words[i * 30 : i * 30 + 12 + i % 25]), None) for i in range(150)]
    index = index_of(spark, items)
    texts = [" ".join(rng.choices(words, k=rng.randrange(400))) for _ in range(60)]
    for i in range(0, 60, 2):  # put an item with some words changed into every other text
        item = [w if rng.random() > 0.15 else "other" for w in items[i][1].split()]
        texts[i] += " " + " ".join(item) + " " + texts[i - 1]
    for text in texts:
        found = {hit[0]: hit[1] for hit in decontaminate.search_text(text, index, 0.5, 0.3)}
        tokens, expected = decontaminate.words_of(text), {}
        for start in range(0, len(tokens), index.passage_words):
            passage = tokens[start : start + 2 * index.passage_words]
            terms = {index.terms[w] for w in passage if w in index.terms}
            triples = decontaminate._triples(passage)
            for i in range(len(index.ids)):
                score = sum(index.weights[p] for t in terms for p in range(index.first[t], index.first[t + 1]) if index.items[p] == i)
                if score >= 0.5 - 1e-9 and all(len(part & triples) >= 0.3 * len(part) for part in index.parts[i]):
                    expected[index.ids[i]] = max(expected.get(index.ids[i], 0), min(score, 1))
        assert found == pytest.approx(expected)


def test_a_short_item_is_found_with_any_one_word_changed(spark):
    rng = random.Random(12)
    items = [[f"w{rng.randrange(500)}" for _ in range(15)] for _ in range(40)]
    index = index_of(spark, [(i, " ".join(item), None) for i, item in enumerate(items)])
    for i, item in enumerate(items):
        for place in range(15):
            text = ["before"] * 20 + item[:place] + ["changed"] + item[place + 1 :] + ["after"] * 20
            assert [hit[0] for hit in decontaminate.search_text(" ".join(text), index)] == [i]


def test_benchmark_items_in_documents(spark, docs_of):
    question, answer = "which metal is liquid at room temperature and was once used in many thermometers", "it is mercury also called quicksilver"
    items = spark.createDataFrame([(1, question, answer), (2, None, None), (3, "", "")], "item_id long, question string, answer string")
    filler = "nothing of note happened on that day in the small town by the sea"
    docs = docs_of([(1, f"{filler}. {question.upper()}? {answer}! {filler}"), (2, f"{question} {filler}"), (3, None), (4, "")])
    found = decontaminate.find_benchmark_items(docs, items, question_col="question", answer_col="answer", threshold=0.4)
    assert [(r["doc_id"], r["item_id"]) for r in found.collect()] == [(1, 1)]
    assert decontaminate.find_benchmark_items(docs, items.where("false"), question_col="question", answer_col="answer").count() == 0


def test_word_model_equals_its_formula(some_docs, tokenizers, monkeypatch):
    monkeypatch.setattr(subword_lm, "FREQUENT_WORDS", 50)  # so that most words take the join
    training = some_docs.where("doc_id % 5 <> 0")
    tokens = lambda text: [*blank_words(lower(text)), "\n"]
    counts = Counter(t for r in training.collect() for t in tokens(r["text"]))
    total = sum(counts.values())
    found = {r["doc_id"]: r for r in subword_lm.score_documents(some_docs, training, f"{tokenizers}/piece_bpe_32k.model").collect()}
    for row in some_docs.collect():
        own, got = tokens(row["text"]), found[row["doc_id"]]
        assert (got["n_tokens"], got["n_known"], got["train_tokens"]) == (len(own), sum(t in counts for t in own), total)
        assert got["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))
        assert got["score"] < 0


def test_lattice_sums_over_all_segmentations(tokenizers):
    path = f"{tokenizers}/piece_bpe_32k.model"
    lattice = subword_lm.Lattice(path, {i: zlib.crc32(b"%d" % i) % 1000 for i in range(-1, 32000)})

    def total(text):
        if not text:
            return 1.0
        spelt = math.exp(sum(lattice.bytes[b] for b in text[0].encode()))
        return spelt * total(text[1:]) + sum(math.exp(lattice.subwords[text[:n]]) * total(text[n:]) for n in range(1, len(text) + 1) if text[:n] in lattice.subwords)

    words = ["a", "the", "weather", "größe", "中文", "x1_y"]
    expected = [math.log(total(subword_lm.WORD_START + word)) for word in words]
    assert lattice.log_probabilities([w.encode() for w in words]).tolist() == pytest.approx(expected)
    assert np.isfinite(lattice.log_probabilities([b"ab" * 20000, b"\xff"])).all()


def test_scoring_prefers_text_like_what_was_learnt(docs_of, tokenizers):
    learnt = docs_of([(i, "the cat sat on the mat and the dog ran") for i in range(20)])
    texts = docs_of([(1, "the dog sat on the mat"), (2, "xq zvk jjw pfh qqx kzz"), (None, None)])
    found = {r["doc_id"]: r["score"] for r in subword_lm.score_documents(texts, learnt, f"{tokenizers}/piece_bpe_32k.model").collect()}
    assert found[1] > found[2] + 5 and found[None] > found[1]


def test_toxic_texts_are_told_from_others(docs_of):
    # Made up for the test: nonsense words, some of which only occur in texts labelled as toxic.
    rng = random.Random(4)
    plain, bad = [f"w{i}" for i in range(500)], ["grobnik", "Zlurt", "vexel"]

    def text(toxic):
        words = rng.choices(plain, k=rng.randint(5, 120))
        return " ".join(words[:3] + [rng.choice(bad)] * toxic + words[3:])

    texts = [(text(i % 5 == 0), int(i % 5 == 0)) for i in range(900)]
    odd = [(None, 1), ("", 0), ("zlurt " + "w1 " * 400_000, 1), ("w1 " * 400_000 + "w2, vexel!", 1), ("w3 " * 900_000, 0), ("x" * 3_000_000, 0)]
    labelled = docs_of([(i, t) for i, (t, _) in enumerate(texts[:700])]).join(docs_of([]).sparkSession.createDataFrame(list(enumerate(y for _, y in texts[:700])), "doc_id long, toxic int"), "doc_id")
    model = toxicity.fit(labelled)
    assert 0 < len(model.features) < 40
    held_out = texts[700:] + odd[2:] + texts[700:710]
    found = {r["doc_id"]: r["score"] for r in toxicity.score(docs_of(list(enumerate(t for t, _ in held_out + odd[:2]))), model).collect()}
    assert all((found[i] >= 0.5) == bool(label) for i, (_, label) in enumerate(held_out))
    assert found[len(held_out)] == found[len(held_out) + 1] < 0.5
    assert toxicity.score(docs_of([]), model).collect() == []
    assert toxicity.score(docs_of([(1, "zlurt")]), toxicity.fit(labelled.limit(0))).first()["score"] < 1e-9


def test_toxicity_features_equal_those_of_each_word():
    texts = ["Ab, ab cd-EF ab", "", "é1 é1 é1 x"]
    owner, feature = toxicity.text_features(texts)
    expected = []
    for t in texts:
        words = re.findall(r"\w+", t.lower())
        expected.append(len(set(words)) + len(set(zip(words, words[1:]))) + len(set(zip(words, words[2:]))))
    assert np.bincount(owner, minlength=3).tolist() == expected
    alone = {w: set(toxicity.text_features([w])[1]) for w in ("ab", "cd", "é1", "x")}
    assert alone["ab"] | alone["cd"] <= set(feature[owner == 0]) and alone["é1"] | alone["x"] <= set(feature[owner == 2])
