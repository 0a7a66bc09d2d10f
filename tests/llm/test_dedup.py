"""Near-duplicate groups and repeated passages against brute force."""

import random
from collections import Counter

import numpy as np

import corpus_pipeline
from ridelake.llm import simhash, span_dedup
from ridelake.llm.components import connected_components

WORDS = [f"w{i}" for i in range(400)]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + ("." if i % 6 == 5 else "") for i in range(n))


def brute_groups(marks):
    """Smallest id reachable over fingerprints within two bits."""
    ids, prints = [i for i, _ in marks], np.array([p for _, p in marks], np.int64).view(np.uint64)
    group = list(ids)
    changed = True
    while changed:
        changed = False
        for i in range(len(ids)):
            near = np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 2)
            least = min(group[j] for j in near)
            for j in near:
                if group[j] != least:
                    group[j], changed = least, True
    return dict(zip(ids, group))


def test_fuzzy_keys_join_all_fingerprints_within_two_bits():
    rng = np.random.default_rng(5)
    one = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    flips = [np.uint64(1) << rng.integers(0, 64, 3000, dtype=np.uint64) for _ in range(2)]
    keys = [set(zip(*(x.tolist() for x in simhash.fuzzy_keys(v)))) for v in (one, one ^ flips[0] ^ flips[1])]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(3000))


def test_groups_equal_brute_force(spark, docs_of):
    rng = random.Random(3)
    rows = [(i, prose(rng, 150)) for i in range(60)]
    for i in range(60, 140):  # copies with one word changed, and copies of these
        words = rng.choice(rows)[1].split()
        words[rng.randrange(len(words))] = "new"
        rows.append((i, " ".join(words)))
    rows += [(200, None), (201, ""), (202, " \n"), (203, "one"), (204, "ONE"), (205, rows[7][1])]
    found = simhash.near_duplicate_groups(docs_of(rows)).collect()
    assert [r["fingerprint"] for r in found if r["doc_id"] in (200, 201, 202)] == [0, 0, 0]
    expected = brute_groups([(r["doc_id"], r["fingerprint"]) for r in found])
    assert {r["doc_id"]: r["component"] for r in found} == expected
    assert len(set(expected.values())) < len(rows) - 20


def test_one_document_of_each_group_stays(docs_of):
    rng = random.Random(4)
    text, other = prose(rng, 100), prose(rng, 100)
    docs = docs_of([(5, text), (3, text), (3, text), (9, other), (None, other), (None, None)])
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == {3: 1, 9: 1, None: 2}
    assert simhash.one_per_group(docs_of([])).count() == 0


def test_different_texts_under_one_id_all_stay(docs_of):
    rng = random.Random(13)
    one, two, three = (prose(rng, 100) for _ in range(3))
    kept = simhash.one_per_group(docs_of([(3, one), (3, two), (3, two), (1, two), (7, one), (3, three)]))
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == sorted([(3, one), (1, two), (3, three)])


def test_leaks_are_removed_by_id_and_text(spark, docs_of, tmp_path):
    rng = random.Random(14)
    item, clean = prose(rng, 20), prose(rng, 60)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = docs_of([(None, f"{clean} {item}"), (None, clean), (5, f"{item} {clean}"), (5, clean)])
    kept = corpus_pipeline.remove_benchmark_leaks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {(r["doc_id"], r["text"]) for r in kept.collect()} == {(None, clean), (5, clean)}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]}


def test_repeated_passages_go_from_all_but_the_first_document(docs_of):
    rng = random.Random(6)
    passage = prose(rng, 60)
    texts = {i: f"{prose(rng, 40)} {passage} {prose(rng, 40)}" if i % 3 == 0 else prose(rng, 90) for i in range(12)}
    docs = docs_of([*texts.items(), (50, None), (51, ""), (None, prose(rng, 30))])
    found = {r["doc_id"]: r for r in span_dedup.remove_repeated_spans(docs).collect()}
    assert len(found) == 15 and found[50]["clean_text"] is None and found[51]["clean_text"] == ""
    inner = passage.split(". ", 1)[1].rsplit(". ", 1)[0]  # the outer sentences run into the text around
    for i, text in texts.items():
        if i % 3 or i == 0:
            assert found[i]["clean_text"] == text and not found[i]["removed"]
        else:
            assert inner not in found[i]["clean_text"]
            gone = sum(s["end"] - s["start"] for s in found[i]["removed"])
            assert len(inner) <= gone <= len(passage) + 2


def test_runs_are_equal_exactly_when_their_sentences_are():
    rng = random.Random(8)
    texts = [" ".join(rng.choice(["a b c d e f.", "g h i j k l m.", "n o p q r s t u.", "v."]) for _ in range(40)) for _ in range(20)]
    by_hash, by_text = {}, {}
    for text in texts:
        bounds = span_dedup.sentence_bounds(text)
        for start, end, key in zip(*span_dedup.sentence_runs(text, bounds)):
            run = text[bounds[start] : bounds[end]].strip()
            assert len(run.split()) >= span_dedup.MIN_WORDS and end - start >= span_dedup.MIN_SENTENCES
            assert by_hash.setdefault(int(key), run) == run and by_text.setdefault(run, int(key)) == int(key)


def test_a_long_sentence_repeats_on_its_own_or_in_part(docs_of):
    rng = random.Random(10)
    plain = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    sentence = plain(60)
    whole = f"{prose(rng, 30)} {sentence}. {prose(rng, 30)}"
    docs = docs_of([(1, whole), (2, f"{prose(rng, 30)} {sentence}. {prose(rng, 30)}"), (3, f"{plain(40)} {sentence} {plain(40)}")])
    found = {r["doc_id"]: r["clean_text"] for r in span_dedup.remove_repeated_spans(docs).collect()}
    assert found[1] == whole and sentence[:20] not in found[2] and sentence[-20:] not in found[2]
    assert " ".join(sentence.split()[25:35]) not in found[3]


def test_fifty_shared_words_hold_a_common_run_wherever_they_are_pasted():
    rng = random.Random(11)

    def text(n, every):
        """Words with a mark behind one in ``every``."""
        return [rng.choice(WORDS) + (rng.choice(".,") if rng.random() * every < 1 else "") for _ in range(n)]

    for i in range(1500):
        every = (4, 8, 17, 60, 10**9)[i % 5]
        passage = text(50, every)
        runs = []
        for _ in range(2):
            whole = " ".join(text(rng.randrange(40), every) + passage + text(rng.randrange(40), every))
            runs.append(set(span_dedup.sentence_runs(whole, span_dedup.sentence_bounds(whole))[2].tolist()))
        assert runs[0] & runs[1], passage


def test_documents_of_which_nothing_is_left_are_dropped(docs_of):
    text = prose(random.Random(9), 18)
    kept = span_dedup.without_repeats(docs_of([(1, text), (2, text), (3, ""), (4, None)]))
    assert sorted(r["doc_id"] for r in kept.collect() if r["text"] is not None) == [1, 3]


def brute_removal(rows):
    """Each text without the sentences of every run that an earlier document, or the same one, has before."""
    least, removed = {}, {}
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is not None, rows[i][0] or 0))
    for i in order:
        starts, _, runs = span_dedup.sentence_runs(rows[i][1], span_dedup.sentence_bounds(rows[i][1]))
        for start, run in zip(starts.tolist(), runs.tolist()):
            if least.setdefault(run, (i, start)) != (i, start):
                removed.setdefault(i, []).append(start)
    return {row[0]: span_dedup.without_sentences(row[1], removed.get(i, []))[0] for i, row in enumerate(rows)}


def test_removal_equals_brute_force_with_a_very_common_passage(spark, docs_of):
    rng = random.Random(15)
    common, rare = prose(rng, 60), [prose(rng, 50) for _ in range(5)]
    rows = [(None, f"{common} {prose(rng, 20)}")]
    rows += [(i, f"{prose(rng, 20)} {common if i % 3 else rng.choice(rare)} {prose(rng, 20)}") for i in range(300)]
    rows += [(300, f"{rare[0]} {rare[0]} {common}"), (301, " ".join(prose(rng, 40) for _ in range(1000)) + common), (302, "")]
    rng.shuffle(rows)
    expected = brute_removal(rows)
    for parts in (1, 7):
        found = span_dedup.remove_repeated_spans(docs_of(rows).repartition(parts)).collect()
        assert {r["doc_id"]: r["clean_text"] for r in found} == expected
    assert span_dedup.remove_repeated_spans(docs_of([])).count() == 0


def test_a_very_common_run_is_spread_over_many_keys(docs_of):
    passage = prose(random.Random(16), 40)
    docs = docs_of([(i, passage) for i in range(2000)]).coalesce(1).select("doc_id", "text")
    runs = docs.mapInArrow(lambda batches: span_dedup._runs(batches, 2, 15), "run long, id long, place long, later boolean")
    assert max(r["count"] for r in runs.groupBy("run").count().collect()) < 10


def test_passages_without_spaces_are_removed(docs_of):
    rng = random.Random(17)
    chinese = lambda n: "".join(chr(rng.randrange(0x4E00, 0x9000)) + ("。" if i % 17 == 16 else "") for i in range(n))  # random characters, made up
    passage = chinese(90)
    docs = docs_of([(1, chinese(50) + passage + chinese(50)), (2, chinese(44) + passage + chinese(70)), (3, chinese(200))])
    found = {r["doc_id"]: r for r in span_dedup.remove_repeated_spans(docs).collect()}
    assert not found[1]["removed"] and not found[3]["removed"]
    assert passage[30:-30] not in found[2]["clean_text"] and len(found[2]["clean_text"]) < 44 + 70 + 50
