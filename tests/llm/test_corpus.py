"""Corpus operators on small made-up rows and against brute-force versions."""

import hashlib
import math
import re
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from probesift.llm import (decontaminate, fingerprints, language_model, licenses, mixing, neardup, personal, quality, secrets,
                           tables, toxicity)
from probesift.llm.words import mix

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, score double"
WORDS = [f"{a}{b}{c}" for a in "bdfg" for b in "aeiou" for c in ("n", "r", "st")]


def prose(seed, n=40):
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS, n))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and blank texts, a very long text, a text without spaces, and repeated rows."""
    texts = [None, "", " \n\t ", prose(1), prose(1), prose(1) + " ben", prose(2, 60_000), "x" * 50_000, "Ünï cödé 漢字 " * 30, "one two three"]
    rows = [(i, t, None if i % 3 else "web", "en", len(t or ""), 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, prose(3), None, None, None, None)], SCHEMA)


def test_every_operator_returns_each_odd_row(spark, odd):
    n = odd.count()
    labels = spark.createDataFrame([(3, 1, 0), (5, 0, 1), (None, 1, 1), (6, None, None)], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, None), (2, ""), (None, prose(1)), (3, prose(9))], "item_id long, text string")
    assert neardup.near_duplicates(odd).count() == n
    assert decontaminate.contamination(odd, benchmark).where("not contaminated").count() == n
    assert toxicity.toxicity(odd, labels).where("score between 0 and 1").count() == n
    assert quality.quality(odd, labels).where("score between 0 and 1").count() == n
    assert language_model.language_model_scores(odd, odd).where("score <= 0 and n_known = n_tokens").count() == n
    assert secrets.find_secrets(odd).where("size(secret_spans) = 0").count() == n
    assert personal.personal_data(odd).where("size(spans) = 0").count() == n
    assert fingerprints.edit_sensitivity(odd).where("near_edited between 0 and 1 and near_next between 0 and 1").count() == n
    assert licenses.licenses(odd, spark.createDataFrame(licenses.KNOWN, "license_id string, text string")).count() == 0
    assert mixing.mixed(odd).where("probability <= 1").count() > 0


def test_empty_tables(spark, odd):
    none = odd.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (neardup.near_duplicates(none), decontaminate.contamination(none, benchmark), toxicity.toxicity(none, labels), quality.quality(none, labels),
                   language_model.language_model_scores(none, none), secrets.find_secrets(none), personal.personal_data(none), fingerprints.edit_sensitivity(none),
                   mixing.mixed(none)):
        assert result.count() == 0


def test_near_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(0)
    texts = []
    for group in range(12):
        base = prose(100 + group, 60).split()
        for _ in range(group + 1):
            copy = list(base)
            for at in rng.integers(0, 60, rng.integers(0, 5)):
                copy[at] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts)]
    least = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 80 * len(a | b):
                    least[i] = min(least[i], least[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in neardup.near_duplicates(docs).collect()}
    assert got == dict(enumerate(least))


def test_large_group_of_edited_copies_matches_all_pairs(spark):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(3000)]
    base, texts = list(rng.choice(words, 250)), []
    for i in range(240):
        copy = list(base)
        for at in rng.integers(0, 240, rng.integers(2, 13)):
            copy[at : at + rng.integers(0, 3)] = rng.choice(words, rng.integers(0, 3))
        texts.append(copy)
        if i % 6 == 0:
            texts.append([*copy[:-3], *rng.choice(words, int(rng.integers(1, 40)))])
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in texts]
    least = list(range(len(sets)))
    near = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 80 * len(a | b)]
    before = None
    while before != least:
        before = list(least)
        for i, j in near:
            least[i] = least[j] = min(least[i], least[j])
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    assert 20 < len(set(least)) < 200
    assert {r.doc_id: r.component_id for r in neardup.near_duplicates(docs).collect()} == dict(enumerate(least))


def test_near_duplicates_are_dropped_row_by_row(spark):
    text, other = prose(1), prose(2)
    rows = [(None, text, 1), (None, text + " ben", 2), (None, other, 3), (5, prose(3), 4), (5, text, 5), (6, "", 6), (6, None, 7), (None, "", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row long")
    kept = [r.row for r in neardup.drop_near_duplicates(docs).collect()]
    assert sorted(set(kept) - {1, 2, 5}) == [3, 4, 6, 7, 8] and len(kept) == 6
    assert neardup.drop_near_duplicates(docs.limit(0)).count() == 0


def test_benchmark_passages_are_found_with_their_places(spark):
    item = prose(7, 14)
    docs = spark.createDataFrame([(1, f"ben {item} dun"), (2, item.upper().replace(" ", ", ")), (3, " ".join(item.split()[:9])), (4, "short item")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, item), (6, "short item")], "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.contamination(docs, benchmark).collect()}
    assert [(got[i].n_words, got[i].n_hit, got[i].n_items) for i in (1, 2, 3, 4)] == [(16, 14, 1), (14, 14, 1), (9, 0, 0), (2, 2, 1)]
    assert got[1].matches[0].asDict() == {"item_id": "5", "doc_word": 1, "item_word": 0, "n_words": 14}
    assert got[1].items_sha256 == hashlib.sha256(b"5").hexdigest()
    assert [r.doc_id for r in decontaminate.remove_contaminated(docs, benchmark).collect()] == [3]


def test_benchmark_blocks_give_the_same_result(spark, monkeypatch):
    docs = spark.createDataFrame([(i, prose(i)) for i in range(20)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(prose(i).split()[5:25])) for i in range(0, 20, 2)], "item_id long, text string")
    whole = sorted(decontaminate.contamination(docs, benchmark).drop("matches").collect())
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 300)
    assert sorted(decontaminate.contamination(docs, benchmark).drop("matches").collect()) == whole


def test_single_word_score_is_exact(spark):
    texts = [prose(i, 30) for i in range(20)]
    docs = spark.createDataFrame([*enumerate(texts), (99, "Ben unseen")], "doc_id long, text string")
    count = Counter(w for t in texts for w in [*t.split(), "\n"])
    total, distinct = sum(count.values()), len(count)
    for r in language_model.language_model_scores(docs, docs.where("doc_id < 99")).collect():
        words = [*("ben unseen" if r.doc_id == 99 else texts[r.doc_id]).split(), "\n"]
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in count for w in words), total)


def test_every_repeated_bigram_is_in_the_language_model(spark, monkeypatch):
    docs = spark.createDataFrame([*((i, prose(i, 1000)) for i in range(300)), (900, "zorb blatt"), (901, "zorb blatt")], "doc_id long, text string")
    some = docs.where("doc_id < 20 or doc_id >= 900")
    whole = {r.doc_id: r for r in language_model.language_model_scores(some, docs).collect()}
    assert whole[900].score - whole[900].base_score > 4
    monkeypatch.setattr(language_model, "BLOCK_BIGRAMS", 1500)
    monkeypatch.setattr(language_model, "WORD_SHARE", 0.02)
    for r in language_model.language_model_scores(some, docs).collect():
        assert r.base_score == pytest.approx(whole[r.doc_id].base_score) and r.score == pytest.approx(whole[r.doc_id].score, rel=0.02)


def test_a_pass_of_the_language_model_needs_the_same_memory_for_any_number_of_bigrams(spark, monkeypatch):
    docs = spark.createDataFrame([(i, prose(i, 1000)) for i in range(100)], "doc_id long, text string")
    some, steps, save = docs.where("doc_id < 20"), [], language_model.saved
    monkeypatch.setattr(language_model, "WORD_SHARE", 0.02)
    whole = {r.doc_id: r for r in language_model.language_model_scores(some, docs).collect()}
    monkeypatch.setattr(language_model, "BLOCK_BIGRAMS", 400)
    monkeypatch.setattr(language_model, "saved", lambda df, name: steps.append(df._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow")) or save(df, name))
    for r in language_model.language_model_scores(some, docs).collect():
        assert r.base_score == pytest.approx(whole[r.doc_id].base_score) and r.score == pytest.approx(whole[r.doc_id].score, rel=0.02)
    assert len(steps) > 6 and max(steps) <= 2


def test_personal_data_and_the_words_that_disclose_it(spark):
    # made-up identifiers; the card number is a well-known test number that no bank issues
    told = [(i, f"{prose(i, 8)} zorblatt jane@mail.example {prose(i + 50, 8)}") for i in range(5)]
    docs = spark.createDataFrame([*told, *[(i, prose(i)) for i in range(10, 60)], (90, "ip 10.0.0.1 or 10.0.0.999, card 4111 1111 1111 1111, call +1 (202) 555-0100")], "doc_id long, text string")
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal.personal_data(docs).collect()}
    assert spans[90] == [("ip", 3, 11), ("card", 32, 51), ("phone", 58, 75)]
    assert [k for k, _, _ in spans[0]] == ["term", "email"]
    clean = {r.doc_id: r.text for r in personal.sanitised(docs).collect()}
    assert "zorblatt" not in clean[0] and "[EMAIL]" in clean[0]


def test_a_name_in_an_identical_signature_discloses_the_address(spark):
    # made-up name and address
    signed = [(i, f"{prose(i, 60)} regards from our office here in town zorblatt jane@mail.example") for i in range(5)]
    copies = [(i, f"{prose(7, 60)} quandrel joe@mail.example") for i in range(10, 15)]
    docs = spark.createDataFrame([*signed, *copies, *[(i, prose(i)) for i in range(20, 60)]], "doc_id long, text string")
    terms = {r.doc_id: [s.kind for s in r.spans].count("term") for r in personal.personal_data(docs).collect()}
    assert terms[0] > 0 and terms[10] == 0


def test_secrets_are_redacted(spark):
    # made-up credentials
    docs = spark.createDataFrame([(1, 'é password = "hunter2secret" end', 32), (2, "token=abc", 9), (3, f"key {'0a' * 12}.", 29)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: r for r in secrets.redact_secrets(docs).collect()}
    assert got[1].text == 'é [SECRET]" end' and got[1].n_chars == 15
    assert got[2].text == "token=abc" and got[3].text == "key [SECRET]."


def test_keys_that_no_pattern_matches_are_tagged(spark):
    # made-up passwords and keys
    rng = np.random.default_rng(8)
    letters = list("abcdefghjkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789")
    key = lambda: "".join(rng.choice(letters, rng.integers(18, 38)))
    told = [(i, f"{prose(i)} password = {key()} {prose(i + 1000)}") for i in range(150)]
    bare = [(i, f"{prose(i)} {key()} {prose(i + 1000)}") for i in range(1000, 1100)]
    clean = [(i, f"{prose(i)} 2024-05-{i % 28 + 1} {i * 37} Ben's {prose(i + 1000)} v1.{i}") for i in range(2000, 5000)]
    docs = spark.createDataFrame([*told, *bare, *clean], "doc_id long, text string")
    tagged = {r.doc_id for r in secrets.find_secrets(docs).where("exists(secret_spans, x -> x.kind = 'tagged')").collect()}
    assert len(tagged & {i for i, _ in bare}) > len(bare) / 2 and not tagged & {i for i, _ in clean}


def test_a_column_named_like_the_spans_survives_redaction(spark):
    docs = spark.createDataFrame([(1, "token=abcdefgh", "mine"), (2, None, None)], "doc_id long, text string, secret_spans string")
    assert sorted(tuple(r) for r in secrets.redact_secrets(docs).collect()) == [(1, "[SECRET]", "mine"), (2, None, None)]


def test_fingerprint_of_a_half_replaced_text(spark):
    texts = [prose(i, 200) for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in fingerprints.edit_sensitivity(docs).collect():
        text, after = texts[r.doc_id], texts[(r.doc_id + 1) % 30]
        half = len(text) // 2
        assert r.edited_sha256 == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
        assert 0.3 < r.near_edited < 0.7 and r.near_next < 0.1


def test_short_texts_have_fingerprints_of_their_own(spark):
    texts = spark.createDataFrame([(i, prose(i, 5 + i % 2)) for i in range(60)], "doc_id long, text string")
    found = [tuple(r.anchors) for r in fingerprints.fingerprints(texts).collect()]
    assert all(found) and len(set(found)) == 60


def test_licence_spelling_case_and_holder_do_not_matter(spark):
    text = "Copyright (c) 2020 Someone\n\n" + licenses.KNOWN[0][1].replace("sublicense", "sublicence").upper()
    docs = spark.createDataFrame([(1, text), (2, "a line\nreleased under the MIT licence\n"), (3, text + " but not quite")], "doc_id long, text string")
    known = spark.createDataFrame(licenses.KNOWN, "license_id string, text string")
    assert {(r.doc_id, r.license_id, r.line) for r in licenses.licenses(docs, known).collect() if r.line in (0, 2)} == {(1, "MIT", 0), (2, "MIT", 2)}


def test_titles_and_list_marks_do_not_hide_a_licence(spark):
    text = {name: body for name, body in reversed(licenses.KNOWN) if len(body) > 300}
    bullets = text["BSD-3-Clause"]
    for mark in ("1. ", "2. ", "3. "):
        bullets = bullets.replace(mark, "\n* ")
    texts = ["The MIT License (MIT)\n\nCopyright (c) 2020 Someone\n\n" + text["MIT"].removeprefix("MIT License "), "ISC License\n\n" + text["ISC"], bullets, "The MIT License (MIT)"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = spark.createDataFrame(licenses.KNOWN, "license_id string, text string")
    assert {r.doc_id: r.license_id for r in licenses.licenses(docs, known).where("line = 0").collect()} == {0: "MIT", 1: "ISC", 2: "BSD-3-Clause"}


def test_mix_meets_its_targets(spark):
    docs = spark.createDataFrame([(i, prose(i), "big" if i % 10 else "small", "en") for i in range(4000)], "doc_id long, text string, source string, lang string")
    target = spark.createDataFrame([("big", 0.5), ("small", 0.5)], "source string, share double")
    kept = Counter(r.source for r in mixing.mixed(docs, {"source": target}).collect())
    assert kept["small"] == 400 and 330 < kept["big"] < 470


def test_whole_texts_of_common_licences_are_known(spark):
    shared = Path("/usr/share/common-licenses")
    names = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0-only", "GPL-3": "GPL-3.0-only", "LGPL-2.1": "LGPL-2.1-only", "MPL-2.0": "MPL-2.0", "BSD": "BSD-3-Clause"}
    there = [n for n in names if (shared / n).exists()]
    docs = spark.createDataFrame([(i, (shared / n).read_text()) for i, n in enumerate(there)], "doc_id long, text string")
    known = spark.createDataFrame(licenses.KNOWN, "license_id string, text string")
    assert {r.doc_id: r.license_id for r in licenses.licenses(docs, known).where("line = 0").collect()} == {i: names[n] for i, n in enumerate(there)}
    assert {"BSD-2-Clause", "Unlicense"} <= {name for name, _ in licenses.KNOWN}


def test_a_stray_document_does_not_shrink_the_mix(spark):
    schema = "doc_id long, text string, source string, lang string"
    rows = [(i, prose(i), "web" if i % 10 else "books", "en" if i % 4 else "de") for i in range(4000)]
    stray = (9999, "five words of another language", "new", "xx")
    before = mixing.mixed(spark.createDataFrame(rows, schema)).count()
    after = {r.doc_id: r for r in mixing.mixed(spark.createDataFrame([*rows, stray], schema)).collect()}
    assert 1800 < before < 2200 and abs(len(after) - before) < 20 and after[9999].probability == 1
    assert 900 < mixing.mixed(spark.createDataFrame(rows, schema), budget=40_000).count() < 1100


def test_rows_without_or_with_a_shared_id_are_judged_one_by_one(spark):
    # "vilewort" stands for a toxic word and is made up
    schema = "doc_id long, text string, source string, lang string"
    learned = [(i, f"{prose(i)} {'vilewort ' * 3 if i % 2 else ''}", "web", "en") for i in range(40)]
    clean, toxic = prose(900), f"{prose(901)} vilewort vilewort"
    docs = spark.createDataFrame([*learned, (None, clean, "web", "en"), (None, toxic, "web", "en"), (77, clean, "web", "en"), (77, toxic, "web", "en"), (None, "", "web", "en")], schema)
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    others = lambda rows: sorted((r.doc_id or 0, r.text) for r in rows.where("doc_id is null or doc_id = 77").collect())
    assert others(toxicity.drop_toxic(docs, labels)) == [(0, ""), (0, clean), (77, clean)]
    passages = spark.createDataFrame([(1, toxic)], "item_id long, text string")
    assert others(decontaminate.remove_contaminated(docs, passages)) == [(0, ""), (0, clean), (77, clean)]
    assert others(mixing.keep_mix(docs, budget=1e9)) == [(0, clean), (0, toxic), (77, clean), (77, toxic)]


@pytest.mark.parametrize("kind", ["toxicity", "quality"])
def test_held_out_accuracy(spark, data_root, kind):
    folder = f"{data_root}/sf0.1"
    scored = {"toxicity": toxicity.document_toxicity, "quality": quality.document_quality}[kind](spark, folder)
    truth = tables.table(spark, folder, "labels").selectExpr("doc_id", f"{kind.replace('toxicity', 'toxic')} as truth")
    rows = scored.where("held_out").join(truth, "doc_id").collect()
    for value in (0, 1):
        of = [r.predicted == value for r in rows if r.truth == value]
        assert sum(of) / len(of) > 0.8


def test_tokens_ignore_only_ascii_space_and_case(spark):
    from probesift.llm.words import NOT_SPACE, split_words, text_bytes
    import pyarrow as pa

    texts = ["Ab c d", "ab c\td", None, "É é"]
    words = split_words(*text_bytes(pa.array(texts)), NOT_SPACE)
    assert np.diff(words.first).tolist() == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    assert (words.hash[:2] == words.hash[2:4]).all() and words.hash[4] != words.hash[5]


def test_nearest_examples_match_brute_force_cosine():
    rng = np.random.default_rng(5)
    # "vilewort" stands for a toxic word and is made up
    texts = [f"{prose(i, int(rng.integers(1, 60)))} {'vilewort ' * (i % 3 == 0)}" for i in range(400)] + ["", None, prose(7, 20), prose(7, 20)]
    labels = np.array([int(i % 3 == 0) for i in range(400)] + [0, 1, 0, 0])
    index = toxicity.build_index(list(range(len(texts))), texts, labels)
    assert index.ids == [i for i, t in enumerate(texts) if t]
    full = np.zeros((len(index.ids), len(index.terms)))
    for i in range(len(index.ids)):
        at = slice(index.examples.first[i], index.examples.first[i + 1])
        full[i, index.examples.number[at]] = index.examples.weight[at]
    assert np.allclose((full**2).sum(axis=1), 1, atol=1e-5)
    for _ in range(200):
        number, weight = index.vector(rng.choice(len(index.terms), int(rng.integers(1, 80))))
        cosine = full[:, number] @ weight
        near = index.nearest(number, weight, 15)
        best = np.sort(cosine[cosine > 5e-7])[::-1][:15]
        assert np.allclose([c for c, _ in near], best, atol=2e-6)
        assert np.allclose([cosine[i] for _, i in near], best, atol=2e-6)


def test_frequent_bigrams_are_looked_up_once(monkeypatch):
    keys = mix(np.arange(1, 2001, dtype=np.uint64))
    level = np.arange(2000) % 30 + 1
    bigrams = language_model.LevelFilter.of(keys, level)
    hashed = []
    monkeypatch.setattr(language_model, "mix", lambda x: hashed.append(len(x)) or mix(x))
    for _ in range(2):
        found = bigrams.counts(np.repeat(keys, 50))
        assert (found >= (language_model.LEAST * language_model.LEVEL ** (level - 1.0)).repeat(50) - 1e-9).all()
        assert (found.reshape(-1, 50) == found[::50, None]).all()
    # every bigram's first level, then the others once for each distinct bigram
    assert sum(hashed) < 2 * 100_000 + 2 * level.sum()


def test_building_the_example_index_takes_little_memory():
    draw = np.random.default_rng(2)
    texts = [" ".join(f"{w:x}" for w in draw.integers(0, 30_000, 3000)) for _ in range(300)]  # made-up words
    toxicity.build_index([0], texts[:1], np.zeros(1))  # imports are no part of the index
    tracemalloc.start()
    index = toxicity.build_index(list(range(300)), texts, np.arange(300) % 2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 75 * len(index.examples.number)


def test_many_examples_take_few_bytes_a_term_while_they_are_indexed():
    draw = np.random.default_rng(0)
    texts = [" ".join(f"word{x}" for x in draw.integers(0, 20_000, 400)) for _ in range(1000)]
    toxicity.build_index([0], texts[:1], np.zeros(1))  # imports are no part of the index
    tracemalloc.start()
    index = toxicity.build_index(list(range(1000)), texts, np.arange(1000) % 2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 57 * len(index.postings.number)
