"""Quality counts, language prediction, licence notices and secrets."""

import hashlib
import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from ledgerspark.llm import language_id, licenses, quality, secret_scan

BREAKS = re.compile(r"[^\x20\x09-\x0D]+")
CLEAN = "the quick brown fox jumps over a lazy dog while seven wizards watch from their old tower"


def brute_counts(text):
    text = text or ""
    words = BREAKS.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    hit = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if BREAKS.search(x)]
    failed = len(words) < 10 or 100 * len(hit) > 20 * len(words)
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(hit), failed,
    )


def test_quality_counts_match_a_plain_count(spark, docs_of):
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "one", "a b c d e", "a b c d e a b c d e", "x\n\nx\n y\nx", "é\u00a0ü #1 <b>\x0b|", CLEAN]
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(40)]
    texts += ["\n".join(rng.choices(["to be", "or not", ""], k=8)) for _ in range(10)] + ["w " * 30_000]
    even = spark.createDataFrame([([0.0] * 16,)], "ratios array<double>")
    judged = quality.judge(docs_of(texts), even).select("doc.doc_id", "quality.*").collect()
    assert len(judged) == len(texts)
    for r in judged:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == brute_counts(texts[r.doc_id]), texts[r.doc_id]
        assert r.kept is (not r.base_failed)


def test_quality_score_rejects_what_trusted_text_never_has(spark, docs_of):
    rng = random.Random(5)
    good = [" ".join(rng.sample(CLEAN.split(), 14)) for _ in range(60)]
    junk = [" ".join(f"{w}$$$" for w in rng.sample(CLEAN.split(), 14)) for _ in range(20)]
    docs = docs_of(good + junk)
    trusted = spark.createDataFrame([(i, 1) for i in range(0, 60, 2)] + [(None, 1)], "doc_id long, quality int")
    ratios = quality.fit_ratio(docs, trusted, buckets=1 << 10)
    kept = {r[0] for r in quality.judge(docs, ratios).where("quality.kept").select("doc.doc_id").collect()}
    assert kept == set(range(60))
    assert quality.fit_ratio(docs.limit(0), trusted, buckets=8).first().ratios == [0.0] * 8
    assert quality.judge(docs.limit(0), ratios).count() == 0


def test_quality_ratio_is_the_log_of_trusted_to_corpus_counts(spark, docs_of):
    texts = ["a b a c", "b c", None, "", "a d b"]
    counts = [quality.fit_ratio(docs_of(texts), spark.createDataFrame([(i,) for i in ids], "doc_id long"), 1 << 16) for ids in ([0, 4], [])]
    hashed = docs_of(texts).selectExpr("doc_id", "transform(split(text, ' '), w -> xxhash64(w)) h").where("doc_id in (0, 1, 4)")
    grams = {r[0]: r[1] for r in hashed.select("doc_id", quality.ngram_buckets(F.col("h"), 1 << 16)).collect()}
    corpus = Counter(x for g in grams.values() for x in g if x is not None)
    good = Counter(x for i in (0, 4) for x in grams[i] if x is not None)
    want = {x: math.log((good[x] + 1) / (n / sum(corpus.values()) * sum(good.values()) + 1)) for x, n in corpus.items()}
    got = counts[0].first().ratios
    assert sum(corpus.values()) == 7 + 3 + 5 and all(abs(got[x] - r) < 1e-12 for x, r in want.items())
    assert sum(map(bool, got)) <= len(want) and not any(counts[1].first().ratios)


def test_quality_ratios_stay_out_of_rows_and_plan_text(docs_of, spark):
    ratios = quality.fit_ratio(docs_of(["a b"]), spark.createDataFrame([(0,)], "doc_id long"), buckets=64)
    plan = quality.judge(docs_of(["a b"]), ratios)._jdf.queryExecution().optimizedPlan().toString()
    assert "scalar-subquery" in plan and " AS ratios" not in plan.split("scalar-subquery")[0]


def test_filters_on_the_verdict_stay_above_the_measures(docs_of, spark):
    ratios = spark.createDataFrame([([0.0] * 16,)], "ratios array<double>")
    judged = quality.judge(docs_of(["a b"]), ratios)
    length = lambda df: len(df._jdf.queryExecution().optimizedPlan().toString())
    assert length(judged.where("quality.kept")) < 2 * length(judged)


def test_quality_score_rejects_junk_of_ordinary_words(spark, docs_of):
    # The spam and the word salad are made up for the test.
    rng = random.Random(6)
    clauses = ["the old tower stands near the river", "seven wizards watch the quick fox", "a lazy dog sleeps while it rains"]
    clauses += ["people from the town walk over the bridge", "nobody knows who built the long wall"]
    good = [" and ".join(rng.choices(clauses, k=2)) for _ in range(400)]
    words = " ".join(clauses).split()
    salad = [" ".join(rng.choices(words, k=40)) for _ in range(200)]
    spam = [" ".join(rng.sample("cheap loans pills casino bonus watches winner credit offer discount buy now".split(), 12)) for _ in range(60)]
    trusted = spark.createDataFrame([(i,) for i in range(0, 400, 2)], "doc_id long")
    docs = docs_of(good + salad + spam)
    judged = quality.judge(docs, quality.fit_ratio(docs, trusted)).where("not quality.base_failed")
    kept = {r[0] for r in judged.where("quality.kept").select("doc.doc_id").collect()}
    seen = {r[0] for r in judged.select("doc.doc_id").collect()}
    assert kept == {i for i in seen if i < 400} and len(seen) > 500


def test_language_is_learned_and_held_out_text_is_told_apart(docs_of):
    rng = random.Random(7)
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["schl", "ung", "er"], "cc": ["ção", "lh", "é"]}
    langs = [rng.choice(sorted(syllables)) for _ in range(90)]
    texts = ["".join(rng.choices([*syllables[x], " "], k=40)) for x in langs]
    model = language_id.fit_languages(docs_of(texts[:60], [*langs[:59], None]))
    odd = [None, "", "123 !?", "ka to " * 20_000]
    rows = language_id.predict_languages(docs_of(texts[60:] + odd), *model).collect()
    got = {r.doc_id: (r.lang_pred, r.score) for r in rows}
    assert [got[i][0] for i in range(30)] == langs[60:]
    assert [got[i] for i in (30, 31, 32)] == [("und", 0.0)] * 3 and got[33][0] == "aa"
    assert all(0 <= s <= 1 for _, s in got.values())
    untaught = language_id.predict_languages(docs_of(["ka"]), *language_id.fit_languages(docs_of([])))
    assert untaught.collect()[0].lang_pred == "und"


def test_license_lines_are_found_despite_small_changes(docs_of):
    texts = [
        "Intro\nlicensed under the APACHE license version 2.0",
        "All rights reserved.\nRights reserved, all of them, for the heirs of the house",
        None, "", "Licensed", "Released under the MIT License.\n" * 2,
    ]
    got = sorted((r.doc_id, r.line_no, r.license) for r in licenses.find_licenses(docs_of(texts)).collect())
    assert got == [(0, 2, "Apache-2.0"), (1, 1, "proprietary"), (5, 1, "MIT"), (5, 2, "MIT")]


def test_licenses_are_found_across_lines_and_within_paragraphs(docs_of):
    header = (
        "# This program is free software: you can redistribute it and/or\n# modify it under the terms of the GNU General\n"
        "# Public License as published by the Free Software Foundation"
    )
    mit = (licenses.TEXTS / "MIT.txt").read_text()
    texts = [
        f"x = 1\n{header}\ny = 2", "Copyright 2024 Foo Inc. All rights reserved.", f"{CLEAN}\n{CLEAN} {mit}",
        f"{CLEAN} Licensed under the Apache\nLicense, Version 2.0. {CLEAN} Released under the\n\nMIT License. {CLEAN}",
        "The license of the program is free to all, and all rights are reserved under the terms of the house.",
    ]
    got = sorted((r.doc_id, r.line_no, r.license) for r in licenses.find_licenses(docs_of(texts)).collect())
    assert [x for x in got if x[0] != 2] == [(0, 2, "GPL-grant"), (1, 1, "proprietary"), (3, 1, "Apache-2.0"), (3, 2, "MIT")]
    assert {x[2] for x in got if x[0] == 2} == {"MIT"} and (2, 2, "MIT") in got


def brute_base(text):
    found = []
    name = "|".join("".join(f"[{c}{c.upper()}]" for c in w) for w in ("password", "passwd", "secret", "token"))
    assign = rf"""({name}|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    forms = [("assign", assign, lambda m: len(m[2]) >= 12), ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18)]
    for k, (kind, form, fits) in enumerate([*forms, ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 16)]):
        found += [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(form, text or "") if fits(m)]
    return ",".join(x[2] for x in sorted(found))


def test_secrets_match_their_forms(docs_of):
    # All credentials here are made up for the test.
    texts = [
        None, "", "é password=abcdef123456 x", "Password: secret: abcdefghijklmnop", 'API_KEY = "zzzzzzzzzzzz"',
        "AKIAABCDEFGHIJKLMN AKIAAKIA1234", "deadbeefdeadbeef0 deadbeef", "toKen='0123456789abcdef0123'", "a" * 50_000,
        "key 9fXq2LrT7vBz4KpW8sHd3NcJ", "Donaudampfschifffahrtsgesellschaft", "123e4567-e89b-42d3-a456-426614174000",
    ]
    rows = {r.doc_id: r for r in secret_scan.scan_secrets(docs_of(texts)).collect()}
    for i, text in enumerate(texts):
        base = brute_base(text)
        assert rows[i].base_sha256 == hashlib.sha256(base.encode()).hexdigest(), text
        assert ",".join(s for s in rows[i].spans.split(",") if "entropy" not in s) == base
    assert rows[9].spans == "entropy:4:28"
    assert not rows[10].spans and not rows[11].spans


def test_random_keys_of_one_window_are_found():
    # The keys are made up for the test.
    rng = random.Random(41)
    upper, lower, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
    forms = {
        "temporary key id": lambda: "ASIA" + "".join(rng.choices(upper + digits, k=16)),
        "base32": lambda: "".join(rng.choices(upper + "234567", k=20)),
        "base64": lambda: "".join(rng.choices(upper + lower + digits + "+/", k=20)),
        "upper-case hex": lambda: "".join(rng.choices("ABCDEF" + digits, k=20)),
    }
    for name, make in forms.items():
        keys = [k for k in (make() for _ in range(2000)) if not any(p.fullmatch(k) for p in secret_scan.ALLOWED)]
        found = sum(bool(secret_scan.find_secrets(f"key {k} end")) for k in keys)
        assert found >= 0.97 * len(keys) and len(keys) > 1800, (name, found, len(keys))


def test_entropy_of_a_sliding_window_matches_its_definition():
    rng = random.Random(11)
    text = "".join(rng.choices("abcdef0123", k=60))
    windows = [Counter(text[i : i + 20]) for i in range(41)]
    want = max(-sum(n / 20 * math.log2(n / 20) for n in w.values()) for w in windows)
    assert abs(secret_scan.peak_entropy(text) - want) < 1e-9


def test_known_secrets_are_not_reported_again_as_random_strings():
    # All credentials here are made up for the test.
    rng = random.Random(43)
    key = lambda n: "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789", k=n))
    words = [rng.choice([key(30), f"token={key(24)}", f"{rng.getrandbits(96):024x}", "AKIA" + "Q7XW3ZR9" * 2, "word"]) for _ in range(3000)]
    spans = secret_scan.find_secrets(" ".join(words))
    base = [s for s in spans if s[0] != "entropy"]
    free = [s for s in spans if s[0] == "entropy"]
    ends = sorted((b, a) for _, a, b in base)
    assert len(base) > 1000 and len(free) > 400
    covered = {x for b, a in ends for x in range(a, b)}
    assert not any(x in covered for _, a, b in free for x in range(a, b))


def test_many_notices_in_one_text_are_all_found(spark, docs_of):
    notice = "This program is free software and comes with no warranty of any kind whatsoever"
    text = "\n".join(x for k in range(400) for x in (notice, f"part {k} of the list goes on here with other words"))
    found = licenses.find_licenses(docs_of([text, None, ""]), {"free": notice}).collect()
    assert sorted(r.line_no for r in found) == list(range(1, 800, 2)) and {r.dice for r in found} == {1.0}
    assert licenses.find_licenses(docs_of([]), {"free": notice}).count() == 0
