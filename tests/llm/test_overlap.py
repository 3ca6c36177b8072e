"""Near duplicates, repeated passages and benchmark text, against plain versions."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from ledgerspark.llm import components, decontamination, near_duplicates, scratch, substrings


def shingles(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_groups(texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    return group, [len(s) for s in sets]


def variants(rng, n, words=90):
    """Chains of texts, each a few edits from one before it: neighbours link, ends may not."""
    out = []
    for _ in range(n):
        w = [f"w{rng.randint(0, 5000)}" for _ in range(words)]
        for _ in range(rng.randint(1, 12)):
            w = list(w)
            for _ in range(rng.randint(0, 2)):
                w[rng.randrange(len(w))] = f"v{rng.randint(0, 5000)}"
            out.append(" ".join(w))
    return out


def test_near_duplicates_match_all_pairs(docs_of, monkeypatch):
    rng = random.Random(13)
    texts = [None, "", "  ", "A b", "a B", "a b c d e", "one two three four five", *variants(rng, 25)]
    texts += [texts[9]] * 6 + ["long " + " ".join(f"q{i}" for i in range(20_000))] * 2
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)  # many blocks even here
    rows = {r.doc_id: r for r in near_duplicates.group_near_duplicates(docs_of(texts)).collect()}
    group, sizes = brute_groups(texts)
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert [rows[i].n_shingles for i in range(len(texts))] == sizes
    assert all(r.kept == (r.component_id == r.doc_id) for r in rows.values())
    assert near_duplicates.group_near_duplicates(docs_of([])).count() == 0


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(20)] + [(50, k) for k in range(51, 80)] + [(90, 91), (91, 92), (92, 90), (95, 95)]
    df = spark.createDataFrame(links, "a long, b long")
    got = {r.id: r.component for r in components.connected_components(df, scratch.Scratch(spark, "t")).collect()}
    want = {i: 0 for i in range(21)} | {k: 50 for k in range(50, 80)} | {k: 90 for k in (90, 91, 92)}
    assert got == want


def brute_repeats(texts, width):
    seen, out = set(), []
    for t in texts:
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        own = {data[i : i + width] for i in range(len(data) - width + 1)}
        for i in range(len(data) - width + 1):
            if data[i : i + width] in seen:
                gone[i : i + width] = True
        seen |= own
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        out.append((len(data), int(gone.sum()), spans, hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest()))
    return out


def test_repeated_passages_match_a_plain_search(docs_of, monkeypatch):
    rng = random.Random(17)
    pool = ["".join(rng.choices("abcdé ", k=rng.randint(20, 120))) for _ in range(8)]
    texts = [None, "", "short", "x" * 49, "x" * 50, "ab" * 400, "ba" * 90, "x" * 51]
    texts += ["".join(rng.choices([*pool, "".join(rng.choices("abcdefgh", k=30))], k=rng.randint(1, 7))) for _ in range(60)]
    texts += [texts[-1]] * 3
    for batch in (substrings.BATCH_BYTES, 1):
        monkeypatch.setattr(substrings, "BATCH_BYTES", batch)
        rows = {r.doc_id: r for r in substrings.remove_repeats(docs_of(texts)).collect()}
        for i, want in enumerate(brute_repeats(texts, 50)):
            r = rows[i]
            kept = hashlib.sha256(bytes(r.kept_text)).hexdigest()
            assert (r.n_bytes, sum(b - a for a, b in r.spans), len(r.spans), kept) == want, i
    assert substrings.remove_repeats(docs_of([])).count() == 0


def test_benchmark_items_are_found_despite_edits(spark, docs_of):
    rng = random.Random(19)
    words = lambda n: [f"t{rng.randint(0, 3000)}" for _ in range(n)]
    items = [words(rng.randint(15, 60)) for _ in range(30)] + [["tiny", "item"]]
    texts, want = [None, "", " ".join(words(30_000)), "A TINY item here"], {(3, 30, 0)}
    for i, item in enumerate(items[:30]):
        for edits in (0, 1, 3):
            quoted = list(item)
            for k in rng.sample(range(len(item)), edits):
                quoted[k] = "changed"
            want.add((len(texts), i, edits))
            texts.append(" ".join([*words(40), *quoted, *words(rng.randint(0, 40))]))
        texts.append(" ".join([*words(30), *item[:6], *words(30)]))  # too little of it
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(99, None), (None, "a b")], "item_id long, text string")
    rows = decontamination.find_benchmark_text(docs_of(texts), table).collect()
    got = {(r.doc_id, r.item_id, r.distance) for r in rows}
    assert got <= want and len(rows) == len(got)
    assert len(got) >= 0.95 * len(want) and {x for x in want if x[2] <= 1} <= got
    assert decontamination.find_benchmark_text(docs_of(texts), table.limit(0)).count() == 0


def test_every_quote_at_the_allowed_distance_is_found(spark, docs_of):
    rng = random.Random(37)
    filler = lambda n: [f"t{rng.randint(0, 3000)}" for _ in range(n)]
    items = [[f"i{n}-{k}" for k in range(n)] for n in range(1, 61)]
    texts, want = [], set()
    for i, item in enumerate(items):
        for _ in range(5):
            quoted = list(item)
            for k in sorted(rng.sample(range(len(item)), len(item) // 5), reverse=True):
                quoted[k : k + 1] = rng.choice([["changed"], [], [item[k], "added"]])
            want.add((len(texts), i))
            texts.append(" ".join([*filler(20), *quoted, *filler(20)]))
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    rows = decontamination.find_benchmark_text(docs_of(texts), table).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == want and len(rows) == len(want)
    assert all(r.distance <= r.item_words // 5 for r in rows)


def test_a_shared_opening_phrase_is_no_key(spark, docs_of):
    rng = random.Random(41)
    opening = "which of the following statements about".split()
    words = lambda n: [f"t{rng.randint(0, 10**6)}" for _ in range(n)]
    items = [opening + words(rng.randint(8, 30)) for _ in range(300)]
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(0, " ".join(items[0]))], "item_id long, text string")
    _, keys = decontamination._item_tables(table, 0.2)
    assert keys.groupBy("key").count().agg(F.max("count")).first()[0] <= decontamination.SHARED_BY[0]
    assert keys.groupBy("item_id").count().count() == 300
    texts = []
    for item in items:
        quoted = list(item)
        for k in rng.sample(range(len(item)), len(item) // 5):
            quoted[k] = "changed"
        texts.append(" ".join([*words(10), *quoted, *words(10), *opening, *words(10)]))
    rows = decontamination.find_benchmark_text(docs_of(texts), table).collect()
    assert sorted((r.doc_id, r.item_id) for r in rows) == [(i, i) for i in range(300)]


def test_items_that_differ_in_few_words_are_all_found(spark, docs_of):
    items = [f"the capital of the state that borders number {k} in the far north is called" for k in range(20)]
    table = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    rows = decontamination.find_benchmark_text(docs_of(["so " + items[7] + " x"]), table).collect()
    assert {(r.item_id, r.distance) for r in rows} == {(k, int(k != 7)) for k in range(20)}
