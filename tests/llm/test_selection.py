"""Sharding, mixing, url filtering and the pipeline."""

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerspark.llm import mixing, sharding, url_filter


def test_shards_are_equal_and_match_the_mixture(docs_of):
    rng = random.Random(23)
    sources = [rng.choice(["hot"] * 6 + ["b", "c", None]) for _ in range(1003)]
    docs = docs_of(["t"] * 1003, sources=sources).withColumn("shard", F.lit("own"))
    rows = sharding.assign_shards(docs, 8, cell_rows=20).select("row.doc_id", "row.source", "shard", "slot").collect()
    assert sorted(r.doc_id for r in rows) == list(range(1003))
    for s in range(8):
        here = [r for r in rows if r.shard == s]
        assert len(here) in (125, 126) and sorted(r.slot for r in here) == list(range(len(here)))
        for source in {*sources}:
            assert abs(sum(r.source == source for r in here) - sources.count(source) / 8) <= 2
    assert sharding.assign_shards(docs.limit(0)).count() == 0
    assert sorted(r.shard for r in sharding.assign_shards(docs.limit(3)).collect()) == sorted({0, 2, 5})
    assert sharding.assign_shards(docs.limit(5).union(docs.limit(5))).count() == 10


def test_sources_of_one_document_spread_over_all_shards(docs_of):
    sources = [f"s{i}" for i in range(1600)] + ["large"] * 1600
    rows = sharding.assign_shards(docs_of(["t"] * 3200, sources=sources), 8, cell_rows=100).select("row.source", "shard").collect()
    small = [sum(r.shard == s and r.source != "large" for r in rows) for s in range(8)]
    assert sum(small) == 1600 and all(140 < n < 260 for n in small), small


def test_rates_bring_domains_to_their_targets(spark):
    rng = random.Random(29)
    rows = []
    for i in range(600):
        p = rng.choice([0.95, 0.9, 0.1, 0.05])
        rows.append((i, rng.randint(50, 150), [p, 1 - p]))
    described = spark.createDataFrame(rows, "doc_id long, tokens int, posteriors array<double>")
    fitted = mixing.fit_rates(described, ["a", "b"], {"a": 0.8, "b": 0.2}, most=3.0, rounds=60).collect()
    totals = [sum(r.tokens * r.rate * r.posteriors[k] for r in fitted) for k in (0, 1)]
    assert abs(totals[1] / sum(totals) - 0.2) < 0.02 and all(0 <= r.rate <= 3 for r in fitted)
    # A domain that nearly no document belongs to leaves the others' rates alone.
    three = described.withColumn("posteriors", F.expr("array(posteriors[0] * 0.999, posteriors[1] * 0.999, 0.001D)"))
    thin = mixing.fit_rates(three, ["a", "b", "rare"], {"a": 0.9, "b": 0.05, "rare": 0.05}).collect()
    alone = mixing.fit_rates(described, ["a", "b"], {"a": 0.9, "b": 0.05}).collect()
    assert thin[0].missed == ["rare"] and all(abs(r.rate - s.rate) < 0.05 for r, s in zip(sorted(thin), sorted(alone)))
    assert all(r.rate < 0.5 for r in thin if r.posteriors[1] > 0.5) and any(r.rate > 0.9 for r in thin)
    used = spark.createDataFrame([(i, 1.3) for i in range(4000)], "doc_id long, rate double")
    mean = used.agg(F.avg(mixing.copies(F.col("rate"), F.col("doc_id")))).first()[0]
    assert abs(mean - 1.3) < 0.03


def test_rates_come_as_near_to_the_targets_as_a_plain_solver(spark):
    rng = np.random.default_rng(37)
    p = rng.dirichlet([0.5, 0.06, 0.05], 1500)
    tokens, goal = rng.integers(1, 400, len(p)), np.array([0.97, 0.02, 0.01])
    rows = [(i, int(t), x.tolist()) for i, (t, x) in enumerate(zip(tokens, p))]
    described = spark.createDataFrame(rows, "doc_id long, tokens int, posteriors array<double>")
    fitted = mixing.fit_rates(described, ["good", "poor", "toxic"], dict(zip(["good", "poor", "toxic"], goal))).collect()
    rates = np.array([r.rate for r in sorted(fitted)])
    assert rates.min() >= 0 and rates.max() <= 1 and fitted[0].missed == []

    def gaps(r):
        held = p.T @ (tokens * r)
        return (held / held.sum() - goal) / goal

    plain = np.ones(len(p))
    for _ in range(5000):
        plain = np.clip(plain - 0.002 * (p - goal) @ (gaps(plain) / goal), 0, 1)
    assert abs(gaps(rates)).max() < max(0.02, 1.1 * abs(gaps(plain)).max())
    assert tokens @ rates > 0.9 * (tokens @ plain)


def test_targets_out_of_reach_are_named_and_odd_tables_have_rates(spark):
    schema = "doc_id long, tokens int, posteriors array<double>"
    alike = spark.createDataFrame([(i % 3 or None, 10, [0.9, 0.1]) for i in range(9)], schema)
    rows = mixing.fit_rates(alike, ["a", "b"], {"a": 0.5, "b": 0.5}).collect()
    assert len(rows) == 9 and rows[0].missed == ["a", "b"] and all(r.rate > 0.5 for r in rows)
    assert mixing.fit_rates(alike.limit(0), ["a", "b"], {"a": 1.0}).count() == 0
    assert {r.rate for r in mixing.fit_rates(alike, ["a", "b"], {}).collect()} == {0.0}
    empty = alike.withColumns({"tokens": F.lit(0), "posteriors": F.expr("array()").cast("array<double>")})
    assert {r.rate for r in mixing.fit_rates(empty, [], {"a": 1.0}).collect()} == {1.0}


def test_domains_are_predicted_from_labelled_words(spark, docs_of):
    rng = random.Random(31)
    texts = [" ".join([*rng.choices("abcdefgh", k=12), "bad" if i % 2 else "fine"]) for i in range(200)] + [None, ""]
    labels = spark.createDataFrame([(i, "bad" if i % 2 else "fine") for i in range(100)] + [(None, "bad"), (7, None)], "doc_id long, domain string")
    model = mixing.DomainClassifier(docs_of(texts), labels)
    rows = {r.doc_id: r for r in model.posteriors(docs_of(texts)).collect()}
    assert model.domains == ["bad", "fine"] and len(rows) == 202 and rows[200].tokens == 0
    assert all((rows[i].posteriors[0] > 0.5) == bool(i % 2) for i in range(100, 200))
    alone = mixing.DomainClassifier(docs_of(texts), labels.where("domain = 'bad'"))
    assert alone.posteriors(docs_of(["x"])).first().posteriors == [1.0]


def test_url_rules_and_reputation(spark):
    urls = [
        "http://a.net/x", "https://www.Example.net/en/1?q", "http://example.com/de/", "http://x.org/fr/2#a", "http://x.org/frx",
        "http://net", "nothing", None, "http://bad.info/1", "http://new.bad.info/1", "http://good.info?x://y/z", "http://mynet/",
    ]
    pages = spark.createDataFrame([(i, u, "kept out") for i, u in enumerate(urls)], "page_id long, url string, host string")
    seen = [("bad.info", 0)] * 200 + [("good.info", 1)] * 200 + [("fine.info", 1)] * 9 + [(None, 1), ("bad.info", None)]
    outcomes = spark.createDataFrame(seen, "host string, good int")
    rows = {r.page_id: r for r in url_filter.filter_urls(pages, outcomes).collect()}
    got = [(rows[i].host, rows[i].path, rows[i].rule, rows[i].verdict) for i in range(len(urls))]
    assert got == [
        ("a.net", "/x", "net/", "block"), ("www.example.net", "/en/1", "example.net/en/", "allow"),
        ("example.com", "/de/", "example.com/de/", "block"), ("x.org", "/fr/2", "org/fr/", "allow"), ("x.org", "/frx", None, "allow"),
        ("net", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("bad.info", "/1", None, "block"),
        ("new.bad.info", "/1", None, "block"), ("good.info", "", None, "allow"), ("mynet", "/", None, "allow"),
    ]
    share = {r.host: r["mean"] for r in url_filter.host_reputation(outcomes, outcomes).collect()}
    assert 0.5 < share["fine.info"] < share["good.info"] and share["bad.info"] < 0.1
    assert url_filter.filter_urls(pages, outcomes.limit(0)).where("verdict = 'block'").count() == 2


def test_hosts_without_labels_are_judged_by_domain_then_suffix_then_all(spark):
    seen = [(f"h{i}.bad.info", 0) for i in range(60)] + [(f"h{i}.good.info", 1) for i in range(200)]
    seen += [(f"d{i}.zip", 0) for i in range(60)]
    outcomes = spark.createDataFrame(seen, "host string, good int")
    hosts = ["new.bad.info", "new.good.info", "new.zip", "new.other"]
    pages = spark.createDataFrame([(i, f"http://{h}/") for i, h in enumerate(hosts)], "page_id long, url string")
    rows = {r.host: r for r in url_filter.filter_urls(pages, outcomes, rules={}).collect()}
    assert [rows[h].verdict for h in hosts] == ["block", "allow", "block", "allow"]
    assert abs(rows["new.other"].good_share - 201 / 322) < 1e-9


def test_pipeline_drops_copies_that_are_80_percent_alike(spark, docs_of):
    import corpus_pipeline

    words = [f"w{i}" for i in range(104)]
    edited = [*words[:30], "x", *words[31:70], "y", *words[71:]]  # 90 of 110 windows of five words are shared
    other = [*words[:20], "x", *words[21:50], "y", *words[51:80], "z", *words[81:]]  # 85 of 115
    for text, left in ((edited, [0]), (other, [0, 1])):
        docs = docs_of([" ".join(words), " ".join(text)])
        assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()) == left


def test_pipeline_keeps_clean_documents_once(spark, data_dir):
    import corpus_pipeline

    folder = f"{data_dir}/sf0.001"
    out = corpus_pipeline.run(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert out.columns == [*docs.columns, "shard", "slot"]
    assert out.count() == out.select("doc_id").distinct().count() == out.join(docs, docs.columns).count()
    assert 0.5 * docs.count() < out.count() < docs.count()
