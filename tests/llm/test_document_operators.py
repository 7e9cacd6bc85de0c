"""Document operators against brute force on small rows, odd ones included."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ferrule.llm import (
    decontaminate, hypergeometric, mixing, personal_data, quality_rules, secrets, sharding, simhash, site_quality, url_filter,
)
from ferrule.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, source string, lang string, SHARD string"


def prose(k, n=80):
    return " ".join(f"w{(k * 7919 + i * i * 31) % 997}x{k}" for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up rows: nulls, empty, blank, repeated, very long and near-equal texts, and a clashing column."""
    rows = [(k, prose(k), f"s{k % 3}", "en", "x") for k in range(60)]
    rows += [(60, None, None, None, None), (61, "", "s0", "en", "x"), (62, " \t\n", "s1", None, "x"), (None, prose(1), "s1", "en", "x")]
    rows += [(63, prose(5), "s2", "en", "x")] * 2 + [(64, prose(6, 400).upper(), "s0", "de", "x"), (65, prose(7, 60_000), "s0", "en", "x")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_quality_figures_match_a_plain_count(docs):
    for row in quality_rules.measure(docs).collect():
        text, f = row["_row"]["text"] or "", row["_figures"]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = list(zip(words, words[1:], words[2:]))
        seen = Counter(runs)
        covered = {j for i, run in enumerate(runs) if seen[run] > 1 for j in (i, i + 1, i + 2)}
        assert (f["n_words"], f["word_chars"], f["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))


def test_quality_rules_keep_prose_and_drop_junk(spark):
    junk = [(1000 + k, " ".join(f"{w}###" for w in prose(k).split()), "s", "en", "x") for k in range(10)]
    good = [(k, prose(k), "s", "en", "x") for k in range(60)]
    kept = quality_rules.keep_good(spark.createDataFrame(good + junk, SCHEMA))
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(60))


def test_empty_tables_stay_empty(docs):
    none = docs.limit(0)
    assert quality_rules.keep_good(none).count() == 0
    assert simhash.keep_one(none).count() == 0
    assert mixing.mix(none, mixing.cyclic_weights(none)).count() == 0
    assert sharding.shard_rows(none, 4).count() == 0


def test_close_groups_lose_no_link():
    random = np.random.default_rng(3)
    prints = set()
    for centre in random.integers(0, 2**63, 12, dtype=np.uint64):
        value = int(centre)
        for _ in range(40):
            value ^= 1 << int(random.integers(64))
            prints |= {value, value ^ (1 << int(random.integers(64)))}
    prints = np.array(sorted(prints), dtype=np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    label = np.arange(len(prints))
    while not np.array_equal(label, nearer := np.array([label[row].min() for row in near])):
        label = nearer
    assert np.array_equal(simhash.close_groups(prints), label)


def test_every_close_pair_shares_a_mask():
    random = np.random.default_rng(4)
    masks = simhash.block_masks((1 << 64) - 1, 4, 2)
    for _ in range(200):
        a, b = random.integers(0, 64, 2)
        assert any(mask & (1 << int(a) | 1 << int(b)) == 0 for mask in masks)


def test_large_buckets_are_cut_without_losing_links(spark, monkeypatch):
    values = [(k * 977) % 512 for k in range(200)]
    prints = spark.createDataFrame([(v,) for v in values], "fp bigint")
    whole = {(r.fp, r.root) for r in simhash.group_prints(prints).collect()}
    monkeypatch.setattr(simhash, "LARGE_BUCKET", 8)
    assert {(r.fp, r.root) for r in simhash.group_prints(prints).collect()} == whole


def test_one_document_of_each_group_stays(docs):
    kept = [r["doc_id"] for r in simhash.keep_one(docs).collect()]
    assert len(kept) == len(set(kept)) and None not in kept
    assert {1, 5, 60} <= set(kept) and not {61, 62, 63} & set(kept)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{k: 0 for k in range(41)}, 100: 100, 101: 100}


def test_benchmark_passages_are_found_with_their_place(spark):
    item = "Which river, flows through the old town and then meets the northern sea?"
    rows = [(1, "Äh! Start. " + item.upper() + " end", "s", "en", "x"), (2, prose(2), "s", "en", "x"), (3, None, "s", "en", "x"), (4, "so: SHORT one.", "s", "en", "x")]
    items = spark.createDataFrame([(7, item), (8, "short one"), (9, None), (10, "--")], "item_id int, text string")
    found = {r.doc_id: r.found for r in decontaminate.find_benchmark(spark.createDataFrame(rows, SCHEMA), items).collect()}
    start = rows[0][1].index("WHICH")
    assert found[1]["items"] == ["7"] and found[1]["n_hit"] == 13
    assert [(s["start"], s["end"]) for s in found[1]["spans"]] == [(start, start + len(item) - 1)]
    assert found[4]["items"] == ["8"] and not found[2]["contaminated"] and found[3]["n_words"] == 0


def test_large_benchmarks_are_searched_in_groups(spark, monkeypatch):
    docs = spark.createDataFrame([(k, prose(k) + " " + prose(k + 1), "s", "en", "x") for k in range(30)] + [(99, None, "s", "en", "x")], SCHEMA)
    items = spark.createDataFrame([(k, prose(k, 10 + 6 * k)) for k in range(12)] + [(50, None), (51, prose(5, 30))], "item_id int, text string")
    whole = sorted(decontaminate.find_benchmark(docs, items).collect())
    monkeypatch.setattr(decontaminate, "GROUP_BYTES", 200)
    assert len(decontaminate.group_items([(str(k), prose(k).encode()) for k in range(12)])) > 12
    assert sorted(decontaminate.find_benchmark(docs, items).collect()) == whole
    assert sum(r.found.contaminated for r in whole) == 12 and {"5", "51"} <= set(whole[5].found["items"])


def test_hypergeometric_draws_have_the_right_moments(spark):
    draw = hypergeometric.hypergeometric(hypergeometric.uniform("id"), F.lit(5000), F.lit(300), F.lit(1000))
    row = spark.range(20_000).agg(F.avg(draw).alias("mean"), F.variance(draw).alias("variance")).first()
    assert abs(row["mean"] - 60) < 0.2 and abs(row["variance"] - 45.1) < 2


def test_split_quotas_keeps_all_sums(spark):
    root = spark.createDataFrame([([5, 0, 9, 2, 4], [7, 0, 13])], "sizes array<bigint>, quotas array<bigint>")
    rows = sorted(hypergeometric.split_quotas(root, 5).collect())
    assert [sum(r["counts"]) for r in rows] == [5, 0, 9, 2, 4]
    assert [sum(column) for column in zip(*(r["counts"] for r in rows))] == [7, 0, 13]


def test_shards_have_exact_sizes_and_gapless_slots(docs):
    rows = sharding.shard_rows(docs, 7, block_rows=4).collect()
    places = {}
    for r in rows:
        places.setdefault(r["shard"], []).append(r["slot"])
    assert len(rows) == docs.count() and max(map(len, places.values())) - min(map(len, places.values())) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())
    assert Counter(r["text"] for r in rows) == Counter(r["text"] for r in docs.collect())


def test_targets_stop_at_three_passes(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 5), ("z", 0)], "source string, size bigint")
    weights = spark.createDataFrame([("a", 3.0), ("b", 1.0), (None, 3.0), ("z", 1.0)], "source string, weight double")
    found = {r.source: round(r.target, 6) for r in mixing.source_targets(sizes, weights).collect()}
    assert found == {"a": 30.0, "b": 970.0, None: 15.0, "z": 0.0}


def test_mix_comes_near_its_targets(spark):
    rows = [(k, prose(k, 20 + k % 9), "big" if k % 4 else "small", "en", "x") for k in range(800)]
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    taken = Counter()
    for r in mixing.mix(docs, weights).collect():
        taken[r["source"]] += len(r["text"].split())
    total = sum(len(r[1].split()) for r in rows)
    assert abs(taken["big"] - total / 2) < 60 and abs(taken["small"] - total / 2) < 60


def test_personal_data_patterns_and_added_spans():
    # Invented contact data.
    stretches = [f"+1 ({k:03}) 555-{k:04}" for k in range(100, 160)] + [f"a.{k}@mail{k}.example.com" for k in range(60)]
    stretches += [f"10.{k}.7.{k + 1}" for k in range(60)] + ["4111 1111 1111 1111"] * 20 + [f"{k}.5" for k in range(60)] + [f"2024-01-{k}" for k in range(10, 30)]
    weights = personal_data.train(stretches)
    base, added = personal_data.find_spans("é mail a.b@c.example.com or (017) 555-7713, 1.2.3.4", weights)
    assert base == [(0, 7, 24), (1, 44, 51)]
    assert added == [(3, 28, 42)]
    assert personal_data.find_spans(None, weights) == ([], [])


def test_spaced_numbers_are_found_whole():
    # Invented contact data.
    stretches = [f"+1 ({k:03}) 555-{k:04}" for k in range(100, 160)] + [f"+49 {k} {k}4567" for k in range(100, 160)]
    stretches += ["4111 1111 1111 1111", "5500-0000-0000-0004"] * 20 + [f"{k}.5" for k in range(60)] + [f"2024-01-{k}" for k in range(10, 30)]
    weights = personal_data.train(stretches)
    for number in ["+49 30 / 1234567", "4111 - 1111 - 1111 - 1111", "4111  1111  1111  1111", "+49  30   1234567"]:
        base, added = personal_data.find_spans(f"call {number} now", weights)
        assert [(a, b) for _, a, b in base + added] == [(5, 5 + len(number))], number


def test_emails_match_the_plain_pattern():
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for text in ["a@b.c%d@e.fg", "x@y @z a@b..c q@r.s.", "@@a@b.c@d.e", "no", "a@b.c-d@e.f"]:
        assert list(personal_data._emails(text)) == [m.span() for m in pattern.finditer(text)]


def test_segmentation_is_the_best_of_all():
    weights = personal_data.train(["1.2.3.4", "a@b.example.com", "x 5"] * 5, rounds=3)
    text = "1.2.3.4 9.9.9.9"
    n, places, rows, borders = personal_data._segments(text)
    scores = (rows @ weights.T).max(axis=1)

    def best(i):
        return 0.0 if i == n else max([best(i + 1), *(scores[k] + best(b) for k, (a, b) in enumerate(places) if a == i)])

    chosen = {(borders[a], borders[b]): scores[k] for k, (a, b) in enumerate(places)}
    assert sum(chosen[a, b] for _, a, b in personal_data.decode(text, weights)) == pytest.approx(best(0))


def test_secrets_by_pattern_and_by_randomness(spark):
    # Invented secrets.
    known = hashlib.sha1(b"made up").hexdigest()
    rows = [(k, f'{prose(k)} token = "{hashlib.sha1(str(k).encode()).hexdigest()}" internationalization', "s", "en", "x") for k in range(40)]
    ratios = secrets.train(secrets.labelled_pairs(spark.createDataFrame(rows + [(99, None, "s", "en", "x")], SCHEMA)))
    text = f"é secret: {known} and 7f3a9c1be28d40f65a71 internationalizations"
    base, added = secrets.find_spans(text, ratios)
    assert [(secrets.KINDS[k], text[a:b]) for k, a, b in base] == [("assign", f"secret: {known}"), ("hex", known)]
    assert [text[a:b] for _, a, b in added] == ["7f3a9c1be28d40f65a71"]


def test_url_rules_and_templates(spark):
    pages = [(k, f"https://Shop.example.net/{'spam' if k % 2 else 'news'}/{k}?q=1") for k in range(200)]
    pages += [(900, None), (901, "nothing"), (902, "http://a.example.org/es/1"), (903, "http://b.org/"), (904, "http://b.org")]
    labels = [(url, k % 2 == 0) for k, url in pages[:200]]
    found = url_filter.judge_urls(
        spark.createDataFrame(pages, "page_id int, url string"), spark.createDataFrame(labels, "url string, good boolean"), url_filter.RULES
    )
    rows = {r["row"]["page_id"]: r for r in found.collect()}
    assert len(rows) == len(pages)
    assert rows[0]["host"] == "shop.example.net" and (rows[0]["template"], rows[0]["verdict"]) == ("/news/*", "allow")
    assert {rows[k]["verdict"] for k in range(1, 200, 2)} == {"block"}
    assert (rows[900]["host"], rows[901]["path"]) == ("", "")
    assert (rows[902]["rule"], rows[902]["verdict"]) == ("example.org/es/", "block")
    assert rows[903]["rule"] == "org/" and rows[904]["rule"] is None


def test_url_templates_reach_the_last_segment(spark):
    pages = [(k, f"http://a.example.net/en/2024/05/x/{'casino' if k % 2 else 'news'}/{k}") for k in range(200)]
    pages += [(900, "http://a.example.net" + "/deep" * 300), (901, "http://a.example.net/en/")]
    labels = [(url, k % 2 == 0) for k, url in pages[:100]]
    found = url_filter.judge_urls(spark.createDataFrame(pages, "page_id int, url string"), spark.createDataFrame(labels, "url string, good boolean"), [])
    rows = {r["row"]["page_id"]: r for r in found.collect()}
    assert len(rows) == len(pages) and rows[0]["template"] == "/en/*/*/x/news/*"
    assert all(rows[k]["verdict"] == ("block" if k % 2 else "allow") for k in range(200))


def test_site_quality_on_held_out_documents(spark):
    # Made-up insults mark the bad documents.
    rows = [(k, prose(k) + (" rubbish nonsense" if k % 4 == 0 else ""), f"s{k % 5}", "en", "x") for k in range(400)] + [(999, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.filter("doc_id < 300").select("doc_id", (F.col("doc_id") % 4 != 0).alias("good"))
    model = site_quality.fit_classifier(docs, labels)
    scored = site_quality.shrink(site_quality.evidence(docs, model).drop("text"), "source", "lang").collect()
    assert len(scored) == len(rows)
    assert all((r["posterior"] > 0.5) == (r["doc_id"] % 4 != 0) for r in scored if 300 <= r["doc_id"] < 400)
    assert site_quality.fit_classifier(docs, labels.withColumn("good", F.lit(True))) is None


def test_secret_models_do_not_depend_on_the_split(spark):
    # Invented secrets; one of them also occurs as an ordinary word of another row.
    keys = [hashlib.md5(str(i).encode()).hexdigest() for i in range(20)]
    texts = [f"secret: {k} ordinary_identifier words{i % 3} repeated" for i, k in enumerate(keys)] + [keys[0].upper(), keys[1], None, ""]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, Base string")
    one, many = (secrets.train(secrets.labelled_pairs(docs.repartition(n))) for n in (1, 50))
    assert (one == many).all()
    assert secrets.labelled_words(docs).where("random").count() == len(keys)
    found = secrets.find_secrets(docs, one)
    assert found.columns == ["doc_id", "base", "added"] and found.select("base").count() == len(texts)
