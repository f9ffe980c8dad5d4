"""Sharding, importance resampling and ranked search against plain versions, on small rows made here."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import importance, jobs, ranges, search, sharding

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon É ß 7 x1".split()
ODD = [None, "", " \n\t ", "one", "É É é \x1c x\xa0y  \r\n z", "x" * 5000, "a-b_c A.B", "wörd  \n " * 3000, "名前 は 123", "alpha"]


def made(chance, n, most):
    return [" ".join(chance.choices(WORDS, range(1, len(WORDS) + 1), k=chance.randrange(1, most))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    found = made(random.Random(8), 150, 120)
    return [*found, *found[:15], *ODD]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with columns whose names the operators also use."""
    rows = [(i, text, "x", i, i, None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, rank long, shard long, key string").repartition(5)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def check_order(spark, found, expected_rows, by):
    rows = sorted(found.rows.collect(), key=lambda row: row.number)
    assert [row.number for row in rows] == list(range(len(expected_rows)))
    assert Counter(tuple(row.row) for row in rows) == Counter(expected_rows)
    keys = [by(row.row) for row in rows]
    assert keys == sorted(keys)
    before = 0
    for row in rows:
        assert row.before == before
        before += row.weight
    assert found.total == before


@pytest.mark.parametrize("samples", [1, 16])  # one sample a range leaves many overfull at first
def test_order_of_a_table_with_a_hot_key_and_giant_rows(spark, samples):
    chance = random.Random(3)
    rows = [("hot" if i % 3 else f"key {chance.randrange(400)}", chance.choice([0, 1, 5, 50_000]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "name string, size long, place int").repartition(4)
    found = ranges.ordered(df, [F.col("name"), -F.col("size")], F.col("size"), ranges=20, samples=samples)
    check_order(spark, found, rows, lambda row: (row.name, -row.size))
    sizes = Counter(row.range for row in found.rows.select("range").collect())
    assert max(sizes.values()) <= 4 * len(rows) / 20 + 1


def test_order_of_equal_rows_nulls_and_nothing(spark):
    df = spark.createDataFrame([(None, 2)] * 50 + [("a", 0)] * 50, "name string, size long")
    found = ranges.ordered(df, [F.col("name")], F.col("size"), ranges=8)
    check_order(spark, found, [(None, 2)] * 50 + [("a", 0)] * 50, lambda row: row.name or "")
    assert ranges.ordered(df.limit(0), [F.col("name")], F.col("size")).rows.count() == 0


def check_shards(rows, shards, sizes):
    assert Counter(row.size for row in rows) == Counter(sizes)
    for number in range(shards):
        of_shard = [row for row in rows if row.shard == number]
        assert sorted(row.slot for row in of_shard) == list(range(len(of_shard)))
        assert abs(sum(row.size for row in of_shard) - sum(sizes) / shards) <= max(sizes)
    assert {row.shard for row in rows} <= set(range(shards))


def test_shards_have_even_sizes_and_gapless_slots(spark):
    chance = random.Random(5)
    rows = [(i, chance.choice([0, 1, 3, 40, 900]), chance.randrange(50) if i % 3 else 7, "mine") for i in range(4000)]
    df = spark.createDataFrame(rows, "doc long, size long, name long, slot string").repartition(6)
    found = sharding.shard(df, 7, F.col("size"), [F.col("name")])
    assert found.columns == ["doc", "size", "name", "shard", "slot"]
    found = found.collect()
    check_shards(found, 7, [row[1] for row in rows])
    by_place = [row.name for row in sorted(found, key=lambda row: (row.shard, row.slot))]
    assert by_place == sorted(by_place)


def test_shards_of_few_rows_of_no_size_and_of_nothing(spark):
    few = spark.createDataFrame([(1, 5), (2, 5), (3, None)], "doc long, size long")
    assert {(row.shard, row.slot) for row in sharding.shard(few, 16, F.col("size"), [F.col("doc")]).collect() if row.size} == {(4, 0), (12, 0)}
    none = few.withColumn("size", F.lit(0))
    assert {(row.shard, row.slot) for row in sharding.shard(none, 4, F.col("size"), [F.col("doc")]).collect()} == {(0, 0), (0, 1), (0, 2)}
    assert sharding.shard(few.limit(0), 16, F.col("size"), [F.col("doc")]).count() == 0


def test_document_shards_keep_equal_texts_side_by_side(spark, docs, texts, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.document_shards(spark, str(tmp_path), 5).collect()
    assert {row.doc_id: (row.size, row.text_crc32) for row in found} == {
        i: (len((text or "").encode()) + 1, zlib.crc32((text or "").encode())) for i, text in enumerate(texts)}
    check_shards(found, 5, [row.size for row in found])
    place = {row.doc_id: i for i, row in enumerate(sorted(found, key=lambda row: (row.shard, row.slot)))}
    assert all(abs(place[i] - place[i + 150]) == 1 for i in range(15) if texts.count(texts[i]) == 2)


def test_checksums_of_rows_and_of_long_features():
    rows = np.random.default_rng(1).integers(0, 256, (40, 9), np.uint8)
    assert importance.crc32_of_rows(rows).tolist() == [zlib.crc32(row.tobytes()) for row in rows]
    found = importance.features([b"x" * 3000 + b" B," + b"y" * 999], 10_000)
    long = b"x" * 3000 + b" b " + b"y" * 999
    assert found.buckets[2][0] == zlib.crc32(long) % 10_000
    assert found.buckets[1].tolist() == [zlib.crc32(long[:3002]) % 10_000, zlib.crc32(long[3001:]) % 10_000, -1]


def plain_draw(docs, target, percent, min_words, seed):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    found = {i: features(text) for i, text in enumerate(docs)}
    s, t = Counter(b for _, of_text in found.values() for b in of_text), Counter(b for text in target for b in features(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    weight = {i: sum(gain[b] for b in of_text) for i, (_, of_text) in found.items()}
    chance = {i: (int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32 for i in found}
    score = {i: weight[i] + math.floor(-1000 * math.log(-math.log(chance[i]))) for i in found}
    eligible = sorted((i for i, (n, _) in found.items() if n >= min_words), key=lambda i: (-score[i], i))
    rank = {i: place for place, i in enumerate(eligible[: percent * len(eligible) // 100], 1)}
    return {(i, len(found[i][1]), weight[i], score[i], rank.get(i)) for i in found}


def test_importance_draw_equals_a_plain_one(spark, docs, texts):
    target = [*made(random.Random(9), 20, 30), None, "", "Alpha, ALPHA"]
    target_rows = spark.createDataFrame([(text,) for text in target], "text string")
    found = importance.importance_draw(docs, target_rows, percent=30, min_words=5, seed=3)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    expected = plain_draw(texts, target, 30, 5, 3)
    assert {tuple(row) for row in found.collect()} == expected
    drawn = importance.resample(docs, target_rows, percent=30, min_words=5, seed=3)
    assert drawn.columns == docs.columns
    assert {row.doc_id for row in drawn.collect()} == {row[0] for row in expected if row[4]}


def test_importance_draw_of_repeated_and_keyless_rows_and_of_nothing(spark):
    text = " ".join(WORDS)
    rows = spark.createDataFrame([("a", text)] * 4 + [(None, text), ("b", None)], "doc_id string, text string")
    none = spark.createDataFrame([], "doc_id string, text string")
    found = importance.importance_draw(rows, rows, percent=50).collect()
    assert sorted((row.doc_id or "", row["rank"] or 0) for row in found) == [("", 0), ("a", 0), ("a", 0), ("a", 1), ("a", 2), ("b", 0)]
    assert {row.score for row in found if row.doc_id is None} == {None}
    assert importance.importance_draw(none, rows).count() == 0
    assert importance.importance_draw(rows, none).count() == 6


def plain_search(docs, queries, most):
    def terms(text):
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(text)))

    held = {i: found for i, found in ((i, terms(text)) for i, text in enumerate(docs)) if found}
    n, total, df = len(held), sum(found.total() for found in held.values()), Counter(term for found in held.values() for term in found)
    weight = {term: math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1))) for term in df}
    rows = set()
    for query, text in enumerate(queries):
        scores = []
        for i, found in held.items():
            length = 25 + 75 * found.total() * n // total
            score = sum(times * weight[term] * (10**9 * found[term] // (1000 * found[term] + 8 * length)) for term, times in terms(text).items() if found[term])
            scores.append((-score, i))
        rows |= {(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:most], 1) if score}
    return rows


@pytest.mark.parametrize("each", [500, 4])
def test_ranked_search_equals_a_plain_one(spark, docs, texts, monkeypatch, each):
    monkeypatch.setattr(search, "ROUND_QUERIES", each)  # 4: several rounds
    monkeypatch.setattr(search, "_CELLS", 200)
    monkeypatch.setattr(search, "_READ", 50)  # the automaton goes on in the middle of a text
    queries = [*made(random.Random(10), 12, 12), None, "", "nowhere", "É alpha alpha ALPHA", "名前 x1,7 beta_gamma"]
    asked = spark.createDataFrame(list(enumerate(queries)), "item_id int, text string")
    found = search.ranked_search(docs, asked, most=6)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(plain_search(texts, queries, 6))


def test_ranked_search_with_text_keys_repeated_rows_and_nothing(spark):
    rows = spark.createDataFrame([("b", "alpha"), ("a", "alpha"), ("a", "alpha"), (None, "alpha"), ("c", None), ("d", "beta beta"), ("e", "x")], "doc_id string, text string")
    asked = spark.createDataFrame([("q", "Alpha"), ("q", "Alpha"), (None, "beta")], "item_id string, text string")
    found = [(row.item_id, row["rank"], row.doc_id) for row in search.ranked_search(rows, asked).collect()]
    assert Counter(found) == Counter([("q", 1, "a"), ("q", 2, "a"), ("q", 3, "b"), ("q", 4, None)] * 2 + [(None, 1, "d")])
    assert search.ranked_search(rows.limit(0), asked).count() == search.ranked_search(rows, asked.limit(0)).count() == 0


def test_ranked_search_adds_scores_of_long_queries_exactly():
    terms = search.Terms([b"a " * 3_000_000 + b"b"])
    ranking = search.Ranking(terms, np.array([3001, 2]), 4, 8, 10)
    n_words, doc, term, counts = terms.read([b"a b", None])
    length = 25 + 75 * 2 * 4 // 8
    part = 10**9 // (1000 + 8 * length)
    assert ranking.scores(n_words, doc, term, counts).tolist() == [[3_000_000 * 3001 * part + 2 * part], [0]]
