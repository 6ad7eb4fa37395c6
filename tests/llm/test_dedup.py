"""Exact and near copies against brute force."""

import inspect
import math
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from imbalab.llm import exact_dedup, ngram_join, vector_join
from imbalab.llm.staging import recorded_folders
from imbalab.llm.components import components


def reach(nodes, links):
    """Smallest node that each node reaches."""
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(rng.randint(100, 160), rng.randint(100, 160)) for _ in range(40)] + [(7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = reach({n for link in links for n in link}, links)
    assert got == {n: r for n, r in want.items() if any(n in link and link[0] != link[1] for link in links)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def copies(docs):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")].append(r.doc_id)
    rows = []
    for ids in groups.values():
        ids.sort(key=lambda i: (i is None, i or 0))
        rows += [(i, ids[0], len(ids), n == 0) for n, i in enumerate(ids)]
    return sorted(rows, key=str)


def test_exact_copies(odd_docs, no_docs, spark):
    got, _ = exact_dedup.find_copies(odd_docs)
    assert sorted((tuple(r) for r in got.select("doc_id", "keep_id", "group_size", "kept").collect()), key=str) == copies(odd_docs)
    assert exact_dedup.find_copies(no_docs)[0].count() == 0
    kept = exact_dedup.distinct_documents(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == sum(r[3] for r in copies(odd_docs))


def test_texts_with_equal_digests_stay_apart(odd_docs):
    got, _ = exact_dedup.find_copies(odd_docs, digest=lambda text: F.substring(F.sha2(text, 256), 1, 1))
    assert sorted((tuple(r) for r in got.select("doc_id", "keep_id", "group_size", "kept").collect()), key=str) == copies(odd_docs)


def grams(text, n=5):
    words = (text or "").lower().split()
    size = min(n, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if size else set()


def near_copies(rows, threshold=0.8):
    """(row number, links, first row of its class) by comparing all pairs."""
    sets = [grams(r.text) for r in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if sets[i] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])]
    return links


def check_near_copies(docs):
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0))
    links = near_copies(rows)
    root = reach(range(len(rows)), links)
    want = sorted(((rows[i].doc_id, rows[root[i]].doc_id, sum(i in link for link in links), i == root[i]) for i in range(len(rows))), key=str)
    got, _ = ngram_join.find_near_copies(docs)
    assert sorted((tuple(r) for r in got.select("doc_id", "class_id", "n_links", "kept").collect()), key=str) == want
    return links


def test_near_copies_of_odd_documents(odd_docs, no_docs):
    assert check_near_copies(odd_docs)
    assert ngram_join.find_near_copies(no_docs)[0].count() == 0
    assert ngram_join.distinct_documents(odd_docs).columns == odd_docs.columns


def test_large_group_of_near_copies_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_NODES", 16)
    rng, base = random.Random(2), [f"word{i}" for i in range(120)]
    rows = []
    for i in range(150):
        words = list(base)
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = f"other{rng.randrange(1000)}"
        rows.append((i, " ".join(words)))
    assert len(check_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))) > 1000


def test_two_long_near_copies_count_their_link_once(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", 400)
    rows = []
    for i in range(12):
        words = [f"topic{i}word{j}" for j in range(300)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join([*words, "end"]))]
    assert len(check_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))) == 12


def test_pruning_loses_no_more_pairs_than_the_bands():
    """Probability that a pair at the threshold is dropped at any of the steps, its signature values agreeing independently."""
    threshold, step = 0.8, ngram_join.STEP
    needed = ngram_join.needed_agreements(threshold, inspect.signature(ngram_join.find_near_copies).parameters["tolerance"].default)
    agreed, lost = {0: 1.0}, 0.0
    for compared in range(step, ngram_join.VALUES + 1, step):
        after = defaultdict(float)
        for m, chance in agreed.items():
            for more in range(step + 1):
                after[m + more] += chance * math.comb(step, more) * threshold**more * (1 - threshold) ** (step - more)
        lost += sum(chance for m, chance in after.items() if m < needed[compared])
        agreed = {m: chance for m, chance in after.items() if m >= needed[compared]}
    assert lost <= (1 - threshold**ngram_join.BAND_VALUES) ** ngram_join.BANDS


def near_vectors(rows, cosine):
    """Vectors linked by comparing all pairs in double precision."""
    good = {i: v for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v) and any(v)}
    unit = {i: [c / math.sqrt(math.fsum(x * x for x in v)) for c in v] for i, v in good.items()}
    return [(i, j) for i in unit for j in unit if i < j and len(unit[i]) == len(unit[j]) and math.fsum(a * b for a, b in zip(unit[i], unit[j])) >= cosine]


def test_near_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "HOME_ROWS", 20)
    monkeypatch.setattr(vector_join, "VISITOR_ROWS", 30)
    rng = random.Random(4)
    vectors = []
    for c in range(12):
        centre = [rng.gauss(0, 1) for _ in range(16)]
        vectors += [[x + rng.gauss(0, 0.25) for x in centre] for _ in range(15)]
    vectors += [vectors[0]] * 3 + [[2 * x for x in vectors[1]], None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [1.0, 2.0], [1.0, 2.1], [3.0], [5.0], [-5.0]]
    rows = list(enumerate(vectors))
    links = near_vectors(rows, 0.95)
    root = reach(range(len(rows)), links)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_join.join_near_vectors(df).collect()}
    assert got == {i: (sum(i in link for link in links), root[i], root[i] == i) for i, _ in rows}
    assert len(links) > 300 and vector_join.join_near_vectors(df.limit(0)).count() == 0


def test_near_vectors_are_stored_a_fixed_number_of_times(spark):
    rng = random.Random(5)
    df = spark.createDataFrame([(i, [rng.gauss(0, 1) for _ in range(16)]) for i in range(2000)], "vec_id long, embedding array<float>")
    with recorded_folders() as folders:
        assert vector_join.join_near_vectors(df).count() == 2000
    assert sum(spark.read.parquet(f).count() for f in folders) < 2 * 2000
