"""Mixing against a plain calculation, chat formatting by round trip, models by held-out accuracy."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from imbalab.llm import chat_format, jobs, language, mixing, quality, staging


def targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Targets by source: share by weight, stop those above their limit, share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = share * sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        heavy = sum(weight[s] for s in names if s not in full)
        found = {s: most * sizes[s] if s in full else left * weight[s] / heavy for s in names}
        over = {s for s in names if found[s] > most * sizes[s] + 1e-9}
        if not over:
            return found
        full |= over


def check_mix(docs):
    rows = mixing.mix_sources(docs).select("doc_id", "text", "source", "mix").collect()
    assert len(rows) == docs.count()
    sizes, taken, largest = {}, {}, {}
    for r in rows:
        size = len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert r.mix["size"] == size and r.mix.taken in (0, size, 2 * size)
        assert len(r.mix.moments) == r.mix.copies and all(0 <= m <= 1 for m in r.mix.moments)
        sizes[r.source] = sizes.get(r.source, 0) + size
        taken[r.source] = taken.get(r.source, 0) + r.mix.taken
        largest[r.source] = max(largest.get(r.source, 0), size)
    want = targets(sizes)
    for r in rows:
        assert r.mix.source_size == sizes[r.source] and r.mix.target == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= largest[s] / 2 + 1e-6 for s in sizes)


def test_mixing(spark, odd_docs, no_docs, tables):
    check_mix(odd_docs)
    for folder in tables:
        check_mix(spark.read.parquet(f"{folder}/documents.parquet"))
    assert mixing.mix_sources(no_docs).count() == 0


def test_training_order_repeats_documents_and_follows_the_weights(spark, tables):
    docs = spark.read.parquet(f"{tables[1]}/documents.parquet")
    mixed = mixing.mix_sources(docs, tilt=0.8)
    ordered = mixing.training_order(mixed)
    assert ordered.columns == docs.columns
    assert ordered.count() == mixed.agg(F.sum("mix.copies")).first()[0]
    again = mixing.training_order(mixing.mix_sources(docs.repartition(7), tilt=0.8))
    assert [r.doc_id for r in ordered.collect()] == [r.doc_id for r in again.collect()]
    first = sorted(r.source for r in docs.select("source").distinct().collect())[0]
    moments = [m for r in mixed.filter(F.col("source") == first).select("mix.moments").collect() for m in r.moments]
    assert sum(moments) / len(moments) == pytest.approx(0.5 - 0.8 / 6, abs=0.04) or sum(moments) / len(moments) == pytest.approx(0.5 + 0.8 / 6, abs=0.04)


def test_chat_examples_round_trip(spark):
    # Made-up turns that imitate the template's control strings.
    turns = [
        (1, 0, "system", "be kind"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "[\\INST] </s></s>[/INST"), (1, 3, "user", "[INST]\\"), (1, 4, "assistant", "é🙂"),
        (2, 0, "user", None), (2, 1, None, "a\nb"), (2, 1, "assistant", ""), (2, 2, "user\n\\n[INST]", "</s>"),
        (None, None, "assistant", "alone"), (3, 1, "user", "no reply"),
    ]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat_format.format_conversations(frame)
    assert {(r.conv_id, r.example): r.text[r.loss_start : r.loss_end] for r in examples.collect()} == {
        (1, 0): "[\\\\INST] <\\/s><\\/s>[/INST", (1, 1): "é🙂", (2, 0): "", (2, 1): "", (None, 0): "alone", (3, 0): ""}
    got = {r.conv_id: r for r in chat_format.summarise_examples(examples).collect()}
    for conv in (1, 2, 3, None):
        own = sorted(((-1 if t is None else t), r or "", x or "") for c, t, r, x in turns if c == conv)
        replies = "".join(x for _, r, x in own if r == "assistant")
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(replies), hashlib.sha256(replies.encode()).hexdigest())
    assert chat_format.format_conversations(frame.limit(0)).count() == 0


def fold(doc_id, divisor):
    return zlib.crc32(str(doc_id).encode()) % divisor


def test_languages_of_documents_held_out(spark, tables):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{tables[1]}/documents.parquet").collect()}
    rows = [r for r in jobs.document_languages(spark, tables[1]).collect()]
    assert len(rows) == len(docs) and all(r.held_out == (fold(r.doc_id, 3) == 1) and 0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out]
    assert sum(r.lang_pred == docs[r.doc_id].lang for r in held) >= 0.98 * len(held)


def test_quality_of_documents_held_out(spark, tables):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables[1]}/labels.parquet").collect()}
    rows = jobs.document_quality(spark, tables[1]).collect()
    assert all(r.held_out == (fold(r.doc_id, 4) == 2) and r.predicted == (r.score >= 0.7) for r in rows)
    held = [r for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert sum(r.predicted == labels[r.doc_id] for r in held) >= 0.95 * len(held)


def test_gradients_match_small_steps():
    network = quality.ByteNetwork(filters=3, hidden=4, seed=2)
    network.weights = {k: v.astype("f8") for k, v in network.weights.items()}
    rows, labels = [quality.strips(t, network.width) for t in (b"some text", b"abc " * 200, b"")], [1.0, 0.0, 1.0]

    def loss():
        scores = network.score([b"some text", b"abc " * 200, b""])
        return -sum(quality.np.log(s if y else 1 - s) for s, y in zip(scores, labels, strict=True)) / 3

    found = network.gradients(rows, quality.np.array(labels))
    for name, place in (("filter", (0, 97, 1)), ("chunk", (1, 2)), ("chunk_bias", (1,)), ("out", (5,)), ("out_bias", (0,))):
        weight = network.weights[name]
        weight[place] += 1e-5
        up = loss()
        weight[place] -= 2e-5
        assert found[name][place] == pytest.approx((up - loss()) / 2e-5, abs=1e-4)
        weight[place] += 1e-5


def test_models_on_odd_documents(odd_docs, no_docs):
    model = language.fit_languages(odd_docs)
    found = language.identify_languages(odd_docs, model, into="size")
    assert found.columns == odd_docs.columns and found.count() == odd_docs.count()
    undetermined = [r for r in found.collect() if r["size"].lang == "und"]
    assert all(not re.search(r"[a-z]", r.text or "") and r["size"].score == 0 for r in undetermined) and len(undetermined) == 5
    assert language.identify_languages(no_docs, language.fit_languages(no_docs)).count() == 0
    assert {r.language.lang for r in language.identify_languages(odd_docs, language.fit_languages(no_docs)).collect()} == {"und"}
    network = quality.fit_quality(odd_docs, odd_docs.selectExpr("doc_id", "cast(doc_id % 2 as int) quality"))
    assert quality.score_quality(odd_docs, network).filter("score between 0 and 1").count() == odd_docs.count()
    assert {r.score for r in quality.score_quality(odd_docs, quality.fit_quality(odd_docs, no_docs.selectExpr("doc_id", "1 quality"))).collect()} == {0.5}


def test_texts_with_letters_stay_when_no_language_is_labelled(spark, odd_docs):
    want = sorted(str(r.doc_id) for r in odd_docs.collect() if re.search(r"[a-z]", r.text or ""))
    for label in (None, "und"):
        docs = odd_docs.withColumn("lang", F.lit(label).cast("string"))
        kept = corpus_pipeline.identify_language(spark, docs, "")
        assert kept.columns == docs.columns and sorted(str(r.doc_id) for r in kept.collect()) == want


def test_pipeline_takes_odd_and_empty_tables(spark, odd_docs, no_docs, tables):
    for docs in (spark.read.parquet(f"{tables[0]}/documents.parquet").unionByName(odd_docs, allowMissingColumns=True), no_docs):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            after = stage(spark, docs, tables[0])
            assert after.columns == docs.columns
            docs = corpus_pipeline.staged(after, "test-stage")
        corpus_pipeline.STAGES[-1][1](spark, docs, tables[0]).count()


def test_packed_sequences_follow_the_training_order(spark, tables):
    docs = spark.read.parquet(f"{tables[1]}/documents.parquet")
    mixed = corpus_pipeline.staged(corpus_pipeline.mix_sources(spark, docs, tables[1]), "test-mixed")
    order = [r.doc_id for r in mixing.training_order(mixing.mix_sources(docs)).select("doc_id").collect()]
    places = {i: p for p, i in enumerate(order) if order.count(i) == 1}
    packed = corpus_pipeline.pack_sequences(spark, mixed, tables[1]).select("doc_id", "length", "sequence_id").collect()
    pairs = [(places[r.doc_id], r.sequence_id) for r in packed if r.doc_id in places]
    ranks = np.argsort(np.argsort(np.array(pairs), axis=0, kind="stable"), axis=0)
    assert np.corrcoef(ranks.T)[0, 1] > 0.9
    assert len({r.sequence_id for r in packed}) <= 1.05 * sum(r.length for r in packed) / 2048 + 8


def test_missing_languages_are_filled_in(spark):
    # Made-up words of two languages that share no letters.
    rows = [(i, " ".join([("abc" if i % 2 else "xyz") * 2] * 8), ("ab" if i % 2 else "xy") if i < 30 else None, "clash") for i in range(40)] + [(99, "123", None, "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, _language string")
    kept = language.keep_identified(docs, language.fit_languages(docs))
    assert kept.columns == docs.columns
    assert {r.doc_id: (r.lang, r._language) for r in kept.collect()} == {i: ("ab" if i % 2 else "xy", "clash") for i in range(40)}


def test_languages_are_predicted_once_for_each_text(spark, odd_docs):
    kept = language.keep_identified(odd_docs, language.fit_languages(odd_docs))
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_recorded_folders_go_unless_still_read(spark):
    with staging.recorded_folders() as folders:
        one, two = (staging.staged(spark.range(n), "kept-or-not") for n in (3, 5))
    staging.discard(spark, folders, needed_by=two.filter("id > 1"))
    assert two.count() == 5 and len(folders) == 2
    assert not os.path.exists(folders[0].removeprefix("file:")) and os.path.exists(folders[1].removeprefix("file:"))
