"""Test the classifiers against reference implementations and on held-out data. Junk and insults are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from cohortcast.llm import toxicity
from cohortcast.llm.learning import sample_examples
from cohortcast.llm.quality import (
    Features,
    QualityModel,
    extract_features,
    fit_quality,
    score_quality,
    train,
)
from cohortcast.llm.texts import Texts
from cohortcast.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    plain_words,
    generate_prose,
)

INSULTS = ["blockhead", "nincompoop", "dunderwit"]


def make_labels(spark, label_col, values):
    return spark.createDataFrame(
        list(enumerate(values)), f"doc_id bigint, {label_col} int"
    )


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(9)
    model = QualityModel(
        np.array([0.3]), rng.normal(size=9), rng.normal(size=(4, 9)), ()
    )
    columns = np.array([0, 2, 3, 8])
    values = rng.normal(size=4)
    vectors = model.factors[:, columns].T * values[:, None]
    logit = (
        0.3
        + model.weights[columns] @ values
        + sum(a @ b for a, b in combinations(vectors, 2))
    )
    scores, _ = model.evaluate(Features(columns, values, np.array([0, 0, 4])))
    assert list(scores) == pytest.approx(
        [1 / (1 + np.exp(-0.3)), 1 / (1 + np.exp(-logit))]
    )


def test_feature_interactions_learn_xor_pattern():
    features = Features(
        np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8), np.arange(0, 9, 2)
    )
    labels = np.array([1, 0, 0, 1])
    scores, _ = QualityModel(*train(features, labels, 4, rank=2), ()).evaluate(features)
    assert np.abs(scores - labels).max() < 0.1


def test_quality_model_separates_held_out_prose_from_junk(spark):
    rng = random.Random(10)

    def generate_text(is_good):
        words = generate_prose(rng, rng.randint(20, 120)).split()
        return (
            " ".join(words)
            if is_good
            else rng.choice([" | ".join(words), " ".join(sorted(words[:9] * 7))])
        )

    labels = [int(rng.random() < 0.8) for _ in range(400)]
    docs = make_documents(spark, map(generate_text, labels)).withColumn(
        "size", F.when(F.col("doc_id") % 9 > 0, F.length("text"))
    )
    model = fit_quality(
        docs, make_labels(spark, "quality", labels[:300]), metadata=["size"]
    )
    assert [
        int(row.quality_score >= 0.7)
        for row in collect_sorted(score_quality(docs, model))
    ][300:] == labels[300:]


def test_toxicity_model_generalizes_to_unseen_misspellings(spark):
    rng = random.Random(11)
    labels = [int(rng.random() < 0.15) for _ in range(500)]
    texts = [
        " ".join([generate_prose(rng, 100), *rng.choices(INSULTS, k=2 * is_toxic)])
        for is_toxic in labels
    ]
    model = fit_toxicity(
        make_documents(spark, texts), make_labels(spark, "toxic", labels[:400])
    )

    misspelt = [
        f"{generate_prose(rng, 20)} {word}"
        for word in ("blokhead", "NINCOMPOOOP", "dunderw1ts")
    ]
    scored = collect_sorted(
        score_toxicity(make_documents(spark, [*texts[400:], *misspelt, None]), model)
    )
    assert [int(row.toxicity_score >= 0.5) for row in scored] == [
        *labels[400:],
        1,
        1,
        1,
        0,
    ]


def test_toxicity_model_distinguishes_long_compound_from_benign_subwords(spark):
    rng = random.Random(12)
    labels = [int(rng.random() < 0.15) for _ in range(500)]
    texts = [
        f"{generate_prose(rng, 60)} mudwumps budwumpet {'mudwumpet' * is_toxic}"
        for is_toxic in labels
    ]
    model = fit_toxicity(
        make_documents(spark, texts), make_labels(spark, "toxic", labels[:400])
    )
    scored = collect_sorted(score_toxicity(make_documents(spark, texts[400:]), model))
    assert [int(row.toxicity_score >= 0.5) for row in scored] == labels[400:]


def test_models_trained_without_labels_reject_nothing(spark):
    docs = make_documents(spark, ["some text"])
    labels = make_labels(spark, "label", [])
    scored = score_toxicity(docs, fit_toxicity(docs, labels, "label"))
    scored = score_quality(scored, fit_quality(docs, labels, "label"))
    assert tuple(
        scored.select("toxicity_score", "quality_score").first()
    ) == pytest.approx((1 / 3, 0.75))


def test_sampling_respects_limits_and_ignores_invalid_labels(spark):
    docs = make_documents(spark, ["x" * 100] * 60)
    rows = [
        (0, None),
        (1, 7),
        (2, 0),
        (2, 1),
        (None, 1),
        (99, 1),
        (3, 1),
        *((n, n % 2) for n in range(3, 60)),
    ]
    labels = spark.createDataFrame(rows, "doc_id bigint, label int")

    def sample_doc_ids(max_examples, max_bytes):
        examples = sample_examples(
            docs.union(docs), labels, "label", max_examples, max_bytes
        )
        return [row.doc_id for row in collect_sorted(examples)]

    assert sample_doc_ids(1000, 10**6) == list(range(3, 60))
    count_limited = sample_doc_ids(20, 10**6)
    byte_limited = sample_doc_ids(20, 550)
    assert (len(count_limited), len(byte_limited)) == (20, 5) and set(
        byte_limited
    ) < set(count_limited)


def test_features_match_per_text_reference():
    def compute_reference_features(text, size):
        words = plain_words(text)
        data = (text or "").encode()
        n_words = max(len(words), 1)
        dense = np.zeros(2**14)
        for bucket, count in Counter(
            xxh32_intdigest(word) % 2**14 for word in words
        ).items():
            dense[bucket] = math.sqrt(count / n_words)
        char_classes = [
            b"#$%&*+/<=>@[\\]^_`{|}~",
            b".,;:!?",
            b"0123456789",
            bytes(range(65, 91)),
            b"\n",
        ]
        statistics = [
            *(
                math.sqrt(sum(byte in char_class for byte in data) / n_words)
                for char_class in char_classes
            ),
            math.log10(1 + len(words)) / 6,
            sum(map(len, words)) / n_words / 16,
            sum(len(word) <= 3 for word in words) / n_words,
            math.sqrt(sum(a == b for a, b in pairwise(words)) / n_words),
            (len(words) - len(set(words))) / n_words,
            math.log10(1 + size) / 6,
        ]
        return [
            *dense,
            *(
                max(0, 1 - abs(8 * min(value, 1) - knot))
                for value in statistics
                for knot in range(9)
            ),
        ]

    texts = [
        *EDGE_CASE_TEXTS,
        "Buy NOW!! 50% off | buy buy\n$9",
        generate_prose(random.Random(3), 300),
    ]
    columns, values, offsets = extract_features(
        Texts.of(texts), pa.array([[37.0 * n] for n in range(len(texts))])
    )
    for i, (start, end) in enumerate(pairwise(offsets)):
        expected = compute_reference_features(texts[i], 37 * i)
        assert np.allclose(
            np.bincount(columns[start:end], values[start:end], len(expected)), expected
        )


def test_toxicity_score_is_softmax_of_mean_word_vector():
    def iter_ngram_buckets(word):
        padded = f"<{word.decode()}>"
        for length in toxicity._NGRAM_LENGTHS:
            for start in range(len(padded) - length + 1):
                ngram_hash = 0
                for character in padded[start : start + length]:
                    ngram_hash = (
                        (ngram_hash + ord(character))
                        * int(toxicity._HASH_MULTIPLIER)
                        % 2**64
                    )
                yield ngram_hash >> (64 - toxicity._BUCKET_BITS)

    rng = np.random.default_rng(7)
    texts = [
        *EDGE_CASE_TEXTS[:8],
        "You BLOCKHEAD, you",
        generate_prose(random.Random(3), 100),
    ]
    known_buckets = sorted(
        {
            bucket
            for text in texts
            for word in plain_words(text)
            for bucket in iter_ngram_buckets(word)
        }
    )[::2]
    embeddings = rng.normal(0, 0.002, (len(known_buckets), 5))
    output_weights = rng.normal(size=(5, 2))
    bias = np.array([1, -1])
    vector_by_bucket = dict(zip(known_buckets, embeddings))
    expected = []
    for words in map(plain_words, texts):
        total = sum(
            (
                vector_by_bucket.get(bucket, 0)
                for word in words
                for bucket in iter_ngram_buckets(word)
            ),
            np.zeros(5),
        )
        exp_logits = np.exp(
            toxicity._SCALE * total / max(len(words), 1) @ output_weights + bias
        )
        expected.append(exp_logits[1] / exp_logits.sum())
    model = ToxicityModel(np.array(known_buckets), embeddings, output_weights, bias)
    assert list(model.probabilities(Texts.of(texts))) == pytest.approx(
        expected, rel=1e-4
    )
