from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    create_texts_df,
    with_insults,
)
from tickloom.llm import convolution
from tickloom.llm.convolution import TextCNN, embedding_indices
from tickloom.llm.toxicity import (
    ToxicityModel,
    _collect_training_texts,
    calibrate_thresholds,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def documents(spark):
    """Return a synthetic corpus in which every fifth document is toxic."""
    rows = [(doc_id, "de" if doc_id % 3 == 0 else "en") for doc_id in range(600)]
    rows = [
        (doc_id, lang, generate_text(doc_id, 30 + doc_id % 150, lang))
        for doc_id, lang in rows
    ]
    rows = [
        (n, lang, text if n % 5 else with_insults(text, n, lang))
        for n, lang, text in rows
    ]
    return spark.createDataFrame(rows, "doc_id bigint, lang string, text string")


@pytest.fixture(scope="module")
def model(spark, documents):
    edge_case_df = spark.createDataFrame(
        [(-1, None, None), (-2, "en", ""), (None, "en", "x")] * 2, documents.schema
    )
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 1),
        (-1, 0),
        (-2, 0),
        (401, None),
        (None, 1),
        (9999, 1),
    ]
    return ToxicityModel.train(
        documents.union(edge_case_df),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        steps=300,
    )


def random_network() -> TextCNN:
    rng = np.random.default_rng(2)
    kernels = rng.normal(size=(3, 24, 8)) * convolution._tap_mask()
    return TextCNN(
        rng.normal(0, 0.1, (1 << 20, 8)),
        kernels,
        *rng.normal(0, 0.2, (2, 24)),
        np.zeros(1),
    )


def test_gradients_match_finite_differences():
    network = random_network()
    labels = np.array([1, 0, 1, 0])
    texts = pa.array([generate_text(1, 30), "", "one", generate_text(2, 9)])
    indices, lengths = embedding_indices(texts)
    word_indices, word_grads, dense_grads = convolution._compute_gradients(
        network, np.split(indices, np.cumsum(lengths)[:-1]), labels
    )
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, word_indices, word_grads[:, None])

    def compute_loss(perturbed: TextCNN) -> float:
        return -np.log(np.abs(1 - labels - perturbed.scores(texts))).mean()

    for name, gradient in zip(TextCNN._fields, [embedding_grads, *dense_grads]):
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        loss_plus, loss_minus = (
            compute_loss(
                network._replace(**{name: getattr(network, name) + sign * step})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2e-3 == pytest.approx(
            np.linalg.norm(gradient), rel=0.01
        )


def test_scores_are_independent_of_chunking_and_batching(monkeypatch):
    network = random_network()
    texts = [generate_text(seed, 1 + 7 * seed) for seed in range(12)]
    unbatched_scores = [network.scores(pa.array([text]))[0] for text in texts]
    monkeypatch.setattr(convolution, "_WORDS_AT_ONCE", 5)
    assert network.scores(pa.array(texts)) == pytest.approx(unbatched_scores)


def test_accuracy_on_held_out_documents(model, documents):
    predictions = model.judge(documents.filter("doc_id >= 400")).collect()
    assert np.mean([row.toxic == (row.doc_id % 5 == 0) for row in predictions]) >= 0.98


def test_detects_insults_at_end_of_long_text(spark, model):
    df = create_texts_df(
        spark, [(1, generate_text(7, 60_000) + " Blockwit, dungmind!")]
    ).withColumn("lang", lit("en"))
    assert model.judge(df).first().toxic


def test_scores_every_edge_case_row(spark, model):
    df = create_texts_df(
        spark, make_edge_case_rows(), "score", "toxic", "threshold", "row"
    )
    df = df.withColumn("lang", lit(None).cast("string"))
    predictions_df = model.judge(df)
    assert predictions_df.columns == [
        "doc_id",
        "text",
        "row",
        "lang",
        "score",
        "threshold",
        "toxic",
    ]
    actual = predictions_df.collect()
    assert Counter(row[:2] for row in actual) == Counter(make_edge_case_rows())
    assert all(0 <= row.score <= 1 and row.threshold == 0.5 for row in actual)
    assert (
        len({(row.score, row.toxic) for row in actual if not (row.text or "").strip()})
        == 1
    )
    assert model.judge(df.limit(0)).isEmpty()


def test_calibrated_thresholds_separate_labels_per_language(spark):
    scores = {
        "low": (0.05, 0.25),
        "high": (0.75, 1.0),
        "usual": (0.0, 0.9),
        None: (0.1, 0.2),
    }
    rows = [
        (lang, score, label)
        for lang, label_scores in scores.items()
        for label, score in enumerate(label_scores)
    ] * 20
    scored_df = spark.createDataFrame(
        [*rows, ("rare", 0.95, 0)], "lang string, score double, label int"
    )
    assert dict(calibrate_thresholds(scored_df).collect()) == {
        "low": 0.25,
        "high": 97 / 128,
        "usual": 0.5,
        "rare": 0.5,
    }


def test_samples_each_label_in_draw_order_up_to_half_the_byte_budget(spark):
    clean = [
        ("too long " * 9, 0, -5),
        ("a b c", 0, 2),
        ("a b c", 0, 3),
        ("d", 0, 1),
        ("e ff", 0, 4),
        ("g", 0, 5),
    ]
    toxic = [("h i j k", 1, 0), ("l m n o p", 1, 6)]
    texts, labels = _collect_training_texts(
        spark.createDataFrame(toxic + clean, "text string, label int, draw bigint"), 20
    )
    expected = [
        embedding_indices(pa.array([text]))[0].tolist()
        for text in ("d", "a b c", "e ff", "h i j k")
    ]
    assert [text.tolist() for text in texts] == expected and labels.tolist() == [
        0,
        0,
        0,
        1,
    ]


def test_empty_labels_produce_no_toxic_predictions(spark, documents):
    assert (
        ToxicityModel.train(documents, spark.createDataFrame([], LABELS_SCHEMA))
        .judge(documents)
        .filter("toxic")
        .isEmpty()
    )
