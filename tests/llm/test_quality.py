import zlib
from random import Random

import numpy as np
import pytest

from milepost.llm.jobs import quality_scores, read_table
from milepost.llm.quality import (
    QualityModel,
    TrainingConfig,
    filter_by_quality,
    train_quality_model,
)
from tests.builders import make_arrow_table, row_multiset, make_df, write_sources
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    get_physical_plan,
    random_words,
)

LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int"}
SMALL_TRAINING_CONFIG = TrainingConfig(bits=14)


def make_labelled_texts(seed, count):
    """Return (doc_id, text) pairs. Even IDs are high quality; each odd ID repeats its own random word."""
    rng = Random(seed)
    return [
        (
            doc_id,
            " ".join(
                random_words(rng, 10)
                + (random_words(rng, 1) * 30 if doc_id % 2 else random_words(rng, 30))
            ),
        )
        for doc_id in range(count)
    ]


def make_labels(count):
    return [(doc_id, 1 - doc_id % 2) for doc_id in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    return train_quality_model(
        make_documents_df(spark, make_labelled_texts(7, 80)),
        make_df(spark, LABELS_SCHEMA, make_labels(80)),
        SMALL_TRAINING_CONFIG,
    )


def test_classifies_held_out_documents_accurately(spark, data_dir):
    labels = read_table(spark, data_dir("sf0.01"), "labels")
    rows = (
        quality_scores(spark, data_dir("sf0.01"))
        .join(labels, "doc_id", "left")
        .collect()
    )
    assert len(rows) == read_table(spark, data_dir("sf0.01"), "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for row in rows
                    if row.held_out and row.quality == quality
                ]
            )
            >= 0.9
        )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    flipped_labels = [
        (doc_id, label ^ (zlib.crc32(b"%d" % doc_id) % 3 == 1))
        for doc_id, label in make_labels(40)
    ]
    texts = make_arrow_table(DOCUMENTS_SCHEMA, make_labelled_texts(8, 40))
    original_scores, flipped_scores = (
        row_multiset(
            quality_scores(
                spark,
                write_sources(
                    tmp_path / name,
                    documents=texts,
                    labels=make_arrow_table(LABELS_SCHEMA, labels),
                ),
            )
        )
        for name, labels in {"true": make_labels(40), "flipped": flipped_labels}.items()
    )
    assert original_scores == flipped_scores


def test_filter_preserves_unseen_high_quality_rows_without_shuffle(spark, model):
    docs = make_documents_df(spark, make_labelled_texts(9, 40))
    filtered_docs = filter_by_quality(docs, model)
    assert row_multiset(filtered_docs) == row_multiset(docs.filter("doc_id % 2 = 0"))
    assert "Exchange" not in get_physical_plan(filtered_docs)


def test_scores_null_blank_and_long_texts_without_truncation(spark, model):
    good_text = " ".join(random_words(Random(10), 2000))
    texts = [None, "", " \n", good_text, good_text + " again" * 700_000]
    scores = [
        row[0]
        for row in make_documents_df(spark, enumerate(texts))
        .select(model.score("text"))
        .collect()
    ]
    assert 0 < scores[0] == scores[1] == scores[2] < 1
    assert scores[3] > 0.5 > scores[4]


def test_training_ignores_duplicate_and_invalid_rows(spark, model):
    texts = make_labelled_texts(7, 80) * 2 + [
        (None, "no id"),
        (90, None),
        (91, "odd label"),
    ]
    labels = make_labels(80) * 2 + [(None, 1), (90, None), (91, 7), (92, 0)]
    retrained_model = train_quality_model(
        make_documents_df(spark, texts).repartition(3),
        make_df(spark, LABELS_SCHEMA, labels),
        SMALL_TRAINING_CONFIG,
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_l1_penalty_and_max_examples_limit_nonzero_weights(spark):
    docs = make_documents_df(spark, make_labelled_texts(7, 80))
    labels = make_df(spark, LABELS_SCHEMA, make_labels(80))
    baseline_nonzeros, l1_nonzeros, sampled_nonzeros = (
        np.count_nonzero(
            train_quality_model(
                docs, labels, TrainingConfig(bits=14, epochs=1, **overrides)
            ).weights
        )
        for overrides in ({"l1": 0}, {"l1": 0.1}, {"l1": 0, "max_examples": 2})
    )
    assert 10 * l1_nonzeros < baseline_nonzeros
    assert sampled_nonzeros <= 2 * 3 * 40 + 1


def test_model_trained_without_examples_scores_one_half(spark):
    model = train_quality_model(
        make_documents_df(spark, []),
        make_df(spark, LABELS_SCHEMA, []),
        SMALL_TRAINING_CONFIG,
    )
    assert (
        make_documents_df(spark, [(1, "any text")])
        .select(model.score("text"))
        .first()[0]
        == 0.5
    )
    assert filter_by_quality(make_documents_df(spark, []), model).collect() == []


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, model, tmp_path):
    path = str(tmp_path / "quality.npz")
    model.save(spark, path)
    with pytest.raises(FileExistsError):
        QualityModel(np.zeros(4)).save(spark, path)
    assert np.array_equal(QualityModel.load(spark, path).weights, model.weights)
