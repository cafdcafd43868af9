"""Tests for ordinal regression of toxicity severity, evaluated on held-out texts."""

import random

import numpy as np
import pytest

from cohortmill.llm.ordinal import SparseRows, fit_cumulative_logit
from cohortmill.llm.tables import read_table
from cohortmill.llm.toxicity import SeverityModel
from tests.llm.corpus import create_documents_df, make_edge_case_docs, generate_text
from tests.support import to_indexed_pandas, collect_sorted_rows, sample_release_path

GRADES = "doc_id long, grade int"

# Made-up placeholders for insults, keyed by severity grade.
INSULTS = {
    1: ["grumple", "snorkish"],
    2: ["blaggard", "wazzock"],
    5: ["zorblax", "quivnox"],
}


def graded_text(number):
    rng = random.Random(number)
    grade = [0, 0, 0, 1, 2, 5][number % 6]
    words = generate_text(rng.randint(20, 200), number).split()
    for _ in range(2 + len(words) // 40 if grade else 0):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(INSULTS[grade]) + rng.choice(["", "s", "!"]),
        )
    return " ".join(words), grade


@pytest.fixture(scope="module")
def model(spark):
    doc_ids = range(1000, 1600)
    docs = [
        (doc_id, graded_text(doc_id)[0]) for doc_id in doc_ids
    ] + make_edge_case_docs()
    grades = [(doc_id, graded_text(doc_id)[1]) for doc_id in doc_ids] + [
        (1001, 0),
        (None, 1),
        (100, 0),
        (101, None),
    ]
    return SeverityModel.fit(
        create_documents_df(spark, docs),
        spark.createDataFrame(grades, GRADES),
        max_labelled=500,
    )


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(1)
    dense = rng.standard_normal((30_000, 3)) * (rng.random((30_000, 3)) < 0.5)
    levels = np.searchsorted(
        [-1, 0.5, 2], dense @ [2, -1, 0] + rng.logistic(size=len(dense))
    )
    features = SparseRows(*np.nonzero(dense), dense[dense != 0], dense.shape)
    weights, thresholds = fit_cumulative_logit(features, levels, np.zeros(3))
    assert [*weights, *thresholds] == pytest.approx([2, -1, 0, -1, 0.5, 2], abs=0.06)


def test_predicts_grades_for_held_out_texts(spark, model):
    assert model.grades == (0, 1, 2, 5) and list(model.thresholds) == sorted(
        model.thresholds
    )
    texts, grades = zip(*map(graded_text, range(300)))
    predictions = to_indexed_pandas(
        model.predict(
            create_documents_df(
                spark, [(n, text.upper()) for n, text in enumerate(texts)]
            )
        ),
        "doc_id",
    )
    assert (predictions.grade == grades).mean() > 0.95
    assert (predictions.toxic == (np.array(grades) > 0)).mean() > 0.98
    assert (predictions.expected_severity - grades).abs().mean() < 0.2


def test_drop_toxic_preserves_edge_case_documents_and_columns(spark, model):
    clean_df = create_documents_df(spark, make_edge_case_docs())
    filtered_df = model.drop_toxic(
        clean_df.union(
            create_documents_df(
                spark, [(None, "You zorblax,quivnox!"), (7, graded_text(4)[0])]
            )
        )
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(clean_df)
    assert model.predict(create_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    "grades, expected", [([], 0), ([(1, 0), (9, 3)], 0), ([(1, 2)], 2)]
)
def test_prediction_is_constant_with_fewer_than_two_training_grades(
    spark, grades, expected
):
    docs_df = create_documents_df(spark, [(1, "some text"), (2, None)])
    model = SeverityModel.fit(docs_df, spark.createDataFrame(grades, GRADES))
    assert (
        collect_sorted_rows(model.predict(docs_df), "expected_severity", "toxic")
        == [(expected, expected > 0)] * 2
    )


def test_held_out_accuracy_on_sample_corpus(spark):
    docs_df, labels_df = (
        read_table(spark, sample_release_path("sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = SeverityModel.fit(
        docs_df,
        labels_df.where("doc_id % 3 > 0").selectExpr("doc_id", "toxic AS grade"),
    )
    held_out_df = labels_df.where("doc_id % 3 = 0").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    predictions = to_indexed_pandas(
        model.predict(docs_df.join(held_out_df, "doc_id")).join(held_out_df, "doc_id")
    )
    assert predictions.toxic[predictions.truth].mean() > 0.9
    assert predictions.toxic[~predictions.truth].mean() < 0.01
