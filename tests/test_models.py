"""Test models on held-out accuracy and against brute-force results. All hand-written test data is synthetic."""

import random

import numpy as np
import pandas as pd
import pytest
from tests.support import assert_same_rows, run_sql
from wardflow.crosscheck import get_reference_sql
from wardflow.models.diagnosis import fit_word_weights, suggest_codes
from wardflow.models.odds import compute_odds_ratios
from wardflow.models.risk import fit_risk, score_risk
from wardflow.operators.frames import create_literal_df


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture
def run(spark, large_sample_dir, output):
    return lambda job: job(spark, large_sample_dir, output).toArrow().to_pandas()


@pytest.fixture
def exact(large_sample_dir):
    def load_reference_table(name):
        columns, rows = run_sql(large_sample_dir, get_reference_sql(name))
        return pd.DataFrame(rows, columns=columns)

    return load_reference_table


def assert_valid_risk_scores(
    scored_df: pd.DataFrame, labels: pd.Series, min_auc: float
) -> None:
    assert (
        dict(zip(scored_df[labels.index.name], scored_df.label, strict=True))
        == labels.to_dict()
    )
    assert len(scored_df) == len(labels) and scored_df.risk.between(0, 1).all()
    assert (scored_df.held_out == (scored_df.patient_id % 5 == 0)).all()
    holdout_df = scored_df[scored_df.held_out]
    positive_scores, negative_scores = (
        holdout_df.risk[holdout_df.label == label].to_numpy() for label in (1, 0)
    )
    assert np.greater.outer(positive_scores, negative_scores).mean() >= min_auc


def get_first_admission_rows(panel_df: pd.DataFrame) -> pd.DataFrame:
    return (
        panel_df.sort_values("record_date")
        .drop_duplicates("admission_id")
        .set_index("admission_id")
    )


@pytest.mark.parametrize(
    "labels, odds, ratio", [((0, 0, 0, 1), 1 / 3, 1.0), ((1, 1, 1, 1), None, None)]
)
def test_odds_ratios_with_constant_and_null_features(spark, labels, odds, ratio):
    df = create_literal_df(
        spark,
        [(label, 0.1, None) for label in labels],
        "label int, fixed double, absent double",
    )
    expected = [("intercept", 4, odds), ("fixed", 4, ratio), ("absent", 0, ratio)]
    assert_same_rows(compute_odds_ratios(df, ["fixed", "absent"]), expected)


@pytest.mark.parametrize(
    "texts, labels", [(["calm", "grave"], [1, 1]), (["", ""], [0, 1])]
)
def test_risk_is_constant_with_single_class_or_empty_vocabulary(spark, texts, labels):
    df = create_literal_df(
        spark, zip(texts, labels, strict=True), "text string, label int"
    )
    assert (
        len({row.risk for row in score_risk(fit_risk(df, text=True), df).collect()})
        == 1
    )


def test_rare_predictive_word_increases_risk(spark):
    text_expr = "if(id < 20, 'resting moribund', 'resting quietly') AS text"
    model = fit_risk(
        spark.range(20_000).selectExpr(
            text_expr, "int(id < 20 OR id % 10 = 0) AS label"
        ),
        text=True,
    )
    test_df = create_literal_df(
        spark, [["resting moribund"], ["resting cheerful"]], "text string"
    )
    rare_word_risk, unseen_word_risk = (
        row.risk for row in score_risk(model, test_df).collect()
    )
    assert rare_word_risk > 1.1 * unseen_word_risk


def test_unknown_and_empty_texts_fall_back_to_most_frequent_codes(spark):
    train_df = create_literal_df(
        spark,
        [("b", "cough")] * 4 + [("a", "fracture")] * 2,
        "main_code string, text string",
    )
    test_df = create_literal_df(
        spark,
        [("1", ""), ("2", "unheard"), ("3", "a fracture.")],
        "record_id string, text string",
    )
    suggestions_df = suggest_codes(fit_word_weights(train_df), test_df).select(
        "record_id", "suggested_codes"
    )
    assert_same_rows(
        suggestions_df, [("1", ["b", "a"]), ("2", ["b", "a"]), ("3", ["a", "b"])]
    )
