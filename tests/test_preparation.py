"""Tests for feature scaling, label alignment, stratified folds and class weights."""

import pytest

from ledger_risk import schemas
from ledger_risk.operators import labels, scaling
from ledger_risk.operators.labels import ClassCounts
from tests.support import collect_by_account, table

MATRIX_SCHEMA = "split_name string, account_id string, features array<double>"


@pytest.fixture(scope="module")
def matrix(spark):
    train_rows = [("train", f"C{x}", [float(x), 0.1]) for x in (1, 2, 3)]
    return table(spark, MATRIX_SCHEMA, [*train_rows, ("val", "C4", [4.0, 2.1])])


def make_labels_df(spark, classes):
    rows = [(f"C{i}", "train", i * i, label) for i, label in enumerate(classes)]
    return table(spark, schemas.LABELS, rows)


def test_scaler_uses_population_stddev_of_train_split(matrix):
    scaled = collect_by_account(
        scaling.fit_scaler(matrix, ["x", "constant"]).apply(matrix)
    )
    assert scaled["C1"]["features"] == [pytest.approx(-1.224744871), 0]
    assert scaled["C2"]["features"] == [0, 0]
    assert scaled["C4"]["features"] == pytest.approx([2.449489743, 2])


def test_scaler_returns_no_rows_without_train_split(matrix):
    val_df = matrix.where("split_name = 'val'")
    assert scaling.fit_scaler(val_df).apply(val_df).count() == 0


def test_labels_without_features_are_logged_or_raise_in_strict_mode(
    spark, matrix, caplog
):
    labels_df = make_labels_df(spark, [0, 1, 0, 1, 0])
    assert sorted(collect_by_account(labels.align_labels(matrix, labels_df))) == [
        "C1",
        "C2",
        "C3",
    ]
    assert "2 labelled accounts have no features, for example 'C0'" in caplog.text
    with pytest.raises(labels.MissingFeaturesError):
        labels.align_labels(matrix, labels_df, strict=True)


@pytest.mark.parametrize(
    "classes, folds, expected",
    [
        ([0, 0, 0, 0, 1, 1, 1, 1], 3, [0, 0, 1, 2, 0, 1, 1, 2]),
        ([1, 0, 0, 0, 0, 1, 1, 1], 3, [0, 0, 1, 1, 2, 0, 1, 2]),
        ([0, 1], 3, [0, 1]),
        ([1, 1, 1, 1, 1], 2, [0, 0, 0, 1, 1]),
    ],
)
def test_stratified_folds_are_contiguous_within_each_class(
    spark, classes, folds, expected
):
    folds_df = labels.assign_stratified_folds(make_labels_df(spark, classes), folds)
    assert [row.fold for row in folds_df.orderBy("row_pos").collect()] == expected


def test_class_weights():
    assert ClassCounts(34, 6).balanced_weights() == pytest.approx((40 / 68, 40 / 12))
    assert ClassCounts(34, 6).positive_weights() == pytest.approx((1, 34 / 6))
    assert ClassCounts(5, 0).balanced_weights() == (1, 1)
