"""Test gradient-boosted trees and the quality classifier using held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from pagetide.llm.boosting import GradientBoosting, sigmoid
from pagetide.llm.plans import is_held_out, quality_scores, read_corpus_table
from pagetide.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    quality_score,
    compute_text_statistics,
)
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    run_sql,
    with_colliding_columns,
)
from tests.support import to_multiset


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_boosting_learns_nonlinear_boundary_and_matches_recursive_traversal():
    rows = np.random.default_rng(0).normal(size=(4000, 4))
    is_inside = (rows[:, 0] ** 2 + rows[:, 1] ** 2 < 1.4).astype(float)
    model = GradientBoosting().fit(rows[:3000], is_inside[:3000])
    assert ((model.predict(rows[3000:]) >= 0.5) == is_inside[3000:]).mean() > 0.96

    def predict_tree(tree, row, node=0):
        if node >= model.features.shape[1]:
            return model.leaves[tree, node - model.features.shape[1]]
        goes_right = row[model.features[tree, node]] > model.thresholds[tree, node]
        return predict_tree(tree, row, 2 * node + 1 + goes_right)

    leaf_sums = [
        sum(predict_tree(tree, row) for tree in range(len(model.leaves)))
        for row in rows[-20:]
    ]
    assert model.predict(rows[-20:]) == pytest.approx(
        sigmoid(model.prior + np.array(leaf_sums))
    )


def test_text_statistics_match_hand_computed_values():
    stats = compute_text_statistics(
        pa.array([None, "Go go GO!\n\n12 é | a b", "", "\n"])
    )
    expected = {
        "words": 8,
        "upper_case": 3 / 22,
        "digit": 2 / 22,
        "beyond_ascii": 2 / 22,
        "word_length": 14 / 8,
        "stutters": 1 / 8,
        "repeated_words": 1 / 8,
        "line_length": 4,
        "short_lines": 1 / 2,
        "sentence_lines": 1 / 2,
    }
    assert {name: stats[name][1] for name in expected} == pytest.approx(expected)
    assert all(values[0] == values[2] == 0 for values in stats.values())


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scored_rows = quality_scores(spark, sample_dir).collect()
    labels = dict(run_sql(sample_dir, "SELECT doc_id, quality FROM labels"))
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels
    ]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.98
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )

    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    blank_metadata = {"lang": lit(""), "source": lit("")}
    overrides = {"labels": {"quality": flipped_label}, "documents": blank_metadata}
    for name, columns in overrides.items():
        df = read_corpus_table(spark, sample_dir, name).withColumns(columns)
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert to_multiset(quality_scores(spark, str(tmp_path))) == to_multiset(scored_rows)


def test_scores_edge_case_rows_and_tolerates_dirty_labels(spark):
    rows = [
        (n, generate_text(n, 60) if n % 2 else "BUY!! " * (20 + n)) for n in range(200)
    ] + edge_case_rows()
    labels = [(n, n % 2) for n in range(200)] + [
        (None, 1),
        (1, None),
        (1, 1),
        (904, 1),
        (5000, 0),
    ]
    docs_df = with_colliding_columns(documents(spark, rows))
    model = fit_quality_model(
        docs_df, with_colliding_columns(make_labels_df(spark, labels)), max_examples=80
    )

    scores = docs_df.select("text", quality_score(spark, model)).collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[None] == dict(scores)[""]
    retained_rows = drop_low_quality(docs_df, model).collect()
    assert {row.doc_id for row in retained_rows} & set(range(200)) == set(
        range(1, 200, 2)
    )
    assert [row.doc_id for row in retained_rows].count(903) == 2
    assert_colliding_columns_preserved(retained_rows)


def test_model_without_labels_keeps_all_rows(spark):
    model = fit_quality_model(documents(spark, []), make_labels_df(spark, []))
    assert drop_low_quality(documents(spark, ["a", None]), model).count() == 2
    assert drop_low_quality(documents(spark, []), model).collect() == []


def test_model_trained_on_single_class_predicts_that_class():
    assert (
        GradientBoosting().fit(np.ones((3, 2)), np.zeros(3)).predict(np.zeros((1, 2)))
        < 0.5
    )
