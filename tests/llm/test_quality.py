"""Test the gradient-boosted quality classifier for accuracy and data leakage."""

import zlib

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import create_df, collect_sorted_tuples
from tillhouse.llm import queries
from tillhouse.llm.boosting import GradientBoostingTrainer
from tillhouse.llm.quality import fit_quality_model, quality_score
from tillhouse.llm.tables import read_table


@pytest.fixture(scope="module")
def scores(spark, corpus_dir):
    return collect_sorted_tuples(queries.quality_scores(spark, corpus_dir))


def test_predicts_held_out_labels(scores, given, given_texts):
    labels = given("labels", "doc_id", "quality")
    assert [row[0] for row in scores] == sorted(given_texts)
    for doc_id, held_out, score, predicted in scores:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    for label in (0, 1):
        predictions = [
            row[3] for row in scores if row[1] and labels.get(row[0]) == label
        ]
        assert predictions.count(label) >= 0.85 * len(predictions) > 0


def test_scores_ignore_held_out_labels_and_other_columns(
    spark, tmp_path, corpus_dir, scores
):
    docs, labels_df = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_tuples(queries.quality_scores(spark, str(tmp_path))) == scores


def test_model_learns_feature_interaction_and_matches_per_tree_traversal():
    features = np.random.default_rng(0).normal(size=(4000, 3))
    labels = (features[:, 0] > 0.5) ^ (features[:, 2] > -0.3)
    model = GradientBoostingTrainer().fit(features[:3000], labels[:3000].astype(float))
    probabilities = model.probabilities(features[3000:])
    assert ((probabilities > 0.5) == labels[3000:]).mean() > 0.97

    for row, probability in zip(features[3000:3020], probabilities, strict=False):
        log_odds = model.prior
        for tree_index, split_features in enumerate(model.features):
            node, thresholds = 0, model.thresholds[tree_index]
            while node < len(split_features):
                node = 2 * node + (
                    2 if row[split_features[node]] > thresholds[node] else 1
                )
            log_odds += model.leaves[tree_index, node - len(split_features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_training_handles_edge_cases_and_respects_max_examples(spark):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, *((n, generate_text(n, 20)) for n in range(10, 40))]
    )
    edge_case_labels = [
        (None, 0),
        (1, None),
        (2, 0),
        (2, 1),
        (3, 7),
        (99, 0),
        *[(4, 1)] * 2,
    ]
    labels_df = create_df(
        spark,
        "doc_id long, quality int",
        edge_case_labels + [(n, 1) for n in range(10, 40)],
    )
    for max_examples, expected_n_examples in [(100, 31), (8, 8)]:
        model = fit_quality_model(docs, labels_df, max_examples=max_examples)
        assert model.prior == pytest.approx(np.log(expected_n_examples + 1))
    scored_rows = docs.select(quality_score(model)).collect()
    assert len(scored_rows) == docs.count() and all(
        0.5 < score <= 1 for (score,) in scored_rows
    )


def test_empty_tables(spark):
    empty_docs = documents(spark, [])
    labels_df = create_df(spark, "doc_id long, quality int", [])
    score_col = quality_score(fit_quality_model(empty_docs, labels_df))
    assert empty_docs.select(score_col).collect() == []
    assert documents(spark, [(1, "a")]).select(score_col).first()[0] == 0.5
