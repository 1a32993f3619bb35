from random import Random
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from spinmart.llm import tables
from spinmart.llm.quality_classifier import RuleEnsemble, fit, quality_scores
from tests.llm.support import create_docs_df, prose, write_table
from tests.support import create_local_df, get_physical_plan, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, label bigint"


def test_predicts_held_out_labels_without_leakage(spark, data_root, tmp_path):
    sample_dir = str(data_root / "sf0.01")
    true_labels = dict(
        collect_sorted_rows(tables.labels(spark, sample_dir), "doc_id", "quality")
    )
    held_out_ids = {
        doc_id for doc_id in true_labels if crc32(str(doc_id).encode()) % 3 == 1
    }
    # Flip the held-out labels so that leaking them into training would ruin the model's accuracy.
    flipped_labels = [
        (doc_id, label ^ (doc_id in held_out_ids))
        for doc_id, label in true_labels.items()
    ]
    write_table(
        tmp_path,
        "labels",
        create_local_df(spark, "doc_id bigint, quality bigint", flipped_labels),
    )
    data_dir = write_table(tmp_path, "documents", tables.documents(spark, sample_dir))

    predictions = {row.doc_id: row for row in quality_scores(spark, data_dir).collect()}
    assert len(predictions) == tables.documents(spark, sample_dir).count()
    assert {
        doc_id for doc_id in true_labels if predictions[doc_id].held_out
    } == held_out_ids
    assert all(row.predicted == (row.score >= 0.5) for row in predictions.values())
    errors = [
        abs(predictions[doc_id].score - true_labels[doc_id]) for doc_id in held_out_ids
    ]
    assert sum(errors) / len(errors) < 0.04


def test_learns_conjunction_from_capped_sample_with_few_rules(spark):
    rng = Random(1)
    features = [(rng.random() < 0.5, rng.random() < 0.5) for _ in range(600)]
    texts = [
        " ".join(prose(rng, 150 if is_long else 30) + ["2018"] * 8 * has_year)
        for is_long, has_year in features
    ]
    labels = [(doc_id, int(all(flags))) for doc_id, flags in enumerate(features)]
    docs_df = create_docs_df(spark, texts)
    model = fit(
        docs_df,
        create_local_df(spark, LABELS_SCHEMA, labels[:400] * 2),
        max_training_rows=300,
    )

    assert 0 < len(model.weights) < 60 and max(map(len, model.weights)) > 1
    assert RuleEnsemble.from_json(model.to_json()) == model
    predictions = collect_sorted_rows(
        model.score(docs_df).select("doc_id", F.round("score").cast("int"))
    )
    assert len(set(predictions[400:]) & set(labels)) >= 195


@pytest.mark.parametrize(
    "labels, score",
    [
        ([], 1 / 2),
        ([(0, 1), (0, 1), (1, None), (None, 0), (1, 7), (99, 0)], 2 / 3),
        ([(0, 1), (0, 0)], 1 / 2),
    ],
)
def test_uninformative_labels_yield_smoothed_prior(spark, labels, score):
    docs_df = create_docs_df(spark, ["some words", None])
    scored_df = fit(docs_df, create_local_df(spark, LABELS_SCHEMA, labels)).score(
        docs_df
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([score] * 2)


def test_scoring_handles_edge_cases_without_udf_or_shuffle(spark, tmp_path):
    model = RuleEnsemble(0.0, {(("n_words", "<=", 1.0), ("n_lines", ">", 0.0)): -800.0})
    docs_df = create_docs_df(spark, [None, "", "word", "word " * 100_000])
    docs_df = tables.documents(spark, write_table(tmp_path, "documents", docs_df))
    scored_df = model.score(
        docs_df.withColumns({"statistics": F.lit("mine"), "Score": F.lit("old")})
    )
    assert [row.score for row in scored_df.collect()] == [0.5, 0.5, 0.0, 0.5]
    assert scored_df.columns == ["doc_id", "text", "statistics", "score"]
    assert "Python" not in get_physical_plan(
        scored_df
    ) and "Exchange" not in get_physical_plan(scored_df)
    assert model.score(docs_df.limit(0)).isEmpty()
