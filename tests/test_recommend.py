"""Recommendation invariants: known students only, k distinct items best first, the gate, the registry."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rivulet.plans import answers, recommend
from rivulet.session import run_folder


@pytest.fixture(scope="module")
def trained(spark, sf001):
    rated = recommend.ratings_with_split(spark, sf001)
    train_rows = rated.where(F.col("split") == "train")
    return rated, train_rows, recommend.train(train_rows)


def test_split_is_reproducible_and_near_fifth(spark, sf001):
    a = recommend.ratings_with_split(spark, sf001)
    b = recommend.ratings_with_split(spark, sf001).repartition(7)
    key = ["partition", "offset", "split"]
    assert sorted(a.select(*key).collect()) == sorted(b.select(*key).collect())
    share = a.where(F.col("split") == "test").count() / a.count()
    assert 0.18 <= share <= 0.22


def test_recommend_all_gives_k_distinct_descending(spark, trained):
    _, train_rows, model = trained
    recs = recommend._recommendation_rows(model.recommend_all(20)).collect()
    known = {r.student_id for r in train_rows.select("student_id").distinct().collect()}
    assert {r.student_id for r in recs} == known
    for r in recs:
        scores = [x.rating for x in r.recommendations]
        assert len(r.recommendations) == 20
        assert len({x.question_id for x in r.recommendations}) == 20
        assert scores == sorted(scores, reverse=True)


def test_predictions_drop_unknown_students(spark, trained):
    rated, train_rows, model = trained
    stranger = rated.limit(1).withColumn("student_id", F.lit(10**9))
    assert recommend.predict(model, stranger).count() == 0
    test_rows = rated.where(F.col("split") == "test")
    scored = recommend.predict(model, test_rows)
    err = answers.rmse(scored).first()
    assert err["n"] > 0 and err["rmse"] <= recommend.RMSE_GATE


def test_gate_and_registry(spark, trained):
    _, _, model = trained
    registry = run_folder(spark, "registry-test")
    assert not recommend.passes_gate(0, 0.5)
    assert not recommend.passes_gate(10, float("nan"))
    assert recommend.passes_gate(10, 1.5)
    v1 = recommend.publish(spark, model, registry, 1.0)
    v2 = recommend.publish(spark, model, registry, 0.9)
    assert (v1, v2) == (1, 2)
    version, loaded = recommend.load_current(spark, registry)
    assert version == 2 and loaded.offset == pytest.approx(model.offset)


def test_factor_model_beats_constant_on_later_answers(spark, sf001):
    rows = {r.predictor: r for r in recommend.recommender_comparison(spark, sf001).collect()}
    assert set(rows) == {"constant", "means", "factors"}
    assert len({r.n_scored for r in rows.values()}) == 1 and rows["means"].n_scored > 0
    assert rows["factors"].rmse < rows["constant"].rmse
    assert [r.predictor for r in rows.values() if r.best] == [min(rows.values(), key=lambda r: (r.rmse, r.predictor)).predictor]


def test_comparison_without_common_students_has_no_errors(spark, data_root):
    schema = "partition int, offset long, student_id long, question_id long, rating float, broker_ts timestamp"
    rows = recommend.compare_predictors(spark.createDataFrame([], schema)).collect()
    assert [(r.n_scored, r.rmse, r.best) for r in rows] == [(0, None, False)] * 3


def test_predictions_of_practice_answers_beat_a_constant(spark, sf001):
    scored = recommend.als_predict(spark, sf001).persist()
    rated = recommend.ratings_with_split(spark, sf001, topic_table="practice_answers")
    train_rows, test_rows = (rated.where(F.col("split") == name) for name in ("train", "test"))
    known = test_rows.join(train_rows.select("student_id").distinct(), "student_id", "left_semi")
    known = known.join(train_rows.select("question_id").distinct(), "question_id", "left_semi")
    columns = ["partition", "offset", "student_id", "question_id", "rating"]
    assert sorted(scored.select(columns).collect()) == sorted(known.select(columns).collect())
    error, constant = (answers.rmse(rows).first()["rmse"] for rows in (scored, scored.withColumn("prediction", F.lit(2.0))))
    assert error <= 1.5 and error < constant
