"""Tip model: planted coefficients, attribution law, unseen categories, save and load."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

import compare
from farelake.ml import stats
from farelake.ml import tip_model as T


def _planted(spark, n=4000, seed=7):
    """Made-up trips whose tip is an exact linear function of the inputs."""
    rng = random.Random(seed)
    pu_w = {"1": 0.5, "2": -0.25, "3": 1.0}
    pay_w = {"1": 2.0, "2": 0.0}
    rows = []
    for _ in range(n):
        p = rng.randint(1, 4)
        d = round(rng.uniform(0.1, 20), 2)
        fare = round(2.5 + 2.0 * d + rng.uniform(0, 1), 2)
        tolls = rng.choice([0.0, 5.76])
        pu = rng.choice(list(pu_w))
        pay = rng.choice(list(pay_w))
        tip = 0.3 + 0.1 * p + 0.05 * d + 0.15 * fare + 0.2 * tolls + pu_w[pu] + pay_w[pay]
        rows.append((p, d, pu, "9", pay, fare, tolls, tip))
    df = spark.createDataFrame(rows, "passenger_count bigint, trip_distance double, PULocationID string, DOLocationID string, payment_type string, fare_amount double, tolls_amount double, tip_amount double")
    return T.with_split(df)


def test_recovers_planted_model_and_scores_unseen_inputs(spark):
    rows = _planted(spark)
    model = T.fit(rows)
    terms = T.linear_terms(model)
    assert terms.numeric_weights["fare_amount"] == pytest.approx(0.15, abs=1e-6)
    assert terms.numeric_weights["tolls_amount"] == pytest.approx(0.2, abs=1e-6)
    held = T.predict(model, rows.where(~F.col("is_fit")))
    assert T.r2(held) == pytest.approx(1.0, abs=1e-9)
    unseen = spark.createDataFrame(
        [(None, 2.0, "999", None, None, 10.0, None, 1.0)],
        "passenger_count bigint, trip_distance double, PULocationID string, DOLocationID string, payment_type string, fare_amount double, tolls_amount double, tip_amount double",
    )
    pred = T.predict(model, unseen).first()[T.PREDICTION]
    assert np.isfinite(pred)
    mean_p = terms.impute_means["passenger_count"]
    expected = terms.intercept + terms.numeric_weights["passenger_count"] * mean_p + terms.numeric_weights["trip_distance"] * 2.0
    expected += terms.numeric_weights["fare_amount"] * 10.0 + terms.numeric_weights["tolls_amount"] * terms.impute_means["tolls_amount"]
    assert pred == pytest.approx(expected, rel=1e-9)


def test_text_inputs_get_weights_only_where_they_help(spark):
    rows = _planted(spark)
    assert T.useful_categories(rows) == T.CATEGORICAL
    # Tips that follow the fare alone, but for one absurd trip made up for the test.
    plain = rows.withColumn("tip_amount", F.col("fare_amount") * 0.2 + F.rand(3))
    absurd = plain.limit(1).withColumns({"fare_amount": F.lit(190_000.0), "tip_amount": F.lit(50_000.0), "PULocationID": F.lit("4")})
    rows = T.with_split(plain.unionByName(absurd).drop("is_fit"))
    assert T.useful_categories(rows) == ()
    terms = T.linear_terms(T.fit(rows, categories=()))
    assert terms.category_weights == {c: {} for c in T.CATEGORICAL}


def test_attributions_add_up_to_the_prediction(spark):
    rows = _planted(spark, 1500, seed=3)
    model = T.fit(rows)
    ex = T.explain(model, rows.drop("is_fit"), top_k=7)
    pr = T.predict(model, rows.drop("is_fit"))
    for e, p in zip(ex.orderBy(*T.INPUTS).collect(), pr.orderBy(*T.INPUTS).collect()):
        total = e.baseline_prediction_value + sum(a.attribution for a in e.top_feature_attributions)
        assert total == pytest.approx(e.predicted_tip_amount, rel=1e-6, abs=1e-9)
        assert e.predicted_tip_amount == pytest.approx(p[T.PREDICTION], rel=1e-6, abs=1e-9)
        mags = [abs(a.attribution) for a in e.top_feature_attributions]
        assert mags == sorted(mags, reverse=True)


def test_saved_model_predicts_the_same(spark, scratch):
    rows = _planted(spark, 800, seed=5)
    model = T.fit(rows)
    path = os.path.join(scratch, "tip-model")
    vocab = T.export(model, rows.drop("is_fit"), path)
    again = PipelineModel.load(f"{path}/model")
    a = [r[T.PREDICTION] for r in T.predict(model, rows).orderBy(*T.INPUTS).collect()]
    b = [r[T.PREDICTION] for r in T.predict(again, rows).orderBy(*T.INPUTS).collect()]
    assert a == b
    assert {(r.feature, r.category) for r in vocab.collect()} >= {("PULocationID", "1"), ("payment_type", "2")}


def test_split_is_stable_and_complete(spark, sf01):
    rows = T.prepared_rows(spark, sf01)
    again = T.with_split(rows.drop("is_fit"))
    assert rows.where("is_fit").count() == again.where("is_fit").count()
    result = T.train_tip_model(spark, sf01).first()
    assert result.rows_fit + result.rows_held_out == rows.count()
    assert 0.75 < result.rows_fit / rows.count() < 0.85


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_quality_bar_against_numeric_least_squares(spark, data_root, size):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import Imputer, SQLTransformer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    folder = os.path.join(data_root, size)
    rows = T.prepared_rows(spark, folder)
    cast = SQLTransformer(statement="SELECT *, " + ", ".join(f"CAST({c} AS DOUBLE) AS {c}_d" for c in T.NUMERIC) + " FROM __THIS__")
    base = Pipeline(stages=[
        cast,
        Imputer(inputCols=[f"{c}_d" for c in T.NUMERIC], outputCols=[f"{c}_i" for c in T.NUMERIC]),
        VectorAssembler(inputCols=[f"{c}_i" for c in T.NUMERIC], outputCol="f"),
        LinearRegression(featuresCol="f", labelCol=T.LABEL, predictionCol=T.PREDICTION),
    ]).fit(rows.where("is_fit"))
    base_r2 = T.r2(base.transform(rows.where(~F.col("is_fit"))))
    assert T.train_tip_model(spark, folder).first().r2_holdout >= base_r2 - 0.01


def test_metrics_laws(spark, sf01):
    m = T.evaluate_tip_model(spark, sf01).first()
    assert m.r2_score <= m.explained_variance + 1e-12
    assert min(m.mean_absolute_error, m.mean_squared_error, m.mean_squared_log_error, m.median_absolute_error) >= 0


def test_tuning_marks_one_best_trial(spark, sf01):
    trials = T.tune_tip_model(spark, sf01).collect()
    assert [t.trial_id for t in trials] == [1, 2, 3, 4, 5]
    best = [t for t in trials if t.is_optimal]
    assert len(best) == 1 and best[0].mean_squared_error == min(t.mean_squared_error for t in trials)
    assert all(0 <= t.l1_reg <= 20 and t.l2_reg in (0, 0.1, 1, 10) for t in trials)


def test_feature_info_and_vocabulary_match_sql(spark, sf01):
    compare.check(T.tip_feature_info(spark, sf01), sf01, T.TIP_FEATURE_INFO_SQL, rel=1e-9)
    compare.check(T.export_tip_model(spark, sf01), sf01, T.EXPORT_TIP_MODEL_SQL)
    compare.check(T.tip_features_table(spark, sf01), sf01, T.TIP_FEATURES_SQL)


def test_scoring_requests(spark, sf01):
    requests = spark.createDataFrame(
        [
            (1, '{"instances": [{"passenger_count": 1, "trip_distance": 2.0, "PULocationID": "161", "DOLocationID": "999", "payment_type": "1", "fare_amount": 9.5, "tolls_amount": 0.0}, {"trip_distance": 1.0}]}'),
            (2, None),
            (3, '{"instances": [{"passenger_count": 1'),
            (4, '{"instances": [{"passenger_count": 1, "trip_distance": 2.0, "PULocationID": "161", "DOLocationID": "999", "payment_type": "1", "fare_amount": 9.5, "tolls_amount": 0.0}]}'),
        ],
        "request_id bigint, body string",
    )
    scored, unusable = T.score(T.trained_model(spark, sf01), requests)
    got = {(r.request_id, r.instance): r[T.PREDICTION] for r in scored.collect()}
    assert set(got) == {(1, 0), (1, 1), (4, 0)}
    assert got[(1, 0)] == got[(4, 0)]
    assert all(np.isfinite(v) for v in got.values())
    assert sorted(r.request_id for r in unusable.collect()) == [2, 3]


def test_odd_fields_do_not_spoil_a_request(spark, sf01):
    # Made-up bodies: quoted, mistyped and non-finite numbers, a null instance, single quotes, text after the object.
    trip = '{"trip_distance": %s, "PULocationID": %s, "fare_amount": 9.5}'
    bodies = [trip % ("2.0", '"161"'), trip % ('"2.0"', "161"), trip % ("[1]", '"161"'), trip % ('"NaN"', '"161"'), trip % ("null", '"161"')]
    rows = [(1, '{"instances": [' + ", ".join(bodies) + "]}"), (2, '{"instances": [null, ' + bodies[0] + "]}"), (3, '{"instances": []}')]
    rows += [(4, "{'instances': []}"), (5, '{"instances": []} more'), (6, '{"instances": 1}'), (7, '{"other": []}')]
    scored, unusable = T.score(T.trained_model(spark, sf01), spark.createDataFrame(rows, "request_id bigint, body string"))
    found = {r.instance: r[T.PREDICTION] for r in scored.collect()}
    assert sorted(found) == [0, 1, 2, 3, 4] and found[0] == found[1] and found[2] == found[3] == found[4]
    assert sorted(r.request_id for r in unusable.collect()) == [2, 4, 5, 6, 7]


@pytest.mark.parametrize("values", [[3.0], [1.0, 2.0], [5.0, 1.0, 1.0, 1.0, 9.0, 2.0], list(range(1001)), [2.0] * 50 + [1.0]])
def test_exact_median(spark, values):
    df = spark.createDataFrame([(float(v), -3 * int(v), None) for v in values] + [(None, None, None)], "x double, y int, none double")
    for most in (2, 10_000):
        found = stats.exact_medians(df, ["x", "y", "none"], accuracy=50, most_collected=most)
        assert found == {"x": pytest.approx(float(np.median(values))), "y": pytest.approx(-3 * float(np.median(values))), "none": None}


def test_scoring_as_a_stream_equals_the_batch(spark, sf01, scratch):
    import uuid

    from farelake.sources.tables import read_score_requests

    model = T.trained_model(spark, sf01)
    run = os.path.join(scratch, "score-" + uuid.uuid4().hex)
    requests = read_score_requests(spark, sf01)
    requests.write.parquet(f"{run}/requests")
    stream = spark.readStream.schema(requests.schema).parquet(f"{run}/requests")
    for q in T.score_stream(model, stream, f"{run}/scored", f"{run}/checkpoint"):
        q.awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{run}/scored").collect())
    batch, _ = T.score(model, requests)
    want = sorted(tuple(r) for r in batch.collect())
    assert len(got) == len(want)
    assert all(a[:2] == b[:2] and a[2] == pytest.approx(b[2], rel=1e-12) for a, b in zip(got, want))


def test_training_always_fits_and_applying_reuses(spark, sf001):
    first = T.trained_model(spark, sf001)
    assert T.trained_model(spark, sf001) is first
    T.train_tip_model(spark, sf001)
    again = T.trained_model(spark, sf001)
    assert again.uid != first.uid
    T._loaded.clear()
    assert T.trained_model(spark, sf001).uid == again.uid
