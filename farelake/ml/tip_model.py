"""Tip model: a linear regression of tip amount on seven trip features.

Numeric inputs are imputed with their training mean; text inputs are one-hot
categories where unseen or missing values get no weight. Text inputs whose weights don't
demonstrably help on rows set apart get none either, so a few absurd trips can't spread
to every trip that shares a location with them. Fitting uses the normal
equations: one distributed pass sums the Gram matrix, whose size depends on the
number of categories, not on the number of rows. Rows are split 80/20 by a hash of
their values, so the split is the same on every run and repeated rows fall on the
same side.
"""

from __future__ import annotations

import json
import math
import random
import time
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from farelake.ml.stats import exact_medians
from farelake.sources import catalog
from farelake.streaming.rides import is_one_json_value

NUMERIC = ("passenger_count", "trip_distance", "fare_amount", "tolls_amount")
CATEGORICAL = ("PULocationID", "DOLocationID", "payment_type")
INPUTS = ("passenger_count", "trip_distance", "PULocationID", "DOLocationID", "payment_type", "fare_amount", "tolls_amount")
LABEL = "tip_amount"
PREDICTION = "predicted_tip_amount"
FIT_SHARE = 80
# Sets of text inputs that may get weights, from the plainest model on.
CATEGORY_CHOICES = ((), ("payment_type",), CATEGORICAL)
SURE = 2.0


def tip_features(yellow: DataFrame) -> DataFrame:
    """Model inputs and label of yellow trips with a non-zero fare; ids as text."""
    return yellow.where(F.col("fare_amount").isNotNull() & (F.col("fare_amount") != 0)).select(
        F.col("passenger_count").cast("bigint").alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("PULocationID").cast("string").alias("PULocationID"),
        F.col("DOLocationID").cast("string").alias("DOLocationID"),
        F.col("payment_type").cast("string").alias("payment_type"),
        F.col("fare_amount").cast("double").alias("fare_amount"),
        F.col("tolls_amount").cast("double").alias("tolls_amount"),
        F.col("tip_amount").cast("double").alias("tip_amount"),
    )


def training_rows(features: DataFrame) -> DataFrame:
    """Feature rows with a known tip."""
    return features.where(F.col(LABEL).isNotNull())


def with_split(rows: DataFrame) -> DataFrame:
    """Add ``is_fit``: true for about 80% of rows, chosen by a hash of the row's values."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in (*INPUTS, LABEL)]), F.lit(100))
    return rows.withColumn("is_fit", bucket < FIT_SHARE)


def _imputed(c: str) -> str:
    return f"{c}__imputed"


def build_pipeline(reg: float = 0.0, elastic_net: float = 0.0, categories: Sequence[str] = CATEGORICAL) -> Pipeline:
    """The unfitted pipeline: cast, impute, index and one-hot encode ``categories``, assemble, regress."""
    # The imputer returns values in its input's type, so integer inputs are made
    # double first; otherwise a mean such as 1.6 would be cut to 1.
    as_double = SQLTransformer(
        statement="SELECT *, " + ", ".join(f"CAST({c} AS DOUBLE) AS {c}__num" for c in NUMERIC) + " FROM __THIS__"
    )
    imputer = Imputer(strategy="mean", inputCols=[f"{c}__num" for c in NUMERIC], outputCols=[_imputed(c) for c in NUMERIC])
    indexer = StringIndexer(
        inputCols=list(categories),
        outputCols=[f"{c}__index" for c in categories],
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    )
    # The indexers put unseen and missing values in one extra last slot; dropping
    # the last slot encodes them as all zeros, so they add no weight.
    encoder = OneHotEncoder(
        inputCols=[f"{c}__index" for c in categories],
        outputCols=[f"{c}__onehot" for c in categories],
        handleInvalid="error",
        dropLast=True,
    )
    assembler = VectorAssembler(
        inputCols=[_imputed(c) for c in NUMERIC] + [f"{c}__onehot" for c in categories], outputCol="features"
    )
    encoded = [indexer, encoder] if categories else []
    return Pipeline(stages=[as_double, imputer, *encoded, assembler, regression(reg, elastic_net)])


def regression(reg: float = 0.0, elastic_net: float = 0.0) -> LinearRegression:
    """The unfitted last stage: a linear regression on the assembled features."""
    return LinearRegression(
        featuresCol="features",
        labelCol=LABEL,
        predictionCol=PREDICTION,
        regParam=reg,
        elasticNetParam=elastic_net,
        solver="normal",
    )


def penalty(l1: float, l2: float) -> tuple[float, float]:
    """Spark's regularisation strength and elastic-net mix for an L1 and an L2 penalty."""
    reg = l1 + l2
    return reg, l1 / reg if reg > 0 else 0.0


def fit(rows: DataFrame, l1: float = 0.0, l2: float = 0.0, categories: Sequence[str] = CATEGORICAL) -> PipelineModel:
    """Fit on the rows flagged ``is_fit``; L1 and L2 penalties map to Spark's elastic net.

    Only the text inputs in ``categories`` get weights.
    """
    return build_pipeline(*penalty(l1, l2), categories).fit(rows.where("is_fit"))


def useful_categories(rows: DataFrame) -> tuple[str, ...]:
    """The text inputs whose weights demonstrably help, judged inside the rows flagged ``is_fit``.

    A fifth of those rows is set apart. A larger set of text inputs is taken when its squared
    errors there are lower, on average, by more than ``SURE`` standard errors of the difference.
    A few absurd trips can't reach that: one alone moves the mean by about one standard error.
    """
    fitted = rows.where("is_fit")
    apart = F.pmod(F.xxhash64(F.lit("validation"), *[F.col(c) for c in (*INPUTS, LABEL)]), F.lit(5)) == 0
    parts = fitted.withColumn("is_fit", ~apart)
    scored = parts.where("NOT is_fit").select(*INPUTS, LABEL)
    for i, categories in enumerate(CATEGORY_CHOICES):
        predicted = fit(parts, categories=categories).transform(scored)
        scored = predicted.select(*scored.columns, ((F.col(LABEL) - F.col(PREDICTION)) ** 2).alias(f"error_{i}"))
    pairs = [(i, j) for j in range(len(CATEGORY_CHOICES)) for i in range(j)]
    gains = [F.col(f"error_{i}") - F.col(f"error_{j}") for i, j in pairs]
    found = scored.agg(F.count("*"), *[f(gain) for gain in gains for f in (F.avg, F.stddev_samp)]).first()
    best = 0
    for j in range(1, len(CATEGORY_CHOICES)):
        at = 1 + 2 * pairs.index((best, j))
        mean, spread = found[at], found[at + 1]
        if spread is not None and mean > SURE * spread / math.sqrt(found[0]):
            best = j
    return CATEGORY_CHOICES[best]


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the model's predicted tip added."""
    keep = [c for c in rows.columns]
    return model.transform(rows).select(*keep, PREDICTION)


def r2(predicted: DataFrame) -> float:
    """R-squared of the predictions against the label."""
    y, p = F.col(LABEL), F.col(PREDICTION)
    got = predicted.agg(
        F.sum((y - p) ** 2).alias("sse"), F.avg(y).alias("mean"), F.count(y).alias("n"), F.var_pop(y).alias("var")
    ).first()
    if not got["n"] or not got["var"]:
        return float("nan")
    return 1.0 - got["sse"] / (got["var"] * got["n"])


def metrics(predicted: DataFrame) -> dict[str, float]:
    """Regression metrics of predictions against the label over all rows."""
    y, p = F.col(LABEL), F.col(PREDICTION)
    err = y - p
    log_err = F.log1p(F.greatest(y, F.lit(0.0))) - F.log1p(F.greatest(p, F.lit(0.0)))
    got = predicted.agg(
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.avg(log_err * log_err).alias("msle"),
        F.sum(err * err).alias("sse"),
        F.var_pop(y).alias("var_y"),
        F.count(F.lit(1)).alias("n"),
        F.var_pop(err).alias("var_err"),
    ).first()
    median = exact_medians(predicted.select(F.abs(err).alias("abs_err")), ["abs_err"])["abs_err"]
    sst = got["var_y"] * got["n"]
    return {
        "mean_absolute_error": got["mae"],
        "mean_squared_error": got["mse"],
        "mean_squared_log_error": got["msle"],
        "median_absolute_error": median,
        "r2_score": 1.0 - got["sse"] / sst if sst else float("nan"),
        "explained_variance": 1.0 - got["var_err"] / got["var_y"] if got["var_y"] else float("nan"),
    }


@dataclass
class LinearTerms:
    """The fitted model as per-input terms: numeric weights and means, category weights."""

    intercept: float
    numeric_weights: dict[str, float]
    impute_means: dict[str, float]
    category_weights: dict[str, dict[str, float]]


def linear_terms(model: PipelineModel) -> LinearTerms:
    """Read the fitted pipeline back as per-input weights, imputation means and intercept."""
    imputer = model.stages[1]
    labels_by_input = {c: () for c in CATEGORICAL}
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            labels_by_input |= zip(stage.getInputCols(), stage.labelsArray)
    lr = model.stages[-1]
    coef = lr.coefficients.toArray().tolist()
    means_row = imputer.surrogateDF.first()
    means = {c: float(means_row[f"{c}__num"]) for c in NUMERIC}
    numeric = {c: coef[i] for i, c in enumerate(NUMERIC)}
    pos = len(NUMERIC)
    cats = {}
    for c in CATEGORICAL:
        labels = list(labels_by_input[c])
        cats[c] = {label: coef[pos + i] for i, label in enumerate(labels)}
        pos += len(labels)
    return LinearTerms(lr.intercept, numeric, means, cats)


def contributions(rows: DataFrame, terms: LinearTerms) -> dict[str, F.Column]:
    """Each input's contribution to the prediction, as a column expression."""
    out = {}
    for c in NUMERIC:
        value = F.coalesce(F.col(c).cast("double"), F.lit(terms.impute_means[c]))
        out[c] = value * F.lit(terms.numeric_weights[c])
    for c in CATEGORICAL:
        weights = terms.category_weights[c]
        lookup = F.create_map(*[x for k, w in sorted(weights.items()) for x in (F.lit(k), F.lit(float(w)))])
        out[c] = F.coalesce(F.element_at(lookup, F.col(c)) if weights else F.lit(0.0), F.lit(0.0))
    return out


def explain(model: PipelineModel, rows: DataFrame, top_k: int = 3) -> DataFrame:
    """Prediction, baseline and the top-k inputs by absolute attribution.

    An input's attribution is its contribution to this prediction minus its mean
    contribution over ``rows``; the baseline is the intercept plus all mean
    contributions, so baseline plus all attributions equals the prediction.
    """
    terms = linear_terms(model)
    contrib = contributions(rows, terms)
    means = rows.agg(*[F.avg(e).alias(c) for c, e in contrib.items()]).first().asDict()
    baseline = terms.intercept + sum(means[c] or 0.0 for c in INPUTS)
    attrs = [
        F.struct(F.lit(c).alias("feature"), (contrib[c] - F.lit(means[c] or 0.0)).alias("attribution"))
        for c in sorted(INPUTS)
    ]
    ranked = F.array_sort(
        F.array(*attrs),
        lambda a, b: F.when(F.abs(a["attribution"]) > F.abs(b["attribution"]), F.lit(-1))
        .when(F.abs(a["attribution"]) < F.abs(b["attribution"]), F.lit(1))
        .when(a["feature"] < b["feature"], F.lit(-1))
        .when(a["feature"] > b["feature"], F.lit(1))
        .otherwise(F.lit(0)),
    )
    prediction = F.lit(terms.intercept)
    for c in INPUTS:
        prediction = prediction + contrib[c]
    return rows.select(
        *INPUTS,
        prediction.alias(PREDICTION),
        F.lit(baseline).alias("baseline_prediction_value"),
        F.slice(ranked, 1, top_k).alias("top_feature_attributions"),
    )


def feature_info(rows: DataFrame) -> DataFrame:
    """Min, max, mean, median, sample stddev and null count of numeric inputs; distinct
    category count and null count of text inputs."""
    spark = rows.sparkSession
    aggs = []
    for c in NUMERIC:
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"{c}_min"), F.max(x).alias(f"{c}_max"), F.avg(x).alias(f"{c}_mean"), F.stddev_samp(x).alias(f"{c}_std")]
    for c in INPUTS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}_nulls"))
    got = rows.agg(*aggs).first().asDict()
    medians = exact_medians(rows, list(NUMERIC))
    distinct = {}
    for c in CATEGORICAL:
        distinct[c] = rows.where(F.col(c).isNotNull()).select(c).distinct().count()
    out = []
    for c in INPUTS:
        if c in NUMERIC:
            out.append((c, got[f"{c}_min"], got[f"{c}_max"], got[f"{c}_mean"], medians[c], got[f"{c}_std"], None, got[f"{c}_nulls"]))
        else:
            out.append((c, None, None, None, None, None, distinct[c], got[f"{c}_nulls"]))
    schema = "input string, min double, max double, mean double, median double, stddev double, category_count bigint, null_count bigint"
    return spark.createDataFrame(out, schema)


def vocabularies(rows: DataFrame) -> DataFrame:
    """(feature, category): the distinct non-null values of each text input."""
    parts = [
        rows.where(F.col(c).isNotNull()).select(F.lit(c).alias("feature"), F.col(c).alias("category")).distinct()
        for c in CATEGORICAL
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export(model: PipelineModel, rows: DataFrame, folder: str) -> DataFrame:
    """Save the model, its category vocabularies and input metadata under ``folder``."""
    model.write().overwrite().save(f"{folder}/model")
    vocab = vocabularies(rows)
    vocab.write.mode("overwrite").partitionBy("feature").parquet(f"{folder}/assets")
    meta = {
        "inputs": {c: {"type": "numeric" if c in NUMERIC else "categorical"} for c in INPUTS},
        "outputs": {PREDICTION: {"type": "numeric"}},
        "label": LABEL,
    }
    spark = rows.sparkSession
    spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "metadata string").coalesce(1).write.mode("overwrite").text(
        f"{folder}/explanation_metadata"
    )
    return spark.read.parquet(f"{folder}/assets").select("feature", "category")


TRIAL_L2 = (0.0, 0.1, 1.0, 10.0)


def trial_params(trials: int = 5, seed: int = 42) -> list[tuple[float, float]]:
    """Seeded (l1, l2) choices: l1 uniform in [0, 20], l2 from {0, 0.1, 1, 10}."""
    rng = random.Random(seed)
    return [(round(rng.uniform(0.0, 20.0), 4), rng.choice(TRIAL_L2)) for _ in range(trials)]


def tune(rows: DataFrame, trials: int = 5, parallel: int = 2, seed: int = 42) -> tuple[DataFrame, PipelineModel]:
    """Fit one model per trial, at most ``parallel`` at once, and score each on the
    held-out rows; return the trials (best marked) and the best model.

    Features are prepared once, as no penalty changes them."""
    params = trial_params(trials, seed)
    preparation = Pipeline(stages=build_pipeline().getStages()[:-1]).fit(rows.where("is_fit"))
    features = preparation.transform(rows).select("features", LABEL, "is_fit").persist()

    def run(p):
        model = regression(*penalty(*p)).fit(features.where("is_fit"))
        scored = model.transform(features.where(~F.col("is_fit")))
        mse = scored.agg(F.avg((F.col(LABEL) - F.col(PREDICTION)) ** 2)).first()[0]
        return PipelineModel(stages=[*preparation.stages, model]), mse

    try:
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            results = list(pool.map(run, params))
    finally:
        features.unpersist()
    scores = [r[1] if r[1] is not None and not math.isnan(r[1]) else float("inf") for r in results]
    best = min(range(len(scores)), key=lambda i: (scores[i], i))
    spark = rows.sparkSession
    table = spark.createDataFrame(
        [(i + 1, float(p[0]), float(p[1]), float(results[i][1]) if results[i][1] is not None else None, i == best) for i, p in enumerate(params)],
        "trial_id int, l1_reg double, l2_reg double, mean_squared_error double, is_optimal boolean",
    )
    return table, results[best][0]


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables.


def _folder(spark: SparkSession, data_dir: str, name: str) -> str:
    from farelake.streaming.topics import stream_folder

    return stream_folder(spark, f"tip_model_{name}", f"{data_dir}/yellow_trips.parquet")


def _newest(spark: SparkSession, folder: str) -> str | None:
    """Path of the last whole version saved in ``folder``, if any."""
    try:
        last = spark.read.parquet(f"{folder}/versions").orderBy(F.desc("saved_at"), "name").first()
    except AnalysisException:
        return None
    return f"{folder}/{last['name']}"


def _save_version(spark: SparkSession, folder: str, save: Callable[[str], None]) -> str:
    """Save a new version beside the earlier ones, which others may still read, and list it once it is whole."""
    name = uuid.uuid4().hex
    save(f"{folder}/{name}")
    spark.createDataFrame([(name, time.time_ns())], "name string, saved_at long").coalesce(1).write.mode("append").parquet(f"{folder}/versions")
    return f"{folder}/{name}"


def prepared_rows(spark: SparkSession, data_dir: str, again: bool = False) -> DataFrame:
    """Training rows with their split flag, written once per input, or ``again``, and read back."""
    from farelake.sources.tables import read_trips

    folder = _folder(spark, data_dir, "rows")
    path = None if again else _newest(spark, folder)
    if path is None:
        rows = with_split(training_rows(tip_features(read_trips(spark, data_dir, "yellow"))))
        path = _save_version(spark, folder, rows.write.parquet)
    return spark.read.parquet(path)


_loaded: dict[str, PipelineModel] = {}


def trained_model(spark: SparkSession, data_dir: str, again: bool = False) -> PipelineModel:
    """The model fitted on the input's training rows, fitted once, or ``again``, and saved.

    Within one application the saved model is loaded once and then reused. The folder's
    name follows the input, so replaced trips get a new model.
    """
    folder = _folder(spark, data_dir, "model")
    if folder in _loaded and not again:
        return _loaded[folder]
    path = None if again else _newest(spark, folder)
    if path is None:
        rows = prepared_rows(spark, data_dir)
        model = fit(rows, categories=useful_categories(rows))
        _save_version(spark, folder, model.save)
    else:
        model = PipelineModel.load(path)
    _loaded[folder] = model
    return model


def tip_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tip-model feature table of the yellow trips."""
    from farelake.sources.tables import read_trips

    return catalog.write_table(tip_features(read_trips(spark, data_dir, "yellow")), "tip_features")


def train_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the rows and fit the tip model anew, save both, and report rows fitted, rows held out and held-out R²."""
    rows = prepared_rows(spark, data_dir, again=True)
    model = trained_model(spark, data_dir, again=True)
    counts = rows.agg(F.count_if("is_fit").alias("rows_fit"), F.count_if(~F.col("is_fit")).alias("rows_held_out")).first()
    score = r2(predict(model, rows.where(~F.col("is_fit"))))
    return spark.createDataFrame(
        [(counts["rows_fit"], counts["rows_held_out"], score)], "rows_fit bigint, rows_held_out bigint, r2_holdout double"
    )


def tip_feature_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of each model input over the training rows."""
    return feature_info(prepared_rows(spark, data_dir).drop("is_fit"))


def evaluate_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression metrics of the fitted model over all training rows."""
    rows = prepared_rows(spark, data_dir)
    m = metrics(predict(trained_model(spark, data_dir), rows))
    cols = ["mean_absolute_error", "mean_squared_error", "mean_squared_log_error", "median_absolute_error", "r2_score", "explained_variance"]
    return spark.createDataFrame([tuple(float(m[c]) for c in cols)], ", ".join(f"{c} double" for c in cols))


def predict_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training row with its predicted tip."""
    rows = prepared_rows(spark, data_dir).drop("is_fit")
    return predict(trained_model(spark, data_dir), rows).select(*INPUTS, LABEL, PREDICTION)


def explain_tip_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training row's prediction, baseline and three largest attributions."""
    return explain(trained_model(spark, data_dir), prepared_rows(spark, data_dir).drop("is_fit"))


def tune_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five penalty trials, two at a time; the best model is saved."""
    table, best = tune(prepared_rows(spark, data_dir))
    best.write().overwrite().save(_folder(spark, data_dir, "best_model"))
    return table


def export_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model with vocabularies and input metadata; return the vocabularies."""
    rows = prepared_rows(spark, data_dir).drop("is_fit")
    return export(trained_model(spark, data_dir), rows, _folder(spark, data_dir, "export"))


# Fields are read as text, so that one of another type doesn't spoil its request.
REQUEST_SCHEMA = f"instances array<struct<{', '.join(f'{c}: string' for c in INPUTS)}>>, _corrupt string"


def _instance_value(name: str) -> Column:
    """An input of an instance; text that is no finite number is a missing number."""
    text = F.col(f"x.{name}")
    if name in CATEGORICAL:
        return text
    number = text.try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def parse_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(instances, unusable): one row per instance of a usable body, and the requests
    whose body is NULL, cut off or has no array of instances. A null in the array is no instance."""
    parsed = requests.withColumn(
        "_req", F.from_json(F.col("body"), REQUEST_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"})
    )
    objects = F.forall("_req.instances", lambda x: x.isNotNull())
    usable = F.coalesce(is_one_json_value(F.col("body")) & F.col("_req._corrupt").isNull() & objects, F.lit(False))
    good = parsed.where(usable).select("request_id", F.posexplode("_req.instances").alias("instance", "x"))
    instances = good.select(
        "request_id",
        F.col("instance").cast("int").alias("instance"),
        *[_instance_value(c).alias(c) for c in INPUTS],
    )
    return instances, parsed.where(~usable).select("request_id", "body")


def score(model: PipelineModel, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Predictions per instance of usable request bodies, and the unusable requests.

    Works on a batch or a streaming DataFrame of requests.
    """
    instances, unusable = parse_requests(requests)
    scored = model.transform(instances.where(F.col("instance").isNotNull()))
    return scored.select("request_id", "instance", PREDICTION), unusable


def score_stream(model: PipelineModel, requests: DataFrame, output: str, checkpoint: str):
    """Score a stream of requests into Parquet files (one row per instance).

    Unusable requests go to ``output``/_unusable. Both sinks commit through their own
    checkpoint, so a restart neither loses nor repeats a request.
    """
    scored, unusable = score(model, requests)
    q1 = (
        scored.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", f"{checkpoint}/scored")
        .trigger(availableNow=True)
        .start()
    )
    q2 = (
        unusable.writeStream.format("parquet")
        .option("path", f"{output}/_unusable")
        .option("checkpointLocation", f"{checkpoint}/unusable")
        .trigger(availableNow=True)
        .start()
    )
    return q1, q2


def score_tip_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the JSON tip requests, one prediction per instance; unusable bodies are counted."""
    from farelake.sources.tables import read_score_requests

    scored, unusable = score(trained_model(spark, data_dir), read_score_requests(spark, data_dir))
    print(f"score_tip_requests unusable requests: {unusable.count()}")
    return scored


# ---------------------------------------------------------------------------
# The same results in SQL over the input tables.

TIP_FEATURES_SQL = """
SELECT CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance, CAST(PULocationID AS VARCHAR) AS PULocationID,
       CAST(DOLocationID AS VARCHAR) AS DOLocationID, CAST(payment_type AS VARCHAR) AS payment_type,
       fare_amount, tolls_amount, tip_amount
FROM yellow_trips WHERE fare_amount IS NOT NULL AND fare_amount != 0"""

_TRAINING_SQL = f"SELECT * FROM ({TIP_FEATURES_SQL}) WHERE tip_amount IS NOT NULL"

TIP_FEATURE_INFO_SQL = f"""
WITH t AS ({_TRAINING_SQL})
SELECT 'passenger_count' AS input, CAST(min(passenger_count) AS DOUBLE) AS min, CAST(max(passenger_count) AS DOUBLE) AS max,
       avg(passenger_count) AS mean, CAST(median(passenger_count) AS DOUBLE) AS median, stddev_samp(passenger_count) AS stddev,
       CAST(NULL AS BIGINT) AS category_count, count(*) FILTER (WHERE passenger_count IS NULL) AS null_count FROM t
UNION ALL SELECT 'trip_distance', min(trip_distance), max(trip_distance), avg(trip_distance), median(trip_distance),
       stddev_samp(trip_distance), NULL, count(*) FILTER (WHERE trip_distance IS NULL) FROM t
UNION ALL SELECT 'fare_amount', min(fare_amount), max(fare_amount), avg(fare_amount), median(fare_amount),
       stddev_samp(fare_amount), NULL, count(*) FILTER (WHERE fare_amount IS NULL) FROM t
UNION ALL SELECT 'tolls_amount', min(tolls_amount), max(tolls_amount), avg(tolls_amount), median(tolls_amount),
       stddev_samp(tolls_amount), NULL, count(*) FILTER (WHERE tolls_amount IS NULL) FROM t
UNION ALL SELECT 'PULocationID', NULL, NULL, NULL, NULL, NULL, count(DISTINCT PULocationID), count(*) FILTER (WHERE PULocationID IS NULL) FROM t
UNION ALL SELECT 'DOLocationID', NULL, NULL, NULL, NULL, NULL, count(DISTINCT DOLocationID), count(*) FILTER (WHERE DOLocationID IS NULL) FROM t
UNION ALL SELECT 'payment_type', NULL, NULL, NULL, NULL, NULL, count(DISTINCT payment_type), count(*) FILTER (WHERE payment_type IS NULL) FROM t"""

EXPORT_TIP_MODEL_SQL = f"""
WITH t AS ({_TRAINING_SQL})
SELECT DISTINCT 'PULocationID' AS feature, PULocationID AS category FROM t WHERE PULocationID IS NOT NULL
UNION ALL SELECT DISTINCT 'DOLocationID', DOLocationID FROM t WHERE DOLocationID IS NOT NULL
UNION ALL SELECT DISTINCT 'payment_type', payment_type FROM t WHERE payment_type IS NOT NULL"""
