"""Question recommendation: ALS on answer ratings, evaluation, publication and serving.

Ratings come from decoded answers (low deductions rate high).  The model is
explicit-feedback alternating least squares; Spark's ALS partitions the
user and item factor blocks and shuffles them each iteration, and the
session's checkpoint folder cuts the lineage every few iterations.

Published models live under a registry folder: each passing model is saved
at its own versioned path and a row (name, version, path, rmse,
published_at) is appended to a Parquet registry table.  Readers load the
row with the highest version of a name.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.timefmt import local_date
from rivulet.plans.answers import hash_split, load_answers, rmse, to_ratings
from rivulet.session import checkpoint_root, run_folder
from rivulet.tables import read_table

MODEL_NAME = "question_recommender"
RMSE_GATE = 1.5
REGISTRY_SCHEMA = "name string, version bigint, path string, rmse double, published_at timestamp"


def ratings_with_split(spark: SparkSession, data_dir: str, seed: int = 11, topic_table: str = "answer_feed") -> DataFrame:
    answers = load_answers(spark, data_dir, topic_table)
    return hash_split(to_ratings(answers), ["partition", "offset"], 0.2, seed)


def als_estimator(
    rank: int = 20, iterations: int = 15, reg: float = 0.09, seed: int = 11, blocks: int = 10
) -> ALS:
    """The explicit-feedback estimator; ``blocks`` user and item factor blocks set its task count."""
    return ALS(
        rank=rank,
        maxIter=iterations,
        regParam=reg,
        userCol="student_id",
        itemCol="question_id",
        ratingCol="rating",
        coldStartStrategy="drop",
        implicitPrefs=False,
        seed=seed,
        checkpointInterval=5,
        numUserBlocks=blocks,
        numItemBlocks=blocks,
    )


def _als_input(ratings: DataFrame) -> DataFrame:
    return ratings.select(
        F.col("student_id").cast("int").alias("student_id"),
        F.col("question_id").cast("int").alias("question_id"),
        "rating",
    )


class CenteredModel:
    """An ALS model fitted to ratings minus their mean, with the mean added back to every score.

    Centring stops the factors from having to learn the global level of the
    ratings, which sparse data and small ranks fit poorly.
    """

    def __init__(self, model: ALSModel, offset: float):
        self.model = model
        self.offset = offset

    def transform(self, rows: DataFrame) -> DataFrame:
        return self.model.transform(rows).withColumn("prediction", F.col("prediction") + F.lit(self.offset))

    def _shift(self, recs: DataFrame) -> DataFrame:
        shifted = F.transform(
            "recommendations",
            lambda r: F.struct(r["question_id"].alias("question_id"), (r["rating"] + F.lit(self.offset)).alias("rating")),
        )
        return recs.withColumn("recommendations", shifted)

    def recommend_all(self, k: int) -> DataFrame:
        return self._shift(self.model.recommendForAllUsers(k))

    def recommend_subset(self, students: DataFrame, k: int) -> DataFrame:
        return self._shift(self.model.recommendForUserSubset(students, k))

    @property
    def user_factors(self) -> DataFrame:
        return self.model.userFactors

    def save(self, path: str) -> None:
        self.model.save(path)
        spark = self.model.userFactors.sparkSession
        spark.createDataFrame([(float(self.offset),)], "offset double").write.parquet(f"{path}/rating_offset")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "CenteredModel":
        offset = spark.read.parquet(f"{path}/rating_offset").first()["offset"]
        return CenteredModel(ALSModel.load(path), offset)


def train(ratings: DataFrame, **params) -> CenteredModel:
    """Fit explicit-feedback ALS to (student_id, question_id, rating) rows, centred on their mean."""
    checkpoint_root(ratings.sparkSession)
    # ALS passes over its input several times while it builds the factor blocks; the
    # three narrow columns are kept (spilling to disk when memory is short) for the fit
    # only, so the upstream decoding runs once.
    rows = _als_input(ratings).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        offset = rows.agg(F.avg("rating")).first()[0] or 0.0
        centred = rows.withColumn("rating", (F.col("rating") - F.lit(offset)).cast("float"))
        # One factor block per task slot, so each iteration spreads over the whole cluster.
        params.setdefault("blocks", max(10, ratings.sparkSession.sparkContext.defaultParallelism))
        return CenteredModel(als_estimator(**params).fit(centred), offset)
    finally:
        rows.unpersist()


def predict(model: CenteredModel, rows: DataFrame) -> DataFrame:
    """Predictions for rows whose student and question the model knows; others are dropped."""
    scored = model.transform(
        rows.withColumn("student_id", F.col("student_id").cast("int")).withColumn(
            "question_id", F.col("question_id").cast("int")
        )
    )
    return scored.select(
        "partition",
        "offset",
        F.col("student_id").cast("bigint").alias("student_id"),
        F.col("question_id").cast("bigint").alias("question_id"),
        "rating",
        F.col("prediction").cast("float").alias("prediction"),
    )


def _trained(spark: SparkSession, data_dir: str, topic_table: str = "answer_feed"):
    rated = ratings_with_split(spark, data_dir, topic_table=topic_table)
    train_rows = rated.where(F.col("split") == "train")
    test_rows = rated.where(F.col("split") == "test")
    return rated, train_rows, test_rows, train(train_rows)


def als_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learned student factors (id, features) of a model fitted to the training rows."""
    _, _, _, model = _trained(spark, data_dir)
    return model.user_factors.select(F.col("id").cast("bigint").alias("student_id"), "features")


def als_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out practice answers scored by a model of the others."""
    _, _, test_rows, model = _trained(spark, data_dir, "practice_answers")
    return predict(model, test_rows)


def _recommendation_rows(recs: DataFrame) -> DataFrame:
    return recs.select(
        F.col("student_id").cast("bigint").alias("student_id"),
        F.col("recommendations").cast("array<struct<question_id:int,rating:float>>").alias("recommendations"),
    )


def recommend_all(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top ``k`` questions with scores for every student in the training rows."""
    _, _, _, model = _trained(spark, data_dir)
    return _recommendation_rows(model.recommend_all(k))


def recommend_for(model: CenteredModel, students: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` questions for each distinct known student of ``students`` (column student_id)."""
    ids = students.select(F.col("student_id").cast("int").alias("student_id")).distinct()
    return _recommendation_rows(model.recommend_subset(ids, k))


def last_day_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric ids of students rating on the feed's last UTC+8 day."""
    answers = load_answers(spark, data_dir)
    last_day = read_table(spark, data_dir, "answer_feed").agg(F.max(local_date("timestamp"))).scalar()
    recent = answers.where(local_date("broker_ts") == last_day)
    return to_ratings(recent).select("student_id")


def recommend_subset(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    _, _, _, model = _trained(spark, data_dir)
    return recommend_for(model, last_day_students(spark, data_dir), k)


# ---------------------------------------------------------------------------
# Comparison with simple predictors


def mean_predictor(train_rows: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``means`` = mean rating + the student's and the question's mean deviation from it.

    Rows of students or questions without training rows are dropped.
    """
    overall = train_rows.agg(F.avg(F.col("rating").cast("double"))).scalar()
    deviation = F.avg(F.col("rating").cast("double") - overall)
    students = train_rows.groupBy("student_id").agg(deviation.alias("student_part"))
    questions = train_rows.groupBy("question_id").agg(deviation.alias("question_part"))
    known = rows.join(students, "student_id").join(questions, "question_id")
    return known.withColumn("means", overall + F.col("student_part") + F.col("question_part"))


def compare_predictors(ratings: DataFrame, test_hours: int = 24) -> DataFrame:
    """Errors of a constant, of means and of the factor model on the last hours' ratings; the best is marked.

    ``ratings`` has ``broker_ts`` beside the rating columns.  All predictors are
    judged on the same rows: those whose student and question occur earlier too.
    """
    spark = ratings.sparkSession
    ratings = ratings.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        is_test = F.col("broker_ts") > ratings.agg(F.max("broker_ts")).scalar() - F.make_dt_interval(hours=F.lit(test_hours))
        train_rows = ratings.where(~is_test)
        scored = mean_predictor(train_rows, ratings.where(is_test)).withColumn("constant", F.lit(2.0))
        if scored.isEmpty():
            errors = {"constant": (0, None), "means": (0, None), "factors": (0, None)}
        else:
            factors = predict(train(train_rows), scored)
            errors = {name: tuple(rmse(scored, prediction=name).first()) for name in ("constant", "means")}
            errors["factors"] = tuple(rmse(factors).first())
    finally:
        ratings.unpersist()
    found = [(error, name) for name, (_, error) in errors.items() if error is not None]
    best = min(found)[1] if found else None
    rows = [(name, n, error, name == best) for name, (n, error) in errors.items()]
    return spark.createDataFrame(rows, "predictor string, n_scored bigint, rmse double, best boolean")


def recommender_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    answers = load_answers(spark, data_dir, "practice_answers")
    return compare_predictors(to_ratings(answers, keep=["broker_ts"]))


# ---------------------------------------------------------------------------
# Registry


def _registry_table(registry: str) -> str:
    return f"{registry.rstrip('/')}/registry"


def read_registry(spark: SparkSession, registry: str) -> DataFrame:
    """All published rows; empty when nothing was published yet."""
    try:
        return spark.read.parquet(_registry_table(registry))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], REGISTRY_SCHEMA)
        raise


def current_version(spark: SparkSession, registry: str, name: str = MODEL_NAME):
    """The registry row with the highest version of ``name``, or None."""
    rows = read_registry(spark, registry).where(F.col("name") == name)
    return rows.orderBy(F.desc("version")).first()


def load_current(spark: SparkSession, registry: str, name: str = MODEL_NAME) -> tuple[int, CenteredModel] | None:
    row = current_version(spark, registry, name)
    return None if row is None else (row["version"], CenteredModel.load(spark, row["path"]))


def passes_gate(n_scored: int, error: float | None, gate: float = RMSE_GATE) -> bool:
    return n_scored > 0 and error is not None and error == error and error <= gate


def publish(
    spark: SparkSession, model: CenteredModel, registry: str, error: float, name: str = MODEL_NAME
) -> int:
    """Save ``model`` under a new version and append its registry row; returns the version."""
    last = current_version(spark, registry, name)
    version = 1 if last is None else last["version"] + 1
    path = f"{registry.rstrip('/')}/models/{name}/v{version:06d}"
    model.save(path)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = spark.createDataFrame([(name, version, path, float(error), now)], REGISTRY_SCHEMA)
    row.write.mode("append").parquet(_registry_table(registry))
    return version


def train_and_publish(spark: SparkSession, data_dir: str, registry: str, gate: float = RMSE_GATE) -> DataFrame:
    """The whole model job; one summary row.

    The split ratings feed the counts, the fit and the test scoring, so they
    are kept for the length of the job and released before it returns.
    """
    rated = ratings_with_split(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = {r["split"]: r["count"] for r in rated.groupBy("split").count().collect()}
        test_rows = rated.where(F.col("split") == "test")
        model = train(rated.where(F.col("split") == "train"))
        scored = rmse(predict(model, test_rows)).first()
    finally:
        rated.unpersist()
    n_scored, error = scored["n"], scored["rmse"]
    ok = passes_gate(n_scored, error, gate)
    version = publish(spark, model, registry, error) if ok else None
    row = (None if version is None else str(version), n.get("train", 0), n.get("test", 0), n_scored, error, ok)
    schema = "model_version string, n_train bigint, n_test bigint, n_scored bigint, rmse double, published boolean"
    return spark.createDataFrame([row], schema)


def als_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_and_publish(spark, data_dir, run_folder(spark, "model-registry"))


def model_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows after one training run on the feed."""
    registry = run_folder(spark, "model-registry")
    train_and_publish(spark, data_dir, registry)
    return read_registry(spark, registry)
