"""Models learned from past incidents with Spark ML.

Training and scoring run as Spark jobs: features are built with built-in transformers and
the models are fitted by distributed optimisers, so both scale with the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.text import strip_space
from rowsmith.session import ensure_checkpoint_dir

# Categorical columns used to predict an arrest; identifiers and the outcome are excluded.
ARREST_FEATURES = ["type_key", "iucr", "fbi_code", "location_desc", "district", "domestic_key"]


def _category(c) -> Column:
    """A category value for indexing: trimmed, upper-cased, missing or empty as '(none)'."""
    return F.coalesce(F.nullif(F.upper(strip_space(F.col(c).cast("string"))), F.lit("")), F.lit("(none)"))


def _arrest_frame(current: DataFrame) -> DataFrame:
    return current.select(
        "id", "year", "arrest",
        _category("crime_type").alias("type_key"),
        _category("iucr").alias("iucr"),
        _category("fbi_code").alias("fbi_code"),
        _category("location_desc").alias("location_desc"),
        _category("district").alias("district"),
        _category("domestic").alias("domestic_key"))


def arrest_classifier(current: DataFrame, train_until: int = 2017, score_from: int = 2018) -> DataFrame:
    """Probability that an incident ends in an arrest, learned from earlier years.

    One-hot encoded categories feed a logistic regression fitted on records with
    ``year <= train_until``; every record with ``year >= score_from`` is scored.
    """
    # Fitting scans the features several times (indexing, then the optimiser); a checkpoint
    # of the narrow feature table keeps that from re-deriving the current records each time.
    ensure_checkpoint_dir(current.sparkSession)
    frame = _arrest_frame(current.where(F.col("arrest").isNotNull())).checkpoint()
    train = frame.where(F.col("year") <= train_until).withColumn("label", F.col("arrest").cast("double"))
    score = frame.where(F.col("year") >= score_from)
    indexed = [f"{c}_idx" for c in ARREST_FEATURES]
    onehot = [f"{c}_vec" for c in ARREST_FEATURES]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=ARREST_FEATURES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep"),
        VectorAssembler(inputCols=onehot, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    scored = model.transform(score)
    return scored.select("id", vector_to_array("probability")[1].alias("arrest_probability"))


def type_from_description(current: DataFrame, train_until: int = 2017,
                          predict_from: int = 2018) -> DataFrame:
    """Predict the primary type (trimmed, upper-cased) from the description alone.

    The model is the most frequent training label of each exact description, the Bayes
    decision for a single categorical input; ties go to the smallest label. Descriptions
    never seen in training get the most frequent label overall. Learning is two
    aggregations; prediction is a join on the description.
    """
    ensure_checkpoint_dir(current.sparkSession)
    labelled = (current.select("id", "year", "description",
                               F.upper(strip_space("crime_type")).alias("label"))
                .where(F.col("label").isNotNull() & (F.col("label") != ""))
                .checkpoint())
    train = labelled.where(F.col("year") <= train_until)
    counts = train.groupBy("description", "label").agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.select("description", "label", "n")
    best = (ranked.groupBy("description")
            .agg(F.min_by("label", F.struct(-F.col("n"), F.col("label"))).alias("predicted_type")))
    fallback = (train.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
                .orderBy(F.desc("n"), F.asc("label")).limit(1).select("label").scalar())
    target = labelled.where(F.col("year") >= predict_from).select("id", "description")
    return (target.join(best, "description", "left")
            .select("id", F.coalesce("predicted_type", fallback).alias("predicted_type")))


def hotspot_kmeans(current: DataFrame, k: int = 8, seed: int = 42, max_iter: int = 30) -> DataFrame:
    """Cluster incident coordinates into ``k`` centres with k-means (k-means|| initialisation)."""
    ensure_checkpoint_dir(current.sparkSession)
    points = (current.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
              .select("latitude", "longitude").checkpoint())
    features = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(features)
    assigned = model.transform(features)
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_incidents"))
    centres = model.clusterCenters()
    spark = current.sparkSession
    centre_rows = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)],
        "cluster int, centre_latitude double, centre_longitude double")
    return (centre_rows.join(sizes, "cluster", "left")
            .select("cluster", "centre_latitude", "centre_longitude",
                    F.coalesce("n_incidents", F.lit(0)).cast("bigint").alias("n_incidents")))
