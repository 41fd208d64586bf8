"""Customer behaviour segments: k-means over recency, frequency, spend and pet type.

Features come from the RFM aggregate (one row per email); the pet type is the
email's most frequent one, one-hot encoded. Spark ML standardises the
features and fits k-means on the executors, so the customer table is never
collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.operators.analytics import customer_rfm

SEGMENTS = 4


def customer_features(typed: DataFrame) -> DataFrame:
    rfm = customer_rfm(typed)
    pets = (
        typed.where(F.col("customer_email").isNotNull() & (F.col("customer_email") != ""))
        .groupBy("customer_email", "customer_pet_type")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("customer_email")
        .agg(F.max_by("customer_pet_type", F.struct("n", F.col("customer_pet_type"))).alias("pet_type"))
    )
    return rfm.join(pets, "customer_email", "left").select(
        "customer_email",
        F.coalesce(F.col("recency_days"), F.lit(0)).cast("double").alias("recency_days"),
        F.col("frequency").cast("double").alias("frequency"),
        F.coalesce(F.col("monetary"), F.lit(0)).cast("double").alias("monetary"),
        F.coalesce(F.col("pet_type"), F.lit("unknown")).alias("pet_type"),
    )


def customer_segments(typed: DataFrame, k: int = SEGMENTS, seed: int = 42) -> DataFrame:
    """(customer_email, segment, recency_days, frequency, monetary, pet_type)."""
    features = customer_features(typed)
    stages = [
        StringIndexer(inputCol="pet_type", outputCol="pet_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["pet_index"], outputCols=["pet_vec"]),
        VectorAssembler(inputCols=["recency_days", "frequency", "monetary", "pet_vec"], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ]
    model = Pipeline(stages=stages).fit(features)
    return model.transform(features).select(
        "customer_email", F.col("segment").cast("int"), "recency_days", "frequency", "monetary", "pet_type"
    )
