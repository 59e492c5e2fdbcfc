"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructType

from cuadre import schemas
from cuadre.functions.documents import customer_id
from cuadre.functions.money import sum_or_zero
from cuadre.models.counterparties import add_customer_recency
from cuadre.scratch import checkpoint
from cuadre.session import run_concurrently, create_literal_table
from cuadre.sources.catalog import replace_folder

_FEATURES = (
    "double(meses_sin_comprar)",
    "ln(1 + invoices)",
    "ln(1 + greatest(double(invoiced), 0))",
)
_SCALED_COLUMNS = ("recency", "frequency", "value")

Point = Sequence[float]

# K-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost fit.
_SEEDS = range(4)

_DOUBLE_ARRAY_TYPE = ArrayType(DoubleType())
_SEGMENTS_SCHEMA = StructType(
    schemas.fields(
        segment=IntegerType(),
        customers=LongType(),
        centre=_DOUBLE_ARRAY_TYPE,
        mean=_DOUBLE_ARRAY_TYPE,
        scale=_DOUBLE_ARRAY_TYPE,
    )
)


def compute_customer_rfm(classified: DataFrame) -> DataFrame:
    """Compute each customer's months since last purchase, invoice count and invoiced amount."""
    # Non-customer documents are grouped under a null id and only used to find the latest month.
    totals = checkpoint(
        classified.groupBy(customer_id().alias("nit")).agg(
            F.max("periodo").alias("periodo"),
            F.count("*").alias("invoices"),
            sum_or_zero("base_neta").alias("invoiced"),
        )
    )
    customers = totals.dropna(subset="nit").withColumnRenamed(
        "periodo", "ultimo_mes_compra"
    )
    with_recency = add_customer_recency(customers, totals)
    return with_recency.select("nit", "meses_sin_comprar", "invoices", "invoiced")


def _standardize_features(customers: DataFrame, mean: Point, scale: Point) -> DataFrame:
    """Add the standardized features as the columns named in ``_SCALED_COLUMNS``."""
    specs = zip(_SCALED_COLUMNS, _FEATURES, mean, scale, strict=True)
    return customers.selectExpr(
        "*", *(f"({f} - {m!r}D) * {s!r}D AS {c}" for c, f, m, s in specs)
    )


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return the 1-based index of the centroid nearest to a customer's standardized features."""
    distances = ", ".join(
        " + ".join(
            f"pow({c} - {value!r}D, 2)"
            for c, value in zip(_SCALED_COLUMNS, centroid, strict=True)
        )
        for centroid in centroids
    )
    return expr(
        f"int(array_position(array({distances}), array_min(array({distances}))))"
    )


def _fit_centroids(points: DataFrame, k: int) -> list[Point]:
    """Fit k-means on the distinct points, weighted by customer count.

    If there are at most ``k`` distinct points, return them as the centroids.
    """
    counts = points.groupBy(*_SCALED_COLUMNS).agg(F.count("*").alias("weight"))
    train_df = checkpoint(
        counts.select(
            array_to_vector(array(*_SCALED_COLUMNS)).alias("features"), "weight"
        )
    )
    first_rows = train_df.limit(k + 1).collect()
    if len(first_rows) <= k:
        return [row.features.toArray().tolist() for row in first_rows]

    estimators = (
        KMeans(k=k, seed=seed, weightCol="weight", tol=0.01) for seed in _SEEDS
    )
    models = run_concurrently(
        points.sparkSession, *(partial(e.fit, train_df) for e in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def fit_segments(customers: DataFrame, k: int = 5) -> DataFrame:
    """Fit segments and return one row for each with its size, centroid and scaling parameters.

    Segments are numbered in descending order of centroid monetary value.
    """
    spark = customers.sparkSession
    count, mean, stddevs = customers.agg(
        F.count("*"),
        array(*(expr(f"avg({feature})") for feature in _FEATURES)),
        array(*(expr(f"stddev_pop({feature})") for feature in _FEATURES)),
    ).first()
    if not count:
        return create_literal_table(spark, [], _SEGMENTS_SCHEMA)
    scale = [1 / stddev if stddev > 1e-12 else 0.0 for stddev in stddevs]

    points = _standardize_features(customers, mean, scale)
    centroids = sorted(_fit_centroids(points, k), key=lambda centroid: -centroid[-1])
    sizes = dict(points.groupBy(_nearest_centroid(centroids)).count().collect())
    rows = [
        (n, sizes.get(n, 0), centroid, mean, scale)
        for n, centroid in enumerate(centroids, 1)
    ]
    return create_literal_table(spark, rows, _SEGMENTS_SCHEMA)


def assign_segments(customers: DataFrame, segments: DataFrame) -> DataFrame:
    """Add the nearest centroid's ``segment``, including for customers unseen during training."""
    segment_rows = sorted(segments.collect())
    if not segment_rows:
        return customers.withColumn("segment", lit(None).cast("int"))
    points = _standardize_features(
        customers, segment_rows[0].mean, segment_rows[0].scale
    )
    segment_id = _nearest_centroid([segment.centre for segment in segment_rows])
    return points.select(*customers.columns, segment_id.alias("segment"))


def segment_customers(classified: DataFrame, folder: str, k: int = 5) -> DataFrame:
    """Cluster all customers with k-means and save the segments under ``folder`` for reuse."""
    customers = checkpoint(compute_customer_rfm(classified))
    segments = replace_folder(fit_segments(customers, k), f"{folder}/segments")
    return assign_segments(customers, segments)
