"""Numeric clustering of users: k-means, bisecting k-means and a Gaussian mixture.

Points are users with all feature columns present; by default the single feature is the
unscaled review count.  Fitting uses Spark ML's estimators (distributed passes over the points;
only centres and mixture parameters reach the driver).  Clusters and components are numbered
by ascending centre (first coordinate, then the rest), and every fit takes a seed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import BisectingKMeans, GaussianMixture, GaussianMixtureModel, KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.vectors import vector_sq_distance
from quarry.session import scratch_path
from quarry.sources.files import scan_user_json
from quarry.sources.tables import read_user_profiles

DEFAULT_COLS = ("review_count",)
DEFAULT_SEED = 42


def typed_profiles(profiles: DataFrame) -> DataFrame:
    """One typed row per user: features as double, elite-year count and a usability flag."""
    uniq = profiles.dropDuplicates(["user_id"])
    return uniq.select(
        "user_id",
        F.col("review_count").cast("double").alias("review_count"),
        F.col("useful").cast("double").alias("useful"),
        F.col("average_stars").cast("double").alias("average_stars"),
        F.col("fans").cast("bigint").alias("fans"),
        "member_since",
        F.coalesce(F.size("elite_years"), F.lit(0)).cast("int").alias("elite_count"),
        F.col("review_count").isNotNull().alias("usable"),
    )


def feature_vectors(users: DataFrame, cols: Sequence[str] = DEFAULT_COLS) -> DataFrame:
    """``user_id, features`` (array of doubles in ``cols`` order) for users with every feature."""
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return users.filter(present).select("user_id", F.array(*[F.col(c).cast("double") for c in cols]).alias("features"))


def _with_vector(points: DataFrame) -> DataFrame:
    return points.withColumn("vec", array_to_vector("features"))


def _order_centres(centres: list[list[float]]) -> dict[int, int]:
    order = sorted(range(len(centres)), key=lambda i: tuple(centres[i]))
    return {old: new for new, old in enumerate(order)}


def _cluster_table(points: DataFrame, predictions: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Per cluster: renumbered id, centre, size, cost and total wssse."""
    spark = points.sparkSession
    mapping = _order_centres(centres)
    rows = [(mapping[i], i, [float(x) for x in c]) for i, c in enumerate(centres)]
    table = spark.createDataFrame(rows, "cluster_id int, model_id int, center array<double>")
    joined = predictions.join(F.broadcast(table), predictions["prediction"] == table["model_id"])
    stats = joined.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"), F.sum(vector_sq_distance("features", "center")).alias("cost")
    )
    per = table.join(stats, "cluster_id", "left").select(
        "cluster_id",
        "center",
        F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
        F.coalesce("cost", F.lit(0.0)).alias("cost"),
    )
    total = per.agg(F.sum("cost").alias("wssse")).select(F.lit(0).alias("__k"), "wssse")
    return per.withColumn("__k", F.lit(0)).join(F.broadcast(total), "__k").drop("__k")


def kmeans(points: DataFrame, k: int = 3, max_iter: int = 20, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded k-means (k-means|| initialisation) on ``features``: one row per centre."""
    data = _with_vector(points).cache()
    model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="vec").fit(data)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    out = _cluster_table(points, model.transform(data), centres)
    return out


def bisecting_kmeans(
    points: DataFrame, k: int = 4, max_iter: int = 20, seed: int = DEFAULT_SEED, min_divisible: float = 1.0
) -> DataFrame:
    """Seeded divisive k-means: one row per leaf cluster."""
    data = _with_vector(points).cache()
    model = BisectingKMeans(
        k=k, maxIter=max_iter, seed=seed, minDivisibleClusterSize=min_divisible, featuresCol="vec"
    ).fit(data)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    return _cluster_table(points, model.transform(data), centres)


def kmeans_sweep(points: DataFrame, ks: Sequence[int] = range(2, 9), max_iter: int = 20, seed: int = DEFAULT_SEED) -> DataFrame:
    """Error curve: for each k the non-empty clusters found and the total squared distance."""
    spark = points.sparkSession
    data = _with_vector(points).cache()
    rows = []
    for k in ks:
        model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="vec").fit(data)
        table = _cluster_table(points, model.transform(data), [list(map(float, c)) for c in model.clusterCenters()])
        agg = table.agg(F.count(F.when(F.col("size") > 0, 1)).alias("clusters"), F.max("wssse").alias("wssse")).first()
        rows.append((int(k), int(agg["clusters"]), float(agg["wssse"] or 0.0)))
    return spark.createDataFrame(rows, "k int, clusters int, wssse double")


def wssse_given_centers(points: DataFrame, centers: Sequence[float | Sequence[float]] = (10.0, 100.0, 1000.0)) -> DataFrame:
    """Assign each point to its nearest given centre (ties to the earlier one) and sum errors."""
    spark = points.sparkSession
    vecs = [[float(c)] if not isinstance(c, (list, tuple)) else [float(x) for x in c] for c in centers]
    lit_centres = F.array(*[F.array(*[F.lit(x) for x in v]) for v in vecs])
    dists = F.transform(lit_centres, lambda c: vector_sq_distance("features", c))
    assigned = points.select(dists.alias("d")).select(
        (F.array_position("d", F.array_min("d")) - 1).cast("int").alias("cluster_id"), F.array_min("d").alias("dist")
    )
    stats = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"), F.sum("dist").alias("cost"))
    ids = spark.createDataFrame([(i,) for i in range(len(vecs))], "cluster_id int")
    per = ids.join(stats, "cluster_id", "left").select(
        "cluster_id", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"), F.coalesce("cost", F.lit(0.0)).alias("cost")
    )
    total = per.agg(F.sum("cost").alias("wssse")).select(F.lit(0).alias("__k"), "wssse")
    return per.withColumn("__k", F.lit(0)).join(F.broadcast(total), "__k").drop("__k")


def fit_mixture(points: DataFrame, k: int = 3, max_iter: int = 100, tol: float = 0.01, seed: int = DEFAULT_SEED) -> GaussianMixtureModel:
    """Full-covariance Gaussian mixture fitted by EM."""
    return GaussianMixture(k=k, maxIter=max_iter, tol=tol, seed=seed, featuresCol="vec").fit(_with_vector(points))


def _component_order(model: GaussianMixtureModel) -> tuple[list, dict[int, int]]:
    gaussians = model.gaussians
    order = _order_centres([list(map(float, g.mean)) for g in gaussians])
    return gaussians, order


def mixture_parameters(model: GaussianMixtureModel) -> DataFrame:
    """``component, weight, mean, covariance`` (row-major) per component."""
    spark = SparkSession.getActiveSession()
    gaussians, order = _component_order(model)
    rows = []
    for i, g in enumerate(gaussians):
        cov = g.cov.toArray()
        rows.append((order[i], float(model.weights[i]), [float(x) for x in g.mean], [float(x) for x in cov.reshape(-1)]))
    return spark.createDataFrame(rows, "component int, weight double, mean array<double>, covariance array<double>")


def mixture_assign(model: GaussianMixtureModel, points: DataFrame) -> DataFrame:
    """``user_id, component, probabilities`` with components in ascending-mean order."""
    _, order = _component_order(model)
    inverse = [old for old, _ in sorted(order.items(), key=lambda kv: kv[1])]
    scored = model.transform(_with_vector(points)).select("user_id", vector_to_array("probability").alias("p"))
    probs = F.array(*[F.col("p")[i] for i in inverse])
    return scored.select("user_id", probs.alias("probabilities")).select(
        "user_id", (F.array_position("probabilities", F.array_max("probabilities")) - 1).cast("int").alias("component"), "probabilities"
    )


def mixture_report(points: DataFrame, model: GaussianMixtureModel) -> DataFrame:
    """Parameters of each component with the number of points most likely under it."""
    members = mixture_assign(model, points).groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    return mixture_parameters(model).join(members, "component", "left").select(
        "component", "weight", "mean", "covariance", F.coalesce("members", F.lit(0)).cast("bigint").alias("members")
    )


def save_and_reload(model: GaussianMixtureModel, points: DataFrame, path: str) -> GaussianMixtureModel:
    """Save the model, load it back and check that it assigns every point the same way."""
    model.write().save(path)
    loaded = GaussianMixtureModel.load(path)
    data = _with_vector(points)
    a = model.transform(data).select("user_id", F.col("prediction").alias("a"))
    b = loaded.transform(data).select("user_id", F.col("prediction").alias("b"))
    mismatches = a.join(b, "user_id").filter(F.col("a") != F.col("b")).count()
    if mismatches:
        raise RuntimeError(f"reloaded mixture assigns {mismatches} points differently")
    return loaded


# --- jobs over a data folder ---------------------------------------------------------------------


def _points(spark: SparkSession, data_dir: str, cols: Sequence[str] = DEFAULT_COLS) -> DataFrame:
    return feature_vectors(typed_profiles(read_user_profiles(spark, data_dir)), cols)


def user_profile_ingest(
    spark: SparkSession, data_dir: str, output_path: str | None = None, raw_file: str | None = None
) -> DataFrame:
    """Typed user table, written as Parquet.

    With ``raw_file`` the users come from its JSON lines and not from the table.
    """
    path = output_path or scratch_path(spark, "user-profiles")
    profiles = scan_user_json(spark, raw_file) if raw_file else read_user_profiles(spark, data_dir)
    typed_profiles(profiles).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def user_feature_vectors(spark: SparkSession, data_dir: str, cols: Sequence[str] = DEFAULT_COLS) -> DataFrame:
    return _points(spark, data_dir, cols)


def user_kmeans(spark: SparkSession, data_dir: str, k: int = 3, seed: int = DEFAULT_SEED) -> DataFrame:
    return kmeans(_points(spark, data_dir), k, 20, seed)


def user_bisecting_kmeans(spark: SparkSession, data_dir: str, k: int = 4, seed: int = DEFAULT_SEED) -> DataFrame:
    return bisecting_kmeans(_points(spark, data_dir), k, 20, seed)


def user_kmeans_k_sweep(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return kmeans_sweep(_points(spark, data_dir), range(2, 9), 20, seed)


def user_wssse_given_centers(spark: SparkSession, data_dir: str, centers=(10.0, 100.0, 1000.0)) -> DataFrame:
    return wssse_given_centers(_points(spark, data_dir), centers)


def user_gaussian_mixture(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, model_path: str | None = None) -> DataFrame:
    """Fit, save, reload (checking assignments agree) and report the mixture components."""
    points = _points(spark, data_dir).cache()
    model = fit_mixture(points, seed=seed)
    loaded = save_and_reload(model, points, model_path or scratch_path(spark, "gaussian-mixture"))
    return mixture_report(points, loaded)


def mixture_assignments(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    points = _points(spark, data_dir).cache()
    return mixture_assign(fit_mixture(points, seed=seed), points)


def mixture_parameters_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return mixture_parameters(fit_mixture(_points(spark, data_dir), seed=seed))


# --- reference SQL (DuckDB) ----------------------------------------------------------------------

USER_PROFILE_INGEST_SQL = """
SELECT DISTINCT user_id, CAST(review_count AS DOUBLE) AS review_count, CAST(useful AS DOUBLE) AS useful,
       CAST(average_stars AS DOUBLE) AS average_stars, fans, member_since,
       CAST(coalesce(len(elite_years), 0) AS INTEGER) AS elite_count, review_count IS NOT NULL AS usable
FROM user_profiles
"""

USER_FEATURE_VECTORS_SQL = """
SELECT DISTINCT user_id, [CAST(review_count AS DOUBLE)] AS features FROM user_profiles WHERE review_count IS NOT NULL
"""

WSSSE_GIVEN_CENTERS_SQL = """
WITH pts AS (SELECT DISTINCT user_id, CAST(review_count AS DOUBLE) AS x FROM user_profiles WHERE review_count IS NOT NULL),
d AS (SELECT x, (x - 10) ^ 2 AS d0, (x - 100) ^ 2 AS d1, (x - 1000) ^ 2 AS d2 FROM pts),
a AS (
  SELECT CASE WHEN d0 <= d1 AND d0 <= d2 THEN 0 WHEN d1 <= d2 THEN 1 ELSE 2 END AS cluster_id,
         least(d0, d1, d2) AS dist FROM d
),
ids AS (SELECT CAST(range AS INTEGER) AS cluster_id FROM range(3)),
per AS (
  SELECT ids.cluster_id, CAST(count(a.dist) AS BIGINT) AS size, coalesce(sum(a.dist), 0.0) AS cost
  FROM ids LEFT JOIN a USING (cluster_id) GROUP BY ids.cluster_id
)
SELECT cluster_id, size, cost, sum(cost) OVER () AS wssse FROM per
"""
