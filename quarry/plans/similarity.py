"""Business-to-business similarity from shared raters.

``co_raters`` counts, for every pair of businesses, the training users who rated both, by a
self-join of the ratings on the user.  Users with one rating and businesses with fewer raters
than the threshold cannot contribute to a qualifying pair and are removed first, and the users with
the most ratings are joined to the pairs that the others make.

``similar_pairs`` finds pairs with a high Jaccard similarity of their rater sets without
comparing every pair: MinHash signatures are banded (locality-sensitive hashing), businesses
sharing a band signature become candidates, and each candidate's Jaccard value is then
computed exactly from the ratings, so every listed pair is a true pair with its exact value.
With ``rows`` hash values per band and ``bands`` bands a pair of similarity J is a candidate
with probability ``1 - (1 - J**rows)**bands``; the defaults (3 rows, 25 bands) give 0.998 at
J = 0.6.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.ratings import TRAIN_TEST_SQL, load_train_test


def co_raters(train: DataFrame, min_common: int = 3) -> DataFrame:
    """``business_a, business_b, co_raters, dot`` for pairs with at least ``min_common`` raters.

    The ``min_common - 1`` users with the most ratings make no pairs: a pair that qualifies has
    another rater besides them.  Their ratings are added to the pairs that the others make.
    """
    raters = train.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    busy = train.join(raters.filter(F.col("n") >= min_common).select("business_id"), "business_id", "left_semi")
    counts = busy.groupBy("user_id").agg(F.count(F.lit(1)).alias("m")).filter(F.col("m") >= 2)
    most = [r["user_id"] for r in counts.orderBy(F.col("m").desc(), "user_id").limit(min_common - 1).collect()]
    kept = busy.join(counts.select("user_id"), "user_id", "left_semi").filter(~F.col("user_id").isin(most))
    a = kept.select("user_id", F.col("business_id").alias("business_a"), F.col("stars").alias("ra"))
    b = kept.select("user_id", F.col("business_id").alias("business_b"), F.col("stars").alias("rb"))
    pairs = (
        a.join(b, "user_id")
        .filter(F.col("business_a") < F.col("business_b"))
        .groupBy("business_a", "business_b")
        .agg(F.count(F.lit(1)).alias("co_raters"), F.sum(F.col("ra") * F.col("rb")).alias("dot"))
    )
    theirs = busy.filter(F.col("user_id").isin(most)).groupBy("business_id").agg(
        F.array(*(F.max(F.when(F.col("user_id") == user, F.col("stars"))) for user in most)).cast("array<double>").alias("stars")
    )
    for side in ("a", "b"):
        pairs = pairs.join(theirs.select(F.col("business_id").alias(f"business_{side}"), F.col("stars").alias(f"stars_{side}")), f"business_{side}", "left")
    products = F.coalesce(
        F.filter(F.zip_with("stars_a", "stars_b", lambda x, y: x * y), lambda p: p.isNotNull()), F.array().cast("array<double>")
    )
    return pairs.select(
        "business_a",
        "business_b",
        (F.col("co_raters") + F.size(products)).alias("co_raters"),
        (F.col("dot") + F.aggregate(products, F.lit(0.0), lambda total, p: total + p)).alias("dot"),
    ).filter(F.col("co_raters") >= min_common)


def minhash_signatures(members: DataFrame, key: str, member: str, hashes: int) -> DataFrame:
    """``key, values``: for each of ``hashes`` hash functions the minimum over a key's members."""
    least = (F.min(F.xxhash64(F.col(member), F.lit(h))).alias(f"h{h}") for h in range(hashes))
    return members.groupBy(key).agg(*least).select(key, F.array(*(f"h{h}" for h in range(hashes))).alias("values"))


def similar_pairs(
    train: DataFrame,
    threshold: float = 0.5,
    min_raters: int = 5,
    bands: int = 25,
    rows: int = 3,
) -> DataFrame:
    """``business_a, business_b, jaccard`` for candidate pairs with exact Jaccard >= threshold."""
    members = train.select("business_id", "user_id").distinct()
    sizes = members.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    eligible = sizes.filter(F.col("n") >= min_raters)
    members = members.join(eligible.select("business_id"), "business_id", "left_semi")
    sig = minhash_signatures(members, "business_id", "user_id", bands * rows)
    buckets = F.array(*(F.xxhash64(F.slice("values", band * rows + 1, rows)) for band in range(bands)))
    banded = sig.select("business_id", F.posexplode(buckets).alias("band", "bucket"))
    a = banded.select(F.col("business_id").alias("business_a"), "band", "bucket")
    b = banded.select(F.col("business_id").alias("business_b"), "band", "bucket")
    cands = a.join(b, ["band", "bucket"]).filter(F.col("business_a") < F.col("business_b")).select(
        "business_a", "business_b"
    ).distinct()
    ma = members.select(F.col("business_id").alias("business_a"), "user_id")
    mb = members.select(F.col("business_id").alias("business_b"), "user_id")
    shared = (
        cands.join(ma, "business_a")
        .join(mb, ["business_b", "user_id"], "left_semi")
        .groupBy("business_a", "business_b")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    na = eligible.select(F.col("business_id").alias("business_a"), F.col("n").alias("na"))
    nb = eligible.select(F.col("business_id").alias("business_b"), F.col("n").alias("nb"))
    jac = shared.join(na, "business_a").join(nb, "business_b").select(
        "business_a",
        "business_b",
        (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).alias("jaccard"),
    )
    return jac.filter(F.col("jaccard") >= F.lit(threshold))


def exact_jaccard_pairs(train: DataFrame, threshold: float = 0.5, min_raters: int = 5) -> DataFrame:
    """All pairs at or above ``threshold`` by a full self-join; the reference the LSH result is
    checked against on small inputs."""
    members = train.select("business_id", "user_id").distinct()
    sizes = members.groupBy("business_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_raters)
    members = members.join(sizes.select("business_id"), "business_id", "left_semi")
    a = members.select(F.col("business_id").alias("business_a"), "user_id")
    b = members.select(F.col("business_id").alias("business_b"), "user_id")
    shared = a.join(b, "user_id").filter(F.col("business_a") < F.col("business_b")).groupBy("business_a", "business_b").agg(
        F.count(F.lit(1)).alias("shared")
    )
    na = sizes.select(F.col("business_id").alias("business_a"), F.col("n").alias("na"))
    nb = sizes.select(F.col("business_id").alias("business_b"), F.col("n").alias("nb"))
    return (
        shared.join(na, "business_a")
        .join(nb, "business_b")
        .select("business_a", "business_b", (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).alias("jaccard"))
        .filter(F.col("jaccard") >= F.lit(threshold))
    )


def business_co_raters(spark: SparkSession, data_dir: str, min_common: int = 3) -> DataFrame:
    train, _ = load_train_test(spark, data_dir)
    return co_raters(train, min_common)


def approx_similar_businesses(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    train, _ = load_train_test(spark, data_dir)
    return similar_pairs(train, threshold)


# --- reference SQL (DuckDB) ----------------------------------------------------------------------

BUSINESS_CO_RATERS_SQL = TRAIN_TEST_SQL + """
SELECT a.business_id AS business_a, b.business_id AS business_b, count(*) AS co_raters, sum(a.stars * b.stars) AS dot
FROM train a JOIN train b ON a.user_id = b.user_id AND a.business_id < b.business_id
GROUP BY a.business_id, b.business_id HAVING count(*) >= 3
"""
