"""How well ranked recommendations find the businesses that users went on to like.

A business is relevant to a user who gave it at least ``LIKED`` stars in a test rating and had not
rated it in training.  Precision is the share of the k recommendations that are relevant, recall the
share of the relevant businesses that are recommended, and NDCG weighs each hit by its rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.top_products import top_products
from quarry.plans import als
from quarry.plans.ratings import load_train_test
from quarry.session import cut_lineage

LIKED = 4.0


def relevant_businesses(train: DataFrame, test: DataFrame) -> DataFrame:
    """``user_id, business_id`` of the businesses that users with training ratings came to like."""
    liked = test.where(F.col("stars") >= LIKED).select("user_id", "business_id").distinct()
    known = train.select("user_id").distinct()
    return liked.join(train.select("user_id", "business_id"), ["user_id", "business_id"], "left_anti").join(known, "user_id", "left_semi")


def most_rated(train: DataFrame, users: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``user_id, rank, business_id``: the unrated businesses with the most training ratings, ties by id.

    ``users`` and ``items`` number the ids in their order.  As vectors of one number, the counts are
    ranked like factors.
    """
    counts = train.join(items, "business_id").groupBy("item").agg(F.array(F.count(F.lit(1)).cast("double")).alias("features"))
    rated = als.rated_items(train, users, items).select("user", F.array(F.lit(1.0)).alias("features"), "left_out")
    return top_products(rated, counts, k).join(users, "user").join(items, "item").select("user_id", "rank", "business_id")


def ranking_measures(ranked: DataFrame, relevant: DataFrame, k: int) -> DataFrame:
    """One row ``k, users, precision, recall, ndcg``: means over the users of ``relevant``; null without any."""
    gain = 1 / F.log2(F.col("rank") + 1)
    hits = ranked.where(F.col("rank") <= k).join(relevant, ["user_id", "business_id"]).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("hits"), F.sum(gain).alias("gained")
    )
    wanted = relevant.groupBy("user_id").agg(F.count(F.lit(1)).alias("wanted"))
    ideal = F.aggregate(F.sequence(F.lit(1), F.least(F.lit(k), F.col("wanted")).cast("int")), F.lit(0.0), lambda sum_, rank: sum_ + 1 / F.log2(rank + 1))
    each = wanted.join(hits, "user_id", "left").select(
        (F.coalesce("hits", F.lit(0)) / k).alias("precision"),
        (F.coalesce("hits", F.lit(0)) / F.col("wanted")).alias("recall"),
        (F.coalesce("gained", F.lit(0.0)) / ideal).alias("ndcg"),
    )
    return each.agg(
        F.lit(k).alias("k"), F.count(F.lit(1)).alias("users"), *(F.avg(c).alias(c) for c in ("precision", "recall", "ndcg"))
    )


def recommendation_ranking_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The measures of the factor model and of recommending the most-rated businesses, one row each."""
    train, test = (cut_lineage(table) for table in load_train_test(spark, data_dir))
    relevant = cut_lineage(relevant_businesses(train, test))
    users, items = (cut_lineage(ids) for ids in als.encode(train))
    asked = users.join(relevant, "user_id", "left_semi")
    model = als.fit(train, dictionaries=(users, items))
    methods = {
        "als": als.recommend(als.FactorModel(model.model, asked, items), train, k),
        "popular": most_rated(train, asked, items, k),
    }
    rows = [ranking_measures(ranked, relevant, k).select(F.lit(name).alias("method"), "*") for name, ranked in methods.items()]
    return rows[0].unionByName(rows[1])
