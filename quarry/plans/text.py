"""Text features and seeded Lloyd k-means over review texts.

Documents are the current reviews with a non-NULL text, tokenised at single spaces (see
``quarry.functions.text.space_tokens``); reviews with identical token sequences collapse into
one document whose id is the smallest review id.  Vectors stay sparse and in long form
``(doc_id, term, weight)`` throughout: raw counts (feature ``counts``) or counts times the
smoothed inverse document frequency ``ln((N + 1) / (df + 1))`` (feature ``tfidf``), with no
length normalisation.

Lloyd iterations start from k seed documents ranked by ``md5(seed || doc_id)``.  The centres are
held with one row per term and a column per cluster, so a pass is one join on the term and one sum
per document: with w the document's weight and c the centre's, the squared distance is the sum of
(w - c)^2 - c^2 over the document's terms, plus the centre's squared norm.  The nearest centre
wins (distances compared after rounding to 9 places, ties to the lowest cluster id); each centre
then becomes the mean of its members (sums divided by the cluster size, so absent terms count
as zero) and an empty cluster keeps its centre.  Centres are written after every update, so the
plan does not grow with the number of passes and a stopped run can go on from the last one.  After
``max_iter`` updates one more assignment gives the result.

The jobs hold their documents as arrays of term codes (``quarry.operators.coded_texts``), which need no
such join; they go by the long form only when there are too many terms for that.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import space_tokens
from quarry.operators.coded_texts import CodedTexts, code_texts
from quarry.operators.relational import hash_rank_key
from quarry.plans.reviews import current_reviews
from quarry.session import bucketed_table, cut_lineage, drop_table, materialize, scratch_path, write_buckets
from quarry.sources.sinks import write_cluster_report
from quarry.sources.tables import read_reviews

DEFAULT_K = 5
DEFAULT_SEED = 20181031
DEFAULT_ITERATIONS = 10
HASH_FEATURES = 1 << 20
#: Documents whose terms are counted together in one task, about.
BUCKET_DOCUMENTS = 25_000
#: Terms of a table that is still sent to all tasks.
SENT_TERMS = 1_000_000


def tokenize(reviews: DataFrame) -> DataFrame:
    """``review_id, tokens, n_tokens`` for every current review with a non-NULL text."""
    cur = current_reviews(reviews.select("review_id", "text", "loaded_at"))
    return (
        cur.filter(F.col("text").isNotNull())
        .select("review_id", space_tokens("text").alias("tokens"))
        .select("review_id", "tokens", F.size("tokens").cast("int").alias("n_tokens"))
    )


def dedupe_documents(tokens: DataFrame) -> DataFrame:
    """One document per distinct non-empty token sequence: ``doc_id, copies, tokens``.

    Grouping aggregates partially before the shuffle, so a text copied into many reviews costs
    one row per partition.  It sorts its rows: a hash before the tokens decides nearly all comparisons.
    """
    return (
        tokens.filter(F.col("n_tokens") > 0)
        .groupBy(F.xxhash64("tokens").alias("__hash"), "tokens")
        .agg(F.min("review_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
        .select("doc_id", "copies", "tokens")
    )


def term_frequencies(docs: DataFrame) -> DataFrame:
    """``doc_id, term, tf``: occurrences of each term (the empty token included) per document."""
    return docs.select("doc_id", F.explode("tokens").alias("term")).groupBy("doc_id", "term").agg(
        F.count(F.lit(1)).alias("tf")
    )


def frequency_table(docs: DataFrame) -> DataFrame:
    """``term_frequencies``, written once and laid out by document.

    Whole texts are dealt by document before they are split into terms: they are much smaller than
    their terms with a document id each, which are then counted, joined and summed per document where
    they lie.
    """
    spark = docs.sparkSession
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-docs.count() // BUCKET_DOCUMENTS))
    tf, table = write_buckets(term_frequencies(docs.repartition(buckets, "doc_id")), "term-frequencies", "doc_id", buckets)
    drop_table(spark, table)
    return tf


def sent_if_small(terms: DataFrame) -> DataFrame:
    """``terms``, a written table with one row per term, to be sent to all tasks up to ``SENT_TERMS`` rows.

    A join with it then leaves the other side where it lies; with more terms Spark chooses.
    """
    return F.broadcast(terms) if terms.count() <= SENT_TERMS else terms


def hashed_term_frequencies(docs: DataFrame, num_features: int = HASH_FEATURES) -> DataFrame:
    """``doc_id, feature, tf`` with terms hashed into ``num_features`` buckets.

    The bucket is the non-negative remainder of the Murmur3 hash (seed 42) of the term's UTF-8
    bytes, the hashing the classic MLlib term-frequency transformer applies to strings.
    """
    return (
        docs.select("doc_id", F.explode("tokens").alias("term"))
        .select("doc_id", F.pmod(F.hash("term"), F.lit(num_features)).cast("int").alias("feature"))
        .groupBy("doc_id", "feature")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def tf_idf(tf: DataFrame) -> DataFrame:
    """``doc_id, term, tf, idf, weight`` with ``idf = ln((N + 1) / (df + 1))``."""
    n_docs = tf.select("doc_id").distinct().count()
    df_t = sent_if_small(materialize(tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")), "document-counts"))
    idf = F.log((F.lit(float(n_docs)) + 1.0) / (F.col("df") + 1.0))
    return tf.join(df_t, "term").select("doc_id", "term", "tf", idf.alias("idf"), (F.col("tf") * idf).alias("weight"))


def document_vectors(docs: DataFrame, feature: str = "tfidf") -> DataFrame:
    """Sparse vectors ``doc_id, term, weight`` for feature ``tfidf`` or ``counts``, laid out by document."""
    tf = frequency_table(docs)
    if feature == "tfidf":
        return tf_idf(tf).select("doc_id", "term", "weight")
    if feature == "counts":
        return tf.select("doc_id", "term", F.col("tf").cast("double").alias("weight"))
    raise ValueError("feature must be 'tfidf' or 'counts'")


def seed_documents(docs: DataFrame, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    """``cluster_id, doc_id`` of the first k documents by ``md5(seed || doc_id)``, ties by id.

    Planned as a top-k, so only k candidates per task are kept; the k ids reach the driver.
    """
    ranked = (
        docs.select("doc_id")
        .withColumn("__h", hash_rank_key("doc_id", seed))
        .orderBy("__h", "doc_id")
        .limit(k)
        .collect()
    )
    spark = docs.sparkSession
    return spark.createDataFrame([(i, r["doc_id"]) for i, r in enumerate(ranked)], "cluster_id int, doc_id string")


def seed_centres(vectors: DataFrame, seeds: DataFrame) -> DataFrame:
    """Centre vectors ``cluster_id, term, weight`` of the seed documents."""
    return vectors.join(F.broadcast(seeds), "doc_id").select("cluster_id", "term", "weight")


def distances_to_centres(vectors: DataFrame, centres: DataFrame, k: int) -> DataFrame:
    """``doc_id, distances``: squared distances of every document to the centres 0..k-1.

    The centres are sent to all tasks if they have at most ``SENT_TERMS`` terms; otherwise both sides
    may be shuffled on the term, and adaptive execution splits the frequent ones.  Where the vectors
    are laid out by document, the sums need no shuffle.
    """
    norms = dict.fromkeys(range(k), 0.0) | {
        r["cluster_id"]: r["norm"]
        for r in centres.groupBy("cluster_id").agg(F.sum(F.col("weight") * F.col("weight")).alias("norm")).collect()
    }
    by_term = centres.groupBy("term").agg(
        *(F.sum(F.when(F.col("cluster_id") == j, F.col("weight")).otherwise(0.0)).alias(f"c{j}") for j in range(k))
    )

    def part(j: int) -> Column:
        centre = F.coalesce(F.col(f"c{j}"), F.lit(0.0))
        return (F.col("weight") - centre) * (F.col("weight") - centre) - centre * centre

    sums = vectors.join(sent_if_small(materialize(by_term, "centres-by-term")), "term", "left").groupBy("doc_id")
    return sums.agg(*(F.sum(part(j)).alias(f"d{j}") for j in range(k))).select(
        "doc_id", F.array(*(F.greatest(F.col(f"d{j}") + F.lit(norms[j]), F.lit(0.0)) for j in range(k))).alias("distances")
    )


def each_distance(distances: DataFrame) -> DataFrame:
    """``doc_id, cluster_id, sq_distance``: one row for each of the ``distances`` of a document."""
    return distances.select("doc_id", F.posexplode("distances").alias("cluster_id", "sq_distance"))


def centroid_distances(vectors: DataFrame, centres: DataFrame, k: int) -> DataFrame:
    """``doc_id, cluster_id, sq_distance`` for every document and every cluster 0..k-1."""
    return each_distance(distances_to_centres(vectors, centres, k))


def nearest_centre(distances: DataFrame) -> DataFrame:
    """``assign_nearest`` for ``distances_to_centres``, without a shuffle."""
    ranked = F.transform(
        "distances", lambda d, j: F.struct(F.round(d, 9).alias("r"), j.cast("int").alias("cluster_id"), d.alias("sq_distance"))
    )
    return distances.select("doc_id", F.array_min(ranked).alias("b")).select("doc_id", "b.cluster_id", "b.sq_distance")


def assign_nearest(distances: DataFrame) -> DataFrame:
    """``doc_id, cluster_id, sq_distance`` of the nearest centre (ties within 1e-9 to the lower id)."""
    best = distances.groupBy("doc_id").agg(
        F.min(F.struct(F.round("sq_distance", 9).alias("r"), F.col("cluster_id"), F.col("sq_distance"))).alias("b")
    )
    return best.select("doc_id", F.col("b.cluster_id").alias("cluster_id"), F.col("b.sq_distance").alias("sq_distance"))


def update_centroids(vectors: DataFrame, assignment: DataFrame, centres: DataFrame) -> DataFrame:
    """Mean vector of each cluster's members; a cluster without members keeps ``centres``.

    Returns ``cluster_id, term, weight`` rows with non-zero weight.
    """
    sizes = assignment.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    sums = (
        vectors.join(assignment.select("doc_id", "cluster_id"), "doc_id")
        .groupBy("cluster_id", "term")
        .agg(F.sum("weight").alias("total"))
        .join(F.broadcast(sizes), "cluster_id")
        .select("cluster_id", "term", (F.col("total") / F.col("size")).alias("weight"))
    )
    kept = centres.join(F.broadcast(sizes.select("cluster_id")), "cluster_id", "left_anti")
    return sums.unionByName(kept.select("cluster_id", "term", "weight")).filter(F.col("weight") != F.lit(0.0))


def last_update(spark: SparkSession, state_dir: str, max_iter: int):
    """``updates, path`` of the last completed update up to ``max_iter`` below ``state_dir``, or None."""
    try:
        log = spark.read.schema("updates int, path string").parquet(f"{state_dir}/log")
    except AnalysisException:
        return None
    return log.where(F.col("updates") <= max_iter).orderBy(F.col("updates").desc()).first()


def note_update(spark: SparkSession, state_dir: str, updates: int, path: str) -> None:
    """Note that the centres after so many ``updates`` are complete and lie at ``path``."""
    spark.createDataFrame([(updates, path)], "updates int, path string").coalesce(1).write.mode("append").parquet(f"{state_dir}/log")


def saved_centres(spark: SparkSession, state_dir: str, max_iter: int) -> tuple[int, DataFrame] | None:
    """The last completed update up to ``max_iter`` below ``state_dir``, and its centres."""
    last = last_update(spark, state_dir, max_iter)
    return last and (last["updates"], spark.read.parquet(last["path"]))


def save_centres(centres: DataFrame, state_dir: str, updates: int) -> DataFrame:
    """Write ``centres`` and then note them as complete; returns them as written."""
    path = f"{state_dir}/centres-{updates}-{uuid.uuid4().hex}"
    centres.write.parquet(path)
    note_update(centres.sparkSession, state_dir, updates, path)
    return centres.sparkSession.read.parquet(path)


#: By how much a squared distance must be smaller than all others for a document to be left alone.
SURE = 1e-7


def nearest_two(distances: DataFrame) -> DataFrame:
    """``doc_id, cluster_id, upper, lower``: the nearest centre, its distance and that of the next one."""
    nearest = nearest_centre(distances).select("doc_id", "cluster_id", F.sqrt("sq_distance").alias("upper"))
    second = F.coalesce(F.try_element_at(F.array_sort("distances"), F.lit(2)), F.lit(float("inf")))
    return nearest.join(distances.select("doc_id", F.sqrt(second).alias("lower")), "doc_id")


def assign_by_bounds(vectors: DataFrame, centres: DataFrame, k: int, before: DataFrame | None, moved: list[float]) -> DataFrame:
    """``nearest_two`` after the centres ``moved`` this far, with the cluster each document ``was`` in.

    A distance changes by at most what its centre moved.  Documents whose own centre is the nearest
    by these bounds keep it; only the others are compared with the centres again.
    """
    if before is None:
        return nearest_two(materialize(distances_to_centres(vectors, centres, k), "distances")).withColumn("was", F.lit(None).cast("int"))
    others = [max((m for i, m in enumerate(moved) if i != j), default=0.0) for j in range(k)]
    bounded = before.select(
        "doc_id",
        "cluster_id",
        (F.col("upper") + F.array(*map(F.lit, moved))[F.col("cluster_id")]).alias("upper"),
        (F.col("lower") - F.array(*map(F.lit, others))[F.col("cluster_id")]).alias("lower"),
        F.col("cluster_id").alias("was"),
    )
    sure = (F.col("lower") > 0) & (F.col("lower") * F.col("lower") - F.col("upper") * F.col("upper") > SURE)
    open_ = materialize(bounded.where(~sure).select("doc_id", "was"), "open-documents")
    kept = bounded.where(sure)
    if open_.isEmpty():
        return kept
    distances = materialize(distances_to_centres(vectors.join(open_, "doc_id", "left_semi"), centres, k), "distances")
    return kept.unionByName(nearest_two(distances).join(open_, "doc_id"))


def move_centres(vectors: DataFrame, changed: DataFrame, centres: DataFrame, sizes: list[int]) -> DataFrame:
    """``centres`` after the ``changed`` documents went from the cluster each ``was`` in to another.

    ``total`` is the sum of the members' weights and ``old`` the weight before; a cluster without
    members keeps its centre.
    """
    steps = F.array(F.struct(F.col("cluster_id"), F.lit(1).alias("sign")), F.struct(F.col("was").alias("cluster_id"), F.lit(-1).alias("sign")))
    steps = changed.select("doc_id", F.explode(steps).alias("step")).where("step.cluster_id IS NOT NULL")
    added = vectors.join(steps, "doc_id").select(
        "step.cluster_id", "term", (F.col("weight") * F.col("step.sign")).alias("total"), F.lit(0.0).alias("weight")
    )
    size = F.array(*map(F.lit, sizes))[F.col("cluster_id")]
    total = F.when(F.abs("total") < 1e-9, 0.0).otherwise(F.col("total"))
    return (
        centres.select("cluster_id", "term", "total", "weight")
        .unionByName(added)
        .groupBy("cluster_id", "term")
        .agg(F.sum("total").alias("total"), F.sum("weight").alias("old"))
        .select("cluster_id", "term", total.alias("total"), "old", F.when(size > 0, total / size).otherwise(F.col("old")).alias("weight"))
        .where("weight <> 0 OR old <> 0")
    )


def lloyd(
    vectors: DataFrame,
    seeds: DataFrame,
    k: int = DEFAULT_K,
    max_iter: int = DEFAULT_ITERATIONS,
    state_dir: str | None = None,
    laid_out: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Run ``max_iter`` updates and a final assignment.

    Returns ``(assignment, centres_used_last)``; the assignment rows are
    ``doc_id, cluster_id, sq_distance``.  The centres are kept below ``state_dir``: a run on the
    same vectors and seeds that names the folder of a stopped one goes on from its last completed
    update.  Without it a new folder is used.

    After the first pass, only documents that may have changed cluster are compared with the
    centres, and only those that did move them.  When none did, further updates would change
    nothing and are left out.

    The vectors are written once bucketed by document, so they are never shuffled again; ``laid_out``
    says that they come from a table that is (``document_vectors``).
    """
    spark = vectors.sparkSession
    state_dir = state_dir or scratch_path(spark, "text-kmeans")
    if not laid_out:
        vectors, table = bucketed_table(vectors, "text-vectors", "doc_id")
        drop_table(spark, table)
    updates, centres = saved_centres(spark, state_dir, max_iter) or (0, save_centres(seed_centres(vectors, seeds), state_dir, 0))
    centres = centres.select("cluster_id", "term", "weight", F.lit(0.0).alias("total"))
    assignment, moved = None, [0.0] * k
    for update in range(updates + 1, max_iter + 1):
        assignment = materialize(assign_by_bounds(vectors, centres, k, assignment, moved), "assignment")
        different = ~F.col("cluster_id").eqNullSafe(F.col("was"))
        counts = {r["cluster_id"]: r for r in assignment.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"), F.count_if(different).alias("new")).collect()}
        if not any(r["new"] for r in counts.values()):
            note_update(spark, state_dir, max_iter, last_update(spark, state_dir, max_iter)["path"])
            break
        sizes = [counts[j]["size"] if j in counts else 0 for j in range(k)]
        centres = save_centres(move_centres(vectors, assignment.where(different), centres, sizes), state_dir, update)
        step = F.col("weight") - F.col("old")
        distance = {r["cluster_id"]: r["moved"] for r in centres.groupBy("cluster_id").agg(F.sqrt(F.sum(step * step)).alias("moved")).collect()}
        moved = [distance.get(j, 0.0) for j in range(k)]
    centres = centres.select("cluster_id", "term", "weight").where("weight <> 0")
    final = materialize(nearest_centre(distances_to_centres(vectors, centres, k)), "assignment")
    return final, centres


def seed_vectors(coded: CodedTexts, docs: DataFrame, seeds: DataFrame, feature: str = "tfidf") -> DataFrame:
    """``seed_centres`` for coded texts, from the tokens of the seed documents alone."""
    tf = term_frequencies(docs.join(F.broadcast(seeds), "doc_id", "left_semi")).join(coded.terms, "term")
    idf = F.log(F.lit(coded.n_docs + 1.0) / (F.col("df") + 1.0)) if feature == "tfidf" else F.lit(1.0)
    return seed_centres(tf.select("doc_id", "term", (F.col("tf") * idf).alias("weight")), seeds)


def lloyd_coded(
    coded: CodedTexts, centres: DataFrame, feature: str, k: int, max_iter: int = DEFAULT_ITERATIONS, state_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """``lloyd`` for coded texts, from the first ``centres`` on: each update is one pass over the texts."""
    spark = centres.sparkSession
    state_dir = state_dir or scratch_path(spark, "text-kmeans")
    updates, centres = saved_centres(spark, state_dir, max_iter) or (0, save_centres(centres, state_dir, 0))
    for update in range(updates + 1, max_iter + 1):
        centres = save_centres(coded.moved_centres(centres, k, feature), state_dir, update)
    return materialize(nearest_centre(coded.distances(centres, k, feature)), "assignment"), centres


def cluster_documents(
    docs: DataFrame,
    coded: CodedTexts | None,
    seeds: DataFrame,
    feature: str = "tfidf",
    k: int = DEFAULT_K,
    max_iter: int = DEFAULT_ITERATIONS,
    state_dir: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """``lloyd`` over ``docs``, by their ``coded`` form unless they have too many terms for one."""
    if coded is None:
        return lloyd(document_vectors(docs, feature), seeds, k, max_iter, state_dir, laid_out=True)
    return lloyd_coded(coded, seed_vectors(coded, docs, seeds, feature), feature, k, max_iter, state_dir)


def cluster_top_terms(docs: DataFrame, assignment: DataFrame, n: int = 10) -> DataFrame:
    """``cluster_id, rank, term, occurrences``: each cluster's n most frequent non-empty tokens."""
    counts = (
        docs.join(assignment.select("doc_id", "cluster_id"), "doc_id")
        .select("cluster_id", F.explode("tokens").alias("term"))
        .filter(F.col("term") != F.lit(""))
        .groupBy("cluster_id", "term")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    w = Window.partitionBy("cluster_id").orderBy(F.col("occurrences").desc(), F.col("term").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("cluster_id", F.col("rank").cast("int").alias("rank"), "term", "occurrences")
    )


def cluster_summary(assignment: DataFrame, k: int) -> DataFrame:
    """``cluster_id, size, error, wsse`` for clusters 0..k-1, empty clusters included."""
    spark = assignment.sparkSession
    ids = spark.range(k).select(F.col("id").cast("int").alias("cluster_id"))
    stats = assignment.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"), F.sum("sq_distance").alias("error"))
    per = ids.join(stats, "cluster_id", "left").select(
        "cluster_id",
        F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
        F.coalesce("error", F.lit(0.0)).alias("error"),
    )
    total = per.agg(F.sum("error").alias("wsse")).select(F.lit(0).alias("__k"), "wsse")
    return per.withColumn("__k", F.lit(0)).join(F.broadcast(total), "__k").drop("__k")


def cluster_report(docs: DataFrame, assignment: DataFrame, k: int, n_terms: int = 10) -> DataFrame:
    """``cluster_id, size, error, wsse, terms`` (top terms in rank order; empty when none)."""
    terms = (
        cluster_top_terms(docs, assignment, n_terms)
        .groupBy("cluster_id")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("t"))
        .select("cluster_id", F.transform("t", lambda x: x["term"]).alias("terms"))
    )
    return (
        cluster_summary(assignment, k)
        .join(terms, "cluster_id", "left")
        .select("cluster_id", "size", "error", "wsse", F.coalesce("terms", F.array().cast("array<string>")).alias("terms"))
    )


# --- a model for later texts ---------------------------------------------------------------------


class TextClusters:
    """Text clusters as they are kept for later runs: term weights, centres and two numbers."""

    def __init__(self, terms: DataFrame, centres: DataFrame, n_docs: int, k: int):
        self.terms, self.centres, self.n_docs, self.k = terms, centres, n_docs, k

    @classmethod
    def fit(cls, docs: DataFrame, k: int = DEFAULT_K, max_iter: int = DEFAULT_ITERATIONS, seed: int = DEFAULT_SEED) -> TextClusters:
        """Clusters of ``docs`` by TF-IDF; with fewer than ``k`` documents each is a centre."""
        seeds, coded = seed_documents(docs, k, seed), code_texts(docs)
        k, n_docs = seeds.count(), docs.count()
        if coded is None:
            terms = tf_idf(frequency_table(docs)).select("term", "idf").distinct()
        else:
            terms = coded.terms.select("term", F.log(F.lit(n_docs + 1.0) / (F.col("df") + 1.0)).alias("idf"))
        if not k:
            return cls(terms, docs.sparkSession.createDataFrame([], "cluster_id int, term string, weight double"), 0, 0)
        _, centres = cluster_documents(docs, coded, seeds, "tfidf", k, max_iter)
        return cls(terms, centres, n_docs, k)

    def save(self, path: str) -> None:
        """Write the model below ``path``, which must not hold one yet."""
        self.terms.write.parquet(f"{path}/terms")
        self.centres.write.parquet(f"{path}/centres")
        # Last, so a model that can be loaded is complete.
        spark = self.terms.sparkSession
        spark.createDataFrame([(self.n_docs, self.k)], "n_docs bigint, k int").coalesce(1).write.parquet(f"{path}/numbers")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextClusters:
        numbers = spark.read.parquet(f"{path}/numbers").first()
        return cls(spark.read.parquet(f"{path}/terms"), spark.read.parquet(f"{path}/centres"), numbers["n_docs"], numbers["k"])

    def assign(self, tokens: DataFrame) -> DataFrame:
        """``review_id, cluster_id, sq_distance`` of the nearest centre for every row with a token.

        A term that no document had weighs as much as one in no document: ``ln(n_docs + 1)``.
        """
        if not self.k:
            return tokens.sparkSession.createDataFrame([], "review_id string, cluster_id int, sq_distance double")
        tf = term_frequencies(tokens.select(F.col("review_id").alias("doc_id"), "tokens"))
        idf = F.coalesce("idf", F.log(F.lit(self.n_docs + 1.0)))
        vectors = tf.join(sent_if_small(self.terms), "term", "left").select("doc_id", "term", (F.col("tf") * idf).alias("weight"))
        return nearest_centre(distances_to_centres(vectors, self.centres, self.k)).withColumnRenamed("doc_id", "review_id")


# --- jobs over a data folder ---------------------------------------------------------------------


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(dedupe_documents(tokenize_reviews(spark, data_dir)), "documents")


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenize(read_reviews(spark, data_dir, ("review_id", "text", "loaded_at")))


def dedupe_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_documents(tokenize_reviews(spark, data_dir))


def term_frequencies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return term_frequencies(_docs(spark, data_dir))


def hashed_term_frequencies_job(spark: SparkSession, data_dir: str, num_features: int = HASH_FEATURES) -> DataFrame:
    return hashed_term_frequencies(_docs(spark, data_dir), num_features)


def tf_idf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tf_idf(frequency_table(_docs(spark, data_dir)))


def seed_documents_job(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    return seed_documents(_docs(spark, data_dir), k, seed)


def distances_to_seeds(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    """``doc_id, distances``: squared distances of every document to the seed documents."""
    docs = _docs(spark, data_dir)
    seeds, coded = seed_documents(docs, k, seed), code_texts(docs)
    if coded:
        return coded.distances(seed_vectors(coded, docs, seeds), k)
    vectors = document_vectors(docs, "tfidf")
    return distances_to_centres(vectors, materialize(seed_centres(vectors, seeds), "centres"), k)


def document_centroid_distances(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    return each_distance(distances_to_seeds(spark, data_dir, k, seed))


def assign_nearest_job(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    return nearest_centre(distances_to_seeds(spark, data_dir, k, seed))


def update_centroids_job(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    docs = _docs(spark, data_dir)
    seeds, coded = seed_documents(docs, k, seed), code_texts(docs)
    if coded:
        return coded.moved_centres(materialize(seed_vectors(coded, docs, seeds), "centres"), k)
    vectors = document_vectors(docs, "tfidf")
    centres = materialize(seed_centres(vectors, seeds), "centres")
    assignment = assign_nearest(centroid_distances(vectors, centres, k))
    return update_centroids(vectors, assignment, centres)


def run_text_kmeans(
    spark: SparkSession,
    data_dir: str,
    feature: str = "tfidf",
    k: int = DEFAULT_K,
    max_iter: int = DEFAULT_ITERATIONS,
    seed: int = DEFAULT_SEED,
    state_dir: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Documents and the final assignment of a seeded Lloyd run; see ``lloyd`` for ``state_dir``."""
    docs = _docs(spark, data_dir)
    assignment, _ = cluster_documents(docs, code_texts(docs), seed_documents(docs, k, seed), feature, k, max_iter, state_dir)
    return docs, assignment


def text_kmeans_assignments(
    spark: SparkSession, data_dir: str, max_iter: int = DEFAULT_ITERATIONS, state_dir: str | None = None
) -> DataFrame:
    _, assignment = run_text_kmeans(spark, data_dir, "tfidf", max_iter=max_iter, state_dir=state_dir)
    return assignment


def text_kmeans_new_reviews(spark: SparkSession, data_dir: str, cutoff: str = "2019-01-01 00:00", model_path: str | None = None) -> DataFrame:
    """Clusters of the reviews posted from ``cutoff`` on, by a model of the earlier ones.

    The model is written to ``model_path`` and the reviews are scored from there.  If a model is
    already there, it is used as it is.
    """
    reviews = current_reviews(read_reviews(spark, data_dir, ("review_id", "text", "posted_at", "loaded_at")))
    later = F.col("posted_at") >= F.lit(cutoff).cast("timestamp_ntz")
    path = model_path or scratch_path(spark, "text-clusters")
    try:
        model = TextClusters.load(spark, path)
    except AnalysisException:
        TextClusters.fit(materialize(dedupe_documents(tokenize(reviews.where(~later))), "documents")).save(path)
        model = TextClusters.load(spark, path)
    return model.assign(tokenize(reviews.where(later)))


def cluster_top_terms_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    docs, assignment = run_text_kmeans(spark, data_dir, "tfidf")
    return cluster_top_terms(docs, assignment, n)


def text_kmeans_report(spark: SparkSession, data_dir: str, output_path: str | None = None, k: int = DEFAULT_K) -> DataFrame:
    """Raw-count clustering with its JSON report ``{algorithm, WSSE, clusters: [...]}``."""
    docs, assignment = run_text_kmeans(spark, data_dir, "counts", k=k)
    report = cut_lineage(cluster_report(docs, assignment, k))
    write_cluster_report(report, output_path or scratch_path(spark, "text-kmeans-report"))
    return report


def text_kmeans_counts_vs_tfidf(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    docs, out = _docs(spark, data_dir), None
    seeds, coded = seed_documents(docs, k), code_texts(docs)
    for feature in ("tfidf", "counts"):
        assignment, _ = cluster_documents(docs, coded, seeds, feature, k)
        summary = cluster_summary(assignment, k).select(F.lit(feature).alias("feature"), "*")
        out = summary if out is None else out.unionByName(summary)
    return out


# --- reference SQL (DuckDB), Lloyd passes unrolled -------------------------------------------------

_DOCS_SQL = r"""
WITH current AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) AS rn FROM reviews)
  WHERE rn = 1
),
tok AS (
  SELECT review_id, regexp_replace(regexp_replace(text, '[\r\n]', ' ', 'g'), ' +$', '') AS t FROM current
  WHERE text IS NOT NULL
),
toks AS (
  SELECT review_id, CASE WHEN t = '' THEN []::VARCHAR[] ELSE string_split(t, ' ') END AS tokens FROM tok
),
docs AS (SELECT min(review_id) AS doc_id, count(*) AS copies, tokens FROM toks WHERE len(tokens) > 0 GROUP BY tokens),
tf AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest(tokens) AS term FROM docs) GROUP BY doc_id, term),
ndocs AS (SELECT count(*) AS n FROM docs),
dft AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
tfidf AS (
  SELECT doc_id, term, tf, ln((n + 1.0) / (df + 1.0)) AS idf, tf * ln((n + 1.0) / (df + 1.0)) AS weight
  FROM tf JOIN dft USING (term), ndocs
),
seeds AS (
  SELECT CAST(row_number() OVER (ORDER BY md5('{seed}' || doc_id), doc_id) - 1 AS INTEGER) AS cluster_id, doc_id
  FROM docs ORDER BY md5('{seed}' || doc_id), doc_id LIMIT {k}
),
ks AS (SELECT CAST(range AS INTEGER) AS cluster_id FROM range({k}))
"""


def _vectors_sql(feature: str) -> str:
    if feature == "tfidf":
        return ",\nvec AS (SELECT doc_id, term, weight FROM tfidf)"
    return ",\nvec AS (SELECT doc_id, term, CAST(tf AS DOUBLE) AS weight FROM tf)"


def _pass_sql(i: int) -> str:
    return f""",
dot{i} AS (
  SELECT v.doc_id, c.cluster_id, sum(v.weight * c.weight) AS dot FROM vec v JOIN cen{i} c USING (term)
  GROUP BY v.doc_id, c.cluster_id
),
cn{i} AS (SELECT cluster_id, sum(weight * weight) AS cn FROM cen{i} GROUP BY cluster_id),
dist{i} AS (
  SELECT d.doc_id, ks.cluster_id,
         greatest(d.dn + coalesce(cn{i}.cn, 0) - 2 * coalesce(dot{i}.dot, 0), 0) AS sq_distance
  FROM dn d CROSS JOIN ks LEFT JOIN cn{i} USING (cluster_id) LEFT JOIN dot{i} ON dot{i}.doc_id = d.doc_id AND dot{i}.cluster_id = ks.cluster_id
),
asg{i} AS (
  SELECT doc_id, cluster_id, sq_distance FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY round(sq_distance, 9), cluster_id) AS rn FROM dist{i}
  ) WHERE rn = 1
),
sz{i} AS (SELECT cluster_id, count(*) AS size FROM asg{i} GROUP BY cluster_id),
cen{i + 1} AS (
  SELECT a.cluster_id, v.term, sum(v.weight) / any_value(s.size) AS weight
  FROM vec v JOIN asg{i} a USING (doc_id) JOIN sz{i} s USING (cluster_id) GROUP BY a.cluster_id, v.term
  UNION ALL
  SELECT * FROM cen{i} WHERE cluster_id NOT IN (SELECT cluster_id FROM sz{i})
)"""


def text_kmeans_sql(feature: str = "tfidf", max_iter: int = DEFAULT_ITERATIONS, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> str:
    """CTE chain ending in ``asg{max_iter}`` (the final assignment) and ``cen{max_iter}``."""
    sql = _DOCS_SQL.replace("{seed}", str(seed)).replace("{k}", str(k)) + _vectors_sql(feature)
    sql += """,
dn AS (SELECT doc_id, sum(weight * weight) AS dn FROM vec GROUP BY doc_id),
cen0 AS (SELECT s.cluster_id, v.term, v.weight FROM vec v JOIN seeds s USING (doc_id))"""
    for i in range(max_iter + 1):
        sql += _pass_sql(i)
    return sql + "\n"


def _final(max_iter: int = DEFAULT_ITERATIONS) -> str:
    return f"asg{max_iter}"


TOKENIZE_REVIEWS_SQL = _DOCS_SQL.replace("{seed}", str(DEFAULT_SEED)).replace("{k}", str(DEFAULT_K)) + """
SELECT review_id, tokens, CAST(len(tokens) AS INTEGER) AS n_tokens FROM toks
"""

DEDUPE_DOCUMENTS_SQL = _DOCS_SQL.replace("{seed}", str(DEFAULT_SEED)).replace("{k}", str(DEFAULT_K)) + """
SELECT doc_id, copies, tokens FROM docs
"""

TERM_FREQUENCIES_SQL = _DOCS_SQL.replace("{seed}", str(DEFAULT_SEED)).replace("{k}", str(DEFAULT_K)) + """
SELECT doc_id, term, tf FROM tf
"""

TF_IDF_SQL = _DOCS_SQL.replace("{seed}", str(DEFAULT_SEED)).replace("{k}", str(DEFAULT_K)) + """
SELECT doc_id, term, tf, idf, weight FROM tfidf
"""

SEED_DOCUMENTS_SQL = _DOCS_SQL.replace("{seed}", str(DEFAULT_SEED)).replace("{k}", str(DEFAULT_K)) + """
SELECT cluster_id, doc_id FROM seeds
"""

DOCUMENT_CENTROID_DISTANCES_SQL = text_kmeans_sql(max_iter=0) + "SELECT doc_id, cluster_id, sq_distance FROM dist0"

ASSIGN_NEAREST_SQL = text_kmeans_sql(max_iter=0) + "SELECT doc_id, cluster_id, sq_distance FROM asg0"

UPDATE_CENTROIDS_SQL = text_kmeans_sql(max_iter=0) + "SELECT cluster_id, term, weight FROM cen1 WHERE weight <> 0"

TEXT_KMEANS_ASSIGNMENTS_SQL = text_kmeans_sql() + f"SELECT doc_id, cluster_id, sq_distance FROM {_final()}"

_TOP_TERMS_TAIL = f""",
occ AS (
  SELECT a.cluster_id, t.term, count(*) AS occurrences
  FROM (SELECT doc_id, unnest(tokens) AS term FROM docs) t JOIN {_final()} a USING (doc_id)
  WHERE t.term <> '' GROUP BY a.cluster_id, t.term
),
top AS (
  SELECT cluster_id, CAST(row_number() OVER (PARTITION BY cluster_id ORDER BY occurrences DESC, term) AS INTEGER) AS rank,
         term, occurrences FROM occ
)
"""

CLUSTER_TOP_TERMS_SQL = text_kmeans_sql() + _TOP_TERMS_TAIL + "SELECT * FROM top WHERE rank <= 10"

_SUMMARY_TAIL = f""",
summ AS (
  SELECT ks.cluster_id, CAST(count(a.doc_id) AS BIGINT) AS size, coalesce(sum(a.sq_distance), 0.0) AS error
  FROM ks LEFT JOIN {_final()} a USING (cluster_id) GROUP BY ks.cluster_id
)
"""

TEXT_KMEANS_REPORT_SQL = text_kmeans_sql("counts") + _TOP_TERMS_TAIL + _SUMMARY_TAIL + """
SELECT s.cluster_id, s.size, s.error, sum(s.error) OVER () AS wsse,
       coalesce((SELECT list(term ORDER BY rank) FROM top t WHERE t.cluster_id = s.cluster_id AND rank <= 10), []::VARCHAR[]) AS terms
FROM summ s
"""


def counts_vs_tfidf_sql() -> str:
    parts = []
    for feature in ("tfidf", "counts"):
        parts.append(
            "(" + text_kmeans_sql(feature) + _SUMMARY_TAIL
            + f"SELECT '{feature}' AS feature, cluster_id, size, error, sum(error) OVER () AS wsse FROM summ)"
        )
    return " UNION ALL ".join(parts)


TEXT_KMEANS_COUNTS_VS_TFIDF_SQL = counts_vs_tfidf_sql()
