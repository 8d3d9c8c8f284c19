"""Frequent word-set mining over baskets.

A basket is the set of words of one ``basket_id``: NULL and empty words are ignored, words
are compared exactly as stored and a repeated line adds nothing.  The support of a set is the
number of baskets containing all of its words; a set is frequent when its support reaches an
absolute, inclusive threshold ``s`` (default ``ceil(0.1 * baskets)``).

Mining is level-wise (Apriori) and fully distributed:

* size-k candidates come from a self-join of the frequent (k-1)-sets on their first k-2 words,
  then every (k-1)-subset is checked against the frequent sets by a join;
* support is counted inside blocks of baskets: the frequent words of some thousand baskets lie
  together as bits, and the candidates come there as a prefix tree (see
  ``quarry.operators.basket_blocks``), so only sets and counts are shuffled;
* every level is checkpointed so the plan does not grow with the number of levels.

All steps can run per group (``group`` columns) as well, which is how the two-pass SON
variant mines its basket chunks: each chunk is a key of the same joins, never a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import whitespace_tokens
from quarry.operators.basket_blocks import basket_blocks, pair_supports, set_supports
from quarry.plans.reviews import current_reviews
from quarry.session import cut_lineage, materialize, scratch_path
from quarry.sources.files import scan_baskets
from quarry.sources.sinks import write_itemset_report
from quarry.sources.tables import read_review_words, read_reviews


def basket_lines(words: DataFrame, basket: str = "basket_id", word: str = "word") -> DataFrame:
    """Distinct ``(basket_id, item)`` lines with NULL and empty words removed."""
    return (
        words.filter(F.col(word).isNotNull() & (F.col(word) != F.lit("")) & F.col(basket).isNotNull())
        .select(F.col(basket).alias("basket_id"), F.col(word).alias("item"))
        .distinct()
    )


def basket_sets(words: DataFrame) -> DataFrame:
    """One sorted, duplicate-free word list per basket: ``basket_id, items, size``."""
    return (
        basket_lines(words)
        .groupBy("basket_id")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
        .select("basket_id", "items", F.size("items").cast("int").alias("size"))
    )


def default_support(lines: DataFrame, fraction: float = 0.1) -> int:
    """``ceil(fraction * baskets)`` for distinct basket lines."""
    baskets = lines.select("basket_id").distinct().count()
    return int(math.ceil(fraction * baskets - 1e-9))


def _g(group: Sequence[str]) -> list[str]:
    return list(group)


def item_support(lines: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Baskets per item (per group): ``*group, item, support``."""
    return lines.groupBy(*_g(group), "item").agg(F.count(F.lit(1)).alias("support"))


def frequent_items(lines: DataFrame, support: int, group: Sequence[str] = (), threshold: str | None = None) -> DataFrame:
    """Items in at least ``support`` baskets, as ``*group, items, size, support`` (size 1).

    With ``threshold`` the limit is that column of ``lines`` (one value per group).
    """
    counts = lines.groupBy(*_g(group), *( [threshold] if threshold else [] ), "item").agg(
        F.count(F.lit(1)).alias("support")
    )
    limit = F.col(threshold) if threshold else F.lit(support)
    return counts.filter(F.col("support") >= limit).select(
        *_g(group), F.array("item").alias("items"), F.lit(1).alias("size"), "support"
    )


def candidate_itemsets(frequent: DataFrame, k: int, group: Sequence[str] = ()) -> DataFrame:
    """Size-k sets all of whose (k-1)-subsets are in ``frequent`` (sets of size k-1).

    Join step: two frequent sets sharing their first k-2 words (and group) whose last words
    differ give one candidate.  Prune step: the candidate's k subsets are generated with an
    array filter and matched back to ``frequent`` by an equi-join on the subset; a candidate
    survives when all k match.
    """
    if k < 2:
        raise ValueError("candidates start at size 2")
    g = _g(group)
    # All pairs share the empty prefix, so the right side is also dealt to slots by its last word,
    # and the left side goes to each slot.
    slots = int(frequent.sparkSession.conf.get("spark.sql.shuffle.partitions")) if k == 2 else 1
    left = frequent.select(
        *g,
        F.slice("items", 1, k - 2).alias("prefix"),
        F.element_at("items", -1).alias("a"),
        F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"),
    )
    right = frequent.select(*g, F.slice("items", 1, k - 2).alias("prefix"), F.element_at("items", -1).alias("b")).withColumn(
        "slot", F.pmod(F.hash("b"), F.lit(slots))
    )
    joined = left.join(right, [*g, "prefix", "slot"]).filter(F.col("a") < F.col("b"))
    cands = joined.select(*g, F.concat("prefix", F.array("a", "b")).alias("items"))
    if k == 2:
        return cands
    subsets = cands.select(
        *g,
        "items",
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: F.filter("items", lambda x, j: j != i))).alias(
            "subset"
        ),
    )
    known = frequent.select(*g, F.col("items").alias("subset"))
    matched = subsets.join(known, [*g, "subset"], "left_semi")
    return matched.groupBy(*g, "items").agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") == k).select(*g, "items")


def itemset_support(lines: DataFrame, candidates: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Exact support of every candidate (0 included): ``*group, items, support``.

    The candidates are counted inside blocks of baskets that hold only their words.
    """
    g = _g(group)
    needed = candidates.select(*g, F.explode("items").alias("item")).distinct()
    blocks = basket_blocks(lines.select(*g, "basket_id", "item").join(needed, [*g, "item"], "left_semi"), g)
    return candidates.select(*g, "items").join(set_supports(blocks, candidates, g), [*g, "items"], "left").select(
        *g, "items", F.coalesce("support", F.lit(0)).cast("bigint").alias("support")
    )


def mine_levels(
    lines: DataFrame,
    support: int,
    max_size: int | None = None,
    group: Sequence[str] = (),
    threshold: str | None = None,
) -> DataFrame:
    """All frequent sets up to ``max_size`` (no limit when None), stopping at the first empty level.

    Returns ``*group, items, size, support``.  With ``group``/``threshold`` every group is
    mined independently at its own threshold (a column of ``lines``).

    Level 1 counts lines per word.  The baskets are then laid out in blocks once, with their
    frequent words only.  Every further level counts its candidates inside the blocks, so just sets
    and counts are shuffled.
    """
    g = _g(group)
    limits = cut_lineage(lines.select(*g, threshold).distinct()) if threshold else None

    def frequent(df: DataFrame) -> DataFrame:
        if threshold:
            return df.join(F.broadcast(limits), g).filter(F.col("support") >= F.col(threshold)).drop(threshold)
        return df.filter(F.col("support") >= F.lit(support))

    words = frequent(item_support(lines, g))
    level = cut_lineage(words.select(*g, F.array("item").alias("items"), F.lit(1).alias("size"), "support"))
    levels, k, blocks = [level], 1, None
    while (max_size is None or k < max_size) and not level.isEmpty():
        k += 1
        if k == 2:
            known = level.select(*g, F.col("items")[0].alias("item"))
            blocks = basket_blocks(lines.select(*g, "basket_id", "item").join(known, [*g, "item"], "left_semi"), g)
            counted = pair_supports(blocks, g)
        else:
            counted = set_supports(blocks, cut_lineage(candidate_itemsets(level.select(*g, "items"), k, g)), g)
        level = cut_lineage(frequent(counted).select(*g, "items", F.lit(k).alias("size"), "support"))
        levels.append(level)
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select(*g, "items", F.col("size").cast("int").alias("size"), F.col("support").cast("bigint").alias("support"))


def frequent_itemsets(lines: DataFrame, support: int, max_size: int | None = None) -> DataFrame:
    """Every frequent set up to ``max_size``: ``items, size, support``."""
    return mine_levels(lines, support, max_size)


def fpgrowth_itemsets(lines: DataFrame, support: int, max_size: int | None = None) -> DataFrame:
    """The same sets from Spark ML's parallel FP-growth (used to cross-check the level-wise miner)."""
    from pyspark.ml.fpm import FPGrowth

    baskets = lines.groupBy("basket_id").agg(F.collect_set("item").alias("items"))
    n = baskets.count()
    if n == 0 or support > n:
        return lines.sparkSession.createDataFrame([], "items array<string>, size int, support bigint")
    model = FPGrowth(itemsCol="items", minSupport=(support - 0.5) / n, minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("support"))
    sets = sets.select("items", F.size("items").cast("int").alias("size"), F.col("support").cast("bigint"))
    return sets if max_size is None else sets.filter(F.col("size") <= max_size)


def association_rules(itemsets: DataFrame, baskets: int, min_confidence: float = 0.8) -> DataFrame:
    """``antecedent, consequent, support, confidence, lift`` of the rules within frequent ``itemsets``.

    Every subset of a frequent set is frequent too, so the supports of the antecedent and of the
    consequent are found among the sets themselves.
    """
    word = F.explode("items").alias("consequent")
    rules = itemsets.where("size > 1").select("items", "support", word).select(
        F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "support"
    )
    antecedents = itemsets.select(F.col("items").alias("antecedent"), F.col("support").alias("antecedent_support"))
    words = itemsets.where("size = 1").select(F.col("items")[0].alias("consequent"), F.col("support").alias("word_support"))
    confidence = F.col("support") / F.col("antecedent_support")
    return (
        rules.join(antecedents, "antecedent")
        .where(confidence >= min_confidence)
        .join(words, "consequent")
        .select(
            "antecedent",
            "consequent",
            "support",
            confidence.alias("confidence"),
            (confidence / (F.col("word_support") / baskets)).alias("lift"),
        )
    )


def basket_chunks(lines: DataFrame, chunks: int, seed: int = 0) -> DataFrame:
    """Tag each basket line with the chunk of its basket (a hash of the basket id)."""
    return lines.withColumn("chunk", F.pmod(F.xxhash64(F.col("basket_id"), F.lit(seed)), F.lit(chunks)).cast("int"))


def son_itemsets(lines: DataFrame, support: int, chunks: int = 4, max_size: int | None = None, seed: int = 0) -> DataFrame:
    """Two-pass SON mining; equals ``frequent_itemsets`` for any chunking.

    Pass 1 mines every chunk at ``ceil(s * chunk_baskets / baskets)`` (integer arithmetic), all
    chunks at once as groups of the same distributed joins.  Pass 2 recounts the union of the
    local results over all baskets and keeps those reaching ``s``: a set frequent overall is
    locally frequent in at least one chunk, so nothing is missed.
    """
    tagged = basket_chunks(lines, chunks, seed)
    total = lines.select("basket_id").distinct().count()
    if total == 0:
        return lines.sparkSession.createDataFrame([], "items array<string>, size int, support bigint")
    sizes = tagged.select("chunk", "basket_id").distinct().groupBy("chunk").agg(F.count(F.lit(1)).alias("chunk_baskets"))
    limits = sizes.select(
        "chunk",
        F.expr(f"({int(support)} * chunk_baskets + {total} - 1) div {total}").alias("local_support"),
    )
    tagged = tagged.join(F.broadcast(limits), "chunk")
    local = mine_levels(tagged, support, max_size, group=["chunk"], threshold="local_support")
    cands = local.select("items").distinct()
    counted = itemset_support(lines, cands)
    return counted.filter(F.col("support") >= F.lit(support)).select(
        "items", F.size("items").cast("int").alias("size"), "support"
    )


def sample_baskets(lines: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Baskets kept with probability ``fraction``, decided by a seeded hash of the basket id."""
    u = F.pmod(F.xxhash64(F.col("basket_id"), F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return lines.filter(u < F.lit(fraction))


def sampled_itemsets(
    lines: DataFrame,
    support: int,
    max_size: int = 3,
    fraction: float = 0.1,
    seed: int = 7,
) -> DataFrame:
    """Sample-based mining with a verification pass (Toivonen's method).

    The sample is mined level-wise at a threshold lowered by three standard deviations of the
    sampled support, so nearly every frequent set is among its candidates, and all of those are
    counted over the whole input at once.  Then the levels are gone through again with the true
    supports: candidates that the sample did not lead to, usually none, are counted as well.  The
    listed sets are therefore exactly the frequent ones, and ``est_support`` is exact.
    """
    sample = cut_lineage(sample_baskets(lines, fraction, seed))
    n_all = lines.select("basket_id").distinct().count()
    expected = support * sample.select("basket_id").distinct().count() / max(n_all, 1)
    local = max(1, int(math.floor(expected - 3.0 * math.sqrt(max(expected, 1e-9)))))
    level, k = cut_lineage(frequent_items(sample, local).select("items")), 1
    examined = level.limit(0)
    while k < max_size and not level.isEmpty():
        k += 1
        cands = cut_lineage(candidate_itemsets(level, k))
        examined = examined.unionByName(cands)
        level = cut_lineage(itemset_support(sample, cands).filter(F.col("support") >= F.lit(local)).select("items"))
    counted = cut_lineage(itemset_support(lines, examined))

    level = cut_lineage(frequent_items(lines, support).select("items", "support"))
    frequent = level
    for k in range(2, max_size + 1):
        cands = cut_lineage(candidate_itemsets(level.select("items"), k))
        left_out = cut_lineage(cands.join(counted, "items", "left_anti"))
        known = counted.filter(F.size("items") == k)
        if not left_out.isEmpty():
            known = known.unionByName(itemset_support(lines, left_out))
        level = cut_lineage(known.filter(F.col("support") >= F.lit(support)))
        frequent = frequent.unionByName(level)
    return frequent.select("items", F.size("items").cast("int").alias("size"), F.col("support").alias("est_support"))


def approx_top_items(lines: DataFrame, k: int = 100, max_items_tracked: int = 1_000_000) -> DataFrame:
    """The ``k`` most common items by basket count from a bounded-memory frequent-items sketch.

    ``approx_top_k`` keeps a fixed-size sketch per partition and merges them; its count error
    shrinks with ``max_items_tracked`` and is zero while the vocabulary fits.
    """
    top = lines.agg(F.expr(f"approx_top_k(item, {int(k)}, {int(max_items_tracked)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("word"), F.col("t.count").cast("bigint").alias("est_baskets")
    )


def inverted_index(words: DataFrame) -> DataFrame:
    """Each word with the ascending list of distinct baskets containing it."""
    return (
        basket_lines(words)
        .groupBy("item")
        .agg(F.array_sort(F.collect_list("basket_id")).alias("basket_ids"))
        .select(F.col("item").alias("word"), "basket_ids", F.size("basket_ids").cast("bigint").alias("baskets"))
    )


def pair_cooccurrence(lines: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Pairs of different words sharing at least ``min_baskets`` baskets.

    Words seen in fewer than ``min_baskets`` baskets cannot be part of such a pair and are
    removed before the self-join on the basket.
    """
    counts = item_support(lines).filter(F.col("support") >= F.lit(min_baskets)).select("item")
    kept = lines.join(counts, "item", "left_semi")
    a = kept.select("basket_id", F.col("item").alias("word_a"))
    b = kept.select("basket_id", F.col("item").alias("word_b"))
    return (
        a.join(b, "basket_id")
        .filter(F.col("word_a") < F.col("word_b"))
        .groupBy("word_a", "word_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
        .filter(F.col("baskets") >= F.lit(min_baskets))
    )


def frequent_pairs(lines: DataFrame, support: int) -> DataFrame:
    """Pairs of words both in at least ``support`` baskets: ``item_a, item_b, support``."""
    single = item_support(lines).filter(F.col("support") >= F.lit(support)).select("item")
    kept = lines.join(single, "item", "left_semi")
    a = kept.select("basket_id", F.col("item").alias("item_a"))
    b = kept.select("basket_id", F.col("item").alias("item_b"))
    return (
        a.join(b, "basket_id")
        .filter(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("support"))
        .filter(F.col("support") >= F.lit(support))
    )


# --- jobs over a data folder ---------------------------------------------------------------------


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_lines(read_review_words(spark, data_dir))


def _written_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct lines, written once because mining reads them several times."""
    return materialize(_lines(spark, data_dir), "basket-lines")


def _support(lines: DataFrame, support: int | None) -> int:
    return default_support(lines) if support is None else int(support)


def basket_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_sets(read_review_words(spark, data_dir))


def frequent_items_job(spark: SparkSession, data_dir: str, support: int | None = None) -> DataFrame:
    lines = _lines(spark, data_dir)
    return frequent_items(lines, _support(lines, support)).select(F.col("items")[0].alias("item"), "support")


def frequent_pairs_job(spark: SparkSession, data_dir: str, support: int | None = None) -> DataFrame:
    lines = _lines(spark, data_dir)
    return frequent_pairs(lines, _support(lines, support))


def candidate_itemsets_job(spark: SparkSession, data_dir: str, support: int | None = None, k: int = 3) -> DataFrame:
    lines = _written_lines(spark, data_dir)
    s = _support(lines, support)
    prev = mine_levels(lines, s, k - 1).filter(F.col("size") == k - 1)
    return candidate_itemsets(prev.select("items"), k)


def itemset_support_job(spark: SparkSession, data_dir: str, support: int | None = None, k: int = 3) -> DataFrame:
    lines = _written_lines(spark, data_dir)
    cands = candidate_itemsets_job(spark, data_dir, support, k)
    return itemset_support(lines, cands)


def frequent_itemsets_job(
    spark: SparkSession, data_dir: str, support: int | None = None, max_size: int | None = None
) -> DataFrame:
    lines = _written_lines(spark, data_dir)
    return frequent_itemsets(lines, _support(lines, support), max_size)


def son_itemsets_job(
    spark: SparkSession, data_dir: str, support: int | None = None, chunks: int = 4, max_size: int | None = None
) -> DataFrame:
    lines = _written_lines(spark, data_dir)
    return son_itemsets(lines, _support(lines, support), chunks, max_size)


def sampled_frequent_itemsets(
    spark: SparkSession,
    data_dir: str,
    support: int | None = None,
    max_size: int = 3,
    fraction: float = 0.1,
    seed: int = 7,
) -> DataFrame:
    lines = _written_lines(spark, data_dir)
    return sampled_itemsets(lines, _support(lines, support), max_size, fraction, seed)


def frequent_itemset_report(
    spark: SparkSession,
    data_dir: str,
    support: int | None = None,
    output_path: str | None = None,
    raw_file: str | None = None,
) -> DataFrame:
    """Mine all levels and write the text report (one line per size, blank line between).

    With ``raw_file`` the baskets come from its ``basket_id,word`` lines and not from the table.
    """
    lines = materialize(basket_lines(scan_baskets(spark, raw_file)), "basket-lines") if raw_file else _written_lines(spark, data_dir)
    sets = frequent_itemsets(lines, _support(lines, support))
    sets = cut_lineage(sets)
    write_itemset_report(sets, output_path or scratch_path(spark, "itemset-report"))
    return sets


def association_rules_job(
    spark: SparkSession, data_dir: str, support: int | None = None, min_confidence: float = 0.8
) -> DataFrame:
    """Rules of one word that follows from others, from all frequent sets."""
    lines = _written_lines(spark, data_dir)
    sets = cut_lineage(frequent_itemsets(lines, _support(lines, support)))
    return association_rules(sets, lines.select("basket_id").distinct().count(), min_confidence)


def word_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return inverted_index(read_review_words(spark, data_dir))


def word_pair_cooccurrence(spark: SparkSession, data_dir: str, min_baskets: int = 2) -> DataFrame:
    return pair_cooccurrence(_lines(spark, data_dir), min_baskets)


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return approx_top_items(_lines(spark, data_dir), k)


def review_token_lines(reviews: DataFrame) -> DataFrame:
    """Basket lines from review texts: each current review with text is a basket of its distinct
    white-space-separated tokens (case and punctuation kept)."""
    cur = current_reviews(reviews.select("review_id", "text", "loaded_at")).filter(F.col("text").isNotNull())
    return cur.select(F.col("review_id").alias("basket_id"), F.explode(F.array_distinct(whitespace_tokens("text"))).alias("item"))


def review_text_itemsets(
    spark: SparkSession, data_dir: str, support: int | None = None, max_size: int = 3
) -> DataFrame:
    """Frequent token sets of current review texts, up to ``max_size`` tokens."""
    lines = cut_lineage(review_token_lines(read_reviews(spark, data_dir, ("review_id", "text", "loaded_at"))))
    return frequent_itemsets(lines, _support(lines, support), max_size)


# --- reference SQL (DuckDB) ----------------------------------------------------------------------

_LINES_SQL = """
WITH lines AS (
  SELECT DISTINCT basket_id, word AS item FROM review_words
  WHERE word IS NOT NULL AND word <> '' AND basket_id IS NOT NULL
),
params AS (SELECT CAST((count(DISTINCT basket_id) + 9) // 10 AS BIGINT) AS s FROM lines)
"""


def frequent_itemsets_sql(depth: int = 5, max_size: int | None = None) -> str:
    """Frequent sets up to ``depth`` words by ordered self-joins of the frequent-item lines."""
    parts = [
        _LINES_SQL,
        """, f1 AS (SELECT item FROM lines GROUP BY item HAVING count(*) >= (SELECT s FROM params)),
fl AS (SELECT * FROM lines WHERE item IN (SELECT item FROM f1))""",
    ]
    selects = []
    top = depth if max_size is None else min(depth, max_size)
    for k in range(1, top + 1):
        alias = [f"t{i}" for i in range(k)]
        joins = " ".join(
            f"JOIN fl {alias[i]} ON {alias[i]}.basket_id = t0.basket_id AND {alias[i - 1]}.item < {alias[i]}.item"
            for i in range(1, k)
        )
        items = ", ".join(f"{a}.item" for a in alias)
        selects.append(
            f"SELECT [{items}] AS items, {k} AS size, count(*) AS support FROM fl t0 {joins} GROUP BY {items}"
        )
    body = " UNION ALL ".join(selects)
    return "".join(parts) + f"""
SELECT items, CAST(size AS INTEGER) AS size, CAST(support AS BIGINT) AS support FROM ({body})
WHERE support >= (SELECT s FROM params)
"""


FREQUENT_ITEMSETS_SQL = frequent_itemsets_sql()

BASKET_SETS_SQL = _LINES_SQL + """
SELECT basket_id, list_sort(list(item)) AS items, CAST(count(*) AS INTEGER) AS size FROM lines GROUP BY basket_id
"""

FREQUENT_ITEMS_SQL = _LINES_SQL + """
SELECT item, count(*) AS support FROM lines GROUP BY item HAVING count(*) >= (SELECT s FROM params)
"""

_PAIRS_SQL = _LINES_SQL + """,
f1 AS (SELECT item FROM lines GROUP BY item HAVING count(*) >= (SELECT s FROM params)),
fl AS (SELECT * FROM lines WHERE item IN (SELECT item FROM f1)),
f2 AS (
  SELECT a.item AS a, b.item AS b, count(*) AS support FROM fl a JOIN fl b ON a.basket_id = b.basket_id AND a.item < b.item
  GROUP BY a.item, b.item HAVING count(*) >= (SELECT s FROM params)
),
cand AS (
  SELECT x.a, x.b, y.b AS c FROM f2 x JOIN f2 y ON x.a = y.a AND x.b < y.b JOIN f2 z ON z.a = x.b AND z.b = y.b
)
"""

FREQUENT_PAIRS_SQL = _PAIRS_SQL + "SELECT a AS item_a, b AS item_b, support FROM f2"

CANDIDATE_ITEMSETS_SQL = _PAIRS_SQL + "SELECT [a, b, c] AS items FROM cand"

ITEMSET_SUPPORT_SQL = _PAIRS_SQL + """
SELECT [c.a, c.b, c.c] AS items, CAST(count(l1.basket_id) AS BIGINT) AS support
FROM cand c LEFT JOIN (lines l1 JOIN lines l2 ON l1.basket_id = l2.basket_id JOIN lines l3 ON l3.basket_id = l1.basket_id)
  ON l1.item = c.a AND l2.item = c.b AND l3.item = c.c
GROUP BY c.a, c.b, c.c
"""

WORD_INVERTED_INDEX_SQL = _LINES_SQL + """
SELECT item AS word, list_sort(list(basket_id)) AS basket_ids, count(*) AS baskets FROM lines GROUP BY item
"""

WORD_PAIR_COOCCURRENCE_SQL = _LINES_SQL + """
SELECT a.item AS word_a, b.item AS word_b, count(*) AS baskets
FROM lines a JOIN lines b ON a.basket_id = b.basket_id AND a.item < b.item
GROUP BY a.item, b.item HAVING count(*) >= 2
"""


def review_text_itemsets_sql(depth: int = 3) -> str:
    """Frequent token sets of current review texts by ordered self-joins, up to ``depth``."""
    lines = r"""
WITH current AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) AS rn FROM reviews)
  WHERE rn = 1 AND text IS NOT NULL
),
lines AS (
  SELECT DISTINCT basket_id, item FROM (
    SELECT review_id AS basket_id, unnest(regexp_split_to_array(text, '\s+')) AS item FROM current
  ) WHERE item <> ''
),
params AS (SELECT CAST((count(DISTINCT basket_id) + 9) // 10 AS BIGINT) AS s FROM lines)
"""
    return frequent_itemsets_sql(depth).replace(_LINES_SQL, lines, 1)


REVIEW_TEXT_ITEMSETS_SQL = review_text_itemsets_sql()
