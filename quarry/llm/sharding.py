"""Placement of documents on shards by a consistent-hash ring with bounded loads.

Each shard owns many virtual nodes on a ring; a document belongs to the next node clockwise of the
hash of its id.  A shard takes no more rows than its equal share: once its nodes, clockwise, have
filled it, the rows of its further nodes go on clockwise to the next node of a shard with room.  So
shards differ by one row at most, and only the rows beyond a full shard's share move.

Loads, shares and moves are worked out on the table of virtual nodes, whose size is fixed.  The
documents are read once for the loads and once for their places, and only ids, sizes and checksums
are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

SHARDS = 8
NODES_PER_SHARD = 256
RING_CELLS = 1 << 16


def ring_cell(key: Column) -> Column:
    """The cell of the ring that a key's hash falls into."""
    return F.pmod(F.xxhash64(key), F.lit(RING_CELLS))


def virtual_nodes(spark: SparkSession, shards: int, nodes_per_shard: int) -> DataFrame:
    """``node`` (0, 1, ... clockwise), its ``shard``, and the first and last ring cell it serves."""
    clockwise = Window.orderBy("last_cell", "shard", "replica")
    return (
        spark.range(shards * nodes_per_shard, numPartitions=1)
        .select(
            F.pmod("id", F.lit(shards)).cast("int").alias("shard"),
            F.floor(F.col("id") / shards).alias("replica"),
        )
        .withColumn("last_cell", F.pmod(F.xxhash64("shard", "replica"), F.lit(RING_CELLS)))
        .select(
            (F.row_number().over(clockwise) - 1).alias("node"),
            "shard",
            (F.coalesce(F.lag("last_cell").over(clockwise), F.lit(-1)) + 1).alias("first_cell"),
            "last_cell",
        )
    )


def cells_of_nodes(nodes: DataFrame) -> DataFrame:
    """``cell`` and the ``node`` that serves it, for every cell of the ring."""
    served = nodes.where("first_cell <= last_cell").select(
        F.explode(F.sequence("first_cell", "last_cell")).alias("cell"), "node"
    )
    past_last = nodes.agg((F.max("last_cell") + 1).alias("first")).where(F.col("first") < RING_CELLS)
    return served.union(
        past_last.select(F.explode(F.sequence("first", F.lit(RING_CELLS - 1))), F.lit(0))
    )


def moves(loaded: DataFrame, shards: int) -> DataFrame:
    """Where the rows of each virtual node go, given ``node``, ``shard`` and ``load``.

    Returns ranges of a node's rows by rank: ``node``, ``low``, ``high`` (exclusive), ``to_shard``
    and ``first_slot``, the place on that shard of the range's first row.
    """
    everything, shard = Window.partitionBy(), Window.partitionBy("shard")
    clockwise = shard.orderBy("node")
    rows = F.sum("load").over(everything)
    spare = F.greatest(F.col("share") - F.sum("load").over(shard), F.lit(0))
    nodes_to_here = F.row_number().over(clockwise)
    nodes_of_shard = F.count(F.lit(1)).over(shard)

    def spare_up_to(nodes: Column) -> Column:
        return F.floor(spare * nodes / nodes_of_shard)

    shared = (
        loaded.withColumn("share", F.floor(rows / shards) + (F.col("shard") < F.pmod(rows, F.lit(shards))).cast("int"))
        .withColumn("before", F.sum("load").over(clockwise) - F.col("load"))
        .withColumn("stay", F.greatest(F.least("load", F.col("share") - F.col("before")), F.lit(0)))
        .withColumn("over", F.col("load") - F.col("stay"))
        .withColumn("free", spare_up_to(nodes_to_here) - spare_up_to(nodes_to_here - 1))
        .withColumn("balance", F.sum(F.col("over") - F.col("free")).over(Window.orderBy("node")))
    )
    # Begun after the node with the least balance, no node is free before the rows that fill it.
    begin = F.min(F.struct("balance", "node")).over(everything)["node"]
    turn = Window.orderBy("turn")
    dealt = (
        shared.withColumn("begin", begin)
        .withColumn("turn", (F.col("node") <= F.col("begin")).cast("int") * F.lit(1 << 40) + F.col("node"))
        .withColumn("over_to", F.sum("over").over(turn))
        .withColumn("free_to", F.sum("free").over(turn))
    )
    full = dealt.where("over > 0").select(
        "node", "stay", (F.col("over_to") - F.col("over")).alias("over_from"), "over_to"
    )
    free = dealt.where("free > 0").select(
        F.col("shard").alias("to_shard"), (F.col("free_to") - F.col("free")).alias("free_from"), "free_to"
    )
    low, high = F.greatest("over_from", "free_from"), F.least("over_to", "free_to")
    moved = full.join(F.broadcast(free), (F.col("over_from") < F.col("free_to")) & (F.col("free_from") < F.col("over_to"))).select(
        "node",
        (F.col("stay") + low - F.col("over_from")).alias("low"),
        (F.col("stay") + high - F.col("over_from")).alias("high"),
        "to_shard",
    )
    stayed = dealt.where("stay > 0").select("node", F.lit(0).alias("low"), F.col("stay").alias("high"), "shard")
    length = F.col("high") - F.col("low")
    on_shard = Window.partitionBy("to_shard").orderBy("node", "low")
    return moved.union(stayed).withColumn("first_slot", F.sum(length).over(on_shard) - length)


def place_on_shards(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shards: int = SHARDS,
    nodes_per_shard: int = NODES_PER_SHARD,
) -> DataFrame:
    """The shard of every row of ``documents`` and its place there.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``shard`` (from
    0), ``slot`` (from 0 on each shard, without gaps) and ``home_shard``, the shard the ring alone
    would give.  Shards differ by one row at most.  A null text has no bytes and checksum 0.  Ids
    should be distinct: rows that repeat an id, or have none, are placed one by one, but which of
    them gets which slot is open.
    """
    nodes = virtual_nodes(documents.sparkSession, shards, nodes_per_shard)
    cells = F.broadcast(cells_of_nodes(nodes))
    ids = documents.select(F.col(id_column).alias("doc_id"))
    loads = ids.select(ring_cell(F.col("doc_id")).alias("cell")).join(cells, "cell").groupBy("node").agg(
        F.count(F.lit(1)).alias("load")
    )
    loaded = nodes.join(F.broadcast(loads), "node", "left").select(
        "node", "shard", F.coalesce("load", F.lit(0)).alias("load")
    )
    ranges = moves(loaded, shards).join(nodes.select("node", F.col("shard").alias("home_shard")), "node")

    text = F.coalesce(F.col(text_column), F.lit(""))
    in_node = Window.partitionBy("node").orderBy(F.xxhash64("doc_id"), "doc_id")
    return (
        documents.select(
            F.col(id_column).alias("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
        )
        .withColumn("cell", ring_cell(F.col("doc_id")))
        .join(cells, "cell")
        .withColumn("rank", F.row_number().over(in_node) - 1)
        .join(F.broadcast(ranges), "node")
        .where("rank >= low AND rank < high")
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.col("to_shard").alias("shard"),
            (F.col("first_slot") + F.col("rank") - F.col("low")).cast("long").alias("slot"),
            "home_shard",
        )
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` on eight shards with equal numbers of rows.

    ``law`` names what the shards keep equal, here ``rows``; ``grown_shard`` is null, as one more
    shard would draw rows from all others and between them.
    """
    return place_on_shards(read_table(spark, data_dir, "documents", ("doc_id", "text"))).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "home_shard",
    )
