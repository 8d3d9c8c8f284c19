"""Near duplicates by SimHash fingerprints, compared bit-sliced.

A text's fingerprint has a bit set where more than half of its shingles' hashes have it set; texts
link when their fingerprints differ in few bits.  Equal fingerprints are merged first.  Then the
64 bits are cut into blocks: two fingerprints within the radius agree on all blocks but ``radius``
of them, so meeting them by every choice of the other blocks finds every link.

Those that meet are compared 64 at a time.  Bit k of 64 fingerprints stands in one machine word;
the words' differences from one fingerprint are added up in bitwise counters, and a word is
abandoned once all its 64 distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.session import materialize
from quarry.sources.tables import read_table

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
LANES = np.arange(64, dtype=np.uint64)


def simhash(text: bytes | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of a UTF-8 text, as a signed number; 0 if it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = min(words_per_shingle, len(words))
    shingles = zip(*(islice(words, i, None) for i in range(n)), strict=False)
    set_in, total = np.zeros(64, dtype=np.int64), 0
    while part := [xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in islice(shingles, 1 << 16)]:
        hashes = np.array(part, dtype="<u8").view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(hashes, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(set_in * 2 > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words_per_shingle: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text in a column."""

    @F.pandas_udf("bigint")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words_per_shingle) for t in texts], dtype="int64")

    return of_texts(text.cast("binary"))


def _smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes, the smallest that the links a-b lead to."""
    label = np.arange(n)
    while True:
        low, new = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _bit_planes(prints: np.ndarray) -> np.ndarray:
    """Row k, word w: bit k of fingerprints 64 w to 64 w + 63."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    packed = np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")[:, :, 0]


def _lanes_within(planes: np.ndarray, words: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Compares each of ``prints`` with the 64 fingerprints of its entry in ``words``.

    Returns the entries with a fingerprint within the radius, and in a word which ones those are.
    """
    left = np.arange(len(words))
    counters = np.zeros((radius.bit_length(), len(words)), dtype=np.uint64)
    over = np.zeros(len(words), dtype=np.uint64)
    for k in range(64):
        carry = planes[k, words] ^ (np.uint64(0) - ((prints >> np.uint64(k)) & np.uint64(1)))
        for counter in counters:
            carry, counter[:] = counter & carry, counter ^ carry
        over |= carry
        if k % 8 == 7:
            # counter > radius, from the highest digit down
            more, equal = over, ~over
            for digit in reversed(range(len(counters))):
                if radius >> digit & 1:
                    equal = equal & counters[digit]
                else:
                    more, equal = more | (equal & counters[digit]), equal & ~counters[digit]
            keep = more != ~np.uint64(0)
            left, words, prints, counters, over = left[keep], words[keep], prints[keep], counters[:, keep], more[keep]
    return left, ~over


def spanning_links(prints: np.ndarray, group: np.ndarray, radius: int, at_once: int = 1 << 16) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a group which are within the radius of each other.

    ``group`` is sorted.  Of a dense group only enough links are returned to connect it.
    """
    n = len(prints)
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[starts, n])
    first_word = np.r_[0, np.cumsum(-(-sizes // 64))]
    of_row = np.repeat(np.arange(len(starts)), sizes)
    place = first_word[of_row] * 64 + np.arange(n) - starts[of_row]
    padded, row_at = np.zeros(first_word[-1] * 64, dtype=np.uint64), np.full(first_word[-1] * 64, -1)
    padded[place], row_at[place] = prints, np.arange(n)
    planes = _bit_planes(padded)

    words_to_see = first_word[of_row + 1] - place // 64  # from the row's own word to its group's last
    done = np.r_[0, np.cumsum(words_to_see)]
    found_a, found_b, begin = [], [], 0
    while begin < n:
        end = max(begin + 1, int(np.searchsorted(done, done[begin] + at_once, "right")) - 1)
        count = words_to_see[begin:end]
        row = np.repeat(np.arange(begin, end), count)
        word = np.arange(done[begin], done[end]) - np.repeat(done[begin:end] - place[begin:end] // 64, count)
        entry, lanes = _lanes_within(planes, word, prints[row], radius)
        hit, lane = np.nonzero((lanes[:, None] >> LANES) & np.uint64(1))
        a, b = row[entry[hit]], row_at[word[entry[hit]] * 64 + lane]
        a, b = a[b > a], b[b > a]
        nodes, at = np.unique(np.r_[a, b], return_inverse=True)
        low = _smallest_linked(len(nodes), at[: len(a)], at[len(a) :])
        linked = low != np.arange(len(nodes))
        found_a.append(nodes[linked])
        found_b.append(nodes[low[linked]])
        begin = end
    a, b = np.concatenate(found_a), np.concatenate(found_b)
    return prints[a], prints[b]


def _agreeing_bits(radius: int, kept_blocks: int) -> list[int]:
    """Masks of which one at least leaves any two fingerprints within the radius equal."""
    cuts = np.linspace(0, 64, radius + kept_blocks + 1).round().astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(cuts, cuts[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(blocks, kept_blocks)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(prints: DataFrame, radius: int = RADIUS, meeting: int = 256, block_rows: int = 4096) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within the radius.

    The number of blocks that have to agree follows the number of fingerprints, so that about
    ``meeting`` of them meet at most if they are spread evenly; every choice finds all links.  Where more
    than ``block_rows`` meet, they are split, and each two of the parts meet in a task of their own.
    """
    count, kept = prints.count(), 1
    while count >> (64 * kept // (radius + kept)) > meeting and kept < 8:
        kept += 1
    masks = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(_agreeing_bits(radius, kept))))
    keyed = prints.select("fingerprint", F.inline(masks))
    crowded = (
        keyed.groupBy("mask", "bits")
        .agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("parts"))
        .where("parts > 1")
    )
    part = F.pmod(F.xxhash64("fingerprint"), F.coalesce("parts", F.lit(1)))
    meetings = (
        keyed.join(crowded, ["mask", "bits"], "left")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("parts", F.lit(1)) - 1)))
        .select("fingerprint", F.xxhash64("mask", "bits", F.least("part", "other"), F.greatest("part", "other")).alias("meeting"))
    )
    partitions = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame({"fingerprint": [], "meeting": []}, dtype="int64")
        for batch in chain(batches, [None]):
            rows = rest if batch is None else pd.concat([rest, batch], ignore_index=True)
            whole = len(rows) if batch is None or rows.empty else int(rows["meeting"].searchsorted(rows["meeting"].iloc[-1]))
            ready, rest = rows[:whole], rows[whole:]
            if len(ready):
                a, b = spanning_links(ready["fingerprint"].to_numpy().view(np.uint64), ready["meeting"].to_numpy(), radius)
                yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (
        meetings.repartition(partitions, "meeting")
        .sortWithinPartitions("meeting")
        .mapInPandas(compare, "a bigint, b bigint")
    )


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words_per_shingle: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """The group of near duplicates that every row of ``documents`` belongs to.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    id that links lead to from the document, its own included.

    Words stand between spaces, tabs and line breaks; A to Z count as a to z.  A shorter text is
    one shingle.  Null, empty and blank texts have fingerprint 0, and link like any other.  A row
    without an id has its group's ``component_id``, null if no row of the group has an id.
    """
    rows = materialize(
        documents.select(
            F.col(id_column).alias("doc_id"), fingerprint(F.col(text_column), words_per_shingle).alias("fingerprint")
        ),
        "fingerprints",
    )
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    nodes = connected_components(near_links(distinct.select("fingerprint"), radius))
    grouped = materialize(
        distinct.join(nodes, F.col("fingerprint") == F.col("node"), "left").select(
            "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component")
        ),
        "fingerprint-groups",
    )
    smallest = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    return (
        rows.join(grouped.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint")
        .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all ``documents``, one row per document."""
    return near_duplicates(read_table(spark, data_dir, "documents", ("doc_id", "text")))
