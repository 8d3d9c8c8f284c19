"""Removal of passages that repeat across documents, byte for byte.

Every byte goes that is covered by a 50-byte string which also starts in an earlier document.  To
find those strings, suffixes are sampled by a difference cover: of any two positions, some equal
shift of under 31 bytes leads to two sampled ones.  So equal 50-byte strings hold equal sampled
tuples of 20 bytes at the same place.

The work goes in four steps over one table of the texts, which is laid out once:

1. tuples are named by a hash, and the sorted names of each part of the table are merged;
2. where a name occurs again, the suffixes around the sample are sent with the bytes before it;
3. strings are sorted and neighbours compared: first whole, then, where only the tuples are equal,
   for each place in the string that the tuple can have;
4. what was found is brought back to the texts and cut out.

A part sends every name and every string once, so a passage that a third of all documents share is
as many rows as there are parts.  Texts themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import scratch_path
from quarry.sources.tables import read_table

LENGTH = 50
PERIOD = 31
COVER = np.array([1, 5, 11, 24, 25, 27])
TUPLE = LENGTH - PERIOD + 1
BEFORE = PERIOD - 1
AROUND = BEFORE + LENGTH
PART_BYTES = 8 << 20
ROW_BYTES = 64  # what a row takes besides its text
NO_ID = np.iinfo(np.int64).max

_FACTOR = 0x9E3779B97F4A7C15
_POWERS = np.array([pow(_FACTOR, i, 1 << 64) for i in range(AROUND)], dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    return (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def _compressed(numbers: np.ndarray) -> bytes:
    """Numbers as bytes, all first bytes before all second ones."""
    return zstandard.compress(numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes(), 1)


def _decompressed(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind)[:, 0]


def sampled(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sampled positions with a whole tuple in documents of these ``sizes``: how many each has, and all of them."""
    places = np.maximum(sizes - TUPLE + 1, 0)
    counts = places // PERIOD * len(COVER) + np.searchsorted(COVER, places % PERIOD)
    longest = np.arange(counts.max(initial=0))
    longest = longest // len(COVER) * PERIOD + COVER[longest % len(COVER)]
    begins = np.cumsum(sizes) - sizes
    at = [longest[:n] + begin for n, begin in zip(counts.tolist(), begins.tolist(), strict=True)]
    return counts, np.concatenate([np.zeros(0, dtype=np.int64), *at])


class Part:
    """The texts of one part of the table, and its samples.

    ``positions``, ``documents`` and ``names`` are those of the samples, in order of the text.
    ``texts`` is all texts joined, with ``BEFORE`` bytes ahead of them and some after, so the bytes
    around the sample at a position begin there.
    """

    def __init__(self, rows: pd.DataFrame):
        rows = rows.sort_values("row")
        self.ids = rows["doc_id"].to_numpy()
        sizes = np.array([len(t) for t in rows["text"]], dtype=np.int64)
        self.begins = np.r_[0, np.cumsum(sizes)]
        self.texts = np.frombuffer(b"".join([bytes(BEFORE), *rows["text"], bytes(AROUND)]), dtype=np.uint8)
        self.words = np.ndarray(len(self.texts) - 7, dtype="<u8", buffer=self.texts, strides=(1,))
        counts, self.positions = sampled(sizes)
        self.documents = np.repeat(np.arange(len(sizes)), counts)
        self.names = np.zeros(len(self.positions), dtype=np.uint64)
        for i in (*range(0, TUPLE - 8, 8), TUPLE - 8):
            self.names = _mixed(self.names ^ self.words[self.positions + (BEFORE + i)])

    def short_names(self, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """The first 32 + ``bits`` bits of all names in order, each once, and how often each occurs."""
        short = np.sort(self.names >> np.uint64(32 - bits))
        first = np.flatnonzero(np.r_[True, short[1:] != short[:-1]][: len(short)])
        return short[first], np.diff(np.r_[first, len(short)])

    def keep_repeated(self, bits: int, answers: pd.DataFrame) -> None:
        """Leaves only samples whose name occurs again, here or by the ``answers`` of other parts."""
        short, count = self.short_names(bits)
        again = count > 1
        bucket = (short >> np.uint64(32)).astype(np.int64)
        for row in answers.itertuples():
            low, high = np.searchsorted(bucket, [row.bucket, row.bucket + 1])
            again[low:high] |= np.unpackbits(np.frombuffer(row.data, dtype=np.uint8), count=high - low).astype(bool)
        keep = np.isin(self.names >> np.uint64(32 - bits), short[again])
        self.positions, self.documents, self.names = self.positions[keep], self.documents[keep], self.names[keep]

    def strings(self) -> None:
        """The bytes around each sample, equal ones once.

        ``leaders`` has a sample for each string, ``first_place`` and ``last_place`` say which of its
        50-byte strings lie in the document, ``owner`` is the earliest document here that has it,
        and ``which`` is the string of each sample.
        """
        before = np.minimum(self.positions - self.begins[self.documents], BEFORE)
        after = np.minimum(self.begins[self.documents + 1] - self.positions, LENGTH)
        self.sample_ids = self.ids[self.documents]
        # Where a document begins or ends, bytes of its neighbours don't count.
        edge = np.flatnonzero((before < BEFORE) | (after < LENGTH))
        at = np.arange(AROUND)
        own = (at >= BEFORE - before[edge, None]) & (at < BEFORE + after[edge, None])
        edge_words = np.where(own, self.texts[self.positions[edge, None] + at], 0).astype(np.uint8).view("<u8")
        hashes = (before * 64 + after).astype(np.uint64)
        for i in range(AROUND // 8):
            words = self.words[self.positions + 8 * i]
            words[edge] = edge_words[:, i]
            hashes = _mixed(hashes ^ words)
        order = np.argsort(hashes)
        hashes = hashes[order]
        new = np.r_[True, hashes[1:] != hashes[:-1]][: len(order)]
        first = np.flatnonzero(new)
        self.which = np.empty(len(order), dtype=np.int64)
        self.which[order] = np.cumsum(new) - 1
        self.leaders = order[first]
        self.owner = np.minimum.reduceat(self.sample_ids[order], first) if len(first) else self.sample_ids
        self.first_place = (BEFORE - before)[self.leaders]
        self.last_place = (after + BEFORE - LENGTH)[self.leaders]

    def around(self, chosen: np.ndarray) -> np.ndarray:
        windows = np.lib.stride_tricks.sliding_window_view(self.texts, AROUND)
        return windows[self.positions[self.leaders[chosen]]]


def all_places(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Words with the bits from ``first`` to ``last`` set."""
    return np.where(last >= first, (np.int64(2) << last) - (np.int64(1) << first), 0).astype(np.uint32)


def _earlier_by_place(around: np.ndarray, first: np.ndarray, last: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each string a word whose bit i is set if its 50 bytes from i on are in an earlier document too."""
    found = np.zeros(len(around), dtype=np.uint32)
    wide = np.zeros(len(around), dtype=np.uint64)
    columns = np.ascontiguousarray(around.T)
    for i in range(LENGTH):
        wide += columns[i] * _POWERS[i]
    for place in range(PERIOD):
        rows = np.flatnonzero((first <= place) & (place <= last))
        order = rows[np.argsort(wide[rows])]
        new = np.r_[True, np.diff(wide[order]) != 0][: len(order)]
        # Neighbours with equal sums are compared in full.
        alike = np.flatnonzero(~new)
        strings = slice(place, place + LENGTH)
        new[alike] = (around[order[alike], strings] != around[order[alike - 1], strings]).any(axis=1)
        if len(order):
            earliest = np.minimum.reduceat(owner[order], np.flatnonzero(new))[np.cumsum(new) - 1]
            found[order[owner[order] > earliest]] |= np.uint32(1 << place)
        if place + 1 < PERIOD:
            wide += columns[place + LENGTH] * _POWERS[place + LENGTH] - columns[place] * _POWERS[place]
    return found


def earlier(around: np.ndarray, first: np.ndarray, last: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each string a word whose bit i is set if its 50 bytes from i on are in an earlier document too.

    Inside a copied passage strings are equal as a whole, and the earliest answers for all of them.
    Only strings that differ although their tuples are equal, as at the ends of a passage, are
    compared place by place.
    """
    if not len(around):
        return np.zeros(0, dtype=np.uint32)
    words = around.view("<u8")
    hashes = (first * 64 + last).astype(np.uint64)
    for i in range(words.shape[1]):
        hashes = _mixed(hashes ^ words[:, i])
    order = np.argsort(hashes)
    new = np.r_[True, hashes[order[1:]] != hashes[order[:-1]]]
    alike = np.flatnonzero(~new)
    one, other = order[alike], order[alike - 1]
    new[alike] = (words[one] != words[other]).any(axis=1) | (first[one] != first[other]) | (last[one] != last[other])
    begins = np.flatnonzero(new)
    leaders, earliest = order[begins], np.minimum.reduceat(owner[order], begins)
    tuples = np.zeros(len(leaders), dtype=np.uint64)
    for i in range(TUPLE):
        tuples += around[leaders, BEFORE + i] * _POWERS[i]
    _, which, count = np.unique(tuples, return_inverse=True, return_counts=True)
    rest = np.flatnonzero(count[which] > 1)
    found = np.zeros(len(leaders), dtype=np.uint32)
    found[rest] = _earlier_by_place(around[leaders[rest]], first[leaders[rest]], last[leaders[rest]], earliest[rest])
    group, result = np.cumsum(new) - 1, np.empty(len(order), dtype=np.uint32)
    result[order] = np.where(owner[order] > earliest[group], all_places(first, last)[order], found[group])
    return result


def remove_repeats(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_bytes: int = PART_BYTES
) -> DataFrame:
    """Every row of ``documents`` without the bytes that a string of 50 shares with an earlier document.

    Earlier is the document with the smaller id; texts are compared as UTF-8 and as they were given.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the
    remaining bytes.  A null text is empty.  Rows without an id come after all others; rows that
    share an id, or have none, take nothing from each other.

    Tasks hold parts of about ``part_bytes`` of text, or one longer document, and need some 20 times
    that memory.
    """
    spark = documents.sparkSession

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, row, size = TaskContext.get().partitionId() << 32, 0, 0
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
            through = size + np.cumsum(sizes)
            rows = np.arange(row, row + len(sizes))
            columns = [batch["doc_id"], batch["text"], pa.array(rows), pa.array(first + (through - sizes) // part_bytes)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "row", "part"])
            row, size = row + len(sizes), int(through[-1]) if len(through) else size

    # The table is bucketed by part, so no later step shuffles texts.
    table = f"quarry_texts_{scratch_path(spark, '').rpartition('-')[2]}"
    (
        documents.select(
            F.coalesce(F.col(id_column).cast("bigint"), F.lit(int(NO_ID))).alias("doc_id"),
            F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("text"),
        )
        .mapInArrow(deal, "doc_id bigint, text binary, row bigint, part bigint")
        .write.option("compression", "zstd")
        .option("path", scratch_path(spark, "texts"))
        .bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "part")
        .saveAsTable(table)
    )
    texts = spark.table(table)
    # So many buckets that one holds about as many names as a part or two.
    bits = max(1, (texts.select("part").distinct().count() - 1).bit_length())
    sent_schema = "part bigint, bucket int, data binary"

    def send_names(rows: pd.DataFrame) -> pd.DataFrame:
        short = Part(rows).short_names(bits)[0]
        bucket = (short >> np.uint64(32)).astype(np.int64)
        edges = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True]) if len(short) else []
        return pd.DataFrame(
            [
                (rows["part"].iloc[0], bucket[a], _compressed(np.diff(short[a:b].astype(np.uint32), prepend=np.uint32(0))))
                for a, b in zip(edges, edges[1:], strict=False)
            ],
            columns=["part", "bucket", "data"],
        )

    def merge_names(rows: pd.DataFrame) -> pd.DataFrame:
        sent = [np.cumsum(_decompressed(d, "<u4"), dtype=np.uint32) for d in rows["data"]]
        names, count = np.unique(np.concatenate(sent), return_counts=True)
        again = count > 1
        return rows.assign(data=[np.packbits(again[np.searchsorted(names, s)]).tobytes() for s in sent])

    answers = texts.groupBy("part").applyInPandas(send_names, sent_schema).groupBy("bucket").applyInPandas(merge_names, sent_schema)
    path = scratch_path(spark, "repeated-names")
    answers.write.parquet(path)
    repeated = spark.read.schema(sent_schema).parquet(path)

    def by_bucket(part: Part) -> dict[int, np.ndarray]:
        """The strings of each bucket."""
        bucket = (part.names[part.leaders] >> np.uint64(64 - bits)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        numbers, first = np.unique(bucket[order], return_index=True)
        return dict(zip(numbers.tolist(), np.split(order, first[1:]), strict=False))

    def prepared(rows: pd.DataFrame, answers: pd.DataFrame) -> Part:
        part = Part(rows)
        part.keep_repeated(bits, answers)
        part.strings()
        return part

    string_schema = "part bigint, bucket int, around binary, places binary, owners binary"

    def send_strings(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return pd.DataFrame(columns=["part", "bucket", "around", "places", "owners"])
        part, sent = prepared(rows, answers), []
        for bucket, chosen in by_bucket(part).items():
            places = np.stack([part.first_place[chosen], part.last_place[chosen] + LENGTH], axis=1).astype(np.uint8)
            around = zstandard.compress(part.around(chosen).tobytes(), 3)
            sent.append((rows["part"].iloc[0], bucket, around, places.tobytes(), _compressed(part.owner[chosen])))
        return pd.DataFrame(sent, columns=["part", "bucket", "around", "places", "owners"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        around = np.frombuffer(b"".join(map(zstandard.decompress, rows["around"])), dtype=np.uint8).reshape(-1, AROUND)
        places = np.frombuffer(b"".join(rows["places"]), dtype=np.uint8).reshape(-1, 2).astype(np.int64)
        owners = [_decompressed(o, "<i8") for o in rows["owners"]]
        found = earlier(around, places[:, 0], places[:, 1] - LENGTH, np.concatenate(owners))
        each = np.split(found, np.cumsum([len(o) for o in owners])[:-1])
        return pd.DataFrame({"part": rows["part"], "bucket": -1 - rows["bucket"], "data": [_compressed(e) for e in each]})

    found = (
        texts.groupBy("part")
        .cogroup(repeated.groupBy("part"))
        .applyInPandas(send_strings, string_schema)
        .groupBy("bucket")
        .applyInPandas(compare, sent_schema)
    )

    def cut(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        columns = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        if rows.empty:
            return pd.DataFrame(columns=columns)
        part = prepared(rows, answers[answers["bucket"] >= 0])
        strings, elsewhere = by_bucket(part), np.zeros(len(part.leaders), dtype=np.uint32)
        for row in answers[answers["bucket"] < 0].itertuples():
            elsewhere[strings[-1 - row.bucket]] = _decompressed(row.data, "<u4")
        starts = np.zeros(len(part.texts), dtype=np.int8)
        # An earlier document here has the whole string, or what the comparison has found.
        places = all_places(part.first_place, part.last_place)
        places = np.where(part.sample_ids > part.owner[part.which], places[part.which], elsewhere[part.which])
        hit = np.flatnonzero(places)
        at, places = part.positions[hit] - BEFORE, places[hit]
        for place in range(PERIOD):
            starts[at[places >> place & 1 == 1] + place] = 1
        results = []
        for doc_id, begin, end in zip(part.ids.tolist(), part.begins, part.begins[1:], strict=False):
            through = np.cumsum(starts[begin:end], dtype=np.int64)
            through[LENGTH:] -= through[:-LENGTH].copy()
            gone = through > 0
            spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + bool(len(gone) and gone[0])
            kept = part.texts[BEFORE + begin : BEFORE + end][~gone].tobytes()
            results.append((None if doc_id == NO_ID else doc_id, len(gone), int(gone.sum()), int(spans), kept))
        return pd.DataFrame(results, columns=columns).astype({"doc_id": "Int64"})

    return (
        texts.groupBy("part")
        .cogroup(repeated.union(found).groupBy("part"))
        .applyInPandas(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    )


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeats across all ``documents``: bytes and runs removed from each, and a checksum of the rest."""
    return remove_repeats(read_table(spark, data_dir, "documents", ("doc_id", "text"))).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
