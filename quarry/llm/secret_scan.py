"""Secrets in texts: known forms, and values beside credential words that would be hard to guess.

Assignments to credential words, cloud access keys and long hexadecimal strings are found by their
form.  A wider set of credential words ("the password is ...", "pwd: ...") also turns up ordinary
words, so their values are weighed: a value is cut into words, dates, repeats, keyboard walks and
remaining characters in the way that takes the fewest guesses, and counts as a secret if even that
way takes many.  The words are those that stand in most documents, besides some common in passwords.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import materialize
from quarry.sources.tables import read_table

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile("AKIA[A-Z0-9]{16,}")
HEX_STRING = re.compile("[0-9a-f]{24,}")
CREDENTIAL = re.compile(
    r"""(?<![A-Za-z0-9])(?:password|passphrase|passwd|passcode|pwd|secret|credentials?|token|api[_ -]?key|access[_ -]?key|private[_ -]?key)"""
    r"""["']?(?:\s*[:=]+>?\s*|\s+(?:is|was)\s+)["'`]?([^\s"'`<>]{6,})""",
    re.ASCII | re.IGNORECASE,
)

#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "guess")

#: Words often used in passwords, the most frequent first.
PASSWORD_WORDS = (
    "password the and love you admin welcome monkey dragon master login letmein sunshine princess shadow football "
    "baseball superman batman michael jordan hello secret test user root pass guest default change server system "
    "summer winter spring autumn monday friday january march april june july august september october november "
    "december token key access private public example sample company office home computer internet"
).split()

#: Rows of neighbouring keys, and the alphabet.
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")

DATE = re.compile(
    r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?"
    r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)?\d\d"
)
LONGEST_UNIT = 8  # characters of a repeated part
LONGEST_WORD = 40
VOCABULARY_SIZE = 100_000
#: Letters between spaces and punctuation; pieces of keys, addresses and names in code are none.
WORD = re.compile(r"(?<![^\s\"'(\[«“‘¿¡])[^\W\d_]{3,40}(?=[.,;:!?)\]\"'»”’]*(?:\s|$))")
#: Ends of a repeat that are tried one by one, besides its last, so that long values take time in proportion.
REPEAT_ENDS = 128


def _characters(text: str) -> float:
    """log10 of the guesses for a text of random characters of the kinds it has."""
    kinds = ((str.islower, 26), (str.isupper, 26), (str.isdigit, 10))
    size = sum(n for test, n in kinds if any(map(test, text))) + 33 * any(not c.isalnum() for c in text)
    return len(text) * math.log10(max(size, 10))


def guess_cost(value: str, words: dict[str, int] | None = None) -> float:
    """log10 of the guesses that find ``value``, in the cheapest way to cut it into parts.

    ``words`` ranks known words from 1.  Random characters are charged for the kinds that the whole
    value has, the other parts by how many of their sort there are.  Words of over ``LONGEST_WORD``
    letters aren't looked up.
    """
    words = WORD_RANKS if words is None else words
    lower, n = value.lower(), len(value)
    per_character = _characters(value) / max(n, 1)
    cost = [0.0] + [math.inf] * n
    same_until = [0] * (LONGEST_UNIT + 1)  # by unit length: up to where each character recurs a unit later

    def reach(begin: int, end: int, guesses: float) -> None:
        cost[end] = min(cost[end], cost[begin] + math.log10(guesses))

    for i in range(n):
        cost[i + 1] = min(cost[i + 1], cost[i] + per_character)
        for end in range(i + 3, min(n, i + LONGEST_WORD) + 1):
            if rank := words.get(lower[i:end]):
                reach(i, end, (rank + 1) * (1 if value[i:end].islower() else 4))
        if date := DATE.match(value, i):
            reach(i, date.end(), 120 if date.end() - i == 4 else 120 * 366 * 4)
        for unit in range(1, LONGEST_UNIT + 1):
            until = max(same_until[unit], i)
            while until + unit < n and value[until] == value[until + unit]:
                until += 1
            same_until[unit] = until
            if until - i >= unit:
                last = i + ((until - i) // unit + 1) * unit
                for end in (*range(i + 2 * unit, min(last, i + REPEAT_ENDS), unit), last):
                    cost[end] = min(cost[end], cost[i] + unit * per_character + math.log10((end - i) // unit))
                break
        for row in KEY_ROWS:
            for keys in (row, row[::-1]):
                if (at := keys.find(lower[i])) >= 0:
                    end = i + 1
                    while end < n and at + end - i < len(keys) and lower[end] == keys[at + end - i]:
                        end += 1
                        if end - i >= 3:
                            reach(i, end, len(KEY_ROWS) * 2 * len(keys) * (end - i))
    return cost[n]


WORD_RANKS = {word: rank for rank, word in enumerate(PASSWORD_WORDS, start=1)}


def common_words(documents: DataFrame, text_column: str = "text", size: int = VOCABULARY_SIZE) -> dict[str, int]:
    """Ranks, from 1, of the words that stand in most ``documents``, and of those common in passwords.

    At most ``size`` words of the documents are ranked; of those in equally many documents, all or
    none.  Values beside credential words aren't counted, so that no secret becomes a word.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter()
            for text in batch["text"]:
                found.update(set(WORD.findall(CREDENTIAL.sub(" ", text).lower())))
            if found:
                yield pd.DataFrame({"word": list(found.keys()), "n": list(found.values())})

    texts = documents.select(F.col(text_column).alias("text")).where("text IS NOT NULL")
    counted = texts.mapInPandas(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    counted = materialize(counted, "word-counts")
    least, ranked = 1, 0
    for n, words in sorted(map(tuple, counted.groupBy("n").count().collect()), reverse=True):
        ranked += words
        if ranked > size:
            least = n + 1
            break
    rows = sorted(counted.where(F.col("n") >= least).collect(), key=lambda row: (-row["n"], row["word"]))
    ranks = {row["word"]: rank for rank, row in enumerate(rows, start=1)}
    return ranks | {word: min(rank, ranks.get(word, rank)) for word, rank in WORD_RANKS.items()}


def find_secrets(
    text: str | None, least_cost: float = 8.0, words: dict[str, int] | None = None
) -> list[tuple[str, int, int, float]]:
    """Kind, start, end (exclusive, in code points) and log10 of the guesses of each secret in a text.

    ``words`` ranks known words from 1.
    """
    text = text or ""
    found = [("assign", *m.span(), guess_cost(m[2], words)) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    for kind, pattern in (("access", ACCESS_KEY), ("hex", HEX_STRING)):
        found += [(kind, *m.span(), guess_cost(m[0], words)) for m in pattern.finditer(text)]
    for m in CREDENTIAL.finditer(text):
        if (cost := guess_cost(m[1].rstrip(".,;:!?)"), words)) >= least_cost:
            found.append(("guess", m.start(1), m.start(1) + len(m[1].rstrip(".,;:!?)")), cost))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_cost: float = 8.0
) -> DataFrame:
    """The secrets of every row of ``documents``.

    Returns ``doc_id`` and ``spans``: ``kind`` (``assign``, ``access``, ``hex``, or ``guess`` for a
    value beside a credential word that takes at least 10 to the power of ``least_cost`` guesses),
    ``start`` and ``end`` in code points, and ``cost``, the power of ten of the guesses for the
    value.  Known words are learned from all ``documents``.  Null and empty texts have no spans.  Spans
    of different kinds may overlap.
    """

    words = documents.sparkSession.sparkContext.broadcast(common_words(documents, text_column))

    @F.pandas_udf("array<struct<kind: string, start: int, end: int, cost: double>>")
    def spans(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "cost")
        return pd.Series([[dict(zip(names, s, strict=True)) for s in find_secrets(t, least_cost, words.value)] for t in texts], dtype=object)

    return documents.select(F.col(id_column).alias("doc_id"), spans(F.col(text_column)).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all ``documents``: counts by form, a checksum of those found by form, and all spans."""

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = scan_secrets(read_table(spark, data_dir, "documents", ("doc_id", "text")))
    by_form = F.filter("spans", lambda s: s["kind"] != "guess")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(by_form), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
