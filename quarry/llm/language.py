"""Languages of documents, as mixtures.

Every language has a distribution of letter n-grams, counted over the labelled documents.  A
document is taken as a mixture of languages: expectation-maximisation finds the share of each, and
a further language is accepted only if it raises the likelihood by more than its penalty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

UNKNOWN = "und"
GRAM_BITS = 16
FOLDS = 5
NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")
LETTER = regex.compile(r"\p{L}")


def letter_grams(text: str | None) -> np.ndarray:
    """Hashed codes of all three-byte strings of the words of a text; none without a letter."""
    words = NOT_LETTERS.sub(" ", text or "")
    if not LETTER.search(words):
        return np.zeros(0, dtype=np.int64)
    b = np.frombuffer(f"  {words.lower()} ".encode(), dtype=np.uint8).astype(np.uint32)
    grams = b[:-2] | b[1:-1] << np.uint32(8) | b[2:] << np.uint32(16)
    return (grams * np.uint32(2654435761) >> np.uint32(32 - GRAM_BITS)).astype(np.int64)


def gram_counts(documents: DataFrame) -> DataFrame:
    """``lang``, ``gram`` and how often it occurs, over all ``documents`` (``lang``, ``text``)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                if lang not in totals:
                    totals[lang] = np.zeros(1 << GRAM_BITS, dtype=np.int64)
                grams, n = np.unique(letter_grams(text), return_counts=True)
                totals[lang][grams] += n
        for lang, total in totals.items():
            grams = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "gram": grams, "n": total[grams]})

    counted = documents.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    return (
        counted.mapInPandas(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )


class LanguageMixtures:
    """Gram distributions of the learned languages, and the mixture each text is."""

    def __init__(self, counts: pd.DataFrame, smoothing: float = 0.1, penalty: float = 10.0):
        """``penalty``: log-likelihood that a further language has to gain, for each e-fold of length."""
        self.penalty = penalty
        self.langs = sorted(counts["lang"].unique())
        table = np.full((1 << GRAM_BITS, len(self.langs)), smoothing)
        for i, lang in enumerate(self.langs):
            own = counts[counts["lang"] == lang]
            table[own["gram"], i] += own["n"]
        self.likelihood = table / table.sum(axis=0)

    def fit(self, likelihood: np.ndarray, n: np.ndarray, turns: int = 20) -> tuple[np.ndarray, float]:
        """Shares of the languages whose gram likelihoods are the columns, and the log-likelihood."""
        share = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
        for _ in range(turns if len(share) > 1 else 0):
            new = share * ((n / (likelihood @ share)) @ likelihood) / n.sum()
            done = np.abs(new - share).max() < 1e-4
            share = new
            if done:
                break
        return share, float(n @ np.log(likelihood @ share))

    def mixture(self, text: str | None) -> list[tuple[str, float]]:
        """The languages of a text with their shares, largest first; none without a letter."""
        grams, n = np.unique(letter_grams(text), return_counts=True)
        if not len(grams) or not self.langs:
            return []
        likelihood = self.likelihood[grams]
        by_share = np.argsort(-self.fit(likelihood, n)[0], kind="stable")
        chosen, (share, best) = 1, self.fit(likelihood[:, by_share[:1]], n)
        while chosen < len(by_share):
            more, gained = self.fit(likelihood[:, by_share[: chosen + 1]], n)
            if gained - best <= self.penalty * np.log(n.sum() + 1):
                break
            chosen, share, best = chosen + 1, more, gained
        return sorted(((self.langs[k], float(s)) for k, s in zip(by_share, share, strict=False)), key=lambda x: -x[1])


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that isn't learned from."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))), F.lit(FOLDS)) == 0


def identify_languages(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    penalty: float = 10.0,
) -> DataFrame:
    """The languages of every row of ``documents``, learned from its labelled rows.

    Returns ``doc_id``, ``held_out`` (the document isn't learned from), ``lang_pred`` (its main
    language), ``score`` (that language's share) and ``languages`` (all, with ``lang`` and
    ``share``).  ``lang_pred`` is ``und`` with score 0 if the text is null or has no letter, or if
    no row is labelled.

    Only the texts are looked at to predict.  The counts have at most 65,536 rows per language
    whatever the number of documents, and are sent to all tasks.
    """
    rows = documents.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang")
    )
    model = LanguageMixtures(gram_counts(rows.where(~held_out(F.col("doc_id")))).toPandas(), penalty=penalty)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<struct<lang: string, share: double>>")
    def mixtures(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"lang": a, "share": b} for a, b in shared.value.mixture(t)] for t in texts], dtype=object)

    main = F.get("languages", F.lit(0))
    return rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), mixtures("text").alias("languages")).select(
        "doc_id",
        "held_out",
        F.coalesce(main["lang"], F.lit(UNKNOWN)).alias("lang_pred"),
        F.least(F.coalesce(main["share"], F.lit(0.0)), F.lit(1.0)).alias("score"),
        "languages",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all ``documents``."""
    return identify_languages(read_table(spark, data_dir, "documents", ("doc_id", "text", "lang")))
