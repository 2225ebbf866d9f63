"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language, most frequent first.
A document is compared with every profile by the out-of-place distance: how
far its own most frequent n-grams lie from their places in the profile.
N-grams are runs of one to three UTF-8 bytes of the lower-cased words.
"""


from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import workers

UNKNOWN = "und"
#: Everything in ASCII but letters separates words.
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
_BLOCK = 1 << 20


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text, coded as numbers, and how often each occurs."""
    words = b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split()) + b" "
    total = (np.empty(0, np.int64), np.empty(0, np.int64))
    for start in range(0, len(words), _BLOCK):  # whole texts, a bounded piece at a time
        b = np.frombuffer(words[start:start + _BLOCK + 2], np.uint8).astype(np.uint32)
        last = min(_BLOCK, len(words) - start)
        pairs = (b[:-1] << 8 | b[1:])[:last]
        threes = pairs[:len(b) - 2] << 8 | b[2:][:len(pairs)]
        grams = np.concatenate([b[:last], pairs | 1 << 24, threes | 2 << 24])
        grams.sort()
        first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
        counted = grams[first].astype(np.int64), np.diff(np.append(first, len(grams)))
        if start:
            codes, at = np.unique(np.concatenate([total[0], counted[0]]), return_inverse=True)
            counted = codes, np.bincount(at, np.concatenate([total[1], counted[1]])).astype(np.int64)
        total = counted
    keep = total[0] != 32
    return total[0][keep], total[1][keep]


def most_frequent(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, ties by code."""
    if len(codes) > 2 * size:
        keep = counts >= np.partition(counts, len(counts) - size)[len(counts) - size]
        codes, counts = codes[keep], counts[keep]
    return codes[np.lexsort((codes, -counts))][:size]


def _labelled(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    """``lang`` and ``text`` of the documents that have both."""
    return docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """N-grams and their shares, equal n-grams added up."""
    codes, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return codes, np.bincount(at, np.concatenate([p[1] for p in parts]), len(codes))


def gram_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-grams of every language with their shares, summed over rows of ``lang`` and ``text``."""
    workers.enter("languages")
    # Each task adds up its documents, so that few rows are shuffled.
    found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
    for batch in batches:
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            codes, counts = gram_counts(text)
            parts = found.setdefault(lang, [])
            # Shares, so that a very long document weighs no more than another.
            parts.append((codes, counts / max(1, counts.sum())))
            if len(parts) == 500:
                parts[:] = [_summed(parts)]
    for lang, parts in found.items():
        codes, shares = _summed(parts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(shares)],
                                         names=["lang", "gram", "n"])


def learn_profiles(docs: DataFrame, size: int = 400, lang_col: str = "lang", text_col: str = "text") -> dict[str, list[int]]:
    """The profile of every language in ``lang_col``, from all its documents.

    Rows without language or text teach nothing.
    """
    known = _labelled(docs, lang_col, text_col)
    languages = sorted(r["lang"] for r in known.select("lang").distinct().collect())
    if not languages:
        return {}
    grams = (known.mapInArrow(gram_shares, "lang string, gram long, n double").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.round("n", 9).desc(), "gram"))
    profiles: dict[str, list[int]] = {lang: [] for lang in languages}
    for row in grams.withColumn("place", place).filter(F.col("place") <= size).orderBy("lang", "place").collect():
        profiles[row["lang"]].append(row["gram"])
    return profiles


class RankOrderModel:
    """Out-of-place distances to a set of profiles."""

    def __init__(self, profiles: dict[str, list[int]], size: int):
        self.languages, self.size = sorted(profiles), size
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
        # One row more for n-grams in no profile; a missing n-gram is a whole profile out of place.
        self.places = np.full((len(self.grams) + 1, len(self.languages)), -1, np.int64)
        for k, lang in enumerate(self.languages):
            self.places[np.searchsorted(self.grams, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def nearness(self, text: str | None) -> np.ndarray | None:
        """How near a text is to every profile, from 0 (no n-gram in common) to 1; none for a text without letters."""
        if not text or not len(self.grams) or not any(map(str.isalpha, text)):
            return None
        own = most_frequent(*gram_counts(text), self.size)
        if not len(own):
            return None
        at = np.searchsorted(self.grams, own)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != own] = len(self.grams)
        places = self.places[at]
        out = np.where(places < 0, self.size, np.abs(places - np.arange(len(own))[:, None])).sum(axis=0)
        return 1 - out / (self.size * len(own))

    def predict(self, text: str | None, least: float = 0.0) -> tuple[str, float]:
        """The nearest language and a confidence from 0 to 1: how much nearer it is than the next."""
        near = self.nearness(text)
        if near is None or near.max() < least:
            return UNKNOWN, 0.0
        best = int(near.argmax())
        return self.languages[best], float(near[best] / near.sum()) if near.sum() else 0.0


def usual_nearness(docs: DataFrame, profiles: dict[str, list[int]], size: int = 400, lang_col: str = "lang",
                   text_col: str = "text") -> float:
    """The nearness to their nearest profile that 99 % of all documents of known language reach, to four decimals."""
    model = RankOrderModel(profiles, size)

    @F.pandas_udf("double")
    def nearest(texts: pd.Series) -> pd.Series:
        workers.enter("languages")
        found = [model.nearness(t) for t in texts]
        return pd.Series([None if x is None else float(x.max()) for x in found], dtype="float64")

    near = _labelled(docs, lang_col, text_col).select(F.round(nearest("text"), 4).alias("near"))
    return near.filter(~F.isnan("near")).agg(F.percentile("near", F.lit(0.01))).first()[0] or 0.0


def identify(docs: DataFrame, profiles: dict[str, list[int]], size: int = 400, text_col: str = "text",
             least: float = 0.0) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` from every whole text.

    ``lang_pred`` is ``und`` with score 0 for a text that is null, has no letter
    or has a nearness below ``least`` to every profile.
    """
    model = RankOrderModel(profiles, size)

    @F.pandas_udf("lang_pred string, lang_score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        workers.enter("languages")
        return pd.DataFrame([model.predict(t, least) for t in texts], columns=["lang_pred", "lang_score"])

    found = docs.withColumn("_found", predict(F.col(text_col)))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "lang_score": F.col("_found.lang_score")}).drop("_found")
