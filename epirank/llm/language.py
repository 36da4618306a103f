"""Language identification by sparse logistic regression on character n-grams.

A text is its letters in lower case, with everything else as one space; its
features are n-grams of one to three characters, hashed, as TF-IDF.  The
inverse document frequencies cover every labelled document.  The multinomial
model is trained by follow-the-regularised-leader with elastic-net penalties on
a bounded number of documents for each language, and a temperature fitted on
others of them turns its scores into probabilities.

Odd input: a null text or one without a letter is ``und`` with score 0, and so
is everything if no document is labelled.  Repeated rows and other columns
change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epirank.llm.common import python_ready
from epirank.sources.tables import read_table

UNDETERMINED = "und"
#: Places for hashed n-grams; the last one is the constant feature.
N_FEATURES = 1 << 16
LABEL = "struct<lang_pred:string,score:double>"


@cache
def letters() -> np.ndarray:
    """Which code points are letters."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngrams(text: str | None) -> np.ndarray:
    """Places of all n-grams of a text, repeats included; none without a letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le"), dtype=np.uint32)
    letter = letters()[codes]
    if not letter.any():
        return np.empty(0, dtype=np.uint32)
    codes = np.where(letter, codes, np.uint32(32))
    codes = codes[letter | np.append(True, letter[:-1])]  # one space for each gap
    hashed, out = np.zeros(len(codes), dtype=np.uint32), []
    for n in range(1, 4):
        if len(codes) < n:
            break
        hashed = (hashed[: len(codes) - n + 1] + codes[n - 1 :]) * np.uint32(0x9E3779B1)
        out.append((hashed ^ hashed >> np.uint32(15)) % np.uint32(N_FEATURES - 1))
        hashed = hashed ^ hashed >> np.uint32(13)
    return np.concatenate(out)


@dataclass
class LanguageModel:
    languages: list[str]
    #: Per n-gram and language: weight times inverse document frequency, for one per cent of the n-grams.
    weights: np.ndarray
    constant: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        grams = ngrams(text)
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        score = (100 * self.weights[grams].mean(axis=0) + self.constant) / self.temperature
        best = int(score.argmax())
        return self.languages[best], float(1 / np.exp(score - score[best]).sum())


def document_frequencies(labelled: DataFrame) -> np.ndarray:
    """In how many labelled documents each n-gram occurs; at the last place, all documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(N_FEATURES, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                there = np.zeros(N_FEATURES, dtype=bool)
                there[ngrams(text)] = True
                there[-1] = True
                n += there
        place = np.nonzero(n)[0]
        yield pd.DataFrame({"place": place, "n": n[place]})

    total = np.zeros(N_FEATURES)
    counts = labelled.select("text").mapInPandas(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    for row in counts.toLocalIterator():
        total[row.place] = row.n
    return total


def training_rows(labelled: DataFrame, rows_per_language: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """About ``rows_per_language`` documents of each language: label, n-grams, counts."""
    sizes = labelled.groupBy("lang").count().withColumn("share", F.lit(rows_per_language) / F.col("count"))
    # One row for each language, as many as the model has columns: small enough to broadcast.
    chosen = labelled.join(F.broadcast(sizes.select("lang", "share")), "lang").where(
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("training")), 1) < F.col("share") * 2.0**63
    )

    @F.pandas_udf("struct<place:binary,n:binary>")
    def features(texts: pd.Series) -> pd.DataFrame:
        found = [np.unique(ngrams(text), return_counts=True) for text in texts]
        return pd.DataFrame({
            "place": [place.astype(np.uint16).tobytes() for place, _ in found],
            "n": [n.astype(np.uint32).tobytes() for _, n in found],
        })

    rows = chosen.select("lang", "doc_id", features("text").alias("f")).collect()
    rows.sort(key=lambda r: (hash_order(r.doc_id), r.lang))
    return [(r.lang, np.frombuffer(r.f.place, np.uint16), np.frombuffer(r.f.n, np.uint32)) for r in rows if r.f.place]


def hash_order(doc_id: int | None) -> int:
    """A fixed shuffle of documents, so that training doesn't follow their ids."""
    return (doc_id or 0) * 0x9E3779B97F4A7C15 % 2**64


def train(
    rows: list[tuple[str, np.ndarray, np.ndarray]],
    frequencies: np.ndarray,
    passes: int = 3,
    rate: float = 0.5,
    lasso: float = 0.02,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit weights on four fifths of the rows and the temperature on the others."""
    idf = np.log((1 + frequencies[-1]) / (1 + frequencies)) + 1
    languages = sorted({lang for lang, _, _ in rows})
    z = np.zeros((N_FEATURES, len(languages)))
    squares = np.zeros_like(z)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - lasso, 0)
        return -shrunk / ((1 + np.sqrt(squares[at])) / rate + ridge)

    examples = [
        (np.append(place.astype(np.int64), N_FEATURES - 1),
         np.append(100 * n / n.sum() * idf[place], 1.0), languages.index(lang))
        for lang, place, n in rows
    ]
    for _ in range(passes):
        for k, (place, value, label) in enumerate(examples):
            if k % 5 == 0 and len(examples) >= 5:
                continue
            w = weights(place)
            score = value @ w
            gradient = np.exp(score - score.max())
            gradient /= gradient.sum()
            gradient[label] -= 1
            g = value[:, None] * gradient
            new = squares[place] + g * g
            z[place] += g - (np.sqrt(new) - np.sqrt(squares[place])) / rate * w
            squares[place] = new
    w = weights(slice(None))
    scores = np.array([value @ w[place] for place, value, _ in examples[::5]])
    label = np.array([label for _, _, label in examples[::5]])

    def loss(temperature: float) -> float:
        s = scores / temperature
        return float((np.logaddexp.reduce(s, axis=1) - s[np.arange(len(s)), label]).mean())

    temperature = min(np.geomspace(0.1, 100, 121), key=loss) if len(examples) >= 5 else 1.0
    return LanguageModel(languages, (w * idf[:, None]).astype(np.float32), w[-1], float(temperature))


def fit_language_model(labelled: DataFrame, rows_per_language: int = 400) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang`` of documents; a null ``lang`` is no label.

    The classifier sees about ``rows_per_language`` documents of each language.
    """
    python_ready(labelled.sparkSession)
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null")
    rows = training_rows(labelled, rows_per_language)
    if not rows:
        return LanguageModel([], np.zeros((N_FEATURES, 0)), np.zeros(0))
    return train(rows, document_frequencies(labelled))


def predictor(spark: SparkSession, model: LanguageModel):
    """A column function from a text to its ``lang_pred`` and ``score``."""
    shared: Broadcast = spark.sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(text) for text in texts], columns=["lang_pred", "score"])

    return F.pandas_udf(predict, LABEL)


def run_identify_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the four fifths that aren't held out."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    predict = predictor(spark, fit_language_model(documents.where(~held_out)))
    return documents.select("doc_id", held_out.alias("held_out"), predict("text").alias("p")).select(
        "doc_id", "held_out", "p.lang_pred", "p.score"
    )
