"""Language identification by naive Bayes over hashed character sequences.

Training counts how often each hashed run of one to four characters occurs per language.
The matrix of log-probabilities (languages x buckets, a fixed size whatever the corpus) is
broadcast, and each text's score per language is the sum over all of its runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.words import mix

BUCKETS = 1 << 15
LONGEST_RUN = 4
#: Characters worked on at once, so that memory doesn't follow the length of a text.
BLOCK_CHARS = 1 << 18
UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and the log-probability of each bucket under each of them."""

    languages: list[str]
    log_probabilities: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language of a whole text and its posterior probability."""
        if not self.languages or not text or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        scores = np.zeros(len(self.languages))
        for buckets in character_runs(text):
            scores += self.log_probabilities[buckets].sum(axis=0, dtype=np.float64)
        best = int(np.argmax(scores))
        return self.languages[best], float(1 / np.exp(scores - scores[best]).sum())


def character_runs(text: str) -> Iterator[np.ndarray]:
    """Buckets of all runs of one to LONGEST_RUN characters, in blocks.

    Letters are lower-cased, all other ASCII characters count as a space.
    """
    for at in range(0, len(text), BLOCK_CHARS):
        block = text[at:at + BLOCK_CHARS + LONGEST_RUN - 1].lower()
        codes = np.frombuffer(f" {block} ".encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
        codes[(codes < 97) | ((codes > 122) & (codes < 128))] = 32
        values, runs = np.zeros(len(codes), np.uint64), []
        for length in range(1, min(LONGEST_RUN, len(codes)) + 1):
            values = mix(values[:len(codes) - length + 1] + codes[length - 1:])
            runs.append((values % np.uint64(BUCKETS)).astype(np.int32))
        yield np.concatenate(runs)


def train_language_model(docs: DataFrame, text_column: str = "text", label_column: str = "lang") -> LanguageModel:
    """Learn from every row of ``docs`` with a text and a label; rows lacking either are left out."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                total = totals.setdefault(label, np.zeros(BUCKETS, np.int64))
                for buckets in character_runs(text):
                    total += np.bincount(buckets, minlength=BUCKETS)
        for label, total in totals.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"label": label, "bucket": seen, "n": total[seen]})

    rows = docs.select(F.col(text_column).alias("text"), F.col(label_column).cast("string").alias("label")).dropna()
    counts = (rows.mapInPandas(count, "label string, bucket int, n long")
              .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas())  # languages x BUCKETS at most
    languages = sorted(counts["label"].unique())
    table = np.full((BUCKETS, len(languages)), 0.5)
    np.add.at(table, (counts["bucket"].to_numpy(), np.searchsorted(languages, counts["label"])), counts["n"].to_numpy())
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def _predicted(docs: DataFrame, model: LanguageModel, text_column: str) -> DataFrame:
    """``docs`` with ``_language``: the predicted language and its score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(text) for text in texts], columns=["lang_pred", "score"])

    return docs.withColumn("_language", predict(F.col(text_column)))


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), replacing columns of these names.

    A null text or one without a letter is ``und`` with score 0.
    """
    found = _predicted(docs, model, text_column)
    return found.withColumns({"lang_pred": F.col("_language.lang_pred"),
                              "score": F.col("_language.score")}).drop("_language")


def keep_languages(docs: DataFrame, model: LanguageModel, languages: list[str] | None = None, least_score: float = 0.5,
                   text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` predicted to be in one of ``languages``, or in any; columns unchanged.

    Predictions under ``least_score`` don't count. Texts that are null or have no letter go.
    """
    wanted = [name for name in languages or model.languages if name != UNDETERMINED]
    found = _predicted(docs, model, text_column)
    return found.where(F.col("_language.lang_pred").isin(wanted) & (F.col("_language.score") >= least_score)).drop("_language")
