"""Toxicity severity by cumulative-link ordinal regression on words.

One weight per word is shared by all severity thresholds: the chance that a
text's grade exceeds k is sigmoid(weights . words - threshold_k).  Their sum is
the expected severity.  Labels say only toxic or not, so for fitting toxic rows
are graded 1 to 3 by how many toxic-leaning words they hold.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import read_text_table

GRADES = 3
#: Most labelled rows that the model is fitted on; they are those with the smallest id hash.
FIT_ROWS = 6000
_LETTERS_ONLY = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256)).lower()


#: Word beginnings of these byte lengths are features too: they catch the inflected forms of a stem.
STEMS = (4, 5, 6)


def words_of(text: str) -> list[bytes]:
    """The text's letter runs, A-Z lower-cased; signs and digits part words."""
    return text.encode("utf-8", "replace").translate(_LETTERS_ONLY).split()


def features_of(words) -> Counter:
    """Counts of whole words and, marked by a leading dash, of word beginnings."""
    counts = Counter()
    for word, n in Counter(words).items():
        counts[word] = n
        for length in STEMS:
            if len(word) > length:
                counts[b"-" + word[:length]] += n
    return counts


@dataclass
class SeverityModel:
    weights: dict[bytes, float]
    thresholds: np.ndarray
    cut: float = 0.5
    starts: set = field(default_factory=set)

    def exceed(self, text: str) -> np.ndarray:
        """The chances that the grade is above 0, 1, ..."""
        if not self.starts:
            self.starts = {w.lstrip(b"-")[:STEMS[0]] for w in self.weights} or {b""}
        starts, least = self.starts, STEMS[0]
        counts = features_of(w for w in words_of(text) if w[:least] in starts)
        counts = {w: n for w, n in counts.items() if w in self.weights}
        return _sigmoid(sum(self.weights[w] * np.log1p(n) for w, n in counts.items()) - self.thresholds)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_severity(texts: list[str], toxic: list[int], grades: int = GRADES, least_rows: int = 5,
                 least_z: float = 5.0, penalty: float = 1e-5, steps: int = 500) -> SeverityModel:
    """Fit on labelled texts; without rows of both labels every text gets grade 0.

    Near copies count once: of texts that share their three smallest feature hashes
    the first is used.  Words and word beginnings enter when their share differs between toxic and
    other rows by ``least_z`` standard errors and at least ``least_rows`` rows hold them.
    """
    seen, rows, labels = set(), [], []
    for text, label in zip(texts, toxic):
        counts = features_of(words_of(text))
        sketch = tuple(sorted(map(zlib.crc32, counts))[:3])
        if counts and (sketch, label) not in seen:
            seen.add((sketch, label))
            rows.append(counts)
            labels.append(int(label))
    label = np.array(labels, dtype=np.int64)
    bad, good = int(label.sum()), int(len(label) - label.sum())
    if not bad or not good:
        return SeverityModel({}, np.full(grades, 30.0))
    held = [Counter(), Counter()]
    for counts, kind in zip(rows, labels):
        held[kind].update(counts.keys())
    leaning = {}
    for word, n in (held[0] + held[1]).items():
        share = n / len(label)
        gap = held[1][word] / bad - held[0][word] / good
        if n >= least_rows and share < 1 and abs(gap) >= least_z * np.sqrt(share * (1 - share) * (1 / bad + 1 / good)):
            leaning[word] = gap
    vocabulary = {word: i for i, word in enumerate(sorted(leaning))}
    hits = np.array([sum(n for w, n in counts.items() if leaning.get(w, 0) > 0) for counts in rows])
    cuts = np.quantile(hits[label == 1], [i / grades for i in range(1, grades)])
    grade = np.where(label == 1, 1 + (hits[:, None] > cuts).sum(axis=1), 0)

    owner, word, value = [], [], []
    for i, counts in enumerate(rows):
        for w, n in counts.items():
            if w in vocabulary:
                owner.append(i), word.append(vocabulary[w]), value.append(np.log1p(n))
    owner, word, value = np.array(owner, np.int64), np.array(word, np.int64), np.array(value)
    above = (grade[:, None] > np.arange(grades)).astype(float)
    weights, thresholds = np.zeros(len(vocabulary)), np.linspace(1, 3, grades)
    state = [np.zeros(len(weights) + grades), np.zeros(len(weights) + grades)]
    for step in range(1, steps + 1):
        score = np.bincount(owner, value * weights[word], minlength=len(rows))
        miss = _sigmoid(score[:, None] - thresholds) - above
        slope = np.concatenate([np.bincount(word, value * miss.sum(axis=1)[owner], minlength=len(weights)) / len(rows)
                                + penalty * weights, -miss.mean(axis=0)])
        state = [0.9 * state[0] + 0.1 * slope, 0.99 * state[1] + 0.01 * slope ** 2]
        move = 0.1 * (state[0] / (1 - 0.9 ** step)) / (np.sqrt(state[1] / (1 - 0.99 ** step)) + 1e-8)
        weights, thresholds = weights - move[:-grades], np.maximum.accumulate(thresholds - move[-grades:])
    score = np.bincount(owner, value * weights[word], minlength=len(rows))
    return SeverityModel({w: float(weights[i]) for w, i in vocabulary.items()}, thresholds,
                         _best_cut(_sigmoid(score - thresholds[0]), label))


def _best_cut(chance: np.ndarray, label: np.ndarray) -> float:
    """The chance, at most 0.5, halfway through the gap that parts toxic rows from others best."""
    order = np.argsort(chance)
    chance, label = chance[order], label[order]
    wrong = np.cumsum(label) / label.sum() + 1 - np.cumsum(1 - label) / (1 - label).sum()
    wrong = np.where(chance[1:] > chance[:-1], wrong[:-1], 1.0)
    if not len(wrong) or wrong.min() >= 1:
        return 0.5
    at = int(np.argmin(wrong))
    return float(min(0.5, np.sqrt(chance[at] * chance[at + 1])))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> DataFrame:
    """(text, toxic) of at most ``rows`` labelled documents, chosen by id hash; null labels are left out."""
    chosen = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.coalesce("text", F.lit("")).alias("text"), "toxic")


def severity_column(spark: SparkSession, model: SeverityModel):
    """A column function: text to (severity, toxic_chance, grade)."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("severity double, toxic_chance double, grade int")
    def score(texts: pd.Series) -> pd.DataFrame:
        chances = np.array([shared.value.exceed(t or "") for t in texts]).reshape(len(texts), -1)
        return pd.DataFrame({"severity": chances.sum(axis=1), "toxic_chance": chances[:, 0],
                             "grade": np.maximum(chances[:, 0] >= shared.value.cut, (chances >= 0.5).sum(axis=1)).astype("int32")})

    return score


def fit_on_documents(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """Fit the severity model on the bounded labelled sample."""
    sample = labelled_sample(docs, labels).toPandas()
    return fit_severity(sample["text"].tolist(), sample["toxic"].tolist())


def grade_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs``: (doc_id, severity, toxic_chance, grade, toxic).

    A document is toxic when its grade is above 0: its chance of that exceeds the
    cut that parts the labelled rows best, one half at most.  Null and
    empty texts hold no words and are as clean as the thresholds say; repeated
    rows are graded alike; an empty table gives no rows; other columns are ignored.
    """
    score = severity_column(docs.sparkSession, fit_on_documents(docs, labels))
    return docs.select("doc_id", score("text").alias("s")).select(
        "doc_id", "s.severity", "s.toxic_chance", "s.grade", (F.col("s.grade") > 0).alias("toxic"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows graded above 0, all columns kept."""
    score = severity_column(docs.sparkSession, fit_on_documents(docs, labels))
    return docs.where(score("text")["grade"] == 0)


def document_severity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's expected severity and grade."""
    return grade_documents(read_text_table(spark, root, "documents"), read_text_table(spark, root, "labels"))
