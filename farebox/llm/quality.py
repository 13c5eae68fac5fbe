"""A quality score from how well a text compresses with good and with bad examples.

Two Zstandard dictionaries are built, one from texts labelled good and one
from texts labelled bad.  A text is compressed with either; the difference
of the two sizes, per byte of text, says which examples it resembles, and a
logistic curve fitted on other labelled texts turns it into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.batches import map_batches, once_per_worker, texts_of

WINDOW = 2048  # characters taken from a text for the dictionaries; bytes compressed at a time
DICTIONARY_BYTES = 1 << 16
LEVEL = 3
STEADY_BYTES = 256  # keeps the difference of very short texts near zero


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the logistic curve over the difference."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float

    def probability(self, difference: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * difference + self.intercept, -500, 500))))


class DictionaryPair:
    """Compressors with the two dictionaries; one for each worker."""

    def __init__(self, good: bytes, bad: bytes):
        self.compressors = []
        for content in (good, bad):
            dictionary = zstandard.ZstdCompressionDict(content) if content else None
            if dictionary:
                dictionary.precompute_compress(LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary))

    def difference(self, text: str) -> float:
        """Bytes saved by the good dictionary over the bad one, per byte of the whole text."""
        content = memoryview(text.encode())
        good, bad = (
            sum(len(c.compress(content[at : at + WINDOW])) for at in range(0, len(content), WINDOW))
            for c in self.compressors
        )
        return (bad - good) / (len(content) + STEADY_BYTES)


def build_dictionary(samples: list[str]) -> bytes:
    """A dictionary from samples; of very few samples, their text itself."""
    contents = [sample.encode() for sample in samples if sample]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, contents).as_bytes()
    except zstandard.ZstdError:
        return b"".join(contents)[-DICTIONARY_BYTES:]


def fit_curve(differences: np.ndarray, good: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the logistic curve, by Newton's method with a slight pull to zero."""
    scale = max(float(np.std(differences)), 1e-9) if len(differences) else 1.0
    x = np.column_stack([differences / scale, np.ones(len(differences))])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -500, 500)))
        gradient = x.T @ (weights * (good - p)) - 1e-2 * beta
        hessian = (x * (weights * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0] / scale), float(beta[1])


def differences(docs: DataFrame, good: bytes, bad: bytes, text: str = "text", name: str = "difference") -> DataFrame:
    """All columns of ``docs`` and the difference for each whole text; null counts as empty."""
    kept = [column for column in docs.columns if column != name]
    rows = docs.select(*kept, F.col(text).alias("_scored"))
    digest = f"{hash((good, bad))}"

    def start():
        pair = once_per_worker(DictionaryPair, digest, lambda: DictionaryPair(good, bad))

        def convert(batch):
            own = dict(zip(kept, batch.columns))
            return own | {name: [pair.difference(one) for one in texts_of(batch.columns[-1])]}

        return convert

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema)
    return map_batches(rows, start, f"{schema}, `{name}` double")


def fit_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
    per_class: int = 2000,
) -> QualityModel:
    """Fits on at most ``per_class`` labelled documents of either class.

    ``labels`` has the key and a label of 1 (good) or 0 (bad); other labels
    and repeated keys are ignored.  One half of the sample, chosen by a hash
    of the key, makes the dictionaries; the other half, weighted to the share
    that each class has among all labels, the curve.  Without any label of a
    class the score of all texts is the share of good ones, or one half.
    """
    known = labels.where(F.col(label).isin(0, 1)).dropDuplicates([key]).select(
        F.col(key).alias("sampled"), F.col(label).alias("good"), F.xxhash64(key).alias("order")
    )
    counts = dict(known.groupBy("good").count().collect())
    chosen = known.where("good = 1").orderBy("order", "sampled").limit(per_class).union(
        known.where("good = 0").orderBy("order", "sampled").limit(per_class)
    )
    rows = docs.select(F.col(key).alias("sampled"), F.coalesce(text, F.lit("")).alias("text")).join(
        F.broadcast(chosen), "sampled"  # at most 2 * per_class rows
    )
    for_curve = F.pmod("order", F.lit(2)) == 1
    start = F.pmod(F.xxhash64("order"), F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1)
    windows = rows.where(~for_curve).select("good", F.substring("text", (start + 1).cast("int"), F.lit(WINDOW)).alias("window"))
    samples = windows.orderBy("good", "window").collect()
    good, bad = (build_dictionary([row.window for row in samples if row.good == one]) for one in (1, 0))
    scored = differences(rows.where(for_curve), good, bad).select("good", "difference").orderBy("good", "difference").toPandas()
    labels_seen = scored["good"].to_numpy(dtype=float)
    share = {one: counts.get(one, 0) / max(1, (labels_seen == one).sum()) for one in (0, 1)}
    weights = np.array([share[int(one)] for one in labels_seen])
    if len(weights):
        weights *= len(weights) / weights.sum()
    slope, intercept = fit_curve(scored["difference"].to_numpy(), labels_seen, weights)
    return QualityModel(good, bad, slope, intercept)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", name: str = "score") -> DataFrame:
    """All columns of ``docs`` and the probability that the whole text is good.

    Null and empty texts get the probability of a text that resembles neither
    kind.  A column of the score's name is replaced.
    """
    scored = differences(docs.drop(name), model.good, model.bad, text, name)
    return scored.withColumn(name, 1 / (1 + F.exp(-(F.col(name) * model.slope + model.intercept))))
