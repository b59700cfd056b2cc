"""A quality classifier from two views of a document that teach each other.

One classifier sees the text's content (hashed runs of three bytes in lower case), the other what is
known about the page: language, source, length and layout. Both start from the same labelled
documents. In each round each view scores all unlabelled documents and labels those it is surest of,
of every kind of source and of both classes alike; the other view learns from them. At last both are
calibrated on labelled documents kept aside and combined.

At most LABELLED labelled documents are fitted on, those whose hashed id is lowest. Fitting runs in one
task, so that only the weights reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.llm.common import map_rows, stored

LABELLED = 3000
ROUNDS = 3
#: Calibrated probability from which a view hands on a label, and how many of its surest documents of
#: each class and kind of source it hands on in a round.
SURE, SUREST = 0.98, 10
CONTENT = 4096
KINDS = 16
#: Bytes of a text that are looked at in one go.
BLOCK = 1 << 20
PAGE = 7 + 2 * KINDS
FEATURES = "content binary, page binary"
#: The share of good labels; the views' weights, each with bias, scale and shift; how to combine them.
MODEL = "share double, content array<double>, page array<double>, combined array<double>"


def content_features(text: str) -> np.ndarray:
    """Share of each hashed run of three bytes."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    counts = np.zeros(CONTENT)
    for at in range(0, max(1, len(data) - 2), BLOCK):
        x = data[at : at + BLOCK + 2].astype(np.uint32)
        runs = (x[:-2] * np.uint32(0x9E3779B1) + x[1:-1] * np.uint32(0x85EBCA77) + x[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(20)
        counts += np.bincount(runs, minlength=CONTENT)
    return np.sqrt(counts / max(1.0, counts.sum())).astype(np.float32)


def page_features(text: str, lang: str | None, source: str | None) -> np.ndarray:
    """Layout in a few numbers, and language and source as one of KINDS classes each."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.bincount(data, minlength=256).astype(float)
    size, lines, spaces = max(1.0, counts.sum()), counts[10] + 1, counts[32] + counts[10] + 1
    letters = counts[65:91].sum() + counts[97:123].sum() + 1
    signs = counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum()
    layout = [np.log(size), np.log(lines), np.log(size / lines), np.log(size / spaces), counts[65:91].sum() / letters, counts[48:58].sum() / size, signs / size]
    kinds = np.zeros(2 * KINDS)
    kinds[crc32((lang or "").encode()) % KINDS] = 1
    kinds[KINDS + crc32((source or "").encode()) % KINDS] = 1
    return np.array([*layout, *kinds], np.float32)


def packed(features: np.ndarray) -> bytes:
    """Features without their zeros, which most are in `content_features`: a bit for each tells whether
    it is among the numbers that follow."""
    some = features != 0
    return np.packbits(some).tobytes() + features[some].tobytes()


def unpacked(rows: pa.ChunkedArray, width: int) -> np.ndarray:
    """The `packed` features of each row."""
    found, bits = np.zeros((len(rows), width), np.float32), -(-width // 8)
    for row, value in zip(found, rows, strict=True):
        data = np.frombuffer(value.as_buffer(), np.uint8)
        row[np.unpackbits(data[:bits], count=width).view(bool)] = np.frombuffer(data[bits:].tobytes(), np.float32)
    return found


@dataclass
class View:
    """A logistic regression on standardised features, with a calibrated score."""

    weights: np.ndarray
    bias: float
    scale: float = 1.0
    shift: float = 0.0

    def score(self, features: np.ndarray) -> np.ndarray:
        """Calibrated log odds of good quality."""
        return np.clip((features @ self.weights + self.bias) * self.scale + self.shift, -20, 20)


def _probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-score))


def fit_view(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2, steps: int = 200) -> View:
    """Accelerated gradient descent on the penalised log loss; both classes weigh the same. The features
    `x` are standardised in place, so memory holds them once."""
    mean, z = x.mean(0), x
    z -= mean
    deviation = np.sqrt(np.einsum("ij,ij->j", z, z) / len(z)) + 1e-3
    z /= deviation * x.shape[1] ** 0.5
    weight = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
    w, b = np.zeros(x.shape[1], np.float32), 0.0  # all in single precision: no second copy of the features
    ahead, ahead_b = w, b
    step = 4 / (float(np.einsum("ij,ij->i", z, z).max()) + 1 + 4 * penalty)
    for k in range(steps):
        wrong = (weight * (_probability(z @ ahead + ahead_b) - y)).astype(np.float32)
        new, new_b = ahead - step * (z.T @ wrong + penalty / x.shape[1] * ahead), ahead_b - step * float(wrong.sum())
        ahead, ahead_b = new + k / (k + 3) * (new - w), new_b + k / (k + 3) * (new_b - b)
        w, b = new, new_b
    w = (w / deviation / x.shape[1] ** 0.5).astype(float)
    return View(w, float(b - mean @ w))


def _calibrate(scores: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights (one per column, then a constant) that turn scores into log odds: Newton's method on
    the log loss, with targets drawn in a little so that perfect scores keep finite odds."""
    x = np.column_stack([scores, np.ones(len(y))])
    target = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = _probability(np.clip(x @ w, -20, 20))
        slope = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w))
        w = w - np.linalg.solve(slope, x.T @ (p - target) + 1e-2 * w)
    return w


@dataclass
class Model:
    """Both views, the weights that combine their scores, and the share of good labels."""

    content: View
    page: View
    combined: np.ndarray

    def probabilities(self, text: str | None, lang: str | None, source: str | None) -> tuple[float, float, float]:
        """Of good quality: by content, by page, and by both together."""
        one = self.content.score(content_features(text or ""))
        other = self.page.score(page_features(text or "", lang, source))
        both = np.clip(self.combined @ [one, other, 1.0], -20, 20)
        return float(_probability(one)), float(_probability(other)), float(_probability(both))


def _taught(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Features of the documents `chosen` (doc_id, quality, teacher) to learn from; `teacher` is the view
    that labelled them, or null. There are at most as many as the constants above allow."""

    def features(ids: list, quality: list, teacher: list, texts: list, langs: list, sources: list) -> Iterator[tuple]:
        for doc_id, label, view, text, lang, source in zip(ids, quality, teacher, texts, langs, sources, strict=True):
            yield doc_id, label, view, packed(content_features(text or "")), packed(page_features(text or "", lang, source))

    rows = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "teacher", "text", "lang", "source")
    return stored(map_rows(rows, features, f"doc_id bigint, quality int, teacher string, {FEATURES}"), "taught")


def _surest(docs: DataFrame, model: Model, known: DataFrame) -> DataFrame:
    """`doc_id, quality, teacher`: what each view is surest of among all documents but `known`."""

    def rows(ids: list, texts: list, langs: list, sources: list) -> Iterator[tuple]:
        for doc_id, text, lang, source in zip(ids, texts, langs, sources, strict=True):
            for teacher, p in zip(("content", "page"), model.probabilities(text, lang, source), strict=False):
                if max(p, 1 - p) >= SURE:
                    yield doc_id, int(p > 0.5), teacher, abs(p - 0.5), crc32((source or "").encode()) % KINDS

    sure = map_rows(docs, rows, "doc_id bigint, quality int, teacher string, certainty double, kind int").join(known, "doc_id", "left_anti")
    alike = Window.partitionBy("teacher", "quality", "kind").orderBy(F.desc("certainty"), F.xxhash64("doc_id"), "doc_id")
    return sure.withColumn("place", F.row_number().over(alike)).where(F.col("place") <= SUREST).select("doc_id", "quality", "teacher")


def _scores(view: View, rows: pa.ChunkedArray, width: int) -> np.ndarray:
    """Scores of `packed` features, of which a few are unpacked at a time."""
    return np.concatenate([view.score(unpacked(rows.slice(at, 256), width)) for at in range(0, len(rows), 256)])


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The MODEL of the `_taught` documents; without weights if the labels don't show both classes. Every
    fourth labelled document is kept aside for calibration."""
    held = list(batches)
    if not held:
        return
    rows = pa.Table.from_batches(held).sort_by([(name, "ascending") for name in ("doc_id", "content", "page")])
    del held
    known = rows.filter(pc.is_null(rows["teacher"]))
    y = known["quality"].to_numpy().astype(float)
    model = {"share": float(y.mean()) if len(y) else 1.0, "content": None, "page": None, "combined": None}
    if len(set(y)) == 2:
        aside = np.arange(len(y)) % 4 == 3
        if len(set(y[aside])) < 2 or len(set(y[~aside])) < 2:
            aside = np.zeros(len(y), bool)
        check = aside if aside.any() else ~aside
        scores = []
        for view, other, width in (("content", "page", CONTENT), ("page", "content", PAGE)):
            handed = rows.filter(pc.fill_null(pc.equal(rows["teacher"], other), False))
            learnt = pa.concat_tables([known.filter(pa.array(~aside)), handed])
            fitted = fit_view(unpacked(learnt[view], width), learnt["quality"].to_numpy().astype(float))
            checked = known.filter(pa.array(check))[view]
            fitted.scale, fitted.shift = _calibrate(_scores(fitted, checked, width)[:, None], y[check])
            scores.append(_scores(fitted, checked, width))
            model[view] = [*fitted.weights, fitted.bias, fitted.scale, fitted.shift]
        model["combined"] = _calibrate(np.column_stack(scores), y[check])
    numbers = pa.list_(pa.float64())
    schema = pa.schema([("share", pa.float64()), ("content", numbers), ("page", numbers), ("combined", numbers)])
    yield pa.RecordBatch.from_pylist([model], schema=schema)
    del rows, known
    pa.default_memory_pool().release_unused()  # this process goes on to other tasks


def co_train(docs: DataFrame, labels: DataFrame) -> tuple[Model | None, float]:
    """The model of `docs` (doc_id, text, lang, source), of which `labels` (doc_id, quality 0 or 1) covers
    some, and the share of good labels. No model when the labels don't show both classes."""
    docs = docs.select("doc_id", "text", "lang", "source").where("doc_id IS NOT NULL")
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    held = known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)
    taught, known = _taught(docs, held.withColumn("teacher", F.lit(None).cast("string"))), known.select("doc_id")
    for step in range(ROUNDS + 1):
        found = taught.repartition(1).mapInArrow(_learn, MODEL).first()
        if found is None or found.combined is None:
            return None, found.share if found else 1.0
        content, page = [View(np.array(view[:-3]), *view[-3:]) for view in (found.content, found.page)]
        model = Model(content, page, np.array(found.combined))
        if step < ROUNDS:
            more = stored(_surest(docs, model, known), "surest")
            if more.isEmpty():
                break
            taught, known = taught.union(_taught(docs, more)), known.union(more.select("doc_id"))
    return model, found.share


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`doc_id, text_score, page_score, score, kept` for every row of `docs` (doc_id, text, lang,
    source): the views' and the combined probability of good quality; kept from one half on.

    `labels` (doc_id, quality 0 or 1) covers some documents. When they don't show both classes there
    is nothing to learn: every score is the share of good labels (1 without any) and all are kept.
    A null text is empty; null languages and sources are a class of their own.
    """
    model, share = co_train(docs, labels)
    if model is None:
        share = F.lit(share)
        return docs.select("doc_id", share.alias("text_score"), share.alias("page_score"), share.alias("score"), F.lit(True).alias("kept"))

    def score(ids: list, texts: list, langs: list, sources: list) -> Iterator[tuple]:
        for doc_id, *known in zip(ids, texts, langs, sources, strict=True):
            found = model.probabilities(*known)
            yield doc_id, *found, found[-1] >= 0.5

    scored = docs.select("doc_id", "text", "lang", "source")
    return map_rows(scored, score, "doc_id bigint, text_score double, page_score double, score double, kept boolean")


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` that the classifier keeps, with the columns of `docs`. Each row is judged by
    itself, whether or not it has an id."""
    model, _ = co_train(docs, labels)
    if model is None:
        return docs

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):  # few whole texts at a time
                part = batch.slice(at, 64)
                views = zip(*(part.column(name).to_pylist() for name in ("text", "lang", "source")), strict=True)
                yield part.filter(pa.array([model.probabilities(*view)[-1] >= 0.5 for view in views], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
