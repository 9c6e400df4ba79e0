"""Quality classifier by co-training on two views of a document.

One classifier reads the words of the text, the other the page: its source, language, length
and layout.  In every round each scores all unlabelled documents and labels those it is sure of, and
the other learns from these what its own words or properties tell, new ones included.  Tasks add
up how often each occurs, so that what reaches the driver doesn't grow with the corpus.  In the
end both are calibrated on labelled documents that neither was fitted to, and joined into one
chance that scores all documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import words
from basketlens.llm.quality_rules import features, slab_counts
from basketlens.session import ship_package

#: Labelled documents that the classifiers are fitted to, at most.
LABELLED_ROWS = 12_000
ROUNDS, SURE, LEAST_SURE = 3, 0.97, 16
#: A slot counts from so many documents on, if their labels are off the average by more than chance.
LEAST_DOCUMENTS = 4
TEXT_SLOTS, PAGE_SLOTS, STEPS = 1 << 20, 1 << 12, 24
#: Slots whose counts travel together, and tasks whose counts are added up first.
BLOCK_SLOTS, TASKS_AT_ONCE = 1 << 12, 256


@dataclass
class Rows:
    """Documents as sets of slots: document ``i`` has ``slots[offsets[i]:offsets[i + 1]]``."""

    slots: np.ndarray
    offsets: np.ndarray

    def take(self, picked: np.ndarray) -> Rows:
        sizes = np.diff(self.offsets)[picked]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        return Rows(self.slots[np.repeat(self.offsets[picked] - offsets[:-1], sizes) + np.arange(offsets[-1])], offsets)

    def only(self, wanted: np.ndarray, slots: int) -> Rows:
        """The same documents with the ``wanted`` slots alone, numbered by their place in it."""
        place = np.full(slots, -1)
        place[wanted] = np.arange(len(wanted))
        places = place[self.slots]
        return Rows(places[places >= 0], np.concatenate([[0], np.cumsum(places >= 0)])[self.offsets])

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(weights[self.slots])])[self.offsets])


def telling_slots(rows: Rows, good: np.ndarray, slots: int) -> np.ndarray:
    """Slots whose documents are good, or bad, more often than chance explains.

    A rare word counts if nearly all of its documents are bad, as with insults in the less
    frequent languages; words without a bearing on the label would only fit noise.
    """
    share, sizes = good.mean(), np.diff(rows.offsets)
    documents = np.bincount(rows.slots, minlength=slots)
    off = np.bincount(rows.slots, np.repeat(good, sizes), slots) - share * documents
    enough = documents >= LEAST_DOCUMENTS
    deviations = np.sqrt(2 * np.log(max(2, enough.sum())))  # the most to expect by chance among so many slots
    return np.flatnonzero(enough & (np.abs(off) >= deviations * np.sqrt(documents * share * (1 - share))))


def fit_linear(rows: Rows, good: np.ndarray, slots: int, telling: np.ndarray, steps: int = 1500, batch: int = 256, pull: float = 1e-4) -> np.ndarray:
    """Logistic regression on the ``telling`` slots by Adam; the last weight is the constant."""
    rows, telling = rows.only(telling, slots), np.append(telling, slots)
    weights, first, second = (np.zeros(len(telling)) for _ in range(3))
    rng, step = np.random.default_rng(5), 0
    while step < steps:
        order = rng.permutation(len(good))
        for at in range(0, len(order), batch):
            picked = order[at:at + batch]
            part = rows.take(picked)
            off = 1 / (1 + np.exp(-(part.sums(weights) + weights[-1]))) - good[picked]
            slope = np.bincount(part.slots, np.repeat(off, np.diff(part.offsets)), len(telling)) / len(picked) + pull * weights
            slope[-1] = off.mean()
            step += 1
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
            weights -= 0.02 * (1.02 - min(1, step / steps)) * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    result = np.zeros(slots + 1)
    result[telling] = weights
    return result


def sure_bounds(odds: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """The scores up to which, and from which on, a share of ``SURE`` of these documents is bad,
    or good.  A view that is blind to some faults never gets that sure of good documents, and
    then calls none good."""
    bounds = []
    for label, side in ((0.0, -odds), (1.0, odds)):
        order = np.argsort(-side, kind="stable")
        right = np.cumsum(good[order] == label) / np.arange(1, len(order) + 1)
        tied = np.append(side[order[1:]] == side[order[:-1]], False)[:len(order)]  # equal scores are sure together or not at all
        enough = np.flatnonzero((right >= SURE) & (np.arange(1, len(order) + 1) >= LEAST_SURE) & ~tied)
        bounds.append(odds[order[enough[-1]]] if len(enough) else np.inf if label else -np.inf)
    return bounds[0], bounds[1]


def taught_weights(counts: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """What the other view's sure labels tell about each slot, as log-odds towards good.

    ``counts`` holds the documents with each slot: all, those surely bad and those surely good;
    ``documents`` the same for the whole corpus.  Only slots count whose share of sure documents
    is off the average by more than chance.
    """
    weights, everywhere = np.zeros(counts.shape[1] + 1), counts[0]
    enough = everywhere >= LEAST_DOCUMENTS
    deviations = np.sqrt(2 * np.log(max(2, enough.sum())))
    for sign, own, total in ((-1, counts[1], documents[1]), (1, counts[2], documents[2])):
        share = total / max(1, documents[0])
        if 0 < share < 1:
            told = enough & (own - share * everywhere >= deviations * np.sqrt(everywhere * share * (1 - share)))
            ratio = (own + share) / (everywhere - own + 1 - share) * (1 - share) / share
            weights[:-1][told] += sign * np.log(ratio[told])
    return weights


def fit_dense(inputs: np.ndarray, good: np.ndarray, passes: int = 30) -> np.ndarray:
    """Logistic regression of a few inputs by Newton's method, with a weak pull to zero."""
    full = np.column_stack([inputs, np.ones(len(inputs))])
    weights = np.zeros(full.shape[1])
    for _ in range(passes):
        chance = 1 / (1 + np.exp(-np.clip(full @ weights, -30, 30)))
        bend = (full * (chance * (1 - chance))[:, None]).T @ full + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(bend, full.T @ (good - chance) - 0.1 * weights)
    return weights


@dataclass
class CoTrained:
    """Of each view (text, page): the weights fitted to given labels, those taught by the other
    view, and how to join the two; the layout's bin edges; and how to join the views."""

    fitted: list[np.ndarray]
    taught: list[np.ndarray]
    calibration: list[np.ndarray]
    edges: list[np.ndarray]
    joint: np.ndarray
    bounds: list[tuple[float, float]]

    def views(self, text: Rows, layout: np.ndarray, named: np.ndarray) -> list[Rows]:
        return [text, page_rows(layout, named, self.edges)]

    def inputs(self, view: int, rows: Rows) -> np.ndarray:
        return np.column_stack([np.clip(rows.sums(w[view]) + w[view][-1], -20, 20) for w in (self.fitted, self.taught)])

    def odds(self, view: int, rows: Rows) -> np.ndarray:
        return self.inputs(view, rows) @ self.calibration[view][:2] + self.calibration[view][2]

    def calibrate(self, held: list[Rows], good: np.ndarray) -> None:
        """Fit to held-out documents how far each view is to be trusted, and when it is sure."""
        for view, rows in enumerate(held):
            inputs = self.inputs(view, rows)
            weights = fit_dense(inputs, good)
            if weights[1] <= 0:  # nothing of use was taught
                weights = np.insert(fit_dense(inputs[:, :1], good), 1, 0.0)
            self.calibration[view] = weights
            self.bounds[view] = sure_bounds(self.odds(view, rows), good)
        odds = np.column_stack([self.odds(view, rows) for view, rows in enumerate(held)])
        self.joint = fit_dense(np.column_stack([odds, odds.min(axis=1)]), good)

    def chances(self, text: Rows, layout: np.ndarray, named: np.ndarray) -> np.ndarray:
        """Chance to be good by text, by page, and by both."""
        odds = [self.odds(view, rows) for view, rows in enumerate(self.views(text, layout, named))]
        both = np.column_stack([*odds, np.minimum(*odds), np.ones(len(odds[0]))]) @ self.joint
        return 1 / (1 + np.exp(-np.clip(np.stack([*odds, both], axis=1), -30, 30)))


def page_rows(layout: np.ndarray, named: np.ndarray, edges: list[np.ndarray]) -> Rows:
    """Slots for the bin of each layout figure and the hash of each named property."""
    bins = [i * STEPS + np.searchsorted(edge, column) for i, (edge, column) in enumerate(zip(edges, layout.T, strict=True))]
    slots = np.column_stack([*bins, len(edges) * STEPS + named % (PAGE_SLOTS - len(edges) * STEPS)])
    return Rows(slots.ravel().astype(np.int64), np.arange(len(layout) + 1) * slots.shape[1])


def view_columns(batch: pa.RecordBatch) -> tuple[Rows, np.ndarray]:
    """The text view and the layout figures of a batch's whole texts."""
    slots, sizes, layout = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((0, 9))]
    for _, _, slab in words.slabs(batch["text"]):
        layout.append(features(slab_counts(slab)))
    for _, _, slab in words.slabs(batch["text"], words.NOT_ALPHANUMERIC, fold_case=True):
        counts = np.diff(slab.offsets)
        keys = np.unique(np.repeat(np.arange(len(counts)), counts) * TEXT_SLOTS + (slab.hashes % np.uint64(TEXT_SLOTS)).astype(np.int64))
        slots.append(keys % TEXT_SLOTS)
        sizes.append(np.bincount(keys // TEXT_SLOTS, minlength=len(counts)))
    return Rows(np.concatenate(slots), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])), np.concatenate(layout)


def fit_views(text: Rows, layout: np.ndarray, named: np.ndarray, good: np.ndarray) -> tuple[CoTrained, list[Rows], np.ndarray]:
    """Both views fitted to three quarters of the labelled documents; the last quarter and its labels."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, STEPS)[1:-1])) for column in layout.T]
    held, slots = np.arange(len(good))[::4], (TEXT_SLOTS, PAGE_SLOTS)
    fitted = np.delete(np.arange(len(good)), np.s_[::4])
    views = [text, page_rows(layout, named, edges)]
    weights = []
    for view, size in zip(views, slots, strict=True):
        rows = view.take(fitted)
        weights.append(fit_linear(rows, good[fitted], size, telling_slots(rows, good[fitted], size)))
    model = CoTrained(weights, [np.zeros(size + 1) for size in slots], [np.zeros(3)] * 2, edges, np.zeros(4), [(-np.inf, np.inf)] * 2)
    return model, [view.take(held) for view in views], good[held]


def _added_up(parts: pa.Table) -> pa.Table:
    counts = sum(np.frombuffer(zlib.decompress(part.as_py()), np.int64) for part in parts["counts"])
    return pa.table({"view": parts["view"][:1], "block": parts["block"][:1], "counts": pa.array([zlib.compress(counts.tobytes(), 1)])})


def sure_counts(docs: DataFrame, model: CoTrained) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each view: documents with each of its slots, and documents altogether, as all, surely
    bad and surely good ones by the other view."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    sizes = (TEXT_SLOTS, PAGE_SLOTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, task = [np.zeros((3, size + BLOCK_SLOTS), np.int64) for size in sizes], 0
        for batch in batches:
            text, layout = view_columns(batch)
            task = batch["task"][0].as_py() if batch.num_rows else task
            views = shared.value.views(text, layout, _named(batch))
            for view, rows in enumerate(views):
                odds, (bad, good) = shared.value.odds(1 - view, views[1 - view]), shared.value.bounds[1 - view]
                for row, picked in enumerate((np.ones(len(odds), bool), odds <= bad, odds >= good)):
                    counts[view][row, :sizes[view]] += np.bincount(rows.take(np.flatnonzero(picked)).slots, minlength=sizes[view])
                    counts[view][row, sizes[view]] += picked.sum()  # the first place after the slots counts documents
        packed = [(view, at // BLOCK_SLOTS, task // TASKS_AT_ONCE, zlib.compress(of[:, at:at + BLOCK_SLOTS].tobytes(), 1))
                  for view, of in enumerate(counts) for at in range(0, of.shape[1], BLOCK_SLOTS)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*packed, strict=True)], ["view", "block", "tasks", "counts"])

    kind = "view long, block long, counts binary"
    sums = (docs.withColumn("task", F.spark_partition_id()).mapInArrow(count, "view long, block long, tasks long, counts binary")
            .groupBy("view", "block", "tasks").applyInArrow(_added_up, kind).groupBy("view", "block").applyInArrow(_added_up, kind)
            .orderBy("view", "block").collect())
    found = []
    for view, size in enumerate(sizes):
        blocks = [np.frombuffer(zlib.decompress(r["counts"]), np.int64).reshape(3, -1) for r in sums if r["view"] == view]
        counts = np.concatenate(blocks, axis=1) if blocks else np.zeros((3, size + 1), np.int64)
        found.append((counts[:, :size], counts[:, size]))
    return found


def _selected(docs: DataFrame, id_column: str, text_column: str, page_columns: list[str]) -> DataFrame:
    named = F.array(*(F.pmod(F.xxhash64(F.lit(i), F.col(c).cast("string")), F.lit(1 << 20)) for i, c in enumerate(page_columns)))
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), named.alias("named"))


def _named(batch: pa.RecordBatch) -> np.ndarray:
    return batch["named"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def fit_classifier(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> CoTrained | None:
    """Co-train on ``doc_id, text, named`` rows: at most ``labelled_rows`` of the labelled ones and
    all others.  None unless both classes have labels."""
    good = labels.dropna().groupBy("doc_id").agg(F.min("good").cast("double").alias("good"))
    chosen = F.broadcast(good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows))
    sample = docs.join(chosen, "doc_id")

    def views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, layout = view_columns(batch)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["good"], batch["named"], pa.ListArray.from_arrays(pa.array(text.offsets, pa.int32()), pa.array(text.slots, pa.int32())),
                 pa.FixedSizeListArray.from_arrays(pa.array(layout.ravel()), layout.shape[1]).cast(pa.list_(pa.float64()))],
                ["doc_id", "good", "named", "slots", "layout"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    table = sample.mapInArrow(views, f"doc_id {kind}, good double, named array<long>, slots array<int>, layout array<double>").toArrow()
    good_of = table["good"].to_numpy()
    if len(set(good_of)) < 2:
        return None
    order = np.argsort(table["doc_id"].to_numpy(), kind="stable")  # the fit doesn't depend on the order of tasks
    table = table.take(pa.array(order)).combine_chunks()
    slots = table["slots"].combine_chunks()
    text = Rows(slots.flatten().to_numpy().astype(np.int64), np.concatenate([[0], np.cumsum(slots.value_lengths().to_numpy())]))
    wide = [table[c].combine_chunks().flatten().to_numpy().reshape(len(table), -1) for c in ("layout", "named")]
    model, held, good_of_held = fit_views(text, *wide, table["good"].to_numpy())
    model.calibrate(held, good_of_held)
    others = docs.join(chosen, "doc_id", "left_anti")
    for _ in range(ROUNDS - 1):
        model.taught = [taught_weights(*counts) for counts in sure_counts(others, model)]
        model.calibrate(held, good_of_held)
    return model


def classify_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     page_columns: tuple[str, ...] = ("source", "lang"), least_chance: float = 0.5) -> DataFrame:
    """``doc_id, text_chance, page_chance, good_chance, kept`` for every document.

    ``labels`` has ``doc_id, good``; the fit uses at most ``LABELLED_ROWS`` of them and all
    other documents as unlabelled ones.  Whole texts are scored.  Only documents
    with less than ``least_chance`` to be good are turned away.  Null texts count as empty,
    null properties as a value of their own; repeated rows are scored each.  Unless there are
    labels of both classes, the chances are null and everything is kept.
    """
    ship_package(docs.sparkSession)
    rows = _selected(docs, id_column, text_column, list(page_columns))
    model = fit_classifier(rows, labels)
    if model is None:
        return rows.select("doc_id", *(F.lit(None).cast("double").alias(c) for c in ("text_chance", "page_chance", "good_chance")), F.lit(True).alias("kept"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, layout = view_columns(batch)
            chances = shared.value.chances(text, layout, _named(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, chances.T)], ["doc_id", "text_chance", "page_chance", "good_chance"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return (rows.mapInArrow(score, f"doc_id {kind}, text_chance double, page_chance double, good_chance double")
            .withColumn("kept", F.col("good_chance") >= least_chance))


def training_labels(labels: DataFrame) -> DataFrame:
    """A document is good to train on if it was judged of high quality and not toxic."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int").alias("good"))


def classified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its chance to be good training text."""
    labels = training_labels(spark.read.parquet(f"{data_dir}/labels.parquet"))
    return classify_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), labels)
