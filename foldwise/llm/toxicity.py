"""Toxicity scores by a bidirectional gated recurrent network with attention pooling, in numpy.

The network reads windows of words. A word comes as two inputs: the evidence of
the word itself and that of its characters, each a log ratio of how many toxic
and other documents of the labelled sample have it. So a changed or unseen form
of an abusive word still counts by its stem. A text's score is that of its
highest window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.language_id import _chars, _grams, held_out_fold, letter_words
from foldwise.llm.words import Run, runs

#: Labelled documents of each kind that are learned from, as drawn by a hash of their id.
SAMPLE = 1500
#: Words of a window. One begins at each word of a text that so many follow.
WINDOW = 32
#: Windows that the network reads at a time.
PIECE = 4096
#: Character n-grams, a space on either side of the word included.
GRAMS = (4, 5)
#: Units in each direction.
UNITS = 6
EPOCHS, BATCH, RATE = 25, 128, 0.02
#: Documents that the overall share of toxic ones counts for in each log ratio, and the least ratio that is kept.
PRIOR, LEAST = 4.0, 1.5


def _parts(run: Run) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of a run, which one each word is, and the n-grams of the distinct words with whose they are."""
    word, at, which = np.unique(run.hashes(run.start, run.end), return_index=True, return_inverse=True)
    chars = _chars(run)
    grams = [_grams(run, chars, run.start[at], run.end[at], n) for n in GRAMS]
    return word, which, np.concatenate([g for g, _ in grams]), np.concatenate([w for _, w in grams]), run.first


class Evidence:
    """Log ratios of words and of character n-grams that toxic documents have more often than others."""

    def __init__(self, texts: list[bytes], toxic: np.ndarray):
        seen: list[list[np.ndarray]] = [[], []]
        for t in texts:
            word, _, gram, _, _ = _parts(Run([t]))
            seen[0].append(word)
            seen[1].append(np.unique(gram))
        share = (toxic.sum() + 1) / (len(toxic) + 2)
        self.tables = []
        for own in seen:
            flat = np.concatenate(own) if own else np.zeros(0, np.uint64)
            label = np.repeat(toxic, [len(x) for x in own])
            part, which = np.unique(flat, return_inverse=True)
            bad, good = np.bincount(which[label], minlength=len(part)), np.bincount(which[~label], minlength=len(part))
            ratio = np.log((bad + PRIOR * share) / (good + PRIOR * (1 - share)) * (1 - share) / share)
            some = (ratio >= LEAST) & (bad >= 3)
            self.tables.append((part[some], ratio[some].astype(np.float32)))

    def _value(self, k: int, part: np.ndarray) -> np.ndarray:
        own, ratio = self.tables[k]
        if not len(own):
            return np.zeros(len(part), np.float32)
        at = np.minimum(np.searchsorted(own, part), len(own) - 1)
        return np.where(own[at] == part, ratio[at], np.float32(0))

    def inputs(self, run: Run) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Two inputs for each distinct word (the last row is for no word), which one each word is, and texts' first words."""
        word, which, gram, of, first = _parts(run)
        out = np.zeros((len(word) + 1, 2), np.float32)
        out[:-1, 0] = self._value(0, word)
        value = self._value(1, gram)
        hit = np.flatnonzero(value)
        np.maximum.at(out[:, 1], of[hit], value[hit])
        return out / 4, which, first


class Windows:
    """All windows of a run's texts: where each begins and ends, how many words with evidence it has, and texts' first windows."""

    def __init__(self, evidence: np.ndarray, which: np.ndarray, first: np.ndarray):
        count = np.maximum(np.diff(first) - WINDOW, 0) + 1
        self.first = np.cumsum(count) - count
        text = np.repeat(np.arange(len(count)), count)
        self.start = first[text] + np.arange(len(text)) - self.first[text]
        self.end = np.minimum(self.start + WINDOW, first[text + 1])
        self.which, self.none = np.append(which, len(evidence) - 1), len(evidence) - 1
        before = np.concatenate([[0], np.cumsum((evidence != 0).any(1)[which])])
        self.known = before[self.end] - before[self.start]

    def words(self, some: np.ndarray) -> np.ndarray:
        """Words of some windows; short ones are filled up with the one that stands for no word."""
        at = self.start[some, None] + np.arange(WINDOW)
        inside = at < self.end[some, None]
        return np.where(inside, self.which[np.where(inside, at, 0)], self.none)


def text_odds(network: "Network", evidence: np.ndarray, which: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Log odds of each text's highest window.

    Windows without any evidence look alike to the network, so it reads one of them for all.
    """
    own = Windows(evidence, which, first)
    odds = np.repeat(network.forward(evidence, np.full((1, WINDOW), own.none)), len(own.start))
    some = np.flatnonzero(own.known)
    for k in range(0, len(some), PIECE):
        odds[some[k:k + PIECE]] = network.forward(evidence, own.words(some[k:k + PIECE]))
    return np.maximum.reduceat(odds, own.first)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) + np.float32(0.5) * np.tanh(np.float32(0.5) * x)


class Network:
    """Two gated recurrent layers, one for each direction, attention over their states, and one output."""

    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed)
        u = UNITS
        shapes = {"in0": (2, 3 * u), "in1": (2, 3 * u), "state0": (u, 3 * u), "state1": (u, 3 * u), "bias0": (3 * u,), "bias1": (3 * u,),
                  "look": (2 * u,), "out": (2 * u,), "level": (1,)}
        self.p = {k: (draw.normal(0, 0.4, s) if not k.startswith(("bias", "level")) else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}

    def forward(self, inputs: np.ndarray, words: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Log odds of each window; `keep` gets what `train` needs."""
        u, p, n = UNITS, self.p, len(words)
        states = np.empty((WINDOW, n, 2 * u), np.float32)
        for d in (0, 1):
            given = inputs @ p[f"in{d}"] + p[f"bias{d}"]
            h = np.zeros((n, u), np.float32)
            for t in range(WINDOW)[::-1 if d else 1]:
                x, s = given[words[:, t]], h @ p[f"state{d}"]
                gates = _sigmoid(x[:, :2 * u] + s[:, :2 * u])
                new = np.tanh(x[:, 2 * u:] + gates[:, u:] * s[:, 2 * u:])
                if keep is not None:
                    keep.append((d, t, h, gates, new, s[:, 2 * u:]))
                h = new + gates[:, :u] * (h - new)
                states[t, :, d * u:(d + 1) * u] = h
        look = states @ p["look"]
        look = np.exp(look - look.max(0))
        look /= look.sum(0)
        pooled = np.einsum("tn,tnu->nu", look, states)
        if keep is not None:
            keep.append((states, look, pooled))
        return pooled @ p["out"] + p["level"]

    def gradients(self, inputs: np.ndarray, words: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy."""
        u, p, keep = UNITS, self.p, []
        error = (_sigmoid(self.forward(inputs, words, keep)) - toxic) / np.float32(len(words))
        states, look, pooled = keep.pop()
        g = {k: np.zeros_like(v) for k, v in p.items()}
        g["out"], g["level"] = pooled.T @ error, error.sum(keepdims=True)
        to_pool = error[:, None] * p["out"]
        along = np.einsum("tnu,nu->tn", states, to_pool)
        to_look = look * (along - (look * along).sum(0))
        g["look"] = np.einsum("tn,tnu->u", to_look, states)
        to_states = look[:, :, None] * to_pool + to_look[:, :, None] * p["look"]
        back = {0: 0.0, 1: 0.0}
        for d, t, h, gates, new, s in reversed(keep):
            update, reset = gates[:, :u], gates[:, u:]
            to_h = to_states[t, :, d * u:(d + 1) * u] + back[d]
            to_new = to_h * (1 - update) * (1 - new * new)
            to_gates = np.concatenate([to_h * (h - new) * update * (1 - update), to_new * s * reset * (1 - reset)], axis=1)
            to_state = np.concatenate([to_gates, to_new * reset], axis=1)
            to_given = np.concatenate([to_gates, to_new], axis=1)
            g[f"state{d}"] += h.T @ to_state
            g[f"in{d}"] += inputs[words[:, t]].T @ to_given
            g[f"bias{d}"] += to_given.sum(0)
            back[d] = to_h * update + to_state @ p[f"state{d}"].T
        return g

    def train(self, inputs: np.ndarray, words: np.ndarray, toxic: np.ndarray, seed: int = 4) -> None:
        draw, step = np.random.default_rng(seed), 0
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for _ in range(EPOCHS):
            order = draw.permutation(len(words))
            for k in range(0, len(order), BATCH):
                some, step = order[k:k + BATCH], step + 1
                for name, grad in self.gradients(inputs, words[some], toxic[some]).items():
                    first[name] = 0.9 * first[name] + 0.1 * grad
                    second[name] = 0.99 * second[name] + 0.01 * grad * grad
                    change = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
                    self.p[name] = (self.p[name] - RATE * change).astype(np.float32)


def learn_toxicity(texts: list[bytes], toxic: np.ndarray) -> tuple[Evidence, Network]:
    """Learn from texts of letter words. Each half's windows are read with the evidence of the other half.

    Of each text a window with most evidence is learned from, as it decides the
    score. Many windows hold the same words with evidence; one is drawn, so that
    the network meets these words at any place.
    """
    network, draw = Network(), np.random.default_rng(5)
    half = np.arange(len(texts)) % 2 == 0
    inputs, words, labels, size = [], [], [], 0
    for own in (half, ~half):
        evidence = Evidence([t for t, o in zip(texts, own) if not o], toxic[~own])
        for t, label in zip([t for t, o in zip(texts, own) if o], toxic[own]):
            values, which, first = evidence.inputs(Run([t]))
            own_windows = Windows(values, which, first)
            total = np.concatenate([[0], np.cumsum(values.sum(1, dtype=np.float64)[which])])
            most = total[own_windows.end] - total[own_windows.start]
            best = own_windows.words(draw.choice(np.flatnonzero(most >= most.max() - 1e-6), 1))[0]
            inputs.append(values[best])
            words.append(np.arange(WINDOW) + size)
            labels.append(label)
            size += WINDOW
    if texts:
        network.train(np.concatenate(inputs), np.stack(words), np.array(labels, np.float32))
    return Evidence(texts, toxic), network


def toxicity_scores(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """doc_id and score (0 to 1) of every row of `docs`, learned from `labelled` (doc_id, toxic).

    Every window of the whole text is scored and the highest counts. Null and
    empty texts are scored as a window without words. Labelled rows with a null
    doc_id or label, and those without a document, are left out; without any, all
    scores are alike. Repeated rows give repeated results.
    """
    spark = docs.sparkSession
    labelled = labelled.where("doc_id is not null and toxic is not null").select("doc_id", (F.col("toxic") > 0).alias("toxic")) \
        .join(docs.select("doc_id"), "doc_id", "left_semi")  # labels of absent documents would use up the sample
    drawn = [labelled.where(kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for kind in ("toxic", "not toxic")]
    # At most 2 * SAMPLE rows, also as a broadcast.
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").toArrow().sort_by("doc_id")
    shared = spark.sparkContext.broadcast(learn_toxicity(letter_words(sample["text"].combine_chunks()), sample["toxic"].to_numpy().astype(bool)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        evidence, network = shared.value
        for batch in batches:
            best = [np.zeros(0)]
            for some in runs(letter_words(batch.column("text"))):
                best.append(_sigmoid(text_odds(network, *evidence.inputs(Run(some)))).astype(np.float64))
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.concatenate(best))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, tables_dir: str, reject: float = 0.7) -> DataFrame:
    """Score every document with a network that has seen labels of two of three folds."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    scores = toxicity_scores(docs, labels.where(~held_out_fold(3, 1)))
    return scores.select("doc_id", held_out_fold(3, 1).alias("held_out"), "score", (F.col("score") >= reject).cast("int").alias("predicted"))
