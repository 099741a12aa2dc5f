"""Neural networks for all folds and trials at once, trained by all tasks.

Each network has one hidden layer. In a step, every task adds up the gradients of
all networks over its own rows; Spark adds up the tasks' sums, and the driver
changes the weights. So the rows stay where they are, and only weights and
gradients travel, whose size doesn't depend on the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.columns import r2_aggregates, r2_from_aggregates
from foldwise.functions.sums import matrix, summed
from foldwise.operators.logs import append_metrics
from foldwise.operators.sampling import kfold_frame
from foldwise.plans import linear
from foldwise.plans import training as tr
from foldwise.plans.tuning import draw_params
from foldwise.session import work_path

#: Steps of a fit; each reads all rows.
STEPS = 40
#: Rows whose gradients are computed together, so that what they need fits a processor's cache.
PIECE = 256

MODEL_SCHEMA = ("cv_fold int, label_mean double, label_deviation double, features array<string>, columns array<string>, "
                "hidden int, weights array<double>")


@dataclass(frozen=True)
class Shape:
    """Networks side by side: the number of inputs, and of each network's hidden units."""

    inputs: int
    hidden: tuple[int, ...]

    def parts(self, flat: np.ndarray) -> list[np.ndarray]:
        """Views of one long array: weights and levels of the hidden units, and of the outputs."""
        n, units = self.inputs, sum(self.hidden)
        a, b, c, d = np.split(flat, np.cumsum([n * units, units, units]))
        return [a.reshape(n, units), b, c, d]

    def first_weights(self, seed: int) -> np.ndarray:
        draw, units = np.random.default_rng(seed), sum(self.hidden)
        return np.concatenate([draw.normal(0, self.inputs**-0.5, self.inputs * units), np.zeros(units),
                               draw.normal(0, 1, units) / np.sqrt(np.repeat(self.hidden, self.hidden)), np.zeros(len(self.hidden))])

    def _starts(self) -> np.ndarray:
        return np.cumsum([0, *self.hidden[:-1]])

    def predict(self, flat: np.ndarray, x: np.ndarray) -> np.ndarray:
        """A row's prediction by each network."""
        to_hidden, level, to_output, base = self.parts(flat)
        return np.add.reduceat(np.tanh(x @ to_hidden + level) * to_output, self._starts(), axis=1) + base

    def gradient(self, flat: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Sum over the rows of the gradient of half the squared error."""
        to_hidden, level, to_output, base = self.parts(flat)
        state = np.tanh(x @ to_hidden + level)
        error = np.add.reduceat(state * to_output, self._starts(), axis=1) + base - y[:, None]
        wide = np.repeat(error, self.hidden, axis=1)
        back = wide * to_output * (1 - state**2)
        return np.concatenate([(x.T @ back).ravel(), back.sum(0), (wide * state).sum(0), error.sum(0)])


def _batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in (b.slice(k, PIECE) for b in batches for k in range(0, b.num_rows, PIECE)):
        if batch.num_rows:
            yield batch.column(0).to_numpy(), matrix(batch.column(1), width), batch.column(2).to_numpy()


def train(rows: DataFrame, shape: Shape, scales: dict[int, tuple[int, float, float]], rates: list[float], decays: list[float],
          steps: int = STEPS, seed: int = 42) -> dict[int, np.ndarray]:
    """Weights for each fold, of one network for each rate, trained on the other folds.

    `rows` has cv_fold, x and label. `scales` has each fold's number of training
    rows and their label's mean and deviation, by which the label is standardised.
    """
    spark, weights = rows.sparkSession, {f: shape.first_weights(seed) for f in scales}
    each = lambda values: np.concatenate([np.tile(np.repeat(values, shape.hidden), shape.inputs), np.repeat(values, shape.hidden),
                                          np.repeat(values, shape.hidden), values])
    rate, decay = each(rates), each(decays)
    first, second = ({f: np.zeros_like(w) for f, w in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        shared = spark.sparkContext.broadcast({f: w.astype(np.float32) for f, w in weights.items()})

        def add_up(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            sums = {f: np.float64(0) for f in scales}  # sums of many rows need more digits than one piece's
            for fold, x, y in _batches(batches, shape.inputs):
                for f, (_, mean, deviation) in scales.items():
                    own = fold != f
                    sums[f] = sums[f] + shape.gradient(shared.value[f], x[own].astype(np.float32), ((y[own] - mean) / deviation).astype(np.float32))
            for f, total in sums.items():
                if isinstance(total, np.ndarray):
                    yield pa.record_batch([pa.array([f], pa.int64()), pa.array([total])], names=["grp", "products"])

        sums = summed(rows.select("cv_fold", "x", "label").mapInArrow(add_up, "grp long, products array<double>"))
        shared.unpersist()
        changed = {}
        for f, w in weights.items():
            slope = sums[f] / max(1, scales[f][0]) + decay * w
            first[f] = 0.9 * first[f] + 0.1 * slope
            second[f] = 0.99 * second[f] + 0.01 * slope**2
            changed[f] = w - rate * first[f] / (1 - 0.9**step) / (np.sqrt(second[f] / (1 - 0.99**step)) + 1e-8)
        weights = changed
    return weights


def held_out_errors(rows: DataFrame, shape: Shape, scales: dict[int, tuple], weights: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """For each fold, the sum of each network's squared errors on the fold's own rows, in standardised units."""
    shared = rows.sparkSession.sparkContext.broadcast(weights)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold, x, y in _batches(batches, shape.inputs):
            for f in np.unique(fold).tolist():
                own, (_, mean, deviation) = fold == f, scales[f]
                errors = shape.predict(shared.value[f], x[own]) - (y[own, None] - mean) / deviation
                yield pa.record_batch([pa.array([f], pa.int64()), pa.array([(errors**2).sum(0)])], names=["grp", "products"])

    return summed(rows.select("cv_fold", "x", "label").mapInArrow(add_up, "grp long, products array<double>"))


def predict_folds(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """`rows`, which have a cv_fold, with `prediction` in the label's units by the saved network of that fold."""
    models = {m["cv_fold"]: m for m in spark.read.schema(MODEL_SCHEMA).parquet(path).collect()}
    some = next(iter(models.values()))
    design = linear.Design(tuple(some["features"]), tuple(some["columns"]))
    own = {f: (Shape(len(design.columns), (m["hidden"],)), np.array(m["weights"]), m["label_mean"], m["label_deviation"]) for f, m in models.items()}

    @F.pandas_udf("double")
    def predict(fold, x):
        values, out = np.stack(x.to_numpy()), np.empty(len(x))
        for f in fold.unique():
            shape, weights, mean, deviation = own[f]
            mine = (fold == f).to_numpy()
            out[mine] = shape.predict(weights, values[mine])[:, 0] * deviation + mean
        return type(fold)(out)

    return rows.withColumn("prediction", predict("cv_fold", design.values()))


def train_nested_cv_network(spark: SparkSession, tables_dir: str, k: int = 10, n_trials: int = 20, steps: int = STEPS, seed: int = 42,
                            out_dir: str | None = None) -> DataFrame:
    """R² on each of `k` folds of the material training rows, by a network tuned for that fold.

    For each fold the label is standardised by its training rows, `n_trials`
    networks are trained on these, and the one with the least error on the fold
    is kept. A fit depends on its parameters and the seed alone, so the best
    trial's fit is the refit. Models and scores are saved under ``out_dir``.
    """
    out_dir = out_dir or work_path(spark, "nested-cv-network")
    stored = tr.material_rows(spark, tables_dir).where("split = 'train' and label is not null and not isnan(label)").drop("split")
    stored.write.parquet(f"{out_dir}/rows")  # read in every pass
    rows = kfold_frame(spark.read.parquet(f"{out_dir}/rows"), tr.KEY, k, seed)
    design = linear.fit_design(rows, tr._features_of(rows))
    rows.withColumn("x", design.values()).select(*tr.KEY, "cv_fold", "x", "label").write.parquet(f"{out_dir}/values")
    values = spark.read.parquet(f"{out_dir}/values")

    sizes = {r["cv_fold"]: r["n"] for r in values.groupBy("cv_fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    scales = {}
    for f in sorted(sizes):
        own = values.where(F.col("cv_fold") != f).agg(F.count(F.lit(1)), F.avg("label"), F.stddev_pop("label")).first()
        scales[f] = (own[0], own[1] or 0.0, own[2] or 1.0)
    trials = draw_params(tr.NETWORK_SPACE, n_trials, seed)
    shape = Shape(len(design.columns), tuple(int(p["n_d"]) for p in trials))
    weights = train(values, shape, scales, [p["lr"] for p in trials], [p["weight_decay"] for p in trials], steps, seed)
    errors = held_out_errors(values, shape, scales, weights)

    models, ends = [], np.cumsum([0, *shape.hidden])
    for f, (_, mean, deviation) in scales.items():
        best = int(np.argmin(np.nan_to_num(errors[f], nan=np.inf)))
        units = slice(ends[best], ends[best + 1])
        to_hidden, level, to_output, base = shape.parts(weights[f])
        own = np.concatenate([to_hidden[:, units].ravel(), level[units], to_output[units], base[best:best + 1]])
        models.append((f, float(mean), float(deviation), list(design.features), list(design.columns), shape.hidden[best], own.tolist()))
    spark.createDataFrame(models, MODEL_SCHEMA).coalesce(1).write.parquet(f"{out_dir}/model")
    scored = predict_folds(spark, f"{out_dir}/model", rows).groupBy("cv_fold").agg(*r2_aggregates("label", "prediction"))
    n = sum(sizes.values())
    scored.select("cv_fold", (F.lit(n) - F.col("n")).cast("bigint").alias("n_train"), F.col("n").alias("n_valid"), r2_from_aggregates().alias("r2")) \
        .write.parquet(f"{out_dir}/fold_scores")
    scores = spark.read.parquet(f"{out_dir}/fold_scores")
    line = lambda tag, value: (F.lit("network").alias("run_id"), F.lit("network").alias("family"), tag.alias("tag"), F.lit(0).cast("bigint").alias("step"),
                               value.alias("value"))
    append_metrics(scores.select(*line(F.format_string("fold_%d/final_val_r2", "cv_fold"), F.col("r2")))
                   .unionByName(scores.agg(F.avg("r2").alias("r2")).select(*line(F.lit("mean_cv_r2"), F.col("r2"))))
                   .unionByName(scores.agg(F.stddev_pop("r2").alias("r2")).select(*line(F.lit("std_cv_r2"), F.col("r2")))), f"{out_dir}/run_metrics")
    return scores
