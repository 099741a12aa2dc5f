"""Training jobs: early-stopped boosting, tuned boosters, bagging, fold and nested-CV ensembles.

Each job reads the stored folds, fits ``pyspark.ml`` pipelines on distributed
rows, and returns a small table of scores; models are saved under the shared
work root. Budgets (trials, folds, rounds, replicates) are parameters whose
defaults are the full protocol.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.columns import r2_aggregates, r2_from_aggregates
from foldwise.functions.ordering import rank_within
from foldwise.operators.logs import append_metrics
from foldwise.operators.sampling import holdout_frame, kfold_frame, multiplicities, shuffle_parts
from foldwise.plans import boosting
from foldwise.plans import models as md
from foldwise.plans.tuning import Budget, best_round, cv_predictions, draw_params, parallel, r2_of
from foldwise.session import work_path
from foldwise.sources import tables as tb

KEY = ["fold", "row_index"]
NUMERIC_SPACE = {"learning_rate": ("log", 0.01, 0.2), "max_depth": ("int", 3, 15),
                 "min_child_samples": ("int", 10, 100), "subsample": ("uniform", 0.5, 1.0),
                 "colsample": ("uniform", 0.5, 1.0)}
CATEGORICAL_SPACE = {"learning_rate": ("log", 0.01, 0.3), "max_depth": ("int", 4, 12),
                     "border_count": ("int", 32, 255)}
TREE_SPACES = {"catboost": CATEGORICAL_SPACE, "lightgbm": NUMERIC_SPACE}
NETWORK_SPACE = {"n_d": ("int", 8, 64), "lr": ("log", 1e-4, 0.1), "weight_decay": ("log", 1e-6, 1e-3)}
BAGGING_SPACE = {"n_bootstrap": ("int", 10, 20), "sample_frac": ("uniform", 0.6, 0.9)}


# ---------------------------------------------------------------------------
# Training rows
# ---------------------------------------------------------------------------

def rental_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct labelled training positions of the rental store, label ``count`` as ``label``."""
    rows = tb.labelled_rental(spark, tables_dir, "train")
    return rows.select("fold", "row_index", *tb.RENTAL_FEATURES, F.col("count").cast("double").alias("label"))


def house_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = tb.house_listings(spark, tables_dir).filter(
        (F.col("split") == "train") & F.col(tb.HOUSE_LABEL).isNotNull())
    return df.select("fold", "row_index", *tb.HOUSE_FEATURES, F.col(tb.HOUSE_LABEL).alias("label"))


def material_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = tb.material_samples(spark, tables_dir)
    return df.withColumnRenamed(tb.MATERIAL_LABEL, "label").withColumn("label", F.col("label").cast("double"))


def _features_of(df: DataFrame) -> dict:
    return md.feature_columns(df, ["fold", "split", "row_index", "label", "cv_fold", "part", "multiplicity"])


def _prepare(train: DataFrame, *others: DataFrame) -> tuple[PipelineModel, list[DataFrame]]:
    """Fit the tree preparation on ``train`` and apply it to it and to ``others`` (persisted)."""
    prep = md.pipeline(_features_of(train), []).fit(train)
    outs = []
    for df in (train,) + others:
        keep = [c for c in ("fold", "split", "row_index", "label", "cv_fold", "part") if c in df.columns]
        outs.append(prep.transform(df).select(*keep, "features").persist(StorageLevel.MEMORY_AND_DISK))
    return prep, outs


# ---------------------------------------------------------------------------
# Boosting with early stopping
# ---------------------------------------------------------------------------

def early_stopped_boosting(spark: SparkSession, tables_dir: str, max_rounds: int = 1000, patience: int = 100,
                           params: dict | None = None, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Boosted trees grown round by round on rental rows, stopped ``patience`` rounds after the best
    holdout loss, then refitted on all rows with the best round count. Returns the loss curve."""
    params = params or {"learning_rate": 0.3, "max_depth": 5}
    rows = rental_training_rows(spark, tables_dir)
    split = holdout_frame(rows, KEY, 0.10, seed)
    train, valid = split.filter(F.col("part") == "train"), split.filter(F.col("part") == "holdout")
    _, (xt, xv) = _prepare(train, valid)
    curve = boosting.holdout_curve(xt, xv, params, max_rounds, patience, seed)
    best, _ = best_round(curve, patience)
    out_dir = out_dir or work_path(spark, "early-stopped-boosting")
    final = md.pipeline(_features_of(rows), [boosting.Booster(params, best, seed)]).fit(rows)
    final.write().save(f"{out_dir}/model")
    curve_df = spark.createDataFrame([(i + 1, float(v), i + 1 == best) for i, v in enumerate(curve)],
                                     "round int, valid_l2 double, is_best boolean")
    curve_df.coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/loss_curve")
    xt.unpersist()
    xv.unpersist()
    return spark.read.parquet(f"{out_dir}/loss_curve")


# ---------------------------------------------------------------------------
# Tuned boosters
# ---------------------------------------------------------------------------

def _dealt(rows: DataFrame) -> DataFrame:
    """The rows in equal shares for all cores, however many files they are stored in."""
    return rows.repartition(2 * rows.sparkSession.sparkContext.defaultParallelism, *KEY)


def tune_boosted(rows: DataFrame, spaces: dict[str, dict], budget: Budget, seed: int = 42) -> dict[str, tuple[list[tuple], dict, int, PipelineModel]]:
    """Seeded search of boosted-tree settings in each of `spaces`, by k-fold R² with early stopping.

    Preparation is fitted once on all rows, without their labels, and all
    spaces and the final models share the passes over the rows. `rows` are read
    several times, so they should be kept or stored. Gives, for each
    space, (trial_number, params, cv_r2, best_rounds) rows, the best parameters
    and their rounds (highest R², earliest trial on ties), and the model that is
    refitted with them on all rows.
    """
    if budget.k_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    k = budget.k_folds
    fold = shuffle_parts(rows, rows.columns, lambda n: [n * i // k for i in range(1, k)], seed, "kfold") + 1
    prep = md.pipeline(_features_of(rows), []).fit_stages(rows)
    search = boosting.Search(prep.transform(rows.withColumn("cv_fold", fold)), seed, k)
    drawn = {name: draw_params(space, budget.n_trials, seed) for name, space in spaces.items()}
    scores = iter(search.scores([p for own in drawn.values() for p in own], budget.max_rounds, budget.patience))
    out = {}
    for name, own in drawn.items():
        trials = [(t, params, *next(scores)) for t, params in enumerate(own)]
        _, best, _, rounds = max(trials, key=lambda r: (r[2], -r[0]))
        out[name] = trials, best, rounds, PipelineModel(stages=[*prep.stages, search.model(best, rounds)])
    return out


def fit_boosted(rows: DataFrame, settings: list[tuple[dict, int]], seed: int = 42) -> list[PipelineModel]:
    """A model with its own preparation for each of `settings` and its rounds; all share the passes over the (kept) rows."""
    prep = md.pipeline(_features_of(rows), []).fit_stages(rows)
    search = boosting.Search(prep.transform(rows), seed)
    return [PipelineModel(stages=[*prep.stages, search.model(*own)]) for own in settings]


def tune_gbt_numeric(spark: SparkSession, tables_dir: str, budget: Budget = Budget(), seed: int = 42,
                     out_dir: str | None = None) -> DataFrame:
    """Tune boosted trees on the rental training rows by k-fold R² with early stopping; refit the best."""
    with md.kept(rental_training_rows(spark, tables_dir)) as rows:
        trials, _, _, model = tune_boosted(rows, {"own": NUMERIC_SPACE}, budget, seed)["own"]
    out_dir = out_dir or work_path(spark, "tune-gbt-numeric")
    model.write().save(f"{out_dir}/model")
    df = spark.createDataFrame(trials, "trial_number int, params map<string,double>, cv_r2 double, best_rounds int")
    df.write.parquet(f"{out_dir}/trials")
    return spark.read.parquet(f"{out_dir}/trials")


def tune_gbt_categorical(spark: SparkSession, tables_dir: str, budget: Budget = Budget(), seed: int = 42,
                         out_dir: str | None = None) -> DataFrame:
    """Tune the second boosted-tree family (rate, depth, bins) on house listings; refit the best."""
    with md.kept(_dealt(house_training_rows(spark, tables_dir))) as rows:
        trials, _, _, model = tune_boosted(rows, {"own": CATEGORICAL_SPACE}, budget, seed)["own"]
    out_dir = out_dir or work_path(spark, "tune-gbt-categorical")
    model.write().save(f"{out_dir}/model")
    df = spark.createDataFrame([(t, p, r) for t, p, r, _ in trials],
                               "trial_number int, params map<string,double>, cv_r2 double")
    df.write.parquet(f"{out_dir}/trials")
    return spark.read.parquet(f"{out_dir}/trials")


def cross_validate_rows(rows: DataFrame, params: dict, k: int = 10, seed: int = 42, rounds: int = 30,
                        parallelism: int = 8) -> tuple[DataFrame, DataFrame]:
    """Per-fold R² of one parameter set and the out-of-fold predictions.

    Every fold's pipeline (preparation included) is fitted on the other folds
    only, so no validation row shapes the features it is scored with.
    """
    folded = kfold_frame(rows, KEY, k, seed).persist(StorageLevel.MEMORY_AND_DISK)
    est = md.pipeline(_features_of(folded), [md.gbt(params, rounds, seed)])
    preds, _ = cv_predictions(folded, est, k, parallelism)
    oof = preds.select("fold", "row_index", "cv_fold", "label", "prediction")
    agg = oof.groupBy("cv_fold").agg(*r2_aggregates("label", "prediction"))
    scores = agg.select("cv_fold", F.col("n").alias("n_valid"), r2_from_aggregates().alias("r2"))
    return scores, oof


def base_regressor(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """The untuned default regressor fitted on raw house-listing training columns; every test row predicted."""
    rows = house_training_rows(spark, tables_dir)
    model = md.pipeline(_features_of(rows), [md.base_regressor(seed)]).fit(rows)
    test = tb.house_listings(spark, tables_dir).filter(F.col("split") == "test")
    return md.predict(model, test).select("fold", "row_index", "prediction")


# ---------------------------------------------------------------------------
# Trees-only job: holdout, two tuned boosters, their blend, refit of the best
# ---------------------------------------------------------------------------

def train_tree_models_job(spark: SparkSession, tables_dir: str, budget: Budget = Budget(), seed: int = 42,
                          out_dir: str | None = None) -> tuple[DataFrame, str]:
    rows = _dealt(house_training_rows(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    part = shuffle_parts(rows, rows.columns, lambda n: [math.ceil(0.10 * n)], seed, "holdout")
    hold, train = rows.filter(part == 0), rows.filter(part == 1)
    fitted = {name: own for name, (_, *own) in tune_boosted(train, TREE_SPACES, budget, seed).items()}
    scored = hold
    for name, (_, _, m) in fitted.items():
        scored = md.predict(m, scored, f"p_{name}")
    scored = scored.withColumn("p_ensemble", 0.5 * F.col("p_catboost") + 0.5 * F.col("p_lightgbm"))
    agg = scored.agg(*[x for name in ("catboost", "lightgbm", "ensemble")
                       for x in r2_aggregates("label", f"p_{name}", name)]).first().asDict()
    scores = {}
    for name in ("catboost", "lightgbm", "ensemble"):
        sse, var, n = agg[name + "_sse"], agg[name + "_var"], agg[name + "n"]
        scores[name] = (1.0 if sse == 0 else 0.0) if agg[name + "_ymin"] == agg[name + "_ymax"] else 1 - sse / (var * n)
    order = ["catboost", "lightgbm", "ensemble"]
    chosen = max(order, key=lambda c: (scores[c], -order.index(c)))
    members = ["catboost", "lightgbm"] if chosen == "ensemble" else [chosen]
    final = [(m, model, 1.0 / len(members)) for m, model in zip(members, fit_boosted(rows, [fitted[m][:2] for m in members], seed))]
    out_dir = out_dir or work_path(spark, "tree-models")
    md.WeightedEnsemble(final, inputs=_features_of(rows)).save(spark, f"{out_dir}/model")
    result = spark.createDataFrame([(c, float(scores[c]), c == chosen) for c in order],
                                   "candidate string, val_r2 double, chosen boolean")
    result.write.parquet(f"{out_dir}/candidate_scores")
    rows.unpersist()
    return spark.read.parquet(f"{out_dir}/candidate_scores"), f"{out_dir}/model"


def train_tree_models(spark: SparkSession, tables_dir: str, budget: Budget = Budget(), seed: int = 42) -> DataFrame:
    """Trees-only job: 10% holdout, two tuned boosters and their blend scored, the best refitted and saved."""
    return train_tree_models_job(spark, tables_dir, budget, seed)[0]


def align_inputs(df: DataFrame, inputs: dict, keep: list[str] = ()) -> DataFrame:
    """Give rows exactly the model's input columns: missing ones as 0, extras dropped, order restored."""
    cols = [F.col(md._q(c)) for c in keep]
    for name, dtype in inputs.items():
        if name in df.columns:
            cols.append(F.col(md._q(name)).cast(dtype).alias(name))
        else:
            cols.append(F.lit(0).cast(dtype).alias(name))
    return df.select(*cols)


def evaluate_saved(spark: SparkSession, model_path: str, rows: DataFrame) -> DataFrame:
    """Load a saved ensemble, align the labelled rows to its inputs, score them and report R²."""
    model = md.WeightedEnsemble.load(spark, model_path)
    scored = model.transform(align_inputs(rows, model.inputs, keep=["label"]))
    agg = scored.agg(*r2_aggregates("label", "prediction"))
    return agg.select(F.col("n").alias("n_rows"), r2_from_aggregates().alias("r2"))


def evaluate_saved_model(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                         budget: Budget = Budget()) -> DataFrame:
    """R² of a model saved by the trees-only job on the labelled house-listing test rows of all folds."""
    if model_path is None:
        _, model_path = train_tree_models_job(spark, tables_dir, budget)
    test = tb.house_listings(spark, tables_dir).filter(
        (F.col("split") == "test") & F.col(tb.HOUSE_LABEL).isNotNull()).withColumnRenamed(tb.HOUSE_LABEL, "label")
    return evaluate_saved(spark, model_path, test)


# ---------------------------------------------------------------------------
# Bagging
# ---------------------------------------------------------------------------

def index_rows(rows: DataFrame) -> DataFrame:
    """A dense ordinal 0..n-1 over the rows in key order."""
    return rank_within(rows, [], [F.col(c) for c in KEY], rank_col="_ordinal")


def replicate_draws(indexed: DataFrame, n: int, replicates: list[int], fraction: float, seed: int) -> DataFrame:
    """Multiplicities ``(replicate, _ordinal, multiplicity)`` of seeded draws with replacement, for rows drawn at least once."""
    times = F.posexplode(multiplicities(F.col("_ordinal"), n, fraction, replicates, seed)).alias("_at", "multiplicity")
    numbers = F.array(*[F.lit(int(r)) for r in replicates])
    return indexed.select("_ordinal", times).filter("multiplicity > 0").select(
        F.get(numbers, F.col("_at")).alias("replicate"), "_ordinal", F.col("multiplicity").cast("double").alias("multiplicity"))


def bag(prepared: DataFrame, n: int, replicates: list[int], fraction: float, seed: int,
        parallelism: int = 8, num_trees: int = 10, max_depth: int = 10) -> tuple[list, DataFrame, DataFrame]:
    """Fit one member per replicate on its draws (multiplicity as weight) and predict its out-of-bag rows.

    ``prepared`` holds ``_ordinal``, ``fold``, ``row_index``, ``features`` and
    ``label``. Returns the fitted learners, the out-of-bag predictions
    ``(replicate, fold, row_index, label, prediction)`` and per-replicate
    out-of-bag counts.
    """
    drawn = prepared.withColumn("_times", multiplicities(F.col("_ordinal"), n, fraction, replicates, seed)).persist(StorageLevel.MEMORY_AND_DISK)

    def one(r):
        mine = drawn.withColumn("multiplicity", F.col("_times")[replicates.index(r)].cast("double"))
        train = mine.filter("multiplicity > 0")
        learner = md.base_regressor(seed + r, num_trees=num_trees, max_depth=max_depth,
                                    weight_col="multiplicity").fit(train)
        oob = mine.filter("multiplicity = 0")
        return learner, learner.transform(oob).select(
            F.lit(r).alias("replicate"), "fold", "row_index", "label", "prediction")

    fitted = parallel(one, replicates, parallelism)
    oob = fitted[0][1]
    for _, part in fitted[1:]:
        oob = oob.unionByName(part)
    oob = oob.persist(StorageLevel.MEMORY_AND_DISK)
    counts = oob.groupBy("replicate").agg(F.count(F.lit(1)).alias("n_oob"))
    oob.count()  # keeps the predictions before the rows go
    drawn.unpersist()
    return [f for f, _ in fitted], oob, counts


def running_oob_r2(oob: DataFrame, replicates: list[int]) -> DataFrame:
    """Per replicate r, R² of each row's mean out-of-bag prediction over replicates up to r.

    Each row's predictions form a short array (one per replicate), expanded
    once per replicate number: rows × replicates, never rows × rows.
    """
    per_row = oob.groupBy("fold", "row_index", "label").agg(
        F.collect_list(F.struct("replicate", "prediction")).alias("_p"))
    grid = per_row.select("label", "_p", F.explode(F.array(*[F.lit(int(r)) for r in replicates])).alias("replicate"))
    upto = F.filter("_p", lambda x: x["replicate"] <= F.col("replicate"))
    mean = F.aggregate(upto, F.lit(0.0), lambda a, x: a + x["prediction"]) / F.size(upto)
    scored = grid.withColumn("_k", F.size(upto)).filter(F.col("_k") > 0).withColumn("mean_pred", mean)
    agg = scored.groupBy("replicate").agg(*r2_aggregates("label", "mean_pred"))
    return agg.select("replicate", r2_from_aggregates().alias("oob_r2"))


def _prepared_rental(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, PipelineModel, DataFrame, int]:
    return _prepared_rental_rows(rental_training_rows(spark, tables_dir))


def _prepared_rental_rows(rows: DataFrame) -> tuple[DataFrame, PipelineModel, DataFrame, int]:
    """Fitted preparation, prepared rows with a dense ordinal (persisted) and their count."""
    prep, (x,) = _prepare(rows)
    indexed = index_rows(x).persist(StorageLevel.MEMORY_AND_DISK)
    n = indexed.count()
    x.unpersist()
    return rows, prep, indexed, n


def bagging_members(prep: PipelineModel, learners: list, replicates: list[int]) -> list[tuple]:
    """Bagging members as full pipelines (shared fitted preparation + one learner), equally weighted."""
    w = 1.0 / len(learners)
    return [(f"replicate_{r:02d}", PipelineModel(stages=list(prep.stages) + [learner]), w)
            for r, learner in zip(replicates, learners)]


def train_bagging(spark: SparkSession, tables_dir: str, n_replicates: int = 30, fraction: float = 0.8,
                  seed: int = 42, parallelism: int = 8, out_dir: str | None = None) -> DataFrame:
    """One member per bootstrap replicate, the running out-of-bag R², and the saved mean ensemble.

    Draws are multiplicities used as sample weights, so no row is copied.
    Each replicate predicts only the rows it never drew; a row's out-of-bag
    score after replicate i averages its predictions from replicates 1..i.
    """
    rows, prep, indexed, n = _prepared_rental(spark, tables_dir)
    replicates = list(range(1, n_replicates + 1))
    learners, oob, counts = bag(indexed, n, replicates, fraction, seed, parallelism)
    curve = running_oob_r2(oob, replicates)
    m = int(math.floor(n * fraction))
    out_dir = out_dir or work_path(spark, "bagging")
    ensemble = md.WeightedEnsemble(bagging_members(prep, learners, replicates), inputs=_features_of(rows))
    ensemble.save(spark, f"{out_dir}/model")
    result = (counts.join(curve, on="replicate", how="inner")
              .select(F.col("replicate").cast("int").alias("replicate"), F.lit(m).cast("bigint").alias("n_drawn"),
                      "n_oob", "oob_r2"))
    result.write.parquet(f"{out_dir}/oob_curve")
    last = spark.read.parquet(f"{out_dir}/oob_curve").orderBy(F.col("replicate").desc()).first()
    append_metrics(spark.createDataFrame([("bagging", "bagging", "oob_r2", 0, float(last["oob_r2"]))],
                                         "run_id string, family string, tag string, step bigint, value double")
                   .unionByName(spark.read.parquet(f"{out_dir}/oob_curve").select(
                       F.lit("bagging").alias("run_id"), F.lit("bagging").alias("family"),
                       F.lit("oob_r2_iter").alias("tag"), F.col("replicate").cast("bigint").alias("step"),
                       F.col("oob_r2").alias("value"))), f"{out_dir}/run_metrics")
    oob.unpersist()
    indexed.unpersist()
    return spark.read.parquet(f"{out_dir}/oob_curve")


def _should_prune(curve: list[float], completed: list[list[float]], min_complete: int) -> int | None:
    """First 0-based step at which a running curve falls below the median of completed curves."""
    if len(completed) < min_complete:
        return None
    best = -math.inf
    for s, v in enumerate(curve):
        if v is not None and not math.isnan(v):
            best = max(best, v)
        at_s = sorted(c[s] for c in completed if len(c) > s and c[s] is not None and not math.isnan(c[s]))
        if not at_s or best == -math.inf:
            continue
        mid = len(at_s) // 2
        median = at_s[mid] if len(at_s) % 2 else (at_s[mid - 1] + at_s[mid]) / 2
        if best < median:
            return s
    return None


# ---------------------------------------------------------------------------
# One member per stored fold
# ---------------------------------------------------------------------------

def train_fold_ensemble(spark: SparkSession, tables_dir: str, seed: int = 42, parallelism: int = 8,
                        out_dir: str | None = None) -> DataFrame:
    """One member per stored material fold, scored on its own test split; the members' mean on all
    test splits. A fold whose fit fails is skipped and reported."""
    rows = material_rows(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    folds = sorted(r["fold"] for r in rows.select("fold").distinct().collect())
    columns = _features_of(rows)
    out_dir = out_dir or work_path(spark, "fold-ensemble")

    def one(k):
        train = rows.filter((F.col("fold") == k) & (F.col("split") == "train"))
        test = rows.filter((F.col("fold") == k) & (F.col("split") == "test"))
        n_train, n_test = train.count(), test.count()
        try:
            model = md.pipeline(columns, [md.base_regressor(seed)]).fit(train)
            _, r2 = r2_of(md.predict(model, test))
            return k, n_train, n_test, "ok", r2, model
        except Exception:
            return k, n_train, n_test, "failed", None, None

    results = parallel(one, folds, parallelism)
    ok = [(f"fold_{k:02d}", m) for k, _, _, status, _, m in results if status == "ok"]
    ensemble = md.WeightedEnsemble([(name, m, 1.0 / len(ok)) for name, m in ok], inputs=columns)
    ensemble.save(spark, f"{out_dir}/model")
    pooled_rows = rows.filter(F.col("split") == "test")
    pooled = ensemble.transform(pooled_rows).select("fold", "row_index", "label", "prediction")
    pooled.write.parquet(f"{out_dir}/pooled_predictions")
    pooled = spark.read.parquet(f"{out_dir}/pooled_predictions")
    (pooled.groupBy((F.floor((F.col("prediction") - F.col("label")) / 10) * 10).alias("bucket_low"))
     .agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{out_dir}/residual_histogram"))
    n_pooled, r2_pooled = r2_of(pooled)
    table = [(f"fold_{k}", int(nt), int(ns), st, r2) for k, nt, ns, st, r2, _ in results]
    table.append(("pooled", None, int(n_pooled), "ok", r2_pooled))
    rows.unpersist()
    return spark.createDataFrame(table, "scope string, n_train bigint, n_test bigint, status string, r2 double")


# ---------------------------------------------------------------------------
# Nested cross-validation of the network family
# ---------------------------------------------------------------------------

def _scaled(train: DataFrame, *others: DataFrame) -> tuple[float, float, list[DataFrame]]:
    st = train.agg(F.avg("label").alias("m"), F.stddev_pop("label").alias("s")).first()
    mean, std = float(st["m"]), float(st["s"] or 0.0)
    std = std if std != 0 else 1.0
    return mean, std, [d.withColumn("label", (F.col("label") - F.lit(mean)) / F.lit(std)) for d in (train,) + others]


def nested_cv_network(rows: DataFrame, k: int, n_trials: int, seed: int, parallelism: int, epochs: int = 30
                      ) -> list[tuple[int, int, int, float, PipelineModel, float, float]]:
    """Per CV fold: scale the label on the training part, tune on the validation part, refit, score.

    The refit of the best trial on the training part is its own seeded fit,
    so that fit is kept rather than repeated. Returns per fold (cv_fold,
    n_train, n_valid, r2 in original units, model, label mean, label
    deviation).
    """
    folded = kfold_frame(rows, KEY, k, seed).persist(StorageLevel.MEMORY_AND_DISK)
    columns = _features_of(folded)
    trials = [dict(p, epochs=epochs) for p in draw_params(NETWORK_SPACE, n_trials, seed)]

    def one(f):
        train = folded.filter(F.col("cv_fold") != f)
        valid = folded.filter(F.col("cv_fold") == f)
        mean, std, (tr_s, va_s) = _scaled(train, valid)
        scored = []
        for i, params in enumerate(trials):
            model = md.pipeline(columns, md.network_stages(params, seed)).fit(tr_s)
            scored.append(((r2_of(md.predict(model, va_s))[1] or -math.inf), -i, model))
        model = max(scored, key=lambda x: (x[0], x[1]))[2]
        back = md.predict(model, valid).withColumn("prediction", F.col("prediction") * std + mean)
        n_valid, r2 = r2_of(back)
        return f, train.count(), n_valid, r2, model, mean, std

    out = parallel(one, range(1, k + 1), parallelism)
    folded.unpersist()
    return out
