"""Feature preparation pipelines, learners and the saved weighted ensemble.

Every member is a ``pyspark.ml`` ``PipelineModel`` that carries its own
fitted feature preparation, so scoring never refits anything on the rows it
scores. The ensemble is a list of members with weights plus a manifest,
written with Spark next to the members so any later job can load and score.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import FMRegressor, GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.functions.columns import FLOAT_TYPES, INTEGER_TYPES

MISSING_LEVEL = "__missing__"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def feature_columns(df: DataFrame, exclude: list[str]) -> dict[str, T.DataType]:
    """Usable feature columns: numbers, text, booleans and timestamps; nested types are refused."""
    out = {}
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        t = f.dataType
        if isinstance(t, (T.ArrayType, T.MapType, T.StructType)):
            raise TypeError(f"column {f.name} of type {t.simpleString()} cannot be a feature")
        out[f.name] = t
    if not out:
        raise ValueError("no usable feature column remains")
    return out


def _cells(columns: dict[str, T.DataType]) -> tuple[dict[str, str], dict[str, str]]:
    """SQL of each numeric and each text feature; missing values, NaN included, are null.

    A timestamp gives its parts in UTC, whatever the session's time zone is.
    """
    numeric, text = {}, {}
    for c, t in columns.items():
        qc = _q(c)
        if isinstance(t, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            at = f"to_utc_timestamp({qc}, current_timezone())" if isinstance(t, T.TimestampType) else qc
            for part, fn in (("year", "year"), ("month", "month"), ("day", "dayofmonth"), ("hour", "hour"),
                             ("weekday", "weekday")):
                numeric[f"{c}__{part}"] = f"CAST({fn}({at}) AS DOUBLE)"
        elif isinstance(t, FLOAT_TYPES + INTEGER_TYPES + (T.DecimalType,)):
            numeric[c] = f"nullif(CAST({qc} AS DOUBLE), DOUBLE('NaN'))"
        else:
            text[c] = f"CAST({qc} AS STRING)"
    return numeric, text


def tree_prep_stages(numeric: dict[str, str], text: dict[str, str], output: str = "features") -> list:
    """Tree feature preparation: datetime parts, NaN as missing, text codes, median imputation.

    Text and boolean columns become codes in sorted order (a missing value is
    a level of its own, an unseen one gets the extra code); numbers and
    datetime parts get the training median where missing. Codes are plain
    numbers to the learners, so a column may have any number of levels.
    """
    exprs = [f"{x} AS {_q(c + '__n')}" for c, x in numeric.items()]
    exprs += [f"coalesce({x}, '{MISSING_LEVEL}') AS {_q(c + '__s')}" for c, x in text.items()]
    stages = [SQLTransformer(statement="SELECT *, " + ", ".join(exprs) + " FROM __THIS__")]
    if text:
        stages.append(StringIndexer(inputCols=[c + "__s" for c in text], outputCols=[c + "__i" for c in text],
                                    stringOrderType="alphabetAsc", handleInvalid="keep"))
        # The sum is a new column without the list of levels, which would make learners split by sets of levels.
        codes = ", ".join(f"{_q(c + '__i')} + 0D AS {_q(c + '__c')}" for c in text)
        stages.append(SQLTransformer(statement=f"SELECT *, {codes} FROM __THIS__"))
    if numeric:
        stages.append(Imputer(inputCols=[c + "__n" for c in numeric], outputCols=[c + "__f" for c in numeric],
                              strategy="median"))
    stages.append(VectorAssembler(inputCols=[c + "__f" for c in numeric] + [c + "__c" for c in text],
                                  outputCol=output, handleInvalid="keep"))
    return stages


@contextmanager
def kept(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep rows that are read several times, in memory or on disk, unless they are kept already."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


class PreparedPipeline(Estimator):
    """Tree feature preparation and learner stages, fitted together into one ``PipelineModel``.

    Features with fewer than two distinct values in the training rows are
    dropped, missing ones not counted. Fitting fails if none is left. Each stage
    reads the training rows, so they are kept while the stages are fitted and
    not joined and de-duplicated again for each one.
    """

    def __init__(self, columns: dict[str, T.DataType], learner_stages: list):
        super().__init__()
        self.columns, self.learner_stages = columns, list(learner_stages)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        with kept(dataset):
            return self.fit_stages(dataset)

    def fit_stages(self, dataset: DataFrame) -> PipelineModel:
        """Fit on rows that are cheap to read again, and so are not kept here."""
        kinds = _cells(self.columns)
        cells = [(c, x) for kind in kinds for c, x in kind.items()]
        varies = dataset.agg(*[F.expr(f"coalesce(min({x}) < max({x}), false)").alias(str(i)) for i, (_, x) in enumerate(cells)]).first()
        useful = {c for (c, _), v in zip(cells, varies) if v}
        if not useful:
            raise ValueError("no feature column has two different values in the training rows")
        numeric, text = ({c: x for c, x in kind.items() if c in useful} for kind in kinds)
        return Pipeline(stages=tree_prep_stages(numeric, text) + self.learner_stages).fit(dataset)


def gbt(params: dict, max_rounds: int, seed: int = 42) -> GBTRegressor:
    """Boosted trees from a parameter map (learning rate, depth, leaf size, row and feature fractions, bins)."""
    est = GBTRegressor(maxIter=int(max_rounds), seed=seed, featuresCol="features", labelCol="label",
                       checkpointInterval=25)
    if "learning_rate" in params:
        est.setStepSize(float(params["learning_rate"]))
    if "max_depth" in params:
        est.setMaxDepth(int(params["max_depth"]))
    if "min_child_samples" in params:
        est.setMinInstancesPerNode(int(params["min_child_samples"]))
    if "subsample" in params:
        est.setSubsamplingRate(float(params["subsample"]))
    if "colsample" in params:
        est.setFeatureSubsetStrategy(str(round(float(params["colsample"]), 4)))
    if "border_count" in params:
        est.setMaxBins(int(params["border_count"]))
    return est


def base_regressor(seed: int = 42, num_trees: int = 20, max_depth: int = 10, weight_col: str | None = None):
    """The untuned default learner: a random forest."""
    rf = RandomForestRegressor(numTrees=num_trees, maxDepth=max_depth, seed=seed, featuresCol="features",
                               labelCol="label")
    if weight_col:
        rf.setWeightCol(weight_col)
    return rf


def network_stages(params: dict, seed: int = 42) -> list:
    """The cross-validated family: scaled features into a factorization machine regressor."""
    return [StandardScaler(inputCol="features", outputCol="features_scaled", withMean=True, withStd=True),
            FMRegressor(featuresCol="features_scaled", labelCol="label", seed=seed,
                        factorSize=int(params.get("n_d", 8)), stepSize=float(params.get("lr", 0.01)),
                        regParam=float(params.get("weight_decay", 1e-4)), maxIter=int(params.get("epochs", 30)),
                        solver="adamW")]


def pipeline(columns: dict[str, T.DataType], learner_stages: list) -> PreparedPipeline:
    return PreparedPipeline(columns, learner_stages)


def predict(model: PipelineModel, df: DataFrame, out_col: str = "prediction") -> DataFrame:
    """The input rows with one added prediction column; the model's work columns are dropped."""
    cols = [c for c in df.columns if c != out_col]
    scored = model.transform(df.drop(out_col) if out_col in df.columns else df)
    return scored.select(*[F.col(_q(c)) for c in cols], F.col("prediction").alias(out_col))


class WeightedEnsemble:
    """Members (each a fitted pipeline) whose predictions are summed with weights.

    ``unscale`` optionally maps a member to ``(mean, std)``: that member
    predicts a standardised label and is turned back before blending.
    """

    def __init__(self, members: list[tuple[str, PipelineModel, float]],
                 unscale: dict[str, tuple[float, float]] | None = None, inputs: dict | None = None):
        if not members:
            raise ValueError("an ensemble needs at least one member")
        self.members = members
        self.unscale = unscale or {}
        self.inputs = inputs or {}

    @property
    def weights(self) -> dict[str, float]:
        return {name: w for name, _, w in self.members}

    def transform(self, df: DataFrame, out_col: str = "prediction", keep_members: bool = False) -> DataFrame:
        out = df
        for name, model, _ in self.members:
            out = predict(model, out, f"p__{name}")
            if name in self.unscale:
                mean, std = self.unscale[name]
                out = out.withColumn(f"p__{name}", F.col(f"p__{name}") * F.lit(std) + F.lit(mean))
        blended = None
        for name, _, w in self.members:
            term = F.lit(float(w)) * F.col(f"p__{name}")
            blended = term if blended is None else blended + term
        out = out.withColumn(out_col, blended)
        if not keep_members:
            out = out.drop(*[f"p__{name}" for name, _, _ in self.members])
        return out

    def save(self, spark: SparkSession, path: str) -> None:
        """Write every member and a manifest of names, weights and scalers (JSON, via Spark)."""
        for name, model, _ in self.members:
            model.write().overwrite().save(f"{path}/members/{name}")
        rows = [(name, float(w), json.dumps(self.unscale.get(name))) for name, _, w in self.members]
        (spark.createDataFrame(rows, "member string, weight double, unscale string")
         .coalesce(1).write.mode("overwrite").json(f"{path}/manifest"))
        schema = T.StructType([T.StructField(n, t) for n, t in self.inputs.items()])
        (spark.createDataFrame([(schema.json(),)], "input_schema string")
         .coalesce(1).write.mode("overwrite").json(f"{path}/inputs"))

    @staticmethod
    def manifest(spark: SparkSession, path: str) -> list[tuple[str, float, tuple | None]]:
        rows = spark.read.schema("member string, weight double, unscale string").json(f"{path}/manifest").collect()
        out = []
        for r in sorted(rows, key=lambda r: r.member):
            un = json.loads(r.unscale) if r.unscale else None
            out.append((r.member, r.weight, tuple(un) if un else None))
        return out

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WeightedEnsemble":
        entries = cls.manifest(spark, path)
        members = [(name, PipelineModel.load(f"{path}/members/{name}"), w) for name, w, _ in entries]
        unscale = {name: un for name, _, un in entries if un}
        text = spark.read.schema("input_schema string").json(f"{path}/inputs").first()["input_schema"]
        inputs = {f.name: f.dataType for f in T.StructType.fromJson(json.loads(text)).fields}
        return cls(members, unscale, inputs)
