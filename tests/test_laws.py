"""Laws and brute-force checks for results that no single SQL statement fixes."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from foldwise.functions.ordering import fill_forward_backward, rank_within
from foldwise.operators import features, profile, sampling
from foldwise.sources import tables as tb


def test_rank_within_matches_sort(spark):
    rows = [(g, i, float((i * 37) % 11)) for g in ("a", "b", "c") for i in range(50)] + [("hot", i, 1.0) for i in
                                                                                           range(400)]
    df = spark.createDataFrame(rows, "g string, k int, v double").repartition(7)
    got = rank_within(df, ["g"], [F.col("v"), F.col("k")], num_partitions=5).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "k", "v"])
    pdf["rank"] = pdf.sort_values(["v", "k"]).groupby("g").cumcount()
    merged = got.merge(pdf, on=["g", "k"], suffixes=("", "_ref"))
    assert len(merged) == len(rows)
    assert (merged["rank"] == merged["rank_ref"]).all()


def test_fill_forward_backward_matches_pandas(spark):
    # made-up series with a leading gap, an inner gap, a trailing gap and an all-missing column
    rows = [("f", i, v, None) for i, v in enumerate([None, None, 2.0, None, 5.0, None, None, 7.0, None])]
    rows += [("g", 10 + 3 * i, v, None) for i, v in enumerate([None, 1.0, None])]
    df = spark.createDataFrame(rows, "file string, pos long, x double, y double")
    got = fill_forward_backward(df, ["file"], "pos", ["x", "y"], bucket_width=2).toPandas().sort_values(["file", "pos"])
    pdf = pd.DataFrame(rows, columns=["file", "pos", "x", "y"]).sort_values(["file", "pos"])
    for c in ("x", "y"):
        pdf[c] = pdf.groupby("file")[c].transform(lambda s: s.ffill().bfill()).fillna(0.0)
    assert got["x"].tolist() == pdf["x"].tolist()
    assert got["y"].tolist() == [0.0] * len(rows)


def test_holdout_split_size_and_reproducibility(spark, mid_dir):
    a = sampling.holdout_split(spark, mid_dir).toPandas()
    n = len(a)
    assert (a["part"] == "holdout").sum() == math.ceil(0.10 * n)
    assert not a.duplicated(["fold", "row_index"]).any()
    rows = sampling.labelled_train_positions(spark, mid_dir).repartition(3)
    b = sampling.holdout_frame(rows, ["fold", "row_index"], 0.10, 42).toPandas()
    key = ["fold", "row_index"]
    assert a.sort_values(key).reset_index(drop=True).equals(b[key + ["part"]].sort_values(key).reset_index(drop=True))


def test_kfold_sizes_differ_by_at_most_one(spark, small_dir):
    got = sampling.kfold_assign(spark, small_dir).toPandas()
    sizes = got.groupby("cv_fold").size()
    assert sorted(sizes.index) == list(range(1, 11))
    assert sizes.max() - sizes.min() <= 1
    assert not got.duplicated(["fold", "row_index"]).any()


def test_bootstrap_multiplicities_and_oob_partition(spark, small_dir):
    draws = sampling.bootstrap_sample(spark, small_dir).toPandas()
    n = sampling.labelled_train_positions(spark, small_dir).count()
    per = draws.groupby("replicate")["multiplicity"].sum()
    assert (per == math.floor(n * 0.8)).all() and len(per) == 30
    oob = sampling.oob_rows(spark, small_dir).toPandas()
    both = draws.merge(oob, on=["replicate", "fold", "row_index"])
    assert both.empty
    counts = draws.groupby("replicate").size() + oob.groupby("replicate").size()
    assert (counts == n).all()


def test_bootstrap_draws_are_uniform_over_blocks_and_repeat(spark):
    n = 3 * sampling.BLOCK + 100
    rows = spark.range(n).select(F.col("id").alias("key"))
    draws = sampling.bootstrap_frame(rows, ["key"], 4, 0.8, 7).toPandas()
    assert len(draws) == 4 * n and (draws.groupby("replicate")["multiplicity"].sum() == int(n * 0.8)).all()
    assert draws.groupby(draws["key"] // sampling.BLOCK)["multiplicity"].mean().between(0.6, 1.0).all()
    assert abs((draws["multiplicity"] == 0).mean() - math.exp(-0.8)) < 0.02
    again = sampling.bootstrap_frame(rows.repartition(3), ["key"], 4, 0.8, 7).toPandas()
    key = ["replicate", "key"]
    assert draws.sort_values(key).reset_index(drop=True).equals(again.sort_values(key).reset_index(drop=True))


def test_bootstrap_draws_are_never_shuffled(spark):
    plan = sampling.bootstrap_frame(spark.range(50), ["id"])._jdf.queryExecution().optimizedPlan().toString()
    assert "Range (" not in plan and "LeftAnti" not in plan


def test_filling_sorts_rows_in_one_direction(spark):
    rows = spark.createDataFrame([(1, 0, None), (1, 1, 2.0)], "file int, pos int, x double")
    plan = fill_forward_backward(rows, ["file"], "pos", ["x"])._jdf.queryExecution().optimizedPlan().toString()
    assert "pos#" in plan and "DESC" not in plan


def _brute_engineer(rows: pd.DataFrame) -> pd.DataFrame:
    out = []
    names = [c for c in tb.RENTAL_FEATURES if c != "recorded_at"]
    parts = {"recorded_at_year": lambda t: t.dt.year, "recorded_at_month": lambda t: t.dt.month,
             "recorded_at_day": lambda t: t.dt.day, "recorded_at_hour": lambda t: t.dt.hour,
             "recorded_at_weekday": lambda t: t.dt.weekday}
    for fold, grp in rows.groupby("fold"):
        grp = grp.copy()
        ts = pd.to_datetime(grp["recorded_at"], utc=True)
        for p, fn in parts.items():
            grp[p] = fn(ts).astype("float")
        train = grp[grp["split"] == "train"]
        n = len(train)
        for c in names + list(parts):
            col = grp[c]
            tcol = train[c]
            is_text = c in tb.RENTAL_TEXT
            categorical = is_text or (c in tb.RENTAL_INTEGER and tcol.nunique(dropna=True) < 0.05 * n)
            if tcol.nunique(dropna=True) <= 1:
                continue
            if categorical:
                vocab = sorted(tcol.dropna().unique())
                index = {v: i for i, v in enumerate(vocab)}
                had_null = tcol.isna().any()
                vals = [(np.nan if had_null else -1.0) if pd.isna(v) else float(index.get(v, -1)) for v in col]
            else:
                vals = col.astype("float").tolist()
            out += [(fold, s, r, c, v) for s, r, v in zip(grp["split"], grp["row_index"], vals)]
    return pd.DataFrame(out, columns=["fold", "split", "row_index", "feature", "value"])


def test_feature_matrix_holds_the_engineered_features_without_collecting_cells(spark, tmp_path):
    # made-up rows: a missing and a test-only text value, a constant column, and missing numbers
    at = pd.Timestamp("2011-03-05 07:00:00")
    rows = [(f, "train" if i < 45 else "test", i, i % 2, (at + pd.Timedelta(hours=31 * i)).to_pydatetime(), None if i % 7 == 3 else f"s{i % 3}", "2011", i % 12,
             i % 24, "no", f"w{i % 2}", "only here" if i == 50 else f"v{i % 4}", None if i % 5 == 0 else i / 8, float("nan") if i == 4 else i / 4, 1.0, i / 2)
            for f in (1, 2) for i in range(60)]
    spark.createDataFrame(rows, tb.RENTAL_FEATURES_SCHEMA).write.parquet(f"{tmp_path}/rental_features.parquet")
    got = features.feature_matrix(spark, str(tmp_path))
    assert "collect_list(struct(ord" not in got._jdf.queryExecution().optimizedPlan().toString()
    want = _brute_engineer(tb.rental_features(spark, str(tmp_path)).toPandas())
    names = [c for c in tb.RENTAL_FEATURES if c != "recorded_at"] + [f"recorded_at_{p}" for p in features.DATETIME_PARTS]
    want = want.assign(at=want["feature"].map(names.index)).sort_values("at").groupby(["fold", "split", "row_index"])["value"].agg(list)
    found = got.collect()
    assert len(found) == len(want) == 120
    for r in found:
        np.testing.assert_array_equal(np.float32(r["features"]), np.float32(want[r["fold"], r["split"], r["row_index"]]))


def test_engineer_features_matches_brute_force(spark, odd_dir):
    rows = tb.rental_features(spark, odd_dir).toPandas()
    want = _brute_engineer(rows)
    got = features.engineer_features(spark, odd_dir).toPandas()
    key = ["fold", "split", "row_index", "feature"]
    merged = got.merge(want, on=key, how="outer", suffixes=("", "_ref"), indicator=True)
    assert (merged["_merge"] == "both").all(), merged[merged["_merge"] != "both"].head()
    same = (merged["value"].isna() & merged["value_ref"].isna()) | np.isclose(merged["value"], merged["value_ref"])
    assert same.all(), merged[~same].head()


def test_align_and_matrix_follow_engineered_features(spark, small_dir):
    eng = features.engineer_features(spark, small_dir).toPandas()
    order = [c for c in tb.RENTAL_FEATURES if c != "recorded_at"] + [f"recorded_at_{p}" for p in
                                                                      features.DATETIME_PARTS]
    expected = set(eng[(eng["fold"] == 1) & (eng["split"] == "train")]["feature"])
    got = features.align_to_model(spark, small_dir).toPandas()
    test = eng[eng["split"] == "test"]
    for (fold, row), grp in got.groupby(["fold", "row_index"]):
        assert set(grp["feature"]) == expected
        have = test[(test["fold"] == fold) & (test["row_index"] == row)].set_index("feature")["value"]
        for f, v in zip(grp["feature"], grp["value"]):
            ref = have.get(f, 0.0)
            assert (pd.isna(v) and pd.isna(ref)) or v == ref
    mat = features.feature_matrix(spark, small_dir).toPandas()
    sample = mat.iloc[0]
    row = eng[(eng["fold"] == sample["fold"]) & (eng["split"] == sample["split"])
              & (eng["row_index"] == sample["row_index"])]
    want = [row.set_index("feature")["value"][f] for f in order if f in set(row["feature"])]
    assert len(sample["features"]) == len(want)
    for a, b in zip(sample["features"], want):
        assert (np.isnan(a) and pd.isna(b)) or abs(a - np.float32(b)) <= 1e-6 * max(1.0, abs(b))


def test_ordinal_codes_follow_native_order(spark):
    train = spark.createDataFrame([(1, 2, "2"), (1, 10, "10")], "fold int, n long, s string")
    rows = spark.createDataFrame([(1, 0, 10, "10"), (1, 1, 7, "7"), (1, 2, None, None)],
                                 "fold int, row_index long, n long, s string")
    types = {"n": train.schema["n"].dataType, "s": train.schema["s"].dataType}
    codes = features.encode_ordinal(rows, train, ["fold"], types, ["fold", "row_index"]).toPandas()
    got = {(r.row_index, r.column_name): r.code for r in codes.itertuples()}
    assert got[(0, "n")] == 1 and got[(1, "n")] == -1 and got[(2, "n")] == -1
    assert got[(0, "s")] == 0 and got[(1, "s")] == -1


def test_categorical_threshold_is_strict(spark):
    from pyspark.sql import types as T
    five = spark.createDataFrame([(1, i % 5) for i in range(100)], "fold int, x long")
    four = spark.createDataFrame([(1, i % 4) for i in range(100)], "fold int, x long")
    flag = lambda df: features.categorical_flags(df, ["fold"], {"x": T.LongType()}).first()["is_categorical"]
    assert flag(five) is False and flag(four) is True


def test_fold_leakage_matches_brute_force(spark, small_dir):
    got = sampling.fold_leakage_report(spark, small_dir).toPandas().set_index("fold")
    rows = tb.rental_features(spark, small_dir).toPandas()
    rec = lambda r: tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)
    train = {}
    for r in rows[rows["split"] == "train"].itertuples(index=False):
        train.setdefault(rec([getattr(r, c) for c in tb.RENTAL_FEATURES]), set()).add(r.fold)
    for fold, grp in rows[rows["split"] == "test"].groupby("fold"):
        folds = [train.get(rec([getattr(r, c) for c in tb.RENTAL_FEATURES]), set()) for r in grp.itertuples()]
        assert got.loc[fold, "n_test"] == len(grp)
        assert got.loc[fold, "n_in_own_train"] == sum(fold in f for f in folds)
        assert got.loc[fold, "n_in_other_train"] == sum(bool(f - {fold}) for f in folds)


def test_column_profile_matches_pandas(spark, odd_dir):
    got = profile.column_profile(spark, odd_dir).toPandas().set_index(["table_name", "column_name"])
    pdf = spark.read.parquet(f"{odd_dir}/house_listings.parquet").toPandas()
    for c in pdf.columns:
        row = got.loc[("house_listings", c)]
        assert row["n_rows"] == len(pdf)
        assert row["n_missing"] == pdf[c].isna().sum()
        assert row["n_distinct"] == pdf[c].nunique(dropna=True)


def test_approx_profile_within_bounds(spark, odd_dir):
    exact = profile.column_profile(spark, odd_dir).toPandas().set_index(["table_name", "column_name"])
    approx = profile.approx_column_profile(spark, odd_dir).toPandas().set_index(["table_name", "column_name"])
    joined = exact.join(approx[["n_distinct_approx"]])
    small = joined[joined["n_distinct"] <= 100]
    assert (small["n_distinct"] == small["n_distinct_approx"]).all()
    err = (joined["n_distinct_approx"] - joined["n_distinct"]).abs()
    assert (err <= 0.05 * joined["n_distinct"]).all()


def test_approx_median_rank_bound(spark, odd_dir):
    got = profile.approx_median_impute(spark, odd_dir).toPandas()
    rows = tb.rental_features(spark, odd_dir).filter("split = 'train'").toPandas()
    for r in got.itertuples():
        vals = np.sort(rows.loc[rows["fold"] == r.fold, r.column_name].dropna().to_numpy())
        if len(vals) == 0:
            assert r.fill_value is None or np.isnan(r.fill_value)
            continue
        lo = np.searchsorted(vals, r.fill_value, "left")
        hi = np.searchsorted(vals, r.fill_value, "right") - 1
        mid = 0.5 * (len(vals) - 1)
        assert lo - 0.001 * len(vals) - 1 <= mid <= hi + 0.001 * len(vals) + 1


def test_dataset_summary_top_labels(spark, small_dir):
    got = profile.dataset_summary(spark, small_dir).toPandas().set_index(["fold", "split"])
    rows = tb.rental_features(spark, small_dir).join(tb.rental_targets(spark, small_dir), tb.POSITION, "left")
    pdf = rows.select("fold", "split", "count").toPandas()
    for (fold, split), grp in pdf.groupby(["fold", "split"]):
        counts = grp["count"].dropna().astype("int64").value_counts()
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
        assert list(got.loc[(fold, split), "top_labels"]) == [k for k, _ in ranked]
        assert got.loc[(fold, split), "n_rows"] == len(grp)


@pytest.mark.parametrize("name", ["holdout_split", "kfold_assign", "engineer_features"])
def test_results_survive_repartitioning(spark, small_dir, name):
    fn = {"holdout_split": sampling.holdout_split, "kfold_assign": sampling.kfold_assign,
          "engineer_features": features.engineer_features}[name]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = fn(spark, small_dir).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    b = fn(spark, small_dir).toPandas()
    cols = list(a.columns)
    assert a.sort_values(cols).reset_index(drop=True).equals(b.sort_values(cols).reset_index(drop=True))


def _rental_store(spark, folder, rows, labels):
    """A fold store of made-up rental rows, given as (row_index, windspeed), and labels, as (row_index, count)."""
    full = [{"fold": 1, "split": "train", "row_index": i, "windspeed": w} for i, w in rows]
    spark.createDataFrame([tuple(r.get(f.name) for f in tb.RENTAL_FEATURES_SCHEMA.fields) for r in full], tb.RENTAL_FEATURES_SCHEMA) \
        .write.parquet(f"{folder}/rental_features.parquet")
    spark.createDataFrame([(1, "train", i, c) for i, c in labels], "fold int, split string, row_index bigint, count bigint") \
        .write.parquet(f"{folder}/rental_targets.parquet")


def test_nan_is_missing_when_values_are_counted(spark, scratch):
    _rental_store(spark, scratch, [(0, 1.5), (1, math.nan), (2, None), (3, 2.5), (4, 1.5)], [])
    got = {r["column_name"]: r["n_distinct"] for r in features.infer_categoricals(spark, scratch).collect()}
    assert got["windspeed"] == 2 and got["temp"] == 0


def test_label_rows_with_a_null_count_are_labelled(spark, scratch):
    _rental_store(spark, scratch, [(i, 0.0) for i in range(5)], [(0, 7), (1, None), (2, 7), (3, 1)])
    got = profile.dataset_summary(spark, scratch).first()
    assert (got["n_rows"], got["n_labelled"], got["label_mean"], got["top_labels"]) == (5, 4, 5.0, [7, 1])
