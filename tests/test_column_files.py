"""One column of a file: exact names, the first column otherwise, nulls, and other formats."""

import pytest

from foldwise.sources.column_files import read_column


def test_names_match_exactly_in_both_formats(spark, scratch):
    rows = spark.createDataFrame([(1, 2.5), (2, None), (2, 2.5)], "first long, y_pred double")
    rows.write.csv(f"{scratch}/p.csv", header=True)
    rows.write.parquet(f"{scratch}/p.parquet")
    for path in (f"{scratch}/p.csv", f"{scratch}/p.parquet"):
        named = read_column(spark, path, "y_pred")
        assert named.columns == ["y_pred"] and sorted(named.collect(), key=str) == [(2.5,), (2.5,), (None,)]
        for missing in ("Y_pred", None):
            first = read_column(spark, path, missing, "bigint")
            assert first.columns == ["first"] and sorted(first.collect()) == [(1,), (2,), (2,)]


def test_header_names_that_differ_in_case(spark, scratch):
    with open(f"{scratch}/p.csv", "w") as f:
        f.write("a,Y,y\n1,2,3\n")
    assert read_column(spark, f"{scratch}/p.csv", "y").collect() == [(3.0,)]


def test_other_formats_fail(spark, scratch):
    with pytest.raises(ValueError, match="neither"):
        read_column(spark, f"{scratch}/p.npy")
