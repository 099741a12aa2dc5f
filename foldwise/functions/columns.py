"""Column expressions shared by the jobs. All are JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOAT_TYPES = (T.DoubleType, T.FloatType)
INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quoted(name: str) -> Column:
    """A column by its exact name, even with dots, brackets or parentheses."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_missing(c, dtype: T.DataType | None = None) -> Column:
    """Null, or NaN for floating values: pandas treats both as missing."""
    c = col_of(c)
    if dtype is not None and not isinstance(dtype, FLOAT_TYPES):
        return c.isNull()
    return c.isNull() | F.isnan(c)


def nan_to_null(c) -> Column:
    """Turn NaN into NULL so aggregates skip it (Spark orders NaN above all values)."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def valid_number(c) -> Column:
    """True when a prediction is neither null nor NaN."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c)


def seeded_hash(seed: int, purpose: str, *cols) -> Column:
    """A reproducible 60-bit draw that depends only on the seed, a purpose tag and the row key.

    The first 15 hex digits of ``md5('seed:purpose:key...')``. The same
    formula in any engine gives the same value, and it never depends on the
    partitioning or the order of rows.
    """
    parts = [F.lit(str(seed)), F.lit(purpose)] + [
        F.coalesce(col_of(c).cast("string"), F.lit("\\N")) for c in cols]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def distinct_key_count(df: DataFrame, cols) -> Column:
    return F.count_distinct(*[col_of(c) for c in cols])


def r2_aggregates(y, p, prefix: str = "") -> list[Column]:
    """Aggregates from which :func:`r2_from_aggregates` builds R² = 1 - SSE / SST.

    SST comes from ``var_pop`` (a numerically stable single pass), and the
    min and max of the label detect a constant label.
    """
    y, p = col_of(y).cast("double"), col_of(p).cast("double")
    return [
        F.count(F.lit(1)).alias(prefix + "n"),
        F.sum((y - p) * (y - p)).alias(prefix + "_sse"),
        F.var_pop(y).alias(prefix + "_var"),
        F.min(y).alias(prefix + "_ymin"),
        F.max(y).alias(prefix + "_ymax"),
    ]


def r2_from_aggregates(prefix: str = "") -> Column:
    """R² from :func:`r2_aggregates`; a constant label gives 1 if every prediction is exact, else 0."""
    sse = F.col(prefix + "_sse")
    sst = F.col(prefix + "_var") * F.col(prefix + "n")
    constant = F.col(prefix + "_ymin") == F.col(prefix + "_ymax")
    return (F.when(constant, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
            .otherwise(F.lit(1.0) - sse / sst))


def drop_helpers(df: DataFrame, prefix: str = "") -> DataFrame:
    return df.drop(*[prefix + s for s in ("_sse", "_var", "_ymin", "_ymax")])


def utc_parts(ts, session_tz: str) -> dict[str, Column]:
    """Year, month, day, hour and weekday (Monday = 0) of a timestamp, read in UTC."""
    ts = col_of(ts)
    if session_tz.upper() not in ("UTC", "Z", "GMT", "ETC/UTC", "+00:00"):
        ts = F.to_utc_timestamp(ts, session_tz)
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
        "weekday": F.weekday(ts),
    }


def assert_true(condition: Column, message: str) -> Column:
    """A column that is null when the condition holds and fails the job when it does not."""
    return F.when(~condition, F.raise_error(F.lit(message)))


def string_key(c, dtype: T.DataType, nan_is_value: bool = False) -> Column:
    """An exact text key for distinct counting across columns of mixed types.

    Doubles normalise -0.0 to 0.0 (Spark groups them the same way) and NaN to
    null unless ``nan_is_value``; the cast of a double to text round-trips,
    so distinct values stay distinct.
    """
    c = col_of(c)
    if isinstance(dtype, FLOAT_TYPES):
        if not nan_is_value:
            c = nan_to_null(c)
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")
