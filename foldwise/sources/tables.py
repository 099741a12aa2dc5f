"""Reading the stored tables, with schema checks and de-duplication of re-delivered rows.

A fold store keeps every fold's ``X_train``, ``X_test``, ``y_train`` and
``y_test`` as rows of flat tables: ``fold`` and ``split`` name the file a row
came from and ``row_index`` is its position there. A position that appears
twice was delivered twice as a whole copy, so repeats collapse with one hash
aggregate that combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POSITION = ["fold", "split", "row_index"]

RENTAL_FEATURES = ["station_id", "recorded_at", "season", "year", "month", "hour", "holiday",
                   "workingday", "weather", "temp", "feel_temp", "humidity", "windspeed"]
RENTAL_TEXT = ["season", "year", "holiday", "workingday", "weather"]
RENTAL_INTEGER = ["station_id", "month", "hour"]
RENTAL_REAL = ["temp", "feel_temp", "humidity", "windspeed"]
RENTAL_NUMERIC = RENTAL_INTEGER + RENTAL_REAL

HOUSE_FEATURES = ["city", "area", "rooms", "bathroom", "parking_spaces", "animal", "furniture",
                  "hoa_brl", "rent_amount_brl", "property_tax_brl", "fire_insurance_brl"]
HOUSE_LABEL = "total_brl"
MATERIAL_LABEL = "critical_temp"

# the material store's 80 element statistics: ten statistics of each of eight element properties
MATERIAL_PROPERTIES = ["atomic_mass", "fie", "atomic_radius", "Density", "ElectronAffinity", "FusionHeat",
                       "ThermalConductivity", "Valence"]
MATERIAL_STATISTICS = ["mean", "wtd_mean", "gmean", "wtd_gmean", "entropy", "wtd_entropy", "range", "wtd_range",
                       "std", "wtd_std"]
MATERIAL_FEATURES = ["number_of_elements"] + [f"{s}_{p}" for p in MATERIAL_PROPERTIES for s in MATERIAL_STATISTICS]

PREDICTION_KEY = ["run_id", "member", "fold", "split", "row_index"]
TRIAL_KEY = ["study_id", "trial_number"]

_TS = T.TimestampType()

RENTAL_FEATURES_SCHEMA = T.StructType([
    T.StructField("fold", T.IntegerType()), T.StructField("split", T.StringType()),
    T.StructField("row_index", T.LongType()), T.StructField("station_id", T.LongType()),
    T.StructField("recorded_at", _TS), T.StructField("season", T.StringType()),
    T.StructField("year", T.StringType()), T.StructField("month", T.LongType()),
    T.StructField("hour", T.LongType()), T.StructField("holiday", T.StringType()),
    T.StructField("workingday", T.StringType()), T.StructField("weather", T.StringType()),
    T.StructField("temp", T.DoubleType()), T.StructField("feel_temp", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()), T.StructField("windspeed", T.DoubleType()),
])

RENTAL_TARGETS_SCHEMA = T.StructType([
    T.StructField("fold", T.IntegerType()), T.StructField("split", T.StringType()),
    T.StructField("row_index", T.LongType()), T.StructField("count", T.LongType()),
])

HOUSE_SCHEMA = T.StructType(
    [T.StructField("fold", T.IntegerType()), T.StructField("split", T.StringType()),
     T.StructField("row_index", T.LongType()), T.StructField("city", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("area", "rooms", "bathroom", "parking_spaces")]
    + [T.StructField("animal", T.StringType()), T.StructField("furniture", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("hoa_brl", "rent_amount_brl", "property_tax_brl",
                                                 "fire_insurance_brl")]
    + [T.StructField("total_brl", T.DoubleType())])

EXPECTED_SCHEMAS = {
    "rental_features": RENTAL_FEATURES_SCHEMA,
    "rental_targets": RENTAL_TARGETS_SCHEMA,
    "house_listings": HOUSE_SCHEMA,
}


class SchemaMismatch(ValueError):
    """A stored file does not carry the expected columns and types."""


def check_schema(df: DataFrame, expected: T.StructType, what: str) -> DataFrame:
    """Fail unless every expected column is present with its type (extra columns are allowed)."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"{field.name} is {actual[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, tolerant: bool = False,
               check: bool = True) -> DataFrame:
    """Read one stored table; check its schema when a schema is declared for it.

    ``tolerant`` skips unreadable or vanished files instead of failing.
    """
    reader = spark.read
    if tolerant:
        reader = reader.option("ignoreCorruptFiles", "true").option("ignoreMissingFiles", "true")
    df = reader.parquet(table_path(tables_dir, name))
    if check and name in EXPECTED_SCHEMAS:
        check_schema(df, EXPECTED_SCHEMAS[name], name)
    return df


def distinct_positions(df: DataFrame, key: list[str] = POSITION) -> DataFrame:
    """One row per key: rows that agree on the key are whole copies, so any one stands for all.

    Whole-row ``distinct`` plans a hash aggregate that combines map-side;
    de-duplicating on the key alone would carry the other columns through a
    sort-based ``first()`` aggregate. Tables with map or array columns, which
    cannot be grouped on, fall back to the key.
    """
    if any(isinstance(f.dataType, (T.MapType, T.ArrayType)) for f in df.schema.fields):
        return df.dropDuplicates(key)
    return df.distinct()


def rental_features(spark: SparkSession, tables_dir: str, tolerant: bool = False) -> DataFrame:
    """Rental feature rows, one per stored position."""
    return distinct_positions(read_table(spark, tables_dir, "rental_features", tolerant))


def rental_targets(spark: SparkSession, tables_dir: str, tolerant: bool = False) -> DataFrame:
    return read_table(spark, tables_dir, "rental_targets", tolerant)


def rental_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions with a known label: a stored position may still lack its ``count``."""
    return rental_targets(spark, tables_dir).filter("count IS NOT NULL")


def house_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "house_listings")


def material_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "material_samples")


PREDICTION_COLUMNS = ["run_id", "family", "member", "replicate", "fold", "split", "row_index", "prediction"]


def model_predictions(spark: SparkSession, tables_dir: str, columns: list[str] = PREDICTION_COLUMNS) -> DataFrame:
    """Member predictions, one per (run, member, position): retried writes repeat rows whole.

    Only ``columns`` are read (the saved-member path and scoring time are left
    in storage unless asked for); rows equal on the key are copies, so the
    projection de-duplicates the same way as the whole row.
    """
    return distinct_positions(read_table(spark, tables_dir, "model_predictions").select(*columns), PREDICTION_KEY)


def run_scalars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged scalars with logs read twice collapsed; rows have no key, so all columns compare."""
    return read_table(spark, tables_dir, "run_scalars").distinct()


def tuning_trials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trials, one per (study, trial number): re-exported rows are whole copies."""
    return distinct_positions(read_table(spark, tables_dir, "tuning_trials"), TRIAL_KEY)


def labelled_rental(spark: SparkSession, tables_dir: str, split: str | None = "train") -> DataFrame:
    """Rental feature rows paired with their label on the position; unlabelled rows left out."""
    feats = rental_features(spark, tables_dir)
    if split is not None:
        feats = feats.filter(feats.split == split)
    targets = rental_labels(spark, tables_dir)
    if split is not None:
        targets = targets.filter(targets.split == split)
    return feats.join(targets, on=POSITION, how="inner")
