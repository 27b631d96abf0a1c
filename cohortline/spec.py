"""Declared layout of the cleaned patient tables.

A :class:`Layout` lists the fields of the patient table: the header each field
has in source files, its cleaned name, position, declared SQL type, whether it
is the key, its length limit, its allowed values and its position in the model
feature table.  It is normally read from a ``field_specs`` table; ``PATIENT_LAYOUT``
is the same declaration built in, for callers without that table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    raw_header: str
    name: str
    ordinal: int
    sql_type: str
    is_key: bool = False
    max_length: int | None = None
    allowed_values: tuple[str, ...] | None = None
    feature_position: int | None = None

    @property
    def is_integer(self) -> bool:
        return self.sql_type.upper() == "INTEGER"

    @property
    def spark_type(self) -> T.DataType:
        return T.IntegerType() if self.is_integer else T.StringType()


@dataclass(frozen=True)
class Layout:
    fields: tuple[Field, ...]

    def __post_init__(self):
        object.__setattr__(self, "fields", tuple(sorted(self.fields, key=lambda f: f.ordinal)))

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def key(self) -> str:
        keys = [f.name for f in self.fields if f.is_key]
        if len(keys) != 1:
            raise ValueError(f"layout needs exactly one key field, has {keys}")
        return keys[0]

    @property
    def key_field(self) -> Field:
        return self.field(self.key)

    @property
    def integer_names(self) -> list[str]:
        return [f.name for f in self.fields if f.is_integer]

    @property
    def non_key_names(self) -> list[str]:
        return [f.name for f in self.fields if not f.is_key]

    @property
    def text_names(self) -> list[str]:
        return [f.name for f in self.fields if not f.is_integer]

    @property
    def feature_names(self) -> list[str]:
        feats = [f for f in self.fields if f.feature_position is not None]
        return [f.name for f in sorted(feats, key=lambda f: f.feature_position)]

    @property
    def rename_map(self) -> dict[str, str]:
        return {f.raw_header: f.name for f in self.fields}

    @property
    def raw_headers(self) -> list[str]:
        return [f.raw_header for f in self.fields]

    @property
    def domain_checks(self) -> list[tuple[str, tuple[str, ...]]]:
        return [(f.name, f.allowed_values) for f in self.fields if f.allowed_values]

    @property
    def length_checks(self) -> list[tuple[str, int]]:
        return [(f.name, f.max_length) for f in self.fields if f.max_length]

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    def schema(self) -> T.StructType:
        """Declared Spark schema of the cleaned table."""
        return T.StructType([T.StructField(f.name, f.spark_type, not f.is_key) for f in self.fields])

    def text_schema(self) -> T.StructType:
        """All-text schema of the landed fields, as read from files."""
        return T.StructType([T.StructField(f.name, T.StringType(), True) for f in self.fields])


def load_layout(spark: SparkSession, path: str) -> Layout:
    """Read a layout from a field_specs Parquet table (a small, fixed table)."""
    return layout_from_frame(spark.read.parquet(path))


def layout_from_frame(specs: DataFrame) -> Layout:
    rows = specs.select(
        "raw_header", "column_name", "ordinal", "sql_type", "is_key",
        "max_length", "allowed_values", "feature_position",
    ).collect()
    return Layout(tuple(
        Field(
            raw_header=r["raw_header"],
            name=r["column_name"],
            ordinal=int(r["ordinal"]),
            sql_type=r["sql_type"],
            is_key=bool(r["is_key"]),
            max_length=None if r["max_length"] is None else int(r["max_length"]),
            allowed_values=None if r["allowed_values"] is None else tuple(r["allowed_values"]),
            feature_position=None if r["feature_position"] is None else int(r["feature_position"]),
        )
        for r in rows
    ))


# The patient survey declaration: raw file header, cleaned column name and
# declared SQL type, in table order; then the twelve model features in their
# feature-table order, and the allowed triage levels.
_PATIENT_FIELDS = [
    ("Patient Id", "patient_id", "VARCHAR(50)"),
    ("Age", "age", "INTEGER"),
    ("Gender", "gender", "INTEGER"),
    ("Air Pollution", "air_pollution", "INTEGER"),
    ("Alcohol use", "alcohol_use", "INTEGER"),
    ("Dust Allergy", "dust_allergy", "INTEGER"),
    ("OccuPational Hazards", "occupational_hazards", "INTEGER"),
    ("Genetic Risk", "genetic_risk", "INTEGER"),
    ("chronic Lung Disease", "chronic_lung_disease", "INTEGER"),
    ("Balanced Diet", "balanced_diet", "INTEGER"),
    ("Obesity", "obesity", "INTEGER"),
    ("Smoking", "smoking", "INTEGER"),
    ("Passive Smoker", "passive_smoker", "INTEGER"),
    ("Chest Pain", "chest_pain", "INTEGER"),
    ("Coughing of Blood", "coughing_blood", "INTEGER"),
    ("Fatigue", "fatigue", "INTEGER"),
    ("Weight Loss", "weight_loss", "INTEGER"),
    ("Shortness of Breath", "shortness_of_breath", "INTEGER"),
    ("Wheezing", "wheezing", "INTEGER"),
    ("Swallowing Difficulty", "swallowing_difficulty", "INTEGER"),
    ("Clubbing of Finger Nails", "clubbing_finger_nails", "INTEGER"),
    ("Frequent Cold", "frequent_cold", "INTEGER"),
    ("Dry Cough", "dry_cough", "INTEGER"),
    ("Snoring", "snoring", "INTEGER"),
    ("Level", "level", "TEXT"),
]
_PATIENT_FEATURES = [
    "patient_id", "age", "gender", "smoking", "alcohol_use", "genetic_risk",
    "chronic_lung_disease", "chest_pain", "shortness_of_breath", "weight_loss",
    "air_pollution", "obesity",
]
_LEVELS = ("Low", "Medium", "High")

PATIENT_LAYOUT = Layout(tuple(
    Field(
        raw_header=raw, name=name, ordinal=i + 1, sql_type=sql_type,
        is_key=name == "patient_id",
        max_length=50 if name == "patient_id" else None,
        allowed_values=_LEVELS if name == "level" else None,
        feature_position=_PATIENT_FEATURES.index(name) + 1 if name in _PATIENT_FEATURES else None,
    )
    for i, (raw, name, sql_type) in enumerate(_PATIENT_FIELDS)
))

# Triage levels from lowest to highest.
LEVEL_ORDER = _LEVELS
