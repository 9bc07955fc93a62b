"""Column descriptors: one ``(dataset, position, name, kind)`` row per column.

The descriptor fixes names and order; the Spark type and the role of each
column come from a rule, never from inference:

* text columns are the ones a data set names as such (for connection records:
  protocol_type, service, flag and the class); every other column is a double,
  including the 0/1 flags a descriptor marks as symbolic;
* ``class`` is the label, columns listed as dropped (``level`` for connection
  records) are not features, and every other column is a feature.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text-valued columns per data set; all other columns are read as doubles.
TEXT_COLUMNS: Mapping[str, Sequence[str]] = {
    "kdd": ("protocol_type", "service", "flag", "class"),
    "banknote": (),
}
# Columns that are read but are neither feature nor label.
DROPPED_COLUMNS: Mapping[str, Sequence[str]] = {"kdd": ("level",), "banknote": ()}
LABEL_COLUMN = "class"


def _in(col, values) -> F.Column:
    values = list(values)
    return col.isin(values) if values else F.lit(False)


def descriptor_schema(field_specs: DataFrame) -> DataFrame:
    """One row per descriptor row: dataset, position, name, spark_type, role."""
    ds = F.col("dataset")
    name = F.col("name")
    is_text = F.lit(False)
    is_dropped = F.lit(False)
    for dataset, cols in TEXT_COLUMNS.items():
        is_text = is_text | ((ds == dataset) & _in(name, cols))
    for dataset, cols in DROPPED_COLUMNS.items():
        is_dropped = is_dropped | ((ds == dataset) & _in(name, cols))
    return field_specs.select(
        "dataset",
        F.col("position").cast("int").alias("position"),
        "name",
        F.when(is_text, "string").otherwise("double").alias("spark_type"),
        F.when(name == LABEL_COLUMN, "label").when(is_dropped, "dropped").otherwise("feature").alias("role"),
    )


@dataclass(frozen=True)
class Layout:
    """Ordered columns of one data set's files."""

    dataset: str
    names: tuple[str, ...]
    types: tuple[str, ...]
    roles: tuple[str, ...]

    @staticmethod
    def from_specs(field_specs: DataFrame, dataset: str) -> "Layout":
        # a descriptor has one row per column (tens of rows), so it is collected
        rows = (
            descriptor_schema(field_specs.where(F.col("dataset") == dataset))
            .orderBy("position")
            .collect()
        )
        if not rows:
            raise ValueError(f"no descriptor rows for data set {dataset!r}")
        return Layout(
            dataset,
            tuple(r["name"] for r in rows),
            tuple(r["spark_type"] for r in rows),
            tuple(r["role"] for r in rows),
        )

    @property
    def width(self) -> int:
        return len(self.names)

    @property
    def features(self) -> list[str]:
        return [n for n, r in zip(self.names, self.roles) if r == "feature"]

    @property
    def numeric_positions(self) -> list[int]:
        return [i for i, t in enumerate(self.types, start=1) if t == "double"]

    def struct_type(self) -> T.StructType:
        kinds = {"string": T.StringType(), "double": T.DoubleType()}
        return T.StructType([T.StructField(n, kinds[t], True) for n, t in zip(self.names, self.types)])
