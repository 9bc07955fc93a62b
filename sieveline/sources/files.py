"""Headerless connection files on disk, read by path with their descriptor file."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveline.sources.descriptor import Layout
from sieveline.sources.lines import parse_lines


def read_descriptor(spark: SparkSession, path: str, dataset: str) -> Layout:
    """The columns that a text file of ``name,kind`` lines lists in order."""
    # a descriptor has tens of lines; as one text their order is certain
    lines = spark.read.text(path, wholetext=True).first()[0].splitlines()
    rows = [(dataset, i, *line.split(",", 1)) for i, line in enumerate((x for x in lines if x.strip()), start=1)]
    return Layout.from_specs(spark.createDataFrame(rows, "dataset string, position int, name string, kind string"), dataset)


def read_described_csv(spark: SparkSession, files: Mapping[str, str], descriptor: str, dataset: str = "kdd") -> DataFrame:
    """Typed rows of headerless comma-separated files: their source, then the described columns.

    ``files`` maps a source name to the path of its file or folder. Names and order come
    from the descriptor, never from the data. Empty lines give no row; unreadable or
    missing fields are null.
    """
    layout = read_descriptor(spark, descriptor, dataset)
    texts = [spark.read.text(path).select(F.lit(source).alias("source"), F.col("value").alias("line")) for source, path in files.items()]
    return parse_lines(reduce(DataFrame.unionByName, texts), layout, key_cols=("source",))
