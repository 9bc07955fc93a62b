"""Progress of long fits, kept in the shared folder so that a stopped fit goes on where it was."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

SCHEMA = "step int, state string"


@dataclass(frozen=True)
class FitLedger:
    """States of one fit, written every ``every`` steps and at its end.

    The folder must belong to one fit over one set of rows. Numbers are written in full, so
    a continued fit ends with the weights that an undisturbed one has.
    """

    spark: SparkSession
    path: str
    every: int = 25

    def _states(self) -> DataFrame:
        try:
            return self.spark.read.schema(SCHEMA).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], SCHEMA)

    def last(self) -> tuple[int, dict] | None:
        """The last step written and the state after it."""
        row = self._states().orderBy(F.col("step").desc()).first()
        return None if row is None else (row["step"], json.loads(row["state"]))

    def note(self, step: int, state: dict, ended: bool) -> None:
        if ended or step % self.every == 0:
            self.spark.createDataFrame([(step, json.dumps(state))], SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
