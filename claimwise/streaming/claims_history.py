"""Durable claims history and monthly closes: tables that only grow, and only by whole loads.

Under the history's folder, ``versions`` holds the claim versions that each load
added and ``loads`` one row per finished load, which names its extract files. That
row is written last: a load that stopped before it stays invisible and its files
are loaded again. One job at a time may write.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.operators.history import claim_versions, delivered_claims, with_replacements
from claimwise.streaming.bronze_state import read_or_empty

LOAD_SCHEMA = "attempt string, files array<string>"
CLOSE_SCHEMA = (
    "close_month date, service_month date, total_claims bigint, denied_claims bigint, total_paid decimal(28,2), "
    "member_months bigint, pmpm double, new_paid decimal(28,2), restated_paid decimal(28,2)"
)


class ClaimsHistory:
    """Every version of every claim, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.loads_path = os.path.join(root, "loads")

    def loads(self) -> DataFrame:
        """One row per finished load, with the names of its extract files."""
        return read_or_empty(self.spark, self.loads_path, LOAD_SCHEMA)

    def _stored(self) -> DataFrame | None:
        paths = [os.path.join(self.root, "versions", r.attempt) for r in self.loads().select("attempt").collect()]
        return self.spark.read.parquet(*paths) if paths else None

    def table(self) -> DataFrame | None:
        """All versions with the file that replaced each; None before the first load."""
        stored = self._stored()
        return None if stored is None else with_replacements(stored)

    def load(self, raw: DataFrame, loads: int = 4) -> DataFrame:
        """Add the extracts in ``raw`` that aren't loaded yet, in the order of their names, in up to ``loads`` steps.

        Extracts that are loaded already are skipped, so loading one again changes
        nothing. An extract older than a loaded one is an error: later versions are
        already numbered. Lines without a file name belong to no extract and are left
        out. Only names of files reach Spark's driver.
        """
        held = {name for r in self.loads().collect() for name in r.files}
        names = sorted(r.source_file for r in raw.where("source_file IS NOT NULL").select("source_file").distinct().collect())
        new = [name for name in names if name not in held]
        if new and held and new[0] < max(held):
            raise ValueError(f"extract {new[0]} is older than {max(held)}, which is already loaded")
        step = max(1, -(-len(new) // loads))
        for start in range(0, max(len(new), 0 if held else 1), step):
            self._add(raw, new[start : start + step])
        return self.table()

    def _add(self, raw: DataFrame, files: list[str]) -> None:
        between = F.col("source_file").between(files[0], files[-1]) if files else F.lit(False)
        versions = claim_versions(delivered_claims(raw.where(between)), self._stored())
        attempt = uuid.uuid4().hex
        versions.write.parquet(os.path.join(self.root, "versions", attempt))
        record = self.spark.createDataFrame([(attempt, files)], LOAD_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(self.loads_path)


def freeze_closes(closes: DataFrame, path: str) -> DataFrame:
    """Append the closes that the table at ``path`` lacks, oldest first, and return the table.

    Each close is one file of one row per service month, so it is there as a whole or
    not at all, and written closes stay as they are.
    """
    spark = closes.sparkSession
    written = {r.close_month for r in read_or_empty(spark, path, CLOSE_SCHEMA).select("close_month").distinct().collect()}
    months = sorted(r.close_month for r in closes.select("close_month").distinct().collect())
    for month in months:
        if month not in written:
            closes.where(F.col("close_month") == F.lit(month)).coalesce(1).write.mode("append").parquet(path)
    return read_or_empty(spark, path, CLOSE_SCHEMA)
