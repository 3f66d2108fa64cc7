"""Tables that a job keeps current: rows are dealt over parts by key, and a merge rewrites touched parts only.

Every part is a folder. One small file names the current folder of each part and the source files merged
so far, and replacing it switches all touched parts at once. A merge that fails before that leaves the table
as it was, and a repeated one finds its files merged. One job at a time may write to a table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signoff.session import file_system, replace_file

PART, SLOT = "_part", "_slot"


@dataclass(frozen=True)
class KeptTable:
    """A table under ``root``, dealt by ``key`` over ``parts`` folders (fixed when the table is first written)."""

    spark: SparkSession
    root: str
    schema: StructType
    key: str
    parts: int = 64

    def _state(self) -> dict:
        fs, path = file_system(self.spark, f"{self.root}/current.json")
        if not fs.exists(path):
            return {"parts": self.parts, "folders": {}, "merged": {}}
        return json.loads(self.spark.read.text(path.toString(), wholetext=True).first()[0])

    @property
    def merged(self) -> dict[str, str]:
        """The source files merged so far, with their size and time."""
        return self._state()["merged"]

    def part(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self._state()["parts"])).cast("int")

    def rows(self, parts: list[int] | None = None) -> DataFrame:
        """The table's rows, or those of some parts."""
        folders = self._state()["folders"]
        wanted = [f for p, f in folders.items() if parts is None or int(p) in parts]
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*wanted) if wanted else self.spark.createDataFrame([], self.schema)

    def deal(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their part and slot, which follow from the first two columns, dealt over tasks by both.

        What is then grouped by part, slot and these columns stays where it is, and can be written as it stands.
        """
        slot = F.pmod(F.xxhash64(*self.schema.names[:2]), F.lit(8)).cast("int")
        return rows.withColumns({PART: self.part(), SLOT: slot}).repartition(PART, SLOT)

    def merge(self, fresh: DataFrame, combine: Callable[[list[int]], DataFrame], files: Mapping[str, str] | None = None) -> list[int]:
        """Replace the parts that the keys in ``fresh`` touch by ``combine(these parts)``; returns these parts.

        ``combine`` gives all rows that the parts hold from now on, dealt by `deal`. ``files`` are recorded as merged.
        """
        # At most `parts` small numbers reach the driver.
        touched = sorted(r[0] for r in fresh.select(self.part()).distinct().collect())
        state, attempt = self._state(), f"{self.root}/data/{uuid.uuid4().hex}"
        if touched:
            combine(touched).select(*self.schema.names, PART).write.partitionBy(PART).parquet(attempt)
            for p in touched:
                folder = f"{attempt}/{PART}={p}"
                fs, path = file_system(self.spark, folder)
                if fs.exists(path):
                    state["folders"][str(p)] = folder
                else:
                    state["folders"].pop(str(p), None)
        state["merged"] |= dict(files or {})
        replace_file(self.spark, f"{self.root}/current.json", json.dumps(state))
        return touched
