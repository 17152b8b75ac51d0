"""Track a run's completed stages so that it can be resumed."""

import json
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from routeloom.core import storage
from routeloom.core.frames import create_literal_df


class FinishedStage(NamedTuple):
    """A completed stage, its output row count, and the number of the attempt that completed it."""

    stage: str
    output_rows: int
    finished_in: int


class RunRecord:
    """Run state, persisted to ``run_dir`` if one is given. Each instantiation registers a new attempt."""

    def __init__(self, spark: SparkSession, run_dir: str | None = None):
        self._spark = spark
        self._folder = run_dir
        attempts = self._read("starts")
        self.run_id = uuid.UUID(attempts[0]["run_id"]) if attempts else uuid.uuid4()
        self.start = len(attempts) + 1
        self.finished = {
            entry["stage"]: FinishedStage(**entry) for entry in self._read("stages")
        }
        self._write(f"starts/{self.start:04d}.json", {"run_id": self.run_id.hex})

    def finish(self, stage: str, output_rows: int) -> None:
        """Mark a stage as complete."""
        entry = FinishedStage(stage, output_rows, self.start)
        self._write(f"stages/{self.start:04d}-{stage}.json", entry._asdict())
        self.finished[stage] = entry

    def as_table(self) -> DataFrame:
        """Return the completed stages as a DataFrame."""
        schema = "stage string, output_rows long, finished_in long"
        return create_literal_df(self._spark, list(self.finished.values()), schema)

    def _read(self, subdir: str) -> list[dict]:
        if not self._folder:
            return []
        entries_dir = f"{self._folder}/{subdir}"
        filenames = (
            name
            for name in storage.list_dir(self._spark, entries_dir)
            if name.endswith(".json")
        )
        return [
            json.loads(storage.read_text_file(self._spark, f"{entries_dir}/{name}"))
            for name in filenames
        ]

    def _write(self, relative_path: str, entry: dict) -> None:
        if self._folder:
            storage.write_text_atomic(
                self._spark, f"{self._folder}/{relative_path}", json.dumps(entry)
            )
