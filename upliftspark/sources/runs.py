"""Job outputs. Each run writes to its own folder and supersedes the previous run once complete."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from upliftspark.runtime import collect_bounded
from upliftspark.sources import files
from upliftspark.sources.ledger import CommitLog
from upliftspark.sources.tables import get_table_path, write_table

logger = logging.getLogger(__name__)

RUNS_FOLDER = "runs"
MAX_REPORT_ROWS = 10_000


@dataclass(frozen=True)
class Run:
    """The output folder of one run, containing Parquet tables, CSV files and small JSON reports."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        return write_table(df, self.folder, name)

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(get_table_path(self.folder, name))

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write one CSV file with a header per partition. File name order preserves row order."""
        df.write.csv(self.path(name), header=True)

    def read_csv(self, name: str, schema: str) -> DataFrame:
        reader = self.spark.read.options(
            header=True, enforceSchema=False, mode="FAILFAST"
        )
        return reader.schema(schema).csv(self.path(name))

    def report(self, name: str, summary: DataFrame) -> list[Row]:
        """Log a small summary, save it as ``reports/NAME.json`` and return its rows."""
        rows = collect_bounded(summary, f"The report {name}", MAX_REPORT_ROWS)
        records = [row.asDict() for row in rows]
        logger.info("%s: %s", name, records)
        text = json.dumps(records, indent=2, default=str)
        files.create_text_atomically(
            self.spark, self.path(f"reports/{name}.json"), text
        )
        return rows

    def read_report(self, name: str) -> list[dict]:
        return json.loads(
            files.read_text(self.spark, self.path(f"reports/{name}.json"))
        )


@contextmanager
def publish(
    spark: SparkSession, output: str, fingerprint: str | None = None
) -> Iterator[Run]:
    """Yield a new run under ``output`` and commit it as the current run if the block succeeds."""
    commit_log = CommitLog(spark, output)
    folder = f"{RUNS_FOLDER}/{commit_log.fresh_name()}"
    yield Run(spark, f"{output}/{folder}")
    commit_log.add({"run": folder, "fingerprint": fingerprint})
    logger.info("Published %s/%s", output, folder)


def current_run(
    spark: SparkSession, output: str, fingerprint: str | None = None
) -> Run | None:
    """Return the latest published run, or None if absent or a given ``fingerprint`` differs."""
    entry = CommitLog(spark, output).entry
    if "run" not in entry or fingerprint not in (None, entry["fingerprint"]):
        return None
    return Run(spark, f"{output}/{entry['run']}")


def list_stale_runs(spark: SparkSession, output: str) -> list[str]:
    """List the folders of superseded and failed runs, which readers of ``output`` no longer use."""
    commit_log = CommitLog(spark, output)
    names = filter(
        commit_log.is_settled, files.list_folder(spark, f"{output}/{RUNS_FOLDER}")
    )
    folders = (f"{RUNS_FOLDER}/{name}" for name in names)
    return [
        f"{output}/{folder}"
        for folder in folders
        if folder != commit_log.entry.get("run")
    ]
