"""Read and write named report tables in an output directory."""

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from plumbline.runtime import resolve_output_dir
from plumbline.sources.folders import move_if_exists

ARCHIVE_DIR = "_earlier_runs"


def sanitize_dir_name(name: str) -> str:
    """Percent-encode a title or country as a single, non-hidden directory name to prevent path traversal."""
    if not name:
        raise ValueError("A report needs a name")
    return re.sub(
        r"^[._]", lambda match: f"%{ord(match[0]):02X}", quote(name, safe=" ")
    )


@dataclass(frozen=True)
class Reports:
    """An output directory with one Parquet table per report.

    A write overwrites only the named report. Output is staged and moved into place only when complete, so a failed
    rerun leaves the previous version readable. Replaced versions are archived in `ARCHIVE_DIR`.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, out_dir: str | None, job_name: str) -> "Reports":
        """Return a `Reports` rooted at ``out_dir``, or at a new directory for this job run if it is not set."""
        return cls(spark, resolve_output_dir(spark, out_dir, job_name))

    def path(self, name: str) -> str:
        """Return the path of the named report."""
        return f"{self.folder}/{sanitize_dir_name(name)}"

    def under(self, name: str) -> "Reports":
        """Return a `Reports` rooted at the named subdirectory."""
        return Reports(self.spark, self.path(name))

    def publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` with a staging directory, promote its output to the named report and return that path."""
        run_id = uuid.uuid4().hex
        staging_dir = f"{self.folder}/_staged-{run_id}"
        write_fn(staging_dir)
        move_if_exists(
            self.spark,
            self.path(name),
            f"{self.folder}/{ARCHIVE_DIR}/{sanitize_dir_name(name)}/{run_id}",
        )
        move_if_exists(self.spark, staging_dir, self.path(name))
        return self.path(name)

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``df`` as the named report and return a DataFrame backed by the written files."""
        path = self.publish(
            name,
            lambda staging_dir: df.write.parquet(staging_dir, partitionBy=partition_by),
        )
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, name: str) -> DataFrame:
        """Read the named report."""
        return self.spark.read.parquet(self.path(name))
