"""Helpers for reading and writing input tables without Spark."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from plumbline.runtime import arrow_schema
from plumbline.sources.tables import SCHEMAS


def load_table(data_dir, name) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def save(data_dir, name, rows, part=None) -> str:
    """Write a table as a single Parquet file or, if ``part`` is set, as a part file in the table's directory."""
    path = Path(data_dir) / f"{name}.parquet"
    path = path if part is None else path / f"part-{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema(SCHEMAS[name])), path)
    return str(data_dir)


def to_line_records(files: list[list[str]]) -> list[dict]:
    """Flatten files, each given as a list of lines, into one record per line."""
    lines = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, file_lines in enumerate(files, 1)
        for line_no, text in enumerate(file_lines, 1)
    ]
    return [{"row_id": row_id, **line} for row_id, line in enumerate(lines, 1)]
