"""Read and write typed tables as directories of well-formed CSV files. For third-party files, see `deliveries`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from plumbline.functions.conditions import quoted
from plumbline.functions.csv_fields import as_text

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # By default this is the NUL character, which the parser would then drop from quoted text.
    "charToEscapeQuoteEscaping": '"',
    # An explicit line separator stops the parser from normalizing carriage returns inside quoted text.
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable (each is read by a single task), so cap their size.
ROWS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a new directory as CSV files with headers."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read CSV files whose headers match ``schema``. Null markers become null; other uncastable values fail."""
    string_schema = StructType(
        [StructField(field.name, StringType()) for field in schema]
    )
    raw_df = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    ).csv(folder, string_schema)
    return raw_df.selectExpr(
        *(
            f"cast({as_text(quoted(f.name))} AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
            for f in schema
        )
    )
