"""CSV export with lossless round trips.

By default, Spark trims values, escapes quotes with a backslash and ends a record at every line
break. The options used here preserve whitespace, quotes and embedded newlines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopwright.sources.files import replacing

# Multiline CSV is not splittable (one task reads each file), so keep files small.
RECORDS_PER_FILE = 250_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def save_csv(rows: DataFrame, target: str, name: str) -> DataFrame:
    """Write output `name` as CSV, replacing any previous output, and read it back.

    Nulls and empty strings are both written as empty fields and read back as null.
    """
    writer = rows.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=RECORDS_PER_FILE
    )
    with replacing(rows.sparkSession, target, name) as path:
        writer.csv(path)
    return read_saved_csv(rows.sparkSession, f"{target}/{name}", rows.schema)


def read_saved_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read files written by `save_csv`. Strings such as NA are not treated as null."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True).schema(schema).csv(path)
