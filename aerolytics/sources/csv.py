"""Headered CSV import and export that round-trips every value.

The options matter: JSON fields contain doubled quotes and commas, text may carry
leading or trailing spaces, and empty strings must stay distinct from NULL.

* ``escape='"'`` writes and reads quotes inside fields as doubled quotes, so JSON is
  never split across columns.
* The writer puts an empty string as ``""`` and NULL as an empty, unquoted field.
* The reader maps only unquoted empty fields to NULL: its ``nullValue`` is a NUL
  character that never occurs in the data, and quoted empty fields stay empty strings.
  Columns are read as declared, so codes such as ``007`` stay text.
* ``ignoreLeading/TrailingWhiteSpace=false`` keeps padding spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as one headered CSV folder, replacing any earlier export."""
    (df.write.mode("overwrite")
       .options(**_COMMON)
       .option("emptyValue", '""')
       .option("nullValue", "")
       .csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType, line_breaks: bool = True) -> DataFrame:
    """Read a headered CSV folder or file with an explicit schema.

    Columns are found by their names in the header, in whatever order they stand there;
    further columns are left out. Fields may contain line breaks, which makes one task read
    a whole file. Without ``line_breaks``, many tasks share a large file.
    """
    names = spark.read.options(**_COMMON).csv(path).columns
    missing = [f.name for f in schema.fields if f.name not in names]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    stored = StructType([schema[n] if n in schema.names else StructField(n, StringType()) for n in names])
    return (spark.read.options(**_COMMON)
            .option("multiLine", str(line_breaks).lower())
            .option("emptyValue", "")
            .option("nullValue", "\u0000")
            .option("mode", "FAILFAST")
            .schema(stored)
            .csv(path)
            .select(*schema.names))
