"""Read and write reports as directories of sorted CSV files that round-trip without data loss."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import StructType

# Standard CSV quoting, with whitespace preserved. Null is written as an empty field and an empty string as "".
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap the number of rows per file.
ROWS_PER_FILE = 1_000_000


def read_csv_report(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    # Spark reads any field equal to nullValue as null, so use a random sentinel that will not collide with real data.
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex)
        .csv(location)
    )


def write_csv_report(
    df: DataFrame,
    location: str,
    order_by: Sequence[Column | str],
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite the report and read it back. Rows are sorted by ``order_by`` across files, in file name order.

    ``headers`` optionally selects the columns and maps them to CSV headers. Array columns are serialized as JSON.
    """
    headers = headers or dict(zip(df.columns, df.columns, strict=True))
    json_columns = {
        name: to_json(name) for name, dtype in df.dtypes if dtype.startswith("array")
    }
    report_df = (
        df.orderBy(*order_by)
        .withColumns(json_columns)
        .select(*headers)
        .toDF(*headers.values())
    )
    report_df.write.mode("overwrite").options(
        **CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(location)
    return read_csv_report(df.sparkSession, location, report_df.schema).toDF(*headers)
