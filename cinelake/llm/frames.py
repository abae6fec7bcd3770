"""DataFrame helpers shared by the corpus operators."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.operators.grouping import with_column_evaluated_once
from cinelake.workspace import materialize

_LOW_RESOURCE_SETTINGS = {
    # Delete shuffle files when the step ends instead of waiting for the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: the JVM and the Python worker each hold two copies of a batch of texts.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def row_key() -> Column:
    """Return a 16-byte document join key that tolerates null or duplicate ids. Identical rows share a key."""
    return F.unhex(F.md5(F.concat_ws(":", F.xxhash64(sanitize_text()), "doc_id")))


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Compute a struct once per row and add its fields as columns."""
    temp_col = temp_column_name()
    struct_df = with_column_evaluated_once(rows, temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.fieldNames()
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize an intermediate result in the shared directory, with settings that minimize disk and memory use."""
    conf = rows.sparkSession.conf
    original_settings = {name: conf.get(name) for name in _LOW_RESOURCE_SETTINGS}
    try:
        for name, value in _LOW_RESOURCE_SETTINGS.items():
            conf.set(name, value)
        return materialize(rows, purpose)
    finally:
        for name, value in original_settings.items():
            conf.set(name, value)
