"""Split text files into numbered records: ``path, modified_time, pos, piece``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.text import escape_regex
from cinelake.workspace import materialize, repartition_small_input


def split_file_contents(
    files: DataFrame, delimiter: str | None = None, containing: str = ""
) -> DataFrame:
    """Split each file into records numbered from 0, and keep those that include the substring ``containing``.

    ``files`` is a table of whole files (``path, modified_time, content``) or a scan by
    :func:`cinelake.sources.text_files.read_text_folder` with the same delimiter. Without a delimiter, records are
    lines terminated by LF, CR or CRLF.
    """
    is_match = F.col("piece").contains(containing)
    if "content" in files.columns:
        pattern = escape_regex(delimiter) if delimiter else r"\r\n?|\n"
        records = F.posexplode(F.split("content", pattern)).alias("pos", "piece")
        return (
            repartition_small_input(files)
            .select("path", "modified_time", records)
            .filter(is_match)
        )

    # Row ids are consecutive within a task, so each record's position can be derived from its split's first row id
    # and the row counts of the preceding splits, without sorting any file.
    numbered = files.withColumns(
        {
            "row": F.monotonically_increasing_id(),
            "piece": F.when(is_match, F.col("piece")),
        }
    )
    numbered = materialize(numbered, "pieces")
    split_keys = ["path", "split_start"]
    split_stats = numbered.groupBy(split_keys).agg(
        F.min("row").alias("first_row"), F.count("*").alias("size")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy("path").orderBy("split_start")
    ) - F.col("size")
    offsets = split_stats.select(
        *split_keys, (preceding_count - F.col("first_row")).alias("shift")
    )
    pos = (F.col("row") + F.col("shift")).cast("int").alias("pos")
    return (
        numbered.dropna(subset="piece")
        .join(offsets, split_keys)
        .select("path", "modified_time", pos, "piece")
    )
