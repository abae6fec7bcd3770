"""Tail the crawler's review files as it appends to them.

Each call ingests the frames completed since the previous run. A file's position is its number of complete frames.
Changes are detected by file size, regardless of modification time, and a truncated file is treated as new. Source
files are never modified.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.text import escape_regex
from cinelake.operators.grouping import latest_per_key, lookup_join
from cinelake.operators.reviews import (
    CRAWLER_FORMAT,
    ReviewFormat,
    get_valid_frames,
    parse_file_frames,
    get_rejected_frames,
)
from cinelake.sinks.batch_log import BatchLog
from cinelake.sinks.keyed_table import KeyedTable
from cinelake.sinks.stores import ReviewStore
from cinelake.sources.text_files import count_delimiters, list_files, read_text_files
from cinelake.streaming.review_ingest import frame_quarantine
from cinelake.workspace import discarding_intermediates, materialize, run_concurrently

_CHECKPOINT_SCHEMA = "path string, address string, run int, size bigint, first_frame bigint, end_frame bigint"


class ReviewFileTailer:
    """Incrementally load review files into ``store``, checkpointing progress in the ``positions`` directory.

    Each run first records its frame ranges in a write-ahead log. After a failure, the next call replays those ranges
    before reading new data, so every frame is delivered exactly once. Positions are committed last.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        positions: str,
        review_format: ReviewFormat = CRAWLER_FORMAT,
    ):
        self.store = ReviewStore(spark, store)
        self._spark = spark
        self._layout = review_format
        self._quarantine = frame_quarantine(spark, store)
        self._intentions = BatchLog(spark, f"{positions}/intended", _CHECKPOINT_SCHEMA)
        self._positions = KeyedTable(
            spark,
            f"{positions}/reached",
            _CHECKPOINT_SCHEMA,
            ["path"],
            lambda df, keys: latest_per_key(df, keys, ["run"]),
        )

    def follow_folder(self, input_dir: str) -> ReviewStore:
        """Ingest new frames under ``input_dir``. Only files whose size changed are read, in splits from the start."""
        spark = self._spark
        delimiter = self._layout.delimiter

        def collect_uris(files_df: DataFrame) -> list[str]:
            # Safe to collect: Spark already holds the full file listing on the driver.
            return [row.address for row in files_df.select("address").collect()]

        def get_file_stats() -> DataFrame | None:
            resized_df = materialize(
                self._resized(list_files(spark, input_dir)).select("path", "address"),
                "files",
            )
            if resized_df.isEmpty():
                return None
            return count_delimiters(spark, collect_uris(resized_df), delimiter).join(
                resized_df, "path"
            )

        return self._follow(
            get_file_stats,
            lambda ranges_df: read_text_files(
                spark, collect_uris(ranges_df), delimiter
            ),
        )

    def follow_table(self, files_df: DataFrame) -> ReviewStore:
        """Ingest new frames from a table holding each file's current ``path, modified_time, content``."""
        file_stats_df = files_df.select(
            "path",
            F.col("path").alias("address"),
            F.octet_length("content").cast("bigint").alias("size"),
            F.regexp_count(
                "content", F.lit(escape_regex(self._layout.delimiter))
            ).alias("delimiters"),
        )
        return self._follow(
            lambda: self._resized(file_stats_df),
            lambda ranges_df: files_df.join(ranges_df, "path", "left_semi"),
        )

    def _follow(
        self,
        get_file_stats: Callable[[], DataFrame | None],
        read_files: Callable[[DataFrame], DataFrame],
    ) -> ReviewStore:
        with discarding_intermediates(self._spark):
            run_id = (self._positions.read().agg(F.max("run")).first()[0] or 0) + 1
            if _format_run_label(run_id) in self._intentions:
                self._carry_out(run_id, read_files)
                run_id += 1
            if (files_df := get_file_stats()) is not None:
                ranges_df = materialize(self._steps(files_df, run_id), "steps")
                if not ranges_df.isEmpty():
                    self._intentions.append(ranges_df, _format_run_label(run_id))
                    self._carry_out(run_id, read_files)
        return self.store

    def _resized(self, files_df: DataFrame) -> DataFrame:
        review_files_df = files_df.filter(F.col("path").contains(self._layout.folder))
        return review_files_df.join(
            self._positions.read(), ["path", "size"], "left_anti"
        )

    def _steps(self, files_df: DataFrame, run_id: int) -> DataFrame:
        checkpoint_df = self._positions.read().select(
            "path", F.col("size").alias("old_size"), "end_frame"
        )
        first_frame = F.when(
            F.col("size") >= F.col("old_size"), F.col("end_frame")
        ).otherwise(0)
        range_cols = first_frame.alias("first_frame"), F.greatest(
            first_frame, "delimiters"
        ).alias("end_frame")
        return files_df.join(checkpoint_df, "path", "left").select(
            "path", "address", F.lit(run_id).alias("run"), "size", *range_cols
        )

    def _carry_out(
        self, run_id: int, read_files: Callable[[DataFrame], DataFrame]
    ) -> None:
        ranges_df = self._intentions.read(_format_run_label(run_id))
        label = f"tail-{_format_run_label(run_id)}"
        frames_df = lookup_join(
            parse_file_frames(read_files(ranges_df), self._layout).drop(
                "modified_time"
            ),
            ranges_df,
            "path",
        )
        frames_df = materialize(
            frames_df.filter("pos >= first_frame AND pos < end_frame"), "frames"
        )
        run_concurrently(
            self._spark,
            lambda: self.store.upsert(get_valid_frames(frames_df), label),
            lambda: self._quarantine.upsert(
                get_rejected_frames(frames_df, ["path", "pos"]), label
            ),
        )
        self._positions.upsert(ranges_df, label)


def _format_run_label(run_id: int) -> str:
    return f"{run_id:010d}"
