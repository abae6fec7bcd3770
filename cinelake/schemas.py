"""Schemas for all tables and feeds, defined once and shared by readers, decoders and writers."""

from collections.abc import Mapping
from dataclasses import dataclass

CDC_MESSAGE_SCHEMA = "topic string, msg_partition int, msg_offset bigint, msg_time timestamp, msg_key string, msg_value string"
REVIEW_MESSAGE_SCHEMA = "msg_partition int, msg_offset bigint, msg_time timestamp, msg_key string, msg_value binary"
SAVED_OFFSET_SCHEMA = "group_id string, ledger_key string, next_offset string"
TEXT_FILE_SCHEMA = "path string, modified_time timestamp, content string"
REVIEW_STORE_SCHEMA = "row_key string, content string"
WORD_LIST_SCHEMA = "word string, list_name string"
ACCOUNT_CHECK_SCHEMA = "id bigint, user_url string, verdict string"
METRIC_RECORD_SCHEMA = (
    "id string, start_time timestamp, end_time timestamp, record_count bigint, record_type string, "
    "batch_record_id string, created_time timestamp, updated_time timestamp"
)

# These columns uniquely identify a CDC message and order a row's changes from oldest to newest.
MESSAGE_POSITION_COLUMNS = ("topic", "msg_partition", "msg_offset")
AUDIT_COLUMNS = ("created_time", "updated_time")


@dataclass(frozen=True)
class TableSpec:
    """Definition of a replicated table with primary key ``id``.

    ``columns`` maps column names to Spark types. Columns in ``not_copied`` are never copied from source rows.
    ``main_text`` holds the name of the main text column and its maximum length in the source schema.
    """

    name: str
    columns: Mapping[str, str]
    not_copied: tuple[str, ...] = AUDIT_COLUMNS
    main_text: tuple[str, int] | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def payload_columns(self) -> dict[str, str]:
        return {
            name: data_type
            for name, data_type in self.columns.items()
            if name not in self.not_copied
        }


def columns(*declarations: str) -> dict[str, str]:
    """Parse comma-separated ``name type`` pairs into a column mapping for :class:`TableSpec`."""
    return dict(pair.split() for pair in ",".join(declarations).split(","))


_AUDIT_SCHEMA = "created_time timestamp_ntz, updated_time timestamp_ntz"

MOVIE_LISTS = TableSpec(
    "doulist",
    columns(
        "id bigint, movieid string, doulist_url string, doulist_name string, doulist_intr string",
        "user_name string, user_url string, collect_num int, recommend_num int, movie_num int",
        "doulist_crateddate date, doulist_updateddate date",
        _AUDIT_SCHEMA,
    ),
    main_text=("doulist_intr", 1024),
)
LIST_MEMBERS = TableSpec(
    "doulist_movie_detail",
    columns("id bigint, movieid string, doulist_url string", _AUDIT_SCHEMA),
    main_text=("doulist_url", 128),
)
REVIEW_METADATA = TableSpec(
    "film_critics",
    columns(
        "id bigint, movieid string, film_critics_url string, title string, user_name string, user_url string",
        "comment_rate double, comment_time date, useless_num int, useful_num int, like_num int, recommend_num int",
        "review string",
        _AUDIT_SCHEMA,
    ),
    not_copied=("like_num", *AUDIT_COLUMNS),
    main_text=("title", 64),
)
VIEWING_LOG = TableSpec(
    "movie_base_info",
    columns(
        "id bigint, movieid string, movie_name string, view_date date, personal_rate int, personal_tags string",
        "intro string, isviewed string",
        _AUDIT_SCHEMA,
    ),
    main_text=("intro", 1024),
)
RELATED_MOVIE_SLOTS = range(1, 11)
CATALOGUE = TableSpec(
    "movie_detail",
    columns(
        "id bigint, movieid string, movie_url string, movie_name string, director string, writers string",
        "stars string, genres string, country string, official_site string, language string, release_date string",
        "also_known_as string, runtime string, imdb_url string, site_rate double, rate_num int",
        "star_5 string, star_4 string, star_3 string, star_2 string, star_1 string",
        "comparison_1 string, comparison_2 string, tags string, storyline string",
        *(
            f"also_like_{slot}_name string, also_like_{slot}_url string"
            for slot in RELATED_MOVIE_SLOTS
        ),
        "essay_collect_url string, film_critics_url string, doulists_url string",
        "viewed_num int, want_to_view_num int, image_url string",
        _AUDIT_SCHEMA,
    ),
    main_text=("storyline", 1024),
)
COMMENTS = TableSpec(
    "movie_essay",
    columns(
        "id bigint, movieid string, user_name string, user_url string, comment string, comment_rate string",
        "comment_time date",
        _AUDIT_SCHEMA,
    ),
    main_text=("comment", 512),
)
INGEST_METRICS = TableSpec(
    "steaming_record",
    columns(
        "id string, start_time timestamp_ntz, end_time timestamp_ntz, record_count bigint, record_type string",
        "batch_record_id string",
        _AUDIT_SCHEMA,
    ),
)
SMOKE_TABLE = TableSpec("tbl", columns("id bigint, title string, author string"))

REPLICATED_TABLES = (
    MOVIE_LISTS,
    LIST_MEMBERS,
    REVIEW_METADATA,
    VIEWING_LOG,
    CATALOGUE,
    COMMENTS,
)

TABLE_SCHEMAS = {
    "cdc_messages": CDC_MESSAGE_SCHEMA,
    "review_messages": REVIEW_MESSAGE_SCHEMA,
    "saved_offsets": SAVED_OFFSET_SCHEMA,
    "text_files": TEXT_FILE_SCHEMA,
    "review_store": REVIEW_STORE_SCHEMA,
    "word_lists": WORD_LIST_SCHEMA,
    "account_checks": ACCOUNT_CHECK_SCHEMA,
    **{spec.name: spec.ddl for spec in REPLICATED_TABLES},
}
