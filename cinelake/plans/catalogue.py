"""Queries over the catalogue, user-created lists and the related-movie graph."""

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators.catalogue import (
    deduplicate_catalogue,
    describe_lists,
    favourite_movies,
    build_movie_profiles,
    rank_watched_people,
    extract_related_links,
    build_yearly_rankings,
)
from cinelake.operators.graph import (
    connected_components,
    find_nearest_origins,
    page_rank,
)
from cinelake.operators.keywords import extract_text_keywords
from cinelake.operators.overlap import find_co_listed_movies
from cinelake.operators.terms import select_movie_texts, get_word_list
from cinelake.sources.tables import read_table


def movie_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per movie: catalogue entry, comment and review statistics, lists, and ten keywords."""
    table_names = ("movie_essay", "film_critics", "doulist_movie_detail", "word_lists")
    comments_df, metadata_df, members_df, word_lists_df = (
        read_table(spark, data_dir, name) for name in table_names
    )
    keywords_df = extract_text_keywords(
        select_movie_texts(comments_df, "comment"),
        get_word_list(word_lists_df, "stop"),
        count=10,
    )
    return build_movie_profiles(
        _read_catalogue(spark, data_dir),
        comments_df,
        metadata_df,
        members_df,
        keywords_df,
    )


def list_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user-created list's size, mean rating and number of watched movies."""
    lists_df = read_table(spark, data_dir, "doulist")
    members_df = read_table(spark, data_dir, "doulist_movie_detail")
    return describe_lists(
        lists_df,
        members_df,
        _read_catalogue(spark, data_dir),
        read_table(spark, data_dir, "movie_base_info"),
    )


def list_co_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten movies that most often co-occur with each movie in user-created lists."""
    return find_co_listed_movies(read_table(spark, data_dir, "doulist_movie_detail"))


def watched_people_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the directors, writers and actors of the owner's watched movies by number of appearances."""
    return rank_watched_people(
        _read_catalogue(spark, data_dir), read_table(spark, data_dir, "movie_base_info")
    )


def yearly_movie_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten movies for each release year."""
    return build_yearly_rankings(
        _read_catalogue(spark, data_dir), read_table(spark, data_dir, "movie_base_info")
    )


def also_like_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's PageRank in the related-movie graph."""
    return page_rank(*_read_movie_graph(spark, data_dir)).withColumnRenamed(
        "node", "movieid"
    )


def also_like_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the related-movie graph, such as a series with no links to other movies."""
    return connected_components(*_read_movie_graph(spark, data_dir)).withColumnRenamed(
        "node", "movieid"
    )


def also_like_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie, return the nearest of the owner's favourites and the number of hops from that favourite."""
    favourites_df = favourite_movies(
        read_table(spark, data_dir, "movie_base_info")
    ).toDF("node")
    return find_nearest_origins(
        *_read_movie_graph(spark, data_dir), favourites_df
    ).toDF("movieid", "hops", "nearest_favourite")


def _read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_catalogue(read_table(spark, data_dir, "movie_detail"))


def _read_movie_graph(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    catalogue_df = _read_catalogue(spark, data_dir)
    return catalogue_df.select("movieid").toDF("node"), extract_related_links(
        catalogue_df
    )
