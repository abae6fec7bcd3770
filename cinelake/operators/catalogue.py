"""Reports on the movie catalogue, user-created lists and the owner's viewing log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.movies import (
    clean_site_rating,
    list_entries,
    extract_related_movieids,
    release_year,
    parse_stars,
)
from cinelake.operators.grouping import (
    latest_per_key,
    lookup_join,
    filter_not_null,
    top_n_per_group,
)
from cinelake.operators.keywords import collect_ranked_list

_ROLE_COLUMNS = {"director": "director", "writer": "writers", "actor": "stars"}


def deduplicate_catalogue(details: DataFrame) -> DataFrame:
    """Return the latest row for each movie. Re-crawled movies have several rows; the highest id is the latest."""
    return latest_per_key(filter_not_null(details, "movieid"), ["movieid"], ["id"])


def watched_movies(viewing_log: DataFrame) -> DataFrame:
    """Return the distinct movies the owner has watched, with a ``watched`` flag. Wish-list entries are excluded."""
    return (
        viewing_log.filter(F.col("isviewed") == "1")
        .select("movieid", F.lit(True).alias("watched"))
        .distinct()
    )


def favourite_movies(viewing_log: DataFrame) -> DataFrame:
    """Return the watched movies that the owner rated four or five stars."""
    return watched_movies(viewing_log.filter(F.col("personal_rate").isin(4, 5))).select(
        "movieid"
    )


def extract_related_links(catalogue: DataFrame) -> DataFrame:
    """Return distinct ``source, target`` edges from each movie to the other catalogued movies it recommends."""
    targets = F.array_except(extract_related_movieids(), F.array("movieid"))
    edges = catalogue.select(
        F.col("movieid").alias("source"), F.explode(targets).alias("target")
    )
    return lookup_join(
        edges, catalogue.select(F.col("movieid").alias("target")), "target", "left_semi"
    )


def build_movie_profiles(
    catalogue: DataFrame,
    comments: DataFrame,
    review_metadata: DataFrame,
    list_members: DataFrame,
    keywords: DataFrame,
) -> DataFrame:
    """Build one profile per catalogued movie. Each input is aggregated to one row per movie before the join."""
    rating = F.col("comment_rate")
    aggregates = [
        comments.groupBy("movieid").agg(
            F.count("*").alias("comments"), F.avg(parse_stars()).alias("comment_stars")
        ),
        review_metadata.groupBy("movieid").agg(
            F.count("*").alias("reviews"),
            F.avg(F.when(rating.between(1, 5), rating)).alias("review_stars"),
            F.sum("useful_num").alias("useful_votes"),
        ),
        list_members.groupBy("movieid").agg(
            F.count_distinct("doulist_url").alias("lists")
        ),
        keywords.groupBy("movieid").agg(collect_ranked_list("term").alias("keywords")),
    ]
    profiles = catalogue.select(
        "movieid",
        "site_rate",
        release_year().alias("release_year"),
        list_entries("director").alias("directors"),
    )
    for aggregate in aggregates:
        profiles = profiles.join(aggregate, "movieid", "left")
    profiles = profiles.fillna(0, ["comments", "reviews", "useful_votes", "lists"])
    return profiles.withColumn("keywords", F.coalesce("keywords", F.array()))


def describe_lists(
    lists: DataFrame,
    list_members: DataFrame,
    catalogue: DataFrame,
    viewing_log: DataFrame,
) -> DataFrame:
    """Return each list's declared and actual size, mean movie rating, and number of movies the owner has watched."""
    ratings = catalogue.select("movieid", clean_site_rating().alias("rate"))
    movies = ratings.join(watched_movies(viewing_log), "movieid", "full")
    list_stats = (
        lookup_join(
            filter_not_null(list_members, "doulist_url")
            .select("doulist_url", "movieid")
            .distinct(),
            movies,
            "movieid",
            "left",
        )
        .groupBy("doulist_url")
        .agg(
            F.count("movieid").alias("movies"),
            F.count("rate").alias("rated_movies"),
            F.avg("rate").alias("mean_rate"),
            F.count("watched").alias("watched_movies"),
        )
    )
    latest_lists = latest_per_key(
        filter_not_null(lists, "doulist_url"), ["doulist_url"], ["id"]
    )
    list_metadata = latest_lists.select(
        "doulist_url", "doulist_name", F.col("movie_num").alias("claimed_movies")
    )
    return list_metadata.join(list_stats, "doulist_url", "full").fillna(
        0, ["movies", "rated_movies", "watched_movies"]
    )


def rank_watched_people(catalogue: DataFrame, viewing_log: DataFrame) -> DataFrame:
    """Rank directors, writers and actors by watched movie count, with each person's top-rated watched movie."""
    roles = F.create_map(
        *(
            expr
            for role, name in _ROLE_COLUMNS.items()
            for expr in (F.lit(role), F.col(name))
        )
    )
    rating_sort_key = F.when(
        F.col("rate").isNotNull(), F.struct(-F.col("rate"), "movieid")
    )
    people = (
        catalogue.join(watched_movies(viewing_log), "movieid")
        .select(
            "movieid",
            clean_site_rating().alias("rate"),
            F.explode(roles).alias("role", "names"),
        )
        .withColumn("person", F.explode(list_entries("names")))
        .groupBy("role", "person")
        .agg(
            F.count("*").alias("movies"),
            F.min(rating_sort_key)["movieid"].alias("best_movieid"),
        )
    )
    # Derive ranks from a histogram of the few distinct counts to avoid sorting all of a role's people in one task.
    preceding_count = F.sum("count").over(
        Window.partitionBy("role").orderBy(F.desc("movies"))
    ) - F.col("count")
    join_key = F.struct("role", "movies").alias("tier")
    ranks = (
        people.groupBy("role", "movies")
        .count()
        .select(join_key, (preceding_count + 1).cast("int").alias("rank"))
    )
    return lookup_join(people.select("*", join_key), ranks, "tier").select(
        "role", "person", "movies", "rank", "best_movieid"
    )


def build_yearly_rankings(
    catalogue: DataFrame, viewing_log: DataFrame, count: int = 10, min_raters: int = 100
) -> DataFrame:
    """Rank each release year's best (rated 8 or more) and worst (below 5) movies with at least ``min_raters`` raters."""
    rating = clean_site_rating()
    chart = F.when(rating >= 8, "best").when(rating < 5, "worst")
    candidates = catalogue.filter(F.col("rate_num") >= min_raters).withColumns(
        {"release_year": release_year(), "chart": chart}
    )
    order_by = [
        F.when(F.col("chart") == "best", -rating).otherwise(rating),
        F.desc("rate_num"),
        "movieid",
    ]
    rankings = top_n_per_group(
        candidates.dropna(subset=["release_year", "chart"]),
        ["release_year", "chart"],
        order_by,
        count,
    )
    with_watched = rankings.join(watched_movies(viewing_log), "movieid", "left").fillna(
        False, "watched"
    )
    return with_watched.select(
        "release_year", "chart", "rank", "movieid", "movie_name", "site_rate", "watched"
    )
