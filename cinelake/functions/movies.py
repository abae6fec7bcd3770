"""Parse crawled movie and comment attributes, most of which are stored as free-form text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelake.schemas import RELATED_MOVIE_SLOTS


def list_entries(text: Column | str) -> Column:
    """Split a ``/``-separated list into distinct, non-empty entries, preserving order. Null gives an empty array."""
    entries = F.transform(
        F.split(F.coalesce(text, F.lit("")), "/"), lambda entry: F.trim(entry)
    )
    return F.array_distinct(F.array_remove(entries, ""))


def parse_stars(rating_col: str = "comment_rate") -> Column:
    """Parse a comment's star rating from 1 to 5. Any other value is treated as unrated and becomes null."""
    rating = F.col(rating_col)
    return F.when(rating.isin("1", "2", "3", "4", "5"), rating.try_cast("int"))


def clean_site_rating(rating_col: str = "site_rate") -> Column:
    """Return a movie's site rating, or null if it is 0 (unrated) or outside the ten-point scale."""
    rating = F.col(rating_col)
    return F.when((rating > 0) & (rating <= 10), rating)


def release_year(release_date: Column | str = "release_date") -> Column:
    """Extract the leading year from a release date, or null for values such as ``tba``."""
    return F.regexp_substr(release_date, F.lit(r"\A[0-9]{4}")).cast("int")


def percentage(text: Column | str) -> Column:
    """Parse the number in a percentage such as ``42.8%``, returning null for any other format."""
    return F.regexp_substr(text, F.lit(r"\A[0-9]+(?:\.[0-9]+)?(?=%\z)")).cast("double")


def extract_related_movieids() -> Column:
    """Extract the movie IDs from a catalogue row's related-movie URLs, keeping duplicates."""
    movieids = [
        F.regexp_extract(f"also_like_{slot}_url", "/subject/([0-9]+)/", 1)
        for slot in RELATED_MOVIE_SLOTS
    ]
    return F.filter(F.array(*movieids), lambda movieid: movieid != "")
