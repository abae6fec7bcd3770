"""Tokenization, document building and keyword extraction for movie reviews and comments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.jobs import Lake, write_keywords
from cinelake.models.segmenter import train_statistical_tokenizer
from cinelake.operators.catalogue import deduplicate_catalogue
from cinelake.operators.changes import PRODUCTION_CAPTURE
from cinelake.operators.documents import (
    build_document_parts,
    build_documents,
    join_documents,
)
from cinelake.operators.grouping import filter_not_null
from cinelake.operators.keywords import (
    SCOPES,
    select_top_terms,
    compare_with_tags,
    extract_movie_keywords,
    format_keywords,
    count_terms_by_scope,
    score_terms,
    extract_text_keywords,
    extract_title_weighted_keywords,
    find_stop_word_candidates,
    build_word_clouds,
)
from cinelake.operators.reviews import split_row_keys
from cinelake.operators.segmentation import build_dictionary_tokenizer, find_new_words
from cinelake.operators.similarity import similar_movies
from cinelake.operators.terms import (
    Tokenizer,
    count_terms,
    count_terms_and_texts,
    cut_into_pairs,
    select_movie_texts,
    select_review_texts,
    drop_stop_words,
    get_word_list,
)
from cinelake.schemas import COMMENTS
from cinelake.sinks.datasets import write_dataset
from cinelake.sources.tables import read_table, stream_table
from cinelake.workspace import new_temp_path, run_concurrently, repartition_small_input

# Tokens left in crawled text by HTML markup and missing values.
CRAWLER_NOISE_TERMS = ("amp", "br", "null")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each short comment with the dictionary-free bigram tokenizer."""
    comments = repartition_small_input(read_table(spark, data_dir, "movie_essay"))
    return cut_into_pairs(comments.select("id", F.col("comment").alias("text")))


def tokenize_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each stored review by longest match against the user dictionary."""
    texts = select_review_texts(read_table(spark, data_dir, "review_store"), "row_key")
    return _load_dictionary_tokenizer(spark, data_dir)(texts).select("row_key", "terms")


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each stored review and remove stop words, preserving the original term positions."""
    tokenized = cut_into_pairs(
        select_review_texts(read_table(spark, data_dir, "review_store"), "row_key")
    )
    terms = tokenized.select(
        "row_key", F.posexplode_outer("terms").alias("pos", "term")
    )
    return drop_stop_words(
        filter_not_null(terms, "term"), _read_stop_words(spark, data_dir)
    )


def term_counts(
    spark: SparkSession,
    data_dir: str,
    extra_stop_words: Sequence[str] = CRAWLER_NOISE_TERMS,
) -> DataFrame:
    """For each movie, count each term's occurrences and the reviews that contain it."""
    tokenized = cut_into_pairs(_read_review_texts(spark, data_dir))
    stop_words = _read_stop_words(spark, data_dir)
    return count_terms_and_texts(
        tokenized, stop_words, extra_stop_words
    ).withColumnRenamed("texts", "reviews")


def score_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF score of every term in each movie's short comments."""
    counts = count_terms(
        cut_into_pairs(_read_comment_texts(spark, data_dir)),
        _read_stop_words(spark, data_dir),
    )
    return score_terms(counts).drop("scope")


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each movie's top 20 keywords from its long reviews."""
    return extract_text_keywords(
        _read_review_texts(spark, data_dir, deal=False),
        _read_stop_words(spark, data_dir),
    )


def score_keywords_titled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each movie's keywords from review titles and bodies, giving titles double weight."""
    titles = select_movie_texts(read_table(spark, data_dir, "film_critics"), "title")
    return extract_title_weighted_keywords(
        titles, _read_review_texts(spark, data_dir), _read_stop_words(spark, data_dir)
    )


def render_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each movie's review keywords as one string, append the rows to a dataset and return it."""
    return write_dataset(
        format_keywords(top_keywords(spark, data_dir)),
        new_temp_path(spark, "keyword-lists"),
    )


def union_keyword_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term counts used to rank keywords in all three scopes, labelled by a ``scope`` column."""
    counts = count_terms_by_scope(*_read_corpus(spark, data_dir))
    unpivoted = counts.unpivot(["movieid", "term"], list(SCOPES), "scope", "tf")
    return unpivoted.filter(F.col("tf") > 0).select("scope", "movieid", "term", "tf")


def sink_parquet_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append formatted review keywords, then comment keywords, to one dataset and return the full dataset."""
    output_path, (reviews, comments, stop_words) = new_temp_path(
        spark, "keyword-lists"
    ), _read_corpus(spark, data_dir, deal=False)
    for scope, texts in {"review": reviews, "comment": comments}.items():
        keyword_lists = format_keywords(extract_text_keywords(texts, stop_words))
        dataset = write_dataset(
            keyword_lists.select(F.lit(scope).alias("scope"), "*"),
            output_path,
            ["scope"],
        )
    return dataset


def job_movie_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each movie's top 20 keywords from reviews, comments and both combined."""
    reviews = read_table(spark, data_dir, "review_store")
    comments = read_table(spark, data_dir, "movie_essay")
    return write_keywords(
        reviews,
        comments,
        _read_stop_words(spark, data_dir),
        new_temp_path(spark, "keywords"),
    )


def job_feeds_to_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending changes and reviews into copies of the replica and review store, then rank their keywords."""
    lake = Lake(spark, new_temp_path(spark, "lake"), PRODUCTION_CAPTURE.only(COMMENTS))
    seed_tables = {COMMENTS.name: read_table(spark, data_dir, COMMENTS.name)}
    run_concurrently(
        spark,
        lambda: lake.replica.seed(
            seed_tables, read_table(spark, data_dir, "saved_offsets")
        ),
        lambda: lake.reviews.seed(read_table(spark, data_dir, "review_store")),
    )
    streams = (
        stream_table(spark, data_dir, name)
        for name in ("cdc_messages", "review_messages")
    )
    return lake.refresh(*streams, _read_stop_words(spark, data_dir))


def keywords_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each movie's keywords in all three scopes using the dictionary tokenizer."""
    return extract_movie_keywords(
        *_read_corpus(spark, data_dir, deal=False),
        tokenizer=_load_dictionary_tokenizer(spark, data_dir)
    )


def keywords_statistical_segmenter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract movie keywords in all three scopes with a corpus-trained tokenizer that learns names and new words."""
    reviews, comments, _ = _read_corpus(spark, data_dir)
    tokenizer = train_statistical_tokenizer(
        reviews.unionByName(comments), read_table(spark, data_dir, "word_lists")
    )
    return extract_movie_keywords(
        *_read_corpus(spark, data_dir, deal=False), tokenizer=tokenizer
    )


def keywords_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly word clouds from each movie's comments."""
    comments = filter_not_null(
        read_table(spark, data_dir, "movie_essay"), "comment_time"
    )
    texts = select_movie_texts(
        comments.withColumn("month_start", F.trunc("comment_time", "month")),
        "comment",
        "month_start",
    )
    group_keys = ["movieid", "month_start"]
    return build_word_clouds(
        count_terms(
            cut_into_pairs(texts), _read_stop_words(spark, data_dir), group_keys
        ),
        group_keys,
    )


def keywords_vs_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each movie's keywords against its catalogue tags and suggest unmatched keywords as new tags."""
    counts = count_terms_by_scope(
        *_read_corpus(spark, data_dir), _load_dictionary_tokenizer(spark, data_dir)
    )
    combined_counts = counts.select(
        "movieid", "term", F.col("join").alias("tf")
    ).filter(F.col("tf") > 0)
    catalogue = deduplicate_catalogue(read_table(spark, data_dir, "movie_detail"))
    return compare_with_tags(select_top_terms(score_terms(combined_counts)), catalogue)


def stopword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that occur for at least half of all movies and are not already stop words."""
    reviews, comments, stop_words = _read_corpus(spark, data_dir)
    return find_stop_word_candidates(
        count_terms(cut_into_pairs(reviews.unionByName(comments)), stop_words)
    )


def dictionary_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent, high-cohesion character n-grams in reviews that are not in any word list."""
    return find_new_words(
        _read_review_texts(spark, data_dir), read_table(spark, data_dir, "word_lists")
    ).drop("bond")


def similar_movies_by_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's five approximate nearest neighbours by comment keywords.

    The results are at least 90% as similar as the exact top five.
    """
    comments = _read_comment_texts(spark, data_dir, deal=False)
    return similar_movies(
        extract_text_keywords(comments, _read_stop_words(spark, data_dir)), quality=0.9
    )


def concat_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each movie's review bodies into one document, ordered by row key."""
    return build_documents(
        _read_reviews_with_keys(spark, data_dir), "row_key"
    ).withColumnRenamed("texts", "reviews")


def concat_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each movie's short comments into one document, ordered by id."""
    return build_documents(
        _read_comments_with_ids(spark, data_dir), "id"
    ).withColumnRenamed("texts", "comments")


def comment_document_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each movie's comments into ordered chunks of about 64 KB to support documents of any size."""
    return build_document_parts(
        _read_comments_with_ids(spark, data_dir), "id"
    ).withColumnRenamed("texts", "comments")


def join_reviews_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one document of reviews followed by comments for each movie that has both."""
    return join_documents(
        _read_reviews_with_keys(spark, data_dir),
        "row_key",
        _read_comments_with_ids(spark, data_dir),
        "id",
    )


def _read_review_texts(
    spark: SparkSession, data_dir: str, deal: bool = True
) -> DataFrame:
    return select_review_texts(read_table(spark, data_dir, "review_store"), deal=deal)


def _read_comment_texts(
    spark: SparkSession, data_dir: str, deal: bool = True
) -> DataFrame:
    return select_movie_texts(
        read_table(spark, data_dir, "movie_essay"), "comment", deal=deal
    )


def _read_reviews_with_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_row_keys(
        read_table(spark, data_dir, "review_store")
    ).withColumnRenamed("content", "text")


def _read_comments_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_not_null(
        read_table(spark, data_dir, "movie_essay"), "movieid"
    ).withColumnRenamed("comment", "text")


def _read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_word_list(read_table(spark, data_dir, "word_lists"), "stop")


def _read_corpus(
    spark: SparkSession, data_dir: str, deal: bool = True
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        _read_review_texts(spark, data_dir, deal),
        _read_comment_texts(spark, data_dir, deal),
        _read_stop_words(spark, data_dir),
    )


def _load_dictionary_tokenizer(spark: SparkSession, data_dir: str) -> Tokenizer:
    return build_dictionary_tokenizer(
        get_word_list(read_table(spark, data_dir, "word_lists"), "dictionary")
    )
