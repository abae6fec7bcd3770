"""Rank each movie's terms by TF-IDF.

Each movie is one document. ``score = tf * (ln((N + 1) / (df + 1)) + 1)``, where ``N`` is the number of movies with any
term and ``df`` the number with this term (Salton and Buckley, 1988, smoothed to support single-movie corpora).
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions.movies import list_entries
from cinelake.operators import leading_rows
from cinelake.operators.grouping import (
    add_up,
    lookup_join_by_frequency,
    filter_not_null,
    union_with_label,
    top_n_per_group,
)
from cinelake.operators.leading_rows import FREQUENCY_SCHEMA, VOCABULARY_CHUNK_SCHEMA
from cinelake.operators.terms import (
    Tokenizer,
    cut_into_pairs,
    shard_term_occurrences,
    estimate_shard_count,
    estimate_term_count,
    explode_terms,
    drop_stop_words,
)
from cinelake.workspace import materialize, run_concurrently

# Pickle the module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(leading_rows)

KEYWORD_COUNT = 20
SCOPES = ("review", "comment", "join")

_BUCKETS_PER_TASK = 6


def score_terms(counts: DataFrame, scopes: Sequence[str] = ("tf",)) -> DataFrame:
    """Compute TF-IDF scores from term counts, returning ``scope, movieid, term, tf, df, score``.

    ``counts`` has one row per ``movieid`` and ``term``. Each column named in ``scopes`` holds the counts for one
    corpus (0 where the term is absent), so all corpora share the same scans and a single join.
    """
    counts = materialize(counts, "term-counts")
    doc_freq_aggs = [
        F.count_if(F.col(scope) > 0).alias(f"df_{scope}") for scope in scopes
    ]
    per_movie = counts.groupBy("movieid").agg(
        *(F.max(scope).alias(scope) for scope in scopes)
    )
    # Most terms occur in only one movie. Excluding them shrinks the lookup table that every count is joined to.
    shared_terms = (
        counts.groupBy("term")
        .agg(F.count("*").alias("movies"), *doc_freq_aggs)
        .filter("movies > 1")
    )
    movie_counts, vocabulary = run_concurrently(
        counts.sparkSession,
        per_movie.agg(*doc_freq_aggs).first,
        lambda: materialize(shared_terms, "vocabulary"),
    )

    def build_score_struct(scope: str, movie_count: int) -> Column:
        tf = F.col(scope)
        doc_freq = F.coalesce(f"df_{scope}", F.lit(1))
        # Round to six decimals manually, because Spark's round() allocates a decimal object for every row.
        score = (
            F.floor(tf * (F.log((movie_count + 1) / (doc_freq + 1)) + 1) * 1e6 + 0.5)
            / 1e6
        )
        return F.struct(
            F.lit(scope).alias("scope"),
            tf.alias("tf"),
            doc_freq.alias("df"),
            score.alias("score"),
        )

    scope_scores = F.inline(F.array(*map(build_score_struct, scopes, movie_counts)))
    scores = lookup_join_by_frequency(counts, vocabulary, "term", "movies").select(
        "movieid", "term", scope_scores
    )
    return scores.filter("tf > 0").select(
        "scope", "movieid", "term", "tf", "df", "score"
    )


def select_top_terms(scores: DataFrame, count: int = KEYWORD_COUNT) -> DataFrame:
    """Return the top-scoring terms per scope and movie with their ``rank``, breaking ties by ascending term."""
    keys = ["movieid", "scope"]
    return top_n_per_group(
        _prune_to_local_top_n(scores, keys, "score", count),
        keys,
        [F.desc("score"), "term"],
        count,
    )


def rank_terms(
    texts: DataFrame,
    stop_words: DataFrame,
    sources: Sequence[str],
    count: int,
    tokenizer: Tokenizer,
    joint: str | None = None,
) -> DataFrame:
    """Count, score and rank all terms, returning the top ones as ``scope, movieid, rank, term, score``.

    ``texts`` has ``movieid, text`` and one column per entry in ``sources`` holding the text's weight in that scope.
    In the ``joint`` scope every text has weight 1, and only movies with a row in every source are included.

    Terms are counted and ranked in buckets of bounded size. Buckets exchange only their vocabularies, to compute
    document frequencies, so counts are neither persisted nor shuffled by term, and only top terms are emitted as rows.
    """
    scopes = [*sources, joint] if joint else list(sources)
    spark = texts.sparkSession
    grouped_inputs, term_count = _group_terms_by_bucket(
        texts.select("movieid", "text", *sources), sources, tokenizer, joint
    )
    num_tasks = _plan_task_and_bucket_counts(spark, term_count)[0]
    num_term_buckets = _plan_task_and_bucket_counts(spark, term_count / 2)[1]

    chunks = stop_words.select("word").mapInArrow(
        lambda batches: leading_rows.partition_stop_words(
            batches, scopes, num_term_buckets
        ),
        VOCABULARY_CHUNK_SCHEMA,
    )
    for grouped in grouped_inputs:
        bucket_counts = grouped.applyInArrow(
            lambda rows: leading_rows.count_bucket_terms(
                rows, scopes, num_term_buckets
            ),
            VOCABULARY_CHUNK_SCHEMA,
        )
        chunks = bucket_counts.union(chunks)
    # Document frequencies, movie counts and scores all reuse this shuffle.
    buckets = chunks.repartitionById(num_tasks, "part").groupBy("part")
    frequencies = buckets.applyInArrow(
        lambda rows: leading_rows.sum_document_frequencies(rows, scopes),
        FREQUENCY_SCHEMA,
    )
    frequencies = frequencies.repartitionById(num_tasks, "part")

    movies = buckets.cogroup(frequencies.groupBy("part")).applyInArrow(
        lambda rows, doc_freqs: leading_rows.count_terms_per_movie(
            rows, doc_freqs, scopes
        ),
        ", ".join(["movieid string", *(f"`{scope}` bigint" for scope in scopes)]),
    )
    movies = movies.groupBy("movieid").agg(
        *(F.max(scope).alias(scope) for scope in scopes)
    )
    movie_counts = movies.agg(
        F.array(*(F.count_if(F.col(scope) > 0) for scope in scopes))
    ).scalar()
    candidates = buckets.cogroup(
        frequencies.withColumn("movies", movie_counts).groupBy("part")
    ).applyInArrow(
        lambda rows, doc_freqs: leading_rows.score_top_terms(
            rows, doc_freqs, scopes, count
        ),
        "movieid string, term string, score double, scope string",
    )
    top_terms = top_n_per_group(
        candidates, ["movieid", "scope"], [F.desc("score"), "term"], count
    )
    return top_terms.select("scope", "movieid", "rank", "term", "score")


def extract_text_keywords(
    texts: DataFrame,
    stop_words: DataFrame,
    count: int = KEYWORD_COUNT,
    tokenizer: Tokenizer = cut_into_pairs,
) -> DataFrame:
    """Extract each movie's keywords from a single corpus as ``movieid, rank, term, score``."""
    return rank_terms(
        texts.withColumn("tf", F.lit(1)), stop_words, ["tf"], count, tokenizer
    ).drop("scope")


def count_terms_by_scope(
    reviews: DataFrame,
    comments: DataFrame,
    stop_words: DataFrame,
    tokenizer: Tokenizer = cut_into_pairs,
) -> DataFrame:
    """Return each movie's term counts in the columns ``review``, ``comment`` and ``join``.

    ``join`` is the sum of the other two for movies that have a row in both sources, and 0 otherwise.
    """
    texts = union_with_label({"review": reviews, "comment": comments}, "side")
    texts = texts.withColumn("is_review", F.col("side") == "review").drop("side")
    source_aggs = [
        F.count_if("is_review").alias("review"),
        F.count_if(~F.col("is_review")).alias("comment"),
    ]
    movies = materialize(
        texts.groupBy("movieid").agg(
            *source_aggs, estimate_shard_count(estimate_term_count())
        ),
        "movies",
    )
    sharded_terms = shard_term_occurrences(
        tokenizer(texts), stop_words, movies, ["movieid"]
    )
    counts = sharded_terms.groupBy("movieid", "shard", "term").agg(*source_aggs)
    # Replicate the flag to every shard so the join does not reshuffle the counts.
    shard = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
    flags = movies.filter(F.least("review", "comment") > 0).select(
        "movieid", shard, F.lit(True).alias("two_sided")
    )
    joint_count = F.when(
        F.col("two_sided"), F.col("review") + F.col("comment")
    ).otherwise(0)
    flagged = counts.join(flags.hint("shuffle_hash"), ["movieid", "shard"], "left")
    return flagged.withColumn("join", joint_count).drop("shard", "two_sided")


def extract_movie_keywords(
    reviews: DataFrame,
    comments: DataFrame,
    stop_words: DataFrame,
    count: int = KEYWORD_COUNT,
    tokenizer: Tokenizer = cut_into_pairs,
) -> DataFrame:
    """Extract each movie's keywords from reviews, comments and both, as ``scope, movieid, rank, term, score``."""
    texts = union_with_label({"review": reviews, "comment": comments}, "side")
    weights = {
        source: (F.col("side") == source).cast("int")
        for source in ("review", "comment")
    }
    return rank_terms(
        texts.withColumns(weights),
        stop_words,
        list(weights),
        count,
        tokenizer,
        joint="join",
    )


def extract_title_weighted_keywords(
    titles: DataFrame,
    bodies: DataFrame,
    stop_words: DataFrame,
    count: int = KEYWORD_COUNT,
    title_weight: int = 2,
) -> DataFrame:
    """Extract each movie's keywords from titles and bodies, counting title terms ``title_weight`` times."""
    texts = titles.withColumn("weight", F.lit(title_weight)).unionByName(
        bodies.withColumn("weight", F.lit(1))
    )
    counts = (
        explode_terms(cut_into_pairs(texts))
        .groupBy("movieid", "term")
        .agg(F.sum("weight").alias("tf"))
    )
    scores = score_terms(drop_stop_words(counts, stop_words))
    return select_top_terms(scores, count).select(
        "movieid", "rank", "term", "tf", "score"
    )


def collect_ranked_list(value: Column | str) -> Column:
    """Collect ``value`` into an array ordered by ``rank``. Intended for small groups."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sort_array(F.collect_list(F.struct("rank", value.alias("value"))))["value"]


def format_keywords(keywords: DataFrame) -> DataFrame:
    """Format each movie's keywords as a ``[term/score, term/score]`` string, with their count in ``entries``."""
    entries = F.array_join(
        collect_ranked_list(F.format_string("%s/%.6f", "term", "score")), ", "
    )
    return keywords.groupBy("movieid").agg(
        F.concat(F.lit("["), entries, F.lit("]")).alias("keywords"),
        F.count("*").cast("int").alias("entries"),
    )


def compare_with_tags(keywords: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Split each movie's keywords into those that match its catalogue tags and those suggested as new tags."""
    terms = keywords.groupBy("movieid").agg(collect_ranked_list("term").alias("terms"))
    tags = catalogue.select("movieid", list_entries(F.lower("tags")).alias("tags"))
    confirmed = F.array_intersect("terms", "tags")
    return terms.join(tags, "movieid").select(
        "movieid",
        F.size("tags").alias("tag_count"),
        confirmed.alias("confirmed"),
        F.array_except("terms", "tags").alias("suggested"),
        F.try_divide(F.size(confirmed), F.size("tags")).alias("coverage"),
    )


def build_word_clouds(
    counts: DataFrame, keys: Sequence[str], count: int = KEYWORD_COUNT
) -> DataFrame:
    """Return the most frequent terms per key, each with its ``share`` of the key's total term occurrences."""
    candidates = _prune_to_local_top_n(
        counts.withColumn("total", F.col("tf").cast("long")),
        keys,
        "tf",
        count,
        ["total"],
    )
    window = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(F.desc("tf"), "term")
    total = F.sum("total").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranked = candidates.withColumns(
        {"rank": F.row_number().over(window), "share": F.col("tf") / total}
    )
    return (
        filter_not_null(ranked, *keys)
        .filter(F.col("rank") <= count)
        .select(*keys, "rank", "term", "tf", "share")
    )


def find_stop_word_candidates(counts: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Return the terms that occur in at least ``min_share`` of all movies, making them too common to be keywords."""
    counts = materialize(counts, "term-counts")
    movie_count = counts.agg(F.count_distinct("movieid")).scalar()
    terms = counts.groupBy("term").agg(
        F.count("*").alias("movies"), F.sum("tf").alias("occurrences")
    )
    return terms.withColumn("movie_share", F.col("movies") / movie_count).filter(
        F.col("movie_share") >= min_share
    )


def _group_terms_by_bucket(
    texts: DataFrame, sources: Sequence[str], tokenizer: Tokenizer, joint: str | None
) -> tuple[list[GroupedData], float]:
    """Group weighted ``movieid, terms`` rows so all occurrences of a term in a movie share a bucket (``part``).

    Also returns the estimated term count. Most movies are shuffled as raw text, which is far smaller than its terms.
    Movies large enough to skew a bucket are pre-aggregated across many tasks, then hash-partitioned by term.
    """
    spark = texts.sparkSession
    weight_cols = [*sources, joint] if joint else sources

    def is_in_all_sources(max_fn: Callable[[str], Column]) -> Column:
        return F.least(
            F.col("movieid").isNotNull(), *(max_fn(source) > 0 for source in sources)
        ).cast("int")

    # Collect one row per large movie and a single row for all other movies.
    sizes = texts.groupBy("movieid").agg(
        F.sum(estimate_term_count()).alias("size"),
        is_in_all_sources(F.max).alias("joint"),
    )
    large_movie_key = F.when(
        F.col("size") > leading_rows.TERMS_AT_ONCE / 2, F.struct("movieid", "joint")
    )
    sizes = dict(sizes.groupBy(large_movie_key).agg(F.sum("size")).collect())
    small_size = sizes.pop(None, 0) or 0
    large_size = sum(sizes.values())
    (num_tasks, num_buckets), grouped_inputs = (
        _plan_task_and_bucket_counts(spark, small_size),
        [],
    )

    if sizes:
        movie_ids, joint_flags = zip(*sizes)
        large_movies = pa.table(
            {
                "large": pa.array(movie_ids, pa.string()),
                joint or "joint": pa.array(joint_flags, pa.int32()),
            }
        )
        large_movies = F.broadcast(spark.createDataFrame(large_movies))
        is_large = F.col("movieid").eqNullSafe(F.col("large"))
        num_large_tasks, num_large_buckets = _plan_task_and_bucket_counts(
            spark, large_size
        )
        occurrences = explode_terms(
            tokenizer(
                texts.join(large_movies, is_large)
                .drop("large")
                .repartition(num_large_tasks)
            )
        )
        counts = add_up(
            occurrences.select("movieid", "term", *weight_cols), ["movieid", "term"]
        )
        bucket_id = (
            num_buckets + F.pmod(F.hash("term"), F.lit(num_large_buckets))
        ).alias("part")
        counts = counts.select(bucket_id, "*").repartitionById(num_large_tasks, "part")
        grouped_inputs.append(
            counts.select(
                "part", "movieid", F.array("term").alias("terms"), *weight_cols
            ).groupBy("part")
        )
        texts = texts.join(large_movies, is_large, "left_anti")

    texts = texts.withColumn(
        "part", F.pmod(F.hash("movieid"), F.lit(num_buckets))
    ).repartitionById(num_tasks, "part")
    if joint:
        movie_window = Window.partitionBy("part", "movieid")
        texts = texts.withColumn(
            joint, is_in_all_sources(lambda source: F.max(source).over(movie_window))
        )
    # Sort before tokenizing so Spark does not have to sort the tokenized rows.
    grouped_inputs.append(tokenizer(texts.sortWithinPartitions("part")).groupBy("part"))
    return grouped_inputs, small_size + large_size


def _plan_task_and_bucket_counts(
    spark: SparkSession, term_count: float
) -> tuple[int, int]:
    """Return task and bucket counts such that tasks divide evenly across cores, and buckets across tasks."""
    num_cores = spark.sparkContext.defaultParallelism
    min_buckets = max(term_count / leading_rows.TERMS_AT_ONCE, 1)
    num_tasks = num_cores * math.ceil(min_buckets / _BUCKETS_PER_TASK / num_cores)
    return num_tasks, num_tasks * math.ceil(min_buckets / num_tasks)


def _prune_to_local_top_n(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    count: int,
    summed: Sequence[str] = (),
) -> DataFrame:
    """Prune terms outside their group's top ``count`` within each task, avoiding the full sort a window requires."""
    prune_batches = partial(
        leading_rows.thin_out, keys=keys, measure=measure, count=count, summed=summed
    )
    return df.mapInArrow(lambda batches: prune_batches(batches), df.schema)
