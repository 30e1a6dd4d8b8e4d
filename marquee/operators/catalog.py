"""Catalogue operators: title owners, sample tags and genre matching.

Genre search is a literal, case-sensitive substring match of a search term in
a movie's ``genres`` text (``'Noir'`` matches ``'Neo-Noir'``, ``''`` matches
every movie).  Matching many terms against many movies would naturally be a
nested-loop join.  Instead the distinct genres strings are indexed by every
substring of up to ``GRAM`` characters (plus the empty string); a term is
looked up by its first ``GRAM`` characters with an equi-join and the few
candidates are confirmed with ``contains``.  The index is bounded by the
catalogue, and only true candidates are ever paired with a term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import array_of_first, bounded_broadcast, top_k

GRAM = 3
SAMPLE_TAGS = 3


def title_owners(movies: DataFrame) -> DataFrame:
    """Per distinct non-NULL title (compared exactly): the lowest movie id
    having it and the number of catalogue rows sharing it."""
    return (
        movies.where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.min("movie_id").alias("movie_id"), F.count(F.lit(1)).alias("n_movies"))
    )


def movie_tags(tags: DataFrame, movies: DataFrame) -> DataFrame:
    """Tag rows on the chosen movies, from any user (a semi join)."""
    return tags.join(movies.select("movie_id"), on="movie_id", how="left_semi")


def tag_samples(movies: DataFrame, tags: DataFrame, n: int = SAMPLE_TAGS) -> DataFrame:
    """Every catalogue movie with up to ``n`` tags, taking tag rows with a
    non-NULL tag ordered by ``user_id`` then ``tag`` (code-point order).

    Repeats are kept; the array is empty, never NULL, when a movie has none.
    The per-movie limit is applied before collecting, so the most tagged movie
    still collects only ``n`` values.
    """
    first = top_k(
        tags.where(F.col("tag").isNotNull()).select("movie_id", "user_id", "tag"),
        ["movie_id"],
        [F.col("user_id").asc_nulls_first(), F.col("tag").asc()],
        n,
        rank_col="_tag_rank",
    )
    arrays = first.groupBy("movie_id").agg(array_of_first(F.col("tag"), F.col("_tag_rank")).alias("tags"))
    return movies.select("movie_id").join(arrays, on="movie_id", how="left").select(
        "movie_id", F.coalesce("tags", F.array().cast("array<string>")).alias("tags")
    )


def tag_counts(movies: DataFrame, tags: DataFrame, cap: int = SAMPLE_TAGS) -> DataFrame:
    """Every catalogue movie with its number of non-NULL tags, capped at ``cap``."""
    counts = (
        tags.where(F.col("tag").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return movies.select("movie_id").join(counts, on="movie_id", how="left").select(
        "movie_id", F.least(F.coalesce("n", F.lit(0)), F.lit(cap)).cast("int").alias("tag_count")
    )


def genre_terms(movies: DataFrame) -> DataFrame:
    """Distinct ``'|'``-separated pieces of non-NULL genres, as column ``genre``."""
    return (
        movies.where(F.col("genres").isNotNull())
        .select(F.explode(F.split("genres", r"\|", -1)).alias("genre"))
        .distinct()
    )


def genre_gram_index(movies: DataFrame, gram: int = GRAM) -> DataFrame:
    """``(gram, genres)`` for each distinct genres string and each distinct
    substring of it of length 0 to ``gram``.  Size: about ``gram`` rows per
    character of each distinct genres string."""
    distinct_genres = movies.where(F.col("genres").isNotNull()).select("genres").distinct()
    n = F.length("genres")
    grams = F.array_distinct(
        F.concat(
            F.array(F.lit("")),
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                    lambda i: F.transform(
                        F.sequence(F.lit(1), F.least(F.lit(gram), n - i + 1)),
                        lambda length: F.substring("genres", i, length),
                    ),
                )
            ),
        )
    )
    return (
        distinct_genres.select(F.explode(grams).alias("gram"), "genres")
        .where(F.col("gram").isNotNull())
        .distinct()
    )


def matching_genres(terms: DataFrame, movies: DataFrame, term_col: str = "genre") -> DataFrame:
    """Pair each distinct non-NULL term (``_term``) with the distinct ``genres`` strings
    of the catalogue that contain it literally."""
    keyed = (
        terms.select(F.col(term_col).alias("_term"))
        .where(F.col("_term").isNotNull())
        .distinct()
        .withColumn("gram", F.substring("_term", 1, GRAM))
    )
    return (
        keyed.join(bounded_broadcast(genre_gram_index(movies)), on="gram", how="inner")
        .where(F.col("genres").contains(F.col("_term")))
        .select("_term", "genres")
    )


def match_genres(terms: DataFrame, movies: DataFrame, term_col: str = "genre") -> DataFrame:
    """Pair each term with every movie whose genres contains it literally.

    ``terms`` has one row per distinct term in ``term_col`` (other columns are
    ignored).  Returns ``term_col, movie_id, genres``.  NULL genres and NULL
    terms match nothing.
    """
    term_genres = matching_genres(terms, movies, term_col)
    catalog = bounded_broadcast(
        movies.where(F.col("genres").isNotNull()).select("movie_id", "genres"), bound=movies
    )
    return term_genres.join(catalog, on="genres", how="inner").select(
        F.col("_term").alias(term_col), "movie_id", "genres"
    )


def genre_matches(movies: DataFrame) -> DataFrame:
    """Every catalogue genre term with every movie whose genres contains it."""
    return match_genres(genre_terms(movies), movies)
