"""SQL fragments shared by the jobs' SQL statements of their results.

Each job's ``*_SQL`` constant states what the job returns in plain relational terms, over
views named after the input tables (``movie_catalog``, ``movie_ratings``,
``movie_tags``, ``review_corpus``, ``review_dump``, ``service_requests``).  It is
written for DuckDB and used by the test suite to check the Spark jobs; it
deliberately builds intermediate results the simple way (for example it
materialises every tagged-review pair) so that it checks the optimised plans
independently.
"""

# Raw rating text -> DOUBLE: trimmed, a plain decimal number, else NULL.
# White space around rating and tag text, as a regular-expression class.
SPACE = r"[ \t\n\r\f\x0B]"

PARSED_RATING = (
    "CAST(NULLIF(regexp_extract(rating, "
    + f"'^{SPACE}*(-?[0-9]+(?:\\.[0-9]+)?){SPACE}*$', 1), '') AS DOUBLE)"
)

# A parsed rating that is one of the half stars 0.5 .. 5.0.
HALF_STAR = "({r} >= 0.5 AND {r} <= 5.0 AND floor({r} * 2) = {r} * 2)"

# Valid rating rows: both ids, a half-star rating and a catalogue movie.
VALID_RATINGS_CTE = f"""
valid AS (
  SELECT user_id, movie_id, {PARSED_RATING} AS rating, rated_at
  FROM movie_ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
    AND {HALF_STAR.format(r=PARSED_RATING)}
    AND movie_id IN (SELECT movie_id FROM movie_catalog)
)"""

# Tagged-review counts per catalogue movie at a threshold, built from the
# materialised pairs.
SENTIMENT_COUNTS_CTE = f"""
reviews AS (
  SELECT r.movie_id, {PARSED_RATING.replace("rating,", "r.rating,")} AS rating
  FROM movie_ratings r
  JOIN movie_tags t ON r.user_id = t.user_id AND r.movie_id = t.movie_id
  WHERE r.movie_id IN (SELECT movie_id FROM movie_catalog)
),
counts AS (
  SELECT movie_id,
         count(*) FILTER (WHERE rating >= {{threshold}}) AS positive_count,
         count(*) FILTER (WHERE rating < {{threshold}}) AS negative_count
  FROM reviews WHERE rating IS NOT NULL
  GROUP BY movie_id
)"""

# Report values per catalogue movie (counts, shares, three sample tags).
REPORTS_CTE = (
    SENTIMENT_COUNTS_CTE.format(threshold="4.0")
    + """,
tag_rows AS (
  SELECT movie_id, tag,
         row_number() OVER (PARTITION BY movie_id ORDER BY user_id, tag) AS n
  FROM movie_tags WHERE tag IS NOT NULL
),
samples AS (
  SELECT movie_id, list(tag ORDER BY n) AS tags FROM tag_rows WHERE n <= 3 GROUP BY movie_id
),
reports AS (
  SELECT m.movie_id, m.title, m.genres,
         c.positive_count,
         c.positive_count / (c.positive_count + c.negative_count) * 100 AS positive_percentage,
         c.negative_count,
         c.negative_count / (c.positive_count + c.negative_count) * 100 AS negative_percentage,
         coalesce(s.tags, []::VARCHAR[]) AS tags
  FROM movie_catalog m
  LEFT JOIN counts c USING (movie_id)
  LEFT JOIN samples s USING (movie_id)
)"""
)

# Distinct '|'-separated genre pieces.
GENRE_TERMS_CTE = """
terms AS (
  SELECT DISTINCT unnest(string_split(genres, '|')) AS genre
  FROM movie_catalog WHERE genres IS NOT NULL
)"""
