"""DuckDB SQL stating the results of the simpler queries, used to test them.

Each statement runs over the landed tables registered as views under their
own names (``trending_pages``, ``id_links``, ``detail_responses``).
"""

from __future__ import annotations

_BODY = ", ".join(f"body.{f} AS {f}" for f in (
    "Title", "Year", "Rated", "Released", "Runtime", "Genre", "Director", "Writer", "Actors",
    "Plot", "Language", "Country", "imdbRating", "imdbVotes", "BoxOffice", "Metascore", "Type",
    "Response", "Error"))

VALID_KEY_FILTER = """
SELECT tmdb_id, imdb_id, looked_up_at, http_status
FROM id_links
WHERE tmdb_id <> 0 AND imdb_id IS NOT NULL AND imdb_id <> ''
"""

ERROR_PAYLOAD_FILTER = f"""
SELECT response_id, imdb_id, requested_at, landed_date, {_BODY}
FROM detail_responses
WHERE body IS NOT NULL
  AND coalesce(body.Title, body.Year, body.Rated, body.Released, body.Runtime, body.Genre,
               body.Director, body.Writer, body.Actors, body.Plot, body.Language, body.Country,
               body.imdbRating, body.imdbVotes, body.BoxOffice, body.Metascore, body.Type,
               body.Response, body.Error) IS NOT NULL
  AND body.Response IS DISTINCT FROM 'False'
"""

LAST_WRITE_WINS = f"""
SELECT response_id, imdb_id, requested_at, landed_date, {_BODY}
FROM detail_responses
QUALIFY row_number() OVER (PARTITION BY imdb_id
                           ORDER BY requested_at DESC, response_id DESC) = 1
"""

CROSSWALK_CHANGES = """
WITH seen AS (
  SELECT tmdb_id, imdb_id, min(looked_up_at) AS first_seen, max(looked_up_at) AS last_seen,
         count(*) AS lookups
  FROM id_links WHERE imdb_id IS NOT NULL AND imdb_id <> ''
  GROUP BY tmdb_id, imdb_id)
SELECT * FROM seen
WHERE tmdb_id IN (SELECT tmdb_id FROM seen GROUP BY tmdb_id HAVING count(*) >= 2)
"""

CROSSWALK_UPSERT = """
SELECT tmdb_id, imdb_id, looked_up_at AS resolved_at
FROM id_links WHERE imdb_id IS NOT NULL AND imdb_id <> ''
QUALIFY row_number() OVER (PARTITION BY tmdb_id
                           ORDER BY looked_up_at DESC, imdb_id DESC) = 1
"""

STREAM_DAILY_COUNTS = """
SELECT snapshot_date, count(*) AS pages_landed,
       sum(coalesce(len(results), 0))::BIGINT AS entries_landed,
       max(fetched_at) AS last_fetched_at
FROM trending_pages GROUP BY snapshot_date
"""

# The current landing of every page: its row with the greatest fetched_at,
# ties going to the greater run_id (exact copies count once).
_CURRENT = """
current AS (
  SELECT * FROM trending_pages
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, page
                             ORDER BY fetched_at DESC, run_id DESC) = 1)
"""

# Elements of the current landings with their 1-based place in results.
_ELEMENTS = _CURRENT + """,
elements AS (
  SELECT snapshot_date, page, run_id, fetched_at, unnest(results) AS e,
         unnest(range(1, len(results) + 1)) AS pos
  FROM current)
"""

TRENDING_HISTORY = f"""
WITH {_ELEMENTS},
ranked AS (
  SELECT snapshot_date, e.id AS tmdb_id,
         row_number() OVER (PARTITION BY snapshot_date ORDER BY page, pos) AS list_rank
  FROM elements)
SELECT tmdb_id, count(DISTINCT snapshot_date) AS days_listed, min(snapshot_date) AS first_date,
       max(snapshot_date) AS last_date, min(list_rank)::INTEGER AS best_rank,
       count(*) AS entries
FROM ranked WHERE tmdb_id IS NOT NULL AND tmdb_id <> 0
GROUP BY tmdb_id
"""

TRENDING_CHANGES = f"""
WITH {_ELEMENTS},
ids AS (SELECT DISTINCT snapshot_date, e.id AS tmdb_id FROM elements
        WHERE e.id IS NOT NULL AND e.id <> 0),
newest AS (SELECT max(snapshot_date) AS d FROM trending_pages),
before AS (SELECT max(snapshot_date) AS d FROM trending_pages
           WHERE snapshot_date < (SELECT d FROM newest)),
on_l AS (SELECT tmdb_id FROM ids WHERE snapshot_date = (SELECT d FROM newest)),
on_p AS (SELECT tmdb_id FROM ids WHERE snapshot_date = (SELECT d FROM before))
SELECT tmdb_id, 'entered' AS change FROM on_l WHERE tmdb_id NOT IN (SELECT tmdb_id FROM on_p)
UNION ALL
SELECT tmdb_id, 'left' AS change FROM on_p WHERE tmdb_id NOT IN (SELECT tmdb_id FROM on_l)
"""

_ANY_BODY_FIELD = ("coalesce(body.Title, body.Year, body.Rated, body.Released, body.Runtime, "
                   "body.Genre, body.Director, body.Writer, body.Actors, body.Plot, "
                   "body.Language, body.Country, body.imdbRating, body.imdbVotes, "
                   "body.BoxOffice, body.Metascore, body.Type, body.Response, body.Error)")

LOOKUP_FAILURE_SUMMARY = f"""
SELECT landed_date,
       CASE WHEN body IS NULL THEN 'no_payload'
            WHEN {_ANY_BODY_FIELD} IS NULL THEN 'empty'
            WHEN body.Response IS DISTINCT FROM 'False' THEN 'ok'
            ELSE coalesce(body.Error, 'False') END AS outcome,
       count(*) AS responses, count(DISTINCT imdb_id) AS distinct_ids
FROM detail_responses
GROUP BY ALL
"""

DAILY_CATALOG_COUNTS = f"""
WITH {_ELEMENTS},
landed AS (SELECT snapshot_date, count(DISTINCT run_id) AS runs FROM trending_pages GROUP BY 1),
pages AS (SELECT snapshot_date, count(DISTINCT run_id) AS current_runs, count(*) AS pages,
                 sum(coalesce(len(results), 0))::BIGINT AS entries,
                 count(*) FILTER (WHERE coalesce(len(results), 0) = 0) AS empty_pages
          FROM current GROUP BY 1),
films AS (SELECT snapshot_date,
                 count(DISTINCT e.id) FILTER (WHERE e.id IS NOT NULL AND e.id <> 0)
                   AS distinct_films,
                 count(*) FILTER (WHERE e.id IS NULL OR e.id = 0) AS bad_ids
          FROM elements GROUP BY 1)
SELECT l.snapshot_date, l.runs, p.current_runs, p.pages, p.entries,
       coalesce(f.distinct_films, 0) AS distinct_films, coalesce(f.bad_ids, 0) AS bad_ids,
       p.empty_pages
FROM landed l JOIN pages p USING (snapshot_date) LEFT JOIN films f USING (snapshot_date)
"""

LATE_LANDINGS = f"""
WITH {_CURRENT},
runs AS (SELECT run_id, min(snapshot_date) AS snapshot_date,
                min(fetched_at) AS first_fetched_at, count(DISTINCT page) AS pages
         FROM trending_pages GROUP BY run_id)
SELECT run_id, snapshot_date, first_fetched_at,
       (CAST(first_fetched_at AS DATE) - snapshot_date)::INTEGER AS days_late, pages,
       run_id NOT IN (SELECT run_id FROM current) AS superseded
FROM runs
WHERE CAST(first_fetched_at AS DATE) > snapshot_date
"""

COMPLETE_SNAPSHOT_DATES = f"""
WITH {_CURRENT},
listed AS (SELECT snapshot_date, sum(coalesce(len(results), 0))::BIGINT AS entries
           FROM current GROUP BY 1),
landed AS (SELECT landed_date AS snapshot_date, count(*) AS responses
           FROM detail_responses GROUP BY 1)
SELECT coalesce(l.snapshot_date, r.snapshot_date) AS snapshot_date,
       coalesce(l.entries, 0)::BIGINT AS entries, coalesce(r.responses, 0)::BIGINT AS responses,
       coalesce(l.entries, 0) > 0 AND coalesce(r.responses, 0) > 0 AS complete
FROM listed l FULL OUTER JOIN landed r ON l.snapshot_date = r.snapshot_date
"""

LATEST_SNAPSHOT_DATE = """
SELECT 'catalog' AS feed, d AS snapshot_date,
       (SELECT max(fetched_at) FROM trending_pages WHERE snapshot_date = d) AS last_fetched_at
FROM (SELECT max(snapshot_date) AS d FROM trending_pages)
UNION ALL
SELECT 'details' AS feed, d AS snapshot_date,
       (SELECT max(requested_at) FROM detail_responses WHERE landed_date = d) AS last_fetched_at
FROM (SELECT max(landed_date) AS d FROM detail_responses)
"""

UNNEST_CATALOG_ENTRIES = """
SELECT snapshot_date, run_id, page, fetched_at, pos::INTEGER AS position, e.id AS tmdb_id,
       e.title AS title, e.overview AS overview, e.release_date AS release_date,
       e.vote_average AS vote_average, e.vote_count AS vote_count, e.popularity AS popularity,
       e.genre_ids AS genre_ids, e.original_language AS original_language,
       e.media_type AS media_type
FROM (SELECT snapshot_date, run_id, page, fetched_at, unnest(results) AS e,
             unnest(range(1, len(results) + 1)) AS pos
      FROM trending_pages)
"""

LABEL_FALLBACK = f"""
WITH {_ELEMENTS}
SELECT page, pos::INTEGER AS position, e.id AS tmdb_id,
       CASE WHEN e.title IS NULL OR e.title = '' THEN e.name ELSE e.title END AS label
FROM elements
WHERE snapshot_date = (SELECT max(snapshot_date) FROM trending_pages)
"""

RANK_MOVEMENT = f"""
WITH {_ELEMENTS},
days AS (SELECT max(snapshot_date) AS newest,
                (SELECT max(snapshot_date) FROM trending_pages
                 WHERE snapshot_date < (SELECT max(snapshot_date) FROM trending_pages)) AS previous
         FROM trending_pages),
ranked AS (
  SELECT snapshot_date, e.id AS tmdb_id,
         row_number() OVER (PARTITION BY snapshot_date ORDER BY page, pos) AS list_rank
  FROM elements),
best AS (
  SELECT tmdb_id,
         min(list_rank) FILTER (WHERE snapshot_date = (SELECT previous FROM days))::INTEGER
           AS previous_rank,
         min(list_rank) FILTER (WHERE snapshot_date = (SELECT newest FROM days))::INTEGER
           AS newest_rank
  FROM ranked
  WHERE tmdb_id IS NOT NULL AND tmdb_id <> 0
    AND snapshot_date IN ((SELECT newest FROM days), (SELECT previous FROM days))
  GROUP BY tmdb_id)
SELECT tmdb_id, previous_rank, newest_rank, (previous_rank - newest_rank)::INTEGER AS movement,
       CASE WHEN previous_rank IS NULL THEN 'entered' WHEN newest_rank IS NULL THEN 'left'
            WHEN previous_rank > newest_rank THEN 'rose'
            WHEN previous_rank < newest_rank THEN 'fell' ELSE 'held' END AS status
FROM best
"""

# The rating and vote-count parses, as in the column parsers: a full-match pattern, then a cast.
_RATING = (r"CASE WHEN regexp_matches(body.imdbRating, '^\s*([+-]?(\d+(\.\d*)?|\.\d+))\s*$') "
           r"THEN TRY_CAST(regexp_extract(body.imdbRating, '^\s*([+-]?(\d+(\.\d*)?|\.\d+))\s*$', 1) "
           "AS DECIMAL(18,6)) END")
_VOTES = (r"CASE WHEN regexp_matches(replace(body.imdbVotes, ',', ''), '^\s*([+-]?\d+)\s*$') "
          r"THEN TRY_CAST(regexp_extract(replace(body.imdbVotes, ',', ''), '^\s*([+-]?\d+)\s*$', 1) "
          "AS BIGINT) END")

RATING_DRIFT = f"""
WITH usable AS (
  SELECT imdb_id, requested_at, response_id, {_RATING} AS rating, {_VOTES} AS votes
  FROM detail_responses
  WHERE body IS NOT NULL AND {_ANY_BODY_FIELD} IS NOT NULL
    AND body.Response IS DISTINCT FROM 'False'),
per_id AS (
  SELECT imdb_id, count(*) AS responses, count(rating) AS rated_responses,
         min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at,
         min(rating) AS min_rating, max(rating) AS max_rating,
         count(DISTINCT rating) AS distinct_ratings
  FROM usable GROUP BY imdb_id),
rated AS (
  SELECT imdb_id, rating,
         row_number() OVER (PARTITION BY imdb_id ORDER BY requested_at, response_id) AS up,
         row_number() OVER (PARTITION BY imdb_id ORDER BY requested_at DESC, response_id DESC)
           AS down
  FROM usable WHERE rating IS NOT NULL),
voted AS (
  SELECT imdb_id, votes,
         row_number() OVER (PARTITION BY imdb_id ORDER BY requested_at, response_id) AS up,
         row_number() OVER (PARTITION BY imdb_id ORDER BY requested_at DESC, response_id DESC)
           AS down
  FROM usable WHERE votes IS NOT NULL)
SELECT p.imdb_id, p.responses, p.rated_responses, p.first_requested_at, p.last_requested_at,
       rf.rating AS first_rating, rl.rating AS last_rating,
       (rl.rating - rf.rating)::DECIMAL(18,6) AS rating_change,
       p.min_rating, p.max_rating, p.distinct_ratings,
       vf.votes AS first_votes, vl.votes AS last_votes, vl.votes - vf.votes AS vote_growth,
       p.distinct_ratings > 1 AS rating_corrected
FROM per_id p
LEFT JOIN rated rf ON rf.imdb_id = p.imdb_id AND rf.up = 1
LEFT JOIN rated rl ON rl.imdb_id = p.imdb_id AND rl.down = 1
LEFT JOIN voted vf ON vf.imdb_id = p.imdb_id AND vf.up = 1
LEFT JOIN voted vl ON vl.imdb_id = p.imdb_id AND vl.down = 1
"""

RETRY_STORMS = f"""
WITH asked AS (
  SELECT imdb_id, CAST(requested_at AS DATE) AS request_day, count(*) AS responses,
         count(*) FILTER (WHERE NOT (body IS NOT NULL AND {_ANY_BODY_FIELD} IS NOT NULL
                                     AND body.Response IS DISTINCT FROM 'False')) AS failed,
         count(*) FILTER (WHERE body.Error = 'Request limit reached!') AS rate_limited
  FROM detail_responses GROUP BY 1, 2),
looked AS (
  SELECT imdb_id, CAST(looked_up_at AS DATE) AS request_day, count(*) AS lookups
  FROM id_links WHERE imdb_id IS NOT NULL AND imdb_id <> '' GROUP BY 1, 2),
both_sides AS (
  SELECT coalesce(a.imdb_id, l.imdb_id) AS imdb_id,
         coalesce(a.request_day, l.request_day) AS request_day,
         coalesce(a.responses, 0)::BIGINT AS responses, coalesce(a.failed, 0)::BIGINT AS failed,
         coalesce(a.rate_limited, 0)::BIGINT AS rate_limited,
         coalesce(l.lookups, 0)::BIGINT AS lookups
  FROM asked a FULL JOIN looked l ON a.imdb_id = l.imdb_id AND a.request_day = l.request_day)
SELECT imdb_id, request_day, responses, failed, rate_limited,
       CASE WHEN responses > 0 THEN rate_limited / responses END AS rate_limited_share,
       lookups, CASE WHEN lookups > 0 THEN responses / lookups END AS responses_per_lookup
FROM both_sides
"""

VOTE_VELOCITY = f"""
WITH {_ELEMENTS},
films AS (
  SELECT e.id AS tmdb_id, snapshot_date, max(e.vote_count) AS vote_count,
         max(e.popularity) AS popularity
  FROM elements WHERE e.id IS NOT NULL AND e.id <> 0 GROUP BY 1, 2),
with_prev AS (
  SELECT *, lag(snapshot_date) OVER w AS previous_date, lag(vote_count) OVER w AS pv,
         lag(popularity) OVER w AS pp
  FROM films WINDOW w AS (PARTITION BY tmdb_id ORDER BY snapshot_date))
SELECT tmdb_id, snapshot_date, vote_count, popularity, previous_date,
       (snapshot_date - previous_date)::INTEGER AS days_since, vote_count - pv AS vote_gain,
       (vote_count - pv) / (snapshot_date - previous_date) AS votes_per_day,
       popularity - pp AS popularity_change
FROM with_prev
"""

QUERIES = {
    "valid_key_filter": VALID_KEY_FILTER,
    "error_payload_filter": ERROR_PAYLOAD_FILTER,
    "last_write_wins": LAST_WRITE_WINS,
    "crosswalk_changes": CROSSWALK_CHANGES,
    "crosswalk_upsert": CROSSWALK_UPSERT,
    "stream_crosswalk_upsert": CROSSWALK_UPSERT,
    "stream_daily_counts": STREAM_DAILY_COUNTS,
    "trending_history": TRENDING_HISTORY,
    "trending_changes": TRENDING_CHANGES,
    "lookup_failure_summary": LOOKUP_FAILURE_SUMMARY,
    "daily_catalog_counts": DAILY_CATALOG_COUNTS,
    "late_landings": LATE_LANDINGS,
    "complete_snapshot_dates": COMPLETE_SNAPSHOT_DATES,
    "latest_snapshot_date": LATEST_SNAPSHOT_DATE,
    "unnest_catalog_entries": UNNEST_CATALOG_ENTRIES,
    "label_fallback": LABEL_FALLBACK,
    "rank_movement": RANK_MOVEMENT,
    "rating_drift": RATING_DRIFT,
    "retry_storms": RETRY_STORMS,
    "vote_velocity": VOTE_VELOCITY,
}
