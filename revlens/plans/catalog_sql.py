"""Reference SQL for the catalogue jobs, written for DuckDB.

These statements restate what each catalogue job returns in plain SQL over
the ``book_lines`` table, so tests can compare the Spark jobs with an
independent engine.  The line parser is restated too: lines are cut at
every comma, and a cut is a field boundary when the quotes before it have
the parity of all quotes on the line (which is "an even number follows").
Numbers are validated by pattern, as a JVM number parser would.
"""

# Every line numbered, split into fields, validated and parsed.  Relations:
# ``classified`` (line_no, value, reason, and the twelve book columns) and
# ``books`` (valid lines only).
PARSED_BOOKS_CTE = r"""
lines AS (
  SELECT row_number() OVER () AS line_no, value FROM book_lines
),
pieces AS (
  SELECT line_no, value,
         unnest(string_split(value, ',')) AS piece,
         generate_subscripts(string_split(value, ','), 1) AS idx
  FROM lines
),
cuts AS (
  SELECT *,
         sum(length(piece) - length(replace(piece, '"', '')))
           OVER (PARTITION BY line_no ORDER BY idx ROWS UNBOUNDED PRECEDING) AS q_through,
         sum(length(piece) - length(replace(piece, '"', '')))
           OVER (PARTITION BY line_no) AS q_total,
         max(idx) OVER (PARTITION BY line_no) AS last_idx
  FROM pieces
),
ends AS (
  SELECT *, CASE WHEN idx < last_idx AND q_through % 2 = q_total % 2 THEN 1 ELSE 0 END AS ends_field
  FROM cuts
),
numbered AS (
  SELECT *, coalesce(sum(ends_field) OVER (PARTITION BY line_no ORDER BY idx
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS field_no
  FROM ends
),
fields AS (
  SELECT line_no, any_value(value) AS value, field_no, string_agg(piece, ',' ORDER BY idx) AS field
  FROM numbered GROUP BY line_no, field_no
),
split AS (
  SELECT line_no, any_value(value) AS value, list(field ORDER BY field_no) AS f
  FROM fields GROUP BY line_no
),
raw AS (
  SELECT line_no, value, len(f) AS nf, f,
         regexp_replace(split_part(f[6], ' ', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS pages_t,
         regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS rating_t,
         regexp_replace(f[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS rcount_t,
         regexp_replace(f[9], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS vcount_t
  FROM split
),
typed AS (
  SELECT line_no, value, nf, f,
    CASE WHEN f[6] = '' THEN 0
         WHEN regexp_full_match(pages_t, '[+-]?[0-9]+') THEN TRY_CAST(TRY_CAST(pages_t AS BIGINT) AS INTEGER) END AS book_pages,
    CASE WHEN f[7] = '' THEN 0.0
         ELSE TRY_CAST(regexp_replace(rating_t, '[fFdD]$', '') AS DOUBLE) END AS book_rating,
    CASE WHEN f[8] = '' THEN 0
         WHEN regexp_full_match(rcount_t, '[+-]?[0-9]+') THEN TRY_CAST(TRY_CAST(rcount_t AS BIGINT) AS INTEGER) END AS book_rating_count,
    CASE WHEN f[9] = '' THEN 0
         WHEN regexp_full_match(vcount_t, '[+-]?[0-9]+') THEN TRY_CAST(TRY_CAST(vcount_t AS BIGINT) AS INTEGER) END AS book_review_count
  FROM raw
),
classified AS (
  SELECT line_no, value,
    CASE WHEN nf < 12 THEN 'too_few_fields'
         WHEN book_pages IS NULL THEN 'bad_pages'
         WHEN book_rating IS NULL THEN 'bad_rating'
         WHEN book_rating_count IS NULL THEN 'bad_rating_count'
         WHEN book_review_count IS NULL THEN 'bad_review_count' END AS reason,
    CASE WHEN rtrim(f[1], '|') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(f[1], '|'), '|') END AS book_authors,
    f[2] AS book_desc, f[3] AS book_edition, f[4] AS book_format, f[5] AS book_isbn,
    book_pages, book_rating, book_rating_count, book_review_count,
    f[10] AS book_title,
    CASE WHEN rtrim(f[11], '|') = '' THEN []::VARCHAR[]
         ELSE list_filter(string_split(rtrim(f[11], '|'), '|'),
                          lambda g, i: list_position(string_split(rtrim(f[11], '|'), '|'), g) = i) END AS genres,
    f[12] AS image_url
  FROM typed
),
books AS (
  SELECT * FROM classified WHERE reason IS NULL
),
book_genres AS (
  SELECT line_no, unnest(genres) AS genre FROM books
)
"""


def _with(body: str) -> str:
    return "WITH " + PARSED_BOOKS_CTE.strip() + "\n" + body.strip()


BOOK_COLUMNS_SQL = (
    "book_authors, book_desc, book_edition, book_format, book_isbn, book_pages, book_rating, "
    "book_rating_count, book_review_count, book_title, genres, image_url"
)

VALID_BOOKS_SQL = _with(f"SELECT {BOOK_COLUMNS_SQL} FROM books")

INVALID_LINES_SQL = _with("SELECT value, reason FROM classified WHERE reason IS NOT NULL")

DISTINCT_GENRES_SQL = _with("SELECT DISTINCT genre FROM book_genres")

FICTION_BOOK_COUNT_SQL = _with(
    "SELECT count(*)::BIGINT AS book_count FROM book_genres WHERE genre = 'Fiction'"
)

LISTED_GENRE_RANKING_SQL = _with(
    """
SELECT v.genre, coalesce(c.n, 0)::BIGINT AS book_count
FROM (VALUES (0, 'Fiction'), (1, 'fiction'), (2, 'absent'), (3, 'Fantasy'), (4, 'Fiction')) v(pos, genre)
LEFT JOIN (SELECT genre, count(*) AS n FROM book_genres GROUP BY genre) c USING (genre)
ORDER BY book_count DESC, v.pos DESC
"""
)

GENRE_BOOK_COUNTS_SQL = _with(
    "SELECT genre, count(*)::BIGINT AS book_count FROM book_genres GROUP BY genre"
)

GENRE_RANKING_SQL = _with(
    """
SELECT genre, count(*)::BIGINT AS book_count FROM book_genres GROUP BY genre
ORDER BY book_count DESC, genre
"""
)

GENRE_ISBN_INDEX_SQL = _with(
    """
SELECT genre, list(b.book_isbn ORDER BY b.book_isbn) AS isbns
FROM book_genres g JOIN books b USING (line_no) GROUP BY genre
"""
)

DENSE_GENRE_RANK_SQL = _with(
    """
SELECT genre, book_count, dense_rank() OVER (ORDER BY book_count DESC)::INTEGER AS rank
FROM (SELECT genre, count(*)::BIGINT AS book_count FROM book_genres GROUP BY genre)
"""
)

GENRE_PAIR_COUNTS_SQL = _with(
    """
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*)::BIGINT AS books
FROM book_genres a JOIN book_genres b ON a.line_no = b.line_no AND a.genre < b.genre
GROUP BY a.genre, b.genre
"""
)

GENRE_RATING_SUMMARY_SQL = _with(
    """
SELECT g.genre, count(*)::BIGINT AS books,
       avg(b.book_rating) FILTER (WHERE b.book_rating_count > 0) AS mean_rating,
       sum(b.book_rating * b.book_rating_count) FILTER (WHERE b.book_rating_count > 0)
         / sum(b.book_rating_count) FILTER (WHERE b.book_rating_count > 0) AS weighted_rating,
       sum(b.book_rating_count)::BIGINT AS ratings
FROM book_genres g JOIN books b USING (line_no) GROUP BY g.genre
"""
)

AUTHOR_BOOK_STATS_SQL = _with(
    """
SELECT author, count(*)::BIGINT AS books, avg(book_rating) AS mean_rating
FROM (SELECT DISTINCT line_no, unnest(book_authors) AS author, book_rating FROM books)
GROUP BY author
"""
)

BOOK_WORKS_SQL = _with(
    r"""
SELECT lower(regexp_replace(book_title, '^\s+|\s+$', '', 'g')) AS title,
       lower(regexp_replace(coalesce(book_authors[1], ''), '^\s+|\s+$', '', 'g')) AS author,
       count(*)::BIGINT AS editions,
       coalesce(list_sort(list(DISTINCT book_format) FILTER (WHERE book_format <> '')), []) AS formats,
       sum(book_rating_count)::BIGINT AS ratings,
       CASE WHEN sum(book_rating_count) > 0 THEN sum(book_rating * book_rating_count) / sum(book_rating_count) END AS rating,
       first(book_isbn ORDER BY book_rating_count DESC, book_isbn) AS main_isbn
FROM (SELECT DISTINCT ON (value) * FROM books)
GROUP BY 1, 2
"""
)

BOOK_FORMAT_SUMMARY_SQL = _with(
    """
SELECT book_format, count(*)::BIGINT AS books,
       avg(book_pages) FILTER (WHERE book_pages > 0) AS mean_pages,
       avg(book_rating) FILTER (WHERE book_rating > 0) AS mean_rating
FROM books GROUP BY book_format
"""
)

BOOK_PAGES_HISTOGRAM_SQL = _with(
    """
SELECT bucket::INTEGER AS bucket,
       CASE WHEN bucket = -1 THEN 0 ELSE bucket * 100 + 1 END::INTEGER AS low,
       CASE WHEN bucket = -1 THEN 0 ELSE bucket * 100 + 100 END::INTEGER AS high,
       count(*)::BIGINT AS books
FROM (SELECT CASE WHEN book_pages = 0 THEN -1 ELSE floor((book_pages - 1) / 100) END AS bucket FROM books)
GROUP BY bucket
"""
)

TOP_BOOKS_PER_GENRE_SQL = _with(
    """
SELECT genre, rank::INTEGER AS rank, book_isbn, book_title, book_rating, book_rating_count FROM (
  SELECT genre, book_isbn, book_title, book_rating, book_rating_count,
         row_number() OVER (PARTITION BY genre ORDER BY book_rating DESC, book_rating_count DESC,
                            book_isbn, book_title, value) AS rank
  FROM (SELECT unnest(genres) AS genre, * EXCLUDE (genres)
        FROM (SELECT DISTINCT ON (value) * FROM books) WHERE book_rating_count >= 50)
) WHERE rank <= 10
"""
)

REPEATED_LINES_SQL = """
SELECT value, count(*)::BIGINT AS copies FROM book_lines GROUP BY value HAVING count(*) >= 2
"""

GENRE_CASE_VARIANTS_SQL = _with(
    r"""
SELECT normalized, list_sort(list(DISTINCT genre)) AS variants,
       count(DISTINCT line_no)::BIGINT AS books
FROM (SELECT line_no, genre, lower(regexp_replace(genre, '^\s+|\s+$', '', 'g')) AS normalized
      FROM book_genres)
GROUP BY normalized HAVING count(DISTINCT genre) >= 2
"""
)

# Genre sets of up to four members carried by at least 2% of books, counted
# by joining each book's genres with themselves in ascending order.
FREQUENT_GENRE_SETS_SQL = _with(
    """
, n AS (SELECT count(*) AS n FROM books),
sets AS (
  SELECT [a.genre] AS items, count(*) AS support FROM book_genres a GROUP BY 1
  UNION ALL
  SELECT [a.genre, b.genre], count(*) FROM book_genres a
  JOIN book_genres b ON b.line_no = a.line_no AND a.genre < b.genre GROUP BY 1
  UNION ALL
  SELECT [a.genre, b.genre, c.genre], count(*) FROM book_genres a
  JOIN book_genres b ON b.line_no = a.line_no AND a.genre < b.genre
  JOIN book_genres c ON c.line_no = a.line_no AND b.genre < c.genre GROUP BY 1
  UNION ALL
  SELECT [a.genre, b.genre, c.genre, d.genre], count(*) FROM book_genres a
  JOIN book_genres b ON b.line_no = a.line_no AND a.genre < b.genre
  JOIN book_genres c ON c.line_no = a.line_no AND b.genre < c.genre
  JOIN book_genres d ON d.line_no = a.line_no AND c.genre < d.genre GROUP BY 1
)
SELECT items, len(items)::INTEGER AS size, support::BIGINT AS support
FROM sets, n WHERE support / n.n >= 0.02
"""
)

# Rules S - {g} -> g from those sets with confidence at least 0.5.
GENRE_RULES_SQL = FREQUENT_GENRE_SETS_SQL.replace(
    "SELECT items, len(items)::INTEGER AS size, support::BIGINT AS support\nFROM sets, n WHERE support / n.n >= 0.02",
    """, frequent AS (
  SELECT items, len(items) AS size, support FROM sets, n WHERE support / n.n >= 0.02
),
rules AS (
  SELECT list_filter(f.items, lambda x: x <> g.consequent) AS antecedent, g.consequent, f.support
  FROM frequent f, (SELECT unnest(items) AS consequent, items FROM frequent WHERE size >= 2) g
  WHERE g.items = f.items
)
SELECT r.antecedent, r.consequent, r.support::BIGINT AS support,
       r.support / a.support AS confidence,
       (r.support / a.support) / (c.support / n.n) AS lift
FROM rules r
JOIN frequent a ON a.items = r.antecedent
JOIN frequent c ON c.items = [r.consequent], n
WHERE r.support / a.support >= 0.5""",
)
