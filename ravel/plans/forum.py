"""Forum jobs: posts, users, threads and authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ravel.operators import forum as ops
from ravel.operators import graph, tags, versions
from ravel.plans.tables import Tables, forum_nodes, forum_user_exports, forum_users
from ravel.session import new_shared_folder


def posts_with_authors(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.posts_with_authors(forum_nodes(spark, tables), forum_users(spark, tables))


def posts_without_author(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.posts_without_author(forum_nodes(spark, tables), forum_users(spark, tables))


def question_answer_lengths(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.question_answer_lengths(forum_nodes(spark, tables))


def question_answer_length_correlation(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.question_answer_length_correlation(question_answer_lengths(spark, tables))


def answer_length_fit(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.answer_length_fit(question_answer_lengths(spark, tables))


def unanswered_questions(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.unanswered_questions(forum_nodes(spark, tables))


def orphan_nodes(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.orphan_nodes(forum_nodes(spark, tables))


def thread_participants(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.thread_participants(forum_nodes(spark, tables))


def thread_participant_rows(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.thread_participant_rows(forum_nodes(spark, tables))


def thread_participant_sets(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.thread_participant_sets(forum_nodes(spark, tables))


def thread_summary(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.thread_summary(forum_nodes(spark, tables))


def most_active_hours(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.most_active_hours(forum_nodes(spark, tables))


def author_hour_counts(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.author_hour_counts(forum_nodes(spark, tables))


def top_tags(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.top_tags(forum_nodes(spark, tables))


def top_tags_split(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.top_tags(forum_nodes(spark, tables), split_tags=True)


def top_authors_by_posts(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.top_authors_by_posts(forum_nodes(spark, tables))


def author_activity_summary(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.author_activity_summary(forum_nodes(spark, tables))


def daily_forum_activity(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.daily_forum_activity(forum_nodes(spark, tables))


def current_forum_nodes(spark: SparkSession, tables: str | Tables) -> DataFrame:
    """The post table after merging every stored version into an empty table."""
    return versions.current_forum_nodes(forum_nodes(spark, tables))


def current_forum_users(spark: SparkSession, tables: str | Tables) -> DataFrame:
    """The user table after merging all later exports into it."""
    return versions.current_forum_users(forum_user_exports(spark, tables), forum_users(spark, tables))


def merge_user_records(spark: SparkSession, records: DataFrame, path: str) -> None:
    """Add the ``records`` of an export to the written table of all user records at ``path``, made by the first one.

    Records that the table holds already are left out, so an export may be merged again, late or in parts.
    One merge at a time may write to a table.
    """
    records = versions.numbered(records)
    records.limit(0).write.mode("ignore").parquet(path)
    records.subtract(spark.read.parquet(path)).write.mode("append").parquet(path)


def forum_user_history(spark: SparkSession, tables: str | Tables) -> DataFrame:
    """The history of every user's record, from a table that the user table and the later exports are merged into."""
    path = new_shared_folder(spark, "user-records")
    for records in (forum_users(spark, tables), forum_user_exports(spark, tables)):
        merge_user_records(spark, records, path)
    return versions.user_history(spark.read.parquet(path))


def thread_roots_resolved(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return graph.thread_roots_resolved(forum_nodes(spark, tables))


def study_group_components(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return graph.study_group_components(forum_nodes(spark, tables))


def answerer_rank(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return graph.answerer_rank(forum_nodes(spark, tables))


def contributor_retention(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.contributor_retention(forum_nodes(spark, tables))


def tag_associations(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return tags.tag_associations(forum_nodes(spark, tables))


def first_answer_time_by_tag(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return tags.first_answer_time_by_tag(forum_nodes(spark, tables))


def merge_into_table(
    spark: SparkSession, table_path: str | None, updates: DataFrame, out_path: str, kind: str = "nodes"
) -> DataFrame:
    """Merge ``updates`` into the table at ``table_path`` and write the result to the new ``out_path``.

    ``table_path`` may be None for a first load. The merged table is written as
    Parquet to a new folder (an existing one is an error) and returned as read
    back, so the next merge can start from it.
    """
    current = spark.read.parquet(table_path) if table_path else None
    merge = versions.current_forum_nodes if kind == "nodes" else versions.current_forum_users
    merge(updates, current).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


# Reference SQL (DuckDB dialect) over the raw ``forum_nodes`` and ``forum_users``
# tables, stating independently what each job returns; the tests compare the
# jobs with it. Some are deliberately brute force (a transitive closure, a
# recursive walk), which is fine for checking small tables.

POSTS_WITH_AUTHORS_SQL = """
SELECT p.node_id, p.title, p.tags, p.author_id, p.node_type, p.parent_id, p.root_id, p.added_at, p.score,
       u.reputation, u.gold, u.silver, u.bronze
FROM (SELECT DISTINCT node_id, title, tags, author_id, node_type, parent_id, root_id, added_at, score
      FROM forum_nodes) p
JOIN (SELECT DISTINCT author_id, reputation, gold, silver, bronze FROM forum_users) u
  ON p.author_id = u.author_id
"""

POSTS_WITHOUT_AUTHOR_SQL = """
SELECT DISTINCT node_id, author_id FROM forum_nodes n
WHERE author_id IS NULL OR NOT EXISTS (SELECT 1 FROM forum_users u WHERE u.author_id = n.author_id)
"""

QUESTION_ANSWER_LENGTHS_SQL = """
SELECT question_id,
       CAST(max(CASE WHEN t = 'question' THEN len END) AS INTEGER) AS question_length,
       avg(CASE WHEN t = 'answer' THEN len END) AS avg_answer_length
FROM (SELECT CASE WHEN lower(node_type) = 'question' THEN node_id
                  WHEN lower(node_type) = 'answer' THEN parent_id END AS question_id,
             lower(node_type) AS t, coalesce(length(body), 0) AS len
      FROM forum_nodes) k
WHERE question_id IS NOT NULL
GROUP BY question_id
"""

QUESTION_ANSWER_LENGTH_CORRELATION_SQL = f"""
SELECT count(*) AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(question_length) > 0 AND var_pop(avg_answer_length) > 0
            THEN corr(question_length, avg_answer_length) END AS correlation
FROM ({QUESTION_ANSWER_LENGTHS_SQL}) l
WHERE question_length IS NOT NULL AND avg_answer_length IS NOT NULL
"""

ANSWER_LENGTH_FIT_SQL = f"""
SELECT count(*) AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(question_length) > 0
            THEN regr_slope(avg_answer_length, question_length) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(question_length) > 0
            THEN regr_intercept(avg_answer_length, question_length) END AS intercept
FROM ({QUESTION_ANSWER_LENGTHS_SQL}) l
WHERE question_length IS NOT NULL AND avg_answer_length IS NOT NULL
"""

UNANSWERED_QUESTIONS_SQL = """
SELECT DISTINCT node_id FROM forum_nodes q
WHERE lower(node_type) = 'question'
  AND NOT EXISTS (SELECT 1 FROM forum_nodes a WHERE lower(a.node_type) = 'answer' AND a.parent_id = q.node_id)
"""

ORPHAN_NODES_SQL = """
SELECT DISTINCT node_id, lower(node_type) AS node_type, parent_id FROM forum_nodes c
WHERE lower(node_type) IN ('answer', 'comment')
  AND (parent_id IS NULL OR NOT EXISTS (SELECT 1 FROM forum_nodes p WHERE p.node_id = c.parent_id))
"""

THREAD_AUTHORS_CTE = """
thread_rows AS (
    SELECT CASE WHEN lower(node_type) = 'question' THEN node_id ELSE root_id END AS thread_id, *
    FROM forum_nodes
)
"""

THREAD_PARTICIPANTS_SQL = f"""
WITH {THREAD_AUTHORS_CTE}
SELECT thread_id, list_sort(list(author_id)) AS author_ids FROM thread_rows
WHERE thread_id IS NOT NULL AND author_id IS NOT NULL GROUP BY thread_id
"""

THREAD_PARTICIPANT_ROWS_SQL = f"""
WITH {THREAD_AUTHORS_CTE}
SELECT thread_id, author_id, count(*) AS n_posts FROM thread_rows
WHERE thread_id IS NOT NULL AND author_id IS NOT NULL GROUP BY thread_id, author_id
"""

THREAD_PARTICIPANT_SETS_SQL = f"""
WITH {THREAD_AUTHORS_CTE}
SELECT thread_id, list_sort(list(DISTINCT author_id)) AS author_ids, count(DISTINCT author_id) AS n_authors
FROM thread_rows WHERE thread_id IS NOT NULL AND author_id IS NOT NULL GROUP BY thread_id
"""

THREAD_SUMMARY_SQL = f"""
WITH {THREAD_AUTHORS_CTE}
SELECT thread_id,
       count(DISTINCT CASE WHEN lower(node_type) = 'answer' THEN node_id END) AS n_answers,
       count(DISTINCT CASE WHEN lower(node_type) = 'comment' THEN node_id END) AS n_comments,
       count(DISTINCT author_id) AS n_authors,
       min(added_at) AS first_added_at, max(added_at) AS last_added_at
FROM thread_rows WHERE thread_id IS NOT NULL GROUP BY thread_id
"""

AUTHOR_HOUR_COUNTS_SQL = """
SELECT author_id, hour, count(*) AS n FROM (
    SELECT author_id, TRY_CAST(split_part(string_split(added_at, ' ')[2], ':', 1) AS INTEGER) AS hour
    FROM forum_nodes WHERE len(string_split(added_at, ' ')) = 2
) h
WHERE author_id IS NOT NULL AND hour BETWEEN 0 AND 23
GROUP BY author_id, hour
"""

MOST_ACTIVE_HOURS_SQL = f"""
SELECT author_id, hour, n FROM (
    SELECT *, max(n) OVER (PARTITION BY author_id) AS best FROM ({AUTHOR_HOUR_COUNTS_SQL}) c
) b WHERE n = best
"""

TOP_TAGS_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, tag, n FROM (
    SELECT row_number() OVER (ORDER BY count(*) DESC, tags ASC) AS rank, tags AS tag, count(*) AS n
    FROM forum_nodes WHERE lower(node_type) = 'question' AND tags IS NOT NULL GROUP BY tags
) r WHERE rank <= 10
"""

TOP_TAGS_SPLIT_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, tag, n FROM (
    SELECT row_number() OVER (ORDER BY count(*) DESC, tag ASC) AS rank, tag, count(*) AS n
    FROM (SELECT unnest(string_split(tags, ' ')) AS tag FROM forum_nodes
          WHERE lower(node_type) = 'question' AND tags IS NOT NULL) t
    WHERE tag <> '' GROUP BY tag
) r WHERE rank <= 10
"""

TOP_AUTHORS_BY_POSTS_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, author_id, n_posts FROM (
    SELECT row_number() OVER (ORDER BY count(*) DESC, author_id ASC) AS rank, author_id, count(*) AS n_posts
    FROM forum_nodes WHERE author_id IS NOT NULL GROUP BY author_id
) r WHERE rank <= 10
"""

AUTHOR_ACTIVITY_SUMMARY_SQL = """
SELECT author_id, count(DISTINCT node_id) AS n_posts,
       count(DISTINCT CASE WHEN lower(node_type) = 'question' THEN node_id END) AS n_questions,
       count(DISTINCT CASE WHEN lower(node_type) = 'answer' THEN node_id END) AS n_answers,
       count(DISTINCT CASE WHEN lower(node_type) = 'comment' THEN node_id END) AS n_comments
FROM forum_nodes WHERE author_id IS NOT NULL GROUP BY author_id
"""

DAILY_FORUM_ACTIVITY_SQL = """
SELECT day,
       count(DISTINCT CASE WHEN lower(node_type) = 'question' THEN node_id END) AS n_questions,
       count(DISTINCT CASE WHEN lower(node_type) = 'answer' THEN node_id END) AS n_answers,
       count(DISTINCT CASE WHEN lower(node_type) = 'comment' THEN node_id END) AS n_comments
FROM (SELECT CASE WHEN regexp_full_match(substr(added_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(substr(added_at, 1, 10), '%Y-%m-%d') AS DATE) END AS day,
             node_id, node_type
      FROM forum_nodes) d
WHERE day IS NOT NULL GROUP BY day
"""

CURRENT_FORUM_NODES_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY node_id
        ORDER BY last_activity_at DESC NULLS LAST, active_revision_id DESC NULLS LAST,
                 title DESC NULLS LAST, tags DESC NULLS LAST, author_id DESC NULLS LAST, body DESC NULLS LAST,
                 node_type DESC NULLS LAST, parent_id DESC NULLS LAST, root_id DESC NULLS LAST,
                 added_at DESC NULLS LAST, score DESC NULLS LAST, state DESC NULLS LAST,
                 last_edited_id DESC NULLS LAST, last_activity_by_id DESC NULLS LAST, extra DESC NULLS LAST,
                 extra_ref_id DESC NULLS LAST, extra_count DESC NULLS LAST, marked DESC NULLS LAST) AS rn
    FROM forum_nodes
) v WHERE rn = 1
"""

CURRENT_FORUM_USERS_SQL = """
SELECT author_id, reputation, gold, silver, bronze, export_no FROM (
    SELECT *, row_number() OVER (
        PARTITION BY author_id
        ORDER BY export_no DESC NULLS LAST, reputation DESC NULLS LAST, gold DESC NULLS LAST,
                 silver DESC NULLS LAST, bronze DESC NULLS LAST) AS rn
    FROM (SELECT * FROM forum_user_exports UNION ALL BY NAME SELECT * FROM forum_users)
    WHERE author_id IS NOT NULL
) v WHERE rn = 1
"""

FORUM_USER_HISTORY_SQL = """
WITH records AS (
    SELECT author_id, export_no, row(reputation, gold, silver, bronze) AS held, row_number() OVER (
        PARTITION BY author_id, export_no
        ORDER BY reputation DESC NULLS LAST, gold DESC NULLS LAST, silver DESC NULLS LAST, bronze DESC NULLS LAST) AS place
    FROM (SELECT * FROM forum_user_exports UNION ALL BY NAME SELECT * FROM forum_users) WHERE author_id IS NOT NULL
),
compared AS (
    SELECT *, row_number() OVER w AS n, lag(held) OVER w AS before
    FROM records WHERE place = 1 WINDOW w AS (PARTITION BY author_id ORDER BY export_no NULLS FIRST)
)
SELECT author_id, export_no AS valid_from,
       lead(export_no) OVER (PARTITION BY author_id ORDER BY export_no NULLS FIRST) AS valid_to,
       held[1] AS reputation, held[2] AS gold, held[3] AS silver, held[4] AS bronze
FROM compared WHERE n = 1 OR held IS DISTINCT FROM before
"""

THREAD_ROOTS_RESOLVED_SQL = """
WITH RECURSIVE parents AS (
    SELECT node_id, count(DISTINCT parent_id) AS n_parents, min(parent_id) AS parent
    FROM forum_nodes GROUP BY node_id
),
walk(start_id, cur, depth, path) AS (
    SELECT node_id, node_id, 0, [node_id] FROM parents
    UNION ALL
    SELECT w.start_id, p.parent, w.depth + 1, list_append(w.path, p.parent)
    FROM walk w JOIN parents p ON p.node_id = w.cur
    WHERE p.n_parents = 1 AND NOT list_contains(w.path, p.parent)
),
ends AS (SELECT start_id, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY start_id)
SELECT e.start_id AS node_id,
       CASE WHEN p.n_parents = 0 THEN e.cur END AS thread_root_id,
       CAST(CASE WHEN p.n_parents = 0 THEN e.depth END AS INTEGER) AS depth
FROM ends e LEFT JOIN parents p ON p.node_id = e.cur
"""

STUDY_GROUP_COMPONENTS_SQL = """
WITH RECURSIVE edges AS (
    SELECT DISTINCT author_id AS a,
           CASE WHEN lower(node_type) = 'question' THEN node_id ELSE root_id END AS t
    FROM forum_nodes WHERE author_id IS NOT NULL
),
links AS (SELECT DISTINCT x.a AS a, y.a AS b FROM edges x JOIN edges y ON x.t = y.t WHERE x.t IS NOT NULL),
reach(a, b) AS (
    SELECT DISTINCT author_id, author_id FROM forum_nodes WHERE author_id IS NOT NULL
    UNION
    SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a
)
SELECT a AS author_id, min(b) AS group_id FROM reach GROUP BY a
"""

CONTRIBUTOR_RETENTION_SQL = """
WITH active AS (
    SELECT DISTINCT author_id, date_trunc('month', try_strptime(left(added_at, 10), '%Y-%m-%d')) AS month
    FROM forum_nodes
    WHERE author_id IS NOT NULL AND regexp_full_match(left(added_at, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(left(added_at, 10), '%Y-%m-%d') IS NOT NULL
),
cohorts AS (SELECT author_id, min(month) AS cohort FROM active GROUP BY author_id)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       count(*) AS n_authors
FROM active JOIN cohorts USING (author_id) GROUP BY 1, 2
"""

QUESTION_TAGS_CTE = """
question_tags AS (
    SELECT DISTINCT node_id, tag
    FROM (SELECT node_id, unnest(string_split(tags, ' ')) AS tag FROM forum_nodes WHERE lower(node_type) = 'question') t
    WHERE tag <> ''
)
"""

TAG_ASSOCIATIONS_SQL = f"""
WITH {QUESTION_TAGS_CTE},
per_tag AS (SELECT tag, count(*) AS n FROM question_tags GROUP BY tag),
pairs AS (
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both
    FROM question_tags a JOIN question_tags b ON a.node_id = b.node_id AND a.tag < b.tag GROUP BY 1, 2
)
SELECT tag_a, tag_b, n_both,
       CAST(n_both AS DOUBLE) * (SELECT count(DISTINCT node_id) FROM question_tags) / a.n / b.n AS lift
FROM pairs JOIN per_tag a ON a.tag = tag_a JOIN per_tag b ON b.tag = tag_b
"""

FIRST_ANSWER_TIME_BY_TAG_SQL = f"""
WITH {QUESTION_TAGS_CTE},
timed AS (
    SELECT *, CASE WHEN regexp_full_match(added_at,
                        '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?\\+00')
              THEN epoch_us(TRY_CAST(left(added_at, length(added_at) - 3) AS TIMESTAMP)) END AS posted
    FROM forum_nodes
),
questions AS (SELECT node_id, min(posted) AS asked FROM timed WHERE lower(node_type) = 'question' GROUP BY node_id),
answers AS (
    SELECT parent_id AS node_id, min(posted) AS answered, 1 AS has_answer
    FROM timed WHERE lower(node_type) = 'answer' GROUP BY parent_id
)
SELECT tag, count(*) AS n_questions, count(has_answer) AS n_answered, median(answered - asked) / 1e6 AS median_wait
FROM question_tags JOIN questions USING (node_id) LEFT JOIN answers USING (node_id) GROUP BY tag
"""
