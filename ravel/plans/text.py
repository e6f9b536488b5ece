"""Text jobs over forum post bodies and snippet lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ravel.operators import phrases as phrase_ops
from ravel.operators import spelling
from ravel.operators import text as ops
from ravel.operators.tags import question_tags
from ravel.plans.forum import QUESTION_TAGS_CTE
from ravel.plans.sales import VALID_PURCHASES_CTE
from ravel.plans.tables import Tables, forum_nodes, purchases, snippet_lines
from ravel.session import new_shared_folder


def tokenize_posts(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.tokenize(forum_nodes(spark, tables), "body", keep=["node_id"])


def word_counts(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.word_counts(forum_nodes(spark, tables), "body")


def line_word_counts(spark: SparkSession, tables: str | Tables) -> DataFrame:
    """Word counts over whole snippet lines, as a plain text word count reads them."""
    return ops.word_counts(snippet_lines(spark, tables), "value")


def inverted_index(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.inverted_index(forum_nodes(spark, tables))


def inverted_index_rows(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.inverted_index_rows(forum_nodes(spark, tables))


def document_frequency(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.document_frequency(forum_nodes(spark, tables))


def top_words(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.top_words(forum_nodes(spark, tables))


def post_keywords(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.post_keywords(forum_nodes(spark, tables))


def posts_with_all_words(
    spark: SparkSession, tables: str | Tables, search: list[str] | tuple[str, ...] = ("sort", "merge")
) -> DataFrame:
    return ops.posts_with_all_words(forum_nodes(spark, tables), search)


def posts_with_phrase(spark: SparkSession, tables: str | Tables, phrases: list[str] | None = None) -> DataFrame:
    """Search for exact phrases in an index of word positions, which is written first."""
    index = new_shared_folder(spark, "phrase-index")
    phrase_ops.write_phrase_index(forum_nodes(spark, tables), index)
    return phrase_ops.posts_with_phrase(spark.read.parquet(index), phrases)


def name_corrections(spark: SparkSession, tables: str | Tables) -> DataFrame:
    """Misspelled store names and tags, and what was meant."""
    stores = purchases(spark, tables).groupBy(F.lit("store").alias("field"), F.col("store").alias("written"))
    tags = question_tags(forum_nodes(spark, tables)).select(F.explode("tags").alias("written"))
    written = stores.agg(F.count("*").alias("n")).unionByName(tags.groupBy(F.lit("tag").alias("field"), "written").agg(F.count("*").alias("n")))
    return spelling.name_corrections(written)


def approx_vocabulary_size(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.approx_vocabulary_size(forum_nodes(spark, tables))


def single_sentence_posts(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.single_sentence_posts(forum_nodes(spark, tables))


def longest_snippets(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.longest_lines(snippet_lines(spark, tables), "value", 10, tie_breakers=["line_no"])


def longest_snippets_one_per_length(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.longest_lines_one_per_length(snippet_lines(spark, tables), "value", 10)


def longest_posts(spark: SparkSession, tables: str | Tables) -> DataFrame:
    return ops.longest_lines(
        forum_nodes(spark, tables), "body", 10, tie_breakers=["node_id"], keep=["node_id"]
    )


# Reference SQL (DuckDB dialect) over the raw tables, stating independently
# what each job returns; the tests compare the jobs with it.


def _words_cte(table: str, text: str, id_col: str) -> str:
    """CTE ``words(rid, id, word)``: one row per word occurrence of ``table.text``."""
    return rf"""
texts AS (SELECT row_number() OVER () AS rid, {id_col} AS id, {text} AS t FROM {table} WHERE {text} IS NOT NULL),
pieces AS (SELECT rid, id, unnest(regexp_split_to_array(t, '[\t\n\r .,!?:;"()<>\[\]#$=/-]+')) AS piece FROM texts),
words AS (
    SELECT rid, id, lower(regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word
    FROM pieces WHERE piece <> ''
)
"""


POST_WORDS_CTE = _words_cte("forum_nodes", "body", "node_id")
SNIPPET_WORDS_CTE = _words_cte("snippet_lines", "value", "line_no")

TOKENIZE_POSTS_SQL = f"WITH {POST_WORDS_CTE} SELECT id AS node_id, word FROM words"

WORD_COUNTS_SQL = f"WITH {POST_WORDS_CTE} SELECT word, count(*) AS n FROM words GROUP BY word"

LINE_WORD_COUNTS_SQL = f"WITH {SNIPPET_WORDS_CTE} SELECT word, count(*) AS n FROM words GROUP BY word"

INVERTED_INDEX_SQL = f"""
WITH {POST_WORDS_CTE}
SELECT word, list_sort(list(id)) AS node_ids FROM words GROUP BY word
"""

INVERTED_INDEX_ROWS_SQL = f"""
WITH {POST_WORDS_CTE}
SELECT word, id AS node_id, count(*) AS n FROM words GROUP BY word, id
"""

DOCUMENT_FREQUENCY_SQL = f"""
WITH {POST_WORDS_CTE}
SELECT word, count(DISTINCT id) AS n_nodes FROM words GROUP BY word
"""

TOP_WORDS_SQL = f"""
WITH {POST_WORDS_CTE},
counts AS (SELECT word, count(*) AS n FROM words GROUP BY word),
ranked AS (SELECT row_number() OVER (ORDER BY n DESC, word ASC) AS rank, word, n FROM counts)
SELECT CAST(rank AS INTEGER) AS rank, word, n FROM ranked WHERE rank <= 10
"""

POSTS_WITH_ALL_WORDS_SQL = f"""
WITH {POST_WORDS_CTE}
SELECT DISTINCT id AS node_id FROM (
    SELECT rid, id FROM words WHERE word IN ('sort', 'merge')
    GROUP BY rid, id HAVING count(DISTINCT word) = 2
) hits
"""

SINGLE_SENTENCE_POSTS_SQL = r"""
SELECT node_id, body FROM (
    SELECT node_id, s, regexp_replace(s, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS body
    FROM (SELECT node_id, regexp_replace(body, '^[.?!]', '') AS s FROM forum_nodes WHERE body IS NOT NULL) a
    WHERE s <> ''
) b
WHERE NOT regexp_matches(body, '\.[^.]|\?[^?]|![^!]')
"""

LONGEST_SNIPPETS_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, CAST(length AS INTEGER) AS length, value FROM (
    SELECT row_number() OVER (ORDER BY length(value) DESC, value ASC, line_no ASC) AS rank,
           length(value) AS length, value
    FROM snippet_lines
) r WHERE rank <= 10
"""

LONGEST_SNIPPETS_ONE_PER_LENGTH_SQL = """
SELECT CAST(row_number() OVER (ORDER BY length DESC) AS INTEGER) AS rank, CAST(length AS INTEGER) AS length, value
FROM (SELECT length(value) AS length, min(value) AS value FROM snippet_lines GROUP BY 1) g
ORDER BY length DESC LIMIT 10
"""

LONGEST_POSTS_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, node_id, CAST(length AS INTEGER) AS length, body FROM (
    SELECT row_number() OVER (ORDER BY length(body) DESC, body ASC, node_id ASC) AS rank,
           node_id, length(body) AS length, body
    FROM forum_nodes WHERE body IS NOT NULL
) r WHERE rank <= 10
"""

POST_KEYWORDS_SQL = f"""
WITH words AS ({TOKENIZE_POSTS_SQL}),
counts AS (SELECT node_id, word, count(*) AS n FROM words WHERE word <> '' GROUP BY 1, 2),
weighed AS (
    SELECT node_id, word,
           round(n * ln((SELECT count(DISTINCT node_id) FROM counts) / count(*) OVER (PARTITION BY word)), 6) AS weight
    FROM counts
)
SELECT node_id, CAST(rank AS INTEGER) AS rank, word, weight
FROM (SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY weight DESC, word) AS rank FROM weighed) r
WHERE rank <= 5
"""

POSTS_WITH_PHRASE_SQL = r"""
WITH bodies AS (
    SELECT node_id, list_filter(list_transform(
        list_filter(regexp_split_to_array(body, '[\t\n\r .,!?:;"()<>\[\]#$=/-]+'), lambda piece: piece <> ''),
        lambda piece: lower(regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))), lambda word: word <> '') AS spoken
    FROM forum_nodes WHERE body IS NOT NULL
),
starts AS (SELECT node_id, spoken, unnest(range(1, len(spoken) + 1)) AS place FROM bodies),
phrases(phrase, sought) AS (
    VALUES ('how do i', ['how', 'do', 'i']), ('that is', ['that', 'is']), ('fixed, thanks', ['fixed', 'thanks'])
)
SELECT phrase, node_id, count(*) AS n FROM starts, phrases WHERE spoken[place:place + len(sought) - 1] = sought GROUP BY ALL
"""

NAME_CORRECTIONS_SQL = rf"""
WITH {VALID_PURCHASES_CTE},
{QUESTION_TAGS_CTE},
texts AS (
    SELECT 'store' AS field, store AS written, count(*) AS n FROM valid_purchases GROUP BY store
    UNION ALL SELECT 'tag', tag, count(*) FROM question_tags GROUP BY tag
),
named AS (SELECT *, lower(regexp_replace(written, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS name FROM texts),
names AS (SELECT field, name, sum(n) AS total, first(written ORDER BY n DESC, written) AS text FROM named GROUP BY field, name),
corrected AS (
    SELECT a.field, a.name, first(b.name ORDER BY b.total DESC, b.name) AS other
    FROM names a JOIN names b ON a.field = b.field AND b.total >= 20 * a.total AND damerau_levenshtein(a.name, b.name) = 1
    GROUP BY a.field, a.name
)
SELECT n.field, n.written, n.n, m.text AS meant
FROM named n LEFT JOIN corrected c ON c.field = n.field AND c.name = n.name
JOIN names m ON m.field = n.field AND m.name = coalesce(c.other, n.name)
WHERE n.written <> m.text
"""
