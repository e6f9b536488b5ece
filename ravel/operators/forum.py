"""Joins and aggregates over forum posts and users.

Node types compare without case. A thread is keyed by the question's own
``node_id``; every other post joins its thread through ``root_id``. Where a
report counts distinct posts or authors, it first collapses rows to one per
(group, id) with a partial aggregate and only then counts per group, which
keeps each shuffle small and never gathers one group's raw rows in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ravel.functions.parse import hour_of_day, leading_date
from ravel.functions.text import code_points
from ravel.operators.ranking import top_k
from ravel.operators.text import expand_counted

POST_COLUMNS = [
    "node_id", "title", "tags", "author_id", "node_type", "parent_id", "root_id", "added_at", "score",
]
USER_ATTRIBUTES = ["reputation", "gold", "silver", "bronze"]


def node_kind(node_type: str = "node_type") -> Column:
    """Lower-cased node type."""
    return F.lower(F.col(node_type))


def is_question(node_type: str = "node_type", label: str = "question") -> Column:
    """Row is a question. ``label`` is the type text; pass ``'"question"'`` for quoted exports."""
    return node_kind(node_type) == label.lower()


def is_answer(node_type: str = "node_type", label: str = "answer") -> Column:
    return node_kind(node_type) == label.lower()


def is_comment(node_type: str = "node_type", label: str = "comment") -> Column:
    return node_kind(node_type) == label.lower()


def thread_key(question: str = "question") -> Column:
    """Thread of a row: its own id for a question, its ``root_id`` otherwise."""
    return F.when(is_question(label=question), F.col("node_id")).otherwise(F.col("root_id"))


def _flag(cond: Column) -> Column:
    return F.max(F.when(cond, 1).otherwise(0))


# -- joins ---------------------------------------------------------------------


def posts_with_authors(nodes: DataFrame, users: DataFrame) -> DataFrame:
    """Each de-duplicated post projection joined to each distinct user row of its author.

    Both sides are de-duplicated first, so repeating input rows changes
    nothing. The inner equi-join on ``author_id`` lets the planner pick a
    broadcast (when the user side is measured small at run time) or a
    sort-merge join, whose hot-author partition adaptive execution splits.
    """
    posts = nodes.select(*POST_COLUMNS).distinct()
    people = users.select("author_id", *USER_ATTRIBUTES).distinct()
    return posts.join(people, "author_id", "inner").select(*POST_COLUMNS, *USER_ATTRIBUTES)


def posts_without_author(nodes: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct ``node_id, author_id`` pairs whose author is null or has no user row."""
    pairs = nodes.select("node_id", "author_id").distinct()
    known = users.select("author_id").distinct()
    return pairs.join(known, "author_id", "left_anti").select("node_id", "author_id")


# -- question and answer lengths ---------------------------------------------------


def question_answer_lengths(
    nodes: DataFrame, question: str = "question", answer: str = "answer"
) -> DataFrame:
    """Each question's body length and the mean length of its direct answers.

    Questions are keyed by ``node_id`` and answers by ``parent_id``, so one
    aggregation computes both sides without a self-join. A null body has
    length 0. ``question_length`` is null for an orphan answer's parent and
    ``avg_answer_length`` is null for an unanswered question. ``question`` and
    ``answer`` are the type labels (quoted exports read without unquoting
    carry them in quotes).
    """
    q, a = is_question(label=question), is_answer(label=answer)
    key = F.when(q, F.col("node_id")).when(a, F.col("parent_id"))
    length = F.coalesce(code_points(F.col("body")), F.lit(0))
    keyed = nodes.select(key.alias("question_id"), q.alias("q"), a.alias("a"), length.alias("len"))
    return keyed.where(F.col("question_id").isNotNull()).groupBy("question_id").agg(
        F.max(F.when(F.col("q"), F.col("len"))).cast("int").alias("question_length"),
        F.avg(F.when(F.col("a"), F.col("len"))).alias("avg_answer_length"),
    )


def _paired_lengths(lengths: DataFrame) -> DataFrame:
    return lengths.where(
        F.col("question_length").isNotNull() & F.col("avg_answer_length").isNotNull()
    ).select(F.col("question_length").cast("double").alias("x"), F.col("avg_answer_length").alias("y"))


def question_answer_length_correlation(lengths: DataFrame) -> DataFrame:
    """Pearson correlation of question length and mean answer length: ``n_pairs, correlation``.

    Takes the output of :func:`question_answer_lengths`. The correlation is
    null for fewer than two pairs or when either side has zero variance.
    """
    pairs = _paired_lengths(lengths)
    stats = pairs.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.corr("x", "y").alias("r"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
    )
    valid = (F.col("n_pairs") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return stats.select("n_pairs", F.when(valid, F.col("r")).alias("correlation"))


def answer_length_fit(lengths: DataFrame) -> DataFrame:
    """Least-squares line ``avg_answer_length ≈ intercept + slope * question_length``.

    Takes the output of :func:`question_answer_lengths`; returns ``n_pairs,
    slope, intercept``, both null for fewer than two pairs or when question
    lengths do not vary.
    """
    pairs = _paired_lengths(lengths)
    stats = pairs.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.regr_slope("y", "x").alias("b"),
        F.regr_intercept("y", "x").alias("a"),
        F.var_pop("x").alias("vx"),
    )
    valid = (F.col("n_pairs") >= 2) & (F.col("vx") > 0)
    return stats.select(
        "n_pairs", F.when(valid, F.col("b")).alias("slope"), F.when(valid, F.col("a")).alias("intercept")
    )


def unanswered_questions(nodes: DataFrame) -> DataFrame:
    """Distinct question ids that no answer row names as its parent: ``node_id``."""
    questions = nodes.where(is_question()).select("node_id").distinct()
    answered = nodes.where(is_answer() & F.col("parent_id").isNotNull()).select(
        F.col("parent_id").alias("node_id")
    )
    return questions.join(answered, "node_id", "left_anti")


def orphan_nodes(nodes: DataFrame) -> DataFrame:
    """Answers and comments whose parent is null or no existing node.

    Returns distinct ``node_id, node_type`` (lower-cased) ``, parent_id``.
    """
    children = (
        nodes.where(is_answer() | is_comment())
        .select("node_id", node_kind().alias("node_type"), "parent_id")
        .distinct()
    )
    existing = nodes.select(F.col("node_id").alias("parent_id")).distinct()
    return children.join(existing, "parent_id", "left_anti").select("node_id", "node_type", "parent_id")


# -- threads -------------------------------------------------------------------------


def _thread_authors(nodes: DataFrame, question: str = "question") -> DataFrame:
    return nodes.select(thread_key(question).alias("thread_id"), "author_id").where(
        F.col("thread_id").isNotNull() & F.col("author_id").isNotNull()
    )


def thread_participant_rows(nodes: DataFrame, question: str = "question") -> DataFrame:
    """Rows of each thread's authors and how many of its rows each wrote: ``thread_id, author_id, n_posts``.

    The same information as :func:`thread_participants` in bounded rows: no
    row grows with a thread's size, so this is the form to use when one
    thread holds a large share of all posts.
    """
    return _thread_authors(nodes, question).groupBy("thread_id", "author_id").agg(
        F.count(F.lit(1)).alias("n_posts")
    )


def thread_participants(nodes: DataFrame, question: str = "question") -> DataFrame:
    """Per thread, the author of every row, repeats kept, sorted: ``thread_id, author_ids``.

    Rows are first counted per (thread, author); each thread's list is built
    from those compact pairs and expanded only in the final projection.
    ``question`` is the question type label.
    """
    pairs = thread_participant_rows(nodes, question).withColumnRenamed("n_posts", "n")
    gathered = pairs.groupBy("thread_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("author_id").alias("v"), F.col("n").alias("c")))).alias(
            "pairs"
        )
    )
    return gathered.select("thread_id", expand_counted(F.col("pairs"), "v", "c").alias("author_ids"))


def thread_participant_sets(nodes: DataFrame) -> DataFrame:
    """Per thread, its distinct authors sorted and their number: ``thread_id, author_ids, n_authors``."""
    pairs = _thread_authors(nodes).distinct()
    return (
        pairs.groupBy("thread_id")
        .agg(F.sort_array(F.collect_list("author_id")).alias("author_ids"))
        .select("thread_id", "author_ids", F.size("author_ids").cast("bigint").alias("n_authors"))
    )


def thread_summary(nodes: DataFrame) -> DataFrame:
    """Per thread: distinct answers, comments and authors, and first and last ``added_at``.

    Posts and authors are reduced to one row per (thread, id) in a single
    aggregation over a union of both, then summed per thread: two shuffles
    in all, each after a partial aggregate.
    """
    keyed = nodes.select(
        thread_key().alias("thread_id"), "node_id", "author_id", "added_at",
        is_answer().alias("a"), is_comment().alias("c"),
    ).where(F.col("thread_id").isNotNull())
    posts = keyed.select(
        "thread_id", F.lit(0).alias("kind"), F.col("node_id").alias("id"), "a", "c", "added_at"
    )
    authors = keyed.where(F.col("author_id").isNotNull()).select(
        "thread_id", F.lit(1).alias("kind"), F.col("author_id").alias("id"),
        F.lit(False).alias("a"), F.lit(False).alias("c"), F.lit(None).cast("string").alias("added_at"),
    )
    per_id = posts.unionByName(authors).groupBy("thread_id", "kind", "id").agg(
        _flag(F.col("a")).alias("a"),
        _flag(F.col("c")).alias("c"),
        F.min("added_at").alias("first"),
        F.max("added_at").alias("last"),
    )
    return per_id.groupBy("thread_id").agg(
        F.sum("a").cast("bigint").alias("n_answers"),
        F.sum("c").cast("bigint").alias("n_comments"),
        F.count(F.when(F.col("kind") == 1, 1)).alias("n_authors"),
        F.min("first").alias("first_added_at"),
        F.max("last").alias("last_added_at"),
    )


# -- activity --------------------------------------------------------------------------


def author_hour_counts(nodes: DataFrame) -> DataFrame:
    """Rows per author and hour of day of ``added_at``: ``author_id, hour, n``."""
    timed = nodes.select("author_id", hour_of_day(F.col("added_at")).alias("hour")).where(
        F.col("author_id").isNotNull() & F.col("hour").isNotNull()
    )
    return timed.groupBy("author_id", "hour").agg(F.count(F.lit(1)).alias("n"))


def most_active_hours(nodes: DataFrame) -> DataFrame:
    """Every hour tied for each author's highest post count: ``author_id, hour, n``.

    The window runs over the per-(author, hour) counts, at most 24 rows per
    author, so even the busiest author's partition stays tiny.
    """
    counts = author_hour_counts(nodes)
    best = F.max("n").over(Window.partitionBy("author_id"))
    return counts.withColumn("best", best).where(F.col("n") == F.col("best")).select(
        "author_id", "hour", "n"
    )


def top_tags(
    nodes: DataFrame, k: int = 10, split_tags: bool = False, one_per_score: bool = False,
    question: str = "question",
) -> DataFrame:
    """The ``k`` most frequent tags among question rows: ``rank, tag, n``.

    By default the whole tags field is one tag; ``split_tags=True`` counts each
    space-separated tag. ``one_per_score=True`` keeps one tag (the smallest)
    per distinct count before ranking, as a top-k keyed by count reports it.
    ``question`` is the question type label.
    """
    questions = nodes.where(is_question(label=question) & F.col("tags").isNotNull())
    if split_tags:
        tags = questions.select(F.explode(F.split("tags", " ")).alias("tag")).where(F.col("tag") != "")
    else:
        tags = questions.select(F.col("tags").alias("tag"))
    counts = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    if one_per_score:
        counts = counts.groupBy("n").agg(F.min("tag").alias("tag"))
    return top_k(counts, k, [F.desc("n"), F.asc("tag")], ["tag", "n"])


def top_authors_by_posts(nodes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` authors with the most rows, ties by id: ``rank, author_id, n_posts``."""
    counts = (
        nodes.where(F.col("author_id").isNotNull())
        .groupBy("author_id")
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )
    return top_k(counts, k, [F.desc("n_posts"), F.asc("author_id")], ["author_id", "n_posts"])


def author_activity_summary(nodes: DataFrame) -> DataFrame:
    """Distinct posts per author, in all and per type.

    Returns ``author_id, n_posts, n_questions, n_answers, n_comments``.
    """
    per_node = (
        nodes.where(F.col("author_id").isNotNull())
        .groupBy("author_id", "node_id")
        .agg(
            _flag(is_question()).alias("q"),
            _flag(is_answer()).alias("a"),
            _flag(is_comment()).alias("c"),
        )
    )
    return per_node.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum("q").cast("bigint").alias("n_questions"),
        F.sum("a").cast("bigint").alias("n_answers"),
        F.sum("c").cast("bigint").alias("n_comments"),
    )


def daily_forum_activity(nodes: DataFrame) -> DataFrame:
    """New distinct questions, answers and comments per day of ``added_at``."""
    per_node = (
        nodes.select(leading_date(F.col("added_at")).alias("day"), "node_id", "node_type")
        .where(F.col("day").isNotNull())
        .groupBy("day", "node_id")
        .agg(
            _flag(is_question()).alias("q"),
            _flag(is_answer()).alias("a"),
            _flag(is_comment()).alias("c"),
        )
    )
    return per_node.groupBy("day").agg(
        F.sum("q").cast("bigint").alias("n_questions"),
        F.sum("a").cast("bigint").alias("n_answers"),
        F.sum("c").cast("bigint").alias("n_comments"),
    )


def contributor_retention(nodes: DataFrame) -> DataFrame:
    """Authors of each starting month who post again later: ``cohort_month, months_since, n_authors``.

    An author's cohort is the month of their first post of any type. Rows without an author or a
    readable date are left out. The window runs over one row per author and month.
    """
    month = F.trunc(leading_date(F.col("added_at")), "MM")
    active = nodes.select("author_id", month.alias("month")).where("author_id IS NOT NULL AND month IS NOT NULL").distinct()
    cohort = F.min("month").over(Window.partitionBy("author_id"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    return (
        active.withColumn("cohort_month", cohort)
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count("*").alias("n_authors"))
    )
