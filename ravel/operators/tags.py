"""Reports on the tags of forum questions.

A question is a distinct ``node_id`` among question rows, and its tags are the distinct
non-empty pieces of their tags fields, so repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ravel.functions.parse import utc_stamp_micros
from ravel.operators.forum import is_answer, is_question

HOUR = 3_600_000_000  # microseconds


def question_tags(nodes: DataFrame) -> DataFrame:
    """One row per question: ``node_id``, its sorted ``tags`` and ``asked``, the earliest time in microseconds."""
    pieces = F.filter(F.split(F.coalesce("tags", F.lit("")), " "), lambda t: t != "")
    rows = nodes.where(is_question()).select("node_id", pieces.alias("tags"), utc_stamp_micros("added_at").alias("asked"))
    tags = F.array_sort(F.array_distinct(F.flatten(F.collect_set("tags")))).alias("tags")
    return rows.groupBy("node_id").agg(tags, F.min("asked").alias("asked"))


def tag_associations(nodes: DataFrame) -> DataFrame:
    """Tags that share questions: ``tag_a, tag_b, n_both, lift``, with ``tag_a`` before ``tag_b``.

    ``lift`` is how many times more questions have both tags than if tags were dealt out at
    random. Questions with the same tags are counted together before their pairs are formed, so a
    common combination costs one set of pairs, however many questions have it.
    """
    combinations = question_tags(nodes).where(F.size("tags") > 0).groupBy("tags").agg(F.count("*").alias("n"))
    per_tag = combinations.select(F.explode("tags").alias("tag"), "n").groupBy("tag").agg(F.sum("n").alias("n_tag"))
    first = combinations.select("tags", "n", F.posexplode("tags").alias("at", "tag_a"))
    pairs = first.select("tag_a", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("tag_b"), "n")
    both = pairs.groupBy("tag_a", "tag_b").agg(F.sum("n").alias("n_both"))
    questions = combinations.agg(F.sum("n").cast("double")).scalar()
    lift = F.col("n_both") * questions / F.col("n_a") / F.col("n_b")
    return (
        both.join(per_tag.select(F.col("tag").alias("tag_a"), F.col("n_tag").alias("n_a")), "tag_a")
        .join(per_tag.select(F.col("tag").alias("tag_b"), F.col("n_tag").alias("n_b")), "tag_b")
        .select("tag_a", "tag_b", "n_both", lift.alias("lift"))
    )


def first_answer_time_by_tag(nodes: DataFrame) -> DataFrame:
    """How soon questions get answered: ``tag, n_questions, n_answered, median_wait``.

    The wait is the time from the question to its first answer in seconds. Questions or answers
    without a readable time have none, and a tag without waits has a null median.
    """
    answers = nodes.where(is_answer() & F.col("parent_id").isNotNull()).select(
        F.col("parent_id").alias("node_id"), utc_stamp_micros("added_at").alias("at")
    )
    first = answers.groupBy("node_id").agg(F.min("at").alias("answered"), F.lit(1).alias("has_answer"))
    tagged = question_tags(nodes).join(first, "node_id", "left").select(
        F.explode("tags").alias("tag"), "has_answer", (F.col("answered") - F.col("asked")).alias("wait")
    )
    counts = tagged.groupBy("tag").agg(F.count("*").alias("n_questions"), F.count("has_answer").alias("n_answered"))
    return counts.join(_median_waits(tagged.where("wait IS NOT NULL")), "tag", "left").select(
        "tag", "n_questions", "n_answered", "median_wait"
    )


def _median_waits(waits: DataFrame) -> DataFrame:
    """Exact median per tag, in seconds, of ``tag, wait`` in microseconds.

    The hour that holds the middle is found from counts per hour, and only waits of that hour are
    ranked. So the waits of a frequent tag never have to be sorted by one task.
    """
    counts = waits.groupBy("tag", "wait", F.floor(F.col("wait") / HOUR).alias("hour")).agg(F.count("*").alias("n"))
    hours = counts.groupBy("tag", "hour").agg(F.sum("n").alias("n"))
    of_tag = Window.partitionBy("tag")
    upto = F.sum("n").over(of_tag.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0))
    ranked = hours.select("tag", "hour", (upto - F.col("n")).alias("before"), upto.alias("upto"), F.sum("n").over(of_tag).alias("total"))
    # The middle ranks, counted from 1, are the same if the number of waits is odd.
    low, high = F.expr("(total + 1) div 2"), F.expr("(total + 2) div 2")
    middle = ranked.where((F.col("upto") >= low) & (F.col("before") < high)).select(
        "tag", "hour", "before", low.alias("low"), high.alias("high")
    )
    in_hour = Window.partitionBy("tag", "hour").orderBy("wait").rowsBetween(Window.unboundedPreceding, 0)
    rank = F.col("before") + F.sum("n").over(in_hour)
    near = counts.join(middle, ["tag", "hour"]).withColumn("rank", rank)
    kept = near.where((F.col("rank") >= F.col("low")) & (F.col("rank") - F.col("n") < F.col("high")))
    return kept.groupBy("tag").agg(((F.min("wait") + F.max("wait")) / 2e6).alias("median_wait"))
