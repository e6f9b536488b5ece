"""Iterative graph jobs over forum posts: thread roots, author study groups and author standing.

They run a fixed DataFrame step in a driver-side loop that stops when a
count says nothing changed; the data itself never leaves the executors.
Each round's result is checkpointed to the session's reliable checkpoint
folder (``spark.checkpoint.dir``), which cuts the lineage, so a lost executor
costs one round, not a replay of every round before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ravel.operators.forum import is_answer, is_question, thread_key
from ravel.session import checkpoint_folder, checkpointed, stored


PENDING, DONE, BAD = 0, 1, 2


def thread_roots_resolved(nodes: DataFrame) -> DataFrame:
    """Each node's thread-starting ancestor, found by following ``parent_id``.

    Returns ``node_id, thread_root_id, depth``. A node's parent is its single
    distinct non-null ``parent_id`` over all its rows; several distinct values
    make it ambiguous. The walk is done by pointer jumping: every round, each
    unresolved node replaces its pointer by its pointer's pointer and adds the
    two distances, so a chain of length d resolves in about log2(d) rounds.
    A walk that meets an ambiguous node or a missing parent, or that never
    ends because of a cycle, gives null root and depth. A round in which no
    node resolves proves that every remaining walk is caught in a cycle.
    """
    spark = nodes.sparkSession
    checkpoint_folder(spark)
    parents = nodes.groupBy("node_id").agg(
        F.countDistinct("parent_id").alias("n_parents"), F.min("parent_id").alias("parent")
    )
    state = checkpointed(
        parents.select(
            "node_id",
            F.when(F.col("n_parents") == 0, F.col("node_id"))
            .when(F.col("n_parents") == 1, F.col("parent"))
            .alias("ptr"),
            F.when(F.col("n_parents") == 0, 0).when(F.col("n_parents") == 1, 1).alias("depth"),
            F.when(F.col("n_parents") == 0, DONE)
            .when(F.col("n_parents") == 1, PENDING)
            .otherwise(BAD)
            .alias("status"),
        )
    )
    # Settled rows never change again, so each round checkpoints only the rows
    # still walking; the settled ones stay in the checkpoints they came from.
    settled_parts = [state.where(F.col("status") != PENDING)]
    walking = state.where(F.col("status") == PENDING)
    pending = walking.count()
    while pending > 0:
        target = _union(settled_parts).unionByName(walking).select(
            F.col("node_id").alias("t_id"),
            F.col("ptr").alias("t_ptr"),
            F.col("depth").alias("t_depth"),
            F.col("status").alias("t_status"),
        )
        stepped = checkpointed(
            walking.alias("s").join(target, F.col("s.ptr") == F.col("t_id"), "left").select(
                "node_id",
                F.col("t_ptr").alias("ptr"),
                (F.col("depth") + F.col("t_depth")).alias("depth"),
                F.when(F.col("t_id").isNull(), BAD).otherwise(F.col("t_status")).alias("status"),
            )
        )
        settled_parts.append(stepped.where(F.col("status") != PENDING))
        walking = stepped.where(F.col("status") == PENDING)
        still = walking.count()
        if still == pending:
            break
        pending = still
    done = F.col("status") == DONE
    return _union(settled_parts).unionByName(walking).select(
        "node_id",
        F.when(done, F.col("ptr")).alias("thread_root_id"),
        F.when(done, F.col("depth")).cast("int").alias("depth"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def connected_components(links: DataFrame) -> DataFrame:
    """Groups of ids connected by ``links``: ``id, component``, the component being its smallest id.

    ``links`` has two columns of one orderable type; rows with a null or with
    twice the same id are ignored, and ids without other links do not appear. Each round
    hangs every id's larger neighbours, then its smaller ones, on the smallest id it
    sees. Chains of any order so fold up in a number of rounds that grows with the
    logarithm of their length, and no round forms pairs of neighbours.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where(a.isNotNull() & b.isNotNull())
    edges, state = _measured(_downward(links))
    before = None
    while True:
        if state == before or state["n"] == 0:
            return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component")).unionByName(
                edges.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct()
            )
        before = state
        both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("m")).select("hi", F.least("hi", "m").alias("m"))
        larger = both.join(least, "hi").where("lo > hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        edges = _downward(larger)
        least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
        smaller = edges.join(least, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        edges, state = _measured(_downward(smaller.unionByName(least.withColumnRenamed("m", "lo"))))


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges without loops."""
    return edges.where("hi != lo").distinct()


def _measured(edges: DataFrame) -> tuple[DataFrame, Row]:
    """``edges`` cut off from how they were made, and numbers that tell two sets of edges apart."""
    edges = stored(edges)
    return edges, edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()


def study_group_components(nodes: DataFrame) -> DataFrame:
    """Connected groups of authors who post in a common thread: ``author_id, group_id``.

    Every author of a thread is linked to the thread's smallest author, so a thread
    adds one link per author and no author pairs are formed. ``group_id`` is the
    smallest author id of the group. Authors with no thread keep their own id.
    """
    checkpoint_folder(nodes.sparkSession)
    posted = nodes.where(F.col("author_id").isNotNull()).select("author_id", thread_key().alias("thread_id"))
    first = posted.where(F.col("thread_id").isNotNull()).groupBy("thread_id").agg(F.min("author_id").alias("first_author"))
    groups = connected_components(posted.join(first, "thread_id").select("author_id", "first_author"))
    return posted.select("author_id").distinct().join(groups, F.col("author_id") == F.col("id"), "left").select(
        "author_id", F.coalesce("component", "author_id").alias("group_id")
    )


def answerer_rank(nodes: DataFrame, damping: float = 0.85, precision: float = 1e-5) -> DataFrame:
    """Standing of forum authors: ``author_id, score, n_answers``.

    An author passes ``damping`` of the own score on to those who answered their questions, by
    number of answers; who asked nothing that others answered passes it on to all authors alike.
    Scores average 1. Each distinct answer counts once, and answers to oneself not at all.

    Rounds go on until no score moves by more than ``precision`` of itself. Changes shrink by
    ``damping`` a round, so what is missing then is a few times that.
    """
    checkpoint_folder(nodes.sparkSession)
    asked = nodes.where(is_question()).select(F.col("node_id").alias("parent_id"), F.col("author_id").alias("asker")).distinct()
    answers = nodes.where(is_answer()).select("parent_id", "node_id", F.col("author_id").alias("answerer"))
    given = answers.join(asked, "parent_id").where("asker != answerer").select("node_id", "asker", "answerer").distinct()
    links = checkpointed(given.groupBy("asker", "answerer").agg(F.count("*").alias("n")))
    received = links.groupBy(F.col("answerer").alias("author_id")).agg(F.sum("n").alias("n_answers"))
    passed = links.groupBy(F.col("asker").alias("author_id")).agg(F.sum("n").alias("n_asked"))
    authors = nodes.where("author_id IS NOT NULL").select("author_id").distinct()
    scores = checkpointed(
        authors.join(received, "author_id", "left").join(passed, "author_id", "left")
        .select("author_id", F.coalesce("n_answers", F.lit(0)).alias("n_answers"), "n_asked", F.lit(1.0).alias("score"), F.lit(1.0).alias("moved"))
    )
    while True:
        total, to_all, moved = scores.agg(
            F.count("*"), F.sum(F.when(F.col("n_asked").isNull(), F.col("score"))), F.max("moved")
        ).first()
        if total == 0 or moved <= precision:
            return scores.select("author_id", "score", "n_answers")
        gained = (
            links.join(scores.select(F.col("author_id").alias("asker"), "score", "n_asked"), "asker")
            .groupBy(F.col("answerer").alias("author_id"))
            .agg(F.sum(F.col("score") * F.col("n") / F.col("n_asked")).alias("gained"))
        )
        score = 1 - damping + damping * (F.coalesce("gained", F.lit(0.0)) + (to_all or 0.0) / total)
        scores = checkpointed(
            scores.join(gained, "author_id", "left")
            .select("author_id", "n_answers", "n_asked", score.alias("new"), "score")
            .select("author_id", "n_answers", "n_asked", F.col("new").alias("score"), F.abs(F.col("new") / F.col("score") - 1).alias("moved"))
        )
