"""Exact phrase search over post bodies, with an index of word positions.

The index holds one row for every word of every body: the word, the post and the position. It is sorted
by word over all its files, so a search reads the few row groups that hold its words, and a
frequent word is spread over many rows and files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ravel.functions.text import words

PHRASES = ["how do i", "that is", "fixed, thanks"]


def word_positions(nodes: DataFrame) -> DataFrame:
    """``word, row, position, node_id`` of every word in ``body``; ``row`` tells the rows of a node apart.

    Words are lower-cased and the empty word is left out, as in a phrase.
    """
    spoken = F.filter(words("body"), lambda w: w != "")
    rows = nodes.select("node_id", F.monotonically_increasing_id().alias("row"), spoken.alias("spoken"))
    return rows.select(F.posexplode("spoken").alias("position", "word"), "row", "node_id").select("word", "row", "position", "node_id")


def write_phrase_index(nodes: DataFrame, path: str) -> None:
    """Write the :func:`word_positions` of all posts, sorted by word, into the new folder ``path``."""
    order = ["word", "row", "position"]
    word_positions(nodes).repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists").parquet(path)


def posts_with_phrase(index: DataFrame, phrases: list[str] | None = None) -> DataFrame:
    """Posts in which all words of a phrase follow one another: ``phrase, node_id, n``.

    ``n`` counts the occurrences, which may overlap, in all rows of the post. Case, punctuation and line
    breaks do not matter. A phrase without words is found nowhere, and one listed twice counts once.

    A word at position p that the phrase has at place i speaks for an occurrence from p - i on; where
    all places agree, there is one. So the phrase's words are never paired with each other.
    """
    phrases = sorted(set(PHRASES if phrases is None else phrases))
    listed = index.sparkSession.createDataFrame([(p,) for p in phrases], "phrase string")
    sought = listed.select("phrase", F.filter(words("phrase"), lambda w: w != "").alias("sought"))
    places = sought.select("phrase", F.size("sought").alias("size"), F.posexplode("sought").alias("place", "word"))
    known = [r.word for r in places.select("word").distinct().collect()]  # the phrases' own words
    found = index.where(F.col("word").isin(known)).join(F.broadcast(places), "word")
    begun = found.groupBy("phrase", "size", "node_id", "row", (F.col("position") - F.col("place")).alias("start")).count()
    return begun.where("count = size").groupBy("phrase", "node_id").agg(F.count("*").alias("n"))
