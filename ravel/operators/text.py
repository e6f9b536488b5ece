"""Word counting, inverted indexes, sentence filtering and longest texts.

Tokenizing is a narrow ``explode`` of the split text followed by a trim and a
lower-case projection, all inside whole-stage code generation. Aggregations
over words always start with a partial aggregate, so very frequent words (a
handful of words make up a large share of all occurrences) are combined
map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ravel.functions.text import WORD_DELIMITERS, code_points, distinct_estimate, trim_control, words
from ravel.operators.ranking import top_k

# A '.', '?' or '!' followed by some other character: the mark of a second sentence.
SECOND_SENTENCE = r"\.[^.]|\?[^?]|![^!]"

# A word is common if at least one post in so many holds it. However many posts there are, there are
# at most so many common words for each word of an average post.
COMMON_SHARE = 1000


def tokenize(df: DataFrame, text: str = "body", keep: list[str] | None = None) -> DataFrame:
    """One row per word occurrence of ``text``: the ``keep`` columns and ``word``.

    See :func:`ravel.functions.words` for the word rule. A null text yields
    no rows.
    """
    keep = list(keep) if keep is not None else ["node_id"]
    pieces = df.select(*keep, F.explode(F.split(F.col(text), WORD_DELIMITERS)).alias("piece"))
    return pieces.where(F.col("piece") != "").select(
        *keep, F.lower(trim_control(F.col("piece"))).alias("word")
    )


def word_counts(df: DataFrame, text: str = "body") -> DataFrame:
    """Occurrences per word: ``word, n``."""
    return tokenize(df, text, keep=[]).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def inverted_index_rows(df: DataFrame, text: str = "body", id_col: str = "node_id") -> DataFrame:
    """Occurrences of each word in each post: ``word, node_id, n``.

    This is the index in bounded rows: no row grows with the corpus, so it is
    the form to use for very frequent words at scale.

    A post's rows are brought together before their text is split, because a text takes far
    fewer bytes than its words with the id beside each. A post with a large share of all rows
    would fill one task that way, so its words are counted where they are first.
    """

    def counted(posts: DataFrame) -> DataFrame:
        return tokenize(posts, text, keep=[id_col]).groupBy("word", id_col).agg(F.count(F.lit(1)).alias("n"))

    busy = F.broadcast(busy_keys(df, id_col))
    # Adaptive execution would merge partitions by the size of the text, which grows when it is split.
    tasks = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    together = df.join(busy, id_col, "left_anti").select(id_col, text).repartition(tasks, id_col)
    return counted(together).unionByName(counted(df.join(busy, id_col, "left_semi")))


def busy_keys(df: DataFrame, key: str, share: int = 1000) -> DataFrame:
    """Keys of several rows that hold more than one in ``share`` of all rows: fewer than ``share``, whatever the size of ``df``."""
    rows = df.groupBy(key).agg(F.count("*").alias("rows"))
    total = rows.select(F.sum("rows")).scalar()
    return rows.where((F.col("rows") > 1) & (F.col("rows") * share > total)).select(key)


def expand_counted(pairs: Column, value: str, count: str) -> Column:
    """Turn a sorted array of (value, count) structs into the value repeated count times."""
    return F.flatten(F.transform(pairs, lambda p: F.array_repeat(p[value], p[count].cast("int"))))


def inverted_index(df: DataFrame, text: str = "body", id_col: str = "node_id") -> DataFrame:
    """For each word, the post ids holding it, once per occurrence, sorted: ``word, node_ids``.

    Occurrences are first counted per (word, post). Most posts use a word once, and only their ids
    are gathered; the others come as a compact (id, count) pair, expanded in the final projection.
    A word's list still has one element per occurrence, which is what this report is;
    :func:`inverted_index_rows` carries the same information without any row growing with the data.
    """
    rows = inverted_index_rows(df, text, id_col)
    once = (F.col("n") == 1) & F.col(id_col).isNotNull()  # a gathered list drops a null, but not a pair with one
    pair = F.struct(F.col(id_col).alias("v"), F.col("n").alias("c"))
    gathered = rows.groupBy("word").agg(
        F.collect_list(F.when(once, F.col(id_col))).alias("ids"), F.collect_list(F.when(~once, pair)).alias("pairs")
    )
    node_ids = F.sort_array(F.concat("ids", expand_counted(F.col("pairs"), "v", "c")))
    return gathered.select("word", node_ids.alias("node_ids"))


def document_frequency(df: DataFrame, text: str = "body", id_col: str = "node_id") -> DataFrame:
    """Number of distinct posts holding each word: ``word, n_nodes``."""
    return (
        tokenize(df, text, keep=[id_col])
        .groupBy("word")
        .agg(F.countDistinct(id_col).alias("n_nodes"))
    )


def top_words(df: DataFrame, k: int = 10, text: str = "body") -> DataFrame:
    """The ``k`` most frequent words, ties by word text: ``rank, word, n``."""
    return top_k(word_counts(df, text), k, [F.desc("n"), F.asc("word")], ["word", "n"])


def approx_vocabulary_size(df: DataFrame, text: str = "body", lg_config_k: int = 14) -> DataFrame:
    """Estimated number of distinct words, from one HLL sketch: ``n_words``.

    Each task builds a DataSketches HLL sketch of its words (at most
    ``2**lg_config_k`` buckets, about 0.8% relative standard error at 14) and
    only the sketches travel to the final merge.
    """
    return tokenize(df, text, keep=[]).agg(
        distinct_estimate("word", lg_config_k).alias("n_words")
    )


def _is_ascii(s: str) -> bool:
    return all(ord(c) < 128 for c in s)


def posts_with_all_words(
    df: DataFrame, search: list[str] | tuple[str, ...] = ("sort", "merge"), text: str = "body",
    id_col: str = "node_id",
) -> DataFrame:
    """Distinct ids of posts with one row whose words include every search word.

    The test runs per row on the row's word array, so nothing is shuffled but
    the final de-duplication of ids. Rows whose lower-cased text does not even
    contain an ASCII search word as a substring are skipped before tokenizing;
    lower-casing maps ASCII letters the same way inside and outside a word, so
    the shortcut never drops a match. An empty search list matches nothing.
    """
    wanted = sorted({w.lower() for w in search})
    if not wanted:
        return df.where(F.lit(False)).select(id_col).distinct()
    candidates = df.where(F.col(text).isNotNull())
    lowered = F.lower(F.col(text))
    for w in wanted:
        if _is_ascii(w):
            candidates = candidates.where(lowered.contains(w))
    needle = F.array(*[F.lit(w) for w in wanted])
    hit = F.size(F.array_intersect(needle, words(F.col(text)))) == len(wanted)
    return candidates.where(hit).select(id_col).distinct()


def single_sentence_posts(df: DataFrame, text: str = "body", id_col: str = "node_id") -> DataFrame:
    """Posts whose text is one sentence, cleaned: ``node_id, body``.

    One leading ``.``, ``?`` or ``!`` is removed; a text left empty is dropped;
    the rest is trimmed of characters up to U+0020 and kept unless a mark is
    followed by a different character (``Hi...`` is one sentence, ``Hi?!`` and
    ``3.14`` are not). A narrow filter and projection: no shuffle.
    """
    stripped = F.regexp_replace(F.col(text), r"\A[.?!]", "")
    cleaned = trim_control(stripped)
    return (
        df.where(F.col(text).isNotNull())
        .select(F.col(id_col), stripped.alias("_stripped"), cleaned.alias("_cleaned"))
        .where((F.col("_stripped") != "") & ~F.col("_cleaned").rlike(SECOND_SENTENCE))
        .select(id_col, F.col("_cleaned").alias(text))
    )


def longest_lines(
    df: DataFrame, text: str = "value", k: int = 10, tie_breakers: list[str] | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """The ``k`` longest texts by code points, ties by text then ``tie_breakers``.

    Returns ``rank, *keep, length, <text>``. Repeated texts may each take a rank.
    """
    tie_breakers = tie_breakers or []
    keep = keep or []
    scored = df.where(F.col(text).isNotNull()).withColumn("length", code_points(F.col(text)))
    order = [F.desc("length"), F.asc(text), *[F.asc(c) for c in tie_breakers]]
    return top_k(scored, k, order, [*keep, "length", text])


def longest_lines_one_per_length(df: DataFrame, text: str = "value", k: int = 10) -> DataFrame:
    """One text for each of the ``k`` greatest lengths (its smallest text): ``rank, length, <text>``.

    Lengths are aggregated first, so only one row per distinct length reaches
    the top-k step.
    """
    per_length = (
        df.where(F.col(text).isNotNull())
        .groupBy(code_points(F.col(text)).alias("length"))
        .agg(F.min(text).alias(text))
    )
    return top_k(per_length, k, [F.desc("length")], ["length", text])


def post_keywords(df: DataFrame, k: int = 5, text: str = "body", id_col: str = "node_id") -> DataFrame:
    """The ``k`` words that characterise each post best: ``node_id, rank, word, weight``.

    A word weighs its occurrences in the post times the logarithm of how rare it is among posts,
    rounded to six decimals; ties go by word. Words are counted per post first, so repeats of a
    post or a word cost one row, and the ranking sees a post's distinct words only.

    Most words of a post are common ones. Those are few however many posts there are, so their
    counts go to where the posts are; only the rare words are sent to meet theirs.
    """
    counts = inverted_index_rows(df, text, id_col).where(F.col("word") != "")
    holding = counts.groupBy("word").agg(F.count("*").alias("n_posts"))
    posts = tokenize(df, text, [id_col]).where(F.col("word") != "").select(F.countDistinct(id_col).cast("double")).scalar()
    common = F.broadcast(holding.where(F.col("n_posts") * COMMON_SHARE >= posts))
    rare = counts.join(common, "word", "left_anti").join(holding, "word")
    weight = F.round(F.col("n") * F.ln(posts / F.col("n_posts")), 6)
    weighed = counts.join(common, "word").unionByName(rare).select(id_col, "word", weight.alias("weight"))
    rank = F.row_number().over(Window.partitionBy(id_col).orderBy(F.desc("weight"), "word"))
    return weighed.withColumn("rank", rank).where(F.col("rank") <= k).select(id_col, "rank", "word", "weight")
