"""Score texts with a class-based bigram model.

Words fall into classes; a text's probability is the product of the probabilities of each
class after the one before and of each word in its class. Classes come from exchange
clustering: every unit moves to the class that makes the training text most probable, until few
still move. Frequent words are units of their own, all others start in a unit with the words
of the same ending, so this step has a fixed size whatever the corpus. Then each of the other words
chooses its own class by the classes of its neighbours: frequent words in a few rounds, the rest once
these are settled. Only words not met in training keep the class of their ending.

Counts of words and of neighbouring classes cover the whole training text. Tasks know the frequent
words, so texts are read as their numbers after the first count, and only how often a word stands next to
each class is shuffled, never pairs of words. Texts are split and looked up many at a time, as columns. Rare
words are spread by themselves, so no common word makes a hot key.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ravel.session import checkpoint_folder, new_shared_folder, shuffles_removed, stored

FREQUENT = 100_000  # words whose counts every task knows
OWN_UNITS = 1_024  # the most frequent ones, which are units of their own
ENDINGS = 511
CLASSES = 64
ROUNDS = 4  # in which frequent words choose their class, unless few move before
UNITS = 1 + OWN_UNITS + ENDINGS
AROUND = 4 * CLASSES  # what stands beside a word: a class after or before it, of a word that is frequent or not
SHELF = 16  # frequent words whose counts travel in one row
END = ""  # stands for the end of a text; no word is empty
ADDED = 0.1


def _pieces(batches: Iterator[pa.RecordBatch], size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The rows in batches of about ``size`` bytes at most."""
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in one row, and how many each text has.

    ASCII white space separates words, and A-Z is lower-cased.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = split.flatten()
    filled = pc.not_equal(words, "")  # white space around a text leaves empty ones
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    offsets = split.offsets.to_numpy()
    return words.filter(filled), np.diff(before[offsets - offsets[0]])


def endings(words: pa.Array) -> np.ndarray:
    """A number below ``ENDINGS`` for the last three bytes of each word."""
    last = pc.binary_slice(words.cast(pa.binary()), -3).dictionary_encode()
    numbers = np.array([zlib.crc32(ending) % ENDINGS for ending in last.dictionary.to_pylist()], np.int32)
    return numbers[last.indices.to_numpy()]


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` over all texts, ends of texts included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, ends = [], 0, 0
        for piece in _pieces(batches):
            words, lengths = words_of(piece.column("text"))
            waiting.append(words)
            size += len(words)
            ends += len(lengths)
            if size > 4_000_000:
                yield counted(waiting, ends)
                waiting, size, ends = [], 0, 0
        if ends:
            yield counted(waiting, ends)

    def counted(words: list[pa.Array], ends: int) -> pa.RecordBatch:
        found = pc.value_counts(pa.chunked_array(words))
        distinct = pa.concat_arrays([found.field("values").cast(pa.string()), pa.array([END])])
        return pa.RecordBatch.from_arrays([distinct, pa.concat_arrays([found.field("counts"), pa.array([ends])])], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def numbered(texts: pa.Array, index: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The words of all texts as numbers in one row, where each text starts in it, and the words beyond ``index``.

    A word's number is its place in ``index``, which starts with the end of a text. Words
    beyond it have the number of their ending after it. Each text has its end.
    """
    words, lengths = words_of(texts)
    found = pc.index_in(words, value_set=index.cast(words.type))
    beyond = words.filter(found.is_null())
    numbers = found.fill_null(-1).to_numpy().copy()
    numbers[numbers < 0] = len(index) + endings(beyond)
    starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    inside = np.ones(starts[-1], bool)
    inside[starts[1:] - 1] = False
    chain = np.zeros(starts[-1], np.int32)
    chain[inside] = numbers
    return chain, starts, beyond


def _binaries(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The bytes of ``values``, cut at ``starts``, which begin with 0 and end with their number."""
    offsets = (starts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def numbered_words(texts: DataFrame, index: pa.Array) -> DataFrame:
    """``chain``: the texts as 32-bit numbers, ends included."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            chain, starts, _ = numbered(piece.column("text"), index)
            yield pa.RecordBatch.from_arrays([_binaries(chain, starts)], ["chain"])

    return texts.select("text").mapInArrow(number, "chain binary")


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The words of many texts in one row, each text between two ends."""
    for piece in _pieces(batches):
        yield np.frombuffer(b"".join([bytes(4), *piece.column("chain").to_pylist()]), np.int32)


def pair_counts(chains: DataFrame, groups: np.ndarray, size: int) -> np.ndarray:
    """How often each group follows each other one, as a matrix of fixed ``size``; ``groups`` holds the group of each word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, np.int64)
        for chain in _chains(batches):
            line = groups[chain]
            pairs += np.bincount(line[:-1] * size + line[1:], minlength=size * size)
        at = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(pairs[at], pa.int64())], ["pair", "n"])

    counted = chains.mapInArrow(count, "pair int, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    table = counted.toArrow()  # a row for each pair of groups at most
    matrix = np.zeros(size * size)
    matrix[table["pair"].to_numpy()] = table["n"].to_numpy()
    return matrix.reshape(size, size)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, rounds: int = 12) -> np.ndarray:
    """Class of every unit. Unit 0, the end of a text, keeps class 0 to itself.

    A unit moves to the class with the greatest likelihood of the training text. Only
    terms with its old and new class change, so all target classes are weighed at once.
    """
    totals = pairs.sum(axis=0) + pairs.sum(axis=1)
    order = [u for u in np.argsort(-totals, kind="stable").tolist() if u and totals[u]]
    labels = np.zeros(len(pairs), np.int64)
    labels[1:] = 1 + np.arange(len(pairs) - 1) % (classes - 1)
    labels[order] = 1 + np.arange(len(order)) % (classes - 1)
    member = np.eye(classes)[labels]
    following, leading = pairs @ member, pairs.T @ member  # by unit: classes after it, classes before it
    joint = member.T @ following
    for _ in range(rounds):
        moved = 0
        for u in order:
            old = labels[u]
            out, into, own = following[u].copy(), leading[u].copy(), pairs[u, u]
            out[old] -= own
            into[old] -= own
            joint[old] -= out
            joint[:, old] -= into
            joint[old, old] -= own
            rows, columns = joint.sum(axis=1), joint.sum(axis=0)
            # Likelihood gained by adding the unit to each class: pairs with other classes, with itself, totals.
            gain = (_xlogx(joint + out) - _xlogx(joint)).sum(axis=1) + (_xlogx(joint.T + into) - _xlogx(joint.T)).sum(axis=1)
            inner = np.diag(joint)
            gain -= _xlogx(inner + out) + _xlogx(inner + into) - 2 * _xlogx(inner)
            gain += _xlogx(inner + out + into + own) - _xlogx(inner)
            gain -= _xlogx(rows + out.sum() + own) - _xlogx(rows) + _xlogx(columns + into.sum() + own) - _xlogx(columns)
            gain[0] = -np.inf
            new = int(gain.argmax())
            joint[new] += out
            joint[:, new] += into
            joint[new, new] += own
            if new != old:
                moved += 1
                labels[u] = new
                following[:, old] -= pairs[:, u]
                following[:, new] += pairs[:, u]
                leading[:, old] -= pairs[u]
                leading[:, new] += pairs[u]
        if moved * 100 < len(order):
            break
    return labels


def smoothed_transitions(joint: np.ndarray, discount: float = 0.75) -> np.ndarray:
    """Probability of each class after each other one, from the counts of pairs.

    Every pair seen gives up a part of a count (absolute discounting), which is shared among all
    classes by their own frequency, so pairs never seen stay possible and rows add up to 1.
    """
    share = (joint.sum(axis=0) + 0.5) / (joint.sum() + 0.5 * len(joint))
    before = joint.sum(axis=1, keepdims=True)
    freed = np.minimum(joint, discount).sum(axis=1, keepdims=True)
    seen = np.maximum(joint - discount, 0) + freed * share
    return np.where(before > 0, seen / np.maximum(before, 1), share)


def _class_gains(joint: np.ndarray) -> np.ndarray:
    """What a neighbour of each class speaks for each class of a word.

    Rows are the classes after the word, those before it, and both again for neighbours that have only the
    class of their ending, which tells little.
    """
    transitions = np.log(smoothed_transitions(joint))
    shares = transitions - np.log(joint.sum(axis=0) + 1)  # of a word in its class, but for its own count
    gains = np.concatenate([transitions.T, shares])
    gains[:, 0] = -1e9  # the end of a text has its class to itself
    return np.concatenate([gains, 0.1 * gains])


def _beside(labels: np.ndarray, frequent: int) -> np.ndarray:
    """What each word is to the word before it, by number; ``CLASSES`` more is what it is to the word after it."""
    return (labels + 2 * CLASSES * (np.arange(len(labels)) >= frequent)).astype(np.int32)


def _settle_frequent(chains: DataFrame, labels: np.ndarray, fixed: int, frequent: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes after each frequent word from number ``fixed`` on chose its own, and the counts of neighbouring classes.

    All words of a round choose at once, by the likelihood of the training text under the round before.
    """

    def count(batches: Iterator[pa.RecordBatch], beside: np.ndarray) -> Iterator[pa.RecordBatch]:
        codes, waiting = [], 0
        for chain in _chains(batches):
            at = np.flatnonzero((chain >= fixed) & (chain < frequent))  # never the first or last, which are ends
            own, around = chain[at] * np.int32(AROUND), beside[chain]
            codes += [own + around[at + 1], own + around[at - 1] + np.int32(CLASSES)]
            waiting += 2 * len(at)
            if waiting > 8_000_000:
                yield counted(codes)
                codes, waiting = [], 0
        if waiting:
            yield counted(codes)

    def counted(codes: list[np.ndarray]) -> pa.RecordBatch:
        code = np.sort(np.concatenate(codes))
        first = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]]))
        n = np.diff(first, append=len(code)).astype(np.int32)
        shelf, place = np.divmod(code[first], SHELF * AROUND)
        starts = np.flatnonzero(np.concatenate([[True], shelf[1:] != shelf[:-1], [True]]))
        columns = [pa.array(shelf[starts[:-1]], pa.int32()), _binaries(place.astype(np.int32), starts), _binaries(n, starts)]
        return pa.RecordBatch.from_arrays(columns, ["shelf", "places", "n"])

    def choose(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
        shelves: dict[int, np.ndarray] = {}  # all together hold a number for each frequent word and what is beside it
        for batch in batches:
            for shelf, places, n in zip(*(column.to_pylist() for column in batch.columns)):
                if shelf not in shelves:
                    shelves[shelf] = np.zeros(SHELF * AROUND)
                shelves[shelf][np.frombuffer(places, np.int32)] += np.frombuffer(n, np.int32)
        for shelf, counts in shelves.items():
            counts = counts.reshape(SHELF, AROUND)
            met = np.flatnonzero(counts.any(axis=1))
            best = (counts[met] @ gains).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(shelf * SHELF + met, pa.int32()), pa.array(best, pa.int32())], ["word", "class"])

    for done in range(ROUNDS + 1):
        joint = pair_counts(chains, labels, CLASSES)
        if done == ROUNDS or frequent <= fixed:
            break
        beside, gains = _beside(labels, frequent), _class_gains(joint)
        around = chains.mapInArrow(lambda batches, of=beside: count(batches, of), "shelf int, places binary, n binary")
        chosen = around.repartition("shelf").mapInArrow(lambda batches, by=gains: choose(batches, by), "word int, class int")
        table = chosen.toArrow()  # a row for each frequent word at most
        words, classes = table["word"].to_numpy(), table["class"].to_numpy()
        moved = (labels[words] != classes).sum()
        labels = labels.copy()
        labels[words] = classes
        if moved * 100 < len(words):
            break  # the counts hardly differ from those of the new classes
    return labels, joint


def _rare_words(texts: DataFrame, index: pa.Array, labels: np.ndarray, joint: np.ndarray) -> DataFrame:
    """``word, n, class`` of the words that are not frequent; also, without ``word``, how often (``n``) what (``around``) is beside each class of them.

    Neighbours that are rare themselves count with the class of their ending, as other kinds of ``around``.
    """
    beside, gains = _beside(labels, len(index)), _class_gains(joint)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, around, waiting = [], [], 0
        for piece in _pieces(batches):
            chain, _, beyond = numbered(piece.column("text"), index)
            at = np.flatnonzero(chain >= len(index))
            line = beside[np.concatenate([[0], chain])]
            words.append(beyond)
            around.append(np.stack([line[at + 2], line[at] + CLASSES], axis=1).astype(np.uint8))
            waiting += len(at)
            if waiting > 2_000_000:
                yield collected(words, around)
                words, around, waiting = [], [], 0
        if waiting:
            yield collected(words, around)

    def collected(words: list[pa.Array], around: list[np.ndarray]) -> pa.RecordBatch:
        found = pa.concat_arrays(words).dictionary_encode()
        number = found.indices.to_numpy()
        sorted_around = np.concatenate(around)[np.argsort(number, kind="stable")]
        starts = np.concatenate([[0], np.cumsum(2 * np.bincount(number))])
        return pa.RecordBatch.from_arrays([found.dictionary.cast(pa.string()), _binaries(sorted_around.ravel(), starts)], ["word", "around"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, rest = np.zeros(CLASSES * AROUND, np.int64), None
        for piece in _pieces(batches, 1 << 20):
            rows = pa.Table.from_batches([piece])
            rows = (pa.concat_tables([rest, rows]) if rest else rows).combine_chunks()
            word = rows["word"].combine_chunks()
            first = np.flatnonzero(np.concatenate([[True], pc.not_equal(word[1:], word[:-1]).to_numpy(zero_copy_only=False)]))
            rest = rows.slice(first[-1])  # the next rows may go on with the last word
            if len(first) > 1:
                yield chosen(rows.slice(0, first[-1]), first[:-1], totals)
        if rest:
            yield chosen(rest, np.zeros(1, np.int64), totals)
        at = np.flatnonzero(totals)
        columns = [pa.nulls(len(at), pa.string()), pa.array(totals[at]), pa.array(at // AROUND, pa.int32()), pa.array(at % AROUND, pa.int32())]
        yield pa.RecordBatch.from_arrays(columns, names)

    def chosen(rows: pa.Table, first: np.ndarray, totals: np.ndarray) -> pa.RecordBatch:
        around = rows["around"].to_pylist()
        n = np.add.reduceat(np.array([len(a) for a in around]), first)
        seen = np.frombuffer(b"".join(around), np.uint8).astype(np.int64)
        counts = np.bincount(np.repeat(np.arange(len(first)) * AROUND, n) + seen, minlength=len(first) * AROUND)
        best = (counts.reshape(-1, AROUND) @ gains).argmax(axis=1)
        totals += np.bincount(np.repeat(best * AROUND, n) + seen, minlength=len(totals))
        columns = [rows["word"].combine_chunks().take(pa.array(first)), pa.array(n // 2), pa.array(best, pa.int32()), pa.nulls(len(first), pa.int32())]
        return pa.RecordBatch.from_arrays(columns, names)

    names = ["word", "n", "class", "around"]
    met = texts.select("text").mapInArrow(collect, "word string, around binary")
    return met.repartition("word").sortWithinPartitions("word").mapInArrow(choose, "word string, n bigint, class int, around int")


def _with_rare_words(chains: DataFrame, labels: np.ndarray, frequent: int, rare: DataFrame) -> np.ndarray:
    """The counts of neighbouring classes with the classes that ``rare`` words chose.

    Of two rare words side by side, only how many follow and precede each class is known. They are shared out
    much like the other pairs, scaled until these totals hold. Classes were chosen by the other pairs, which makes
    their differences look larger than they are, so a root evens them out.
    """
    groups = labels.copy()
    groups[frequent:] = CLASSES
    joint = pair_counts(chains, groups, CLASSES + 1)[:CLASSES, :CLASSES].copy()
    beside_rare = np.zeros((2, CLASSES))
    for row in rare.where("word IS NULL").groupBy("class", "around").agg(F.sum("n").alias("n")).collect():
        side, other = divmod(row["around"], CLASSES)
        if side >= 2:
            beside_rare[side - 2, row["class"]] += row.n
        else:
            joint[(other, row["class"]) if side else (row["class"], other)] += row.n
    shared = (joint + 1e-6) ** 0.25
    for _ in range(20):
        shared *= (beside_rare[0] / np.maximum(shared.sum(axis=1), 1e-9))[:, None]
        shared *= beside_rare[1] / np.maximum(shared.sum(axis=0), 1e-9)
    return joint + shared


@dataclass(frozen=True)
class ClassModel:
    """What every task needs: frequent words with their counts and classes, classes of endings, log10 probabilities."""

    index: pa.Array  # the end of a text comes first
    counts: np.ndarray
    labels: np.ndarray  # of the frequent words, then of the endings
    transitions: np.ndarray
    class_sizes: np.ndarray  # log10 of each class's smoothed number of tokens
    tokens: int
    distinct: int


def fit_class_model(texts: DataFrame) -> tuple[ClassModel, DataFrame]:
    """The model of the ``text`` column and the table of all words' counts and classes, which scoring joins."""
    checkpoint_folder(texts.sparkSession)
    with shuffles_removed(texts.sparkSession):  # every round counts neighbours anew
        return _fitted(texts)


def _fitted(texts: DataFrame) -> tuple[ClassModel, DataFrame]:
    spark = texts.sparkSession
    folder = new_shared_folder(spark, "word-counts")
    word_counts(texts).write.parquet(folder)
    counts = spark.read.parquet(folder)
    tokens, distinct = counts.agg(F.sum("n"), F.count("*")).first()
    if not distinct:
        nothing, labels = np.zeros((CLASSES, CLASSES)), np.ones(1 + ENDINGS, np.int64)
        labels[0] = 0
        model = ClassModel(pa.array([END]), np.zeros(1), labels, np.log10(smoothed_transitions(nothing)), np.log10(np.full(CLASSES, ADDED)), 0, 0)
        return model, counts.withColumn("class", F.lit(1))
    top = counts.orderBy(F.col("word") != END, F.desc("n"), "word").limit(FREQUENT).toArrow()  # the end of a text first
    index = top["word"].combine_chunks()

    chains = stored(numbered_words(texts, index))
    units = np.arange(len(index) + ENDINGS)
    units[1 + OWN_UNITS : len(index)] = 1 + OWN_UNITS + endings(index[1 + OWN_UNITS :])
    units[len(index) :] = np.arange(1 + OWN_UNITS, UNITS)
    labels = exchange_classes(pair_counts(chains, units, UNITS))[units]
    labels, joint = _settle_frequent(chains, labels, 1 + OWN_UNITS, len(index))

    classes = stored(spark.createDataFrame(top.append_column("class", pa.array(labels[: len(index)], pa.int32()))))
    if distinct > len(index):
        rare = stored(_rare_words(texts, index, labels, joint))
        joint = _with_rare_words(chains, labels, len(index), rare)
        classes = classes.unionByName(rare.where("word IS NOT NULL").drop("around"))
    sizes = np.full(CLASSES, ADDED)
    for row in classes.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        sizes[row["class"]] += row.n + ADDED * row.words
    transitions = np.log10(smoothed_transitions(joint))
    return ClassModel(index, top["n"].to_numpy().astype(float), labels, transitions, np.log10(sizes), tokens, distinct), classes


def score_texts(documents: DataFrame, model: ClassModel, counts: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` of every row.

    ``score`` is the log10 probability of the text under the class model, ``base_score`` the one
    under smoothed word frequencies alone. The end of a text is a token too, so null and empty
    texts have one token. ``n_known`` counts the tokens met in training.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        frequent, beyond = len(model.index), np.zeros(ENDINGS)
        known = np.concatenate([np.log10(model.counts + ADDED), beyond])
        met = np.concatenate([model.counts > 0, beyond]).astype(np.int64)
        labels = model.labels.astype(np.uint8)
        for piece in _pieces(batches):
            chain, starts, words = numbered(piece.column("text"), model.index)
            at = np.flatnonzero(chain >= frequent)
            firsts = np.searchsorted(at, starts)
            places = pa.array(at - np.repeat(starts[:-1], np.diff(firsts)), pa.int32())
            rare = pa.StructArray.from_arrays([places, words.cast(pa.string())], ["at", "word"])
            columns = [
                piece.column("doc_id"),
                pa.array(np.diff(starts)),
                pa.array(np.add.reduceat(met[chain], starts[:-1])),
                pa.array(np.add.reduceat(known[chain], starts[:-1])),
                _binaries(labels[chain], starts),
                pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), rare),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for piece in _pieces(batches, 1 << 20):
            own = np.frombuffer(b"".join(piece.column("classes").to_pylist()), np.uint8).astype(np.int64)
            starts = np.cumsum(piece.column("n_tokens").to_numpy()) - piece.column("n_tokens").to_numpy()
            places = piece.column("places")
            looked_up, n = places.flatten(), pc.fill_null(pc.list_value_length(places), 0).to_numpy()
            own[np.repeat(starts, n) + looked_up.field("at").to_numpy()] = looked_up.field("class").to_numpy()
            before = np.concatenate([[0], own[:-1]])  # class 0, the end of a text, stands before each text
            paths = np.add.reduceat(model.transitions[before, own] - model.class_sizes[own], starts)
            yield pa.RecordBatch.from_arrays([*(piece.column(n) for n in kept), pa.array(paths)], [*kept, "path"])

    names = ["doc_id", "n_tokens", "n_frequent", "counts", "classes", "rare"]
    kept = ["doc_id", "n_tokens", "n_known", "counted"]
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens bigint, n_frequent bigint, counts double, classes binary, rare array<struct<at:int,word:string>>"
    folder = new_shared_folder(spark, "text-scores")
    read_once = documents.select("doc_id", "text").mapInArrow(read, schema)
    read_once.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    texts = spark.read.parquet(folder)
    rare = texts.select("row", F.inline("rare"))
    looked_up = (
        rare.join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + ADDED)).alias("rare_counts"),
            F.count("n").alias("n_rare"),
            F.collect_list(F.when(F.col("class").isNotNull(), F.struct("at", "class"))).alias("places"),
        )
    )
    joined = texts.drop("rare").join(looked_up, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (F.col("counts") + F.coalesce("rare_counts", F.lit(0.0))).alias("counted"),
        "classes",
        "places",
    )
    scored = joined.mapInArrow(follow, f"doc_id {id_type}, n_tokens bigint, n_known bigint, counted double, path double")
    smoothed = float(np.log10(model.tokens + ADDED * (model.distinct + 1)))
    return scored.select(
        "doc_id",
        "n_tokens",
        "n_known",
        (F.col("counted") - F.col("n_tokens") * smoothed).alias("base_score"),
        (F.col("counted") + F.col("path")).alias("score"),
    )
