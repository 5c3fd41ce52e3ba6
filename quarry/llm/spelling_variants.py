"""Group the spellings of words in a corpus: each word gets the much more common word that is one letter away.

Comparing all words is out of the question, and so is a shuffle of all their possible misspellings. Instead every task
makes the edits of its words as numbers and looks them up in a broadcast filter of all words. The filter is cut into
one part for each word length, and a lookup reads a single 64-bit block. Only the few edits found there are written out
as text and joined with the words themselves, which removes what the filter let through by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = r"[A-Za-z\x{C0}-\x{FF}]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Bits of the filter for each word, and those set by a word.
BITS_EACH, BITS_SET = 16, 4
#: Words from this length on share the last part of the filter.
LONGEST = 64
#: Numbers that a task works on at once.
AT_ONCE = 1 << 20


def letter_runs(texts: DataFrame, text_column: str = "text") -> DataFrame:
    """A row for every maximal run of Latin letters, as ``word`` with A-Z in lower case; other columns stay. Null texts have none."""
    others = [c for c in texts.columns if c not in (text_column, "word")]
    runs = texts.select(*others, F.explode(F.regexp_extract_all(text_column, F.lit(LETTERS), 0)).alias("word"))
    word = F.col("word")
    return runs.withColumn("word", F.when(F.lower(word) == word, word).otherwise(F.translate(word, UPPER, LOWER)))


def _mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers whose bits all depend on all of ``x``."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _weights(length: int) -> np.ndarray:
    """An odd weight for each place in a word. A word's number is the weighted sum of its letters, so an edit changes it by little work."""
    return _mixed(np.arange(1, length + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def _bits(sums: np.ndarray, first: int, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each number within the part that starts at ``first``, and its bits there."""
    key = _mixed(sums)
    block = first + ((key >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
    bits = np.zeros(len(key), dtype=np.uint64)
    for k in range(BITS_SET):
        bits |= np.uint64(1) << (key >> np.uint64(6 * k) & np.uint64(63))
    return block, bits


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``words`` and the matrix of their letters, for words of one length at a time."""
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    for length in np.unique(lengths):
        places, step = np.flatnonzero(lengths == length), max(1, AT_ONCE // int(length))
        for some in np.split(places, range(step, len(places), step)):
            joined = "".join(words[k] for k in some).encode("utf-32-le", "surrogatepass")
            yield some, np.frombuffer(joined, dtype="<u4").reshape(len(some), length).astype(np.uint64)


def _filter_bits(parts: dict[int, tuple[int, int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch.column("word").to_pylist()):
                length = letters.shape[1]
                block, bits = _bits((letters * _weights(length)).sum(axis=1, dtype=np.uint64), *parts[min(length, LONGEST)])
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    return run


def word_filter(words: DataFrame, most_bytes: int) -> tuple[dict[int, tuple[int, int]], np.ndarray]:
    """The parts of the filter by word length, each with its first block and number of blocks, and all blocks."""
    length = F.least(F.length("word"), F.lit(LONGEST))
    held = {r.length: r.n for r in words.groupBy(length.alias("length")).agg(F.count("*").alias("n")).collect()}
    each = min(BITS_EACH / 64, most_bytes / 8 / max(1, sum(held.values())))
    parts, first = {}, 0
    for size, n in sorted(held.items()):
        parts[size] = (first, 1 + int(n * each))
        first += parts[size][1]
    blocks = words.select("word").mapInArrow(_filter_bits(parts), "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(first, dtype=np.uint64)
    table[blocks["block"].to_numpy()] = blocks["bits"].to_numpy().view(np.uint64)
    return parts, table


def _edits(parts: dict[int, tuple[int, int]], blocks, alphabet: list[int]):
    """Edits that may be words. Of two words that are one letter apart, one makes the other: the longer, or that with the smaller letter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = blocks.value

        def known(sums: np.ndarray, length: int) -> np.ndarray:
            if min(length, LONGEST) not in parts:
                return np.zeros(0, dtype=np.int64)
            block, bits = _bits(sums, *parts[min(length, LONGEST)])
            return np.flatnonzero((table[block] & bits) == bits)

        for batch in batches:
            words = batch.column("word").to_pylist()
            for places, letters in _by_length(words):
                edits, origins = [], []
                length = letters.shape[1]
                weights = _weights(length)
                parted = letters * weights
                total = parted.sum(axis=1, dtype=np.uint64)
                # Without one letter, those behind it move up; any letter of a run of equal ones gives the same word.
                moved = letters[:, 1:] * weights[:-1]
                before = np.cumsum(parted, axis=1, dtype=np.uint64) - parted
                behind = np.zeros_like(parted)
                behind[:, :-1] = np.cumsum(moved[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
                new = np.ones(letters.shape, dtype=bool)
                new[:, 1:] = letters[:, 1:] != letters[:, :-1]
                row, at = np.nonzero(new)
                for k in known((before + behind)[row, at], length - 1) if length > 1 else ():
                    word = words[places[row[k]]]
                    edits.append(word[: at[k]] + word[at[k] + 1 :])
                    origins.append(places[row[k]])
                for letter in alphabet:
                    row, at = np.nonzero(letters < letter)
                    change = (np.uint64(letter) - letters[row, at]) * weights[at]
                    for k in known(total[row] + change, length):
                        word = words[places[row[k]]]
                        edits.append(word[: at[k]] + chr(letter) + word[at[k] + 1 :])
                        origins.append(places[row[k]])
                found = batch.take(pa.array(origins, pa.int64()))
                yield found.append_column("edit", pa.array(edits, pa.string()))

    return run


def neighbours(words: DataFrame, filter_bytes: int = 64 << 20) -> DataFrame:
    """``(word, near, near_n)``: for each of the distinct ``words`` with counts ``n``, every other one that is one letter away.

    The filter takes 16 bits for each word but at most ``filter_bytes``. With more words than fit, it lets more edits through
    to the join, which stays exact. Empty words are left out.
    """
    words = words.where("word != ''")
    parts, table = word_filter(words, filter_bytes)
    alphabet = sorted(ord(r[0]) for r in words.select(F.explode(F.array_distinct(F.split("word", "")))).distinct().collect() if r[0])
    blocks = words.sparkSession.sparkContext.broadcast(table)
    edits = words.select("word", "n").mapInArrow(_edits(parts, blocks, alphabet), "word string, n long, edit string")
    pairs = edits.join(words.select(F.col("word").alias("edit"), F.col("n").alias("edit_n")), "edit")
    there = F.struct("word", F.col("edit").alias("near"), F.col("edit_n").alias("near_n"))
    back = F.struct(F.col("edit").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(there, back)))


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where each word's forms in ``(word, form)`` end. Every round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("moved")


def spelling_groups(words: DataFrame, *, min_length: int = 5, min_count: int = 3, times: int = 2, filter_bytes: int = 64 << 20) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each distinct ``word`` of at least ``min_length`` letters that occurs ``min_count`` times.

    ``words`` has a row for each occurrence; nulls and other columns are ignored. ``n_near`` counts the words that differ by one
    inserted, deleted or replaced letter. ``form`` is the commonest of them (of equally common ones the first in code-point
    order) if it is at least ``times`` (2 or more) as common as the word, else null. ``root`` is where the forms lead: it
    groups all spellings of a word.
    """
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(f"length(word) >= {min_length} and n >= {min_count}").checkpoint()
    near = neighbours(counts, filter_bytes).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    best_n = -F.col("best.n")
    found = counts.join(near, "word", "left").select(
        "word",
        F.when(best_n >= times * F.col("n"), F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(best_n >= times * F.col("n"), best_n).alias("form_n"),
    ).checkpoint()
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
