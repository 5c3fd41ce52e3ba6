"""Text-line queries over the ``doc_lines`` table.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame; a
``*_SQL`` constant next to a query states the same result in DuckDB SQL.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import text as T
from quarry.operators.topk import top_k
from quarry.sources import storage
from quarry.sources.tables import read_table
from quarry.sources.text import read_lines, write_tuples


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "doc_lines")


# DuckDB spelling of the single-space tokeniser.
TOKENS_SQL_EXPR = (
    "CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ' '), ' ') END"
)
# Unicode White_Space, as Java's (?U)\s.
WHITE_SPACE_CLASS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, pos, word)`` per token."""
    return T.tokenize(_lines(spark, tables_dir), keys=("line_id",))


TOKENIZE_LINES_SQL = f"""
SELECT line_id, CAST(pos AS INTEGER) AS pos, t[pos] AS word
FROM (SELECT line_id, {TOKENS_SQL_EXPR} AS t FROM doc_lines), LATERAL (SELECT unnest(range(1, len(t) + 1)) AS pos)"""


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word-count job: ``(word, count)``, the empty token included."""
    return T.word_count(_lines(spark, tables_dir))


WORD_COUNT_SQL = f"""
SELECT w AS word, count(*) AS count FROM (SELECT unnest({TOKENS_SQL_EXPR}) AS w FROM doc_lines) GROUP BY w"""


def word_count_nonempty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count without the empty token."""
    return T.word_count(_lines(spark, tables_dir), keep_empty=False)


WORD_COUNT_NONEMPTY_SQL = f"""
SELECT w AS word, count(*) AS count FROM (SELECT unnest({TOKENS_SQL_EXPR}) AS w FROM doc_lines)
WHERE w <> '' GROUP BY w"""


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most frequent tokens, ties by word."""
    counts = T.word_count(_lines(spark, tables_dir))
    return top_k(counts, 100, [F.col("count").desc(), F.col("word")]).select(
        F.col("pos").cast("int"), "word", "count"
    )


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS pos, word, count FROM (
  SELECT w AS word, count(*) AS count FROM (SELECT unnest({TOKENS_SQL_EXPR}) AS w FROM doc_lines) GROUP BY w)
ORDER BY count DESC, word LIMIT 100"""


def word_count_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_name, word, count)``; lines without a document form one group."""
    t = T.tokenize(_lines(spark, tables_dir), keys=("doc_name",))
    return t.groupBy("doc_name", "word").agg(F.count(F.lit(1)).alias("count"))


WORD_COUNT_PER_DOCUMENT_SQL = f"""
SELECT doc_name, w AS word, count(*) AS count FROM (SELECT doc_name, unnest({TOKENS_SQL_EXPR}) AS w FROM doc_lines)
GROUP BY doc_name, w"""


def word_count_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of normalised words (case, composition, punctuation and white
    space do not matter)."""
    return T.normalized_word_count(_lines(spark, tables_dir))


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalised word: documents containing it and total occurrences."""
    return T.document_frequency(_lines(spark, tables_dir))


def bigram_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of neighbouring normalised word pairs within lines."""
    return T.bigram_count(_lines(spark, tables_dir))


def document_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, blank lines, tokens, characters and last line number per document."""
    return T.document_stats(_lines(spark, tables_dir))


DOCUMENT_STATS_SQL = f"""
SELECT doc_name, count(*) AS n_lines,
       count(*) FILTER (WHERE regexp_full_match(line, '{WHITE_SPACE_CLASS}*')) AS n_blank,
       CAST(sum(len({TOKENS_SQL_EXPR})) AS BIGINT) AS n_tokens, CAST(sum(length(line)) AS BIGINT) AS n_chars,
       max(line_no) AS max_line_no
FROM doc_lines GROUP BY doc_name"""


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed non-blank lines found in at least two named documents."""
    return T.repeated_lines(_lines(spark, tables_dir))


REPEATED_LINES_SQL = f"""
SELECT text AS line, count(DISTINCT doc_name) AS n_docs, count(*) AS n_lines FROM (
  SELECT regexp_replace(line, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g') AS text, doc_name FROM doc_lines)
WHERE text <> '' GROUP BY text HAVING count(DISTINCT doc_name) >= 2"""


def distinct_words_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tokens (1% standard error) and exact token count."""
    return T.distinct_words_approx(_lines(spark, tables_dir))


def heavy_hitter_words_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens above 0.1% of all tokens with estimated counts, in one pass."""
    return T.heavy_hitters(_lines(spark, tables_dir))


def write_word_counts_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the word counts as ``(word,count)`` text lines into a new folder
    under the session's state folder, and read that folder back."""
    out = f"{storage.state_root(spark)}/quarry-output/word_counts-{uuid.uuid4().hex[:12]}"
    write_tuples(T.word_count(_lines(spark, tables_dir)).select("word", "count"), out)
    return read_lines(spark, out)


WRITE_WORD_COUNTS_TEXT_SQL = f"""
SELECT '(' || w || ',' || CAST(count(*) AS VARCHAR) || ')' AS line
FROM (SELECT unnest({TOKENS_SQL_EXPR}) AS w FROM doc_lines) GROUP BY w"""


def misspelled_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rare words that are one typing error away from a word at least ten times as common."""
    return T.misspelled_words(T.normalized_word_count(read_table(spark, tables_dir, "doc_lines").select("line")))
