"""Batch word-count jobs over lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import words
from clickflow.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_lines")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line split into its space-separated pieces, with positions."""
    return words.tokenize(_lines(spark, data_dir))


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final count of each word over all lines."""
    return words.word_count(_lines(spark, data_dir))


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word occurrence with that word's count so far in line order."""
    return words.running_word_count(_lines(spark, data_dir))


# Pieces of a line in SQL: split at single spaces after removing trailing
# spaces; an empty line is one empty piece, a line of only spaces none.
_PIECES_SQL = """
WITH p AS (
  SELECT line_id,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS pieces
  FROM word_lines
), t AS (
  SELECT line_id, CAST(generate_subscripts(pieces, 1) AS INTEGER) AS pos, unnest(pieces) AS word FROM p
)
"""

TOKENIZE_SQL = _PIECES_SQL + "SELECT line_id, pos, word FROM t"

BATCH_WORD_COUNT_SQL = _PIECES_SQL + "SELECT word, count(*) AS cnt FROM t GROUP BY word"

RUNNING_WORD_COUNT_SQL = _PIECES_SQL + """
SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos) AS cnt FROM t
"""
