"""Word splitting and counting over lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.columns import space_pieces
from clickflow.plans.prefix_scan import order_cuts, prefix_scan


def tokenize(lines: DataFrame, id_col: str = "line_id", value_col: str = "value") -> DataFrame:
    """One row per space-separated piece: ``line_id, pos`` (1-based) and ``word``.

    Splits at every single space; empty inner and leading pieces are kept,
    trailing ones dropped, so a line of only spaces gives no rows.
    """
    return lines.select(
        F.col(id_col).alias("line_id"), F.posexplode(space_pieces(value_col)).alias("pos0", "word")
    ).select("line_id", (F.col("pos0") + 1).cast("int").alias("pos"), "word")


def word_count(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Final count of each piece over all lines: ``word, cnt``.

    Pieces compare by exact characters. The count is a partial aggregate, so a
    very frequent word is combined on the map side before the shuffle.
    """
    words = lines.select(F.explode(space_pieces(value_col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def running_word_count(lines: DataFrame, id_col: str = "line_id", value_col: str = "value") -> DataFrame:
    """For every piece, the count of equal pieces so far in ``(line_id, pos)`` order.

    Returns ``line_id, pos, word, cnt``. The order is split into line ranges,
    so a frequent word is counted in many tasks, not one. The ranges are sized
    from the lines' ids, without splitting the lines first.
    """
    pieces = tokenize(lines, id_col, value_col)
    return prefix_scan(
        pieces,
        keys=["word"],
        order=["line_id", "pos"],
        bucket_on="line_id",
        aggregates={"cnt": ("sum", F.lit(1).cast("long"))},
        cuts=order_cuts(lines, id_col),
    ).select("line_id", "pos", "word", "cnt")
