"""Stateless per-row operators: projection, filters, fan-out, splits and routing.

All are the same on batch and streaming DataFrames. Predicates are Column
expressions, so Spark pushes equality filters on stored columns into the
Parquet scan. User names compare exactly (case-sensitive, no trimming) and a
null user matches no name.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLICK_COLUMNS = ("seq", "user_name", "url", "ts_ms")


def project_user(clicks: DataFrame) -> DataFrame:
    """Each click mapped to the user who made it: ``seq, user_name``."""
    return clicks.select("seq", "user_name")


def filter_user(clicks: DataFrame, user: str) -> DataFrame:
    """Only the clicks of one named user: ``seq, user_name, url, ts_ms``."""
    return clicks.where(F.col("user_name") == F.lit(user)).select(*CLICK_COLUMNS)


def flat_map_conditional(clicks: DataFrame, user_a: str, user_b: str) -> DataFrame:
    """The URL of each click by either named user, nothing for others: ``seq, url``."""
    return clicks.where(F.col("user_name").isin(user_a, user_b)).select("seq", "url")


def flat_map_fields(clicks: DataFrame) -> DataFrame:
    """Three text rows per click: ``pos`` 1 url, 2 user, 3 timestamp in decimal."""
    fields = F.array(F.col("url"), F.col("user_name"), F.col("ts_ms").cast("string"))
    return clicks.select("seq", F.posexplode(fields).alias("p", "value")).select(
        "seq", (F.col("p") + 1).cast("int").alias("pos"), "value"
    )


def _named(user: str) -> Column:
    # Null-safe: a null user_name gives false, never null.
    return F.coalesce(F.col("user_name") == F.lit(user), F.lit(False))


def _true(predicate: Column) -> Column:
    return F.coalesce(predicate, F.lit(False))


def split_where(df: DataFrame, predicates: Mapping[str, Column], rest: str | None = "rest") -> dict[str, DataFrame]:
    """Independent filters: one DataFrame per named predicate, plus ``rest``.

    A row is in every branch whose predicate is true (branches may overlap)
    and in ``rest`` when none is; a null predicate counts as false.
    Predicates are any boolean Columns, built-in expressions or a
    ``pandas_udf`` for logic Spark cannot express.
    """
    # A filter drops rows for which its predicate is null, and a bare comparison reaches the scan.
    branches = {name: df.where(p) for name, p in predicates.items()}
    if rest is not None:
        none = F.lit(True)
        for p in predicates.values():
            none = none & ~_true(p)
        branches[rest] = df.where(none)
    return branches


def route_first(df: DataFrame, routes: Sequence[tuple[str, Column]], default: str = "main", column: str = "route") -> DataFrame:
    """One pass, first match wins: add ``column`` naming the first route whose
    predicate is true, or ``default``. Every row gets exactly one route."""
    choice = F.lit(default)
    for name, predicate in reversed(list(routes)):
        choice = F.when(_true(predicate), F.lit(name)).otherwise(choice)
    return df.select(choice.alias(column), *df.columns)


def split_by_filter(clicks: DataFrame, user_a: str, user_b: str) -> dict[str, DataFrame]:
    """Independent filters: branches ``a``, ``b`` and ``rest`` (neither name, or null).

    Branches may overlap when the names are equal. Each value is its own
    DataFrame, to be written to its own output.
    """
    clicks = clicks.select(*CLICK_COLUMNS)
    return split_where(clicks, {"a": F.col("user_name") == user_a, "b": F.col("user_name") == user_b})


def tagged_branches(branches: Mapping[str, DataFrame], tag: str = "branch") -> DataFrame:
    """All branches as one DataFrame with a ``branch`` column."""
    frames = [df.select(F.lit(name).alias(tag), *df.columns) for name, df in branches.items()]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def route(clicks: DataFrame, user_a: str, user_b: str) -> DataFrame:
    """One pass, first match wins: ``route`` is ``a``, ``b`` or ``main``.

    Returns ``route, seq, user_name, url, ts_ms``; every row gets exactly one
    route, so the routes can be written as partitions of a single output.
    """
    return route_first(clicks.select(*CLICK_COLUMNS), [("a", _named(user_a)), ("b", _named(user_b))])


def write_routes(routed: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write each route to its own folder ``route=<name>`` in one job (one read of the input)."""
    routed.write.mode("overwrite").partitionBy("route").format(fmt).save(path)


def co_map(
    clicks: DataFrame,
    orders: DataFrame,
    click_fn: Callable[[DataFrame], DataFrame] | None = None,
    order_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Two differently typed inputs, each mapped by its own function into one feed.

    The default mappings give ``kind, id, user_name, ts_ms, detail``: a click is
    ``('click', seq, user, ts, 'Click' + url)`` and an order
    ``('order', order_id, user, ts, 'Order' + order_id)``.
    """
    click_fn = click_fn or (
        lambda c: c.select(
            F.lit("click").alias("kind"),
            F.col("seq").cast("string").alias("id"),
            "user_name",
            "ts_ms",
            F.concat(F.lit("Click"), F.col("url")).alias("detail"),
        )
    )
    order_fn = order_fn or (
        lambda o: o.select(
            F.lit("order").alias("kind"),
            F.col("order_id").alias("id"),
            "user_name",
            "ts_ms",
            F.concat(F.lit("Order"), F.col("order_id")).alias("detail"),
        )
    )
    return click_fn(clicks).unionByName(order_fn(orders))


def union_clicks(web: DataFrame, app: DataFrame) -> DataFrame:
    """Browser and app clicks as one click stream with a ``channel`` column; nothing dropped."""
    cols = ["seq", "user_name", "url", "ts_ms"]
    return web.select(F.lit("web").alias("channel"), *cols).unionByName(
        app.select(F.lit("app").alias("channel"), *cols)
    )
