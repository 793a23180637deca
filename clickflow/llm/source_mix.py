"""Mix documents of overlapping sources so that each source gets its share of words.

A document may belong to several sources. Documents with the same set of
sources are alike to the plan, so it needs one row per such set. A min-cost
flow sends the words of every set to the quotas of its sources. Using words a
second or third time costs more each time, so fresh text is used first. Within
a set, documents are taken in a seeded random order until its words are used up.
"""

from __future__ import annotations

import json
from collections import defaultdict, deque
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"
# A document is used so many times at most.
MOST_USES = 3
# Documents of one set of sources that one task puts in order.
ORDERED_ROWS = 500_000

Source = str | None


def source_targets(
    sizes: Mapping[Source, int], weights: Mapping[Source, float], total: int, most_uses: int = MOST_USES
) -> dict[Source, float]:
    """Words that each source should give of ``total``, in proportion to its weight.

    No target exceeds ``most_uses`` times the size of the source; what that
    leaves over goes to the other sources by weight.
    """
    targets, open_sources = dict.fromkeys(sizes, 0.0), {source for source in sizes if weights[source] > 0}
    left = float(total)
    while open_sources:
        share = left / sum(weights[source] for source in open_sources)
        full = {source for source in open_sources if share * weights[source] > most_uses * sizes[source]}
        for source in full or open_sources:
            targets[source] = float(most_uses * sizes[source]) if full else share * weights[source]
        left -= sum(targets[source] for source in full)
        open_sources = open_sources - full if full else set()
    return targets


class FlowNetwork:
    """Arcs with room and a cost per unit; nodes are any hashable values."""

    def __init__(self) -> None:
        self.ends: list = []
        self.room: list[int] = []
        self.costs: list[int] = []
        self.leaving: dict = defaultdict(list)

    def add(self, begin, end, room: int, cost: int = 0) -> int:
        """Add an arc and return its number. The next number is the way back."""
        for a, b, units, price in ((begin, end, room, cost), (end, begin, 0, -cost)):
            self.leaving[a].append(len(self.ends))
            self.ends.append(b)
            self.room.append(units)
            self.costs.append(price)
        return len(self.ends) - 2

    def sent(self, arc: int) -> int:
        return self.room[arc + 1]

    def _cheapest_path(self, begin, end) -> list[int]:
        costs, last, waiting = {begin: 0}, {}, deque([begin])
        while waiting:
            node = waiting.popleft()
            for arc in self.leaving[node]:
                cost, next_node = costs[node] + self.costs[arc], self.ends[arc]
                if self.room[arc] and (next_node not in costs or cost < costs[next_node]):
                    costs[next_node], last[next_node] = cost, arc
                    waiting.append(next_node)
        path = []
        while end in last and end != begin:
            path.append(last[end])
            end = self.ends[last[end] ^ 1]
        return path

    def fill(self, begin, end) -> None:
        """Send as much as possible from ``begin`` to ``end``, at the lowest cost."""
        while path := self._cheapest_path(begin, end):
            amount = min(self.room[arc] for arc in path)
            for arc in path:
                self.room[arc] -= amount
                self.room[arc ^ 1] += amount


def words_taken(
    words: Mapping[tuple[Source, ...], int], quotas: Mapping[Source, int], most_uses: int = MOST_USES
) -> dict[tuple[Source, ...], int]:
    """How many words, repeats counted, each set of sources gives so that the quotas are met.

    The n-th use of a word costs n - 1 more than the use before, so the plan
    repeats as little as the quotas allow and spreads what it must repeat.
    """
    network = FlowNetwork()
    uses = {}
    for sources, size in words.items():
        costs = [n * (n + 1) // 2 for n in range(most_uses)]
        uses[sources] = [network.add("begin", ("set", sources), size, cost) for cost in costs]
        for source in sources:
            network.add(("set", sources), ("source", source), most_uses * size)
    for source, quota in quotas.items():
        network.add(("source", source), "end", quota)
    network.fill("begin", "end")
    return {sources: sum(map(network.sent, arcs)) for sources, arcs in uses.items()}


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float] | Sequence[float],
    doc_id: str = "doc_id",
    text: str = "text",
    sources: str | Column = "source",
    most_uses: int = MOST_USES,
    seed: int = 0,
) -> DataFrame:
    """How many words of each document go into a mix as large as all documents together.

    ``sources`` is a string column, or an array of strings for documents of
    several sources; null is a source of its own, and a document with an empty
    array is never taken. ``weights`` names the weight of every source, or
    lists weights that are dealt to the sources in code point order, null last,
    starting anew when used up.

    Returns a row per row of ``docs``: ``doc_id, sources, size, source_sizes,
    targets, taken``. ``size`` is the number of words, 0 for a null text;
    ``source_sizes`` and ``targets`` belong to the ``sources``, in their order.
    ``taken`` counts repeats: a document of 10 words used twice and then up to
    its third word has 23. One document of each set of sources at most is taken
    in part, so quotas are met to the word as far as the documents allow. The same documents and
    seed give the same mix. The driver holds a row per distinct set of sources.
    """
    members = F.col(sources) if isinstance(sources, str) else sources
    if docs.select(members).schema[0].dataType.typeName() != "array":
        members = F.array(members)
    members = F.array_sort(F.array_distinct(F.coalesce(members, F.array(F.lit(None).cast("string")))))
    sized = docs.select(F.col(doc_id).alias("doc_id"), members.alias("sources"), word_count(F.col(text)).alias("size"))
    sized = written(sized.withColumn("pattern", F.to_json("sources")), "source-mix")

    patterns = sized.groupBy("pattern").agg(F.sum("size").alias("words"), F.count("*").alias("rows")).collect()
    words = {tuple(json.loads(row.pattern)): row.words for row in patterns}
    sizes: dict[Source, int] = defaultdict(int)
    for members_of_set, size in words.items():
        for source in members_of_set:
            sizes[source] += size
    ordered = sorted(sizes, key=lambda source: (source is None, source or ""))
    if not isinstance(weights, Mapping):
        weights = {source: weights[i % len(weights)] for i, source in enumerate(ordered)}
    targets = source_targets(sizes, weights, sum(size for members_of_set, size in words.items() if members_of_set), most_uses)
    taken = words_taken(words, {source: round(target) for source, target in targets.items()}, most_uses)

    plan = []
    for row in patterns:
        members_of_set = tuple(json.loads(row.pattern))
        uses, rest = divmod(taken[members_of_set], row.words or 1)
        source_sizes, source_goals = [sizes[s] for s in members_of_set], [targets[s] for s in members_of_set]
        plan.append((row.pattern, uses, rest, source_sizes, source_goals))
    columns = "pattern string, uses long, rest long, source_sizes array<long>, targets array<double>"
    plan = docs.sparkSession.createDataFrame(plan, columns)

    # Documents in a random order: by part, and by a hash within it. Only words before a part pass between tasks.
    parts = max((row.rows for row in patterns), default=0) // ORDERED_ROWS + 1
    place = F.xxhash64(F.lit(seed), "doc_id")
    placed = sized.withColumns({"place": place, "part": F.pmod(F.shiftright(place, 20), F.lit(parts))})
    earlier = Window.partitionBy("pattern").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before_part = placed.groupBy("pattern", "part").agg(F.sum("size").alias("words"))
    before_part = before_part.select("pattern", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("pattern", "part").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = placed.join(before_part.join(plan, "pattern"), ["pattern", "part"])
    more = F.least("size", F.greatest(F.col("rest") - F.col("before") - F.col("inside"), F.lit(0)))
    taken_words = (F.col("uses") * F.col("size") + more).alias("taken")
    return placed.select("doc_id", "sources", "size", "source_sizes", "targets", taken_words)
