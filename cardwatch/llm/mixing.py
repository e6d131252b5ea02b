"""Mix overlapping sources to target sizes.

A document may belong to several sources. Documents that belong to the same
sources are one node of a small flow network: their words flow to the sources'
quotas, and each repetition of the same words costs more than the one before.
The cheapest flow says how often each group of documents is taken for each
source; a seeded order then picks the documents.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window, functions as F

from cardwatch.session import checkpoint_root

LEAST = 1e-6  # flows and quotas below this many words count as none


def word_count(text: str) -> Column:
    """Number of words between spaces, tabs and line breaks; 0 for null."""
    # Removing all but each word's first character counts the words without building a list of them.
    firsts = F.regexp_replace(F.col(text), r"([^\x20\x09-\x0D])[^\x20\x09-\x0D]*+|[\x20\x09-\x0D]++", "$1")
    return F.coalesce(F.length(firsts), F.lit(0)).cast("long")


def share_targets(sizes: dict, weights: dict, most: float) -> dict:
    """Share the total size by weight; no source gets over ``most`` times its size, the excess is shared anew."""
    left, open_, out = float(sum(sizes.values())), set(sizes), {}
    while open_:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / total > most * sizes[s]}
        if not full:
            return out | {s: left * weights[s] / total for s in open_}
        out |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return out


def cheapest_flow(groups: dict, quotas: dict, most: int) -> dict:
    """Words to take from each group for each source: {(group, source): words}.

    ``groups`` maps a tuple of sources to its number of words. Each repetition of
    a group costs more than the one before, and equally much for all groups. The
    cheapest flow therefore takes as much as possible without repetition, adds as
    much as possible with one repetition, and so on: more flow never takes words
    back from a group, it only sends them to other sources.
    """
    order = sorted(groups, key=repr)
    members, room, flow = defaultdict(list), dict(quotas), {(g, s): 0.0 for g in order for s in g}
    for g in order:
        for source in g:
            members[source].append(g)
    left = dict.fromkeys(order, 0.0)
    for _ in range(most):
        left = {g: left[g] + groups[g] for g in order}
        while level := _levels(left, room, members, flow):
            _push(left, room, members, flow, level)
    return flow


def _levels(left: dict, room: dict, members: dict, flow: dict) -> dict:
    """Steps from groups with words left to each group and source, up to the first sources with room; empty if none."""
    edge = [g for g in left if left[g] > LEAST]
    level = {("group", g): 0 for g in edge}
    step = 1
    while edge:
        reached = []
        for source in (s for g in edge for s in g):
            if ("source", source) not in level:
                level["source", source] = step
                reached.append(source)
        if any(room[s] > LEAST for s in reached):
            return level
        edge = []
        for source in reached:
            for g in members[source]:
                if flow[g, source] > LEAST and ("group", g) not in level:
                    level["group", g] = step + 1
                    edge.append(g)
        step += 2
    return {}


def _push(left: dict, room: dict, members: dict, flow: dict, level: dict) -> None:
    """Send words along all shortest paths; a way that led nowhere is not tried again."""
    tried: dict = defaultdict(int)
    for first in [g for g in left if left[g] > LEAST]:
        path = [("group", first)]
        while path and left[first] > LEAST:
            kind, name = node = path[-1]
            if kind == "source" and room[name] > LEAST:
                names = [n for _, n in path]
                back = list(zip(names[2::2], names[1::2]))  # words that change from one source to another
                words = min([left[first], room[name]] + [flow[x] for x in back])
                left[first] -= words
                room[name] -= words
                for x in back:
                    flow[x] -= words
                for x in zip(names[::2], names[1::2]):
                    flow[x] += words
                path = path[:1]
                continue
            ways = name if kind == "group" else members[name]
            other = "source" if kind == "group" else "group"
            while tried[node] < len(ways):
                way = ways[tried[node]]
                if level.get((other, way)) == level[node] + 1 and (kind == "group" or flow[way, name] > LEAST):
                    path.append((other, way))
                    break
                tried[node] += 1
            else:
                path.pop()
                if path:
                    tried[path[-1]] += 1


def mix_sources(docs: DataFrame, weights, doc_id: str = "doc_id", sources: str = "sources", size: str = "size",
                most: int = 3, seed: int = 17, bins: int = 4096, most_groups: int = 100_000) -> DataFrame:
    """``docs`` with ``taken``: how many of its words the mix takes, repetitions counted.

    ``sources`` is an array of source names (null is a source of its own), and
    ``weights(names)`` returns the weight of each of the sorted names, null last.
    The total size is shared out by weight, up to ``most`` times a source's
    size; ``target`` is the sum over its sources, ``group_size`` the words of its
    combination of sources. These columns replace any of the same name. A null or
    empty list counts as the source null.

    Only the sums of each source and of the ``most_groups`` largest combinations
    reach the driver. Documents of a smaller combination count for one of its
    sources, chosen by hash. Whole documents are taken, in the
    order of a seeded hash of the ID, so a group's words differ from its share
    by at most half a document. That order is cut into ``bins`` parts, and only
    rows of the part in which a share ends are sorted. Repeated rows are taken
    together. Without rows or words, nothing is taken.
    """
    checkpoint_root(docs.sparkSession)
    key = F.to_json(F.struct(F.col("_sources").alias("s")), {"ignoreNullFields": "false"})
    place = F.xxhash64(F.lit(seed), F.col(doc_id))
    docs = docs.drop("taken", "target", "group_size")
    listed = F.when(F.size(sources) > 0, F.array_sort(F.array_distinct(sources))).otherwise(F.array(F.lit(None).cast("string")))
    rows = docs.withColumn("_sources", listed).withColumn("_group", key).withColumn("_place", place).withColumn(
        "_bin", F.shiftrightunsigned("_place", 52) % bins)

    def summed(rows: DataFrame) -> DataFrame:
        words = F.coalesce(F.sum(size), F.lit(0)).alias("words")
        return rows.groupBy("_group", "_bin").agg(words, F.first("_sources").alias("s")).checkpoint()

    sums = summed(rows)
    shared = sums.filter(F.size("s") > 1).groupBy("_group").agg(F.sum("words").alias("words"))
    if shared.limit(most_groups + 1).count() > most_groups:
        large = shared.orderBy(F.desc("words"), "_group").limit(most_groups).select("_group", F.lit(True).alias("_large"))
        one = F.array(F.get("_sources", F.pmod(F.xxhash64("_group"), F.size("_sources")).cast("int")))
        kept = F.when(F.col("_large") | (F.size("_sources") == 1), F.col("_sources")).otherwise(one)
        rows = rows.join(large, "_group", "left").withColumn("_sources", kept).drop("_large").withColumn("_group", key)
        sums = summed(rows)
    found = sums.groupBy("_group").agg(F.sum("words").alias("words"), F.first("s").alias("s")).collect()
    order = lambda s: (s is None, s or "")
    names = {tuple(sorted(set(r["s"]), key=order)): r for r in found}
    sizes: dict = defaultdict(int)
    for group, r in names.items():
        for source in group:
            sizes[source] += r["words"]
    total = sum(r["words"] for r in found)
    listed = sorted(sizes, key=order)
    # Words that count for several sources are shared out once.
    scale = total / max(1, sum(sizes.values()))
    targets = share_targets({s: sizes[s] * scale for s in listed}, dict(zip(listed, weights(listed))), most)
    flow = cheapest_flow({g: r["words"] for g, r in names.items()}, targets, most)
    plan = [(r["_group"], int(r["words"]), float(sum(targets[s] for s in g)),
             float(sum(flow[g, s] for s in g))) for g, r in names.items()]
    plan = docs.sparkSession.createDataFrame(plan, "_group string, group_size long, target double, _share double")
    # Whole rounds take every document; the rest of the share is taken in the seeded order.
    rounds = F.when(F.col("group_size") > 0, F.floor(F.col("_share") / F.col("group_size") + 1e-12)).otherwise(0)
    plan = plan.withColumn("_rounds", rounds.cast("long")).withColumn(
        "_rest", F.col("_share") - F.col("_rounds") * F.col("group_size"))
    before = F.sum("words").over(Window.partitionBy("_group").orderBy("_bin")) - F.col("words")
    cut = (sums.withColumn("_before", before).join(F.broadcast(plan), "_group")
           .filter((F.col("_before") <= F.col("_rest")) & (F.col("_before") + F.col("words") > F.col("_rest")))
           .groupBy("_group").agg(F.max("_bin").alias("_cut"), F.max_by("_before", "_bin").alias("_before")))
    plan = plan.join(cut, "_group", "left")
    rows = rows.join(F.broadcast(plan), "_group")
    # Only IDs and sizes are sorted, to find the last document that is taken once more.
    edge = rows.filter(F.col("_bin") == F.col("_cut")).select("_group", "_place", doc_id, size, "_before", "_rest")
    seen = F.sum(size).over(Window.partitionBy("_group").orderBy("_place", doc_id, size).rowsBetween(
        Window.unboundedPreceding, 0))
    row = F.struct("_place", doc_id, size)
    last = (edge.withColumn("_seen", seen).filter(F.col("_before") + F.col("_seen") - F.col(size) / 2 <= F.col("_rest"))
            .groupBy("_group").agg(F.max(row).alias("_last")))
    more = (F.col("_bin") < F.col("_cut")) | ((F.col("_bin") == F.col("_cut")) & (row <= F.col("_last")))
    taken = F.col(size) * (F.col("_rounds") + F.coalesce(more, F.lit(False)).cast("long"))
    return rows.join(F.broadcast(last), "_group", "left").withColumn("taken", taken).drop(
        "_group", "_sources", "_place", "_bin", "_share", "_rounds", "_rest", "_cut", "_before", "_last")
