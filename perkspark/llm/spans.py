"""Text spans found by regular expressions, with their positions, as columns.

A span is a struct (kind, start, end, match); positions count code points, the end is
exclusive. Patterns use possessive repetition where a repeated group could be long, so
that very long texts neither overflow the stack nor take quadratic time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<kind:string,start:int,end:int,match:string>>"
#: Items that are walked through at a time. An array that grows by one item is copied each time, so short ones are joined at the end.
BLOCK = 256


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed a single time however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def walk(items: Column, kind: str, step: Callable[[Column, Column, Column], tuple[Column, Column]],
         beside: Callable[[Column, Column], Column] = lambda pos, items: pos) -> Column:
    """(pos, out) after all ``items``: ``step(pos, item, beside)`` gives the next position and an array to add to ``out``.

    ``beside(pos, items)`` is computed once for every ``BLOCK`` items, before the first of them.
    """
    def block(acc: Column, part: Column, context: Column) -> Column:
        def one(at: Column, item: Column) -> Column:
            pos, new = step(at["pos"], item, context)
            return F.struct(pos.alias("pos"), F.concat(at["out"], new).alias("out"))

        inner = F.aggregate(part, F.struct(acc["pos"].alias("pos"), F.array().cast(kind).alias("out")), one)
        return once(inner, lambda r: F.struct(r["pos"].alias("pos"), F.concat(acc["out"], F.array(r["out"])).alias("out")))

    start = F.struct(F.lit(0).alias("pos"), F.array().cast(f"array<{kind}>").alias("out"))
    return once(items, lambda whole: F.aggregate(
        F.sequence(F.lit(0), F.greatest(F.size(whole) - 1, F.lit(0)), F.lit(BLOCK)), start,
        lambda acc, i: once(F.slice(whole, i + 1, F.lit(BLOCK)), lambda part: once(beside(acc["pos"], part), lambda c: block(acc, part, c))),
        lambda acc: F.struct(acc["pos"].alias("pos"), F.flatten(acc["out"]).alias("out"))))


def spans(text: Column, kind: str, pattern: str, keep: Callable[[Column], Column] | None = None,
          needs: str | None = None) -> Column:
    """All leftmost, non-overlapping matches of ``pattern``; empty for null texts.

    ``keep`` tests a match's text; failing matches go, without a second try inside them.
    ``needs`` is a literal that every match holds, which spares other texts the search.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))

    def step(pos: Column, pair: Column, _: Column) -> tuple[Column, Column]:
        begin = pos + pair["gap"]
        end = begin + F.length(pair["match"])
        return end, F.array(F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["match"].alias("match")))

    # After the last gap there is no match; zipping pads it with null.
    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), matches.alias("match")), lambda p: p["match"].isNotNull())
    found = walk(pairs, SPAN, step)["out"]
    if keep:
        found = F.filter(found, lambda s: keep(s["match"]))
    there = text.rlike(pattern)
    if needs:
        there = text.contains(needs) & there
    return F.when(there, found).otherwise(F.array().cast(SPAN))


def in_order(found: Column, kinds: list[str]) -> Column:
    """Spans by start, then by kind as listed."""
    order = F.array(*[F.lit(k) for k in kinds])
    keyed = F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("k"),
                                                  s["end"].alias("end"), s["kind"].alias("kind")))
    return F.array_sort(keyed)


def listing(found: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of every span in order, joined by commas."""
    return F.array_join(F.transform(in_order(found, kinds), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("bigint")


def free_of(found: Column, others: Column) -> Column:
    """The spans of ``found`` that overlap none of ``others``.

    Where both are many, they are dealt out by their place in the text, and only neighbours are compared.
    """
    def free(mine: Column, near: Column) -> Column:
        return F.filter(mine, lambda s: ~F.exists(near, lambda o: (s["start"] < o["end"]) & (o["start"] < s["end"])))

    def here(f: Column, o: Column, at: Column, width: Column) -> Column:
        reach = lambda mine: F.coalesce(F.array_max(F.transform(mine, lambda s: s["end"])), F.lit(0))
        return once(F.filter(f, lambda s: (s["start"] >= at) & (s["start"] < at + width)), lambda mine: once(
            reach(mine), lambda end: once(F.filter(o, lambda x: (x["end"] > at) & (x["start"] < end)), lambda near: free(mine, near))))

    def dealt(f: Column, o: Column) -> Column:
        length = F.array_max(F.transform(f, lambda s: s["end"]))
        return once(length, lambda n: once(F.ceil(4 * F.sqrt(n)).cast("int"), lambda width: F.flatten(
            F.transform(F.sequence(F.lit(0), n, width), lambda at: here(f, o, at, width)))))

    few = lambda f, o: F.size(f).cast("bigint") * F.size(o) <= BLOCK * BLOCK
    return once(found, lambda f: once(others, lambda o: F.when(few(f, o), free(f, o)).otherwise(dealt(f, o))))


def masked(text: Column, found: Column, kinds: list[str]) -> Column:
    """``text`` with each covered stretch replaced by the first span's kind in angle brackets."""
    def stretch(pos: Column, block: Column) -> Column:
        # Finding a place in a text takes longer the further it is, so each block of spans has its own stretch.
        end = F.coalesce(F.array_max(F.transform(block, lambda s: s["end"])), F.lit(0))
        return F.struct(pos.alias("from"), text.substr(pos + 1, F.greatest(end - pos, F.lit(0))).alias("text"))

    def step(pos: Column, s: Column, near: Column) -> tuple[Column, Column]:
        piece = F.concat(near["text"].substr(pos - near["from"] + 1, s["start"] - pos), F.lit("<"), F.upper(s["kind"]), F.lit(">"))
        return F.greatest(pos, s["end"]), F.when(s["start"] >= pos, F.array(piece)).otherwise(F.array().cast("array<string>"))

    whole = once(walk(in_order(found, kinds), "array<string>", step, stretch), lambda r: F.concat(
        F.array_join(r["out"], ""), text.substr(r["pos"] + 1, F.length(text))))
    return F.when(F.size(found) > 0, whole).otherwise(text)
