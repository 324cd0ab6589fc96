"""Fingerprint documents by the content words that follow common words.

Common words ("the", "of") are spread over running prose but rare in menus and lists. Each
place where one occurs is an anchor: the next content words form a chain, and the hashed
chains are the document's spots. Two documents are as alike as their sets of spots, and a
search by set size and rare spots finds all that are nearly the same.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perkspark.llm.common import NO_ID, saved, small, table
from perkspark.llm.components import components

#: Common words of English, German, French and Spanish.
COMMON = (
    "the a an of to in is was are be and or that this with for on it at by from as not have has "
    "der die das und ist ein eine den dem des von mit auf für zu im nicht als "
    "le la les un une de du et est que qui dans pour par sur au avec pas "
    "el los las del y en se por con una para su no lo es").split()
CHAIN = 3
#: Bits of a set's sketch, in columns of 64.
CELLS = 256
SKETCH = [f"odd{i}" for i in range(CELLS // 64)]


def spots(docs: DataFrame, text: str, name: str, common: list[str] = COMMON, chain: int = CHAIN) -> DataFrame:
    """``docs`` with an array column ``name``: the sorted, distinct hashes of the text's spots.

    A chain holds the ``chain`` content words from the first one after an anchor on, fewer at
    the end. The start of a text is an anchor too, so only texts without words have no spots.
    """
    words = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+")
    # Common words become empty, so that an empty word before a word is an anchor.
    marked = F.concat(F.array(F.lit("")), F.transform(words, lambda w: F.when(w.isin(common), "").otherwise(w)))
    led = F.filter(F.zip_with("_marked", F.slice("_marked", F.lit(2), F.size("_marked")),
                              lambda before, w: F.when(before == "", F.concat(F.lit("\n"), w)).otherwise(w)),
                   lambda w: w.isNotNull() & ~w.isin("", "\n"))
    chains = F.transform("_led", lambda w, i: F.when(
        w.startswith("\n"), F.hash(*[F.ltrim(F.get(F.col("_led"), i + n), F.lit("\n")) for n in range(chain)])))
    return (docs.withColumn("_marked", marked).withColumn("_led", led)
            .withColumn(name, F.array_sort(F.array_distinct(F.array_compact(chains)))).drop("_marked", "_led"))


def fingerprint(spot_set: Column) -> Column:
    """The set of spots as one string, eight hexadecimal digits each."""
    return F.array_join(F.transform(spot_set, lambda h: F.lpad(F.hex(h.cast("bigint").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two sets of spots; two empty ones are equal.

    Sets whose sizes alone keep them under ``at_least`` count as 0 without a comparison.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return (F.when(large == 0, 1.0).when(small < at_least * large, 0.0)
            .otherwise(common / (F.size(a) + F.size(b) - common)))


def _search_keys(sets: DataFrame, percent: int) -> DataFrame:
    """(set_id, n, own, left, sketch, key) for the rarest spots of the sets (set_id, n, spots) under which partners are found.

    Spots are ordered by the number of sets that hold them. ``left`` counts the set's spots from this one on, so if it is the
    first that two sets share, they share ``left`` at most. Spots of a single set come first in the order and are never keys:
    a set with too many of them has no partner, and no key. ``own`` is their number; the sketch tells for each cell whether an
    odd number of the other spots falls into it.
    """
    spot = sets.select("set_id", "n", F.explode("spots").alias("spot"))
    repeated = small(spot.groupBy("spot").agg(F.count("*").alias("holders")).where("holders > 1"), "repeated-spots")
    # The most frequent come first, so that a place tells how many follow in the order.
    held = F.sort_array(F.collect_list(F.struct("holders", F.hash("spot").alias("mix"), "spot")), asc=False)
    odd = [F.expr(f"bit_xor(if(pmod(hash(spot), {CELLS}) div 64 = {i}, shiftleft(1L, pmod(hash(spot), 64)), 0L))").alias(c)
           for i, c in enumerate(SKETCH)]
    # Similar sets lie in one part or in neighbouring ones. The widening keeps rounding errors from moving them further apart.
    part = F.floor(F.log("n") / (math.log(100 / percent) + 1e-9))
    return (spot.join(repeated, "spot").groupBy("set_id", "n").agg(held.alias("held"), *odd)
            .select("set_id", "n", (F.col("n") - F.size("held")).alias("own"), *SKETCH, F.posexplode("held").alias("place", "held"))
            .select("set_id", "n", "own", *SKETCH, (F.col("place") + 1).alias("left"), "held.spot").where(F.col("left") * 100 >= F.col("n") * percent)
            .withColumn("part", F.explode(F.array(part, part + 1)))
            .select("set_id", "n", "own", "left", *SKETCH, (F.shiftleft("part", 32) + F.col("spot")).alias("key")))


def linked_sets(sets: DataFrame, percent: int = 80) -> DataFrame:
    """(node, component) of the sets (set_id, spots; all different) that reach a Jaccard similarity with another one.

    Sets are partitioned by size, so that partners lie in one partition or in neighbouring ones. Similar sets share one
    of their rarest spots, which are the keys of the search. Sets with a common key are compared with the most typical of
    them; after that, only those that aren't connected yet are compared with each other, if what follows the key in
    both, and the spots that their sketches tell apart, leave room for the similarity.
    """
    sets = saved(sets.select("set_id", F.size("spots").alias("n"), "spots"), "spot-sets")
    keys = saved(_search_keys(sets, percent), "spot-keys")
    member = F.struct("set_id", "n", "own", "left", *SKETCH)
    heads = small(keys.groupBy("key").agg(F.min_by(member, F.struct(F.col("n") - F.col("left"), "set_id")).alias("y"), F.count("*").alias("holders"))
                  .where("holders > 1").select("key", "y"), "shared-spots")
    shared = saved(keys.join(heads, "key").select("key", member.alias("x"), "y"), "spot-holders")
    sizes = F.expr("x.n + y.n")
    apart = sum((F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in SKETCH), F.expr("x.own + y.own"))
    room = (F.least("x.left", "y.left") * (100 + percent) >= sizes * percent) & (apart * (100 + percent) <= sizes * (100 - percent))
    pair = [F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")]

    def matching(pairs: DataFrame) -> DataFrame:
        left = sets.select(F.col("set_id").alias("a"), F.col("spots").alias("sa"))
        right = sets.select(F.col("set_id").alias("b"), F.col("spots").alias("sb"))
        return (pairs.select(*pair).distinct().join(left, "a").join(right, "b")
                .where(likeness(F.col("sa"), F.col("sb"), percent / 100) * 100 >= percent - 1e-9).select("a", "b"))

    links = saved(matching(shared.where("x.set_id <> y.set_id").where(room)), "spot-links")
    joined = small(components(links), "spot-components")
    placed = saved(shared.join(joined, F.col("x.set_id") == joined["node"], "left")
                   .select("key", "x", F.coalesce("component", "x.set_id").alias("group")), "grouped-holders")
    split = small(placed.groupBy("key").agg(F.min("group").alias("main"), F.max("group").alias("last"))
                  .where("main < last").select("key", "main"), "split-spots")
    others = placed.join(split, "key")
    outside = others.where("group <> main").select(F.col("key").alias("outside_key"), "x", F.col("group").alias("outside_group"))
    others = others.select("key", F.col("x").alias("y"), "group", "main")
    rest = outside.join(others, (F.col("outside_key") == F.col("key")) & (F.col("outside_group") != F.col("group")) & room
                        & ((F.col("group") == F.col("main")) | (F.col("x.set_id") < F.col("y.set_id"))))
    return components(saved(links.union(matching(rest)), "all-spot-links"))


def similar_documents(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(set_id, class_id) for the spot sets that several rows of ``docs`` (doc_id, text) have or that link with others.

    ``set_id`` is the hash of the sorted spots. The class is the smallest doc_id that links reach, null only if no
    linked row has an id. Texts without spots link with nothing, and repeated rows are copies of each other.
    """
    # A filter before the grouping would be moved below the spots and find them again for every word.
    found = saved(spots(docs.select("doc_id", "text"), "text", "spots").groupBy(F.xxhash64("spots").alias("set_id"))
                  .agg(F.first("spots").alias("spots"), F.min("doc_id").alias("lead"), F.count("*").alias("rows"))
                  .where(F.size("spots") > 0), "document-spots")
    links = small(linked_sets(found.select("set_id", "spots"), percent), "linked-spot-sets")
    grouped = saved(found.select("set_id", "lead", "rows").join(links, found["set_id"] == links["node"], "left")
                    .where("rows > 1 or component is not null")
                    .select("set_id", "lead", F.coalesce("component", "set_id").alias("group")), "similar-sets")
    return grouped.drop("lead").join(grouped.groupBy("group").agg(F.min("lead").alias("class_id")), "group").select("set_id", "class_id")


def _blocks(docs: DataFrame, n: int, bins: int = 32) -> Column:
    """A block number that grows with ``_id``: about ``n`` blocks of similar row counts.

    Quantiles cut the ids into ``bins``, and each bin is divided evenly.
    """
    cuts = docs.agg(F.min("_id"), F.percentile_approx("_id", [i / bins for i in range(1, bins + 1)])).first()
    if cuts[0] is None:
        return F.lit(0)
    limits = sorted({cuts[0], *cuts[1]})
    parts = -(-n // bins)
    widths = [max((high - low) / parts, 1.0) for low, high in zip(limits, limits[1:])] + [1.0]
    place = F.lit(0)
    for limit in limits[1:]:
        place = place + (F.col("_id") >= limit).cast("int")
    low = F.element_at(F.array(*[F.lit(float(x)) for x in limits]), place + 1)
    width = F.element_at(F.array(*[F.lit(w) for w in widths]), place + 1)
    within = F.least(F.floor((F.col("_id").cast("double") - low) / width), F.lit(parts - 1))
    return place * parts + within.cast("int")


def with_next_document(docs: DataFrame, prepare, carried: list[str]) -> DataFrame:
    """``prepare(docs)`` with ``next_<column>`` for the carried columns: the next row's by descending doc_id.

    The first row follows the last; rows without id come last. Rows are dealt into blocks of
    neighbouring ids, a few for each shuffle partition. Every block also gets a copy of the
    next one's first row, so texts are shuffled once. Only one row for each block comes to
    the driver. ``prepare`` runs after the shuffle, on each row alone.
    """
    spark = docs.sparkSession
    docs = docs.withColumn("_id", F.coalesce("doc_id", F.lit(NO_ID)))
    docs = docs.withColumn("_block", _blocks(docs, 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))))
    tops = docs.groupBy("_block").agg(F.max("_id").alias("top")).orderBy(F.desc("_block")).collect()
    visits = [(after["top"], here["_block"]) for here, after in zip(tops, tops[1:] + tops[:1], strict=True)]
    guests = F.broadcast(spark.createDataFrame(visits, "_id long, _host int"))
    own = F.struct(F.lit(False).alias("guest"), F.col("_block").alias("block"))
    visit = F.struct(F.lit(True).alias("guest"), F.col("_host").alias("block"))
    seats = docs.join(guests, "_id", "left").withColumn(
        "_seat", F.explode(F.when(F.col("_host").isNull(), F.array(own)).otherwise(F.array(own, visit))))
    dealt = seats.select("*", "_seat.*").drop("_seat", "_host", "_block").repartition("block")
    order = Window.partitionBy("block").orderBy("guest", F.desc("_id"), "_tie")
    return (prepare(dealt.withColumn("_tie", F.xxhash64("text")))
            .select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in carried])
            .where("not guest").drop("_id", "_tie", "guest", "block"))


def edited_text(text: Column, following: Column) -> Column:
    """``text`` with its last half, rounded down, replaced by as many first characters of ``following``."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.left(text, F.length(text) - half), F.left(following, half))


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, how it reacts to an edit of half the text and to another document, and its class of similar documents."""
    docs = table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next_document(docs, lambda d: spots(d, "text", "spots"), ["text", "spots"])
    rows = spots(rows.withColumn("edited", edited_text(F.col("text"), F.col("next_text"))), "edited", "edited_spots")
    classes = small(similar_documents(docs), "document-classes")
    rows = rows.withColumn("set_id", F.xxhash64("spots")).join(classes, "set_id", "left")
    return rows.select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("spots")).alias("fingerprint"), fingerprint(F.col("edited_spots")).alias("edited_fingerprint"),
        likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
        likeness(F.col("spots"), F.col("next_spots")).alias("near_next"),
        F.coalesce("class_id", "doc_id").alias("class_id"))
