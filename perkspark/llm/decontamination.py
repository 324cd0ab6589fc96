"""Find benchmark passages in training documents with a positional inverted index.

Documents are kept as normalised word sequences. For every window of benchmark words, the corpus counts name the
rarest terms; only these terms' postings (document, position) enter the index. They are matched to the terms'
positions in a benchmark passage, and each match tells where the passage would begin in the document. So the lists of all
windows of a passage are intersected at once: a begin keeps one bit for each position that it was told by, and a
window can only be there if its rarest terms' bits are set. The few candidates are compared with the words themselves.
Begins that differ by a few words are taken together, which also finds passages with words changed, added or left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perkspark.llm.common import ascii_lower, row_key, saved, small, table

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
KEY = ["_id", "_hash"]
#: A near match's terms may be shifted against each other by this many words at least, and by less than SLACK + REACH.
SLACK = 3
REACH = 8
#: The share of a window's different words that a near match holds.
NEAR = 0.8
#: Words in a passage, one for each bit of a number.
BITS = 64
#: Every ``PIECE`` words of a sequence begin a piece, which also holds as many of the words that follow.
PIECE = 128
PIECES = rf"(?=((?:[^ ]++ ){{1,{2 * PIECE}}}+))(?:[^ ]++ ){{1,{PIECE}}}+"


def word_sequence(text: Column) -> Column:
    """The text's lower-cased words, each followed by one space; empty without words."""
    spaced = F.regexp_replace(ascii_lower(text), NOT_WORD, " ")
    return F.coalesce(F.ltrim(F.concat(F.rtrim(spaced), F.lit(" "))), F.lit(""))


def _words(sequence: str) -> Column:
    return F.split(F.rtrim(F.col(sequence)), " ")


def benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Distinct (words, item_id): every run of ``width`` item words, or a shorter item's whole text."""
    words = benchmark.select("item_id", word_sequence(F.col("text")).alias("s")).where("s <> ''").select(
        "item_id", _words("s").alias("w"))
    return words.select("item_id", "w", _starts("w", width)).select(
        "item_id", F.slice("w", F.col("start") + 1, F.lit(width)).alias("words")).distinct()


def _starts(words: str, width: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))).alias("start")


def passages(benchmark: DataFrame, width: int) -> DataFrame:
    """Distinct (passage, start, words): the windows of each item, in passages of at most ``BITS`` words; equal texts count once."""
    texts = benchmark.select(word_sequence(F.col("text")).alias("s")).where("s <> ''").distinct().select(_words("s").alias("w"))
    step = BITS - width + 1
    cut = texts.select(F.explode(F.transform(F.sequence(F.lit(0), F.greatest(F.size("w") - width, F.lit(0)), F.lit(step)),
                                             lambda i: F.slice("w", i + 1, F.lit(BITS)))).alias("w")).distinct()
    return cut.select(F.xxhash64("w").alias("passage"), "w", _starts("w", width)).select(
        "passage", "start", F.slice("w", F.col("start") + 1, F.lit(width)).alias("words"))


def index_documents(docs: DataFrame) -> DataFrame:
    """Documents as stored word sequences: key, doc_id, n_words and ``seq``."""
    seq = row_key(docs).select("doc_id", *KEY, word_sequence(F.col("text")).alias("seq"))
    return seq.withColumn("n_words", (F.length("seq") - F.length(F.replace("seq", F.lit(" "), F.lit("")))).cast("bigint"))


def occurrences(stored: DataFrame, windows: DataFrame, width: int, lists: int = 3) -> DataFrame:
    """Where windows occur: _id, _hash, words and ``starts``, counted from 0, of exact occurrences, none for a near match only.

    ``windows`` are those of ``passages``. Each has ``lists`` posting lists in the index, those of its rarest terms over all
    documents. A near match has all these terms but one at most within a bounded span, and most of the window's words. Windows
    under ``width`` words say too little for that, and are only found exactly.
    """
    slots = windows.select("passage", "start", F.size("words").alias("size"), F.posexplode("words").alias("offset", "term"))
    terms = saved(slots.select("term").distinct(), "benchmark-terms")
    counts = saved(stored.where("seq <> ''").select(F.explode(_words("seq")).alias("term"))
                   .join(terms, "term").groupBy("term").agg(F.count("*").alias("n")), "term-counts")
    order = Window.partitionBy("passage", "start").orderBy("n", "offset")
    rarest = saved(slots.join(counts, "term").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= lists)
                   .withColumn("place", F.col("start") + F.col("offset")), "rarest-terms")
    bits = F.bit_or(F.expr("shiftleft(1L, place)")).alias("bits")
    all_terms = F.least("size", F.lit(lists))
    # As many of a window's rarest terms as must be met.
    least = F.when(F.col("size") == width, F.greatest(all_terms - 1, F.least(all_terms, F.lit(2)))).otherwise(all_terms)
    wanted = saved(rarest.groupBy("passage", "start", least.alias("least")).agg(bits)
                   .groupBy("passage").agg(F.collect_list(F.struct("start", "least", "bits")).alias("wanted")), "wanted-terms")
    indexed = saved(rarest.groupBy("term").agg(F.collect_set(F.struct("passage", "place")).alias("at")), "index-terms")
    # All of a document's postings meet in one task; what they are matched with there needs no further shuffle.
    postings = (stored.where("seq <> ''").select(*KEY, F.posexplode(_words("seq")).alias("pos", "term"))
                .join(indexed.select("term", F.xxhash64("term").alias("t")), "term").select(*KEY, "pos", "t").repartition(*KEY))
    begin = F.col("pos") - F.col("place")
    stretch = F.floor(begin / REACH)
    # Begins that differ by SLACK at most share a stretch, as each one near a stretch's begin also counts for the one before.
    near = F.explode(F.when(F.pmod(begin, F.lit(REACH)) < SLACK, F.array(stretch, stretch - 1)).otherwise(F.array(stretch)))
    met = (postings.join(indexed.select(F.xxhash64("term").alias("t"), "at"), "t").select(*KEY, "pos", F.inline("at"))
           .select(*KEY, "passage", "place", near.alias("stretch")).groupBy(*KEY, "passage", "stretch").agg(bits))
    open_windows = F.filter("wanted", lambda w: F.bit_count(w["bits"].bitwiseAND(F.col("bits"))) >= w["least"])
    found = saved(met.join(wanted, "passage").select(*KEY, "passage", "stretch", F.explode(open_windows).alias("w"))
                  .select(*KEY, "passage", "w.start", (F.col("stretch") * REACH + F.col("w.start")).alias("from")), "candidate-windows")

    # A long document's words are cut into pieces, of which only those with candidates are compared.
    first = F.greatest("from", F.lit(0))
    found = found.join(windows, ["passage", "start"]).select(*KEY, "from", "words", F.expr(f"greatest(`from`, 0) div {PIECE}").alias("piece")).distinct()
    pieces = (stored.select(*KEY, F.posexplode(F.regexp_extract_all("seq", F.lit(PIECES), F.lit(1))).alias("piece", "text"))
              .join(small(found.select(*KEY, "piece").distinct(), "pieces"), [*KEY, "piece"], "left_semi"))
    at = (first - F.col("piece") * PIECE + 1).cast("int")
    part = F.slice(F.split(F.rtrim("text"), " "), at, (F.col("from") + REACH + SLACK + width - first).cast("int"))
    # The explode keeps Spark from cutting the part out again wherever it is used below.
    here = pieces.join(found, [*KEY, "piece"]).select(*KEY, "words", first.cast("int").alias("first"), F.explode(F.array(part)).alias("part"))
    size = F.size("words")
    exact = F.when(F.size("part") >= size, F.filter(F.sequence(F.lit(0), F.greatest(F.size("part") - size, F.lit(0))),
                                                    lambda i: F.slice("part", i + 1, size) == F.col("words")))
    like = (size == width) & (F.size(F.array_intersect("words", "part")) >= NEAR * F.size(F.array_distinct("words")))
    return (here.select(*KEY, "words", F.transform(F.coalesce(exact, F.array().cast("array<int>")), lambda i: i + F.col("first")).alias("starts"),
                        like.alias("like")).where("like or size(starts) > 0").drop("like"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, item_ids (text, sorted), contaminated, text_hash and near_item_ids.

    A window is ``width`` consecutive words of an item, or all words of a shorter one. A
    document word inside any occurrence of a window is hit. Null and empty texts have no
    words; items without words match nothing; an item without id can hit words but is not
    listed. Repeated documents each get their row. ``near_item_ids`` are the items with a window that
    the text holds exactly or with a few words changed, added or left out; null without such a window. Further columns are
    left out.
    """
    if not 0 < width <= BITS:
        raise ValueError(f"a window has 1 to {BITS} words")
    stored = saved(index_documents(docs), "word-sequences")
    windows = saved(benchmark_windows(benchmark, width), "windows")
    held = saved(occurrences(stored, saved(passages(benchmark, width), "passages"), width), "occurrences")
    found = held.select(*KEY, "words", F.explode("starts").alias("start"))
    covered = F.explode(F.sequence(F.col("start"), F.col("start") + F.size("words") - 1))
    hits = found.select(*KEY, covered.alias("pos")).distinct().groupBy(*KEY).agg(F.count("*").alias("n_hit"))
    listed = lambda df, name: (df.select(*KEY, "words").distinct().join(windows, "words")
                               .groupBy(*KEY).agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias(name)))
    items = listed(found, "item_ids")
    near = saved(listed(held, "near_item_ids"), "near-items")
    return (stored.select("doc_id", *KEY, "n_words").join(hits.join(items, KEY), KEY, "left").join(near, KEY, "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    F.col("n_hit").isNotNull().alias("contaminated"), F.col("_hash").alias("text_hash"), "near_item_ids"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold benchmark passages, how many of their words, and which passages they nearly hold."""
    found = find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated", "near_item_ids")
