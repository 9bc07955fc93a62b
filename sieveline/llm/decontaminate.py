"""Find benchmark passages in documents through a positional inverted index, with DataFrame functions only.

1. Postings (document, term, position) of every benchmark term are stored once.
2. Each window of benchmark words is looked up by its rarest terms: their postings,
   shifted by the term's offset in the item, must meet at the same start.
3. The few (document, item, start) left are compared word by word, which gives exact
   phrase matches.
4. Proximity matches take the rare terms at shifted distances too, and then ask for most
   of the window's words, in any order, in the stretch around them.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieveline.session import checkpoint, fresh_dir, read_table, shared_dir

# words are letters, digits and everything beyond ASCII; this is what stands between them
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 13
RARE_TERMS = 2
SLACK = 8  # words that a proximity match may be astray
NEAR_SHARE = 0.8  # of an item window's different words, those that a proximity match holds
SALTS = 16  # parts that the finds of one item are split into when they meet its words
# terms that are broadcast at once; a larger benchmark vocabulary is indexed block by block
TERMS_PER_BLOCK = 500_000


def words_of(text: str) -> Column:
    """The text's words in order, A-Z in lower case; null has none."""
    plain = F.coalesce(F.col(text), F.lit(""))
    lowered = F.when(plain.rlike(r"[^\x00-\x7F]"), F.translate(plain, string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.lower(plain))
    return F.array_remove(F.split(lowered, BETWEEN), "")


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """One row per item with words: item_id, item (a key of id and words), item_words."""
    words = benchmark.select("item_id", words_of("text").alias("item_words")).where(F.size("item_words") > 0).distinct()
    return checkpoint(words.withColumn("item", F.xxhash64("item_id", "item_words")))


def build_postings(docs: DataFrame, terms: DataFrame, path: str) -> DataFrame:
    """Store and return (doc_id, term_id, pos) for every occurrence of ``terms`` (term_id, term) in ``docs``."""
    spark = docs.sparkSession
    blocks = terms.count() // TERMS_PER_BLOCK + 1
    stream = docs.select("doc_id", F.posexplode(words_of("text")).alias("pos", "term"))
    for b in range(blocks):
        block = terms.where(F.pmod("term_id", F.lit(blocks)) == b)
        stream.join(F.broadcast(block), "term").select("doc_id", "term_id", "pos").write.mode("append").parquet(path)
    return spark.read.schema("doc_id long, term_id long, pos int").parquet(path)


def rare_places(items: DataFrame, postings: DataFrame, terms: DataFrame, n: int) -> DataFrame:
    """Per window: the item places of its rarest distinct terms (item, length, term_id, place, window)."""
    counts = postings.groupBy("term_id").agg(F.count("*").alias("freq"))
    placed = items.select("item", F.size("item_words").alias("length"), F.posexplode("item_words").alias("place", "term"))
    placed = placed.join(terms, "term").join(counts, "term_id")  # a term that no document has rules its windows out
    first = F.greatest(F.lit(0), F.col("place") - n + 1)
    last = F.greatest(F.lit(0), F.least(F.col("place"), F.col("length") - n))
    spread = placed.withColumn("window", F.explode(F.sequence(first, last)))
    size = F.least(F.lit(n), F.col("length"))
    in_window = Window.partitionBy("item", "window")
    ranked = spread.withColumns(
        {"found": F.count("*").over(in_window), "rank": F.row_number().over(in_window.orderBy("freq", "place"))}
    ).where((F.col("found") == size) & (F.col("rank") <= RARE_TERMS))
    return ranked.select("item", "length", "term_id", "place", "window")


def _rare_hits(postings: DataFrame, rare: DataFrame) -> DataFrame:
    """Postings of the rare terms, shifted to where the item would start."""
    places = rare.select("item", "length", "term_id", "place").distinct()
    return postings.join(places, "term_id").select("doc_id", "item", "length", "place", (F.col("pos") - F.col("place")).alias("start"))


def _complete(found: DataFrame, rare: DataFrame, keys: list[str]) -> DataFrame:
    """Groups whose places cover all rare terms of at least one window."""
    sets = rare.groupBy("item", "window").agg(F.collect_set("place").alias("places"))
    wanted = sets.groupBy("item").agg(F.collect_set("places").alias("wanted"), F.min(F.size("places")).alias("least"))
    grouped = found.groupBy(*keys).agg(F.collect_set("place").alias("places"))
    some = grouped.join(wanted, "item").where(F.size("places") >= F.col("least"))
    return some.where(F.exists("wanted", lambda w: F.size(F.array_except(w, F.col("places"))) == 0)).select(*keys)


def near_matches(postings: DataFrame, rare: DataFrame, slack: int = SLACK) -> DataFrame:
    """(doc_id, item, length, start) where the rarest terms of a window stand in a document, each at most ``slack`` words astray.

    The item would start between ``start`` and ``start + 2 * slack + 1``.
    """
    hits = _rare_hits(postings, rare)
    slot = F.floor(F.col("start") / (slack + 1)).cast("int")
    both = hits.withColumn("slot", F.explode(F.array(slot - 1, slot)))
    found = _complete(both, rare, ["doc_id", "item", "length", "slot"])
    return found.select("doc_id", "item", "length", (F.col("slot") * (slack + 1)).alias("start"))


def find_passages(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW, near: bool = False) -> DataFrame:
    """One row per document: doc_id, text_key, n_words, n_hit, item_ids, and near_ids if ``near``.

    A window is ``n`` consecutive words of an item, or the whole of a shorter one.
    ``n_hit`` counts the document's words inside any occurrence of a window, and
    ``item_ids`` lists the items that have one, as sorted strings. ``near_ids`` lists further
    items of which a window stands in the document with words put in, left out or moved;
    items shorter than a window, whose few words meet by chance, have exact matches only.
    Null or wordless texts and items match nothing. Rows that repeat id and text get equal results.
    """
    spark = docs.sparkSession
    # documents without id are told apart by their texts; rows that share a key are compared word by word later
    full = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).withColumn("doc", F.coalesce("doc_id", "text_key"))
    items = benchmark_items(benchmark)
    terms = checkpoint(items.select(F.explode("item_words").alias("term")).distinct().withColumn("term_id", F.xxhash64("term")))
    postings = build_postings(full.select(F.col("doc").alias("doc_id"), "text"), terms, fresh_dir(f"{shared_dir(spark)}/postings"))
    rare = checkpoint(rare_places(items, postings, terms, n))
    starts = _complete(_rare_hits(postings, rare), rare, ["doc_id", "item", "length", "start"])
    hits = _compare(_beside(full, starts, 0), items, n)
    if not near:
        return _count_hits(full, hits)
    hits = checkpoint(hits)
    loose = _resemble(_beside(full, near_matches(postings, rare.where(F.col("length") >= n)), 2 * SLACK + 1), items, n)
    close = loose.join(hits, ["doc", "text_key", "item_id"], "left_anti")
    listed = close.groupBy("doc", "text_key").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("near_ids"))
    counted = _count_hits(full, hits, "doc").join(listed, ["doc", "text_key"], "left").drop("doc")
    return counted.withColumn("near_ids", F.coalesce("near_ids", F.array().cast("array<string>")))


def _beside(full: DataFrame, starts: DataFrame, more: int) -> DataFrame:
    """The words of each suspected document from an item's start on, ``more`` than the item has: doc, text_key, item, start, there."""
    per_doc = starts.groupBy(F.col("doc_id").alias("doc")).agg(F.collect_list(F.struct("item", "length", "start")).alias("starts"))
    suspects = full.select("doc", "text_key", "text").join(per_doc, "doc").distinct()
    words = suspects.select("doc", "text_key", words_of("text").alias("words"), "starts")
    # only the stretch beside the item is carried on; a start before the text begins is padded by ""
    stretch = F.transform(
        "starts",
        lambda s: F.struct(
            s["item"].alias("item"),
            s["start"].alias("start"),
            F.concat(
                F.array_repeat(F.lit(""), F.greatest(F.lit(0), -s["start"])),
                F.slice("words", F.greatest(F.lit(0), s["start"]) + 1, F.greatest(F.lit(0), s["length"] + more + F.least(F.lit(0), s["start"]))),
            ).alias("there"),
        ),
    )
    return words.select("doc", "text_key", F.explode(stretch).alias("s")).select("doc", "text_key", "s.*")


def _with_items(beside: DataFrame, items: DataFrame) -> DataFrame:
    """Finds with their item's words. A passage that many documents share meets them in several tasks."""
    salted = items.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return beside.withColumn("salt", F.pmod(F.xxhash64("doc", "start"), F.lit(SALTS)).cast("int")).join(salted, ["item", "salt"])


def _compare(beside: DataFrame, items: DataFrame, n: int) -> DataFrame:
    """Positions of each suspected document that an item's windows really cover."""
    size = F.least(F.lit(n), F.size("item_words"))
    covered = F.filter(
        F.sequence(F.lit(0), F.size("item_words") - size),
        lambda w: F.slice("there", w + 1, size) == F.slice("item_words", w + 1, size),
    )
    places = F.flatten(F.transform("covered", lambda w: F.sequence(F.col("start") + w, F.col("start") + w + size - 1)))
    found = _with_items(beside, items).withColumn("covered", covered).where(F.size("covered") > 0)
    return found.select("doc", "text_key", "item_id", F.array_distinct(places).alias("places"))


def _resemble(beside: DataFrame, items: DataFrame, n: int) -> DataFrame:
    """(doc, text_key, item_id) where most words of an item's window stand about where they should."""
    size = F.least(F.lit(n), F.size("item_words"))

    def resembles(w: Column) -> Column:
        wanted = F.array_distinct(F.slice("item_words", w + 1, size))
        around = F.slice("there", w + 1, size + 2 * SLACK + 1)
        return F.size(F.array_intersect(wanted, around)) >= F.size(wanted) * NEAR_SHARE

    alike = F.exists(F.sequence(F.lit(0), F.size("item_words") - size), resembles)
    return _with_items(beside, items).where(alike).select("doc", "text_key", "item_id").distinct()


def _count_hits(full: DataFrame, hits: DataFrame, *keep: str) -> DataFrame:
    found = hits.groupBy("doc", "text_key").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"),
    )
    counted = full.select("doc_id", "doc", "text_key", F.size(words_of("text")).cast("long").alias("n_words"))
    return counted.join(found, ["doc", "text_key"], "left").select(
        *keep,
        "doc_id",
        "text_key",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def is_contaminated() -> Column:
    """At least a twentieth of the document's words stand in benchmark passages."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents repeat benchmark passages, how many of their words, from which items, and which others come near?"""
    found = find_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), near=True)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        F.array_join("near_ids", ",").alias("near_items"),
    )
