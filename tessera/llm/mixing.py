"""Mix sources to target weights by Sainte-Laguë apportionment.

The mixture consists of blocks of ``BLOCK_WORDS`` words.  Blocks are seats and
the sources' targets are votes: the next block always goes to the source with
the highest quotient ``target / (2 * blocks so far + 1)``.  The blocks are
handed out in this order over the shards of the mixture, so every shard holds
its equal part of all blocks and an integer quota of each source.

A source's documents are put in a seeded order and read as one stream of words.
Each shard owns a stretch of the stream in proportion to its quota, and takes
its blocks from there, starting at a seeded block and going round.  What a
document gives follows from its position alone.  Positions come from sums per
range of the order and sums inside a range, and ranges grow in number with the
documents, so a source of any size is spread over many tasks.  Everything is
DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.sources.tables import read_table

from .staging import staged

BLOCK_WORDS = 128
SHARDS = 64
#: Weights of the sources in code point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Size of the mixture in percent of all words, and how often it may use a word.
MIXTURE_PERCENT = 150
MAX_REPEATS = 2

#: Documents that one task puts in order, on average; ranges of the order are cut to this size.
_RANGE_ROWS = 50_000


def source_quotas(sizes: DataFrame, weights=WEIGHTS, percent: int = MIXTURE_PERCENT, max_repeats: int = MAX_REPEATS,
                  block_words: int = BLOCK_WORDS, shards: int = SHARDS) -> DataFrame:
    """Adds ``target`` (words) and ``quotas`` (blocks for each shard) to ``sizes(source, source_size)``.

    Each source gets a share of the mixture by its weight, but at most
    ``max_repeats`` times its size; what it cannot take goes to the others by
    weight.  The table has one row per source, null last.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weighted = (sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights)))))
                .withColumn("most", F.col("source_size") * float(max_repeats)))
    # Sources fill up in the order of most / weight.  The first that does not fill sets the words per weight for the rest.
    everyone = Window.partitionBy()
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everyone) * (percent / 100) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    levelled = weighted.withColumn("level", level).withColumn("rank", F.row_number().over(order))
    open_level = F.min_by(F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("level")),
                          F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("rank"))).over(everyone)
    target = F.coalesce(F.least(F.col("most"), F.col("weight") * open_level), F.col("most"))
    votes = levelled.select("source", "source_size", target.alias("target"), place.alias("place"))
    return _apportion(votes, block_words, shards)


def _apportion(votes: DataFrame, block_words: int, shards: int) -> DataFrame:
    """Hand out all blocks by highest quotients; ``quotas`` counts those of each shard.

    For every number of blocks handed out so far, bounds on the divisor tell
    how many blocks a source holds at least and at most.  Only the quotients
    between the bounds, about two per source, are put in order.
    """
    everyone, shard = Window.partitionBy(), Window.partitionBy("shard")
    total, half = F.sum("target").over(everyone), F.count("*").over(everyone) / 2
    seats = (votes.withColumn("total", total).withColumn("half", half)
             .withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
             .withColumn("house", F.floor(F.floor(F.col("total") / block_words + 0.5) * F.col("shard") / shards)))
    share = F.when(F.col("total") > 0, F.col("target") / F.col("total")).otherwise(0.0)
    least = F.greatest(F.floor(share * (F.col("house") - F.col("half")) + 0.5) - 1, F.lit(0))
    most = F.floor(share * (F.col("house") + F.col("half")) + 0.5) + 1
    ranked = (seats.withColumn("least", least).withColumn("most", most)
              .withColumn("open", F.col("house") - F.sum("least").over(shard))
              .withColumn("seat", F.explode(F.sequence("least", "most")))
              .withColumn("rank", F.row_number().over(shard.orderBy(F.desc(F.col("target") / (2 * F.col("seat") + 1)), "place"))))
    held = (ranked.groupBy("place", "source", "source_size", "target", "shard")
            .agg((F.min("least") + F.count_if(F.col("rank") <= F.col("open"))).alias("held")))
    so_far = F.transform(F.array_sort(F.collect_list(F.struct("shard", "held"))), lambda s: s["held"])
    return (held.groupBy("place", "source", "source_size", "target").agg(so_far.alias("so_far"))
            .select("source", "source_size", "target", F.transform(
                "so_far", lambda n, i: n - F.when(i > 0, F.get("so_far", i - 1)).otherwise(0)).alias("quotas")))


def _words_taken(position, seed: int):
    """How many words the mixture takes of the first ``position`` words of a source's stream."""
    s = F.least(F.size(F.filter("bounds", lambda b: b <= position)), F.size("bounds") - 1) - 1
    begin, length = F.get("bounds", s), F.get("bounds", s + 1) - F.get("bounds", s)
    part = F.get("parts", s + 1) - F.get("parts", s)
    first = F.pmod(F.xxhash64("source_key", s, F.lit(seed)), F.greatest(F.ceil(length / F.col("block_words")), F.lit(1))) * F.col("block_words")
    inside = position - begin
    straight = F.least(F.greatest(inside - first, F.lit(0)), part)
    round_the_end = F.least(inside, F.greatest(first + part - length, F.lit(0)))
    return F.col("rounds") * position + F.get("parts", s) + straight + round_the_end


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id", weights=WEIGHTS,
                percent: int = MIXTURE_PERCENT, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS,
                shards: int = SHARDS, seed: int = 17, keep: list[str] | None = None) -> DataFrame:
    """Adds ``size``, ``source_size``, ``target`` and ``taken`` (words that the mixture uses, repeats counted).

    Sizes count words between ASCII white space.  Null texts have size 0, null
    sources form one source of their own, and the same rows and seed give the
    same mixture.  A source's taken words miss its target by half a block at
    most.  Carried columns named like a result are replaced.
    """
    results = {"size", "source_size", "target", "taken"}
    kept = [c for c in (keep or docs.columns) if c.lower() not in results]
    row = F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row") if kept else F.lit(None).cast("struct<>").alias("row")
    t, name = F.col(f"`{text}`").cast("string"), F.col(f"`{source}`").cast("string")
    words = F.coalesce(F.size(F.array_remove(F.split(t, r"[\x20\x09-\x0D]+"), "")), F.lit(0)).cast("long")
    sized = staged(docs.select(row, name.alias("source"), F.greatest(words, F.lit(0)).alias("size"),
                               F.xxhash64(F.col(f"`{doc_id}`"), t, F.lit(seed)).alias("place"))
                   .withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))))
    # The leading bits of a place tell its range, so the order does not depend on the number of ranges.
    bits = max(10, (sized.count() // _RANGE_ROWS).bit_length())
    sized = sized.withColumn("bucket", F.shiftright("place", 64 - bits))
    buckets = sized.groupBy("source_key", "source", "bucket").agg(F.sum("size").alias("bucket_size"))
    earlier = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.withColumn("offset", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
    sizes = buckets.groupBy("source_key", "source").agg(F.sum("bucket_size").alias("source_size"))
    plan = _stretches(source_quotas(sizes.select("source", "source_size"), weights, percent, max_repeats, block_words, shards),
                      max_repeats, block_words)
    placed = offsets.select("source_key", "bucket", "offset").join(plan, "source_key")
    inside = Window.partitionBy("source_key", "bucket").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, -1)
    located = (sized.select("row", "size", "place", "source_key", "bucket")
               .withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
               .join(placed, ["source_key", "bucket"]).withColumn("start", F.col("offset") + F.col("inside")))
    taken = _words_taken(F.col("start") + F.col("size"), seed) - _words_taken(F.col("start"), seed)
    return located.select(*(["row.*"] if kept else []), "size", "source_size", "target", taken.cast("long").alias("taken"))


def _stretches(quotas: DataFrame, max_repeats: int, block_words: int) -> DataFrame:
    """Where each shard's stretch of a source's stream begins, and how many words are taken before it.

    The stream is taken ``rounds`` times as a whole, and ``parts`` counts the
    words beyond that.  A source too small for a whole block gives part of one,
    and no source gives more than its documents may.
    """
    blocks = F.aggregate("quotas", F.lit(0).cast("long"), lambda n, q: n + q)
    held = F.least(F.when(F.col("blocks") > 0, F.col("blocks") * block_words).otherwise(F.ceil("target")),
                   F.col("source_size") * max_repeats)
    # Products of two word counts may pass 64 bits.
    wide = lambda c: f"cast({c} as decimal(18,0))"
    before = "aggregate(slice(quotas, 1, s), 0L, (n, q) -> n + q)"
    return (quotas.withColumn("blocks", blocks).withColumn("held", held)
            .withColumn("rounds", F.when(F.col("source_size") > 0, F.floor(F.col("held") / F.col("source_size"))).otherwise(0))
            .withColumn("rest", F.col("held") - F.col("rounds") * F.col("source_size"))
            .withColumn("bounds", F.expr(f"""transform(sequence(0, size(quotas)), s -> if(s = size(quotas), source_size,
                {wide("source_size")} * {wide(before)} div greatest(blocks, 1)))"""))
            .withColumn("parts", F.expr(f"transform(bounds, b -> {wide('rest')} * {wide('b')} div greatest(source_size, 1))"))
            .select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"), "source_size", "target",
                    F.lit(block_words).alias("block_words"), "rounds", "bounds", "parts"))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mixture of all sources takes."""
    return mix_sources(read_table(spark, data_dir, "documents"), keep=["doc_id"])
