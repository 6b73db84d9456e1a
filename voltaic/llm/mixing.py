"""Mix the sources of a corpus to target weights, word for word.

Each source's documents, laid end to end, are cut into blocks of a fixed number of words.  The mix is a long row of
slots, one block each, divided into output shards.  First it is drawn how many slots of each shard every source gets;
that makes the slots.  Which block a slot takes comes from a permutation, one per source and pass: no block comes twice
before all have come once.  Blocks and slots then meet in a plain join on the block's index.

Everything here is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.llm.common import documents, quoted, staged

WORD = r"[^\x20\x09-\x0D]+"
SPACED_WORD = r"(?:^[\x20\x09-\x0D]+)?[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"  # with the white space after it, the first also before
WEIGHTS = (3, 1, 2)  # of the sources by code point, repeating; a null source comes last
VOLUME = 1.5  # words of the mix per word of the corpus
REPEATS = 2.0  # most words taken per word of a source
BLOCK = 64  # words
LEAST_BLOCKS = 64  # that a source is cut into, if it has so many words
SHARD = 4096  # slots
SPREAD = 4096  # parts that a source is numbered in, so that no task holds a whole source
ROUNDS = 8
SEED = 20_250_101


def word_count(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """Image of ``index`` in ``[0, size)`` under a pseudorandom permutation chosen by ``key``.

    Each round pairs every index with another one and swaps the two or not, by a hash of the pair; so it is a
    permutation for any size, without tables.
    """
    def swapped(x: Column, r: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(F.lit(SEED), r, *key), size) - x, size)
        return F.when(F.xxhash64(F.greatest(x, other), r, *key).bitwiseAND(F.lit(1)) == 1, other).otherwise(x)

    return F.coalesce(F.aggregate(F.array(*map(F.lit, range(ROUNDS))), index, swapped), F.lit(0).cast("long"))


def targets(sizes: DataFrame, weights: tuple = WEIGHTS, volume: float = VOLUME, repeats: float = REPEATS) -> DataFrame:
    """Add ``target`` to ``sizes(source, source_size)``, one row per source.

    ``volume`` times all words are shared by weight.  No source gives more than ``repeats`` times its size; what
    that leaves over is shared by weight among the others.  Sources full before any other are those whose limit
    is low for their weight, so in that order one running sum finds the common words per unit of weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    s = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(repeats)))
    s = s.withColumn("full_at", F.col("limit") / F.col("weight"))
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rate = (F.sum("source_size").over(everything) * F.lit(float(volume)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
            ) / F.sum("weight").over(after)
    s = s.withColumn("rate", rate)
    common = F.coalesce(F.min_by(F.when(F.col("rate") <= F.col("full_at"), F.col("rate")), F.when(
        F.col("rate") <= F.col("full_at"), F.col("full_at"))).over(everything), F.max("full_at").over(everything))
    return s.withColumn("target", F.least("limit", common * F.col("weight"))).select("source", "source_size", "target")


def laid_out(rows: DataFrame) -> DataFrame:
    """Add ``first``: the words of the same source before each of ``rows(row, doc_id, source, size)``."""
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "size"), F.lit(SPREAD)).cast("int"))
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("held"))
    ahead = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("source").alias("_source"), F.col("part").alias("_part"),
                         F.coalesce(F.sum("held").over(ahead), F.lit(0)).alias("ahead"))
    own = Window.partitionBy("source", "part").orderBy("doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("within", F.coalesce(F.sum("size").over(own), F.lit(0)))
    return rows.join(parts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part"))).withColumn(
        "first", F.col("ahead") + F.col("within")).drop("_source", "_part", "part", "ahead", "within")


def shard_counts(sources: DataFrame, block: int = BLOCK, shard: int = SHARD) -> DataFrame:
    """Draw how many slots of each output shard every source gets, from ``targets``.

    All slots of the mix are dealt over the shards by one permutation: a multinomial draw per shard, given that the
    shards are full and the totals of all sources exact.  Returns ``source, block, blocks, shard, n`` and ``ahead``, the
    slots of the source in earlier shards.  A source has ``blocks`` blocks of ``block`` words, fewer words where it is
    small, so that it has some dozens of blocks to choose from.
    """
    size = F.greatest(F.lit(1), F.least(F.lit(block), F.floor(F.col("source_size") / LEAST_BLOCKS)))
    s = sources.where("source_size > 0").withColumn("block", size.cast("long"))
    s = s.withColumn("blocks", F.ceil(F.col("source_size") / F.col("block")).cast("long"))
    s = s.withColumn("slots", F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long"))
    before = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    s = s.withColumn("base", F.coalesce(F.sum("slots").over(before), F.lit(0))).withColumn(
        "total", F.sum("slots").over(Window.partitionBy())).where("slots > 0")
    runs = spread(s.select("source", "block", "blocks", "slots", "base", "total", F.explode(
        F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / SHARD))).alias("run")), "source", "run")
    slots = runs.select("source", "block", "blocks", "total", F.explode(F.sequence(
        F.col("base") + F.col("run") * SHARD, F.col("base") + F.least((F.col("run") + 1) * SHARD, F.col("slots")) - 1)).alias("slot"))
    dealt = slots.withColumn("shard", F.floor(permuted(F.col("slot"), F.col("total")) / shard))
    counts = dealt.groupBy("source", "block", "blocks", "shard").agg(F.count(F.lit(1)).alias("n"))
    ahead = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("ahead", F.coalesce(F.sum("n").over(ahead), F.lit(0)))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal out few rows that are about to make many; adaptive execution would put them in one task."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def mix(rows: DataFrame, sources: DataFrame, block: int = BLOCK, shard: int = SHARD) -> DataFrame:
    """The pieces of documents in the mix, from ``rows(row, doc_id, source, size)`` and their ``targets``.

    Returns ``row, start, words`` (the piece within its document), ``turn`` (0 the first time that its source is
    gone through, then 1) and ``shard``, the part of the output that takes it.  Rows without words give no piece.
    """
    counts = staged(shard_counts(sources, block, shard))
    slots = spread(counts, "source", "shard").select("source", "blocks", "shard", F.explode(
        F.sequence(F.col("ahead"), F.col("ahead") + F.col("n") - 1)).alias("k"))
    turn = F.floor(F.col("k") / F.col("blocks"))
    slots = slots.select(
        F.col("source").alias("_source"), turn.cast("int").alias("turn"), "shard",
        permuted(F.col("k") % F.col("blocks"), F.col("blocks"), F.col("source"), turn).alias("_block"))

    sizes = staged(counts.select(F.col("source").alias("_source"), F.col("block").alias("width")).distinct())  # one row per source
    end = F.col("first") + F.col("size")
    laid = laid_out(rows).where("size > 0").join(sizes, F.col("source").eqNullSafe(F.col("_source")))
    cut = laid.select("row", "source", "width", "first", end.alias("end"), F.explode(F.sequence(
        F.floor(F.col("first") / F.col("width")), F.floor((end - 1) / F.col("width")))).alias("block"))
    start = F.greatest(F.col("first"), F.col("block") * F.col("width"))
    pieces = cut.select("row", "source", "block", (start - F.col("first")).alias("start"), (
        F.least(F.col("end"), (F.col("block") + 1) * F.col("width")) - start).alias("words"))
    # the planner can't tell how many slots the sources make, so it must not broadcast them
    return pieces.join(slots.hint("merge"), F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block"))).select(
        "row", "start", "words", "turn", "shard")


def source_sizes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("source").agg(F.sum("size").alias("source_size"))


def mixed_documents(docs: DataFrame, block: int = 512) -> DataFrame:
    """The mix as documents, with the columns of ``docs(doc_id, text, source, ...)``.

    Each turn in which the mix takes words of a document gives one row for every unbroken run of them: that passage of
    the text as it is, white space included.  ``n_chars``, if there, is kept true.
    """
    rows = staged(docs.select(F.struct(*map(quoted, docs.columns)).alias("doc"), F.monotonically_increasing_id().alias("row"),
                              word_count("text").alias("size")))
    sized = rows.select("row", "doc.doc_id", "doc.source", "size")
    pieces = mix(sized, staged(targets(source_sizes(sized))), block)
    taken = pieces.groupBy("row", "turn").agg(F.sum("words").alias("held"), F.array_sort(F.collect_list("start")).alias("starts"),
                                              F.array_sort(F.collect_list(F.col("start") + F.col("words"))).alias("ends"))
    # a run starts where no piece ends, and ends where none starts
    runs = F.arrays_zip(F.array_except("starts", "ends").alias("start"), F.array_except("ends", "starts").alias("end"))
    # the words are an argument of the outer function, so a text is split once and not for each of its runs
    passages = F.transform(F.array(F.regexp_extract_all("doc.text", F.lit(SPACED_WORD), F.lit(0))), lambda words: F.transform(
        runs, lambda r: F.array_join(F.slice(words, (r["start"] + 1).cast("int"), (r["end"] - r["start"]).cast("int")), "")))[0]
    out = rows.join(taken, "row").select("doc", F.explode(
        F.when(F.col("held") == F.col("size"), F.array("doc.text")).otherwise(passages)).alias("new"))
    new = {"text": F.col("new"), "n_chars": F.length("new").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    return out.select(*[new.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes: ``doc_id, size, source_size, target, taken``.

    ``size`` counts the document's words (null text: 0), ``source_size`` and ``target`` are its source's; a word
    taken twice counts twice.
    """
    rows = staged(documents(spark, data_dir).select(
        "doc_id", "source", word_count("text").alias("size"), F.monotonically_increasing_id().alias("row")))
    sources = staged(targets(source_sizes(rows)))
    taken = mix(rows, sources).groupBy("row").agg(F.sum("words").alias("taken"))
    named = sources.withColumnRenamed("source", "_source")
    return (rows.join(taken, "row", "left").join(named, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
