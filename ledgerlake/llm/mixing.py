"""Mix the sources of a corpus to target weights.

Each source gets a share of the mix by its weight, in words, but never more than a
fixed number of times its own size; what it can't take goes to the others. A source
whose target is ``r`` times its size gives every document ``floor(r)`` certain whole
copies, and one more to a sample of its documents.

The sample is a Pareto order sample: each document gets a random number ``u`` and an
inclusion probability ``p``, documents are ranked by ``(u / (1 - u)) / (p / (1 - p))``,
and the first ones are taken until the sample has its size. Longer documents are likelier
to be repeated, since they lose less where texts are cut or joined; the probabilities are
such that the sample is expected to have its size. The size is counted in words, since that
is what the shares are in. A document of more words than the sample misses would overshoot
it; the last place goes to the one that fits the missing words best.
The random numbers are hashes of the documents, so a rerun takes the same ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import shared_dir

#: A source's ranks fall into so many steps, whose sizes are summed first; a task
#: then goes through the documents of one step, never of a whole source.
_STEPS = 1 << 12
#: A large document can end a run early; the next run fills the gap from the rest.
_PASSES = 2


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _numbered(sources: DataFrame) -> DataFrame:
    """Number the sources from 0 by code point, NULL last. One row per source."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.withColumn("number", F.row_number().over(order) - 1)


def source_targets(sources: DataFrame, weight: Column, share: float = 1.0, max_copies: int = 3) -> DataFrame:
    """Add ``target``, the words each source should give, to a table of ``source`` and
    ``source_size``. ``weight`` may use ``number``, the source's place by code point.

    The targets add up to ``share`` of all words, split by weight; none is more than
    ``max_copies`` times its source, and the excess is split again among the others.
    """
    sources = _numbered(sources).withColumn("weight", weight.cast("double")).checkpoint()
    most = F.col("source_size") * max_copies
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, -1
    while True:
        is_full = F.col("weight") * level >= most
        now_full, taken, open_weight = sources.agg(
            F.count_if(is_full), F.sum(F.when(is_full, most).otherwise(0)),
            F.sum(F.when(is_full, 0.0).otherwise(F.col("weight")))).first()
        if now_full == full or not open_weight:
            break
        full, level = now_full, (total - taken) / open_weight
    target = F.least(most.cast("double"), F.col("weight") * level) if total else F.lit(0.0)
    return sources.withColumn("target", target).drop("number", "weight")


def inclusion_chance(share: Column, size: Column, mean_size: Column, mean_length: Column) -> Column:
    """A document's chance to be in a sample of ``share`` of its source's words.

    A document's length counts as ``size / (size + mean_size)``, and ``mean_length`` is the
    source's mean of that over its words. Chances therefore differ by length around the
    share, stay between 0 and 1, and add up to the share over all words.
    """
    return share + F.least(share, 1 - share) * (length_of(size, mean_size) - mean_length)


def length_of(size: Column, mean_size: Column) -> Column:
    """0 for an empty document, a half for one of mean size, towards 1 for longer ones."""
    return F.coalesce(F.try_divide(size.cast("double"), size + mean_size), F.lit(0.0))


def _take_in_order(docs: DataFrame) -> DataFrame:
    """Add to the sample the first documents of each source, by ``rank``, whose sizes
    fit into what is ``missing``, and update ``missing``."""
    able = ~F.col("sampled") & (F.col("size") > 0) & (F.col("size") <= F.col("missing"))
    docs = docs.withColumn("fitting", F.when(able, F.col("size")).otherwise(0))
    steps = docs.groupBy("place").agg(F.sum("fitting").alias("step_size")).select("place", "place.*", "step_size")
    earlier = Window.partitionBy("source_key").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.select("place", F.coalesce(F.sum("step_size").over(earlier), F.lit(0)).alias("before"))
    within = (Window.partitionBy("place").orderBy("rank", "row")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    docs = (docs.join(steps, "place")
            .withColumn("upto", F.col("before") + F.sum("fitting").over(within))
            .withColumn("chosen", (F.col("fitting") > 0) & (F.col("upto") <= F.col("missing")))
            .drop("before", "upto", "fitting").checkpoint())
    taken = docs.where("chosen").groupBy("source_key").agg(F.sum("size").alias("now"))
    return (docs.join(taken, "source_key", "left")
            .withColumn("missing", F.col("missing") - F.coalesce("now", F.lit(0)))
            .withColumn("sampled", F.col("sampled") | F.col("chosen")).drop("now", "chosen"))


def mix_sources(docs: DataFrame, weight: Column | None = None, share: float = 1.0,
                max_copies: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id``, ``size`` (words), ``source_size``, ``target``, ``taken`` (words the
    mix takes) and ``copies`` of every row of ``docs``.

    ``weight`` may use ``number``, the source's place by code point (NULL last),
    and defaults to 1, 2, 3, 1, ... A NULL source is a source of its own; a text
    without words has size 0 and is taken as often as its source is for certain.
    Repeated rows are drawn one by one. Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    if weight is None:
        weight = F.col("number") % 3 + 1
    # The source itself may be NULL, so joins use its place in the list of sources.
    # The number of the row within this written table tells repeated rows apart.
    sized = (docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
             .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size"))
    targets = source_targets(sources, weight, share, max_copies).withColumn(
        "source_key", F.monotonically_increasing_id()).checkpoint()
    # One row per source; NULL is a source too.
    lengths = (sized.join(targets.select(F.col("source").alias("_source"), "source_key", "mean_size"),
                          F.col("source").eqNullSafe(F.col("_source")))
               .groupBy("source_key").agg(F.try_divide(F.sum(F.col("size") * length_of(F.col("size"), F.col("mean_size"))),
                                                       F.sum("size")).alias("mean_length")))
    targets = targets.join(lengths, "source_key").checkpoint()
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    drawn = (sized.withColumnRenamed("source", "_source")
             .join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
             .withColumn("certain", F.floor(ratio + 1e-12))
             .withColumn("share", F.greatest(ratio - F.col("certain"), F.lit(0.0)))
             .withColumn("missing", F.round(F.col("share") * F.col("source_size")).cast("long"))
             .withColumn("chance", inclusion_chance(F.col("share"), F.col("size"), F.col("mean_size"),
                                                    F.coalesce("mean_length", F.lit(0.0))))
             # 52 random bits, never 0 or 1
             .withColumn("u", (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 12)
                               + 0.5) / float(1 << 52))
             .withColumn("rank", F.try_divide(F.col("u") * (1 - F.col("chance")), (1 - F.col("u")) * F.col("chance")))
             # One column, so that rows are dealt by both and never by the source alone.
             .withColumn("place", F.struct("source_key", F.coalesce(
                 F.floor(F.col("rank") / (1 + F.col("rank")) * _STEPS), F.lit(_STEPS)).alias("step")))
             .withColumn("sampled", F.lit(False)))
    for _ in range(_PASSES):
        drawn = _take_in_order(drawn)
    drawn = drawn.checkpoint()
    # One more document if it brings the source nearer to its target.
    off = F.abs(F.col("size") - F.col("missing"))
    last = (drawn.where(~F.col("sampled") & (F.col("chance") > 0) & (off < F.col("missing")))
            .groupBy("source_key").agg(F.min(F.struct(off.alias("off"), "rank", "row"))["row"].alias("row"))
            .select("row", F.lit(1).alias("last")))
    copies = (F.col("certain") + F.col("sampled").cast("int") + F.coalesce("last", F.lit(0))).cast("int")
    return (drawn.join(last, "row", "left").withColumn("copies", copies)
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken"), "copies"))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every row as often as the mix takes it (see :func:`mix_sources` for
    the ``options``); all columns stay. Rows that share a ``doc_id``, or have none, are
    taken as often as the one of them that is taken most."""
    copies = (mix_sources(docs, **options).groupBy(F.col("doc_id").alias("_mixed"))
              .agg(F.max("copies").alias("_copies")).where("_copies > 0"))
    return (docs.join(copies, docs["doc_id"].eqNullSafe(copies["_mixed"]))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).drop("_mixed", "_copies", "_copy"))
