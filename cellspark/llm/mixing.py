"""Mix sources to target weights by Pareto order sampling.

Each source gets a target number of words.  A source whose target is at least
its size gives every document as many certain whole copies as fit; the rest of
the target is drawn as a fixed-size sample: every document has an inclusion
probability, documents are ranked by the odds of a random number divided by the
odds of that probability, and the lowest ranks are taken until their words come
nearest to what is owed.  Longer documents are likelier, since a long text serves
training better than as many words in fragments: the probability grows with the
power ``lean`` of the length, doubling by doubling, up to certainty, at the level
at which the words expected from all documents are those owed.

The ranking never gathers a source in one task.  Ranks are counted in bins, the
bin in which the sample ends is found from the sums, and only that bin is
sorted.  The result is one cut per source, so documents are neither shuffled nor
sorted to be sampled, and the same seed gives the same mix on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellspark.session import stage_table

WORD = r"[^\x20\x09-\x0D]+"
BINS = 4096


def word_count(text: Column) -> Column:
    """Number of words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _level(by: Sequence[str], full_at: str, capacity: Column, weight: Column, wanted: Column) -> Column:
    """The level at which the rows of ``by`` give ``wanted`` in all, each its weight times the level up to its capacity.

    It is found from running sums over the rows, ordered by the level at which
    each is full; it is infinite where all rows give their capacity.
    """
    filling = Window.partitionBy(*by).orderBy(full_at)
    before = F.coalesce(F.sum(capacity).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = F.try_divide(wanted - before, F.sum(weight).over(filling.rowsBetween(0, Window.unboundedFollowing)))
    return F.struct(F.col(full_at).alias("full_at"), level.alias("level"))


def _lowest(by: Sequence[str], found: str) -> Column:
    """The first level that fills no earlier row than its own."""
    fits = F.when(F.col(found)["level"] <= F.col(found)["full_at"], F.col(found))
    return F.coalesce(F.min(fits).over(Window.partitionBy(*by))["level"], F.lit(float("inf")))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target words per source.

    ``sizes`` has ``source, source_size``.  Sources in code-point order, null
    last, take ``weights`` in turn and share ``share`` times all words by
    weight.  A target stops at ``most`` times its source's size, and the excess
    goes to the others by weight.
    """
    if share > most:
        raise ValueError("the mix can't be larger than the most that every source may give")
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    capacity = most * F.col("source_size")
    weighed = (sizes.select("source", "source_size", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")).alias("weight"))
        .withColumn("full_at", capacity / F.col("weight"))
        .withColumn("wanted", share * F.sum("source_size").over(Window.partitionBy())))
    return (weighed.withColumn("found", _level([], "full_at", capacity, F.col("weight"), F.col("wanted")))
            .select("source", "source_size", F.least(capacity, _lowest([], "found") * F.col("weight")).alias("target")))


def _length_class(text: Column) -> Column:
    """How often a text's length in bytes has doubled."""
    return F.floor(F.log2(F.greatest(F.coalesce(F.octet_length(text), F.lit(1)), F.lit(1)))).cast("int")


def _rank(doc_id: Column, chance: Column, seed: int) -> Column:
    """Pareto rank in (0, 1): random odds over inclusion odds, as a share of one."""
    random = (F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = random / (1 - random) * (1 - chance) / F.greatest(chance, F.lit(1e-12))
    return odds / (1 + odds)


def sampling_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                  most: float = 2.0, seed: int = 11, lean: float = 0.25) -> DataFrame:
    """One row per source and length class: ``source, length_class, source_size, target, copies, chance, cut``.

    Every document of them gets ``copies`` whole copies and one more if its rank
    is at most ``cut``.
    """
    sized = stage_table(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                    _length_class(F.col("text")).alias("length_class")), "sizes")
    classes = stage_table(sized.groupBy("source", "length_class").agg(F.sum("size").alias("words")), "class-sizes")
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = (source_targets(classes.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
               .withColumn("copies", F.floor(ratio + 1e-12).cast("int"))
               .withColumn("owed", F.greatest(F.col("target") - F.col("copies") * F.col("source_size"), F.lit(0.0)))
               .withColumnRenamed("source", "of"))
    odds = F.pow(F.lit(2.0), lean * F.col("length_class"))
    plan = stage_table(classes.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
                       .withColumn("full_at", 1 / odds)
                       .withColumn("found", _level(["source"], "full_at", F.col("words"), odds * F.col("words"), F.col("owed")))
                       .withColumn("chance", F.when(F.col("owed") > 1e-9 * F.col("source_size"), F.least(
                           F.lit(1.0), _lowest(["source"], "found") * odds)).otherwise(0.0))
                       .drop("full_at", "found"), "targets")
    drawn = plan.filter("chance > 0").select(F.col("source").alias("of"), F.col("length_class").alias("class"), "chance", "owed")
    ranked = (sized.join(drawn, F.col("source").eqNullSafe(F.col("of")) & (F.col("length_class") == F.col("class")))
              .select("of", "owed", "doc_id", "size", _rank(F.col("doc_id"), F.col("chance"), seed).alias("rank"))
              .withColumn("bin", F.floor(F.col("rank") * BINS).cast("int")))
    bins = ranked.groupBy("of", "owed", "bin").agg(F.sum("size").alias("words"))
    running = F.sum("words").over(Window.partitionBy("of").orderBy("bin"))
    last = (bins.withColumn("before", running - F.col("words"))
            .filter((F.col("before") <= F.col("owed")) & (F.col("before") + F.col("words") > F.col("owed")))
            .select(F.col("of").alias("at"), F.col("bin").alias("last_bin"), "before"))
    order = Window.partitionBy("of").orderBy("rank", "doc_id")
    ends = (ranked.join(last, F.col("of").eqNullSafe(F.col("at")) & (F.col("bin") == F.col("last_bin")))
            .withColumn("until", F.col("before") + F.sum("size").over(order)))
    # The sample ends after the document that brings it nearest to the words owed, or before the bin's first.
    nothing = last.join(drawn.select("of", "owed").distinct(), F.col("at").eqNullSafe(F.col("of"))).select(
        "of", F.abs(F.col("before") - F.col("owed")).alias("off"), (F.col("last_bin") / BINS - 1e-15).alias("rank"))
    cuts = (ends.select("of", F.abs(F.col("until") - F.col("owed")).alias("off"), "rank").unionByName(nothing)
            .groupBy("of").agg(F.min(F.struct("off", "rank"))["rank"].alias("cut")))
    return (plan.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "length_class", "source_size", "target", "copies", "chance",
                    F.when(F.col("chance") > 0, F.coalesce("cut", F.lit(1.0))).otherwise(F.lit(-1.0)).alias("cut")))


def planned_copies(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0, seed: int = 11, lean: float = 0.25) -> DataFrame:
    """``docs`` with ``source_size, target`` of the source and ``n_copies``, the copies that the mix takes.

    A null text has no words, null sources form one source, and rows that repeat
    a ``doc_id`` with texts of like length are drawn alike.  An empty table gives an empty mix.
    """
    plan = stage_table(sampling_plan(docs, weights, share, most, seed, lean), "mix").select(
        *[F.col(c).alias(f"_{c}") for c in ("source", "length_class", "source_size", "target", "copies", "chance", "cut")])
    taken = F.col("_copies") + F.when(
        (F.col("_cut") >= 0) & (_rank(F.col("doc_id"), F.col("_chance"), seed) <= F.col("_cut")), 1).otherwise(0)
    return docs.join(plan, docs["source"].eqNullSafe(F.col("_source")) & (_length_class(docs["text"]) == F.col("_length_class"))).select(
        *[docs[c] for c in docs.columns if c not in ("source_size", "target", "n_copies")],
        F.col("_source_size").alias("source_size"), F.col("_target").alias("target"), taken.alias("n_copies"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents: each row as often as the mix takes it, in the columns of ``docs``."""
    copies = planned_copies(docs, **options).filter("n_copies > 0")
    return copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), "n_copies"))).select(*docs.columns)
