"""Mixing sources to target weights by dependent rounding.

Every document should be taken ``target / size of its source`` times, which is seldom whole.
Pivotal rounding moves the fractions between pairs of documents until one of the two is
whole, so that the words taken stay the same at every step and each document keeps its
expected number of copies.  Documents are first paired within small groups of one source;
the one fraction that a group leaves goes to the next level of a tree, up to one per source.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.ordering import running_total
from basketlens.operators.staging import materialize

#: Documents in a group of the tree's lowest level, and fractions in one of a higher level.
GROUP_ROWS = 20_000
_ROW = "id {id}, source {source}, size long, copies int, fraction double, draw long"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``of, documents, source_size, target`` for rows of ``source, size``; ``of`` is the source.

    Sources in code point order, null last, take ``weights`` in turn.  Together they get
    ``share`` of all sizes by weight; none gets over ``most`` times its own size, and what
    is left is shared among the others by weight, until none is above.
    """
    sources = (sizes.groupBy(F.col("source").alias("of")).agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
               .withColumns({"is_null": F.col("of").isNull(), "one": F.lit(1)}))
    turn = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("rank") % len(weights) + 1).cast("int"))
    weighted = materialize(running_total(sources, ["is_null", "of"], "one", "rank")
                           .select("of", "documents", "source_size", turn.alias("weight")), "source-weights")
    full = F.col("source_size") * most
    level, capped = 0.0, -1
    while True:
        above = F.col("weight") * level > full
        now = weighted.agg(F.sum("source_size"), F.sum(F.when(above, full)), F.count(F.when(above, 1)),
                           F.sum(F.when(~above, F.col("weight")))).first()
        if now[2] == capped or not now[3]:
            break
        capped, level = now[2], (share * now[0] - (now[1] or 0.0)) / now[3]
    return weighted.select("of", "documents", "source_size",
                           F.when(F.lit(not now[3]), full).otherwise(F.least(full, F.col("weight") * level)).alias("target"))


def _settle(groups: Iterator[pd.DataFrame] | pd.DataFrame) -> pd.DataFrame:
    """Round all fractions of a group but one, which keeps a fraction."""
    rows = groups.sort_values(["draw", "size"], kind="stable").reset_index(drop=True)
    copies, fractions = rows["copies"].to_numpy().copy(), rows["fraction"].to_numpy().copy()
    sizes, draws = rows["size"].tolist(), ((rows["draw"].to_numpy().astype("uint64") >> 11) / 2.0**53).tolist()
    held, part = -1, 0.0
    for i, other in enumerate(fractions.tolist()):
        if held < 0:
            held, part = i, other
            continue
        # Either the held document gains and this one loses the same words, or the reverse.
        ratio = sizes[i] / sizes[held]
        gain, loss = min(1 - part, other * ratio), min(part, (1 - other) * ratio)
        if draws[i] * (gain + loss) < loss:
            whole, part, other = gain == 1 - part, part + gain, other - gain / ratio
        else:
            whole, part, other = loss == part, part - loss, other + loss / ratio
        if whole:
            copies[held] += round(part)
            fractions[held] = 0.0
            held, part = i, other
        else:
            copies[i] += round(other)
            fractions[i] = 0.0
    if held >= 0:
        fractions[held] = part
    return rows.assign(copies=copies, fraction=fractions)


def mix_to_weights(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source",
                   size_column: str = "size", weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2, seed: int = 11) -> DataFrame:
    """How often the mix takes each document, as ``id, source, size, source_size, target, copies``.

    See ``source_targets`` for the targets.  The words taken of a source differ from its
    target by less than its largest document; no document is taken more than ``most`` times,
    rounded up.  The draws depend on ids and sizes alone, so reruns agree.  Null sources form
    a source of their own; documents of null size or size 0 count no words and get 0 copies;
    repeated rows are drawn for one by one; an empty table gives an empty mix.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                       F.coalesce(F.col(size_column), F.lit(0)).cast("long").alias("size"))
    rows = materialize(rows, "document-sizes")
    targets = materialize(source_targets(rows, weights, share, most), "source-targets")
    wanted = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    row = _ROW.format(**{name: rows.schema[name].dataType.simpleString() for name in ("id", "source")})
    level = (rows.join(targets, F.col("source").eqNullSafe(F.col("of")))
             .withColumn("wanted", wanted)
             .withColumn("draw", F.xxhash64("id", "size", F.lit(seed)))
             .select("id", "source", "size", F.floor("wanted").cast("int").alias("copies"),
                     (F.col("wanted") - F.floor("wanted")).alias("fraction"), "draw",
                     F.pmod(F.xxhash64("draw"), F.ceil(F.col("documents") / GROUP_ROWS)).alias("part")))
    most_rows = targets.agg(F.max("documents")).first()[0] or 0
    parts, done = math.ceil(most_rows / GROUP_ROWS), []
    while True:
        settled = materialize(level.where("fraction > 0").groupBy("source", "part").applyInPandas(
            lambda pdf: _settle(pdf.drop(columns="part")), row), "settled")
        done += [level.where("fraction <= 0").drop("part", "draw", "fraction"),
                 settled.where("fraction <= 0").drop("draw", "fraction")]
        left = settled.where("fraction > 0").withColumn("draw", F.xxhash64("draw"))
        if parts <= 1:
            break
        parts = math.ceil(parts / GROUP_ROWS)
        level = left.withColumn("part", F.pmod(F.xxhash64("draw"), F.lit(parts)))
    chance = F.shiftrightunsigned("draw", 11) / F.lit(2.0**53)
    done.append(left.withColumn("copies", F.col("copies") + (chance < F.col("fraction")).cast("int")).drop("draw", "fraction"))
    mixed = done[0]
    for more in done[1:]:
        mixed = mixed.unionByName(more)
    return (mixed.join(targets, F.col("source").eqNullSafe(F.col("of")))
            .select("id", "source", "size", "source_size", "target", "copies"))


def take_copies(docs: DataFrame, mix: DataFrame, id_column: str = "doc_id", source_column: str = "source",
                size_column: str = "size") -> DataFrame:
    """The documents of ``docs`` as often as ``mix`` (from ``mix_to_weights``) takes them."""
    keys = [id_column, source_column, size_column]
    drawn = mix.groupBy(F.col("id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size")).agg(
        F.sort_array(F.collect_list("copies")).alias("_copies"))
    numbered = docs.withColumn("_nth", F.row_number().over(Window.partitionBy(*keys).orderBy(F.lit(0))))
    same = (F.col(id_column).eqNullSafe(F.col("_id")) & F.col(source_column).eqNullSafe(F.col("_source"))
            & F.coalesce(F.col(size_column), F.lit(0)).eqNullSafe(F.col("_size")))
    taken = numbered.join(drawn, same).withColumn("_taken", F.element_at("_copies", F.col("_nth")))
    return (taken.where("_taken > 0").select(*(numbered[c] for c in docs.columns), "_taken")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_taken"))).drop("_copy", "_taken"))


def word_count(text: str) -> F.Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the mix takes from every document, with the target of its source."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", word_count("text").alias("size"))
    return mix_to_weights(docs).select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                                       (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
