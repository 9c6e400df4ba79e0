"""Fill-in-the-middle training texts: a passage is cut out of a text and moved to its end.

Texts are cut between words, at places drawn as a number of words, while strings are cut by
code points.  An indexable skip list translates one into the other: every node of a lane
carries how many words and how many code points it spans, so a search for a word number adds
up whole spans on its way down and arrives at the exact code point.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Nodes of a lane that one node of the lane above spans.
FAN = 16


def unit_widths(text: bytes) -> np.ndarray:
    """Code points of each unit of a UTF-8 text: a word with the white space before it, or
    the white space that ends the text."""
    data = np.frombuffer(text, np.uint8)
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    last = ~space
    last[:-1] &= space[1:]
    last[-1:] = True
    points = np.cumsum((data & 0xC0) != 0x80)
    return np.diff(points[last], prepend=0)


class SkipList:
    """The units of one text, below express lanes that skip ``FAN`` times as many each."""

    def __init__(self, widths: np.ndarray):
        self.lanes = [(np.ones_like(widths), widths)]
        while len(self.lanes[-1][0]) > FAN:
            self.lanes.append(tuple(np.add.reduceat(spans, np.arange(0, len(spans), FAN)) for spans in self.lanes[-1]))

    def code_points_before(self, rank: int) -> int:
        """Code points of the first ``rank`` units."""
        node = units = points = 0
        for unit_spans, point_spans in reversed(self.lanes):
            node *= FAN
            while node < len(unit_spans) and units + unit_spans[node] <= rank:
                units, points, node = units + unit_spans[node], points + point_spans[node], node + 1
        return int(points)


def cuts(text: str | None, draws: tuple[int | None, int | None]) -> tuple[int, int | None, int | None]:
    """Number of units, and the code points before the lower and the higher of two cuts.

    Each draw picks one of the places before, between and after the units; without draws
    there are no cuts.
    """
    widths = unit_widths((text or "").encode())
    if None in draws:
        return len(widths), None, None
    units = SkipList(widths)
    low, high = sorted(draw % (len(widths) + 1) for draw in draws)
    return len(widths), units.code_points_before(low), units.code_points_before(high)


def _cut_column(text: Column, first: Column, second: Column) -> Column:
    @F.arrow_udf("struct<n_units:long,low:long,high:long>")
    def cut_all(texts: pa.Array, firsts: pa.Array, seconds: pa.Array) -> pa.Array:
        found = [cuts(t.as_py(), (a.as_py(), b.as_py())) for t, a, b in zip(texts, firsts, seconds, strict=True)]
        columns = zip(*found, strict=True) if found else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n_units", "low", "high"])
    return cut_all(text, first, second)


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 42,
                   moved_percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """``doc_id, n_units, form, prefix_chars, middle_chars, output`` for every document.

    ``moved_percent`` of the texts are cut in two places.  Of those, ``suffix_first_percent``
    take the form ``spm`` (suffix, prefix, middle), the others ``psm``; each part follows its
    mark.  All other texts stay as they are, ``plain``, and have no cuts: among them null and
    empty ones, which count as empty, and texts that hold one of the marks, which could not be
    told from real ones.  Draws depend on the seed and the id alone, so reruns agree and rows
    that share an id (or have none) share their draws.  Other columns are ignored, an empty
    table gives no rows, and a text of any length is cut as a whole.
    """
    ship_package(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = (docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
            .withColumn("draws", F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])))
    text, draws = F.col("text"), F.col("draws")
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (F.when((text == "") | marked | (draws[2] % 100 >= moved_percent), "plain")
            .when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm"))
    moved = F.col("form") != "plain"
    rows = rows.withColumn("form", form)
    rows = rows.withColumn("cut", _cut_column(text, F.when(moved, draws[0]), F.when(moved, draws[1])))
    low, high = F.col("cut.low"), F.col("cut.high")
    prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), low))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, high + 1, F.length(text)))
    middle = F.concat(F.lit(MIDDLE), F.substring(text, low + 1, high - low))
    output = (F.when(~moved, text).when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
              .otherwise(F.concat(suffix, prefix, middle)))
    return rows.select("doc_id", F.col("cut.n_units").alias("n_units"), "form", low.alias("prefix_chars"),
                       (high - low).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that an ``output`` of ``fill_in_middle`` was made from."""
    parts = F.split(output, "|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in its training form, as cuts and digests of the output and of the text read back from it."""
    done = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return done.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
