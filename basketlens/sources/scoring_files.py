"""A folder of uploaded scoring files, CSV or Excel, read into one typed table.

The reader is chosen per file by extension (case-insensitive).  Columns are found
by header in either kind, whatever their order, and a file that lacks one fails the
job by name.  Each file is read whole by one task; for workbooks (.xlsx)
``binaryFile`` supplies the bytes and a pandas function parses the first sheet.
"""

from __future__ import annotations

from itertools import islice
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.session import ship_package
from basketlens.sources.csv_files import list_files, read_headed_csv

SCORE_FILE = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("r", T.IntegerType()),
    T.StructField("f", T.IntegerType()),
    T.StructField("m", T.IntegerType()),
])

OUT = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("upload_name", T.StringType()),
    T.StructField("r", T.IntegerType()),
    T.StructField("f", T.IntegerType()),
    T.StructField("m", T.IntegerType()),
])

#: Workbook rows that a task holds at once.
ROWS_AT_ONCE = 20_000


def _file_name(path: str) -> str:
    return unquote(path.rsplit("/", 1)[-1])


def _parse_workbooks(batches):
    from basketlens.sources.workbook import first_sheet_rows
    names = SCORE_FILE.fieldNames()
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            rows = first_sheet_rows(bytes(content))
            name = _file_name(path)
            header = next(rows, None)
            if header is None:
                raise ValueError(f"{name}: empty workbook")
            header = [(h or "").strip() for h in header]
            missing = [c for c in names if c not in header]
            if missing:
                raise ValueError(f"{name}: missing column(s) {', '.join(missing)}")
            idx = [header.index(c) for c in names]
            while some := list(islice(rows, ROWS_AT_ONCE)):
                frame = pd.DataFrame([[r[i] if i < len(r) else None for i in idx] for r in some], columns=names)
                yield pd.DataFrame({
                    "row_id": pd.to_numeric(frame["row_id"]).astype("Int64"),
                    "upload_name": name,
                    **{c: pd.to_numeric(frame[c]).astype("Int32") for c in ["r", "f", "m"]},
                })


def read_scoring_folder(spark: SparkSession, folder: str) -> DataFrame:
    """row_id, upload_name, r, f, m from every .csv and .xlsx file in ``folder``."""
    ship_package(spark)
    by_kind = {"csv": [], "xlsx": []}
    for path in list_files(spark, folder):
        kind = path.rsplit(".", 1)[-1].lower()
        if kind not in by_kind:
            raise ValueError(f"unsupported upload file type: {_file_name(path)}")
        by_kind[kind].append(path)
    csvs, books = by_kind["csv"], by_kind["xlsx"]
    parts = []
    if csvs:
        csv = read_headed_csv(spark, csvs, {f.name: f.dataType.simpleString() for f in SCORE_FILE})
        csv = csv.withColumn("upload_name", F.url_decode(F.regexp_replace("file_name", r"\+", "%2B")))
        parts.append(csv.select(*OUT.fieldNames()))
    if books:
        raw = spark.read.format("binaryFile").load(books).select("path", "content")
        parts.append(raw.mapInPandas(_parse_workbooks, OUT))
    if not parts:
        return spark.createDataFrame([], OUT)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
