"""Writers for prediction and result files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upload_folder(name: F.Column) -> F.Column:
    """A folder name per upload: a hash, since names may be longer than folders allow."""
    return F.substring(F.sha2(name, 256), 1, 32)


def write_csv(df: DataFrame, path: str) -> None:
    """Headed UTF-8 CSV with no index column, replacing whatever the target held."""
    (df.write.mode("overwrite").option("header", True).option("encoding", "UTF-8")
     .option("nullValue", "").option("emptyValue", '""').csv(path))


def write_per_upload(df: DataFrame, path: str, name_col: str = "upload_name") -> None:
    """Headed UTF-8 CSV, one folder per upload (``upload=<hash of its name>``); rows keep the name."""
    out = df.withColumn("upload", upload_folder(F.col(name_col)))
    (out.hint("rebalance", "upload").write.mode("overwrite").partitionBy("upload")
     .option("header", True).option("encoding", "UTF-8").option("nullValue", "")
     .option("emptyValue", '""').csv(path))
