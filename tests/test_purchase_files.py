"""CSV deliveries with odd text, columns in any order, and missing columns."""

import decimal

import pytest
from basketlens.sources.purchase_files import read_catalogue_files
from basketlens.sources.scoring_files import read_scoring_folder


def test_text_comes_back_exactly(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'productId,productName,price,Category\n1," Milk, ""fresh""\r\n1 l ",1.50,NULL\n2,"",,\n3,  caf\xc3\xa9,0.05,\\x\n')
    (tmp_path / "b.csv").write_text("Category,extra,price,productId,productName\nDairy,x,2,4,Curd\n", newline="")
    found = sorted(map(tuple, read_catalogue_files(spark, str(tmp_path)).collect()))
    assert found == [(1, ' Milk, "fresh"\r\n1 l ', decimal.Decimal("1.50"), "NULL"), (2, "", None, None),
                     (3, "  café", decimal.Decimal("0.05"), "\\x"), (4, "Curd", decimal.Decimal("2.00"), "Dairy")]


def test_missing_column_names_file_and_column(spark, tmp_path):
    (tmp_path / "fine.csv").write_text("m,f,r,row_id\n3,2,1,7\n")
    assert [tuple(r) for r in read_scoring_folder(spark, str(tmp_path)).collect()] == [(7, "fine.csv", 1, 2, 3)]
    (tmp_path / "short.csv").write_text("row_id,r,f\n1,2,3\n")
    with pytest.raises(ValueError, match=r"short\.csv.*: m$"):
        read_scoring_folder(spark, str(tmp_path))
