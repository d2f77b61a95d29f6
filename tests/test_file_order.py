"""Ordering files by a key cut from their names."""

from tidelog.operators.files import order_files_by_key


def test_whole_numbers_beyond_double_precision_keep_their_order(spark):
    names = ["log-9007199254740993.txt", "log-9007199254740992.txt", "log-5.txt", "notes.txt"]
    files = spark.createDataFrame([(f"/d/{n}", n) for n in names], "path string, file_name string")
    ranked = order_files_by_key(files, r"log-(\d+)", "NUMBER")
    rank = next(c for c in ranked.columns if c not in ("path", "file_name", "sort_key"))
    assert [r.file_name for r in ranked.orderBy(rank).collect()] == ["notes.txt", "log-5.txt", names[1], names[0]]
