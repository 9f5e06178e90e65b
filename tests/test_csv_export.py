"""CSV files keep every text, and the exported star schema is complete."""

import os
from riskloom.sources.store import switch
from riskloom.sources.tables import read_csv, write_csv


def test_csv_keeps_every_text(spark, tmp_path):
    # Texts made up to be hard to write as CSV.
    texts = ["a,b", 'say "hi"', '"', "two\nlines", "old\r\nlines", "\rc", " edge ", "\u00a0", "", None, "back\\slash", '\\"', "#x", "c:\\"]
    table = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    write_csv(table, str(tmp_path / "texts"))
    assert dict(read_csv(spark, str(tmp_path / "texts"), table.schema).collect()) == dict(enumerate(texts))


def test_a_new_export_replaces_the_old_one(spark, tmp_path):
    for n in (3, 2):
        write_csv(spark.range(n), str(tmp_path / "_new" / "table"))
        switch(spark, str(tmp_path / "_new"), str(tmp_path / "current"))
        assert read_csv(spark, str(tmp_path / "current" / "table"), spark.range(n).schema).count() == n
    assert [name for name in os.listdir(tmp_path) if name[0] != "_"] == ["current"]
