"""Tables free the shuffle files of the query that wrote them."""

from __future__ import annotations

from hearthledger.sources import tables


def test_writes_remove_their_shuffle_files_and_restore_the_setting(spark, tmp_path, monkeypatch):
    before = spark.conf.get(tables.CLEANUP_CONF)
    seen = []
    df = spark.range(10).selectExpr("id % 3 as k", "id")
    writer = type(df.write)
    parquet = writer.parquet
    monkeypatch.setattr(writer, "parquet", lambda self, path, *a, **k: (seen.append(spark.conf.get(tables.CLEANUP_CONF)), parquet(self, path, *a, **k))[1])
    tables.replace_table(df.groupBy("k").count(), str(tmp_path / "whole"))
    tables.replace_parts(df.distinct(), str(tmp_path / "parts"), "k")
    assert tables.stored(df.distinct(), "rows").count() == 10
    assert seen == ["true"] * 3
    assert spark.conf.get(tables.CLEANUP_CONF) == before


def test_the_setting_holds_until_the_last_concurrent_write_ends(spark):
    before = spark.conf.get(tables.CLEANUP_CONF)
    first, second = tables._shuffles_removed(spark), tables._shuffles_removed(spark)
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get(tables.CLEANUP_CONF) == "true"
    second.__exit__(None, None, None)
    assert spark.conf.get(tables.CLEANUP_CONF) == before
