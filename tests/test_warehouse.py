"""Warehouse batches: staged outputs stay invisible until commit; partial attempts are never read."""

from tickerlake import schemas
from tickerlake.sources.warehouse import Warehouse


def stocks_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.STOCKS)


def test_commit_makes_a_batch_visible_once(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.create_tables()
    assert wh.table("stocks").count() == 0
    batch = wh.next_batch_id()
    wh.stage(batch, "stocks", lambda: stocks_frame(spark, [(1, "AAA"), (2, "BBB")]))
    assert wh.pending_batch() == batch
    assert Warehouse(spark, str(tmp_path / "wh")).table("stocks").count() == 0
    counts = wh.commit(batch, {"stocks": wh.staged(batch, "stocks")})
    assert counts == {"stocks": 2}
    reopened = Warehouse(spark, str(tmp_path / "wh"))
    assert reopened.pending_batch() is None
    assert sorted(r.ticker for r in reopened.table("stocks").collect()) == ["AAA", "BBB"]
    assert reopened.max_ids()["stocks"] == 2
    assert reopened.next_batch_id() == batch + 1


def test_partial_attempt_is_ignored_and_written_again(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.create_tables()
    batch = wh.next_batch_id()
    # A write that stopped before finishing: files without the completion marker.
    partial = tmp_path / "wh" / "stocks" / f"b{batch:09d}-a1"
    stocks_frame(spark, [(9, "ZZZ")]).write.parquet(str(partial))
    (partial / "_SUCCESS").unlink()
    assert wh.staged(batch, "stocks") is None
    path = wh.stage(batch, "stocks", lambda: stocks_frame(spark, [(1, "AAA")]))
    assert path.endswith("-a2")
    again = wh.stage(batch, "stocks", lambda: stocks_frame(spark, [(5, "NOT")]))
    assert again == path
    wh.commit(batch, {"stocks": path})
    assert [r.ticker for r in Warehouse(spark, str(tmp_path / "wh")).table("stocks").collect()] == ["AAA"]


def test_snapshot_rows_come_first_and_keys_continue(spark, tmp_path):
    snapshot = tmp_path / "snap"
    stocks_frame(spark, [(40, "OLD")]).write.parquet(str(snapshot / "stocks.parquet"))
    wh = Warehouse(spark, str(tmp_path / "wh"), snapshot=str(snapshot))
    wh.create_tables()
    assert wh.max_ids()["stocks"] == 40
    batch = wh.next_batch_id()
    path = wh.stage(batch, "stocks", lambda: stocks_frame(spark, [(41, "NEW")]))
    wh.commit(batch, {"stocks": path})
    assert sorted(r.stock_id for r in wh.table("stocks").collect()) == [40, 41]
    assert Warehouse(spark, str(tmp_path / "wh"), snapshot=str(snapshot)).max_ids()["stocks"] == 41
