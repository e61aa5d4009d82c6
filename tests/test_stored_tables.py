"""Stored tables stay quick to read after many batches."""

import pytest

from tagstats.sources import committed
from tagstats.sources.committed import CommittedTable, Layout


@pytest.mark.parametrize("combine", [{"cnt": "sum"}, {}])
def test_many_batches_are_read_from_few_folders(spark, workdir, monkeypatch, combine):
    monkeypatch.setattr(committed, "FOLDED", 3)
    table = CommittedTable(spark, workdir, Layout("tag string, cnt long", combine))
    assert table.current().count() == 0
    for batch in range(1, 20):
        assert table.add(spark.createDataFrame([("sol", batch), (f"tag{batch}", 1)], "tag string, cnt long"), str(batch))
    assert not table.add(table.current(), "7")
    rows = sorted(map(tuple, table.current().collect()))
    sol = [("sol", sum(range(1, 20)))] if combine else [("sol", batch) for batch in range(1, 20)]
    assert rows == sorted(sol + [(f"tag{batch}", 1) for batch in range(1, 20)])
    assert len(table.changes()) == 3  # two of nine batches and one of a single batch


def test_a_fold_that_failed_is_made_up_for(spark, workdir, monkeypatch):
    monkeypatch.setattr(committed, "FOLDED", 2)
    table = CommittedTable(spark, workdir, Layout("cnt long", {"cnt": "sum"}))
    fold, failing = CommittedTable._fold, iter([True])

    def sometimes(self, version):
        if next(failing, False):
            raise OSError("made up")
        fold(self, version)

    monkeypatch.setattr(CommittedTable, "_fold", sometimes)
    rows = spark.createDataFrame([(1,)], "cnt long")
    table.add(rows, "1")
    with pytest.raises(OSError):
        table.add(rows, "2")
    assert not table.add(rows, "2")
    table.add(rows, "3")
    table.add(rows, "4")
    assert table.current().first()[0] == 4 and len(table.changes()) == 1
