import os

import pytest

from ledgerlens.session import new_work_folder, reliable_checkpoint, shared_dir, staged_table


def test_work_folders_are_fresh_and_under_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = new_work_folder(spark, "job"), new_work_folder(spark, "job")
    assert a != b and a.startswith(base) and b.startswith(base)


def test_reliable_checkpoint_cuts_lineage(spark):
    df = spark.range(10).selectExpr("id * 2 AS v")
    saved = reliable_checkpoint(df)
    assert sorted(r.v for r in saved.collect()) == [i * 2 for i in range(10)]
    assert "Project" not in saved._jdf.queryExecution().analyzed().toString()


def test_staged_table_is_deleted_after_success_and_failure(spark):
    def folders():
        return set(os.listdir(shared_dir(spark).removeprefix("file:")))

    before = folders()
    with staged_table(spark.range(5), "staged") as table:
        assert table.count() == 5
        assert len(folders() - before) == 1
    with pytest.raises(RuntimeError):
        with staged_table(spark.range(5), "staged"):
            raise RuntimeError
    assert folders() == before
