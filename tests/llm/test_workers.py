"""Test shipping the library to the executors."""

import weakref

from rowtide.llm import workers


def test_shared_dir_name_allows_spaces_and_non_ascii(spark, tmp_path, monkeypatch):
    shared_dir = tmp_path / "shared folder é"
    monkeypatch.setattr(workers, "_supplied_contexts", weakref.WeakSet())
    monkeypatch.setattr(workers, "work_folder", lambda _spark, _label: str(shared_dir))
    result_df = workers.map_rows(spark.range(3), iter, "id bigint")
    assert sorted(row.id for row in result_df.collect()) == [0, 1, 2]
    assert list(shared_dir.glob("*.zip"))
