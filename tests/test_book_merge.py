"""Tests that merging changes into a stored book shuffles only changed or duplicate positions."""

from tenorwise.operators import positions
from tests.support import make_position_changes, make_positions, collect_sorted_rows


def test_merge_deduplicates_only_changed_and_duplicate_positions(spark, monkeypatch):
    duplicates = [
        {"position_id": key, "notional": size}
        for key in (9, None)
        for size in (1.0, 500.0)
    ]
    book = positions.to_initial_upserts(make_positions(spark, *[{}] * 300, *duplicates))
    changes = make_position_changes(
        spark, (1, 3, "delete", {}), (2, 400, "upsert", {}), (3, 1, "review", {})
    )
    deduplicate = positions.deciding_changes
    input_counts = []

    def deduplicate_spy(df):
        input_counts.append(df.count())
        return deduplicate(df)

    monkeypatch.setattr(positions, "deciding_changes", deduplicate_spy)
    merged = positions.merge_latest_changes(book, changes)
    expected = deduplicate(book.unionByName(changes)).select(merged.columns)
    assert (
        merged.count() == expected.count() == 302
        and collect_sorted_rows(merged.exceptAll(expected)) == []
    )
    assert input_counts == [10]
