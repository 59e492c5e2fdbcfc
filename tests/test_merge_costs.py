"""Tests for KeyFilter and for the driver traffic and shuffle volume of merges."""

from __future__ import annotations

import pytest

from cuadre.models.silver import build_silver_documents
from cuadre.operators import key_filter
from cuadre.operators.key_filter import KeyFilter
from cuadre.plans import merge
from cuadre.sources import partitioned
from cuadre.streaming.feed import Feed, await_streams
from cuadre.streaming.loads import stream_silver_documents
from tests.builders import make_document, make_df, table
from tests.compare import assert_same_rows
from tests.costs import make_long_id, measured

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.mark.parametrize(
    ("words", "most_passing"), [(4, 2001), (key_filter.MAX_WORDS, 205)]
)
def test_key_filter_has_no_false_negatives_or_lost_rows(
    spark, monkeypatch, words, most_passing
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", words)
    values = [(None,), *((str(i),) for i in range(2000))]
    df = table(spark, "id string", values)
    id_filter = KeyFilter.of(table(spark, "id string", values[:200]), "id")
    candidates = id_filter.possible(df).collect()
    assert id_filter.words.count() <= words
    assert set(values[:200]) <= set(candidates) and len(candidates) <= most_passing
    assert_same_rows(id_filter.possible(df).union(id_filter.ruled_out(df)), df)


def test_merge_does_not_collect_ids_to_driver(spark, tmp_path):
    ids = [
        "".join(make_long_id(40 * i + part) for part in range(40)) for i in range(2000)
    ]
    initial_df, updates_df = (
        build_silver_documents(
            make_df(spark, [make_document(cufe, load=load) for cufe in ids])
        )
        for load in (1, 2)
    )
    store = merge.open_document_store(spark, str(tmp_path))
    store.overwrite(initial_df)
    with measured(spark) as metrics:
        actions = merge.merge_documents(store, updates_df)
        counts_df = (
            merge.add_merge_actions(store.read(), actions)
            .groupBy("merge_action")
            .count()
        )
        assert counts_df.collect() == [(merge.UPDATED, len(ids))]
    assert 0 < metrics["to_driver"] < sum(map(len, ids)) / 2


def test_streaming_upsert_does_not_shuffle_unaffected_documents(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioned, "_SMALL_WRITE_BYTES", 0)
    rows = [
        make_document(make_long_id(n), day=f"2026-0{n % 3 + 1}-05") for n in range(8000)
    ]
    rows += [
        rows[-1],
        *(make_document(make_long_id(n), day="2026-02-05", load=2) for n in range(30)),
    ]
    store = merge.open_document_store(spark, str(tmp_path / "documents"))
    store.overwrite(build_silver_documents(make_df(spark, rows[:4000])))
    feed = Feed(spark, str(tmp_path / "feed"), str(tmp_path / "checkpoint"), buckets=1)
    make_df(spark, rows[4000:]).coalesce(2).write.parquet(feed.folder)
    with measured(spark) as metrics:
        await_streams(stream_silver_documents(feed, store.path))
    assert 0 < metrics["shuffled"] < len(rows) * len(make_long_id(0)) / 2
    assert_same_rows(store.read(), build_silver_documents(make_df(spark, rows)))
