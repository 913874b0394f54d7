"""Check that store commits are atomic across updates, deletes, compactions and interruptions."""

import pytest

from kithgraph.sources import store as store_module
from kithgraph.sources.store import Store
from tests.helpers import collect_by_key, make_df

SCHEMA = "key bigint, word string"


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.transaction():
        store.create(
            "words",
            make_df(spark, SCHEMA, [(key, "first") for key in range(40)]),
            ["key"],
        )
    return store


def _upsert_words(store, rows):
    store.upsert("words", make_df(store.spark, SCHEMA, rows), deleted="word IS NULL")


def _reopen_and_read(store) -> dict:
    return collect_by_key(Store(store.spark, store.path).read("words"))


def test_both_compaction_types_preserve_updates_and_deletes(store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_UPDATE_FOLDERS", 2)
    expected = _reopen_and_read(store)
    batches = [{1: "a", 2: None}, {1: None, 99: "b"}, {2: "c"}, {99: None, 1: "d"}]
    batches += [dict.fromkeys(range(20), "e"), {0: None}]
    for batch in batches:
        with store.transaction():
            _upsert_words(store, batch.items())
        expected = {key: word for key, word in (expected | batch).items() if word}
        assert _reopen_and_read(store) == expected


def test_interrupted_transaction_rolls_back(store):
    before = _reopen_and_read(store)
    with pytest.raises(InterruptedError), store.transaction(batch_id=0):
        _upsert_words(store, [(1, "lost")])
        assert collect_by_key(store.read("words"))[1] == "lost"
        assert _reopen_and_read(store) == before
        raise InterruptedError
    assert collect_by_key(store.read("words")) == _reopen_and_read(store) == before
    assert (store.version, store.batch_id) == (1, -1)


def test_commit_from_stale_writer_is_rejected(store):
    stale_store = Store(store.spark, store.path)
    with store.transaction():
        _upsert_words(store, [(1, "won")])
    with pytest.raises(FileExistsError), stale_store.transaction():
        _upsert_words(stale_store, [(1, "lost")])
    assert _reopen_and_read(store)[1] == "won"
