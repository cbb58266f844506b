"""Tests for the history tables, the star schema and load idempotency."""

import os
import random
from datetime import datetime, timedelta, timezone

import pytest

from newsloom.enrichment.curate import classified_bylines, curate
from newsloom.enrichment.topics import TopicLexicon
from newsloom.schemas import TABLE_SCHEMAS
from newsloom.sources.articles import deduplicate_articles
from newsloom.warehouse import dimensions
from newsloom.warehouse.history import (
    IncrementalHistoryTable,
    History,
    LatestRevisionHistoryTable,
)
from newsloom.warehouse.keyed_table import DELETED_COLUMN, KeyedTable
from newsloom.warehouse.star import FACT_TABLE, Star, create_star
from newsloom.warehouse.versions import article_versions
from newsloom.workspace import checkpoint, save, unique_name
from tests import small_feed
from tests.helpers import as_multiset, data_files, frame, rows, measure_shuffle_bytes
from tests.small_feed import item

MEMBER_SCHEMA = "dimension_no int, member_id bigint, member_name string"
OLD_AUTHORS = [
    (0, 7, "Ana"),
    (0, 5, "Ana"),
    (0, 9, "Old"),
    (0, 9, None),
    (0, None, "Ben"),
]
OLD_MEMBERS = [*OLD_AUTHORS, (1, 1, "Alpha"), (2, 1, "science")]
OLD_FACTS = [
    (5, 1, 1, 10, 0, 0),
    (7, 1, 1, None, 0, 0),
    (9, 1, 1, 1, 0, 0),
    (None, 1, 1, 2, 0, 0),
]


@pytest.fixture(scope="module")
def curated(spark, dictionaries):
    return checkpoint(
        curate(deduplicate_articles(small_feed.items(spark)), dictionaries)
    )


def rows_per_year(history):
    return dict(rows(history.read().groupBy("year").count()))


def test_replace_drops_year_partitions_missing_from_input(spark, curated, tmp_path):
    history = History(spark, str(tmp_path / "history"))
    assert history.read().isEmpty()
    history.replace(curated)
    assert rows_per_year(history) == {None: 1, 2024: 2, 2025: 5}
    history.replace(curated.filter("id = 2"))
    assert rows_per_year(history) == {2025: 1}


def test_replace_partitions_preserves_other_partitions(spark, curated, tmp_path):
    history = History(spark, str(tmp_path))
    history.replace(curated)
    files_2024 = data_files(tmp_path / "year=2024")
    for _ in range(2):
        history.replace_partitions(curated.filter("id = 2"))
        assert rows_per_year(history) == {None: 1, 2024: 2, 2025: 1}
    assert data_files(tmp_path / "year=2024") == files_2024


def test_read_period_prunes_year_partitions(spark, curated, tmp_path):
    history = History(spark, str(tmp_path))
    history.replace(curated)
    for path in data_files(tmp_path / "year=2025"):
        path.write_text("deliberately corrupted for the test")
    end = datetime(2025, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    assert rows(history.read_period(datetime(2024, 1, 10, 8), end).select("id")) == [
        (1,),
        (1,),
    ]


def test_incremental_load_appends_only_new_articles_and_is_idempotent(
    spark, dictionaries, tmp_path
):
    table = IncrementalHistoryTable(spark, str(tmp_path), dictionaries)
    table.load(
        small_feed.items(spark, [item(5, 1), item(6, None), item(7, 2, names=[])]), 1
    )
    first_batch_files = data_files(tmp_path)
    second_batch_df = small_feed.items(
        spark,
        [item(1, 1), item(8, None), item(9, 2), item(10, 3), item(11, 3, names=["Cy"])],
    )
    table.load(second_batch_df, 2)
    with pytest.raises(ValueError, match="after batch 2"):
        table.load(second_batch_df, 0)
    table.load(second_batch_df, 2)
    stored_df = table.history.read().select("id", "author_name", "batch_no")
    assert as_multiset(stored_df) == as_multiset(
        [(1, "Ana", 1), (None, "Ana", 1), (3, "Ana", 2)]
    )
    assert first_batch_files.items() <= data_files(tmp_path).items()


def test_merge_moves_and_deletes_rows_and_ignores_stale_revisions(
    spark, dictionaries, tmp_path
):
    table = LatestRevisionHistoryTable(spark, str(tmp_path), dictionaries)
    originals = [
        item(1, 1, "Alpha", "2020-01-01"),
        item(2, None, "Alpha", None),
        item(3, 3, "Alpha", "2022-01-01"),
    ]
    table.merge(small_feed.items(spark, originals))
    files_2022 = data_files(tmp_path / "history" / "year=2022")
    revisions = [
        item(4, 1, names=["Ben"]),
        item(5, None, names=[]),
        item(6, 3, updated_at="2001-01-01"),
    ]
    table.merge(small_feed.items(spark, revisions))
    stored_df = table.history.read().select(
        "id", "ingest_seq", "author_name", "year", "change"
    )
    assert as_multiset(stored_df) == as_multiset(
        [(1, 4, "Ben", 2025, "updated"), (3, 3, "Ana", 2022, "inserted")]
    )
    assert data_files(tmp_path / "history" / "year=2022") == files_2022

    files_before_replay = data_files(tmp_path / "history")
    table.merge(small_feed.items(spark, originals + revisions))
    assert data_files(tmp_path / "history") == files_before_replay


def test_merge_shuffles_new_text_once_and_never_shuffles_stored_text(
    spark, dictionaries, tmp_path
):
    table = LatestRevisionHistoryTable(spark, str(tmp_path), dictionaries)
    rng = random.Random(1)
    n_bytes = 1_000_000
    # Use random hex titles so that shuffle compression cannot shrink them.
    originals = [
        item(id, id, title=rng.randbytes(n_bytes // 200).hex()) for id in range(100)
    ]
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: table.merge(small_feed.items(spark, originals))
        )
        < 1.5 * n_bytes
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: table.merge(small_feed.items(spark, [item(100, 0)]))
        )
        < 0.1 * n_bytes
    )
    expected = [
        (0, "Item 0"),
        *((article["id"], article["title"]) for article in originals[1:]),
    ]
    assert as_multiset(table.history.read().select("id", "title")) == as_multiset(
        expected
    )


def test_rewrite_years_avoids_oversized_files(spark, curated, tmp_path):
    history = History(spark, str(tmp_path), rows_per_file=1)
    history.replace(curated)
    history.rewrite_years([2025], lambda df: df)
    assert rows(
        history.files_per_year()
        .filter("year = 2025")
        .selectExpr("n_rows", "largest <= 2")
    ) == [(5, True)]


def test_reclassify_updates_only_category(spark, curated, dictionaries, tmp_path):
    history = History(spark, str(tmp_path))
    history.replace(curated)
    rows_before = as_multiset(history.read().drop("category"))
    files_2024 = data_files(tmp_path / "year=2024")
    new_entries_df = frame(
        spark, "priority int, category string, term string", [(9, "sun", "solar")]
    )
    extended_lexicon_df = dictionaries.lexicon.entries.union(new_entries_df)
    assert rows(history.reclassify(TopicLexicon(extended_lexicon_df))) == [
        (7, 2025, "science", "sun", 1)
    ]
    assert rows(history.read().filter("category = 'sun'").select("id")) == [(7,)]
    assert (
        as_multiset(history.read().drop("category")) == rows_before
        and data_files(tmp_path / "year=2024") == files_2024
    )


def inject_overwrite_failure(monkeypatch, module, path_suffix):
    """Patch `save` to fail mid-overwrite for matching paths, with the old data deleted and no new rows written."""

    def failing_save(df, folder, *args, **kwargs):
        save(
            df.limit(0) if folder.endswith(path_suffix) else df, folder, *args, **kwargs
        )
        if folder.endswith(path_suffix):
            raise OSError("made-up outage")

    monkeypatch.setattr(f"newsloom.warehouse.{module}.save", failing_save)


@pytest.mark.parametrize("failing", ["_staging/rows", "year=2025"])
def test_failed_partition_rewrite_loses_no_rows(
    spark, dictionaries, tmp_path, monkeypatch, failing
):
    table = LatestRevisionHistoryTable(spark, str(tmp_path), dictionaries)
    table.merge(
        small_feed.items(spark, [item(1, 1), item(2, 2), item(3, 3, "Alpha", None)])
    )
    revision_df = small_feed.items(spark, [item(4, 1, names=["Ben"])])
    inject_overwrite_failure(monkeypatch, "history", failing)
    with pytest.raises(OSError, match="made-up outage"):
        table.merge(revision_df)
    assert sorted(rows(table.history.read().select("id"))) == [(1,), (2,), (3,)]
    monkeypatch.undo()
    table.merge(revision_df)
    stored_df = spark.read.parquet(f"{tmp_path}/history").select("id", "author_name")
    assert sorted(rows(stored_df)) == [(1, "Ben"), (2, "Ana"), (3, "Ana")]
    assert not data_files(tmp_path / "history/_staging/rows")


def test_compaction_recovers_from_failure_and_skips_compacted_partitions(
    spark, curated, tmp_path, monkeypatch
):
    history = History(
        spark, str(tmp_path), "batch_id bigint", ("year", "batch_id"), rows_per_file=3
    )
    history.replace(curated.withColumn("batch_id", curated["id"]))
    rows_before = as_multiset(history.read().drop("batch_id"))
    files_2024 = data_files(tmp_path / "year=2024")
    inject_overwrite_failure(monkeypatch, "history", "year=2025")
    with pytest.raises(OSError, match="made-up outage"):
        history.compact()
    monkeypatch.undo()
    history.compact()
    assert (
        as_multiset(history.read().drop("batch_id")) == rows_before
        and len(data_files(tmp_path / "year=2025")) == 2
    )
    compacted_files = data_files(tmp_path)
    assert (
        not history.compact()
        and data_files(tmp_path) == compacted_files
        and files_2024.items() <= compacted_files.items()
    )


def test_chunked_versions_match_unchunked_for_skewed_ids(spark):
    rng = random.Random(0)
    summaries = [
        0 if 100 < seq < 300 else rng.choice([0, 0, 11, 12]) for seq in range(400)
    ]
    items = [
        item(seq, rng.choice([None, None, 1, 1, 1, seq]), summary=summary)
        for seq, summary in enumerate(summaries)
    ]
    items_df = small_feed.items(spark, items + items[:50])
    assert as_multiset(article_versions(items_df, rows_per_task=20)) == as_multiset(
        article_versions(items_df)
    )


def test_keyed_table_handles_replays_incomplete_writes_and_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key string, n bigint", ["key"], merge_after=2
    )
    assert table.read().isEmpty() and table.last_load() is None
    for load_id in (0, 1, 1, 2, 2):
        table.add(frame(spark, table.schema, [(None, 1), (str(load_id), 1)]), load_id)
    table.upsert(
        frame(
            spark,
            f"{table.schema}, {DELETED_COLUMN} boolean",
            [("0", 0, True), ("1", 9, False)],
        ),
        3,
    )
    frame(spark, table.schema, [("unfinished", 1)]).write.parquet(
        f"{tmp_path}/{4:012d}-4-0"
    )
    assert (
        dict(rows(table.read())) == {None: 3, "1": 9, "2": 1} and table.last_load() == 3
    )
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        f"{2:012d}-0-1",
        f"{3:012d}-3-0",
    }
    assert rows(table.lookup(frame(spark, "key string", [(None,)]), before=2)) == [
        (None, 2)
    ]


def test_keyed_table_compaction_skips_older_loads_and_preserves_tombstones(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), "key int", ["key"], merge_after=2)
    for load_id, row in enumerate(
        [(0, False), (1, False), (2, False), (1, True), (4, False), (5, False)]
    ):
        table.upsert(frame(spark, f"key int, {DELETED_COLUMN} boolean", [row]), load_id)
    assert sorted(rows(table.read())) == [(0,), (2,), (4,), (5,)]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        f"{2:012d}-0-1",
        f"{5:012d}-3-1",
    }


def test_keyed_table_lookup_uses_data_skipping_for_small_batches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.upsert(spark.range(0, 4_000, numPartitions=4), 0)
    for path in sorted(data_files(tmp_path))[1:3]:
        # Deliberately corrupt the row data, leaving the Parquet footer statistics intact.
        path.write_bytes(b"PAR1" + bytes(2_000) + path.read_bytes()[2_004:])
        path.with_name(f".{path.name}.crc").unlink()
    assert rows(table.lookup(spark.range(3_999, 9_000))) == [(3_999,)]
    sparse_keys_df = spark.range(20).union(spark.range(3_980, 4_000))
    assert as_multiset(table.lookup(sparse_keys_df)) == as_multiset(sparse_keys_df)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.read().collect()


def test_star_refresh_is_repeatable_and_preserves_key_integrity(spark, curated):
    star = create_star(spark)
    star.refresh(curated.withColumn("author_name", curated["title"]))
    star.refresh(curated)
    assert {name: sorted(rows(df)) for name, df in star.tables().items()} == {
        "dim_author": [(1, None), (2, "Ana"), (3, "Ben")],
        "dim_site": [(1, None), (2, "Alpha"), (3, "Beta")],
        "dim_category": [(1, ""), (2, "missions"), (3, "science")],
        "fact_news": [
            (2, 2, 3, 3, 2, 2),
            (2, 3, 1, 1, 1, 2),
            (3, 2, 3, 1, 2, 2),
            (3, 3, 2, 1, 1, 2),
        ],
    }
    assert star.key_violations().isEmpty()

    star.insert(
        "dim_site",
        frame(spark, "news_site string, site_id int", [("Gamma", 2), ("Delta", None)]),
    )
    star.insert(
        FACT_TABLE, frame(spark, TABLE_SCHEMAS["stored_facts"], [{"author_id": 99}])
    )
    assert as_multiset(star.key_violations()) == as_multiset(
        [
            ("dim_site", "site_id", "repeated_key", 2, 2),
            ("dim_site", "site_id", "null_key", None, 1),
            ("fact_news", "author_id", "orphan", 99, 1),
        ]
    )


def test_star_can_be_reopened_from_its_location(spark, tmp_path):
    Star(spark, unique_name("news"), os.path.relpath(tmp_path)).replace_dimensions(
        frame(spark, MEMBER_SCHEMA, OLD_MEMBERS)
    )
    assert as_multiset(
        Star(spark, unique_name("news"), str(tmp_path)).members()
    ) == as_multiset(OLD_MEMBERS)


def test_star_rejects_invalid_database_name(spark):
    with pytest.raises(ValueError, match="Not a database name"):
        Star(spark, "news; SELECT 1")


@pytest.fixture
def old_star(spark):
    star = create_star(spark, "bigint")
    star.replace_dimensions(frame(spark, MEMBER_SCHEMA, OLD_MEMBERS))
    star.insert(FACT_TABLE, frame(spark, TABLE_SCHEMAS["stored_facts"], OLD_FACTS))
    return star


def test_append_preserves_existing_files_and_returns_skipped_count(old_star, curated):
    existing_files = set(old_star.table(FACT_TABLE).inputFiles())
    assert old_star.append(curated) == 5
    assert as_multiset(old_star.table(FACT_TABLE)) == as_multiset(
        [*OLD_FACTS, (5, 1, 1, 3, 1, 1)]
    )
    assert existing_files < set(old_star.table(FACT_TABLE).inputFiles())


def test_dimension_upsert_is_idempotent(spark, curated):
    members_df = dimensions.upsert_members(
        frame(spark, MEMBER_SCHEMA, OLD_MEMBERS), curated
    )
    new_members = sorted(rows(members_df.filter("is_new").drop("is_new")))
    assert new_members == [
        (0, 10, "Ben"),
        (1, 2, "Beta"),
        (2, 2, ""),
        (2, 3, "missions"),
    ]
    assert dimensions.build_new_members(curated, members_df).isEmpty()


def test_star_merge_is_idempotent_per_load_id(spark, old_star, dictionaries):
    bylines_df = classified_bylines(
        small_feed.items(spark, [item(1, 1, names=["Ana", "Ben"])]),
        dictionaries.lexicon,
    )
    for load_id in ("monday", "tuesday", "monday", "tuesday"):
        old_star.merge(bylines_df, load_id)
    expected_counts = [(5, 12), (7, 0), (9, 1), (10, 2)]
    assert sorted(rows(old_star.table(FACT_TABLE))) == [
        (author_id, 1, 1, n, 4, 4) for author_id, n in expected_counts
    ]
    assert (
        rows(spark.read.parquet(f"{old_star.location}/versions/monday/null_keys"))
        == OLD_FACTS[3:]
    )


@pytest.mark.parametrize("partitions", [{}, {FACT_TABLE: ["category_id"]}])
def test_star_merge_accumulates_across_restarts_and_failures(
    spark, dictionaries, tmp_path, monkeypatch, partitions
):
    def reopen_star():
        return Star(spark, unique_name("news"), str(tmp_path))

    bylines_df = checkpoint(
        classified_bylines(small_feed.items(spark, [item(1, 1)]), dictionaries.lexicon)
    )
    Star(spark, unique_name("news"), str(tmp_path), partitions=partitions).merge(
        bylines_df, "monday"
    )
    inject_overwrite_failure(monkeypatch, "star", "dim_site")
    with pytest.raises(OSError, match="made-up outage"):
        reopen_star().merge(bylines_df, "tuesday")
    monkeypatch.undo()
    for load_id in ("tuesday", "monday"):
        reopen_star().merge(bylines_df, load_id)
    assert rows(reopen_star().named_facts()) == [
        (1, 1, 1, "Ana", "Alpha", "science", 2, 1, 1)
    ]
    assert (
        tmp_path / "versions" / "tuesday" / FACT_TABLE / "category_id=1"
    ).exists() == bool(partitions)


def test_rekeying_quarantines_ambiguous_and_null_keys(spark, curated, tmp_path):
    star = create_star(spark)
    legacy_dfs = (
        frame(spark, MEMBER_SCHEMA, OLD_MEMBERS),
        frame(spark, TABLE_SCHEMAS["stored_facts"], OLD_FACTS),
    )
    assert rows(star.adopt(*legacy_dfs, curated, str(tmp_path))) == [(2, 2, 3, 2, 10)]
    assert rows(star.named_facts()) == [(2, 2, 3, "Ana", "Alpha", "science", 10, 1, 1)]
    assert sorted(rows(star.table("dim_author"))) == [
        (1, None),
        (2, "Ana"),
        (3, "Ben"),
        (4, "Old"),
    ]
    assert sorted(rows(spark.read.parquet(f"{tmp_path}/key_map"))) == [
        (0, 5, 2),
        (0, 7, 2),
        (1, 1, 2),
        (2, 1, 3),
    ]
    assert as_multiset(spark.read.parquet(f"{tmp_path}/quarantine")) == as_multiset(
        OLD_FACTS[2:]
    )
