"""Test that interrupted jobs restart without losing or double-counting data."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from presslens.jobs.corpus import build_corpus
from presslens.jobs.token_table import merge_load
from presslens.operators.neural_outputs import (
    RECORD_KEY,
    get_true_labels,
    get_valid_outputs,
)
from presslens.plans import incremental_sql
from presslens.sources.storage import Workspace
from presslens.sources.tables import Tables
from presslens.streaming import feeds
from presslens.streaming.articles import (
    count_feed_tokens,
    read_stream_token_counts,
    preprocess_feed,
    score_feed,
)
from presslens.streaming.feeds import BatchTable, Replay
from presslens.streaming.metrics import count_batch_outcomes, monitor_outputs
from tests.awkward_rows import ARTICLES, TABLES
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_rows,
    run_sql,
    write_table,
)

STREAMS = {
    preprocess_feed: (
        "articles",
        ["stop_words"],
        incremental_sql.STREAM_PREPROCESS_ARTICLES_SQL,
    ),
    count_feed_tokens: ("articles", [], incremental_sql.STREAM_TOKEN_COUNTS_SQL),
    score_feed: (
        "articles",
        ["stop_words", "saved_weights"],
        incremental_sql.STREAM_SCORE_ARTICLES_SQL,
    ),
    monitor_outputs: (
        "classifier_outputs",
        ["articles", "claims"],
        incremental_sql.STREAM_MODEL_METRICS_SQL,
    ),
}


def stop(*_):
    raise RuntimeError("stopped on purpose")


@pytest.mark.parametrize("job", STREAMS)
def test_stream_recovers_from_failure_between_write_and_commit(
    spark, awkward_data, tmp_path, monkeypatch, job
):
    table, static_tables, sql = STREAMS[job]
    static_paths = [f"{awkward_data}/{name}.parquet" for name in static_tables]

    def write_input_and_run(part: int):
        write_table(
            tmp_path / "feed" / f"{part}.parquet", table, TABLES[table][part::3]
        )
        return job(
            spark,
            str(tmp_path / "feed"),
            *static_paths,
            str(tmp_path / "out"),
            files_per_batch=1,
        )

    assert not write_input_and_run(0).isEmpty()
    original_write = BatchTable.write
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(BatchTable, "write", lambda *args: stop(original_write(*args)))
        write_input_and_run(1)
    assert_same_rows(collect_rows(write_input_and_run(2)), run_sql(sql, awkward_data))


def test_table_with_many_files_is_replayed_in_place(spark, tmp_path):
    for row_no in range(10):
        rows = [{"row_no": row_no, "title": "word"}]
        write_table(
            tmp_path / "articles.parquet" / f"{row_no}.parquet", "articles", rows
        )
    tables = Tables(spark, str(tmp_path))
    workspace = Workspace(spark, str(tmp_path / "out"))
    feed = Replay.of(tables, "articles", workspace)
    assert feed.folder == tables.path("articles")
    assert count_feed_tokens(
        spark, feed.folder, workspace.root, feed.files_per_batch
    ).collect() == [("word", 10)]
    assert len(workspace.child("totals").finished_tables()) >= 3


def test_running_counts_are_readable_between_batches(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    output_dir = str(tmp_path / "out")
    assert read_stream_token_counts(spark, output_dir).isEmpty()
    expected_totals = {"a b a": {"a": 2, "b": 1}, "b c": {"a": 2, "b": 2, "c": 1}}
    for row_no, (text, expected) in enumerate(expected_totals.items()):
        write_table(
            feed_dir / f"{row_no}.parquet",
            "articles",
            [{"row_no": row_no, "title": text}],
        )
        count_feed_tokens(spark, str(feed_dir), output_dir)
        assert dict(read_stream_token_counts(spark, output_dir).collect()) == expected


def test_read_scans_only_latest_snapshot_and_later_batches(
    spark, tmp_path, monkeypatch
):
    feed_dir = tmp_path / "feed"
    output_dir = str(tmp_path / "out")
    for row_no in range(20):
        write_table(
            feed_dir / f"{row_no}.parquet",
            "articles",
            [{"row_no": row_no, "title": f"all w{row_no % 2}"}],
        )
    original_write = feeds.MergedTable.write

    def fail_after_first_snapshot(table, batch_df, batch_id):
        original_write(table, batch_df, batch_id)
        if batch_id == feeds.BATCHES_PER_SNAPSHOT - 1:
            stop()

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(feeds.MergedTable, "write", fail_after_first_snapshot)
        count_feed_tokens(spark, str(feed_dir), output_dir, files_per_batch=1)
    counts_df = count_feed_tokens(spark, str(feed_dir), output_dir, files_per_batch=1)
    assert dict(counts_df.collect()) == {"all": 20, "w0": 10, "w1": 10}
    scanned_dirs = {Path(file).parent.name for file in counts_df.inputFiles()}
    assert scanned_dirs == {
        "before=000000000016",
        "batch=16",
        "batch=17",
        "batch=18",
        "batch=19",
    }


def test_bucketed_labels_are_written_once_and_not_shuffled(
    spark, small_data, tmp_path, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tables = Tables(spark, small_data)
    workspace = Workspace(spark, str(tmp_path / "odd 'name'"))
    labels_df = get_true_labels(tables.read("articles"), tables.read("claims"))
    with workspace.bucketed("labels", labels_df, RECORD_KEY, 3):
        files = set(tmp_path.rglob("*.parquet"))
    with workspace.bucketed("labels", labels_df.limit(0), RECORD_KEY, 3) as table:
        assert spark.table(table).count() == labels_df.count()
        plan = physical_plan(
            count_batch_outcomes(
                get_valid_outputs(tables.read("classifier_outputs")), spark.table(table)
            )
        )
    labels_side = [
        line
        for line in plan.partition("SortMergeJoin")[2].splitlines()
        if line.lstrip().startswith("+-")
    ]
    assert "Bucketed: true" in labels_side[-1] and not any(
        "Exchange" in line for line in labels_side
    )
    assert set(tmp_path.rglob("*.parquet")) == files and not spark.catalog.tableExists(
        table
    )


def test_each_load_is_merged_exactly_once(spark, awkward_data, tmp_path):
    stop_words_path = f"{awkward_data}/stop_words.parquet"

    def merge(part: int):
        load_path = write_table(
            tmp_path / f"{part}.parquet", "articles", ARTICLES[part::3]
        )
        return merge_load(
            spark, load_path, stop_words_path, f"day{part}", str(tmp_path / "table")
        )

    first_load_rows = collect_rows(merge(2))
    # Simulate a run that failed before committing and left an orphaned file.
    with pytest.raises(Exception, match="on purpose"):
        failing_df = spark.range(1).selectExpr(
            "string(raise_error('stopped on purpose')) AS token"
        )
        Workspace(spark, str(tmp_path / "table")).write("00000002-day0", failing_df)
    write_table(
        tmp_path / "table" / "00000002-day0" / "part-0.parquet",
        "stop_words",
        [{"word": "debris"}],
    )
    assert_same_rows(collect_rows(merge(2)), first_load_rows)
    merge(0)
    merge(1)
    assert_same_rows(
        collect_rows(merge(0)),
        run_sql(incremental_sql.MERGE_TOKEN_COUNTS_SQL, awkward_data),
    )


def test_load_id_with_path_traversal_is_rejected(spark, awkward_data, tmp_path):
    tables = Tables(spark, awkward_data)
    with pytest.raises(ValueError, match="load id"):
        merge_load(
            spark,
            tables.path("articles"),
            tables.path("stop_words"),
            "x/../..",
            str(tmp_path),
        )


def test_rebuild_overwrites_corpus(spark, awkward_data, tmp_path):
    stop_words_path = f"{awkward_data}/stop_words.parquet"
    output_dir = str(tmp_path / "out")
    build_corpus(spark, f"{awkward_data}/articles.parquet", stop_words_path, output_dir)
    subset_path = write_table(tmp_path / "fewer.parquet", "articles", ARTICLES[:5])
    build_corpus(spark, subset_path, stop_words_path, output_dir)
    assert pq.read_table(Path(output_dir) / "corpus").num_rows == 5
