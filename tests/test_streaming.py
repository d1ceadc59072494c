"""Tests that streaming results match batch results regardless of arrival order or mid-batch interruptions."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from stayscore import hr
from stayscore.cli import main
from stayscore.operators.lookup import Lookup
from stayscore.operators.outliers import OutlierLimits
from stayscore.queries import jobs_sql
from stayscore.session import create_local_df
from stayscore.sources.tables import read_table
from stayscore.streaming.sinks import KeyedTable
from tests.helpers import assert_same_rows, collect_rows

SCORES_SQL = (
    f"SELECT DISTINCT * EXCLUDE (run_id) FROM ({jobs_sql.SCORE_WITH_SAVED_MODEL})"
)


@pytest.fixture(scope="module")
def limits(spark, awkward_data):
    return OutlierLimits.fit(read_table(spark, awkward_data, "employees"), hr.MEASURES)


def test_keyed_table_merges_upserts_and_ignores_uncommitted_writes(spark, tmp_path):
    def make_batch(version, keys):
        return create_local_df(
            spark,
            [(key, version, f"v{version}") for key in keys],
            "key int, version int, text string",
        )

    table = KeyedTable(
        spark,
        str(tmp_path),
        make_batch(0, []).schema,
        ["key"],
        ["version"],
        max_changes=2,
    )
    assert table.read().isEmpty()
    table.upsert(make_batch(5, range(5_000)), 0)
    table.upsert(make_batch(4, [0, -1]), 1)
    table.upsert(make_batch(6, [1]), 2)
    (tmp_path / f"{3:012d}-snapshot").mkdir()
    expected = [(-1, 4, "v4"), (0, 5, "v5"), (1, 6, "v6")]
    assert_same_rows(collect_rows(table.read().where("key < 2")), expected)
    table.upsert(make_batch(None, [1, -2]), 3)
    assert_same_rows(
        collect_rows(table.read().where("key < 2")), [*expected, (-2, None, "vNone")]
    )
    assert [path.name.split("-")[1] for path in sorted(tmp_path.iterdir())] == [
        "snapshot",
        "changes",
        "changes",
        "snapshot",
    ]


def test_keyed_table_deletes_own_stale_snapshots_and_supports_batch_replay(
    spark, tmp_path
):
    def make_batch(batch_id):
        return create_local_df(
            spark, [(0, batch_id), (batch_id, batch_id)], "key int, version int"
        )

    def open_table():
        return KeyedTable(
            spark,
            str(tmp_path),
            make_batch(0).schema,
            ["key"],
            ["version"],
            max_changes=0,
        )

    open_table().upsert(make_batch(0), 0)
    table = open_table()
    for batch_id in (0, 1, 2, 3, 4, 4):
        table.upsert(make_batch(batch_id), batch_id)
    assert [int(path.name.split("-")[0]) for path in sorted(tmp_path.iterdir())] == [
        0,
        3,
        4,
    ]
    assert_same_rows(
        collect_rows(open_table().read()), [(0, 4), (1, 1), (2, 2), (3, 3), (4, 4)]
    )


def test_large_lookup_salts_skewed_stream_key(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(3_000).selectExpr(
        "id", "IF(id % 2 = 0, 0, nullif(id % 31, 7)) AS key", "'kept' AS _salt"
    )
    df.write.parquet(f"{tmp_path}/in")
    lookup_df = session.range(25).selectExpr("id AS key", "-id AS value")
    stream = Lookup.of(lookup_df, "key", 10).attach(
        session.readStream.schema(df.schema).parquet(f"{tmp_path}/in")
    )
    writer = stream.withColumn("task", spark_partition_id()).writeStream.trigger(
        availableNow=True
    )
    writer.start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    joined = session.read.parquet(f"{tmp_path}/out")
    expected = df.join(lookup_df, "key", "left").select(*df.columns, "value")
    assert_same_rows(collect_rows(joined.drop("task")), collect_rows(expected))
    assert joined.groupBy("task").count().agg(F.max("count")).first()[0] < 1_000


def test_stream_command_processes_backlog_and_preserves_session_conf(
    spark, awkward_data, tmp_path
):
    original_conf = dict(spark.conf.getAll)
    assert (
        main(
            ["stream", "validation", "--data", awkward_data, "--output", str(tmp_path)]
        )
        == 0
    )
    accepted, quarantine = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("accepted", "quarantine")
    )
    assert accepted.count() + quarantine.count() == 90
    assert accepted.dropna(subset=hr.MEASURES).count() == accepted.count()
    assert dict(spark.conf.getAll) == original_conf
