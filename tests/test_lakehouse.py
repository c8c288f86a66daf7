import datetime as dt

from tests.helpers import duck, duck_rows, rows
from vigil.operators.lakehouse import restore_points, snapshot_files, vacuum_candidates
from vigil.plans import analytics

D = dt.datetime
LOG = "table_path string, version bigint, committed_at timestamp, action string, path string, size_bytes bigint, data_change boolean"
FILES = "path string, modified_at timestamp, size_bytes bigint"
TP = "s3a://lake/site-1/bronze/auth_logs"


def _log(spark):
    # A transaction log made up for the test.
    return spark.createDataFrame(
        [
            (TP, 0, D(2026, 3, 1), "add", "a.parquet", 10, True),
            (TP, 0, D(2026, 3, 1), "add", "b.parquet", 20, True),
            (TP, 1, D(2026, 3, 2), "remove", "a.parquet", None, False),
            (TP, 1, D(2026, 3, 2), "add", "c.parquet", 30, False),
            (TP, 2, D(2026, 3, 14), "remove", "b.parquet", 20, True),
        ],
        LOG,
    )


def test_snapshot_replays_the_log(spark):
    got = rows(snapshot_files(_log(spark)).select("path", "size_bytes", "added_version"))
    assert got == [("c.parquet", 30, 1)]


def test_vacuum_spares_live_recent_and_hidden_files(spark):
    listing = spark.createDataFrame(
        [
            (f"{TP}/a.parquet", D(2026, 3, 1), 10),
            (f"{TP}/b.parquet", D(2026, 3, 1), 20),
            (f"{TP}/c.parquet", D(2026, 3, 2), 30),
            (f"{TP}/orphan-old.parquet", D(2026, 3, 1), 5),
            (f"{TP}/orphan-new.parquet", D(2026, 3, 14), 5),
            (f"{TP}/_delta_log/00000.json", D(2026, 3, 1), 1),
            (f"{TP}/.hidden", D(2026, 3, 1), 1),
            ("s3a://lake/site-1/bronze/auth_logs_old/x.parquet", D(2026, 3, 1), 1),
        ],
        FILES,
    )
    got = rows(vacuum_candidates(_log(spark), listing, now=D(2026, 3, 15)).select("path", "reason"))
    assert got == [(f"{TP}/a.parquet", "removed"), (f"{TP}/orphan-old.parquet", "unreferenced")]


def test_log_queries_match_sql(spark, sf01, data_root):
    for tables in (sf01, f"{data_root}/odd"):
        con = duck(tables)
        for name in ["table_snapshot_files", "table_history", "storage_usage_by_table", "missing_live_files"]:
            got = rows(getattr(analytics, name)(spark, tables))
            assert got == duck_rows(con, getattr(analytics, name.upper() + "_SQL")), name


def test_parquet_orphans_are_unlogged_old_files(spark, scratch):
    import os
    import shutil
    import time

    from vigil.operators.lakehouse import parquet_orphan_files

    source = f"{scratch}/in"
    table = f"{scratch}/table"
    spark.range(10).write.parquet(source)
    query = (
        spark.readStream.schema("id long").parquet(source).writeStream.format("parquet")
        .option("checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start(table)
    )
    query.awaitTermination()
    live = sorted(f for f in os.listdir(table) if f.endswith(".parquet"))
    # Leftovers of failed writes, made up for the test: one old, one recent.
    shutil.copy(os.path.join(table, live[0]), os.path.join(table, "part-99998-leftover.parquet"))
    shutil.copy(os.path.join(table, live[0]), os.path.join(table, "part-99999-recent.parquet"))
    old = time.time() - 10 * 24 * 3600
    for name in [*live, "part-99998-leftover.parquet"]:  # the table's own files stay, however old
        os.utime(os.path.join(table, name), (old, old))
    found = [r["path"].rsplit("/", 1)[-1] for r in parquet_orphan_files(spark, table).collect()]
    assert found == ["part-99998-leftover.parquet"]
    assert parquet_orphan_files(spark, source).count() == 0


def test_restore_points_follow_each_file(spark):
    log = _log(spark).union(
        spark.createDataFrame(
            [
                (TP, 5, D(2026, 3, 15), "remove", "c.parquet", 30, True),
                (TP, 5, D(2026, 3, 15), "add", "c.parquet", 31, True),  # replaced in one commit: stays
                (TP, 7, D(2026, 3, 16), "remove", "c.parquet", 31, True),
                (TP, 8, D(2026, 3, 17), "add", "a.parquet", 10, True),  # comes back
            ],
            LOG,
        )
    )
    listing = spark.createDataFrame([(f"{TP}/{name}.parquet", D(2026, 3, 1), 1) for name in "bc"], FILES)
    assert rows(restore_points(log, listing).drop("table_path", "committed_at")) == [
        (0, 2, 1, False),
        (1, 2, 0, True),
        (2, 1, 0, True),
        (5, 1, 0, True),
        (7, 0, 0, True),
        (8, 1, 1, False),
    ]
