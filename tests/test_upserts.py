"""Tests for table upserts, and for streaming jobs under redelivery, late-arriving data and restarts."""

import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from riskloom.frames import aggregate, create_local_df
from riskloom.operators import bars
from riskloom.plans import prices_sql
from riskloom.plans.price_history import FeatureStore, PriceHistory, price_history_merge
from riskloom.sources.tables import SCHEMAS
from riskloom.sources.upsert_table import UpsertTable
from riskloom.streaming import (
    predictions,
    prices,
    results_sql,
    runner,
    scoring,
    surveys,
)
from tests.samples import (
    NOON,
    bar,
    make_download,
    history,
    prediction,
    make_price_file,
    record,
    upload,
    walk,
)
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    plan_of,
    read_input,
    run_sql,
    write_tables,
)


@pytest.fixture
def frequent_snapshots(monkeypatch):
    monkeypatch.setattr("riskloom.sources.upsert_table.SNAPSHOT_EVERY", 1)


def make_counter_table(spark, path):
    def sum_counts(versions_df):
        return aggregate(
            versions_df, ["name"], "sum(n) AS n", "max(batch_no) AS batch_no"
        )

    return UpsertTable(spark, str(path), "name STRING, n BIGINT", sum_counts)


def make_input_df(spark, table_name, rows):
    return spark.createDataFrame(to_arrow_table(table_name, rows))


@pytest.mark.usefixtures("frequent_snapshots")
def test_upsert_is_idempotent_across_replays_snapshots_and_reopening(spark, tmp_path):
    assert make_counter_table(spark, tmp_path).read().collect() == []
    for batch_no in (0, 1, 1, 2, 3, 3, 4):
        make_counter_table(spark, tmp_path).upsert(
            create_local_df(spark, [("a", 10**batch_no)], "name STRING, n BIGINT"),
            batch_no,
        )
    table = make_counter_table(spark, tmp_path)
    assert table.read().collect() == [("a", 11111)]
    assert table.versions().count() == 2 and len(table.superseded_folders()) == 7


def test_partial_write_leaves_table_unchanged(spark, tmp_path):
    make_counter_table(spark, tmp_path).upsert(
        spark.range(1).selectExpr("'a' AS name", "1L AS n")
    )
    failing_df = spark.range(9).selectExpr(
        "'a' AS name", "IF(id < 8, 1L, raise_error('')) AS n"
    )
    with pytest.raises(PySparkException):
        make_counter_table(spark, tmp_path).upsert(failing_df)
    uncommitted_dir = tmp_path / f"{1:012d}-changes"
    uncommitted_dir.mkdir(exist_ok=True)
    pq.write_table(
        pa.table({"name": ["a"], "n": [500], "batch_no": [1]}),
        uncommitted_dir / "part-0.parquet",
    )
    assert make_counter_table(spark, tmp_path).read().collect() == [("a", 1)]
    make_counter_table(spark, tmp_path).upsert(
        spark.range(1).selectExpr("'a' AS name", "2L AS n")
    )
    assert make_counter_table(spark, tmp_path).read().collect() == [("a", 3)]


def test_deduplication_pushes_down_filter_to_skip_rows_older_than_batch(
    spark, tmp_path
):
    def make_range_df(start, stop):
        return spark.range(start, stop).selectExpr("id", "id DIV 10 AS day")

    table = UpsertTable(spark, str(tmp_path), "id BIGINT, day BIGINT")
    table.upsert(make_range_df(0, 95))
    unseen_df = table.unseen(
        make_range_df(90, 97).union(make_range_df(96, 97)), "id", "day", batch_no=1
    )
    assert sorted(unseen_df.collect()) == [(95, 9), (96, 9)]
    assert any(
        "PushedFilters" in line and "GreaterThanOrEqual(day," in line
        for line in plan_of(unseen_df).splitlines()
    )


@pytest.mark.usefixtures("frequent_snapshots")
def test_merge_keeps_latest_download_despite_out_of_order_and_duplicate_delivery(
    spark, tmp_path
):
    older = make_download(
        "A", make_price_file("2025-07-01,2,2,2,2,2,2", "2025-07-03,2,2,2,2,2,2")
    )
    newer = make_download("A", make_price_file("2025-07-01,3,3,3,3,3,3"), hours=1) | {
        "download_id": 1
    }
    price_history = PriceHistory(spark, str(tmp_path))
    price_history.add_bars(
        bars.clean_bars(make_input_df(spark, "price_bars", history("A", [1.0, 1.0])))
    )
    for download in (newer, older, older):
        price_history.merge_downloads(
            make_input_df(spark, "price_downloads", [download])
        )
    assert [
        row.adj_close
        for row in sorted(PriceHistory(spark, str(tmp_path)).read().collect())
    ] == [3, 1, 2]


@pytest.mark.usefixtures("frequent_snapshots")
def test_incremental_load_rewrites_only_affected_rows_and_is_idempotent(
    spark, tmp_path
):
    first_batch = (
        history("CALM", walk(60, 1))
        + history("FIXED", walk(60, 2))
        + history("SHRUNK", walk(50, 3))
    )
    second_batch = [
        bar("CALM", 55, 7.0),
        bar("FIXED", 57, 7.0, bar_id=1),
        bar("SHRUNK", 4, -1.0, bar_id=2),
    ]
    for rows in (first_batch, second_batch, second_batch):
        FeatureStore(spark, str(tmp_path)).load(
            make_input_df(spark, "price_bars", rows)
        )

    stored_df = FeatureStore(spark, str(tmp_path)).read()
    expected = run_sql(
        str(tmp_path),
        prices_sql.PRICE_FEATURES,
        price_bars=to_arrow_table("price_bars", first_batch + second_batch),
    )
    assert_same_rows(
        stored_df.drop("refreshed"), expected.select(stored_df.columns[:-1])
    )
    assert [row.stock for row in stored_df.where("refreshed").collect()] == [
        "FIXED"
    ] * 3
    _, second_changes, replay_changes = map(
        pq.read_table, sorted((tmp_path / "features").glob("*-changes"))
    )
    assert (
        set(second_changes["stock"].to_pylist()) == {"FIXED", "SHRUNK"}
        and replay_changes.num_rows == 0
    )


@pytest.mark.usefixtures("frequent_snapshots")
def test_stock_is_removed_when_its_only_bar_is_invalidated(spark, tmp_path):
    features = prices.LatestFeatures(spark, str(tmp_path))
    features.consume(
        make_input_df(spark, "price_bars", [bar("A", 0, 5.0), bar("B", 0, 6.0)]), 0
    )
    features.consume(
        make_input_df(spark, "price_bars", [bar("A", 0, -5.0, bar_id=1)]), 1
    )
    assert features.latest.read().select("stock", "n_bars", "adj_close").collect() == [
        ("B", 1, 6.0)
    ]


@pytest.mark.usefixtures("frequent_snapshots")
def test_late_arriving_prediction_updates_only_first_predicted_at(spark, tmp_path):
    profiles = predictions.InvestorProfiles(spark, str(tmp_path))
    events = [
        prediction("Moderate"),
        prediction("Aggressive", predicted_at=NOON - timedelta(9)),
    ]
    for batch_no, row in enumerate(events):
        profiles.consume(make_input_df(spark, "prediction_log", [row]), batch_no)
    (profile,) = profiles.table.read().collect()
    assert (profile.risk_level, profile.predicted_at - profile.first_predicted_at) == (
        "Moderate",
        timedelta(9),
    )


@pytest.mark.usefixtures("frequent_snapshots")
def test_duplicate_records_are_reattributed_to_late_arriving_earlier_upload(
    spark, tmp_path
):
    files = [
        upload(record(), record(age="1"), hours=5),
        upload(record(), record()),
        upload(header="a,b"),
    ]
    ingestor = surveys.SurveyIngestor(spark, str(tmp_path))
    ingestor.consume(make_input_df(spark, "survey_files", files[:1]), 0)
    ingestor.consume(make_input_df(spark, "survey_files", files[1:]), 1)
    assert [row[1:] for row in sorted(ingestor.file_report().collect())] == [
        (True, 2, 1),
        (True, 2, 1),
        (False, 0, 0),
    ]
    assert [row.body for row in ingestor.quarantine.read().collect()] == ["a,b"]


def test_running_stream_updates_table_after_each_file(spark, tmp_path):
    source_dir = tmp_path / "feed"
    output_dir = str(tmp_path / "live")
    source_dir.mkdir()
    stream_df = spark.readStream.schema(SCHEMAS["price_bars"]).parquet(str(source_dir))
    query = runner.start(
        stream_df,
        prices.LivePrices(spark, output_dir).consume,
        output_dir,
        interval="100 milliseconds",
    )
    try:
        for rows, expected_price in (
            ([bar("A", 0, 5.0), bar("A", None, 1.0)], 5.0),
            ([bar("A", 0, 4.0, bar_id=1)], 4.0),
        ):
            make_input_df(spark, "price_bars", rows).coalesce(1).write.mode(
                "append"
            ).parquet(str(source_dir))
            # Wait twice: the first call may return after a trigger that listed the directory just before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            reader = prices.LivePrices(spark, output_dir)
            assert [row.adj_close for row in reader.bars.read().collect()] == [
                expected_price
            ]
            assert reader.quarantine.read().count() == 1
    finally:
        query.stop()


@pytest.mark.usefixtures("frequent_snapshots")
@pytest.mark.parametrize(
    ("job", "table", "statement", "fails_at"),
    [
        (
            prices.price_bars_stream,
            "price_bars",
            results_sql.LIVE_PRICES,
            "received_at",
        ),
        (
            prices.latest_features_stream,
            "price_bars",
            results_sql.LATEST_FEATURES,
            "n_bars",
        ),
        (
            surveys.survey_files_stream,
            "survey_files",
            results_sql.NEW_RECORDS_PER_FILE,
            "n_records",
        ),
        (
            scoring.scoring_requests_stream,
            "scoring_requests",
            results_sql.ANSWERED_REQUESTS,
            "verdict",
        ),
        (
            predictions.investor_profile_upsert,
            "prediction_log",
            results_sql.INVESTOR_PROFILES,
            "investor_id",
        ),
        (
            predictions.prediction_monitor_stream,
            "prediction_log",
            results_sql.DAILY_MODEL_METRICS,
            "n_invalid",
        ),
    ],
    ids=["prices", "features", "surveys", "scoring", "profiles", "monitor"],
)
def test_stream_resumes_exactly_once_after_mid_batch_failure_with_appended_input(
    spark, small_dir, tmp_path, monkeypatch, job, table, statement, fails_at
):
    static_tables = {
        name: read_input(small_dir, name)
        for name in ("forest_trees", "form_fields", "profile_rules")
    }
    rows = read_input(small_dir, table)
    rows = rows.take(random.Random(1).sample(range(len(rows)), len(rows)))
    data_dir = write_tables(
        tmp_path / "in", **static_tables, **{table: rows[: len(rows) // 2]}
    )
    output_dir = str(tmp_path / "out")
    original_upsert = UpsertTable.upsert
    upserted_batches = set()

    def fail_on_second_batch(self, batch, batch_no=None):
        if batch_no == 1 and fails_at in batch.columns:
            raise OSError("the storage went away")
        upserted_batches.add(batch_no)
        return original_upsert(self, batch, batch_no)

    monkeypatch.setattr(runner, "BATCHES", 2)
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="storage went away"
    ):
        patched.setattr(UpsertTable, "upsert", fail_on_second_batch)
        job(spark, data_dir, output_dir)

    write_tables(tmp_path / "in", **{table: rows})
    assert 0 in upserted_batches
    assert_same_rows(job(spark, data_dir, output_dir), run_sql(small_dir, statement))


def test_file_backlog_is_split_into_micro_batches_without_reprocessing(spark, tmp_path):
    (source_dir := tmp_path / "price_bars.parquet").mkdir()
    batch_sizes = []
    for days in (range(6), range(6, 7)):
        for day in days:
            pq.write_table(
                to_arrow_table("price_bars", [bar("A", day, 1.0)]),
                source_dir / f"{day}.parquet",
            )
        runner.process_new_files(
            spark,
            str(tmp_path),
            "price_bars",
            lambda df, _: batch_sizes.append(df.count()),
            f"{tmp_path}/out",
        )
    assert batch_sizes == [2, 2, 2, 1]


def test_repeated_merge_writes_no_new_rows(spark, small_dir, tmp_path):
    def count_stored_rows():
        return sum(
            pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
        )

    first_result = price_history_merge(spark, small_dir, str(tmp_path)).toArrow()
    n_stored = count_stored_rows()
    assert_same_rows(price_history_merge(spark, small_dir, str(tmp_path)), first_result)
    assert count_stored_rows() == n_stored


@pytest.mark.usefixtures("frequent_snapshots")
def test_daily_load_does_not_read_or_rewrite_old_year_partitions(spark, tmp_path):
    historical_bars = history("A", walk(900, 1), first_day=-900) + history(
        "B", walk(700, 2), first_day=-700
    )
    late_bars = [bar("A", -600, 9.0, bar_id=1), bar("B", -701, 9.0)]
    daily_batches = [[bar(stock, day, 99.0) for stock in "ABC"] for day in range(3)]
    for rows in (historical_bars, late_bars, daily_batches[0]):
        FeatureStore(spark, str(tmp_path)).load(
            make_input_df(spark, "price_bars", rows)
        )
    # Deliberately corrupt the close-price partitions of earlier years so that any read of them fails.
    assert [
        path.write_bytes(b"gone")
        for path in tmp_path.glob("closes/*/year=202[34]/*.parquet")
    ]
    for rows in daily_batches[1:]:
        FeatureStore(spark, str(tmp_path)).load(
            make_input_df(spark, "price_bars", rows)
        )
    stored_df = FeatureStore(spark, str(tmp_path)).read().drop("refreshed")
    all_bars = to_arrow_table(
        "price_bars", sum(daily_batches, historical_bars + late_bars)
    )
    expected = run_sql(str(tmp_path), prices_sql.PRICE_FEATURES, price_bars=all_bars)
    assert_same_rows(stored_df, expected.select(stored_df.columns))


@pytest.mark.usefixtures("frequent_snapshots")
def test_feature_deletes_reads_and_compaction_skip_earlier_year_partitions(
    spark, tmp_path
):
    year_start = 1 - bar("A", 0, 1.0)["trade_date"].timetuple().tm_yday
    historical_bars = history("LONG", walk(90, 1), first_day=year_start - 80) + history(
        "SHORT", walk(50, 2), first_day=year_start - 40
    )
    # Invalidating a December bar deletes SHORT's only feature row, which falls in January.
    batches = [
        historical_bars,
        [bar("SHORT", year_start - 5, -1.0, bar_id=1)],
        [bar("LONG", 0, 99.0)],
        [bar("LONG", 1, 98.0)],
    ]

    def load_and_count(batch_no):
        store = FeatureStore(spark, str(tmp_path))
        store.load(make_input_df(spark, "price_bars", batches[batch_no]))
        return dict(store.read(from_year=2025).groupBy("stock").count().collect())

    assert [load_and_count(batch_no) for batch_no in range(3)] == [
        {"LONG": 10, "SHORT": 1},
        {"LONG": 10},
        {"LONG": 11},
    ]
    # Deliberately corrupt the previous year's feature partitions so that any read of them fails.
    assert [
        path.write_bytes(b"gone")
        for path in tmp_path.glob("features/*/year=2024/*.parquet")
    ]
    assert load_and_count(3) == {"LONG": 12}
