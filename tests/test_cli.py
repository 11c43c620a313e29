import json

import pytest

from shoptally.cli import main
from shoptally.events import KINDS, VIEW
from shoptally.sources.topics import FileLog
from tests.samples import NOW, ago, make_df, payload, make_request_body, uid

FIRST, SECOND = uid(10), uid(11)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        main(list(map(str, args)), spark)
        return capsys.readouterr().out

    return run_cli


def test_top_products_counts_ingested_views_including_late_events(run, tmp_path):
    requests_dir, log_dir, store_dir = (
        tmp_path / name for name in ("requests", "log", "store")
    )
    requests_dir.mkdir()
    batches = [[(FIRST, 30)] * 10 + [(SECOND, 30)] * 3, [(SECOND, 90)] * 10]
    for batch_id, views in enumerate(batches):
        requests = [
            {
                "request_id": 100 * batch_id + i,
                "received_at": f"{NOW.isoformat()}Z",
                "url_path": VIEW.url_path,
                "body": json.dumps(
                    make_request_body(
                        VIEW,
                        {"product_id": product, "event_time": ago(minutes=minutes)},
                    )
                ),
            }
            for i, (product, minutes) in enumerate(views)
        ]
        (requests_dir / f"{batch_id}.json").write_text(
            "\n".join(map(json.dumps, requests))
        )
        run("intake", requests_dir, log_dir, tmp_path / "progress")
        run("consume", log_dir, store_dir)

    def query_top_products():
        return [
            json.loads(
                run("top-products", store_dir, "--period", period, "--as-of", NOW)
            )
            for period in ("1h", "2h")
        ]

    expected = [
        [{"product_id": FIRST, "count": 10}, {"product_id": SECOND, "count": 3}],
        [{"product_id": SECOND, "count": 13}, {"product_id": FIRST, "count": 10}],
    ]
    assert query_top_products() == expected
    assert "|23 " in run("sql", store_dir, "SELECT count(*) AS facts FROM views")
    assert run("unused", store_dir) == ""
    run("compact", store_dir, "--as-of", NOW)
    assert "views_per_minute" in run("unused", store_dir)
    run("truncate", store_dir, "views_per_minute")
    assert query_top_products() == [[], []]
    run("rebuild", store_dir, "2025-03-17T00:00", "2025-03-18T00:00")
    assert query_top_products() == expected


def test_derived_tables_are_populated_from_logs(run, spark, tmp_path):
    log = FileLog(spark, tmp_path / "log")
    store_dir = tmp_path / "store"
    log.append(
        make_df(
            spark,
            "topic_records",
            [{"topic": kind.topic, "payload": payload(kind)} for kind in KINDS] * 2,
        )
    )
    make_df(spark, "request_log", [{"status": 500}]).write.parquet(
        str(tmp_path / "served")
    )
    run("alerts", tmp_path / "served", store_dir)
    for consumer in ("billing", "matches"):
        run("follow", consumer, log.path, store_dir)
    totals_sql = "(SELECT count(*) FROM error_alerts), (SELECT count(*) FROM unique_purchases), sum(copies)"
    assert "1 1 4" in run(
        "sql",
        store_dir,
        f"SELECT concat_ws(' ', {totals_sql}) AS totals FROM click_outcomes",
    )


def test_panel_and_purge_work_after_drain(run, spark, tmp_path):
    log = FileLog(spark, tmp_path / "log")
    store_dir = tmp_path / "store"
    records = [
        {"record_offset": user, "payload": payload(VIEW, {"user_id": uid(user)})}
        for user in range(3)
    ]
    make_df(spark, "topic_records", records).write.parquet(log.path)
    make_df(spark, "visitor_reviews", [{"user_id": uid(2)}]).write.parquet(
        str(tmp_path / "users")
    )
    run("drain", log.path, store_dir)
    run("sample", store_dir, "--instance", "first-worker", "--as-of", NOW)
    assert "first-worker" in run("panel", "processed-rate", store_dir, "--as-of", NOW)
    run("purge", store_dir, tmp_path / "users")
    assert json.loads(run("top-products", store_dir, "--as-of", NOW)) == [
        {"product_id": uid(1), "count": 2}
    ]


def test_missing_store_exits_with_error(run, tmp_path):
    with pytest.raises(SystemExit):
        run("top-products", tmp_path / "nowhere")


def test_job_and_panel_results_are_printed_or_written(run, spark, data_dir, tmp_path):
    assert "revenue_cents" in run("run", "revenue_by_minute", data_dir)
    assert "2025" not in run(
        "run", "processed_rate_panel", data_dir, "--as-of", "2020-01-01"
    )
    with pytest.raises(SystemExit):
        run("run", "revenue_by_minute", data_dir, "--as-of", NOW)
    run(
        "panel",
        "processed-rate",
        f"{data_dir}/metric_samples.parquet",
        "--as-of",
        NOW,
        "--to",
        tmp_path / "panel",
    )
    assert (
        spark.read.parquet(str(tmp_path / "panel"))
        .select("tick_time")
        .distinct()
        .count()
        == 60
    )
