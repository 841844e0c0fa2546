import time

import pytest

from wickline.session import default_settings, run_in_parallel


def test_defaults_respect_session_config_and_apply_until_outermost_context_exits(spark):
    unset_key = "spark.sql.parquet.compression.codec"
    configured_key = "spark.sql.shuffle.partitions"
    with default_settings(spark, {unset_key: "gzip", configured_key: "3"}):
        with default_settings(spark, {unset_key: "gzip"}):
            assert spark.conf.get(configured_key) == "8"
        assert spark.conf.get(unset_key) == "gzip"
    assert (spark.conf.get(unset_key, None), spark.conf.get(configured_key)) == (
        None,
        "8",
    )


def test_run_in_parallel_waits_for_all_actions_before_raising(spark):
    completed = []

    def slow_action():
        time.sleep(0.2)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda: 1 / 0, slow_action)
    assert completed == ["slow"]
