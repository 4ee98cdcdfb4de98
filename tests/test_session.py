"""Scale settings are applied only where the session was not launched with a value."""

from __future__ import annotations

from paddock.sources.session import SCALE_SETTINGS, apply_scale_settings


def test_apply_scale_settings_keeps_launch_values(spark):
    keys = list(SCALE_SETTINGS) + ["spark.sql.shuffle.partitions"]
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        # The test session is launched with its own shuffle partition count.
        applied = apply_scale_settings(spark, {"spark.sql.shuffle.partitions": "999"})
        assert "spark.sql.shuffle.partitions" not in applied
        assert spark.conf.get("spark.sql.shuffle.partitions") == before["spark.sql.shuffle.partitions"]
        for key, value in applied.items():
            assert spark.conf.get(key) == value
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    finally:
        for key, value in before.items():
            if value is not None:
                spark.conf.set(key, value)
