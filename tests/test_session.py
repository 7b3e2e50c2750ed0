"""Tests that user-provided Spark settings take precedence over the library defaults."""

from kerbwatch.session import PREFERRED_SETTINGS, build_session


def test_preferred_setting_applies_only_when_unset(spark):
    config_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    spark.conf.set(config_key, "false")
    assert build_session().conf.get(config_key) == "false"
    spark.conf.unset(config_key)
    assert build_session().conf.get(config_key) == PREFERRED_SETTINGS[config_key]
