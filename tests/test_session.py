from skyledger.session import SQL_DEFAULTS, apply_defaults, scoped_settings
from skyledger.sources.tables import read_observations_and_stations

OPEN_COST_KEY = "spark.sql.files.openCostInBytes"


def test_defaults_do_not_override_user_settings(spark):
    session = spark.newSession()
    session.conf.set(OPEN_COST_KEY, "8m")
    apply_defaults(session)
    assert {key: session.conf.get(key) for key in SQL_DEFAULTS} == SQL_DEFAULTS | {
        OPEN_COST_KEY: "8m"
    }


def test_scoped_settings_restores_original_conf(spark):
    settings = {OPEN_COST_KEY: "1m", "spark.sql.orc.aggregatePushdown": "true"}
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    with scoped_settings(spark, settings):
        assert {key: spark.conf.get(key) for key in settings} == settings
    assert {key: spark.conf.get(key, None) for key in settings} == original_conf


def test_reading_tables_does_not_modify_session_conf(spark, empty_dir):
    session = spark.newSession()
    read_observations_and_stations(session, empty_dir)
    assert {session.conf.get(key, None) for key in SQL_DEFAULTS} == {None}
