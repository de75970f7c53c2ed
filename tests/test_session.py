"""The session helper fills in unset settings and leaves configured ones alone."""

from demandcast.session import RECOMMENDED, get_session


def test_session_keeps_existing_settings(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    same = get_session()
    assert same is spark or same.sparkContext is spark.sparkContext
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    for key in RECOMMENDED:
        assert spark.conf.get(key, None) is not None


def test_session_sizes_shuffles_on_request(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        get_session(shuffle_partitions=12)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "12"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
