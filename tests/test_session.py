import threading

from ferrule.session import fixed_plans


def test_fixed_plans_restores_settings_after_overlapping_users(spark):
    keys = ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")
    before = [spark.conf.get(k) for k in keys]
    both_inside = threading.Barrier(2)
    seen = []

    def job(wait_first: bool):
        with fixed_plans(spark, 3):
            both_inside.wait()
            seen.append(spark.conf.get("spark.sql.adaptive.enabled"))
            both_inside.wait()
            if wait_first:
                both_inside.wait()
        if not wait_first:
            # The other job is still inside: the settings must still hold.
            seen.append(spark.conf.get("spark.sql.adaptive.enabled"))
            both_inside.wait()

    threads = [threading.Thread(target=job, args=(w,)) for w in (True, False)]
    for t in threads:
        t.start()
    for t in threads:
        t.join(timeout=60)
    assert seen == ["false", "false", "false"]
    assert [spark.conf.get(k) for k in keys] == before


def test_fixed_plans_nested_restores_once(spark):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    with fixed_plans(spark, 4):
        with fixed_plans(spark, 4):
            assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
        assert spark.conf.get("spark.sql.adaptive.enabled") == "false"
    assert spark.conf.get("spark.sql.adaptive.enabled") == before
