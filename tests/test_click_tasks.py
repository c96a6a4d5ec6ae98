from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.plans.clicks import clicks_by_user, sessions


def test_tasks_grow_in_number_with_the_log_and_keep_users_whole(spark, scratch):
    # Made-up clicks of 200 users, an hour apart, and one line that is no click.
    lines = [(f"{3_600_000 * k} 1 1 {user} {k % 3}",) for user in range(200) for k in range(5)] + [("no click",)]
    spark.createDataFrame(lines, "line string").write.parquet(f"{scratch}/ad_click_lines.parquet")
    clicks = clicks_by_user(spark, scratch, lines_per_task=10)
    assert clicks.rdd.getNumPartitions() == 101
    tasks = clicks.withColumn("task", F.spark_partition_id()).groupBy("user").agg(F.count_distinct("task").alias("n"))
    assert clicks.count() == 1000 and tasks.where("n > 1").count() == 0
    plan = sessions(clicks)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert sessions(clicks).count() == 1000
