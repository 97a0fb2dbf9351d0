from firewatch.streaming.drain import FEW_TASKS, LISTING_TASKS, drain
from firewatch.streaming.pipeline import StreamLayout, landing_schema


def test_few_landed_files_are_looked_up_without_a_job(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for i in range(60):
        (tmp_path / "landing" / f"f{i}").write_text("{}\n")
    stream = spark.readStream.text(f"{tmp_path}/landing").writeStream.option("checkpointLocation", f"{tmp_path}/state")
    query = drain(spark, stream.format("noop"), settings=FEW_TASKS)
    status = spark.sparkContext.statusTracker()
    assert len(status.getJobIdsForGroup(str(query.runId))) == 1


def test_files_are_looked_up_in_no_more_tasks_than_run_at_once(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/in")
    seen, before = [], spark.conf.get(LISTING_TASKS)
    writer = spark.readStream.schema("id long").parquet(f"{tmp_path}/in").writeStream
    writer = writer.option("checkpointLocation", f"{tmp_path}/state")
    drain(spark, writer.foreachBatch(lambda rows, _: seen.append((rows.count(), int(spark.conf.get(LISTING_TASKS))))))
    assert seen == [(3, spark.sparkContext.defaultParallelism)] and spark.conf.get(LISTING_TASKS) == before


def test_schema_of_many_files_is_found_in_few_tasks(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for i in range(60):
        (tmp_path / "landing" / f"f{i}").write_text(f'{{"key{i}": 1}}\n')
    spark.sparkContext.setJobGroup("schema", "")
    try:
        schema = landing_schema(spark, str(tmp_path / "landing"), StreamLayout(str(tmp_path / "out")))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup("schema") for s in status.getJobInfo(job).stageIds]
    assert {f"key{i}" for i in range(60)} <= set(schema.fieldNames())
    assert max(s.numTasks for s in stages if s) < 60
