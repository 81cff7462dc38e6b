"""Writers, table registration, delimited reads and stream triggers."""

from pyspark.sql import functions as F

from kestrel.plans import clickstream as c
from kestrel.sinks.catalog import register_table
from kestrel.sources.topic import read_topic
from kestrel.streaming.runner import run_stream
from tests.test_clickstream import VIEWS, messages


def test_register_table(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([("a", "20240101")], "ip string, date string").write.partitionBy("date").parquet(path)
    table = register_table(spark, "visits", path, "ip string, date string")
    assert dict(table.dtypes)["date"] == "string"
    assert spark.sql("SELECT count(*) FROM visits WHERE date = '20240101'").first()[0] == 1
    kept = register_table(spark, "visits", str(tmp_path / "absent"), "ip string, date string", replace=False)
    assert kept.count() == 1


def test_interval_trigger_and_console(spark, tmp_path, capsys):
    folder = str(tmp_path / "topic")
    messages(spark, VIEWS).coalesce(1).write.parquet(f"{folder}/part-000")
    views = c.decode_views(read_topic(spark, folder=folder, options={"recursiveFileLookup": "true"}))
    totals = c.exact_traffic(views, [F.col("zone")])
    run = run_stream(
        totals,
        str(tmp_path / "sink"),
        str(tmp_path / "ckpt"),
        None,
        once=False,
        interval="1 second",
        timeout=15,
        console=True,
    )
    got = {(r.zone, r.view, r.unique) for r in run.result().collect()}
    assert got == {("ru", 2, 1), ("not ru", 3, 3)}
