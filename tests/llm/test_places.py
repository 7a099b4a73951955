"""Row numbers that survive a different cut of the scan."""

from clickflow.llm.common import with_place


def test_numbers_do_not_depend_on_the_scan(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(5000).selectExpr("id", "'same' as text", "7 as place").repartition(5).write.option("parquet.block.size", 4096).parquet(path)

    def numbers(split):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        return {r.id: r.n for r in with_place(spark.read.parquet(path).select("id", "place"), "n").collect()}

    try:
        whole, cut = numbers("128m"), numbers("2k")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert whole == cut and len({*whole.values()}) == 5000


def test_computed_rows_are_written_first(spark):
    rows = with_place(spark.createDataFrame([("a",), ("a",), (None,)], "text string")).collect()
    assert len({r.place for r in rows}) == 3
    assert with_place(spark.createDataFrame([], "text string")).collect() == []
