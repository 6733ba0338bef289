"""Row numbers that stay unique and stable whatever the rows were made from."""

from pyspark.sql import functions as F

from velostat.llm.tables import number_rows


def numbers(rows):
    numbered = number_rows(rows, "row")
    first, again = ([r.row for r in numbered.orderBy("id", "row").collect()] for _ in range(2))
    assert first == again and len(set(first)) == len(first) == rows.count()
    return numbered


def test_row_numbers_of_scans_unions_and_exploded_rows(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(50).repartition(3).write.parquet(path)
    rows = spark.read.parquet(path)
    assert "id" in numbers(rows.filter("id > 3").select("id")).columns
    numbers(rows.union(rows))
    numbers(rows.select("id", F.explode(F.array(F.lit(1), F.lit(2))).alias("part")))
    numbers(spark.range(5))
