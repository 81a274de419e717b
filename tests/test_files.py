"""CSV files with odd headers, and large ones that are read by several tasks."""

from tidemart.sources import files
from tidemart.sources.schemas import RAW_SCHEMAS


def test_profile_of_unknown_file(spark, tmp_path):
    path = tmp_path / "pets.csv"
    path.write_text("owner's name,a.b,`x`\nAda,1,\nBo,2,2024-01-01\n")
    assert [tuple(row) for row in files.inferred_profile(spark, str(path)).orderBy("position").collect()] == [
        (1, "owner's name", "string", 0), (2, "a.b", "int", 0), (3, "`x`", "date", 1)]


def test_only_files_with_line_breaks_are_read_in_one_task(spark, tmp_path):
    path = tmp_path / "raw_rate_plans.csv"
    header = "rate_plan,off_peak_rate,peak_rate,description\n"
    path.write_text(header + 'Standard,0.1,0.1,"flat, ""simple"""\n' * 50_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        plans = files.read_csv(spark, str(path), RAW_SCHEMAS["raw_rate_plans"])
        assert plans.rdd.getNumPartitions() > 3 and plans.count() == 50_000
        path.write_text(header + 'Standard,0.1,0.1,"flat,\nsimple"\n' * 50_000)
        plans = files.read_csv(spark, str(path), RAW_SCHEMAS["raw_rate_plans"])
        assert plans.rdd.getNumPartitions() == 1 and plans.count() == 50_000
        assert {row.description for row in plans.select("description").distinct().collect()} == {"flat,\nsimple"}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_line_break_in_a_file_of_one_column(spark, tmp_path):
    path = tmp_path / "notes.csv"
    path.write_text('note\n"first\n\nhalf"\nplain\n')
    assert [row.note for row in files.read_csv(spark, str(path)).collect()] == ["first\n\nhalf", "plain"]
