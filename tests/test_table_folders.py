"""Streams over tables that are a folder of files, against the same rows in one file."""

from clickflow.plans import streams
from tests.rows import line, topic


def made_up_topic(spark, folder, files):
    """Made-up hits of three visitors from two addresses, as one file or as a folder of files."""
    lines = [line(str(i % 3), "5", i, 1_772_323_200_000 + i, f"10.0.0.{i % 2}") for i in range(12)]
    rows = topic(spark, lines)
    if files == 1:
        rows.toPandas().to_parquet(f"{folder}/log_lines.parquet", coerce_timestamps="us", index=False)
    else:
        rows.repartition(files).write.parquet(f"{folder}/log_lines.parquet")
    return str(folder)


def both_ways(spark, tmp_path, query):
    found = []
    for files in (1, 3):
        folder = tmp_path / str(files)
        folder.mkdir()
        found.append(sorted(map(tuple, query(spark, made_up_topic(spark, folder, files)).collect())))
    assert found[0] == found[1]
    return found[0]


def test_addresses_of_a_folder_of_files(spark, tmp_path):
    assert [r[0] for r in both_ways(spark, tmp_path, streams.stream_new_ips)] == ["10.0.0.0", "10.0.0.1"]


def test_visitors_of_a_folder_of_files(spark, tmp_path):
    assert [r[0] for r in both_ways(spark, tmp_path, streams.stream_new_visitors)] == ["0", "1", "2"]
