"""File-path jobs: lines written out as text files give the same results as the table jobs."""

from conftest import rows_of
from tessera.plans import access_logs, files, links


def _as_text(spark, data_dir, table, folder):
    lines = spark.read.parquet(f"{data_dir}/{table}.parquet").select("value")
    lines.write.text(folder)
    return folder


def test_access_log_report_files(spark, sf_small, tmp_path):
    src = _as_text(spark, sf_small, "access_logs", str(tmp_path / "logs"))
    got = files.access_log_report_files(spark, src, str(tmp_path / "out"))
    assert rows_of(got) == rows_of(access_logs.access_log_report(spark, sf_small))


def test_pagerank_files(spark, sf_small, tmp_path):
    src = _as_text(spark, sf_small, "link_lines", str(tmp_path / "links"))
    got = files.pagerank_files(spark, src, 10, str(tmp_path / "out"))
    assert rows_of(got) == rows_of(links.link_pagerank(spark, sf_small))


def test_file_word_counts_files_keep_paths(spark, tmp_path):
    # Two made-up files of a few lines each.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("x y\nx\n")
    (tmp_path / "in" / "b.txt").write_text("y  \n\n")
    got = files.file_word_counts_files(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    counts = {(r.path.rsplit("/", 1)[1], r.word): r.n for r in got}
    assert counts == {("a.txt", "x"): 2, ("a.txt", "y"): 1, ("b.txt", "y"): 1, ("b.txt", ""): 1}
