import re
from pathlib import Path

import enrollsync
from enrollsync import cli
from enrollsync.llm.frames import read_table, settle
from enrollsync.llm.jobs import JOBS
from tests.llm.support import write_table
from tests.support import to_multiset, rows


def test_settle_writes_to_checkpoint_dir_and_restores_config(spark):
    codec_key = "spark.sql.parquet.compression.codec"
    original_codec = spark.conf.get(codec_key)
    materialized_df = settle(spark.range(100).repartition(4), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )
    assert (materialized_df.count(), spark.conf.get(codec_key)) == (100, original_codec)


def test_read_table_splits_small_file_into_multiple_partitions(spark, data_dir):
    docs = read_table(spark, str(data_dir / "sf0.01"), "documents")
    assert docs.selectExpr("spark_partition_id()").distinct().count() > 1
    assert (
        docs.count()
        == spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet")).count()
    )


def test_jobs_run_from_cli(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    input_dir = write_table(
        tmp_path, "documents", "doc_id long, text string", [(1, "a"), (2, "a")]
    )
    cli.main(
        ["find_exact_duplicates", input_dir, "--save", f"{input_dir}/result"], JOBS
    )
    assert rows(
        spark.read.parquet(f"{input_dir}/result"), "doc_id", "keep_id"
    ) == to_multiset((1, 1), (2, 1))


def test_other_packages_do_not_import_llm():
    root = Path(enrollsync.__file__).parent
    non_llm_files = [file for file in root.rglob("*.py") if file.parent != root / "llm"]
    assert non_llm_files and not any(
        re.search(r"\bllm\b", file.read_text(encoding="utf-8"))
        for file in non_llm_files
    )
