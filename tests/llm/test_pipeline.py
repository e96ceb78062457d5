import os
import subprocess
import sys
from collections import Counter
from pathlib import Path

import corpus_pipeline
from logfold.llm.tokenizing import ids_to_bytes
from tests.comparing import rows
from tests.conftest import FAST_JIT_OPTIONS
from tests.llm.corpus import junk, generate_text, table, with_conflicting_columns, words
from tests.llm.test_packing import encode_text

_CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, output_dir, texts):
    records = [
        (doc_id, text, None, None, text and len(text) or 0) for doc_id, text in texts
    ]
    docs_df = with_conflicting_columns(table(spark, _CORPUS_SCHEMA, records))
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    return docs_df


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    banner = generate_text(999, 15)
    texts = [
        (doc_id, f"{banner}\n{generate_text(doc_id, 120)}") for doc_id in range(30)
    ]
    texts += [(40, junk(0)), (41, None), (42, ""), (43, texts[1][1]), texts[2]]
    texts += [
        (44, generate_text(3, 120, line_words=17)),
        (None, generate_text(50, 5000)),
    ]
    docs_df = write_corpus(spark, tmp_path, texts)
    stage_rows = {}
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert (
            docs_df.columns == columns
            and docs_df.where("n_chars != length(text)").isEmpty()
        )
        stage_rows[name] = rows(docs_df.select("doc_id", "text"))

    def get_doc_ids(stage: str) -> list[int | None]:
        return [doc_id for doc_id, _ in stage_rows[stage]]

    assert get_doc_ids("quality_rules") == [None, 0, 1, 2, *range(2, 30), 43, 44]
    assert get_doc_ids("line_dedup") == [None, *range(30), 44]
    assert [doc_id for doc_id, text in stage_rows["line_dedup"] if banner in text] == [
        0
    ]
    assert get_doc_ids("near_dedup") == [None, *range(30)]
    assert set(Counter(get_doc_ids("mixing")).values()) <= {1, 2}
    words_before, words_after = (
        sum(len(words(t)) for _, t in stage_rows[n]) for n in ("near_dedup", "mixing")
    )
    assert abs(words_after - 1.5 * words_before) <= 2500

    segments_df = corpus_pipeline.run(spark, str(tmp_path)).where("doc_id IS NOT NULL")
    assert rows(segments_df.select("doc_id", "ids")) == [
        (doc_id, ids_to_bytes([*encode_text(text), 2]))
        for doc_id, text in stage_rows["mixing"]
        if doc_id is not None
    ]


def test_empty_corpus_returns_no_segments(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_runs_without_package_installed_on_workers(spark, tmp_path):
    write_corpus(
        spark,
        tmp_path,
        [(1, generate_text(1, 100)), (2, f"{generate_text(1, 100)} more")],
    )
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
import corpus_pipeline
from pyspark.sql import SparkSession
settings = {{"spark.ui.enabled": False, "spark.checkpoint.dir": {str(tmp_path / "shared")!r}}}
spark = SparkSession.builder.master("local[2]").config(map=settings).getOrCreate()
spark.conf.set("spark.sql.shuffle.partitions", 2)
assert {{row.doc_id for row in corpus_pipeline.run(spark, ".").collect()}} == {{1}}
"""
    env_overrides = {"PYTHONPATH": "", "JAVA_TOOL_OPTIONS": FAST_JIT_OPTIONS}
    run_kwargs = {"cwd": tmp_path, "env": os.environ | env_overrides}
    subprocess.run(
        [sys.executable, "-c", script], check=True, timeout=600, **run_kwargs
    )
