"""End-to-end pipeline tests, plus edge-case and empty inputs for every stage and job."""

import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterhouse.llm import jaccard, queries
from meterhouse.parallel import run_concurrently
from tests.building import create_dataframe
from tests.comparing import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    reference_token_ids,
    prose,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row key_id key_text size group level kept score start hash count chunks node result token with.dot".split()
BENCHMARK_ITEM = prose(random.Random(17), 30)
DOCUMENT_JOBS = [
    queries.near_duplicate_components,
    queries.quality_verdicts,
    queries.deduplicated_lines,
    queries.language_model_scores,
    queries.toxicity_scores,
    queries.benchmark_leaks,
    queries.removed_repeats,
    queries.stored_tokens,
]


@pytest.fixture(autouse=True)
def own_settings(spark):
    """Restore the session config so limits set by a stage don't leak into other tests."""
    original_conf = spark.conf.getAll
    yield
    for key, _ in spark.conf.getAll.items() - original_conf.items():
        spark.conf.unset(key)
        if key in original_conf:
            spark.conf.set(key, original_conf[key])


def write_corpus(spark, directory, rows, labels):
    docs_df = create_dataframe(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, None, None, text and len(text) or None)
            for doc_id, text in rows
        ],
    )
    docs_df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    ).write.parquet(str(directory / "documents.parquet"))
    create_dataframe(
        spark, "doc_id long, quality int, toxic int", labels
    ).write.parquet(str(directory / "labels.parquet"))
    create_dataframe(
        spark, "item_id long, text string", [(0, BENCHMARK_ITEM)]
    ).write.parquet(str(directory / "benchmark.parquet"))
    return str(directory)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(18)
    clean_texts = [prose(rng, 200) for _ in range(100)]
    shared_lines = "\n".join(prose(rng, 6) for _ in range(40))
    prefix = prose(rng, 400)
    retained_texts = [*clean_texts, shared_lines, f"{prefix}\n{shared_lines}"]
    low_quality_text = prose(rng, 50).replace(" ", "### ")
    dropped_texts = [
        low_quality_text,
        None,
        "too short",
        clean_texts[0],
        apply_random_edits(rng, clean_texts[1], 2),
        f"{prose(rng, 90)} {apply_random_edits(rng, BENCHMARK_ITEM, 3)}",
    ]
    labels = [*((doc_id, 1, 0) for doc_id in range(100)), (len(retained_texts), 0, 0)]

    pieces_df = corpus_pipeline.run(
        spark,
        write_corpus(
            spark, tmp_path, enumerate(retained_texts + dropped_texts), labels
        ),
    )
    token_counts = dict(collect_rows(pieces_df.groupBy("doc_id").sum("length")))
    assert token_counts == dict(
        enumerate(
            map(len, reference_token_ids([*clean_texts, shared_lines, prefix], 2))
        )
    )


@pytest.mark.parametrize("filled", [True, False])
def test_handles_edge_case_rows_column_name_conflicts_and_empty_tables(
    spark, tmp_path, filled
):
    long_text = "\n".join(prose(random.Random(seed), 10) for seed in range(3000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, BENCHMARK_ITEM),
        (20, long_text),
        (20, long_text),
        (20, "another text"),
    ] * filled
    source = write_corpus(
        spark,
        tmp_path,
        rows,
        [(None, None, None), (20, 1, 1), (20, 0, 0), (0, 0, 0)] * filled,
    )
    docs_df = queries.read_table(spark, source, "documents")

    def run_job(job, *args):
        return job(spark, *args, source).toArrow()

    stages = [partial(run_job, stage, docs_df) for _, stage in corpus_pipeline.STAGES]
    results = run_concurrently(
        spark, [*stages, *(partial(run_job, job) for job in DOCUMENT_JOBS)]
    )
    *filtered, packed = results[: len(stages)]
    assert [table.num_rows for table in results[len(stages) :]] == [len(rows)] * len(
        DOCUMENT_JOBS
    )
    assert [table.num_rows for table in filtered] == (
        [3, 14, 12, 13] if filled else [0] * 4
    )
    assert packed["start"].to_pylist().count(0) == len(rows)
    for table in filtered:
        assert table.schema.equals(docs_df.toArrow().schema)
        assert all(
            set(table[name].to_pylist()) <= {name} for name in CONFLICTING_COLUMN_NAMES
        )


def test_stage_processes_long_texts_in_small_batches(spark, tmp_path, monkeypatch):
    # 24 MB of random hex text, which compresses poorly and is all processed by a single task.
    rng = random.Random(19)
    texts = [rng.randbytes(6000).hex(" ", 100) for _ in range(2000)]
    source = write_corpus(spark, tmp_path, enumerate([*texts, texts[0]]), [])
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    original_map_partitions = jaccard.map_partitions

    def check_batch_size(batch):
        assert batch.nbytes < 3 << 20
        return batch

    def checked_map_partitions(df, func, schema):
        return original_map_partitions(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(jaccard, "map_partitions", checked_map_partitions)
    deduplicated_df = corpus_pipeline.remove_near_duplicates(
        spark, queries.read_table(spark, source, "documents"), source
    )
    deduplicated_df.write.parquet(str(tmp_path / "kept"))
    [file] = map(pq.ParquetFile, (tmp_path / "kept").glob("*.parquet"))
    assert file.read().sort_by("doc_id")["text"].to_pylist() == texts
    assert (
        max(
            file.metadata.row_group(i).total_byte_size
            for i in range(file.num_row_groups)
        )
        < 12 << 20
    )


def test_run_preserves_stricter_limits_and_restores_session_config(
    spark, tmp_path, monkeypatch
):
    scan_rows_key = "spark.sql.parquet.columnarReaderBatchSize"
    arrow_bytes_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(scan_rows_key, "16")
    original_conf, stage_conf = spark.conf.getAll, {}

    def failing_stage(spark, docs, sf_dir):
        stage_conf.update(spark.conf.getAll)
        raise RuntimeError("broken stage")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [corpus_pipeline.STAGES[-1], ("breaking", failing_stage)],
    )
    with pytest.raises(RuntimeError, match="broken stage"):
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, [(0, BENCHMARK_ITEM)], [])
        )
    assert (stage_conf.get(scan_rows_key), stage_conf.get(arrow_bytes_key)) == (
        "16",
        str(2 << 20),
    )
    assert spark.conf.getAll == original_conf
