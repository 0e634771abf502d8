"""Tests for the corpus pipeline: stage outputs, edge-case and empty inputs, and shuffle-free scans."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfcast.llm import pieces, queries
from shelfcast.llm.__main__ import main
from shelfcast.session import create_small_df
from shelfcast.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_ROWS, documents, prose


def write_tables(docs, labels, data_dir) -> str:
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = create_small_df(docs.sparkSession, labels, "doc_id long, toxic int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    # "zork" is a placeholder for a toxic word, and the password is fake.
    clean_texts = {n: prose(n, 60, "klm" if n % 2 else "nop") for n in range(300)}
    toxic_texts = {n: f"zork {prose(n, 60, 'klm')} zork" for n in range(300, 360)}
    injected_texts = {
        400: clean_texts[7] + " more",
        401: f"{prose(401, 30)} password=made-up-for-the-test",
    }
    docs = documents(
        spark, [*(clean_texts | toxic_texts | injected_texts).items(), *EDGE_CASE_ROWS]
    )
    language_expr = "if(doc_id BETWEEN 0 AND 299, if(doc_id % 2 = 0, 'de', 'en'), NULL)"
    docs = docs.withColumn("lang", F.expr(language_expr))
    data_dir = write_tables(
        docs, [(n, int(n in toxic_texts)) for n in range(20, 350)], tmp_path
    )

    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs, data_dir))
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    non_toxic, deduplicated, redacted, resampled = (
        [(row.doc_id, row.text) for row in result.collect()] for result in results[:-1]
    )
    assert set(non_toxic) == {*(clean_texts | injected_texts).items(), *EDGE_CASE_ROWS}
    assert len(deduplicated) == len(set(deduplicated))
    assert set(non_toxic) - set(deduplicated) == {(400, injected_texts[400])}
    assert set(redacted) - set(deduplicated) == {(401, f"{prose(401, 30)} <redacted>")}
    assert set(resampled) < set(redacted) and len(set(resampled)) < len(resampled)
    decoded = pieces.decode(
        results[-1], pieces.load_model(spark, queries.PIECE_MODEL)
    ).collect()
    assert sorted(row.text for row in decoded) == sorted(
        text or "" for _, text in resampled
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    data_dir = write_tables(documents(spark, []), [], tmp_path)
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_cli_writes_job_output(spark, corpus, tmp_path):
    main(["license_report", corpus.path, str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(corpus.texts)


@pytest.mark.parametrize("job", [queries.license_report, queries.secret_report])
def test_scans_run_in_single_jvm_pass_without_shuffle(spark, corpus, capsys, job):
    job(spark, corpus.path).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan") == 1
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    )
    assert not any(
        node in plan for node in ("Exchange", "EvalPython", "InArrow", "from_json")
    )
