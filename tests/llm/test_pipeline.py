import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from holdfast.llm.documents import DOCUMENT_COLUMNS
from tests.llm.support import EDGE_CASE_TEXTS, read_stored_rows

TABLES = ("documents", "labels", "benchmark")


@pytest.fixture
def planted(sample_data) -> dict[str, str]:
    """Build one synthetic document per stage. Reversing the words of sample lines yields prose not in the corpus."""
    texts = [
        text
        for text, lang in read_stored_rows(sample_data, "documents", "text", "lang")
        if lang == "en"
    ]
    lines = dict.fromkeys(
        line
        for text in texts
        for line in text.split("\n")
        if re.fullmatch(r"[\w ,.]{900,}", line)
    )
    prose = [
        " ".join(reversed(line.split())) + "."
        for line in lines
        if len(set(line.split())) > 90
    ]
    benchmark_text = max(
        (text for (text,) in read_stored_rows(sample_data, "benchmark", "text")),
        key=len,
    )
    return {
        "clean": f"{prose[0]}\n{prose[1]}",
        "junk": prose[2].replace(" ", "$$$ "),
        "quoting": f"{prose[3]}\n{prose[1]}",
        "rewrapped": f"{prose[0]} {prose[1]}",
        "leaking": f"{prose[4]} {' '.join(benchmark_text.split())}",
    }


def test_each_stage_processes_output_of_previous_stage(
    spark, sample_data, planted, tmp_path
):
    doc_ids = {name: 10**6 + i for i, name in enumerate(planted)}
    extra_rows = [
        {"doc_id": doc_ids[name], "text": text} for name, text in planted.items()
    ]
    extra_rows += [
        {"doc_id": doc_id, "text": text}
        for text in EDGE_CASE_TEXTS
        for doc_id in (None, -1, -1)
    ]
    corpus = pq.read_table(f"{sample_data}/documents.parquet")
    pq.write_table(
        pa.concat_tables([corpus, pa.Table.from_pylist(extra_rows, corpus.schema)]),
        tmp_path / "input",
    )
    docs_df, outputs = (
        spark.read.parquet(str(tmp_path / "input")).selectExpr(
            "*", "0 AS score", "0 AS doc"
        ),
        [],
    )
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, sample_data).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        outputs.append({row.doc_id: row for row in docs_df.collect()})
        assert (
            tuple(docs_df.columns) == DOCUMENT_COLUMNS
            or stage is corpus_pipeline.tokenize
        )
    dropped_by_stage = [
        {name for name, doc_id in doc_ids.items() if doc_id not in output}
        for output in outputs
    ]
    assert dropped_by_stage == [
        {"junk"},
        {"junk"},
        {"junk", "rewrapped"},
        *[{"junk", "rewrapped", "leaking"}] * 2,
    ]
    clean_row = outputs[3][doc_ids["clean"]]
    quoting_row = outputs[3][doc_ids["quoting"]]
    assert (
        clean_row.text == planted["clean"]
        and quoting_row.text == planted["quoting"].split("\n")[0]
    )
    assert quoting_row.n_chars == len(quoting_row.text)
    assert (
        outputs[4].keys() == outputs[3].keys()
        and len(outputs[4]) > 0.7 * corpus.num_rows
    )


def test_pipeline_handles_empty_corpus(spark, tiny_data, tmp_path):
    for name in TABLES:
        pq.write_table(
            pq.read_table(f"{tiny_data}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.collect() == [] and "token_ids" in result_df.columns
