import hashlib

import corpus_pipeline
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
)
from tests.llm.test_decontamination import ITEM_SCHEMA
from tests.llm.test_quality_classifier import LABEL_SCHEMA


def write_tables(spark, folder, texts, labels, items):
    docs = [(doc_id, text, "en", "web", text and len(text)) for doc_id, text in texts]
    for name, rows, schema in (
        ("documents", docs, DOCUMENT_SCHEMA),
        ("labels", labels, LABEL_SCHEMA),
        ("benchmark", items, ITEM_SCHEMA),
    ):
        table(spark, rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_removes_its_injected_bad_data(spark, tmp_path):
    # The low-quality text, toxic text and benchmark item are synthetic test data.
    def make_low_quality_text(seed):
        return generate_text(seed, 150).replace(" ", "$$$ ")

    def make_toxic_text(seed):
        return f"{generate_text(seed, 150)} dunce nitwit dunce."

    clean_docs = {n: generate_text(n, 150) for n in range(200)} | {
        200: generate_text(200, 4000)
    }
    benchmark_item = generate_text("item", 20)
    unique_text = generate_text("own", 150)
    injected_docs = {
        900: make_low_quality_text("unlabelled"),
        901: make_toxic_text("unlabelled"),
        902: clean_docs[1],
        903: f"{clean_docs[200]} ancoda.",
        904: f"{' '.join(clean_docs[2].split()[10:70])} {unique_text}",
        905: f"{generate_text('host', 150)} {benchmark_item}",
        None: generate_text("no id", 150),
    }
    bad_docs = {n: make_low_quality_text(n) for n in range(300, 350)} | {
        n: make_toxic_text(n) for n in range(350, 400)
    }
    labels = [
        (n, int(not 300 <= n < 350), int(n >= 350)) for n in (*range(150), *bad_docs)
    ]
    folder = write_tables(
        spark,
        tmp_path,
        (clean_docs | bad_docs | injected_docs).items(),
        labels,
        [(1, benchmark_item)],
    )

    expected = clean_docs | {904: unique_text, None: injected_docs[None]}
    digests = (
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in expected.items()
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, folder), "doc_id", "decoded_sha256"
    ) == sort_rows(digests)


def test_stages_handle_edge_cases_and_preserve_schema(spark, tmp_path):
    folder = write_tables(spark, tmp_path, [], [], [])
    passage = generate_text(0, 50)
    rows = [
        (1, None, None, None, None),
        (None, "", "", "", 0),
        (2, f"{passage} {generate_text(2, 300)}", "en", "web", 7),
    ]
    docs = table(
        spark, [*rows, rows[2], (3, f"{passage} rest", "en", "web", 7)], DOCUMENT_SCHEMA
    )
    docs = docs.withColumn("removed_spans", docs.lang)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs, folder)
        assert result_df.dtypes == docs.dtypes and result_df.count() == 5
        if stage is corpus_pipeline.cut_repeated_passages:
            assert collect_sorted_rows(
                result_df.filter("doc_id = 3"), "text", "n_chars", "removed_spans"
            ) == [("rest", 4, "en")]


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).collect()
        == []
    )
