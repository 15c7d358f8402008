"""End-to-end tests of the corpus pipeline on sample documents with injected test cases."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from poolscope.llm import bpe, queries
from poolscope.llm.chunks import vocabulary_path
from tests.llm.corpora import TextGenerator
from tests.support.compare import collect_dicts, read_table_rows, collect_sorted_tuples

CONFLICTING_COLUMNS = [
    "kept",
    "score",
    "spans",
    "block",
    "size",
    "row",
    "component_id",
    "with.dot",
]


def write_tables(output_dir, sample_dir: str, documents: list[dict]) -> str:
    schema = pq.read_schema(f"{sample_dir}/documents.parquet")
    table = pa.Table.from_pylist(documents, schema)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    pq.write_table(table.replace_schema_metadata(), output_dir / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/labels.parquet"), output_dir / "labels.parquet"
    )
    return str(output_dir)


def test_each_stage_applies_its_transformation(spark, sample_dir, tmp_path):
    documents, generator = read_table_rows(sample_dir, "documents"), TextGenerator(24)
    labels = {
        r["doc_id"]: (r["quality"], r["toxic"])
        for r in read_table_rows(sample_dir, "labels")
    }
    clean_ids = {doc_id for doc_id, label in labels.items() if label == (1, 0)}
    english_texts = (
        row["text"]
        for row in documents
        if row["doc_id"] in clean_ids and row["lang"] == "en"
    )
    words = " ".join(english_texts).split()
    # Sample words from the clean documents so the synthetic ones resemble them.
    synthetic_texts = (" ".join(generator.choices(words, k=300)) for _ in range(5))
    original, passage, first, second, unique_text = synthetic_texts
    injected_rows = [
        (5000, original),
        (5001, original),
        (5002, f"{original} and the"),
        (5003, f"{first} {passage}"),
        (5004, f"{second}\n{passage}"),
        (5005, unique_text),
        (5005, unique_text),
        (None, unique_text),
        (5006, None),
    ]
    documents += [{"doc_id": doc_id, "text": text} for doc_id, text in injected_rows]
    data_dir = write_tables(tmp_path, sample_dir, documents)

    docs = queries.read_table(spark, data_dir)
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == queries.read_table(spark, data_dir).dtypes
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        results.append(collect_dicts(docs))
        assert all(
            row[column] == column
            for row in results[-1]
            for column in CONFLICTING_COLUMNS
        )
    filtered, deduped, trimmed, mixed = (
        {r["doc_id"]: r["text"] for r in rows} for rows in results[:4]
    )

    assert filtered.keys() & labels.keys() == clean_ids and filtered.keys() >= set(
        range(5000, 5006)
    )
    assert deduped.keys() & set(range(5000, 5006)) == {5000, 5003, 5004, 5005}
    assert (trimmed[5003], trimmed[5004], trimmed[5005]) == (
        f"{first} {passage}",
        f"{second}\n",
        unique_text,
    )
    assert all(row["n_chars"] == len(row["text"]) for row in results[2] if row["text"])
    copy_counts = Counter(row["doc_id"] for row in results[3])
    assert set(copy_counts.values()) == {1, 2} and mixed.items() <= trimmed.items()
    n_words = [
        sum(len((r["text"] or "").split()) for r in rows) for rows in results[2:4]
    ]
    assert n_words[1] == pytest.approx(1.5 * n_words[0], rel=0.02)

    decoded = bpe.decode(
        corpus_pipeline.run(spark, data_dir), vocabulary_path(queries.RANKS)
    )
    assert Counter(
        (row["doc_id"], row["decoded"].decode()) for row in collect_dicts(decoded)
    ) == Counter((row["doc_id"], row["text"]) for row in results[3])


def test_long_text_is_preserved_and_tie_breaking_is_order_independent(
    spark, sample_dir
):
    text = TextGenerator(26).text(200_000)
    schema = "doc_id long, text string, source string, ids string"
    rows = [(-1, text, "web", "x"), (-1, text, "web", "y")]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, ["xy", "y", "y", "yy"]):
        for ordered_rows in (rows, rows[::-1]):
            docs = spark.createDataFrame(ordered_rows, schema).coalesce(1)
            actual = collect_sorted_tuples(
                stage(spark, docs, sample_dir), "text", "ids"
            )
            assert actual == [(text, marker) for marker in expected], name
    encoded = corpus_pipeline.encode(
        spark, docs.withColumn("n_tokens", docs.ids), sample_dir
    )
    decoded = bpe.decode(encoded, vocabulary_path(queries.RANKS))
    assert collect_sorted_tuples(decoded, "decoded") == [(text.encode(),)] * 2
    assert encoded.filter("n_tokens = size(ids)").count() == 2


@pytest.mark.parametrize(
    "documents", [[], [{"doc_id": -1}, {"doc_id": -2, "text": " "}]]
)
def test_empty_or_blank_corpus_returns_no_rows(spark, sample_dir, tmp_path, documents):
    result = corpus_pipeline.run(spark, write_tables(tmp_path, sample_dir, documents))
    assert result.count() == 0 and result.columns[-2:] == ["ids", "n_tokens"]
