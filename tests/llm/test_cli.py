"""Tests that CLI commands can be chained through their input and output tables."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spokeledger.llm.cli import main
from spokeledger.llm.queries import BYTE_TOKENIZER, get_tokenizer_path
from spokeledger.storage.files import get_shared_folder
from tests.llm.support import generate_text


@pytest.fixture
def store(tmp_path):
    def write_table(name, **columns):
        pq.write_table(pa.table(columns), tmp_path / name)
        return tmp_path / name

    return write_table


@pytest.fixture
def run(spark, tmp_path):
    def run_command(name, input_path, *options):
        main([str(arg) for arg in (name, input_path, tmp_path / name, *options)])
        return tmp_path / name

    return run_command


def read_sorted_rows(path, *columns):
    return sorted(
        tuple(row.values()) for row in pq.read_table(path).select(columns).to_pylist()
    )


def test_classifies_urls_and_deduplicates_extracted_text(run, store):
    pages = store(
        "pages",
        page_id=[1, 2, 3],
        url=[f"https://{name}.example.com/" for name in "abc"],
        html=[f"<article>{text}</article>" for text in ("same", "other", "Same")],
    )
    rules = store("rules", verdict=["allow"], host=["b.example.com"], path=["/"])
    classified = run("judge-urls", pages, "--rules", rules, "--default", "block")
    assert read_sorted_rows(classified, "page_id", "verdict") == [
        (1, "block"),
        (2, "allow"),
        (3, "block"),
    ]
    deduplicated = run("drop-duplicates", run("extract-text", pages))
    assert read_sorted_rows(deduplicated, "doc_id", "text") == [
        (1, "same"),
        (2, "other"),
    ]


def test_filters_shards_and_cleans_up_intermediate_data(spark, run, store):
    ids = range(120)
    shared_dir = Path(get_shared_folder(spark))
    # A third of the synthetic texts are too short, and a third end in an insult.
    texts = [
        (generate_text(n, 40), "short", f"{generate_text(n, 40)} idiot")[n % 3]
        for n in ids
    ]
    documents = store(
        "documents", doc_id=ids, text=texts, source=[f"s{n % 2}" for n in ids]
    )
    labels = store(
        "labels", doc_id=ids, quality=[1] * 120, toxic=[n % 3 // 2 for n in ids]
    )
    existing_step_paths = set(shared_dir.glob("**/step-*"))
    quality_filtered = run(
        "keep-quality", documents, "--labels", labels, "--stratum", "source"
    )
    sharded = run(
        "shard", run("drop-toxic", quality_filtered, "--labels", labels), "--shards", 2
    )
    assert read_sorted_rows(sharded, "doc_id", "text") == list(enumerate(texts))[::3]
    assert read_sorted_rows(sharded, "shard", "source") == sorted(
        [(0, "s0"), (0, "s1"), (1, "s0"), (1, "s1")] * 10
    )
    assert set(shared_dir.glob("**/step-*")) == existing_step_paths


def test_encodes_decodes_packs_and_scores_texts(run, store):
    documents = store("documents", doc_id=[1, 2], text=["the cat sat", "a dog ran"])
    tokenizer_args = "--tokenizer", get_tokenizer_path(BYTE_TOKENIZER)
    decoded = run("decode", run("encode", documents, *tokenizer_args), *tokenizer_args)
    assert read_sorted_rows(decoded, "doc_id", "text") == read_sorted_rows(
        documents, "doc_id", "text"
    )
    assert read_sorted_rows(
        run("pack", documents, *tokenizer_args, "--end-id", 0), "n_tokens"
    ) == [(8,)]
    scored = run(
        "score", documents, "--training", store("training", text=["the cat sat"] * 50)
    )
    assert [doc_id for _, doc_id in read_sorted_rows(scored, "score", "doc_id")] == [
        2,
        1,
    ]


def test_search_returns_nearest_neighbor(run, store):
    embeddings = store("embeddings", vec_id=[1, 2], embedding=[[1.0, 0.0], [0.0, 1.0]])
    queries = store("queries", vec_id=[9], embedding=[[0.5, 2.0]])
    results = run("search", embeddings, "--queries", queries, "--nearest", 1)
    assert read_sorted_rows(results, "query_id", "vec_id", "score") == [(9, 2, 2.0)]


def test_errors_exit_with_message_and_preserve_existing_output(run, store):
    documents = store("documents", doc_id=[1], source=["web"])
    with pytest.raises(SystemExit, match="at least one shard"):
        run("shard", documents, "--shards", 0)
    existing_output = store("shard", doc_id=[7])
    with pytest.raises(SystemExit, match="exists already"):
        run("shard", documents, "--shards", 1)
    assert read_sorted_rows(existing_output, "doc_id") == [(7,)]
