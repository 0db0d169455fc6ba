"""End-to-end tests for the corpus pipeline and predefined queries on synthetic tables."""

from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

import corpus_pipeline
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    generate_prose,
    table,
    with_conflicting_columns,
    words,
)
from tillbook.llm import queries
from tillbook.llm.corpus import read_table
from tillbook.session import run_concurrently, written

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}
CLEAN = {n: generate_prose(80 + n, n) for n in range(120)}
JUNK = {n: "### ".join(words(90, n)) for n in range(200, 240)}
# The email address is synthetic.
OTHERS = {
    300: CLEAN[5],
    301: CLEAN[6] + " more",
    302: generate_prose(90, 302) + " ann@example.org",
}


def write_corpus(spark, data_dir, **rows_by_table) -> str:
    for name, schema in SCHEMAS.items():
        df = with_conflicting_columns(table(spark, schema, rows_by_table.get(name, [])))
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    texts = [
        *(CLEAN | JUNK | OTHERS).items(),
        *enumerate(EDGE_CASE_TEXTS, 400),
        (7, CLEAN[7]),
    ]
    texts += [
        (None, generate_prose(70, "no id")),
        (500, generate_prose(30_000, "long")),
    ]
    sources = ["a", "a", "b", None]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (n, t, None, sources[(n or 0) % 4], t and len(t) or None) for n, t in texts
        ],
        labels=[
            (n, int(n in CLEAN), int(n in JUNK)) for n in [*CLEAN, *JUNK, None][::2]
        ],
        pages=[
            (2, "http://A.net/x", "é"),
            (1, "s://example.net/en/", "é"),
            (3, None, None),
        ],
    )


QUERIES = [
    queries.source_mix,
    queries.url_verdicts,
    queries.near_duplicate_components,
    queries.quality_verdicts,
    queries.repeated_passages,
    queries.token_digests,
    queries.toxicity_scores,
    queries.archived_pages,
    queries.personal_data_spans,
]


@pytest.fixture(scope="module", autouse=True)
def chains(spark, corpus, tmp_path_factory, background):
    """Run the pipeline on the full and empty corpora in the background while other tests run."""

    def run_stages() -> dict:
        docs = read_table(spark, corpus, "documents")
        stage_outputs = {}
        for name, stage in corpus_pipeline.STAGES:
            docs = stage_outputs[name] = written(stage(spark, docs, corpus))
        return stage_outputs

    pool = background[0]
    empty_corpus = write_corpus(spark, tmp_path_factory.mktemp("empty"))
    return {
        "full": pool.submit(run_stages),
        "empty": pool.submit(corpus_pipeline.run, spark, empty_corpus),
    }


def collect_query_results(spark, data_dir: str, query_fns: list) -> dict[str, list]:
    jobs = {
        query.__name__: lambda query=query: query(spark, data_dir).collect()
        for query in query_fns
    }
    return run_concurrently(spark, jobs)


def test_each_stage_handles_edge_case_rows_in_isolation(spark, corpus):
    rows = [
        (n, text, None, None, None)
        for n, text in [*enumerate(EDGE_CASE_TEXTS), (None, None)]
    ]
    edge_case_df = table(spark, SCHEMAS["documents"], rows * 2)
    stages = corpus_pipeline.STAGES
    stage_outputs = run_concurrently(
        spark,
        {
            name: lambda stage=stage: stage(spark, edge_case_df, corpus).collect()
            for name, stage in stages
        },
    )
    assert stage_outputs["quality"] == []
    assert Counter(map(tuple, stage_outputs["near_duplicates"])) == Counter(rows)
    assert Counter(map(tuple, stage_outputs["personal_data"])) == Counter(rows * 2)
    assert set(map(tuple, stage_outputs["mix"])) == set(rows)
    assert [
        row.ids for row in stage_outputs["tokens"] if row.doc_id in (None, 0, 1)
    ] == [[2]] * 6


def test_queries_return_one_row_per_input_row(spark, corpus):
    results = collect_query_results(spark, corpus, QUERIES)
    assert {len(rows) for rows in results.values()} == {
        3,
        163 + len(EDGE_CASE_TEXTS) + 3,
    }
    actual = {
        name: {row[0]: tuple(row)[1:] for row in rows} for name, rows in results.items()
    }

    def digest(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    n_bytes = len(CLEAN[5].encode())
    email_span = f"email:{len(OTHERS[302]) - 15}:{len(OTHERS[302])}"
    assert actual["source_mix"][2][0::3] == (82, 164)
    assert actual["url_verdicts"][2] == ("a.net", "/x", "net/", "block")
    assert actual["near_duplicate_components"][301] == (83, 6, False)
    assert actual["quality_verdicts"][400][:7] == (0, 0, 0, 0, 0, True, False)
    assert actual["repeated_passages"][300] == (n_bytes, n_bytes, 1, digest(""))
    assert actual["token_digests"][400] == (1, digest("2"), digest(""))
    assert (
        actual["archived_pages"][2][0::2] == (2, "revisit")
        and actual["archived_pages"][2][3] == 1
    )
    assert actual["personal_data_spans"][302] == (
        1,
        0,
        0,
        0,
        digest(email_span),
        email_span,
    )
    assert all(
        actual["toxicity_scores"][n][0] == (crc32(b"%d" % n) % 5 == 0) for n in CLEAN
    )


def test_queries_return_no_rows_for_empty_tables(spark, tmp_path):
    results = collect_query_results(spark, write_corpus(spark, tmp_path), QUERIES)
    assert not any(results.values())


def test_each_stage_processes_previous_stage_output(spark, corpus, chains):
    input_dtypes = read_table(spark, corpus, "documents").dtypes
    stage_outputs = {}
    for name, docs in chains["full"].result().items():
        assert docs.dtypes == input_dtypes or name == "tokens"
        assert_input_columns_preserved(docs)
        stage_outputs[name] = docs.collect()

    id_counts = {
        name: Counter(row.doc_id for row in rows)
        for name, rows in stage_outputs.items()
    }
    assert id_counts["quality"] == Counter([*CLEAN, *OTHERS, 7, None, 500])
    assert (
        id_counts["near_duplicates"]
        == id_counts["personal_data"]
        == Counter([*CLEAN, 302, None, 500])
    )

    (masked_row,) = set(stage_outputs["personal_data"]) - set(
        stage_outputs["near_duplicates"]
    )
    assert (masked_row.text, masked_row.n_chars) == (
        generate_prose(90, 302) + " <EMAIL>",
        len(masked_row.text),
    )

    assert (
        set(stage_outputs["mix"]) <= set(stage_outputs["personal_data"])
        and max(id_counts["mix"].values()) == 2
    )
    assert {
        id_counts["mix"][row.doc_id]
        for row in stage_outputs["personal_data"]
        if row.source != "a"
    } == {2}
    assert id_counts["tokens"] == id_counts["mix"]
    assert all(
        row.round_trip and row.n_tokens == len(row.ids) > 70
        for row in stage_outputs["tokens"]
    )


def test_pipeline_handles_empty_corpus(chains):
    assert chains["empty"].result().collect() == []
